"""Data quality checks for corrupt batches, missing deliveries and duplicate file loads."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import audit, distributions
from tillhouse.operators.gaps import find_missing_transactions
from tillhouse.sources.export import (
    BRONZE,
    PROCESSED_FILES,
    read_bronze_and_silver,
    read_table,
)


def batch_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary metrics for each Bronze batch."""
    return audit.batch_summaries(read_table(spark, data_dir, BRONZE))


def batch_amount_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each batch's amount distribution with Silver's to detect drift before merging."""
    return distributions.amount_drift(*read_bronze_and_silver(spark, data_dir))


def arrival_delay_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latency from event time to Bronze ingestion and the late row count per batch."""
    return distributions.arrival_delays(read_table(spark, data_dir, BRONZE))


def reconcile_bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each file's row counts and amounts by rejected, superseded or current status."""
    return audit.reconcile_rows_by_file(read_table(spark, data_dir, BRONZE))


def check_exactly_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files loaded by multiple runs, appended twice, or missing from the manifest."""
    return audit.find_load_violations(
        *(read_table(spark, data_dir, t) for t in (BRONZE, PROCESSED_FILES))
    )


def transaction_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id ranges that never reach Silver, with the number of rejected ids in each."""
    return find_missing_transactions(*read_bronze_and_silver(spark, data_dir))
