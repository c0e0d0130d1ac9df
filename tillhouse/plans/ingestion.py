"""Bronze file ingestion and pre-load file checks."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs.intake import dry_run, transcode_quarantined_files
from tillhouse.jobs.setup import adopt
from tillhouse.model import BATCH, RESCUED, SOURCE_SCHEMA
from tillhouse.operators import archive
from tillhouse.operators.drift import added_column_report
from tillhouse.plans.replay import replay_deliveries, create_empty_warehouse
from tillhouse.scratch import materialize
from tillhouse.sources.export import LANDING_FILES, PROCESSED_FILES, read_table
from tillhouse.streaming.bronze import ingest_landing
from tillhouse.warehouse import Warehouse


def _ingest_deliveries(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = create_empty_warehouse(spark)
    for batch_no in replay_deliveries(warehouse, data_dir):
        ingest_landing(warehouse, batch_no)
    return warehouse


def _warehouse_with_all_files(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = create_empty_warehouse(spark)
    adopt(warehouse, processed_files=read_table(spark, data_dir, PROCESSED_FILES))
    warehouse.landing.deliver(read_table(spark, data_dir, LANDING_FILES))
    return warehouse


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every delivery and return the typed Bronze records with lineage and rescued data."""
    bronze = _ingest_deliveries(spark, data_dir).bronze.read()
    return bronze.select(
        *SOURCE_SCHEMA.names,
        RESCUED,
        "file_name",
        "file_arrival_time",
        "ingestion_time"
    )


def schema_drift_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the columns added to Bronze, with their types and stored and rescued value counts."""
    bronze = _ingest_deliveries(spark, data_dir).bronze
    return added_column_report(bronze.read(), bronze.schema())


def quarantine_poison_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files quarantined during ingestion, with reasons. Reruns do not retry them."""
    warehouse = _ingest_deliveries(spark, data_dir)
    ingest_landing(warehouse)
    return warehouse.quarantined().select("file_name", BATCH, "size_bytes", "reason")


def repair_quarantined_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined files that load after transcoding from Latin-1, with row counts."""
    warehouse = _warehouse_with_all_files(spark, data_dir)
    ingest_landing(warehouse)
    transcoded = transcode_quarantined_files(warehouse)
    ingest_landing(warehouse)
    loaded = warehouse.manifest().join(transcoded, "file_name")
    return loaded.select("quarantined_as", "file_name", "row_count")


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest unprocessed files and return the updated file manifest with row counts."""
    warehouse = _warehouse_with_all_files(spark, data_dir)
    ingest_landing(warehouse)
    return warehouse.manifest().select("file_name", "processed_at", "row_count")


def landing_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the ingestion result for each unprocessed file without loading it."""
    return dry_run(_warehouse_with_all_files(spark, data_dir))


def discover_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landing files that are pending ingestion."""
    files, manifest = (
        read_table(spark, data_dir, t) for t in (LANDING_FILES, PROCESSED_FILES)
    )
    return archive.new_files(files, manifest).select(
        "file_name", BATCH, "file_arrival_time", "size_bytes"
    )


def header_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report new, missing, case-mismatched, unnamed and reordered columns per distinct header."""
    return archive.detect_header_drift(read_table(spark, data_dir, LANDING_FILES))


def rescue_ragged_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines that have too few or too many fields for their file's header."""
    return archive.find_ragged_lines(read_table(spark, data_dir, LANDING_FILES))


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files redelivered under a new name, which name-based tracking would load twice."""
    digests = archive.fingerprints(read_table(spark, data_dir, LANDING_FILES))
    return archive.find_redelivered_files(materialize(digests, "file-digests"))
