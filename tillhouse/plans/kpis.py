"""Gold KPI aggregations, breakdowns and history."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.measures import finalize_kpis
from tillhouse.jobs.gold import refresh_gold, refresh_daily_totals
from tillhouse.model import KEY
from tillhouse.operators import kpis
from tillhouse.operators.changes import get_latest_values
from tillhouse.operators.cleanse import cast_to_schema
from tillhouse.operators.merge import upsert
from tillhouse.plans.replay import (
    append_bronze_in_two_increments,
    create_empty_warehouse,
    create_warehouse_with_silver,
)
from tillhouse.session import configured, get_unset_settings
from tillhouse.sources.export import (
    BRONZE,
    SILVER,
    read_bronze_and_silver,
    read_table,
    stream_table,
)
from tillhouse.streaming.kpis import (
    keep_corrected_tallies,
    keep_hourly_kpis,
    update_gold_running_totals,
)
from tillhouse.streaming.silver import merge_batches

# Deduplicating by id sorts each task's entire input, which takes several times its compressed size.
_SMALL_PARTITION_CONF = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}


def gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the backlog's corrections into Silver and return the fully refreshed Gold table."""
    warehouse = create_warehouse_with_silver(spark, data_dir)
    refresh_gold(warehouse)
    merge_batches(read_table(spark, data_dir, BRONZE), warehouse.silver)
    refresh_gold(warehouse)
    return warehouse.gold.read()


def gold_kpi_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Gold as a running aggregate, reading Silver as an append-only stream."""
    warehouse = create_empty_warehouse(spark)
    update_gold_running_totals(
        stream_table(spark, data_dir, SILVER),
        warehouse.gold,
        warehouse.checkpoint("gold"),
    )
    return warehouse.gold.read()


def stream_hourly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs per event-time hour from the Silver stream, without dropping late data."""
    return keep_hourly_kpis(
        create_empty_warehouse(spark), stream_table(spark, data_dir, SILVER)
    ).read()


def stream_corrected_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return KPIs per payment method, net of corrections, after two runs over the Bronze stream."""
    warehouse = create_empty_warehouse(spark)
    for _ in append_bronze_in_two_increments(warehouse, data_dir):
        aggregates = keep_corrected_tallies(warehouse)
    return aggregates.read().select("payment", *finalize_kpis())


def gold_kpi_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot of the Gold KPIs after each Bronze batch, including corrections."""
    return kpis.kpis_after_each_batch(*read_bronze_and_silver(spark, data_dir))


def kpi_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the KPI rollup by event day and payment method, with totals."""
    table = create_empty_warehouse(spark).versioned_table("gold/kpi_breakdown")
    table.replace(kpis.day_and_payment_kpis(read_table(spark, data_dir, SILVER)))
    return table.read()


def customer_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPIs and largest transaction for each customer."""
    return kpis.kpis_per_customer(read_table(spark, data_dir, SILVER))


def restate_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily totals restated by late-arriving rows and corrections in the backlog."""
    bronze, silver = read_bronze_and_silver(spark, data_dir)
    target = silver.select(KEY, "amount", "transaction_time")
    updates = cast_to_schema(
        get_latest_values(bronze, ["amount", "transaction_time"]), target.schema
    )
    warehouse = create_empty_warehouse(spark)
    refresh_daily_totals(warehouse, target)
    with configured(spark, get_unset_settings(spark, _SMALL_PARTITION_CONF)):
        return refresh_daily_totals(warehouse, upsert(target, updates))
