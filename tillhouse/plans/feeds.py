"""Downstream feeds that consume the Bronze stream."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.measures import sum_amounts, null_to_zero
from tillhouse.jobs.maintenance import purge_replaced_folders
from tillhouse.model import BATCH
from tillhouse.operators.schema import union_by_name
from tillhouse.plans.replay import (
    append_bronze_in_two_increments,
    create_empty_warehouse,
)
from tillhouse.sources.export import BRONZE, read_table
from tillhouse.streaming.feeds import (
    feed_distinct_versions,
    feed_high_value_alerts,
    read_with_control_totals,
)


def stream_bronze_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return control totals for a reader run after each Bronze batch and once more at the end."""
    warehouse = create_empty_warehouse(spark)
    run_no = 1
    for _ in warehouse.bronze.append_each(read_table(spark, data_dir, BRONZE)):
        read_with_control_totals(warehouse, "reader", run_no)
        run_no += 1
    control_totals = read_with_control_totals(warehouse, "reader", run_no).read()

    all_runs = spark.range(1, run_no + 1, 1, 1).selectExpr("int(id) AS run_no")
    return (
        all_runs.unionByName(control_totals, allowMissingColumns=True)
        .groupBy("run_no")
        .agg(
            null_to_zero(F.sum("rows_read")).alias("rows_read"),
            sum_amounts("price_read").alias("price_read"),
        )
        .withColumn("rows_to_date", F.sum("rows_read").over(Window.orderBy("run_no")))
    )


def feed_after_bronze_purge(
    spark: SparkSession,
    data_dir: str,
    lagging_batch_no: int = 3,
    compaction_batch_no: int = 8,
) -> DataFrame:
    """Return the batches read by a current, a lagging and a new reader before and after a purge."""
    warehouse = create_empty_warehouse(spark)
    table = warehouse.bronze
    settings = warehouse.settings
    batch_col = F.col(BATCH)
    bronze_df = read_table(spark, data_dir, BRONZE)
    table.append_all(bronze_df.filter(batch_col <= lagging_batch_no))
    read_with_control_totals(warehouse, "lagging", run_no=1)
    table.append_all(
        bronze_df.filter(batch_col.between(lagging_batch_no + 1, compaction_batch_no))
    )
    read_with_control_totals(warehouse, "current", run_no=1)

    table.compact(settings.target_file_bytes, warehouse.clock())
    past_retention = warehouse.clock() + settings.retention + timedelta(hours=1)
    purge_replaced_folders(table, past_retention, settings.retention)
    table.append_all(bronze_df.filter(batch_col > compaction_batch_no))
    return union_by_name(
        read_with_control_totals(warehouse, reader, run_no=2)
        .read()
        .selectExpr(
            f"'{reader}' AS reader",
            "if(run_no = 1, 'before', 'after') AS phase",
            f"received_batch_no AS {BATCH}",
            "rows_read",
            "keyed_rows",
            "price_read",
        )
        for reader in ("lagging", "current", "new")
    )


def stream_high_value_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts after two runs: one per transaction despite resends and corrections."""
    warehouse = create_empty_warehouse(spark)
    for _ in append_bronze_in_two_increments(warehouse, data_dir):
        feed = feed_high_value_alerts(warehouse)
    return feed.read().drop(BATCH).withColumnRenamed("first_batch_no", BATCH)


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream across two runs, returning each distinct transaction version once."""
    warehouse = create_empty_warehouse(spark)
    for _ in append_bronze_in_two_increments(warehouse, data_dir):
        feed = feed_distinct_versions(warehouse)
    return feed.read().drop(BATCH)
