"""End-to-end medallion pipeline runs, warehouse setup and status reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from tillhouse.functions.measures import sum_amounts
from tillhouse.jobs.gold import refresh_gold
from tillhouse.jobs.medallion import run_layers
from tillhouse.jobs.setup import (
    GOLD_TABLE,
    SILVER_TABLE,
    adopt,
    get_database,
    initialize_warehouse,
    sync_catalog,
)
from tillhouse.jobs.status import (
    get_layer_status,
    preview_transactions,
    get_gold_status,
)
from tillhouse.model import ANOMALY_SCHEMA, KEY, MONEY_TOTAL, make_schema
from tillhouse.operators.schema import empty_frame, union_by_name
from tillhouse.plans.replay import (
    replay_deliveries,
    create_empty_warehouse,
    create_warehouse_with_silver,
)
from tillhouse.scratch import materialize
from tillhouse.sources.export import BRONZE, PROCESSED_FILES, SILVER, read_table
from tillhouse.streaming.bronze import ingest_landing
from tillhouse.streaming.silver import merge_batches
from tillhouse.warehouse import Warehouse

_RUN_LOG_SCHEMA = make_schema(
    batch_no=IntegerType(),
    attempt=IntegerType(),
    new_files=LongType(),
    bronze_rows=LongType(),
    silver_rows=LongType(),
    total_amount=MONEY_TOTAL,
)


def medallion_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each archived delivery through all layers of an empty warehouse and return Gold."""
    warehouse = create_empty_warehouse(spark, registered=True)
    for batch_no in replay_deliveries(warehouse, data_dir):
        run_layers(warehouse, batch_no)
    return warehouse.gold.read()


def scheduled_alert_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions stored with each scheduled run's alert."""
    warehouse = create_empty_warehouse(spark)
    alerts = warehouse.alerts

    def add_alert_metadata(df: DataFrame, batch_no: int, count: int) -> DataFrame:
        return df.selectExpr(
            f"{batch_no} AS batch_no", "*", f"{count}L AS anomaly_count"
        )

    alert_dfs = [add_alert_metadata(empty_frame(spark, ANOMALY_SCHEMA), 0, 0)]
    for batch_no in replay_deliveries(warehouse, data_dir):
        run_layers(warehouse, batch_no)
        alert_no = alerts.last_number()
        if alert := alerts.message(alert_no).first():
            alert_dfs.append(
                add_alert_metadata(alerts.rows(alert_no), batch_no, alert.anomaly_count)
            )
    return union_by_name(alert_dfs)


def medallion_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Silver after an existing warehouse ingests new files and merges its backlog."""
    warehouse = create_empty_warehouse(spark)
    adopt(
        warehouse,
        *(read_table(spark, data_dir, t) for t in (SILVER, BRONZE, PROCESSED_FILES)),
    )
    # Ingest each delivery as its own batch, since batch order determines the latest correction.
    for batch_no in replay_deliveries(warehouse, data_dir):
        ingest_landing(warehouse, batch_no)
    run_layers(warehouse)
    return warehouse.silver.read().select(KEY, "amount", "file_name")


def medallion_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline twice per delivery and return layer sizes per run to show idempotency."""
    warehouse = create_empty_warehouse(spark)
    run_metrics = [empty_frame(spark, _RUN_LOG_SCHEMA)]
    for batch_no in replay_deliveries(warehouse, data_dir):
        for attempt in (1, 2):
            new_files = run_layers(warehouse, batch_no).ingested.loaded_files
            run_exprs = (
                f"{batch_no} AS batch_no",
                f"{attempt} AS attempt",
                f"{new_files}L AS new_files",
            )
            # Materialize now, or each run's lazy plan would retain an index of all files so far.
            sizes = materialize(_layer_sizes(warehouse), "layer-sizes")
            run_metrics.append(sizes.selectExpr(*run_exprs, "*"))
    return union_by_name(run_metrics)


def _layer_sizes(warehouse: Warehouse) -> DataFrame:
    layer_metrics = [
        warehouse.bronze.read().selectExpr("count(*) AS bronze_rows"),
        warehouse.silver.read().selectExpr(
            "count(*) AS silver_rows", "sum(amount) AS amount"
        ),
    ]
    return union_by_name(layer_metrics).agg(
        F.sum("bronze_rows").alias("bronze_rows"),
        F.sum("silver_rows").alias("silver_rows"),
        sum_amounts("amount").alias("total_amount"),
    )


def setup_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Silver and Gold catalog schemas and row counts after loading and rerunning setup."""
    warehouse = create_empty_warehouse(spark, registered=True)
    initialize_warehouse(warehouse)
    adopt(warehouse, silver=read_table(spark, data_dir, SILVER))
    sync_catalog(warehouse)
    initialize_warehouse(warehouse)

    def describe_table(name: str) -> DataFrame:
        table = spark.table(get_database(warehouse).qualified(name))
        column_structs = ", ".join(
            f"struct({column_no}, '{column}', '{data_type}')"
            for column_no, (column, data_type) in enumerate(table.dtypes, start=1)
        )
        return table.selectExpr("count(*) AS row_count").selectExpr(
            f"'{name}' AS table_name",
            f"inline(array({column_structs})) AS (column_no, column_name, data_type)",
            "row_count",
        )

    return union_by_name(map(describe_table, (SILVER_TABLE, GOLD_TABLE)))


def warehouse_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary of processed files, layer row counts and headline KPIs."""
    return get_layer_status(
        *(read_table(spark, data_dir, t) for t in (PROCESSED_FILES, BRONZE, SILVER))
    )


def stored_gold_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Gold's status at three stages: fresh, stale after a Silver merge, and refreshed."""
    warehouse = create_warehouse_with_silver(spark, data_dir)
    refresh_gold(warehouse)
    fresh_status = get_gold_status(warehouse)
    merge_batches(read_table(spark, data_dir, BRONZE), warehouse.silver)
    stale_status = get_gold_status(warehouse)
    refresh_gold(warehouse)
    stages = enumerate(
        (fresh_status, stale_status, get_gold_status(warehouse)), start=1
    )
    return union_by_name(
        status.selectExpr(f"{n} AS stage_no", "*") for n, status in stages
    )


def silver_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five Silver transactions, ordered by id."""
    return preview_transactions(read_table(spark, data_dir, SILVER))
