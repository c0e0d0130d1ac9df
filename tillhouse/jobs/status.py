"""Read-only warehouse status queries."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import last_merge_time, partial_kpi_aggregates
from tillhouse.jobs.gold import is_gold_stale
from tillhouse.model import HIGH_VALUE_THRESHOLD, KEY
from tillhouse.operators.schema import union_by_name, with_expressions
from tillhouse.warehouse import Warehouse


def get_gold_status(warehouse: Warehouse) -> DataFrame:
    """Return the stored Gold KPIs with Silver's row count and a staleness flag.

    Amounts are rounded half-even to two decimals. Returns no rows if Gold is missing or empty.
    """
    amount_cols = ("total_transaction_value", "avg_transaction_value")
    # A double only approximates a half cent, so recover the exact decimal total before dividing.
    total = "CAST(total_transaction_value AS decimal(28, 4))"
    amount_exprs = (total, f"{total} / total_records_processed")
    return with_expressions(
        warehouse.gold.read(),
        {
            **{
                name: f"double(bround({expr}, 2))"
                for name, expr in zip(amount_cols, amount_exprs)
            },
            "silver_rows": f"{warehouse.silver.read().count()}L",
            "gold_stale": str(is_gold_stale(warehouse)),
        },
    )


def get_ingestion_status(warehouse: Warehouse) -> DataFrame:
    """Return one row with the processed and quarantined file counts and Bronze's row count."""
    return warehouse.ledger.read().selectExpr(
        "count_if(reason IS NULL) AS processed_file_count",
        "count(reason) AS quarantined_file_count",
        "max(processed_at) AS last_file_processed_at",
        f"{warehouse.bronze.read().count()}L AS bronze_rows",
    )


def get_layer_status(
    manifest: DataFrame,
    bronze: DataFrame,
    silver: DataFrame,
    threshold: Decimal = HIGH_VALUE_THRESHOLD,
) -> DataFrame:
    """Return one row with per-layer counts and the main KPIs, rounded half-even to two decimals."""
    metrics = union_by_name(
        [
            manifest.selectExpr(
                "count(*) AS processed_file_count",
                "max(processed_at) AS last_file_processed_at",
            ),
            bronze.selectExpr("count(*) AS bronze_rows"),
            silver.agg(*partial_kpi_aggregates(threshold), last_merge_time()),
        ]
    )
    return metrics.agg(
        *(F.max(name).alias(name) for name in metrics.columns)
    ).selectExpr(
        "processed_file_count",
        "last_file_processed_at",
        "bronze_rows",
        "records AS silver_rows",
        "latest_data_freshness",
        "double(bround(value, 2)) AS total_transaction_value",
        "double(bround(try_divide(value, records), 2)) AS avg_transaction_value",
        "high_values AS anomalous_high_value_count",
    )


def preview_transactions(silver: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return the first ``num_rows`` transactions, ordered by id."""
    preview = silver.select(
        KEY, "user_id", "amount", "transaction_time", "payment", "processed_time"
    )
    return preview.orderBy(KEY).limit(num_rows)
