"""Business metrics shared by the batch and streaming jobs."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.model import HIGH_VALUE_THRESHOLD, MONEY_TOTAL


def is_high_value(
    amount_col: str = "amount", threshold: Decimal = HIGH_VALUE_THRESHOLD
) -> Column:
    """Check whether ``amount_col`` is strictly above ``threshold``. Null amounts yield null."""
    return F.expr(f"{amount_col} > {Decimal(threshold):f}BD")


def null_to_zero(value: Column | str) -> Column:
    """Replace nulls in ``value`` with 0."""
    return F.coalesce(value, F.lit(0))


def sum_amounts(amount_col: Column | str) -> Column:
    """Return the exact sum of the non-null amounts, or 0 if there are none."""
    return null_to_zero(F.sum(amount_col)).cast(MONEY_TOTAL)


def partial_kpi_aggregates(threshold: Decimal = HIGH_VALUE_THRESHOLD) -> list[Column]:
    """Return the partial aggregates over ``amount`` used to derive the KPIs.

    They are exact, so results from several groups can be merged or retracted without drift.
    """
    return [
        F.count("*").alias("records"),
        F.sum("amount").alias("value"),
        F.count_if(is_high_value(threshold=threshold)).alias("high_values"),
    ]


def merge_kpi_aggregates() -> list[Column]:
    """Return aggregates that merge rows produced by ``partial_kpi_aggregates``."""
    return [
        F.sum("records").alias("records"),
        F.sum("value").cast(MONEY_TOTAL).alias("value"),
        F.sum("high_values").alias("high_values"),
    ]


def finalize_kpis() -> list[Column]:
    """Derive the published KPI columns from a row of ``partial_kpi_aggregates``."""
    total = F.when(F.col("records") > 0, F.col("value").cast("double"))
    return [
        F.col("records").alias("total_records_processed"),
        total.alias("total_transaction_value"),
        F.try_divide(total, F.col("records")).alias("avg_transaction_value"),
        F.col("high_values").alias("anomalous_high_value_count"),
    ]


def last_merge_time() -> Column:
    """Return the latest merge timestamp. This is processing time, not event time."""
    return F.max("processed_time").alias("latest_data_freshness")
