"""Gold KPIs and their breakdowns. Partial aggregation before each shuffle avoids data skew."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.measures import (
    merge_kpi_aggregates,
    last_merge_time,
    is_high_value,
    partial_kpi_aggregates,
    sum_amounts,
    null_to_zero,
    finalize_kpis,
)
from tillhouse.functions.times import utc_date
from tillhouse.model import BATCH, GOLD_SCHEMA, HIGH_VALUE_THRESHOLD, KEY, MONEY_TOTAL
from tillhouse.operators.changes import build_change_feed
from tillhouse.operators.schema import union_by_name


def _with_event_day(silver: DataFrame) -> DataFrame:
    return silver.withColumn("event_day", F.expr(utc_date("transaction_time")))


def gold_kpis(
    silver: DataFrame, threshold: Decimal = HIGH_VALUE_THRESHOLD
) -> DataFrame:
    """Compute count, freshness, total, mean and high-value count per flag (batch or streaming)."""
    per_flag = silver.groupBy("processed_flag").agg(
        *partial_kpi_aggregates(threshold), last_merge_time()
    )
    kpis = per_flag.select("processed_flag", "latest_data_freshness", *finalize_kpis())
    return kpis.select(*GOLD_SCHEMA.names)


def hourly_kpis(
    silver: DataFrame, threshold: Decimal = HIGH_VALUE_THRESHOLD
) -> DataFrame:
    """Compute KPIs per UTC hour of event time (batch or streaming), excluding null event times."""
    return (
        silver.groupBy(F.window("transaction_time", "1 hour"))
        .agg(*partial_kpi_aggregates(threshold))
        .select(F.col("window.start").alias("hour_start"), *finalize_kpis())
    )


def day_and_payment_kpis(
    silver: DataFrame, threshold: Decimal = HIGH_VALUE_THRESHOLD
) -> DataFrame:
    """Roll up KPIs by event day and payment method, by day and overall, labelled by ``level``."""
    level = F.expr("decode(grouping_id(), 0, 'day_payment', 1, 'day', 'all')")
    # Pre-aggregate so the rollup does not replicate every transaction once per level.
    return (
        _with_event_day(silver)
        .groupBy("event_day", "payment")
        .agg(*partial_kpi_aggregates(threshold))
        .rollup("event_day", "payment")
        .agg(level.alias("level"), *merge_kpi_aggregates())
        .select("level", "event_day", "payment", *finalize_kpis())
    )


def kpis_per_customer(
    silver: DataFrame, threshold: Decimal = HIGH_VALUE_THRESHOLD
) -> DataFrame:
    """Compute each customer's KPIs and largest transaction, breaking ties by lowest id."""
    largest = F.min(F.struct((-F.col("amount")).alias("negated"), KEY)).alias("largest")
    return (
        silver.groupBy("user_id")
        .agg(*partial_kpi_aggregates(threshold), last_merge_time(), largest)
        .select(
            "user_id",
            *finalize_kpis(),
            "latest_data_freshness",
            F.col(f"largest.{KEY}").alias("largest_transaction_id"),
            (-F.col("largest.negated")).alias("largest_amount"),
        )
    )


def compute_kpi_deltas(
    changes: DataFrame, group_col: str, threshold: Decimal = HIGH_VALUE_THRESHOLD
) -> DataFrame:
    """Return signed KPI deltas that add each ``new_amount`` and retract each ``old_amount``.

    Their grouping keys are read from ``new_<group_col>`` and ``old_<group_col>`` respectively.
    """
    unpivoted = changes.selectExpr(
        f"stack(2, new_{group_col}, new_amount, 1L, old_{group_col}, old_amount, -1L) "
        f"AS ({group_col}, amount, records)"
    )
    return unpivoted.filter("amount IS NOT NULL").select(
        group_col,
        "records",
        F.expr("if(records > 0, amount, -amount)").cast(MONEY_TOTAL).alias("value"),
        (is_high_value(threshold=threshold).cast("int") * F.col("records")).alias(
            "high_values"
        ),
    )


def kpis_after_each_batch(
    bronze: DataFrame, silver: DataFrame, threshold: Decimal = HIGH_VALUE_THRESHOLD
) -> DataFrame:
    """Compute the KPIs that ``silver`` would have after merging each batch of ``bronze``.

    Per-batch deltas are accumulated onto the current totals, so no snapshots are rebuilt.
    """
    change_feed = build_change_feed(bronze, silver).selectExpr(
        "*", f"{BATCH} AS new_{BATCH}", f"{BATCH} AS old_{BATCH}"
    )
    baseline_totals = silver.agg(*partial_kpi_aggregates(threshold))
    deltas = union_by_name(
        [
            compute_kpi_deltas(change_feed, BATCH, threshold),
            bronze.select(BATCH),
            baseline_totals,
        ]
    )
    # The window holds one row per batch; the baseline totals have a null batch and sort first.
    cumulative_window = Window.orderBy(F.asc_nulls_first(BATCH))
    return (
        deltas.groupBy(BATCH)
        .agg(*merge_kpi_aggregates())
        .withColumns(
            {
                name: F.sum(name).over(cumulative_window)
                for name in ("records", "value", "high_values")
            }
        )
        .filter(F.col(BATCH).isNotNull())
        .select(BATCH, *finalize_kpis())
    )


def daily_totals(silver: DataFrame) -> DataFrame:
    """Return the row count and total amount per UTC event day; null days form their own group."""
    return (
        _with_event_day(silver)
        .groupBy("event_day")
        .agg(
            F.count("*").alias("row_count"), sum_amounts("amount").alias("total_amount")
        )
    )


def find_changed_days(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the days on which two ``daily_totals`` results differ; missing days count as zero."""
    combined = union_by_name(
        totals.selectExpr(
            "event_day", f"row_count AS {side}_count", f"total_amount AS {side}_amount"
        )
        for side, totals in (("old", old), ("new", new))
    )
    return (
        combined.groupBy("event_day")
        .agg(
            *(
                null_to_zero(F.sum(name)).alias(name)
                for name in ("old_count", "new_count")
            ),
            *(sum_amounts(name).alias(name) for name in ("old_amount", "new_amount")),
        )
        .filter("old_count != new_count OR old_amount != new_amount")
    )
