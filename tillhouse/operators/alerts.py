"""Detection, alerting and threshold tuning for high-value transactions."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.measures import is_high_value, null_to_zero
from tillhouse.functions.times import utc_date
from tillhouse.model import (
    ANOMALY_SCHEMA,
    BATCH,
    HIGH_VALUE_THRESHOLD,
    KEY,
    MONEY,
    MONEY_TOTAL,
)
from tillhouse.operators.changes import build_change_feed
from tillhouse.operators.schema import union_by_name

# Maximum number of transaction ids listed in a warning.
MAX_LISTED_ANOMALIES = 100


def high_value_rows(
    silver: DataFrame, threshold: Decimal = HIGH_VALUE_THRESHOLD
) -> DataFrame:
    """Return the transactions whose amount is strictly above ``threshold``."""
    return silver.filter(is_high_value(threshold=threshold)).select(
        *ANOMALY_SCHEMA.names
    )


def high_value_warning(
    anomalies: DataFrame, count: int, threshold: Decimal = HIGH_VALUE_THRESHOLD
) -> DataFrame:
    """Build one warning row with the total ``count`` and the ids of the largest ``anomalies``.

    Returns no rows if ``anomalies`` is empty.
    """
    ranked = F.sort_array(F.collect_list(F.expr(f"struct(-amount, {KEY})")))
    return (
        anomalies.orderBy(F.desc("amount"), KEY)
        .limit(MAX_LISTED_ANOMALIES)
        .agg(F.array_join(ranked[KEY].cast("array<string>"), ",").alias("top_ids"))
        .filter("top_ids != ''")
        .select(
            F.lit("WARNING").alias("level"),
            F.lit("SECURITY_ALERT").alias("event_type"),
            F.lit(threshold).cast(MONEY).alias("threshold"),
            F.lit(count).cast("long").alias("anomaly_count"),
            "top_ids",
        )
    )


def alert_transitions(
    bronze: DataFrame, silver: DataFrame, threshold: Decimal = HIGH_VALUE_THRESHOLD
) -> DataFrame:
    """Return each batch's transactions that cross ``threshold`` up (raised) or down (cleared)."""
    was_high = is_high_value("old_amount", threshold).eqNullSafe(True)
    is_high = is_high_value("new_amount", threshold)
    state = F.when(is_high, "raised").otherwise("cleared")
    return (
        build_change_feed(bronze, silver, carry=["user_id"])
        .filter(was_high != is_high)
        .select(
            KEY,
            BATCH,
            state.alias("alert_state"),
            "user_id",
            "old_amount",
            "new_amount",
        )
    )


def top_products_per_day(
    silver: DataFrame, threshold: Decimal = HIGH_VALUE_THRESHOLD, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` products per UTC day by high-value count, then high-value amount."""
    is_high = is_high_value(threshold=threshold)
    rank_window = Window.partitionBy("event_day").orderBy(
        F.desc("high_value_count"), F.desc("high_value_amount"), "product_id"
    )
    return (
        silver.dropna(subset=["transaction_time", "product_id"])
        .groupBy(F.expr(utc_date("transaction_time")).alias("event_day"), "product_id")
        .agg(
            F.count("*").alias("transaction_count"),
            F.count_if(is_high).alias("high_value_count"),
            F.sum(F.when(is_high, F.col("amount"))).alias("high_value_amount"),
        )
        .filter("high_value_count > 0")
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select(
            "event_day",
            "place",
            "product_id",
            "transaction_count",
            "high_value_count",
            "high_value_amount",
        )
    )


def alerts_per_threshold(silver: DataFrame, max_threshold: int = 50) -> DataFrame:
    """Return the alert count, customer count and amount that each threshold would flag.

    Thresholds are the integers from 1 to ``max_threshold``. Each row or customer is counted once,
    under the highest threshold it exceeds. A cumulative sum in descending order then gives the
    totals for every threshold without duplicating rows per threshold.
    """
    bucket = F.expr(
        f"int(least(greatest(ceil(amount) - 1, 0), {max_threshold})) AS threshold"
    )
    totals = silver.groupBy(bucket).agg(
        F.count("*").alias("rows"), F.sum("amount").alias("money")
    )
    user_counts = (
        silver.filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(F.max("amount").alias("amount"))
        .groupBy(bucket)
        .agg(F.count("*").alias("users"))
    )
    threshold_range = silver.sparkSession.range(1, max_threshold + 1, numPartitions=1)
    thresholds = threshold_range.selectExpr("int(id) AS threshold")
    # An unpartitioned window is safe here: there are at most three rows per threshold.
    desc_window = Window.orderBy(F.desc("threshold"))
    full_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    alert_count = null_to_zero(F.sum("rows").over(desc_window))
    return (
        union_by_name([totals, user_counts, thresholds])
        .select(
            "threshold",
            alert_count.alias("alert_count"),
            null_to_zero(F.sum("users").over(desc_window)).alias("alert_users"),
            null_to_zero(F.sum("money").over(desc_window))
            .cast(MONEY_TOTAL)
            .alias("alert_amount"),
            (alert_count / F.sum("rows").over(full_window)).alias("alert_share"),
        )
        .filter("threshold > 0")
        .distinct()
    )
