"""Exact distribution comparisons and percentiles, without moving a batch into a single partition.

Rows are first counted per distinct value; a block-wise prefix sum then ranks the values.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import is_high_value, null_to_zero
from tillhouse.functions.times import SECONDS_PER_DAY, event_time
from tillhouse.model import BATCH, HIGH_VALUE_THRESHOLD, UNITS_PER_AMOUNT
from tillhouse.operators.cleanse import valid_rows
from tillhouse.operators.running import choose_block_bits, with_prefix_sums
from tillhouse.scratch import materialize


def _count_where(condition: Column) -> Column:
    return null_to_zero(F.sum(F.when(condition, F.col("n"))))


def amount_drift(
    bronze: DataFrame, silver: DataFrame, threshold: Decimal = HIGH_VALUE_THRESHOLD
) -> DataFrame:
    """Compute the Kolmogorov-Smirnov ``distance`` of each batch's valid prices from Silver amounts.

    A batch's empirical CDF only increases at its own prices, so the distance peaks at or just below
    one of them. Silver's CDF is looked up at those points instead of being replicated per batch.
    """
    amounts = valid_rows(bronze).selectExpr(BATCH, "price AS amount")
    counts = materialize(
        amounts.unionByName(silver.select("amount"), allowMissingColumns=True)
        .groupBy(BATCH, "amount")
        .agg(F.count("*").alias("n"))
        .withColumn("units", (F.col("amount") * UNITS_PER_AMOUNT).cast("long")),
        "amount-counts",
    )
    is_silver = F.col(BATCH).isNull()
    (silver_total,) = counts.agg(_count_where(is_silver)).first()
    silver_counts = counts.groupBy("units").agg(_count_where(is_silver).alias("stored"))
    bronze_counts = counts.filter(~is_silver)
    batch_stats = bronze_counts.groupBy(BATCH).agg(
        F.sum("n").alias("valid_rows"),
        (_count_where(is_high_value(threshold=threshold)) / F.sum("n")).alias(
            "high_value_share"
        ),
    )

    def cdf_difference(batch_rank: str, silver_rank: str) -> Column:
        return F.expr(
            f"abs(({batch_rank}) / valid_rows - try_divide({silver_rank}, {silver_total}))"
        )

    distance = F.greatest(
        cdf_difference("n_before", "stored_before"),
        cdf_difference("n_before + n", "stored_before + stored"),
    )
    block_bits = choose_block_bits(counts, "units")
    return (
        with_prefix_sums(bronze_counts, [BATCH], "units", ["n"], block_bits)
        .join(
            with_prefix_sums(silver_counts, [], "units", ["stored"], block_bits),
            "units",
        )
        .join(batch_stats, BATCH)
        .groupBy(BATCH, "valid_rows", "high_value_share")
        .agg(F.max(distance).alias("distance"))
        .select(BATCH, "valid_rows", "distance", "high_value_share")
    )


def arrival_delays(
    bronze: DataFrame,
    late_after_seconds: int = SECONDS_PER_DAY,
    percentiles: Sequence[int] = (50, 99),
) -> DataFrame:
    """Summarize event-to-ingestion delay per batch in whole seconds, with exact percentiles."""
    event_timestamp = F.expr(event_time("transactional_date"))
    delay_seconds = F.unix_seconds("ingestion_time") - F.unix_seconds(event_timestamp)
    per_delay = bronze.groupBy(BATCH, delay_seconds.alias("delay")).agg(
        F.count("*").alias("n")
    )
    counts = materialize(per_delay, "delay-counts")
    delay = F.col("delay")
    batch_stats = counts.groupBy(BATCH).agg(
        _count_where(delay.isNull()).alias("undated_rows"),
        _count_where(delay.isNotNull()).alias("dated_rows"),
        _count_where(delay < 0).alias("future_rows"),
        _count_where(delay > late_after_seconds).alias("late_rows"),
        F.max(delay).alias("max_delay"),
    )
    scaled_rank = (F.col("n_before") + F.col("n")) * 100
    percentile_exprs = {
        f"p{percentile}_delay": F.when(
            scaled_rank >= F.col("dated_rows") * percentile, delay
        )
        for percentile in percentiles
    }
    block_bits = choose_block_bits(counts, "delay")
    batch_percentiles = (
        with_prefix_sums(
            counts.filter(delay.isNotNull()), [BATCH], "delay", ["n"], block_bits
        )
        .join(batch_stats, BATCH)
        .groupBy(BATCH)
        .agg(*(F.min(expr).alias(name) for name, expr in percentile_exprs.items()))
    )
    return batch_stats.join(batch_percentiles, BATCH, "left").select(
        BATCH,
        "undated_rows",
        "dated_rows",
        "future_rows",
        "late_rows",
        *percentile_exprs,
        "max_delay",
    )
