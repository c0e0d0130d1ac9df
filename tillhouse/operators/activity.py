"""Compute a customer's recent activity at the time of each high-value transaction.

Sliding window aggregates are computed as the difference of two running sums, which is linear in
the row count regardless of window size. Most customers fit in a single window partition. Hot keys
that would overload a task, such as the walk-in account, are split into time blocks.
"""

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.measures import is_high_value, null_to_zero
from tillhouse.model import HIGH_VALUE_THRESHOLD, KEY, MONEY_TOTAL
from tillhouse.operators.running import with_prefix_sums
from tillhouse.operators.schema import union_by_name
from tillhouse.operators.skew import broadcast_if_small
from tillhouse.scratch import materialize

_MEASURES = ("prior_count", "prior_amount", "prior_high_value_count")

# Blocks of about a minute, giving under half a million blocks per customer per year.
_TIME_BLOCKS = (26,)


def with_recent_activity(
    silver: DataFrame,
    threshold: Decimal = HIGH_VALUE_THRESHOLD,
    lookback: timedelta = timedelta(hours=24),
    busy_above: int = 50_000,
) -> DataFrame:
    """Return each high-value transaction with its customer's activity in the ``lookback`` window.

    The window includes its start and excludes the transaction's own timestamp. Customers with more
    than ``busy_above`` rows are split across tasks to handle skew; this does not affect the result.
    """
    span_us = lookback // timedelta(microseconds=1)
    is_high = is_high_value(threshold=threshold)
    df = silver.select(
        KEY, "user_id", "amount", F.unix_micros("transaction_time").alias("at")
    )
    has_user_and_time = F.col("user_id").isNotNull() & F.col("at").isNotNull()
    events = df.filter(has_user_and_time)

    hot_keys = (
        events.groupBy("user_id")
        .count()
        .filter(F.col("count") > busy_above)
        .select("user_id")
    )
    hot_keys = materialize(hot_keys, "busy-customers")
    if hot_key_count := hot_keys.count():
        hot_keys = broadcast_if_small(hot_keys, hot_key_count)
        activity_dfs = [
            _activity_by_window(
                events.join(hot_keys, "user_id", "left_anti"), threshold, span_us
            ),
            _activity_by_prefix_sums(
                events.join(hot_keys, "user_id", "left_semi"), threshold, span_us
            ),
        ]
    else:
        activity_dfs = [_activity_by_window(events, threshold, span_us)]

    return (
        union_by_name([*activity_dfs, df.filter(is_high & ~has_user_and_time)])
        .select(
            KEY,
            "user_id",
            "amount",
            *(null_to_zero(name).alias(name) for name in _MEASURES),
        )
        .withColumn("prior_amount", F.col("prior_amount").cast(MONEY_TOTAL))
    )


def _measure_columns(threshold: Decimal) -> dict[str, Column]:
    values = (F.lit(1), F.col("amount"), is_high_value(threshold=threshold).cast("int"))
    return dict(zip(_MEASURES, values, strict=True))


def _activity_by_window(df: DataFrame, threshold: Decimal, span_us: int) -> DataFrame:
    user_window = Window.partitionBy("user_id").orderBy("at")
    before_current = user_window.rangeBetween(Window.unboundedPreceding, -1)
    before_lookback = user_window.rangeBetween(Window.unboundedPreceding, -span_us - 1)
    activity = {
        name: F.sum(value).over(before_current)
        - null_to_zero(F.sum(value).over(before_lookback))
        for name, value in _measure_columns(threshold).items()
    }
    return df.withColumns(activity).filter(is_high_value(threshold=threshold))


def _activity_by_prefix_sums(
    df: DataFrame, threshold: Decimal, span_us: int
) -> DataFrame:
    # A row enters the window just after its timestamp and leaves just after the lookback elapses.
    bounds = df.selectExpr(
        "user_id", "amount", f"stack(2, at, 1, at + {span_us}, -1) AS (at, sign)"
    )
    signed = {
        name: value * F.col("sign")
        for name, value in _measure_columns(threshold).items()
    }
    deltas = bounds.groupBy("user_id", "at").agg(
        *(F.sum(signed[n]).alias(n) for n in _MEASURES)
    )
    totals = with_prefix_sums(
        deltas, ["user_id"], "at", _MEASURES, _TIME_BLOCKS
    ).selectExpr("user_id", "at", *(f"{name}_before AS {name}" for name in _MEASURES))
    return df.filter(is_high_value(threshold=threshold)).join(totals, ["user_id", "at"])
