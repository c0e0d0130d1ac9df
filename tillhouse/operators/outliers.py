"""Compute outlier-robust amount limits with one-sided sigma clipping.

Clipping repeatedly removes values more than a given number of standard deviations above the mean.
Only the upper tail is removed, so each group needs just its count, sum, sum of squares and largest
distinct amounts. Spark computes these, and a Python helper runs the clipping on them in exact
integer arithmetic. If clipping exhausts a group's fetched tail, its remaining amounts go through
another pass.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType

from tillhouse.model import UNITS_PER_AMOUNT, make_schema
from tillhouse.operators.schema import union_by_name
from tillhouse.scratch import materialize
from tillhouse.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Squares of 18-digit amounts would overflow a decimal sum, so amounts are split at this base.
_SPLIT = 10**9

# Per-group state after a pass. ``resume_at_most`` is null once the group has converged.
_STATE_SCHEMA = make_schema(
    grp=StringType(),
    amount_limit=DoubleType(),
    mean_amount=DoubleType(),
    kept_rows=LongType(),
    all_rows=LongType(),
    rounds=IntegerType(),
    resume_at_most=LongType(),
)


def compute_sigma_clipped_limits(
    silver: DataFrame, group_col: str, sigmas: int = 3, tail_size: int = 1000
) -> DataFrame:
    """Return the converged limit and mean for each non-null value of string column ``group_col``.

    ``tail_size`` is the number of distinct amounts fetched per group in each pass. It affects the
    number of passes, never the result.
    """
    counts = (
        silver.where(F.col(group_col).isNotNull())
        .selectExpr(
            f"{group_col} AS grp", f"bigint(amount * {UNITS_PER_AMOUNT}) AS units"
        )
        .groupBy("grp", "units")
        .agg(F.count("*").alias("n"), F.expr("0L AS all_rows"), F.expr("0 AS rounds"))
    )
    clip = partial(_clip_groups, sigmas)
    converged = []
    while True:
        state = materialize(
            _summarize(counts, tail_size).mapInArrow(clip, _STATE_SCHEMA), "limits"
        )
        converged.append(state.where("resume_at_most IS NULL"))
        unconverged = state.where("resume_at_most IS NOT NULL")
        if unconverged.isEmpty():
            break
        unconverged_counts = counts.select("grp", "units", "n").join(unconverged, "grp")
        remaining = unconverged_counts.where("units <= resume_at_most").select(
            *counts.columns
        )
        counts = materialize(remaining, "remaining-amounts")
    return union_by_name(converged).selectExpr(
        f"grp AS {group_col}",
        "amount_limit",
        "mean_amount",
        "kept_rows",
        "all_rows - kept_rows AS outlier_rows",
        "rounds",
    )


def _summarize(counts: DataFrame, tail_size: int) -> DataFrame:
    sums = (
        counts.selectExpr(
            "*", f"units DIV {_SPLIT} AS high", f"units % {_SPLIT} AS low"
        )
        .withColumn("weight", F.col("n").cast("decimal(17)"))
        .groupBy("grp", "all_rows", "rounds")
        .agg(
            F.expr("sum(n) AS kept_rows"),
            F.expr("sum(weight * units) AS total"),
            F.expr("sum(weight * (high * high)) AS high_squares"),
            F.expr("sum(weight * (high * low)) AS cross_products"),
            F.expr("sum(weight * (low * low)) AS low_squares"),
        )
    )
    # Spark pushes rank limits of up to 1,000 below the shuffle, so no task receives a whole group.
    descending_rank = F.row_number().over(
        Window.partitionBy("grp").orderBy(F.desc("units"))
    )
    tails = (
        counts.withColumn("place", descending_rank)
        .where(F.col("place") <= tail_size)
        .groupBy("grp")
        .agg(F.sort_array(F.collect_list(F.array("units", "n"))).alias("tail"))
    )
    return sums.join(tails, "grp")


def _clip_groups(
    sigmas: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = zip(batch.drop_columns("tail").to_pylist(), batch["tail"], strict=True)
        states = [_clip(group, tail.as_py(), sigmas) for group, tail in groups]
        yield pa.RecordBatch.from_pylist(states, to_arrow_schema(_STATE_SCHEMA))


def _clip(group: dict, tail: list[list[int]], sigmas: int) -> dict:
    """Clip one group until it converges or exhausts its ascending ``tail`` of (amount, count)."""
    count = group["kept_rows"]
    total = int(group["total"])
    iterations = 0
    sum_squares = (
        int(group["high_squares"]) * _SPLIT**2
        + int(group["cross_products"]) * 2 * _SPLIT
        + int(group["low_squares"])
    )
    while tail:
        # The limit is (total + sqrt(scaled_variance)) / count; isqrt keeps the comparison exact.
        scaled_variance = Fraction(
            sigmas**2 * count * (count * sum_squares - total**2), max(count - 1, 1)
        )
        upper_bound = (total + math.isqrt(int(scaled_variance))) // count
        if tail[-1][0] <= upper_bound:
            break
        iterations += 1
        while tail and tail[-1][0] > upper_bound:
            units, n = tail.pop()
            count = count - n
            total = total - n * units
            sum_squares = sum_squares - n * units**2
    return {
        "grp": group["grp"],
        "amount_limit": (total + math.sqrt(scaled_variance))
        / (count * UNITS_PER_AMOUNT),
        "mean_amount": total / (count * UNITS_PER_AMOUNT),
        "kept_rows": count,
        "all_rows": max(group["all_rows"], group["kept_rows"]),
        "rounds": group["rounds"] + iterations,
        "resume_at_most": None if tail else upper_bound,
    }
