"""Fixed-size sketches that approximate metrics whose exact values would need a full shuffle."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.names import literal, named, quoted
from tillhouse.model import BATCH, KEY, MONEY, UNITS_PER_AMOUNT
from tillhouse.operators.cleanse import is_valid
from tillhouse.scratch import materialize
from tillhouse.session import get_shuffle_partitions

# 2**14 registers give a standard error of 0.8% in about 8 kB.
_HLL_REGISTER_BITS = 14

# Limits the rank error of an estimated percentile to about 0.02% of the rows.
_KLL_SIZE = 16_384

_MERGE_BUCKETS = 1024

# Spark's limit on the number of items tracked by a frequent-items sketch.
_MAX_TRACKED = 1_000_000


class MergeableAggregate(NamedTuple):
    """SQL to build and merge partial aggregates. In ``merge``, ``{}`` is the partial result."""

    build: str
    merge: str


def distinct_sketch(expr: str) -> MergeableAggregate:
    """Build a HyperLogLog aggregate over the non-null values of a SQL expression."""
    # Hash first to support all data types, and empty strings, which the sketch would ignore.
    hashed = f"CASE WHEN {expr} IS NOT NULL THEN xxhash64({expr}) END"
    return MergeableAggregate(
        f"hll_sketch_agg({hashed}, {_HLL_REGISTER_BITS})", "hll_union_agg({})"
    )


def non_null_count(expr: str) -> MergeableAggregate:
    """Build an aggregate that counts the non-null values of a SQL expression."""
    return MergeableAggregate(f"count({expr})", "coalesce(sum({}), 0)")


def aggregate_in_two_stages(
    df: DataFrame,
    group_keys: Sequence[str],
    aggregates: Mapping[str, MergeableAggregate],
) -> DataFrame:
    """Aggregate like ``groupBy(*group_keys).agg``, but merge partial results in two stages.

    Each scan task emits one sketch per group, so a million tasks would send about 100 GB to a
    single reducer. With two stages, no task merges more than about a thousand sketches per group.
    """
    bucketed_df = df.withColumn("_merge_lane", F.spark_partition_id() % _MERGE_BUCKETS)
    partial_exprs = (
        F.expr(f"{agg.build} AS {name}") for name, agg in aggregates.items()
    )
    merge_exprs = (
        F.expr(f"{agg.merge.format(name)} AS {name}")
        for name, agg in aggregates.items()
    )
    return (
        bucketed_df.groupBy(*group_keys, "_merge_lane")
        .agg(*partial_exprs)
        .groupBy(*group_keys)
        .agg(*merge_exprs)
    )


def estimate_distinct_counts(df: DataFrame) -> DataFrame:
    """Compute each column's non-null count and approximate distinct count in a single scan."""
    aggregates, estimates = {}, []
    for i, name in enumerate(df.columns):
        aggregates[f"values_{i}"] = non_null_count(quoted(name))
        aggregates[f"sketch_{i}"] = distinct_sketch(quoted(name))
        estimates.append(
            f"{literal(name)}, values_{i}, hll_sketch_estimate(sketch_{i})"
        )
    stack_sql = f"stack({len(estimates)}, {', '.join(estimates)})"
    return aggregate_in_two_stages(df, [], aggregates).selectExpr(
        f"{stack_sql} AS (column_name, value_count, approx_distinct)"
    )


def amount_percentiles(
    silver: DataFrame, group_key: str, percentiles: Sequence[int] = (50, 90, 95, 99)
) -> DataFrame:
    """Estimate amount percentiles per group. Each estimate is an actual amount from the group."""
    # Amounts scaled to their smallest unit fit in a bigint, so the sketch loses no precision.
    amount_sketch = MergeableAggregate(
        f"kll_sketch_agg_bigint(bigint(amount * {UNITS_PER_AMOUNT}), {_KLL_SIZE})",
        f"kll_merge_agg_bigint({{}}, {_KLL_SIZE})",
    )
    quantiles_sql = ", ".join(
        f"{p}, kll_sketch_get_quantile_bigint(units, {p / 100}D)" for p in percentiles
    )
    amount = F.col("estimate").cast("decimal(18)") / UNITS_PER_AMOUNT
    return (
        aggregate_in_two_stages(
            silver,
            [group_key],
            {"row_count": non_null_count("amount"), "units": amount_sketch},
        )
        .selectExpr(
            "*", f"stack({len(percentiles)}, {quantiles_sql}) AS (percentile, estimate)"
        )
        .select(
            group_key,
            "percentile",
            "row_count",
            amount.cast(MONEY).alias("approx_amount"),
        )
    )


def batch_sketches(bronze: DataFrame) -> DataFrame:
    """Count valid rows per batch and build mergeable sketches of their ids and customers."""
    masked_columns = {
        name: F.when(is_valid(), F.col(name)) for name in (KEY, "customer_id")
    }
    aggregates = {
        "valid_rows": non_null_count(KEY),
        "transactions": distinct_sketch(KEY),
        "customers": distinct_sketch("customer_id"),
    }
    return aggregate_in_two_stages(
        bronze.withColumns(masked_columns), [BATCH], aggregates
    )


def cumulative_counts(sketches: DataFrame) -> DataFrame:
    """Compute cumulative row, transaction and customer counts from ``batch_sketches`` output."""
    cumulative_window = Window.orderBy(BATCH)
    return sketches.select(
        BATCH,
        F.sum("valid_rows").over(cumulative_window).alias("rows_to_date"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name).over(cumulative_window)).alias(
                f"approx_{name}"
            )
            for name in ("transactions", "customers")
        ),
    )


def hot_keys(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.0025
) -> DataFrame:
    """Find each column's values that occur in at least ``min_share`` of rows, with their counts.

    A frequent-items sketch yields at most ``2 / min_share`` candidates per column with no false
    negatives. A second scan counts only those, so the long tail of rare values is never shuffled.
    """
    string_df = df.select(*(named(name).cast("string") for name in columns))
    unpivoted_df = string_df.unpivot(
        [], list(map(named, columns)), "column_name", "key_value"
    )

    # This sketch size bounds the count error to a third of a hot key's row count.
    max_tracked = round(8 / min_share)
    max_candidates = round(2 / min_share)
    top_k_sketch = MergeableAggregate(
        f"approx_top_k_accumulate(key_value, {max_tracked})",
        f"approx_top_k_combine({{}}, {max_tracked})",
    )
    candidates = aggregate_in_two_stages(
        unpivoted_df, ["column_name"], {"frequent": top_k_sketch}
    ).selectExpr(
        "column_name",
        f"explode(approx_top_k_estimate(frequent, {max_candidates}).item) AS key_value",
        "true AS is_candidate",
    )
    total_rows = F.sum("approx_rows").over(Window.partitionBy("column_name"))
    return (
        unpivoted_df.join(
            F.broadcast(materialize(candidates, "hot-keys")),
            unpivoted_df.columns,
            "left",
        )
        .groupBy(
            "column_name",
            F.expr("CASE WHEN is_candidate THEN key_value END AS key_value"),
        )
        .agg(F.count("*").alias("approx_rows"))
        .withColumn("is_hot", F.col("approx_rows") >= total_rows * min_share)
        .filter("is_hot AND key_value IS NOT NULL")
        .drop("is_hot")
    )


def count_rows_and_find_hot_keys(df: DataFrame, key: str) -> tuple[int, list]:
    """Return the row count and the keys whose rows exceed 25% of an average shuffle partition.

    Both come from a single scan of the key column. Keys near the threshold may also be returned;
    null never is.
    """
    max_hot_keys = 4 * get_shuffle_partitions(df.sparkSession)
    max_tracked = min(8 * max_hot_keys, _MAX_TRACKED)
    top_k_sketch = MergeableAggregate(
        f"approx_top_k_accumulate({quoted(key)}, {max_tracked})",
        f"approx_top_k_combine({{}}, {max_tracked})",
    )
    aggregates = {
        "all_rows": MergeableAggregate("count(*)", "sum({})"),
        "frequent": top_k_sketch,
    }
    # Group by a constant: Spark fails to merge these sketches globally if any partition is empty.
    single_group_df = df.select(key, F.lit(0).alias("_group"))
    summary = aggregate_in_two_stages(
        single_group_df, ["_group"], aggregates
    ).selectExpr(
        "all_rows", f"approx_top_k_estimate(frequent, {min(max_hot_keys, max_tracked)})"
    )
    row_count, candidates = summary.first() or (0, [])
    skewed_keys = (
        value for value, count in candidates if count * max_hot_keys > row_count
    )
    return row_count, [value for value in skewed_keys if value is not None]
