"""Explainable anomaly scores that do not depend on a fixed threshold.

Each transaction gets five component scores, measured in standard deviations from a baseline:

``amount``     deviation from the product median, or the global median for rarely sold products
``quantity``   deviation from the global median
``product``    rarity of the product relative to the average product
``time``       rarity of the hour of day or deviation in ingestion delay, whichever is greater
``customer``   deviation of the amount from the customer's other transactions

The overall score is their Euclidean norm. Values are ``asinh``-transformed, which is log-like but
supports zero and refunds. Scale is estimated from the interquartile range to be robust to outliers.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import null_to_zero
from tillhouse.functions.times import utc_hour
from tillhouse.model import KEY
from tillhouse.operators.skew import join_lookup, with_group_totals
from tillhouse.scratch import materialize

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349

# Without a floor, any deviation from a fixed list price would have an infinite z-score.
_MIN_SPREAD = 0.15

_MIN_PRODUCT_ROWS = 8

# Weight of the global prior, in transactions, when smoothing a customer's history.
_PRIOR_ROWS = 5


@dataclass(frozen=True)
class Baselines:
    """Baseline statistics for anomaly scoring.

    ``quartiles`` is keyed by feature. ``products`` holds each product's row count and
    ``asinh(amount)`` quartiles.
    """

    quartiles: dict[str, list[float]]
    rows_per_hour: list[int]
    products: DataFrame
    rows_per_product: float


def fit_baselines(silver: DataFrame) -> Baselines:
    """Compute baseline statistics in a single scan.

    Features are counted in bins of width 0.01, leaving at most a few thousand distinct values.
    The quartiles therefore need no sketch and are independent of the table's partitioning.
    """
    observations = _extract_features(silver).selectExpr(
        """stack(4, 'size', product_id, size, 'units', NULL, units, 'delay', NULL, delay,
                 'hour', NULL, double(hour)) AS (feature, product_id, value)"""
    )
    binned_df = observations.filter("value IS NOT NULL").withColumn(
        "value", F.round("value", 2)
    )
    counts = materialize(
        binned_df.groupBy("feature", "product_id", "value").count(), "feature-counts"
    )

    quartiles = F.percentile("value", [0.25, 0.5, 0.75], F.col("count"))
    hourly_counts = dict(
        counts.filter("feature = 'hour'").select("value", "count").collect()
    )
    product_stats = (
        counts.filter("product_id IS NOT NULL")
        .groupBy("product_id")
        .agg(F.sum("count").alias("product_rows"), quartiles.alias("product_size"))
    )
    return Baselines(
        quartiles=dict(counts.groupBy("feature").agg(quartiles).collect()),
        rows_per_hour=[hourly_counts.get(hour, 1) for hour in range(24)],
        products=product_stats,
        rows_per_product=product_stats.agg(F.avg("product_rows")).first()[0] or 1.0,
    )


def anomaly_scores(
    silver: DataFrame, baselines: Baselines | None = None, score_threshold: float = 5.0
) -> DataFrame:
    """Return each transaction's anomaly score, five component scores and top contributor.

    If ``baselines`` is omitted, it is fitted on ``silver``.
    """
    baselines = baselines or fit_baselines(silver)
    customer_aggregates = {
        "customer_rows": (F.sum, F.lit(1)),
        "customer_sum": (F.sum, F.col("size")),
        "customer_squares": (F.sum, F.col("size") ** 2),
    }
    features_df = with_group_totals(
        _extract_features(silver), ["user_id"], KEY, customer_aggregates
    )
    enriched_df = join_lookup(features_df, baselines.products, "product_id", KEY)

    scores = _feature_scores(baselines)
    score_columns = (
        null_to_zero(score).alias(f"{name}_score") for name, score in scores.items()
    )
    l2_norm = f"sqrt({' + '.join(f'pow({name}_score, 2)' for name in scores)})"
    score_structs = ", ".join(
        f"struct({name}_score AS score, '{name}' AS aspect)" for name in scores
    )
    return enriched_df.select(KEY, "user_id", "amount", *score_columns).selectExpr(
        "*",
        f"{l2_norm} AS anomaly_score",
        f"greatest({score_structs}).aspect AS main_reason",
        f"{l2_norm} > {score_threshold} AS is_unusual",
    )


def _extract_features(silver: DataFrame) -> DataFrame:
    return silver.selectExpr(
        KEY,
        "user_id",
        "product_id",
        "amount",
        "asinh(amount) AS size",
        "asinh(quantity) AS units",
        "asinh((unix_seconds(ingestion_time) - unix_seconds(transaction_time)) / 3600) AS delay",
        f"{utc_hour('transaction_time')} AS hour",
    )


def _feature_scores(baselines: Baselines) -> dict[str, Column]:
    size_quartiles, units_quartiles, delay_quartiles = (
        F.lit(baselines.quartiles.get(name)).cast("array<double>")
        for name in ("size", "units", "delay")
    )
    has_enough_rows = F.col("product_rows") >= _MIN_PRODUCT_ROWS
    size_baseline = F.when(has_enough_rows, F.col("product_size")).otherwise(
        size_quartiles
    )
    sales_count = F.when(
        F.col("product_id").isNotNull(), F.coalesce("product_rows", F.lit(1))
    )
    hour_rarity = _rarity_score(
        F.get(F.lit(baselines.rows_per_hour), "hour"), sum(baselines.rows_per_hour) / 24
    )
    return {
        "amount": _robust_z_score("size", size_baseline),
        "quantity": _robust_z_score("units", units_quartiles),
        "product": _rarity_score(sales_count, baselines.rows_per_product),
        "time": F.greatest(hour_rarity, _robust_z_score("delay", delay_quartiles)),
        "customer": _customer_z_score(size_quartiles),
    }


def _robust_scale(quartiles: Column) -> Column:
    return F.greatest((quartiles[2] - quartiles[0]) / _NORMAL_IQR, F.lit(_MIN_SPREAD))


def _robust_z_score(column: str, quartiles: Column) -> Column:
    return F.abs(F.col(column) - quartiles[1]) / _robust_scale(quartiles)


def _rarity_score(row_count: Column, expected_count: float) -> Column:
    """Return the z-score where a normal density is ``row_count / expected_count`` of its peak."""
    return F.sqrt(2 * F.greatest(F.log(expected_count / row_count), F.lit(0.0)))


def _customer_z_score(global_quartiles: Column) -> Column:
    """Return the leave-one-out z-score of the amount against the customer's smoothed history."""
    size = F.col("size")
    effective_count = F.col("customer_rows") - 1 + _PRIOR_ROWS
    prior_second_moment = (
        global_quartiles[1] ** 2 + _robust_scale(global_quartiles) ** 2
    )
    mean = (
        F.col("customer_sum") - size + _PRIOR_ROWS * global_quartiles[1]
    ) / effective_count
    variance = (
        F.col("customer_squares") - size**2 + _PRIOR_ROWS * prior_second_moment
    ) / effective_count - mean**2
    return F.abs(size - mean) / F.sqrt(F.greatest(variance, F.lit(_MIN_SPREAD**2)))
