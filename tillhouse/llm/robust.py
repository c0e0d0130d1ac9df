"""Minimum covariance determinant (MCD) estimation for many groups at once, in pure Spark SQL.

The estimate is the mean and covariance of the most concentrated half of a group (its support), so
it tolerates up to 50% outliers. It is fitted with the concentration steps of Rousseeuw and Van
Driessen, "A Fast Algorithm for the Minimum Covariance Determinant Estimator" (1999), from two
deterministic initial estimates. As in Boudt et al.'s regularized version (2020), a fixed diagonal
is added, because many statistics are exactly zero for most clean documents.

To avoid sorting a group, sums are aggregated into narrow distance bins. The bins nearest to the
centre form the support, with the boundary bin weighted proportionally.
"""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.skew import join_lookup
from tillhouse.scratch import materialize

MAX_STEPS = 20

# At 0.5 KB per estimate, and two estimates per group while fitting, this caps a broadcast at 50 MB.
_MAX_BROADCAST_GROUPS = 50_000
# Each bin spans a 2% increase in squared distance.
_BINS_PER_LOG_UNIT = 50
# Fitting has converged when a step reduces no determinant by more than this fraction.
_CONVERGENCE_TOLERANCE = 0.01


def chi_square_tail(value: float, dof: int) -> float:
    """Return the probability that a chi-square variable exceeds a positive ``value``."""
    half, is_odd = value / 2, dof % 2
    orders = (term + is_odd / 2 for term in range(dof // 2))
    series = sum(
        math.exp(n * math.log(half) - half - math.lgamma(n + 1)) for n in orders
    )
    return series + is_odd * math.erfc(math.sqrt(half))


def chi_square_cutoff(tail_prob: float, dof: int) -> float:
    """Return the chi-square critical value for the upper-tail probability ``tail_prob``."""
    low, high = 0.0, 2000.0 + 10 * dof
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_tail(middle, dof) > tail_prob
            else (low, middle)
        )
    return high


def fit_estimates(
    points: DataFrame,
    min_stddevs: Sequence[float],
    min_points: int,
    max_steps: int = MAX_STEPS,
) -> DataFrame:
    """Fit an ``estimate`` for each group with at least ``min_points`` rows.

    ``points`` must have a non-null ``group`` and a ``vector``. ``min_stddevs`` gives the minimum
    standard deviation for each dimension.
    """
    points = materialize(points.select("group", "vector"), "points")
    estimates = materialize(
        _initialize_estimates(points, min_stddevs, min_points), "estimates"
    )
    for _ in range(max_steps):
        estimates = materialize(
            _run_concentration_step(points, estimates, min_stddevs), "estimates"
        )
        if estimates.filter(F.col("gain") > _CONVERGENCE_TOLERANCE).isEmpty():
            break
    return estimates.select("group", F.array_min("estimates").alias("estimate"))


def join_estimates(df: DataFrame, estimates: DataFrame, salt_col: str) -> DataFrame:
    """Join ``df`` to ``estimates`` on the first column of ``estimates``, handling skewed groups."""
    return join_lookup(
        df, estimates, estimates.columns[0], salt_col, _MAX_BROADCAST_GROUPS
    )


def squared_mahalanobis_distance(n_dims: int) -> Column:
    """Return the squared Mahalanobis distance of ``vector`` under ``estimate``."""
    deltas = [f"(vector[{i}] - estimate.centre[{i}])" for i in range(n_dims)]
    terms = (
        f"{1 + (i != j)} * {deltas[i]} * {deltas[j]} * estimate.precision[{i * n_dims + j}]"
        for i, j in combinations_with_replacement(range(n_dims), 2)
    )
    return F.abs(F.expr(" + ".join(terms)))


def _initialize_estimates(
    points: DataFrame, min_stddevs: Sequence[float], min_points: int
) -> DataFrame:
    """Initialize estimates at each group's median and mean, both scaled by ``min_stddevs``."""
    dims = range(len(min_stddevs))
    precision = F.lit([(i == j) / min_stddevs[i] ** 2 for i, j in product(dims, dims)])

    def build_estimate(centre_template: str) -> Column:
        centre = F.array(
            *(F.expr(centre_template.format(f"vector[{i}]")) for i in dims)
        )
        return F.struct(
            F.lit(math.inf).alias("log_determinant"),
            centre.alias("centre"),
            precision.alias("precision"),
        )

    estimates = F.array(
        build_estimate("median(round({}, 3))"), build_estimate("avg({})")
    ).alias("estimates")
    group_stats = points.groupBy("group").agg(F.count("*").alias("size"), estimates)
    return group_stats.filter(F.col("size") >= min_points).drop("size")


def _run_concentration_step(
    points: DataFrame, estimates: DataFrame, min_stddevs: Sequence[float]
) -> DataFrame:
    """Refit each estimate to the nearest half of its group's points.

    ``gain`` is the largest decrease in log determinant among the group's estimates.
    """
    dims = range(len(min_stddevs))
    moments = {f"m{i}": f"vector[{i}]" for i in dims} | {
        f"m{i}_{j}": f"vector[{i}] * vector[{j}]"
        for i, j in combinations_with_replacement(dims, 2)
    }
    distance_bin = F.floor(
        F.log(squared_mahalanobis_distance(len(min_stddevs)) + 1e-9)
        * _BINS_PER_LOG_UNIT
    )
    bin_totals = (
        join_estimates(points, estimates.select("group", "estimates"), "vector")
        .select("group", "vector", F.posexplode("estimates").alias("start", "estimate"))
        .groupBy("group", "start", distance_bin.alias("band"))
        .agg(
            F.count("*").alias("n"),
            F.min("estimate.log_determinant").alias("before"),
            *(F.expr(f"sum({expr}) AS {name}") for name, expr in moments.items()),
        )
    )
    estimate_window = Window.partitionBy("group", "start")
    n_closer = F.sum("n").over(estimate_window.orderBy("band")) - F.col("n")
    n_needed = F.floor(F.sum("n").over(estimate_window) / 2) + 1 - n_closer
    support_moments = (
        bin_totals.repartition("group")
        .withColumn("weight", F.least(F.lit(1.0), n_needed / F.col("n")))
        .filter("weight > 0")
        .groupBy("group", "start")
        .agg(
            F.min("before").alias("before"),
            *(
                F.expr(f"sum(weight * {name}) / sum(weight * n) AS {name}")
                for name in moments
            ),
        )
    )
    return (
        support_moments.select(
            "group", "before", _estimate_from_moments(min_stddevs).alias("estimate")
        )
        .groupBy("group")
        .agg(
            F.collect_list("estimate").alias("estimates"),
            F.max(F.col("before") - F.col("estimate.log_determinant")).alias("gain"),
        )
    )


def _estimate_from_moments(min_stddevs: Sequence[float]) -> Column:
    """Build an estimate from the support's first and second moments, ``m<i>`` and ``m<i>_<j>``.

    Applying the sweep operator to every pivot of a matrix gives its negated inverse, and the
    product of the pivots is its determinant.
    """
    n_dims = len(min_stddevs)
    # Correct for the central half of a normal distribution having lower variance than the whole.
    consistency_factor = 0.5 / (
        1 - chi_square_tail(chi_square_cutoff(0.5, n_dims), n_dims + 2)
    )
    covariance = ", ".join(
        f"{consistency_factor}D * (m{min(i, j)}_{max(i, j)} - m{i} * m{j}) + {(i == j) * min_stddevs[i] ** 2}D"
        for i, j in product(range(n_dims), repeat=2)
    )
    pivot = f"s.cells[k * {n_dims + 1}]"
    row = f"int(at DIV {n_dims})"
    column = f"at % {n_dims}"
    return F.expr(f"""
        aggregate(
          sequence(0, {n_dims - 1}),
          named_struct('log_determinant', 0D, 'cells', array({covariance})),
          (s, k) -> named_struct(
            'log_determinant', s.log_determinant + ln({pivot}),
            'cells', transform(s.cells, (cell, at) -> CASE
              WHEN {row} = k AND {column} = k THEN -1 / cell
              WHEN {row} = k OR {column} = k THEN cell / {pivot}
              ELSE cell - s.cells[{row} * {n_dims} + k] * s.cells[k * {n_dims} + {column}] / {pivot}
            END)),
          s -> named_struct(
            'log_determinant', s.log_determinant,
            'centre', array({", ".join(f"m{i}" for i in range(n_dims))}),
            'precision', transform(s.cells, cell -> -cell)))
    """)
