"""Detect pricing anomalies with a least-squares linear regression of amount on cost."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.model import KEY


def fit_amount_model(silver: DataFrame) -> DataFrame:
    """Fit the model in one scan and return a row with ``slope``, ``intercept`` and RMSE ``error``.

    The result is empty if there are fewer than two distinct costs, as the fit is underdetermined.
    """
    moments = (
        silver.filter("cost IS NOT NULL")
        .selectExpr("double(amount) AS y", "double(cost) AS x")
        .selectExpr(
            "count(*) AS training_rows",
            "min(x) < max(x) AS is_determined",
            "regr_slope(y, x) AS slope",
            "regr_intercept(y, x) AS intercept",
            "var_pop(y) AS variance",
            "covar_pop(y, x) AS covariance",
        )
    )
    return moments.filter("is_determined").selectExpr(
        "slope",
        "intercept",
        "sqrt(greatest(variance - slope * covariance, 0)) AS error",
        "training_rows",
    )


def flag_unexpected_amounts(
    df: DataFrame, model: DataFrame, tolerance: float = 3
) -> DataFrame:
    """Score rows that have a cost, flagging absolute residuals above ``tolerance`` times RMSE."""
    fit = model.first()
    slope, intercept, rmse = (
        (fit.slope, fit.intercept, fit.error) if fit else (0.0, 0.0, 0.0)
    )
    expected = F.col("cost").cast("double") * slope + intercept
    return df.filter(F.col("cost").isNotNull() & F.lit(fit is not None)).select(
        KEY,
        "amount",
        expected.alias("expected_amount"),
        (F.abs(F.col("amount").cast("double") - expected) > tolerance * rmse).alias(
            "suspicious"
        ),
    )
