"""Queries for high-value alerts and transaction anomaly detection."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs.gold import publish_high_value_alert
from tillhouse.operators import alerts
from tillhouse.operators.activity import with_recent_activity
from tillhouse.operators.changes import get_latest_values
from tillhouse.operators.linking import card_sharing_groups
from tillhouse.operators.outliers import compute_sigma_clipped_limits
from tillhouse.operators.pricing import fit_amount_model, flag_unexpected_amounts
from tillhouse.operators.scoring import anomaly_scores
from tillhouse.plans.replay import create_empty_warehouse
from tillhouse.sources.export import SILVER, read_bronze_and_silver, read_table


def high_value_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all transactions above the high-value threshold."""
    return alerts.high_value_rows(read_table(spark, data_dir, SILVER))


def anomaly_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the high-value alert. The result is empty if no transactions qualify."""
    return publish_high_value_alert(
        create_empty_warehouse(spark), read_table(spark, data_dir, SILVER)
    )


def alert_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts raised or cleared by each Bronze batch."""
    return alerts.alert_transitions(*read_bronze_and_silver(spark, data_dir))


def alert_customer_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich high-value transactions with the customer's activity over the preceding 24 hours."""
    return with_recent_activity(read_table(spark, data_dir, SILVER))


def top_alert_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products per day by high-value transaction count."""
    return alerts.top_products_per_day(read_table(spark, data_dir, SILVER))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts that each integer threshold from 1 to 50 would raise."""
    return alerts.alerts_per_threshold(read_table(spark, data_dir, SILVER))


def product_amount_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a high-value limit per product, using sigma clipping to exclude outliers."""
    return compute_sigma_clipped_limits(
        read_table(spark, data_dir, SILVER), "product_id"
    )


def shared_card_alert_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers linked by shared cards to correlate alerts across accounts."""
    return card_sharing_groups(read_table(spark, data_dir, SILVER))


def expected_amount_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store a model that predicts amount from cost, then flag unexpected incoming amounts."""
    bronze, silver = read_bronze_and_silver(spark, data_dir)
    model_table = create_empty_warehouse(spark).versioned_table(
        "models/expected_amount"
    )
    model_table.replace(fit_amount_model(silver))
    return flag_unexpected_amounts(
        get_latest_values(bronze, ["amount", "cost"]), model_table.read()
    )


def transaction_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each transaction on its amount, quantity, product, time and customer history."""
    return anomaly_scores(read_table(spark, data_dir, SILVER))
