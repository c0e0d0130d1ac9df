"""Registry of named, read-only reports on a live warehouse."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.jobs.intake import dry_run
from tillhouse.jobs.recovery import get_version_history
from tillhouse.model import BATCH, KEY
from tillhouse.operators import alerts, audit, distributions, kpis
from tillhouse.operators.activity import with_recent_activity
from tillhouse.operators.drift import added_column_report
from tillhouse.operators.gaps import find_missing_transactions
from tillhouse.operators.linking import card_sharing_groups
from tillhouse.operators.outliers import compute_sigma_clipped_limits
from tillhouse.operators.rescue import rescued_field_counts
from tillhouse.operators.scoring import anomaly_scores
from tillhouse.operators.sketches import hot_keys
from tillhouse.streaming.silver import MERGED_THROUGH
from tillhouse.warehouse import Warehouse


def get_unmerged_bronze_rows(warehouse: Warehouse) -> DataFrame:
    """Return the Bronze rows not yet merged into Silver."""
    merged_through = warehouse.silver.progress().get(MERGED_THROUGH)
    bronze = warehouse.bronze.read()
    return (
        bronze
        if merged_through is None
        else bronze.filter(F.col(BATCH) > merged_through)
    )


REPORTS: dict[str, Callable[[Warehouse], DataFrame]] = {
    # Files
    "dry-run": dry_run,
    "manifest": Warehouse.manifest,
    "quarantine": Warehouse.quarantined,
    "double-loads": lambda w: audit.find_load_violations(w.bronze.read(), w.manifest()),
    "file-fates": lambda w: audit.reconcile_rows_by_file(w.bronze.read()),
    # Bronze
    "batches": lambda w: audit.batch_summaries(w.bronze.read(), w.settings.threshold),
    "added-columns": lambda w: added_column_report(w.bronze.read(), w.bronze.schema()),
    "rescued-fields": lambda w: rescued_field_counts(w.bronze.read()),
    "arrival-delays": lambda w: distributions.arrival_delays(w.bronze.read()),
    "hot-keys": lambda w: hot_keys(w.bronze.read(), [KEY, "customer_id", "product_id"]),
    # Between the Bronze and Silver stages
    "pending-merges": lambda w: audit.compute_merge_metrics(
        get_unmerged_bronze_rows(w), w.silver.read()
    ),
    "pending-drift": lambda w: distributions.amount_drift(
        get_unmerged_bronze_rows(w), w.silver.read(), w.settings.threshold
    ),
    # Silver
    "versions": lambda w: get_version_history(w.silver),
    "id-gaps": lambda w: find_missing_transactions(w.bronze.read(), w.silver.read()),
    "kpi-breakdown": lambda w: kpis.day_and_payment_kpis(
        w.silver.read(), w.settings.threshold
    ),
    "customers": lambda w: kpis.kpis_per_customer(
        w.silver.read(), w.settings.threshold
    ),
    # Alerts
    "last-alert": lambda w: w.alerts.rows(w.alerts.last_number()),
    "high-values": lambda w: with_recent_activity(
        w.silver.read(), w.settings.threshold
    ),
    "alert-products": lambda w: alerts.top_products_per_day(
        w.silver.read(), w.settings.threshold
    ),
    "card-groups": lambda w: card_sharing_groups(w.silver.read(), w.settings.threshold),
    "thresholds": lambda w: alerts.alerts_per_threshold(w.silver.read()),
    "product-limits": lambda w: compute_sigma_clipped_limits(
        w.silver.read(), "product_id"
    ),
    "anomaly-scores": lambda w: anomaly_scores(w.silver.read()),
}
