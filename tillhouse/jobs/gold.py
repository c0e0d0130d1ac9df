"""Refresh the Gold tables from the current Silver table."""

import logging
from functools import cache, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType

from tillhouse import events
from tillhouse.model import (
    BATCH,
    CHANGE_TYPE,
    DELETE,
    INSERT,
    MONEY_TOTAL,
    UPDATE,
    make_schema,
)
from tillhouse.operators import kpis
from tillhouse.operators.alerts import high_value_rows, high_value_warning
from tillhouse.operators.sketches import batch_sketches
from tillhouse.sources.versions import Commit
from tillhouse.storage import Metadata
from tillhouse.warehouse import Warehouse

_DAILY_SCHEMA = make_schema(
    event_day=DateType(), row_count=LongType(), total_amount=MONEY_TOTAL
)


def refresh_gold(warehouse: Warehouse, run_no: int | None = None) -> bool:
    """Overwrite Gold and publish the alert if Gold is stale. Return whether it was refreshed.

    Each transaction is counted once at its current amount, in a single scan of a few Silver columns
    with no shuffle. If Silver is empty or missing, Gold is emptied rather than left stale. A new
    ``run_no`` publishes the alert even if nothing has changed.
    """
    dependencies = _get_gold_dependencies(warehouse)
    is_stale = is_gold_stale(warehouse)
    # Memoize the read: each one lists Silver's files again, and Spark keeps each listing in memory.
    read_silver = cache(warehouse.silver.read)
    if is_stale:
        gold_df = kpis.gold_kpis(read_silver(), warehouse.settings.threshold)
        warehouse.gold.replace(gold_df, Commit("refresh", progress=dependencies))
        events.log_event(
            "gold_refreshed", environment=warehouse.settings.environment, **dependencies
        )
    # The alert tracks its own state, so a failure after the refresh cannot drop or duplicate it.
    alert_metadata = (
        dependencies if run_no is None else dependencies | {"run_no": run_no}
    )
    if not alert_metadata.items() <= warehouse.alerts.last_note().items():
        publish_high_value_alert(warehouse, read_silver(), alert_metadata)
    return is_stale


def is_gold_stale(warehouse: Warehouse) -> bool:
    """Check whether Gold is missing, or Silver rows or the threshold changed since its refresh."""
    return warehouse.gold.progress() != _get_gold_dependencies(warehouse)


def publish_high_value_alert(
    warehouse: Warehouse, silver_df: DataFrame, metadata: Metadata | None = None
) -> DataFrame:
    """Write all high-value rows in ``silver_df`` with a single warning, and log the warning.

    Returns the stored warning, which is empty if there are no high-value rows.
    """
    alerts = warehouse.alerts
    settings = warehouse.settings
    build_warning = partial(high_value_warning, threshold=settings.threshold)
    alert_no = alerts.add(
        high_value_rows(silver_df, settings.threshold), build_warning, metadata or {}
    )
    warning_df = alerts.message(alert_no)
    if warning_row := warning_df.first():
        log_fields = {
            "environment": settings.environment,
            "all_rows": alerts.rows_folder(alert_no),
        }
        events.log_event(severity=logging.WARNING, **warning_row.asDict(), **log_fields)
    return warning_df


def _get_gold_dependencies(warehouse: Warehouse) -> Metadata:
    """Return the Silver version and threshold that Gold and the alert depend on."""
    latest_version = warehouse.silver.latest()
    return {
        "silver_version": latest_version.rows_as_of if latest_version else None,
        "threshold": str(warehouse.settings.threshold),
    }


def refresh_daily_totals(warehouse: Warehouse, silver_df: DataFrame) -> DataFrame:
    """Refresh the daily totals from ``silver_df``, writing only the days that changed.

    Returns the changed days with their old and new totals.
    """
    table = warehouse.versioned_table("gold/daily_totals", _DAILY_SCHEMA, "event_day")
    previous_df = table.read()
    changes_df = kpis.find_changed_days(
        previous_df, kpis.daily_totals(silver_df)
    ).selectExpr(
        "event_day",
        "new_count AS row_count",
        "new_amount AS total_amount",
        f"CASE 0 WHEN old_count THEN '{INSERT}' WHEN new_count THEN '{DELETE}' "
        f"ELSE '{UPDATE}' END AS {CHANGE_TYPE}",
    )
    table.apply(changes_df, Commit("restate"))
    return kpis.find_changed_days(previous_df, table.read())


def sketch_new_batches(warehouse: Warehouse, bronze_df: DataFrame) -> DataFrame:
    """Write sketches for each new batch and return the sketches for all batches."""
    table = warehouse.versioned_table("gold/batch_sketches", key=BATCH)
    if table.latest():
        (last_batch_no,) = table.read().agg(F.max(BATCH)).first()
        bronze_df = (
            bronze_df
            if last_batch_no is None
            else bronze_df.filter(F.col(BATCH) > last_batch_no)
        )
    table.apply(
        batch_sketches(bronze_df).withColumn(CHANGE_TYPE, F.lit(INSERT)),
        Commit("sketch"),
    )
    return table.read()
