"""Nightly table maintenance. These operations do not change row contents."""

import uuid
from collections.abc import Iterable
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from itertools import pairwise
from typing import Self

from pyspark.sql import DataFrame

from tillhouse import events
from tillhouse.jobs.clustering import cluster_by_key
from tillhouse.jobs.setup import (
    SILVER_TABLE,
    get_database,
    initialize_warehouse,
    sync_catalog,
)
from tillhouse.operators.statistics import column_statistics
from tillhouse.sources.batches import BatchTable
from tillhouse.sources.versions import Commit, VersionedTable
from tillhouse.storage import Storage
from tillhouse.warehouse import Warehouse


@dataclass(frozen=True)
class PurgeResult:
    """Unreferenced folders found by a purge.

    A job deletes only folders written by its own run. Older folders are ``released``: they are
    never read again and are reported for an operator or cleanup task to delete.
    """

    deleted: list[str] = field(default_factory=list)
    released: list[str] = field(default_factory=list)

    def __add__(self, other: Self) -> Self:
        return type(self)(self.deleted + other.deleted, self.released + other.released)


def run_maintenance(warehouse: Warehouse) -> PurgeResult:
    """Compact Bronze, cluster Silver, purge data past retention and refresh statistics.

    Also compacts the ledger, the feeds and the pending changes of every keyed table. Released
    folders are listed in a JSON manifest under ``released/``. Maintenance must not run
    concurrently with the pipeline, because each table supports only one writer at a time.
    """
    settings = warehouse.settings
    now = warehouse.clock()
    initialize_warehouse(warehouse)
    for batch_table in warehouse.stored_batch_tables():
        batch_table.compact(settings.target_file_bytes, now)
    for table in warehouse.stored_versioned_tables():
        if table.pending_changes():
            cluster_by_key(table, settings.target_file_bytes)
    sync_catalog(warehouse)

    purge_result = _purge_warehouse(warehouse, now)
    if purge_result.released:
        manifest_path = warehouse.path(
            f"released/{now:%Y%m%dT%H%M%S}-{uuid.uuid4().hex}.json"
        )
        warehouse.storage.write_json(manifest_path, {"folders": purge_result.released})

    refresh_statistics(warehouse, warehouse.silver.read(), exact=False)
    if database := get_database(warehouse):
        database.analyze(SILVER_TABLE)
    events.log_event(
        "maintenance_done", environment=settings.environment, **vars(purge_result)
    )
    return purge_result


def purge_replaced_folders(
    table: BatchTable, now: datetime, retention: timedelta
) -> PurgeResult:
    """Delete or release folders that compaction replaced more than ``retention`` ago."""
    expired_folders = (
        entry.folder
        for entry in table.replaced()
        if now - entry.replaced_at > retention
    )
    return _delete_or_release_folders(table.storage, expired_folders)


def purge_versions(
    table: VersionedTable,
    now: datetime,
    retention: timedelta,
    fold_oldest: bool = False,
) -> PurgeResult:
    """Expire versions superseded more than ``retention`` ago and purge unreferenced folders.

    Args:
        fold_oldest: Rewrite the oldest remaining version as a snapshot so all earlier folders can
            be purged. Otherwise, they are retained until a later snapshot supersedes them.
    """
    versions = table.versions()
    table.expire(
        [old.number for old, new in pairwise(versions) if now - new.dated > retention]
    )
    if fold_oldest and versions:
        table.fold(table.versions()[0].number)
    return _delete_or_release_folders(table.storage, table.unneeded_folders())


def refresh_statistics(
    warehouse: Warehouse, silver_df: DataFrame, exact: bool = True
) -> DataFrame:
    """Write statistics for every column of ``silver_df`` and return the stored result."""
    table = warehouse.versioned_table("silver/column_statistics")
    table.replace(
        column_statistics(silver_df, exact), Commit("analyze", {"exact": exact})
    )
    return table.read()


def _purge_warehouse(warehouse: Warehouse, now: datetime) -> PurgeResult:
    retention = warehouse.settings.retention
    result = PurgeResult()
    for batch_table in warehouse.stored_batch_tables():
        result += purge_replaced_folders(batch_table, now, retention)
    for table in warehouse.stored_versioned_tables():
        result += purge_versions(table, now, retention)
    failed_writes = warehouse.storage.staged_before(
        warehouse.path("*/*"), now - retention
    )
    return result + _delete_or_release_folders(warehouse.storage, failed_writes)


def _delete_or_release_folders(storage: Storage, folders: Iterable[str]) -> PurgeResult:
    result = PurgeResult()
    for folder in folders:
        target_list = (
            result.deleted if storage.remove_if_own(folder) else result.released
        )
        target_list.append(storage.qualified(folder))
    return result
