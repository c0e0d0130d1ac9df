"""Recover Silver from a corrupt batch. Bronze is never modified.

Each recovery commits a new version, so it can be inspected and rolled back like any other.
Reverted batches are not merged again, because the merge checkpoint is not rewound.
"""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.model import (
    BATCH,
    CHANGE_TYPE,
    DELETE,
    INSERT,
    KEY,
    SILVER_SCHEMA,
    UPDATE,
    VERSION,
)
from tillhouse.operators.cleanse import prepare_silver_updates
from tillhouse.operators.merge import keep_last_per_key, upsert
from tillhouse.sources.versions import RESTORED_VERSION, Commit, Version, VersionedTable
from tillhouse.streaming.silver import (
    MERGED_THROUGH,
    STATE_AFTER,
    get_merge_versions_by_batch,
)
from tillhouse.warehouse import Warehouse

# Progress key for versions that no longer apply: reverted versions and their recovery commits.
_WITHDRAWN = "withdrawn"

_HISTORY_DDL = (
    "version_no int, operation string, dated timestamp, batch_no int, input_rows long, "
    "null_dropped long, duplicates_dropped long, inserts long, updates long, deletes long"
)
UNDO_REPORT_DDL = (
    "transaction_id long, action string, bad_amount decimal(18,4), restored_amount decimal(18,4), "
    "restored_file_name string"
)


def get_version_history(silver: VersionedTable) -> DataFrame:
    """Return one row per restorable version, with its batch number and row counts."""

    def to_history_row(version: Version) -> tuple:
        has_counts = version.changed is not None
        counts = [
            version.changed.get(k, 0) if has_counts else None
            for k in (INSERT, UPDATE, DELETE)
        ]
        input_rows = version.facts.get("input_rows")
        null_dropped = version.facts.get("null_dropped")
        duplicates = (
            None if input_rows is None else input_rows - null_dropped - sum(counts)
        )
        metadata = (
            version.number,
            version.operation,
            version.dated,
            version.facts.get(BATCH),
        )
        return (*metadata, input_rows, null_dropped, duplicates, *counts)

    return silver.spark.createDataFrame(
        list(map(to_history_row, silver.versions())), _HISTORY_DDL
    )


def get_restore_points(silver: VersionedTable) -> dict[int | None, Version]:
    """Map each batch to its last version before the next merge or recovery.

    The key None holds the state before any batch was merged.
    """
    versions = (
        v for v in silver.versions() if v.progress.get(STATE_AFTER, 0) is not None
    )
    return {version.progress.get(STATE_AFTER): version for version in versions}


def get_version_after_batch(silver: VersionedTable, batch_no: int) -> Version:
    """Return the version in which all batches up to ``batch_no`` had been merged."""
    restore_points = get_restore_points(silver)
    candidates = [
        v for batch, v in restore_points.items() if batch is None or batch <= batch_no
    ]
    if not candidates:
        raise LookupError(
            f"no version as of batch {batch_no} is kept; rebuild from Bronze"
        )
    return candidates[-1]


def restore(silver: VersionedTable, target: Version) -> Version:
    """Restore ``silver`` to version ``target``, writing only the keys that have changed since.

    Later versions remain restorable.
    """
    latest = silver.latest()
    target_df = silver.read(target.number)
    later_versions = range(target.number + 1, latest.number + 1)
    withdrawn = {*_get_withdrawn(target), *later_versions, latest.number + 1}
    commit = _make_recovery_commit(
        "restore", {RESTORED_VERSION: target.number}, withdrawn
    )
    if any(
        version.is_replacement
        for version in silver.versions(first=later_versions.start)
    ):
        return silver.replace(target_df, commit)
    changed_keys = silver.aligned(silver.changes(later_versions).select(KEY).distinct())
    return silver.apply(_build_restore_change_set(changed_keys, target_df), commit)


def undo_batch(silver: VersionedTable, batch_no: int) -> DataFrame:
    """Revert one merged batch in ``silver``, preserving all later changes.

    Each key whose current row came from that batch reverts to its previous row, or is deleted if
    it had none. Returns those keys with the ``action``, the bad amount and the restored values.
    """
    bad_version = get_merge_versions_by_batch(silver).get(batch_no)
    if bad_version is None:
        raise LookupError(f"no kept version merged batch {batch_no}")
    versions = silver.versions()
    latest = silver.latest()
    withdrawn = _get_withdrawn(latest)
    base = _find_clean_version_before(versions, bad_version.number, withdrawn)
    active = set(range(base + 1, latest.number + 1)) - withdrawn
    if any(version.is_replacement for version in versions if version.number in active):
        raise ValueError(
            f"Silver was replaced whole near batch {batch_no}; restore it instead"
        )

    bad_rows = silver.changes(active & {bad_version.number})
    later_changes = silver.changes(n for n in active if n > bad_version.number)
    affected_keys = bad_rows.select(KEY).join(later_changes, KEY, "left_anti")
    prior_rows = _replay_change_sets(
        silver, base, {n for n in active if n < bad_version.number}, affected_keys
    )

    commit = _make_recovery_commit(
        "undo", {BATCH: batch_no}, {*withdrawn, bad_version.number, latest.number + 1}
    )
    undo_changes = silver.changes(
        [
            silver.apply(
                _build_restore_change_set(affected_keys, prior_rows), commit
            ).number
        ]
    )
    return undo_changes.join(
        bad_rows.selectExpr(KEY, "amount AS bad_amount"), KEY
    ).selectExpr(
        KEY,
        f"if({CHANGE_TYPE} = '{DELETE}', 'delete', 'revert') AS action",
        "bad_amount",
        "amount AS restored_amount",
        "file_name AS restored_file_name",
    )


def rebuild(
    bronze: DataFrame, target: VersionedTable, batch_no: int, evolve: bool = False
) -> Version:
    """Rebuild Silver as of ``batch_no`` into the new table ``target``, using only Bronze."""
    if target.latest():
        raise FileExistsError(f"{target.storage.root} already holds a table")
    updates = prepare_silver_updates(
        bronze.filter(F.col(BATCH) <= batch_no), target.clock(), evolve=evolve
    )
    commit = Commit(
        "rebuild", {BATCH: batch_no}, {MERGED_THROUGH: batch_no, STATE_AFTER: batch_no}
    )
    return target.replace(updates.drop(BATCH), commit)


def rebuild_silver(
    warehouse: Warehouse, batch_no: int, make_current: bool
) -> VersionedTable:
    """Run ``rebuild`` on the current Bronze data, always in a new directory, and return the table.

    Columns added by source files are included if schema evolution is enabled or Silver's schema
    has already evolved.
    """
    silver = warehouse.silver
    evolve = warehouse.settings.evolve_silver or len(silver.schema()) > len(
        SILVER_SCHEMA
    )
    target = warehouse.transaction_table(
        f"silver/rebuilt_as_of_{batch_no}_{uuid.uuid4().hex}"
    )
    rebuild(warehouse.bronze.read(), target, batch_no, evolve)
    if make_current:
        silver.replace(
            target.read(), Commit("rebuild", {BATCH: batch_no}, {STATE_AFTER: None})
        )
    return target


def _make_recovery_commit(
    operation: str, metadata: dict[str, int], withdrawn: set[int]
) -> Commit:
    return Commit(
        operation, metadata, {_WITHDRAWN: sorted(withdrawn), STATE_AFTER: None}
    )


def _get_withdrawn(version: Version) -> set[int]:
    return set(version.progress.get(_WITHDRAWN, ()))


def _replay_change_sets(
    silver: VersionedTable, base: int, versions: set[int], keys: DataFrame
) -> DataFrame:
    """Return the rows for ``keys`` after replaying only ``versions`` on top of version ``base``."""
    base_df = (silver.read(base) if base >= 0 else silver.read().limit(0)).join(
        keys, KEY, "left_semi"
    )
    if not versions:
        return base_df
    latest = keep_last_per_key(
        silver.changes(versions).join(keys, KEY, "left_semi"), order=[VERSION]
    )
    merged_df = upsert(base_df, latest, evolve=True).filter(
        ~F.col(CHANGE_TYPE).eqNullSafe(DELETE)
    )
    return silver.aligned(merged_df.drop(CHANGE_TYPE, VERSION))


def _find_clean_version_before(
    versions: list[Version], version_no: int, withdrawn: set[int]
) -> int:
    """Return the last version before ``version_no`` that contains no changes withdrawn later.

    Version -1 represents the empty table before version 0.
    """
    for version in reversed(versions):
        withdrawn_up_to_version = {n for n in withdrawn if n <= version.number}
        if version.number < version_no and withdrawn_up_to_version == _get_withdrawn(
            version
        ):
            return version.number
    if versions[0].number == 0:
        return -1
    raise LookupError(
        "the state before this batch is no longer kept; rebuild from Bronze"
    )


def _build_restore_change_set(keys: DataFrame, target_df: DataFrame) -> DataFrame:
    """Build a change set that resets each key to its ``target_df`` row, or deletes it if absent."""
    joined_df = keys.join(target_df.withColumn(CHANGE_TYPE, F.lit(UPDATE)), KEY, "left")
    return joined_df.withColumn(CHANGE_TYPE, F.coalesce(CHANGE_TYPE, F.lit(DELETE)))
