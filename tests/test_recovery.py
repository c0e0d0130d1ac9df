"""Tests for restoring a version, undoing a batch and rebuilding Silver."""

import random
import re
import uuid
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    NOW,
    collect_amounts_by_id,
    make_bronze_df,
    reopen_warehouse,
    collect_sorted_rows,
    make_silver_df,
)
from tillhouse.jobs import recovery
from tillhouse.jobs.clustering import cluster_by_key
from tillhouse.jobs.maintenance import purge_versions
from tillhouse.jobs.setup import initialize_warehouse, sync_catalog
from tillhouse.streaming.silver import merge_batches

# (batch_no, transaction_id, price). The first digit of each price is its batch number.
ARRIVALS = [
    (1, 0, 10),
    (1, 1, 11),
    (2, 0, 20),
    (2, 1, 21),
    (2, 2, 22),
    (3, 1, 31),
    (3, 3, 33),
]


@pytest.fixture
def silver(spark, warehouse):
    warehouse.silver.replace(make_silver_df(spark, [{"amount": 1}]))
    merge_batches(make_bronze_df(spark, *ARRIVALS), warehouse.silver)
    return warehouse.silver


def test_merge_after_restore_skips_rolled_back_batches(spark, silver):
    cluster_by_key(silver, 1 << 20)
    recovery.restore(silver, recovery.get_version_after_batch(silver, 1))
    assert collect_sorted_rows(silver.read()) == collect_sorted_rows(silver.read(1))

    merge_batches(make_bronze_df(spark, *ARRIVALS, (4, 2, 42)), silver)
    assert collect_amounts_by_id(silver.read()) == {0: 10, 1: 11, 2: 42}


def test_restore_can_roll_forward_after_rollback(silver):
    recovery.restore(silver, recovery.get_version_after_batch(silver, 1))
    assert list(recovery.get_restore_points(silver)) == [None, 1, 2, 3]
    recovery.restore(silver, recovery.get_version_after_batch(silver, 3))
    assert collect_amounts_by_id(silver.read()) == {0: 20, 1: 31, 2: 22, 3: 33}


def get_scanned_change_sets(silver) -> set[int]:
    files = " ".join(silver.read().inputFiles())
    return set(map(int, re.findall(r"changes/version_no=(\d+)", files)))


def test_read_skips_restore_version_and_rolled_back_change_sets(spark, silver):
    recovery.restore(silver, recovery.get_version_after_batch(silver, 1))
    assert get_scanned_change_sets(silver) == {1}
    recovery.restore(silver, recovery.get_version_after_batch(silver, 2))
    assert get_scanned_change_sets(silver) == {1, 2}

    (new_version,) = merge_batches(
        make_bronze_df(spark, (4, 0, 40), (4, 3, 43)), silver
    )
    assert get_scanned_change_sets(silver) == {1, 2, new_version.number}
    assert new_version.changed == {"update": 1, "insert": 1}
    assert collect_amounts_by_id(silver.read()) == {0: 40, 1: 21, 2: 22, 3: 43}

    silver.fold(3)
    assert collect_amounts_by_id(silver.read()) == {0: 40, 1: 21, 2: 22, 3: 43}


@pytest.mark.parametrize("ids", [[], [0, 0, 5, None]])
def test_restore_handles_empty_snapshot_and_duplicate_or_null_ids(
    spark, warehouse, ids
):
    warehouse = reopen_warehouse(warehouse, database=f"test_{uuid.uuid4().hex}")
    silver = warehouse.silver
    initial_df = make_silver_df(spark, [{"transaction_id": n} for n in ids])
    initial_version = silver.replace(initial_df)
    merge_batches(
        make_bronze_df(spark, *ARRIVALS).withColumn("shop", F.lit(4)),
        silver,
        evolve=True,
    )
    initialize_warehouse(warehouse)
    recovery.restore(silver, initial_version)
    sync_catalog(warehouse)

    expected = [(*row, None) for row in collect_sorted_rows(initial_df)]
    assert collect_sorted_rows(silver.read()) == expected
    assert (
        collect_sorted_rows(
            spark.table(f"{warehouse.settings.database}.silver_transactions")
        )
        == expected
    )
    cluster_by_key(silver, 1 << 20)
    assert collect_sorted_rows(silver.read()) == expected


def test_restore_to_version_before_full_overwrite(spark, silver):
    silver.replace(make_silver_df(spark, [{"transaction_id": 9, "amount": 9}]))
    recovery.restore(silver, recovery.get_version_after_batch(silver, 2))
    assert collect_amounts_by_id(silver.read()) == {0: 20, 1: 21, 2: 22}


def test_undo_rejects_batch_merged_before_full_overwrite(spark, silver):
    silver.replace(make_silver_df(spark, [{"amount": 9}]))
    with pytest.raises(ValueError, match="replaced whole"):
        recovery.undo_batch(silver, 2)
    assert collect_amounts_by_id(silver.read()) == {0: 9}


def test_undo_preserves_changes_from_later_batches(silver):
    undo_report_df = recovery.undo_batch(silver, 2)
    assert collect_sorted_rows(undo_report_df) == [
        (0, "revert", 20, 10, "1.csv"),
        (2, "delete", 22, None, None),
    ]
    assert collect_amounts_by_id(silver.read()) == {0: 10, 1: 31, 3: 33}
    assert recovery.undo_batch(silver, 2).isEmpty()


@pytest.mark.parametrize("order", [(1, 2), (2, 1)])
def test_undo_does_not_restore_previously_undone_batch(silver, order):
    for batch_no in order:
        recovery.undo_batch(silver, batch_no)
    assert collect_amounts_by_id(silver.read()) == {0: 1, 1: 31, 3: 33}


def test_undo_after_restore_uses_restored_rows(silver):
    recovery.restore(silver, recovery.get_version_after_batch(silver, 2))
    recovery.undo_batch(silver, 2)
    assert collect_amounts_by_id(silver.read()) == {0: 10, 1: 11}


def test_undo_first_batch(spark, warehouse):
    merge_batches(make_bronze_df(spark, (1, 0, 10), (2, 1, 21)), warehouse.silver)
    recovery.undo_batch(warehouse.silver, 1)
    assert collect_amounts_by_id(warehouse.silver.read()) == {1: 21}


def check_random_history(warehouse, seed: int, steps: int) -> None:
    """Assert that Silver equals the merge of the active batches after each random operation."""
    rng = random.Random(seed)
    silver = warehouse.silver
    rows_by_batch, active_batches, active_batches_by_version = {}, [], {}
    for step in range(steps):
        action = (
            rng.choice(["merge", "undo", "restore", "cluster"]) if step > 2 else "merge"
        )
        if action == "merge":
            rows_by_batch[step] = [
                (step, key, 10 * step + key) for key in rng.sample(range(6), 3)
            ]
            merge_batches(make_bronze_df(warehouse.spark, *rows_by_batch[step]), silver)
            active_batches = [*active_batches, step]
        elif action == "undo":
            batch_to_undo = rng.choice(list(rows_by_batch))
            recovery.undo_batch(silver, batch_to_undo)
            active_batches = [
                batch for batch in active_batches if batch != batch_to_undo
            ]
        elif action == "restore":
            target_version = rng.choice(silver.versions())
            recovery.restore(silver, target_version)
            active_batches = active_batches_by_version[target_version.number]
        else:
            cluster_by_key(silver, 1 << 20)
        active_batches_by_version[silver.latest().number] = active_batches
        expected = {
            key: price
            for batch in active_batches
            for _, key, price in rows_by_batch[batch]
        }
        assert (
            collect_amounts_by_id(silver.read()) == expected
        ), f"after {action} in step {step}"


def test_silver_stays_consistent_across_random_merges_and_recoveries(warehouse):
    check_random_history(warehouse, seed=1, steps=14)


def test_recovery_past_retention_requires_rebuild(spark, warehouse, silver):
    purge_versions(silver, NOW + timedelta(days=8), timedelta(days=7))
    with pytest.raises(LookupError):
        recovery.get_version_after_batch(silver, 2)
    with pytest.raises(LookupError):
        recovery.undo_batch(silver, 3)
    with pytest.raises(FileExistsError):
        recovery.rebuild(make_bronze_df(spark, *ARRIVALS), silver, 2)

    rebuilt_table = warehouse.versioned_table("silver/rebuilt")
    recovery.rebuild(make_bronze_df(spark, *ARRIVALS), rebuilt_table, 2)
    assert collect_amounts_by_id(rebuilt_table.read()) == {0: 20, 1: 21, 2: 22}
