"""Tests for append-only tables, versioned tables and the underlying storage layer."""

from datetime import timedelta
from pathlib import Path

import pytest

from tests.builders import (
    NOW,
    columns,
    get_data_file_mtimes,
    get_physical_plan,
    collect_sorted_rows,
    find_shuffled_folders,
)
from tillhouse.jobs.maintenance import purge_replaced_folders
from tillhouse.operators import merge, skew
from tillhouse.scratch import scratch_folder
from tillhouse.sources.versions import Commit, VersionedTable
from tillhouse.storage import Storage


def apply_test_changes(table, *rows):
    keys, values, change_types = zip(*rows, strict=True)
    changes_df = columns(table.spark, k=keys, v=values, change_type=change_types)
    return table.apply(
        changes_df.selectExpr("bigint(k)", "string(v)", "change_type"), Commit("test")
    )


def test_missing_tables_read_as_empty_with_schema(warehouse):
    assert collect_sorted_rows(warehouse.bronze.read(), "price", "batch_no") == []
    assert collect_sorted_rows(warehouse.silver.read(), "amount") == []
    assert not Path(warehouse.settings.base_path).exists()


def test_append_is_idempotent_ordered_and_resolves_columns_by_name(spark, warehouse):
    table = warehouse.batch_table("t")
    assert table.append(columns(spark, a=[1]), 5)
    assert not table.append(columns(spark, a=[99]), 5)
    assert table.append(columns(spark, b=["x"], A=[2]))
    with pytest.raises(ValueError, match="already has a batch after 3"):
        table.append(columns(spark, a=[3]), 3)
    with pytest.raises(TypeError, match="stored as bigint"):
        table.append(columns(spark, a=["text"]))
    assert collect_sorted_rows(table.read()) == [(1, None, 5), (2, "x", 6)]


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    table = warehouse.batch_table("t")
    with pytest.raises(Exception, match="on purpose"):
        table.append(
            spark.range(8).selectExpr("if(id = 7, raise_error('on purpose'), id) AS id")
        )
    table.append(spark.range(2))
    assert collect_sorted_rows(table.read()) == [(0, 1), (1, 1)]


def test_compaction_is_transparent_to_streaming_consumer(spark, warehouse):
    table, row_counts = warehouse.batch_table("t"), []

    def consume_new_batches():
        table.follow(
            warehouse.checkpoint("t"), lambda df, _: row_counts.append(df.count())
        )

    table.append(spark.range(0, 40, 1, 4))
    consume_new_batches()
    table.append(spark.range(40, 70, 1, 3))
    assert table.compact(1 << 20, NOW) == [1, 2]
    assert table.compact(1 << 20, NOW) == []
    consume_new_batches()

    assert row_counts == [40, 30]
    assert collect_sorted_rows(table.read()) == [
        (n, 1 if n < 40 else 2) for n in range(70)
    ]
    with pytest.raises(ValueError, match="could miss batches"):
        table.stream()


def test_single_file_batches_compact_to_one_file_readable_by_new_consumer(
    spark, warehouse
):
    table = warehouse.batch_table("t")
    day = timedelta(days=1)
    consumed_rows = []
    table.append_all(spark.range(0, 50, 1, 1).selectExpr("id", "int(id) AS batch_no"))
    table.compact(1 << 20, NOW)
    table.append(spark.range(50, 51, 1, 1))
    table.compact(1 << 20, NOW + day)

    assert len(purge_replaced_folders(table, NOW + 2 * day, day).deleted) == 50
    assert len(purge_replaced_folders(table, NOW + 3 * day, day).deleted) == 2
    assert len(get_data_file_mtimes(warehouse.path("t"))) == 1
    table.follow(
        warehouse.checkpoint("late"),
        lambda df, _: consumed_rows.extend(collect_sorted_rows(df)),
    )
    assert consumed_rows == [(n, n) for n in range(51)]
    assert not table.append(spark.range(1), 7)


def test_compaction_respects_target_file_size(spark, warehouse):
    table = warehouse.batch_table("t")
    table.append(spark.range(0, 80_000, 1, 8))
    table.compact(table.footprint().size_bytes // 4 + 1, NOW)
    assert table.footprint().files == 4


def test_all_versions_remain_readable_without_rewriting_files(spark, warehouse):
    table = warehouse.versioned_table("t", key="k")
    table.replace(columns(spark, k=[1, 2, None], v="abc"))
    initial_mtimes = get_data_file_mtimes(warehouse.path("t"))
    apply_test_changes(
        table, (1, None, "update"), (2, None, "delete"), (3, "d", "insert")
    )
    apply_test_changes(
        table, (2, "e", "insert"), (3, "f", "update"), (None, "g", "update")
    )

    assert collect_sorted_rows(table.read(0)) == [(1, "a"), (2, "b"), (None, "c")]
    assert collect_sorted_rows(table.read(1)) == [(1, None), (3, "d"), (None, "c")]
    assert collect_sorted_rows(table.read()) == [
        (1, None),
        (2, "e"),
        (3, "f"),
        (None, "g"),
    ]
    assert initial_mtimes.items() <= get_data_file_mtimes(warehouse.path("t")).items()
    with pytest.raises(LookupError):
        table.read(3)


def test_merge_on_read_avoids_shuffle_and_pushes_down_filters(spark, warehouse, capsys):
    table = warehouse.versioned_table("t", key="k")
    table.replace(columns(spark, k=[1, 2], v="ab"))
    apply_test_changes(table, (1, "c", "update"))
    plan = get_physical_plan(table.read().filter("v = 'c'"), capsys)
    assert "hashpartitioning" not in plan
    assert "EqualTo(v,c)" in plan


@pytest.mark.parametrize(
    ("limit", "join"), [(10, "ShuffledHashJoin"), (-1, "SortMergeJoin")]
)
def test_merge_on_read_uses_bucketed_join_regardless_of_change_count(
    spark, warehouse, monkeypatch, capsys, limit, join
):
    monkeypatch.setattr(merge, "MAX_BROADCAST_ROWS", limit)
    table = VersionedTable(spark, warehouse.path("t"), key="k", buckets=2)
    table.replace(columns(spark, k=[1, 2, 3, 10**9], v="abcd"))
    apply_test_changes(
        table, (1, "f", "update"), (2, None, "delete"), (-5, "h", "insert")
    )

    df = warehouse.versioned_table("t").read()
    assert not find_shuffled_folders(df) and join in get_physical_plan(df, capsys)
    assert collect_sorted_rows(df) == [(-5, "h"), (1, "f"), (3, "c"), (10**9, "d")]
    assert spark.catalog.listTables() == []


def test_conflicting_write_does_not_overwrite_concurrent_commit(warehouse, monkeypatch):
    table, concurrent_writer = (
        warehouse.versioned_table("t", key="k") for _ in range(2)
    )
    apply_test_changes(table, (1, "a", "insert"))
    original_stage = table.storage.stage

    def stage_after_concurrent_commit(df):
        apply_test_changes(concurrent_writer, (1, "b", "update"))
        return original_stage(df)

    monkeypatch.setattr(table.storage, "stage", stage_after_concurrent_commit)
    with pytest.raises(FileExistsError, match="another writer"):
        table.replace(table.read())
    assert collect_sorted_rows(table.read()) == [(1, "b")]


def test_broadcast_hint_applies_only_within_row_limit(spark, capsys):
    large_df = spark.range(10**9)
    for row_count, is_broadcast in (
        (skew.MAX_BROADCAST_ROWS, True),
        (skew.MAX_BROADCAST_ROWS + 1, False),
    ):
        joined_df = large_df.join(skew.broadcast_if_small(large_df, row_count), "id")
        assert (
            "BroadcastHashJoin" in get_physical_plan(joined_df, capsys)
        ) == is_broadcast


def test_storage_does_not_overwrite_or_delete_unmanaged_directories(spark, tmp_path):
    unmanaged_dir = tmp_path / "theirs"
    unmanaged_dir.mkdir()
    storage = Storage(spark, str(tmp_path))
    staging_dir = storage.stage(spark.range(1))
    with pytest.raises(FileExistsError):
        storage.publish(staging_dir, str(unmanaged_dir), {})

    assert not storage.remove_if_own(str(unmanaged_dir))
    assert storage.remove_if_own(staging_dir)
    assert list(unmanaged_dir.iterdir()) == [] and not Path(staging_dir).exists()


def test_scratch_folder_is_unique_and_under_session_checkpoint_dir(spark):
    scratch_dir = scratch_folder(spark, "test")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert scratch_dir.startswith(checkpoint_dir) and scratch_dir != scratch_folder(
        spark, "test"
    )
