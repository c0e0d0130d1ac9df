"""Tests for nightly table maintenance."""

import json
import shutil
import uuid
from collections import Counter
from datetime import timedelta
from pathlib import Path

from tests.builders import (
    NOW,
    collect_amounts_by_id,
    make_bronze_df,
    make_bronze_row,
    get_data_file_mtimes,
    write_landing_file,
    reopen_warehouse,
    collect_sorted_rows,
)
from tillhouse.clock import utc_now
from tillhouse.jobs.clustering import cluster_by_key
from tillhouse.jobs.maintenance import purge_versions, run_maintenance
from tillhouse.jobs.medallion import merge_backlog, run_feeds, run_layers
from tillhouse.jobs.recovery import undo_batch
from tillhouse.jobs.setup import initialize_warehouse
from tillhouse.plans.upkeep import cluster_silver_by_key
from tillhouse.sources.export import SILVER, read_table
from tillhouse.streaming.bronze import ingest_landing
from tillhouse.streaming.silver import merge_batches

ONE_WEEK = timedelta(hours=168)


def merge_three_batches(warehouse):
    daily_rows = (
        make_bronze_row(n, 0, n, ingestion_time=NOW + timedelta(days=n))
        for n in range(3)
    )
    merge_batches(
        make_bronze_df(warehouse.spark, *daily_rows), warehouse.silver, backdate=True
    )


def test_clustered_files_have_balanced_ascending_key_ranges(spark, data_dir):
    clustered_rows = collect_sorted_rows(cluster_silver_by_key(spark, data_dir))
    original_rows = collect_sorted_rows(
        read_table(spark, data_dir, SILVER), "transaction_id", "user_id", "amount"
    )
    assert [row[:3] for row in clustered_rows] == original_rows

    file_numbers = [row[3] for row in clustered_rows]
    rows_per_file = Counter(file_numbers)
    assert file_numbers == sorted(file_numbers) and list(rows_per_file) == [1, 2, 3, 4]
    assert max(rows_per_file.values()) <= 2 * len(file_numbers) / len(rows_per_file)


def test_purge_deletes_folders_referenced_only_by_expired_versions(warehouse):
    merge_three_batches(warehouse)
    retention_boundary = NOW + timedelta(days=2) + ONE_WEEK
    purge_result = purge_versions(
        warehouse.silver, retention_boundary, ONE_WEEK, fold_oldest=True
    )

    assert len(purge_result.deleted) == 2 and not any(
        map(warehouse.storage.exists, purge_result.deleted)
    )
    silver = reopen_warehouse(warehouse).silver
    assert {
        v.number: collect_amounts_by_id(silver.read(v.number))
        for v in silver.versions()
    } == {
        1: {0: 1},
        2: {0: 2},
    }


def test_purge_reports_folders_from_earlier_runs_without_deleting(warehouse):
    merge_three_batches(warehouse)
    mtimes_before = get_data_file_mtimes(warehouse.path("silver"))
    purge_result = purge_versions(
        reopen_warehouse(warehouse).silver,
        NOW + 2 * ONE_WEEK,
        ONE_WEEK,
        fold_oldest=True,
    )

    assert (len(purge_result.released), purge_result.deleted) == (3, [])
    assert (
        mtimes_before.items() <= get_data_file_mtimes(warehouse.path("silver")).items()
    )


def test_maintenance_preserves_rows_and_respects_retention(spark, warehouse):
    database = f"test_{uuid.uuid4().hex}"
    warehouse = reopen_warehouse(warehouse, database=database)
    warehouse.bronze.append_all(
        make_bronze_df(spark, *((1, n, n) for n in range(40))).repartition(3)
    )
    merge_backlog(warehouse)
    warehouse.bronze.append_all(
        make_bronze_df(spark, *((2, n, 0) for n in range(40))).repartition(3)
    )
    initialize_warehouse(warehouse)
    bronze_rows = collect_sorted_rows(warehouse.bronze.read())
    silver_rows = collect_sorted_rows(warehouse.silver.read())

    initial_result = run_maintenance(reopen_warehouse(warehouse))
    assert (initial_result.deleted, initial_result.released) == ([], [])
    post_retention_result = run_maintenance(
        reopen_warehouse(warehouse, NOW + ONE_WEEK + timedelta(seconds=1))
    )
    assert [
        folder.split("/transactions/")[1] for folder in post_retention_result.released
    ] == [
        "appended/batch_no=1",
        "appended/batch_no=2",
        "changes/version_no=0",
    ]

    catalog_df = spark.table(f"{database}.bronze_transactions")
    assert (
        collect_sorted_rows(catalog_df)
        == collect_sorted_rows(warehouse.bronze.read())
        == bronze_rows
    )
    assert all("/compacted/" in path for path in catalog_df.inputFiles())
    assert (
        collect_sorted_rows(spark.table(f"{database}.silver_transactions"))
        == silver_rows
    )
    describe_df = spark.sql(
        f"DESCRIBE EXTENDED {database}.silver_transactions_parts transaction_id"
    )
    assert dict(describe_df.collect())["max"] == "39"
    stats_df = warehouse.versioned_table("silver/column_statistics").read()
    assert stats_df.count() == 15
    assert ("amount", 0, 40, "0.0000", "39.0000", None, None) in collect_sorted_rows(
        stats_df
    )


def test_pipeline_runs_after_released_folders_are_deleted(spark, warehouse, tmp_path):
    warehouse.bronze.append_all(
        make_bronze_df(spark, *((1, n, 1) for n in range(9))).repartition(3)
    )
    run_layers(warehouse)
    warehouse.bronze.append_all(make_bronze_df(spark, (2, 0, 5)))
    run_maintenance(reopen_warehouse(warehouse))
    released_folders = run_maintenance(
        reopen_warehouse(warehouse, NOW + 2 * ONE_WEEK)
    ).released
    assert any("appended" in folder for folder in released_folders)
    for folder in (Path(folder.removeprefix("file:")) for folder in released_folders):
        assert folder.is_relative_to(tmp_path)
        shutil.rmtree(folder)

    later_warehouse = reopen_warehouse(warehouse, NOW + 3 * ONE_WEEK)
    assert run_layers(later_warehouse).merged_batches == [2]
    assert run_layers(later_warehouse).merged_batches == []
    assert later_warehouse.bronze.read().count() == 10
    assert collect_sorted_rows(
        later_warehouse.gold.read(), "total_transaction_value"
    ) == [(13.0,)]


def test_clustering_skips_unchanged_key_ranges(spark, warehouse):
    silver = warehouse.silver
    expected = {n: n for n in range(3000)}
    merge_batches(make_bronze_df(spark, *((1, n, n) for n in expected)), silver)
    cluster_by_key(
        silver, silver.footprint().size_bytes // (4 * silver.buckets.count) + 1
    )
    folders_before = list(silver.key_ranges().values())
    assert [spark.read.parquet(folder).count() // 100 for folder in folders_before] == [
        7
    ] * 4

    merge_batches(make_bronze_df(spark, (2, 5, -1), (2, 10**15, -2)), silver)
    cluster_by_key(silver, 1 << 20)
    assert silver.folders()[1:3] == folders_before[1:3] and len(silver.folders()) == 4
    # Version 2 gets its own snapshot, but version 3 still references two key ranges from version 1.
    silver.expire([0, 1])
    purge_versions(silver, NOW, ONE_WEEK, fold_oldest=True)
    assert [Path(folder).exists() for folder in folders_before] == [
        False,
        True,
        True,
        False,
    ]
    assert collect_amounts_by_id(
        reopen_warehouse(warehouse).silver.read()
    ) == expected | {5: -1, 10**15: -2}


def test_maintenance_compacts_single_row_rollback_and_refreshes_statistics(
    spark, warehouse
):
    warehouse = reopen_warehouse(warehouse, database=f"test_{uuid.uuid4().hex}")
    bronze_df = make_bronze_df(spark, *((1, n, n) for n in range(400)), (2, 0, 99_999))
    merge_batches(bronze_df, warehouse.silver)
    cluster_by_key(warehouse.silver, 1 << 20)
    undo_batch(warehouse.silver, 2)
    run_maintenance(warehouse)

    assert warehouse.silver.pending_changes() == []
    table_name = f"{warehouse.settings.database}.silver_transactions_parts"
    assert (
        dict(spark.sql(f"DESCRIBE EXTENDED {table_name} amount").collect())["max"]
        == "399.0000"
    )


def test_maintenance_compacts_ledger_feeds_and_keyed_auxiliary_tables(warehouse):
    for n in (1, 2):
        write_landing_file(
            warehouse, f"{n}.csv", f"transaction_id,price\n0,{n}0\n{n},30\n"
        )
        ingest_landing(warehouse)
        run_feeds(warehouse)
    tables = [*warehouse.stored_batch_tables(), *warehouse.stored_versioned_tables()]
    rows_before = [collect_sorted_rows(table.read()) for table in tables]

    run_maintenance(reopen_warehouse(warehouse))
    assert [len(table.folders()) for table in tables] == [1] * 6
    assert [collect_sorted_rows(table.read()) for table in tables] == rows_before


def test_maintenance_releases_expired_auxiliary_versions_and_orphaned_writes(
    spark, warehouse
):
    table = warehouse.versioned_table("gold/side")
    for _ in range(2):
        table.replace(spark.range(1))
    orphaned_folder = table.storage.stage(spark.range(1))

    released_folders = run_maintenance(
        reopen_warehouse(warehouse, utc_now() + 2 * ONE_WEEK)
    ).released
    assert [Path(folder).name for folder in released_folders] == [
        "version_no=0",
        Path(orphaned_folder).name,
    ]
    (report_path,) = Path(warehouse.path("released")).glob("2*.json")
    assert json.loads(report_path.read_text()) == {"folders": released_folders}
