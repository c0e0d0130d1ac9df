"""Tests for file names with glob characters. All data, including corrupt content, is synthetic."""

import pytest

from tests.awkward_export import write_export
from tests.builders import NOW, count_resolved_paths, collect_sorted_rows
from tillhouse.plans import ingestion, medallion, recovery, replay

FILES = {
    "a[1].csv": b"transaction_id,price,shop\n1,25,4\n",
    "b.csv": b"transaction_id,price\n2,3\n",
    "c{1}.csv": b"transaction_id,payment\n3,caf\xe9\n",
}


@pytest.fixture
def replayed(spark, tmp_path, tmp_path_factory, monkeypatch):
    """Return a helper that collects a query's columns and asserts its stream repeated no path."""
    monkeypatch.setattr(replay, "scratch_folder", lambda *_: str(tmp_path))
    landing_files = [
        {
            "file_name": name,
            "batch_no": 11,
            "file_arrival_time": NOW,
            "content": content,
        }
        for name, content in FILES.items()
    ]
    empty_tables = dict.fromkeys(
        ("processed_files", "bronze_transactions", "silver_transactions"), []
    )
    export_dir = write_export(
        tmp_path_factory.mktemp("wildcards"),
        empty_tables | {"landing_files": landing_files},
    )

    def run_query(query, *column_names: str) -> list[tuple]:
        rows = collect_sorted_rows(query(spark, export_dir), *column_names)
        assert count_resolved_paths(tmp_path) == []
        return rows

    return run_query


def test_bronze_preserves_original_file_names(replayed):
    rows = replayed(ingestion.bronze_ingest, "file_name", "file_arrival_time")
    assert rows == [("a[1].csv", NOW), ("b.csv", NOW)]


def test_each_file_is_ingested_once_after_restart(replayed):
    rows = replayed(recovery.bronze_restart, "file_name", "row_count")
    assert rows == [("a[1].csv", 1), ("b.csv", 1)]


def test_each_file_is_ingested_once_after_checkpoint_loss(replayed):
    rows = replayed(
        recovery.ingest_after_lost_checkpoint, "file_name", "run_no", "row_count"
    )
    assert rows == [("a[1].csv", 1, 1), ("b.csv", 1, 1)]


def test_catch_up_preserves_original_file_names_in_silver(replayed):
    rows = replayed(medallion.medallion_catch_up, "transaction_id", "file_name")
    assert rows == [(1, "a[1].csv"), (2, "b.csv")]


def test_rerun_finds_no_new_files(replayed):
    rows = replayed(medallion.medallion_rerun, "attempt", "new_files", "bronze_rows")
    assert rows == [(1, 2, 2), (2, 0, 2)]


def test_gold_totals_include_all_readable_files(replayed):
    rows = replayed(
        medallion.medallion_run, "total_records_processed", "total_transaction_value"
    )
    assert rows == [(2, 28)]


def test_unreadable_file_is_quarantined_once(replayed):
    rows = replayed(ingestion.quarantine_poison_files, "file_name", "reason")
    assert rows == [("c{1}.csv", "invalid_utf8")]


def test_schema_drift_ingest_stores_new_column(replayed):
    rows = replayed(
        ingestion.schema_drift_ingest, "column_name", "data_type", "stored_values"
    )
    assert rows == [("shop", "bigint", 1)]


def test_alert_includes_high_value_transaction(replayed):
    rows = replayed(
        medallion.scheduled_alert_rows, "transaction_id", "amount", "anomaly_count"
    )
    assert rows == [(1, 25, 1)]


def test_quarantined_file_is_ingested_after_transcoding(replayed):
    rows = replayed(
        ingestion.repair_quarantined_files, "quarantined_as", "file_name", "row_count"
    )
    assert rows == [("c{1}.csv", "c{1}.csv.utf8.csv", 1)]
