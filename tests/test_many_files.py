"""Tests for queries over many landing files. All file contents, even corrupt, are synthetic."""

import pytest

from tests.awkward_export import write_export
from tests.builders import NOW, collect_sorted_rows
from tillhouse.plans import ingestion, medallion, recovery

TILLS = range(1000)
FILES = {
    f"till{n:03}.csv": f"transaction_id,price,shop\n{n},20,4\n".encode() for n in TILLS
}
UNREADABLE_FILES = {
    "empty.csv": b"",
    "latin.csv": b"transaction_id,payment\n3,caf\xe9\n",
}


@pytest.fixture(scope="module")
def replayed(spark, tmp_path_factory):
    """Return a query runner that collects columns and asserts Spark did not index every file."""
    landing_files = [
        {
            "file_name": name,
            "batch_no": 11,
            "file_arrival_time": NOW,
            "content": content,
        }
        for name, content in (FILES | UNREADABLE_FILES).items()
    ]
    empty_tables = dict.fromkeys(
        ("processed_files", "bronze_transactions", "silver_transactions"), []
    )
    export_dir = write_export(
        tmp_path_factory.mktemp("many"), empty_tables | {"landing_files": landing_files}
    )
    metrics = getattr(spark._jvm, "org.apache.spark.metrics.source.HiveCatalogMetrics")
    files_discovered = metrics.METRIC_FILES_DISCOVERED()

    def run_query(query, *column_names: str) -> list[tuple]:
        count_before = files_discovered.getCount()
        rows = collect_sorted_rows(query(spark, export_dir), *column_names)
        assert files_discovered.getCount() - count_before < len(FILES)
        return rows

    return run_query


def test_bronze_contains_records_from_all_files(replayed):
    rows = replayed(ingestion.bronze_ingest, "transaction_id", "file_name")
    assert rows == list(enumerate(FILES))


def test_loads_each_file_once_after_restart(replayed):
    rows = replayed(recovery.bronze_restart, "file_name", "row_count")
    assert rows == [(name, 1) for name in FILES]


def test_loads_each_file_once_after_checkpoint_loss(replayed):
    rows = replayed(
        recovery.ingest_after_lost_checkpoint, "file_name", "run_no", "row_count"
    )
    assert rows == [(name, 1, 1) for name in FILES]


def test_catch_up_merges_all_files_into_silver(replayed):
    rows = replayed(medallion.medallion_catch_up, "transaction_id", "file_name")
    assert rows == list(enumerate(FILES))


def test_rerun_finds_no_new_files(replayed):
    rows = replayed(medallion.medallion_rerun, "attempt", "new_files", "bronze_rows")
    assert rows == [(1, len(FILES), len(FILES)), (2, 0, len(FILES))]


def test_gold_totals_include_all_readable_files(replayed):
    rows = replayed(
        medallion.medallion_run, "total_records_processed", "total_transaction_value"
    )
    assert rows == [(len(FILES), 20 * len(FILES))]


def test_quarantines_only_unreadable_files(replayed):
    rows = replayed(ingestion.quarantine_poison_files, "file_name", "reason")
    assert rows == [("empty.csv", "no_header"), ("latin.csv", "invalid_utf8")]


def test_stores_new_column_values_from_all_files(replayed):
    rows = replayed(
        ingestion.schema_drift_ingest, "column_name", "data_type", "stored_values"
    )
    assert rows == [("shop", "bigint", len(FILES))]


def test_alert_lists_high_value_transactions_from_all_files(replayed):
    rows = replayed(medallion.scheduled_alert_rows, "transaction_id", "anomaly_count")
    assert rows == [(n, len(FILES)) for n in TILLS]


def test_loads_transcoded_file_alongside_processed_files(replayed):
    rows = replayed(
        ingestion.repair_quarantined_files, "quarantined_as", "file_name", "row_count"
    )
    assert rows == [("latin.csv", "latin.csv.utf8.csv", 1)]
