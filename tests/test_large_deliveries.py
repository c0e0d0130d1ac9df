"""Tests for deliveries too large to broadcast. All file contents, even corrupt, are synthetic."""

from functools import partial
from pathlib import Path
from unittest.mock import Mock

import pytest

from tests.awkward_export import write_export
from tests.builders import (
    NOW,
    columns,
    write_landing_file,
    get_physical_plan,
    collect_sorted_rows,
    make_silver_df,
)
from tests.comparison import assert_matches_sql
from tillhouse.jobs.gold import refresh_gold
from tillhouse.operators import records
from tillhouse.plans import ingestion, ingestion_sql, medallion
from tillhouse.scratch import materialize
from tillhouse.session import configured
from tillhouse.streaming.bronze import ingest_landing, profile_new_files

FILES = {
    f"till{n:04}.csv": f"transaction_id,price\n{n},20\n".encode() for n in range(1700)
}


@pytest.fixture(scope="module")
def large_dir(tmp_path_factory) -> str:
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
    return write_export(
        tmp_path_factory.mktemp("large"),
        empty_tables | {"landing_files": landing_files},
    )


@pytest.fixture
def joins(monkeypatch, capsys) -> list[bool]:
    """Record whether the plan of each `bind_fields` call contains a broadcast or shuffle join."""
    original_bind_fields = records.bind_fields
    join_flags = []

    def record_join_usage(*args):
        bound_df = original_bind_fields(*args)
        join_flags.append("Join" in get_physical_plan(bound_df, capsys))
        return bound_df

    monkeypatch.setattr(records, "bind_fields", record_join_usage)
    return join_flags


def test_catch_up_passes_layouts_to_read_tasks_without_join(spark, large_dir, joins):
    silver_df = medallion.medallion_catch_up(spark, large_dir)
    assert collect_sorted_rows(silver_df, "transaction_id", "file_name") == list(
        enumerate(FILES)
    )
    assert joins == [False]


def test_edge_case_files_match_sql_without_broadcast(
    spark, awkward_dir, joins, monkeypatch
):
    monkeypatch.setattr(records, "_MAX_BROADCAST_BYTES", 0)
    bronze_df = ingestion.bronze_ingest(spark, awkward_dir).drop("rescued_data")
    assert_matches_sql(bronze_df, ingestion_sql.BRONZE_RECORDS, awkward_dir)
    assert set(joins) == {False}


def test_preserves_line_numbers_across_blocks(spark, warehouse, joins, monkeypatch):
    monkeypatch.setattr(records, "_MAX_BROADCAST_BYTES", 0)
    body = "".join(
        f"{n},1\r\n" + "\n" * (n % 3) + "\r\n" * (n % 2) for n in range(1, 801)
    )
    write_landing_file(
        warehouse,
        "a [1]+%20é.csv",
        "\ufeff" + "\n" * 1500 + "transaction_id,price\n" + body,
    )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        ingest_landing(warehouse)

    bronze_rows = collect_sorted_rows(
        warehouse.bronze.read(), "line_no", "transaction_id", "price"
    )
    assert bronze_rows == [(n, n, 1) for n in range(1, 801)]
    assert joins == [False]


def test_infers_new_column_type_only_from_files_containing_it(warehouse, joins):
    write_landing_file(warehouse, "usual.csv", "transaction_id\n1\n")
    write_landing_file(warehouse, "wider.csv", "transaction_id,rate\n2,4\n3,0.5\n")
    lines_df = records.number_lines(warehouse.landing.read_lines())
    materialize_blocks = partial(materialize, label="blocks")
    delivery = records.describe_delivery(
        lines_df, profile_new_files(warehouse, lines_df), materialize_blocks
    )
    Path(warehouse.path("landing/usual.csv")).unlink()

    fields = records.delivered_columns(delivery, warehouse.bronze.schema())
    assert [field.simpleString() for field in fields] == [
        "transaction_id:bigint",
        "rate:double",
    ]
    assert joins == [False]


def test_quarantines_long_named_files_without_indexing_or_broadcast(
    spark, warehouse, capsys
):
    file_names = [f"{n}{'売上' * 41}.csv" for n in range(3)]
    file_contents = [b"", b"\xff", b"transaction_id\n1"]
    files_df = columns(
        spark, file_name=file_names, file_arrival_time=[NOW] * 3, content=file_contents
    )
    warehouse.landing.deliver(files_df)
    profile_df = profile_new_files(
        warehouse, records.number_lines(warehouse.landing.read_lines())
    )
    assert [path for path in profile_df.inputFiles() if path.endswith(".json")] == []
    assert "Broadcast" not in get_physical_plan(profile_df, capsys)

    assert [ingest_landing(warehouse).quarantined_files for _ in range(2)] == [2, 0]
    reasons = collect_sorted_rows(warehouse.quarantined(), "file_name", "reason")
    assert reasons == [(file_names[0], "no_header"), (file_names[1], "invalid_utf8")]
    assert collect_sorted_rows(warehouse.bronze.read(), "file_name") == [
        (file_names[2],)
    ]


def test_rerun_log_does_not_reference_layer_data_files(spark, large_dir, joins):
    log_df = medallion.medallion_rerun(spark, large_dir)
    file_count = len(FILES)
    expected_totals = (file_count, file_count, 20 * file_count)
    assert collect_sorted_rows(log_df) == [
        (11, 1, file_count, *expected_totals),
        (11, 2, 0, *expected_totals),
    ]
    assert [path for path in log_df.inputFiles() if "/transactions/" in path] == []
    assert joins == [False]


def test_medallion_run_does_not_broadcast_layouts(spark, large_dir, joins):
    gold_df = medallion.medallion_run(spark, large_dir)
    totals = collect_sorted_rows(
        gold_df, "total_records_processed", "total_transaction_value"
    )
    assert totals == [(len(FILES), 20 * len(FILES))]
    assert joins == [False]


@pytest.mark.parametrize("names", [[], ["a.csv", "b.csv"]])
def test_lists_files_and_sizes_in_one_spark_job(spark, warehouse, names):
    sc = spark.sparkContext
    job_group = warehouse.settings.base_path
    for name in names:
        write_landing_file(warehouse, name, name)
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        lines_df = warehouse.landing.read_lines()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)

    assert collect_sorted_rows(lines_df, "line") == [(name,) for name in names]
    assert len(sc.statusTracker().getJobIdsForGroup(job_group)) == 1


def test_scheduled_alert_handles_large_delivery_without_broadcast(
    spark, large_dir, joins
):
    alert_df = medallion.scheduled_alert_rows(spark, large_dir)
    expected = [(n, len(FILES)) for n in range(len(FILES))]
    assert collect_sorted_rows(alert_df, "transaction_id", "anomaly_count") == expected
    assert joins == [False]


def test_gold_refresh_and_alert_share_one_silver_read(spark, warehouse, monkeypatch):
    warehouse.silver.replace(make_silver_df(spark, [{"amount": 5}, {"amount": 20}]))
    read_spy = Mock(wraps=warehouse.silver.read)
    monkeypatch.setattr(warehouse.silver, "read", read_spy)

    assert [refresh_gold(warehouse) for _ in range(2)] == [True, False]
    assert read_spy.call_count == 1
    assert collect_sorted_rows(warehouse.gold.read(), "total_records_processed") == [
        (2,)
    ]
    assert collect_sorted_rows(warehouse.alerts.rows(1), "transaction_id") == [(1,)]
