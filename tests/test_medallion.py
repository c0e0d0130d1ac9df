"""Tests for end-to-end pipeline runs and catalog registration. File contents are synthetic."""

import json
import logging
import uuid
from datetime import timedelta
from decimal import Decimal

import pytest

from tests.builders import (
    NOW,
    make_bronze_df,
    get_data_file_mtimes,
    write_landing_file,
    reopen_warehouse,
    collect_sorted_rows,
    make_silver_df,
)
from tillhouse import Settings
from tillhouse.jobs import gold, medallion, recovery
from tillhouse.jobs.clustering import cluster_by_key
from tillhouse.jobs.setup import initialize_warehouse
from tillhouse.jobs.status import get_layer_status, get_gold_status
from tillhouse.streaming.silver import merge_batches


@pytest.fixture
def database() -> str:
    return f"test_{uuid.uuid4().hex}"


def get_logged_warnings(caplog) -> list[dict]:
    warning_records = (
        r
        for r in caplog.records
        if r.name == "tillhouse" and r.levelno == logging.WARNING
    )
    return [json.loads(record.message) for record in warning_records]


def test_initial_load_rerun_correction_and_unknown_schema(
    spark, warehouse, database, caplog
):
    warehouse = reopen_warehouse(warehouse, database=database, evolve_silver=True)
    write_landing_file(
        warehouse, "base.csv", "transaction_id,price\n1,-1\n2,0\n3,19.00\n4,25\n"
    )
    medallion.run_layers(warehouse)
    assert collect_sorted_rows(warehouse.gold.read()) == [(1, 4, NOW, 43.0, 10.75, 1)]

    later_warehouse = reopen_warehouse(warehouse, NOW + timedelta(days=1))
    mtimes_before = get_data_file_mtimes(warehouse.settings.base_path)
    assert not medallion.run_layers(later_warehouse).gold_refreshed
    assert get_data_file_mtimes(warehouse.settings.base_path) == mtimes_before

    write_landing_file(warehouse, "fix.csv", "transaction_id,price,amount\n4,5,1000\n")
    write_landing_file(warehouse, "foreign.csv", "InvoiceNo,Quantity\n70,2\n")
    assert medallion.run_layers(later_warehouse).merged_batches == [2]
    assert collect_sorted_rows(spark.table(f"{database}.gold_kpi_metrics")) == [
        (1, 4, later_warehouse.clock(), 23.0, 5.75, 0)
    ]
    assert collect_sorted_rows(
        spark.table(f"{database}.silver_transactions")
    ) == collect_sorted_rows(warehouse.silver.read())
    assert (
        spark.table(f"{database}.bronze_transactions").filter("InvoiceNo = 70").count()
        == 1
    )
    assert [
        (w["anomaly_count"], w["top_ids"]) for w in get_logged_warnings(caplog)
    ] == [(1, "4")]


def test_supports_special_and_reserved_header_names(spark, warehouse, database):
    column_names = [
        "*",
        " ",
        "line",
        "_picked_row",
        "_metadata",
        "I",
        "\u0131",
        "\u0130",
        "/*",
        "later",
    ]
    values = range(len(column_names))
    write_landing_file(
        warehouse,
        "a.csv",
        f"transaction_id,price,{','.join(column_names)}\n1,2,{','.join(map(str, values))}",
    )
    medallion.run_layers(
        reopen_warehouse(warehouse, database=database, evolve_silver=True)
    )

    (row,) = collect_sorted_rows(spark.table(f"{database}.silver_transactions"))
    assert row[15:] == tuple(values)


def test_empty_landing_folder_produces_empty_typed_tables(spark, warehouse, database):
    medallion.run_layers(reopen_warehouse(warehouse, database=database))
    for table in ("bronze_transactions", "silver_transactions", "gold_kpi_metrics"):
        assert spark.table(f"{database}.{table}").count() == 0
    status_df = get_layer_status(
        warehouse.manifest(), warehouse.bronze.read(), warehouse.silver.read()
    )
    assert collect_sorted_rows(status_df) == [(0, None, 0, 0, None, None, None, 0)]


def test_failed_stage_aborts_run_and_retry_resumes(spark, warehouse, monkeypatch):
    warehouse.bronze.append_all(make_bronze_df(spark, (1, 1, 30)))
    with monkeypatch.context() as patcher, pytest.raises(ZeroDivisionError):
        patcher.setattr(medallion, "merge_backlog", lambda _: 1 / 0)
        medallion.run_layers(warehouse)
    assert warehouse.gold.latest() is None

    report = medallion.run_layers(warehouse)
    assert (report.ingested.batches, report.merged_batches, report.gold_refreshed) == (
        [],
        [1],
        True,
    )


def test_retry_alerts_once_after_failure_following_gold_commit(
    spark, warehouse, monkeypatch, caplog
):
    warehouse.silver.replace(make_silver_df(spark, [{"amount": 25}]))
    with monkeypatch.context() as patcher, pytest.raises(ZeroDivisionError):
        patcher.setattr(warehouse.alerts, "add", lambda *_: 1 / 0)
        gold.refresh_gold(warehouse)

    assert [gold.refresh_gold(warehouse) for _ in range(2)] == [False, False]
    assert [warning["anomaly_count"] for warning in get_logged_warnings(caplog)] == [1]


def test_gold_and_alerts_reflect_merges_and_restores(spark, warehouse):
    silver_rows = [
        {"amount": 20 + n, "user_id": 7, "payment": "visa"} for n in range(150)
    ]
    warehouse.silver.replace(make_silver_df(spark, silver_rows))
    gold.refresh_gold(warehouse)
    later_warehouse = reopen_warehouse(warehouse, NOW + timedelta(days=1))
    merge_batches(
        make_bronze_df(spark, (1, 0, 19), (1, 500, 1000)), later_warehouse.silver
    )
    gold.refresh_gold(later_warehouse)
    selected_columns = ("latest_data_freshness", "total_transaction_value")
    assert collect_sorted_rows(later_warehouse.gold.read(), *selected_columns) == [
        (later_warehouse.clock(), 15_174)
    ]

    cluster_by_key(later_warehouse.silver, 1 << 20)
    assert not gold.refresh_gold(later_warehouse)
    recovery.restore(later_warehouse.silver, later_warehouse.silver.versions()[0])
    gold.refresh_gold(later_warehouse)
    assert collect_sorted_rows(later_warehouse.gold.read(), *selected_columns) == [
        (NOW, 14_175)
    ]

    original_rows = [(n, 7, 20 + n, "visa") for n in range(150)]
    corrected_rows = [*original_rows[1:], (500, None, 1000, None)]
    assert [collect_sorted_rows(later_warehouse.alerts.rows(n)) for n in (1, 2, 3)] == [
        original_rows,
        corrected_rows,
        original_rows,
    ]
    assert later_warehouse.alerts.message(2).first().top_ids.startswith("500,149,148,")


def test_alerts_once_per_run_number_even_without_new_data(spark, warehouse, caplog):
    warehouse.silver.replace(make_silver_df(spark, [{"amount": 25}]))
    for run_no in (1, 1, None, 2):
        gold.refresh_gold(warehouse, run_no)
    assert len(get_logged_warnings(caplog)) == 2


def test_gold_status_reports_stored_metrics_and_staleness(spark, warehouse):
    def collect_status():
        selected_columns = (
            "total_transaction_value",
            "avg_transaction_value",
            "silver_rows",
            "gold_stale",
        )
        return collect_sorted_rows(get_gold_status(warehouse), *selected_columns)

    assert collect_status() == []
    warehouse.silver.replace(make_silver_df(spark, [{"amount": "0.125"}] * 3))
    gold.refresh_gold(warehouse)
    merge_batches(make_bronze_df(spark, (1, None, 5)), warehouse.silver)
    assert collect_status() == [(0.38, 0.12, 3, False)]
    merge_batches(make_bronze_df(spark, (2, 9, 5)), warehouse.silver)
    assert collect_status() == [(0.38, 0.12, 4, True)]


def test_daily_totals_refresh_writes_only_changed_days(spark, warehouse):
    daily_rows = [
        {"amount": 1, "transaction_time": NOW + timedelta(days=n)} for n in range(3)
    ]
    gold.refresh_daily_totals(warehouse, make_silver_df(spark, daily_rows))
    mtimes_before = get_data_file_mtimes(warehouse.path("gold"))
    gold.refresh_daily_totals(
        warehouse,
        make_silver_df(spark, [daily_rows[0] | {"amount": 4}, *daily_rows[1:]]),
    )

    changes_df = warehouse.versioned_table("gold/daily_totals").changes([1])
    assert collect_sorted_rows(changes_df, "event_day", "total_amount") == [
        (NOW.date(), 4)
    ]
    assert mtimes_before.items() <= get_data_file_mtimes(warehouse.path("gold")).items()


def test_threshold_change_triggers_gold_refresh(spark, warehouse):
    warehouse.silver.replace(make_silver_df(spark, [{"amount": 25}]))
    assert gold.refresh_gold(warehouse)
    assert gold.refresh_gold(reopen_warehouse(warehouse, threshold=Decimal("25.5")))
    assert collect_sorted_rows(warehouse.gold.read(), "anomalous_high_value_count") == [
        (0,)
    ]


def test_layer_status_rounds_half_to_even(spark, warehouse):
    silver_df = make_silver_df(spark, [{"amount": "0.125"}] * 3)
    status_df = get_layer_status(
        warehouse.manifest(), warehouse.bronze.read(), silver_df
    )
    assert collect_sorted_rows(
        status_df, "total_transaction_value", "avg_transaction_value"
    ) == [(0.38, 0.12)]


def test_rejects_database_owned_by_another_warehouse(warehouse, database, tmp_path):
    initialize_warehouse(reopen_warehouse(warehouse, database=database))
    with pytest.raises(ValueError, match="does not belong"):
        medallion.run_layers(
            reopen_warehouse(
                warehouse, database=database, base_path=str(tmp_path / "other")
            )
        )


@pytest.mark.parametrize(
    "wrong",
    [
        {"base_path": "/"},
        {"base_path": "/a/*"},
        {"database": "a; b"},
        {"target_file_bytes": 0},
    ],
)
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError):
        Settings(**{"base_path": "/a", **wrong})
