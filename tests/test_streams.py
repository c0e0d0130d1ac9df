"""Tests that downstream streams stay idempotent after a failure between write and checkpoint."""

from functools import partial

import pytest

from tests.builders import (
    NOW,
    make_bronze_df,
    make_bronze_row,
    get_data_file_mtimes,
    reopen_warehouse,
    collect_sorted_rows,
    make_silver_df,
)
from tillhouse.plans.recovery import interrupt_after_write
from tillhouse.session import configured
from tillhouse.sources.batches import BatchTable
from tillhouse.sources.versions import VersionedTable
from tillhouse.streaming import feeds, kpis
from tillhouse.streaming.drain import run_available_now


def fail_once_after(monkeypatch, table_class, method_name: str, run_stream) -> None:
    original_write = getattr(table_class, method_name)
    write_results = []

    def run_with_failure(inject_failure):
        def write_then_fail(*args):
            write_results.append(original_write(*args))
            inject_failure()

        with monkeypatch.context() as patcher:
            patcher.setattr(table_class, method_name, write_then_fail)
            run_stream()

    interrupt_after_write(run_with_failure)
    assert len(write_results) == 1


def test_alert_is_emitted_once_despite_restart_and_corrections(
    spark, warehouse, monkeypatch
):
    def run_stream():
        return feeds.feed_high_value_alerts(reopen_warehouse(warehouse))

    warehouse.bronze.append_all(
        make_bronze_df(spark, (1, 1, 20), (1, 1, 30), (1, 2, 19))
    )
    fail_once_after(monkeypatch, BatchTable, "append", run_stream)
    warehouse.bronze.append_all(
        make_bronze_df(spark, (2, 1, 5), (2, 1, 40), (2, 2, 21))
    )
    assert collect_sorted_rows(
        run_stream().read(), "transaction_id", "amount", "first_batch_no"
    ) == [
        (1, 20, 1),
        (2, 21, 2),
    ]


@pytest.mark.parametrize("failing_write", ["apply", "replace"])
def test_correction_retracts_previous_value_once_despite_restart(
    spark, warehouse, monkeypatch, failing_write
):
    def run_stream():
        return kpis.keep_corrected_tallies(reopen_warehouse(warehouse))

    warehouse.bronze.append_all(
        make_bronze_df(spark, make_bronze_row(1, 1, 25, payment="a"), (1, 2, 1))
    )
    run_stream()
    warehouse.bronze.append_all(make_bronze_df(spark, (2, 1, 5), (2, 3, 20)))
    fail_once_after(monkeypatch, VersionedTable, failing_write, run_stream)
    assert collect_sorted_rows(run_stream().read()) == [(None, 3, 26, 1)]


def test_stale_out_of_order_record_does_not_change_totals(spark, warehouse):
    for row in ((2, 1, 5), (1, 1, 25)):
        kpis.update_payment_totals(warehouse, make_bronze_df(spark, row))
        assert collect_sorted_rows(kpis.keep_corrected_tallies(warehouse).read()) == [
            (None, 1, 5, 0)
        ]


def test_resumed_gold_stream_reads_only_new_rows(spark, warehouse):
    silver = warehouse.batch_table("silver/appended")
    for amount in (10, 20):
        silver.append(make_silver_df(spark, [{"amount": amount}]))
        kpis.update_gold_running_totals(
            silver.stream(), warehouse.gold, warehouse.checkpoint("gold")
        )
        for path in get_data_file_mtimes(warehouse.path("silver/appended")):
            path.write_text("spoilt for the test, so that reading it again would fail")
    assert collect_sorted_rows(warehouse.gold.read()) == [(1, 2, NOW, 30.0, 15.0, 1)]


def test_late_arriving_row_updates_only_its_hourly_window(
    spark, warehouse, monkeypatch
):
    silver = warehouse.batch_table("silver/appended")
    old_event_time = NOW.replace(year=2001)
    silver.append(
        make_silver_df(
            spark,
            [{"amount": 1, "transaction_time": t} for t in (old_event_time, NOW, None)],
        )
    )
    run_stream = partial(kpis.keep_hourly_kpis, warehouse, silver.stream())
    run_stream()
    silver.append(
        make_silver_df(
            spark,
            [{"amount": 21, "transaction_time": old_event_time.replace(minute=59)}],
        )
    )
    fail_once_after(monkeypatch, VersionedTable, "apply", run_stream)

    hourly_table = run_stream()
    assert collect_sorted_rows(hourly_table.read()) == [
        (old_event_time, 2, 22.0, 11.0, 1),
        (NOW, 1, 1.0, 1.0, 0),
    ]
    assert hourly_table.latest().changed == {"update": 1}


def test_tuning_respects_user_config_and_resets_after_run(spark, warehouse):
    user_key = "spark.sql.files.maxPartitionBytes"
    tuned_key = "spark.sql.files.openCostInBytes"
    captured_conf = {}

    def capture_conf(batch_df, _batch_id):
        captured_conf.update(
            {key: batch_df.sparkSession.conf.get(key) for key in (user_key, tuned_key)}
        )

    warehouse.bronze.append_all(make_bronze_df(spark, (1, 1, 1)))
    with configured(spark, {user_key: "5m"}):
        tuning = {user_key: "1m", tuned_key: "1m"}
        run_available_now(
            warehouse.bronze.stream(),
            warehouse.checkpoint("look"),
            capture_conf,
            tuning=tuning,
        )
    assert captured_conf == {user_key: "5m", tuned_key: "1m"}
    assert [spark.conf.get(key, None) for key in captured_conf] == [None, None]
