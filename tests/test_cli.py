"""Test the CLI and the reports and feeds it runs. All file contents are synthetic."""

import pytest

from tests.builders import (
    collect_amounts_by_id,
    make_bronze_df,
    write_landing_file,
    collect_sorted_rows,
)
from tillhouse import cli
from tillhouse.jobs.reports import REPORTS


@pytest.fixture
def tillhouse(spark, warehouse, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_cli(*args: str) -> str:
        cli.main(["--base-path", warehouse.settings.base_path, *args])
        return capsys.readouterr().out

    return run_cli


def test_recovers_from_corrupt_batch(spark, warehouse, tillhouse):
    warehouse.bronze.append_all(
        make_bronze_df(spark, (1, 1, 10), (2, 1, 2000), (3, 2, 5))
    )
    tillhouse("run")
    assert "revert" in tillhouse("undo", "2")
    assert collect_amounts_by_id(warehouse.silver.read()) == {1: 10, 2: 5}

    tillhouse("restore", "1")
    assert collect_amounts_by_id(warehouse.silver.read()) == {1: 10}
    assert collect_sorted_rows(warehouse.gold.read(), "total_transaction_value") == [
        (10.0,)
    ]
    assert "undo" in tillhouse("report", "versions")
    assert "silver_rows" in tillhouse("status")
    assert "rebuilt_as_of_1" in tillhouse("rebuild", "1")

    tillhouse("rebuild", "3", "--make-current")
    assert collect_sorted_rows(warehouse.gold.read(), "total_transaction_value") == [
        (2005.0,)
    ]


def test_repeated_rebuild_uses_current_bronze_and_evolved_schema(
    spark, warehouse, tillhouse
):
    warehouse.bronze.append_all(make_bronze_df(spark, (1, 1, 10)))
    tillhouse("rebuild", "2")
    warehouse.bronze.append_all(
        make_bronze_df(spark, (2, 2, 5)).selectExpr("*", "'web' AS channel")
    )
    tillhouse("--evolve-silver", "run", "--only", "silver")
    tillhouse("rebuild", "2", "--make-current")
    assert collect_sorted_rows(warehouse.silver.read(), "amount", "channel") == [
        (5, "web"),
        (10, None),
    ]


def test_recode_output_lists_all_files(spark, warehouse, tillhouse, tmp_path):
    for n in range(210):
        write_landing_file(warehouse, f"{n}.csv", b"caf\xe9")
    tillhouse("run", "--only", "bronze")
    tillhouse("recode", "--output", str(tmp_path / "recoded"))
    assert spark.read.parquet(str(tmp_path / "recoded")).count() == 210


def test_feeds_are_updated_from_bronze(spark, warehouse, tillhouse):
    warehouse.bronze.append_all(
        make_bronze_df(spark, (1, 1, 10), (1, 1, 10), (1, 2, 6))
    )
    tillhouse("--threshold", "9.5", "feeds")
    assert collect_amounts_by_id(
        warehouse.batch_table("feeds/high_value_alerts").read()
    ) == {1: 10}
    assert warehouse.batch_table("feeds/distinct_versions").read().count() == 2
    assert collect_sorted_rows(
        warehouse.versioned_table("gold/payment_tallies").read()
    ) == [(None, 2, 16, 1)]


def test_every_report_returns_rows_for_populated_warehouse(
    spark, warehouse, tillhouse, tmp_path
):
    header = "transaction_id,price,customer_id,product_id,transactional_date,shop\n"
    warehouse.bronze.append_all(make_bronze_df(spark, (1, 1, 1)))
    write_landing_file(
        warehouse, "merged.csv", header + "5,25,1,P1,3/1/2024 0:00,4\n6,x,1,P1,,4\n"
    )
    write_landing_file(warehouse, "empty.csv", "")
    tillhouse("run")
    write_landing_file(warehouse, "pending.csv", header + "5,3,1,P1,,4\n")
    tillhouse("run", "--only", "bronze")
    write_landing_file(warehouse, "unloaded.csv", header)

    assert [
        name
        for name, report in REPORTS.items()
        if not collect_sorted_rows(report(warehouse))
    ] == []
    tillhouse("report", "pending-merges", "--output", str(tmp_path / "pending"))
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "pending"))) == [
        (3, 1, 0, 0, 1, 0, 1)
    ]
