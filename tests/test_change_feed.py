"""Test the per-batch change feed and the alerts that changes raise or clear."""

import re

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    make_bronze_df,
    get_physical_plan,
    collect_sorted_rows,
    make_silver_df,
)
from tillhouse.operators.alerts import alert_transitions
from tillhouse.operators.changes import build_change_feed
from tillhouse.operators.sketches import count_rows_and_find_hot_keys


def test_bronze_and_silver_are_each_shuffled_and_sorted_once(spark, capsys):
    bronze_df = make_bronze_df(spark, *((n % 3, n // 2, n % 30) for n in range(300)))
    plan = get_physical_plan(
        alert_transitions(bronze_df, make_silver_df(spark, [{"amount": 1}])), capsys
    )
    shuffle_keys = re.findall(r"hashpartitioning\((.*)#\d+L?, \d+\)", plan)
    assert shuffle_keys == ["transaction_id"] * 2
    assert plan.count("- Sort (") == 2


def test_hot_key_is_partially_aggregated_before_shuffle(spark, capsys):
    hot_key_rows = [
        (batch_no, 0, n if batch_no == 1 else -n)
        for batch_no in (1, 2)
        for n in range(40)
    ]
    bronze_df = make_bronze_df(
        spark, *hot_key_rows, *((1, n, 1) for n in range(1, 320))
    )
    alerts_df = alert_transitions(bronze_df, make_silver_df(spark, []))
    plan = get_physical_plan(alerts_df, capsys)
    assert plan.index("partial_max") < plan.index("hashpartitioning")
    assert collect_sorted_rows(alerts_df) == [
        (0, 1, "raised", None, None, 39),
        (0, 2, "cleared", None, 39, -39),
    ]


@pytest.mark.parametrize("size, flooding", [(0, []), (1, []), (30_000, [0])])
def test_detects_hot_keys_among_rare_and_null_keys(spark, size, flooding):
    key = F.expr("CASE WHEN id % 30 = 1 THEN 0 WHEN id % 3 > 0 THEN id END")
    assert count_rows_and_find_hot_keys(
        spark.range(size).withColumn("k", key), "k"
    ) == (size, flooding)


@pytest.mark.parametrize("quiet_ids", [0, 500])
def test_alerts_use_latest_valid_row_per_batch(spark, quiet_ids):
    rows = [(1, 0, 5), (1, 0, None), (2, 0, 19), (3, 0, 20), *[(1, None, 50)] * 40]
    rows += [(1, 1, 30), (1, 1, 2), (2, 1, 30), (2, 1, 30), (3, 1, 40)]
    rows += [(None, 2, 21), (-(2**31), 2, 1), (0, 2, 22), (2**31 - 1, 2, 2)]
    rows += [(1, 10 + n, 1) for n in range(quiet_ids)]
    bronze_df = make_bronze_df(spark, *rows)
    silver_df = make_silver_df(spark, [{"amount": 25}, {}])
    assert collect_sorted_rows(
        alert_transitions(bronze_df.union(bronze_df), silver_df).drop("user_id")
    ) == [
        (0, 1, "cleared", 25, 5),
        (0, 3, "raised", 19, 20),
        (1, 2, "raised", 2, 30),
        (2, -(2**31), "cleared", 21, 1),
        (2, 0, "raised", 1, 22),
        (2, 2**31 - 1, "cleared", 22, 2),
        (2, None, "raised", None, 21),
    ]
    assert (
        collect_sorted_rows(alert_transitions(make_bronze_df(spark), silver_df)) == []
    )


def test_duplicate_silver_id_raises_one_alert(spark):
    silver_df = make_silver_df(
        spark, [{"transaction_id": n, "amount": 5} for n in (7, 7, None)]
    )
    bronze_df = make_bronze_df(spark, (1, 7, 30), (2, 7, 40))
    assert collect_sorted_rows(alert_transitions(bronze_df, silver_df)) == [
        (7, 1, "raised", None, 5, 30)
    ]
    columns = ("batch_no", "old_amount", "new_amount", "replaced_in_batch")
    assert collect_sorted_rows(build_change_feed(bronze_df, silver_df), *columns) == [
        (1, 5, 30, 1),
        (1, 30, 30, 2),
        (2, 30, 40, 2),
        (2, 40, 40, None),
    ]
