"""Tests for merging Bronze batches into Silver."""

import uuid
from datetime import UTC, datetime
from functools import partial

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import (
    collect_amounts_by_id,
    make_bronze_df,
    make_bronze_row,
    columns,
    get_physical_plan,
    reopen_warehouse,
    collect_sorted_rows,
    find_shuffled_folders,
    make_silver_df,
)
from tillhouse.jobs.medallion import merge_backlog
from tillhouse.jobs.recovery import get_version_history
from tillhouse.jobs.setup import initialize_warehouse
from tillhouse.model import SILVER_SCHEMA
from tillhouse.operators.cleanse import map_columns
from tillhouse.operators.merge import upsert
from tillhouse.plans.recovery import interrupt_after_write
from tillhouse.plans.replay import create_empty_warehouse
from tillhouse.session import configured
from tillhouse.sources.export import read_bronze_and_silver
from tillhouse.streaming.silver import merge_batches, compute_merge_changes


def test_last_valid_record_overwrites_all_columns_regardless_of_event_time(
    spark, warehouse
):
    original_row = make_bronze_row(
        1, 7, 25, payment="p", transactional_date="3/2/2024 0:00"
    )
    backdated_row = make_bronze_row(2, 7, -1, transactional_date="1/1/2001 0:00")
    for batch in (
        [original_row],
        [(2, 7, 3), backdated_row, (2, 7, None), (2, None, 4)],
    ):
        warehouse.bronze.append_all(make_bronze_df(spark, *batch))
        merge_backlog(warehouse)

    silver_df = warehouse.silver.read()
    assert silver_df.schema == SILVER_SCHEMA
    assert collect_sorted_rows(
        silver_df, "transaction_id", "amount", "payment", "transaction_time"
    ) == [(7, -1, None, datetime(2001, 1, 1, tzinfo=UTC))]


@settings(max_examples=4, deadline=None, database=None)
@given(
    rows=st.lists(
        st.tuples(
            st.integers(1, 4),
            st.none() | st.integers(0, 6),
            st.none() | st.integers(-1, 30),
        ),
        min_size=15,
    ),
    split_batch_no=st.integers(0, 4),
)
def test_merge_result_is_independent_of_run_boundaries(spark, rows, split_batch_no):
    rows = sorted(rows, key=lambda row: row[0])
    bronze_df = make_bronze_df(spark, *rows)
    silver = create_empty_warehouse(spark).silver
    merge_batches(bronze_df.filter(F.col("batch_no") <= split_batch_no), silver)
    merge_batches(bronze_df, silver)

    assert merge_batches(bronze_df, silver) == []
    assert collect_amounts_by_id(silver.read()) == {
        key: price for _, key, price in rows if None not in (key, price)
    }


def test_replayed_batch_is_counted_once(spark, warehouse):
    warehouse.silver.replace(make_silver_df(spark, [{"amount": 1}]))
    warehouse.bronze.append_all(
        make_bronze_df(spark, (1, 0, 2), (1, 1, 3), (1, 1, 4), (1, None, 5))
    )
    interrupt_after_write(partial(merge_backlog, warehouse))
    assert warehouse.silver.latest().number == 1
    warehouse.bronze.append_all(make_bronze_df(spark, (2, 1, 6)))
    merge_backlog(reopen_warehouse(warehouse))

    merges_df = get_version_history(warehouse.silver).filter("operation = 'merge'")
    metrics = (
        "batch_no",
        "input_rows",
        "null_dropped",
        "duplicates_dropped",
        "updates",
        "inserts",
    )
    assert collect_sorted_rows(merges_df, *metrics) == [
        (1, 4, 1, 1, 1, 1),
        (2, 1, 0, 0, 1, 0),
    ]
    assert collect_amounts_by_id(warehouse.silver.read()) == {0: 2, 1: 6}


def test_additional_rows_for_merged_batch_raise_error(spark, warehouse):
    merge_batches(make_bronze_df(spark, (1, 1, 1), (1, 2, 2)), warehouse.silver)
    with pytest.raises(ValueError, match="batch 1 was already merged"):
        merge_batches(make_bronze_df(spark, (1, 3, 3)), warehouse.silver)


def test_stored_rows_are_not_shuffled_when_auto_broadcast_is_disabled(
    spark, warehouse, sample_dir
):
    warehouse = reopen_warehouse(warehouse, database=f"test_{uuid.uuid4().hex}")
    bronze_df, silver_df = read_bronze_and_silver(spark, sample_dir)
    warehouse.silver.replace(silver_df)
    versions = merge_batches(bronze_df.filter("batch_no <= 5"), warehouse.silver)
    assert all(version.changed["update"] for version in versions)
    initialize_warehouse(warehouse)

    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        catalog_df = spark.table(f"{warehouse.settings.database}.silver_transactions")
        assert (
            find_shuffled_folders(catalog_df)
            == find_shuffled_folders(warehouse.silver.read())
            == set()
        )
        shuffled_folders = find_shuffled_folders(
            compute_merge_changes(bronze_df.filter("batch_no > 5"), warehouse.silver)
        )
        assert shuffled_folders and all(
            sample_dir in folder for folder in shuffled_folders
        )
        assert collect_sorted_rows(catalog_df) == collect_sorted_rows(
            warehouse.silver.read()
        )


def test_read_skips_most_inserts_when_scanning_for_updated_ids(spark, warehouse):
    row_count = 200_000
    silver = reopen_warehouse(warehouse, buckets=1).silver
    updated_ids = range(0, row_count, 1000)
    silver.replace(
        make_silver_df(spark, [{"transaction_id": n, "amount": 1} for n in updated_ids])
    )
    ids = F.explode(F.expr(f"sequence(0L, {row_count - 1})"))
    merge_batches(
        make_bronze_df(spark, (1, 0, 2)).withColumn("transaction_id", ids), silver
    )

    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        amount_counts_df = silver.read().groupBy("amount").count()
        assert amount_counts_df.collect() == [(2, row_count)]
    leaves = amount_counts_df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = map(leaves.apply, range(leaves.size()))
    assert (
        sum(scan.longMetric("numOutputRows").value() for scan in scans)
        < 1.2 * row_count
    )


def test_merge_matches_sparse_ids_across_buckets(spark, warehouse):
    ids = {
        -(2**63),
        2**63 - 1,
        *((-3) ** n for n in range(39)),
        *(2**n for n in range(62)),
    }
    warehouse.silver.replace(
        make_silver_df(spark, [{"transaction_id": k, "amount": 1} for k in ids])
    )
    batch_df = make_bronze_df(spark, *((1, key, 2) for key in (*ids, 6)))

    (version,) = merge_batches(batch_df, reopen_warehouse(warehouse, buckets=5).silver)
    assert version.changed == {"update": len(ids), "insert": 1}
    assert collect_amounts_by_id(warehouse.silver.read()) == dict.fromkeys((*ids, 6), 2)


@pytest.mark.parametrize("evolve", [False, True])
def test_silver_adds_columns_only_with_schema_evolution_enabled(
    spark, warehouse, evolve
):
    warehouse.silver.replace(make_silver_df(spark, [{"amount": 1}]))
    warehouse.bronze.append_all(
        make_bronze_df(spark, (1, 1, 2)).withColumn("shop.no", F.lit(4))
    )
    merge_backlog(reopen_warehouse(warehouse, evolve_silver=evolve))

    silver_df = warehouse.silver.read()
    assert silver_df.columns == SILVER_SCHEMA.names + ["shop.no"] * evolve
    assert [row[15:] for row in collect_sorted_rows(silver_df)] == (
        [(None,), (4,)] if evolve else [(), ()]
    )


def test_column_alias_applies_only_when_target_is_missing(spark):
    source_df = columns(spark, customer_id="abc", price="123", amount=["9", "", None])
    assert collect_sorted_rows(map_columns(source_df), "user_id", "amount") == [
        ("a", "9"),
        ("b", ""),
        ("c", None),
    ]
    assert collect_sorted_rows(map_columns(source_df, fall_back=True), "amount") == [
        ("2",),
        ("3",),
        ("9",),
    ]


def test_upsert_is_idempotent(spark):
    target_df = columns(spark, k=[1, 2], v="ab")
    source_df = columns(spark, k=[2, 3], w="cd")
    assert collect_sorted_rows(upsert(target_df, source_df, "k")) == [
        (1, "a"),
        (2, None),
        (3, None),
    ]
    merged_twice_df = upsert(
        upsert(target_df, source_df, "k", evolve=True), source_df, "k", evolve=True
    )
    assert collect_sorted_rows(merged_twice_df) == [
        (1, "a", None),
        (2, None, "c"),
        (3, None, "d"),
    ]


def test_upsert_does_not_broadcast_small_source(spark, capsys):
    merged_df = upsert(spark.range(1000), spark.range(900, 1100), "id")
    plan = get_physical_plan(merged_df, capsys)
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    assert collect_sorted_rows(merged_df) == [(n,) for n in range(1100)]


def test_upsert_distributes_target_rows_across_all_partitions(spark, capsys):
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "5",
    }
    with configured(spark, spark_conf):
        merged_df = upsert(spark.range(1000), spark.range(900, 1100), "id")
        key_partitions = collect_sorted_rows(
            merged_df.withColumn("task", F.spark_partition_id())
        )
        plan = get_physical_plan(merged_df, capsys)
    assert len({partition_id for key, partition_id in key_partitions if key < 900}) == 5
    assert plan.rindex("hashpartitioning") < plan.index("Join type")
