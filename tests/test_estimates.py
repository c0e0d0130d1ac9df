"""Test that approximate and nondeterministic queries meet their guarantees."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal

import pytest

from tests.builders import (
    NOW,
    make_bronze_df,
    get_physical_plan,
    collect_sorted_rows,
    make_silver_df,
)
from tillhouse.jobs.gold import sketch_new_batches
from tillhouse.operators.cleanse import valid_rows
from tillhouse.operators.pricing import fit_amount_model, flag_unexpected_amounts
from tillhouse.operators.scoring import anomaly_scores, fit_baselines
from tillhouse.operators.sketches import (
    amount_percentiles,
    cumulative_counts,
    estimate_distinct_counts,
    hot_keys,
)
from tillhouse.plans import alerts, merging, upkeep
from tillhouse.sources.export import BRONZE, SILVER, read_table


def approx_distinct_count(values):
    return pytest.approx(len(set(values) - {None}), rel=0.05, abs=2)


def test_deduplication_keeps_one_intact_valid_row_per_key(spark, data_dir):
    result_df = merging.dedup_any_per_batch(spark, data_dir)
    deduplicated_rows = collect_sorted_rows(result_df)
    valid_input_rows = collect_sorted_rows(
        valid_rows(read_table(spark, data_dir, BRONZE)), *result_df.columns
    )
    assert set(deduplicated_rows) <= set(valid_input_rows)
    assert [row[:2] for row in deduplicated_rows] == sorted(
        {row[:2] for row in valid_input_rows}
    )


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    values_by_column = read_table(spark, data_dir, SILVER).toArrow().to_pydict()
    assert collect_sorted_rows(upkeep.approx_distinct_stats(spark, data_dir)) == [
        (name, len(values) - values.count(None), approx_distinct_count(values))
        for name, values in sorted(values_by_column.items())
    ]


def test_approx_percentiles_are_observed_amounts_within_rank_tolerance(spark, data_dir):
    amounts_by_payment = defaultdict(list)
    for payment, amount in collect_sorted_rows(
        read_table(spark, data_dir, SILVER), "payment", "amount"
    ):
        amounts_by_payment[payment].append(amount)
    estimates = collect_sorted_rows(upkeep.approx_amount_quantiles(spark, data_dir))

    assert [row[:2] for row in estimates] == [
        (g, p) for g in amounts_by_payment for p in (50, 90, 95, 99)
    ]
    for payment, percentile, n, estimate in estimates:
        ranks = [
            rank
            for rank, amount in enumerate(amounts_by_payment[payment], 1)
            if amount == estimate
        ]
        assert n == len(amounts_by_payment[payment])
        assert min(abs(rank - n * percentile / 100) for rank in ranks) <= 0.001 * n + 1


def test_percentiles_preserve_decimals_beyond_double_precision(spark):
    max_amount = Decimal("99999999999999.9999")
    result_df = amount_percentiles(
        make_silver_df(spark, [{"amount": max_amount}]), "payment", [50]
    )
    assert collect_sorted_rows(result_df) == [(None, 50, 1, max_amount)]


def test_cumulative_counts_are_within_tolerance(spark, data_dir):
    bronze_df = read_table(spark, data_dir, BRONZE)
    valid_input_rows = collect_sorted_rows(
        valid_rows(bronze_df), "batch_no", "transaction_id", "customer_id"
    )

    def get_expected_counts(batch_no):
        _, transaction_ids, customer_ids = zip(
            *(row for row in valid_input_rows if row[0] <= batch_no), strict=True
        )
        return (
            batch_no,
            len(transaction_ids),
            approx_distinct_count(transaction_ids),
            approx_distinct_count(customer_ids),
        )

    batches = collect_sorted_rows(bronze_df.select("batch_no").distinct())
    assert collect_sorted_rows(upkeep.approx_counts_to_date(spark, data_dir)) == [
        get_expected_counts(n) for (n,) in batches
    ]


def test_each_batch_is_sketched_only_once(spark, warehouse):
    sketch_new_batches(warehouse, make_bronze_df(spark, (1, None, 1), (2, 7, 1)))
    sketches_df = sketch_new_batches(
        warehouse, make_bronze_df(spark, (2, 7, 1), (3, 7, 1), (3, 8, 1))
    )
    assert collect_sorted_rows(cumulative_counts(sketches_df)) == [
        (1, 0, 0, 0),
        (2, 1, 1, 0),
        (3, 3, 2, 0),
    ]


def test_detects_all_hot_keys_with_exact_counts(spark, data_dir):
    bronze_df = read_table(spark, data_dir, BRONZE).select(
        "transaction_id", "customer_id", "product_id"
    )
    assert collect_sorted_rows(upkeep.approx_hot_keys(spark, data_dir)) == sorted(
        (name, str(value), row_count)
        for name, values in bronze_df.toArrow().to_pydict().items()
        for value, row_count in Counter(values).items()
        if value is not None and row_count >= 0.0025 * len(values)
    )


def test_sketch_guarantees_hold_when_input_exceeds_capacity(spark):
    n = 400_000
    # "spread" and "late" each appear in exactly 0.25% of rows; "nearly" is just below that threshold.
    key_expr = """CASE WHEN id % 400 = 0 THEN 'spread' WHEN id >= 398998 THEN 'late'
                  WHEN id % 401 = 1 THEN 'nearly' ELSE string(id) END"""
    df = spark.range(n).selectExpr(
        f"{key_expr} AS k", "CAST(id AS decimal(18,4)) AS amount", "1 AS g"
    )

    assert collect_sorted_rows(hot_keys(df, ["k"])) == [
        ("k", "late", 1000),
        ("k", "spread", 1000),
    ]
    assert collect_sorted_rows(estimate_distinct_counts(df))[0] == (
        "amount",
        n,
        pytest.approx(n, rel=0.05),
    )
    for _, percentile, _, amount in collect_sorted_rows(amount_percentiles(df, "g")):
        assert abs(amount - n * percentile // 100) <= n // 1000


def test_sketch_query_prunes_unused_columns(spark, sample_dir, capsys):
    plan = get_physical_plan(upkeep.approx_amount_quantiles(spark, sample_dir), capsys)
    assert "ReadSchema: struct<amount:decimal(18,4),payment:string>" in plan


def test_amount_model_flags_no_rows_when_cost_is_constant(spark):
    silver_df = make_silver_df(
        spark, [{"amount": 1, "cost": 2}, {"amount": 5, "cost": 2}, {"amount": 3}]
    )
    assert flag_unexpected_amounts(silver_df, fit_amount_model(silver_df)).isEmpty()


def test_every_transaction_gets_a_finite_score(spark, data_dir):
    scores = collect_sorted_rows(
        alerts.transaction_anomaly_scores(spark, data_dir),
        "transaction_id",
        "anomaly_score",
    )
    assert [(transaction_id,) for transaction_id, _ in scores] == collect_sorted_rows(
        read_table(spark, data_dir, SILVER), "transaction_id"
    )
    assert all(0 <= score < float("inf") for _, score in scores)


def test_injected_anomalies_score_highest_with_expected_reasons(spark):
    rng = random.Random(5)

    def make_transaction(user_id: int, **overrides) -> dict:
        # Customers with IDs below 10 buy the cheap product; the rest buy the expensive one.
        price = 2 if user_id < 10 else 16
        transaction_time = (
            NOW - timedelta(days=1) + timedelta(minutes=rng.randrange(8 * 60, 20 * 60))
        )
        amount = f"{price * rng.uniform(0.9, 1.1):.2f}"
        row = {
            "user_id": user_id,
            "product_id": f"P{price}",
            "amount": amount,
            "transaction_time": transaction_time,
        }
        return row | {"quantity": rng.randrange(1, 4)} | overrides

    anomalies_by_reason = {
        "amount": make_transaction(15, product_id="P2"),
        "quantity": make_transaction(15, quantity=500),
        "product": make_transaction(15, product_id="never sold"),
        "time": make_transaction(15, transaction_time=NOW.replace(year=2001)),
        "customer": make_transaction(15) | {"user_id": 1},
    }
    rows = [
        *anomalies_by_reason.values(),
        *(make_transaction(n % 20) for n in range(4000)),
    ]
    top_scores_df = (
        anomaly_scores(make_silver_df(spark, rows))
        .orderBy("anomaly_score", ascending=False)
        .limit(5)
    )
    assert collect_sorted_rows(top_scores_df, "transaction_id", "main_reason") == list(
        enumerate(anomalies_by_reason)
    )


def test_fitted_baselines_detect_inflated_amounts_in_holdout_set(spark, sample_dir):
    train_df, holdout_df = read_table(spark, sample_dir, SILVER).randomSplit(
        [1.0, 1.0], seed=3
    )
    baselines = fit_baselines(train_df)
    inflated_df = holdout_df.filter("amount > 0").withColumn(
        "amount", holdout_df.amount * 100
    )

    def compute_anomaly_rate(df):
        return (
            anomaly_scores(df, baselines).selectExpr("avg(int(is_unusual))").first()[0]
        )

    assert compute_anomaly_rate(holdout_df) < 0.05
    assert compute_anomaly_rate(inflated_df) > 0.8
