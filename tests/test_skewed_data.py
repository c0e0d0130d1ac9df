"""Force the code paths for large or skewed data on small inputs and verify exact results."""

import random
import statistics
from datetime import timedelta
from decimal import Decimal
from fractions import Fraction
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    NOW,
    columns,
    get_physical_plan,
    collect_sorted_rows,
    make_silver_df,
)
from tillhouse.operators.activity import with_recent_activity
from tillhouse.operators.gaps import id_gaps
from tillhouse.operators.linking import connected_components
from tillhouse.operators.outliers import compute_sigma_clipped_limits
from tillhouse.operators.running import with_prefix_sums
from tillhouse.operators.skew import join_lookup, with_group_totals
from tillhouse.plans import merging
from tillhouse.session import configured


@pytest.fixture
def pick() -> random.Random:
    return random.Random(11)


@pytest.mark.parametrize("block_bits", [(), (2,), (2, 3)])
def test_blockwise_prefix_sums_match_sequential_sums(spark, pick, block_bits):
    positions = sorted({-(2**63), 2**63 - 1, *pick.sample(range(-100, 100), 80)})
    df = columns(spark, at=positions, n=range(len(positions)))
    prefix_sums_df = with_prefix_sums(df, [], "at", ["n"], block_bits)
    expected = accumulate(range(len(positions) - 1), initial=0)
    assert collect_sorted_rows(prefix_sums_df, "at", "n_before") == list(
        zip(positions, expected, strict=True)
    )


def test_group_totals_distribute_hot_key_across_partitions(spark):
    df = spark.range(3000).withColumn("k", F.when(F.col("id") > 0, F.col("id") > 10))
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, spark_conf):
        totals_df = with_group_totals(df, ["k"], "id", {"rows": (F.sum, F.lit(1))})
        partition_counts = collect_sorted_rows(
            totals_df.groupBy("k", "rows", F.spark_partition_id()).count()
        )
    assert {row[:2] for row in partition_counts} == {
        (True, 2989),
        (False, 10),
        (None, None),
    }
    assert max(row[3] for row in partition_counts) < 1000


@pytest.mark.parametrize("limit", [0, 10])
def test_salted_and_broadcast_lookup_joins_return_same_rows(spark, limit):
    df = columns(spark, k=[1, 1, 2, None], n=range(4))
    lookup_df = columns(spark, k=[1, 3], v="ab")
    joined_df = join_lookup(df, lookup_df, "k", "n", limit)
    assert collect_sorted_rows(joined_df, "n", "v") == [
        (0, "a"),
        (1, "a"),
        (2, None),
        (3, None),
    ]


def test_hot_key_is_partially_aggregated_before_shuffle(spark, sample_dir, capsys):
    plan = get_physical_plan(merging.classify_changes(spark, sample_dir), capsys)
    assert "partial_max" in plan and "Window" not in plan
    assert "remark" not in plan and "Python" not in plan


@pytest.mark.parametrize("busy_above", [0, 60])
def test_recent_activity_matches_reference_for_high_volume_customers(
    spark, pick, busy_above
):
    day = timedelta(hours=24)
    microsecond = timedelta(microseconds=1)
    timestamps = [
        NOW + day * n / 2 + microsecond * m for n in range(6) for m in (-1, 0, 1, 10**8)
    ]
    rows = [
        {
            "user_id": pick.choice([1, 1, 1, 2]),
            "amount": pick.randrange(-3, 30),
            "transaction_time": pick.choice(timestamps),
        }
        for _ in range(160)
    ]

    def compute_prior_activity(row):
        start = row["transaction_time"] - day
        end = row["transaction_time"]
        amounts = [
            r["amount"]
            for r in rows
            if r["user_id"] == row["user_id"] and start <= r["transaction_time"] < end
        ]
        return len(amounts), sum(amounts), sum(amount > 19 for amount in amounts)

    result_df = with_recent_activity(
        make_silver_df(spark, rows), busy_above=busy_above
    ).drop("user_id", "amount")
    assert collect_sorted_rows(result_df) == [
        (n, *compute_prior_activity(row))
        for n, row in enumerate(rows)
        if row["amount"] > 19
    ]


def test_id_gaps_span_bitmap_words_and_full_id_range(spark, pick):
    accepted_ids = sorted(
        {-(2**63), -1, 63, 64, 2**63 - 1, *pick.sample(range(-300, 300), 200)}
    )
    rejected_ids = {*pick.sample(range(-400, 400), 200), 2**40}
    ids = [*accepted_ids, *rejected_ids, None]
    ids_df = columns(
        spark,
        transaction_id=ids,
        accepted=[n < len(accepted_ids) for n in range(len(ids))],
    )
    assert collect_sorted_rows(id_gaps(ids_df)) == [
        (low + 1, high - 1, high - low - 1, sum(low < n < high for n in rejected_ids))
        for low, high in pairwise(accepted_ids)
        if high - low > 1
    ]


def reference_clip(values: list[Fraction]) -> tuple[list[Fraction], int]:
    mean = statistics.mean(values)
    variance = statistics.variance(values) if len(values) > 1 else 0
    inliers = [v for v in values if v <= mean or (v - mean) ** 2 <= 9 * variance]
    if inliers == values:
        return inliers, 0
    inliers, passes = reference_clip(inliers)
    return inliers, passes + 1


@pytest.mark.parametrize("tail_size", [3, 256])
def test_sigma_clipping_is_exact_regardless_of_tail_size(spark, pick, tail_size):
    max_amount = Decimal("99999999999999.9999")
    amounts_by_product = {
        "equal": [Decimal("0.1")] * 30,
        "extreme": [-max_amount, *[max_amount - 1] * 40, max_amount],
        "heavy tail": [
            *(pick.randrange(-5, 20) for _ in range(200)),
            *(3**n for n in range(4, 12)),
        ],
        "on the limit": [0] * 17 + [-3, 3],
        "single": [5],
    }
    silver_df = make_silver_df(
        spark,
        [
            {"product_id": p, "amount": a}
            for p in amounts_by_product
            for a in amounts_by_product[p]
        ],
    )
    for product, _, mean, inlier_count, outlier_count, passes in collect_sorted_rows(
        compute_sigma_clipped_limits(silver_df, "product_id", 3, tail_size)
    ):
        values = list(map(Fraction, amounts_by_product.pop(product)))
        inliers, expected_passes = reference_clip(values)
        assert (inlier_count, outlier_count, passes) == (
            len(inliers),
            len(values) - len(inliers),
            expected_passes,
        )
        assert mean == pytest.approx(float(statistics.mean(inliers)))
    assert not amounts_by_product


def test_connected_components_handle_long_chains_and_hubs_across_partitions(
    spark, pick
):
    chain = pick.sample(range(-50, 70), 120)
    spokes = range(1000, 1100)
    pairs = [
        *pairwise(chain),
        *((2000, spoke) for spoke in spokes),
        (5000, 5000),
        (chain[0], None),
    ]
    edges_df = columns(spark, a=[a for a, _ in pairs], b=[b for _, b in pairs])
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        roots = collect_sorted_rows(connected_components(edges_df))
    assert roots == [
        *((n, -50) for n in range(-49, 70)),
        *((n, 1000) for n in (*spokes[1:], 2000)),
    ]
