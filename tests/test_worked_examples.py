"""Compare query results with hand-calculated expected values for ``tests.worked_export``."""

from decimal import Decimal

import pytest

from tests.builders import collect_amounts_by_id, in_order, collect_sorted_rows
from tests.worked_export import FEB_27, FEB_28, BATCH_LOAD_TIMES
from tillhouse.jobs.corrections import replay_repaired_prices
from tillhouse.plans import (
    alerts,
    ingestion,
    kpis,
    merging,
    quality,
    recovery,
    typing_and_rescue,
)
from tillhouse.sources.export import read_bronze_and_silver
from tillhouse.streaming.silver import merge_batches

INNER_COLUMNS = "transactional_date,product_id,customer_id,payment,credit_card,loyalty_card,cost,quantity"

EXPECTED_RESULTS = {
    ingestion.discover_new_files: [
        ("copy.csv", 12, FEB_28, 13),
        ("empty.csv", 11, FEB_28, 0),
        ("ragged.csv", 11, FEB_28, 55),
    ],
    ingestion.header_drift_report: [
        ("Price,transaction_id,shop,", 1, 11, 1, "shop", "Price", INNER_COLUMNS, True),
        ("id,price", 2, 11, 0, "id", "", f"transaction_id,{INNER_COLUMNS}", False),
    ],
    ingestion.rescue_ragged_lines: [
        ("ragged.csv", "short", 3, 2, "1,2"),
        ("ragged.csv", "long", 3, 5, "1,2,3,4,5"),
    ],
    ingestion.redelivered_files: [("copy.csv", 12, "a.csv", 13)],
    typing_and_rescue.rescue_keyless_rows: [
        ("invoice_rows", "i", 1, '{"invoiceno":"R1","quantity":"-2"}'),
        ("raw_transactions", "r2", 1, '{"transaction_id":"","payment":"é"}'),
    ],
    typing_and_rescue.rescued_data_summary: [
        (1, "price", 1, 1, 1),
        (2, "price", 1, 0, 1),
        (3, "(unreadable)", 1, 1, 1),
    ],
    merging.reject_invalid_rows: [
        (1, "a.csv", 4, None, 7, '{"price":"7"}', "no_id"),
        (2, "b.csv", 2, 3, None, '{"price":"$3,10"}', "no_amount"),
        (3, "c.csv", 1, None, None, '{"pri', "no_id_no_amount"),
    ],
    merging.merge_second_feed: [
        (1, None, 3, None, None, None, "r2"),
        (2, 1, 20, None, None, None, "stored.csv"),
        (3, 2, 30, "visa", None, None, "stored.csv"),
        (4, None, 19, "amex", None, None, "stored.csv"),
        (7, 9, Decimal("2.0001"), None, None, None, "r1"),
    ],
    merging.replay_rescued_prices: [(3, "b.csv", "$3,10", Decimal("3.1"), 30)],
    merging.silver_change_feed: [
        (1, 1, "update", 10, 25, "a.csv", None),
        (2, 2, "update", 20, 5, "b.csv", None),
        (5, 1, "insert", None, 4, "a.csv", 2),
        (5, 2, "update", 4, 6, "b.csv", None),
    ],
    merging.silver_column_diff: [
        ("user_id", 1, 0, 1, 0),
        ("amount", 0, 2, 0, 0),
        ("product_id", 0, 0, 2, 0),
        ("payment", 1, 0, 0, 1),
        *(
            (name, 2, 0, 0, 0)
            for name in ("credit_card", "loyalty_card", "cost", "quantity")
        ),
    ],
    kpis.gold_kpi_stream: [(1, 4, FEB_28, 79, 19.75, 2)],
    recovery.gold_restart: [
        (1, 1, 2, FEB_27, 30, 15, 1),
        (2, 1, 4, FEB_28, 79, 19.75, 2),
    ],
    kpis.gold_kpi_history: [(1, 5, 98, 19.6, 3), (2, 5, 85, 17, 2), (3, 5, 85, 17, 2)],
    kpis.kpi_rollup: [
        ("all", None, None, 4, 79, 19.75, 2),
        ("day", FEB_27.date(), None, 2, 30, 15, 1),
        ("day", FEB_28.date(), None, 1, 30, 30, 1),
        ("day", None, None, 1, 19, 19, 0),
        ("day_payment", FEB_27.date(), "visa", 1, 10, 10, 0),
        ("day_payment", FEB_27.date(), None, 1, 20, 20, 1),
        ("day_payment", FEB_28.date(), "visa", 1, 30, 30, 1),
        ("day_payment", None, "amex", 1, 19, 19, 0),
    ],
    kpis.customer_kpis: [
        (1, 2, 30, 15, 1, FEB_27, 2, 20),
        (2, 1, 30, 30, 1, FEB_28, 3, 30),
        (None, 1, 19, 19, 0, FEB_28, 4, 19),
    ],
    # The two corrections for February 27 cancel out.
    kpis.restate_daily_kpis: [(BATCH_LOAD_TIMES[1].date(), 0, 1, 0, 6)],
    alerts.alert_changes: [(1, 1, "raised", 1, 10, 25), (2, 2, "cleared", None, 20, 5)],
    alerts.top_alert_products: [
        (FEB_27.date(), 1, "P2", 1, 1, 20),
        (FEB_28.date(), 1, "P1", 1, 1, 30),
    ],
    alerts.threshold_sweep: [
        *((threshold, 4, 2, 79, 1) for threshold in range(1, 10)),
        *((threshold, 3, 2, 69, 0.75) for threshold in range(10, 19)),
        (19, 2, 2, 50, 0.5),
        *((threshold, 1, 1, 30, 0.25) for threshold in range(20, 30)),
        *((threshold, 0, 0, 0, 0) for threshold in range(30, 51)),
    ],
    quality.batch_history: [
        (1, BATCH_LOAD_TIMES[1], 1, 4, 1, 1, 69, 40, 2),
        (2, BATCH_LOAD_TIMES[2], 1, 4, 1, 1, 16, 6, 0),
        (3, BATCH_LOAD_TIMES[3], 1, 1, 1, 1, 0, None, 0),
    ],
    # At amount 20, the empirical CDF is 3/4 for Silver but only 1/3 for batch 1.
    quality.batch_amount_drift: [(1, 3, pytest.approx(5 / 12), 2 / 3), (2, 3, 1, 0)],
    quality.arrival_delay_by_batch: [
        (1, 1, 3, 1, 1, 3600, 259_200, 259_200),
        (2, 1, 3, 0, 2, 302_400, 302_400, 302_400),
        (3, 1, 0, 0, 0, None, None, None),
    ],
    quality.reconcile_bronze_to_silver: [
        ("a.csv", 4, 1, 2, 1, 7, 44, 25),
        ("b.csv", 4, 1, 1, 2, 0, 5, 11),
        ("c.csv", 1, 1, 0, 0, 0, 0, 0),
    ],
    quality.check_exactly_once: [("b.csv", 4, 1, 1, True), ("c.csv", 1, 1, 0, False)],
}


@pytest.mark.parametrize("query", EXPECTED_RESULTS, ids=lambda query: query.__name__)
def test_query_returns_expected_rows(spark, worked_dir, query):
    assert collect_sorted_rows(query(spark, worked_dir)) == in_order(
        EXPECTED_RESULTS[query]
    )


def test_single_nonconforming_value_widens_inferred_type(spark, worked_dir):
    inferred_types = [
        row[1:]
        for row in collect_sorted_rows(
            typing_and_rescue.infer_column_types(spark, worked_dir)
        )
    ]
    assert len(inferred_types) == 22
    assert [row for row in inferred_types if row[1:] != ("string", 0, 0, 0)] == [
        ("invoiceno", "string", 1, 0, 0),
        ("quantity", "bigint", 1, 1, 1),
        ("amount", "double", 1, 0, 1),
        ("credit_card", "string", 1, 1, 1),
        ("customer_id", "bigint", 1, 1, 1),
        ("payment", "string", 1, 0, 0),
        ("price", "string", 3, 2, 2),
        ("store_no", "bigint", 1, 1, 1),
        ("transaction_id", "double", 3, 2, 3),
    ]


def test_repaired_price_is_persisted_to_silver(spark, warehouse, worked_dir):
    bronze_df, silver_df = read_bronze_and_silver(spark, worked_dir)
    warehouse.silver.replace(silver_df)
    merge_batches(bronze_df, warehouse.silver)
    replay_repaired_prices(warehouse.silver, bronze_df)
    assert collect_amounts_by_id(warehouse.silver.read()) == {
        1: 25,
        2: 5,
        3: Decimal("3.1"),
        4: 19,
        5: 6,
    }
