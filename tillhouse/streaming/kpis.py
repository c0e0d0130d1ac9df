"""KPI tables maintained incrementally by streaming queries."""

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from tillhouse.functions.measures import merge_kpi_aggregates
from tillhouse.model import (
    ARRIVAL_ORDER,
    BRONZE_SCHEMA,
    CHANGE_TYPE,
    HIGH_VALUE_THRESHOLD,
    KEY,
    MONEY,
    MONEY_TOTAL,
    UPDATE,
    make_schema,
)
from tillhouse.operators import kpis
from tillhouse.operators.cleanse import valid_rows
from tillhouse.operators.merge import label_changes, keep_last_per_key
from tillhouse.session import configured
from tillhouse.sources.versions import Commit, VersionedTable
from tillhouse.streaming.drain import run_available_now
from tillhouse.warehouse import Warehouse

# Each state partition writes files on every trigger, and these aggregates have few groups.
_STATE_PARTITIONS = {"spark.sql.shuffle.partitions": "4"}

# Per-transaction state: its current contribution and arrival order, and its previous contribution.
_COUNTED_TRANSACTIONS_SCHEMA = make_schema(
    transaction_id=LongType(),
    new_payment=StringType(),
    new_amount=MONEY,
    arrival=make_schema(
        **{name: BRONZE_SCHEMA[name].dataType for name in ARRIVAL_ORDER}
    ),
    old_payment=StringType(),
    old_amount=MONEY,
)
_PAYMENT_TOTALS_SCHEMA = make_schema(
    payment=StringType(), records=LongType(), value=MONEY_TOTAL, high_values=LongType()
)


def _run_streaming_aggregation(
    totals_df: DataFrame,
    checkpoint: str,
    batch_handler: Callable[[DataFrame, int], None],
    output_mode: str,
) -> None:
    with configured(totals_df.sparkSession, _STATE_PARTITIONS):
        run_available_now(totals_df, checkpoint, batch_handler, output_mode)


def update_gold_running_totals(
    silver: DataFrame,
    gold: VersionedTable,
    checkpoint: str,
    threshold: Decimal = HIGH_VALUE_THRESHOLD,
) -> None:
    """Add new rows from the ``silver`` stream to the running totals and overwrite ``gold``.

    The stream must be append-only, or corrected rows are double-counted. For a Silver table that
    receives corrections, use ``tillhouse.jobs.gold.refresh_gold``.
    """

    def overwrite_gold(totals_df: DataFrame, _micro_batch_id: int) -> None:
        gold.replace(totals_df)

    _run_streaming_aggregation(
        kpis.gold_kpis(silver, threshold), checkpoint, overwrite_gold, "complete"
    )


def keep_hourly_kpis(warehouse: Warehouse, silver: DataFrame) -> VersionedTable:
    """Update the KPIs per event hour with new rows from the append-only ``silver`` stream.

    There is no watermark, so late rows are never dropped; the state is one small row per hour.
    Only the hours that changed are written.
    """
    hourly_df = kpis.hourly_kpis(silver, warehouse.settings.threshold)
    table = warehouse.versioned_table(
        "gold/hourly_kpis", hourly_df.schema, "hour_start"
    )

    def upsert_batch(batch_df: DataFrame, _micro_batch_id: int) -> None:
        table.apply(
            batch_df.withColumn(CHANGE_TYPE, F.lit(UPDATE)), Commit("update hours")
        )

    _run_streaming_aggregation(
        hourly_df, warehouse.checkpoint("hourly_kpis"), upsert_batch, "update"
    )
    return table


def keep_corrected_tallies(warehouse: Warehouse) -> VersionedTable:
    """Update the totals per payment method from the Bronze stream, counting each transaction once."""
    warehouse.bronze.follow(
        warehouse.checkpoint("payment_tallies"),
        lambda df, _: update_payment_totals(warehouse, df),
    )
    return _get_payment_totals_table(warehouse)


def update_payment_totals(warehouse: Warehouse, bronze_df: DataFrame) -> None:
    """Incrementally update the totals per payment method with ``bronze_df``.

    A correction retracts its transaction's previous contribution, which is tracked in a keyed state
    table. Deltas come from that table's change sets, so Bronze is never rescanned. Only a later
    arrival updates the state, so replayed and out-of-order rows have no effect.
    """
    state_table = warehouse.transaction_table(
        "gold/counted_transactions", _COUNTED_TRANSACTIONS_SCHEMA
    )
    projected_df = valid_rows(bronze_df).selectExpr(
        KEY,
        "payment AS new_payment",
        "price AS new_amount",
        f"struct({', '.join(ARRIVAL_ORDER)}) AS arrival",
    )
    latest_df = state_table.aligned(keep_last_per_key(projected_df, order=["arrival"]))
    previous_df = state_table.read().selectExpr(
        KEY,
        "new_payment AS old_payment",
        "new_amount AS old_amount",
        "arrival AS old_arrival",
    )
    changes_df = label_changes(latest_df, previous_df).filter(
        "(arrival <= old_arrival) IS NOT TRUE"
    )
    version = state_table.apply(changes_df.drop("old_arrival"), Commit("count"))

    totals_table = _get_payment_totals_table(warehouse)
    pending = range(
        totals_table.progress().get("counted_through", -1) + 1, version.number + 1
    )
    deltas_df = kpis.compute_kpi_deltas(
        state_table.changes(pending), "payment", warehouse.settings.threshold
    )
    totals_df = (
        totals_table.read()
        .unionByName(deltas_df)
        .groupBy("payment")
        .agg(*merge_kpi_aggregates())
    )
    commit = Commit("update tallies", progress={"counted_through": version.number})
    totals_table.replace(totals_df.filter("records > 0"), commit)


def _get_payment_totals_table(warehouse: Warehouse) -> VersionedTable:
    return warehouse.versioned_table("gold/payment_tallies", _PAYMENT_TOTALS_SCHEMA)
