"""Downstream feeds derived from the Bronze stream.

Feeds that deduplicate do so against their own output table rather than a state store: duplicates
can arrive arbitrarily late, so no watermark could bound the state.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from tillhouse.functions.measures import is_high_value, sum_amounts
from tillhouse.model import (
    ARRIVAL_ORDER,
    BATCH,
    BRONZE_SCHEMA,
    KEY,
    MONEY_TOTAL,
    SOURCE_SCHEMA,
    make_schema,
)
from tillhouse.operators.cleanse import valid_rows
from tillhouse.operators.merge import (
    keep_first_per_key,
    prefilter_by_keys,
    drop_seen_rows,
)
from tillhouse.operators.schema import empty_frame
from tillhouse.sources.batches import BatchTable
from tillhouse.warehouse import Warehouse

_CONTROL_TOTALS_SCHEMA = make_schema(
    run_no=IntegerType(),
    received_batch_no=IntegerType(),
    rows_read=LongType(),
    keyed_rows=LongType(),
    price_read=MONEY_TOTAL,
)


def _append_deduplicated(
    warehouse: Warehouse,
    feed_name: str,
    transform: Callable[[DataFrame], DataFrame],
    dedup_keys: Sequence[str],
) -> BatchTable:
    """Transform each micro-batch and append the rows whose ``dedup_keys`` are new to the feed."""
    empty_df = empty_frame(warehouse.spark, BRONZE_SCHEMA)
    feed = warehouse.batch_table(f"feeds/{feed_name}", transform(empty_df).schema)

    def append_batch(batch_df: DataFrame, _micro_batch_id: int) -> None:
        feed.append(
            drop_seen_rows(
                transform(batch_df),
                prefilter_by_keys(feed.read(), batch_df),
                dedup_keys,
            )
        )

    warehouse.bronze.follow(warehouse.checkpoint(feed_name), append_batch)
    return feed


def feed_high_value_alerts(warehouse: Warehouse) -> BatchTable:
    """Emit one alert per transaction, on its first high-value row. Alerts are never retracted."""

    def build_alerts(df: DataFrame) -> DataFrame:
        high_value_df = valid_rows(df).filter(
            is_high_value("price", warehouse.settings.threshold)
        )
        projected_df = high_value_df.select(
            KEY, "customer_id", "price", "payment", *ARRIVAL_ORDER
        )
        return keep_first_per_key(projected_df).selectExpr(
            KEY,
            "customer_id AS user_id",
            "price AS amount",
            "payment",
            f"{BATCH} AS first_batch_no",
        )

    return _append_deduplicated(warehouse, "high_value_alerts", build_alerts, [KEY])


def feed_distinct_versions(warehouse: Warehouse) -> BatchTable:
    """Emit each distinct version of a transaction once, however late its duplicates arrive."""

    def get_distinct_versions(df: DataFrame) -> DataFrame:
        grouped = valid_rows(df).groupBy(*SOURCE_SCHEMA.names)
        return grouped.agg(F.min(BATCH).alias("first_batch_no"))

    return _append_deduplicated(
        warehouse, "distinct_versions", get_distinct_versions, SOURCE_SCHEMA.names
    )


def read_with_control_totals(
    warehouse: Warehouse, consumer_name: str, run_no: int
) -> BatchTable:
    """Read the Bronze rows added since the consumer's last run and store control totals.

    The row counts and total price of each received batch are recorded so that the consumer can
    verify exactly-once delivery.
    """
    totals_table = warehouse.batch_table(
        f"feeds/{consumer_name}_receipts", _CONTROL_TOTALS_SCHEMA
    )

    def write_control_totals(batch_df: DataFrame, micro_batch_id: int) -> None:
        totals_df = batch_df.groupBy(F.col(BATCH).alias("received_batch_no")).agg(
            F.count("*").alias("rows_read"),
            F.count(KEY).alias("keyed_rows"),
            sum_amounts("price").alias("price_read"),
        )
        totals_table.append(
            totals_df.withColumn("run_no", F.lit(run_no)), micro_batch_id
        )

    warehouse.bronze.follow(warehouse.checkpoint(consumer_name), write_control_totals)
    return totals_table
