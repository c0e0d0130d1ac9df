"""Silver validation, deduplication, upserts and merge auditing."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.names import quoted
from tillhouse.jobs.corrections import merge_untyped_feed, replay_repaired_prices
from tillhouse.jobs.medallion import merge_backlog
from tillhouse.model import ARRIVAL_ORDER, BATCH, KEY, RESCUED, SOURCE_SCHEMA
from tillhouse.operators import changes
from tillhouse.operators.audit import compute_merge_metrics
from tillhouse.operators.cleanse import drifted_columns, rejected_rows, valid_rows
from tillhouse.operators.merge import keep_last_per_key
from tillhouse.operators.schema import evolve_schema, align_to_schema
from tillhouse.plans.replay import (
    append_bronze_in_two_increments,
    create_empty_warehouse,
    create_warehouse_with_silver,
)
from tillhouse.sources.export import (
    BRONZE,
    RAW_FEED,
    read_bronze_and_silver,
    read_table,
)
from tillhouse.streaming.silver import merge_batches

_BUSINESS_COLUMNS = (
    "user_id",
    "amount",
    "product_id",
    "payment",
    "credit_card",
    "loyalty_card",
    "cost",
    "quantity",
)


def reject_invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Bronze rows that fail Silver validation, with the rejection reason."""
    rejected_df = rejected_rows(read_table(spark, data_dir, BRONZE))
    return rejected_df.select(
        BATCH, "file_name", "line_no", KEY, "price", RESCUED, "reason"
    )


def dedup_any_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate valid rows by batch and transaction, keeping an arbitrary row for each."""
    return (
        valid_rows(read_table(spark, data_dir, BRONZE))
        .select(BATCH, KEY, "customer_id", "price", "payment", "file_name", "line_no")
        .dropDuplicates([BATCH, KEY])
    )


def dedup_last_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's latest valid row by arrival, with a count of dropped duplicates."""
    valid_df = valid_rows(read_table(spark, data_dir, BRONZE)).select(
        *SOURCE_SCHEMA.names, *ARRIVAL_ORDER
    )
    return keep_last_per_key(valid_df, count_dropped_as="duplicates_dropped").drop(
        "file_arrival_time"
    )


def silver_merge_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Silver after merging the Bronze backlog in two streaming runs."""
    warehouse = create_warehouse_with_silver(spark, data_dir)
    for _ in append_bronze_in_two_increments(warehouse, data_dir):
        merge_backlog(warehouse)
    return warehouse.silver.read()


def upsert_evolving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Silver after an upsert with schema evolution, including Bronze's new columns."""
    silver = create_warehouse_with_silver(spark, data_dir).silver
    bronze = read_table(spark, data_dir, BRONZE)
    merge_batches(bronze, silver, evolve=True)
    # Align explicitly: Silver's schema does not evolve if there are no batches to merge.
    evolved_df = align_to_schema(
        silver.read(), evolve_schema(silver.schema(), bronze.schema)
    )
    added_columns = map(quoted, drifted_columns(bronze))
    return evolved_df.select(
        KEY, "user_id", "amount", "payment", "file_name", *added_columns
    )


def late_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return before and after values of the Silver transactions corrected by the Bronze stream."""
    warehouse = create_warehouse_with_silver(spark, data_dir)
    silver = warehouse.silver
    before_df = silver.read()
    warehouse.bronze.append_all(read_table(spark, data_dir, BRONZE))
    merged_versions = merge_backlog(warehouse)
    return changes.find_corrections(
        before_df, silver.changes(v.number for v in merged_versions)
    )


def merge_second_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Silver after upserting the untyped feed, whose rows have an amount, price or both."""
    silver = create_warehouse_with_silver(spark, data_dir).silver
    merge_untyped_feed(silver, read_table(spark, data_dir, RAW_FEED))
    return silver.read().select(
        KEY, "user_id", "amount", "payment", "credit_card", "quantity", "file_name"
    )


def replay_rescued_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the backlog, then return the transactions recovered by repairing rescued prices."""
    silver = create_warehouse_with_silver(spark, data_dir).silver
    bronze = read_table(spark, data_dir, BRONZE)
    merge_batches(bronze, silver)
    return replay_repaired_prices(silver, bronze)


def classify_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the backlog merge, classifying each incoming transaction as an insert or update."""
    return changes.preview_merge(*read_bronze_and_silver(spark, data_dir))


def merge_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return per-batch counts of invalid, duplicate, updated and inserted rows."""
    table = create_empty_warehouse(spark).versioned_table("silver/merge_audit")
    table.replace(compute_merge_metrics(*read_bronze_and_silver(spark, data_dir)))
    return table.read()


def silver_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's inserts and updates by batch, with the superseding batch."""
    return changes.build_change_feed(*read_bronze_and_silver(spark, data_dir))


def silver_column_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unchanged, changed, cleared and filled values per column for backlog corrections."""
    bronze, silver = read_bronze_and_silver(spark, data_dir)
    return changes.column_diff(
        silver, changes.get_latest_values(bronze, _BUSINESS_COLUMNS), _BUSINESS_COLUMNS
    )
