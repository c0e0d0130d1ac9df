"""Audit metrics, reconciliation and control totals for Bronze batches and files."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import is_high_value, sum_amounts, null_to_zero
from tillhouse.functions.names import literal, quoted
from tillhouse.model import (
    BATCH,
    CHANGE_TYPE,
    HIGH_VALUE_THRESHOLD,
    INSERT,
    KEY,
    MONEY_TOTAL,
    RESCUED,
    UPDATE,
)
from tillhouse.operators.changes import get_latest_values
from tillhouse.operators.cleanse import is_valid, valid_rows
from tillhouse.operators.merge import label_changes, prefilter_by_keys


def batch_ingestion_stats(bronze: DataFrame) -> DataFrame:
    """Return the row count, invalid row count and load time (epoch microseconds) per batch."""
    return bronze.groupBy(BATCH).agg(
        F.count("*").alias("input_rows"),
        F.count_if(~is_valid()).alias("null_dropped"),
        F.unix_micros(F.max("ingestion_time")).alias("loaded_micros"),
    )


def compute_merge_metrics(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Count invalid rows, duplicates, updates and inserts for each batch merged into ``silver``.

    Batches are applied in order, and the four counts add up to ``input_rows``.
    ``total_silver_rows`` is the number of rows merged, not the table size.
    """
    batch_keys = valid_rows(bronze).select(KEY, BATCH).distinct()
    changes = label_changes(
        batch_keys, prefilter_by_keys(silver.select(KEY), bronze), step=BATCH
    )
    merge_counts = changes.groupBy(BATCH).agg(
        F.count_if(F.col(CHANGE_TYPE) == UPDATE).alias("updates"),
        F.count_if(F.col(CHANGE_TYPE) == INSERT).alias("inserts"),
    )
    return (
        batch_ingestion_stats(bronze)
        .join(merge_counts, BATCH, "left")
        .fillna(0, ["updates", "inserts"])
        .selectExpr(
            BATCH,
            "input_rows",
            "null_dropped",
            "input_rows - null_dropped - updates - inserts AS duplicates_dropped",
            "updates",
            "inserts",
            "updates + inserts AS total_silver_rows",
        )
    )


def batch_summaries(
    bronze: DataFrame, threshold: Decimal = HIGH_VALUE_THRESHOLD
) -> DataFrame:
    """Summarize each batch: file count, total, invalid and rescued rows, and valid row amounts."""
    return (
        bronze.withColumn("amount", F.when(is_valid(), F.col("price")))
        .groupBy(BATCH)
        .agg(
            F.max("ingestion_time").alias("loaded_at"),
            F.count_distinct("file_name").alias("file_count"),
            F.count("*").alias("row_count"),
            F.count_if(~is_valid()).alias("invalid_rows"),
            F.count(RESCUED).alias("rescued_rows"),
            sum_amounts("amount").alias("total_amount"),
            F.max("amount").alias("max_amount"),
            F.count_if(is_high_value(threshold=threshold)).alias("high_value_rows"),
        )
    )


def column_completeness(bronze: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the non-null fraction per batch and column. A missing column counts as all null."""
    non_null_counts = ", ".join(
        f"struct({literal(name)} AS column_name, "
        f"count({quoted(name) if name in bronze.columns else 'NULL'}) AS filled)"
        for name in columns
    )
    return (
        bronze.groupBy(BATCH)
        .agg(
            F.count("*").alias("row_count"),
            F.expr(f"array({non_null_counts}) AS columns"),
        )
        .select(BATCH, "row_count", F.inline("columns"))
        .selectExpr(
            BATCH,
            "column_name",
            "row_count",
            "row_count - filled AS null_count",
            "1 - (row_count - filled) / row_count AS filled_share",
        )
    )


def reconcile_rows_by_file(bronze: DataFrame) -> DataFrame:
    """Break down each file's row count and amount into rejected, superseded and current."""
    ingested_totals = bronze.groupBy("file_name").agg(
        F.count("*").alias("row_count"),
        F.count_if(~is_valid()).alias("rejected_rows"),
        sum_amounts(F.when(~is_valid(), F.col("price"))).alias("rejected_amount"),
        sum_amounts(F.when(is_valid(), F.col("price"))).alias("valid_amount"),
    )
    current_totals = (
        get_latest_values(bronze, ["amount"])
        .groupBy("file_name")
        .agg(
            F.count("*").alias("current_rows"), F.sum("amount").alias("current_amount")
        )
    )
    current_rows = null_to_zero("current_rows")
    current_amount = null_to_zero("current_amount")
    return ingested_totals.join(current_totals, "file_name", "left").select(
        "file_name",
        "row_count",
        "rejected_rows",
        (F.col("row_count") - F.col("rejected_rows") - current_rows).alias(
            "superseded_rows"
        ),
        current_rows.alias("current_rows"),
        "rejected_amount",
        (F.col("valid_amount") - current_amount)
        .cast(MONEY_TOTAL)
        .alias("superseded_amount"),
        current_amount.alias("current_amount"),
    )


def find_load_violations(bronze: DataFrame, manifest: DataFrame) -> DataFrame:
    """Find files loaded by multiple runs, appended twice, or missing from the manifest."""
    # Count distinct line numbers with 64-bit bitmaps, so only 1/64 as many rows are shuffled.
    line_bit = F.expr("shiftleft(1L, CAST(line_no & 63 AS int))")
    line_counts = (
        bronze.groupBy("file_name", F.shiftright("line_no", 6))
        .agg(F.count("*").alias("rows"), F.bit_count(F.bit_or(line_bit)).alias("lines"))
        .groupBy("file_name")
        .agg(
            F.sum("rows").alias("row_count"),
            F.expr("sum(rows - lines) AS surplus_rows"),
        )
    )
    load_counts = bronze.groupBy("file_name").agg(
        F.count_distinct(BATCH).alias("load_count")
    )
    return (
        line_counts.join(load_counts, "file_name")
        .join(manifest.selectExpr("file_name", "true AS recorded"), "file_name", "left")
        .fillna({"recorded": False})
        .filter("load_count > 1 OR surplus_rows > 0 OR NOT recorded")
        .select("file_name", "row_count", "load_count", "surplus_rows", "recorded")
    )


def file_control_totals(bronze: DataFrame) -> DataFrame:
    """Compute control totals per batch and source file that any rewrite of Bronze must preserve."""
    remark = F.col("remark") if "remark" in bronze.columns else F.lit("")
    return bronze.groupBy(BATCH, "file_name").agg(
        F.count("*").alias("row_count"),
        F.count(KEY).alias("keyed_rows"),
        sum_amounts("price").alias("total_price"),
        null_to_zero(F.sum(F.length(remark))).alias("remark_chars"),
    )


def layer_control_totals(df: DataFrame, amount_col: str) -> DataFrame:
    """Compute one row of control totals that any rewrite of a layer must preserve."""
    return df.agg(
        F.count("*").alias("row_count"),
        F.count_distinct(KEY).alias("distinct_ids"),
        F.min(KEY).alias("min_id"),
        F.max(KEY).alias("max_id"),
        F.sum(amount_col).alias("total_amount"),
    )
