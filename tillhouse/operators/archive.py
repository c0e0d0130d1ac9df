"""Data quality checks on archived source files, stored one per row with their bytes in ``content``.

The checks apply the same rules as ingestion, so they serve as a dry run of a load.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.csv_text import (
    field_count,
    fold_case,
    folded_names,
    is_nameless,
    classify_ragged_record,
    required_field_count,
    split_fields,
    strip_carriage_return,
)
from tillhouse.functions.names import literal_array
from tillhouse.model import BATCH, SOURCE_SCHEMA
from tillhouse.operators.skew import with_group_totals

# Captures the header: the first line after an optional byte order mark and any empty lines.
_HEADER_PATTERN = r"\A\x{FEFF}?(?:\r?\n)*+([^\n]*+)"


def filter_csv_files(files: DataFrame) -> DataFrame:
    """Filter to top-level ``*.csv`` files and add ``size_bytes``."""
    name = F.col("file_name")
    return files.filter(name.endswith(".csv") & ~name.contains("/")).withColumn(
        "size_bytes", F.octet_length("content").cast("long")
    )


def new_files(files: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return the CSV files whose name is not in ``manifest``, regardless of age or content."""
    return (
        filter_csv_files(files).drop("content").join(manifest, "file_name", "left_anti")
    )


def _with_header(files: DataFrame) -> DataFrame:
    """Filter to valid UTF-8 CSV files and add their ``text`` and ``header`` (empty if missing)."""
    text = F.col("content").cast("string")
    return (
        filter_csv_files(files)
        .filter(F.is_valid_utf8(text))
        .withColumns(
            {"text": text, "header": F.regexp_extract(text, _HEADER_PATTERN, 1)}
        )
        .withColumn("header", F.expr(strip_carriage_return("header")))
    )


def detect_header_drift(
    files: DataFrame, expected_columns: Sequence[str] = tuple(SOURCE_SCHEMA.names)
) -> DataFrame:
    """Report how each distinct header differs from ``expected_columns``."""
    expected_array = literal_array(expected_columns)

    def position_in(names: str) -> str:
        return f"int(array_position({folded_names(names)}, {fold_case('name')}))"

    headers = (
        _with_header(files)
        .groupBy("header")
        .agg(F.count("*").alias("file_count"), F.min(BATCH).alias("first_batch_no"))
        .filter("header != ''")
        .selectExpr("*", f"{split_fields('header')} AS fields")
        .selectExpr("*", f"filter(fields, name -> NOT {is_nameless('name')}) AS named")
        .selectExpr(
            "*", f"filter(named, (name, i) -> {position_in('named')} = i + 1) AS names"
        )
        .selectExpr(
            "*", f"filter(names, name -> {position_in(expected_array)} > 0) AS matched"
        )
        .selectExpr(
            "*", f"transform(matched, name -> {position_in(expected_array)}) AS places"
        )
    )
    missing_columns = (
        f"filter({expected_array}, (name, i) -> NOT array_contains(places, i + 1))"
    )
    return headers.selectExpr(
        "header",
        "file_count",
        "first_batch_no",
        "size(fields) - size(named) AS nameless_count",
        "array_join(array_except(names, matched), ',') AS new_columns",
        f"array_join(array_except(matched, {expected_array}), ',') AS recased_columns",
        f"array_join({missing_columns}, ',') AS missing_columns",
        "places != sort_array(places) AS reordered",
    )


def find_ragged_lines(files: DataFrame) -> DataFrame:
    """Return the raw lines that have too few or too many fields for their file's header."""
    return (
        _with_header(files)
        .select(
            "file_name",
            F.expr(required_field_count(split_fields("header"))).alias(
                "expected_fields"
            ),
            F.expr(field_count("header")).alias("allowed"),
            F.regexp_replace("text", _HEADER_PATTERN, "").alias("body"),
        )
        .withColumn("raw_line", F.explode(F.split("body", r"\r?\n|\r\z")))
        .filter("raw_line != ''")
        .withColumn("found_fields", F.expr(field_count("raw_line")))
        .withColumn(
            "problem",
            F.expr(
                classify_ragged_record("found_fields", "expected_fields", "allowed")
            ),
        )
        .filter("problem IS NOT NULL")
        .select("file_name", "problem", "expected_fields", "found_fields", "raw_line")
    )


def fingerprints(files: DataFrame) -> DataFrame:
    """Return the non-empty CSV files with ``content`` replaced by its SHA-256 ``digest``."""
    non_empty = filter_csv_files(files).filter("size_bytes > 0")
    return non_empty.withColumn("digest", F.sha2("content", 256)).drop("content")


def find_redelivered_files(file_digests: DataFrame) -> DataFrame:
    """Return files whose content already arrived under another name, with the original name."""
    arrival_order = F.struct(BATCH, "file_arrival_time", "file_name")
    return (
        with_group_totals(
            file_digests, ["digest"], "file_name", {"first": (F.min, arrival_order)}
        )
        .selectExpr(
            "file_name", BATCH, "first.file_name AS original_file_name", "size_bytes"
        )
        .filter("file_name != original_file_name")
    )
