"""Parse CSV lines into typed Bronze rows, resolving columns from each file's own header.

Large files are split into blocks read by separate tasks. The first pass aggregates the lines to
one row per block to determine each file's header, whether it is readable, and each block's line
offset. The second pass uses this metadata to parse the lines. Small metadata is broadcast-joined
to the lines; otherwise it is distributed to tasks that read the blocks directly. The lines are
never shuffled in either case.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from tillhouse.functions.csv_text import (
    folded_names,
    classify_ragged_record,
    required_field_count,
    split_fields,
    strip_carriage_return,
)
from tillhouse.functions.names import quoted
from tillhouse.functions.numbers import empty_to_null
from tillhouse.model import KEY, LINEAGE_SCHEMA, RAW_LINE
from tillhouse.operators.headers import (
    normalized_headers,
    to_source_names,
    match_headers,
)
from tillhouse.operators.inference import infer_types
from tillhouse.operators.rescue import cast_and_rescue
from tillhouse.sources.blocks import (
    BLOCK_KEY,
    repartition_deterministically,
    with_lines,
)
from tillhouse.sources.file_tasks import BLOCK_LOCATION_COLUMNS

# Column metadata key for the batch in which an added column first appeared.
FIRST_BATCH = "first_batch_no"

_INFERRED_TYPES = {"bigint": LongType(), "double": DoubleType(), "string": StringType()}
# Keep this small: the driver holds several copies of a broadcast while building it.
_MAX_BROADCAST_BYTES = 1 << 20
_EMPTY_LINES = r"('', '\r')"


@dataclass(frozen=True)
class Delivery:
    """Files profiled by the first pass. If ``lines`` is None, only the given ``blocks`` are read."""

    lines: DataFrame | None
    blocks: DataFrame
    block_count: int
    readable_files: int
    unreadable_files: int
    tasks: int

    def files(self) -> DataFrame:
        """Return one ``profile_blocks`` row per file."""
        return self.blocks.filter("lines_before = 0")


def number_lines(lines: DataFrame) -> DataFrame:
    """Drop empty lines and add a ``line_id`` that is consecutive within each block.

    ``lines`` must come directly from a file scan with fixed splits. Each task then reads the same
    lines in the same order, making the ids deterministic across both passes and any retries.
    """
    id_columns = {
        "line_id": F.monotonically_increasing_id(),
        "task_no": F.spark_partition_id(),
    }
    return lines.filter(f"line NOT IN {_EMPTY_LINES}").withColumns(id_columns)


def summarize_blocks(lines: DataFrame) -> DataFrame:
    """Aggregate lines to one row per non-empty block (the first pass)."""
    return lines.groupBy(*BLOCK_KEY).agg(
        F.expr("max(block_end) AS block_end"),
        F.expr("max(task_no) AS task_no"),
        F.expr("max(modified) AS modified"),
        F.expr("max(size_bytes) AS size_bytes"),
        F.expr("count(*) AS line_count"),
        F.expr("min(line_id) AS first_line_id"),
        F.expr("min_by(line, line_id) AS first_line"),
        F.expr("bool_and(is_valid_utf8(line)) AS is_utf8"),
    )


def profile_blocks(blocks: DataFrame, silver_names: bool = False) -> DataFrame:
    """Add file-level metadata to block summaries, where an empty file has one placeholder row.

    Each row gets its file's ``header_fields``, ``row_count`` and, for unreadable files, a
    ``reason``. Exactly one row per file has ``lines_before`` equal to 0. If ``silver_names`` is
    set, Silver column names in headers are mapped to their source names.
    """
    file_window = "PARTITION BY file_name, landed_as ORDER BY block_start"
    frame_start = f"{file_window} ROWS BETWEEN UNBOUNDED PRECEDING"
    preceding_window = f"({frame_start} AND 1 PRECEDING)"
    full_window = f"({frame_start} AND UNBOUNDED FOLLOWING)"
    location_columns = (*BLOCK_KEY, "block_end", "task_no", "first_line_id")
    lineage_columns = (
        *location_columns,
        "file_name",
        "file_arrival_time",
        "size_bytes",
    )
    fields = (
        to_source_names(split_fields("header"))
        if silver_names
        else split_fields("header")
    )
    return blocks.selectExpr(
        *lineage_columns,
        f"coalesce(sum(line_count) OVER {preceding_window}, 0) AS lines_before",
        f"sum(line_count) OVER {full_window} AS file_lines",
        f"first({strip_carriage_return('first_line')}) OVER {full_window} AS header",
        f"""CASE WHEN NOT bool_and(is_utf8) OVER {full_window} THEN 'invalid_utf8'
                 WHEN line_count IS NULL THEN 'no_header' END AS reason""",
    ).selectExpr(
        *lineage_columns,
        "lines_before",
        "reason",
        "CASE WHEN reason IS NULL THEN file_lines - 1 END AS row_count",
        f"CASE WHEN reason IS NULL THEN {fields} END AS header_fields",
    )


def describe_delivery(
    lines: DataFrame, profile: DataFrame, store: Callable[[DataFrame], DataFrame]
) -> Delivery:
    """Run the first pass by materializing ``profile`` with ``store`` and observing its counts."""
    observation = Observation()
    metrics = (
        "count(*) AS block_count",
        "count_if(lines_before = 0 AND reason IS NULL) AS readable_files",
        "count_if(lines_before = 0 AND reason IS NOT NULL) AS unreadable_files",
        "coalesce(max(task_no), 0) + 1 AS tasks",
    )
    blocks = store(profile.observe(observation, *map(F.expr, metrics)))
    return Delivery(lines, blocks, **observation.get)


def _join_file_layouts(delivery: Delivery, columns: Sequence[StructField]) -> DataFrame:
    """Return the lines of readable files with their ``line_no`` (0 for headers) and file layout.

    ``positions`` holds the header index of each of ``columns``, or -1 if the column is missing.
    """
    position_sql = f"int(array_position({folded_names('header_fields')}, wanted)) - 1"
    layout_exprs = (
        "file_name",
        "file_arrival_time",
        "lines_before",
        f"{required_field_count('header_fields')} AS required",
        "size(header_fields) AS allowed",
        f"transform({normalized_headers(columns)}, wanted -> {position_sql}) AS positions",
    )
    readable_blocks = delivery.blocks.filter("reason IS NULL")
    # Estimated row size: two copies of the file name, a few numbers, and one index per column.
    max_broadcast_rows = _MAX_BROADCAST_BYTES // (640 + 4 * len(columns))
    if delivery.lines is not None and delivery.block_count <= max_broadcast_rows:
        layouts = readable_blocks.selectExpr(*BLOCK_KEY, "first_line_id", *layout_exprs)
        lines = delivery.lines.join(F.broadcast(layouts), BLOCK_KEY)
        return lines.withColumn(
            "line_no", F.expr("line_id - first_line_id + lines_before")
        )
    layouts = repartition_deterministically(readable_blocks, delivery.tasks).selectExpr(
        *BLOCK_LOCATION_COLUMNS, *layout_exprs
    )
    non_empty_sql = (
        f"filter(CAST(lines AS array<string>), text -> text NOT IN {_EMPTY_LINES})"
    )
    return (
        with_lines(layouts)
        .selectExpr(*layouts.columns, f"posexplode({non_empty_sql}) AS (place, line)")
        .withColumn("line_no", F.expr("lines_before + place"))
    )


def bind_fields(delivery: Delivery, columns: Sequence[StructField]) -> DataFrame:
    """Parse readable files into one row per record, with ``columns`` as strings plus lineage.

    Fields are matched case-insensitively against each file's header, using the first occurrence
    of a duplicate name. Empty and missing fields are null. ``raw_line`` preserves lines with too
    few or too many fields.
    """
    field_exprs = {
        c.name: empty_to_null(f"get(fields, positions[{i}])")
        for i, c in enumerate(columns)
    }
    ragged_reason = classify_ragged_record("size(fields)", "required", "allowed")
    return (
        _join_file_layouts(delivery, columns)
        .filter("line_no > 0")
        .withColumn("line", F.expr(strip_carriage_return("line")))
        .withColumn("fields", F.expr(split_fields("line")))
        .selectExpr(
            *(f"{sql} AS {quoted(name)}" for name, sql in field_exprs.items()),
            f"CASE WHEN {ragged_reason} IS NOT NULL THEN line END AS {RAW_LINE}",
            "file_name",
            "file_arrival_time",
            "line_no",
        )
    )


def delivered_columns(
    delivery: Delivery, stored_schema: StructType, batch_no: int | None = None
) -> list[StructField]:
    """Return the delivery's existing columns, then new ones with types inferred from all values.

    The key column is always included so that records with a missing key are detected.
    """
    known_columns = [
        column for column in stored_schema if column.name not in LINEAGE_SCHEMA.names
    ]
    matched_columns, new_columns = match_headers(delivery.files(), known_columns)
    existing_columns = [
        column
        for column in known_columns
        if column in matched_columns or column.name == KEY
    ]
    if not new_columns:
        return existing_columns
    has_new_column = f"arrays_overlap({folded_names('header_fields')}, {normalized_headers(new_columns)})"
    filtered_delivery = replace(
        delivery, lines=None, blocks=delivery.blocks.filter(has_new_column)
    )
    inferred_df = infer_types(
        bind_fields(filtered_delivery, new_columns),
        [column.name for column in new_columns],
    )
    types = {
        row.column_name: _INFERRED_TYPES[row.data_type] for row in inferred_df.collect()
    }
    return existing_columns + [
        StructField(
            c.name, types[c.name], metadata={**c.metadata, FIRST_BATCH: batch_no}
        )
        for c in new_columns
    ]


def bronze_rows(
    delivery: Delivery, columns: Sequence[StructField], now: datetime
) -> DataFrame:
    """Return typed records from all readable files, with lineage and rescued data."""
    records = bind_fields(delivery, columns)
    typed_df = cast_and_rescue(
        records, StructType(list(columns)), key=KEY, evidence=[RAW_LINE]
    )
    return typed_df.withColumn("ingestion_time", F.lit(now))
