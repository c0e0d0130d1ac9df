"""Match file headers to Bronze columns and assign names to new columns."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from tillhouse.functions.csv_text import fold_case, folded_names, is_nameless
from tillhouse.functions.names import literal_array
from tillhouse.model import (
    ALIASES,
    FROM_KEY,
    CHANGE_METADATA_SCHEMA,
    LINEAGE_SCHEMA,
    RAW_LINE,
    SILVER_SCHEMA,
    STORED_AS,
)

_RESERVED_NAMES = {
    *LINEAGE_SCHEMA.names,
    *SILVER_SCHEMA.names,
    *CHANGE_METADATA_SCHEMA.names,
    FROM_KEY,
    STORED_AS,
    RAW_LINE,
}


def to_source_names(header_fields: str) -> str:
    """Return SQL that maps Silver column names in ``header_fields`` to their source names.

    In a header that has both ``amount`` and ``price``, the latter becomes ``superseded_price``.
    """
    cases = " ".join(
        f"""WHEN '{silver_name}' THEN '{source_name}'
            WHEN '{source_name}' THEN if(
              array_contains({folded_names(header_fields)}, '{silver_name}'),
              'superseded_{source_name}', field)"""
        for source_name, silver_name in ALIASES.items()
    )
    return f"transform({header_fields}, field -> CASE {fold_case('field')} {cases} ELSE field END)"


def header_name(column: StructField) -> str:
    """Return the original source header of a Bronze column."""
    return column.metadata.get("header", column.name)


def normalized_headers(columns: Iterable[StructField]) -> str:
    """Return SQL for an array of the columns' headers, normalized for comparison."""
    return folded_names(literal_array(map(header_name, columns)))


def match_headers(
    files: DataFrame, known_columns: Sequence[StructField]
) -> tuple[list[StructField], list[StructField]]:
    """Return the ``known_columns`` and the new columns found in the ``header_fields`` of ``files``.

    New columns are strings and keep the order and spelling in which they were first seen.
    """
    headers = (
        files.selectExpr("*", "posexplode(header_fields) AS (place, name)")
        .filter(f"NOT {is_nameless('name')}")
        .groupBy(F.expr(f"{fold_case('name')} AS folded"))
        .agg(
            F.expr(
                "min(struct(unix_micros(file_arrival_time), file_name, place, name)) AS first"
            )
        )
        .withColumn(
            "known_no",
            F.expr(f"array_position({normalized_headers(known_columns)}, folded)"),
        )
        .select("first.*", "known_no")
        .collect()
    )
    matched = [known_columns[row.known_no - 1] for row in headers if row.known_no]
    return matched, _new_columns(
        [row.name for row in sorted(headers) if not row.known_no], known_columns
    )


def _new_columns(
    headers: Iterable[str], known_columns: Sequence[StructField]
) -> list[StructField]:
    """Create a string field per header, resolving name collisions with a ``source_`` prefix.

    Names with a leading underscore are reserved for Spark's and the operators' internal columns.
    """
    used_names = {
        _normalize_name(column.name) for column in known_columns
    } | _RESERVED_NAMES
    columns = []
    for header in headers:
        # Spark would apply variable substitution to "${...}" wherever the name appears in SQL.
        name = header.replace("${", "$_{")
        while name.startswith("_") or _normalize_name(name) in used_names:
            name = f"source_{name}"
        used_names.add(_normalize_name(name))
        columns.append(StructField(name, StringType(), metadata={"header": header}))
    return columns


def _normalize_name(name: str) -> str:
    """Normalize case so names Spark treats as identical match, including Turkish forms of "i"."""
    return name.upper().lower().replace("\N{COMBINING DOT ABOVE}", "")
