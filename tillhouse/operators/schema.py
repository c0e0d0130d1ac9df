"""Additive schema evolution: columns can be added, but never dropped, renamed or retyped."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from tillhouse.functions.names import quoted


def _null_as(field: StructField) -> str:
    return f"CAST(NULL AS {field.dataType.simpleString()}) AS {quoted(field.name)}"


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.range(0).selectExpr(*map(_null_as, schema)).limit(0)


def evolve_schema(
    schema: StructType, incoming_fields: Iterable[StructField]
) -> StructType:
    """Return ``schema`` with any new fields appended, matching names case-insensitively."""
    fields = {field.name.lower(): field for field in schema}
    for field in incoming_fields:
        nullable_field = StructField(field.name, field.dataType, True, field.metadata)
        fields.setdefault(field.name.lower(), nullable_field)
    return StructType(list(fields.values()))


def align_to_schema(
    df: DataFrame, schema: StructType, keep: Iterable[str] = ()
) -> DataFrame:
    """Match the column order and casing of ``schema``, filling missing columns with null.

    Raises ``TypeError`` on a type mismatch, because Parquet files with conflicting types cannot be
    read as one table. Columns named in ``keep`` are passed through at the end.
    """
    source_fields = {field.name.lower(): field for field in df.schema}

    def build_select_expr(field: StructField) -> str:
        source_field = source_fields.get(field.name.lower())
        if source_field is None:
            return _null_as(field)
        if source_field.dataType.simpleString() != field.dataType.simpleString():
            raise TypeError(
                f"column {field.name} is stored as {field.dataType.simpleString()}, "
                f"not {source_field.dataType.simpleString()}"
            )
        return f"{quoted(source_field.name)} AS {quoted(field.name)}"

    return df.selectExpr(*map(build_select_expr, schema), *map(quoted, keep))


def with_expressions(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns like ``withColumns``, using SQL strings and a single JVM call."""
    columns = {name: quoted(name) for name in df.columns} | dict(expressions)
    return df.selectExpr(*(f"{sql} AS {quoted(name)}" for name, sql in columns.items()))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
