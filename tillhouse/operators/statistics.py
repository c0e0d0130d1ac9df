"""Per-column statistics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, TimestampType

from tillhouse.functions.names import literal, quoted
from tillhouse.functions.times import format_utc_timestamp
from tillhouse.operators.sketches import (
    MergeableAggregate,
    aggregate_in_two_stages,
    non_null_count,
    distinct_sketch,
)


def column_statistics(df: DataFrame, exact: bool = True) -> DataFrame:
    """Compute each column's null count, distinct count, min/max as strings, and string lengths.

    If ``exact`` is False, distinct counts are approximate and no input rows are shuffled.
    """
    fields = list(enumerate(df.schema))
    aggregates = {"all_rows": non_null_count("*")}
    for i, field in fields:
        aggregates |= _column_aggregates(i, field, exact)
    summaries_sql = ", ".join(
        _column_summary_sql(i, field, exact) for i, field in fields
    )
    stats_df = aggregate_in_two_stages(df, [], aggregates).selectExpr(
        f"posexplode(array({summaries_sql}))"
    )
    if exact:
        exact_stats = F.col("col").withField(
            "distinct_count", F.coalesce("exact_count", F.lit(0))
        )
        stats_df = stats_df.join(_distinct_counts(df), "pos", "left").withColumn(
            "col", exact_stats
        )
    return stats_df.select("col.*")


def _column_aggregates(
    i: int, field: StructField, exact: bool
) -> dict[str, MergeableAggregate]:
    column = quoted(field.name)
    aggregates = {
        f"values_{i}": non_null_count(column),
        f"min_{i}": MergeableAggregate(f"min({column})", "min({})"),
        f"max_{i}": MergeableAggregate(f"max({column})", "max({})"),
    }
    if isinstance(field.dataType, StringType):
        aggregates[f"length_{i}"] = MergeableAggregate(
            f"sum(length({column}))", "sum({})"
        )
        aggregates[f"longest_{i}"] = MergeableAggregate(
            f"max(length({column}))", "max({})"
        )
    if not exact:
        aggregates[f"sketch_{i}"] = distinct_sketch(column)
    return aggregates


def _column_summary_sql(i: int, field: StructField, exact: bool) -> str:
    def cast_to_string(expr: str) -> str:
        return (
            format_utc_timestamp(expr)
            if isinstance(field.dataType, TimestampType)
            else f"string({expr})"
        )

    distinct_count = "NULL" if exact else f"hll_sketch_estimate(sketch_{i})"
    min_value = cast_to_string(f"min_{i}")
    max_value = cast_to_string(f"max_{i}")
    avg_length = max_length = "NULL"
    if isinstance(field.dataType, StringType):
        avg_length = f"try_divide(length_{i}, values_{i})"
        max_length = f"longest_{i}"
    return f"""struct(
        {literal(field.name)} AS column_name,
        all_rows - values_{i} AS null_count,
        bigint({distinct_count}) AS distinct_count,
        {min_value} AS min_value,
        {max_value} AS max_value,
        double({avg_length}) AS avg_length,
        int({max_length}) AS max_length)"""


def _distinct_counts(df: DataFrame) -> DataFrame:
    """Count distinct values per column using a shared shuffle of narrow (index, string) pairs."""

    def cast_to_string(field: StructField) -> str:
        # Use epoch microseconds, as local times are ambiguous when daylight saving time ends.
        is_timestamp = isinstance(field.dataType, TimestampType)
        return f"string({f'unix_micros({quoted(field.name)})' if is_timestamp else quoted(field.name)})"

    pairs = df.selectExpr(
        f"posexplode(array({', '.join(map(cast_to_string, df.schema))}))"
    )
    return pairs.groupBy("pos").agg(F.count_distinct("col").alias("exact_count"))
