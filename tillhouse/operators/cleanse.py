"""Convert source records to Silver rows: rename, cast, validate and add audit columns."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    NumericType,
    StringType,
    StructType,
    TimestampType,
)

from tillhouse.functions.names import quoted
from tillhouse.functions.numbers import empty_to_null, parse_number
from tillhouse.functions.times import event_time
from tillhouse.model import ALIASES, BATCH, BRONZE_SCHEMA, KEY, RESCUED, SILVER_SCHEMA
from tillhouse.operators.merge import keep_last_per_key
from tillhouse.operators.schema import align_to_schema, with_expressions


def is_valid(amount_col: str = "price") -> Column:
    """Return a predicate for a non-null id and amount. Zero and negative values are valid."""
    return F.expr(f"{KEY} IS NOT NULL AND {amount_col} IS NOT NULL")


def valid_rows(df: DataFrame, amount_col: str = "price") -> DataFrame:
    """Return the rows that pass Silver validation."""
    return df.filter(is_valid(amount_col))


def rejected_rows(df: DataFrame, amount_col: str = "price") -> DataFrame:
    """Return the rows that ``valid_rows`` drops, each with a rejection ``reason``."""
    reason = F.concat_ws(
        "_",
        F.when(F.col(KEY).isNull(), "no_id"),
        F.when(F.col(amount_col).isNull(), "no_amount"),
    )
    return df.filter(~is_valid(amount_col)).withColumn("reason", reason)


def with_fallback(target: str, source: str) -> Column:
    """Return column ``target``, falling back to ``source`` where it is null or empty."""
    return F.when(F.col(target).cast("string") != "", F.col(target)).otherwise(
        F.col(source)
    )


def map_columns(
    df: DataFrame, aliases: Mapping[str, str] = ALIASES, fall_back: bool = False
) -> DataFrame:
    """Rename each source column to its alias, unless the target column already exists.

    If both exist, ``fall_back`` fills null or empty target values from the source column, so no
    rows are lost while a feed migrates to the new name.
    """
    existing = set(df.columns)
    applicable = {
        source: target for source, target in aliases.items() if source in existing
    }
    if fall_back:
        df = df.withColumns(
            {t: with_fallback(t, s) for s, t in applicable.items() if t in existing}
        )
    return df.withColumnsRenamed(
        {s: t for s, t in applicable.items() if t not in existing}
    )


def nullify_empty_text(df: DataFrame, leave: Sequence[str] = ()) -> DataFrame:
    """Replace empty strings with null in all string columns except those in ``leave``."""
    string_columns = [
        name for name, dtype in df.dtypes if dtype == "string" and name not in leave
    ]
    return with_expressions(
        df, {name: empty_to_null(quoted(name)) for name in string_columns}
    )


def _cast_sql(value: str, source_type: DataType, target_type: DataType) -> str:
    if isinstance(source_type, StringType) and isinstance(target_type, NumericType):
        return parse_number(value, target_type)
    if isinstance(source_type, StringType) and isinstance(target_type, TimestampType):
        return event_time(value)
    return f"try_cast({value} AS {target_type.simpleString()})"


def cast_to_schema(
    df: DataFrame, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Cast to ``schema`` and append ``keep`` columns. Failed casts and missing columns are null."""
    source_types = {field.name: field.dataType for field in df.schema}
    cast_exprs = {
        field.name: _cast_sql(
            quoted(field.name), source_types[field.name], field.dataType
        )
        for field in schema
        if source_types.get(field.name, field.dataType) != field.dataType
    }
    return align_to_schema(with_expressions(df, cast_exprs), schema, keep)


def mark_processed(df: DataFrame, now: datetime) -> DataFrame:
    """Add audit columns marking each row as processed at ``now``."""
    return df.withColumns({"processed_time": F.lit(now), "processed_flag": F.lit(1)})


def to_silver(
    df: DataFrame, now: datetime, keep: Sequence[str] = (), fall_back: bool = False
) -> DataFrame:
    """Convert typed or untyped source records to the Silver schema without dropping rows."""
    renamed = map_columns(df, fall_back=fall_back)
    return cast_to_schema(mark_processed(renamed, now), SILVER_SCHEMA, keep)


def drifted_columns(bronze: DataFrame) -> list[str]:
    """Return the columns added to Bronze by schema drift that are not in the Silver schema."""
    known_columns = {*BRONZE_SCHEMA.names, *SILVER_SCHEMA.names}
    return [name for name in bronze.columns if name.lower() not in known_columns]


def select_merge_columns(bronze: DataFrame, evolve: bool = False) -> DataFrame:
    """Select the Bronze columns a merge reads, including drifted columns if ``evolve`` is set."""
    required = [name for name in BRONZE_SCHEMA.names if name != RESCUED]
    return bronze.selectExpr(
        *required, *map(quoted, drifted_columns(bronze) if evolve else [])
    )


def prepare_silver_updates(
    bronze: DataFrame, now: datetime, per_batch: bool = False, evolve: bool = False
) -> DataFrame:
    """Return the latest valid row per id (or id and batch) in the Silver schema, with its batch.

    Validation runs before deduplication, so an invalid correction never replaces a valid row.
    """
    valid_df = valid_rows(select_merge_columns(bronze, evolve))
    latest = keep_last_per_key(valid_df, [KEY, BATCH] if per_batch else [KEY])
    return to_silver(latest, now, keep=[*drifted_columns(valid_df), BATCH])
