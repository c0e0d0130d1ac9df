"""Store values that do not match the schema in a JSON column, and recover them later."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from tillhouse.functions.json_text import (
    json_object,
    member_names,
    string_member,
    parse_string_map,
)
from tillhouse.functions.names import quoted
from tillhouse.functions.numbers import parse_number
from tillhouse.model import ARRIVAL_ORDER, BATCH, KEY, MONEY, RESCUED
from tillhouse.operators.cleanse import valid_rows
from tillhouse.operators.merge import keep_last_per_key
from tillhouse.operators.schema import with_expressions

UNREADABLE_FIELD = "(unreadable)"


def cast_and_rescue(
    df: DataFrame,
    schema: StructType,
    key: str | None = None,
    evidence: Sequence[str] = (),
) -> DataFrame:
    """Cast the string columns of ``df`` to their types in ``schema``, rescuing failed casts.

    An unparseable value becomes null and its raw text is stored in ``rescued_data``. If ``key`` is
    null after casting, the entire record is rescued. Non-null ``evidence`` values are also rescued,
    and those columns are dropped. ``rescued_data`` is null if there is nothing to rescue.
    """
    numeric_fields = [
        field for field in schema if isinstance(field.dataType, NumericType)
    ]
    # Parse in a separate projection so each parser runs once; its result is used three times.
    parse_exprs = {
        f"_typed_{f.name}": parse_number(quoted(f.name), f.dataType)
        for f in numeric_fields
    }
    typed_columns = {
        field.name: quoted(name)
        for field, name in zip(numeric_fields, parse_exprs, strict=True)
    }
    rescue_exprs = {
        name: f"CASE WHEN {value} IS NULL AND {quoted(name)} != '' THEN {quoted(name)} END"
        for name, value in typed_columns.items()
    } | _as_json_fields(evidence)

    needs_rescue = (
        " OR ".join(f"{sql} IS NOT NULL" for sql in rescue_exprs.values()) or "false"
    )
    rescued_sql = f"CASE WHEN {needs_rescue} THEN {json_object(rescue_exprs)} END"
    if key:
        record_json = json_object(_as_json_fields([*schema.names, *evidence]))
        rescued_sql = f"if({typed_columns[key]} IS NULL, {record_json}, {rescued_sql})"
    parsed_df = with_expressions(df, parse_exprs)
    return with_expressions(parsed_df, {**typed_columns, RESCUED: rescued_sql}).drop(
        *parse_exprs, *evidence
    )


def _as_json_fields(columns: Sequence[str]) -> dict[str, str]:
    return {name: quoted(name) for name in columns}


def rescued_values(df: DataFrame, position_columns: Sequence[str]) -> DataFrame:
    """Return one row per rescued value, with ``position_columns``, column name and raw text."""
    explode_sql = f"explode({parse_string_map(RESCUED)}) AS (column_name, raw_value)"
    return df.filter(f"{RESCUED} IS NOT NULL").selectExpr(
        *position_columns, explode_sql
    )


def find_keyless_records(
    df: DataFrame, position_columns: Sequence[str], key: str = KEY
) -> DataFrame:
    """Return the position and JSON of raw records whose key column is null, empty or absent."""
    json_fields = _as_json_fields(
        [name for name in df.columns if name not in position_columns]
    )
    if key in df.columns:
        df = df.filter(f"{key} IS NULL OR {key} = ''")
    return df.selectExpr(*position_columns, f"{json_object(json_fields)} AS {RESCUED}")


def rescued_field_counts(bronze: DataFrame) -> DataFrame:
    """Count rows, null-key rows and distinct files for each batch and rescued field."""
    fields = F.coalesce(F.expr(member_names(RESCUED)), F.array(F.lit(UNREADABLE_FIELD)))
    return (
        bronze.filter(F.col(RESCUED).isNotNull())
        .select(BATCH, KEY, "file_name", F.explode(fields).alias("field_name"))
        .groupBy(BATCH, "field_name")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col(KEY).isNull()).alias("keyless_rows"),
            F.count_distinct("file_name").alias("file_count"),
        )
    )


def repaired_prices(bronze: DataFrame) -> DataFrame:
    """Return the latest Bronze row with a repairable rescued price for each key.

    Repair strips one leading ``$`` and treats a comma as the decimal separator; whitespace is not
    trimmed. The result includes the repaired ``price`` and the original ``raw_price``. Rows
    superseded by a later valid row are excluded.
    """
    cleaned_price = "translate(regexp_replace(raw_price, '^[$]', ''), ',', '.')"
    repairable_df = (
        bronze.filter(
            F.col(KEY).isNotNull()
            & F.col("price").isNull()
            & F.col(RESCUED).isNotNull()
        )
        .withColumn("raw_price", F.expr(string_member(RESCUED, "price")))
        .withColumn("price", F.expr(parse_number(cleaned_price, MONEY)))
        .filter("price IS NOT NULL AND raw_price NOT LIKE '% %'")
    )
    arrival = F.struct(*ARRIVAL_ORDER)
    last_valid_df = (
        valid_rows(bronze).groupBy(KEY).agg(F.max(arrival).alias("last_valid_arrival"))
    )
    return (
        keep_last_per_key(repairable_df)
        .join(last_valid_df, KEY, "left")
        .filter(
            F.col("last_valid_arrival").isNull()
            | (arrival > F.col("last_valid_arrival"))
        )
        .drop("last_valid_arrival")
    )
