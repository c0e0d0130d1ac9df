"""Schema drift reporting for columns that source files have added to Bronze."""

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from tillhouse.functions.json_text import parse_string_map
from tillhouse.functions.names import literal, quoted
from tillhouse.model import RESCUED, make_schema
from tillhouse.operators.headers import header_name
from tillhouse.operators.records import FIRST_BATCH
from tillhouse.operators.schema import empty_frame, with_expressions

_REPORT_SCHEMA = make_schema(
    column_name=StringType(),
    first_batch_no=IntegerType(),
    data_type=StringType(),
    stored_values=LongType(),
    rescued_values=LongType(),
)


def _column_metrics_sql(column: StructField) -> str:
    quoted_name = quoted(column.name)
    # Records without a key are rescued in full, so a rescued value is only a type mismatch if it
    # was not also stored.
    return f"""struct(
        {literal(header_name(column))} AS column_name,
        {column.metadata[FIRST_BATCH]} AS first_batch_no,
        '{column.dataType.simpleString()}' AS data_type,
        count({quoted_name}) AS stored_values,
        count_if({quoted_name} IS NULL AND map_contains_key({RESCUED}, {literal(column.name)}))
            AS rescued_values)"""


def added_column_report(bronze: DataFrame, stored_schema: StructType) -> DataFrame:
    """Report each added column's first batch, data type, and stored and rescued value counts."""
    added_columns = [
        column for column in stored_schema if FIRST_BATCH in column.metadata
    ]
    if not added_columns:
        return empty_frame(bronze.sparkSession, _REPORT_SCHEMA)
    parsed = with_expressions(bronze, {RESCUED: parse_string_map(RESCUED)})
    return parsed.selectExpr(
        f"inline(array({', '.join(map(_column_metrics_sql, added_columns))}))"
    )
