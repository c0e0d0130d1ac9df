"""Type inference and casting for untyped feeds, with rescue of values that fail to cast."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tillhouse.functions.times import event_time, detect_event_time_format
from tillhouse.model import MONEY, SOURCE_SCHEMA
from tillhouse.operators import cleanse, rescue
from tillhouse.operators.inference import infer_types
from tillhouse.operators.schema import union_by_name
from tillhouse.plans.replay import REPLAY_TIME, create_empty_warehouse
from tillhouse.sources.export import BRONZE, INVOICE_FEED, RAW_FEED, read_table

_FEEDS = (RAW_FEED, INVOICE_FEED)
_POSITION_COLUMNS = ("file_name", "line_no")
_RAW_FEED_SCHEMA = StructType([*SOURCE_SCHEMA.fields, StructField("amount", MONEY)])

# Card numbers look numeric, but must stay strings to preserve leading zeros.
_TYPE_HINTS = {"credit_card": "string"}


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inferred type of each column in the untyped feeds, with supporting counts."""

    def infer_feed_types(table_name: str) -> DataFrame:
        feed_df = read_table(spark, data_dir, table_name).drop(*_POSITION_COLUMNS)
        return infer_types(feed_df, feed_df.columns, _TYPE_HINTS).select(
            F.lit(table_name).alias("table_name"), "*"
        )

    return union_by_name(map(infer_feed_types, _FEEDS))


def rescue_misfit_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast and store the raw feed, then return the values rescued from failed casts."""
    table = create_empty_warehouse(spark).batch_table("bronze/second_feed")
    table.append(
        rescue.cast_and_rescue(read_table(spark, data_dir, RAW_FEED), _RAW_FEED_SCHEMA)
    )
    return rescue.rescued_values(table.read(), _POSITION_COLUMNS)


def rescue_keyless_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the untyped feed records that have no transaction id, serialized as JSON."""

    def read_keyless_records(table_name: str) -> DataFrame:
        keyless_df = rescue.find_keyless_records(
            read_table(spark, data_dir, table_name), _POSITION_COLUMNS
        )
        return keyless_df.select(F.lit(table_name).alias("table_name"), "*")

    return union_by_name(map(read_keyless_records, _FEEDS))


def rescued_data_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each field appears in rescued data, per Bronze batch."""
    return rescue.rescued_field_counts(read_table(spark, data_dir, BRONZE))


def union_sources_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each feed to one wide table, matching columns by name, and return its rows."""
    table = create_empty_warehouse(spark).batch_table("bronze/all_feeds")
    for table_name in _FEEDS:
        table.append(read_table(spark, data_dir, table_name))
    return table.read().drop("batch_no")


def map_source_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the raw feed to Silver column names and add an amount that falls back to price."""
    return cleanse.map_columns(read_table(spark, data_dir, RAW_FEED)).select(
        *_POSITION_COLUMNS,
        "user_id",
        "transaction_time",
        "amount",
        "price",
        cleanse.with_fallback("amount", "price").alias("coalesced_amount"),
    )


def conform_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform every raw feed record to the Silver schema; values that fail to cast become null."""
    cleaned_df = cleanse.nullify_empty_text(
        read_table(spark, data_dir, RAW_FEED), leave=_POSITION_COLUMNS
    )
    return cleanse.to_silver(cleaned_df, REPLAY_TIME, keep=["line_no"])


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct Bronze event-time string with its timestamp, format and row count."""
    date_column = "transactional_date"
    counts_df = (
        read_table(spark, data_dir, BRONZE)
        .filter(f"{date_column} IS NOT NULL")
        .groupBy(date_column)
        .count()
    )
    return counts_df.selectExpr(
        date_column,
        f"{event_time(date_column)} AS transaction_time",
        f"{detect_event_time_format(date_column)} AS date_form",
        "count AS row_count",
    )
