"""Readers for a warehouse export: a directory with one Parquet table per layer or feed.

=========================== ================================================================
``landing_files``           archived source files: one row per file, with its binary content
``processed_files``         names of the files already ingested
``bronze_transactions``     ingested rows pending a merge into Silver
``silver_transactions``     current transactions, before that merge
``raw_transactions``        a second feed, parsed into untyped fields
``invoice_rows``            a feed with an external schema and no transaction ids
=========================== ================================================================
"""

from pyspark.sql import DataFrame, SparkSession

LANDING_FILES = "landing_files"
PROCESSED_FILES = "processed_files"
BRONZE = "bronze_transactions"
SILVER = "silver_transactions"
RAW_FEED = "raw_transactions"
INVOICE_FEED = "invoice_rows"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from the export."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from the export as an append-only stream."""
    # The file stream source rejects a single file path, but accepts a glob that matches one file.
    path_glob = f"{data_dir}/{table_name}.{{parquet}}"
    return spark.readStream.schema(
        read_table(spark, data_dir, table_name).schema
    ).parquet(path_glob)


def read_bronze_and_silver(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the export's pending Bronze rows and the Silver table to merge them into."""
    return read_table(spark, data_dir, BRONZE), read_table(spark, data_dir, SILVER)
