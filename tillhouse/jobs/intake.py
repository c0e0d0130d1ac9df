"""Ingestion dry runs and recovery of quarantined files."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import sum_amounts
from tillhouse.model import BRONZE_SCHEMA, RESCUED
from tillhouse.operators import records
from tillhouse.operators.cleanse import is_valid
from tillhouse.operators.schema import align_to_schema
from tillhouse.scratch import materialize
from tillhouse.streaming.bronze import profile_new_files
from tillhouse.warehouse import Warehouse


def dry_run(warehouse: Warehouse) -> DataFrame:
    """Preview ingestion of new landing files without modifying any table or checkpoint.

    Returns one row per file with either its quarantine ``reason``, or its total, valid and rescued
    row counts and the total amount of its valid rows.
    """
    return materialize(_preview_ingestion(warehouse), "dry-run")


def _preview_ingestion(warehouse: Warehouse) -> DataFrame:
    lines = records.number_lines(warehouse.landing.read_lines())
    materialize_blocks = partial(materialize, label="dry-run-blocks")
    delivery = records.describe_delivery(
        lines, profile_new_files(warehouse, lines), materialize_blocks
    )
    columns = records.delivered_columns(delivery, warehouse.bronze.schema())
    bronze_df = records.bronze_rows(delivery, columns, warehouse.clock())
    file_stats_df = (
        align_to_schema(bronze_df, BRONZE_SCHEMA)
        .groupBy("file_name")
        .agg(
            F.count_if(is_valid()).alias("valid_rows"),
            F.count(RESCUED).alias("rescued_rows"),
            sum_amounts(F.when(is_valid(), F.col("price"))).alias("valid_amount"),
        )
    )
    files_df = delivery.files().select("file_name", "reason", "row_count")
    return files_df.join(file_stats_df, "file_name", "left").fillna(0)


def transcode_quarantined_files(warehouse: Warehouse) -> DataFrame:
    """Write UTF-8 copies of quarantined Latin-1 files to landing and return old and new file names.

    The next run ingests the copies like any late-arriving file. There is no file size limit. Binary
    files and corrupt UTF-8 stay in quarantine. This operation is idempotent.
    """
    invalid_utf8_df = warehouse.quarantined().filter("reason = 'invalid_utf8'")
    transcoded_df = warehouse.landing.land_recoded(
        warehouse.quarantine_folder(), invalid_utf8_df
    )
    return materialize(transcoded_df, "recoded-files")
