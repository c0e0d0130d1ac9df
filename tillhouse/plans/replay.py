"""Helpers for replaying an export into an isolated warehouse, one nightly batch at a time."""

import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.clock import fixed_clock
from tillhouse.jobs.setup import adopt
from tillhouse.model import BATCH
from tillhouse.scratch import scratch_folder
from tillhouse.sources.export import BRONZE, LANDING_FILES, SILVER, read_table
from tillhouse.warehouse import Settings, Warehouse

# Replays use this fixed timestamp for all writes, so results are deterministic for a given export.
REPLAY_TIME = datetime(2024, 3, 18, tzinfo=UTC)


def create_empty_warehouse(spark: SparkSession, registered: bool = False) -> Warehouse:
    """Create a warehouse in scratch space, with its own catalog database if ``registered``."""
    database = f"tillhouse_replay_{uuid.uuid4().hex}" if registered else None
    settings = Settings(scratch_folder(spark, "replay"), database, environment="replay")
    return Warehouse(spark, settings, fixed_clock(REPLAY_TIME))


def create_warehouse_with_silver(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse seeded with a copy of the export's Silver table."""
    warehouse = create_empty_warehouse(spark)
    adopt(warehouse, silver=read_table(spark, data_dir, SILVER))
    return warehouse


def list_batch_numbers(rows: DataFrame) -> list[int]:
    """Return the distinct batch numbers in ``rows`` in ascending order."""
    return sorted(batch_no for (batch_no,) in rows.select(BATCH).distinct().collect())


def replay_deliveries(warehouse: Warehouse, data_dir: str) -> Iterator[int]:
    """Write each batch of archived files to the landing folder, then yield its batch number."""
    files_df = read_table(warehouse.spark, data_dir, LANDING_FILES)
    for batch_no in list_batch_numbers(files_df):
        warehouse.landing.deliver(files_df.filter(F.col(BATCH) == batch_no))
        yield batch_no


def append_bronze_in_two_increments(
    warehouse: Warehouse, data_dir: str
) -> Iterator[None]:
    """Append the export's Bronze batches in order, yielding halfway and at the end."""
    bronze_df = read_table(warehouse.spark, data_dir, BRONZE)
    midpoint = len(list_batch_numbers(bronze_df)) // 2
    for appended_count, _ in enumerate(
        warehouse.bronze.append_each(bronze_df), start=1
    ):
        if appended_count == midpoint:
            yield
    yield
