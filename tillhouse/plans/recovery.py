"""Recovery drills: restarting after a failure, and getting a corrupt batch out of Silver."""

from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import partial
from itertools import chain

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.jobs import recovery
from tillhouse.jobs.gold import refresh_gold
from tillhouse.jobs.medallion import merge_backlog
from tillhouse.jobs.setup import adopt
from tillhouse.model import BATCH, KEY, SILVER_SCHEMA
from tillhouse.operators.schema import union_by_name
from tillhouse.plans.replay import (
    list_batch_numbers,
    replay_deliveries,
    create_empty_warehouse,
    create_warehouse_with_silver,
)
from tillhouse.sources.export import (
    BRONZE,
    LANDING_FILES,
    PROCESSED_FILES,
    SILVER,
    read_table,
)
from tillhouse.sources.versions import VersionedTable
from tillhouse.streaming.bronze import ingest_landing
from tillhouse.streaming.drain import Hook
from tillhouse.streaming.kpis import update_gold_running_totals
from tillhouse.streaming.silver import merge_batches, get_merge_versions_by_batch


class DrillInterruption(Exception):
    """The failure that a drill causes on purpose."""


def interrupt_after_write(run: Callable[[Hook], object]) -> None:
    """Call ``run`` with a hook that fails its stream between a write and the record of progress."""

    def fail() -> None:
        raise DrillInterruption("stopped on purpose, before recording progress")

    try:
        run(fail)
    except StreamingQueryException as failure:
        if DrillInterruption.__name__ not in str(failure):
            raise


def bronze_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per file in Bronze, after the last run failed past its write and was restarted."""
    warehouse = create_empty_warehouse(spark)
    last_batch = list_batch_numbers(read_table(spark, data_dir, LANDING_FILES))[-1:]
    for batch_no in replay_deliveries(warehouse, data_dir):
        if batch_no in last_batch:
            interrupt_after_write(partial(ingest_landing, warehouse, batch_no))
        ingest_landing(warehouse, batch_no)
    files = warehouse.bronze.read().groupBy("file_name", "file_arrival_time")
    return files.agg(F.count("*").alias("row_count"))


def ingest_after_lost_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each file with the run that loaded it and its Bronze rows, when no run has a checkpoint."""
    warehouse = create_empty_warehouse(spark)
    adopt(warehouse, processed_files=read_table(spark, data_dir, PROCESSED_FILES))
    for run_no, _ in enumerate(
        chain(replay_deliveries(warehouse, data_dir), [None]), start=1
    ):
        ingest_landing(warehouse, run_no, stream_name=f"bronze_run_{run_no}")
    stored = (
        warehouse.bronze.read()
        .groupBy("file_name")
        .agg(F.count("*").alias("row_count"))
    )
    loaded = warehouse.manifest().filter(F.col(BATCH) > 0).select("file_name", BATCH)
    return (
        loaded.join(stored, "file_name", "left")
        .withColumnRenamed(BATCH, "run_no")
        .fillna(0)
    )


def silver_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver after the merge has failed past its first upsert, been restarted and finished."""
    warehouse = create_warehouse_with_silver(spark, data_dir)
    arrivals = warehouse.bronze.append_each(read_table(spark, data_dir, BRONZE))
    for appended, _ in enumerate(arrivals, start=1):
        if appended == 1:
            interrupt_after_write(partial(merge_backlog, warehouse))
    merge_backlog(warehouse)
    return warehouse.silver.read().select(
        KEY, "user_id", "amount", "payment", "file_name"
    )


def gold_restart(
    spark: SparkSession,
    data_dir: str,
    pause_at: datetime = datetime(2024, 2, 28, tzinfo=UTC),
) -> DataFrame:
    """Running Gold after the rows processed before ``pause_at``, and after resuming."""
    warehouse = create_empty_warehouse(spark)
    silver = read_table(spark, data_dir, SILVER)
    appended = warehouse.batch_table("silver/appended", SILVER_SCHEMA)
    is_early = F.col("processed_time") < pause_at
    states = []
    for run_no, is_due in enumerate((is_early, ~is_early), start=1):
        appended.append(silver.filter(is_due))
        update_gold_running_totals(
            appended.stream(), warehouse.gold, warehouse.checkpoint("gold")
        )
        states.append(warehouse.gold.read().select(F.lit(run_no).alias("run_no"), "*"))
    return union_by_name(states)


def _merged_silver(spark: SparkSession, data_dir: str) -> VersionedTable:
    silver = create_warehouse_with_silver(spark, data_dir).silver
    merge_batches(read_table(spark, data_dir, BRONZE), silver)
    return silver


def silver_restore(
    spark: SparkSession, data_dir: str, last_good_batch: int = 6
) -> DataFrame:
    """Silver after merging the whole backlog and rolling back to ``last_good_batch``."""
    silver = _merged_silver(spark, data_dir)
    recovery.restore(silver, recovery.get_version_after_batch(silver, last_good_batch))
    return silver.read().select(
        KEY, "user_id", "amount", "payment", "file_name", "ingestion_time"
    )


def undo_bad_batch(spark: SparkSession, data_dir: str, bad_batch: int = 7) -> DataFrame:
    """The reverts and deletes that take ``bad_batch`` out of the fully merged Silver."""
    silver = _merged_silver(spark, data_dir)
    if bad_batch not in get_merge_versions_by_batch(silver):
        return spark.createDataFrame([], recovery.UNDO_REPORT_DDL)
    return recovery.undo_batch(silver, bad_batch)


def undo_two_batches(
    spark: SparkSession, data_dir: str, first: int = 7, second: int = 8
) -> DataFrame:
    """Each id's amount in the merged Silver, and after undoing two batches one after the other."""
    silver = _merged_silver(spark, data_dir)

    def without(batch_no: int) -> DataFrame:
        reopened = VersionedTable(spark, silver.storage.root, clock=silver.clock)
        if batch_no in get_merge_versions_by_batch(reopened):
            recovery.undo_batch(reopened, batch_no)
        return reopened.read()

    merged = silver.read().selectExpr(KEY, "amount AS merged_amount")
    halfway = without(first).selectExpr(KEY, "amount AS first_undo_amount")
    final = without(second).selectExpr(
        KEY, "amount AS second_undo_amount", "user_id", "file_name"
    )
    return merged.join(halfway, KEY, "left").join(final, KEY, "left")


def recover_and_resume(
    spark: SparkSession,
    data_dir: str,
    bad_batch: int = 7,
    restored: Sequence[int] = (3, 6),
) -> DataFrame:
    """Gold after merging up to ``bad_batch``, after each restore, and after the later batches."""
    warehouse = create_warehouse_with_silver(spark, data_dir)
    bronze = read_table(spark, data_dir, BRONZE)
    silver = warehouse.silver
    stages: list[DataFrame] = []

    def end_stage() -> None:
        refresh_gold(warehouse)
        gold = warehouse.gold.read().drop("latest_data_freshness")
        stages.append(gold.select(F.lit(len(stages) + 1).alias("stage_no"), "*"))

    warehouse.bronze.append_all(bronze.filter(F.col(BATCH) <= bad_batch))
    merge_backlog(warehouse)
    end_stage()
    for batch_no in restored:
        recovery.restore(silver, recovery.get_version_after_batch(silver, batch_no))
        end_stage()
    warehouse.bronze.append_all(bronze.filter(F.col(BATCH) > bad_batch))
    merge_backlog(warehouse)
    end_stage()
    return union_by_name(stages)


def rebuild_silver_as_of(
    spark: SparkSession, data_dir: str, last_good_batch: int = 6
) -> DataFrame:
    """Silver rebuilt in a new location from Bronze alone, up to ``last_good_batch``."""
    rebuilt = create_empty_warehouse(spark).silver
    recovery.rebuild(read_table(spark, data_dir, BRONZE), rebuilt, last_good_batch)
    return rebuilt.read()
