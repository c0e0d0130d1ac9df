"""Ingest each landing file into Bronze exactly once, with schema evolution."""

from contextlib import ExitStack
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse import events
from tillhouse.model import BATCH
from tillhouse.operators import records
from tillhouse.sources.landing import filter_new_files
from tillhouse.streaming.drain import Hook, get_idempotency_token
from tillhouse.warehouse import Warehouse


@dataclass
class IngestionResult:
    """Batch numbers and file counts for one ingestion run."""

    batches: list[int] = field(default_factory=list)
    loaded_files: int = 0
    quarantined_files: int = 0


def ingest_landing(
    warehouse: Warehouse,
    batch_no: int | None = None,
    after_write: Hook | None = None,
    stream_name: str = "bronze",
) -> IngestionResult:
    """Append new files from the landing folder to Bronze.

    Unreadable files are copied to the quarantine folder and do not block the others. File names
    already in the ledger are skipped, even if the checkpoint was lost.

    Args:
        batch_no: the batch number to use, if higher than all existing ones; otherwise the next one.
        after_write: called after the rows are written and before any progress is committed.
        stream_name: the checkpoint name; use a new one to restart after checkpoint corruption.
    """
    result = IngestionResult()
    storage = warehouse.ledger.storage

    def ingest_batch(raw_lines_df: DataFrame, micro_batch_id: int) -> None:
        lines_df = records.number_lines(raw_lines_df)
        token = get_idempotency_token(raw_lines_df, micro_batch_id)
        profile_df = _with_missing_files(
            warehouse, profile_new_files(warehouse, lines_df), token
        )
        with ExitStack() as stack:
            delivery = records.describe_delivery(
                lines_df,
                profile_df,
                lambda df: stack.enter_context(storage.holding(df, token)),
            )
            if not delivery.block_count:
                return
            assigned_batch_no = _find_batch_by_token(warehouse, token)
            if assigned_batch_no is None:
                assigned_batch_no = _next_batch_no(warehouse, batch_no)
                _append_rows(warehouse, delivery, assigned_batch_no, token)
            if after_write:
                after_write()
            _record_files(warehouse, delivery, assigned_batch_no)
        result.batches.append(assigned_batch_no)
        result.loaded_files += delivery.readable_files
        result.quarantined_files += delivery.unreadable_files

    checkpoint = warehouse.checkpoint(stream_name)
    warehouse.landing.follow(
        checkpoint, warehouse.ledger, ingest_batch, warehouse.settings.files_per_batch
    )
    events.log_event(
        "bronze_ingested", environment=warehouse.settings.environment, **vars(result)
    )
    return result


def profile_new_files(warehouse: Warehouse, lines_df: DataFrame) -> DataFrame:
    """Profile files not in the ledger, including blank ones, in a first pass over numbered lines."""
    landing = warehouse.landing
    processed_df = warehouse.ledger.read().select("file_name")
    blocks_df = landing.identified(records.summarize_blocks(lines_df))
    new_blocks_df = filter_new_files(blocks_df, processed_df)
    combined_df = new_blocks_df.unionByName(
        landing.blank_files(processed_df), allowMissingColumns=True
    )
    profile_df = records.profile_blocks(
        landing.without_copied(combined_df), warehouse.settings.silver_names
    )
    return landing.with_folder(profile_df)


def _with_missing_files(
    warehouse: Warehouse, profile_df: DataFrame, token: str
) -> DataFrame:
    """Add the files that have gone missing since an earlier attempt at this micro-batch."""
    attempt_paths = warehouse.ledger.storage.left_behind(token)
    if not attempt_paths:
        return profile_df
    previous_df = warehouse.spark.read.schema(profile_df.schema).parquet(*attempt_paths)
    known_files_df = profile_df.select("file_name").union(
        warehouse.ledger.read().select("file_name")
    )
    missing_files_df = (
        filter_new_files(previous_df, known_files_df)
        .selectExpr("landed_as", "file_name", "file_arrival_time", "0L AS lines_before")
        .distinct()
        .withColumn("reason", F.lit("vanished"))
    )
    return profile_df.unionByName(missing_files_df, allowMissingColumns=True)


def _find_batch_by_token(warehouse: Warehouse, token: str) -> int | None:
    """Return the batch number already written by a failed attempt at this micro-batch, if any."""
    metadata = warehouse.bronze.last_note()
    return metadata[BATCH] if metadata.get("token") == token else None


def _next_batch_no(warehouse: Warehouse, requested: int | None) -> int:
    candidates = [
        n + 1 for n in warehouse.bronze.batches()[-1:] + warehouse.ledger.batches()[-1:]
    ]
    return max(candidates if requested is None else [*candidates, requested], default=1)


def _append_rows(
    warehouse: Warehouse, delivery: records.Delivery, batch_no: int, token: str
) -> None:
    current_schema = warehouse.bronze.schema()
    columns = records.delivered_columns(delivery, current_schema, batch_no)
    bronze_df = records.bronze_rows(delivery, columns, warehouse.clock())
    warehouse.bronze.append(bronze_df, batch_no, columns, {"token": token})
    new_columns = {
        c.name: c.dataType.simpleString()
        for c in columns
        if c.name not in current_schema.names
    }
    if new_columns:
        events.log_event("bronze_columns_added", batch_no=batch_no, columns=new_columns)


def _record_files(
    warehouse: Warehouse, delivery: records.Delivery, batch_no: int
) -> None:
    files_df = delivery.files().selectExpr(
        "landed_as",
        "file_name",
        "file_arrival_time",
        "size_bytes",
        "row_count",
        "reason",
    )
    if delivery.unreadable_files:
        quarantine_path = f"{warehouse.quarantine_folder()}/{BATCH}={batch_no}"
        files_df = warehouse.landing.set_aside(files_df, quarantine_path)
    ledger_df = files_df.drop("landed_as").withColumn(
        "processed_at", F.lit(warehouse.clock())
    )
    warehouse.ledger.append(ledger_df, batch_no)
