"""Bronze to Silver: validate, deduplicate and upsert each new batch."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, Row

from tillhouse import events
from tillhouse.model import BATCH, KEY
from tillhouse.operators.audit import batch_ingestion_stats
from tillhouse.operators.cleanse import prepare_silver_updates
from tillhouse.operators.merge import label_changes
from tillhouse.session import configured, get_shuffle_partitions
from tillhouse.sources.batches import BatchTable
from tillhouse.sources.versions import Commit, Version, VersionedTable
from tillhouse.streaming.drain import Hook

MERGE = "merge"
MERGED_THROUGH = "merged_through"
# The last merged batch that Silver's state reflects; None after a recovery until the next merge.
STATE_AFTER = "state_after"

_EPOCH = datetime.fromtimestamp(0, UTC)


def merge_stream(
    bronze: BatchTable,
    silver: VersionedTable,
    checkpoint: str,
    evolve: bool = False,
    after_write: Hook | None = None,
) -> list[Version]:
    """Merge the batches added to ``bronze`` since the last run, then stop.

    There is no watermark: a later arrival replaces the stored row regardless of its event time.

    Args:
        evolve: evolve the Silver schema to include columns that source files added to Bronze.
        after_write: called after each upsert and before the stream commits its checkpoint.
    """
    versions = []

    def upsert_batch(batch_df: DataFrame, _micro_batch_id: int) -> None:
        versions.extend(merge_batches(batch_df, silver, evolve))
        if after_write:
            after_write()

    bronze.follow(checkpoint, upsert_batch)
    return versions


def merge_batches(
    bronze_df: DataFrame,
    silver: VersionedTable,
    evolve: bool = False,
    backdate: bool = False,
) -> list[Version]:
    """Upsert complete Bronze batches into ``silver`` in one pass, committing one version per batch.

    Each version records its batch number and row counts. Batches up to the last one merged are
    skipped, so a replay neither changes nor double-counts rows.

    Args:
        backdate: timestamp each version with its batch's load time instead of the current time.
    """
    batch_stats = batch_ingestion_stats(bronze_df).collect()
    merged_through = silver.progress().get(MERGED_THROUGH)
    if merged_through is not None:
        _require_already_merged(
            silver, [batch for batch in batch_stats if batch[BATCH] <= merged_through]
        )
        batch_stats = [batch for batch in batch_stats if batch[BATCH] > merged_through]
        bronze_df = bronze_df.filter(f"{BATCH} > {merged_through}")
    commits = {
        batch[BATCH]: _build_merge_commit(batch, backdate) for batch in batch_stats
    }
    if not commits:
        return []

    # A single batch is grouped by key only; with one partition per bucket, it shuffles just once.
    changes_df = compute_merge_changes(
        bronze_df, silver, evolve, per_batch=len(commits) > 1
    )
    num_partitions = (
        silver.buckets.count if silver.buckets else get_shuffle_partitions(silver.spark)
    )
    with configured(
        bronze_df.sparkSession, {"spark.sql.shuffle.partitions": str(num_partitions)}
    ):
        versions = silver.apply_in_steps(changes_df, BATCH, commits)
    for version in versions:
        events.log_event(
            "silver_merged",
            version_no=version.number,
            **version.facts,
            **version.changed,
        )
    return versions


def compute_merge_changes(
    bronze_df: DataFrame,
    silver: VersionedTable,
    evolve: bool = False,
    per_batch: bool = True,
) -> DataFrame:
    """Return the inserts and updates for each Bronze batch. Only incoming rows are shuffled."""
    incoming_df = prepare_silver_updates(bronze_df, silver.clock(), per_batch, evolve)
    return label_changes(
        silver.aligned(incoming_df), silver.read().select(KEY), step=BATCH
    )


def get_merge_versions_by_batch(silver: VersionedTable) -> dict[int, Version]:
    """Return the retained merge versions, keyed by batch number."""
    return {v.facts[BATCH]: v for v in silver.versions() if v.operation == MERGE}


def _require_already_merged(silver: VersionedTable, skipped_batches: list[Row]) -> None:
    """Raise ValueError if the retained history shows that a skipped batch has unmerged rows."""
    merges = get_merge_versions_by_batch(silver) if skipped_batches else {}
    merged_row_counts = {
        batch_no: merge.facts["input_rows"] for batch_no, merge in merges.items()
    }
    for batch in skipped_batches:
        is_within_history = bool(merges) and batch[BATCH] >= min(merges)
        if (
            is_within_history
            and merged_row_counts.get(batch[BATCH]) != batch.input_rows
        ):
            raise ValueError(
                f"batch {batch[BATCH]} was already merged or passed, without these rows"
            )


def _build_merge_commit(batch_stats: Row, backdate: bool) -> Commit:
    return Commit(
        MERGE,
        facts={
            name: batch_stats[name] for name in (BATCH, "input_rows", "null_dropped")
        },
        progress={MERGED_THROUGH: batch_stats[BATCH], STATE_AFTER: batch_stats[BATCH]},
        dated=(
            _EPOCH + timedelta(microseconds=batch_stats.loaded_micros)
            if backdate
            else None
        ),
    )
