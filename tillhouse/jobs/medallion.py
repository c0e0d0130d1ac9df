"""The scheduled medallion pipeline: landing to Bronze, Bronze to Silver, Silver to Gold."""

from dataclasses import dataclass

from tillhouse.jobs.gold import refresh_gold
from tillhouse.jobs.setup import initialize_warehouse, sync_catalog
from tillhouse.model import BATCH
from tillhouse.sources.versions import Version
from tillhouse.streaming.bronze import IngestionResult, ingest_landing
from tillhouse.streaming.drain import Hook
from tillhouse.streaming.feeds import feed_distinct_versions, feed_high_value_alerts
from tillhouse.streaming.kpis import keep_corrected_tallies
from tillhouse.streaming.silver import merge_stream
from tillhouse.warehouse import Warehouse


@dataclass(frozen=True)
class RunReport:
    """Results of each stage of a pipeline run."""

    ingested: IngestionResult
    merged_batches: list[int]
    gold_refreshed: bool


def merge_backlog(
    warehouse: Warehouse, after_write: Hook | None = None
) -> list[Version]:
    """Merge unprocessed Bronze batches into Silver."""
    return merge_stream(
        warehouse.bronze,
        warehouse.silver,
        warehouse.checkpoint("silver"),
        evolve=warehouse.settings.evolve_silver,
        after_write=after_write,
    )


def run_layers(warehouse: Warehouse, batch_no: int | None = None) -> RunReport:
    """Process each layer's backlog in order, then stop.

    Each stage starts only after the previous one succeeds. It runs even if that stage found no new
    data, because an earlier run may have failed partway. Stages track their progress independently,
    so retries resume where they left off and a run with no pending work is a no-op.

    Args:
        batch_no: Number for this run's Bronze batch. Defaults to the next in sequence. Passing a
            new number publishes the alert even if the run ingests no data.
    """
    initialize_warehouse(warehouse)
    ingestion_result = ingest_landing(warehouse, batch_no)
    merged_versions = merge_backlog(warehouse)
    gold_refreshed = refresh_gold(warehouse, batch_no)
    sync_catalog(warehouse)
    return RunReport(
        ingestion_result,
        [version.facts[BATCH] for version in merged_versions],
        gold_refreshed,
    )


def run_feeds(warehouse: Warehouse) -> None:
    """Run each downstream consumer from its own checkpoint until it catches up with Bronze."""
    for consumer in (
        feed_high_value_alerts,
        feed_distinct_versions,
        keep_corrected_tallies,
    ):
        consumer(warehouse)
