"""The command line: one subcommand per job, for a scheduler or an operator to call."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame

from tillhouse.jobs import recovery
from tillhouse.jobs.gold import refresh_gold
from tillhouse.jobs.intake import transcode_quarantined_files
from tillhouse.jobs.maintenance import run_maintenance
from tillhouse.jobs.medallion import merge_backlog, run_feeds, run_layers
from tillhouse.jobs.reports import REPORTS
from tillhouse.jobs.setup import initialize_warehouse, sync_catalog
from tillhouse.jobs.status import (
    get_ingestion_status,
    preview_transactions,
    get_gold_status,
)
from tillhouse.session import build_session
from tillhouse.streaming.bronze import ingest_landing
from tillhouse.warehouse import Settings, Warehouse

Command = Callable[[Warehouse, Namespace], None]

_STAGES = {"bronze": ingest_landing, "silver": merge_backlog, "gold": refresh_gold}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. Exceptions propagate so a scheduler can detect the failure and safely retry."""
    options = _build_parser().parse_args(argv)
    settings = Settings(
        base_path=options.base_path,
        database=options.database,
        environment=options.environment,
        threshold=options.threshold,
        evolve_silver=options.evolve_silver,
        silver_names=options.silver_names,
        files_per_batch=options.files_per_batch,
        retention=timedelta(hours=options.retention_hours),
        target_file_bytes=options.target_file_mb << 20,
        buckets=options.buckets,
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    options.command(Warehouse(build_session(), settings), options)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tillhouse", description=__doc__)
    option = parser.add_argument
    option("--base-path", required=True, help="the folder that holds the warehouse")
    option("--database", help="catalog database in which to register the layers")
    option(
        "--environment",
        default=Settings.environment,
        help="a label for logs and the catalog",
    )
    option(
        "--threshold",
        type=Decimal,
        default=Settings.threshold,
        help="the high-value threshold",
    )
    option("--evolve-silver", action="store_true", help="let Silver gain new columns")
    option(
        "--silver-names",
        action="store_true",
        help="let files say amount for price, and so on",
    )
    option("--files-per-batch", type=int, help="cut a large backlog into batches")
    option(
        "--retention-hours", type=int, default=Settings.retention // timedelta(hours=1)
    )
    option("--target-file-mb", type=int, default=Settings.target_file_bytes >> 20)
    option(
        "--buckets",
        type=int,
        help="for a new Silver; about one per 20 GB that it will reach",
    )

    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, command: Command) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    add_command("setup", _setup)
    add_command("run", _run).add_argument(
        "--only", choices=_STAGES, help="run a single stage"
    )
    add_command("feeds", _feeds)
    add_command("maintain", _maintain)
    add_command("status", _status)
    report_parser = add_command("report", _report)
    report_parser.add_argument(
        "name", choices=REPORTS, metavar="name", help=", ".join(REPORTS)
    )
    for command_parser in (report_parser, add_command("recode", _recode)):
        command_parser.add_argument(
            "--output", help="a new folder in which to store all rows as Parquet"
        )
        command_parser.add_argument(
            "--rows", type=int, default=200, help="otherwise, how many to show"
        )
    add_command("undo", _undo).add_argument("batch_no", type=int)
    add_command("restore", _restore).add_argument("batch_no", type=int)
    rebuild_parser = add_command("rebuild", _rebuild)
    rebuild_parser.add_argument("batch_no", type=int)
    rebuild_parser.add_argument(
        "--make-current", action="store_true", help="then replace Silver with it"
    )
    return parser


@contextmanager
def _with_catalog_sync(warehouse: Warehouse) -> Iterator[None]:
    initialize_warehouse(warehouse)
    yield
    sync_catalog(warehouse)


def _setup(warehouse: Warehouse, _options: Namespace) -> None:
    """Create the landing folder, the database and the tables if absent."""
    initialize_warehouse(warehouse)


def _run(warehouse: Warehouse, options: Namespace) -> None:
    """Take new files through Bronze, Silver and Gold."""
    if options.only:
        with _with_catalog_sync(warehouse):
            _STAGES[options.only](warehouse)
    else:
        run_layers(warehouse)


def _feeds(warehouse: Warehouse, _options: Namespace) -> None:
    """Pass new Bronze rows on to the downstream feeds."""
    run_feeds(warehouse)


def _maintain(warehouse: Warehouse, _options: Namespace) -> None:
    """Compact, cluster, purge and refresh statistics."""
    run_maintenance(warehouse)


def _status(warehouse: Warehouse, _options: Namespace) -> None:
    """Show the size of each layer, and Gold as it is stored."""
    get_ingestion_status(warehouse).show(truncate=False, vertical=True)
    get_gold_status(warehouse).show(truncate=False, vertical=True)
    preview_transactions(warehouse.silver.read()).show(truncate=False)


def _report(warehouse: Warehouse, options: Namespace) -> None:
    """Show the first rows of a report, or store all of it."""
    _show_or_write(REPORTS[options.name](warehouse), options)


def _recode(warehouse: Warehouse, options: Namespace) -> None:
    """Land UTF-8 copies of the quarantined files that are Latin-1 text, and list them."""
    _show_or_write(transcode_quarantined_files(warehouse), options)


def _show_or_write(rows: DataFrame, options: Namespace) -> None:
    if options.output:
        rows.write.parquet(options.output)
    else:
        rows.orderBy(rows.columns[0]).show(options.rows, truncate=False)


def _undo(warehouse: Warehouse, options: Namespace) -> None:
    """Take one batch out of Silver, keeping later ones."""
    with _with_catalog_sync(warehouse):
        recovery.undo_batch(warehouse.silver, options.batch_no).groupBy(
            "action"
        ).count().show()
        refresh_gold(warehouse)


def _restore(warehouse: Warehouse, options: Namespace) -> None:
    """Roll Silver back to how it stood after a batch."""
    silver = warehouse.silver
    with _with_catalog_sync(warehouse):
        recovery.restore(
            silver, recovery.get_version_after_batch(silver, options.batch_no)
        )
        refresh_gold(warehouse)


def _rebuild(warehouse: Warehouse, options: Namespace) -> None:
    """Rebuild Silver up to a batch from Bronze alone, in a new folder."""
    with _with_catalog_sync(warehouse):
        rebuilt_table = recovery.rebuild_silver(
            warehouse, options.batch_no, options.make_current
        )
        print(f"rebuilt in {rebuilt_table.storage.root}")
        if options.make_current:
            refresh_gold(warehouse)
