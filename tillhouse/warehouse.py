"""Warehouse configuration and access to the tables under its base path."""

import re
from dataclasses import dataclass
from datetime import timedelta
from decimal import Decimal
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.clock import Clock, utc_now
from tillhouse.model import (
    ANOMALY_SCHEMA,
    BRONZE_SCHEMA,
    GOLD_SCHEMA,
    HIGH_VALUE_THRESHOLD,
    KEY,
    MANIFEST_SCHEMA,
    SILVER_SCHEMA,
    WARNING_SCHEMA,
)
from tillhouse.sources.batches import ARRIVALS, BatchTable
from tillhouse.sources.landing import LandingFolder
from tillhouse.sources.outbox import Outbox
from tillhouse.sources.versions import CHANGES, SNAPSHOTS, VersionedTable
from tillhouse.storage import Storage


@dataclass(frozen=True)
class Settings:
    """Storage location and processing options for a warehouse.

    Attributes:
        base_path: root directory on shared storage for all data, including the landing directory.
        database: catalog database in which to register the layers; None skips registration.
        environment: a label such as ``dev`` or ``prod``, for log records and the catalog.
        threshold: amounts strictly above this value are classified as high-value.
        evolve_silver: whether to evolve the Silver schema when source files add columns to Bronze.
        silver_names: whether source files may use ``amount``, ``user_id`` and ``transaction_time``
            as aliases for ``price``, ``customer_id`` and ``transactional_date``.
        files_per_batch: splits a large backlog into batches to limit reprocessing after a failure.
        retention: how long superseded versions and files are retained for readers and rollback.
        target_file_bytes: target file size for table maintenance.
        buckets: number of buckets for a new Silver table, which limits merge parallelism. Defaults
            to the cluster's core count. Allow one bucket per 20 GB of expected table size.
    """

    base_path: str
    database: str | None = None
    environment: str = "dev"
    threshold: Decimal = HIGH_VALUE_THRESHOLD
    evolve_silver: bool = False
    silver_names: bool = False
    files_per_batch: int | None = None
    retention: timedelta = timedelta(hours=168)
    target_file_bytes: int = 256 << 20
    buckets: int | None = None

    def __post_init__(self) -> None:
        if not self.base_path.strip("/ ") or re.search(r"[*?\[\]{}\\]", self.base_path):
            raise ValueError(f"base_path must name one folder, not {self.base_path!r}")
        if self.database is not None and not re.fullmatch(
            r"\w+", self.database, re.ASCII
        ):
            raise ValueError(f"{self.database!r} is not a valid database name")
        if self.retention < timedelta(0):
            raise ValueError("retention must not be negative")
        if self.target_file_bytes <= 0:
            raise ValueError("target_file_bytes must be positive")
        if self.buckets is not None and self.buckets <= 0:
            raise ValueError("buckets must be positive")


class Warehouse:
    """Provides access to a warehouse's tables. Instantiation performs no I/O."""

    def __init__(self, spark: SparkSession, settings: Settings, clock: Clock = utc_now):
        self.spark = spark
        self.settings = settings
        self.clock = clock

    def path(self, name: str) -> str:
        """Return the path of directory ``name`` under the base path."""
        return f"{self.settings.base_path.rstrip('/')}/{name}"

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for ``stream_name``."""
        return self.path(f"checkpoints/{stream_name}")

    def quarantine_folder(self) -> str:
        """Return the directory for copies of unreadable files, with one subdirectory per batch."""
        return self.path("quarantine")

    def batch_table(self, name: str, schema: StructType | None = None) -> BatchTable:
        """Return the append-only table in directory ``name``."""
        return BatchTable(self.spark, self.path(name), schema)

    def versioned_table(
        self, name: str, schema: StructType | None = None, key: str | None = None
    ) -> VersionedTable:
        """Return the versioned table in directory ``name``."""
        return VersionedTable(
            self.spark, self.path(name), schema, key, clock=self.clock
        )

    def transaction_table(
        self, name: str, schema: StructType = SILVER_SCHEMA
    ) -> VersionedTable:
        """Return the versioned table at ``name`` with one row per transaction, bucketed by ID."""
        num_buckets = (
            self.settings.buckets or self.spark.sparkContext.defaultParallelism
        )
        return VersionedTable(
            self.spark, self.path(name), schema, KEY, num_buckets, self.clock
        )

    def stored_batch_tables(self) -> list[BatchTable]:
        """List the Bronze table, the ingestion ledger and all feed tables in storage."""
        paths = self.storage.matching(self.path(f"feeds/*/{ARRIVALS}"))
        feed_tables = (
            self.batch_table(f"feeds/{path.split('/')[-2]}") for path in paths
        )
        return [self.bronze, self.ledger, *feed_tables]

    def stored_versioned_tables(self) -> list[VersionedTable]:
        """List all Silver and Gold versioned tables in storage."""
        paths = self.storage.matching(
            self.path(f"{{silver,gold}}/*/{{{SNAPSHOTS},{CHANGES}}}")
        )
        names = sorted({"/".join(path.split("/")[-3:-1]) for path in paths})
        tables_by_path = {
            table.storage.root: table for table in (self.silver, self.gold)
        }
        return [
            tables_by_path.get(self.path(name)) or self.versioned_table(name)
            for name in names
        ]

    @cached_property
    def storage(self) -> Storage:
        """The file system rooted at the base path."""
        return Storage(self.spark, self.settings.base_path)

    @cached_property
    def landing(self) -> LandingFolder:
        """The landing directory for incoming CSV files."""
        return LandingFolder(self.spark, self.path("landing"))

    @cached_property
    def ledger(self) -> BatchTable:
        """The ingestion ledger of all processed landing files, whether loaded or quarantined."""
        return self.batch_table("bronze/files", MANIFEST_SCHEMA)

    @cached_property
    def bronze(self) -> BatchTable:
        """The Bronze table of all raw ingested records."""
        return self.batch_table("bronze/transactions", BRONZE_SCHEMA)

    @cached_property
    def silver(self) -> VersionedTable:
        """The Silver table with the current state of each transaction."""
        return self.transaction_table("silver/transactions")

    @cached_property
    def gold(self) -> VersionedTable:
        """The Gold table of summary KPIs."""
        return self.versioned_table("gold/kpi_metrics", GOLD_SCHEMA)

    @cached_property
    def alerts(self) -> Outbox:
        """The outbox of high-value alerts and all their transactions, for a notification system."""
        return Outbox(
            self.spark, self.path("gold/alerts"), WARNING_SCHEMA, ANOMALY_SCHEMA
        )

    def manifest(self) -> DataFrame:
        """Return ledger entries for files loaded into Bronze."""
        return self.ledger.read().filter("reason IS NULL").drop("reason")

    def quarantined(self) -> DataFrame:
        """Return ledger entries for unreadable files, including the failure reason."""
        return self.ledger.read().filter("reason IS NOT NULL").drop("row_count")
