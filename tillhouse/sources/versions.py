"""A versioned Parquet table with merge-on-read upserts and time travel.

::

    <table>/snapshots/version_no=V/    all rows as of version V, or only the rewritten key ranges
    <table>/changes/version_no=V/      the rows that version V inserted, updated or deleted

Late corrections are spread across the keys of a transaction table, so copy-on-write would rewrite
nearly every partition on every run. Instead, a merge writes only the changed rows, and readers
drop superseded rows with one anti join against the corrected keys. In a bucketed table, both that
join and the merge join run per bucket, so stored rows are never shuffled.

A table supports one writer at a time. A write that detects a concurrent commit fails without
publishing.
"""

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime
from itertools import product
from typing import Self

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.clock import Clock, utc_now
from tillhouse.model import (
    CHANGE_TYPE,
    DELETE,
    FROM_KEY,
    INSERT,
    CHANGE_METADATA_SCHEMA,
    UPDATE,
    VERSION,
)
from tillhouse.operators.merge import drop_superseded_rows
from tillhouse.operators.schema import empty_frame, evolve_schema, align_to_schema
from tillhouse.sources.buckets import BucketSpec
from tillhouse.storage import FileStats, Metadata, Storage

SNAPSHOTS, CHANGES = "snapshots", "changes"

# Operation name for a snapshot that rewrites the previous version without changing its rows.
CLUSTER = "cluster"
# Key in ``facts`` that identifies the earlier version whose rows were restored.
RESTORED_VERSION = "restored_version"

MIN_KEY = -(2**63)

_EXPIRED_FILE = "_expired.json"


@dataclass(frozen=True)
class Commit:
    """Writer-supplied metadata for a new version.

    ``facts`` apply to this version only. ``progress`` carries forward to all later versions, so a
    job can commit its progress atomically with its data.
    """

    operation: str
    facts: Metadata = field(default_factory=dict)
    progress: Metadata = field(default_factory=dict)
    dated: datetime | None = None


@dataclass(frozen=True)
class Version:
    """Metadata for a committed table version.

    Attributes:
        changed: row counts by change type; None for a snapshot.
        rows_as_of: the latest version, up to and including this one, that changed any rows.
        ranges: for a bucketed snapshot, each key range's lower bound and the version that wrote it.
    """

    number: int
    operation: str
    dated: datetime
    schema: StructType
    key: str | None
    buckets: int
    changed: dict[str, int] | None
    rows_as_of: int | None
    facts: Metadata
    progress: Metadata
    ranges: Collection[tuple[int, int]] = ()

    @property
    def replacing_rows(self) -> int:
        """The number of updates and deletes in this version's change set."""
        return sum(
            n
            for change_type, n in (self.changed or {}).items()
            if change_type in (UPDATE, DELETE)
        )

    @property
    def is_replacement(self) -> bool:
        """Whether this is an overwrite, which may change rows without writing a change set."""
        return self.changed is None and self.operation != CLUSTER

    @classmethod
    def from_note(cls, metadata: Metadata) -> Self:
        """Deserialize a version from the output of ``to_note``."""
        timestamp = datetime.fromisoformat(metadata["dated"])
        schema = StructType.fromJson(metadata["schema"])
        return cls(**{**metadata, "dated": timestamp, "schema": schema})

    def to_note(self) -> Metadata:
        """Serialize the version to a JSON-compatible dict."""
        return {
            **vars(self),
            "dated": self.dated.isoformat(),
            "schema": self.schema.jsonValue(),
        }


class VersionedTable:
    """A table that is replaced whole or, given a ``key``, changed row by row.

    With ``buckets``, the key must be a non-null integer. A stored table keeps the key and the
    number of buckets with which it was first written.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        key: str | None = None,
        buckets: int = 0,
        clock: Clock = utc_now,
    ):
        self.spark = spark
        self.storage = Storage(spark, path)
        self.clock = clock
        self._initial_schema = schema or StructType()
        self._initial_layout = key, buckets
        self._notes: dict[str, Version] = {}

    @property
    def key(self) -> str | None:
        """The merge key column, if any."""
        return self._layout()[0]

    @property
    def buckets(self) -> BucketSpec | None:
        """The bucket spec, or None if the table is not bucketed."""
        key, num_buckets = self._layout()
        return BucketSpec(key, num_buckets) if num_buckets else None

    def versions(self, first: int = 0) -> list[Version]:
        """Return the unexpired versions numbered ``first`` or higher, oldest first."""
        folders = (
            folder
            for version_no, folder in self._homes().items()
            if version_no >= first
        )
        return [
            self._version(f)
            for f in folders
            if not self.storage.exists(f"{f}/{_EXPIRED_FILE}")
        ]

    def latest(self) -> Version | None:
        """Return the current version, or None if the table has no commits."""
        folders = list(self._homes().values())
        return self._version(folders[-1]) if folders else None

    def progress(self) -> Metadata:
        """Return the progress metadata committed so far."""
        latest = self.latest()
        return latest.progress if latest else {}

    def schema(self) -> StructType:
        """Return the current schema."""
        latest = self.latest()
        return latest.schema if latest else self._initial_schema

    def pending_changes(self, version_no: int | None = None) -> list[int]:
        """List the change sets since the last snapshot, up to a version (default: latest)."""
        snapshot_no = max(self._numbers(SNAPSHOTS, version_no), default=-1)
        return [n for n in self._numbers(CHANGES, version_no) if n > snapshot_no]

    def key_ranges(self, version_no: int | None = None) -> dict[int, str]:
        """Map the lower bound of each key range in a version's snapshot to its folder."""
        for snapshot_no in self._numbers(SNAPSHOTS, version_no)[-1:]:
            folder = self._folder(SNAPSHOTS, snapshot_no)
            if not self.buckets:
                return {MIN_KEY: folder}
            ranges = self._version(folder).ranges
            return {
                low: f"{self._folder(SNAPSHOTS, n)}/{FROM_KEY}={low}"
                for low, n in ranges
            }
        return {}

    def folders(self, version_no: int | None = None) -> list[str]:
        """Return the folders needed to read a version, snapshot folders first."""
        return [
            *self.key_ranges(version_no).values(),
            *self._changes_in_force(version_no),
        ]

    def footprint(self) -> FileStats:
        """Return the file count and total size of the current version."""
        return self.storage.footprint(self.folders())

    def aligned(self, rows: DataFrame) -> DataFrame:
        """Repartition ``rows`` to match the table's buckets, if it is bucketed."""
        return self.buckets.aligned(rows) if self.buckets else rows

    def read(
        self, version_no: int | None = None, skipped_ranges: Collection[str] = ()
    ) -> DataFrame:
        """Read a version (default: latest). Later writes do not affect the returned DataFrame."""
        version = self.latest() if version_no is None else self._readable(version_no)
        if version is None:
            return empty_frame(self.spark, self._initial_schema)
        version_no, schema = version.number, version.schema
        df = self._scan(
            [f for f in self.folders(version_no) if f not in skipped_ranges], schema
        )
        change_sets = self._changes_in_force(version_no)
        if superseding_counts := {
            f: n for f in change_sets if (n := self._version(f).replacing_rows)
        }:
            rows_per_bucket = (
                self.buckets and sum(superseding_counts.values()) // self.buckets.count
            )
            df = drop_superseded_rows(
                df, self._scan(superseding_counts, schema), self.key, rows_per_bucket
            )
        return df.drop(*CHANGE_METADATA_SCHEMA.names)

    def changes(self, version_numbers: Iterable[int]) -> DataFrame:
        """Read the change sets of the given versions, with ``change_type`` and ``version_no``."""
        available = sorted(set(version_numbers) & set(self._numbers(CHANGES)))
        return self._scan([self._folder(CHANGES, n) for n in available], self.schema())

    def replace(self, rows: DataFrame, commit: Commit | None = None) -> Version:
        """Overwrite the table with ``rows``."""
        schema = evolve_schema(self._initial_schema, rows.schema)
        version = self._next(self.latest(), commit or Commit("replace"), schema, None)
        return self._store_snapshot(self._as_one_range(rows), version)

    def rewrite_ranges(
        self, rows: DataFrame, retained_ranges: Collection[int]
    ) -> Version:
        """Rewrite a bucketed table's current rows, except those in ``retained_ranges``.

        ``rows`` must hold all other rows, each with its new range's lower bound in ``from_key``.
        """
        snapshots = (self._folder(SNAPSHOTS, n) for n in self._numbers(SNAPSHOTS)[-1:])
        ranges = [
            (low, n)
            for f in snapshots
            for low, n in self._version(f).ranges
            if low in retained_ranges
        ]
        version = self._next(self.latest(), Commit(CLUSTER), self.schema(), None)
        return self._store_snapshot(rows, replace(version, ranges=ranges))

    def apply(self, changes_df: DataFrame, commit: Commit) -> Version:
        """Commit rows labelled with a ``change_type``, at most one per key, as a single version.

        An update is an upsert that replaces every column. An insert is cheaper to read back, but
        its key must not already exist. New columns are added to the table schema. Repartition the
        rows with ``aligned`` first, or each task will write a file for every bucket.
        """
        return self.apply_in_steps(
            changes_df.withColumn("_step", F.lit(0)), "_step", {0: commit}
        )[0]

    def apply_in_steps(
        self, changes_df: DataFrame, step_col: str, commits: Mapping[int, Commit]
    ) -> list[Version]:
        """Like ``apply``, but write one version per value of ``step_col`` in a single pass."""
        previous, steps = self.latest(), sorted(commits)
        schema = evolve_schema(
            self.schema(), changes_df.drop(step_col, CHANGE_TYPE).schema
        )
        position_expr = (
            f"int(array_position(array({', '.join(map(str, steps))}), {step_col}))"
        )
        versioned_df = align_to_schema(
            changes_df, schema, keep=[CHANGE_TYPE, step_col]
        ).selectExpr(
            "*", f"{position_expr} + {previous.number if previous else -1} AS {VERSION}"
        )
        count_keys = list(product(steps, (INSERT, UPDATE, DELETE)))
        count_exprs = (
            f"count_if({step_col} = {n} AND {CHANGE_TYPE} = '{kind}')"
            for n, kind in count_keys
        )
        observation = Observation()
        observed_df = versioned_df.observe(
            observation, F.expr(f"array({', '.join(count_exprs)}) AS rows")
        )
        # Sort by change type so that scans for superseded keys skip insert-only Parquet pages.
        staging_path = self._stage(observed_df, step_col, sort_first=[CHANGE_TYPE])
        row_counts = dict(zip(count_keys, observation.get["rows"], strict=True))

        versions = []
        for step in steps:
            change_counts = {
                kind: count
                for (n, kind), count in row_counts.items()
                if n == step and count
            }
            previous = self._next(previous, commits[step], schema, change_counts)
            versions.append(
                self._publish(f"{staging_path}/{step_col}={step}", CHANGES, previous)
            )
        self.storage.remove_if_own(staging_path)
        return versions

    def fold(self, version_no: int) -> None:
        """Compact a version into a snapshot so that it no longer depends on earlier change sets."""
        if version_no not in self._numbers(SNAPSHOTS):
            self._store_snapshot(
                self._as_one_range(self.read(version_no)), self._readable(version_no)
            )

    def expire(self, version_numbers: Iterable[int]) -> None:
        """Mark old versions as expired, making them unreadable without deleting their folders."""
        folders = self._homes()
        for version_no in version_numbers:
            if version_no == max(folders):
                raise ValueError("the current version cannot expire")
            self.storage.write_json(
                f"{folders[version_no]}/{_EXPIRED_FILE}",
                {"at": self.clock().isoformat()},
            )

    def unneeded_folders(self) -> list[str]:
        """Return the folders that no unexpired version references."""
        versions = self.versions()
        if not versions or not (
            snapshots := self._numbers(SNAPSHOTS, versions[0].number)
        ):
            return []
        active_snapshots = (n for n in self._numbers(SNAPSHOTS) if n >= snapshots[-1])
        referenced = {
            folder for n in active_snapshots for folder in self.key_ranges(n).values()
        }
        unreferenced = []
        for folder in (self._folder(SNAPSHOTS, n) for n in snapshots[:-1]):
            lower_bounds = self.storage.numbered(folder, FROM_KEY)
            ranges = {f"{folder}/{FROM_KEY}={low}" for low in lower_bounds}
            unreferenced += (
                sorted(ranges - referenced) if ranges & referenced else [folder]
            )
        return unreferenced + [
            self._folder(CHANGES, n) for n in self._numbers(CHANGES, snapshots[-1])
        ]

    def _layout(self) -> tuple[str | None, int]:
        version = next(iter(self._notes.values()), None) or self.latest()
        return (version.key, version.buckets) if version else self._initial_layout

    def _folder(self, kind: str, version_no: int) -> str:
        return f"{self.storage.root}/{kind}/{VERSION}={version_no}"

    def _numbers(self, kind: str, max_version: int | None = None) -> list[int]:
        version_numbers = self.storage.numbered(f"{self.storage.root}/{kind}", VERSION)
        return [n for n in version_numbers if max_version is None or n <= max_version]

    def _homes(self) -> dict[int, str]:
        """Map each version number, in ascending order, to the folder that holds its metadata."""
        kinds = {n: kind for kind in (CHANGES, SNAPSHOTS) for n in self._numbers(kind)}
        return {n: self._folder(kinds[n], n) for n in sorted(kinds)}

    def _version(self, folder: str) -> Version:
        if folder not in self._notes:
            self._notes[folder] = Version.from_note(self.storage.read_note(folder))
        return self._notes[folder]

    def _readable(self, version_no: int) -> Version:
        folder = self._homes().get(version_no)
        if folder is None or self.storage.exists(f"{folder}/{_EXPIRED_FILE}"):
            raise LookupError(
                f"{self.storage.root} has no readable version {version_no}"
            )
        return self._version(folder)

    def _changes_in_force(self, version_no: int | None) -> list[str]:
        """Return the folders of the ``pending_changes`` that a reader must apply, oldest first.

        A restore and the change sets it reverts are skipped, unless some of those change sets have
        since been compacted into the snapshot.
        """
        pending, active_folders = self.pending_changes(version_no), []
        while pending:
            snapshot_no = pending[0] - 1
            folder = self._folder(CHANGES, pending[-1])
            restored_no = self._version(folder).facts.get(RESTORED_VERSION)
            if restored_no is not None and restored_no >= snapshot_no:
                pending = [n for n in pending[:-1] if n <= restored_no]
            else:
                active_folders.append(folder)
                pending.pop()
        return active_folders[::-1]

    def _scan(self, folders: Collection[str], schema: StructType) -> DataFrame:
        read_schema = StructType(schema.fields + CHANGE_METADATA_SCHEMA.fields)
        root = self.storage.root
        if not folders:
            return empty_frame(self.spark, read_schema)
        if not self.buckets:
            return self.spark.read.schema(read_schema).parquet(*folders)
        subfolders = (folder.removeprefix(f"{root}/") for folder in folders)
        return self.buckets.read(
            self.spark, self.storage.qualified(root), subfolders, read_schema
        )

    def _stage(
        self, rows: DataFrame, partition_by: str, sort_first: Sequence[str] = ()
    ) -> str:
        if not self.buckets:
            return self.storage.stage(rows, partition_by)
        staging_path = self.storage.staging_folder()
        qualified_path = self.storage.qualified(staging_path)
        self.buckets.write(rows, qualified_path, partition_by, sort_first=sort_first)
        return staging_path

    def _as_one_range(self, rows: DataFrame) -> DataFrame:
        return (
            self.aligned(rows).withColumn(FROM_KEY, F.lit(MIN_KEY))
            if self.buckets
            else rows
        )

    def _store_snapshot(self, rows: DataFrame, version: Version) -> Version:
        if not self.buckets:
            staging_path = self.storage.stage(align_to_schema(rows, version.schema))
            return self._publish(staging_path, SNAPSHOTS, version)
        staging_path = self._stage(
            align_to_schema(rows, version.schema, keep=[FROM_KEY]), FROM_KEY
        )
        new_ranges = [
            (low, version.number)
            for low in self.storage.numbered(staging_path, FROM_KEY)
        ]
        ranges = sorted([*version.ranges, *new_ranges])
        return self._publish(staging_path, SNAPSHOTS, replace(version, ranges=ranges))

    def _next(
        self,
        previous: Version | None,
        commit: Commit,
        schema: StructType,
        change_counts: dict[str, int] | None,
    ) -> Version:
        version_no = previous.number + 1 if previous else 0
        rows_unchanged = change_counts == {} or commit.operation == CLUSTER
        return Version(
            number=version_no,
            operation=commit.operation,
            dated=commit.dated or self.clock(),
            schema=schema,
            key=self.key,
            buckets=self.buckets.count if self.buckets else 0,
            changed=change_counts,
            rows_as_of=(
                (previous and previous.rows_as_of) if rows_unchanged else version_no
            ),
            facts=commit.facts,
            progress={**(previous.progress if previous else {}), **commit.progress},
        )

    def _publish(self, staging_path: str, kind: str, version: Version) -> Version:
        is_compaction = kind == SNAPSHOTS and version.changed is not None
        if not is_compaction and max(self._homes(), default=-1) != version.number - 1:
            raise FileExistsError(
                f"another writer has changed {self.storage.root}; try again"
            )
        folder = self._folder(kind, version.number)
        self.storage.publish(staging_path, folder, version.to_note())
        self._notes[folder] = version
        return version
