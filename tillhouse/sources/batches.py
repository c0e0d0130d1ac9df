"""An append-only Parquet table of numbered batches.

::

    <table>/appended/batch_no=N/     a batch as originally written
    <table>/compacted/through=N/     several batches up to N in fewer files; readers prefer these
    <table>/arrivals/batch_no=N      one marker file per batch, monitored by streams

Consumers discover batches through ``arrivals`` and read the rows from their current location, so
compaction never causes duplicates and purging the appended copies never causes missed rows.
"""

from collections.abc import Callable, Iterable, Iterator
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tillhouse.model import BATCH
from tillhouse.operators.schema import empty_frame, evolve_schema, align_to_schema
from tillhouse.session import configured
from tillhouse.storage import FileStats, Metadata, Storage
from tillhouse.streaming.drain import run_available_now

# By default a file stream silently skips files a week older than the newest it has seen.
UNLIMITED_FILE_AGE = "365000d"

ARRIVALS = "arrivals"

_APPENDED, _COMPACTED = "appended", "compacted"
_PARTITION_COLUMNS = {_APPENDED: BATCH, _COMPACTED: "through", ARRIVALS: BATCH}


class SupersededFolder(NamedTuple):
    """A folder whose rows have been rewritten by compaction."""

    folder: str
    replaced_at: datetime


class _BatchRangeFolder(NamedTuple):
    """A folder that holds all batches from ``first`` to ``last``."""

    first: int
    last: int
    folder: str


class BatchTable:
    """A table of numbered batches, each written once, atomically. Later batches may add columns."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ):
        self.spark = spark
        self.storage = Storage(spark, path)
        self._initial_schema = schema or StructType()

    def batches(self) -> list[int]:
        """Return the stored batch numbers in ascending order."""
        return sorted({*self._on(ARRIVALS), *self._on(_APPENDED)})

    def last_note(self) -> Metadata:
        """Return the latest batch's metadata, including its number, or ``{}`` if there is none."""
        candidates = [
            (n, subdir)
            for subdir in (_APPENDED, _COMPACTED)
            for n in self._on(subdir)[-1:]
        ]
        return (
            self.storage.read_note(self._folder(*reversed(max(candidates))))
            if candidates
            else {}
        )

    def schema(self) -> StructType:
        """Return the current table schema, with the batch number column last."""
        metadata = self.last_note()
        current_schema = (
            StructType.fromJson(metadata["schema"])
            if metadata
            else self._initial_schema
        )
        return _with_batch_column_last(current_schema)

    def folders(self) -> list[str]:
        """Return the folders read by a full table scan."""
        return [part.folder for part in self._parts()]

    def footprint(self) -> FileStats:
        """Return statistics for the files in ``folders``."""
        return self.storage.footprint(self.folders())

    def read(self) -> DataFrame:
        """Read all rows. Columns missing from a batch are null; a missing table reads as empty."""
        return self._scan(self.folders())

    def follow(
        self, checkpoint: str, handler: Callable[[DataFrame, int], None]
    ) -> None:
        """Call ``handler`` on batches appended since the last run with ``checkpoint``, then stop.

        Micro-batches contain whole batches, in order, regardless of consumer lag. A failed
        micro-batch is retried with the same id, so ``handler`` must be idempotent.
        """

        def process_micro_batch(arrivals_df: DataFrame, micro_batch_id: int) -> None:
            batch_numbers = sorted(batch_no for (batch_no,) in arrivals_df.collect())
            parts = (
                p
                for p in self._parts()
                if p.first <= batch_numbers[-1] and batch_numbers[0] <= p.last
            )
            df = self._scan([part.folder for part in parts])
            handler(
                df.filter(f"{BATCH} IN ({', '.join(map(str, batch_numbers))})"),
                micro_batch_id,
            )

        self._announce()
        run_available_now(
            self._watch(ARRIVALS, f"{BATCH} int", "json"),
            checkpoint,
            process_micro_batch,
        )

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame for stateful aggregations; otherwise use ``follow``.

        The stream reads the appended folders, so the table must never be compacted.
        """
        if self._on(_COMPACTED):
            raise ValueError(
                f"{self.storage.root} is compacted, and a stream could miss batches"
            )
        return self._watch(_APPENDED, self.schema(), "parquet")

    def append(
        self,
        df: DataFrame,
        batch_no: int | None = None,
        declared_fields: Iterable[StructField] = (),
        extra_metadata: Metadata | None = None,
    ) -> bool:
        """Append ``df`` as batch ``batch_no``, which defaults to the next batch number.

        If the batch already exists, as on a retry, write nothing and return False. New columns take
        their metadata from ``declared_fields``, and ``extra_metadata`` is stored with the batch.
        """
        existing_batches = self.batches()
        if batch_no is None:
            batch_no = max(existing_batches, default=0) + 1
        if not self._is_due(batch_no, existing_batches):
            return False
        schema = self._widened([*declared_fields, *df.schema])
        staging_path = self.storage.stage(
            _align_to_schema(df.withColumn(BATCH, F.lit(batch_no)), schema)
        )
        self._publish(staging_path, batch_no, schema, extra_metadata or {})
        return True

    def append_each(self, df: DataFrame) -> Iterator[int]:
        """Append ``df`` by its batch column, yielding each new batch number once it is readable.

        All batches are staged in a single pass, then published one at a time in ascending order.
        """
        existing_batches = self.batches()
        schema = self._widened(df.schema)
        staging_path = self.storage.stage(
            _align_to_schema(df, schema).withColumn("_of", F.col(BATCH)), "_of"
        )
        for batch_no in self.storage.numbered(staging_path, "_of"):
            if self._is_due(batch_no, existing_batches):
                self._publish(f"{staging_path}/_of={batch_no}", batch_no, schema, {})
                yield batch_no
        self.storage.remove_if_own(staging_path)

    def append_all(self, df: DataFrame) -> list[int]:
        """Append ``df`` by its batch column and return the new batch numbers."""
        return list(self.append_each(df))

    def compact(self, target_bytes: int, now: datetime) -> list[int]:
        """Compact small files across the new batches into files of about ``target_bytes``.

        The previous compaction's output is included if it is under half the target size. Spark's
        scan does the bin-packing, with one output file per task, so there is no shuffle. Returns
        the numbers of the rewritten batches.
        """
        compacted_parts, pending_parts = self._compacted_parts(), self._parts()
        del pending_parts[: len(compacted_parts)]
        if (
            pending_parts
            and 2 * self._size_of(compacted_parts[-1:]).size_bytes < target_bytes
        ):
            pending_parts = compacted_parts[-1:] + pending_parts
        if not self._size_of(pending_parts).is_fragmented(target_bytes):
            return []

        self._announce()
        bin_packing_config = {
            # Partitions stay below this limit, so set it slightly above the target size.
            "spark.sql.files.maxPartitionBytes": str(target_bytes + target_bytes // 8),
            "spark.sql.files.minPartitionNum": "1",
            "spark.sql.files.openCostInBytes": "1",
        }
        with configured(self.spark, bin_packing_config):
            staging_path = self.storage.stage(
                self._scan([part.folder for part in pending_parts])
            )
        first_batch = pending_parts[0].first
        last_batch = pending_parts[-1].last
        metadata = self.storage.read_note(pending_parts[-1].folder)
        metadata |= {"first": first_batch, "compacted_at": now.isoformat()}
        self.storage.publish(
            staging_path, self._folder(_COMPACTED, last_batch), metadata
        )
        return [
            batch_no
            for batch_no in self.batches()
            if first_batch <= batch_no <= last_batch
        ]

    def replaced(self) -> list[SupersededFolder]:
        """Return the folders superseded by compaction."""
        compaction_metadata = {
            n: self._compaction_note(n) for n in self._on(_COMPACTED)
        }
        superseded = []
        for subdir in (_APPENDED, _COMPACTED):
            for batch_no in self._on(subdir):
                compaction_times = (
                    datetime.fromisoformat(metadata["compacted_at"])
                    for last_batch, metadata in compaction_metadata.items()
                    if metadata["first"]
                    <= batch_no
                    <= last_batch - (subdir == _COMPACTED)
                )
                if replaced_at := next(compaction_times, None):
                    superseded.append(
                        SupersededFolder(self._folder(subdir, batch_no), replaced_at)
                    )
        return superseded

    def _on(self, subdir: str) -> list[int]:
        return self.storage.numbered(
            f"{self.storage.root}/{subdir}", _PARTITION_COLUMNS[subdir]
        )

    def _folder(self, subdir: str, batch_no: int) -> str:
        return f"{self.storage.root}/{subdir}/{_PARTITION_COLUMNS[subdir]}={batch_no}"

    def _compaction_note(self, last_batch: int) -> Metadata:
        return self.storage.read_note(self._folder(_COMPACTED, last_batch))

    def _compacted_parts(self) -> list[_BatchRangeFolder]:
        parts: list[_BatchRangeFolder] = []
        for last_batch in reversed(self._on(_COMPACTED)):
            if not parts or last_batch < parts[-1].first:
                first_batch = self._compaction_note(last_batch)["first"]
                parts.append(
                    _BatchRangeFolder(
                        first_batch, last_batch, self._folder(_COMPACTED, last_batch)
                    )
                )
        return parts[::-1]

    def _parts(self) -> list[_BatchRangeFolder]:
        compacted_parts = self._compacted_parts()
        uncompacted_batches = (
            n
            for n in self._on(_APPENDED)
            if not compacted_parts or n > compacted_parts[-1].last
        )
        return compacted_parts + [
            _BatchRangeFolder(n, n, self._folder(_APPENDED, n))
            for n in uncompacted_batches
        ]

    def _size_of(self, parts: Iterable[_BatchRangeFolder]) -> FileStats:
        return self.storage.footprint(part.folder for part in parts)

    def _scan(self, folders: list[str]) -> DataFrame:
        if not folders:
            return empty_frame(self.spark, self.schema())
        return self.spark.read.schema(self.schema()).parquet(*folders)

    def _watch(
        self, subdir: str, schema: StructType | str, file_format: str
    ) -> DataFrame:
        folder = f"{self.storage.root}/{subdir}"
        self.storage.make_folder(folder)
        options = {"maxFileAge": UNLIMITED_FILE_AGE, "recursiveFileLookup": True}
        return self.spark.readStream.load(folder, file_format, schema, **options)

    def _widened(self, fields: Iterable[StructField]) -> StructType:
        return _with_batch_column_last(evolve_schema(self.schema(), fields))

    def _is_due(self, batch_no: int, existing_batches: list[int]) -> bool:
        if (
            existing_batches
            and batch_no < existing_batches[-1]
            and batch_no not in existing_batches
        ):
            raise ValueError(
                f"{self.storage.root} already has a batch after {batch_no}"
            )
        return batch_no not in existing_batches

    def _publish(
        self,
        staging_path: str,
        batch_no: int,
        schema: StructType,
        extra_metadata: Metadata,
    ) -> None:
        metadata = {**extra_metadata, BATCH: batch_no, "schema": schema.jsonValue()}
        self.storage.publish(staging_path, self._folder(_APPENDED, batch_no), metadata)
        self._announce()

    def _announce(self) -> None:
        """Write missing ``arrivals`` markers, including any that a failed writer did not create."""
        for batch_no in sorted(set(self._on(_APPENDED)) - set(self._on(ARRIVALS))):
            self.storage.ensure_json(
                self._folder(ARRIVALS, batch_no), {BATCH: batch_no}
            )


def _with_batch_column_last(schema: StructType) -> StructType:
    data_fields = [field for field in schema if field.name != BATCH]
    return StructType([*data_fields, StructField(BATCH, IntegerType())])


def _align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Align the columns present in ``df`` to the casing and order of ``schema``."""
    input_columns = {name.lower() for name in df.columns}
    return align_to_schema(
        df, StructType([f for f in schema if f.name.lower() in input_columns])
    )
