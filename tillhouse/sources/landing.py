"""Landing directory operations: streaming CSV files, replaying archived files, and quarantine.

A file's arrival time is its modification time. Where that cannot be set (most remote file
systems), or where Hadoop would hide or reject the name, a replayed file is written as
``@<epoch microseconds>@<percent-encoded name>`` and is read back with its original name and time.
If that name is too long, a hash is used instead and the mapping is stored in ``_names/``.

Spark's file sources keep several objects per file on the driver, and the streaming source also
tracks every file name it has seen. To avoid that, executors list and read the directory, and the
stream's checkpoint holds one entry per manifest of new files.
"""

from collections.abc import Callable
from functools import partial
from math import ceil

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.model import BATCH
from tillhouse.scratch import materialize
from tillhouse.session import get_configured_bytes, get_shuffle_partitions
from tillhouse.sources import file_tasks
from tillhouse.sources.batches import BatchTable
from tillhouse.sources.blocks import repartition_deterministically, with_lines
from tillhouse.storage import FileStats, Storage

# Text costs far more per byte than Parquet, so large files use smaller splits than the default.
# Small files are packed more densely, because the driver tracks each task and its Bronze file.
_TASK_BYTES = 32 << 20
_OPEN_COST_BYTES = 16 << 10
# Blocks are hash-partitioned, so each task needs several to limit skew.
_BLOCKS_PER_TASK = 8

_WILDCARDS = r"\*\?\[\]\{\}\\"
_WILDCARD_NAMES_GLOB = f"*[{_WILDCARDS}]*.csv"

# A plus sign is literal in a URI, but form decoding would turn it into a space.
_LANDED_NAME = "url_decode(replace(landed_as, '+', '%2B'))"
_HAS_WILDCARD = f"{_LANDED_NAME} RLIKE r'[{_WILDCARDS}]'"


def filter_new_files(files_df: DataFrame, processed_df: DataFrame) -> DataFrame:
    """Return the files whose ``file_name`` is not in ``processed_df``."""
    # Force a sort-merge join: names compress so well that Spark would broadcast millions of them.
    return files_df.join(processed_df.hint("merge"), "file_name", "left_anti")


def _observe_file_stats(files_df: DataFrame, observation: Observation) -> DataFrame:
    """Attach ``observation`` to collect the ``FileStats`` fields when the result is evaluated."""
    total_size = F.expr("coalesce(sum(size_bytes), 0) AS size_bytes")
    return files_df.observe(observation, F.count("*").alias("files"), total_size)


class LandingFolder:
    """A landing directory for incoming CSV files. Only top-level ``*.csv`` files are ingested.

    Producers should write under a name that starts with ``_`` or ``.``, and rename when done.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.storage = Storage(spark, path)

    def follow(
        self,
        checkpoint_dir: str,
        processed_files: BatchTable,
        batch_handler: Callable[[DataFrame, int], None],
        files_per_batch: int | None = None,
    ) -> None:
        """Call ``batch_handler`` with the raw lines of files not in ``processed_files``, then stop.

        Files are processed oldest first, with no age limit. ``batch_handler`` must record them in
        ``processed_files``. After a failure, the incomplete micro-batch is retried before any later
        file, with the same batch ID and whichever of its files still exist.
        """
        root = self.storage.qualified(self.storage.root)
        manifests = BatchTable(self.spark, f"{checkpoint_dir}/lists")

        def process_manifest(manifest_df: DataFrame, batch_id: int) -> None:
            existing_df = manifest_df.mapInArrow(
                partial(file_tasks.look_up, root), file_tasks.LISTING_DDL
            )
            observation = Observation()
            with manifests.storage.holding(
                _observe_file_stats(existing_df, observation)
            ) as files_df:
                batch_handler(
                    self._lines(files_df, FileStats(**observation.get)), batch_id
                )

        process_pending = partial(
            manifests.follow, f"{checkpoint_dir}/progress", process_manifest
        )
        self.storage.make_folder(self.storage.root)
        if manifests.folders():
            process_pending()

        batch_number = F.lit(max(manifests.batches(), default=0) + 1)
        if files_per_batch:
            file_index = (
                F.row_number().over(Window.orderBy("modified", "landed_as")) - 1
            )
            batch_number += (file_index / files_per_batch).cast("int")
        processed_df = processed_files.read().select("file_name")
        new_files_df = filter_new_files(
            self._listing(root, recursive=False), processed_df
        )
        for _ in manifests.append_each(
            new_files_df.select("landed_as", batch_number.alias(BATCH))
        ):
            process_pending()
        for manifest_dir in manifests.folders():
            manifests.storage.remove_if_own(manifest_dir)

    def copy_wildcard_names(self, processed_df: DataFrame) -> None:
        """Copy each file with a wildcard in its name to an encoded name, unless already copied.

        This supports readers that treat a path such as ``sales[1].csv`` as a glob, as Spark's do.
        Files whose ``file_name`` is in ``processed_df`` are skipped. Originals are left unchanged.
        """
        if not self.storage.has_entry(self.storage.root, _WILDCARD_NAMES_GLOB):
            return
        root = self.storage.qualified(self.storage.root)
        files_df = (
            self.without_copied(self._listing(root, recursive=False))
            .filter(_HAS_WILDCARD)
            .join(processed_df, "file_name", "left_anti")
            .select(
                "path", "file_name", F.unix_micros("file_arrival_time").alias("micros")
            )
            .repartition(get_shuffle_partitions(self.spark), "path")
        )
        copies_df = files_df.mapInArrow(
            partial(file_tasks.land_copies, root), files_df.schema
        )
        copies_df.write.format("noop").mode("append").save()

    def without_copied(self, files_df: DataFrame) -> DataFrame:
        """Drop wildcard-named files from ``identified`` output that also has their encoded copy."""
        lacks_copy = F.bool_and(F.expr(_HAS_WILDCARD)).over(
            Window.partitionBy("file_name")
        )
        flagged_df = files_df.withColumn("_lacks_copy", lacks_copy)
        return flagged_df.filter(f"_lacks_copy OR NOT {_HAS_WILDCARD}").drop(
            "_lacks_copy"
        )

    def read_lines(self) -> DataFrame:
        """Read the raw lines of the files currently in the landing directory."""
        files_df = self._listing(
            self.storage.qualified(self.storage.root), recursive=False
        )
        observation = Observation()
        materialized_df = materialize(
            _observe_file_stats(files_df, observation), "landed-files"
        )
        return self._lines(materialized_df, FileStats(**observation.get))

    def blank_files(self, processed_df: DataFrame) -> DataFrame:
        """Return the files with no non-empty lines, which would not appear in a scan.

        Files whose ``file_name`` is in ``processed_df`` are skipped without being opened.
        """
        root = self.storage.qualified(self.storage.root)
        new_files_df = filter_new_files(
            self._listing(root, recursive=False), processed_df
        )
        repartitioned_df = new_files_df.repartition(
            self.spark.sparkContext.defaultParallelism, "path"
        )
        return repartitioned_df.mapInArrow(
            partial(file_tasks.keep_blank, root), new_files_df.schema
        )

    def identified(self, files_df: DataFrame) -> DataFrame:
        """Add the original name and arrival time, derived from ``landed_as`` and ``modified``."""
        name_sql = _LANDED_NAME
        micros_sql, encoded_name_sql = (
            f"regexp_extract({name_sql}, r'{file_tasks.TIMESTAMPED_NAME_PATTERN}', {i})"
            for i in (1, 2)
        )
        decoded_df = files_df.selectExpr(
            "*",
            f"if({micros_sql} = '', {name_sql}, url_decode({encoded_name_sql})) AS file_name",
            f"if({micros_sql} = '', modified, timestamp_micros(bigint({micros_sql}))) AS file_arrival_time",
        )
        long_names_dir = f"{self.storage.root}/{file_tasks.LONG_NAMES_DIR}"
        if not self.storage.exists(long_names_dir):
            return decoded_df
        read_long_names = partial(
            file_tasks.read_long_names, self.storage.qualified(long_names_dir)
        )
        single_task_df = self.spark.range(0, 1, 1, 1)
        long_names_df = single_task_df.mapInArrow(
            read_long_names, "file_name string, long_name string"
        )
        return (
            decoded_df.join(long_names_df.hint("merge"), "file_name", "left")
            .withColumn("file_name", F.coalesce("long_name", "file_name"))
            .drop("long_name")
        )

    def with_folder(self, blocks_df: DataFrame) -> DataFrame:
        """Add a ``folder`` column with the qualified path, so any executor can find the files."""
        return blocks_df.withColumn(
            "folder", F.lit(self.storage.qualified(self.storage.root))
        )

    def deliver(self, files_df: DataFrame) -> None:
        """Write archived files (name, arrival time, content) to the landing directory on executors.

        Consecutive rows with the same name in a partition are chunks of one file.
        """
        self.storage.make_folder(self.storage.root)
        write_files = partial(
            file_tasks.land_files, self.storage.qualified(self.storage.root)
        )
        archived_df = files_df.select(
            "file_name", F.unix_micros("file_arrival_time"), "content"
        )
        archived_df.mapInArrow(write_files, "file_name string").write.format(
            "noop"
        ).mode("append").save()

    def set_aside(self, files_df: DataFrame, quarantine_dir: str) -> DataFrame:
        """Return all rows, copying files with a ``reason`` to ``quarantine_dir`` when evaluated.

        The originals stay in the landing directory; the stream does not reprocess them.
        """
        source, target = map(
            self.storage.qualified, (self.storage.root, quarantine_dir)
        )
        return files_df.mapInArrow(
            partial(file_tasks.copy_unreadable, source, target), files_df.schema
        )

    def land_recoded(self, source_dir: str, candidates_df: DataFrame) -> DataFrame:
        """Transcode Latin-1 text files in ``source_dir`` to UTF-8 copies in the landing directory.

        Only files in ``candidates_df`` are considered, and they keep their arrival times. Copies
        are written when the result, with ``quarantined_as`` and ``file_name``, is evaluated.
        """
        source, target = map(self.storage.qualified, (source_dir, self.storage.root))
        # Spark estimates any listing at one row, and would broadcast it without the hint.
        files_df = (
            self._listing(source, recursive=True)
            .select("path", "file_name")
            .hint("merge")
            .join(candidates_df.select("file_name", "file_arrival_time"), "file_name")
            .repartition(get_shuffle_partitions(self.spark), "path")
        )
        transcode = partial(file_tasks.land_recoded, source, target)
        return files_df.mapInArrow(transcode, "quarantined_as string, file_name string")

    def _listing(self, directory: str, recursive: bool) -> DataFrame:
        single_task_df = self.spark.range(0, 1, 1, 1)
        list_files = partial(file_tasks.list_files, directory, recursive)
        return self.identified(
            single_task_df.mapInArrow(list_files, file_tasks.LISTING_DDL)
        )

    def _lines(self, files_df: DataFrame, stats: FileStats) -> DataFrame:
        """Read the lines for a materialized listing, with deterministic partitioning and order."""
        max_partition_bytes = (
            get_configured_bytes(self.spark, "spark.sql.files.maxPartitionBytes")
            or _TASK_BYTES
        )
        open_cost_bytes = (
            get_configured_bytes(self.spark, "spark.sql.files.openCostInBytes")
            or _OPEN_COST_BYTES
        )
        total_cost_bytes = max(
            stats.size_bytes + stats.files * min(open_cost_bytes, max_partition_bytes),
            1,
        )
        bytes_per_core = ceil(
            total_cost_bytes / self.spark.sparkContext.defaultParallelism
        )
        task_bytes = min(max_partition_bytes, max(open_cost_bytes, bytes_per_core))
        block_bytes = ceil(min(task_bytes, _TASK_BYTES) / _BLOCKS_PER_TASK)

        offsets_sql = (
            f"explode(sequence(0L, greatest(size_bytes - 1, 0L), {block_bytes}L))"
        )
        blocks_df = files_df.selectExpr(
            "landed_as", "size_bytes", "modified", f"{offsets_sql} AS block_start"
        ).selectExpr(
            "*", f"least(block_start + {block_bytes}L, size_bytes) AS block_end"
        )
        return (
            with_lines(
                self.with_folder(
                    repartition_deterministically(
                        blocks_df, ceil(total_cost_bytes / task_bytes)
                    )
                )
            )
            .select(*blocks_df.columns, F.explode("lines").alias("line"))
            .withColumn("line", F.col("line").cast("string"))
        )
