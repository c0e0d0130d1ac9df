"""File and folder operations on the cluster's Hadoop-compatible file system.

Nothing is written in place. A job writes to a staging folder and publishes it with one rename,
so readers never see a partial write and a failed attempt leaves the table unchanged.
Like Spark's streaming checkpoints, this requires atomic renames (HDFS, ADLS Gen2, POSIX).
"""

import json
import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from typing import Any, Self

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

Metadata = dict[str, Any]

# Spark's readers skip names that start with an underscore.
_METADATA_FILE = "_note.json"
_STAGING_DIR = "_staging"


@dataclass(frozen=True)
class FileStats:
    """The count and total size of a set of data files."""

    files: int = 0
    size_bytes: int = 0

    def __add__(self, other: Self) -> Self:
        return type(self)(self.files + other.files, self.size_bytes + other.size_bytes)

    def is_fragmented(self, target_bytes: int) -> bool:
        """Return whether there are multiple files averaging at most half of ``target_bytes``."""
        return self.files > 1 and 2 * self.size_bytes <= self.files * target_bytes

    def files_needed(self, target_bytes: int) -> int:
        """Return the minimum number of files of at most ``target_bytes`` that fit the data."""
        return max(1, -(-self.size_bytes // target_bytes))


class Storage:
    """File system access under ``root``. An instance deletes only folders that it created."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root.rstrip("/")
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(self.root).getFileSystem(spark._jsc.hadoopConfiguration())
        self._own: set[str] = set()

    def qualified(self, path: str) -> str:
        """Add the scheme and authority to ``path`` so that it resolves the same on every node."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at ``path``."""
        return self._fs.exists(self._path(path))

    def has_entry(self, folder: str, pattern: str) -> bool:
        """Return whether any direct child of ``folder`` matches the glob ``pattern``."""
        glob_filter = getattr(self._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
        return (
            self.exists(folder)
            and len(self._fs.listStatus(self._path(folder), glob_filter)) > 0
        )

    def make_folder(self, folder: str) -> None:
        """Create ``folder`` and its parents if they do not exist."""
        self._fs.mkdirs(self._path(folder))

    def numbered(self, folder: str, partition_col: str) -> list[int]:
        """Return the integer values N of the ``partition_col=N`` subfolders, in ascending order."""
        if not self.exists(folder):
            return []
        # Fetch the listing as one string to keep the number of JVM calls constant.
        listing = self._fs.listStatus(self._path(folder))
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(listing)
        text = getattr(self._jvm, "org.apache.commons.lang3.ArrayUtils").toString(paths)
        return sorted(map(int, re.findall(rf"/{partition_col}=(-?\d+)[,}}]", text)))

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted, fully qualified paths that match the glob ``pattern``."""
        return sorted(entry.getPath().toString() for entry in self._glob(pattern))

    def staged_before(self, table_glob: str, cutoff: datetime) -> list[str]:
        """List the staging paths that failed writes left in matching tables before ``cutoff``."""
        staged = self._glob(f"{table_glob}/{_STAGING_DIR}/*")
        stale = (
            entry
            for entry in staged
            if entry.getModificationTime() < cutoff.timestamp() * 1000
        )
        return sorted(entry.getPath().toString() for entry in stale)

    def footprint(self, folders: Iterable[str]) -> FileStats:
        """Return the count and total size of the data files in ``folders``."""
        return sum(map(self._footprint, folders), FileStats())

    def read_note(self, folder: str) -> Metadata:
        """Read the metadata that was published with ``folder``."""
        stream = self._fs.open(self._path(f"{folder}/{_METADATA_FILE}"))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, path: str, content: Metadata) -> None:
        """Create a small JSON file, failing if it already exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()

    def ensure_json(self, path: str, content: Metadata) -> None:
        """Make a small JSON file appear whole, unless another writer has put it there first."""
        staging_path = self.staging_folder()
        self.write_json(staging_path, content)
        self.make_folder(posixpath.dirname(path))
        if not self.exists(path):
            self._fs.rename(self._path(staging_path), self._path(path))
        self.remove_if_own(staging_path)

    def staging_folder(self, label: str = "") -> str:
        """Return a unique staging path that is hidden from readers."""
        folder = f"{self.root}/{_STAGING_DIR}/{label}{uuid.uuid4().hex}"
        self._own.add(folder)
        return folder

    def stage(self, df: DataFrame, *partition_by: str, label: str = "") -> str:
        """Write ``df`` to a new staging folder and return its path."""
        folder = self.staging_folder(label)
        df.write.partitionBy(*partition_by).parquet(folder)
        return folder

    def left_behind(self, label: str) -> list[str]:
        """Return the remaining staging folders whose names start with ``label``."""
        return self.matching(f"{self.root}/{_STAGING_DIR}/{label}*")

    @contextmanager
    def holding(self, df: DataFrame, label: str = "") -> Iterator[DataFrame]:
        """Yield ``df`` materialized in staging. On failure the files remain for ``left_behind``."""
        folder = self.stage(df, label=label)
        yield df.sparkSession.read.schema(df.schema).parquet(folder)
        self.remove_if_own(folder)

    def publish(self, staging_path: str, target_path: str, metadata: Metadata) -> None:
        """Write ``metadata`` to ``staging_path`` and rename that folder to ``target_path``.

        The target must not exist. A staged partition with no rows is published as an empty folder.
        """
        self.write_json(f"{staging_path}/{_METADATA_FILE}", metadata)
        self.make_folder(posixpath.dirname(target_path))
        # Renaming onto an existing folder moves the source inside it; the last check detects this.
        if (
            self.exists(target_path)
            or not self._fs.rename(self._path(staging_path), self._path(target_path))
            or self.exists(f"{target_path}/{posixpath.basename(staging_path)}")
        ):
            raise FileExistsError(
                f"could not publish {target_path}; is another writer at work?"
            )
        self._own.add(target_path)

    def remove_if_own(self, folder: str) -> bool:
        """Delete ``folder`` only if this instance created it, and return whether it was deleted."""
        if not self._own & {folder, posixpath.dirname(folder)}:
            return False
        self._own.discard(folder)
        return self._fs.delete(self._path(folder), True)

    def temporary_folder(self, label: str) -> str:
        """Create a uniquely named folder that is deleted when the application exits."""
        folder = f"{self.root}/{label}-{uuid.uuid4().hex}"
        self.make_folder(folder)
        self._fs.deleteOnExit(self._path(folder))
        return folder

    def _footprint(self, folder: str) -> FileStats:
        summary = self._fs.getContentSummary(self._path(folder))
        marker_sizes = [entry.getLen() for entry in self._glob(f"{folder}/_*")]
        return FileStats(
            summary.getFileCount() - len(marker_sizes),
            summary.getLength() - sum(marker_sizes),
        )

    def _glob(self, pattern: str) -> list[JavaObject]:
        return list(self._fs.globStatus(self._path(pattern)) or ())
