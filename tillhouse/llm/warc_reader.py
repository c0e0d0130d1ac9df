"""Splittable reader for gzipped WARC archives (ISO 28500), so tasks can read a file in parallel.

Each record is a separate gzip member. A task scans its byte range for the gzip magic number,
accepts a candidate offset once it decompresses to a WARC header, and then reads every record that
starts inside the range, even if it ends beyond it.
"""

import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.session import register_pickle_by_value, get_shuffle_partitions
from tillhouse.sources.file_tasks import locate

register_pickle_by_value(__name__)

SPLIT_BYTES = 4 << 20
DAMAGED = "damaged"

_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_PREFIX = b"WARC/"
_BLANK_LINE = b"\r\n\r\n"
_FIELD_PATTERN = re.compile(r"\n([^:\s]+):[ \t]*([^\r\n]*(?:\r?\n[ \t][^\r\n]*)*)")
_READ_BYTES = 1 << 18
_INFLATE_BYTES = 1 << 13
_BATCH_BYTES = 8 << 20
_SPLITS_PER_TASK = 32
# An archive nested in a payload may be stored uncompressed and look like top-level records. Deflate
# limits stored blocks to this size, so only real records can form a longer contiguous run.
_STORED_BLOCK_BYTES = 1 << 16

_HEADERS_TYPE = pa.map_(pa.string(), pa.string())
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_type": pa.string(),
        "headers": _HEADERS_TYPE,
        "http_headers": _HEADERS_TYPE,
        "payload": pa.binary(),
    }
)


def read_archives(
    spark: SparkSession, folder: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read the ``*.warc.gz`` files in ``folder`` into a DataFrame with one row per record.

    ``path``, ``offset`` and ``length`` locate the compressed record. ``headers`` holds the WARC
    headers and ``http_headers`` the HTTP headers, if any, both keyed by lowercase name. ``payload``
    is the body as archived. A byte range with no intact record yields one row with ``record_type``
    set to ``damaged``. An empty file or folder yields no rows. ``split_bytes`` does not affect the
    result.
    """
    files = spark.read.load(folder, "binaryFile", pathGlobFilter="*.warc.gz").where(
        "length > 0"
    )
    split_offsets = F.sequence(
        F.lit(0), F.col("length") - 1, F.lit(split_bytes).cast("long")
    )
    splits = files.select("path", F.explode(split_offsets).alias("start"))
    num_partitions = max(
        get_shuffle_partitions(spark), splits.count() // _SPLITS_PER_TASK
    )
    return (
        splits.withColumn("end", F.col("start") + split_bytes)
        .repartition(num_partitions, "path", "start")
        .mapInArrow(_read_splits, from_arrow_schema(_RECORD_SCHEMA))
    )


class GzipMember(NamedTuple):
    """A byte range of an archive and its decompressed ``record``, which is None if corrupt."""

    start: int
    end: int
    record: bytes | None


class ArchiveReader:
    """Random-access reader for the gzip members of an open archive."""

    def __init__(self, file: pa.NativeFile):
        self._file, self._size = file, file.size()
        self._buffer, self._buffer_start = b"", 0

    def members_in(self, start: int, end: int) -> Iterator[GzipMember]:
        """Yield the gzip members that belong to the split from ``start`` to ``end``.

        Reading continues to the next split's first confirmed record boundary. This avoids losing
        records just before a corrupt region, which the next split cannot confirm.
        """
        position = self._first_confirmed(start, end)
        stop = self._first_confirmed(end, self._size) if position < end else position
        while position < stop:
            member = self._member_at(position)
            if member is None:
                valid_offsets = filter(
                    self._member_at, self._candidates(position + 1, stop)
                )
                member = GzipMember(position, next(valid_offsets, stop), None)
            yield member
            position = member.end

    def _first_confirmed(self, start: int, end: int) -> int:
        boundaries = filter(
            self._starts_records, self._candidates(start, min(end, self._size))
        )
        return start and next(boundaries, self._size)

    def _starts_records(self, start: int) -> bool:
        position = start
        while position < min(self._size, start + _STORED_BLOCK_BYTES):
            if (member := self._member_at(position)) is None:
                return False
            position = member.end
        return True

    def _candidates(self, start: int, end: int) -> Iterator[int]:
        for offset in range(start, end, _INFLATE_BYTES):
            data = self._read(
                offset, min(_INFLATE_BYTES, end - offset) + len(_GZIP_MAGIC) - 1
            )
            yield from (
                offset + match.start() for match in re.finditer(_GZIP_MAGIC, data)
            )

    def _member_at(self, start: int) -> GzipMember | None:
        """Return the member at ``start`` if it passes the gzip checksum and holds a WARC record."""
        inflater = zlib.decompressobj(zlib.MAX_WBITS | 16)
        record = bytearray()
        position = start
        while not inflater.eof:
            data = self._read(position, _INFLATE_BYTES)
            try:
                record += inflater.decompress(data)
            except zlib.error:
                return None
            if not data or not _VERSION_PREFIX.startswith(
                record[: len(_VERSION_PREFIX)]
            ):
                return None
            position += len(data) - len(inflater.unused_data)
        return (
            GzipMember(start, position, bytes(record))
            if _BLANK_LINE in record
            else None
        )

    def _read(self, start: int, length: int) -> bytes:
        length = max(0, min(length, self._size - start))
        if length and not 0 <= start - self._buffer_start <= len(self._buffer) - length:
            self._buffer, self._buffer_start = (
                self._file.read_at(_READ_BYTES, start),
                start,
            )
        return self._buffer[
            start - self._buffer_start : start - self._buffer_start + length
        ]


def _read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for split in (split for batch in batches for split in batch.to_pylist()):
        file_system, path = locate(split["path"])
        with file_system.open_input_file(path) as file:
            for start, end, record in ArchiveReader(file).members_in(
                split["start"], split["end"]
            ):
                location = {
                    "path": split["path"],
                    "offset": start,
                    "length": end - start,
                }
                rows.append(location | _parse_record(record or b""))
                buffered_bytes += len(record or b"")
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _parse_record(record: bytes) -> dict:
    raw_headers, _, body = record.partition(_BLANK_LINE)
    headers = _parse_headers(raw_headers)
    length = headers.get("content-length", "")
    if not length.isdecimal() or len(body) < int(length) or body[int(length) :].strip():
        return {"record_type": DAMAGED}
    payload, http_headers = body[: int(length)], None
    if headers.get("content-type", "").startswith("application/http"):
        raw_http_headers, _, payload = payload.partition(_BLANK_LINE)
        http_headers = _parse_headers(raw_http_headers)
    return {
        "record_type": headers.get("warc-type"),
        "headers": headers,
        "http_headers": http_headers,
        "payload": payload,
    }


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    fields = _FIELD_PATTERN.findall(raw_headers.decode(errors="replace"))
    return {name.lower(): " ".join(value.split()) for name, value in fields}
