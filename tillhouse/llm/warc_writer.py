"""Write web pages to gzipped WARC 1.1 files, deduplicating identical payloads."""

import base64
import gzip
import hashlib
import string
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.skew import join_lookup
from tillhouse.scratch import materialize
from tillhouse.session import register_pickle_by_value
from tillhouse.sources.file_tasks import locate
from tillhouse.storage import Storage

register_pickle_by_value(__name__)

# WARC extension fields that link records to their source rows.
PAGE_ID = "WARC-Page-ID"
REFERS_TO_PAGE_ID = "WARC-Refers-To-Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_COMPRESSION_LEVEL = 3
# A hash table of this many digests takes about 50 MB.
_MAX_BROADCAST_DIGESTS = 500_000


def write_archives(
    pages: DataFrame, folder: str, captured_at: datetime, min_revisit_bytes: int = 0
) -> int:
    """Write one WARC record per page (``page_id``, ``url``, ``html``) to a new ``folder``.

    Returns the number of records. Among pages with the same payload of at least
    ``min_revisit_bytes``, the one with the lowest id is written as a ``response`` and the rest as
    ``revisit`` records. Rows that tie for that id are all responses, and a row with a null id is
    never referenced. Null html is written as an empty payload, and a null url as ``about:blank``.

    Each task writes one file, and the folder is published only after all files are complete.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    hashed_pages = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.col("url").cast("binary").alias("url"),
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("sha256"),
    )
    originals = (
        hashed_pages.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("sha256")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )
    originals = materialize(originals, "original-pages")
    records = join_lookup(
        hashed_pages, originals, "sha256", "page_id", _MAX_BROADCAST_DIGESTS
    )

    storage = Storage(pages.sparkSession, folder)
    parent, _, name = storage.qualified(folder).rpartition("/")
    staging_path = f"{parent}/_{name}-{uuid.uuid4().hex}"
    storage.make_folder(staging_path)
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    record_counts = records.mapInArrow(
        partial(_write_archive, staging_path, date), "records long"
    )
    total = record_counts.agg(F.sum("records")).first()[0] or 0
    storage.publish(staging_path, f"{parent}/{name}", {"records": total})
    return total


def _write_archive(
    folder: str, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write to a hidden temp file, then rename it by partition id so retries are idempotent."""
    pages = (page for batch in batches for page in batch.to_pylist())
    if (first_page := next(pages, None)) is None:
        return
    file_system, root = locate(folder)
    temp_path = f"{root}/_{uuid.uuid4().hex}"
    count = 0
    with file_system.open_output_stream(temp_path, buffer_size=1 << 20) as archive:
        for page in chain([first_page], pages):
            archive.write(
                gzip.compress(
                    _serialize_record(page, date), _COMPRESSION_LEVEL, mtime=0
                )
            )
            count += 1
    file_system.move(
        temp_path, f"{root}/pages-{TaskContext.get().partitionId():05}.warc.gz"
    )
    yield pa.record_batch({"records": [count]})


def _serialize_record(page: dict, date: str) -> bytes:
    def make_record_id(page_id: int | None) -> str:
        name = f"{date} {page['sha256'].hex()} {page['url'] if page_id is None else page_id}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    payload = page["payload"]
    is_revisit = page["original"] not in (None, page["page_id"])
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _serialize_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else payload
    )
    digest = base64.b32encode(
        hashlib.sha1(payload, usedforsecurity=False).digest()
    ).decode()
    warc_headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{digest}",
        PAGE_ID: page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        warc_headers["WARC-Profile"] = _REVISIT_PROFILE
        warc_headers["WARC-Refers-To"] = make_record_id(page["original"])
        warc_headers[REFERS_TO_PAGE_ID] = page["original"]
    return _serialize_headers("WARC/1.1", warc_headers) + block + b"\r\n\r\n"


def _serialize_headers(first_line: str, fields: dict[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines, "", ""]).encode()
