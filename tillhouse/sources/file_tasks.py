"""File operations that run on executors, inside ``mapInArrow``.

Spark's writers control file names and formats, so whole files are handled through Arrow's file
systems instead (local or mounted directories, HDFS, S3, GCS and ADLS).
"""

import codecs
import hashlib
import io
import json
import os
import re
import uuid
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from itertools import batched, groupby
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs as arrow_fs

from tillhouse.session import register_pickle_by_value

register_pickle_by_value(__name__)

# ``@<epoch microseconds>@<percent-encoded name>``; see ``tillhouse.sources.landing``.
TIMESTAMPED_NAME_PATTERN = r"^@(-?[0-9]{1,18})@((?:[\w.~-]|%[0-9A-F]{2})++)$"

# Printable ASCII without a colon, which Hadoop rejects, or a first character that hides the file.
_LISTABLE_NAME_PATTERN = r"[A-Za-z0-9][ -9;-~]*"

LONG_NAMES_DIR = "_names"
LISTING_DDL = "path string, landed_as string, modified timestamp, size_bytes long"
BLOCK_LOCATION_COLUMNS = ("folder", "landed_as", "block_start", "block_end")
MAX_NAME_BYTES = 255

_TEXT_BATCH_BYTES = 2 << 20
_COPY_CHUNK_BYTES = 8 << 20
_PEEK_BYTES = 4 << 10
_CONCURRENT_PEEKS = 32
_NAMES_PER_BATCH = 4096

# Any bytes decode as Latin-1, but text has no control characters besides tabs and line endings.
# A file containing a UTF-8 sequence is treated as corrupt UTF-8, not as another encoding.
_NOT_LATIN_1_TEXT = re.compile(
    rb"[\x00-\x08\x0b\x0c\x0e-\x1f\x7f-\x9f]|[\xc2-\xf4][\xa0-\xbf]"
)
_LINE_CONTENT = re.compile(rb"[^\r\n]|\r\r")

Batches = Iterator[pa.RecordBatch]


def locate(path: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a qualified Hadoop ``path`` to an Arrow file system and the path within it."""
    uri = quote(re.sub(r"^s3a:", "s3:", path), safe=":/@=")
    return arrow_fs.FileSystem.from_uri(uri)


def _exists(file_system: arrow_fs.FileSystem, path: str) -> bool:
    return file_system.get_file_info(path).type != arrow_fs.FileType.NotFound


def _read_chunks(
    file_system: arrow_fs.FileSystem, path: str, chunk_size: int
) -> Iterator[bytes]:
    with file_system.open_input_stream(path) as source:
        while chunk := source.read(chunk_size):
            yield chunk


def _contains_pattern(
    chunks: Iterable[bytes], pattern: re.Pattern, skip_prefix: bytes = b""
) -> bool:
    """Return whether a one- or two-byte ``pattern`` matches, including across chunk boundaries."""
    last_byte = None
    for chunk in chunks:
        text = (
            chunk.removeprefix(skip_prefix) if last_byte is None else last_byte + chunk
        )
        if pattern.search(text):
            return True
        last_byte = text[-1:]
    return False


def list_files(folder: str, recursive: bool, _trigger: Batches) -> Batches:
    """List ``*.csv`` files in ``folder`` as ``LISTING_DDL``, including empty ones a scan skips."""
    file_system, root = locate(folder)
    entries = file_system.get_file_info(arrow_fs.FileSelector(root, True, recursive))
    files = [
        f
        for f in entries
        if f.is_file and re.fullmatch(r"(?s)[^_.].*\.csv", f.base_name)
    ]
    yield _to_listing_batch(files)


def read_long_names(folder: str, _trigger: Batches) -> Batches:
    """Read the mappings in ``folder`` from hashed ``file_name`` to original ``long_name``."""
    file_system, root = locate(folder)
    entries = file_system.get_file_info(arrow_fs.FileSelector(root))
    mapping_paths = (
        file.path for file in entries if re.fullmatch(r"[^_.].*\.json", file.base_name)
    )

    def read_mapping(path: str) -> dict:
        return json.loads(b"".join(_read_chunks(file_system, path, _PEEK_BYTES)))

    with ThreadPoolExecutor(_CONCURRENT_PEEKS) as pool:
        for paths in batched(mapping_paths, _NAMES_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(pool.map(read_mapping, paths)))


def look_up(folder: str, batches: Batches) -> Batches:
    """Yield ``LISTING_DDL`` rows for the ``landed_as`` files that still exist in ``folder``."""
    file_system, root = locate(folder)
    for batch in batches:
        paths = [f"{root}/{unquote(name)}" for name in batch["landed_as"].to_pylist()]
        yield _to_listing_batch(
            [file for file in file_system.get_file_info(paths) if file.is_file]
        )


def _to_listing_batch(files: list[arrow_fs.FileInfo]) -> pa.RecordBatch:
    mtime_micros = [file.mtime_ns // 1_000_000 * 1000 for file in files]
    return pa.record_batch(
        {
            "path": pa.array([file.path for file in files], pa.string()),
            "landed_as": pa.array(
                [quote(file.base_name, safe="") for file in files], pa.string()
            ),
            "modified": pa.array(mtime_micros, pa.timestamp("us", "UTC")),
            "size_bytes": pa.array([file.size for file in files], pa.int64()),
        }
    )


def read_blocks(batches: Batches) -> Batches:
    """Append the ``lines`` that start in each row's block, given by ``BLOCK_LOCATION_COLUMNS``.

    A missing file is an error, since an earlier pass may have counted its lines.
    """
    cached_locate = cache(locate)
    for batch in batches:
        blocks = zip(*(batch[name].to_pylist() for name in BLOCK_LOCATION_COLUMNS))
        lines, buffered_bytes = [], 0
        for blocks_read, (folder, landed_as, start, end) in enumerate(blocks, start=1):
            file_system, root = cached_locate(folder)
            text = _read_block_text(
                file_system, f"{root}/{unquote(landed_as)}", start, end
            )
            lines.append(text.split(b"\n"))
            buffered_bytes += len(text)
            if buffered_bytes >= _TEXT_BATCH_BYTES or blocks_read == batch.num_rows:
                batch_slice = batch.slice(blocks_read - len(lines), len(lines))
                yield batch_slice.append_column(
                    "lines", pa.array(lines, pa.list_(pa.binary()))
                )
                lines, buffered_bytes = [], 0


def _read_block_text(
    file_system: arrow_fs.FileSystem, path: str, start: int, end: int
) -> bytes:
    """Read the complete lines that begin in ``[start, end)``, stripping the file's BOM."""
    with io.BufferedReader(file_system.open_input_file(path)) as source:
        if start:
            source.seek(start - 1)
            source.readline(end - start + 1)
        text = source.read(end - source.tell())
        if text and not text.endswith(b"\n"):
            text += source.readline()
    return text if start else text.removeprefix(codecs.BOM_UTF8)


def keep_blank(folder: str, batches: Batches) -> Batches:
    """Filter a listing to files that contain at most a byte order mark and line endings."""
    file_system, _ = locate(folder)

    def is_blank(path: str) -> bool:
        return not _contains_pattern(
            _read_chunks(file_system, path, _PEEK_BYTES), _LINE_CONTENT, codecs.BOM_UTF8
        )

    # The first few bytes are enough for nearly every file, so file open latency dominates.
    with ThreadPoolExecutor(_CONCURRENT_PEEKS) as pool:
        for batch in batches:
            blank_mask = pool.map(is_blank, batch["path"].to_pylist())
            yield batch.filter(pa.array(blank_mask, pa.bool_()))


def land_files(folder: str, batches: Batches) -> Batches:
    """Write rows of (name, arrival in epoch microseconds, content) as files; yield their names."""
    file_system, root = locate(folder)
    rows = (row for batch in batches for row in zip(*batch.columns))
    names = []
    for (name, arrival_micros), file_rows in groupby(
        rows, lambda r: (r[0].as_py(), r[1].as_py())
    ):
        _land_file(
            file_system,
            root,
            name,
            arrival_micros,
            (row[2].as_buffer() for row in file_rows),
        )
        names.append(name)
    yield pa.record_batch({"file_name": pa.array(names, pa.string())})


def land_recoded(source: str, target: str, batches: Batches) -> Batches:
    """Transcode each listed Latin-1 text file to a UTF-8 copy in ``target``, in chunks."""
    source_fs, _ = locate(source)
    target_fs, root = locate(target)
    for batch in batches:
        arrival_times = batch["file_arrival_time"].cast(pa.int64()).to_pylist()
        for file, arrival_micros in zip(
            batch.select(["path", "file_name"]).to_pylist(), arrival_times
        ):
            if _contains_pattern(
                _read_chunks(source_fs, file["path"], _COPY_CHUNK_BYTES),
                _NOT_LATIN_1_TEXT,
            ):
                continue
            chunks = _read_chunks(source_fs, file["path"], _COPY_CHUNK_BYTES)
            utf8_chunks = (chunk.decode("latin-1").encode() for chunk in chunks)
            name = f"{file['file_name']}.utf8.csv"
            _land_file(target_fs, root, name, arrival_micros, utf8_chunks)
            yield pa.record_batch(
                {"quarantined_as": [file["file_name"]], "file_name": [name]}
            )


def land_copies(folder: str, batches: Batches) -> Batches:
    """Copy each listed file to its timestamped name, in chunks; yield all input rows."""
    file_system, root = locate(folder)
    for batch in batches:
        for file in batch.to_pylist():
            if _exists(file_system, file["path"]):
                chunks = _read_chunks(file_system, file["path"], _COPY_CHUNK_BYTES)
                _land_file(
                    file_system,
                    root,
                    file["file_name"],
                    file["micros"],
                    chunks,
                    stamp=True,
                )
        yield batch


def _land_file(
    file_system: arrow_fs.FileSystem,
    root: str,
    name: str,
    arrival_micros: int,
    content: Iterable[bytes],
    stamp: bool = False,
) -> None:
    subdir, separator, base_name = name.rpartition("/")
    # Sanitize the subdirectory to prevent path traversal through a name like ``../x``.
    safe_subdir = re.sub(r"\W", "_", subdir, flags=re.ASCII)[:MAX_NAME_BYTES] or "_"
    target_dir = f"{root}/{safe_subdir}" if separator else root
    temp_path = _write_temp_file(file_system, target_dir, content)

    mtime_preserved = False
    if (
        isinstance(file_system, arrow_fs.LocalFileSystem)
        and arrival_micros > 0
        and arrival_micros % 1000 == 0
    ):
        os.utime(temp_path, ns=(arrival_micros * 1000, arrival_micros * 1000))
        mtime_preserved = os.stat(temp_path).st_mtime_ns == arrival_micros * 1000
    target_name = base_name
    if stamp or not (
        mtime_preserved and re.fullmatch(_LISTABLE_NAME_PATTERN, base_name)
    ):
        target_name = f"@{arrival_micros}@{quote(base_name, safe='')}"
    if len(target_name) > MAX_NAME_BYTES:
        digest = hashlib.sha256(base_name.encode()).hexdigest()
        hashed_name = f"{digest}.csv" if base_name.endswith(".csv") else digest
        mapping_json = json.dumps(
            {"file_name": hashed_name, "long_name": base_name}
        ).encode()
        mapping_temp_path = _write_temp_file(
            file_system, f"{target_dir}/{LONG_NAMES_DIR}", [mapping_json]
        )
        _commit_temp_file(
            file_system,
            mapping_temp_path,
            f"{target_dir}/{LONG_NAMES_DIR}/{digest}.json",
        )
        target_name = f"@{arrival_micros}@{hashed_name}"
    _commit_temp_file(file_system, temp_path, f"{target_dir}/{target_name}")


def _write_temp_file(
    file_system: arrow_fs.FileSystem, folder: str, content: Iterable[bytes]
) -> str:
    file_system.create_dir(folder)
    path = f"{folder}/_{uuid.uuid4().hex}"
    with file_system.open_output_stream(path, buffer_size=1 << 16) as target:
        for chunk in content:
            target.write(chunk)
    return path


def _commit_temp_file(
    file_system: arrow_fs.FileSystem, temp_path: str, path: str
) -> None:
    # Never overwrite an existing file, whether written by the producer or a failed task attempt.
    if _exists(file_system, path):
        file_system.delete_file(temp_path)
    else:
        file_system.move(temp_path, path)


def copy_unreadable(source: str, target: str, batches: Batches) -> Batches:
    """Copy files with a ``reason`` to quarantine and set their ``size_bytes``; yield all rows.

    A file that was deleted between listing and loading gets the reason ``vanished``.
    """
    source_fs, source_dir = locate(source)
    target_fs, target_dir = locate(target)

    def quarantine_file(file: dict) -> dict:
        name = unquote(file["landed_as"])
        if not _exists(source_fs, f"{source_dir}/{name}"):
            return file | {"reason": "vanished"}
        with (
            source_fs.open_input_stream(f"{source_dir}/{name}") as input_stream,
            target_fs.open_output_stream(f"{target_dir}/{name}") as output_stream,
        ):
            output_stream.upload(input_stream, _COPY_CHUNK_BYTES)
            return file | {"size_bytes": output_stream.tell()}

    for batch in batches:
        target_fs.create_dir(target_dir)
        files = [
            quarantine_file(file) if file["reason"] else file
            for file in batch.to_pylist()
        ]
        yield pa.RecordBatch.from_pylist(files, batch.schema)
