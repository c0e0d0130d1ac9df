"""Runs and ragged ranges in NumPy, and their Arrow counterparts, for use inside tasks."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from numpy.typing import DTypeLike

from tillhouse.session import register_pickle_by_value

register_pickle_by_value(__name__)

# A block of fewer bytes would not earn back its own header.
_MIN_BLOCK_BYTES = 64


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Whether each row is the first, or differs in some column from the row before."""
    heads = np.zeros(len(columns[0]), bool)
    heads[:1] = True
    for column in columns:
        heads[1:] |= column[1:] != column[:-1]
    return heads


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal rows starts, and its length."""
    starts = np.flatnonzero(run_start_mask(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def find_consecutive_runs(
    positions: np.ndarray, *columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Like ``runs``, for rows with consecutive ``positions`` and equal ``columns``."""
    return find_runs(positions - np.arange(len(positions)), *columns)


def bounds(lengths: np.ndarray) -> np.ndarray:
    """Where items of these ``lengths`` start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``arange(start, start + length)`` for every pair, end to end."""
    edges = bounds(lengths)
    return np.repeat(starts - edges[:-1], lengths) + np.arange(edges[-1])


def merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ascending intervals, with those that touch or overlap made one."""
    if not len(starts):
        return starts, ends
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    return starts[np.append(0, gaps + 1)], ends[np.append(gaps, len(ends) - 1)]


def slice_by_size(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Consecutive slices, each of which exceeds ``budget`` by less than its last item's size."""
    starts, _ = find_runs(bounds(sizes)[:-1] // budget)
    return (slice(*pair) for pair in pairwise([*starts.tolist(), len(sizes)]))


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """The size of each text, 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def concat_bytes(texts: pa.Array) -> np.ndarray:
    """The bytes of all texts, end to end."""
    values = texts.cast(pa.large_binary()).drop_null()
    whole = pa.LargeListArray.from_arrays([0, len(values)], values)
    joined = pc.binary_join(whole, pa.scalar(b"", pa.large_binary()))
    return np.frombuffer(joined[0].as_buffer(), np.uint8)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """``values`` cut into lists of the given ``lengths``."""
    return pa.ListArray.from_arrays(pa.array(bounds(lengths), pa.int32()), values)


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The numbers of all lists, end to end."""
    return pc.list_flatten(lists).to_numpy()


def list_lengths(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The length of each list, 0 for null."""
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def compress_blobs(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """The ``values`` between each two ``cuts`` as one blob.

    All first bytes come first, then all second bytes and so on, each as a block with its own code.
    So the zero bytes of small numbers cost next to nothing.
    """
    compressor = zstandard.ZstdCompressor()

    def blob(rows: np.ndarray) -> bytes:
        frame = compressor.compressobj(rows.size)
        end_block = zstandard.COMPRESSOBJ_FLUSH_BLOCK
        planes = [rows.T] if len(rows) < _MIN_BLOCK_BYTES else rows.T
        blocks = [
            frame.compress(plane.tobytes()) + frame.flush(end_block) for plane in planes
        ]
        return b"".join(blocks) + frame.flush()

    as_bytes = np.frombuffer(values.tobytes(), np.uint8).reshape(-1, values.itemsize)
    return pa.array(
        [blob(as_bytes[start:end]) for start, end in pairwise(cuts)], pa.binary()
    )


def decompress_blobs(
    blobs: pa.ChunkedArray, dtype: DTypeLike
) -> tuple[np.ndarray, list[int]]:
    """The values of some ``compressed`` blobs, end to end, and how many each blob held."""
    expand = zstandard.ZstdDecompressor().decompress
    width = np.dtype(dtype).itemsize
    parts = [
        np.frombuffer(expand(blob), np.uint8).reshape(width, -1)
        for blob in blobs.to_pylist()
    ]
    return np.frombuffer(np.hstack(parts).T.tobytes(), dtype), [
        part.shape[1] for part in parts
    ]
