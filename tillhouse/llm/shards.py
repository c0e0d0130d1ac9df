"""Store one task's corpus shard as a contiguous byte buffer and compute its window anchors.

A *window* is a fixed-length byte substring of one document. Its *anchor*, or minimizer, is the
minimum hash of its half-length substrings (Schleimer et al., "Winnowing", 2003). Equal windows have
equal anchors, and adjacent windows usually share one, so a few anchors cover a lot of text.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import bounds, byte_lengths, concat_bytes, run_start_mask
from tillhouse.llm.suffix_arrays import suffix_sort_keys
from tillhouse.session import register_pickle_by_value

register_pickle_by_value(__name__)

# 2**64 divided by the golden ratio: an odd multiplier that mixes bits well.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Hash this many bytes at a time so the working set fits in the CPU cache.
_BLOCK_BYTES = 1 << 16


@dataclass(frozen=True)
class ShardLayout:
    """The window length and the number of shards and buckets the corpus is partitioned into."""

    window_bytes: int
    count: int

    def routes(self, hashes: np.ndarray) -> np.ndarray:
        """Map hashes to routing keys: bucket in the high 32 bits, in-bucket tag in the low 32."""
        mixed = _mix_hashes(hashes)
        return ((mixed >> 32) % self.count << 32 | mixed & 0xFFFFFFFF).astype(np.int64)


class Shard:
    """Rows of ``doc_id`` and binary ``text``, with the texts concatenated in id order.

    Offsets into ``data`` are deterministic across reads and across tasks.
    """

    def __init__(self, rows: pa.Table):
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.texts = self.rows["text"].combine_chunks()
        self.data = concat_bytes(self.texts)
        self.bounds = bounds(byte_lengths(self.texts))
        self.doc_ids = self.rows["doc_id"].drop_null().to_numpy()

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the row containing each byte position."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def segments(
        self, layout: ShardLayout
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, window count and routing key of each run of windows sharing an anchor.

        Rows with a null id produce no windows.
        """
        doc_offsets = self.bounds[: len(self.doc_ids) + 1]
        changes, anchors = _find_anchor_changes(
            self.data[: doc_offsets[-1]], layout.window_bytes
        )
        starts = np.sort(
            np.concatenate([changes, doc_offsets[doc_offsets < doc_offsets[-1]]])
        )
        last_start = doc_offsets[self.rows_at(starts) + 1] - layout.window_bytes
        counts = (
            np.minimum(np.append(starts, doc_offsets[-1])[1:], last_start + 1) - starts
        )
        starts = starts[counts > 0]
        counts = counts[counts > 0]
        return (
            starts,
            counts,
            layout.routes(anchors[np.searchsorted(changes, starts, "right") - 1]),
        )


def substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of exactly ``length`` bytes, in order of start position."""
    words = suffix_sort_keys(data)
    count = max(0, len(data) - length + 1)
    hashes = np.zeros(count, np.uint64)
    for offset in range(0, length, 8):
        excess_bits = 8 * max(0, offset + 8 - length)
        hashes = _mix_hashes(hashes + (words[offset : offset + count] >> excess_bits))
    return hashes


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    mixed = values * _HASH_MULTIPLIER
    return mixed ^ mixed >> 32


def _find_anchor_changes(
    data: np.ndarray, window_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window positions where the anchor changes, and the new anchor at each."""
    kgram_bytes = (window_bytes + 1) // 2
    kgrams_per_window = window_bytes - kgram_bytes + 1
    positions = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    for start in range(0, len(data) - window_bytes + 1, _BLOCK_BYTES):
        min_hashes = substring_hashes(
            data[start : start + _BLOCK_BYTES + window_bytes - 1], kgram_bytes
        )
        span = 1
        while span < kgrams_per_window:
            step = min(span, kgrams_per_window - span)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            span = span + step
        changed = np.flatnonzero(run_start_mask(min_hashes))
        positions.append(start + changed)
        anchors.append(min_hashes[changed])
    positions = np.concatenate(positions)
    anchors = np.concatenate(anchors)
    changed = run_start_mask(anchors)
    return positions[changed], anchors[changed]
