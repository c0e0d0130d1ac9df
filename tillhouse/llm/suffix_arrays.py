"""Vectorized suffix array construction and slice merging.

See Larsson and Sadakane, "Faster suffix sorting" (2007), and Kasai et al., "Linear-time
longest-common-prefix computation in suffix arrays and its applications" (2001).
"""

import numpy as np

from tillhouse.llm.arrays import run_start_mask
from tillhouse.session import register_pickle_by_value

register_pickle_by_value(__name__)

_WORD_BYTES = 8
_LANE_LENGTH = 64


def sliding_windows(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return a view of the ``dtype`` value at each byte offset where a complete value fits."""
    count = max(0, len(data) - np.dtype(dtype).itemsize + 1)
    return np.ndarray(count, dtype, data, strides=(1,)) if count else np.empty(0, dtype)


def suffix_sort_keys(data: np.ndarray) -> np.ndarray:
    """Encode the first eight bytes of each suffix, zero-padded, as an order-preserving integer."""
    return sliding_windows(np.pad(data, (0, _WORD_BYTES - 1)), ">u8").astype(np.uint64)


def build_suffix_array(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array of ``data`` and its inverse, the rank of each suffix.

    Uses prefix doubling: suffixes that share their first ``depth`` bytes form a group, and sorting
    a group by the ranks ``depth`` bytes ahead doubles the depth. Singleton groups are skipped.
    """
    size, depth = len(data), _WORD_BYTES
    suffix_array = np.arange(size)
    unsorted = np.arange(size)
    rank = np.empty(size, np.int64)
    keys = suffix_sort_keys(data)
    while len(unsorted):
        key_order = np.argsort(keys)
        suffix_array[unsorted] = starts = suffix_array[unsorted][key_order]
        is_group_start = run_start_mask(keys[key_order])
        rank[starts] = np.maximum.accumulate(unsorted * is_group_start)
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        unsorted = unsorted[is_tied]
        starts = starts[is_tied]
        # Suffixes that end within the current depth sort by length, before all longer suffixes.
        next_rank = rank.take(starts + depth, mode="clip") + depth + 1
        keys = rank[starts] << 32 | np.where(
            starts + depth < size, next_rank, size - starts
        )
        depth *= 2
    return suffix_array, rank


def build_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, rank: np.ndarray, limit: int
) -> np.ndarray:
    """Return each suffix's longest common prefix (LCP) length with its predecessor, up to ``limit``.

    In text order, the LCP decreases by at most one per byte, so each comparison resumes where the
    previous one stopped. The text is split into lanes that advance in lockstep.
    """
    size = len(data)
    lcp = np.zeros(size, np.int32)
    lane_lcp = np.zeros(-(-size // _LANE_LENGTH), np.int64)
    for step in range(min(size, _LANE_LENGTH)):
        starts = np.arange(step, size, _LANE_LENGTH)
        lane_ranks = rank[starts]
        prev_starts = suffix_array[lane_ranks - 1]
        max_lcp = np.minimum(limit, size - np.maximum(starts, prev_starts)) * (
            lane_ranks > 0
        )
        lane_lcp = np.maximum(lane_lcp[: len(starts)] - 1, 0)
        active = np.flatnonzero(lane_lcp < max_lcp)
        while len(active):
            offsets = lane_lcp[active]
            active = active[
                data[starts[active] + offsets] == data[prev_starts[active] + offsets]
            ]
            lane_lcp[active] += 1
            active = active[lane_lcp[active] < max_lcp[active]]
        lcp[lane_ranks] = lane_lcp
    return lcp


def merge_slices(
    strings: np.ndarray, group_ids: np.ndarray, slice_ids: np.ndarray
) -> np.ndarray:
    """Return the index of each fixed-width string's first occurrence within its group.

    Input must be sorted by group, slice (numbered from 0 in each group) and value, with no
    duplicates within a slice. Each pass merges every odd slice into the preceding one by binary
    search, so a group of n slices takes log2(n) passes.
    """
    first_occurrence = np.arange(len(strings))
    active = first_occurrence.copy()
    while slice_ids.any():
        is_odd = slice_ids & 1 == 1
        slice_ids = slice_ids >> 1
        # Prefix each key with the id of its slice pair so that one search covers all pairs.
        keys = np.empty(len(active), [("pair", ">u4"), ("string", strings.dtype)])
        keys["pair"], keys["string"] = (
            np.cumsum(run_start_mask(group_ids[active], slice_ids)),
            strings[active],
        )
        keys = keys.view(f"S{keys.itemsize}")
        left_idx = np.flatnonzero(~is_odd)
        right_idx = np.flatnonzero(is_odd)
        insertion_points = np.searchsorted(keys[left_idx], keys[right_idx])
        candidates = left_idx.take(insertion_points, mode="clip")
        is_duplicate = keys[candidates] == keys[right_idx]
        first_occurrence[active[right_idx[is_duplicate]]] = active[
            candidates[is_duplicate]
        ]

        merged = np.insert(
            left_idx, insertion_points[~is_duplicate], right_idx[~is_duplicate]
        )
        needs_merge = np.zeros(group_ids[-1] + 1, bool)
        needs_merge[group_ids[active[slice_ids > 0]]] = True
        merged = merged[needs_merge[group_ids[active[merged]]]]
        active = active[merged]
        slice_ids = slice_ids[merged]
    while ((resolved := first_occurrence[first_occurrence]) != first_occurrence).any():
        first_occurrence = resolved
    return first_occurrence
