"""Vectorized BK-tree forests over 64-bit fingerprints, built and searched level by level.

A node's children are keyed by their Hamming distance to it (Burkhard and Keller, "Some approaches
to best-match file searching", 1973). By the triangle inequality, a query at distance d from a node
can only match in the subtrees keyed d - radius to d + radius.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tillhouse.llm.arrays import ranges, find_runs
from tillhouse.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Limits search memory regardless of how many nodes are close to the queries.
_VISITS_PER_STEP = 1 << 16
# Reserves enough edge keys per node for any distance, plus or minus any radius.
_KEYS_PER_NODE = 256


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the element-wise Hamming distance between two arrays of 64-bit integers."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


class BKForest(NamedTuple):
    """BK-trees stored contiguously in flat arrays, each starting with its root.

    ``parent_gap`` is the offset from a node back to its parent, or 0 for a root. Because offsets
    are relative, trees can be sliced out and concatenated into a new forest.
    """

    fingerprints: np.ndarray
    parent_gap: np.ndarray


def build_forest(fingerprints: np.ndarray, tree_ids: np.ndarray) -> BKForest:
    """Build one tree per run of equal ``tree_ids``. Each tree's fingerprints must be distinct."""
    nodes = np.arange(len(fingerprints))
    parents = nodes.copy()
    remaining = nodes
    subtree_ids = tree_ids
    while len(remaining):
        starts, sizes = find_runs(subtree_ids)
        subtree_roots = np.repeat(remaining[starts], sizes - 1)
        remaining = np.delete(remaining, starts)
        parents[remaining] = subtree_roots
        subtree_ids = _edge_keys(fingerprints, remaining, subtree_roots)
        order = np.argsort(subtree_ids, kind="stable")
        remaining = remaining[order]
        subtree_ids = subtree_ids[order]
    return BKForest(fingerprints, nodes - parents)


def search_forest(
    forest: BKForest, queries: np.ndarray, roots: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of query and node indices for all pairs within Hamming distance ``radius``.

    Each query searches the tree rooted at the corresponding entry of ``roots``.
    """
    children = np.flatnonzero(forest.parent_gap)
    edge_keys = _edge_keys(
        forest.fingerprints, children, children - forest.parent_gap[children]
    )
    order = np.argsort(edge_keys)
    children = children[order]
    edge_keys = edge_keys[order]

    stack = [(np.arange(len(queries)), roots)]
    while stack:
        query_idx, node_idx = stack.pop()
        if len(query_idx) > _VISITS_PER_STEP:
            stack.append((query_idx[_VISITS_PER_STEP:], node_idx[_VISITS_PER_STEP:]))
            query_idx = query_idx[:_VISITS_PER_STEP]
            node_idx = node_idx[:_VISITS_PER_STEP]
        distance = hamming_distance(queries[query_idx], forest.fingerprints[node_idx])
        yield query_idx[distance <= radius], node_idx[distance <= radius]

        center_keys = node_idx * _KEYS_PER_NODE + distance
        starts = np.searchsorted(edge_keys, center_keys - radius)
        counts = np.searchsorted(edge_keys, center_keys + radius, "right") - starts
        if counts.any():
            stack.append(
                (np.repeat(query_idx, counts), children[ranges(starts, counts)])
            )


def _edge_keys(
    fingerprints: np.ndarray, nodes: np.ndarray, parents: np.ndarray
) -> np.ndarray:
    return parents * _KEYS_PER_NODE + hamming_distance(
        fingerprints[nodes], fingerprints[parents]
    )
