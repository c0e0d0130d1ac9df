"""Marginalize over all segmentations of words into vocabulary pieces, vectorized across words."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tillhouse.llm.arrays import bounds, ranges, find_runs
from tillhouse.llm.vocabulary import Pieces
from tillhouse.session import register_pickle_by_value

register_pickle_by_value(__name__)

_NO_PIECE = -1


class PieceTrie(NamedTuple):
    """A trie of reversed pieces.

    ``steps`` holds the sorted transitions, encoded as node * 256 + byte. Entry n leads to node n.
    """

    steps: np.ndarray
    piece_at: np.ndarray


def build_piece_trie(pieces: Pieces) -> PieceTrie:
    """Build the trie for a vocabulary, which must include all 256 single-byte pieces."""
    piece_ids = {piece[::-1]: piece_id for piece_id, piece in enumerate(pieces)}
    if any(bytes([byte]) not in piece_ids for byte in range(256)):
        raise ValueError("the vocabulary must be able to spell any byte")
    paths = {piece[:length] for piece in piece_ids for length in range(len(piece) + 1)}
    nodes = {
        path: n
        for n, path in enumerate(sorted(paths, key=lambda path: (len(path), path)))
    }
    transitions = [nodes[path[:-1]] * 256 + path[-1] if path else -1 for path in nodes]
    return PieceTrie(
        np.array(transitions),
        np.array([piece_ids.get(path, _NO_PIECE) for path in nodes], "i4"),
    )


class Lattice:
    """A segmentation lattice in which each piece occurrence is an edge between byte boundaries.

    ``data`` holds the concatenated words, whose ``lengths`` must be nonzero. Node n is the boundary
    after n bytes of ``data``, except that all words start at node 0.
    """

    def __init__(self, trie: PieceTrie, data: np.ndarray, lengths: np.ndarray):
        depth = ranges(1, lengths)
        depth_order = np.argsort(depth, kind="stable")
        self._nodes = depth_order + 1
        depth = depth[depth_order]
        self._word_ends = bounds(lengths)[1:]

        edges, length = [], 0
        node_idx = np.arange(len(data))
        state = np.zeros(len(data), np.int64)
        while len(node_idx):
            length += 1
            transition = state * 256 + data[self._nodes[node_idx] - length]
            state = np.searchsorted(trie.steps, transition).clip(
                max=len(trie.steps) - 1
            )
            in_trie = trie.steps[state] == transition
            node_idx = node_idx[in_trie]
            state = state[in_trie]
            piece = trie.piece_at[state]
            in_word = depth[node_idx] > length
            source = (self._nodes[node_idx] - length) * in_word
            is_piece = piece != _NO_PIECE
            edges.append((node_idx[is_piece], source[is_piece], piece[is_piece]))
            node_idx = node_idx[in_word]
            state = state[in_word]

        target_idx, sources, pieces = map(np.concatenate, zip(*edges))
        edge_order = np.argsort(target_idx, kind="stable")
        self._sources = sources[edge_order]
        self._pieces = pieces[edge_order]
        self._first_edge = bounds(np.bincount(target_idx))
        self._levels = list(pairwise(bounds(find_runs(depth)[1]).tolist()))

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return each word's log likelihood over all segmentations, per column of ``log_probs``."""
        return self._forward(log_probs)[self._word_ends]

    def expected_counts(
        self, log_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute each piece's expected count under one model, using forward-backward."""
        forward = self._forward(log_probs)
        targets = np.repeat(self._nodes, np.diff(self._first_edge))
        edge_counts = np.exp(
            forward[self._sources] + log_probs[self._pieces] - forward[targets]
        )
        node_counts = np.zeros(len(forward))
        node_counts[self._word_ends] = word_counts
        for first, end in reversed(self._levels):
            edges = slice(self._first_edge[first], self._first_edge[end])
            edge_counts[edges] *= node_counts[targets[edges]]
            node_counts[self._sources[edges]] += edge_counts[edges]
        return np.bincount(self._pieces, edge_counts, len(log_probs))

    def _forward(self, log_probs: np.ndarray) -> np.ndarray:
        """Compute each node's forward log probability, advancing all words one byte at a time."""
        forward = np.zeros((len(self._nodes) + 1, *log_probs.shape[1:]))
        for first, end in self._levels:
            starts = self._first_edge[first:end]
            edges = slice(starts[0], self._first_edge[end])
            scores = forward.take(self._sources[edges], 0) + log_probs.take(
                self._pieces[edges], 0
            )
            forward[self._nodes[first:end]] = np.logaddexp.reduceat(
                scores, starts - starts[0]
            )
        return forward
