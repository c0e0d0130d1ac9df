"""Detect benchmark items in training documents using word-level approximate matching.

An item that allows k edits is split into k + 1 segments, so at least one must match exactly.
An Aho-Corasick automaton finds all segments in a single pass over a document. Only the words
around a hit are compared with the item, using the algorithm from Myers, "A fast bit-vector
algorithm for approximate string matching based on dynamic programming" (1999).
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.documents import document_key, text_or_empty, anti_join_keys
from tillhouse.scratch import materialize
from tillhouse.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Kana and Han characters are written without spaces, so each one counts as a word.
_CJK_RANGES = "぀-ヿ㐀-鿿"
_WORD_PATTERN = re.compile(rf"[^\W_{_CJK_RANGES}]+|[{_CJK_RANGES}]")
_BYTES_PER_ITEM = 64
_MATCH_COLUMNS = ("item_id", "item_words", "distance", "last_word")


@dataclass(frozen=True)
class MatchConfig:
    """Match thresholds and the benchmark block size for each search pass.

    Up to ``edit_percent`` of an item's words may be inserted, deleted or substituted. Items with
    fewer than ``min_words`` words are skipped because they occur in clean text by chance. A
    benchmark larger than ``block_bytes`` is processed in multiple passes to limit broadcast size.
    """

    edit_percent: int = 20
    min_words: int = 5
    block_bytes: int = 4 << 20

    def __post_init__(self) -> None:
        if not 0 <= self.edit_percent < 100 or self.min_words < 1:
            raise ValueError(
                "edit_percent must be from 0 to 99, and min_words at least 1"
            )

    def edits(self, word_count: int) -> int:
        """Return the maximum edit distance allowed for an item of ``word_count`` words."""
        return word_count * self.edit_percent // 100


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, tolerance: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per document and matching benchmark item (``item_id``, ``text``).

    Each row has both IDs, ``item_words``, the minimum word-level edit ``distance``, and
    ``last_word``, the zero-based end index of the first passage at that distance. Words are
    case-insensitive runs of letters and digits. Null and empty texts never match, and duplicate
    rows count once.
    """
    return (
        _find_overlaps(docs, benchmark, tolerance)
        .distinct()
        .select("key.doc_id", *_MATCH_COLUMNS)
    )


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, tolerance: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each row's contamination flag, match count, and closest item with its distance."""
    closest_match = F.min(F.struct("distance", "item_id")).alias("closest")
    overlaps_df = _find_overlaps(docs, benchmark, tolerance).distinct()
    summary_df = overlaps_df.groupBy("key").agg(
        F.count("*").alias("n_items"), closest_match
    )
    return (
        docs.select(document_key().alias("key"))
        .join(summary_df, "key", "left")
        .selectExpr(
            "key.doc_id",
            "n_items IS NOT NULL AS contaminated",
            "coalesce(n_items, 0) AS n_items",
            "closest.item_id AS closest_item",
            "closest.distance",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, tolerance: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that do not match any benchmark item."""
    return anti_join_keys(
        docs, document_key(), _find_overlaps(docs, benchmark, tolerance).select("key")
    )


def tokenize_words(text: str) -> list[str]:
    """Split ``text`` into the case-folded words used to compare documents and items."""
    return _WORD_PATTERN.findall(text.casefold())


def find_closest_passage(
    item_words: Sequence[str], words: Sequence[str]
) -> tuple[int, int]:
    """Return the edit distance and end index of the first best match in ``words``.

    Bit i of ``vert_pos`` or ``vert_neg`` is set when the distance increases or decreases between
    the prefixes of ``item_words`` of length i and i + 1. Python's arbitrary-precision integers
    allow items of any length.
    """
    word_masks: dict[str, int] = defaultdict(int)
    for bit_index, word in enumerate(item_words):
        word_masks[word] |= 1 << bit_index
    full_mask = (1 << len(item_words)) - 1
    high_bit = 1 << len(item_words) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(item_words)
    best_match = distance, -1
    for position, word in enumerate(words):
        match_mask = word_masks.get(word, 0)
        diag_zero = (
            ((match_mask & vert_pos) + vert_pos ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & high_bit) - bool(horiz_neg & high_bit)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = diag_zero & horiz_pos << 1 & full_mask
        if distance < best_match[0]:
            best_match = distance, position
    return best_match


class _ItemSegmentIndex:
    """Aho-Corasick index over the segments of benchmark items."""

    def __init__(self, items: Iterable[tuple[int | None, str]], tolerance: MatchConfig):
        tokenized = ((item_id, tokenize_words(text)) for item_id, text in items)
        self._items = [
            item for item in tokenized if len(item[1]) >= tolerance.min_words
        ]
        self._edits = tolerance.edits
        postings_by_segment = defaultdict(list)
        for item_index, (_, words) in enumerate(self._items):
            n_segments = self._edits(len(words)) + 1
            for start, end in pairwise(
                len(words) * i // n_segments for i in range(n_segments + 1)
            ):
                postings_by_segment[_join_with_padding(words[start:end])].append(
                    (item_index, end)
                )
        self._automaton = ahocorasick.Automaton()
        for segment, postings in postings_by_segment.items():
            self._automaton.add_word(segment, postings)
        self._automaton.make_automaton()

    def find(self, text: str) -> Iterator[tuple[int | None, int, int, int]]:
        """Yield the ``_MATCH_COLUMNS`` values for each item found in ``text``."""
        if not self._items:
            return
        words = tokenize_words(text)
        for item_index, starts in self._likely_starts(words).items():
            item_id, item_words = self._items[item_index]
            max_edits = self._edits(len(item_words))
            candidates = []
            for start, end in _find_candidate_ranges(
                sorted(starts), len(item_words), max_edits
            ):
                distance, last_word = find_closest_passage(item_words, words[start:end])
                candidates.append((distance, start + last_word))
            if min(candidates)[0] <= max_edits:
                yield item_id, len(item_words), *min(candidates)

    def _likely_starts(self, words: list[str]) -> dict[int, set[int]]:
        """Map item indices to starting word offsets, assuming no edits before a matched segment."""
        padded_text = _join_with_padding(words)
        starts = defaultdict(set)
        word_count = prev_offset = 0
        for end_offset, postings in self._automaton.iter(padded_text):
            word_count += padded_text.count(" ", prev_offset, end_offset)
            prev_offset = end_offset
            for item_index, segment_end in postings:
                starts[item_index].add(word_count - segment_end)
        return starts


def _join_with_padding(words: Sequence[str]) -> str:
    return f" {' '.join(words)} "


def _find_candidate_ranges(
    starts: list[int], item_length: int, max_edits: int
) -> list[list[int]]:
    """Return disjoint word ranges covering all matches near ``starts`` (sorted ascending)."""
    ranges: list[list[int]] = []
    for start in starts:
        if not ranges or start - max_edits > ranges[-1][1]:
            ranges.append([max(0, start - max_edits), 0])
        ranges[-1][1] = start + item_length + max_edits
    return ranges


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, tolerance: MatchConfig
) -> DataFrame:
    text_col = F.make_valid_utf8(text_or_empty()).alias("text")
    text_df = docs.select(document_key().alias("key"), text_col)
    items_df = benchmark.select(F.col("item_id").cast("long"), text_col).distinct()
    total_bytes = (
        items_df.agg(F.sum(F.octet_length("text") + _BYTES_PER_ITEM)).first()[0] or 1
    )
    n_blocks = -(-total_bytes // tolerance.block_bytes)
    schema = ", ".join(
        [text_df.drop("text").schema.toDDL(), *(f"{n} long" for n in _MATCH_COLUMNS)]
    )

    def search_block(block_index: int) -> DataFrame:
        block_df = items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), n_blocks) == block_index
        )
        items_bc = docs.sparkSession.sparkContext.broadcast(
            list(map(tuple, block_df.collect()))
        )
        try:
            matches_df = text_df.mapInArrow(
                partial(_search_batches, items_bc, tolerance), schema
            )
            return materialize(matches_df, "overlaps")
        finally:
            items_bc.unpersist()

    return reduce(DataFrame.union, map(search_block, range(n_blocks)))


def _search_batches(
    items: Broadcast, tolerance: MatchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    index = _ItemSegmentIndex(items.value, tolerance)
    for batch in batches:
        texts = enumerate(batch["text"])
        if matches := [
            (i, *match) for i, text in texts for match in index.find(text.as_py())
        ]:
            indices, *arrays = (
                pa.array(column, pa.int64()) for column in zip(*matches)
            )
            yield pa.record_batch(
                [batch["key"].take(indices), *arrays], ["key", *_MATCH_COLUMNS]
            )
