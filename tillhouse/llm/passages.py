"""Cross-document passage deduplication using sharded suffix arrays.

Implements the exact-substring deduplication of Lee et al., "Deduplicating Training Data Makes
Language Models Better" (2022). Merging the suffix arrays of every pair of shards would take
quadratic time, so the arrays are sliced by anchor (see ``shards``) and only slices that can contain
identical windows are compared:

1. Each shard counts its anchors. The counts are bucketed to find anchors shared between shards.
2. Each shard builds a suffix array over the text whose anchors occur more than once in the corpus;
   no other text can be a duplicate. The longest common prefix (LCP) array identifies duplicates
   within the shard. The first occurrence of each distinct window with a shared anchor is sent to
   that anchor's bucket, in suffix order.
3. Each bucket merges the shards' slices by binary search and reports the later occurrences.
4. Each shard removes the duplicate spans.

The corpus is shuffled once, and steps 1, 2 and 4 reuse that shuffle. Hashes are used only for
routing; every match is a byte comparison. Even a passage that occurs in a third of all documents
is emitted only once per shard.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.functions.names import named
from tillhouse.llm.arrays import (
    to_list_array,
    bounds,
    compress_blobs,
    decompress_blobs,
    flatten_lists,
    list_lengths,
    merged,
    slice_by_size,
    ranges,
    find_runs,
    find_consecutive_runs,
)
from tillhouse.llm.documents import columns_except
from tillhouse.llm.shards import ShardLayout, Shard, substring_hashes
from tillhouse.llm.suffix_arrays import (
    build_lcp_array,
    merge_slices,
    build_suffix_array,
    sliding_windows,
)
from tillhouse.session import register_pickle_by_value, get_shuffle_partitions

register_pickle_by_value(__name__)

MIN_BYTES = 50
SHARD_BYTES = 4 << 20

_SHARDS_PER_TASK = 8
# An anchor is a hot key, and would skew its bucket, if its total count exceeds one occurrence per
# this many bytes of a single shard.
_BYTES_PER_HOT_OCCURRENCE = 256
_WINDOWS_PER_MERGE = 1 << 17

_INT_LIST_TYPE = pa.list_(pa.int32())
_PARTITION_FIELDS = {"bucket": pa.int32(), "shard": pa.int32()}
_ANCHOR_SCHEMA = pa.schema(
    {**_PARTITION_FIELDS, "tag": _INT_LIST_TYPE, "occurrences": _INT_LIST_TYPE}
)
# The ``count`` windows from ``start`` are removed, either unconditionally or only if the
# corresponding windows from ``source`` are removed.
_DUPLICATE_SPAN_SCHEMA = pa.schema(
    {
        **_PARTITION_FIELDS,
        "start": _INT_LIST_TYPE,
        "count": _INT_LIST_TYPE,
        "source": _INT_LIST_TYPE,
    }
)
_UNCONDITIONAL = -1
# Window segments, their bytes and their suffix order, each compressed. Duplicate spans from step 2
# pass through the buckets as rows where these columns are null.
_SLICE_SCHEMA = pa.schema(
    [
        *_DUPLICATE_SPAN_SCHEMA,
        *((name, pa.binary()) for name in ("segments", "text", "order")),
    ]
)
_SEGMENT_DTYPE = np.dtype(
    [("tag", "<i4"), ("start", "<i4"), ("count", "<i4"), ("doc_id", "<i8")]
)
_RESULT_DDL = (
    "n_bytes long, spans array<struct<start: long, end: long>>, kept_bytes binary"
)


def find_repeated_passages(
    docs: DataFrame, min_bytes: int = MIN_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, duplicate byte ``spans`` and ``kept_bytes`` for each row.

    A byte of the UTF-8 text is a duplicate if it lies in a substring of ``min_bytes`` bytes that
    also occurs in a document with a smaller id; all other bytes are kept. Repetition within a
    document, or between rows with the same id, therefore does not count. Rows with a null id are
    excluded from matching, and null text is treated as empty. A task needs up to 100 times
    ``shard_bytes`` of memory.
    """
    deduplicated_df = _deduplicate_passages(
        docs.select("doc_id", "text"), min_bytes, shard_bytes, whole_characters=False
    )
    return deduplicated_df.withColumn(
        "kept_bytes", F.coalesce("kept_bytes", F.lit(b""))
    )


def drop_repeated_passages(
    docs: DataFrame, min_bytes: int = MIN_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove duplicate passages from ``text`` and drop documents that become empty.

    Duplicates are defined as in ``find_repeated_passages``. Partially duplicated characters are
    kept so that the text remains valid UTF-8. Null and empty texts pass through unchanged.
    """
    other_columns = columns_except(docs, ["doc_id", "text"])
    aliases = {name: f"other_{i}" for i, name in enumerate(other_columns)}
    renamed_df = docs.select(
        "doc_id", "text", *(named(n).alias(aliases[n]) for n in other_columns)
    )
    return (
        _deduplicate_passages(renamed_df, min_bytes, shard_bytes, whole_characters=True)
        .where("n_bytes = 0 OR length(kept_bytes) > 0")
        .withColumnRenamed("kept_bytes", "text")
        .select(
            *(
                F.col(aliases.get(field.name, field.name))
                .cast(field.dataType)
                .alias(field.name)
                for field in docs.schema
            )
        )
    )


def _deduplicate_passages(
    docs: DataFrame, min_bytes: int, shard_bytes: int, whole_characters: bool
) -> DataFrame:
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    corpus_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    layout = ShardLayout(
        min_bytes, max(num_partitions, -(-corpus_bytes // shard_bytes))
    )
    num_tasks = max(num_partitions, layout.count // _SHARDS_PER_TASK)
    hot_key_threshold = shard_bytes // _BYTES_PER_HOT_OCCURRENCE

    def repartition_and_group(key: str, df: DataFrame) -> GroupedData:
        return df.repartition(num_tasks, key).groupBy(key)

    sharded_df = docs.withColumns(
        {
            "doc_id": F.col("doc_id").cast("long"),
            "text": F.col("text").cast("binary"),
            "shard": F.pmod(F.xxhash64("doc_id", "text"), layout.count).cast("int"),
        }
    )
    anchor_schema, slice_schema, span_schema = map(
        from_arrow_schema, (_ANCHOR_SCHEMA, _SLICE_SCHEMA, _DUPLICATE_SPAN_SCHEMA)
    )
    shards = repartition_and_group("shard", sharded_df)
    anchor_counts_df = shards.applyInArrow(
        lambda rows: _count_anchors(layout, rows), anchor_schema
    )
    shared_anchors_df = repartition_and_group("bucket", anchor_counts_df).applyInArrow(
        _find_shared_anchors, anchor_schema
    )
    slices_df = shards.cogroup(
        repartition_and_group("shard", shared_anchors_df)
    ).applyInArrow(
        lambda rows, anchors: _index_shard(layout, hot_key_threshold, rows, anchors),
        slice_schema,
    )
    buckets = repartition_and_group("bucket", slices_df)
    duplicate_spans_df = buckets.applyInArrow(
        lambda rows: _merge_bucket(layout, rows), span_schema
    )
    result_schema = StructType(
        [*sharded_df.drop("text", "shard").schema, *StructType.fromDDL(_RESULT_DDL)]
    )
    return shards.cogroup(
        repartition_and_group("shard", duplicate_spans_df)
    ).applyInArrow(
        lambda rows, spans: _deduplicate_shard(layout, whole_characters, rows, spans),
        result_schema,
    )


def _count_anchors(layout: ShardLayout, rows: pa.Table) -> pa.Table:
    """Step 1: count the occurrences of each distinct anchor in a shard, grouped by bucket."""
    routes, occurrences = np.unique(Shard(rows).segments(layout)[2], return_counts=True)
    shard_id = rows["shard"][0].as_py()
    return _group_by_bucket_and_shard(
        routes >> 32, shard_id, tag=routes, occurrences=occurrences
    )


def _find_shared_anchors(anchors: pa.Table) -> pa.Table:
    """Step 1: return a bucket's anchors that occur in multiple shards, with their total counts."""
    tags = flatten_lists(anchors["tag"])
    _, anchor_idx, shard_counts = np.unique(
        tags, return_inverse=True, return_counts=True
    )
    totals = np.bincount(anchor_idx, flatten_lists(anchors["occurrences"])).clip(
        max=np.iinfo("i4").max
    )
    is_shared = shard_counts[anchor_idx] > 1
    shard_ids = np.repeat(anchors["shard"].to_numpy(), list_lengths(anchors["tag"]))[
        is_shared
    ]
    bucket = anchors["bucket"][0].as_py()
    return _group_by_bucket_and_shard(
        bucket,
        shard_ids,
        tag=tags[is_shared],
        occurrences=totals[anchor_idx[is_shared]],
    )


class _Windows(NamedTuple):
    """A shard's windows as parallel arrays of start position, document id, route and suffix rank."""

    position: np.ndarray
    doc_id: np.ndarray
    route: np.ndarray
    rank: np.ndarray

    def at(self, indexer: np.ndarray) -> "_Windows":
        return _Windows(*(column[indexer] for column in self))


def _index_shard(
    layout: ShardLayout, hot_key_threshold: int, rows: pa.Table, anchors: pa.Table
) -> pa.Table:
    """Step 2: return the duplicate spans within a shard and the slices of its suffix array."""
    shard = Shard(rows)
    shard_id = rows["shard"][0].as_py()
    width = layout.window_bytes
    starts, counts, routes = shard.segments(layout)
    unique_routes, anchor_idx, local_counts = np.unique(
        routes, return_inverse=True, return_counts=True
    )
    buckets = np.repeat(anchors["bucket"].to_numpy(), list_lengths(anchors["tag"]))
    shared_routes = buckets.astype(np.int64) << 32 | flatten_lists(anchors["tag"]).view(
        np.uint32
    )
    global_counts = np.zeros(len(unique_routes), np.int32)
    global_counts[np.searchsorted(unique_routes, shared_routes)] = flatten_lists(
        anchors["occurrences"]
    )
    is_candidate = ((local_counts > 1) | (global_counts > 0))[anchor_idx]
    starts = starts[is_candidate]
    counts = counts[is_candidate]
    anchor_idx = anchor_idx[is_candidate]

    passage_starts, passage_ends = merged(starts, starts + counts + width - 1)
    covered_positions = ranges(passage_starts, passage_ends - passage_starts)
    text = shard.data[covered_positions]
    window_offsets = ranges(np.searchsorted(covered_positions, starts), counts)
    rank, first_idx = _find_first_occurrences(text, window_offsets, width)
    doc_ids = np.repeat(shard.doc_ids[shard.rows_at(starts)], counts)
    windows = _Windows(
        ranges(starts, counts),
        doc_ids,
        np.repeat(unique_routes[anchor_idx], counts),
        rank,
    )

    # Windows that share a hot anchor differ in content, so route by window hash to reduce skew.
    occurrences = np.repeat(global_counts[anchor_idx], counts)
    if (is_hot := occurrences > hot_key_threshold).any():
        windows.route[is_hot] = layout.routes(
            substring_hashes(text, width)[window_offsets[is_hot]]
        )

    is_first = first_idx == np.arange(len(first_idx))
    duplicates = windows.at(~is_first)
    originals = windows.at(first_idx[~is_first])
    sources = np.where(
        duplicates.doc_id > originals.doc_id, _UNCONDITIONAL, originals.position
    )
    duplicate_spans = _build_duplicate_spans(
        shard_id, np.full(len(sources), shard_id), duplicates.position, sources
    )
    slices = _build_bucket_slices(
        shard.data, shard_id, windows.at(is_first & (occurrences > 0)), width
    )
    return pa.concat_tables([duplicate_spans, slices], promote_options="default")


def _find_first_occurrences(
    text: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix rank and first-occurrence index of each window at ascending ``offsets``."""
    suffix_array, rank = build_suffix_array(text)
    group_ids = np.cumsum(build_lcp_array(text, suffix_array, rank, width) < width)[
        rank[offsets]
    ]
    first_idx = np.full(len(text) + 1, len(offsets))
    np.minimum.at(first_idx, group_ids, np.arange(len(offsets)))
    return rank[offsets], first_idx[group_ids]


def _build_bucket_slices(
    data: np.ndarray, shard: int, windows: _Windows, width: int
) -> pa.Table:
    """Serialize distinct windows into one row per bucket.

    Consecutive windows with the same route store their overlapping bytes only once.
    """
    windows = windows.at(np.argsort(windows.route, kind="stable"))
    slice_starts, slice_sizes = find_runs(windows.route)
    window_slice_starts = np.repeat(slice_starts, slice_sizes)
    suffix_order = (
        np.argsort(window_slice_starts << 32 | windows.rank) - window_slice_starts
    )

    run_starts, counts = find_consecutive_runs(
        windows.position, windows.route, windows.doc_id
    )
    segments = windows.at(run_starts)
    sizes = counts + width - 1
    segment_records = np.rec.fromarrays(
        [segments.route, segments.position, counts, segments.doc_id], _SEGMENT_DTYPE
    )
    buckets, segments_per_bucket = np.unique(
        (segments.route >> 32).astype(np.int32), return_counts=True
    )
    bucket_bounds = bounds(segments_per_bucket)
    return pa.table(
        {
            "bucket": buckets,
            "shard": np.full_like(buckets, shard),
            "segments": compress_blobs(segment_records, bucket_bounds),
            "text": compress_blobs(
                data[ranges(segments.position, sizes)], bounds(sizes)[bucket_bounds]
            ),
            "order": compress_blobs(
                suffix_order.astype("<i4"), bounds(counts)[bucket_bounds]
            ),
        }
    )


def _merge_bucket(layout: ShardLayout, rows: pa.Table) -> pa.Table:
    """Step 3: mark windows as duplicates if they occur in another shard with a smaller id."""
    passthrough_spans = rows.filter(rows["text"].is_null()).select(
        _DUPLICATE_SPAN_SCHEMA.names
    )
    slices = rows.filter(rows["text"].is_valid())
    if not len(slices):
        return passthrough_spans
    width = layout.window_bytes
    substrings = sliding_windows(decompress_blobs(slices["text"], "u1")[0], f"S{width}")
    suffix_order, _ = decompress_blobs(slices["order"], "<i4")
    segments, segments_per_shard = decompress_blobs(slices["segments"], _SEGMENT_DTYPE)
    tags, starts, counts, doc_ids = (
        segments[name].copy() for name in _SEGMENT_DTYPE.names
    )
    shard_ids = np.repeat(slices["shard"].to_numpy(), segments_per_shard)
    window_to_segment = np.repeat(np.arange(len(counts)), counts)
    segment_bounds = bounds(counts)

    run_starts, _ = find_runs(shard_ids, tags)
    tag_order = np.argsort(tags[run_starts])
    run_starts, slice_sizes = (
        run_starts[tag_order],
        np.add.reduceat(counts, run_starts)[tag_order],
    )
    group_starts, slices_per_group = find_runs(tags[run_starts])
    is_duplicate = np.zeros(len(suffix_order), bool)
    for group_batch in slice_by_size(
        np.add.reduceat(slice_sizes, group_starts), _WINDOWS_PER_MERGE
    ):
        slice_counts = slices_per_group[group_batch]
        slice_idx = ranges(group_starts[group_batch], slice_counts)
        slice_starts = segment_bounds[run_starts[slice_idx]]
        window_counts = slice_sizes[slice_idx]
        window_idx = (
            np.repeat(slice_starts, window_counts)
            + suffix_order[ranges(slice_starts, window_counts)]
        )
        first_idx = merge_slices(
            substrings[window_idx + window_to_segment[window_idx] * (width - 1)],
            np.repeat(
                np.repeat(np.arange(len(slice_counts)), slice_counts), window_counts
            ),
            np.repeat(ranges(0, slice_counts), window_counts),
        )
        window_doc_ids = doc_ids[window_to_segment[window_idx]]
        min_doc_ids = window_doc_ids.copy()
        np.minimum.at(min_doc_ids, first_idx, window_doc_ids)
        is_duplicate[window_idx] = window_doc_ids > min_doc_ids[first_idx]

    duplicate_idx = np.flatnonzero(is_duplicate)
    segment_idx = window_to_segment[duplicate_idx]
    positions = starts[segment_idx] + duplicate_idx - segment_bounds[segment_idx]
    bucket = rows["bucket"][0].as_py()
    sources = np.full(len(duplicate_idx), _UNCONDITIONAL)
    duplicate_spans = _build_duplicate_spans(
        bucket, shard_ids[segment_idx], positions, sources
    )
    return pa.concat_tables(
        [passthrough_spans.cast(_DUPLICATE_SPAN_SCHEMA), duplicate_spans]
    )


def _deduplicate_shard(
    layout: ShardLayout,
    whole_characters: bool,
    rows: pa.Table,
    duplicate_spans: pa.Table,
) -> pa.Table:
    """Step 4: return the shard's rows with their duplicate spans and deduplicated text."""
    shard = Shard(rows)
    starts, counts, sources = (
        flatten_lists(duplicate_spans[name]) for name in ("start", "count", "source")
    )
    is_duplicate = np.zeros(len(shard.data), bool)
    is_unconditional = sources == _UNCONDITIONAL
    is_duplicate[ranges(starts[is_unconditional], counts[is_unconditional])] = True
    starts, counts, sources = (
        starts[~is_unconditional],
        counts[~is_unconditional],
        sources[~is_unconditional],
    )
    is_duplicate[ranges(starts, counts)] = is_duplicate[ranges(sources, counts)]

    # Shift positions by their row index so that spans from adjacent rows are not merged.
    positions = np.flatnonzero(is_duplicate)
    shifted = positions + shard.rows_at(positions)
    starts, ends = merged(shifted, shifted + layout.window_bytes)
    row_idx = (
        np.searchsorted(shard.bounds + np.arange(len(shard.bounds)), starts, "right")
        - 1
    )
    starts, ends = starts - row_idx, ends - row_idx
    if whole_characters:
        is_continuation_byte = np.append(shard.data & 0xC0 == 0x80, False)
        for _ in range(3):
            starts, ends = (
                starts + is_continuation_byte[starts],
                ends - is_continuation_byte[ends],
            )
        row_idx, starts, ends = (
            column[starts < ends] for column in (row_idx, starts, ends)
        )

    keep_mask = np.ones(len(shard.data), bool)
    keep_mask[ranges(starts, ends - starts)] = False
    sizes = np.diff(shard.bounds)
    kept_bounds = bounds(
        sizes - np.bincount(row_idx, ends - starts, len(sizes)).astype(np.int64)
    )
    kept_bytes = shard.data[keep_mask].tobytes()
    is_null = shard.texts.is_null().to_numpy(zero_copy_only=False)
    texts = pa.array(
        [kept_bytes[start:end] for start, end in pairwise(kept_bounds)],
        pa.binary(),
        is_null,
    )
    row_starts = shard.bounds[row_idx]
    spans = pa.StructArray.from_arrays(
        [starts - row_starts, ends - row_starts], ["start", "end"]
    )
    return (
        shard.rows.drop_columns(["text", "shard"])
        .append_column("n_bytes", pa.array(sizes))
        .append_column(
            "spans", to_list_array(spans, np.bincount(row_idx, minlength=len(sizes)))
        )
        .append_column("kept_bytes", texts)
    )


def _build_duplicate_spans(
    bucket: int, shard_ids: np.ndarray, positions: np.ndarray, sources: np.ndarray
) -> pa.Table:
    """Merge consecutive duplicate windows with the same removal condition into spans."""
    source_distances = np.where(sources == _UNCONDITIONAL, 0, positions - sources)
    run_starts, counts = find_consecutive_runs(positions, shard_ids, source_distances)
    columns = {
        "start": positions[run_starts],
        "count": counts,
        "source": sources[run_starts],
    }
    return _group_by_bucket_and_shard(bucket, shard_ids[run_starts], **columns)


def _group_by_bucket_and_shard(
    bucket: np.ndarray | int, shard: np.ndarray | int, **columns: np.ndarray
) -> pa.Table:
    """Collect ``columns`` into one row of lists per bucket and shard to reduce per-row overhead."""
    bucket, shard = np.broadcast_arrays(np.int32(bucket), np.int32(shard))
    run_starts, lengths = find_runs(bucket, shard)
    list_columns = {
        name: to_list_array(values.astype(np.int32), lengths)
        for name, values in columns.items()
    }
    return pa.table(
        {"bucket": bucket[run_starts], "shard": shard[run_starts], **list_columns}
    )
