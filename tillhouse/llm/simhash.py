"""Detect near-duplicate documents using SimHash fingerprints and sharded BK-trees.

A single tree over all fingerprints would prune poorly at 64 bits. Instead, the bits are split into
blocks, and near duplicates can differ in at most ``max_distance`` of them (Manku et al., "Detecting
Near-Duplicates for Web Crawling", 2007). Fingerprints that match on a given combination of all but
``max_distance`` blocks form a shard with its own tree, so no near-duplicate pair is missed.

A shard that fits in one tree is searched in the task that builds it. An oversized shard is split
into several trees, which are broadcast to the tasks holding its other fingerprints, or
shuffle-joined if too large to broadcast. Tasks emit only enough links to connect their matches.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain, combinations, count, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillhouse.functions.names import named
from tillhouse.llm.arrays import (
    to_list_array,
    bounds,
    flatten_lists,
    list_lengths,
    slice_by_size,
)
from tillhouse.llm.bk_trees import BKForest, build_forest, search_forest
from tillhouse.llm.documents import document_key, text_or_empty, unique_column_name
from tillhouse.operators.linking import connected_components, union_sets
from tillhouse.operators.skew import (
    broadcast_if_small,
    join_salted,
    join_lookup,
    with_group_totals,
)
from tillhouse.scratch import materialize
from tillhouse.session import register_pickle_by_value, get_shuffle_partitions

register_pickle_by_value(__name__)

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
TREE_SIZE = 512

_SEED = 42
_SHINGLES_PER_CHUNK = 1 << 16
_NODES_PER_SEARCH = 1 << 17
# Beyond this many block combinations, replicating each fingerprint costs more than larger shards.
_MAX_MASKS = 128
# At 12 bytes per node, this caps a broadcast of trees at 24 MB.
_MAX_BROADCAST_NODES = 2_000_000

_LINK_SCHEMA = "left long, right long"

Batches = Iterator[pa.RecordBatch]


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tree_size: int = TREE_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the group's minimum id) per row.

    Groups are connected components of fingerprints within Hamming distance ``max_distance``. Null
    and blank texts have fingerprint 0 and are matched normally. Rows with a null id are matched
    too; a group containing only such rows has a null ``component_id``.
    """
    groups = _assign_groups(docs, shingle_words, max_distance, tree_size)
    return groups.select(
        "key.doc_id", "fingerprint", F.col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tree_size: int = TREE_SIZE,
) -> DataFrame:
    """Keep exactly one row, with the minimum id, per group from ``find_near_duplicate_groups``.

    The texts are shuffled once, and each task sends only one copy of a duplicated row.
    """
    key_col = unique_column_name(docs, "key")
    row_num_col = unique_column_name(docs, "place")
    groups = _assign_groups(docs, shingle_words, max_distance, tree_size)
    canonical_keys = (
        groups.filter("key = keeper").select(F.col("key").alias(key_col)).distinct()
    )
    non_text_cols = [named(name) for name in docs.columns if name.lower() != "text"]
    dedup_window = Window.partitionBy(key_col).orderBy(
        F.to_json(F.struct(*non_text_cols))
    )
    # To reuse the window's partitioning, the join key types must match, including nullability, and
    # the join must be an inner join: a semi join would be pushed below the window.
    return (
        docs.withColumn(
            key_col, document_key().cast(canonical_keys.schema[key_col].dataType)
        )
        .withColumn(row_num_col, F.row_number().over(dedup_window))
        .filter(F.col(row_num_col) == 1)
        .join(canonical_keys, key_col)
        .drop(key_col, row_num_col)
    )


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash fingerprint of a non-null ``text``.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. ASCII letters are
    lowercased and words are split on ASCII whitespace. A text with fewer than ``shingle_words``
    words is treated as a single shingle.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return simhash(text.cast("binary"))


def find_near_duplicate_links(
    fingerprints: DataFrame, max_distance: int, tree_size: int = TREE_SIZE
) -> DataFrame:
    """Return fingerprint pairs with the same connected components as all near-duplicate pairs."""
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    masks = _choose_shard_masks(fingerprints.count(), max_distance, tree_size)
    shard_keys = (
        F.struct(
            F.lit(mask_id).alias("mask"),
            F.col("fingerprint").bitwiseAND(mask).alias("bits"),
        )
        for mask_id, mask in enumerate(masks)
    )
    members = (
        fingerprints.select("fingerprint")
        .distinct()
        .withColumn("shard", F.explode(F.array(*shard_keys)))
    )
    shard_sizes = members.groupBy("shard").agg(F.count("*").alias("size"))
    oversized_shards = materialize(
        shard_sizes.filter(F.col("size") > tree_size), "crowded-shards"
    )
    part_id = F.pmod(F.xxhash64("fingerprint"), F.ceil(F.col("size") / tree_size))
    assignments = join_lookup(
        members, oversized_shards, "shard", "fingerprint"
    ).withColumn("part", part_id)

    unsplit_shards = _group_nodes_by_tree(assignments.filter("part IS NULL"))
    links = unsplit_shards.mapInArrow(
        partial(_search_own_trees, max_distance), _LINK_SCHEMA
    )
    if n_nodes := oversized_shards.agg(F.sum("size")).first()[0]:
        searches = _pair_probes_with_trees(
            _group_nodes_by_tree(assignments.filter("part IS NOT NULL")), n_nodes
        )
        links = links.union(
            searches.mapInArrow(partial(_search_trees, max_distance), _LINK_SCHEMA)
        )
    return links


def _assign_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, tree_size: int
) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint``, with its group's minimum key as ``keeper``."""
    simhash = fingerprint(text_or_empty(), shingle_words).alias("fingerprint")
    fingerprints = materialize(
        docs.select(document_key().alias("key"), simhash), "fingerprints"
    )
    components = connected_components(
        materialize(
            find_near_duplicate_links(fingerprints, max_distance, tree_size), "links"
        )
    )
    with_roots = join_salted(
        fingerprints, components.toDF("fingerprint", "root"), "fingerprint", "key"
    )
    with_roots = with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
    return with_group_totals(with_roots, ["root"], "key", {"keeper": (F.min, "key")})


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_CHUNK):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_CHUNK].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def _choose_shard_masks(
    n_fingerprints: int, max_distance: int, tree_size: int
) -> list[int]:
    """Choose bit masks so that any two near-duplicate fingerprints match under at least one.

    More blocks mean more masks but smaller shards; a typical shard should fill a tenth of a tree.
    """
    masks: list[int] = []
    for n_blocks in count(max_distance + 1):
        n_matching = n_blocks - max_distance
        block_masks = [
            sum(1 << bit for bit in range(block, 64, n_blocks))
            for block in range(n_blocks)
        ]
        candidate_masks = [
            sum(subset) for subset in combinations(block_masks, n_matching)
        ]
        if masks and len(candidate_masks) > _MAX_MASKS:
            break
        masks = candidate_masks
        if n_fingerprints <= 2 ** (64 * n_matching / n_blocks) * tree_size / 10:
            break
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _group_nodes_by_tree(members: DataFrame) -> DataFrame:
    # Sort the input so that a retried task builds the same trees and emits the same links.
    nodes = F.sort_array(F.collect_list("fingerprint"))
    return members.groupBy("shard", "part").agg(nodes.alias("nodes"))


def _pair_probes_with_trees(shard_parts: DataFrame, n_nodes: int) -> DataFrame:
    """Join each part of an oversized shard, as ``probes``, to its own and earlier parts' trees."""
    built_trees = shard_parts.mapInArrow(
        _build_trees, f"{shard_parts.schema.toDDL()}, parent_gap array<int>"
    )
    trees = materialize(built_trees, "shard-trees")
    n_partitions = max(
        get_shuffle_partitions(trees.sparkSession), n_nodes // _NODES_PER_SEARCH
    )
    return (
        trees.selectExpr("shard", "part", "nodes AS probes")
        .repartition(n_partitions, "shard", "part")
        .withColumn("part", F.explode(F.sequence(F.lit(0), "part")))
        .join(
            broadcast_if_small(trees, n_nodes, _MAX_BROADCAST_NODES), ["shard", "part"]
        )
    )


def _split_batches(batches: Batches) -> Batches:
    return chain.from_iterable(
        (
            batch[rows]
            for rows in slice_by_size(list_lengths(batch["nodes"]), _NODES_PER_SEARCH)
        )
        for batch in batches
    )


def _build_trees(batches: Batches) -> Batches:
    for batch in _split_batches(batches):
        sizes = list_lengths(batch["nodes"])
        forest = build_forest(
            flatten_lists(batch["nodes"]), np.repeat(np.arange(len(sizes)), sizes)
        )
        yield batch.append_column(
            "parent_gap", to_list_array(forest.parent_gap.astype(np.int32), sizes)
        )


def _search_own_trees(radius: int, batches: Batches) -> Batches:
    searches = (
        batch.append_column("probes", batch["nodes"]) for batch in _build_trees(batches)
    )
    return _search_trees(radius, searches)


def _search_trees(radius: int, batches: Batches) -> Batches:
    """Search each row's tree for its ``probes`` and link every match to its component's minimum."""
    for batch in _split_batches(batches):
        forest = BKForest(
            flatten_lists(batch["nodes"]), flatten_lists(batch["parent_gap"])
        )
        probes = flatten_lists(batch["probes"])
        tree_offsets = bounds(list_lengths(batch["nodes"]))[:-1]
        roots = np.repeat(tree_offsets, list_lengths(batch["probes"]))
        values, value_ids = np.unique(
            np.append(probes, forest.fingerprints), return_inverse=True
        )
        component_ids = initial_ids = np.arange(len(values))
        for probe, node in search_forest(forest, probes, roots, radius):
            component_ids = union_sets(
                component_ids, value_ids[probe], value_ids[len(probes) + node]
            )
        is_linked = component_ids != initial_ids
        yield pa.record_batch(
            {"left": values[is_linked], "right": values[component_ids[is_linked]]}
        )
