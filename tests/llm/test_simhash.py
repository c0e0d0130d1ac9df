"""Test SimHash fingerprints, BK-trees and near-duplicate groups against brute-force references."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    assert_documents_equal,
    collect_row_counts,
    documents,
    make_edge_case_documents,
    generate_text,
    table,
)
from tillhouse.llm import queries, simhash
from tillhouse.llm.bk_trees import build_forest, search_forest
from tillhouse.session import configured
from tillhouse.sources.export import read_table


def reference_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [words[i : i + 4] for i in range(len(words) - 3)] or [words] * bool(
        words
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns) or "0",
        2,
    )


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    return components


def reference_close_pairs(fingerprints, radius):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def reference_near_duplicates(rows):
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    fingerprints = {fp for _, fp in doc_fingerprints}
    components = reference_components(
        fingerprints, reference_close_pairs(fingerprints, 4)
    )
    for doc_id, fp in doc_fingerprints:
        member_ids = (
            other_id
            for other_id, other_fp in doc_fingerprints
            if other_id is not None and other_fp in components[fp]
        )
        yield doc_id, fp, min(member_ids, default=None)


@settings(deadline=None)
@given(st.lists(st.integers(-300, 300), unique=True, min_size=1), st.integers(0, 5))
def test_bk_tree_radius_search_matches_brute_force(values, radius):
    nodes = np.array(values)
    probes = np.arange(-20, 20)
    forest = build_forest(nodes, np.zeros(len(nodes), int))
    matches = search_forest(forest, probes, np.zeros(len(probes), int), radius)
    assert sorted(
        pair for i, j in matches for pair in zip(probes[i], nodes[j])
    ) == sorted(
        (p, n)
        for p in range(-20, 20)
        for n in values
        if ((p ^ n) % 2**64).bit_count() <= radius
    )


@pytest.mark.parametrize("corpus_size", [10, 10**7, 10**10, 10**15])
def test_near_duplicate_fingerprints_share_a_shard_at_any_corpus_size(corpus_size):
    masks = simhash._choose_shard_masks(corpus_size, 4, simhash.TREE_SIZE)
    rng = random.Random(0)
    for _ in range(500):
        differing_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(differing_bits & mask == 0 for mask in masks)


@pytest.mark.parametrize("broadcast_limit", [0, 10**6])
def test_oversized_shards_preserve_connected_components(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(simhash, "_MAX_BROADCAST_NODES", broadcast_limit)
    rng = random.Random(3)
    bit_flips = (rng.sample(range(64), rng.randint(2, 7)) for _ in range(500))
    fingerprints = {
        to_signed_int64(0xF0E1D2C3B4A59687 ^ sum(1 << bit for bit in bits))
        for bits in bit_flips
    }
    fingerprints_df = table(spark, [(fp,) for fp in fingerprints], "fingerprint long")
    edges = simhash.find_near_duplicate_links(
        fingerprints_df, max_distance=4, tree_size=16
    ).collect()
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, reference_close_pairs(fingerprints, 4)
    )


def test_groups_match_reference_for_duplicates_edits_and_edge_cases(spark):
    text = generate_text("text", 900)
    rows = [
        (n, text + " more" * n + f" {n}") for n in range(1, 30)
    ] + make_edge_case_documents()
    rows += [(-5, text.upper()), (None, text), (40, "Two  words"), (41, "two\twords\n")]
    expected = (
        (doc_id, to_signed_int64(fp), min_id)
        for doc_id, fp, min_id in reference_near_duplicates(rows)
    )
    assert collect_row_counts(
        simhash.find_near_duplicate_groups(documents(spark, rows))
    ) == Counter(expected)


def test_deduplication_keeps_one_row_per_group(spark):
    text_a, text_b, text_c = (generate_text(seed, 100) for seed in range(3))
    rows = [
        (3, text_a),
        (3, text_a),
        (4, text_a),
        (None, text_a),
        (3, text_b),
        (None, text_c),
    ]
    rows += [(8, None), (9, "")]
    deduplicated_df = simhash.drop_near_duplicates(documents(spark, rows))
    assert_documents_equal(
        deduplicated_df, [(3, text_a), (3, text_b), (None, text_c), (8, None)]
    )


def test_text_is_shuffled_once_after_partial_deduplication(spark, capsys):
    docs_df = documents(spark, [(n % 3, generate_text(n % 3, 60)) for n in range(30)])
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        simhash.drop_near_duplicates(docs_df).explain("formatted")
    plan = capsys.readouterr().out
    assert len(re.findall(r"\) Exchange\nInput .*\btext#", plan)) == 1
    assert re.search(r"\) WindowGroupLimit\n.*\n.*Partial", plan)


def test_handles_empty_input(spark):
    assert_documents_equal(simhash.drop_near_duplicates(documents(spark, [])), [])


def test_simhash_components_query_matches_reference(spark, sample_dir):
    rows = read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    expected = (
        (doc_id, f"{fp:016x}", min_id)
        for doc_id, fp, min_id in reference_near_duplicates(rows)
    )
    assert collect_row_counts(queries.simhash_components(spark, sample_dir)) == Counter(
        expected
    )
