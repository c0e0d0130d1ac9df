"""Tests for sequence packing: hand-computed bins and an exact document-to-sequence round trip."""

from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    collect_row_counts,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tillhouse.llm import queries
from tillhouse.llm.packing import (
    pack_best_fit,
    fill_sequences,
    pack_documents,
    estimate_training_costs,
)
from tillhouse.llm.vocabulary import build_encoder
from tillhouse.sources.export import read_table


def test_assigns_item_to_best_fit_bin():
    assert pack_best_fit([12, 9, 9, 2], {20: 1}) == (
        [0, 1, 1, 1],
        [0, 0, 9, 18],
        [20, 20],
    )


def test_new_bin_length_depends_on_costs():
    assert pack_best_fit([4] * 4, {4: 4, 8: 9, 16: 20})[2] == [4, 4, 4, 4]
    assert pack_best_fit([4] * 4, {4: 6, 8: 9, 16: 20})[2] == [8, 8]
    assert pack_best_fit([4] * 5, {4: 6, 8: 9, 16: 12})[2] == [16, 4]


def test_underfilled_bin_is_downsized():
    assert pack_best_fit([6, 6, 6], {6: 7, 10: 8}) == ([0, 1, 2], [0, 0, 0], [6, 6, 6])


@settings(deadline=None)
@given(st.lists(st.integers(1, 64)))
def test_items_are_contiguous_and_bin_lengths_are_minimal(sizes):
    sizes.sort(reverse=True)
    bin_ids, offsets, lengths = pack_best_fit(
        sizes, estimate_training_costs([8, 24, 64], 4, 100)
    )
    used_tokens = [0] * len(lengths)
    for size, bin_id, offset in zip(sizes, bin_ids, offsets, strict=True):
        assert offset == used_tokens[bin_id]
        used_tokens[bin_id] += size
    assert lengths == [
        min(n for n in (8, 24, 64) if n >= n_tokens) for n_tokens in used_tokens
    ]


def test_round_trip_preserves_all_tokens(spark, pieces):
    rows = (
        [(n, generate_text(n, 3 * n)) for n in range(60)]
        + make_edge_case_documents()
        + [(99, "<|endoftext|>")]
    )
    docs = documents(spark, rows)
    costs = estimate_training_costs([64, 256, 1024], overhead=16)
    plan = pack_documents(docs, pieces, costs, pool_chunks=40)
    sequences = {
        row.sequence_id: row for row in fill_sequences(docs, plan, pieces).collect()
    }
    assert all(
        len(row.tokens) == row.sequence_length in costs for row in sequences.values()
    )

    encoder = build_encoder(pieces)
    expected = Counter(
        (doc_id, start, *tokens[start : start + 1024])
        for doc_id, text in rows
        for tokens in [[*encoder.encode_ordinary(text or ""), len(pieces)]]
        for start in range(0, len(tokens), 1024)
    )
    assert expected == Counter(
        (
            c.doc_id,
            c.first_token,
            *sequences[c.sequence_id].tokens[c.offset :][: c.n_tokens],
        )
        for c in plan.collect()
    )
    assert collect_row_counts(
        pack_documents(docs.repartition(2), pieces, costs, pool_chunks=40)
    ) == collect_row_counts(plan)


def test_handles_empty_input_and_rejects_invalid_lengths(spark, pieces):
    assert pack_documents(documents(spark, []), pieces).isEmpty()
    with pytest.raises(ValueError):
        pack_documents(documents(spark, []), pieces, {0: 1})


def test_sample_is_packed_with_little_padding(spark, sample_dir):
    used_tokens = defaultdict(int)
    plan = queries.packing_plan(spark, sample_dir).collect()
    for chunk in plan:
        used_tokens[chunk.sequence_id, chunk.sequence_length] += chunk.n_tokens
    assert (
        len({c.doc_id for c in plan})
        == read_table(spark, sample_dir, "documents").count()
    )
    assert len({length for _, length in used_tokens}) > 1
    assert (
        0.995
        < sum(used_tokens.values()) / sum(length for _, length in used_tokens)
        <= 1
    )
