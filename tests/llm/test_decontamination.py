"""Tests for fuzzy matching of benchmark items against a reference edit-distance implementation."""

import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    assert_documents_equal,
    collect_row_counts,
    documents,
    make_edge_case_documents,
    generate_text,
    table,
)
from tillhouse.llm import queries
from tillhouse.llm.decontamination import (
    MatchConfig,
    find_benchmark_overlaps,
    find_closest_passage,
    contamination_report,
    drop_contaminated,
    tokenize_words,
)
from tillhouse.sources.export import read_table


def reference_closest_passage(item, words):
    column = list(range(len(item) + 1))
    best = (len(item), -1)
    for position, word in enumerate(words):
        prev_column, column = column, [0]
        for i, item_word in enumerate(item):
            column.append(
                min(
                    prev_column[i] + (word != item_word),
                    prev_column[i + 1] + 1,
                    column[i] + 1,
                )
            )
        best = min(best, (column[-1], position))
    return best


def items(spark, rows):
    return table(spark, rows, "item_id long, text string")


@settings(deadline=None)
@given(st.text("abc", min_size=1, max_size=90), st.text("abc", max_size=120))
def test_bit_parallel_edit_distance_matches_reference(item, words):
    assert find_closest_passage(item, words) == reference_closest_passage(item, words)


@pytest.mark.parametrize("block_bytes", [1 << 20, 500])
def test_finds_all_items_within_max_edit_distance(spark, block_bytes):
    rng = random.Random(5)
    texts = [" ".join(rng.choices("abcd", k=rng.randint(5, 60))) for _ in range(60)]
    item_texts = [
        " ".join(rng.choices("abcd", k=rng.randint(5, 14))) for _ in range(15)
    ]
    expected = [
        (doc_id, item_id, len(item.split()), *closest)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(item_texts)
        if (closest := reference_closest_passage(item.split(), text.split()))[0]
        <= len(item.split()) * 3 // 10
    ]
    docs = documents(spark, enumerate(texts))
    benchmark_df = items(spark, enumerate(item_texts))
    overlaps_df = find_benchmark_overlaps(
        docs, benchmark_df, MatchConfig(30, block_bytes=block_bytes)
    )
    assert len(expected) > 50 and collect_row_counts(overlaps_df) == Counter(expected)


def test_tokenization_ignores_case_and_punctuation():
    assert tokenize_words("STRASSE, Straße! x_1 日本語") == ["strasse"] * 2 + [
        "x",
        "1",
        *"日本語",
    ]


def test_drops_fuzzy_matches_and_keeps_edge_case_rows(spark):
    item = "one two three four five six seven eight nine ten"
    contaminated_rows = [
        (1, f"{generate_text(1, 5000)} {item.upper()}!"),
        (None, item),
        (2, item),
        (2, item),
    ]
    contaminated_rows += [(3, item.replace("two", "2").replace("nine ", ""))]
    clean_rows = [
        (3, "one 2 three 4 five 6 seven eight nine ten"),
        (4, "too short"),
        *make_edge_case_documents(),
    ]
    docs = documents(spark, contaminated_rows + clean_rows)
    benchmark_df = items(
        spark, [(7, item), (7, item), (8, None), (None, ""), (9, "too short")]
    )
    assert_documents_equal(drop_contaminated(docs, benchmark_df), clean_rows)
    assert collect_row_counts(contamination_report(docs, benchmark_df)) == Counter(
        [(doc_id, True, 1, 7, 2 * (doc_id == 3)) for doc_id, _ in contaminated_rows]
        + [(doc_id, False, 0, None, None) for doc_id, _ in clean_rows]
    )


def test_handles_empty_input(spark):
    rows = [(1, generate_text(1, 20))]
    assert_documents_equal(
        drop_contaminated(documents(spark, rows), items(spark, [])), rows
    )
    assert_documents_equal(
        drop_contaminated(documents(spark, []), items(spark, rows)), []
    )


def test_query_flags_verbatim_matches_in_sample(spark, sample_dir):
    item_texts = [
        row.text.lower() for row in read_table(spark, sample_dir, "benchmark").collect()
    ]
    docs = read_table(spark, sample_dir, "documents").collect()
    verbatim_ids = {
        doc.doc_id
        for doc in docs
        if any(item in doc.text.lower() for item in item_texts)
    }
    report = queries.benchmark_contamination(spark, sample_dir).collect()
    flagged_ids = {row.doc_id for row in report if row.contaminated}
    assert len(report) == len(docs)
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(verbatim_ids)
    )
