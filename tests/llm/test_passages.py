"""Test suffix arrays and repeated passage removal against brute-force references."""

import hashlib
import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    assert_documents_equal,
    documents,
    get_executed_plan,
    make_edge_case_documents,
    generate_text,
)
from tillhouse.llm import queries
from tillhouse.llm.passages import drop_repeated_passages, find_repeated_passages
from tillhouse.llm.suffix_arrays import (
    build_lcp_array,
    merge_slices,
    build_suffix_array,
)
from tillhouse.session import configured
from tillhouse.sources.export import read_table

SMALL_BYTE_ALPHABET = st.sampled_from(b"\x00a\xff")


def reference_repeated_passages(rows, width=50):
    """Yield each row's document ID, byte length, removed spans and remaining bytes."""
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_id_by_window = {}
    for doc_id, data in sorted(row for row in encoded_docs if row[0] is not None):
        for start in range(len(data) - width + 1):
            min_id_by_window.setdefault(data[start : start + width], doc_id)
    for doc_id, data in encoded_docs:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if (
                doc_id is not None
                and min_id_by_window[data[start : start + width]] < doc_id
            ):
                removal_mask[start : start + width] = b"\1" * width
        spans = tuple(match.span() for match in re.finditer(b"\1+", removal_mask))
        yield doc_id, len(data), spans, bytes(
            b for b, removed in zip(data, removal_mask) if not removed
        )


def assert_matches_reference(spark, rows, width=50, **options):
    result = find_repeated_passages(documents(spark, rows), width, **options).collect()
    actual = (
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.spans)), bytes(r.kept_bytes))
        for r in result
    )
    assert Counter(actual) == Counter(reference_repeated_passages(rows, width))


@settings(deadline=None)
@given(
    st.lists(SMALL_BYTE_ALPHABET, max_size=40).map(bytes),
    st.integers(1, 9),
    st.integers(1, 60),
)
def test_suffix_and_lcp_arrays_match_brute_force(pattern, repeats, limit):
    text = pattern * repeats
    data = np.frombuffer(text, np.uint8)
    suffix_array, rank = build_suffix_array(data)
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    assert rank[suffix_array].tolist() == list(range(len(text)))
    suffixes = [text[start : start + limit] for start in suffix_array]
    expected_lcp = [len(commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)]
    assert build_lcp_array(data, suffix_array, rank, limit).tolist() == expected_lcp


@settings(deadline=None)
@given(
    st.lists(
        st.lists(
            st.sets(
                st.tuples(SMALL_BYTE_ALPHABET, SMALL_BYTE_ALPHABET).map(bytes),
                min_size=1,
            )
        )
    )
)
def test_merge_slices_finds_equal_strings_within_each_group(groups):
    rows = [
        (group_id, slice_id, string)
        for group_id, slices in enumerate(groups)
        for slice_id, strings in enumerate(slices)
        for string in sorted(strings)
    ]
    group_ids, slice_ids = (
        np.array([row[column] for row in rows], int) for column in (0, 1)
    )
    actual = merge_slices(
        np.array([row[2] for row in rows], "S2"), group_ids, slice_ids
    )
    keys = [(row[0], row[2]) for row in rows]
    assert actual.tolist() == [keys.index(key) for key in keys]


def test_removes_50_byte_repeats_and_keeps_49_byte_repeats(spark):
    shared = generate_text("shared", 40)[:50]
    rows = [
        (2, f"<{shared}>"),
        (1, f"[{shared}]"),
        (3, f"({shared[:49]})"),
        (4, shared[:25]),
    ]
    rows += [(5, shared[25:]), (6, shared + shared)]
    expected = [(2, "<>"), *rows[1:5]]
    assert_documents_equal(drop_repeated_passages(documents(spark, rows)), expected)


@pytest.mark.parametrize(("partitions", "shard_bytes"), [("1", 1 << 22), ("4", 6000)])
def test_duplicates_edits_repeated_lines_and_edge_cases_match_reference(
    spark, partitions, shard_bytes
):
    shared = generate_text("common", 30)
    repeated_line = generate_text("refrain", 15) + "\n"
    texts = [
        generate_text(n % 25, 70) + (shared + generate_text(n, 9) if n % 3 else "é" * n)
        for n in range(90)
    ]
    texts += [
        texts[0].replace("a", "A", 5),
        repeated_line * 4,
        repeated_line * 7,
        "z" * 70,
        "\0" * 60,
    ]
    ids = random.Random(1).sample(range(-50, 500), len(texts))
    rows = [
        *zip(ids, texts),
        *make_edge_case_documents(),
        (None, shared),
        (2**62, generate_text("no id", 80)),
    ]
    with configured(spark, {"spark.sql.shuffle.partitions": partitions}):
        assert_matches_reference(spark, rows, shard_bytes=shard_bytes)


@pytest.mark.parametrize("width", [1, 7, 12])
def test_dense_repeats_over_binary_alphabet_match_reference(spark, width):
    rng = random.Random(width)
    texts = ("".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(80))
    rows = [(rng.randrange(60), text) for text in texts]
    assert_matches_reference(spark, rows, width, shard_bytes=10_000)


def test_removal_preserves_valid_utf8_and_blank_documents(spark):
    shared = generate_text("shared", 20)
    rows = [(1, f"é{shared}é"), (2, f"ũ{shared}è"), (3, None), (4, ""), (None, shared)]
    assert_documents_equal(
        drop_repeated_passages(documents(spark, rows)), [rows[0], (2, "ũè"), *rows[2:]]
    )


def test_handles_empty_input(spark):
    assert_documents_equal(drop_repeated_passages(documents(spark, [])), [])


def test_repeated_bytes_query_matches_reference_and_scans_once(spark, sample_dir):
    rows = read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    result_df = queries.repeated_bytes(spark, sample_dir)
    assert Counter(map(tuple, result_df.collect())) == Counter(
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in reference_repeated_passages(rows)
    )
    assert get_executed_plan(result_df).count("FileScan") == 1
