"""Tests for language identification: lattice sums against brute force, and held-out accuracy."""

import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import (
    assert_documents_equal,
    collect_row_counts,
    documents,
    make_edge_case_documents,
    generate_text,
    table,
)
from tillhouse.llm import queries
from tillhouse.llm.language import identify_languages, train_language_model
from tillhouse.llm.segmentation import Lattice, build_piece_trie
from tillhouse.sources.export import read_table

TOY_PIECES = [bytes([byte]) for byte in range(256)] + [
    b"ab",
    b"ba",
    b"aa",
    b"aba",
    b"bbab",
]

# Three synthetic languages.
SYLLABLES = {
    "aa": "ka ki ku na ni to mo shi".split(),
    "bb": "sch ung ein ber ich ach tz".split(),
    "cc": "пра ов ни ка сто ый".split(),
}


def enumerate_segmentations(word):
    if not word:
        yield []
    for piece_id, piece in enumerate(TOY_PIECES):
        if word.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(word[len(piece) :])
            )


def make_labelled_df(spark, rows):
    return table(spark, rows, "lang string, text string")


@settings(deadline=None, max_examples=40)
@given(
    st.lists(
        st.text("ab", min_size=1, max_size=8).map(str.encode), min_size=1, max_size=5
    )
)
def test_lattice_sums_over_all_segmentations(words):
    probs = np.random.default_rng(0).uniform(0.01, 0.3, (len(TOY_PIECES), 2))
    data = np.frombuffer(b"".join(words), np.uint8)
    lengths = np.array(list(map(len, words)))
    lattice = Lattice(build_piece_trie(TOY_PIECES), data, lengths)
    likelihoods = [
        sum(
            probs[piece_ids].prod(axis=0) for piece_ids in enumerate_segmentations(word)
        )
        for word in words
    ]
    assert lattice.log_likelihoods(np.log(probs)) == pytest.approx(np.log(likelihoods))

    expected_counts = np.zeros(len(TOY_PIECES))
    for count, (word, likelihood) in enumerate(zip(words, likelihoods), 1):
        for piece_ids in enumerate_segmentations(word):
            np.add.at(
                expected_counts,
                piece_ids,
                count * probs[piece_ids, 0].prod() / likelihood[0],
            )
    word_counts = np.arange(1, len(words) + 1)
    assert lattice.expected_counts(np.log(probs[:, 0]), word_counts) == pytest.approx(
        expected_counts
    )


def test_classifies_unseen_mixed_language_and_edge_case_texts(spark, pieces):
    training_rows = [
        (lang, generate_text(n, 80, SYLLABLES[lang]))
        for lang in SYLLABLES
        for n in range(30)
    ]
    training_rows += [(None, "no label"), ("dd", None), ("ee", "123")]
    model = train_language_model(
        make_labelled_df(spark, training_rows), pieces, docs_per_language=15
    )
    assert model.languages == ("aa", "bb", "cc")

    cases = [
        (lang, generate_text("new", 4, syllables).upper())
        for lang, syllables in SYLLABLES.items()
    ]
    cases += [
        (
            "bb",
            f"{generate_text(1, 3000, SYLLABLES['aa'])} {generate_text(2, 9000, SYLLABLES['bb'])}",
        )
    ]
    cases += [("und", text) for text in (None, "", " 12 !? 😀")]
    rows = [
        *((n, text) for n, (_, text) in enumerate(cases)),
        *make_edge_case_documents(),
    ]
    predictions_df = identify_languages(
        documents(spark, rows).withColumn("SCORE", F.lit("old")), model
    )
    assert_documents_equal(predictions_df.drop("lang_pred", "score"), rows)
    predictions = predictions_df.orderBy(F.asc_nulls_last("doc_id")).collect()
    assert [row.lang_pred for row in predictions[: len(cases)]] == [
        lang for lang, _ in cases
    ]
    assert all(
        1 / 3 <= r.score <= 1 if r.lang_pred != "und" else r.score == 0
        for r in predictions
    )


def test_handles_empty_input(spark, pieces):
    model = train_language_model(make_labelled_df(spark, []), pieces)
    predictions_df = identify_languages(documents(spark, [(1, "words")]), model)
    assert collect_row_counts(predictions_df, "lang_pred", "score") == Counter(
        [("und", 0.0)]
    )
    assert identify_languages(documents(spark, []), model).isEmpty()


def test_held_out_accuracy_on_sample(spark, sample_dir):
    labels = dict(
        read_table(spark, sample_dir, "documents").select("doc_id", "lang").collect()
    )
    predictions = queries.predicted_languages(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in labels
    }
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.95
    )
