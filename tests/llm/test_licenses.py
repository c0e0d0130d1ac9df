"""Tests for license detection: base phrases against a reference search, and reworded notices."""

import math
import re
from collections import Counter

from tests.llm.corpus import (
    collect_row_counts,
    documents,
    get_executed_plan,
    make_edge_case_documents,
    generate_text,
)
from tillhouse.llm import queries
from tillhouse.llm.license_notices import LicenseTemplate
from tillhouse.llm.licenses import find_licenses
from tillhouse.sources.export import read_table

PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2"}
PHRASES["cc by nc"] = "cc-by-nc"
BASE_COLUMNS = ("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels")


def reference_license_search(doc_id, text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
    matches = [
        (start, label)
        for phrase, label in PHRASES.items()
        for start, word in enumerate(words)
        if phrase.startswith(word)
        and words[start:][: len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    first = min(starts, default=None)
    last = max(starts, default=None)
    return doc_id, len(words), len(matches), first, last, ",".join(labels)


def test_base_phrases_match_reference_on_sample_and_edge_cases(
    spark, sample_dir, tmp_path
):
    texts = [
        "CC BY-NC",
        "by nc cc by",
        "cc_by_nc cc/by\nNC. Apache License, Version 2.0",
        "nc",
    ]
    texts += ["under the MIT licenseé", "under the MİT license", "cc by nc " * 3000]
    texts += [
        "under the the mit license",
        generate_text(1, 20_000) + " Under the MIT License",
    ]
    rows = [*enumerate(texts, -100), *make_edge_case_documents()]
    rows += (
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = queries.license_labels(spark, str(tmp_path))
    result_rows = result_df.collect()
    assert Counter(row[: len(BASE_COLUMNS)] for row in result_rows) == Counter(
        reference_license_search(*r) for r in rows
    )
    for row in result_rows:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0.8 <= row.score <= 1 if row.labels else row.score == 0
    assert any("gpl-3" in row.labels for row in result_rows)
    assert not re.search("Exchange|Python|Arrow", get_executed_plan(result_df))


def test_splits_words_only_on_ascii_separators(spark):
    # Synthetic texts: every ASCII character, and some non-ASCII, between two words of a phrase.
    chars = [*map(chr, range(0x101)), *"İ K퟿￿\U00010000\U0010ffff"]
    rows = [(n, f"CC{char}BY-NC") for n, char in enumerate(chars)]
    counts_df = find_licenses(documents(spark, rows)).selectExpr(
        "doc_id", "n_words", "size(matches)"
    )
    assert collect_row_counts(counts_df) == Counter(
        reference_license_search(*row)[:3] for row in rows
    )


def test_only_candidate_texts_are_rescanned(spark, tmp_path):
    candidates = [(1, "Under the MIT License"), (2, "NC by CC")]
    rows = [*candidates, (3, "under the license"), *make_edge_case_documents()]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = queries.license_labels(spark, str(tmp_path))

    rescanned_df = spark.read.parquet(*result_df.inputFiles()).filter(
        "text IS NOT NULL"
    )
    assert collect_row_counts(rescanned_df, "doc_id", "text") == Counter(candidates)
    assert collect_row_counts(result_df, *BASE_COLUMNS) == Counter(
        reference_license_search(*row) for row in rows
    )


def test_idf_includes_non_candidates_and_folds_only_ascii_case(spark):
    # Synthetic texts; the Kelvin sign looks like K and lowercases to k.
    texts = [
        "Öl key",
        "öl key",
        "Key KEY key",
        "KEY rare",
        "\N{KELVIN SIGN}ey",
        "ÖL",
        "",
        None,
    ]
    template = LicenseTemplate("oil", "Öl key rare", ("Öl key",))
    result_df = find_licenses(
        documents(spark, enumerate(texts)), [template], min_score=0.5
    )

    oil_idf, key_idf, rare_idf = (
        1 + math.log((1 + len(texts)) / (1 + doc_freq)) for doc_freq in (2, 4, 1)
    )
    scores = collect_row_counts(
        result_df.selectExpr("doc_id", "explode(matches.score)")
    )
    assert scores == {
        (0, round((oil_idf + key_idf) / (oil_idf + key_idf + rare_idf), 6)): 1
    }


def test_key_phrase_can_contain_words_missing_from_template(spark):
    docs = documents(spark, [(1, "now free to use"), (2, "free to use")])
    result_df = find_licenses(
        docs, [LicenseTemplate("own", "free to use", ("Now free",))]
    )
    assert collect_row_counts(result_df.filter("size(matches) > 0"), "doc_id") == {
        (1,): 1
    }


def test_reworded_notices_match_only_with_key_phrases(spark):
    bsd = (
        "Redistribution and use {}in source and binary forms, with or without modification, are "
        "{}permitted provided that the following conditions are met"
    )
    texts = [
        "Hello there. " + bsd.format("", ""),
        bsd.format("of Widget ", ""),
        bsd.format("", "").removeprefix("Redistribution"),
        bsd.format("", "not "),
        "Source and binary forms are permitted",
        " ".join(sorted(bsd.format("", "").split())),
        "See the GNU Lesser General Public License, version 3.",
    ]
    result_rows = (
        find_licenses(documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    )
    assert [
        [(match.label, match.start) for match in row.matches] for row in result_rows
    ] == [
        [("bsd", 2)],
        [("bsd", 0)],
        [("bsd", 0)],
        [],
        [],
        [],
        [("lgpl-3", 2)],
    ]
    assert result_rows[0].matches[0].score == 1 > result_rows[2].matches[0].score


def test_custom_template_matches_can_overlap(spark):
    result_df = find_licenses(
        documents(spark, [(1, "la la la")]), [LicenseTemplate("song", "La, la")]
    )
    assert [match.start for match in result_df.first().matches] == [0, 1]


def test_handles_empty_input(spark):
    assert not collect_row_counts(find_licenses(documents(spark, [])), "doc_id")
