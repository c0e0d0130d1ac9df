"""Test text statistics against plain Python, and robust estimates using NumPy and injected outliers."""

import re
from collections import Counter

import numpy as np
import pytest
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
from tillhouse.llm.quality import drop_low_quality, quality_report
from tillhouse.llm.robust import chi_square_cutoff, fit_estimates
from tillhouse.sources.export import read_table

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_statistics(text):
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text or "")
    lines = [line for line in (text or "").split("\n") if word_pattern.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + k
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for k in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def make_ungrouped_documents(spark, rows):
    null_string = F.lit(None).cast("string")
    return documents(spark, rows).withColumns(
        {"lang": null_string, "source": null_string}
    )


def test_chi_square_cutoffs_match_published_values():
    actual = [chi_square_cutoff(*case) for case in ((0.05, 1), (0.025, 5), (0.5, 6))]
    assert actual == pytest.approx([3.841, 12.833, 5.348], abs=1e-3)


def test_robust_estimate_fits_nearest_half_with_40_percent_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[1, 0.8, 0], [0.8, 1, 0.3], [0, 0.3, 2]])
    inliers = rng.multivariate_normal([1, 2, 3], covariance, 1800)
    vectors = np.vstack([inliers, rng.normal([9, -7, 3], 2, (1200, 3))])
    rows = [("mixed", vector) for vector in vectors.tolist()] + [("tiny", [0.0] * 3)]
    points_df = table(spark, rows, "group string, vector array<double>")
    ((_, estimate),) = fit_estimates(points_df, [0.01] * 3, min_points=10).collect()

    precision = np.reshape(estimate.precision, (3, 3))
    deviations = vectors - estimate.centre
    support_indices = np.argsort(
        np.einsum("ni,ij,nj->n", deviations, precision, deviations)
    )[:1501]
    assert support_indices.max() < len(inliers)
    assert estimate.centre == pytest.approx(
        vectors[support_indices].mean(axis=0), abs=0.02
    )
    # 2.457 is the consistency factor for using the central half of a 3D normal distribution.
    assert np.linalg.inv(precision) == pytest.approx(
        2.457 * np.cov(vectors[support_indices].T), abs=0.06
    )
    assert estimate.log_determinant == pytest.approx(-np.linalg.slogdet(precision)[1])


def test_documents_are_scored_within_their_group(spark):
    def generate_symbol_heavy_text(seed):
        return generate_text(seed, 150).replace(" ", " | ")

    rows = [(n, generate_text(n, 60 + 20 * n), "xx", "news") for n in range(50)]
    rows += [(n, generate_symbol_heavy_text(n), "xx", None) for n in range(50, 75)]
    rows += [
        (80, generate_text("long", 30_000), "xx", "news"),
        (81, generate_text(81, 99), "xx", "small"),
    ]
    rows += [(82, generate_symbol_heavy_text(82), None, "news")]
    outliers = [
        (n, generate_symbol_heavy_text("copied"), "xx", "news") for n in range(100, 200)
    ]
    outliers += [
        (200, generate_text(200, 150).upper(), "xx", "news"),
        (201, generate_symbol_heavy_text(1), "xx", "small"),
    ]
    docs_df = table(
        spark, rows + outliers, "doc_id long, text string, lang string, source string"
    )
    report = {row.doc_id: row for row in quality_report(docs_df).collect()}
    assert not any(row.base_failed for row in report.values())
    assert {doc_id for doc_id, row in report.items() if not row.kept} == {
        row[0] for row in outliers
    }
    assert [doc_id for doc_id, row in report.items() if row.distance is None] == [82]


def test_statistics_and_fixed_thresholds_handle_edge_cases(spark):
    unique_words = [f"w{n}" for n in range(50)]
    texts = [
        " ".join(unique_words),
        " ".join(unique_words[1:]),
        "a a a a",
        "a b c a b c",
        "a b",
    ]
    texts += [
        " ".join(unique_words + unique_words[:n_repeated]) for n_repeated in (16, 17)
    ]
    texts += ["x\n \n \nx\r\nx\n#*$%&|<>!\u00a0😀\x0by", "ab c d a bc d"]
    rows = [*enumerate(texts), *make_edge_case_documents()]
    docs_df = make_ungrouped_documents(spark, rows)
    expected = Counter((doc_id, *reference_statistics(text)) for doc_id, text in rows)
    assert (
        collect_row_counts(quality_report(docs_df), "doc_id", *BASE_COLUMNS) == expected
    )
    passing_rows = [row for row in rows if not reference_statistics(row[1])[-1]]
    assert_documents_equal(
        drop_low_quality(docs_df).drop("lang", "source"), passing_rows
    )


def test_handles_empty_input(spark):
    assert drop_low_quality(make_ungrouped_documents(spark, [])).isEmpty()


def test_quality_verdicts_query_matches_sample_labels(spark, sample_dir):
    report = {
        row.doc_id: row for row in queries.quality_verdicts(spark, sample_dir).collect()
    }
    for doc in read_table(spark, sample_dir, "documents").collect():
        assert tuple(
            report[doc.doc_id][name] for name in BASE_COLUMNS
        ) == reference_statistics(doc.text)
    labels = read_table(spark, sample_dir, "labels").collect()
    labeled_results = [(report[row.doc_id], row.quality) for row in labels]
    assert all(
        row.kept for row, is_good in labeled_results if is_good and not row.base_failed
    )
    assert np.mean([row.kept for row, is_good in labeled_results if not is_good]) < 0.05
