"""Filter out documents that are too short, too repetitive, or outliers for their language and source.

Two fixed thresholds are applied first. Each document that passes gets a feature vector of ratios,
and is also rejected if that vector lies far from the robust centre of its peer group (see
``robust``). Symbol-heavy text can therefore pass in a code source but fail in a news source.
Everything runs in Spark SQL.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.documents import (
    document_key,
    evaluate_once,
    text_or_empty,
    anti_join_keys,
)
from tillhouse.llm.robust import (
    chi_square_cutoff,
    fit_estimates,
    squared_mahalanobis_distance,
    join_estimates,
)
from tillhouse.scratch import materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_CHAR_COUNT_PATTERNS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_non_letters": r"[^\p{L}\p{M}\x20\x09-\x0D]",
}
STATISTICS = (
    "n_words",
    "word_chars",
    *_CHAR_COUNT_PATTERNS,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)

# Maps each variance-stabilized ratio to its minimum standard deviation, which allows for normal
# variation in clean prose even when the peer group has none. Length is deliberately not a feature:
# long documents are not lower quality.
_FEATURES = {
    "ln(word_chars / n_words)": 0.07,
    "sqrt(n_symbols / n_words)": 0.06,
    "sqrt(n_capitals / word_chars)": 0.08,
    "sqrt(n_non_letters / word_chars)": 0.1,
    "sqrt(n_dup_lines / n_lines)": 0.2,
    "sqrt(n_repeat_words / n_words)": 0.2,
}

# Sorting makes equal word trigrams adjacent. The hash comes first because it is fastest to compare.
_SORTED_WINDOWS_SQL = """
    sort_array(transform(
      slice(words, 3, size(words)),
      (third, at) -> named_struct(
        'hash', xxhash64(words[at], words[at + 1], third),
        'words', array(words[at], words[at + 1], third),
        'at', at)))
"""
_REPEATED_WORDS_SQL = """
    size(array_distinct(flatten(transform(
      filter(windows, (this, i) ->
        this.hash <=> get(windows, i - 1).hash AND this.words = windows[i - 1].words
        OR this.hash <=> get(windows, i + 1).hash AND this.words = windows[i + 1].words),
      this -> array(this.at, this.at + 1, this.at + 2)))))
"""


@dataclass(frozen=True)
class QualityRules:
    """Fixed thresholds and outlier detection settings for the quality filter.

    A source with fewer than ``min_peers`` distinct documents in a language is compared with the
    whole language; if that is also too small, only the fixed thresholds apply. ``false_alarm_rate``
    is the outlier test's false positive rate on normally distributed features.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_peers: int = 20
    false_alarm_rate: float = 1e-7


def quality_report(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return ``doc_id``, the ``STATISTICS``, ``base_failed``, ``distance`` and ``kept`` per row.

    Words are split on ASCII whitespace. ``n_lines`` counts non-blank lines, ``n_dup_lines`` those
    that duplicate an earlier line, and ``n_repeat_words`` the words in repeated trigrams. The
    Mahalanobis ``distance`` is null if the document fails a fixed threshold or has too few peers.

    Null text has no words and fails. A null ``lang`` or ``source`` is a regular grouping value.
    Duplicates all get the same result, but count only once when fitting the estimates.
    """
    results = _evaluate_quality(docs, rules)
    return results.select("key.doc_id", *STATISTICS, "base_failed", "distance", "kept")


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of ``docs`` that ``quality_report`` marks as ``kept``."""
    return anti_join_keys(
        docs,
        _quality_join_key(),
        _evaluate_quality(docs, rules).filter("NOT kept").select("key"),
    )


def _quality_join_key() -> Column:
    return document_key("lang", "source")


def _compute_statistics(docs: DataFrame) -> DataFrame:
    text = text_or_empty()
    parsed_cols = evaluate_once(
        _quality_join_key().alias("key"),
        F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)).alias(
            "lines"
        ),
        *(
            F.regexp_count(text, F.lit(pattern)).alias(name)
            for name, pattern in _CHAR_COUNT_PATTERNS.items()
        ),
    )
    count_cols = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.expr(
            f"transform(array({_SORTED_WINDOWS_SQL}), windows -> {_REPEATED_WORDS_SQL})[0]"
        ),
    }
    stats = docs.select(parsed_cols).withColumns(count_cols)
    return stats.select("key", *(F.col(name).cast("long") for name in STATISTICS))


def _evaluate_quality(docs: DataFrame, rules: QualityRules) -> DataFrame:
    n_words = F.col("n_words")
    n_repeats = F.col("n_repeat_words")
    base_failed = (n_words < max(1, rules.min_words)) | (
        100 * n_repeats > rules.max_repeat_percent * n_words
    )
    lang, source = (F.col(f"key.{name}").cast("string") for name in ("lang", "source"))
    features = materialize(_compute_statistics(docs), "text-statistics").withColumns(
        {
            "base_failed": base_failed,
            "vector": F.when(~base_failed, F.array(*map(F.expr, _FEATURES))),
            "peers": F.to_json(F.array(lang, source)),
            "language": F.to_json(F.array(lang)),
        }
    )
    points = features.filter("NOT base_failed").select(
        F.explode(F.array("peers", "language")).alias("group"), "vector"
    )
    estimates = fit_estimates(
        points.distinct(), list(_FEATURES.values()), rules.min_peers
    )
    for group_col in ("peers", "language"):
        features = join_estimates(
            features, estimates.toDF(group_col, f"of_{group_col}"), "key"
        )
    cutoff = chi_square_cutoff(rules.false_alarm_rate, len(_FEATURES)) ** 0.5
    is_outlier = F.coalesce(F.col("distance") > cutoff, F.lit(False))
    return (
        features.withColumn("estimate", F.coalesce("of_peers", "of_language"))
        .withColumn(
            "distance", F.round(F.sqrt(squared_mahalanobis_distance(len(_FEATURES))), 4)
        )
        .withColumn("kept", ~F.col("base_failed") & ~is_outlier)
    )
