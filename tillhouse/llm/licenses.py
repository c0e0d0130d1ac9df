"""License notice detection in pure Spark SQL, using a positional index of rare words.

The first pass over the corpus computes the inverse document frequency (IDF) of every template word.
Each template is indexed by enough of its rarest words that a passage containing none of them
cannot reach the minimum score. In the second pass, each indexed word in a document yields a
candidate start position for a template. Candidates are verified by intersecting the template's
other postings with the document at their relative positions and by checking its key phrases.

A text can only match if it contains every word of some template's key phrases. The first pass
materializes only those texts, so the others are never re-tokenized or lowercased in full.

The index is only as large as the templates and is embedded in the query plan, so no text is
shuffled.
"""

import json
import math
import re
import string
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.documents import lower_ascii, evaluate_once, text_or_empty
from tillhouse.llm.license_notices import TEMPLATES, LicenseTemplate
from tillhouse.scratch import materialize

MIN_SCORE = 0.8
SLACK_WORDS = 3

# List ASCII characters explicitly: the JVM uses a lookup table for them but tests ranges one by one.
_WORD_PATTERN = f"[{string.ascii_letters}{string.digits}\x80-\U0010ffff]+"
# The template index and start position are packed into one integer, which Spark can deduplicate
# in linear time. The bias allows a negative start when a notice is missing its first words.
_TEMPLATE_STRIDE = 1 << 32
_START_BIAS = 1 << 30

_TEMPLATE_ENTRIES_DDL = """array<struct<
    label: string, slack: int, min_score: double, key_phrases: array<string>,
    postings: array<struct<word: string, offset: int, weight: double>>>>"""


def find_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_score: float = MIN_SCORE,
    slack_words: int = SLACK_WORDS,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and all license ``matches`` for each row.

    Matches are sorted by template and position. Each has a ``template`` index, a ``label``, a
    zero-based ``start`` word offset and a ``score``: the IDF-weighted fraction of template words
    found within ``slack_words`` of their expected position.

    Words are runs of ASCII letters, digits and non-ASCII characters; only A to Z are lowercased.
    Null or empty texts have no words and no matches. Rows are matched individually, regardless
    of their id.
    """
    if not templates or not all(
        _tokenize_text(template.text) for template in templates
    ):
        raise ValueError("there must be templates, and each needs a word")
    key_phrase_words = [
        _tokenize_text(" ".join(_get_key_phrases(template))) for template in templates
    ]
    vocabulary = sorted(
        {word for t in templates for word in _tokenize_text(t.text)}.union(
            *key_phrase_words
        )
    )
    prefiltered_df = materialize(
        _prefilter_documents(docs, vocabulary, key_phrase_words), "license-words"
    )
    idf = _compute_idf(prefiltered_df, vocabulary)
    entries = [
        _build_template_entry(template, idf, min_score, slack_words)
        for template in templates
    ]
    words = _tokenize_column(lower_ascii(text_or_empty()))
    return (
        prefiltered_df.select("doc_id", "n_words", evaluate_once(words.alias("words")))
        .select(
            "*", evaluate_once(_find_candidate_alignments(entries).alias("alignments"))
        )
        .select(
            "doc_id", "n_words", evaluate_once(_find_matches(entries).alias("found"))
        )
        .select(
            "doc_id",
            F.col("n_words").cast("long"),
            _deduplicate_matches().alias("matches"),
        )
    )


def _tokenize_text(text: str) -> list[str]:
    return re.findall(_WORD_PATTERN, text.encode().lower().decode())


def _tokenize_column(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)


def _get_key_phrases(template: LicenseTemplate) -> tuple[str, ...]:
    return template.key_phrases or (template.text,)


def _typed_literal(value: object, schema: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), schema)


def _prefilter_documents(
    docs: DataFrame, vocabulary: list[str], key_phrase_words: list[list[str]]
) -> DataFrame:
    """Return ``doc_id``, ``text``, ``n_words`` and the vocabulary words ``present`` in each row.

    ``text`` is set to null unless it contains every word of some list in ``key_phrase_words``.
    """
    # ``lower`` is cheap but also lowercases non-ASCII letters, so use it only to find candidates.
    vocabulary_lower = [F.lower(F.lit(word)) for word in vocabulary]
    candidates = F.array_distinct(
        F.filter("words", lambda word: F.lower(word).isin(vocabulary_lower))
    )
    normalized = F.array_distinct(F.transform(candidates, lower_ascii))
    present = F.filter(normalized, lambda word: word.isin(vocabulary))
    may_match = F.exists(
        _typed_literal(key_phrase_words, "array<array<string>>"),
        lambda required: F.forall(
            required, lambda word: F.array_contains("present", word)
        ),
    )
    return (
        docs.select(
            "doc_id",
            "text",
            evaluate_once(_tokenize_column(text_or_empty()).alias("words")),
        )
        .select(
            "doc_id",
            "text",
            evaluate_once(F.size("words").alias("n_words"), present.alias("present")),
        )
        .withColumn("text", F.when(may_match, F.col("text")))
    )


def _compute_idf(prefiltered_df: DataFrame, vocabulary: list[str]) -> dict[str, float]:
    # Append an empty-string sentinel to every document; its frequency is the document count.
    words_df = prefiltered_df.select(
        F.explode(F.array_append("present", "")).alias("word")
    )
    doc_freq = defaultdict(int, words_df.groupBy("word").count().collect())
    return {
        word: 1 + math.log((1 + doc_freq[""]) / (1 + doc_freq[word]))
        for word in vocabulary
    }


def _build_template_entry(
    template: LicenseTemplate, idf: Mapping[str, float], min_score: float, slack: int
) -> dict:
    words = _tokenize_text(template.text)
    total_idf = sum(idf[word] for word in words)
    return {
        "label": template.label,
        "slack": slack if template.key_phrases else 0,
        "min_score": min_score if template.key_phrases else 1.0,
        "key_phrases": [
            f" {' '.join(_tokenize_text(phrase))} "
            for phrase in _get_key_phrases(template)
        ],
        "postings": [
            {"word": word, "offset": offset, "weight": idf[word] / total_idf}
            for offset, word in enumerate(words)
        ],
    }


def _build_rare_word_index(entries: Sequence[dict]) -> dict[str, list[int]]:
    """Map each rare word to deltas that turn its position into packed (template, start) values."""
    index = defaultdict(list)
    for template_idx, entry in enumerate(entries):
        weight_budget = 1 - entry["min_score"] + 1e-6
        for posting in sorted(
            entry["postings"], key=lambda posting: -posting["weight"]
        ):
            if weight_budget >= 0:
                index[posting["word"]].append(
                    template_idx * _TEMPLATE_STRIDE + _START_BIAS - posting["offset"]
                )
            weight_budget -= posting["weight"]
    return index


def _find_candidate_alignments(entries: Sequence[dict]) -> Column:
    """Look up ``words`` in the index and return sorted, distinct (template, start) candidates."""
    index = _build_rare_word_index(entries)
    postings = _typed_literal(index, "map<string, array<long>>")
    words = F.col("words")
    positions = F.array_compact(
        F.transform(words, lambda word, pos: F.when(word.isin(*index), pos))
    )
    candidates = F.transform(
        positions,
        lambda pos: F.transform(postings[words[pos]], lambda delta: delta + pos),
    )
    return F.sort_array(F.array_distinct(F.flatten(candidates)))


def _slice_words(first: Column, last: Column) -> Column:
    start = F.greatest(first, F.lit(0))
    return F.slice("words", start + 1, F.greatest(last - start + 1, F.lit(0)))


def _find_matches(entries: Sequence[dict]) -> Column:
    """Return matches for ``alignments`` that reach the minimum score and have all key phrases."""
    templates = _typed_literal(entries, _TEMPLATE_ENTRIES_DDL)

    def verify_alignment(alignment: Column) -> Column:
        template_idx = F.floor(alignment / _TEMPLATE_STRIDE).cast("int")
        start = (alignment % _TEMPLATE_STRIDE - _START_BIAS).cast("int")
        entry = templates[template_idx]
        min_start = start - entry["slack"]
        max_start = start + entry["slack"]

        def add_matched_weight(acc: Column, posting: Column) -> Column:
            nearby_words = _slice_words(
                min_start + posting["offset"], max_start + posting["offset"]
            )
            return acc + posting["weight"] * F.array_contains(
                nearby_words, posting["word"]
            ).cast("int")

        score = F.round(
            F.aggregate(entry["postings"], F.lit(0.0), add_matched_weight), 6
        )
        passage_words = _slice_words(
            min_start, max_start + F.size(entry["postings"]) - 1
        )
        passage = F.concat_ws(" ", F.lit(""), passage_words, F.lit(""))
        has_key_phrases = F.forall(
            entry["key_phrases"], lambda phrase: passage.contains(phrase)
        )
        match = F.struct(
            template_idx.alias("template"),
            entry["label"].alias("label"),
            F.greatest(start, F.lit(0)).cast("long").alias("start"),
            score.alias("score"),
            entry["slack"].alias("slack"),
        )
        return F.when(has_key_phrases & (score >= entry["min_score"]), match)

    return F.array_compact(F.transform("alignments", verify_alignment))


def _deduplicate_matches() -> Column:
    """Deduplicate ``found``, keeping the first when a fuzzy match has several nearby starts."""

    def is_distinct_match(match: Column, idx: Column) -> Column:
        previous = F.get("found", idx - 1)
        is_near = match["start"] - previous["start"] <= 2 * match["slack"]
        return (idx == 0) | (match["template"] != previous["template"]) | ~is_near

    return F.transform(
        F.filter("found", is_distinct_match), lambda match: match.dropFields("slack")
    )
