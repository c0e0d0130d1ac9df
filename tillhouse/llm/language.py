"""Language identification using unigram models over a fixed vocabulary of word pieces.

Each language has its own probability for every piece, and a text's probability is the sum over all
its segmentations (Kudo, "Subword Regularization", 2018). Pieces do not span words, so that sum
factorizes over words, and each distinct word in a batch is scored only once. Training runs
expectation maximization (EM) over the same sums and never modifies the vocabulary.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import byte_lengths, concat_bytes, slice_by_size
from tillhouse.llm.documents import text_or_empty, with_struct_fields
from tillhouse.llm.segmentation import Lattice, PieceTrie, build_piece_trie
from tillhouse.llm.vocabulary import Pieces
from tillhouse.scratch import materialize
from tillhouse.session import register_pickle_by_value

register_pickle_by_value(__name__)

UNDETERMINED = "und"
DOCS_PER_LANGUAGE = 2_000
# With 50,000 pieces, this caps the model size at 100 MB.
MAX_LANGUAGES = 500

_LETTER_PATTERN = r"\p{L}"
_TRIM_CHARS = string.punctuation + string.digits
# Probability mass spread uniformly, so that no piece has zero probability in any language.
_SMOOTHING = 0.01
_TEXT_BYTES_PER_STEP = 16 << 20
_CELLS_PER_LATTICE = 1 << 19


@dataclass(frozen=True)
class LanguageModel:
    """Unigram model whose ``log_probs`` has one row per piece and one column per language."""

    languages: tuple[str, ...]
    trie: PieceTrie
    log_probs: np.ndarray


def train_language_model(
    labelled_df: DataFrame,
    pieces: Pieces,
    docs_per_language: int = DOCS_PER_LANGUAGE,
    num_iterations: int = 3,
) -> LanguageModel:
    """Train a language identification model on the ``text`` and ``lang`` columns.

    Rows with a null language or no letters are ignored, and duplicates count once. Languages with
    more than ``docs_per_language`` texts are downsampled by hash to about that many whole texts.
    """
    valid_df = labelled_df.select(
        F.col("lang").cast("string").alias("lang"),
        F.make_valid_utf8("text").alias("text"),
    ).filter(F.col("lang").isNotNull() & F.col("text").rlike(_LETTER_PATTERN))
    doc_counts_df = valid_df.groupBy("lang").agg(F.count_distinct(F.xxhash64("text")))
    doc_counts = dict(sorted(doc_counts_df.take(MAX_LANGUAGES + 1)))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")

    trie = build_piece_trie(pieces)
    log_probs = np.full(
        (len(pieces), len(doc_counts)), -np.log(len(pieces)), np.float32
    )
    model = LanguageModel(tuple(doc_counts), trie, log_probs)
    if not doc_counts:
        return model
    language_id = (F.array_position(F.lit(list(doc_counts)), F.col("lang")) - 1).cast(
        "int"
    )
    sample_df = (
        valid_df.select(language_id.alias("language"), "text")
        .withColumn("size", F.lit(list(doc_counts.values()))[F.col("language")])
        .filter(F.pmod(F.xxhash64("text"), F.col("size")) < docs_per_language)
        .drop("size")
        .distinct()
    )
    partial_counts_df = sample_df.mapInArrow(
        _count_words, "language int, word string, count long"
    )
    word_counts_df = materialize(
        partial_counts_df.groupBy("language", "word").agg(F.sum("count").alias("n")),
        "words",
    )
    for _ in range(num_iterations):
        model = _run_em_step(model, word_counts_df)
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add each document's most likely language as ``lang_pred``, along with its ``score``.

    The score is the posterior probability under a uniform prior; ties are broken by language name.
    Texts that are null or contain no letters get ``und`` with a score of 0, as do all texts if the
    model has no languages. Predictions use the full ``text`` and no other column.
    """

    @F.arrow_udf("lang_pred string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        row_slices = slice_by_size(byte_lengths(texts), _TEXT_BYTES_PER_STEP)
        return pa.concat_arrays(
            [_predict_languages(model, texts[rows]) for rows in row_slices]
        )

    fallback = F.struct(
        F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
    )
    text = F.make_valid_utf8(text_or_empty())
    return with_struct_fields(
        docs, predict_language(text) if model.languages else fallback
    )


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the lowercased words, trimmed of digits and punctuation, and their row indices."""
    word_lists = pc.utf8_split_whitespace(pc.utf8_lower(texts))
    words = pc.ascii_trim(word_lists.flatten(), _TRIM_CHARS)
    is_word = pc.not_equal(words, "")
    return (
        words.filter(is_word),
        pc.list_parent_indices(word_lists).filter(is_word).to_numpy(),
    )


def _build_lattices(
    model: LanguageModel, words: pa.Array
) -> Iterator[tuple[slice, Lattice]]:
    """Yield size-bounded lattices over ``words``, each with the slice of words it covers.

    Each word is prefixed with a space, as it would be in running text.
    """
    prefixed = pc.binary_replace_slice(words, 0, 0, " ")
    lengths = byte_lengths(prefixed)
    for word_slice in slice_by_size(
        lengths, _CELLS_PER_LATTICE // len(model.languages)
    ):
        yield word_slice, Lattice(
            model.trie, concat_bytes(prefixed[word_slice]), lengths[word_slice]
        )


def _predict_languages(model: LanguageModel, texts: pa.Array) -> pa.StructArray:
    words, row_indices = _split_words(texts)
    encoded = words.dictionary_encode()
    word_order = np.argsort(encoded.indices.to_numpy())
    word_ids = encoded.indices.to_numpy()[word_order]
    row_indices = row_indices[word_order]
    log_likelihoods = np.zeros((len(model.languages), len(texts)))
    for word_slice, lattice in _build_lattices(model, encoded.dictionary):
        occurrences = slice(
            *np.searchsorted(word_ids, np.int32([word_slice.start, word_slice.stop]))
        )
        for doc_scores, word_scores in zip(
            log_likelihoods, lattice.log_likelihoods(model.log_probs).T
        ):
            doc_scores += np.bincount(
                row_indices[occurrences],
                word_scores[word_ids[occurrences] - word_slice.start],
                len(texts),
            )

    has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN)
    lang_pred = pa.array(model.languages).take(log_likelihoods.argmax(axis=0))
    score = np.round(
        1 / np.exp(log_likelihoods - log_likelihoods.max(axis=0)).sum(axis=0), 6
    )
    fields = pc.if_else(has_letter, lang_pred, UNDETERMINED), pc.if_else(
        has_letter, score, 0.0
    )
    return pa.StructArray.from_arrays(fields, ["lang_pred", "score"])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, row_indices = _split_words(batch["text"])
        occurrences = pa.table(
            {"language": batch["language"].take(row_indices), "word": words}
        )
        counts = occurrences.group_by(
            occurrences.column_names, use_threads=False
        ).aggregate([([], "count_all")])
        yield from counts.rename_columns({"count_all": "count"}).to_batches()


def _run_em_step(model: LanguageModel, word_counts_df: DataFrame) -> LanguageModel:
    """Run one EM iteration and return a model re-estimated from the expected piece counts."""
    expected_counts_table = (
        word_counts_df.mapInArrow(
            partial(_compute_expected_piece_counts, model),
            "language int, piece long, uses double",
        )
        .groupBy("piece", "language")
        .agg(F.sum("uses"))
        .toArrow()
    )
    piece_ids, language_ids, expected_counts = (
        column.to_numpy() for column in expected_counts_table.columns
    )
    counts = np.zeros(model.log_probs.shape)
    counts[piece_ids, language_ids] = expected_counts
    probs = counts / counts.sum(axis=0).clip(min=1)
    log_probs = np.log((1 - _SMOOTHING) * probs + _SMOOTHING / len(counts))
    return LanguageModel(model.languages, model.trie, log_probs.astype(np.float32))


def _compute_expected_piece_counts(
    model: LanguageModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    expected_counts = np.zeros(model.log_probs.shape)
    for batch in batches:
        for language_idx in batch["language"].unique().to_pylist():
            words = batch.filter(pc.equal(batch["language"], language_idx))
            log_probs = model.log_probs[:, language_idx].copy()
            word_counts = words["n"].to_numpy()
            for word_slice, lattice in _build_lattices(model, words["word"]):
                expected_counts[:, language_idx] += lattice.expected_counts(
                    log_probs, word_counts[word_slice]
                )
    piece_idx, language_idx = np.nonzero(expected_counts)
    yield pa.record_batch(
        {
            "language": language_idx.astype(np.int32),
            "piece": piece_idx,
            "uses": expected_counts[piece_idx, language_idx],
        }
    )
