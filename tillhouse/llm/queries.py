"""Predefined queries that take ``(spark, data_dir)`` and each apply one operator to a whole corpus.

=================== ==========================================
``documents``       doc_id, text, lang, source, n_chars
``benchmark``       item_id, text
``pages``           page_id, url, html
=================== ==========================================

Queries that tokenize use the default vocabulary in ``$TOKENIZER_DIR``.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.decontamination import contamination_report
from tillhouse.llm.language import identify_languages, train_language_model
from tillhouse.llm.license_notices import BASE_PHRASES
from tillhouse.llm.licenses import find_licenses
from tillhouse.llm.packing import pack_documents
from tillhouse.llm.passages import find_repeated_passages
from tillhouse.llm.quality import quality_report
from tillhouse.llm.simhash import find_near_duplicate_groups
from tillhouse.llm.vocabulary import read_pieces
from tillhouse.llm.warc_reader import read_archives
from tillhouse.llm.warc_writer import PAGE_ID, REFERS_TO_PAGE_ID, write_archives
from tillhouse.scratch import scratch_folder
from tillhouse.sources.export import read_table

DOCUMENTS = "documents"
BENCHMARK = "benchmark"
PAGES = "pages"


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document, or each chunk of a very long one, a position in a training sequence."""
    return pack_documents(read_table(spark, data_dir, DOCUMENTS), read_pieces()).drop(
        "text_hash"
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base phrase positions, detected licences and highest match score."""

    def format_labels(matches_col: str) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(f"{matches_col}.label")), ",")

    base_matches = F.filter(
        "matches", lambda match: match["template"] < len(BASE_PHRASES)
    )
    licenses = find_licenses(read_table(spark, data_dir, DOCUMENTS)).withColumn(
        "base", base_matches
    )
    return licenses.select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").alias("first_word"),
        F.array_max("base.start").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("matches").alias("labels"),
        F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the ``held_out`` third from model training."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 3
    docs = read_table(spark, data_dir, DOCUMENTS)
    model = train_language_model(docs.filter(fold != 1), read_pieces())
    predictions = identify_languages(docs.select("doc_id", "text"), model)
    return predictions.select(
        "doc_id", fold.eqNullSafe(1).alias("held_out"), "lang_pred", "score"
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, DOCUMENTS))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes in each document that duplicate an earlier one, and hash the remainder."""
    return find_repeated_passages(read_table(spark, data_dir, DOCUMENTS)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept_bytes")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word statistics and its fixed-threshold and outlier test results."""
    return quality_report(read_table(spark, data_dir, DOCUMENTS)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "distance",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, then read back each page's record metadata."""
    archive_dir = f"{scratch_folder(spark, 'warc')}/archives"
    write_archives(read_table(spark, data_dir, PAGES), archive_dir, datetime.now(UTC))
    headers = F.col("headers")
    content_length = F.col("http_headers")["content-length"].cast("long")
    payload_bytes = F.when(F.col("record_type") == "revisit", content_length)
    return read_archives(spark, archive_dir).select(
        headers[PAGE_ID.lower()].cast("long").alias("page_id"),
        payload_bytes.otherwise(F.length("payload")).alias("payload_bytes"),
        F.substring_index(headers["warc-payload-digest"], ":", -1).alias(
            "payload_digest"
        ),
        "record_type",
        headers[REFERS_TO_PAGE_ID.lower()].cast("long").alias("refers_to"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, verbatim or slightly edited."""
    return contamination_report(
        *(read_table(spark, data_dir, t) for t in (DOCUMENTS, BENCHMARK))
    )
