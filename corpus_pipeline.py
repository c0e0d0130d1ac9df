"""Pipeline that turns raw documents into a packing plan for training sequences.

Each stage takes ``(spark, docs, sf_dir)``: the output of the previous stage, and the directory
containing the ``documents`` and ``benchmark`` Parquet tables. All but the last stage preserve the
columns of ``documents``. Every stage handles nulls, duplicate rows and empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.decontamination import drop_contaminated
from tillhouse.llm.packing import pack_documents
from tillhouse.llm.passages import drop_repeated_passages
from tillhouse.llm.quality import drop_low_quality
from tillhouse.llm.queries import BENCHMARK, DOCUMENTS
from tillhouse.llm.simhash import drop_near_duplicates
from tillhouse.llm.vocabulary import read_pieces
from tillhouse.scratch import materialize
from tillhouse.sources.export import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and outliers within their peer group."""
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest id per group."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also occur in a document with a lower id; drop documents left empty.

    ``n_chars`` is recomputed; it is null for a null text.
    """
    deduplicated_df = drop_repeated_passages(docs, min_bytes=50)
    return deduplicated_df.withColumn("n_chars", F.length("text").cast("long"))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every row that contains a benchmark item; null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, BENCHMARK))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every row's tokens to training sequences; a null text is one end-of-text token."""
    return pack_documents(docs, read_pieces())


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to ``documents``, materializing each result in the checkpoint directory."""
    docs = read_table(spark, sf_dir, DOCUMENTS)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
