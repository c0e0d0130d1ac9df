"""Helpers for building and checking small test corpora. All texts are synthetic."""

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Document = tuple[int | None, str | None]

_SYLLABLES = "ba ke di mo lu na re si to vu an el or ix um pra sto gle".split()

# Names that collide with the operators' intermediate columns, and one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "Shard",
    "place",
    "unwanted",
    "words",
    "kept",
    "spans",
    "_salt",
    "a.b c",
)


def generate_text(seed: object, n_words: int, syllables: list[str] = _SYLLABLES) -> str:
    """Generate sentences of synthetic words, deterministically for a given ``seed``."""
    rng = random.Random(str(seed))
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ". ", ".\n"], [30, 3, 1])[0] for word in words
    ).strip()


def table(spark: SparkSession, rows: Iterable[tuple], ddl: str) -> DataFrame:
    """Build a DataFrame from ``rows`` and a DDL schema, coalesced to three partitions."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    data = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    return spark.createDataFrame(data).coalesce(3)


def documents(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Build a DataFrame of ids and texts, plus the columns in ``CONFLICTING_COLUMN_NAMES``."""
    docs = table(spark, rows, "doc_id long, text string")
    return docs.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES})


def make_edge_case_documents(first_id: int = 9000) -> list[Document]:
    """Return documents with nulls, blank and very long texts, a duplicate row and a reused id."""
    texts = [
        None,
        "",
        " \t\n",
        "x",
        "É İ 😀K",
        generate_text("long", 30_000),
        "z" * 20_000,
    ]
    duplicate_row = (first_id + 50, generate_text("twice", 80))
    same_id_rows = [
        (first_id + 60, generate_text(seed, 80)) for seed in ("one", "other")
    ]
    null_id_rows = [(None, generate_text("no id", 80)), (None, None)]
    return [
        *enumerate(texts, first_id),
        duplicate_row,
        duplicate_row,
        *same_id_rows,
        *null_id_rows,
    ]


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each distinct tuple of ``columns`` (all columns by default)."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))


def assert_documents_equal(result_df: DataFrame, expected: Iterable[Document]) -> None:
    """Assert that ``result_df`` has exactly the expected documents, with all columns preserved."""
    assert result_df.columns == ["doc_id", "text", *CONFLICTING_COLUMN_NAMES]
    assert collect_row_counts(result_df) == Counter(
        (*row, *CONFLICTING_COLUMN_NAMES) for row in expected
    )


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
