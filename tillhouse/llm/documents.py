"""Column and join helpers for document DataFrames with arbitrary extra columns."""

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.names import named
from tillhouse.operators.skew import broadcast_if_small

# A hash table of this many keys takes about 100 MB.
_MAX_BROADCAST_KEYS = 1_000_000


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase the ASCII letters in ``text``, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def document_key(*extra_columns: str) -> Column:
    """Build a compact, non-null join key that distinguishes texts with the same ``doc_id``.

    Keys sort by id, nulls last. Any ``extra_columns`` are appended to the key.
    """
    doc_id = F.col("doc_id").cast("long")
    return F.struct(
        doc_id.isNull().alias("lacks_id"),
        doc_id.alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
        *extra_columns,
    )


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def columns_except(df: DataFrame, excluded: Iterable[str]) -> list[str]:
    """Return the column names of ``df`` that are not in ``excluded`` (case-insensitive)."""
    excluded_lower = {name.lower() for name in excluded}
    return [name for name in df.columns if name.lower() not in excluded_lower]


def evaluate_once(*columns: Column | str) -> Column:
    """Wrap named ``columns`` so that a ``select`` evaluates each only once per row.

    The optimizer may inline a plain projection into every downstream use, even into the body of a
    lambda that runs per word. A generator acts as an optimization barrier.
    """
    return F.inline(F.array(F.struct(*columns)))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of ``struct_col`` to ``df``, replacing any columns with the same names."""
    expanded = F.inline(F.array(struct_col))
    return df.select(
        *map(named, columns_except(df, df.select(expanded).columns)), expanded
    )


def anti_join_keys(docs: DataFrame, key: Column, excluded_keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``key`` is not in ``excluded_keys``.

    ``excluded_keys`` must have a single column and should be cheap to count.
    """
    key_name = unique_column_name(docs, "unwanted")
    keys_df = broadcast_if_small(
        excluded_keys.toDF(key_name), excluded_keys.count(), _MAX_BROADCAST_KEYS
    )
    return docs.join(keys_df, key == F.col(key_name), "left_anti")
