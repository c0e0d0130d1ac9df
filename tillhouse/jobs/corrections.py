"""Upserts into Silver from outside the regular Bronze stream."""

from pyspark.sql import DataFrame

from tillhouse.model import KEY
from tillhouse.operators.cleanse import (
    select_merge_columns,
    nullify_empty_text,
    to_silver,
    valid_rows,
)
from tillhouse.operators.merge import label_changes, keep_last_per_key
from tillhouse.operators.rescue import repaired_prices
from tillhouse.scratch import materialize
from tillhouse.sources.versions import Commit, Version, VersionedTable

_FEED_ORDER = ("file_name", "line_no")


def upsert_rows(
    silver: VersionedTable, source_df: DataFrame, operation: str
) -> Version:
    """Upsert ``source_df``, which must have one row per key, as a new version of ``silver``."""
    changes_df = label_changes(silver.aligned(source_df), silver.read().select(KEY))
    return silver.apply(changes_df, Commit(operation))


def merge_untyped_feed(silver: VersionedTable, raw_df: DataFrame) -> Version:
    """Cast, validate, deduplicate and upsert string records, ordered by file name and line number.

    Casting runs first so that ``7``, ``007`` and ``7.0`` resolve to the same key. If the feed has
    both the old and new name for a column, nulls in the new column fall back to the old one.
    """
    raw_df = nullify_empty_text(raw_df, leave=_FEED_ORDER)
    typed_df = to_silver(raw_df, silver.clock(), keep=["line_no"], fall_back=True)
    latest_df = keep_last_per_key(valid_rows(typed_df, "amount"), order=_FEED_ORDER)
    return upsert_rows(silver, latest_df.drop("line_no"), "merge feed")


def replay_repaired_prices(
    silver: VersionedTable, merged_bronze_df: DataFrame
) -> DataFrame:
    """Upsert rows whose rescued price can be repaired and return them with their previous amounts.

    ``merged_bronze_df`` must contain only batches already merged into ``silver``. Otherwise,
    merging an older row later would overwrite the repair.
    """
    repaired_df = materialize(repaired_prices(merged_bronze_df), "repaired-prices")
    previous_df = silver.read().selectExpr(KEY, "amount AS previous_amount")
    upsert_rows(
        silver,
        to_silver(select_merge_columns(repaired_df), silver.clock()),
        "repair prices",
    )
    return (
        silver.aligned(repaired_df)
        .join(previous_df, KEY, "left")
        .selectExpr(
            KEY, "file_name", "raw_price", "price AS repaired_amount", "previous_amount"
        )
    )
