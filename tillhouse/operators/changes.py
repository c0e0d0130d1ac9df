"""Read-only transformations that compute how merging a Bronze backlog would change Silver."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.model import ARRIVAL_ORDER, BATCH, CHANGE_TYPE, KEY, UPDATE, VERSION
from tillhouse.operators.cleanse import map_columns, select_merge_columns, valid_rows
from tillhouse.operators.merge import (
    label_changes,
    keep_last_per_key,
    prefilter_by_keys,
)
from tillhouse.operators.sketches import count_rows_and_find_hot_keys


def get_latest_values(
    bronze: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str] = (KEY,),
    hot_keys: Sequence[int] | None = None,
) -> DataFrame:
    """Return the id, ``columns`` and arrival order of the latest valid row per ``keys``.

    ``columns`` uses Silver names. If ``hot_keys`` is given, rows are partitioned by id rather than
    by all ``keys``, so downstream joins and windows on the id need no extra shuffle.
    """
    df = map_columns(valid_rows(select_merge_columns(bronze))).select(
        KEY, *columns, *ARRIVAL_ORDER
    )
    if hot_keys is None:
        return keep_last_per_key(df, keys)
    if hot_keys:
        # Deduplicate hot keys first, or repartitioning would send all rows of each to one task.
        is_hot_key = F.col(KEY).isin(*hot_keys)
        df = df.filter(~is_hot_key).unionByName(
            keep_last_per_key(df.filter(is_hot_key), keys)
        )
    return keep_last_per_key(df.repartition(KEY), keys)


def _with_old_amount(
    latest: DataFrame,
    bronze: DataFrame,
    silver: DataFrame,
    step: str | None = None,
    bronze_row_count: int | None = None,
    extra_columns: Sequence[Column] = (),
) -> DataFrame:
    amounts = silver.selectExpr(KEY, "amount AS old_amount")
    existing = prefilter_by_keys(amounts, bronze, row_count=bronze_row_count).select(
        "*", *extra_columns
    )
    return label_changes(
        latest.withColumnRenamed("amount", "new_amount"), existing, step=step
    )


def preview_merge(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Label each incoming transaction as an insert or update, with its old and new amounts."""
    labelled = _with_old_amount(get_latest_values(bronze, ["amount"]), bronze, silver)
    return labelled.select(KEY, CHANGE_TYPE, "old_amount", "new_amount")


def build_change_feed(
    bronze: DataFrame, silver: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Return the old amount, new amount and superseding batch for each transaction and batch.

    Windows hold one row per batch of an id, so they stay small even for hot keys.
    If ``silver`` contains duplicate ids, each duplicate adds no-op change rows.
    """
    bronze_row_count, hot_keys = count_rows_and_find_hot_keys(bronze, KEY)
    latest = get_latest_values(bronze, ["amount", *carry], [KEY, BATCH], hot_keys)
    # Apply the window before the join to reuse the existing sort order.
    history_window = Window.partitionBy(KEY).orderBy(BATCH)
    with_history = latest.select(
        "*",
        F.lag("amount").over(history_window).alias("_amount_before"),
        F.lead(BATCH).over(history_window).alias("_next_batch"),
    )
    key_window = Window.partitionBy(KEY).orderBy(KEY)
    duplicate_markers = [
        F.lag(KEY).over(key_window).alias("_copy_before"),
        F.lead(KEY).over(key_window).alias("_copy_after"),
    ]
    return _with_old_amount(
        with_history, bronze, silver, BATCH, bronze_row_count, duplicate_markers
    ).select(
        KEY,
        BATCH,
        CHANGE_TYPE,
        F.expr(
            "nvl2(_copy_before, new_amount, nvl(_amount_before, old_amount)) AS old_amount"
        ),
        "new_amount",
        "file_name",
        F.expr(f"nvl2(_copy_after, {BATCH}, _next_batch) AS replaced_in_batch"),
        *carry,
    )


def column_diff(
    old: DataFrame, new: DataFrame, columns: Sequence[str], key: str = KEY
) -> DataFrame:
    """Count unchanged, changed, cleared and filled values per column, for keys in both inputs."""
    metrics_sql = ", ".join(
        f"""named_struct(
            'column_name', '{name}',
            'unchanged', count_if(old.{name} <=> new.{name}),
            'changed', count_if(old.{name} != new.{name}),
            'cleared', count_if(old.{name} IS NOT NULL AND new.{name} IS NULL),
            'filled', count_if(old.{name} IS NULL AND new.{name} IS NOT NULL))"""
        for name in columns
    )
    return (
        old.alias("old")
        .join(new.alias("new"), key)
        .selectExpr(f"inline(array({metrics_sql}))")
    )


def find_corrections(snapshot: DataFrame, change_sets: DataFrame) -> DataFrame:
    """Return old and new amounts and event times for ``snapshot`` rows updated by ``change_sets``.

    ``backdated`` flags a correction that was applied despite having an earlier event time.
    """
    updates = change_sets.filter(F.col(CHANGE_TYPE) == UPDATE).selectExpr(
        KEY,
        "amount AS new_amount",
        "transaction_time AS new_time",
        "file_name",
        VERSION,
    )
    old_values = snapshot.selectExpr(
        KEY, "amount AS old_amount", "transaction_time AS old_time"
    )
    return old_values.join(keep_last_per_key(updates, order=[VERSION]), KEY).selectExpr(
        KEY,
        "old_amount",
        "new_amount",
        "old_time",
        "new_time",
        "(new_time < old_time) IS TRUE AS backdated",
        "file_name",
    )
