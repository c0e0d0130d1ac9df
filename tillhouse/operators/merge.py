"""Deduplication and upserts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.names import named, quoted
from tillhouse.model import (
    ARRIVAL_ORDER,
    CHANGE_TYPE,
    DELETE,
    INSERT,
    KEY,
    UPDATE,
    VERSION,
)
from tillhouse.operators.skew import MAX_BROADCAST_ROWS, Aggregate
from tillhouse.session import get_shuffle_partitions


def _deduplicate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Aggregate,
    *extra_aggs: Column,
) -> DataFrame:
    # Unlike a ranking window, an aggregate is partially computed before the shuffle, so even a hot
    # key shuffles only one row per task. The remaining columns break ties deterministically.
    tiebreakers = [name for name in rows.columns if name not in (*keys, *order)]
    candidate = F.struct(
        *(quoted(name) for name in (*order, *tiebreakers) if name not in keys)
    )
    deduplicated = rows.groupBy(*keys).agg(
        agg_func(candidate).alias("_picked_row"), *extra_aggs
    )
    return deduplicated.selectExpr(
        *(
            quoted(name) if name in keys else f"_picked_row.{quoted(name)}"
            for name in rows.columns
        ),
        *deduplicated.columns[len(keys) + 1 :],
    )


def keep_last_per_key(
    rows: DataFrame,
    keys: Sequence[str] = (KEY,),
    order: Sequence[str] = ARRIVAL_ORDER,
    count_dropped_as: str | None = None,
) -> DataFrame:
    """Keep the last row per key by ``order``, optionally counting the dropped duplicates."""
    extra_aggs = (
        [(F.count("*") - 1).alias(count_dropped_as)] if count_dropped_as else []
    )
    return _deduplicate_by_key(rows, keys, order, F.max, *extra_aggs)


def keep_first_per_key(
    rows: DataFrame, keys: Sequence[str] = (KEY,), order: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Keep the first row per key by ``order``."""
    return _deduplicate_by_key(rows, keys, order, F.min)


def upsert(
    target: DataFrame, source: DataFrame, key: str = KEY, evolve: bool = False
) -> DataFrame:
    """Upsert ``source`` into ``target``, replacing rows that match on ``key`` and adding the rest.

    A source row overwrites every column, even with nulls. ``source`` must have one row per key.
    Source-only columns are added if ``evolve`` is set (schema evolution) and dropped otherwise.
    """
    # Keys compress so well that Spark's size estimates would broadcast them or coalesce the join
    # into a few tasks. An explicit partition count preserves the join's parallelism.
    repartitioned = target.repartition(get_shuffle_partitions(target.sparkSession), key)
    source_keys = source.select(key, F.lit(True).alias("_replaced")).hint("merge")
    # Use a left join and filter, since an anti join would be pushed below the repartition.
    unmatched = (
        repartitioned.join(source_keys, key, "left")
        .filter("_replaced IS NULL")
        .drop("_replaced")
    )
    merged = unmatched.unionByName(source, allowMissingColumns=True)
    return merged if evolve else merged.select(*map(named, target.columns))


def label_changes(
    incoming: DataFrame, existing: DataFrame, key: str = KEY, step: str | None = None
) -> DataFrame:
    """Add ``change_type`` to ``incoming``: update if the key is in ``existing``, otherwise insert.

    The other columns of ``existing`` are included. With ``step``, rows are merged in the order of
    that column, one per key and step, so a key seen in an earlier step is also an update.
    """
    is_update = F.col("_key_is_stored").isNotNull()
    if step:
        is_update |= F.col(step) > F.min(step).over(Window.partitionBy(key))
    # Compressed keys look small enough to broadcast, but the existing table grows without bound.
    flagged = existing.selectExpr("*", "true AS _key_is_stored").hint("merge")
    return (
        incoming.join(flagged, key, "left")
        .withColumn(CHANGE_TYPE, F.when(is_update, UPDATE).otherwise(INSERT))
        .drop("_key_is_stored")
    )


def prefilter_by_keys(
    existing: DataFrame,
    incoming: DataFrame,
    key: str = KEY,
    row_count: int | None = None,
) -> DataFrame:
    """Prefilter an unbucketed table to the keys in ``incoming`` to shrink a downstream join.

    Uses a broadcast semi join, or returns ``existing`` unfiltered if ``incoming`` is too large to
    broadcast. Triggers a count of ``incoming`` unless ``row_count`` is given.
    """
    if (incoming.count() if row_count is None else row_count) > MAX_BROADCAST_ROWS:
        return existing
    return existing.join(F.broadcast(incoming.select(key)), key, "left_semi")


def drop_superseded_rows(
    rows: DataFrame,
    changes: DataFrame,
    key: str,
    replacements_per_bucket: int | None = None,
) -> DataFrame:
    """Drop tombstones and ``rows`` superseded by a later update or delete in ``changes``.

    Pass ``replacements_per_bucket`` if both inputs are bucketed. A shuffled hash join is then used
    if a bucket's changed keys fit in memory, and a sort-merge join otherwise.
    """
    replacements = changes.filter(f"{CHANGE_TYPE} != '{INSERT}'")
    later_versions = replacements.select(key, VERSION).toDF(
        "_later_key", "_later_version"
    )
    # Bucketed keys are never null, and a null-safe comparison would not use the buckets.
    equality_op = "<=>" if replacements_per_bucket is None else "="
    if replacements_per_bucket is not None:
        fits_in_memory = replacements_per_bucket <= MAX_BROADCAST_ROWS
        later_versions = later_versions.hint(
            "shuffle_hash" if fits_in_memory else "merge"
        )
    is_superseded = (
        f"{key} {equality_op} _later_key AND coalesce({VERSION}, -1) < _later_version"
    )
    live_rows = rows.filter(f"{CHANGE_TYPE} IS DISTINCT FROM '{DELETE}'")
    return live_rows.join(later_versions, F.expr(is_superseded), "left_anti")


def drop_seen_rows(rows: DataFrame, seen: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop ``rows`` whose ``keys`` already appear in ``seen``, using null-safe equality."""
    join_condition = " AND ".join(
        f"new.{quoted(name)} <=> seen.{quoted(name)}" for name in keys
    )
    return rows.alias("new").join(
        seen.alias("seen"), F.expr(join_condition), "left_anti"
    )
