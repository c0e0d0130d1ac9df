"""Broadcast and salted joins that keep partitions balanced when join keys are skewed."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.session import get_shuffle_partitions

Aggregate = Callable[[Column | str], Column]

# With a few numeric columns per row, the hash table takes a few hundred megabytes.
MAX_BROADCAST_ROWS = 4_000_000

_SALT = "_salt"
_MIN_SALTS = 32


def broadcast_if_small(
    df: DataFrame, row_count: int, limit: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Add a broadcast hint to ``df`` if its known ``row_count`` is at most ``limit``."""
    return F.broadcast(df) if row_count <= limit else df


def _with_salt(df: DataFrame, salt_by: str) -> DataFrame:
    # Use a hash rather than a random salt so that partitioning is deterministic on task retries.
    num_salts = max(_MIN_SALTS, get_shuffle_partitions(df.sparkSession))
    return df.withColumn(_SALT, F.pmod(F.xxhash64(salt_by), num_salts))


def with_group_totals(
    df: DataFrame,
    group_keys: Sequence[str],
    salt_by: str,
    aggregates: Mapping[str, tuple[Aggregate, Column | str]],
) -> DataFrame:
    """Add group-level ``aggregates`` to each row, salting to spread each group across tasks.

    Each entry is ``(aggregate, value)``, where the aggregate can merge its own partial results
    (sum, min or max). ``salt_by`` is a column that varies within a group. Rows with a null key
    belong to no group and get nulls.
    """
    salted_df = _with_salt(df, salt_by)
    partial_totals = salted_df.groupBy(*group_keys, _SALT).agg(
        *(
            aggregate(value).alias(name)
            for name, (aggregate, value) in aggregates.items()
        )
    )
    group_window = Window.partitionBy(*group_keys)
    total_columns = {
        name: aggregate(name).over(group_window)
        for name, (aggregate, _) in aggregates.items()
    }
    return salted_df.join(
        partial_totals.withColumns(total_columns), [*group_keys, _SALT], "left"
    ).drop(_SALT)


def join_salted(
    df: DataFrame, lookup_df: DataFrame, join_key: str, salt_by: str
) -> DataFrame:
    """Left-join ``df`` to ``lookup_df``, salting ``join_key`` to spread hot keys across tasks.

    Each lookup row is replicated only for the salt values that occur with its key in ``df``.
    """
    salted_df = _with_salt(df, salt_by)
    replicated_df = (
        salted_df.select(join_key, _SALT).distinct().join(lookup_df, join_key)
    )
    return salted_df.join(replicated_df, [join_key, _SALT], "left").drop(_SALT)


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    salt_by: str,
    limit: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Left-join ``df`` to ``lookup_df``, which must be unique on ``join_key`` and cheap to count.

    Uses a broadcast join for lookup tables of up to ``limit`` rows and a salted join otherwise.
    """
    if lookup_df.count() <= limit:
        return df.join(F.broadcast(lookup_df), join_key, "left")
    return join_salted(df, lookup_df, join_key, salt_by)
