"""Distributed running aggregates (prefix scans) for groups too large for a single task.

A plain window sorts an entire group on one executor. This module instead buckets rows into blocks
by the high bits of an integer position. Each block is scanned independently and combined with a
recursive prefix scan of the block totals. With ``block_bits=(18, 18)`` and 54-bit positions, no
window partition exceeds 2**18 rows, regardless of how the positions are distributed.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.measures import null_to_zero
from tillhouse.operators.skew import Aggregate

_WINDOW_BITS = 18


def choose_block_bits(df: DataFrame, position_column: str) -> tuple[int, ...]:
    """Return the shortest ``block_bits`` that limits window partitions to about 2**18 rows."""
    min_position, max_position = df.agg(
        F.min(position_column), F.max(position_column)
    ).first()
    range_bits = (
        0 if min_position is None else (max_position - min_position).bit_length()
    )
    levels = max(1, math.ceil(range_bits / _WINDOW_BITS))
    return (math.ceil(range_bits / levels),) * (levels - 1)


def with_prefix_sums(
    df: DataFrame,
    group_keys: Sequence[str],
    position_column: str,
    columns: Sequence[str],
    block_bits: Sequence[int],
) -> DataFrame:
    """Add ``<column>_before``, the exclusive prefix sum within each group (0 for the first row).

    ``group_keys`` and ``position_column`` must be non-null and together uniquely identify a row.
    """
    summed_df = _scan(df, group_keys, position_column, columns, block_bits, F.sum, _add)
    return summed_df.withColumns(
        {f"{name}_before": null_to_zero(f"{name}_before") for name in columns}
    )


def with_prefix_max(
    df: DataFrame,
    group_keys: Sequence[str],
    position_column: str,
    column: str,
    block_bits: Sequence[int],
) -> DataFrame:
    """Add the exclusive prefix maximum, or null if there is none. See ``with_prefix_sums``."""
    return _scan(
        df, group_keys, position_column, [column], block_bits, F.max, F.greatest
    )


def _add(left: str, right: str) -> Column:
    return null_to_zero(left) + null_to_zero(right)


def _scan(
    df: DataFrame,
    group_keys: Sequence[str],
    position_column: str,
    columns: Sequence[str],
    block_bits: Sequence[int],
    aggregate: Aggregate,
    combine: Callable[[str, str], Column],
) -> DataFrame:
    if not block_bits:
        window = Window.partitionBy(*group_keys).orderBy(position_column)
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return df.withColumns(
            {f"{n}_before": aggregate(n).over(preceding_window) for n in columns}
        )

    block_column = f"{position_column}_block"
    df = df.withColumn(block_column, F.shiftright(position_column, block_bits[0]))
    block_totals = df.groupBy(*group_keys, block_column).agg(
        *(aggregate(name).alias(name) for name in columns)
    )
    block_prefixes = _scan(
        block_totals,
        group_keys,
        block_column,
        columns,
        block_bits[1:],
        aggregate,
        combine,
    ).select(
        *group_keys,
        block_column,
        *(F.col(f"{name}_before").alias(f"{name}_carried") for name in columns),
    )
    return (
        _scan(
            df,
            [*group_keys, block_column],
            position_column,
            columns,
            (),
            aggregate,
            combine,
        )
        .join(block_prefixes, [*group_keys, block_column])
        .withColumns(
            {f"{n}_before": combine(f"{n}_before", f"{n}_carried") for n in columns}
        )
        .drop(block_column, *(f"{name}_carried" for name in columns))
    )
