"""Cluster tables by key and compact their pending changes."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import functions as F

from tillhouse.model import FROM_KEY
from tillhouse.session import configured
from tillhouse.sources.versions import CLUSTER, MIN_KEY, Commit, VersionedTable

# With no downstream join, Spark would otherwise split a bucket across tasks, each writing a file.
_FORCE_BUCKETED_SCAN_CONF = {
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false"
}


def cluster_by_key(
    table: VersionedTable, target_bytes: int, min_files: int = 1
) -> None:
    """Compact a table's change sets into a snapshot with one sorted key range per file.

    Lookups can then skip most files using Parquet min/max statistics. Range boundaries follow the
    actual key distribution, so file sizes stay near ``target_bytes`` even with skewed keys.

    Bucketed tables get one file per bucket per range, without a shuffle, and unchanged ranges are
    not rewritten. Other tables are fully sorted into at least ``min_files`` files.
    """
    if table.buckets:
        _rewrite_changed_ranges(table, target_bytes * table.buckets.count)
    else:
        num_files = max(min_files, table.footprint().files_needed(target_bytes))
        clustered_df = (
            table.read()
            .repartitionByRange(num_files, table.key)
            .sortWithinPartitions(table.key)
        )
        table.replace(clustered_df, Commit(CLUSTER))


def _rewrite_changed_ranges(table: VersionedTable, target_range_bytes: int) -> None:
    existing_ranges = table.key_ranges()
    range_starts = sorted({MIN_KEY, *existing_ranges})
    changes_df = table.changes(table.pending_changes())
    changed_starts = {
        start
        for (start,) in changes_df.selectExpr(_range_start_sql(table.key, range_starts))
        .distinct()
        .collect()
    }
    unchanged_ranges = {
        start: folder
        for start, folder in existing_ranges.items()
        if start not in changed_starts
    }
    rewrite_df = table.read(skipped_ranges=set(unchanged_ranges.values()))

    # Merge adjacent changed ranges, then split them into evenly sized ranges.
    boundaries = {
        start
        for prev, start in pairwise(range_starts)
        if start in unchanged_ranges or prev in unchanged_ranges
    }
    rewrite_footprint = table.storage.footprint(
        set(table.folders()) - set(unchanged_ranges.values())
    )
    if (num_ranges := rewrite_footprint.files_needed(target_range_bytes)) > 1:
        percentiles = [i / num_ranges for i in range(1, num_ranges)]
        boundaries.update(
            rewrite_df.agg(F.percentile_approx(table.key, percentiles)).first()[0] or ()
        )
    range_start_col = F.expr(
        _range_start_sql(table.key, sorted({MIN_KEY, *boundaries}))
    )
    with configured(table.spark, _FORCE_BUCKETED_SCAN_CONF):
        table.rewrite_ranges(
            rewrite_df.withColumn(FROM_KEY, range_start_col), unchanged_ranges
        )


def _range_start_sql(key: str, range_starts: Sequence[int]) -> str:
    """Build SQL that binary-searches sorted ``range_starts`` for the largest value <= ``key``."""
    if len(range_starts) == 1:
        return f"{range_starts[0]}L"
    lower = range_starts[: len(range_starts) // 2]
    upper = range_starts[len(range_starts) // 2 :]
    return f"if({key} < {upper[0]}L, {_range_start_sql(key, lower)}, {_range_start_sql(key, upper)})"
