"""Detect gaps in the transaction id sequence."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.model import KEY
from tillhouse.operators.cleanse import is_valid
from tillhouse.operators.running import choose_block_bits, with_prefix_max
from tillhouse.scratch import materialize


def _highest_id(bitmap: str) -> Column:
    """Return the highest id set in ``bitmap`` for the current word, or null if no bit is set."""
    return F.expr(
        f"CASE WHEN ({bitmap}) != 0 THEN word * 64 + (length(bin({bitmap})) - 1) END"
    )


def _pack_id_bitmaps(observed_ids: DataFrame) -> DataFrame:
    """Pack ids into ``seen`` and ``present`` bitmaps, with one row per 64-bit ``word``."""
    return (
        observed_ids.filter(F.col(KEY).isNotNull())
        .withColumn("bit", F.expr(f"shiftleft(1L, int({KEY} & 63))"))
        .groupBy(F.shiftright(KEY, 6).alias("word"))
        .agg(
            F.expr("bit_or(if(accepted, bit, 0L)) AS present"),
            F.expr("bit_or(bit) AS seen"),
        )
        .withColumn("last_present", _highest_id("present"))
    )


def id_gaps(observed_ids: DataFrame) -> DataFrame:
    """Return each maximal range of missing ids between present ids, with its rejected id count.

    ``observed_ids`` has an id and an ``accepted`` flag. An id is present if any of its rows was
    accepted, and rejected if it was seen but never accepted.

    Ids are packed into 64-bit words before the shuffle. Rejected ids, and present ids that may end
    a gap, are then grouped by the nearest present id below them, which identifies the gap. Missing
    ids are never enumerated, so the cost is independent of gap length.
    """
    bitmaps = materialize(_pack_id_bitmaps(observed_ids), "id-words")
    present_id = F.expr(
        "CASE WHEN getbit(present, bit_no) = 1 THEN word * 64 + bit_no END"
    )
    previous_id = F.coalesce(
        _highest_id("present & ~shiftleft(-1L, bit_no)"), "last_present_before"
    )
    gap_markers = (
        with_prefix_max(
            bitmaps, [], "word", "last_present", choose_block_bits(bitmaps, "word")
        )
        .withColumn("bit_no", F.expr("explode(sequence(0, 63))"))
        .filter("getbit(seen & ~(present & shiftleft(present, 1)), bit_no) = 1")
        .select(present_id.alias("present_id"), previous_id.alias("below"))
    )
    return (
        gap_markers.groupBy("below")
        .agg(
            F.max("present_id").alias("above"),
            F.expr("count_if(present_id IS NULL) AS rejected_ids"),
        )
        .filter("try_add(below, 1) < above")
        .selectExpr(
            "below + 1 AS first_missing_id",
            "above - 1 AS last_missing_id",
            "try_subtract(above - 1, below) AS missing_count",
            "rejected_ids",
        )
    )


def find_missing_transactions(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Return the ``id_gaps`` that remain after merging valid ``bronze`` rows into ``silver``."""
    bronze_ids = bronze.select(KEY, is_valid().alias("accepted"))
    return id_gaps(bronze_ids.union(silver.selectExpr(KEY, "true AS accepted")))
