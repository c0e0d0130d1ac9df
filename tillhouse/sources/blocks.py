"""Read text file blocks on the executors from a DataFrame with one row per block."""

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, StructField, StructType

from tillhouse.sources import file_tasks

BLOCK_KEY = ["landed_as", "block_start"]


def repartition_deterministically(
    blocks_df: DataFrame, num_partitions: int
) -> DataFrame:
    """Hash-partition and sort by block key, so partition contents and order are deterministic."""
    return blocks_df.repartition(num_partitions, *BLOCK_KEY).sortWithinPartitions(
        *BLOCK_KEY
    )


def with_lines(blocks_df: DataFrame) -> DataFrame:
    """Add the raw ``lines`` located by ``BLOCK_LOCATION_COLUMNS``, preserving existing columns."""
    lines_field = StructField("lines", ArrayType(BinaryType()))
    return blocks_df.mapInArrow(
        file_tasks.read_blocks, StructType([*blocks_df.schema, lines_field])
    )
