"""Bucketed Parquet storage, which can be joined on the bucket key without a shuffle.

Spark stores bucketing metadata only in the catalog, so each read or write temporarily registers its
directories as an external table. Dropping that table does not delete any files.
"""

import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.functions.names import schema_to_ddl, literal, quoted


@dataclass(frozen=True)
class BucketSpec:
    """A layout of ``count`` buckets, hash-partitioned and sorted by a non-null ``key``."""

    key: str
    count: int

    def clause(self) -> str:
        """Return the bucketing clause for ``CREATE TABLE``."""
        return f"CLUSTERED BY ({quoted(self.key)}) INTO {self.count} BUCKETS"

    def aligned(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` to one partition per bucket, so joins do not shuffle stored rows."""
        return df.repartition(self.count, self.key)

    def write(
        self,
        df: DataFrame,
        path: str,
        *partition_by: str,
        sort_first: Sequence[str] = (),
    ) -> None:
        """Write ``df`` to a new directory at ``path``. Repartition it with ``aligned`` first.

        Each file is sorted by the columns in ``sort_first``, and then by the key.
        """
        writer = df.write.partitionBy(*partition_by).bucketBy(self.count, self.key)
        with _temporary_table(df.sparkSession) as table_name:
            writer.sortBy(*sort_first, self.key).saveAsTable(
                table_name, "parquet", path=path
            )

    def read(
        self, spark: SparkSession, root: str, subdirs: Iterable[str], schema: StructType
    ) -> DataFrame:
        """Read the given subdirectories of ``root`` in a single bucketed scan."""
        path_glob = f"{root}/{{{','.join(subdirs)}}}"
        with _temporary_table(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema_to_ddl(schema)}) USING parquet {self.clause()} "
                f"LOCATION {literal(path_glob)}"
            )
            return spark.table(table_name)


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"tillhouse_buckets_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
