"""Scratch space on the cluster's shared storage, which survives executor loss."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.storage import Storage


def _get_scratch_root(spark: SparkSession) -> str:
    # Without a checkpoint directory, the SQL warehouse is the only location known to be shared.
    return (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
        or f"{spark.conf.get('spark.sql.warehouse.dir')}/tillhouse-scratch"
    )


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A new folder under ``spark.checkpoint.dir`` that lasts as long as the application."""
    return Storage(spark, _get_scratch_root(spark)).temporary_folder(
        f"tillhouse-{label}"
    )


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to scratch space and read them back.

    This truncates the lineage, avoids recomputing the rows for each consumer, and gives the
    optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    path = f"{scratch_folder(spark, label)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
