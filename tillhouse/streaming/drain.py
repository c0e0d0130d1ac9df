"""Helpers for running streaming queries with the ``availableNow`` trigger."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from tillhouse.session import CODEGEN_CONFIG, configured, get_unset_settings

Hook = Callable[[], None]


def run_available_now(
    stream_df: DataFrame,
    checkpoint: str,
    batch_handler: Callable[[DataFrame, int], None],
    output_mode: str = "append",
    tuning: Mapping[str, str] | None = None,
) -> None:
    """Run ``batch_handler`` on all data not yet processed under ``checkpoint``, then stop.

    A failed micro-batch is replayed on the next run, so ``batch_handler`` must be idempotent.
    ``tuning`` holds Spark settings for this run; the user's own settings take precedence.
    """
    spark = stream_df.sparkSession
    # Cap file listing parallelism; by default Spark launches one task per new file.
    listing_tasks = str(spark.sparkContext.defaultParallelism)
    listing_config = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": listing_tasks
    }
    with configured(
        spark,
        get_unset_settings(
            spark, {**CODEGEN_CONFIG, **listing_config, **(tuning or {})}
        ),
    ):
        query = (
            stream_df.writeStream.outputMode(output_mode)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .foreachBatch(batch_handler)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()


def get_idempotency_token(batch_df: DataFrame, micro_batch_id: int) -> str:
    """Return a unique micro-batch token that is stable across retries. Call inside a handler."""
    query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
        "sql.streaming.queryId"
    )
    return f"{micro_batch_id}-{query_id}"
