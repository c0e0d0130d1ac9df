"""Table maintenance: compaction, clustering, retention and statistics."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.measures import sum_amounts
from tillhouse.jobs import maintenance
from tillhouse.jobs.clustering import cluster_by_key
from tillhouse.jobs.gold import sketch_new_batches
from tillhouse.model import KEY
from tillhouse.operators import sketches
from tillhouse.operators.schema import union_by_name
from tillhouse.operators.skew import broadcast_if_small
from tillhouse.plans.replay import create_empty_warehouse, create_warehouse_with_silver
from tillhouse.sources.export import BRONZE, SILVER, read_table
from tillhouse.streaming.silver import merge_batches


def cluster_silver_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster a copy of Silver for key lookups; tag each row with its file's rank by minimum id."""
    warehouse = create_empty_warehouse(spark)
    table = warehouse.versioned_table("silver/by_id", key=KEY)
    table.replace(read_table(spark, data_dir, SILVER))
    cluster_by_key(table, warehouse.settings.target_file_bytes, min_files=4)
    clustered_df = table.read().select(KEY, "user_id", "amount", "_metadata.file_path")
    files_df = (
        clustered_df.groupBy("file_path")
        .agg(F.min(KEY).alias("least_id"))
        .withColumn("file_no", F.row_number().over(Window.orderBy("least_id")))
    )
    lookup_df = broadcast_if_small(files_df, table.footprint().files, limit=500_000)
    return clustered_df.join(lookup_df, "file_path").select(
        KEY, "user_id", "amount", "file_no"
    )


def purge_old_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the Silver versions still readable after nightly merges and a final purge."""
    warehouse = create_warehouse_with_silver(spark, data_dir)
    silver = warehouse.silver
    merge_batches(read_table(spark, data_dir, BRONZE), silver, backdate=True)
    latest_version_time = silver.latest().dated
    maintenance.purge_versions(
        silver, latest_version_time, warehouse.settings.retention, fold_oldest=True
    )
    return union_by_name(
        silver.read(version.number).agg(
            F.lit(version.number).alias("version_no"),
            F.count("*").alias("row_count"),
            sum_amounts("amount").alias("total_amount"),
        )
        for version in silver.versions()
    )


def silver_column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute, store and return exact statistics for every Silver column."""
    return maintenance.refresh_statistics(
        create_empty_warehouse(spark), read_table(spark, data_dir, SILVER)
    )


def approx_distinct_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of every Silver column as a cheap statistics refresh."""
    return sketches.estimate_distinct_counts(read_table(spark, data_dir, SILVER))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount percentiles per payment method, for use as candidate thresholds."""
    return sketches.amount_percentiles(read_table(spark, data_dir, SILVER), "payment")


def approx_counts_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cumulative distinct transactions and customers from stored per-batch sketches."""
    batch_sketches_df = sketch_new_batches(
        create_empty_warehouse(spark), read_table(spark, data_dir, BRONZE)
    )
    return sketches.cumulative_counts(batch_sketches_df)


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys among the transaction, customer and product ids in Bronze."""
    return sketches.hot_keys(
        read_table(spark, data_dir, BRONZE), [KEY, "customer_id", "product_id"]
    )
