"""Keep per-SKU daily capacity usage current as 30-second bucket fetches stream in.

A bucket counts once, with the values of its first arrival. The bucket store is laid out by UTC
day. Each micro-batch reads only the days it touches, stores the buckets not seen there before,
recomputes those days and replaces just their partitions of the daily table, so late and
re-delivered buckets land in the right day. Recomputing from the batch's days (not only
its new buckets) keeps a replayed batch correct after a crash.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlens.operators.incremental import new_keys
from tenantlens.plans.silver import daily_capacity_usage
from tenantlens.sources.ingest import first_sighted_buckets
from tenantlens.sources.tables import CU_BUCKETS
from tenantlens.streaming.common import (file_stream, overwrite_partitions, run_until_caught_up,
                                         stored)

DAILY_COLUMNS = ("sku", "date_id", "buckets_captured", "sum_cu", "avg_cu", "max_cu",
                 "avg_interactive", "avg_background", "max_interactive_delay_pct",
                 "max_interactive_rejection_pct", "max_background_rejection_pct",
                 "base_capacity_units")


def run_cu_daily(spark: SparkSession, source_path: str, bucket_store: str, daily_path: str,
                 checkpoint_path: str, files_per_batch: int | None = None) -> None:
    """Consume landed bucket fetches; maintain the bucket store and the daily table."""
    def process(batch: DataFrame, batch_id: int) -> None:
        firsts = first_sighted_buckets(batch).withColumn("day", F.to_date("window_start_time"))
        days = [r[0] for r in firsts.select("day").distinct().collect()]  # one row per day
        touched = lambda: stored(spark, bucket_store, firsts.schema).where(F.col("day").isin(days))
        fresh = new_keys(firsts, touched(), ["capacity_id", "window_start_time"])
        fresh.write.mode("append").partitionBy("day").parquet(bucket_store)
        overwrite_partitions(daily_capacity_usage(touched()), daily_path, "date_id")

    run_until_caught_up(file_stream(spark, source_path, CU_BUCKETS, files_per_batch), process,
                        checkpoint_path, "cu_daily")


def read_daily(spark: SparkSession, daily_path: str) -> DataFrame:
    return spark.read.parquet(daily_path).select(*DAILY_COLUMNS)
