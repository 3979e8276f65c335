"""Shared pieces of the streaming jobs: stored tables and the run loop."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tenantlens.operators.incremental import path_exists
from tenantlens.session import configure


def stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A stored table, or a typed empty one before the first write."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def overwrite_partitions(rows: DataFrame, path: str, partition_col: str) -> None:
    """Replace only the partitions present in ``rows`` (dynamic partition overwrite)."""
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(path))


def run_until_caught_up(stream: DataFrame, process: Callable[[DataFrame, int], None],
                        checkpoint: str, name: str) -> None:
    """Consume everything available now, then stop (rerun to pick up new files)."""
    query = (stream.writeStream.queryName(name).foreachBatch(process)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def file_stream(spark: SparkSession, path: str, schema: T.StructType,
                files_per_batch: int | None = None) -> DataFrame:
    """A stream of the Parquet files landed at ``path`` (a folder, or a single file)."""
    configure(spark)
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if _is_directory(spark, path):
        # Landed fetches may sit in one sub-folder each.
        reader = reader.option("recursiveFileLookup", "true")
    else:
        # A file source watches folders; a single landed file is named by a one-entry glob.
        parent, name = path.rstrip("/").rsplit("/", 1)
        path = f"{parent}/{{{name}}}"
    return reader.parquet(path)
