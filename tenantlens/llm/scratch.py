"""Intermediate tables in the folder that the whole cluster shares.

A table written there cuts the lineage and outlives lost executors. Each ``Scratch`` owns
one new folder below the session's checkpoint folder and drops only tables it wrote.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tenantlens.session import checkpoint_root


# Spark removes a query's shuffle files once the query has ended.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Scratch:
    """``tidy`` frees the disk that writing a table took as soon as the table is written."""

    def __init__(self, spark: SparkSession, label: str, tidy: bool = False):
        self.spark = spark
        self.tidy = tidy
        self.folder = f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"
        self._written: set[str] = set()

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as Parquet and return the table read back."""
        before = self.spark.conf.get(CLEANUP, "false")
        self.spark.conf.set(CLEANUP, str(self.tidy or before == "true").lower())
        try:
            df.write.option("compression", "zstd").parquet(self.path(name))
        finally:
            self.spark.conf.set(CLEANUP, before)
        self._written.add(name)
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def drop(self, name: str) -> None:
        """Remove a table that this object wrote and that no later plan reads."""
        if name in self._written:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path(name))
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
            self._written.remove(name)
