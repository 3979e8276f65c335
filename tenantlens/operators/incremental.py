"""What a load adds: first sightings, new keys and pending batches.

Parquet has no MERGE, so a load computes exactly the rows the target lacks; ``stored_log`` appends
them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F



def first_sighting(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row that sorts first by ``order`` (then by its own values).

    Runs as a grouped ``min`` over a struct, which Spark pre-aggregates on the map side,
    so a key repeated across many fetches never gathers its rows in one task.
    A NULL key counts as one key value.
    """
    keys, order = list(keys), list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    picked = df.groupBy(*keys).agg(F.min(F.struct(*order, *rest)).alias("_first"))
    return picked.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in order + rest]) \
        .select(*df.columns)


def _key_match(left: DataFrame, right: DataFrame, keys: Sequence[str]):
    cond = None
    for k in keys:
        e = left[k].eqNullSafe(right[k])
        cond = e if cond is None else cond & e
    return cond


def new_keys(batch: DataFrame, existing: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``batch`` whose key (compared NULL-safely) is not in ``existing``."""
    stored = existing.select(*keys).distinct()
    return batch.join(stored, _key_match(batch, stored, keys), "left_anti")


def pending_batches(source: DataFrame, target: DataFrame, batch_col: str,
                    target_batch_col: str | None = None) -> DataFrame:
    """Rows of ``source`` whose batch value is not yet in ``target``.

    The distinct batch values are one per day, so the anti join against them is cheap.
    """
    done = target.select(F.col(target_batch_col or batch_col).alias("_done")).distinct()
    return source.join(done, source[batch_col].eqNullSafe(done["_done"]), "left_anti")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table folder exists (through the cluster's file system)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def complete_parts(spark: SparkSession, path: str, key: str) -> list[str]:
    """The values of the ``key=value`` folders below ``path`` that were written to the end."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/{key}=*/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    return sorted(f.getPath().getParent().getName().partition("=")[2] for f in found or [])
