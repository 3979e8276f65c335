"""Logs that grow by appended loads.

Every load is a folder of its own, ``load=<number>``, and counts once it was written to the end;
what a stopped load leaves behind is passed over. A load that brings new columns widens the log:
earlier rows read as NULL there, and nothing stored is rewritten. Loading the same rows again adds
nothing, whether rows are told apart by key or by batch.

For loads by key, each stored load gets a Bloom filter of its keys. A later load probes them first
and reads only those earlier loads that may hold one of its keys.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenantlens.operators.incremental import complete_parts, new_keys

# Below a log's folder; readers of the log pass over names that start with a line.
COLUMNS, FILTERS = "_columns", "_key_filters"
# Blocks of 256 bits in a load's filter. Eight keys a block make one wrong hit in about a million
# probes; a load with more keys is only read more often than needed.
BLOCKS = 1 << 16
WORDS = ("w0", "w1", "w2", "w3")


def widened(stored: T.StructType, arriving: T.StructType) -> T.StructType:
    """The stored columns, then those that arrive for the first time. A column keeps its type."""
    types = {f.name: f.dataType for f in stored}
    changed = [f.name for f in arriving if f.dataType != types.get(f.name, f.dataType)]
    if changed:
        raise ValueError(f"columns arrive with another type than the one stored: {', '.join(changed)}")
    new = [T.StructField(f.name, f.dataType, True) for f in arriving if f.name not in types]
    return T.StructType([*stored, *new])


def _bits(keys: Sequence[str]) -> list[F.Column]:
    """A key's block and its eight bits there, two in each of four words."""
    draw = F.xxhash64(F.lit("bits"), *keys)
    bit = lambda k: F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(draw, 6 * k).bitwiseAND(F.lit(63)).cast("int"))
    return [F.pmod(F.xxhash64(*keys), F.lit(BLOCKS)).cast("int").alias("block"), *(bit(2 * k).bitwiseOR(bit(2 * k + 1)).alias(word) for k, word in enumerate(WORDS))]


class StoredLog:
    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def loads(self) -> list[int]:
        """The numbers of the complete loads."""
        return sorted(int(n) for n in complete_parts(self.spark, self.path, "load"))

    def schema(self) -> T.StructType | None:
        """All columns that any load brought, or None before the first load."""
        widenings = complete_parts(self.spark, f"{self.path}/{COLUMNS}", "load")
        if not widenings:
            return None
        latest = max(widenings, key=int)
        return T.StructType.fromJson(json.loads(self.spark.read.text(f"{self.path}/{COLUMNS}/load={latest}").first()[0]))

    def read(self, loads: Sequence[int] | None = None) -> DataFrame:
        """The rows of all complete loads, or of some of them."""
        schema = self.schema()
        if schema is None:
            raise ValueError(f"nothing has been loaded into {self.path}")
        chosen = self.loads() if loads is None else loads
        stored = self.spark.read.schema(T.StructType([*schema, T.StructField("load", T.IntegerType())])).parquet(self.path)
        return stored.where(F.col("load").isin(list(chosen))).select(*schema.names)

    def append(self, rows: DataFrame, partition: str | None = None) -> int:
        """Write ``rows`` as the next load and return its number."""
        before = self.schema()
        schema = widened(before or T.StructType([]), rows.schema)
        folders = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/load=*")
        taken = folders.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(folders) or []
        number = 1 + max([0, *(int(f.getPath().getName().partition("=")[2]) for f in taken)])
        if before is None or len(schema) > len(before):
            noted = self.spark.createDataFrame([(schema.json(),)], "columns string").coalesce(1)
            noted.write.mode("overwrite").text(f"{self.path}/{COLUMNS}/load={number}")
        writer = rows.write if partition is None else rows.write.partitionBy(partition)
        writer.parquet(f"{self.path}/load={number}")
        return number

    def append_batches(self, rows: DataFrame, batch: str) -> list:
        """Append the batches (by the value of ``batch``) that are not stored yet; return their values.

        Batches are folders, so finding the stored ones reads no data. Loads without a new batch
        write nothing, but for the first, which leaves a typed empty log.
        """
        first = self.schema() is None
        if not first:
            stored = self.read().select(batch).distinct()
            rows = rows.join(stored, rows[batch].eqNullSafe(stored[batch]), "left_anti")
        arriving = [r[0] for r in rows.select(batch).distinct().orderBy(batch).collect()]  # one row per batch
        if arriving or first:
            self.append(rows, batch)
        return arriving

    def may_hold(self, rows: DataFrame, keys: Sequence[str]) -> list[int]:
        """The loads whose filter does not rule out every key of ``rows``."""
        loads, filters = self.loads(), f"{self.path}/{FILTERS}"
        for number in sorted(set(loads) - {int(n) for n in complete_parts(self.spark, filters, "load")}):
            # A load's filter is made when the next one asks for it, or anew if that was stopped.
            own = self.read([number]).select(*_bits(keys)).groupBy("block").agg(*(F.bit_or(w).alias(w) for w in WORDS))
            own.write.mode("overwrite").parquet(f"{filters}/load={number}")
        stored = self.spark.read.schema("block int, w0 long, w1 long, w2 long, w3 long, load int").parquet(filters)
        probes = rows.select(*_bits(keys)).select("block", *(F.col(w).alias(f"own_{w}") for w in WORDS))
        hit = F.lit(True)
        for w in WORDS:
            hit = hit & (F.col(w).bitwiseAND(F.col(f"own_{w}")) == F.col(f"own_{w}"))
        return sorted(r[0] for r in stored.join(probes, "block").where(hit).select("load").distinct().collect())  # one row per load

    def append_new(self, rows: DataFrame, keys: Sequence[str], partition: str | None = None) -> int:
        """Append the rows whose key (compared NULL-safely) is not stored yet; return how many.

        ``rows`` holds each key once. A filter on the column ``partition`` later reads only what it
        selects.
        """
        first = self.schema() is None
        earlier = [] if first else self.may_hold(rows, keys)
        if earlier:
            rows = new_keys(rows, self.read(earlier), keys)
        number = self.append(rows, partition)
        return self.spark.read.schema(rows.schema).parquet(f"{self.path}/load={number}").count()
