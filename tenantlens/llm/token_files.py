"""Token ids on disk, each in as few bits as the vocabulary needs.

A table of blocks: a block holds the ids of whole documents, packed at a fixed width, with the
documents' ids and sizes. As the width is fixed, any id's place follows from its number, and numpy
unpacks a block, or any run of ids in it, at once. ``part`` and ``first`` give the place of a block
in the whole; the blocks of a part follow each other, and parts are in order of doc_id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tenantlens.llm.arrow import slices, small_batches
from tenantlens.llm.tokens import encoder

BLOCK_IDS = 1 << 17


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids below ``2 ** bits`` as one string of bits, lowest bit first."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    flags = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    return np.packbits(np.unpackbits(flags, axis=1, bitorder="little")[:, :bits], bitorder="little").tobytes()


def unpack(data: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a packed string, without touching the others."""
    if bits in (8, 16, 32):
        return np.frombuffer(data, f"<u{bits // 8}", stop - start, start * bits // 8).astype("<u4")
    first = start * bits // 8
    flags = np.unpackbits(np.frombuffer(data, np.uint8)[first:-(-stop * bits // 8)], bitorder="little")
    own = flags[start * bits - 8 * first:][: (stop - start) * bits].reshape(-1, bits)
    wide = np.zeros((len(own), 32), np.uint8)
    wide[:, :bits] = own
    return np.packbits(wide, axis=1, bitorder="little").view("<u4").ravel()


def write_ids(docs: DataFrame, path: str, tokenizer_json: str, end_id: int = 1) -> None:
    """Write the ids of every row of ``docs`` (doc_id, text), in order of doc_id, to ``path``.

    ``end_id`` closes each document; null texts count as empty. Rows without doc_id come first;
    rows that share one follow each other.
    """
    spark = docs.sparkSession
    small_batches(spark)
    shared = spark.sparkContext.broadcast(tokenizer_json)
    bits = max(end_id, Tokenizer.from_str(tokenizer_json).get_vocab_size() - 1).bit_length()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, part = encoder(shared.value, end_id), TaskContext.get().partitionId()
        first = block = filled = 0
        names, sizes, held = [], [], []

        def close() -> pa.RecordBatch:
            ids = np.concatenate(held)
            return pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "block": pa.array([block], pa.int32()), "first": [first], "n_ids": [len(ids)], "bits": pa.array([bits], pa.int32()),
                "doc_ids": pa.array([names], pa.list_(names_type)), "sizes": pa.array([sizes], pa.list_(pa.int64())), "packed": pa.array([pack(ids, bits)], pa.binary())})

        for batch in slices(batches, max_bytes=6_000_000):
            names_type = batch.schema.field("doc_id").type
            ids, bounds = own.encode(batch.column("text"))
            for name, a, b in zip(batch.column("doc_id").to_pylist(), bounds.tolist(), bounds[1:].tolist()):
                names.append(name)
                sizes.append(b - a)
                held.append(ids[a:b])
                filled += b - a
                if filled >= BLOCK_IDS:
                    yield close()
                    first, block, filled = first + filled, block + 1, 0
                    names, sizes, held = [], [], []
        if names:
            yield close()

    kind = docs.schema["doc_id"].dataType.simpleString()
    (docs.select("doc_id", "text").repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id")
     .mapInArrow(run, f"part int, block int, first long, n_ids long, bits int, doc_ids array<{kind}>, sizes array<long>, packed binary")
     .write.option("compression", "zstd").parquet(path))


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids (binary, unsigned
    little-endian integers of four bytes) of every document written to ``path``."""
    blocks = spark.read.parquet(path)
    # one row per written part
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = blocks.join(F.broadcast(parts.select("part", before.alias("before"))), "part")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                first, n, bits, before, packed = (batch.column(c)[row].as_py() for c in ("first", "n_ids", "bits", "before", "packed"))
                sizes = batch.column("sizes")[row].values.to_numpy()
                ends = np.cumsum(sizes)
                ids = unpack(packed, bits, 0, n).tobytes()
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_ids")[row].values, pa.array(before + first + ends - sizes), pa.array(sizes),
                     pa.array([ids[4 * (e - s):4 * e] for s, e in zip(sizes.tolist(), ends.tolist())], pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    return placed.select("first", "n_ids", "bits", "before", "packed", "sizes", "doc_ids").mapInArrow(
        run, f"doc_id {kind}, start long, n_tokens long, ids binary")
