"""Packing documents into training sequences with like beside like.

Each document's token ids are hashed to a point in a few dimensions. A Hilbert curve through that
space gives the points an order that keeps neighbours together; documents are range-sorted along
it, and each range is cut into sequences that hold whole runs of neighbours.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantlens.llm.arrow import slices, small_batches
from tenantlens.llm.scratch import Scratch
from tenantlens.llm.tokens import encoder

LENGTH = 2048
DIMENSIONS = 3
CURVE_BITS = 10
SEED = 7
PIECES = "doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def hilbert(points: np.ndarray, bits: int = CURVE_BITS) -> np.ndarray:
    """Place on the Hilbert curve of integer points (a row each) with ``bits`` bits a dimension."""
    axes = points.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        bit, below = 1 << level, (1 << level) - 1
        for axis in axes:
            # where the bit is set, mirror the first axis; elsewhere, swap its lower bits with this one's
            is_set = axis & bit != 0
            swap = np.where(is_set, 0, (axes[0] ^ axis) & below)
            axes[0] ^= np.where(is_set, below, swap)
            axis ^= swap
    for k in range(1, len(axes)):
        axes[k] ^= axes[k - 1]
    turn = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(axes[-1] & (1 << level), (1 << level) - 1, 0)
    axes ^= turn
    place = np.zeros_like(turn)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            place = place << 1 | axis >> level & 1
    return place


def _points(docs: DataFrame, tokenizer_json: str, end_id: int, seed: int) -> DataFrame:
    """doc_id, the ids, and the mean of the ids' random vectors."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(shared.value, end_id)
        vectors = np.random.default_rng(seed).standard_normal((own.tokenizer.get_vocab_size() + end_id + 1, DIMENSIONS), np.float32)
        for batch in slices(batches, max_bytes=6_000_000):
            ids, bounds = own.encode(batch.column("text"))
            sizes = np.diff(bounds)
            means = np.add.reduceat(vectors[ids], bounds[:-1]) / sizes[:, None]
            packed = ids.tobytes()
            width = ids.itemsize
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([packed[width * a:width * b] for a, b in zip(bounds.tolist(), bounds[1:].tolist())], pa.binary()),
                 pa.array(sizes, pa.int64()), *(pa.array(means[:, k], pa.float32()) for k in range(DIMENSIONS))],
                ["doc_id", "ids", "n", *(f"x{k}" for k in range(DIMENSIONS))])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids binary, n long, " + ", ".join(f"x{k} float" for k in range(DIMENSIONS)))


class _Sequences:
    """Fills sequences of ``length`` ids in one range of the curve and cuts documents to fit.

    What is left at the end goes to sequences whose sizes are powers of two, which need no
    padding.
    """

    def __init__(self, part: int, length: int):
        self.next, self.length = part << 33, length
        self.open: list[tuple] = []
        self.filled = 0

    def add(self, doc_id, ids: np.ndarray) -> Iterator[tuple]:
        start = 0
        while start < len(ids):
            size = min(self.length - self.filled, len(ids) - start)
            self.open.append((doc_id, start, ids[start:start + size], len(ids)))
            self.filled += size
            start += size
            if self.filled == self.length:
                yield from self._close(self.open)
                self.open, self.filled = [], 0

    def end(self) -> Iterator[tuple]:
        while self.filled:
            room = 1 << self.filled.bit_length() - 1
            self.filled -= room
            own, rest = [], []
            for doc_id, start, ids, total in self.open:
                if room:
                    own.append((doc_id, start, ids[:room], total))
                if len(ids) > room:
                    rest.append((doc_id, start + room, ids[room:], total))
                room = max(0, room - len(ids))
            yield from self._close(own)
            self.open = rest

    def _close(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for doc_id, start, ids, total in pieces:
            yield doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()), total, self.next, offset
            offset += len(ids)
        self.next += 1


def pack_documents(docs: DataFrame, tokenizer_json: str, end_id: int = 1, length: int = LENGTH, seed: int = SEED) -> DataFrame:
    """One row per piece: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset.

    Every id of every document, with ``end_id`` behind each, lies in exactly one piece. A null
    text counts as empty and still has its end id. Repeated rows are packed as often as they come.
    The result is a written table, as ranges of the curve are drawn anew each time they are computed.
    """
    spark = docs.sparkSession
    small_batches(spark)
    scratch = Scratch(spark, "packing")
    placed = scratch.store(_points(docs, tokenizer_json, end_id, seed), "points")
    axes = [f"x{k}" for k in range(DIMENSIONS)]
    stats = placed.agg(*(f(a) for a in axes for f in (F.avg, F.stddev))).first()
    centre = np.array([v or 0.0 for v in stats[::2]])
    spread = np.array([v if v and v > 0 else 1.0 for v in stats[1::2]])

    @F.pandas_udf("long")
    def curve(*columns: pd.Series) -> pd.Series:
        scaled = (np.stack(columns, axis=1) - centre) / spread
        cells = np.clip((scaled + 3) / 6 * (1 << CURVE_BITS), 0, (1 << CURVE_BITS) - 1)
        return pd.Series(hilbert(cells))

    wide = encoder(tokenizer_json, end_id).dtype

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = _Sequences(TaskContext.get().partitionId(), length)
        schema = None
        for batch in batches:
            schema = pa.schema([("doc_id", batch.schema.field("doc_id").type), *((c, pa.int64()) for c in ("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"))])
            rows = [row for doc_id, ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids").to_pylist())
                    for row in sequences.add(doc_id, np.frombuffer(ids, wide))]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
        if rows := list(sequences.end()):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    kind = docs.schema["doc_id"].dataType.simpleString()
    # copies share a place on the curve; their ids keep them from meeting in one range
    order = ["place", "doc_id", "n"]
    packed = scratch.store(placed.select("doc_id", "n", "ids", curve(*axes).alias("place")).repartitionByRange(*order)
                           .sortWithinPartitions(*order).select("doc_id", "ids").mapInArrow(cut, PIECES.format(kind=kind)), "pieces")
    scratch.drop("points")
    return packed
