"""Benchmark passages in training documents.

The benchmark's word windows form a hash set that every task holds. Documents are scanned by
window; a hash that is found is compared word by word before it counts. Benchmarks above the
size bound are cut into slices, each scanned in a pass of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenantlens.llm.arrow import slices, small_batches
from tenantlens.llm.scratch import Scratch

WINDOW = 13
SLICE_CHARS = 32_000_000
# Bytes outside ASCII letters and digits separate words; all bytes above ASCII belong to words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))
WORD = regex.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
MIX = np.uint64(0x9E3779B97F4A7C15)
HITS = "n_words long, spans array<struct<first: int, last: int>>, items array<string>"


def words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()


def window_hashes(ids: np.ndarray, size: int) -> np.ndarray:
    """Hash of each ``size`` neighbours along the first axis."""
    out = np.zeros(max(0, len(ids) - size + 1), np.uint64)
    for k in range(size):
        out = (out ^ ids[k:k + len(out)].astype(np.uint64)) * MIX
        out ^= out >> np.uint64(29)
    return out


class Windows:
    """The hash set: for each window length, sorted hashes, and the windows and items of each."""

    def __init__(self, items: list[tuple[str | None, str | None]], size: int = WINDOW):
        self.number: dict[bytes, int] = {}
        found: dict[int, dict[bytes, set[str]]] = {}
        for item, text in items:
            own = [self.number.setdefault(word, len(self.number) + 1) for word in words(text)]
            length = min(size, len(own))
            for k in range(len(own) - length + 1 if own else 0):
                found.setdefault(length, {}).setdefault(np.array(own[k:k + length], np.int32).tobytes(), set()).update(() if item is None else (item,))
        self.tables = []
        for length, windows in sorted(found.items()):
            ids = np.frombuffer(b"".join(windows), np.int32).reshape(-1, length)
            keys = window_hashes(ids.T, length)[0]
            self.tables.append((length, np.unique(keys), windows))

    def scan(self, text: str | None) -> tuple[int, list[tuple[int, int]], list[str]]:
        """Words of the text, the runs of words inside occurring windows, and their items."""
        own = words(text)
        ids = np.fromiter(map(self.number.get, own, [0] * len(own)), np.int32, len(own))
        hits, items = [], set()
        for length, keys, windows in self.tables:
            # only a run of benchmark words can hold a window
            known = np.concatenate([[0], np.cumsum(ids > 0)])
            at = np.flatnonzero(known[length:] - known[:-length] == length) if len(ids) >= length else np.zeros(0, int)
            if not len(at):
                continue
            hashed = window_hashes(ids[at[:, None] + np.arange(length)].T, length)[0]
            for k in at[keys[np.minimum(np.searchsorted(keys, hashed), len(keys) - 1)] == hashed].tolist():
                if (of := windows.get(ids[k:k + length].tobytes())) is not None:
                    hits.append((k, k + length))
                    items |= of
        spans: list[tuple[int, int]] = []
        for first, last in sorted(hits):
            if spans and first <= spans[-1][1]:
                spans[-1] = (spans[-1][0], max(last, spans[-1][1]))
            else:
                spans.append((first, last))
        return len(own), spans, sorted(items)


def _scan(docs: DataFrame, items: list[tuple[str | None, str | None]], window: int) -> DataFrame:
    """``docs`` with the columns of HITS, those of an earlier pass included."""
    shared = docs.sparkSession.sparkContext.broadcast(items)
    tables: list[Windows] = []

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not tables:
            tables.append(Windows(shared.value, window))
        for batch in slices(batches):
            n, spans, found = zip(*map(tables[0].scan, batch.column("text").to_pylist()))
            kept = [name for name in batch.schema.names if name not in ("n_words", "spans", "items")]
            if "spans" in batch.schema.names:
                spans = [[*map(tuple, (s.values() for s in old)), *new] for old, new in zip(batch.column("spans").to_pylist(), spans)]
                found = [[*old, *new] for old, new in zip(batch.column("items").to_pylist(), found)]
            spans = [[{"first": a, "last": b} for a, b in own] for own in spans]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in kept), pa.array(n, pa.int64()),
                 pa.array(spans, pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))), pa.array(found, pa.list_(pa.string()))],
                [*kept, "n_words", "spans", "items"])

    hits = T.StructType.fromDDL(HITS)
    return docs.mapInArrow(scan, T.StructType([*(f for f in docs.schema if f.name not in hits.names), *hits]))


def find_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, slice_chars: int = SLICE_CHARS) -> DataFrame:
    """For each row of ``docs`` (``text`` and any of ``doc_id``, ``row``): n_words, n_hit, n_items,
    items, spans (word numbers) and contaminated (a twentieth of the words or more is hit).

    ``benchmark`` has item_id and text. Null and empty texts have no words and no windows; an
    item of fewer words than ``window`` is one window. Repeated rows count on their own.
    The words of items without an id count in n_hit and contaminated, but not in n_items and items.
    """
    spark = docs.sparkSession
    small_batches(spark)
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text").where("text is not null")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = max(1, ceil(chars / slice_chars))
    found, scratch = docs, Scratch(spark, "benchmark-scan")
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == k)
        found = _scan(found, [tuple(row) for row in part.collect()], window)
        if k + 1 < passes:
            found = scratch.store(found, f"pass-{k}")
    # runs found in different passes may overlap
    covered = F.aggregate(
        F.array_sort("spans"), F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda seen, span: F.struct((seen["n"] + F.greatest(span["last"] - F.greatest(span["first"], seen["end"]), F.lit(0))).alias("n"),
                                    F.greatest(span["last"], seen["end"]).alias("end")),
        lambda seen: seen["n"].cast("long"))
    return (found.withColumn("items", F.array_sort(F.array_distinct("items"))).withColumn("n_hit", covered)
            .withColumn("n_items", F.size("items").cast("long"))
            .withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text is not contaminated, unchanged."""
    found = find_benchmark(docs.select(F.struct("*").alias("row"), "text"), benchmark)
    return found.where("not contaminated").select("row.*")
