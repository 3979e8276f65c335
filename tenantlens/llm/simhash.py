"""Near-duplicate texts by SimHash, with candidates filtered by the pigeonring principle.

Cut a fingerprint of 64 bits into ``max_bits + 1`` segments on a ring. If two fingerprints
differ in at most ``max_bits`` bits, then from some segment on, every chain of consecutive
segments stays within its share of the budget: one segment has no difference, two have at most
one, three at most two, and so on. Fingerprints meet where a segment and half of the next one are
equal; the longer chains are checked in turn, and only what passes gets the full comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenantlens.llm.arrow import slices, small_batches
from tenantlens.llm.scratch import Scratch

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
# Fingerprints of one bucket that a task compares at once; larger buckets are split.
BLOCK = 2000
# Below this size, all pairs of a bucket are compared in one vectorised step.
SMALL = 12


def fingerprint(text: str | None, size: int = SHINGLE_WORDS) -> int:
    """SimHash of the text's word shingles, zero without a word."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words])
    starts = np.concatenate([[0], ends[:-1]]).tolist()
    last = (ends[min(size, len(words)) - 1:] - 1).tolist()
    digest = xxhash.xxh64_digest
    hashed = b"".join([digest(joined[a:b], SEED) for a, b in zip(starts, last)])
    ones = np.zeros(64, np.int64)
    for k in range(0, len(hashed), 8 * 255):  # sums of up to 255 bits fit a byte
        ones += np.unpackbits(np.frombuffer(hashed[k:k + 8 * 255], np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.uint8)
    return int.from_bytes(np.packbits(2 * ones > len(last)).tobytes(), "big")


def fingerprints(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` without ``text``, with ``fingerprint`` (the 64 bits as a signed long)."""
    small_batches(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            bits = np.array([fingerprint(text, size) for text in batch.column("text").to_pylist()], np.uint64)
            kept = [name for name in batch.schema.names if name != "text"]
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), pa.array(bits.view(np.int64))], [*kept, "fingerprint"])

    return docs.mapInArrow(run, T.StructType([*(f for f in docs.schema if f.name != "text"), T.StructField("fingerprint", T.LongType())]))


def segments(max_bits: int) -> list[int]:
    """Bit masks of the ring's segments."""
    cuts = [round(64 * k / (max_bits + 1)) for k in range(max_bits + 2)]
    return [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]


def bucket_masks(max_bits: int) -> list[tuple[int, int]]:
    """Each bucket kind: the segment its chains start at, and the bits that must be equal."""
    ring = segments(max_bits)
    kinds = []
    for start, mask in enumerate(ring):
        following = ring[(start + 1) % len(ring)]
        low, size = (following & -following).bit_length() - 1, following.bit_count()
        half = ((1 << size // 2) - 1) << low
        kinds += [(start, mask | half), (start, mask | following ^ half)]
    return kinds


def chains_hold(difference: np.ndarray, start: int, max_bits: int) -> np.ndarray:
    """Positions whose differences keep every chain from ``start`` within its budget."""
    ring = segments(max_bits)
    left, mask = np.arange(len(difference)), ring[start]
    for length in range(2, len(ring) + 1):
        mask |= ring[(start + length - 1) % len(ring)]
        left = left[np.bitwise_count(difference[left] & np.uint64(mask)) <= length - 1]
    return left


def _links(kind: np.ndarray, key: np.ndarray, bits: np.ndarray, starts: list[int], max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs that connect what is linked within each run of equal (kind, key)."""
    edges = np.flatnonzero(np.r_[True, (kind[1:] != kind[:-1]) | (key[1:] != key[:-1]), True])
    sizes = np.diff(edges)
    for start in range(max_bits + 1):
        own = np.isin(kind, [k for k, s in enumerate(starts) if s == start])
        small = own & np.repeat(sizes <= SMALL, sizes)
        run = np.repeat(np.arange(len(sizes)), sizes)
        for lag in range(1, min(SMALL, len(bits))):
            pairs = np.flatnonzero(small[lag:] & (run[lag:] == run[:-lag]))
            if not len(pairs):
                break
            pairs = pairs[chains_hold(bits[pairs] ^ bits[pairs + lag], start, max_bits)]
            yield bits[pairs], bits[pairs + lag]
    for a, b in zip(edges[:-1][sizes > SMALL], edges[1:][sizes > SMALL]):
        # Grow one group at a time; a member leaves the rest once it is reached, so a dense
        # group costs a few comparisons per member, and gives one pair per member.
        rest, start = np.unique(bits[a:b]), starts[kind[a]]
        while len(rest):
            root, queue, rest = rest[0], [rest[0]], rest[1:]
            while queue and len(rest):
                near = chains_hold(rest ^ queue.pop(), start, max_bits)
                found, rest = rest[near], np.delete(rest, near)
                queue += list(found)
                yield np.full(len(found), root), found


def links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs (a, b) of fingerprints whose closure is that of all links of ``max_bits`` or less."""
    kinds = bucket_masks(max_bits)
    starts = [start for start, _ in kinds]
    signed = [mask - (1 << 64) if mask >> 63 else mask for _, mask in kinds]
    keys = distinct.select("fingerprint", F.explode(F.array(*(
        F.struct(F.lit(k).alias("kind"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("key")) for k, mask in enumerate(signed)))).alias("at")
        ).select("at.kind", "at.key", "fingerprint")
    # A bucket above BLOCK is dealt to the pairs of its blocks, so that no task holds it whole.
    large = (keys.groupBy("kind", "key").count().where(F.col("count") > BLOCK)
             .select("kind", "key", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    cells = F.when(F.col("blocks").isNull(), F.array(F.lit("")))
    cells = cells.otherwise(F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.concat_ws("-", F.least(own, other), F.greatest(own, other))))
    dealt = keys.join(large, ["kind", "key"], "left").select("kind", "key", F.explode(cells).alias("cell"), "fingerprint")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            if held.num_rows < 50_000:
                continue
            # the last bucket may go on in the next batch
            last = held.slice(held.num_rows - 1)
            same = np.logical_and.reduce([held[c].to_numpy() == last[c][0].as_py() for c in ("kind", "key", "cell")])
            cut = held.num_rows - int(same.sum())
            if cut:
                yield from compare(held.slice(0, cut))
                held = held.slice(cut)
        if held is not None:
            yield from compare(held)

    def compare(table: pa.Table) -> Iterator[pa.RecordBatch]:
        code = table["cell"].dictionary_encode().unify_dictionaries().combine_chunks()
        code = (code.chunk(0) if isinstance(code, pa.ChunkedArray) else code).indices.to_numpy()
        kind, key = table["kind"].to_numpy(), table["key"].to_numpy()
        mixed = key.view(np.uint64) ^ (code.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        for a, b in _links(kind, mixed, table["fingerprint"].to_numpy().view(np.uint64), starts, max_bits):
            if len(a):
                yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return (dealt.repartition("kind", "key", "cell").sortWithinPartitions("kind", "key", "cell", "fingerprint")
            .mapInArrow(run, "a long, b long").distinct())


def components(pairs: DataFrame, scratch: Scratch) -> DataFrame:
    """(node, root): the smallest node reachable, for every node of ``pairs`` (a, b).

    Alternates two steps until nothing changes: each node hands its larger neighbours, then its
    smaller ones, to the smallest neighbour it knows. All state is in written tables.
    """
    edges = scratch.store(pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "edges-0")
    before, step = None, 0
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e")).select("e.*")
        step += 1
        after = scratch.store(smaller.where("a <> b").distinct(), f"edges-{step}")
        state = after.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        scratch.drop(f"edges-{step - 1}")
        edges = after
        if state == before:
            roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
        before = state


def group(marked: DataFrame, member: str, scratch: Scratch, max_bits: int = MAX_BITS) -> DataFrame:
    """``marked`` (fingerprint, ``member`` and more) with ``first``: the smallest ``member`` of
    all rows whose fingerprint can be reached through links, the row's own included."""
    distinct = scratch.store(marked.groupBy("fingerprint").agg(F.min(member).alias("least")), "distinct")
    found = components(links(distinct.select("fingerprint"), max_bits), scratch).withColumnRenamed("node", "fingerprint")
    linked = distinct.join(found, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    first = linked.groupBy("root").agg(F.min("least").alias("first"))
    return marked.join(linked.join(first, "root").select("fingerprint", "first"), "fingerprint")


def near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id for every row of ``docs``.

    Null and empty texts have fingerprint zero and link like any other. A null doc_id never
    names a component unless all of its rows have none. Repeated rows stay.
    """
    scratch = Scratch(docs.sparkSession, "simhash")
    marked = scratch.store(fingerprints(docs.select("doc_id", "text"), size), "fingerprints")
    return group(marked, "doc_id", scratch, max_bits).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), F.col("first").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of ``docs`` per group of near duplicates: the one with the smallest doc_id."""
    scratch = Scratch(docs.sparkSession, "simhash")
    # rows get a number of their own, as doc_id may be null or repeated
    rows = docs.select(F.struct("*").alias("row"), "text", F.struct(
        F.col("doc_id").isNull().alias("none"), "doc_id", F.monotonically_increasing_id().alias("number")).alias("member"))
    marked = scratch.store(fingerprints(rows, size), "fingerprints")
    first = group(marked.select("fingerprint", "member"), "member", scratch, max_bits).where("member = first")
    return marked.join(first.select(F.col("member.number").alias("number")), F.col("member.number") == F.col("number"), "left_semi").select("row.*")
