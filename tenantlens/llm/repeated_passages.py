"""Removing passages that stand earlier in the corpus already, byte for byte.

Every window of ``size`` bytes has an anchor: its 32 bytes with the smallest hash, the first of
equal ones. Equal windows have equal anchors at equal places, so windows can be dealt to tasks by
anchor, and neighbouring windows with one anchor travel as one short string, a piece. Anchors and
pieces that occur once drop out by counting hashes. Of equal pieces, all but the first are repeats
as a whole. What is left are different pieces around one anchor, as where a passage begins or
ends; a task lines them up at their anchors, sorts their suffixes column by column
(``column_order``) and finds the windows that they share.

An anchor with more pieces than a task should hold is split: the windows that reach further to the
left of it get an anchor that is longer on that side, the others one that is longer on the right.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantlens.llm.arrow import slices, small_batches
from tenantlens.llm.scratch import Scratch
from tenantlens.llm.column_order import repeated_windows

SIZE = 100
ANCHOR = 32
SEED = 42
# Pieces of one anchor that a task takes at once; more are split.
BLOCK = 50_000
# Pieces whose suffixes are sorted together.
TOGETHER = 4_000
DOC = ["doc_id", "twin"]
# ``at`` holds where a piece starts, its length, and where in it the anchor begins, as one number
# (12 bits each for the last two), as there may be a piece for every 35 bytes of text.
PLACE = [*DOC, "at"]


def cut_pieces(text: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first window, last window, anchor) of every piece, as positions in ``text``.

    ``bounds`` holds the first position of each document and the end of the last.
    """
    change = np.zeros(len(text) + 1, np.int64)
    long = np.diff(bounds) >= size
    np.add.at(change, bounds[:-1][long], 1)
    np.add.at(change, bounds[1:][long] - size + 1, -1)
    windows = np.flatnonzero(np.cumsum(change[:-1]))
    if not len(windows):
        return windows, windows, windows
    code = np.random.default_rng(SEED).integers(0, 1 << 32, 256, np.uint32)[text]
    width, factor = 1, 0x9E3779B1
    while width < ANCHOR:
        code = code[:-width] * np.uint32(factor) + code[width:]
        width, factor = 2 * width, factor * factor & 0xFFFFFFFF
    # the hash above the position: the minimum is the first of the smallest
    least, width, places = code.astype(np.uint64) << np.uint64(32) | np.arange(len(code), dtype=np.uint64), 1, size - ANCHOR + 1
    while 2 * width <= places:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    anchors = np.minimum(least[windows], least[windows + places - width]) & np.uint64(0xFFFFFFFF)
    opens = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1]])
    return windows[opens], windows[np.r_[opens[1:], len(windows)] - 1], anchors[opens].astype(np.int64)


def _signed(hashes: list[int]) -> pa.Array:
    return pa.array(np.array(hashes, np.uint64).view(np.int64))


def pieces(docs: DataFrame, size: int) -> DataFrame:
    """Every piece of ``docs`` (doc_id, twin, text): hashes of its anchor and of the whole, and its place."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh64_intdigest
        for batch in slices(batches):
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            bounds, data = np.cumsum([0, *map(len, texts)]), b"".join(texts)
            first, last, anchor = cut_pieces(np.frombuffer(data, np.uint8), bounds, size)
            doc = np.searchsorted(bounds, first, side="right") - 1
            yield pa.RecordBatch.from_arrays([
                _signed([digest(data[a:a + ANCHOR], SEED) for a in anchor.tolist()]),
                _signed([digest(data[a:b + size], SEED) for a, b in zip(first.tolist(), last.tolist())]),
                *(batch.column(c).take(pa.array(doc)) for c in DOC), pa.array((first - bounds[doc]) << 24 | (last - first + size) << 12 | (anchor - first))],
                ["anchor", "piece", *PLACE])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"anchor long, piece long, doc_id {kind}, twin int, at long")


def _start() -> F.Column:
    return F.shiftright("at", 24)


def _length() -> F.Column:
    return F.shiftright("at", 12).bitwiseAND(F.lit(4095))


def settle(found: DataFrame, scratch: Scratch, step: int) -> tuple[DataFrame, DataFrame]:
    """Equal pieces against each other: the repeats as spans of their documents, and the first of
    each kind where an anchor has several kinds.

    Counts are written before they are joined, so that Spark can split a very common piece's rows.
    """
    own = F.struct(*[c for c in found.columns if c not in ("anchor", "piece")])
    kinds = scratch.store(found.groupBy("anchor", "piece").agg(F.min(own).alias("first"), F.count("*").alias("n")), f"kinds-{step}")
    repeats = found.join(kinds.where("n > 1").drop("n"), ["anchor", "piece"]).where(~own.eqNullSafe(F.col("first"))).select(
        *DOC, _start().alias("from"), (_start() + _length()).alias("to"))
    several = scratch.store(kinds.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"), f"anchors-{step}")
    mixed = kinds.join(several, "anchor", "left_semi").select("anchor", "piece", "first.*")
    return scratch.store(repeats, f"spans-{step}"), scratch.store(mixed, f"mixed-{step}")


def _with_lists(docs: DataFrame, rows: DataFrame, name: str, *columns: str, how: str = "inner") -> DataFrame:
    """``docs`` with the rows of each document as the array ``name``."""
    lists = rows.groupBy(*DOC).agg(F.collect_list(F.struct(*columns)).alias(name))
    same = docs["doc_id"].eqNullSafe(lists["doc_id"]) & (docs["twin"] == lists["twin"])
    return docs.join(lists, same, how).select(*(docs[c] for c in docs.columns), name)


def with_bodies(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``wanted`` pieces with their bytes as ``body``."""
    parts = wanted.select("*", _start().alias("start"), _length().alias("length"))
    bare = F.transform("wanted", lambda p: F.struct(p["anchor"].alias("anchor"), p["piece"].alias("piece"), p["at"].alias("at"), F.substring(
        "bytes", (p["start"] + 1).cast("int"), p["length"].cast("int")).alias("body")))
    asked = _with_lists(docs, parts, "wanted", "anchor", "piece", "at", "start", "length").withColumn("bytes", F.col("text").cast("binary"))
    # rows that repeat a document whole ask for the same pieces
    return asked.select(*DOC, F.inline(bare)).dropDuplicates(["anchor", *PLACE])


def narrowed(crowded: DataFrame, size: int) -> DataFrame:
    """Each piece as up to two, by how far its windows reach to the left of the anchor.

    ``span`` is the anchor's length. A half's windows all hold the bytes next to the anchor on their
    side, which become part of it, so an anchor is as long as a window after a few rounds.
    """
    half = F.ceil((F.lit(size) - F.col("span")) / 2)
    skipped = F.greatest(F.lit(0), F.col("offset") - half + 1)
    left = F.struct(F.lit(0).cast("long").alias("skipped"), F.least("length", F.col("offset") - half + size).alias("length"),
                    (F.col("offset") - half).alias("offset"), (F.col("span") + half).alias("span"))
    right = F.struct(skipped.alias("skipped"), (F.col("length") - skipped).alias("length"), (F.col("offset") - skipped).alias("offset"), (F.lit(size + 1) - half).alias("span"))
    parts = crowded.select(*DOC, "body", "span", _start().alias("start"), _length().alias("length"), F.col("at").bitwiseAND(F.lit(4095)).alias("offset"))
    halves = parts.select(*DOC, "body", "start", F.explode(F.array(left, right)).alias("h")).where((F.col("h.offset") >= 0) & (F.col("h.length") >= size))
    at = F.expr("shiftleft(start + h.skipped, 24) | shiftleft(h.length, 12) | h.offset")
    cut = halves.select(*DOC, at.alias("at"), F.col("h.offset").cast("int").alias("offset"), F.col("h.span").cast("int").alias("span"),
                        F.expr("substring(body, int(h.skipped) + 1, int(h.length))").alias("body"))
    return cut.select(F.xxhash64("span", F.expr("substring(body, offset + 1, span)")).alias("anchor"), F.xxhash64("body").alias("piece"), *PLACE, "span", "body")


def shared_windows(bodies: DataFrame, size: int) -> DataFrame:
    """Spans of ``bodies`` that an earlier piece of the same anchor holds too."""
    def spans(rows: pa.Table) -> pa.RecordBatch:
        at = rows["at"].to_numpy()
        piece, start = repeated_windows(rows["body"].to_pylist(), at & 4095, size)
        opens = np.flatnonzero(np.r_[True, (piece[1:] != piece[:-1]) | (start[1:] != start[:-1] + 1)]) if len(piece) else piece
        closes = np.r_[opens[1:], len(piece)][:len(opens)] - 1
        own = rows.select(DOC).take(pa.array(piece[opens])).combine_chunks()
        start += at[piece] >> 24
        return pa.RecordBatch.from_arrays([*(own[c].combine_chunks() for c in DOC), pa.array(start[opens]), pa.array(start[closes] + size)], [*DOC, "from", "to"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            if held.num_rows < TOGETHER:
                continue
            # the last anchor may go on in the next batch
            anchors = held["anchor"].to_numpy()
            cut = int(np.searchsorted(anchors, anchors[-1]))
            if cut:
                yield spans(held.slice(0, cut))
                held = held.slice(cut)
        if held is not None and held.num_rows:
            yield spans(held)

    kind = bodies.schema["doc_id"].dataType.simpleString()
    return (bodies.select("anchor", *PLACE, "body").repartition("anchor").sortWithinPartitions("anchor", *PLACE)
            .mapInArrow(run, f"doc_id {kind}, twin int, `from` long, `to` long"))


def find_repeats(docs: DataFrame, size: int, scratch: Scratch) -> DataFrame:
    """Spans (from, to) of ``docs`` (doc_id, twin, text) whose windows all begin earlier too; they may overlap."""
    found = scratch.store(pieces(docs, size), "pieces")
    often = scratch.store(found.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"), "often")
    several = scratch.store(found.join(often, "anchor", "left_semi"), "several")
    scratch.drop("pieces")
    spans, mixed = settle(several, scratch, 0)
    scratch.drop("several")
    bodies = scratch.store(with_bodies(docs, mixed).withColumn("span", F.lit(ANCHOR)), "bodies")
    step = 0
    while True:
        crowded = scratch.store(bodies.groupBy("anchor").agg(F.count("*").alias("n")).where(F.col("n") > BLOCK).select("anchor"), f"crowded-{step}")
        if crowded.isEmpty():
            return spans.unionByName(scratch.store(shared_windows(bodies, size), f"shared-{step}"))
        spans = spans.unionByName(scratch.store(shared_windows(bodies.join(crowded, "anchor", "left_anti"), size), f"shared-{step}"))
        halves = scratch.store(narrowed(bodies.join(crowded, "anchor", "left_semi"), size), f"halves-{step}")
        step += 1
        repeats, bodies = settle(halves, scratch, step)
        spans = spans.unionByName(repeats)


def remove_repeats(docs: DataFrame, size: int = SIZE) -> DataFrame:
    """doc_id, removed (from, to: runs of bytes taken out, in order) and kept (what is left, as binary).

    A byte goes if some window of ``size`` bytes over it also begins earlier: in a document with a
    smaller doc_id, or further up in the same one. Windows are judged on the texts as they came.
    Null texts count as empty. Rows without a doc_id come first. Different texts under one doc_id
    are in a fixed order; rows equal in both count as one document and get the same result.
    """
    small_batches(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    known = docs.select("doc_id", F.hash(text).alias("twin"), text.alias("text"))
    spans = find_repeats(known, size, Scratch(docs.sparkSession, "repeated-passages", tidy=True))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            removed, kept = [], []
            for text, spans in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("spans").to_pylist()):
                runs: list[dict] = []
                for span in sorted(spans or [], key=lambda s: s["from"]):
                    if runs and span["from"] <= runs[-1]["to"]:
                        runs[-1]["to"] = max(runs[-1]["to"], span["to"])
                    else:
                        runs.append(span)
                edges = [0, *(edge for r in runs for edge in (r["from"], r["to"])), len(text)]
                removed.append(runs)
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(removed, pa.list_(pa.struct([("from", pa.int64()), ("to", pa.int64())]))),
                                              pa.array(kept, pa.binary())], ["doc_id", "removed", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return _with_lists(known, spans, "spans", "from", "to", how="left").drop("twin").mapInArrow(
        run, f"doc_id {kind}, removed array<struct<`from`:long,`to`:long>>, kept binary")
