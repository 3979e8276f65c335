"""Quality scores by the votes of the most similar labelled texts.

A text becomes a count of its words and of their shapes (letter case, digits, symbols, repeats).
The singular vectors of a labelled sample turn the counts into short latent vectors. Every task
holds the sample's vectors and compares each text with all of them, block by block.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantlens.llm.arrow import slices, small_batches
from tenantlens.llm.tokens import Memo

SHAPES, WORDS = 256, 512
REPEATED, SAME_LINE = SHAPES + WORDS, SHAPES + WORDS + 1
FEATURES = SHAPES + WORDS + 2
# Longer words, such as whole lines without spaces, have a shape for every so many characters.
PIECE = 60
RUNS = ((re.compile(r"[^\W\d_A-Z]+"), "a"), (re.compile(r"[A-Z]+"), "A"), (re.compile(r"\d+"), "0"), (re.compile(r"(\W)\1+"), r"\1\1"))


def _shape(piece: str) -> int:
    for runs, mark in RUNS:
        piece = runs.sub(mark, piece)
    return xxhash.xxh32_intdigest(piece, 1) % SHAPES


def _features(word: str) -> int:
    """The shape of the word's first piece and the word itself, each hashed to a bucket, as one number."""
    return _shape(word[:PIECE]) * WORDS + xxhash.xxh32_intdigest(word.lower(), 2) % WORDS


_MEMO = Memo(_features, 200_000)


def counts(texts: pa.Array) -> np.ndarray:
    """Feature counts of whole texts, a row each."""
    texts = texts.cast(pa.large_string()).fill_null("")
    out = np.zeros((len(texts), FEATURES), np.float32)
    split = pc.utf8_split_whitespace(texts)
    coded = split.flatten().dictionary_encode()
    which = coded.indices.to_numpy(zero_copy_only=False)
    owner = np.repeat(np.arange(len(texts)), np.diff(split.offsets.to_numpy()))
    if len(which):
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        code = np.array([_MEMO[word] for word in distinct], np.int64)[which]
        for bucket in (code // WORDS, SHAPES + code % WORDS):
            out += np.bincount(owner * FEATURES + bucket, minlength=out.size).reshape(out.shape)
        rest = [[_shape(word[k:k + PIECE]) for k in range(PIECE, len(word), PIECE)] for word in distinct]
        sizes = np.array([len(shapes) for shapes in rest])[which]
        if sizes.any():
            bucket = np.concatenate([rest[k] for k in which[sizes > 0]])
            out += np.bincount(np.repeat(owner, sizes) * FEATURES + bucket, minlength=out.size).reshape(out.shape)
        out[:, REPEATED] = np.bincount(owner[1:][(which[1:] == which[:-1]) & (owner[1:] == owner[:-1])], minlength=len(texts))
    lines = pc.split_pattern(texts, "\n")
    line = lines.flatten().dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
    owner = np.repeat(np.arange(len(texts)), np.diff(lines.offsets.to_numpy()))
    different = np.bincount(np.unique(owner * (len(line) + 1) + line) // (len(line) + 1), minlength=len(texts))
    out[:, SAME_LINE] = np.bincount(owner, minlength=len(texts)) - different
    return out


class Voters:
    """Labelled vectors and what is needed to place other texts among them."""

    def __init__(self, sample: np.ndarray, labels: np.ndarray, latent: int, neighbours: int):
        self.weight = np.log((1 + len(sample)) / (1 + (sample > 0).sum(axis=0))).astype(np.float32) + 1
        weighted = self._weigh(sample)
        _, vectors = np.linalg.eigh(weighted.T @ weighted)
        self.axes = vectors[:, ::-1][:, :latent].astype(np.float32)
        self.vectors, self.labels, self.neighbours = self._place(sample), labels.astype(np.float32), min(neighbours, len(labels))

    def _weigh(self, found: np.ndarray) -> np.ndarray:
        """Shapes and words each as a unit vector, shapes counting more."""
        found = found / np.maximum(found[:, :SHAPES].sum(axis=1, keepdims=True), 1)
        found = np.sqrt(found) * self.weight
        shapes = np.r_[0:SHAPES, REPEATED, SAME_LINE]
        for part, share in ((shapes, 1.0), (slice(SHAPES, SHAPES + WORDS), 0.3)):
            found[:, part] *= share / np.maximum(np.linalg.norm(found[:, part], axis=1, keepdims=True), 1e-9)
        return found

    def _place(self, found: np.ndarray) -> np.ndarray:
        placed = self._weigh(found) @ self.axes
        return placed / np.maximum(np.linalg.norm(placed, axis=1, keepdims=True), 1e-9)

    def vote(self, found: np.ndarray, block: int = 256) -> np.ndarray:
        """Mean label of the nearest labelled texts, weighted by how near they are."""
        placed, out = self._place(found), np.zeros(len(found))
        for k in range(0, len(found), block):
            cosine = placed[k:k + block] @ self.vectors.T
            near = np.argpartition(-cosine, self.neighbours - 1, axis=1)[:, :self.neighbours]
            weight = np.maximum(np.take_along_axis(cosine, near, axis=1), 1e-6) ** 8
            out[k:k + block] = (weight * self.labels[near]).sum(axis=1) / weight.sum(axis=1)
        return out.clip(0, 1)


def learn(labelled: DataFrame, docs: DataFrame, max_texts: int = 5000, latent: int = 48, neighbours: int = 15) -> Voters | None:
    """Voters from at most ``max_texts`` labelled texts, chosen by the hash of their ids.

    ``labelled`` has doc_id and quality (0 or 1), ``docs`` has doc_id and text. Returns None if
    no text has a label.
    """
    spark = docs.sparkSession
    small_batches(spark)
    chosen = (labelled.select("doc_id", F.col("quality").cast("int").alias("quality")).where("doc_id is not null and quality is not null")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(max_texts))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = counts(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("quality"), pa.array([row.tobytes() for row in found], pa.binary())], ["quality", "found"])

    # at most max_texts ids go to every task
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("quality", "text").mapInArrow(run, "quality int, found binary").toPandas()
    if rows.empty:
        return None
    return Voters(np.frombuffer(b"".join(rows["found"]), np.float32).reshape(len(rows), -1), rows["quality"].to_numpy(), latent, neighbours)


def score(docs: DataFrame, voters: Voters | None, threshold: float = 0.3) -> DataFrame:
    """doc_id, score (0 to 1) and predicted (score of ``threshold`` or more) per row of ``docs``.

    A null text counts as empty. Without voters every score is 0.5.
    """
    small_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(voters)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            if shared.value is None:
                found = np.full(batch.num_rows, 0.5)
            else:
                found = shared.value.vote(counts(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.float64()), pa.array((found >= threshold).astype(np.int32))], ["doc_id", "score", "predicted"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double, predicted int")
