"""Language identification with one character model per language.

Each language has an interpolated Kneser-Ney model of character n-grams, learnt from a bounded
sample of labelled texts. All models share sorted arrays of n-gram hashes, so one binary search
finds an n-gram's probability in every language. A text gets the language with the lowest
cross-entropy per character; what is worse than nearly all labelled texts is marked as rejected.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenantlens.llm.arrow import slices, small_batches

ORDER = 4
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
SHARPNESS = (1, 2, 5, 10, 20, 50, 100)


def _fold_table() -> np.ndarray:
    """Code point -> its lower-case letter; a space for everything but letters and marks."""
    table = np.full(0x110000, ord(" "), np.uint32)
    for code in range(len(table)):
        if (char := chr(code)).isalpha():
            table[code] = ord(char.lower()[0])
        elif unicodedata.category(char)[0] == "M":  # vowel signs and accents belong to their letter
            table[code] = code | MARK
    return table


# Set in the code of a mark, which counts as text but not as a letter.
MARK = 1 << 24
_FOLD: list[np.ndarray] = []


def letters(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Folded code points of all texts in a row, each text after ORDER - 1 spaces, and each
    one's text number; runs of spaces are one."""
    if not _FOLD:
        _FOLD.append(_fold_table())
    lead = " " * (ORDER - 1)
    raw = np.frombuffer("".join(lead + (t or "") for t in texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    sizes = np.fromiter((len(t or "") + len(lead) for t in texts), np.int64, len(texts))
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), sizes)
    codes = _FOLD[0][raw]
    keep = np.ones(len(codes), bool)
    keep[1:] = (codes[1:] != 32) | (codes[:-1] != 32)
    starts = np.cumsum(sizes) - sizes
    for k in range(len(lead)):
        keep[starts + k] = True
    return codes[keep], owner[keep]


def hashes(codes: np.ndarray, order: int) -> np.ndarray:
    """Hash of the ``order`` characters that end at each position from ``order - 1`` on."""
    codes = codes.astype(np.uint64)
    out = np.zeros(max(0, len(codes) - order + 1), np.uint64)
    for k in range(order):
        out = out * MULTIPLIER + codes[k:k + len(out)] + np.uint64(1)
    return out


@dataclass
class CharModels:
    """``grams[k]``: sorted hashes of k-character strings; ``logp[k]``: their log probabilities,
    one column per language; ``contexts`` and ``backoff``: the same for what unseen strings cost."""

    languages: list[str]
    grams: list[np.ndarray]
    logp: list[np.ndarray]
    contexts: list[np.ndarray]
    backoff: list[np.ndarray]
    unseen: float
    sharpness: float = 20.0
    limits: np.ndarray | None = None

    def cross_entropy(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Nats per character (a row per text, a column per language) and letters per text."""
        codes, owner = letters(texts)
        shape = (len(texts), len(self.languages))
        total, size = np.zeros(shape), np.zeros(len(texts))
        count = np.bincount(owner[(codes != 32) & (codes < MARK)], minlength=len(texts)) if len(codes) else np.zeros(len(texts), int)
        step = 1 << 19
        for start in range(ORDER - 1, len(codes), step):
            part = codes[start - ORDER + 1:start + step]
            own = owner[start:start + step]
            # the spaces that lead a text are context only
            real = own == owner[start - ORDER + 1:start - ORDER + 1 + len(own)]
            cost = self._cost(part)[real]
            own = own[real]
            for k in range(shape[1]):
                total[:, k] += np.bincount(own, cost[:, k], minlength=shape[0])
            size += np.bincount(own, minlength=shape[0])
        return total / np.maximum(size, 1)[:, None], count

    def _cost(self, codes: np.ndarray) -> np.ndarray:
        n = len(codes) - ORDER + 1
        out = np.zeros((n, len(self.languages)), np.float32)
        left = np.arange(n)
        for order in range(ORDER, 0, -1):
            keys = hashes(codes[ORDER - order:], order)
            keys = keys if len(left) == n else keys[left]
            at = np.minimum(np.searchsorted(self.grams[order], keys), len(self.grams[order]) - 1)
            hit = self.grams[order][at] == keys
            out[left[hit]] -= self.logp[order][at[hit]]
            left = left[~hit]
            if not len(left):
                return out
            context = hashes(codes[ORDER - order:-1], order - 1)[left] if order > 1 else np.zeros(len(left), np.uint64)
            at = np.minimum(np.searchsorted(self.contexts[order], context), len(self.contexts[order]) - 1)
            hit = self.contexts[order][at] == context
            out[left[hit]] -= self.backoff[order][at[hit]]
        out[left] -= self.unseen
        return out

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Language, its probability, its cross-entropy, and whether it is accepted, per text."""
        entropy, count = self.cross_entropy(texts)
        best = entropy.argmin(axis=1)
        lowest = entropy[np.arange(len(texts)), best]
        score = 1 / np.exp(-self.sharpness * (entropy - lowest[:, None])).sum(axis=1)
        some = count > 0
        accepted = some & (lowest <= self.limits[best]) if self.limits is not None else some
        names = [self.languages[k] if yes else "und" for k, yes in zip(best, some)]
        return names, np.where(some, score, 0.0), lowest, accepted


def estimate(counts: dict[str, Counter]) -> CharModels:
    """Interpolated Kneser-Ney models from each language's counts of ORDER-character strings."""
    languages = sorted(counts)
    levels: dict[int, list[Counter]] = {ORDER: [counts[name] for name in languages]}
    for order in range(ORDER - 1, 0, -1):
        # a shorter string counts once for each character seen before it
        levels[order] = [Counter(gram[1:] for gram in longer) for longer in levels[order + 1]]
    alphabet = len({gram for seen in levels[1] for gram in seen}) + 1
    model = CharModels(languages, [np.zeros(0, np.uint64)], [np.zeros((0, 0))], [np.zeros(0, np.uint64)],
                       [np.zeros((0, 0))], -np.log(alphabet))
    shorter, lower = {"": 0}, np.full((1, len(languages)), 1 / alphabet)
    for order in range(1, ORDER + 1):
        row = {gram: k for k, gram in enumerate(sorted(set().union(*levels[order])))}
        context = {gram: k for k, gram in enumerate(sorted({gram[:-1] for gram in row}))}
        seen = np.array([[level[gram] for level in levels[order]] for gram in row], float)
        of = np.fromiter((context[gram[:-1]] for gram in row), int, len(row))
        total = np.zeros((len(context), len(languages)))
        kinds = np.zeros_like(total)
        np.add.at(total, of, seen)
        np.add.at(kinds, of, seen > 0)
        once, twice = (seen == 1).sum(axis=0), (seen == 2).sum(axis=0)
        discount = np.where(once > 0, once / np.maximum(once + 2 * twice, 1), 0.5)
        discount = np.clip(discount, 0.05, 0.95)
        back = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
        below = lower[np.fromiter((shorter[gram[1:]] for gram in row), int, len(row))]
        chance = np.maximum(seen - discount, 0) / np.maximum(total, 1)[of] + back[of] * below
        for strings, values, keys, logs in ((row, chance, model.grams, model.logp),
                                            (context, back, model.contexts, model.backoff)):
            hashed = np.array([_hash(gram) for gram in strings], np.uint64)
            rank = np.argsort(hashed)
            keys.append(hashed[rank])
            logs.append(np.log(values[rank]).astype(np.float32))
        shorter, lower = row, chance
    return model


def _hash(gram: str) -> np.uint64:
    if not gram:
        return np.uint64(0)
    return hashes(np.array([ord(c) for c in gram], np.uint32), len(gram))[0]


def learn(labelled: DataFrame, per_language: int = 400) -> CharModels | None:
    """Fit the models on at most ``per_language`` whole texts of each value of ``lang``.

    The texts are those with the smallest hashes, so the choice doesn't depend on the order of
    rows. One in five only sets how sure a score is and from where on a text is rejected.
    Returns None if there is no text with a language.
    """
    known = labelled.select("lang", "text", F.xxhash64("text").alias("hash")).where("lang is not null and text is not null")
    order = Window.partitionBy("lang").orderBy("hash")
    chosen = known.select("lang", "hash").distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= per_language)
    # at most per_language hashes of each language go to every task; copies of a text count once
    rows = known.join(F.broadcast(chosen), ["lang", "hash"]).groupBy("lang", "hash", "rank").agg(F.first("text").alias("text"))
    fit = rows.where("rank % 5 <> 0")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, Counter] = {}
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                codes, _ = letters([text])
                folded = codes.tobytes().decode("utf-32-le")
                found.setdefault(lang, Counter()).update(map("".join, zip(*(folded[k:] for k in range(ORDER)))))
        for lang, grams in found.items():
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(grams), "gram": list(grams), "n": list(grams.values())})

    counts: dict[str, Counter] = {}
    # the sample is bounded: a few tasks count it, and hand over few repeats of an n-gram
    grams = fit.select("lang", "text").coalesce(8).mapInArrow(count, "lang string, gram string, n long")
    grams = grams.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    for lang, gram, n in grams.toPandas().itertuples(index=False):
        counts.setdefault(lang, Counter())[gram] = int(n)
    if not counts:
        return None
    model = estimate(counts)
    _calibrate(model, rows.where("rank % 5 = 0").select("lang", "text"))
    return model


def _calibrate(model: CharModels, rows: DataFrame) -> None:
    """Choose the sharpness under which scores fit best, and each language's rejection limit."""
    names = {name: k for k, name in enumerate(model.languages)}

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entropy, count = model.cross_entropy(batch.column("text").to_pylist())
            truth = [names.get(lang, -1) for lang in batch.column("lang").to_pylist()]
            keep = [k for k, n in enumerate(count) if n and truth[k] >= 0]
            yield pa.RecordBatch.from_pydict({"truth": pa.array([truth[k] for k in keep], pa.int32()),
                                              "entropy": pa.array(entropy[keep].tolist(), pa.list_(pa.float64()))})

    seen = rows.mapInArrow(measure, "truth int, entropy array<double>").toPandas()
    model.limits = np.full(len(names), np.inf)
    if seen.empty:
        return
    truth, entropy = seen["truth"].to_numpy(), np.array(seen["entropy"].tolist())
    own = entropy[np.arange(len(truth)), truth]
    loss = {s: np.log(np.exp(-s * (entropy - own[:, None])).sum(axis=1).clip(max=1e300)).mean() for s in SHARPNESS}
    model.sharpness = min(loss, key=loss.get)
    for k in set(truth):
        model.limits[k] = np.quantile(own[truth == k], 0.99) * 1.2


def identify(docs: DataFrame, model: CharModels | None) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): lang_pred, score, cross_entropy, accepted.

    A null text, and one without a letter, gets ``und`` with score 0, as does every text if
    there is no model.
    """
    small_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, max_bytes=1_500_000):
            texts = batch.column("text").to_pylist()
            if shared.value is None:
                names, score, lowest, accepted = ["und"] * len(texts), np.zeros(len(texts)), np.zeros(len(texts)), np.zeros(len(texts), bool)
            else:
                names, score, lowest, accepted = shared.value.predict(texts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(score), pa.array(lowest, pa.float64()), pa.array(accepted)],
                ["doc_id", "lang_pred", "score", "cross_entropy", "accepted"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        predict, f"doc_id {kind}, lang_pred string, score double, cross_entropy double, accepted boolean")


def held_out(doc_id: str | Column, parts: int, part: int) -> Column:
    """Whether a document belongs to the part that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts == part, F.lit(False))
