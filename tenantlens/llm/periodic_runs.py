"""Passages that repeat themselves back to back, as loops of generated or scraped text do.

A run is a stretch of words that repeats with a smallest period q for at least ``max(24, 3 * q)``
words. Its words agree with those q further on, so two occurrences of a k-gram lie q apart on one
diagonal. For the periods from ``low`` up, the least length of a run guarantees an overlap of
``k`` words, and while ``q <= (2 * k + 1) / 3`` no other occurrence of the k-gram can stand between
the two. It is therefore enough to pair each k-gram with its next occurrence: a handful of values
of k covers every period, and no pair of a run is missed however often a k-gram occurs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tenantlens.llm.arrow import slices, small_batches

MIN_WORDS = 24
MIN_REPEATS = 3
RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def scales(longest: int) -> Iterator[tuple[int, int, int]]:
    """(k, low, high): the gram length that finds every run with a period of low to high."""
    low = 1
    while max(MIN_WORDS, MIN_REPEATS * low) <= longest:
        periods = np.arange(low, max(low, MIN_WORDS) + 1)
        k = int((np.maximum(MIN_WORDS, MIN_REPEATS * periods) - periods).min())
        high = (2 * k + 1) // 3
        yield k, low, high
        low = high + 1


class Grams:
    """Names for the k-grams of many documents laid end to end, each closed by a zero.

    Equal grams of one length share a name. A gram that occurs once, or that would reach over the
    end of its document, has the name zero. Names of twice the length come from pairs of names.
    """

    def __init__(self, words: np.ndarray):
        self.length, self.names = 1, words.astype(np.int64)

    def _pairs(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and keys of the k-grams that may occur twice, by key and position."""
        first, second = self.names[:len(self.names) - k + self.length], self.names[k - self.length:]
        at = np.flatnonzero((first > 0) & (second > 0))
        key = first[at] << 32 | second[at]
        order = np.argsort(key, kind="stable")
        return at[order], key[order]

    def next_occurrence(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Each k-gram's position and the distance to its next occurrence, where there is one."""
        while 2 * self.length <= k:
            at, key = self._pairs(2 * self.length)
            again = np.r_[False, key[1:] == key[:-1]][:len(key)]  # the key before is the same
            twice = again | np.r_[again[1:], False][:len(key)]
            self.names = np.zeros_like(self.names)
            self.names[at[twice]] = np.cumsum(~again)[twice]
            self.length *= 2
        at, key = self._pairs(k)
        same = np.flatnonzero(key[1:] == key[:-1])
        return at[same], at[same + 1] - at[same]


def extended(at: np.ndarray, lag: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, length, period) of the stretches that the seeds of each diagonal cover.

    Seeds are taken along their diagonal. One that starts inside what its lag has covered so far
    only moves the furthest covered word on; one beyond it opens a new stretch.
    """
    order = np.lexsort((at, lag))
    at, lag = at[order], lag[order]
    opens = np.flatnonzero(np.r_[True, (lag[1:] != lag[:-1]) | (at[1:] > at[:-1] + k)]) if len(at) else at
    closes = np.r_[opens[1:] - 1, len(at) - 1] if len(at) else at
    return at[opens], at[closes] - at[opens] + k + lag[opens], lag[opens]


def find_runs(words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All runs as (start, length, period), by start and period.

    ``words`` holds positive word numbers, with a zero at each position of ``ends`` that closes a
    document; no run reaches over it.
    """
    grams, found = Grams(words), [np.empty((3, 0), np.int64)]
    longest = int(np.diff(ends, prepend=-1).max(initial=1)) - 1
    for k, low, high in scales(longest):
        at, lag = grams.next_occurrence(k)
        if not len(at):
            break  # longer grams cannot occur twice either
        fits = (lag >= low) & (lag <= high)
        found.append(np.stack(extended(at[fits], lag[fits], k)))
    start, length, period = np.concatenate(found, axis=1)
    enough = np.flatnonzero(length >= np.maximum(MIN_WORDS, MIN_REPEATS * period))
    enough = enough[np.lexsort((period[enough], start[enough]))]
    return start[enough], length[enough], period[enough]


def periodic_runs(docs: DataFrame) -> DataFrame:
    """doc_id, runs (start, length and period in words, by start and period) and collapsed (the
    text's words joined by one space, without those that a run repeats after its first period).

    Words are what ASCII white space separates. A null or empty text has no runs and an empty
    ``collapsed``; repeated rows stay, each with its own result. Only ``doc_id`` and ``text`` are read.
    """
    small_batches(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [(text or "").encode("utf-8", "surrogatepass").split() for text in batch.column("text").to_pylist()]
            ends = np.cumsum([len(words) + 1 for words in texts]) - 1
            numbers = np.zeros(int(ends[-1]) + 1, np.int64)
            inside = np.ones(len(numbers), bool)
            inside[ends] = False
            numbers[inside] = pa.array([word for words in texts for word in words], pa.binary()).dictionary_encode().indices.to_numpy() + 1
            start, length, period = find_runs(numbers, ends)
            change = np.zeros(len(numbers) + 1, np.int64)  # +1 where a repeated part begins, -1 behind it
            np.add.at(change, start + period, 1)
            np.add.at(change, start + length, -1)
            repeated = np.cumsum(change) > 0
            begins = np.r_[0, ends[:-1] + 1]
            cuts = np.searchsorted(start, np.r_[begins, len(numbers)])
            runs, kept = [], []
            for words, begin, a, b in zip(texts, begins.tolist(), cuts.tolist(), cuts[1:].tolist()):
                runs.append([{"start": s - begin, "length": n, "period": p} for s, n, p in zip(start[a:b].tolist(), length[a:b].tolist(), period[a:b].tolist())])
                if b > a:
                    words = [word for word, drop in zip(words, repeated[begin:begin + len(words)].tolist()) if not drop]
                kept.append(b" ".join(words).decode("utf-8", "surrogatepass"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(runs, RUNS), pa.array(kept, pa.string())], ["doc_id", "runs", "collapsed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, runs array<struct<start:long,length:long,period:long>>, collapsed string")
