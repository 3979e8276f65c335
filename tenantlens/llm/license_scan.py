"""Short license notices in texts, exact and misspelt.

Exact phrases are counted word by word. Longer notices may have a few errors: cut into one more
piece than errors allowed, at least one piece must occur as it stands. One automaton finds all
pieces, and only the text around them goes to a regular expression that allows bounded errors.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tenantlens.llm.arrow import slices, small_batches
from tenantlens.llm.decontamination import WORD_BYTES

PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
# Notices as words; one error is allowed for every ten characters. Words in brackets tell a license
# from others with the same wording and must stand as they are.
NOTICES = {
    "licensed under the [gnu general] public license": "gpl",
    "gnu [lesser] general public license": "lgpl",
    "licensed under the [apache] license version 2 0": "apache",
    "released under the [mit] license": "mit",
    "permission is hereby granted free of charge to any person": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "licensed under [cc by nc]": "cc-by-nc",
    "creative commons [attribution]": "cc-by",
    "[mozilla] public license": "mpl",
}


def _pattern(notice: str, errors: int) -> regex.Pattern:
    """Finds the notice with up to ``errors`` errors in each part outside brackets."""
    parts = regex.split(r"[\[\]]", notice)
    return regex.compile("(?e)" + "".join(
        rf"(?<![^ ]){regex.escape(part)}(?![^ ])" if k % 2 else f"(?:{regex.escape(part)}){{e<={errors}}}" for k, part in enumerate(parts) if part))


class Notices:
    def __init__(self, notices: dict[str, str]):
        self.automaton = ahocorasick.Automaton()
        self.notices = []
        seeds: dict[str, list[tuple[int, int]]] = {}
        for number, (marked, label) in enumerate(notices.items()):
            notice = marked.replace("[", "").replace("]", "")
            errors = len(notice) // 10
            self.notices.append((notice, label, errors, _pattern(marked, errors)))
            cuts = [round(len(notice) * k / (errors + 1)) for k in range(errors + 2)]
            for a, b in zip(cuts, cuts[1:]):
                seeds.setdefault(notice[a:b], []).append((number, b))
        for seed, uses in seeds.items():
            self.automaton.add_word(seed, uses)
        self.automaton.make_automaton()

    def find(self, text: str) -> list[tuple[str, int, int, float]]:
        """(label, start, end, similarity) of each notice in a text of words and single spaces."""
        near: dict[int, list[list[int]]] = {}
        for last, uses in self.automaton.iter(text):
            for number, stop in uses:
                notice, _, errors, _ = self.notices[number]
                start = last + 1 - stop - errors
                spans, end = near.setdefault(number, []), start + len(notice) + 2 * errors
                if spans and start <= spans[-1][1]:
                    spans[-1][1] = max(end, spans[-1][1])
                else:
                    spans.append([start, end])
        found = []
        for number, spans in near.items():
            notice, label, errors, pattern = self.notices[number]
            for start, end in spans:
                at = max(0, start)
                while match := pattern.search(text, at, min(end, len(text))):
                    at = match.start() + 1
                    if sum(match.fuzzy_counts) <= errors:
                        at = match.end()
                        found.append((label, match.start(), match.end(), 1 - sum(match.fuzzy_counts) / len(notice)))
        return found


def scan(text: str | None, notices: Notices) -> tuple:
    """n_words, places of exact phrases, first and last of them, their labels, all labels, the
    best similarity, and the first and last word of each notice."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()
    joined = b" %b " % b" ".join(words)
    starts, base = [], set()
    for phrase, label in PHRASES.items():
        wanted, at = b" %b " % phrase.encode(), -1
        while (at := joined.find(wanted, at + 1)) >= 0:
            starts.append(at)
            base.add(label)
    first, last = ((joined.count(b" ", 0, at) for at in (min(starts), max(starts))) if starts else (None, None))
    plain = joined.decode("utf-8", "replace")
    found = notices.find(plain)
    spans = []
    if found:
        # every word has one space before it, so the spaces up to a letter number its word
        spaces = np.flatnonzero(np.frombuffer(plain.encode("utf-32-le"), "<u4") == ord(" "))
        ends = np.array([(a + 1, b - 1) for _, a, b, _ in found])
        spans = [{"label": label, "first": a, "last": b, "similarity": s} for (label, *_, s), (a, b) in zip(found, (np.searchsorted(spaces, ends) - 1).tolist())]
    best = 1.0 if base else max((s for *_, s in found), default=0.0)
    return (len(words), len(starts), first, last,
            ",".join(sorted(base)), ",".join(sorted(base | {label for label, *_ in found})), best, spans)


COLUMNS = {"n_words": pa.int64(), "n_base": pa.int64(), "first_word": pa.int64(), "last_word": pa.int64(), "base_labels": pa.string(),
           "labels": pa.string(), "score": pa.float64(),
           "spans": pa.list_(pa.struct([("label", pa.string()), ("first", pa.int32()), ("last", pa.int32()), ("similarity", pa.float64())]))}


def find_licenses(docs: DataFrame, notices: dict[str, str] | None = None) -> DataFrame:
    """License phrases and notices of every row of ``docs`` (doc_id, text).

    Word numbers start at 0. A null or empty text has no words, empty labels and score 0.
    """
    small_batches(docs.sparkSession)
    wanted = notices or NOTICES

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Notices(wanted)
        for batch in slices(batches):
            columns = zip(*(scan(text, own) for text in batch.column("text").to_pylist()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, COLUMNS.values()))], ["doc_id", *COLUMNS])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, "
             "spans array<struct<label: string, first: int, last: int, similarity: double>>")
