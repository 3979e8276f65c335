"""Runs of repeated words against a direct search. All texts here are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import types as T

from tenantlens.llm.periodic_runs import find_runs, periodic_runs


def direct_runs(words: list) -> list[tuple[int, int, int]]:
    """Every maximal stretch per period, in order of period; a smaller period rules out its multiples."""
    found = []
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            stretch = words[start:start + length]
            smaller = any(stretch[q:] == stretch[:-q] for q in range(1, period))
            if length >= max(24, 3 * period) and not smaller:
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def direct_collapse(words: list, runs: list) -> str:
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def made_up_words(rng: random.Random) -> list[str]:
    letters = "ab" if rng.random() < 0.6 else "abcdefgh"
    words = []
    while len(words) < rng.choice([30, 60, 120]):
        block = [rng.choice(letters) for _ in range(rng.randint(1, 30))]
        if rng.random() < 0.3:
            block = block * 2 + block[:3]  # a period that holds a repeat itself
        words += block * rng.randint(1, 6) + block[:rng.randint(0, len(block))]
    return words


def test_runs_equal_a_direct_search():
    rng = random.Random(5)
    texts = [made_up_words(rng) for _ in range(150)] + [[], ["a"], ["a"] * 23, ["a"] * 24, ["a"] * 500]
    numbers = {w: i + 1 for i, w in enumerate("abcdefgh")}
    flat, ends = [], []
    for words in texts:
        flat += [numbers[w] for w in words] + [0]
        ends.append(len(flat) - 1)
    start, length, period = find_runs(np.array(flat), np.array(ends))
    begins = [0, *(e + 1 for e in ends[:-1])]
    got = {i: [] for i in range(len(texts))}
    for s, n, p in zip(start.tolist(), length.tolist(), period.tolist()):
        doc = int(np.searchsorted(ends, s))
        got[doc].append((s - begins[doc], n, p))
    assert sum(map(len, got.values())) > 100
    for i, words in enumerate(texts):
        assert got[i] == direct_runs(words), words


def test_words_that_never_repeat():
    assert [len(part) for part in find_runs(np.r_[1:400, 0], np.array([399]))] == [0, 0, 0]
    assert [len(part) for part in find_runs(np.array([0]), np.array([0]))] == [0, 0, 0]


def test_odd_rows_and_extra_columns(spark):
    loop = "x y z\t" * 9 + "end"
    rows = [(1, None, "k"), (2, "", "k"), (3, loop, None), (3, loop, None), (None, " \n ", "k"), (4, "word " * 30_000, "k"), (5, "ä b", "k")]
    docs = spark.createDataFrame(rows, T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("runs", T.StringType())]))
    got = sorted(((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs(docs).collect()), key=str)
    three = (3, [(0, 27, 3)], "x y z end")
    assert got == sorted([(1, [], ""), (2, [], ""), three, three, (None, [], ""), (4, [(0, 30_000, 1)], "word"), (5, [], "ä b")], key=str)
    assert periodic_runs(docs.limit(0)).count() == 0


def test_collapsed_text_equals_a_direct_one(spark):
    rng = random.Random(8)
    texts = {i: made_up_words(rng) for i in range(30)}
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in texts.items()], "doc_id long, text string")
    for row in periodic_runs(docs).collect():
        runs = direct_runs(texts[row.doc_id])
        assert [tuple(r) for r in row.runs] == runs
        assert row.collapsed == direct_collapse(texts[row.doc_id], runs)
