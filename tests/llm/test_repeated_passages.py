"""Removal of repeated passages against a direct search. All texts here are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tenantlens.llm import repeated_passages
from tenantlens.llm.column_order import repeated_windows
from tenantlens.llm.repeated_passages import remove_repeats


def direct(docs: dict, size: int) -> dict:
    """For each document the bytes that stay and the removed runs, by a set of all windows so far."""
    seen, result = set(), {}
    for doc_id in sorted(docs):
        text = (docs[doc_id] or "").encode()
        gone = [False] * len(text)
        for i in range(len(text) - size + 1):
            window = text[i:i + size]
            if window in seen:
                gone[i:i + size] = [True] * size
            seen.add(window)
        runs = [i for i in range(len(text)) if gone[i] and not (i and gone[i - 1])]
        result[doc_id] = (bytes(b for b, g in zip(text, gone) if not g), len(runs), sum(gone))
    return result


def found(docs) -> dict:
    return {r.doc_id: (bytes(r.kept), len(r.removed), sum(s["to"] - s["from"] for s in r.removed)) for r in remove_repeats(docs).collect()}


def made_up_documents(rng: random.Random, n: int) -> dict:
    prose = lambda k: "".join(rng.choice("abcdefg é\n") for _ in range(k))
    passages = [prose(rng.randint(99, 400)) for _ in range(6)]
    docs = {}
    for i in range(n):
        parts = [rng.choice(passages) if rng.random() < 0.5 else prose(rng.randint(0, 300)) for _ in range(rng.randint(1, 6))]
        text = "".join(parts)
        if docs and rng.random() < 0.3:  # a near copy
            text = rng.choice(list(docs.values()))
            at = rng.randint(0, len(text))
            text = text[:at] + "X" + text[at:]
        docs[i] = text
    return docs | {n: "ab" * 200, n + 1: "-" * 300, n + 2: None, n + 3: "", n + 4: "-" * 99, n + 5: docs[0]}


@pytest.mark.parametrize("block", [repeated_passages.BLOCK, 3])
def test_equals_a_direct_search(spark, monkeypatch, block):
    monkeypatch.setattr(repeated_passages, "BLOCK", block)
    monkeypatch.setattr(repeated_passages, "TOGETHER", 50)
    docs = made_up_documents(random.Random(3), 60)
    assert found(spark.createDataFrame(list(docs.items()), "doc_id long, text string")) == direct(docs, 100)


def test_odd_rows_and_extra_columns(spark):
    line = "The same made-up line of more than one hundred letters stands in several of these small documents here."
    rows = [(None, line, "a"), (None, None, "a"), (2, line, None), (2, line, "b"), (2, line + "!", "b"), (3, "x" + line, "c")]
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string, start string")).collect()
    assert sorted((r.doc_id or 0, len(r.kept)) for r in got if r.doc_id != 2) == [(0, 0), (0, len(line)), (3, 1)]
    assert sorted(len(r.kept) for r in got if r.doc_id == 2) == [0, 0, 1]
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_windows_equal_a_direct_search():
    rng = random.Random(1)
    for _ in range(200):
        anchor = "".join(rng.choice("ab") for _ in range(3))
        sides = [("".join(rng.choice("aab") for _ in range(rng.randint(0, 6))), "".join(rng.choice("aab") for _ in range(rng.randint(0, 6)))) for _ in range(rng.randint(1, 12))]
        seen, expected = {}, []
        for i, (left, right) in enumerate(sides):
            for start in range(len(left + anchor + right) - 4):
                window = start - len(left), (left + anchor + right)[start:start + 5]
                if seen.setdefault(window, i) != i:
                    expected.append((i, start))
        string, start = repeated_windows([(a + anchor + b).encode() for a, b in sides], np.array([len(a) for a, _ in sides]), 5)
        assert list(zip(string.tolist(), start.tolist())) == expected
