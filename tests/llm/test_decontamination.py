"""Benchmark passages made up for the tests."""

from __future__ import annotations

import pytest

from tenantlens.llm import decontamination


@pytest.mark.parametrize("slice_chars", [10, 1_000_000])
def test_items_without_an_id_count_as_leaks(spark, slice_chars):
    docs = spark.createDataFrame([(1, "so one two three"), (2, "four five"), (3, "clean")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(None, "one two three"), (None, "four five"), ("a", "four five")], "item_id string, text string")
    got = {r.doc_id: (r.n_hit, r.n_items, r.items, r.contaminated) for r in decontamination.find_benchmark(docs, benchmark, slice_chars=slice_chars).collect()}
    assert got == {1: (3, 0, [], True), 2: (2, 1, ["a"], True), 3: (0, 0, [], False)}
