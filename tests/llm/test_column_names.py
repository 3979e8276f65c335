"""Stages that hand rows on keep columns of any name. The texts are made up for the tests."""

from __future__ import annotations

import pytest

from tenantlens.llm import decontamination, quality_rules, secret_scan, simhash

GOOD = "A clean text says something plain about the old town, its people and the river that runs beside it."


@pytest.mark.parametrize("stage", [quality_rules.keep_good, simhash.drop_near_duplicates, secret_scan.remove_secrets,
                                   lambda docs: decontamination.remove_contaminated(docs, docs.selectExpr("doc_id as item_id", "'other words' as text"))],
                         ids=["quality rules", "near duplicates", "secrets", "benchmark leaks"])
def test_dotted_and_clashing_names_stay(spark, stage):
    names = ["meta.url", "row", "words", "values", "number", "fingerprint", "spans", "__mended"]
    text = GOOD + ' password = "hunter2!"'
    docs = spark.createDataFrame([(1, text, "src", *names)], ["doc_id", "text", "source", *names])
    result = stage(docs)
    assert result.columns == docs.columns
    assert [tuple(r)[3:] for r in result.collect()] == [tuple(names)]
