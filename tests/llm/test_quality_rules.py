"""Quality rules on texts made up for the tests."""

from __future__ import annotations

from tenantlens.llm import quality_rules


def test_scripts_without_spaces_may_have_long_words(spark):
    chinese = " ".join(chr(0x4E00 + k) * 2 + "今天天气很好，我们一起去公园散步，然后回家吃饭。" for k in range(12))
    thai = " ".join(chr(0x0E01 + k) + "วันนี้อากาศดีมากเราไปเดินเล่นที่สวน" for k in range(12))
    junk = " ".join(f"{k:02d}" + "qwertyuiop" * 3 for k in range(12))
    docs = spark.createDataFrame(enumerate([chinese, thai, junk, junk + " 今天"]), "doc_id long, text string")
    assert {r.doc_id for r in quality_rules.keep_good(docs).collect()} == {0, 1}
    assert {r.doc_id for r in quality_rules.judge(docs).where("kept").collect()} == {0, 1}
    assert quality_rules.keep_good(docs, "v1").count() == 0


def test_texts_without_any_space_are_kept(spark):
    sentences = lambda *parts: "".join(part + chr(first + k) + end for k in range(60) for part, first, end in parts)
    chinese = sentences(("今天天气很好，我们一起去", 0x4E00, "公园散步。"))
    japanese = sentences(("きょうはてんきがいいので", 0x4E00, "こうえんへいきます。"))
    thai = sentences(("วันนี้อากาศดีมาก", 0x0E01, "เราไปเดินเล่นที่สวน"))
    docs = spark.createDataFrame(enumerate([chinese, japanese, thai, chinese[:15], "x" * 900, "one two three"]), "doc_id long, text string")
    assert {r.doc_id for r in quality_rules.keep_good(docs).collect()} == {0, 1, 2}
    assert quality_rules.judge(docs).where("base_failed").count() == 6


def test_policies_agree_on_texts_with_spaces(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    rows = quality_rules.ledger(docs)
    assert rows.where(quality_rules.fails("v2") != quality_rules.fails("v3")).count() == 0
