"""Quality rules over whole texts, kept in a ledger of bits.

Every rule is evaluated once. The ledger holds, for each text, the measurements and one bit per
failed rule. A policy is a named set of rules, so a new version of the policy, and the effect of
leaving a rule out, come from the bits without reading a text again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 5
SPACES = "\t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
# In bit order; a rule keeps its bit for good, new rules go to the end.
RULES = ("few_words", "repeated_words", "symbols", "repeated_lines", "exclamations", "word_length", "spaced_word_length",
         "little_text", "dense_symbols", "dense_exclamations")
BASE = ("few_words", "repeated_words")
# v2 has no upper bound on the length of words in scripts that put no spaces between them.
# v3 also counts such text by its characters, two to a word; all else it judges as v2 does.
POLICIES = {"base": BASE, "v1": RULES[:6], "v2": (*RULES[:5], "spaced_word_length"),
            "v3": ("repeated_words", "repeated_lines", *RULES[6:])}
UNSPACED = "[" + "".join(rf"\p{{Is{script}}}" for script in ("Han", "Hiragana", "Katakana", "Thai", "Lao", "Khmer", "Myanmar", "Tibetan")) + "]"


def _covered(hashes: Column) -> Column:
    """Words inside windows whose hash occurs twice or more; windows are given in text order."""
    ranked = F.array_sort(F.transform(hashes, lambda h, k: F.struct(h.alias("h"), k.alias("k"))))

    def again(ranked: Column) -> Column:
        twice = F.filter(ranked, lambda w, k: (F.get(ranked, k - 1)["h"] == w["h"]) & (k > 0) | F.coalesce(F.get(ranked, k + 1)["h"] == w["h"], F.lit(False)))
        return F.array_sort(F.transform(twice, lambda w: w["k"]))

    # a one-element array lets the sorted windows be named, and so computed only once
    starts = F.transform(F.array(ranked), again)[0]
    return F.aggregate(
        starts, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda seen, at: F.struct((seen["n"] + at + WINDOW - F.greatest(at, seen["end"])).alias("n"), (at + WINDOW).alias("end")),
        lambda seen: seen["n"])


def ledger(docs: DataFrame) -> DataFrame:
    """``row`` (the input row), ``measured`` and ``failed`` (rule bits) for every row of ``docs``.

    A null text counts as empty, and an empty one has no words, lines or symbols.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(F.translate(text, SPACES, " " * len(SPACES)), " "), "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, SPACES + " ", "") != "")
    length = F.length(text)
    cut = docs.select(F.struct("*").alias("row"), words.alias("words"), lines.alias("lines"),
                      F.length(F.translate(text, SPACES + " ", "")).alias("word_chars"),
                      (length - F.length(F.translate(text, SYMBOLS, ""))).alias("n_symbols"),
                      (length - F.length(F.translate(text, "!", ""))).alias("n_exclamations"))
    n = F.size("words")
    windows = F.when(n < WINDOW, F.array().cast("array<bigint>")).otherwise(F.transform(
        F.slice("words", 1, F.greatest(n - WINDOW + 1, F.lit(1))),
        lambda word, k: F.xxhash64(word, *(F.get("words", k + step) for step in range(1, WINDOW)))))
    # only texts with long words need their script looked at
    unspaced = F.when(F.col("word_chars") > 20 * n, F.length("row.text") - F.length(F.regexp_replace("row.text", UNSPACED, ""))).otherwise(0)
    hashed = cut.select("row", unspaced.alias("n_unspaced"), "word_chars", "n_symbols", "n_exclamations", n.alias("n_words"), windows.alias("windows"),
                        F.size("lines").alias("n_lines"), (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"))
    repeated = F.when(F.size("windows") > F.size(F.array_distinct("windows")), _covered(F.col("windows"))).otherwise(0)
    names = ("n_words", "word_chars", "n_symbols", "n_exclamations", "n_lines", "n_dup_lines", "n_unspaced")
    # a generated row keeps later filters, and with them a second evaluation, above this point
    measured = hashed.select("row", F.explode(F.array(F.struct(
        *(F.col(c).cast("long").alias(c) for c in names), repeated.cast("long").alias("n_repeat_words")))).alias("measured"))
    m = F.col("measured")
    half_words = 2 * m["n_words"] + m["n_unspaced"]
    failed = {
        "few_words": m["n_words"] < 10,
        "repeated_words": 100 * m["n_repeat_words"] > 20 * m["n_words"],
        "symbols": 10 * m["n_symbols"] > m["n_words"],
        "repeated_lines": (m["n_dup_lines"] >= 3) & (10 * m["n_dup_lines"] > 3 * m["n_lines"]),
        "exclamations": 5 * m["n_exclamations"] > m["n_words"],
        "word_length": (m["word_chars"] < 2 * m["n_words"]) | (m["word_chars"] > 20 * m["n_words"]),
        "spaced_word_length": (m["word_chars"] < 2 * m["n_words"]) | (m["word_chars"] > 20 * m["n_words"]) & (2 * m["n_unspaced"] <= m["word_chars"]),
        "little_text": half_words < 20,
        "dense_symbols": 20 * m["n_symbols"] > half_words,
        "dense_exclamations": 10 * m["n_exclamations"] > half_words,
    }
    bits = sum((F.when(failed[rule], 1 << k).otherwise(0) for k, rule in enumerate(RULES)), F.lit(0))
    return measured.withColumn("failed", bits)


def fails(policy: str) -> Column:
    """Whether a row of the ledger fails a rule of the policy."""
    return F.col("failed").bitwiseAND(sum(1 << RULES.index(rule) for rule in POLICIES[policy])) != 0


def ablation(rows: DataFrame, policy: str) -> DataFrame:
    """Per rule of the policy: texts that fail it, and those kept if this rule alone is left out."""
    mask = sum(1 << RULES.index(rule) for rule in POLICIES[policy])
    patterns = rows.groupBy("failed").count()
    rules = F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(1 << RULES.index(r)).alias("bit")) for r in POLICIES[policy])))
    each = patterns.select("failed", "count", rules.alias("r")).select("failed", "count", "r.*")
    own = F.col("failed").bitwiseAND(mask)
    return each.groupBy("rule").agg(
        F.coalesce(F.sum(F.when(own.bitwiseAND(F.col("bit")) != 0, F.col("count"))), F.lit(0)).alias("n_failed"),
        F.coalesce(F.sum(F.when(own == F.col("bit"), F.col("count"))), F.lit(0)).alias("n_gained"))


def judge(docs: DataFrame, policy: str = "v2") -> DataFrame:
    """doc_id, the measurements, base_failed, kept and the rule bits of every row of ``docs``."""
    kept = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return ledger(docs.select("doc_id", "text")).select(
        "row.doc_id", *(F.col(f"measured.{c}") for c in kept), fails("base").alias("base_failed"),
        (~fails("base") & ~fails(policy)).alias("kept"), "failed")


def keep_good(docs: DataFrame, policy: str = "v3") -> DataFrame:
    """The rows of ``docs`` that pass the policy, unchanged."""
    return ledger(docs).where(~fails(policy)).select("row.*")
