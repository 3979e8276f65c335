"""Secrets in texts, with a random forest that takes out false positives.

Long runs of key-like characters are candidates, and so is whatever is assigned to a credential name
or stands as the password of an address. The forest judges each by its length, its changes
between kinds of characters, the share of it that known words cover, the path it comes from and
the words beside it. Spark's own functions and its machine-learning library do all the work.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantlens.llm.scratch import Scratch

NAME = r"(?i:token|secret|passw(?:or)?d|passphrase|pwd|api.?key|access.?key|private.?key|auth|credential)"
# Sixteen or more key-like characters in a row, with a digit among them; not the name that a credential is assigned to.
KEY_LIKE = (r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?![A-Za-z0-9_-]*" + NAME + r"""[\\"'`\])]{0,2}[ \t]{0,3}[=:](?!=))"""
            r"[A-Za-z0-9+/_-]{16,}={0,2}")
ASSIGNING = NAME + r"""[\\"'`\])]{0,2}[ \t]{0,3}[=:]{1,3}>?\s{0,3}"""
# What stands for a value that is elsewhere, or for none: variables, templates, masks, types and empty values.
REFERENCE = r"""(?:\$[{(]|\$[A-Z_]+\b|\{\{|<[^<>\r\n]*>|%[sd]\b|\*+(?![^\s"'`])|(?i:none|null|nil|true|false|undefined|str|string|bytes)(?![^\s"'`,;)\]}]))"""
CODE = r"(?:[A-Za-z_][\w.]*[(\[]|(?:self|this|os|process|config|settings|args|options|request|env)\.[A-Za-z_])"
# Before the password of an address such as scheme://user:password@host.
LOGIN = r"://[^\s/:@]{0,64}:"
# Any value assigned to a credential name: up to the closing quote, or else up to a space or quote. The first test is quick and rules out most places.
ASSIGNED_VALUE = r"""(?<=[=:>\s"'`])(?<=[=:]>?\s{0,3}\\?["'`]?)(?:""" + "|".join(
    [rf"(?<={ASSIGNING}\\?{quote})(?!{REFERENCE})[^{quote}\r\n]+?(?=\\?{quote})" for quote in "\"'`"]
    + [rf"""(?<={ASSIGNING})(?![=:>]+(?:[\s"'`]|$)|{REFERENCE}|{CODE})[^\s"'`\\][^\s"'`]*(?<![.,;)\]}}\\])""",
       rf"""(?<=:)(?<={LOGIN})(?!{REFERENCE})[^\s/@"'`]+(?=@[A-Za-z0-9\[])"""]) + ")"
CANDIDATE = f"{ASSIGNED_VALUE}|{KEY_LIKE}"
CREDENTIAL = rf"(?:{NAME}\W{{0,13}}|{LOGIN})$"
ASSIGNED = r"""[=:]>?\s*\\?["'`]?$"""
PLACEHOLDER = r"(?i)(example|sample|dummy|changeme|placeholder|xxxx|1234567|your[ _-]|\*{3})"
TEST_PATH = r"(?i)(^|[/_.-])(tests?|examples?|samples?|fixtures?|docs?)([/_.-]|$)"
FEATURES = ("length", "changes", "digits", "different", "known", "credential", "assigned", "quoted", "test_path", "placeholder", "prose")
CONTEXT = 48
MARK = "[secret removed]"


def _parts(text: Column) -> tuple[Column, Column]:
    """The candidates of a text, and the text between them."""
    return F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)), F.split(text, CANDIDATE, -1)


def candidates(cut: DataFrame, path: str) -> DataFrame:
    """One row per candidate of ``cut`` (``row``, ``number``, ``between``, ``values``)."""
    before = F.aggregate(F.slice("between", 1, F.col("position") + 1), F.lit(0), lambda n, part: n + F.length(part))
    earlier = F.aggregate(F.slice("values", 1, F.col("position")), F.lit(0), lambda n, part: n + F.length(part))
    each = cut.select("row", "number", "between", "values", F.posexplode("values").alias("position", "value"))
    return each.select(
        "row", "number", "position", "value", (before + earlier).alias("start"),
        F.right(F.get("between", F.col("position")), F.lit(CONTEXT)).alias("before"),
        # a credential name can be part of the candidate before
        F.right(F.concat(F.coalesce(F.get("values", F.col("position") - 1), F.lit("")), F.get("between", F.col("position"))), F.lit(CONTEXT)).alias("lead"),
        F.left(F.get("between", F.col("position") + 1), F.lit(CONTEXT)).alias("after"),
        F.coalesce(F.col(f"row.{path}").cast("string"), F.lit("")).alias("path"))


def known_words(found: DataFrame, most: int = 300) -> list[str]:
    """Words of four letters or more that stand beside most candidates."""
    words = F.explode(F.array_distinct(F.split(F.lower(F.concat_ws(" ", "before", "after")), r"[^\p{L}]+")))
    rows = found.select(words.alias("word")).where("length(word) >= 4").groupBy("word").count().orderBy(F.desc("count"), "word").limit(most)
    return [row.word for row in rows.collect()]


def features(found: DataFrame, known: list[str]) -> DataFrame:
    value, size = F.col("value"), F.length("value")
    runs = value
    for kind, mark in (("[a-z]+", "a"), ("[A-Z]+", "A"), ("[0-9]+", "0")):
        runs = F.regexp_replace(runs, kind, mark)
    rest = F.lower("value")
    if known:
        rest = F.regexp_replace(rest, "|".join(sorted(known, key=lambda w: (-len(w), w))), "")
    flag = lambda test: F.coalesce(test, F.lit(False)).cast("double")
    return found.withColumns({
        "length": size.cast("double"),
        "changes": F.length(runs) / size,
        "digits": F.length(F.regexp_replace(value, "[^0-9]", "")) / size,
        "different": F.size(F.array_distinct(F.split(F.lower(value), ""))).cast("double"),
        "known": 1 - F.length(rest) / size,
        "credential": flag(F.col("lead").rlike(CREDENTIAL)),
        "assigned": flag(F.col("lead").rlike(ASSIGNED)),
        "quoted": flag(F.col("after").rlike("^[\"'`]")),
        "test_path": flag(F.col("path").rlike(TEST_PATH)),
        "placeholder": flag(value.rlike(PLACEHOLDER)),
        # a plain word after a colon, in a sentence that goes on
        "prose": flag(F.col("lead").rlike(r":\s*$") & value.rlike(r"^\p{L}+$") & F.col("after").rlike(r"^[,;]? +\p{L}")),
    })


def label(found: DataFrame) -> DataFrame:
    """Findings that need no judgement, with ``is_secret``: a varied value assigned to a credential
    name is one; a placeholder and a word of a sentence is none, nor is a plain number or a value
    made of known words without such a name."""
    clear = (F.col("placeholder") == 1) | (F.col("prose") == 1)
    sure = (F.col("credential") + F.col("assigned") == 2) & (F.col("different") >= 5) & ~clear & (F.col("known") < 0.5)
    none = (F.col("digits") == 1) | (F.col("known") >= 0.5)
    return found.withColumn("is_secret", F.when(sure, 1.0).when(clear | none & (F.col("credential") == 0), 0.0)).where("is_secret is not null")


def learn(labelled: DataFrame, most: int = 20000, trees: int = 20, depth: int = 5) -> RandomForestClassificationModel | None:
    """A forest from labelled findings (FEATURES and is_secret).

    Equal findings become one row with their number as its weight. Of each kind at most ``most``
    different rows are used, chosen by hash, and weighted so that they stand for all of the kind.
    Returns None unless both kinds are there.
    """
    different = labelled.groupBy(*FEATURES, "is_secret").agg(F.count("*").cast("double").alias("weight"))
    sizes = {row.is_secret: row["count"] for row in different.groupBy("is_secret").count().collect()}
    if not {0.0, 1.0} <= sizes.keys():
        return None
    none, secret = (different.where(F.col("is_secret") == kind).orderBy(F.xxhash64(*FEATURES), *FEATURES).limit(most)
                    .withColumn("weight", F.col("weight") * max(1.0, sizes[kind] / most)) for kind in (0.0, 1.0))
    assembled = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(none.unionByName(secret))
    # every tree sees all rows, as a draw could miss the one row that stands for most findings
    return RandomForestClassifier(labelCol="is_secret", weightCol="weight", bootstrap=False, numTrees=trees, maxDepth=depth, seed=1).fit(assembled)


def judge(found: DataFrame, forest: RandomForestClassificationModel | None) -> DataFrame:
    """``found`` with ``score``; without a forest, a credential name decides, and an assignment adds to it."""
    if forest is None:
        return found.withColumn("score", F.col("credential") * (1 + F.col("assigned")) / 2 * (1 - F.col("placeholder")))
    scored = forest.transform(VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(found))
    return scored.withColumn("score", vector_to_array("probability")[1])


def _judged(docs: DataFrame, path: str, scratch: Scratch, labelled: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """The texts that hold candidates, cut up and numbered, and every candidate with its score."""
    values, between = _parts(F.col("text"))
    some = docs.where(F.col("text").rlike(CANDIDATE))
    cut = scratch.store(some.select(F.struct("*").alias("row"), values.alias("values"), between.alias("between"),
                                    F.monotonically_increasing_id().alias("number")), "texts")
    found = candidates(cut, path)
    found = scratch.store(features(found, known_words(found)).drop("row"), "candidates")
    return cut, judge(found, learn(label(found) if labelled is None else labelled))


def find_secrets(docs: DataFrame, path: str = "source", threshold: float = 0.5, labelled: DataFrame | None = None) -> DataFrame:
    """doc_id, start (characters before it), length, score and sha256 of every secret in ``docs``.

    ``path`` names the column that says where a text comes from. ``labelled`` has findings with
    FEATURES and is_secret to learn from; without it, the findings that need no judgement serve.
    Null and empty texts have no secrets; repeated rows report theirs each.
    """
    scratch = Scratch(docs.sparkSession, "secrets")
    cut, found = _judged(docs, path, scratch, labelled)
    return (found.where(F.col("score") >= threshold).join(cut.select("number", "row.doc_id"), "number")
            .select("doc_id", "start", F.length("value").alias("length"), "score", F.sha2("value", 256).alias("sha256")))


def remove_secrets(docs: DataFrame, path: str = "source", threshold: float = 0.5, labelled: DataFrame | None = None) -> DataFrame:
    """``docs`` with a mark in place of every secret; all rows stay."""
    cut, found = _judged(docs, path, Scratch(docs.sparkSession, "secrets"), labelled)
    secret = found.where(F.col("score") >= threshold).groupBy("number").agg(F.collect_set("position").alias("secrets"))
    kept = lambda k: F.when(F.array_contains(F.coalesce("secrets", F.array().cast("array<int>")), k), F.lit(MARK)).otherwise(F.coalesce(F.get("values", k), F.lit("")))
    text = F.array_join(F.transform("between", lambda part, k: F.concat(part, kept(k))), "")
    mended = cut.join(secret, "number", "left").select(*((text if c == "text" else F.col("row").getField(c)).alias(c) for c in docs.columns))
    return docs.where(~F.coalesce(F.col("text").rlike(CANDIDATE), F.lit(False))).unionByName(mended)
