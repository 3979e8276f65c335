"""The prefix trie of all conversations: which openings are shared, and what sharing them saves.

A node is a distinct sequence of first turns. The trie is built as a burst trie. Conversations wait
in containers under a head, the turns that they share. A container with too many bursts: its head
grows by all turns that every member shares, and the members are dealt to new containers by their
next turn. Containers of a bounded size remain; each is sorted and swept into nodes once. The few
nodes above them, along the heads, are then summed up from below.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantlens.llm.arrow import small_batches
from tenantlens.llm.scratch import Scratch

# Different conversations that a container may hold before it bursts.
CONTAINER = 20_000
WORD = r"[^\x20\x09-\x0D]+"
TOTALS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]


def sequences(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: conv_id, path (an id for each turn, then an empty one) and words
    (of each turn, after a zero for the root)."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct("turn", role.alias("role"), F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))).alias("id"),
                    F.regexp_count(text, F.lit(WORD)).alias("words"))
    found = turns.where(F.col("conv_id").isNotNull()).select("conv_id", turn.alias("turn"))
    if conversations is not None:
        found = found.unionByName(conversations.where(F.col("conv_id").isNotNull()).select("conv_id"), allowMissingColumns=True)
    # collect_list leaves out nulls, so a conversation without turns gets an empty list
    ordered = found.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return ordered.select("conv_id", F.concat("turns.id", F.array(F.lit(b""))).alias("path"), F.concat(F.array(F.lit(0)), "turns.words").alias("words"))


def sweep(rows: list[dict], top: int) -> dict[str, list]:
    """The nodes from depth ``top`` on of one container, whose rows are sorted by path.

    A node comes before those below it, so totals are handed up from the last to the first.
    """
    depth, above, words, ending, conv, n = [], [], [], [], [], []
    line: list[int] = []  # the nodes of the latest path, from ``top`` on
    last: list = []
    for row in rows:
        path = row["path"][:-1]
        common = next((k for k, (a, b) in enumerate(zip(path, last)) if a != b), min(len(path), len(last)))
        del line[max(0, common - top + 1):]
        for d in range(top + len(line), len(path) + 1):
            above.append(line[-1] if line else -1)
            line.append(len(depth))
            depth.append(d)
            words.append(row["words"][d])
            ending.append(None)
            conv.append(None)
            n.append(0)
        conv[line[-1]], n[line[-1]], ending[line[-1]] = row["conv_id"], row["n_convs"], row["ending"]
        last = path
    children, leaves, saved = [0] * len(depth), [0] * len(depth), [0] * len(depth)
    for i in range(len(depth) - 1, -1, -1):
        leaves[i] = leaves[i] or 1
        saved[i] += (n[i] - 1) * words[i]
        if (up := above[i]) >= 0:
            conv[up] = conv[i] if conv[up] is None else min(conv[up], conv[i])
            n[up] += n[i]
            children[up] += 1
            leaves[up] += leaves[i]
            saved[up] += saved[i]
    return {"depth": depth, "parent_conv_id": [conv[up] if up >= 0 else None for up in above], "ending": ending,
            "conv_id": conv, "n_convs": n, "n_children": children, "n_leaves": leaves, "saved_tokens": saved}


def swept(containers: DataFrame) -> DataFrame:
    """The nodes of all containers. ``under`` names the head above a container's first node. A
    container whose only conversation has ended at its head gives a row without depth."""
    kind = containers.schema["conv_id"].dataType.simpleString()
    schema = (f"head binary, under binary, depth int, parent_conv_id {kind}, ending binary, conv_id {kind}, "
              "n_convs long, n_children long, n_leaves long, saved_tokens long")
    names = [part.split()[0] for part in schema.split(", ")]

    def nodes(rows: list[dict]) -> dict[str, list]:
        top = rows[0]["top"]
        if top == len(rows[0]["path"]):
            own = rows[0]
            found = {"depth": [None], "parent_conv_id": [None], "n_children": [0], "n_leaves": [0], "saved_tokens": [0]}
            found |= {c: [own[c]] for c in ("ending", "conv_id", "n_convs")}
        else:
            found = sweep(rows, top)
        size = len(found["depth"])
        return found | {"head": [rows[0]["head"]] * size, "under": [rows[0]["under"]] + [None] * (size - 1)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        types = None
        for batch in batches:
            own = batch.schema.field("conv_id").type
            types = dict(zip(names, [pa.binary(), pa.binary(), pa.int32(), own, pa.binary(), own] + [pa.int64()] * 4))
            for row in batch.to_pylist():
                if held and held[0]["head"] != row["head"]:
                    yield to_batch(nodes(held), types)
                    held = []
                held.append(row)
        if held:
            yield to_batch(nodes(held), types)

    def to_batch(found: dict[str, list], types: dict) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(found[c], types[c]) for c in names], names)

    return containers.repartition("head").sortWithinPartitions("head", "path").mapInArrow(run, schema)


def burst(containers: DataFrame, crowded: DataFrame) -> DataFrame:
    """The members of ``crowded`` heads in new containers, dealt by the first turn they do not share."""
    following = F.get("path", F.col("branch"))
    return containers.drop("under", "top").join(crowded.select("head", "branch"), "head").select(
        F.unhex(F.md5(F.concat("head", following))).alias("head"), F.col("head").alias("under"), (F.col("branch") + 1).alias("top"),
        "path", "words", "ending", "conv_id", "n_convs")


def summed_up(heads: DataFrame, below: DataFrame) -> DataFrame:
    """The nodes along burst ``heads``, from the first nodes ``below`` them. All nodes of a head have
    the same members; the deepest is the one that branches."""
    total = below.groupBy(F.col("under").alias("head")).agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.count("depth").alias("branches"), F.sum("n_leaves").alias("n_leaves"),
        F.sum("saved_tokens").alias("saved"), F.max(F.when(F.col("depth").isNull(), F.col("ending"))).alias("ends"))
    at = heads.join(total, "head").select("*", F.explode(F.sequence("top", "branch")).alias("depth"))
    first, last = F.col("depth") == F.col("top"), F.col("depth") == F.col("branch")
    words = F.aggregate(F.slice("words", F.col("depth") + 1, F.col("branch") - F.col("depth") + 1), F.lit(0).cast("long"), lambda a, w: a + w)
    return at.select("head", F.when(first, F.col("under")).alias("under"), "depth", F.when(~first, F.col("conv_id")).alias("parent_conv_id"),
                     F.when(last, F.col("ends")).alias("ending"), "conv_id", "n_convs", F.when(last, F.col("branches")).otherwise(1).alias("n_children"),
                     "n_leaves", (F.col("saved") + (F.col("n_convs") - 1) * words).alias("saved_tokens"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The trie's nodes, and where each conversation ends.

    ``turns`` holds conv_id, turn, role and text. Turns are in order of ``turn``, null first, then of
    role and a hash of the text; repeated rows are turns of their own. A null role or text is empty,
    and rows without conv_id are left out. ``conversations`` may name more conversations (conv_id),
    such as those without turns. Without any conversation there are no nodes.

    Nodes: conv_id (the smallest of its conversations; with ``depth`` it names the node), depth,
    parent_conv_id (null for the root), n_convs, n_children, n_leaves, saved_tokens (words of the last
    turn that all but one conversation need not read again, over the node and all below it) and
    ending (null if no conversation ends there). The second table has conv_id and ending. A
    conversation's turns are held together as 16 bytes and a number each, without their texts.
    """
    small_batches(turns.sparkSession)
    scratch = Scratch(turns.sparkSession, "prefix-trie")
    found = scratch.store(sequences(turns, conversations).withColumn("ending", F.unhex(F.md5(F.array_join(F.transform("path", F.hex), "").cast("binary")))), "sequences")
    kinds = found.groupBy("path", "words", "ending").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
    containers = scratch.store(kinds.select(F.lit(b"").alias("head"), F.lit(None).cast("binary").alias("under"), F.lit(0).alias("top"), *kinds.columns), "containers-0")
    heads: list[DataFrame] = []
    while True:
        groups = containers.groupBy("head", "under", "top").agg(F.count("*").alias("n"), F.min("path").alias("low"), F.max("path").alias("high"), F.min_by("words", "path").alias("words"))
        crowded = groups.where(F.col("n") > CONTAINER)
        if crowded.isEmpty():
            break
        # what the first and the last path share, all share
        branch = F.array_position(F.zip_with("low", "high", lambda a, b: a.eqNullSafe(b)), False) - 1
        heads.append(scratch.store(crowded.select("head", "under", "top", "words", branch.cast("int").alias("branch")), f"heads-{len(heads)}"))
        rest = containers.join(heads[-1], "head", "left_anti")
        containers = scratch.store(rest.unionByName(burst(containers, heads[-1])), f"containers-{len(heads)}")
    nodes = scratch.store(swept(containers), "nodes")
    upper: list[DataFrame] = []
    for level in reversed(heads):
        below = nodes.join(level.select(F.col("head").alias("under")), "under", "left_semi")
        upper.append(scratch.store(summed_up(level, below), f"upper-{len(upper)}"))
        nodes = nodes.unionByName(upper[-1])
    if upper:
        above = reduce(DataFrame.unionByName, upper).select(F.col("head").alias("under"), F.col("conv_id").alias("above")).distinct()
        nodes = nodes.join(above, "under", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
    return nodes.where(F.col("depth").isNotNull()).select("conv_id", "depth", "parent_conv_id", *TOTALS, "ending"), found.select("conv_id", "ending")
