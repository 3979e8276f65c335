"""The prefix trie against one built from a dictionary of prefixes. All chat turns are made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from tenantlens.llm import prefix_trie


def direct(conversations: dict) -> dict:
    """(smallest conversation, depth) to its parent, totals and the conversations that end there."""
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    nodes = {}
    for path, own in members.items():
        below = [p for p in members if p[:len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = [p for p in below if not any(q[:len(p)] == p and len(q) > len(p) for q in below)]
        saved = sum((len(members[p]) - 1) * len((p[-1][1] if p else "").split()) for p in below)
        parent = min(members[path[:-1]]) if path else None
        nodes[min(own), len(path)] = (parent, len(own), len(children), len(leaves), saved, sorted(c for c in own if len(conversations[c]) == len(path)))
    return nodes


def built(spark, conversations: dict) -> dict:
    rows = [(c, k, role, text, "x") for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, head string")
    nodes, ends = prefix_trie.prefix_trie(turns, spark.createDataFrame([(c,) for c in conversations], "conv_id long"))
    at = defaultdict(list)
    for row in ends.collect():
        at[bytes(row.ending)].append(row.conv_id)
    return {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, sorted(at[bytes(r.ending)]) if r.ending else []) for r in nodes.collect()}


@pytest.mark.parametrize("container", [prefix_trie.CONTAINER, 2])
def test_equals_a_direct_trie(spark, monkeypatch, container):
    monkeypatch.setattr(prefix_trie, "CONTAINER", container)
    rng = random.Random(4)
    opening = [("system", "answer in one short line"), ("user", "hello there")]
    conversations = {}
    for c in rng.sample(range(1000), 40):
        own = [(rng.choice(["user", "assistant"]), rng.choice(["yes", "no thanks", "well then ok"])) for _ in range(rng.randint(0, 4))]
        conversations[c] = (opening if rng.random() < 0.7 else []) + own
    conversations |= {2000 + i: opening for i in range(6)} | {3000: []}
    assert built(spark, conversations) == direct(conversations)


def test_odd_rows(spark):
    rows = [(1, None, None, "a b"), (1, 0, "user", None), (2, None, "", "a b"), (2, 5, "user", ""), (2, 5, "user", ""), (None, 1, "user", "lost")]
    nodes, ends = prefix_trie.prefix_trie(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert sorted((r.depth, r.conv_id, r.n_convs, r.n_leaves, r.saved_tokens) for r in nodes.collect()) == [(0, 1, 2, 1, 2), (1, 1, 2, 1, 2), (2, 1, 2, 1, 0), (3, 2, 1, 1, 0)]
    assert sorted(r.conv_id for r in ends.collect()) == [1, 2]
    empty, _ = prefix_trie.prefix_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert empty.count() == 0
