"""The trie of conversation beginnings against a plain one, on invented turns."""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import functions as F

from tessera.llm.prefix_trie import prefix_trie


def test_trie_matches_a_plain_one(spark):
    rng = random.Random(3)
    # Made-up turns; few texts, so that beginnings are shared, and up to 15 turns, so that they span several blocks.
    texts = {c: [(rng.choice(["user", None]), rng.choice(["a", "é", None])) for _ in range(rng.randrange(15))] for c in range(60)}
    texts |= {100 + c: texts[c] for c in range(0, 60, 2)} | {200: [], 201: []}
    rows = [(c, t if t else None, role, text, 1) for c, turns in texts.items() for t, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 0, "user", "a", 1)], "conv_id long, turn long, role string, text string, depth int")
    nodes, ends = prefix_trie(turns, spark.createDataFrame([(c,) for c in (0, 200, 201, None)], "conv_id long"), width=3)

    plain = {c: tuple((role or "", text or "") for role, text in turns) for c, turns in texts.items()}
    plain = {c: p for c, p in plain.items() if p or c in (0, 200, 201)}
    members = defaultdict(set)
    for c, path in plain.items():
        for d in range(len(path) + 1):
            members[path[:d]].add(c)
    expected = set()
    for path, inside in members.items():
        below = [p for p in members if p[: len(path)] == path]
        parent = min(members[path[:-1]]) if path else None
        children = sum(len(p) == len(path) + 1 for p in below)
        leaves = sum(not any(q[:-1] == p for q in members if q) for p in below)
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        expected.add((min(inside), len(path), parent, len(inside), children, leaves, saved))
    found = nodes.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes").collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected
    ended = ends.join(nodes.select("node", F.col("conv_id").alias("owner"), "depth"), "node").collect()
    assert {r.conv_id: (r.owner, r.depth) for r in ended} == {c: (min(members[p]), len(p)) for c, p in plain.items()}


def test_no_conversations_give_no_nodes(spark):
    nodes, ends = prefix_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert (nodes.count(), ends.count()) == (0, 0)
