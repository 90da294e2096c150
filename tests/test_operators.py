"""Distributed numbering, exact class-balanced sampling and class interleaving."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.operators.ranking import global_positions, hash52, rank_within


def test_global_positions_match_a_single_sort(spark):
    rng = random.Random(3)
    keys = rng.sample(range(10**6), 2000)
    df = spark.createDataFrame([(k, f"v{k}") for k in keys], "k long, v string").repartition(7)
    got = {r["k"]: r["pos"] for r in global_positions(df, ["k"]).collect()}
    assert got == {k: i for i, k in enumerate(sorted(keys))}


def test_rank_within_skewed_groups(spark):
    # One group holds a third of the rows; ranks must still be exact.
    rows = [(0 if i % 3 == 0 else i % 17, f"id{i}") for i in range(3000)]
    df = spark.createDataFrame(rows, "g long, id string").withColumn("h", hash52(F.lit(1), F.col("id")))
    ranked = rank_within(df, ["g"], "h", ["id"], rank_col="r", size_col="n")
    expected = df.withColumn("r2", F.row_number().over(Window.partitionBy("g").orderBy("h", "id")) - 1)
    joined = ranked.join(expected.select("id", "r2"), "id")
    assert joined.filter(F.col("r") != F.col("r2")).count() == 0
    assert joined.count() == 3000
    limited = rank_within(df, ["g"], "h", ["id"], rank_col="r", limit=5)
    assert sorted(Counter(r["g"] for r in limited.collect()).values()) == [5] * 17


def _pool(spark, sizes):
    rows = [(label, f"c{label}/f{i:04d}") for label, n in sizes.items() for i in range(n)]
    return spark.createDataFrame(rows, "label int, id string")


def _h52(*parts) -> int:
    return int(hashlib.md5(":".join(str(p) for p in parts).encode()).hexdigest()[:13], 16)


def _python_clock_order(seed, quotas):
    """Order of draws under the exponential-clock rule, computed without Spark."""
    events = []
    for label, k in quotas.items():
        t = 0
        for d in range(k):
            u = (_h52(seed, "mix", label, d) + 0.5) / 2**52
            t += math.floor(-math.log(u) * 2**20)
            events.append((t, label, d))
    return [(label, d) for _, label, d in sorted(events)]


def test_interleave_picks_classes_uniformly():
    # Two classes of two draws: a uniform pick among live classes gives AABB
    # a quarter of the time (a uniform shuffle would give a sixth).
    trials = 4000
    aabb = sum(1 for s in range(trials) if [lab for lab, _ in _python_clock_order(s, {1: 2, 2: 2})] == [1, 1, 2, 2])
    assert abs(aabb / trials - 0.25) < 0.03
