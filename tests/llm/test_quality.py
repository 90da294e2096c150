"""Quality rules: what they learn, and that compiled rules score like a plain evaluation."""

from __future__ import annotations

import math
import os
import random

from pyspark.sql import functions as F

from tessera.llm.quality import held_out, learn, quality, quality_scores, rules_of, text_statistics, with_statistics


def test_rules_follow_every_way_down():
    printed = """Forest
  Tree 0 (weight 1.0):
    If (feature 0 <= 1.5)
     If (feature 1 <= 2.0)
      Predict: 0.0
     Else (feature 1 > 2.0)
      Predict: 1.0
    Else (feature 0 > 1.5)
     If (feature 0 <= 3.0E1)
      Predict: 0.0
     Else (feature 0 > 3.0E1)
      Predict: 1.0
  Tree 1 (weight 1.0):
    If (feature 0 <= 1.5)
     Predict: 0.0
    Else (feature 0 > 1.5)
     Predict: 1.0"""
    inf = math.inf
    expected = [{"x": (-inf, 1.5)}, {"x": (-inf, 1.5), "y": (-inf, 2.0)}, {"x": (-inf, 1.5), "y": (2.0, inf)}, {"x": (1.5, inf)}, {"x": (1.5, 30.0)}, {"x": (30.0, inf)}]
    assert rules_of(printed, ["x", "y"]) == expected


def test_quality_on_held_out_documents(spark):
    rng = random.Random(6)
    vocabulary = ["".join(rng.choices("abcdefghij", k=rng.randrange(2, 9))) for _ in range(400)]
    rows = []
    for i in range(900):
        words = rng.choices(vocabulary, k=rng.randrange(30, 200))
        kind = i % 8  # two of eight kinds are bad: shouting, and one word over and over
        text = " ".join(words) + "."
        text = text.upper() if kind == 0 else " ".join(words[:1] * len(words)) if kind == 1 else text
        rows.append((i, text, int(kind > 1), "x"))
    docs = spark.createDataFrame([*rows, (2000, None, None, "x"), (2001, "", 1, "x")], "doc_id long, text string, quality int, score string")
    rules = learn(docs, docs)
    assert rules.weights
    scored = quality_scores(docs, rules).toPandas().set_index("doc_id")["score"]
    test = docs.filter(held_out()).filter("quality is not null").toPandas()
    assert ((scored[test.doc_id].to_numpy() >= 0.5) == (test.quality == 1)).mean() >= 0.98
    assert scored[2000] == scored[2001]

    names = list(text_statistics())
    for row in with_statistics(docs, "doc_id").limit(50).collect():
        values = dict(zip(names, row[1:], strict=True))
        total = rules.bias + sum(w for rule, w in rules.weights if all(low < values[n] <= high for n, (low, high) in rule.items()))
        assert math.isclose(scored[row.doc_id], 1 / (1 + math.exp(-total)), rel_tol=1e-9)


def test_quality_without_examples(spark):
    docs = spark.createDataFrame([(1, "a", 1), (2, "b", 1)], "doc_id long, text string, quality int")
    assert quality_scores(docs, learn(docs, docs)).filter("score > 0.5").count() == 2
    assert [r.score for r in quality_scores(docs, learn(docs.limit(0), docs.limit(0))).collect()] == [0.5, 0.5]


def test_quality_of_the_given_documents(spark, data_root):
    """Held-out labels that were never learned from."""
    root = os.path.join(data_root, "sf0.1")
    found = quality(spark, root).filter("held_out").join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id")
    right = found.groupBy("quality").agg(F.avg((F.col("predicted") == F.col("quality")).cast("double")).alias("right"))
    assert all(r.right >= 0.95 for r in right.collect())
