"""Text quality by a sparse ensemble of readable rules.

Each text is reduced to a few statistics, all column expressions.  Small decision
trees over the statistics of labelled texts propose rules: every way from a root
downwards is a conjunction of bounds, such as "at least 12 % symbols and fewer than
40 % distinct words".  Logistic regression with a lasso penalty then weighs the
rules and drops most of them.  Those left are compiled back into one column
expression, so scoring runs in the scan of the texts without any model file.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from functools import reduce
from operator import add, and_

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import WHITE, table, text_or_empty, written

# Labelled documents used for learning: at most this many, the first in a fixed
# random order.  Scores cover every document.
LEARNING_ROWS = 20_000
TREES = 30
TREE_DEPTH = 3
PENALTY = 0.001
_PREFIX = "_statistic_"
_BRANCH = re.compile(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)")


def text_statistics() -> dict[str, Column]:
    """Statistics of the whole ``text`` column by name; null counts as empty, and shares of nothing are 0."""
    text = text_or_empty()
    length = F.greatest(F.length(text), F.lit(1))

    def share(characters: str) -> Column:
        return (F.length(text) - F.length(F.regexp_replace(text, f"{characters}+", ""))) / length

    def distinct(parts: Column) -> Column:
        return F.size(F.array_distinct(parts)) / F.size(parts)

    words, lines = F.split(text, f"{WHITE}+"), F.split(text, "\n")
    return {
        "words": F.size(words).cast("double"),
        "word_length": F.length(text) / F.size(words),
        "distinct_words": distinct(words),
        "distinct_lines": distinct(lines),
        "words_per_line": F.size(words) / F.size(lines),
        "capitals": share(r"\p{Lu}"),
        "digits": share(r"\p{N}"),
        "exclamation": share("!"),
        "sentence_ends": share("[.?!。]") * F.length(text) / F.size(words),
        "symbols": share(r"[^\p{L}\p{M}\p{N}\s.,;:?!'\"()-]"),
    }


Rule = dict[str, tuple[float, float]]  # by statistic: more than, and at most


@dataclass
class QualityRules:
    """Weighted rules over text statistics; a text's log odds are the bias and the weights of the rules it meets."""

    weights: list[tuple[Rule, float]]
    bias: float

    def score(self) -> Column:
        """The score, from 0 to 1, as an expression over the columns of ``with_statistics``."""
        total = reduce(add, [F.when(meets(rule), F.lit(weight)).otherwise(0.0) for rule, weight in self.weights], F.lit(self.bias))
        return 1 / (1 + F.exp(-total))


def meets(rule: Rule) -> Column:
    bounds = []
    for name, (low, high) in rule.items():
        column = F.col(_PREFIX + name)
        bounds += [column > low] * (low > -math.inf) + [column <= high] * (high < math.inf)
    return reduce(and_, bounds)


def with_statistics(docs: DataFrame, *keep: str) -> DataFrame:
    return docs.select(*keep, *[value.alias(_PREFIX + name) for name, value in text_statistics().items()])


def rules_of(trees: str, names: list[str]) -> list[Rule]:
    """All ways from a root downwards in the printed form of a tree ensemble, each once."""
    way: list[tuple[int, str, str, float]] = []
    found = {}
    for indent, feature, side, value in _BRANCH.findall(trees):
        way = [step for step in way if step[0] < len(indent)] + [(len(indent), names[int(feature)], side, float(value))]
        rule: Rule = {}
        for _, name, direction, bound in way:
            low, high = rule.get(name, (-math.inf, math.inf))
            rule[name] = (max(low, bound), high) if direction == ">" else (low, min(high, bound))
        found[tuple(sorted(rule.items()))] = rule
    return list(found.values())


def held_out() -> Column:
    """Documents whose labels are never learned from: a fixed third."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def learn(docs: DataFrame, labels: DataFrame, rows: int = LEARNING_ROWS, seed: int = 0) -> QualityRules:
    """Learn from at most ``rows`` labelled documents outside the held-out third.

    Null labels and labels of unknown documents are ignored.  Without both good
    and bad examples every text gets the smoothed rate of good labels.
    """
    usable = labels.filter(F.col("quality").isNotNull() & ~held_out()).select(F.col("doc_id").alias("labelled"), (F.col("quality") != 0).cast("double").alias("good"))
    chosen = written(usable.distinct().orderBy(F.xxhash64("labelled"), "good").limit(rows), "quality-labels")
    sample = docs.select("doc_id", "text").join(chosen, F.col("doc_id") == F.col("labelled"))
    sample = written(with_statistics(sample, "good"), "quality-sample")
    n_good, n = (x or 0 for x in sample.agg(F.sum("good"), F.count("good")).first())
    rate = (n_good + 0.5) / (n + 1)
    unsure = QualityRules([], math.log(rate / (1 - rate)))
    if not 0 < n_good < n:
        return unsure
    names = list(text_statistics())
    features = array_to_vector(F.array(*[F.col(_PREFIX + name) for name in names]))
    forest = RandomForestClassifier(labelCol="good", numTrees=TREES, maxDepth=TREE_DEPTH, minInstancesPerNode=5, seed=seed)
    rules = rules_of(forest.fit(sample.select("good", features.alias("features"))).toDebugString, names)
    if not rules:
        return unsure
    met = array_to_vector(F.array(*[meets(rule).cast("double") for rule in rules]))
    lasso = LogisticRegression(labelCol="good", elasticNetParam=1.0, regParam=PENALTY)
    model = lasso.fit(sample.select("good", met.alias("features")))
    return QualityRules([(rule, float(w)) for rule, w in zip(rules, model.coefficients, strict=True) if w], float(model.intercept))


def quality_scores(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """``doc_id, score`` for every row; 1 means good.  Null texts count as empty, other columns are not read."""
    return with_statistics(docs, "doc_id").select("doc_id", rules.score().alias("score"))


def quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of all documents, learned from the labels outside the held-out third."""
    docs = table(spark, root, "documents")
    scored = quality_scores(docs, learn(docs, table(spark, root, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
