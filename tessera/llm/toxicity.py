"""Toxicity scores by weak supervision.

Many simple voters look at a text: lexicon voters (words, and word beginnings
that cover inflected and compounded forms) and pattern voters.  Lexicons are
mined from labelled documents.  A generative model then estimates, without
labels, how often each voter fires on toxic and on clean texts and how strongly
voters repeat each other, and turns the votes on a text into a posterior
label.  A linear classifier learned on those posteriors scores every document
by its words and word beginnings, also where no voter fires.

Learning uses a bounded number of labelled documents (``LEARNING_ROWS``).  Their
words are counted on the executors; only a vocabulary of bounded size and the
vocabulary entries of each learning document reach the driver.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import table, written

# Labelled documents used for learning: at most this many, the first in a fixed
# random order.  Scores cover every document.
LEARNING_ROWS = 20_000
MAX_VOTERS = 400
MAX_TRAITS = 1_500
MIN_CONTRAST = 8.0  # squared standard errors between a trait's rates on toxic and clean texts
STEMS = (4, 5, 6)
FOLDS = 5
_WORDS = re.compile(r"[^\W\d_]+")
_PATTERNS = {
    "insult aimed at the reader": re.compile(r"\b(?:you|du|tu|eres|es)\s+(?:are\s+|bist\s+|un\s+|une\s+)?(?:idiot|moron|stupid|loser|trash|scum|dumm|imb[eé]cil)"),
    "shouting": re.compile(r"(?:\b[A-Z]{4,}\b\W+){3}"),
    "wish of harm": re.compile(r"\b(?:kill yourself|drop dead|go die|shut up|hate you)\b", re.I),
}


def traits(text: str | None) -> set[str]:
    """What voters and classifier see of a text: its lower-cased words and, marked ``^``, their beginnings."""
    words = set(_WORDS.findall((text or "").lower()))
    found = {f"^{w[:n]}" for n in STEMS for w in words if len(w) > n}
    found |= words
    found.update(f"?{name}" for name, pattern in _PATTERNS.items() if pattern.search(text or ""))
    return found


@dataclass
class ToxicityModel:
    """A linear model over hashed traits; only traits with a weight are stored."""

    weights: dict[str, float]
    bias: float

    def score(self, text: str | None) -> float:
        total = self.bias + sum(map(self.weights.__getitem__, self.weights.keys() & traits(text)))
        return float(1 / (1 + np.exp(-np.clip(total, -40, 40))))


def mine_voters(vocabulary: pd.DataFrame) -> np.ndarray:
    """Positions in the vocabulary of the lexicon and pattern entries that vote for toxicity.

    A voter needs five toxic texts and has to be ten times as frequent among them.
    """
    lift = vocabulary["bad_rate"] / vocabulary["good_rate"]
    strong = vocabulary[(vocabulary["bad"] >= 5) & (lift >= 10)]
    return strong.index.to_numpy()[:MAX_VOTERS]


def label_posteriors(votes: np.ndarray, prior: float, rounds: int = 25) -> np.ndarray:
    """Posterior probability of the toxic label for each row of 0/1 ``votes``, by expectation maximisation.

    The model holds each voter's firing rates on both classes.  Voters that
    still agree once the class is known repeat each other: their evidence is
    divided by one plus their summed correlations.  Rows with equal votes are
    worked on once, weighted by their number.
    """
    votes, row, times = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    votes = votes.astype(float)
    posterior = np.where(votes.any(axis=1), 0.9, prior / 10)
    share = np.ones(votes.shape[1])
    for _ in range(rounds):
        bad, good = posterior * times, (1 - posterior) * times
        on = (bad @ votes + 0.5) / (bad.sum() + 1)
        off = (good @ votes + 0.05) / (good.sum() + 1)
        expected = posterior[:, None] * on + (1 - posterior[:, None]) * off
        rest = (votes - expected) / np.sqrt(np.maximum(expected * (1 - expected), 1e-6))
        together = np.clip(rest.T @ (rest * times[:, None]) / times.sum(), 0, 1)
        np.fill_diagonal(together, 0)
        share = 1 / (1 + together.sum(axis=0))
        evidence = votes @ (share * np.log(on / off)) + (1 - votes) @ (share * np.log((1 - on) / (1 - off)))
        log_odds = evidence + np.log(prior / (1 - prior))
        posterior = 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
    return posterior[row.ravel()]


def fit_linear(found: list[np.ndarray], size: int, target: np.ndarray, steps: int = 400) -> tuple[np.ndarray, float]:
    """Logistic regression of ``target`` on the vocabulary entries of each text; returns weights and bias."""
    rows = np.repeat(np.arange(len(found)), [len(f) for f in found])
    columns = np.concatenate(found).astype("int64")
    decay = 1 / len(found)
    weights, squares = np.zeros(size + 1), np.full(size + 1, 1e-8)
    weights[size] = np.log(target.mean() / (1 - target.mean()))
    for _ in range(steps):
        total = weights[size] + np.bincount(rows, weights[columns], len(found))
        error = (1 / (1 + np.exp(-np.clip(total, -30, 30))) - target) / len(found)
        slope = np.append(np.bincount(columns, error[rows], size) + decay * weights[:size], error.sum())
        squares += slope**2
        weights -= 0.5 * slope / np.sqrt(squares)
    return weights[:size], float(weights[size])


def held_out() -> Column:
    """Documents whose labels are never learned from: a fixed fifth."""
    return F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0


def learn(docs: DataFrame, labels: DataFrame, rows: int = LEARNING_ROWS) -> ToxicityModel:
    """Learn from at most ``rows`` labelled documents outside the held-out fifth.

    Null labels and labels of unknown documents are ignored.  Without both toxic
    and clean examples every text gets the smoothed rate of toxic labels.
    """
    usable = labels.filter(F.col("toxic").isNotNull() & ~held_out()).select(F.col("doc_id").alias("labelled"), "toxic").distinct()
    chosen = written(usable.orderBy(F.xxhash64("labelled"), "toxic").limit(rows), "toxicity-labels")
    sample = docs.select("doc_id", "text").join(chosen, F.col("doc_id") == F.col("labelled")).drop("doc_id")
    sample = written(sample.repartition("labelled").drop("labelled"), "toxicity-sample")
    n_bad, n = (x or 0 for x in sample.agg(F.sum((F.col("toxic") != 0).cast("int")), F.count("toxic")).first())
    rate = (n_bad + 0.5) / (n + 1)
    unsure = ToxicityModel({}, float(np.log(rate / (1 - rate))))
    if not 0 < n_bad < n:
        return unsure
    vocabulary = _vocabulary(sample, n_bad, n - n_bad)
    voters = mine_voters(vocabulary)
    if not len(voters):
        return unsure
    names = vocabulary["trait"].tolist()
    found = _entries(sample, names)
    votes = np.array([np.isin(voters, f) for f in found])
    weights, bias = fit_linear(found, len(names), label_posteriors(votes, rate))
    return ToxicityModel({t: float(w) for t, w in zip(names, weights, strict=True) if abs(w) > 1e-3}, bias)


def _vocabulary(sample: DataFrame, n_bad: int, n_good: int) -> pd.DataFrame:
    """The traits that tell toxic from clean texts best, with their counts and smoothed rates."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            totals = {0: Counter(), 1: Counter()}
            for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
                totals[int(toxic != 0)].update(traits(text))
            bad, good = totals[1], totals[0]
            names = list(bad.keys() | good.keys())
            yield pd.DataFrame({"trait": names, "bad": [bad[t] for t in names], "good": [good[t] for t in names]})

    counts = sample.mapInPandas(count, "trait string, bad long, good long").groupBy("trait").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    rates = counts.filter("bad + good >= 5").select("*", ((F.col("bad") + 0.05) / n_bad).alias("bad_rate"), ((F.col("good") + 0.5) / n_good).alias("good_rate"))
    overall = (F.col("bad") + F.col("good")) / (n_bad + n_good)
    contrast = (F.col("bad_rate") - F.col("good_rate")) ** 2 / (overall * (1.0001 - overall) * (1 / n_bad + 1 / n_good))
    return rates.filter(contrast >= MIN_CONTRAST).orderBy(contrast.desc(), "trait").limit(MAX_TRAITS).toPandas()


def _entries(sample: DataFrame, names: list[str]) -> list[np.ndarray]:
    """Per learning text, the positions of its traits in the vocabulary."""
    index = {t: i for i, t in enumerate(names)}

    @F.pandas_udf("array<int>")
    def look_up(texts: pd.Series) -> pd.Series:
        return pd.Series([sorted(index[t] for t in index.keys() & traits(text)) for text in texts])

    return [np.array(f, dtype="int64") for f in sample.select(look_up("text").alias("found")).toPandas()["found"]]


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Scores from 0 to 1 for whole texts; null texts count as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype="float64")

    return score(text)


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents that score below ``threshold``, with all their columns."""
    return docs.filter(toxicity_score(docs["text"], learn(docs, labels)) < threshold)


def toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of all documents, learned from the labels outside the held-out fifth."""
    docs, labels = table(spark, root, "documents"), table(spark, root, "labels")
    scored = docs.select("doc_id", toxicity_score(F.col("text"), learn(docs, labels)).alias("score"))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
