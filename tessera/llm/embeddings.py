"""Near-duplicate embeddings by sorted projection passes.

In every pass each vector gets a string of random hashes (the signs of random
projections) and the vectors are put in lexicographic order of it, so near
vectors tend to stand close together.  Each vector is compared with a bounded
window of its neighbours by exact cosine.  Where many vectors are alike, a window
reaches less far, so every pass also measures how likely it was to show a vector
its near ones; vectors go on to further passes until a miss is unlikely enough.
Once comparing all that are left with each other costs no more, this is done.
The confirmed pairs are united into components.  All links of a vector lie inside
its component, so they are then counted exactly, block by block, however large a
component is.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.components import components
from tessera.llm.tables import table, written
from tessera.session import prepare

MIN_COSINE = 0.95
WINDOW = 2048
MISS = 1e-4
_BLOCK = 4096
_SLICE = 512
_BITS = 63
# The normal distribution function, to be interpolated.
_AT = np.linspace(-5, 5, 1001)
_NORMAL = np.array([(1 + math.erf(x / math.sqrt(2))) / 2 for x in _AT])


def passes_needed(rows: int, min_cosine: float = MIN_COSINE, window: int = WINDOW, miss: float = MISS) -> int:
    """Passes after which a pair at the least similar cosine is missed with a chance of about ``miss``, if vectors are evenly spread.

    A window then holds the vectors that share the first log2(rows / window) hashes.
    """
    shared_bits = max(0.0, math.log2(max(rows, 1) / window))
    together = (1 - math.acos(min_cosine) / math.pi) ** shared_bits
    return 2 if together >= 1 - miss else max(2, math.ceil(math.log(miss) / math.log(1 - together)))


def _unit(vectors: pd.Series) -> np.ndarray:
    v = np.stack(vectors.to_numpy()).astype("float64")
    v /= np.abs(v).max(axis=1, keepdims=True)
    return v / np.linalg.norm(v, axis=1, keepdims=True)


def _planes(seed: int, turn: int, dims: int) -> np.ndarray:
    return np.random.default_rng([seed, turn, dims]).standard_normal((dims, _BITS))


def _ordered_copies(batches: Iterator[pd.DataFrame], turns: range, seed: int) -> Iterator[pd.DataFrame]:
    """Each vector once per pass, with its hash string as a number."""
    for batch in batches:
        for dims, part in batch.groupby(batch["embedding"].map(len)):
            unit = _unit(part["embedding"])
            for turn in turns:
                code = ((unit @ _planes(seed, turn, dims)) > 0) @ (1 << np.arange(_BITS - 1, -1, -1, dtype="int64"))
                yield pd.DataFrame({"turn": turn, "dims": dims, "code": code, "node": part["node"].to_numpy(), "embedding": part["embedding"].to_numpy()})


def _neighbour_links(batches: Iterator[pd.DataFrame], min_cosine: float, window: int, seed: int) -> Iterator[pd.DataFrame]:
    """Compare each vector of a sorted run with the ``window`` before it; every local component gives a star of links.

    Each vector also gives a row from itself to itself, with the logarithm of its chance to have missed a near one.
    """
    last = None
    for batch in batches:
        for key, run in batch.groupby(["turn", "dims"]):
            if key != last:
                # The first run of a partition may have begun in the one before.
                whole = last is not None
                last, ids, seen, codes = key, np.empty(0, "int64"), np.empty((0, key[1])), np.empty(0, "int64")
                planes, first = _planes(seed, *key), run["code"].iloc[0]
            for start in range(0, len(run), window):
                part = run.iloc[start : start + window]
                unit, code = _unit(part["embedding"]), part["code"].to_numpy()
                ids = np.concatenate([ids[-window:], part["node"].to_numpy()])
                seen = np.concatenate([seen[-window:], unit])
                codes = np.concatenate([codes[-window:], code])
                yield _stars(ids, seen, len(part), min_cosine).assign(miss=0.0)

                reached = np.arange(len(codes) - len(part), len(codes)) - window
                needed = _BITS + 1 - np.frexp((code ^ np.where(reached < 0, first, codes[np.maximum(reached, 0)])).astype("float64"))[1]
                met = _chance_to_meet(unit @ planes, np.where((reached < 0) & whole, 0, needed), min_cosine)
                yield pd.DataFrame({"a": part["node"], "b": part["node"], "miss": np.log1p(-np.clip(met, 1e-9, 1 - 1e-9))})


def _chance_to_meet(projected: np.ndarray, needed: np.ndarray, min_cosine: float) -> np.ndarray:
    """Chance that a vector at the least similar cosine, in any direction, has the same first ``needed`` hashes."""
    slope = min_cosine / math.sqrt(max(1 - min_cosine**2, 1e-12))
    same = np.cumprod(np.interp(slope * np.abs(projected), _AT, _NORMAL), axis=1)
    same = np.hstack([np.ones((len(same), 1)), same, np.zeros((len(same), 1))])
    return same[np.arange(len(same)), needed]


def _stars(ids: np.ndarray, vectors: np.ndarray, new: int, min_cosine: float) -> pd.DataFrame:
    near = vectors[-new:] @ vectors.T >= min_cosine
    near[np.arange(new), np.arange(len(ids) - new, len(ids))] = False
    rows, columns = near.any(axis=1), near.any(axis=0)
    columns[-new:] |= rows
    near = near[np.ix_(rows, columns)]
    members, own = np.flatnonzero(columns), np.searchsorted(np.flatnonzero(columns), np.flatnonzero(rows) + len(ids) - new)
    label, before = np.arange(len(members)), None
    while before is None or (label != before).any():
        before = label.copy()
        lowest = np.minimum(np.where(near, label, len(members)).min(axis=1, initial=len(members)), label[own])
        label[own] = lowest
        label = np.minimum(label, np.where(near, lowest[:, None], len(members)).min(axis=0, initial=len(members)))
    linked = label != np.arange(len(members))
    return pd.DataFrame({"a": ids[members[linked]], "b": ids[members[label[linked]]]})


def _links_by_passes(left: DataFrame, turns: range, rows: int, min_cosine: float, window: int, seed: int) -> DataFrame:
    schema = "turn int, dims int, code long, node long, embedding array<double>"
    ordered = left.select("node", "embedding").mapInPandas(lambda b: _ordered_copies(b, turns, seed), schema)
    parts = -(-rows * len(turns) // (16 * window)) or 1
    runs = ordered.repartitionByRange(parts, "turn", "dims", "code").sortWithinPartitions("turn", "dims", "code")
    return written(runs.mapInPandas(lambda b: _neighbour_links(b, min_cosine, window, seed), "a long, b long, miss double"), "pass-links")


def _links_of_all_pairs(left: DataFrame, blocks: int, min_cosine: float) -> DataFrame:
    def link(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("side")
        new = int((part["side"] == part["high"]).sum()) or len(part)
        return _stars(part["node"].to_numpy(), _unit(part["embedding"]), new, min_cosine)

    sided = left.select("node", "embedding", F.size("embedding").alias("dims"), F.pmod(F.xxhash64("node"), F.lit(blocks)).cast("int").alias("side"))
    met = sided.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    met = met.withColumn("low", F.least("side", "other")).withColumn("high", F.greatest("side", "other"))
    return met.groupBy("dims", "low", "high").applyInPandas(link, "a long, b long")


def _joining_links(vectors: DataFrame, min_cosine: float, window: int, seed: int) -> DataFrame:
    """Links ``a, b`` that hold the components of near vectors together."""
    left, rows, done, found = vectors.select("node", "embedding", F.lit(0.0).alias("miss")), vectors.count(), 0, []
    passes = passes_needed(rows, min_cosine, window)
    while rows and (not found or -(-rows // window) > passes):
        found.append(_links_by_passes(left, range(done, done + passes), rows, min_cosine, window, seed))
        done += passes
        measured = found[-1].filter("a = b").groupBy(F.col("a").alias("node")).agg(F.sum("miss").alias("more"))
        left = left.join(measured, "node").select("node", "embedding", (F.col("miss") + F.col("more")).alias("miss"))
        left = written(left.filter(F.col("miss") > math.log(MISS)), "crowded-vectors")
        further = done * (math.log(MISS) / F.col("miss") - 1)
        rows, most = left.agg(F.count(F.lit(1)), F.percentile_approx(further, 0.9)).first()
        passes = max(1, math.ceil(most or 0))
    if rows:
        found.append(_links_of_all_pairs(left, -(-rows // window), min_cosine))
    return reduce(DataFrame.unionByName, [f.select("a", "b") for f in found], vectors.select(F.col("node").alias("a"), F.col("node").alias("b")).limit(0))


def _count_links(min_cosine: float):
    """Links of every vector of one block pair of a component, weighted by how many rows share a vector."""

    def count(part: pd.DataFrame) -> pd.DataFrame:
        unit, copies, side = _unit(part["embedding"]), part["copies"].to_numpy(), part["side"].to_numpy()
        found, apart = [], part["low"].iloc[0] != part["high"].iloc[0]
        for start in range(0, len(unit), _SLICE):
            near = unit[start : start + _SLICE] @ unit.T >= min_cosine
            near[np.arange(len(near)), np.arange(start, start + len(near))] = True
            if apart:
                near &= side[start : start + _SLICE, None] != side
            found.append(near @ copies)
        return pd.DataFrame({"node": part["node"], "near": np.concatenate(found)})

    return count


def link_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE, window: int = WINDOW, seed: int = 0) -> DataFrame:
    """``vec_id, n_links, component_id`` for every row of ``vectors`` (``vec_id, embedding``).

    Vectors link at a cosine of at least ``min_cosine``.  Null, empty and zero
    vectors, those with null or non-finite parts and rows without ``vec_id``
    link with nothing; vectors of different lengths never link.  Equal vectors
    link like any others.  Rows that repeat a ``vec_id`` are vectors of their own.
    Other columns are not read; no rows give no rows.
    """
    prepare(vectors.sparkSession)
    broken = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.col("vec_id").isNotNull() & ~broken & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select("vec_id", "embedding", F.coalesce(usable, F.lit(False)).alias("usable"))
    distinct = rows.filter("usable").groupBy("embedding").agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
    distinct = written(distinct.withColumn("node", F.monotonically_increasing_id()), "distinct-vectors")
    roots = components(_joining_links(distinct, min_cosine, window, seed))

    members = distinct.join(roots, "node")
    blocks = members.groupBy("root").agg(F.ceil(F.count(F.lit(1)) / _BLOCK).cast("int").alias("blocks"), F.min("first_id").alias("component_id"))
    members = members.join(blocks, "root").withColumn("side", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    met = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    met = met.withColumn("low", F.least("side", "other")).withColumn("high", F.greatest("side", "other"))
    counted = met.select("root", "low", "high", "side", "node", "copies", "embedding").groupBy("root", "low", "high").applyInPandas(_count_links(min_cosine), "node long, near long")
    near = counted.groupBy("node").agg(F.sum("near").alias("near"))

    result = distinct.join(near, "node", "left").join(members.select("node", "component_id"), "node", "left")
    result = result.select("embedding", (F.coalesce("near", "copies") - 1).alias("n_links"), F.coalesce("component_id", "first_id").alias("component_id"))
    linked = rows.filter("usable").join(result, "embedding").select("vec_id", "n_links", "component_id")
    return linked.unionByName(rows.filter("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")))


def near_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links between all embeddings, and the one vector of each component that stays."""
    linked = link_vectors(table(spark, root, "embeddings"))
    return linked.select("vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept"))
