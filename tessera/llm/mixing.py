"""Mixing sources to target weights with hash-threshold histograms.

Every document has a fixed random position in its source.  A source is taken
up to the position at which its budget is spent.  That threshold comes from a
histogram of words by source and position; only the bucket where the budget
runs out is split again, twice, so nothing is sorted and no source is held by
one task.  Thresholds are nested: a larger budget takes the same documents and
more.  A budget above a source's size takes every document once or more and
the threshold decides on the last, partial pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.tables import WORD, table, text_or_empty, written
from tessera.session import prepare

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
_LEVEL_BITS = 10
_LEVELS = 3


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Split the total size over the sources by weight: ``source_key, source_size, target``.

    ``sizes`` has one row per source: ``source_key`` (struct ordering null last)
    and ``source_size``.  Weights repeat in source order.  A target stops at
    ``max_repeats`` times its source's size and the rest is shared again.
    The windows run over one row per source.
    """
    everything = Window.partitionBy(F.lit(0))
    weight = F.element_at(F.lit(list(weights)), ((F.row_number().over(everything.orderBy("source_key")) - 1) % len(weights) + 1).cast("int"))
    weighted = sizes.withColumn("weight", weight.cast("double")).withColumn("most", F.lit(float(max_repeats)) * F.col("source_size"))
    # Sources fill up in order of most / weight; each level is what one unit of
    # weight gets if exactly the sources before it are full.
    filling = everything.orderBy(F.col("most") / F.col("weight"), "source_key")
    before, after = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    levels = weighted.withColumn("level", level)
    full = F.col("most") / F.col("weight")
    settled = F.min(F.when(F.col("level") <= full, F.struct(full.alias("full"), "source_key", "level"))).over(everything)
    target = F.least("most", F.col("weight") * F.coalesce(settled["level"], F.lit(float("inf"))))
    return levels.withColumn("target", target).select("source_key", "source_size", "target")


def _key(source: Column) -> Column:
    """Sources in code point order, null last."""
    return F.struct(source.isNull().alias("missing"), F.coalesce(source, F.lit("")).alias("name"))


def _position(doc_id: Column, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), doc_id).bitwiseAND((1 << _LEVEL_BITS * _LEVELS) - 1)


def _copies(position: Column, max_repeats: int) -> Column:
    return F.least(F.lit(max_repeats), F.col("whole") + (position < F.col("edge")).cast("long")).cast("long")


def _sizes(docs: DataFrame, seed: int) -> DataFrame:
    prepare(docs.sparkSession)
    size = F.regexp_count(text_or_empty(), F.lit(WORD)).cast("long").alias("size")
    rows = docs.select("doc_id", "source", _key(F.col("source")).alias("source_key"), size, _position(F.col("doc_id"), seed).alias("position"))
    return written(rows, "mix-sizes")


def source_thresholds(rows: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Per source, how many whole passes the mix takes (``whole``) and the position where the last one ends (``edge``)."""
    targets = source_targets(rows.groupBy("source_key").agg(F.sum("size").alias("source_size")), weights, max_repeats)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-12)).otherwise(0)
    left = F.greatest(F.lit(0.0), F.col("target") - F.col("whole") * F.col("source_size"))
    budgets = targets.withColumn("whole", whole).withColumn("left", left).withColumn("edge", F.lit(0).cast("long"))
    budgets = written(budgets, "mix-budgets")
    for level in range(_LEVELS):
        budgets = written(_refine(rows, budgets, level), "mix-budgets")
    return budgets.withColumnRenamed("source_key", "key").drop("left")


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = 0) -> DataFrame:
    """How often the mix takes each document.

    Size is the number of words; null and empty texts have none.  A null source
    is a source of its own.  Rows that repeat a ``doc_id`` share a position and
    are taken alike.  Other columns are not read; no rows give no rows.  The
    same rows and seed give the same mix, whatever the partitioning.

    Returns ``doc_id, source, size, source_size, target, copies``.
    """
    rows = _sizes(docs, seed)
    edges = source_thresholds(rows, weights, max_repeats)
    joined = rows.join(edges, rows["source_key"] == edges["key"])
    return joined.select("doc_id", "source", "size", "source_size", "target", _copies(F.col("position"), max_repeats).alias("copies"))


def _refine(rows: DataFrame, budgets: DataFrame, level: int) -> DataFrame:
    """Move each source's threshold to the last finer bucket edge that its budget still covers.

    Only rows in the boundary bucket found by the level before are counted.  At
    the last level the edge after the boundary bucket is taken if it is closer.
    """
    width = 1 << _LEVEL_BITS * (_LEVELS - level - 1)
    edges = budgets.select(F.col("source_key").alias("key"), F.col("edge"))
    inside = rows.join(edges, rows["source_key"] == edges["key"]).filter(F.col("position").between(F.col("edge"), F.col("edge") + (width << _LEVEL_BITS) - 1))
    counts = inside.groupBy("source_key", F.floor(F.col("position") / width).alias("bucket")).agg(F.sum("size").alias("words"))
    running = Window.partitionBy("source_key").orderBy("bucket")
    filled = counts.withColumn("upto", F.sum("words").over(running)).join(budgets.select("source_key", "left"), "source_key")
    reach = F.col("upto") <= F.col("left")
    if level == _LEVELS - 1:
        reach = F.col("upto") - F.col("words") / 2 <= F.col("left")
    spent = filled.groupBy("source_key").agg(
        F.max(F.when(reach, F.col("upto"))).alias("spent"),
        F.min(F.when(~reach, F.col("bucket"))).alias("boundary"),
    )
    end = F.col("edge") + (width << _LEVEL_BITS)
    return budgets.join(spent, "source_key", "left").select(
        "source_key", "source_size", "target", "whole",
        (F.col("left") - F.coalesce("spent", F.lit(0))).alias("left"),
        F.coalesce(F.col("boundary") * width, end).alias("edge"),
    )


def taken_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = 0) -> DataFrame:
    """The mix itself: every document as often as it is taken, with all its columns.

    Texts are not shuffled: each row meets its source's threshold where it is read.
    """
    edges = source_thresholds(_sizes(docs, seed), weights, max_repeats)
    copies = _copies(_position(docs["doc_id"], seed), max_repeats).cast("int")
    times = F.when(copies > 0, F.sequence(F.lit(1), copies))
    joined = docs.join(edges.select("key", "whole", "edge"), _key(docs["source"]) == F.col("key"))
    return joined.select(*[docs[c] for c in docs.columns], F.explode(times).alias("_copy")).drop("_copy")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """The default mix of all documents: target words per source and the words taken of each document."""
    mix = mix_sources(table(spark, root, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))

