"""Shard layout: numbering within classes, cutting ordered rows into shards, manifests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import paths as P
from tessera.operators.ranking import global_positions, hash52, hash_buckets, rank_within


def index_within_class(
    df: DataFrame,
    label: str = "label",
    key_cols: tuple[str, ...] = ("rel_path",),
    index_col: str = "file_index",
    dedup: bool = False,
) -> DataFrame:
    """Number rows 0..n-1 within each class, each once.

    Which row gets which number is a seeded-hash order.  Rows are spread once
    by (class, hash bucket), so a class holding a third of all rows is numbered
    by many tasks; with ``dedup``, repeated rows of a key (exact copies) are
    dropped within that same layout, without another exchange.
    """
    keyed = df.withColumn("_h", hash52(F.lit("index"), *[F.col(c) for c in key_cols])).withColumn("_bucket", hash_buckets("_h"))
    spread = keyed.repartition(label, "_bucket")
    if dedup:
        copies = Window.partitionBy(label, "_bucket", *key_cols).orderBy(*key_cols)
        spread = spread.withColumn("_copy", F.row_number().over(copies)).filter(F.col("_copy") == 1).drop("_copy")
    return rank_within(spread, [label], "_h", list(key_cols), rank_col=index_col, bucket_col="_bucket").drop("_h")


def assign_shards(
    df: DataFrame,
    order_cols: list[str],
    shard_size: int = 1,
    prefix: str = "",
    suffix: str = "",
    shard_col: str = "shard",
    slot_col: str = "slot",
) -> DataFrame:
    """Cut rows, in ``order_cols`` order, into shards '<prefix>%05d<suffix>' of ``shard_size``.

    Adds ``pos``, ``shard`` and ``slot``; shards are numbered from 0 without
    gaps and only the last one may be short.  The order key must be unique.
    """
    if shard_size < 1:
        raise ValueError("shard_size must be at least 1")
    placed = global_positions(df, order_cols)
    return with_shard_names(placed, shard_size, prefix, suffix, shard_col=shard_col, slot_col=slot_col)


def with_shard_names(df: DataFrame, shard_size: int, prefix: str | Column = "", suffix: str = "", pos: str = "pos",
                     shard_col: str = "shard", slot_col: str = "slot") -> DataFrame:
    """Shard name and slot from a 0-based position column."""
    number: Column = F.floor(F.col(pos) / shard_size)
    return df.withColumn(shard_col, F.concat(F.lit(prefix), P.pad5(number), F.lit(suffix))).withColumn(
        slot_col, (F.col(pos) % shard_size).cast("bigint")
    )


def shard_manifests(df: DataFrame, shard_col: str = "shard", slot_col: str = "slot", source_col: str = "path") -> DataFrame:
    """Per shard: the record count and the sources in slot order (repeats included)."""
    return df.groupBy(shard_col).agg(
        F.count(F.lit(1)).alias("num_files"),
        F.transform(F.array_sort(F.collect_list(F.struct(F.col(slot_col), F.col(source_col)))), lambda s: s.getField(source_col)).alias("files"),
    )
