"""Distributed numbering: global positions and ranks within (possibly huge) groups.

Neither operator ever places a whole group, or the whole table, in one task:

* ``global_positions`` range-partitions by the sort key, materialises that
  layout once (reliable checkpoint), counts rows per partition, and adds the
  running offset of each partition to a per-partition sequence number.
* ``rank_within`` splits every group into hash buckets ordered by the top bits
  of a 52-bit hash, numbers rows within (group, bucket), and adds the running
  count of the lower buckets of the group, so a group holding a third of the
  table is spread over many tasks.
* ``running_totals`` cuts every group into segments of consecutive numbers, sums
  within each segment, and adds the totals of the group's earlier segments.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import work_root

HASH_BITS = 52
DEFAULT_BUCKET_BITS = 8
_ID_BITS = 33


def hash52(*parts: Column | str) -> Column:
    """A 52-bit integer from the MD5 of the parts joined by ':'.

    The same value is easy to state in other engines (first 13 hex digits of
    the MD5), which keeps sampled results checkable.
    """
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    return F.conv(F.substring(F.md5(F.concat_ws(":", *[c.cast("string") for c in cols])), 1, 13), 16, 10).cast("bigint")


def global_positions(df: DataFrame, order_cols: list[str], pos_col: str = "pos", partitions: int | None = None) -> DataFrame:
    """Add ``pos``: the 0-based rank of each row in ``order_cols`` order.

    The order key must be unique.  The result is materialised in the shared
    checkpoint folder, so later actions see the same numbering.  Callers number
    narrow rows and fetch file bytes afterwards.
    """
    spark = df.sparkSession
    work_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Range partitioning samples its input before shuffling it; keeping the
    # input for the duration saves computing the upstream plan twice.
    source = df.persist(StorageLevel.MEMORY_AND_DISK)
    laid_out = (
        source.repartitionByRange(n, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_rid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    source.unpersist()
    counts = (
        laid_out.groupBy(F.shiftright("_rid", _ID_BITS).alias("_part"))
        .count()
        .collect()
    )
    per_part = sorted((int(r["_part"]), int(r["count"])) for r in counts)
    rows = []
    running = 0
    for part, count in per_part:
        rows.append((part, running))
        running += count
    if not rows:
        return laid_out.drop("_rid").withColumn(pos_col, F.lit(None).cast("bigint"))
    # One row per partition (a proven bound), broadcast; the join keeps the
    # sorted layout of the materialised rows.
    offsets = spark.createDataFrame(rows, "_part long, _offset long")
    local = F.col("_rid").bitwiseAND(F.lit((1 << _ID_BITS) - 1))
    placed = laid_out.withColumn("_part", F.shiftright("_rid", _ID_BITS)).join(F.broadcast(offsets), "_part", "inner")
    return placed.withColumn(pos_col, F.col("_offset") + local).drop("_rid", "_part", "_offset")


def rank_within(
    df: DataFrame,
    group_cols: list[str],
    hash_col: str,
    tie_cols: list[str],
    rank_col: str = "rank",
    size_col: str | None = None,
    bucket_bits: int = DEFAULT_BUCKET_BITS,
    limit: int | None = None,
    bucket_col: str | None = None,
) -> DataFrame:
    """Add the 0-based rank of each row within its group, ordered by (hash, ties).

    ``hash_col`` must hold values in [0, 2**52).  Buckets are the top
    ``bucket_bits`` bits of the hash, so ordering by (bucket, hash, ties) is the
    same as ordering by (hash, ties).  With ``limit``, only rows of rank below
    it are returned, and a per-bucket limit prunes rows before the exchange.
    ``size_col`` adds the group size.  With ``bucket_col``, an existing bucket
    column (computed as ``hash_buckets``) is used, so a layout already
    partitioned by (group, bucket) is kept without another exchange.
    """
    if bucket_col is None:
        with_bucket = df.withColumn("_bucket", hash_buckets(hash_col, bucket_bits))
    else:
        with_bucket = df.withColumnRenamed(bucket_col, "_bucket") if bucket_col != "_bucket" else df
    order = [F.col(hash_col)] + [F.col(c) for c in tie_cols]
    local = with_bucket.withColumn("_rn", F.row_number().over(Window.partitionBy(*group_cols, "_bucket").orderBy(*order)))
    if limit is not None:
        local = local.filter(F.col("_rn") <= F.lit(limit))
    local = local.withColumn("_local", F.col("_rn") - 1).drop("_rn")
    counts = with_bucket.groupBy(*group_cols, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy(*group_cols).orderBy("_bucket")
    offsets = counts.select(
        *group_cols,
        "_bucket",
        (F.sum("_n").over(running.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("_n")).alias("_offset"),
        F.sum("_n").over(Window.partitionBy(*group_cols)).alias("_size"),
    )
    out = local.join(offsets, [*group_cols, "_bucket"], "inner").withColumn(rank_col, F.col("_offset") + F.col("_local"))
    if limit is not None:
        out = out.filter(F.col(rank_col) < F.lit(limit))
    if size_col:
        out = out.withColumnRenamed("_size", size_col)
    else:
        out = out.drop("_size")
    return out.drop("_bucket", "_local", "_offset")


def running_totals(df: DataFrame, group_cols: list[str], order_col: str, totals: dict[str, Column], segment: int = 65536) -> DataFrame:
    """Add running sums within each group, in ``order_col`` order and including the row itself.

    ``order_col`` holds integers that don't repeat within a group, and group
    columns are never null.  Segments are ``segment`` consecutive numbers long,
    so one huge group is summed by many tasks; only one total per segment is
    ordered within a single task.
    """
    columns = df.columns
    parts = df.withColumns({"_segment": F.floor(F.col(order_col) / segment)} | {f"_value_{name}": value for name, value in totals.items()})
    sums = parts.groupBy(*group_cols, "_segment").agg(*[F.sum(f"_value_{name}").alias(f"_sum_{name}") for name in totals])
    earlier = Window.partitionBy(*group_cols).orderBy("_segment").rowsBetween(Window.unboundedPreceding, -1)
    before = [F.coalesce(F.sum(f"_sum_{name}").over(earlier), F.lit(0)).alias(f"_before_{name}") for name in totals]
    inside = Window.partitionBy(*group_cols, "_segment").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    summed = parts.withColumns({f"_inside_{name}": F.sum(f"_value_{name}").over(inside) for name in totals})
    joined = summed.join(sums.select(*group_cols, "_segment", *before), [*group_cols, "_segment"])
    return joined.select(*columns, *[(F.col(f"_before_{name}") + F.col(f"_inside_{name}")).alias(name) for name in totals])


def hash_buckets(hash_col: str, bucket_bits: int = DEFAULT_BUCKET_BITS) -> Column:
    """Bucket of a 52-bit hash: its top bits, so bucket order follows hash order."""
    return F.shiftright(F.col(hash_col), HASH_BITS - bucket_bits)


MAX_BROADCAST_BYTES = 64 * 1024 * 1024


def is_small(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Whether the rows of ``df``, written as text, take at most ``max_bytes``; ``df`` should be materialised."""
    return (df.agg(F.sum(F.octet_length(F.to_json(F.struct(*df.columns))))).first()[0] or 0) <= max_bytes


def broadcast_if_small(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast when it is small; beyond the bound the join falls back to a shuffle join."""
    return F.broadcast(df) if is_small(df, max_bytes) else df
