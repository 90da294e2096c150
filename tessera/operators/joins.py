"""The lookups of the jobs, as joins: background images, drawn records, and the files that hold them."""

from __future__ import annotations

from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.ranking import MAX_BROADCAST_BYTES, broadcast_if_small, is_small

# A Bloom filter with 16 bits per key and four hashes passes 0.24 % of other keys.  It never exceeds
# 32 MB, enough for 16 million keys; at four times as many it passes 16 %.
_BITS_PER_KEY, _MAX_BITS, _HASHES = 16, 1 << 28, 4


def attach_background(
    df: DataFrame, listing: DataFrame, remap: tuple[str, str] = ("_rgb", "_empty_rgb"), path: str = "path"
) -> DataFrame:
    """Add ``bg_path`` (every occurrence of the pattern rewritten) and the matching listing row.

    ``listing`` holds current files (path, rel_path, modification_time); it is
    taken before any exclusion filter, since excluded files are exactly the
    backgrounds.  Adds bg_rel_path and bg_time, null when nothing is there; a
    path without the pattern is its own background.
    """
    pre, post = remap
    if not pre:
        raise ValueError("background remap pattern must not be empty")
    lookup = listing.select(F.col("path").alias("bg_path"), F.col("rel_path").alias("bg_rel_path"), F.col("modification_time").alias("bg_time"))
    return df.withColumn("bg_path", F.replace(F.col(path), F.lit(pre), F.lit(post))).join(lookup, "bg_path", "left")


def fetch_records(draws: DataFrame, records: DataFrame, key: str | list[str] = "rel_path") -> DataFrame:
    """Attach each drawn file's record; a file drawn k times gives k rows, an unreadable one none.

    ``draws`` is bounded by the sampling quota, so when it is materialised and
    small it is broadcast and the record bytes are not shuffled for the join.
    """
    return records.join(broadcast_if_small(draws), key, "inner")


def wanted_rows(files: DataFrame, wanted: DataFrame, keys: list[str], max_broadcast: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """The rows of ``files`` whose ``keys`` occur in ``wanted`` (a materialised table), moving no other file's bytes.

    A small ``wanted`` is broadcast and nothing is shuffled.  Beyond that, a Bloom
    filter of its keys drops unwanted files in the scan, so that the exchange of the
    join carries the wanted ones and at most the filter's error of the others.
    """
    wanted = wanted.select(*keys).distinct()
    if is_small(wanted, max_broadcast):
        return files.join(F.broadcast(wanted), keys, "left_semi")
    return files.filter(may_contain(wanted, keys)).join(wanted, keys, "left_semi")


def may_contain(wanted: DataFrame, keys: list[str]) -> Column:
    """A condition that holds for every row whose ``keys`` occur in ``wanted``, and for few others."""
    bits = 1 << min(max(wanted.count() * _BITS_PER_KEY, 64) - 1, _MAX_BITS - 1).bit_length()
    places = [F.pmod(F.xxhash64(F.lit(i), *keys), F.lit(bits)) for i in range(_HASHES)]
    place = wanted.select(F.explode(F.array(*places)).alias("place"))
    word, bit = F.shiftright("place", 6), F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("place") % 64).cast("int"))
    found = place.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    words = np.zeros(bits // 64, dtype="int64")
    words[found["word"].to_numpy()] = found["bits"].to_numpy()
    row = pa.table({"words": pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), pa.array(words))})
    known = wanted.sparkSession.createDataFrame(row).scalar()
    return reduce(and_, [F.getbit(F.get(known, F.shiftright(p, 6).cast("int")), (p % 64).cast("int")) == 1 for p in places])
