"""Near-duplicate documents by SimHash, found through an inverted index of byte positions.

Fingerprints that differ in at most three of 64 bits agree in at least five of
their eight bytes.  The index lists fingerprints under sets of four byte
positions and the bytes there.  Its 14 sets are chosen so that any five agreeing
positions contain one of them, so no pair is missed, while a list stays short
(one of 2**32 values).  Pairs from a list are kept if their tally of shared
positional bytes reaches the guaranteed minimum and the exact bit distance
confirms them.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.components import components
from tessera.llm.tables import table, written
from tessera.session import prepare

SEED = 42
BYTES = 8
# Four of the eight positions whose numbers cancel out under exclusive or.
POSITION_SETS = [s for s in combinations(range(BYTES), 4) if s[0] ^ s[1] ^ s[2] ^ s[3] == 0]
_CHUNK = 1 << 16


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """The signed 64-bit SimHash of a text's word shingles, repeats included; 0 if it has no word.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.  A
    text with fewer words than a shingle counts as one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, n, _CHUNK):
        part = words[start : start + _CHUNK + shingle_words - 1]
        shingles = zip(*(part[i:] for i in range(shingle_words)), strict=False) if n > 1 or len(words) == shingle_words else [words]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, BYTES), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > n, bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprint(text: str, shingle_words: int = 3) -> Column:
    """The SimHash of a text column."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return of(text)


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id, fp`` for every row of ``docs``."""
    return docs.select("doc_id", fingerprint("text", shingle_words).alias("fp"))


def near_pairs(fps: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs ``a, b`` of distinct fingerprints (column ``fp``) that differ in at most ``max_bits`` (up to 3) bits."""
    if not 0 <= max_bits <= 3:
        raise ValueError("the byte index guarantees distances of 0 to 3 bits")
    masks = [sum(0xFF << (8 * i) for i in s) for s in POSITION_SETS]
    entries = [F.struct(F.lit(k).alias("set"), F.col("fp").bitwiseAND(F.lit(_signed(m))).alias("bytes")) for k, m in enumerate(masks)]
    index = fps.select("fp", F.explode(F.array(*entries)).alias("e")).select("fp", "e.set", "e.bytes")
    left, right = index.withColumnRenamed("fp", "a"), index.withColumnRenamed("fp", "b")
    differ = F.col("a").bitwiseXOR(F.col("b"))
    shared = _shared_positions(differ)
    # A pair can meet in several lists; the first of them reports it.
    first = [next((k for k, s in enumerate(POSITION_SETS) if all(m >> i & 1 for i in s)), -1) for m in range(1 << BYTES)]
    found = (
        (left["set"] == right["set"])
        & (left["bytes"] == right["bytes"])
        & (F.col("a") < F.col("b"))
        & (F.bit_count(shared) >= BYTES - max_bits)
        & (F.bit_count(differ) <= max_bits)
        & (F.element_at(F.lit(first), (shared + 1).cast("int")) == left["set"])
    )
    return left.join(right, found).select("a", "b")


def _shared_positions(differ: Column) -> Column:
    """A bit for each byte position at which two fingerprints agree."""
    total = F.lit(0)
    for i in range(BYTES):
        same = differ.bitwiseAND(F.lit(_signed(0xFF << (8 * i)))) == 0
        total = total + F.when(same, 1 << i).otherwise(0)
    return total


def _signed(value: int) -> int:
    return value - (1 << 64) if value >= 1 << 63 else value


def group_near_copies(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``doc_id, fp, component_id`` for every row: documents linked by near-equal fingerprints.

    ``component_id`` is the smallest ``doc_id`` reachable over links.  Null,
    empty and blank texts have fingerprint 0, which links like any other.  Rows
    with a null ``doc_id`` take part; a group of only such rows has a null
    ``component_id``.  Other columns are not read; no rows give no rows.
    """
    prepare(docs.sparkSession)
    marked = written(fingerprints(docs, shingle_words), "fingerprints")
    distinct = written(marked.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    linked = components(near_pairs(distinct.select("fp"), max_bits)).withColumnRenamed("node", "fp")
    rooted = distinct.join(linked, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return marked.join(rooted.join(smallest, "root").select("fp", "component_id"), "fp").select("doc_id", "fp", "component_id")


def drop_near_copies(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """One document of every group stays, the one with the smallest ``doc_id``, with all its columns.

    Rows without a ``doc_id`` can't be told apart and are left in.  Where different
    texts have the same ``doc_id``, each stays or goes with its own group; those
    that share a group's smallest ``doc_id`` all stay.
    """
    groups = group_near_copies(docs, shingle_words, max_bits)
    gone = groups.filter("component_id <> doc_id").select(F.col("doc_id").alias("_gone"), F.col("fp").alias("_gone_fp"))
    marked = docs.withColumn("_fp", fingerprint("text", shingle_words))
    return marked.join(gone, (F.col("doc_id") == F.col("_gone")) & (F.col("_fp") == F.col("_gone_fp")), "left_anti").drop("_fp")


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Near copies among all documents: fingerprints and the group of each."""
    groups = group_near_copies(table(spark, root, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
