"""Removing passages that repeat across documents, with sharded phrase automata.

A repeated passage of 50 words shares, wherever it stands, the same eight-word
phrase: the first in a random order of all phrases inside it.  Every document
lists these phrases, and those met in different texts are confirmed as
recurring.  They are compiled into Aho-Corasick automata, one per batch of
documents, and the documents are streamed through them to locate every
occurrence.  Passages around an occurrence are then matched across the whole
table by 128-bit digests, and words covered by a passage that a document with a
smaller ``doc_id`` holds as well are removed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import table, written
from tessera.session import prepare

PASSAGE_WORDS = 50
PHRASE_WORDS = 8  # of 16 bits each, so a phrase is two long numbers


def split_words(text: str | None) -> list[bytes]:
    """Runs of anything but ASCII white space."""
    return (text or "").encode().split()


def word_codes(words: list[bytes]) -> np.ndarray:
    return pd.util.hash_array(np.array([*words, b""], dtype=object), categorize=False)[:-1]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def _over(values: np.ndarray, width: int, join) -> np.ndarray:
    """``join(left, right, width of left)`` over every run of ``width`` values, by doubling."""
    result, done, block, size = None, 0, values, 1
    while True:
        if width & size:
            if result is None:
                result, done = block, size
            else:
                n = len(values) - done - size + 1
                result, done = join(result[:n], block[done : done + n], done), done + size
        if 2 * size > width:
            return result
        block, size = join(block[: len(block) - size], block[size:], size), 2 * size


def passage_digests(codes: np.ndarray, width: int, multiplier: int) -> np.ndarray:
    """A 64-bit digest of every run of ``width`` words."""

    def join(left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
        return left + right * np.uint64(pow(multiplier, size, 1 << 64))

    return _mixed(_over(_mixed(codes * np.uint64(multiplier)), width, join))


def phrases_of(codes: np.ndarray, width: int) -> np.ndarray:
    """The two numbers of each phrase that comes first in some passage of ``width`` words."""
    if len(codes) < width:
        return np.empty((0, 2), dtype="int64")
    short = codes & np.uint64(0xFFFF)
    four = _over(short, 4, lambda left, right, size: left | right << np.uint64(16 * size))
    low, high = four[:-4], four[4:]
    order = _mixed(_mixed(low) + high)
    first = _over(order, width - PHRASE_WORDS + 1, lambda left, right, _: np.minimum(left, right))
    _, at = np.unique(order, return_index=True)
    at = at[np.isin(order[at], first)]
    return np.stack([low[at], high[at]], axis=1).view("int64")


def covered(starts: np.ndarray, words: int, width: int) -> np.ndarray:
    """Which words lie in a passage of ``width`` words that begins at one of ``starts``."""
    edges = np.zeros(words + 1, dtype="int64")
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + width, -1)
    return np.cumsum(edges)[:words] > 0


def _profile(batches: Iterator[pd.DataFrame], width: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
            words = split_words(text)
            found = phrases_of(word_codes(words), width)
            rows.append((doc_id, len(words), hashlib.sha256(b" ".join(words)).hexdigest(), found[:, 0], found[:, 1]))
        yield pd.DataFrame(rows, columns=["doc_id", "n_words", "words_sha256", "low", "high"]).astype({"doc_id": "Int64"})


def _located(batches: Iterator[pd.DataFrame], width: int) -> Iterator[pd.DataFrame]:
    """Passages around each occurrence of a recurring phrase; one automaton per batch of documents."""
    for batch in batches:
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH, ahocorasick.KEY_SEQUENCE)
        pairs = np.stack([np.concatenate(batch["low"].to_list()), np.concatenate(batch["high"].to_list())], axis=1).astype("<i8")
        for phrase in np.unique(pairs, axis=0).view("<u2").tolist():
            automaton.add_word(tuple(phrase))
        automaton.make_automaton()
        rows = []
        for doc_id, sha, text in zip(batch["doc_id"], batch["words_sha256"], batch["text"], strict=True):
            words = split_words(text)
            if hashlib.sha256(b" ".join(words)).hexdigest() != sha:
                continue  # another text under the same doc_id
            codes = word_codes(words)
            ends = np.array([end for end, _ in automaton.iter(tuple((codes & np.uint64(0xFFFF)).tolist()))], dtype="int64")
            # A passage holds a phrase that ends at e if it begins between e - width + 1 and e - PHRASE_WORDS + 1.
            last = len(codes) - width
            edges = np.zeros(len(codes) + 1, dtype="int64")
            np.add.at(edges, np.maximum(ends - width + 1, 0), 1)
            np.add.at(edges, ends - PHRASE_WORDS + 2, -1)
            starts = np.flatnonzero(np.cumsum(edges)[: last + 1] > 0)
            one, two = (passage_digests(codes, width, m)[starts].view("int64") for m in (0xD6E8FEB86659FD93, 0xA0761D6478BD642F))
            rows.append((doc_id, sha, text, starts.astype("int32"), one, two))
        if rows:
            yield pd.DataFrame(rows, columns=["doc_id", "words_sha256", "text", "start", "one", "two"])


def remove_repeated_passages(docs: DataFrame, width: int = PASSAGE_WORDS) -> DataFrame:
    """Cut every word covered by a passage of ``width`` words that also begins in a document with a smaller ``doc_id``.

    Passages are judged on the input, not on what is left of it.  Null and empty
    texts have no words.  Rows with a null ``doc_id`` come back whole and count
    for nothing else; rows that repeat a ``doc_id`` are parts of one document
    and don't repeat each other.  Other columns are not read; no rows give no
    rows.  Returns ``doc_id, n_words, n_removed, kept_sha256, kept_text`` per
    row; ``kept_text`` is null where nothing or everything was removed.
    """
    if width < PHRASE_WORDS:
        raise ValueError(f"passages have at least {PHRASE_WORDS} words")
    prepare(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    schema = "doc_id long, n_words long, words_sha256 string, low array<long>, high array<long>"
    profiles = written(docs.mapInPandas(lambda b: _profile(b, width), schema), "phrase-profiles")

    # Equal texts: all but the first are removed whole, and only the first is searched.
    named = profiles.filter("doc_id is not null")
    firsts = written(named.groupBy("words_sha256").agg(F.min("doc_id").alias("first_id")), "first-texts")
    listed = named.select("doc_id", "words_sha256", F.explode(F.arrays_zip("low", "high")).alias("p")).select("doc_id", "words_sha256", "p.low", "p.high")
    text_key = F.xxhash64("words_sha256")
    recurring = listed.groupBy("low", "high").agg(F.min(text_key).alias("a"), F.max(text_key).alias("b")).filter("a <> b").select("low", "high")
    # Written, so that the join reads plain exchanges on both sides and can split phrases met in very many documents.
    recurring = written(recurring, "recurring-phrases")
    wanted = listed.join(recurring, ["low", "high"]).groupBy("doc_id", "words_sha256").agg(F.collect_set(F.struct("low", "high")).alias("p"))
    wanted = wanted.join(firsts, (wanted["words_sha256"] == firsts["words_sha256"]) & (F.col("doc_id") == F.col("first_id")), "left_semi")
    wanted = wanted.select(F.col("doc_id").alias("id"), "words_sha256", F.col("p.low").alias("low"), F.col("p.high").alias("high"))
    searched = docs.join(wanted, docs["doc_id"] == wanted["id"]).drop("id")
    schema = "doc_id long, words_sha256 string, text string, start array<int>, one array<long>, two array<long>"
    located = searched.mapInPandas(lambda b: _located(b, width), schema).withColumn("text_row", F.monotonically_increasing_id())
    located = written(located, "located-passages")

    passages = located.select("doc_id", "text_row", F.explode(F.arrays_zip("start", "one", "two")).alias("w")).select("doc_id", "text_row", "w.start", "w.one", "w.two")
    owners = passages.groupBy("one", "two").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last")).filter("owner < last").drop("last")
    owners = written(owners, "passage-owners")
    repeated = passages.join(owners, ["one", "two"]).filter("owner < doc_id")
    cuts = repeated.groupBy("text_row").agg(F.collect_list("start").alias("starts"))

    @F.pandas_udf("n_removed long, kept_sha256 string, kept_text string")
    def cut(texts: pd.Series, starts: pd.Series) -> pd.DataFrame:
        rows = []
        for text, at in zip(texts, starts, strict=True):
            words = split_words(text)
            gone = covered(np.array(at, dtype="int64"), len(words), width)
            kept = b" ".join([w for w, g in zip(words, gone.tolist(), strict=True) if not g])
            rows.append((int(gone.sum()), hashlib.sha256(kept).hexdigest(), kept.decode()))
        return pd.DataFrame(rows, columns=["n_removed", "kept_sha256", "kept_text"])

    shortened = located.select("doc_id", "words_sha256", "text", "text_row").join(cuts, "text_row")
    shortened = shortened.select(F.col("doc_id").alias("id"), F.col("words_sha256").alias("sha"), cut("text", "starts").alias("c"))
    # Rows that repeat were cut alike, and each of them takes the one result.
    shortened = shortened.select("id", "sha", "c.*").drop_duplicates(["id", "sha"])

    whole = profiles.drop("low", "high").join(firsts, "words_sha256", "left")
    copy = (F.col("doc_id") > F.col("first_id")) & (F.col("n_words") >= width)
    result = whole.join(shortened, (F.col("doc_id") == F.col("id")) & (F.col("words_sha256") == F.col("sha")), "left")
    return result.select(
        "doc_id",
        "n_words",
        F.when(copy, F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.when(copy, F.sha2(F.lit(""), 256)).otherwise(F.coalesce("kept_sha256", "words_sha256")).alias("kept_sha256"),
        "kept_text",
    )


def unrepeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the passages of 50 words that smaller ``doc_id`` hold as well."""
    return remove_repeated_passages(table(spark, root, "documents")).drop("kept_text")
