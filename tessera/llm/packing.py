"""Best-fit decreasing packing of tokenised documents into fixed-length sequences.

Documents are cut to the sequence length and counted by length.  Best fit only
depends on lengths, so the packing is worked out on those counts: at most one
class per possible length, whatever the number of documents.  Open sequences
are found by a segment tree over remaining capacities, and documents of one
length fill runs of equal sequences in one step.  Spark then ranks the pieces
within their length and every piece finds its place in the plan by that rank.
"""

from __future__ import annotations

import base64
import json
import os
import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import table, written
from tessera.operators.ranking import hash52, rank_within
from tessera.session import prepare

SEQUENCE_TOKENS = 1024
END_ID = 2
RANKS_FILE, VOCABULARY_FILE = "byte_bpe_50k.tiktoken", "byte_bpe_50k.json"
# How the vocabulary's tokenizer splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


# Pieces leave a task in frames of about this many tokens, whatever the number and length of its texts.
FRAME_TOKENS = 1 << 19


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE: its merge ranks, and the ids of strings that are tokens of their own."""

    ranks: bytes
    added: tuple[tuple[str, int], ...] = ()

    def encoding(self) -> tiktoken.Encoding:
        """Each Python worker builds it once."""
        if self not in _ENCODINGS:
            tokens = {base64.b64decode(t): int(r) for t, r in (line.split() for line in self.ranks.splitlines() if line)}
            _ENCODINGS[self] = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=tokens, special_tokens=dict(self.added))
        return _ENCODINGS[self]


_ENCODINGS: dict[Vocabulary, tiktoken.Encoding] = {}


def token_pieces(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID, with_ids: bool = False, frame_tokens: int = FRAME_TOKENS
) -> DataFrame:
    """Tokenise every document, close it with ``end_id`` and cut it into pieces of at most ``capacity``.

    Only documents longer than ``capacity`` are cut; all pieces but the first
    are then full.  Null texts count as empty: one piece with the end id.  Rows
    that repeat are packed each on its own.  Returns ``doc_id, piece, start,
    length, ids_crc32`` and, if asked for, the ``ids``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return docs.select("doc_id", "text").mapInArrow(lambda batches: _cut(batches, shared.value, capacity, end_id, with_ids, frame_tokens), schema)


def _cut(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, capacity: int, end_id: int, with_ids: bool, frame_tokens: int) -> Iterator[pa.RecordBatch]:
    encoding = vocabulary.encoding()
    rows, parts, size = [], [], 0

    def frame() -> pa.RecordBatch:
        types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
        columns = [pa.array(values, type=kind) for values, kind in zip(zip(*rows, strict=True), types, strict=True)]
        names = ["doc_id", "piece", "start", "length", "ids_crc32"]
        if with_ids:
            ends = np.cumsum([0, *map(len, parts)]).astype("int32")
            columns.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(parts).view("<i4"))))
            names.append("ids")
        return pa.RecordBatch.from_arrays(columns, names=names)

    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id"), batch.column("text"), strict=True):
            doc_id, ids = doc_id.as_py(), np.array([*encoding.encode(text.as_py() or "", allowed_special="all"), end_id], dtype="<u4")
            first = (len(ids) - 1) % capacity + 1
            ends = [first, *range(first + capacity, len(ids) + 1, capacity)]
            for piece, (a, b) in enumerate(pairwise([0, *ends])):
                rows.append((doc_id, piece, a, b - a, zlib.crc32(ids[a:b].tobytes())))
                if with_ids:
                    parts.append(ids[a:b])
                size += b - a
                if size >= frame_tokens:
                    yield frame()
                    rows, parts, size = [], [], 0
    if rows:
        yield frame()


class _OpenSequences:
    """Open sequences by remaining capacity; a segment tree finds the tightest that fits."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.filled = [False] * (2 * self.leaves)
        self.runs: dict[int, list[tuple[int, int]]] = defaultdict(list)

    def add(self, remaining: int, first: int, count: int) -> None:
        if remaining and count:
            self.runs[remaining].append((first, count))
            self._mark(remaining, True)

    def take(self, remaining: int) -> tuple[int, int]:
        run = self.runs[remaining].pop()
        if not self.runs[remaining]:
            self._mark(remaining, False)
        return run

    def tightest(self, length: int) -> int | None:
        """The smallest remaining capacity of at least ``length`` that an open sequence has."""
        node = length + self.leaves
        while not self.filled[node]:
            while node & 1:  # a right child: what follows lies further up
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.filled[2 * node])
        return node - self.leaves

    def _mark(self, remaining: int, value: bool) -> None:
        node = remaining + self.leaves
        self.filled[node] = value
        while node > 1:
            node >>= 1
            self.filled[node] = self.filled[2 * node] or self.filled[2 * node + 1]


def best_fit_plan(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> np.ndarray:
    """Best-fit decreasing over ``counts`` of pieces by length.

    Returns rows ``(length, first rank, pieces per sequence, first sequence,
    offset)``: from that rank on, pieces of that length fill consecutive
    sequences from that offset.  Rows are ordered by length and rank.
    """
    free, made, plan = _OpenSequences(capacity), 0, []
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            remaining = free.tightest(length)
            if remaining is None:
                remaining = capacity
                first, count = made, -(-left // (capacity // length))
                made += count
            else:
                first, count = free.take(remaining)
            each = remaining // length
            full = min(count, left // each)
            rest = left - full * each if full < count else 0
            plan.append((length, rank, each, first, capacity - remaining))
            free.add(remaining - each * length, first, full)
            if full < count:
                free.add(remaining - rest * length, first + full, 1)
                free.add(remaining, first + full + 1, count - full - 1)
            rank += full * each + rest
            left -= full * each + rest
    return np.array(sorted(plan), dtype="int64").reshape(-1, 5)


def place_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces`` (a written table with ``doc_id, piece, start, length``).

    Sequences are filled without gaps from offset 0.  No rows give no rows.
    """
    # At most one row per possible length reaches the driver.
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    plan = best_fit_plan(counts, capacity)
    keys = plan[:, 0] << 40 | plan[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(keys, length.to_numpy() << 40 | rank.to_numpy(), side="right") - 1
        _, first_rank, each, first, offset = plan[at].T
        nth = rank.to_numpy() - first_rank
        return pd.DataFrame({"sequence_id": first + nth // each, "offset": offset + nth % each * length.to_numpy()})

    ranked = rank_within(pieces.withColumn("_order", hash52("doc_id", "piece")), ["length"], "_order", ["doc_id", "piece"], rank_col="_rank")
    placed = ranked.withColumn("_place", place("length", "_rank"))
    return placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")


def read_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """The vocabulary in ``tokenizer_dir`` (default: the folder TOKENIZER_DIR names), with its added tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, RANKS_FILE), "rb") as ranks, open(os.path.join(folder, VOCABULARY_FILE), encoding="utf-8") as settings:
        return Vocabulary(ranks.read(), tuple((t["content"], t["id"]) for t in json.load(settings)["added_tokens"]))


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """Pack all documents into as few sequences of at most ``capacity`` tokens as best fit finds."""
    prepare(docs.sparkSession)
    return place_pieces(written(token_pieces(docs, read_vocabulary(tokenizer_dir), capacity, with_ids=with_ids), "token-pieces"), capacity)


def sequences(packed: DataFrame) -> DataFrame:
    """The token sequences themselves, from pieces packed with their ``ids``: ``sequence_id, ids, doc_ids``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids", "doc_id")))
    return packed.groupBy("sequence_id").agg(parts.alias("p")).select("sequence_id", F.flatten("p.ids").alias("ids"), F.col("p.doc_id").alias("doc_ids"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into training sequences: one row per piece with its place."""
    return pack_documents(table(spark, root, "documents"))
