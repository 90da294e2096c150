"""Aligning the tokens that two tokenizers give the same text.

Both tokenizers cut a text's bytes.  Wherever both end a token, a group of tokens
closes; between two neighbouring ends of either side one token of each overlap,
which makes a link.  Tokens and links of many texts are worked out together, as
arrays over all their bytes.

Texts longer than ``CHUNK_BYTES`` are described by fragments of a byte range
each: an open beginning, closed groups and an open end.  Joining fragments is
associative, so the ranges of a very long text are looked up in different tasks
and joined as a tree.

Counts of linked ids over the whole corpus reach the texts frame by frame: a
frame of texts names each of its pairs once, and only those are looked up.  Frames
are large rows, so they are stored a few to a file and meet their counts one at a
time: a task's memory does not grow with the number of its frames.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.packing import SPLIT
from tessera.llm.tables import table, written
from tessera.session import prepare

FIRST_FILE, SECOND_FILE = "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"
CHUNK_BYTES = 1 << 16
FRAME_BYTES = 1 << 20
FRAMES_PER_FILE = 16  # Spark reads and writes the large arrays of a whole small file at once
_FAN = 16  # fragments joined by one task
_TEXT = "doc_id long, row long, chunk int, chunks int, n_links int"
_FRAME = f"frame long, texts array<struct<{_TEXT}>>, pairs array<long>, held array<int>, links array<int>"
_COUNTS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
_RESULT = f"doc_id long, row long, chunk int, {', '.join(f'{c} long' for c in _COUNTS)}, cut boolean, first_a string, first_b string, groups string, last_a string, last_b string"


class TokenizerPair:
    """A byte-level BPE (ranks file) and a SentencePiece model, with the bytes of every token."""

    _built: dict[tuple[int, int], "TokenizerPair"] = {}

    def __init__(self, ranks: bytes, model: bytes):
        tokens = {base64.b64decode(t): int(r) for t, r in (line.split() for line in ranks.splitlines() if line)}
        self.first = tiktoken.Encoding("first", pat_str=SPLIT, mergeable_ranks=tokens, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.first_lengths = np.zeros(max(tokens.values()) + 1, dtype="int32")
        for token, rank in tokens.items():
            self.first_lengths[rank] = len(token)
        ids = range(self.second.get_piece_size())
        pieces = map(self.second.id_to_piece, ids)
        self.second_bytes = [bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(ids, pieces, strict=True)]
        self.second_lengths = np.array([len(b) for b in self.second_bytes], dtype="int32")

    @classmethod
    def of(cls, ranks: bytes, model: bytes) -> TokenizerPair:
        """Each Python worker builds a pair once."""
        key = (hash(ranks), hash(model))
        if key not in cls._built:
            cls._built[key] = cls(ranks, model)
        return cls._built[key]

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids of a space and the text on both sides; none if either side does not give the text back."""
        second = self.second.encode(text)
        if not second or b"".join(map(self.second_bytes.__getitem__, second)) != b" " + text.encode():
            return None
        return np.array(self.first.encode_ordinary(" " + text), dtype="int32"), np.array(second, dtype="int32")

    def links(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per link of the tokens ``a`` and ``b``: its pair of ids, its last byte, and which of the two end there (1, 2 or 3)."""
        marks = np.zeros(int(self.first_lengths[a].sum()) + 1, dtype="uint8")
        marks[np.cumsum(self.first_lengths[a])] = 1
        marks[np.cumsum(self.second_lengths[b])] |= 2
        ends = np.flatnonzero(marks)
        closing = marks[ends]
        at_a, at_b = np.cumsum(closing & 1) - (closing & 1), np.cumsum(closing >> 1) - (closing >> 1)
        return a[at_a].astype("int64") << 32 | b[at_b], ends, closing


def _frames(batches: Iterator[pa.RecordBatch], ranks: bytes, model: bytes, chunk_bytes: int, frame_bytes: int) -> Iterator[pa.RecordBatch]:
    """Encode texts and gather them in frames; a byte range of a long text is a frame of its own."""
    tokenizers, schema = TokenizerPair.of(ranks, model), _arrow_schema()
    number = TaskContext.get().partitionId() << 40
    waiting, size = [], 0

    def frame(texts: list[dict], pairs: np.ndarray, closing: np.ndarray) -> pa.RecordBatch:
        nonlocal number
        number += 1
        names, which = np.unique(pairs, return_inverse=True)
        of_text = np.repeat(np.arange(len(texts)), [t["n_links"] for t in texts])
        # Pairs of ids by text, each once: how many whole texts of this frame hold a pair.
        held = np.bincount(np.unique(which * len(texts) + of_text) // len(texts), minlength=len(names)) * (texts[0]["chunks"] == 1)
        row = {"frame": number, "texts": texts, "pairs": names, "held": held.astype("int32"), "links": (which << 2 | closing).astype("int32")}
        return pa.RecordBatch.from_pylist([row], schema=schema)

    def flush() -> pa.RecordBatch:
        a, b = (np.concatenate([w[side] for w in waiting]) for side in (2, 3))
        pairs, ends, closing = tokenizers.links(a, b)
        last = np.cumsum([int(tokenizers.first_lengths[w[2]].sum()) for w in waiting])
        counts = np.diff(np.searchsorted(ends, last, side="right"), prepend=0)
        texts = [{"doc_id": w[0], "row": w[1], "chunk": 0, "chunks": 1, "n_links": int(n)} for w, n in zip(waiting, counts, strict=True)]
        return frame(texts, pairs, closing)

    none = np.empty(0, dtype="int32")
    row = number
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id"), batch.column("text"), strict=True):
            doc_id, text, row = doc_id.as_py(), text.as_py(), row + 1
            a, b = tokenizers.encode(text or "") or (none, none)
            length = int(tokenizers.first_lengths[a].sum())
            if length > chunk_bytes:
                pairs, ends, closing = tokenizers.links(a, b)
                cuts = np.searchsorted(ends, np.arange(chunk_bytes, length, chunk_bytes), side="right")
                parts = list(zip(np.split(pairs, cuts), np.split(closing, cuts), strict=True))
                for chunk, (part, closes) in enumerate(parts):
                    yield frame([{"doc_id": doc_id, "row": row, "chunk": chunk, "chunks": len(parts), "n_links": len(part)}], part, closes)
                continue
            waiting.append((doc_id, row, a, b))
            size += length + 64
            if size >= frame_bytes:
                yield flush()
                waiting, size = [], 0
    if waiting:
        yield flush()


def _arrow_schema() -> pa.Schema:
    text = pa.struct([("doc_id", pa.int64()), ("row", pa.int64()), ("chunk", pa.int32()), ("chunks", pa.int32()), ("n_links", pa.int32())])
    return pa.schema([("frame", pa.int64()), ("texts", pa.list_(text)), ("pairs", pa.list_(pa.int64())), ("held", pa.list_(pa.int32())), ("links", pa.list_(pa.int32()))])


def pair_counts(frames: DataFrame) -> DataFrame:
    """``pair, n, best``: in how many documents a pair of ids is linked, and whether no pair of its first id has more."""
    listed = frames.select(F.explode(F.arrays_zip("pairs", "held")).alias("p")).select("p.pairs", "p.held").filter("held > 0")
    # A long text counts once for a pair, however many of its byte ranges hold it.
    long_texts = frames.filter(F.col("texts")[0]["chunks"] > 1).select(F.col("texts")[0]["row"].alias("row"), F.explode("pairs").alias("pairs")).distinct()
    counts = listed.unionByName(long_texts.select("pairs", F.lit(1).alias("held"))).groupBy(F.col("pairs").alias("pair")).agg(F.sum("held").alias("n"))
    # A first id has at most as many pairs as the second vocabulary has tokens.
    highest = F.max("n").over(Window.partitionBy(F.shiftright("pair", 32)))
    return written(counts.select("pair", "n", (F.col("n") == highest).alias("best")), "pair-counts")


class _Groups:
    """Writes groups of ids as text: ``a1,a2|b1;a3|b2``."""

    def __init__(self) -> None:
        self.digits = np.empty((0, 1), dtype="uint8")

    def _known(self, highest: int) -> np.ndarray:
        """The digits of all ids up to ``highest``, padded with zero bytes, and room for a mark behind them."""
        if highest >= len(self.digits):
            ids = np.char.mod("%d", np.arange(max(highest + 1, 2 * len(self.digits)))).astype("S")
            width = ids.dtype.itemsize
            self.digits = np.zeros((len(ids), width + 1), dtype="uint8")
            self.digits[:, :width] = ids.view("uint8").reshape(-1, width)
        return self.digits

    def write(self, pairs: np.ndarray, closing: np.ndarray, texts: np.ndarray) -> tuple[bytes, np.ndarray]:
        """All groups of the links and, per text, where its part ends; ``texts`` holds each text's number of links."""
        group = np.cumsum(closing == 3) - (closing == 3)
        a, b = closing & 1 > 0, closing & 2 > 0
        ids = [(pairs[a] >> 32), (pairs[b] & 0xFFFFFFFF)]
        groups = [group[a], group[b]]
        sizes = [np.bincount(g, minlength=int(group[-1]) + 1 if len(group) else 0) for g in groups]
        before_b = np.cumsum(sizes[1]) - sizes[1]
        through_a = np.cumsum(sizes[0])
        places = [np.arange(len(ids[0])) + before_b[groups[0]], np.arange(len(ids[1])) + through_a[groups[1]]]
        all_ids, marks = np.empty(len(ids[0]) + len(ids[1]), dtype="int64"), np.full(len(ids[0]) + len(ids[1]), ord(","), dtype="uint8")
        for side, mark in enumerate("|;"):
            all_ids[places[side]] = ids[side]
            last = np.append(groups[side][1:] != groups[side][:-1], True)[: len(groups[side])]
            marks[places[side][last]] = ord(mark)
        cells = self._known(int(all_ids.max(initial=0)))[all_ids]
        cells[:, -1] = marks
        used = cells > 0
        lengths = np.append(0, np.cumsum(used.sum(axis=1)))
        tokens = np.append(0, np.cumsum(a.astype("int64") + b))[np.cumsum(texts)]
        return cells[used].tobytes(), lengths[tokens]


def _looked_up(frame: pa.Table, found: pa.Table, writer: _Groups) -> pa.Table:
    """One row per text or byte range of a frame, with the counts of its links and its groups."""
    texts = pd.DataFrame(frame.column("texts")[0].as_py())
    pairs, links = (frame.column(c)[0].values.to_numpy(zero_copy_only=False) for c in ("pairs", "links"))
    counts, best = np.zeros(len(pairs), dtype="int64"), np.zeros(len(pairs), dtype="int64")
    at = found.column("at").to_numpy()
    counts[at] = found.column("n").to_numpy()
    best[at] = found.column("best").to_numpy()
    which, closing = links >> 2, links & 3
    ends = np.cumsum(texts["n_links"].to_numpy())

    def per_text(values: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(values))[ends], prepend=0)

    values = [closing & 1, closing >> 1, closing == 3, np.ones(len(links), dtype="int64"), best[which], counts[which]]
    texts = texts.assign(**{name: per_text(v) for name, v in zip(_COUNTS, values, strict=True)})
    if texts["chunks"].iloc[0] > 1:
        return _as_arrow(texts.assign(**_fragment(pairs[which], closing, writer)))
    written_groups, stops = writer.write(pairs[which], closing, texts["n_links"].to_numpy())
    return _as_arrow(texts.assign(groups=[written_groups[a:b][:-1].decode() for a, b in zip([0, *stops[:-1].tolist()], stops.tolist(), strict=True)]))


def _as_arrow(rows: pd.DataFrame) -> pa.Table:
    types = {"long": pa.int64(), "int": pa.int32(), "boolean": pa.bool_(), "string": pa.string()}
    schema = pa.schema([(name, types[kind]) for name, kind in (column.split() for column in _RESULT.split(", "))])
    return pa.Table.from_pandas(rows.reindex(columns=schema.names).astype({"doc_id": "Int64"}), schema=schema, preserve_index=False)


def _fragment(pairs: np.ndarray, closing: np.ndarray, writer: _Groups) -> dict:
    """A byte range as a fragment: ids up to the first common end, closed groups, ids after the last."""

    def ids(part: slice) -> list[str]:
        a, b = pairs[part][closing[part] & 1 > 0] >> 32, pairs[part][closing[part] & 2 > 0] & 0xFFFFFFFF
        return [",".join(map(str, side.tolist())) for side in (a, b)]

    cuts = np.flatnonzero(closing == 3)
    if not len(cuts):
        first_a, first_b = ids(slice(None))
        return {"cut": False, "first_a": first_a, "first_b": first_b, "groups": "", "last_a": "", "last_b": ""}
    first, last = cuts[0] + 1, cuts[-1] + 1
    closed, _ = writer.write(pairs[first:last], closing[first:last], np.array([last - first]))
    return {"cut": True, **dict(zip(("first_a", "first_b", "last_a", "last_b"), ids(slice(first)) + ids(slice(last, None)), strict=True)), "groups": closed[:-1].decode()}


def _joined(*parts: str, mark: str = ",") -> str:
    return mark.join(p for p in parts if p)


def join_fragments(left: dict, right: dict) -> dict:
    """The fragment of two neighbouring byte ranges; joining is associative."""
    if not left["cut"]:
        return right | {side: _joined(left[side], right[side]) for side in ("first_a", "first_b")}
    if not right["cut"]:
        return left | {f"last_{side}": _joined(left[f"last_{side}"], right[f"first_{side}"]) for side in "ab"}
    a, b = (_joined(left[f"last_{side}"], right[f"first_{side}"]) for side in "ab")
    closed = f"{a}|{b}" if a or b else ""
    return left | {"groups": _joined(left["groups"], closed, right["groups"], mark=";"), "last_a": right["last_a"], "last_b": right["last_b"]}


def _join_neighbours(fragments: pd.DataFrame) -> pd.DataFrame:
    rows = fragments.sort_values("chunk").to_dict("records")
    whole = rows[0]
    for row in rows[1:]:
        whole = join_fragments(whole, row) | {"chunk": whole["chunk"]} | {name: whole[name] + row[name] for name in _COUNTS}
    return pd.DataFrame([whole | {"doc_id": fragments["doc_id"].iloc[0], "row": whole["row"], "chunk": whole["chunk"] // _FAN}])


def align_tokenizers(docs: DataFrame, tokenizer_dir: str | None = None, chunk_bytes: int = CHUNK_BYTES, frame_bytes: int = FRAME_BYTES) -> DataFrame:
    """Align the two tokenizers on every text, one row per row of ``docs`` (``doc_id, text``).

    ``groups`` lists the ids between common ends as ``a1,a2|b1;a3|b2``, and
    ``n_a, n_b, n_groups, n_links`` count tokens, groups and links.  A pair of
    ids counts as many documents as hold it linked; ``count_sum`` adds these
    counts over a text's links, ``n_best`` counts the links whose count is the
    highest of their first id.  Null and empty texts, and those that a tokenizer
    does not give back byte for byte, have no tokens: zeros and no groups.
    Repeated rows count as documents of their own.  Other columns are not read;
    no rows give no rows.
    """
    spark = prepare(docs.sparkSession)
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    files = [open(os.path.join(folder, name), "rb").read() for name in (FIRST_FILE, SECOND_FILE)]
    shared = spark.sparkContext.broadcast(files)
    encoded = docs.select("doc_id", "text").mapInArrow(lambda b: _frames(b, *shared.value, chunk_bytes, frame_bytes), _FRAME)
    frames = written(encoded, "token-links", FRAMES_PER_FILE)
    counts, writer = pair_counts(frames), _Groups()

    def results(frames: DataFrame) -> DataFrame:
        found = frames.select(F.col("frame").alias("of_frame"), F.posexplode("pairs").alias("at", "pair")).join(counts, "pair").drop("pair")
        both = frames.select("frame", "texts", "pairs", "links").groupBy("frame").cogroup(found.groupBy("of_frame"))
        return both.applyInArrow(lambda frame, found: _looked_up(frame, found, writer), _RESULT)

    whole = results(frames.filter(F.col("texts")[0]["chunks"] == 1))
    parts = written(results(frames.filter(F.col("texts")[0]["chunks"] > 1)), "fragments")
    most = parts.agg(F.max("chunk")).first()[0] or 0
    while most:
        parts = parts.groupBy("row", F.floor(F.col("chunk") / _FAN).alias("part")).applyInPandas(_join_neighbours, _RESULT)
        most //= _FAN
    # A whole text begins and ends with a common end, so what is left open at its beginning is its first group.
    first = F.concat_ws("|", "first_a", "first_b")
    parts = parts.withColumn("groups", F.concat_ws(";", first, F.when(F.col("groups") != "", F.col("groups"))))
    return whole.unionByName(parts).select("doc_id", *_COUNTS, "groups")


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Both tokenizers aligned on all documents: counts per document and a digest of its groups."""
    aligned = align_tokenizers(table(spark, root, "documents"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return aligned.select("doc_id", *_COUNTS, digest.alias("groups_sha256"))
