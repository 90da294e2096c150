"""Aligned tokenizers against a plain comparison of byte offsets."""

from __future__ import annotations

import glob
import os
import random
from collections import Counter, defaultdict
from itertools import accumulate, product

import pyarrow.parquet as pq
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tessera.llm.alignment import FRAMES_PER_FILE, align_tokenizers, join_fragments
from tessera.session import work_root

# Invented texts: unusual white space, scripts, a control string, and one that SentencePiece does not give back.
TEXTS = ["", None, "a", "Hello world, hello!", "  two  spaces\n\n\tand tabs ", "Zażółć gęślą jaźń 東京 😀 é", "<|endoftext|> </s> <0x41>", "a ▁ b", "\x00"]


def plain(texts):
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    unprinted = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(unprinted)}
    rows, held = [], Counter()
    for text in texts:
        a = [(i, bytes(byte_of[c] for c in first.id_to_token(i))) for i in first.encode(" " + (text or ""), add_special_tokens=False).ids]
        pieces = [(i, second.id_to_piece(i)) for i in second.encode(text or "")]
        b = [(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()) for i, p in pieces]
        whole = (" " + (text or "")).encode()
        if not text or any(b"".join(t for _, t in side) != whole for side in (a, b)):
            rows.append(([], [], "", []))
            continue
        ends = [list(accumulate(len(t) for _, t in side)) for side in (a, b)]
        groups = []
        for end in sorted(set(ends[0]) & set(ends[1])):
            groups.append([[i for (i, _), e in zip(side, e_side, strict=True) if start < e <= end] for side, e_side in zip((a, b), ends, strict=True) for start in [groups and last or 0]])
            last = end
        links = [(i, j) for (i, t), e in zip(a, ends[0], strict=True) for (j, u), f in zip(b, ends[1], strict=True) if e - len(t) < f and f - len(u) < e]
        held.update(set(links))
        rows.append((a, b, ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups), links))
    highest = defaultdict(int)
    for (i, _), n in held.items():
        highest[i] = max(highest[i], n)
    return [(len(a), len(b), len(g.split(";")) if g else 0, len(links), sum(held[p] == highest[p[0]] for p in links), sum(held[p] for p in links), g) for a, b, g, links in rows]


@pytest.mark.parametrize("chunk_bytes, frame_bytes", [(1 << 16, 1 << 22), (5, 200)])
def test_alignment_matches_plain_offsets(spark, chunk_bytes, frame_bytes):
    rng = random.Random(1)
    texts = TEXTS + ["".join(rng.choices(["the ", "straße", "αβγ", "1234567", "\n", "!!", "aaaaaaa"], k=30)) for _ in range(20)] + ["the the", "the the"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, row string").repartition(3)
    found = {r[0]: tuple(r[1:]) for r in align_tokenizers(docs, chunk_bytes=chunk_bytes, frame_bytes=frame_bytes).collect()}
    assert [found[i] for i in range(len(texts))] == plain(texts)
    assert align_tokenizers(docs.limit(0)).count() == 0


def test_a_task_stores_its_frames_in_small_files(spark):
    """Whole row groups are held in memory, and a frame holds the links of a megabyte of text."""
    files = work_root(spark).removeprefix("file:") + "/runs/token-links-*/*.parquet"
    before = set(glob.glob(files))
    docs = spark.range(40).selectExpr("id AS doc_id", "repeat('one two ', 20) AS text").coalesce(1)
    assert align_tokenizers(docs, frame_bytes=1).selectExpr("sum(n_groups)", "count(*)").first() == (40 * 41, 40)
    rows = [pq.read_metadata(f).num_rows for f in set(glob.glob(files)) - before]
    assert sum(rows) == 40 and max(rows) <= FRAMES_PER_FILE


def test_joining_fragments_is_associative():
    names = ("cut", "first_a", "first_b", "groups", "last_a", "last_b")
    parts = [(False, "1", "", "", "", ""), (False, "", "2", "", "", ""), (True, "3", "4,5", "", "", ""), (True, "", "6", "7|8;9|1", "2", ""), (True, "1", "2", "3|4", "", "5")]
    parts = [dict(zip(names, p, strict=True)) for p in parts]
    for x, y, z in product(parts, repeat=3):
        assert join_fragments(join_fragments(x, y), z) == join_fragments(x, join_fragments(y, z))
