"""Operators on documents against brute force, on small invented rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tessera.llm.exact_dedup import drop_exact_copies, mark_exact_copies
from tessera.llm.mixing import mix_sources, taken_documents
from tessera.llm.packing import _cut, best_fit_plan, pack_documents, read_vocabulary, sequences, token_pieces
from tessera.llm.passages import remove_repeated_passages
from tessera.llm.simhash import drop_near_copies, group_near_copies, near_pairs

SCHEMA = "doc_id long, text string, source string, keep string, size string, _metadata string"


def documents(spark, rows):
    """Rows ``(doc_id, text, source)``, with extra columns whose names the operators also use."""
    return spark.createDataFrame([(*row, "x", "y", "z") for row in rows], SCHEMA)


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijkl", k=rng.randint(1, 7))) for _ in range(words))


ODD = [
    (3, "a b\tc", "s"), (1, "abc", "s"), (2, "a  b  c", None), (2, "a  b  c", None),
    (4, None, "s"), (5, "", None), (6, " \n", "t"), (None, "abc", "t"), (7, prose(1, 9000), "t"), (8, "é x", ""),
]


def test_exact_copies_keep_one_row_per_group(spark):
    marked = mark_exact_copies(documents(spark, ODD)).toPandas()
    assert len(marked) == len(ODD)
    groups = {}
    for doc_id, text, _ in ODD:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc_id is None, doc_id or 0))
    stays = sorted(min(g)[2] for g in groups.values())
    assert sorted(marked[marked.kept].doc_id) == stays
    assert sorted(r.doc_id for r in drop_exact_copies(documents(spark, ODD)).collect()) == stays


def test_digest_collisions_never_merge_different_texts(spark):
    docs = documents(spark, [(i, f"text {i % 7}", "s") for i in range(40)])
    marked = mark_exact_copies(docs, digest=lambda text: F.substring(F.sha2(text, 256), 1, 0)).toPandas()
    assert dict(zip(marked.doc_id, marked.keep_id, strict=True)) == {i: i % 7 for i in range(40)}
    assert set(marked.group_size) == {5, 6}


def test_state_remembers_earlier_runs(spark, scratch_dir):
    mark_exact_copies(documents(spark, [(1, "same", "s")]), state_dir=scratch_dir).count()
    later = mark_exact_copies(documents(spark, [(2, "other", "s"), (3, "sa me ", "s")]), state_dir=scratch_dir).toPandas()
    assert later.set_index("doc_id").keep_id[3] == 3 and later.set_index("doc_id").group_size[3] == 2


def test_digest_hits_on_earlier_runs_are_checked_by_text(spark, scratch_dir):
    def run(*rows):
        marked = mark_exact_copies(documents(spark, [(*row, "s") for row in rows]), scratch_dir, digest=lambda text: F.lit("same"))
        return {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in marked.collect()}

    assert run((1, "a long text")) == {1: (1, 1, True)}
    assert run((2, "other"), (3, "a longtext"), (4, "other")) == {2: (2, 2, True), 3: (1, 2, False), 4: (2, 2, False)}
    assert run((5, "other"), (6, "new")) == {5: (2, 3, False), 6: (6, 1, True)}


def test_rows_made_from_one_stored_row_are_told_apart(spark, scratch_dir):
    spark.createDataFrame([(1, ["a b", "ab", "c"])], "doc_id long, texts array<string>").write.parquet(scratch_dir + "/t")
    stored = spark.read.parquet(scratch_dir + "/t")
    exploded = stored.select("doc_id", F.explode("texts").alias("text"))
    assert sorted((r.kept, r.group_size) for r in mark_exact_copies(exploded).collect()) == [(False, 2), (True, 1), (True, 2)]
    assert sorted(r.text for r in drop_exact_copies(exploded).collect()) == ["a b", "c"]
    twice = stored.select("doc_id", F.col("texts")[0].alias("text"))
    assert drop_exact_copies(twice.union(twice)).count() == 1


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups(spark):
    base = prose(5, 400).split()
    rows = ODD + [(20 + i, " ".join(base[: 3 * i] + ["Changed"] + base[3 * i :]), "s") for i in range(8)]
    found = {(r.doc_id, r.fp % (1 << 64), r.component_id) for r in group_near_copies(documents(spark, rows)).collect()}
    fps = [(doc_id, fingerprint(text)) for doc_id, text, _ in rows]
    group = list(range(len(fps)))
    for i, (_, a) in enumerate(fps):
        for j, (_, b) in enumerate(fps):
            if (a ^ b).bit_count() <= 3:
                group = [group[i] if g == group[j] else g for g in group]
    smallest = {g: min(f[0] for f, h in zip(fps, group, strict=True) if h == g and f[0] is not None) for g in group}
    assert found == {(*f, smallest[g]) for f, g in zip(fps, group, strict=True)}
    assert drop_near_copies(documents(spark, rows), 3, 3).filter("doc_id >= 20").count() == len({smallest[g] for f, g in zip(fps, group, strict=True) if (f[0] or 0) >= 20})


def test_near_copies_under_reused_ids(spark):
    copied, other = prose(5, 60), prose(6, 60)
    rows = [(1, copied, "s"), (2, copied, "s"), (2, other, "s"), (None, copied, "s")]
    left = drop_near_copies(documents(spark, rows)).collect()
    assert sorted((r.doc_id or 0, r.text) for r in left) == [(0, copied), (1, copied), (2, other)]


def test_byte_index_misses_no_pair(spark):
    rng = random.Random(3)
    fps = {rng.getrandbits(64) for _ in range(40)}
    fps |= {f ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4))) for f in fps for _ in range(4)}
    signed = [f - (1 << 64) if f >> 63 else f for f in fps]
    pairs = {(r.a, r.b) for r in near_pairs(spark.createDataFrame([(f,) for f in signed], "fp long")).collect()}
    assert pairs == {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % (1 << 64)).bit_count() <= 3}


def test_repeated_passages(spark):
    shared, line = prose(9, 75), prose(10, 50)
    rows = ODD + [(30 + i, f"{prose(40 + i, 30)} {shared if i % 2 else line}\n{prose(60 + i, 20)}", "s") for i in range(6)] + [(50, shared, "s"), (51, shared, "s")]
    found = sorted((r.doc_id or 0, r.n_words, r.n_removed, r.kept_sha256) for r in remove_repeated_passages(documents(spark, rows)).collect())
    words = [(doc_id, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for doc_id, text, _ in rows]
    first = {}
    for doc_id, w in sorted((x for x in words if x[0] is not None), key=lambda x: x[0]):
        for i in range(len(w) - 49):
            first.setdefault(tuple(w[i : i + 50]), doc_id)
    expected = []
    for doc_id, w in words:
        gone = {k for i in range(len(w) - 49) if doc_id is not None and first[tuple(w[i : i + 50])] < doc_id for k in range(i, i + 50)}
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        expected.append((doc_id or 0, len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    assert found == sorted(expected)


def test_repeated_passages_in_repeated_rows_and_reused_ids(spark):
    shared = prose(9, 60)
    cut, other = f"{shared} {prose(11, 9)}", f"{prose(12, 70)} {shared}"
    rows = [(1, shared + " end", "s"), (2, cut, "s"), (2, cut, "s"), (2, other, "s"), (3, cut, "s")]
    found = sorted((r.doc_id, r.n_words, r.n_removed) for r in remove_repeated_passages(documents(spark, rows)).collect())
    assert found == [(1, 61, 0), (2, 69, 60), (2, 69, 60), (2, 130, 60), (3, 69, 69)]


def test_mix_meets_targets_and_repeats(spark):
    rows = [(i, prose(i, 5 + i % 40), f"s{i % 4 if i % 3 else 0}") for i in range(900)] + ODD
    mix = mix_sources(documents(spark, rows)).toPandas()
    assert len(mix) == len(rows)
    assert mix.copies.between(0, 3).all()
    by_source = mix.assign(taken=mix["size"] * mix.copies, source=mix.source.fillna("\U0010ffff")).groupby("source")
    totals = by_source.agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"), most=("size", "max"))
    assert totals.target.sum() == pytest.approx(min(totals["size"].sum(), 3 * totals["size"].sum()))
    assert ((totals.taken - totals.target).abs() <= totals.most).all()
    assert (totals.target <= 3 * totals["size"] + 1e-6).all()
    again = mix_sources(documents(spark, rows[::-1]).repartition(5)).toPandas()
    assert sorted(zip(mix.doc_id.fillna(-1), mix.copies, strict=True)) == sorted(zip(again.doc_id.fillna(-1), again.copies, strict=True))
    assert taken_documents(documents(spark, rows)).count() == mix.copies.sum()


def test_added_tokens_and_frames(spark):
    """Strings that are tokens of the vocabulary get their ids, and one batch of texts leaves in several frames."""
    texts = ["a<|endoftext|>b <|endoftext|", prose(2, 3000), None, "x"]
    vocabulary = read_vocabulary()
    pieces = token_pieces(documents(spark, [(i, t, "s") for i, t in enumerate(texts)]).coalesce(1), vocabulary, capacity=64, with_ids=True, frame_tokens=1000)
    found = {}
    for row in pieces.sort("doc_id", "piece").collect():
        found[row.doc_id] = found.get(row.doc_id, []) + row.ids
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert found == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(texts)}
    assert 50256 in found[0]
    batch = pa.RecordBatch.from_pydict({"doc_id": [0, 1], "text": [prose(3, 900), "y"]})
    frames = [sum(f.column("length").to_pylist()) for f in _cut(iter([batch]), vocabulary, 64, 2, True, 200)]
    assert len(frames) > 5 and max(frames) < 200 + 64


def test_packing_round_trip(spark):
    rows = ODD + [(100 + i, prose(i, 40 * i), "s") for i in range(12)]
    packed = pack_documents(documents(spark, rows), capacity=256, with_ids=True)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = sorted(zlib.crc32(np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2], "<u4").tobytes()) for _, t, _ in rows)
    pieces = packed.toPandas().sort_values(["doc_id", "piece"])
    assert (pieces[pieces.piece > 0].length == 256).all()
    joined = [np.array(sum(map(list, p.ids), []), "<u4").tobytes() for _, p in pieces[pieces.doc_id != 2].groupby("doc_id", dropna=False)]
    joined += [np.array(ids, "<u4").tobytes() for ids in pieces[pieces.doc_id == 2].ids]
    assert sorted(map(zlib.crc32, joined)) == expected
    for _, s in pieces.sort_values("offset").groupby("sequence_id"):
        assert list(s.offset) == [0, *s.length.cumsum()[:-1]] and s.length.sum() <= 256
    assert sequences(packed).select(F.sum(F.size("ids"))).first()[0] == pieces.length.sum()


def test_pipeline_result_holds_the_tokens(spark):
    result = corpus_pipeline.packed(spark, documents(spark, ODD), "")
    assert result.filter(F.size("ids") == F.col("length")).count() == result.count() > 0


def test_plan_is_as_tight_as_plain_best_fit():
    rng = random.Random(1)
    for _ in range(200):
        capacity = rng.choice([7, 50, 1024])
        counts = {rng.randint(1, capacity): rng.randint(1, 9) for _ in range(rng.randint(1, 40))}
        free = []
        for length in sorted((n for n, c in counts.items() for _ in range(c)), reverse=True):
            fits = [f for f in free if f >= length]
            if fits:
                free.remove(min(fits))
            free.append((min(fits) if fits else capacity) - length)
        plan = best_fit_plan(counts, capacity)
        opened = sum(-(-_ranks(plan, counts, i) // row[2]) for i, row in enumerate(plan) if row[4] == 0)
        assert opened == len(free)


def _ranks(plan, counts, i):
    """Pieces placed by row ``i`` of the plan."""
    same = i + 1 < len(plan) and plan[i + 1][0] == plan[i][0]
    return (plan[i + 1][1] if same else counts[int(plan[i][0])]) - plan[i][1]


@pytest.mark.parametrize("operator", [mark_exact_copies, group_near_copies, remove_repeated_passages, mix_sources, taken_documents, pack_documents])
def test_no_rows_give_no_rows(spark, operator):
    assert operator(documents(spark, [])).count() == 0
