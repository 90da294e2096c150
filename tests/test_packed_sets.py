"""Packed sets: related images stay in one split, and a refresh writes only what changed."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tessera.functions import example as ex
from tessera.plans.images import pack_job
from tessera.plans.packed_sets import pack_split_job, packed_set, refresh_job, split_groups
from tests.test_jobs import T0, _tiny_jpeg, listing, read_shard

LATER = T0 + dt.timedelta(days=1)


@pytest.mark.parametrize("sizes", [[5], [1, 1], [90, 5, 5], [1] * 40, [99, 1], [3, 30, 7, 11, 2, 2], []])
def test_split_is_near_its_share_and_never_empty(spark, sizes):
    groups = spark.createDataFrame([(f"g{i}", n) for i, n in enumerate(sizes)], "group string, group_size long")
    rows = split_groups(groups, 0.1).collect()
    assert sorted(r.group_size for r in rows) == sorted(sizes)
    held_out = sum(r.group_size for r in rows if r.split == "val")
    assert not sizes or abs(held_out - sum(sizes) / 10) < max(sizes)
    assert len({r.split for r in rows}) == min(len(sizes), 2)


def test_neighbours_and_copies_are_never_divided(spark, scratch_dir):
    # Every image has its own size; a/2 and b/1 are copies, which ties the folders a and b, and c follows through b/2.
    sizes = {"a/1.jpg": 1, "a/2.jpg": 2, "b/1.jpg": 2, "b/2.jpg": 3, "c/x/1.jpg": 3, "c/1.jpg": 4, "top.jpg": 5, "d/1.jpg": 6}
    files = {name: _tiny_jpeg(n, 1) for name, n in sizes.items()} | {"d/bad.jpg": b"no image"}
    df = listing(spark, "/data", files)
    rows = pack_split_job(spark, df.union(df), scratch_dir + "/out", shard_size=3).collect()
    assert {r.rel_path: r.group_size for r in rows} == {n: 5 if n[:2] in ("a/", "b/") or n == "c/x/1.jpg" else 1 for n in sizes}
    assert len({r.split for r in rows if r.group_size == 5}) == 1
    for split in ("train", "val"):
        placed = sorted((r.shard, r.slot, r.rel_path) for r in rows if r.split == split)
        assert [p[:2] for p in placed] == [(f"{split}{i // 3:05d}.tfrecord", i % 3) for i in range(len(placed))]
        for shard in {p[0] for p in placed}:
            records = [ex.decode_example(r) for r in read_shard(f"{scratch_dir}/out/{shard}")]
            assert [r["image/filename"][1][0].decode() for r in records] == [f"/data/{p[2]}" for p in placed if p[0] == shard]
            assert all(r["split"][1] == [split.encode()] for r in records)
    assert [r.rel_path for r in spark.read.parquet(scratch_dir + "/out/_rejects").collect()] == ["d/bad.jpg"]


def test_refresh_writes_only_changed_shards(spark, scratch_dir):
    names = [f"{i}.jpg" for i in range(7)]
    before = listing(spark, "/data", {n: _tiny_jpeg(1, 1) for n in names})
    after = listing(spark, "/data", {"1.jpg": _tiny_jpeg(2, 1), "4.jpg": b"cut", "5.jpg": b"", "7.jpg": _tiny_jpeg(3, 1), "00.jpg": _tiny_jpeg(4, 1), "8.jpg": b""},
                    dict.fromkeys(["1.jpg", "4.jpg", "5.jpg", "7.jpg", "00.jpg", "8.jpg"], LATER))
    files = before.union(after).union(before)
    old, new = scratch_dir + "/old", scratch_dir + "/new"
    pack_job(spark, before, old, shard_size=2)
    kept = {name: open(f"{old}/{name}", "rb").read() for name in os.listdir(old) if name[0] != "_"}
    rows = {r.rel_path: (r.change, r.width, r.shard and r.shard[:5], r.slot) for r in refresh_job(spark, files, old, new, shard_size=2).collect()}
    assert rows == {
        "0.jpg": ("kept", 1, "00000", 0), "1.jpg": ("replaced", 2, "00000", 1), "2.jpg": ("kept", 1, "00001", 0), "3.jpg": ("kept", 1, "00001", 1),
        "4.jpg": ("removed", None, "00002", None), "5.jpg": ("removed", None, "00002", None), "6.jpg": ("kept", 1, "00003", 0),
        "00.jpg": ("added", 4, "00004", 0), "7.jpg": ("added", 3, "00004", 1),
    }
    assert sorted(n for n in os.listdir(new) if n[0] != "_") == ["00000.metadata", "00000.tfrecord", "00004.metadata", "00004.tfrecord"]
    assert {name: open(f"{old}/{name}", "rb").read() for name in kept} == kept
    for r in packed_set(spark, new).filter("slot IS NOT NULL").collect():
        record = ex.decode_example(read_shard(f"{r.folder}/{r.shard}")[r.slot])
        assert (record["image/filename"][1], record["image/width"][1]) == ([r.path.encode()], [r.width])

    again = refresh_job(spark, files, new, scratch_dir + "/again", shard_size=2).collect()
    assert {r.change for r in again} == {"kept"} and len(again) == 7
    assert [n for n in os.listdir(scratch_dir + "/again") if n[0] != "_"] == []
