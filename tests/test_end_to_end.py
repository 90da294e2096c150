"""The four jobs chained over real files: convert, pack, split, merge, split again."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np

from tessera.functions import example as ex
from tessera.plans import class_tree as tree_jobs
from tessera.plans import images as image_jobs
from tessera.plans import shards as shard_jobs
from tessera.sources.tables import scan_files


def _radiance(w: int, h: int, level: int) -> bytes:
    px = np.zeros((h, w, 4), dtype=np.uint8)
    px[..., :3] = level
    px[..., 3] = 128
    return b"#?RADIANCE\nFORMAT=32-bit_rle_rgbe\n\n" + f"-Y {h} +X {w}\n".encode() + px.tobytes()


def test_convert_pack_split_merge(spark, scratch_dir):
    src = os.path.join(scratch_dir, "captures")
    for i in range(6):
        d = os.path.join(src, f"site {i % 2}", "probe_01")
        os.makedirs(d, exist_ok=True)
        with open(os.path.join(d, f"{i:06d}_rgb.hdr"), "wb") as f:
            f.write(_radiance(8 + i, 4 + i, 20 * i))
    with open(os.path.join(src, "notes.txt"), "w") as f:
        f.write("not an image")

    converted = image_jobs.convert_job(spark, scan_files(spark, src), os.path.join(scratch_dir, "jpeg"))
    assert Counter(r.status for r in converted.collect()) == {"converted": 6}

    jpegs = scan_files(spark, os.path.join(scratch_dir, "jpeg")).filter("rel_path LIKE '%.jpeg'")
    assert sorted(r.rel_path for r in jpegs.select("rel_path").collect())[0] == "site 0/probe_01/000000_rgb.jpeg"
    packed = image_jobs.pack_job(spark, jpegs, os.path.join(scratch_dir, "packed"), shard_size=4, label=5, prefix="p")
    assert sorted((r.width, r.height) for r in packed.collect()) == [(8 + i, 4 + i) for i in range(6)]

    shard_listing = scan_files(spark, os.path.join(scratch_dir, "packed")).filter("NOT startswith(rel_path, '_')")
    split = shard_jobs.split_job(spark, shard_listing, os.path.join(scratch_dir, "tree"))
    split_rows = split.collect()
    assert sorted(r.file_index for r in split_rows) == list(range(6)) and {r.class_dir for r in split_rows} == {"class_00005"}

    tree_listing = scan_files(spark, os.path.join(scratch_dir, "tree")).filter("NOT startswith(rel_path, '_')")
    merged = tree_jobs.merge_balanced_job(spark, tree_listing, os.path.join(scratch_dir, "merged"), per_class=9, shard_size=5, seed=1)
    merged_rows = merged.collect()
    assert len(merged_rows) == 9 and sorted(Counter(r.rel_path for r in merged_rows).values()) == [1, 1, 1, 2, 2, 2]

    again = shard_jobs.split_job(spark, scan_files(spark, os.path.join(scratch_dir, "merged")).filter("NOT startswith(rel_path, '_')"), os.path.join(scratch_dir, "tree2")).collect()
    assert Counter(r.record_md5 for r in again) == Counter(r.record_md5 for r in merged_rows)
    # Every record still carries the converted JPEG it was packed from.
    names = set()
    for r in again:
        path = os.path.join(scratch_dir, "tree2", r.class_dir, f"{r.file_index:05d}.tfrecord")
        with open(path, "rb") as f:
            data = f.read()
        feats = ex.decode_example(data[12:-4])
        names.add(feats["image/filename"][1][0].decode())
        assert hashlib.md5(data[12:-4]).hexdigest() == r.record_md5
    assert len(names) == 6 and all(n.endswith("_rgb.jpeg") for n in names)
