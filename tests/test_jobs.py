"""The four jobs end to end on small listings built here, with odd rows."""

from __future__ import annotations

import datetime as dt
import os
import struct

import numpy as np
import pytest

from tessera.functions import example as ex
from tessera.functions import jpeg
from tessera.functions.tfrecord import frame_records, scan_frames
from tessera.plans import class_tree as tree_jobs
from tessera.plans import images as image_jobs
from tessera.plans import shards as shard_jobs

T0 = dt.datetime(2026, 4, 1, 12, 0, 0)


def listing(spark, root: str, files: dict[str, bytes | None], times: dict[str, dt.datetime] | None = None):
    """A listing DataFrame as a binary-file reader would return it."""
    rows = []
    for rel, content in files.items():
        data = content or b""
        rows.append((f"{root}/{rel}", rel, len(data), (times or {}).get(rel, T0), data))
    return spark.createDataFrame(rows, "path string, rel_path string, length long, modification_time timestamp, content binary")


def read_shard(path: str) -> list[bytes]:
    with open(path, "rb") as f:
        data = f.read()
    (scan,) = scan_frames([data])
    assert scan.status == "ok"
    return [data[o : o + n] for o, n in scan.frames]


def labelled(label, name="x"):
    return ex.encode_example({"image/class/label": (ex.INT64, label), "image/filename": (ex.BYTES, [name.encode()])})


# ---------------------------------------------------------------------------
# Balanced merge


def test_merge_balanced_quota_and_shards(spark, scratch_dir):
    tree = {f"class_00001/{i:05d}.tfrecord": frame_records([labelled([1], f"a{i}")]) for i in range(8)}
    tree.update({f"class_00002/{i:05d}.tfrecord": frame_records([labelled([2], f"b{i}")]) for i in range(2)})
    tree["3/00000.tfrecord"] = frame_records([labelled([3], "first"), labelled([3], "second")])
    tree["top.tfrecord"] = frame_records([labelled([9])])
    tree["class_x/a"] = frame_records([labelled([9])])
    tree["class_00004/deep/a"] = frame_records([labelled([4])])
    tree["class_00001/notes.metadata"] = b"# Generated meta-data file\n"
    files = listing(spark, "/data/tree", tree)
    out = os.path.join(scratch_dir, "merged")
    rows = tree_jobs.merge_balanced_job(spark, files, out, per_class=5, shard_size=4, prefix="train", seed=3).collect()
    assert len(rows) == 15
    by_label = {}
    for r in rows:
        by_label.setdefault(r["label"], []).append(r["rel_path"])
    assert {k: len(v) for k, v in by_label.items()} == {1: 5, 2: 5, 3: 5}
    assert len(set(by_label[1])) == 5
    assert sorted(Counter_values(by_label[2])) == [2, 3]
    shards = sorted({r["shard"] for r in rows})
    assert shards == ["train00000", "train00001", "train00002", "train00003"]
    sizes = [len(read_shard(os.path.join(out, s))) for s in shards]
    assert sizes == [4, 4, 4, 3]
    third = [r for r in rows if r["label"] == 3]
    first_record = labelled([3], "first")
    assert all(r["record_md5"] == __import__("hashlib").md5(first_record).hexdigest() for r in third)
    with open(os.path.join(out, "train00000.metadata")) as f:
        lines = f.read().split("\n")
    assert lines[0] == "# Generated meta-data file" and lines[3] == "Num Files:     4" and len(lines) == 10
    assert not [d for d in os.listdir(out) if d.startswith("_staging")]


def Counter_values(items):
    counts = {}
    for x in items:
        counts[x] = counts.get(x, 0) + 1
    return list(counts.values())


# ---------------------------------------------------------------------------
# Split by class


def test_split_by_class_labels_and_numbering(spark, scratch_dir):
    records = [
        labelled([7]),
        labelled([7, 9]),
        labelled([-42]),
        labelled([123456]),
        labelled([]),
        ex.encode_example({"image/class/label": (ex.BYTES, [b"7"])}),
        ex.encode_example({"image/filename": (ex.BYTES, [b"no-label"])}),
        b"\x0a\xff\xff",  # made up for the test: not a parsable Example
    ]
    # Made up for the test: a shard whose second frame has a corrupted data checksum.
    damaged = bytearray(frame_records([labelled([7]), labelled([7])]))
    damaged[-1] ^= 0xFF
    files = {
        "batch_1/train00000.tfrecord": frame_records(records),
        "batch_1/train00001": bytes(damaged),
        "batch_1/train00001.metadata": b"not records",
    }
    out = os.path.join(scratch_dir, "tree")
    rows = shard_jobs.split_job(spark, listing(spark, "/data/shards", files), out).collect()
    dirs = sorted((r["class_dir"], r["file_index"]) for r in rows)
    assert dirs == [("class_-0042", 0), ("class_00007", 0), ("class_00007", 1), ("class_00007", 2), ("class_123456", 0)]
    for class_dir, idx in dirs:
        assert len(read_shard(os.path.join(out, class_dir, f"{idx:05d}.tfrecord"))) == 1
    rejects = {(r["rel_path"], r["reason"]) for r in spark.read.parquet(os.path.join(out, "_rejects")).collect()}
    assert ("batch_1/train00001", "bad_checksum") in rejects
    assert ("batch_1/train00000.tfrecord", "unparsable") in rejects


def files_under(root: str) -> dict[str, int]:
    """Published and staged files with their change times; job tables in '_' folders are left out."""
    found = {}
    for folder, _, names in os.walk(root):
        rel = os.path.relpath(folder, root)
        if not rel.startswith(("_rejects", "_layout")):
            found |= {os.path.normpath(os.path.join(rel, n)): os.stat(os.path.join(folder, n)).st_mtime_ns for n in names}
    return found


def check_restart(job, scratch_dir: str, blocked: str) -> None:
    """A run that can't publish the file ``blocked`` publishes nothing; restarted, it ends as one clean run does."""
    clean_dir, out = os.path.join(scratch_dir, "clean"), os.path.join(scratch_dir, "stopped")
    clean = {tuple(r) for r in job(clean_dir, False).collect()}
    # A folder in the place of a file makes publishing fail there, midway.
    obstacle = os.path.join(out, blocked, "in-the-way")
    os.makedirs(obstacle)
    with pytest.raises(Exception):
        job(out, False)
    before = files_under(out)
    assert before and all(name.startswith("_staging-") for name in before)
    os.rmdir(obstacle)
    os.rmdir(os.path.dirname(obstacle))
    with pytest.raises(FileExistsError):
        job(out, False)
    assert {tuple(r) for r in job(out, True).collect()} == clean
    after = files_under(out)
    assert set(after) == set(files_under(clean_dir)) and not any("_staging" in d for d in os.listdir(out))
    staged = {name.partition("/ready/")[2]: time for name, time in before.items() if "/ready/" in name}
    assert staged and all(after[name] == time for name, time in staged.items())  # staged files were not written again


def test_restarted_split_matches_uninterrupted_run(spark, scratch_dir):
    files = {f"b/s{i}.tfrecord": frame_records([labelled([i % 3]) for _ in range(4)]) for i in range(6)}
    df = listing(spark, "/data/shards", files).coalesce(1)
    check_restart(lambda out, resume: shard_jobs.split_job(spark, df, out, resume=resume), scratch_dir, "class_00002/00007.tfrecord")


# ---------------------------------------------------------------------------
# Packing with backgrounds


def _tiny_jpeg(w: int, h: int, grey: bool = False) -> bytes:
    shape = (h, w) if grey else (h, w, 3)
    return jpeg.encode(np.full(shape, 90, dtype=np.uint8))


def test_pack_with_backgrounds(spark, scratch_dir):
    png = b"\x89PNG\r\n\x1a\n" + b"\x00" * 20  # made up for the test: PNG bytes under a .jpg name
    files = {
        "s/1_rgb.jpg": _tiny_jpeg(16, 8),
        "s/1_empty_rgb.jpg": _tiny_jpeg(16, 8),
        "s/2_rgb.JPEG": _tiny_jpeg(10, 20),
        "s/plain.jpg": _tiny_jpeg(5, 5, grey=True),
        "cam_rgb/3_rgb.jpg": _tiny_jpeg(8, 8),
        "cam_empty_rgb/3_empty_rgb.jpg": _tiny_jpeg(8, 8),
        "s/fake.jpg": png,
    }
    out = os.path.join(scratch_dir, "packed")
    rows = image_jobs.pack_job(spark, listing(spark, "/data/raw", files), out, prefix="train", shard_size=2, include_background=True).collect()
    got = {r["rel_path"]: (r["bg_rel_path"], r["width"], r["height"], r["shard"], r["slot"]) for r in rows}
    assert set(got) == {"s/1_rgb.jpg", "s/2_rgb.JPEG", "s/plain.jpg", "cam_rgb/3_rgb.jpg"}
    assert got["s/1_rgb.jpg"][0] == "s/1_empty_rgb.jpg"
    assert got["cam_rgb/3_rgb.jpg"][0] == "cam_empty_rgb/3_empty_rgb.jpg"
    assert got["s/2_rgb.JPEG"][0] is None
    assert got["s/plain.jpg"][0] == "s/plain.jpg"
    assert sorted(v[3] for v in got.values()) == ["train00000.tfrecord"] * 2 + ["train00001.tfrecord"] * 2
    records = read_shard(os.path.join(out, "train00000.tfrecord")) + read_shard(os.path.join(out, "train00001.tfrecord"))
    feats = [ex.decode_example(r) for r in records]
    plain = next(f for f in feats if f["image/filename"][1][0].endswith(b"plain.jpg"))
    assert plain["image/colorspace"] == (ex.BYTES, [b"RGB"]) and plain["image/channels"] == (ex.INT64, [3])
    assert plain["image/class/bg_label"] == (ex.INT64, [1003])
    no_bg = next(f for f in feats if f["image/filename"][1][0].endswith(b"2_rgb.JPEG"))
    assert "image/bg_encoded" not in no_bg and no_bg["image/class/label"] == (ex.INT64, [1002])
    rejects = {r["rel_path"] for r in spark.read.parquet(os.path.join(out, "_rejects")).collect()}
    assert rejects == {"s/fake.jpg"}


def test_latest_version_is_packed(spark, scratch_dir):
    files = listing(spark, "/data/raw", {"a_rgb.jpg": _tiny_jpeg(4, 4)})
    newer = listing(spark, "/data/raw", {"a_rgb.jpg": _tiny_jpeg(12, 6)}, {"a_rgb.jpg": T0 + dt.timedelta(days=1)})
    both = files.unionByName(newer).unionByName(files)
    rows = image_jobs.pack_job(spark, both, os.path.join(scratch_dir, "p")).collect()
    assert [(r["width"], r["height"]) for r in rows] == [(12, 6)]


# ---------------------------------------------------------------------------
# HDR conversion


def _radiance(w: int, h: int) -> bytes:
    pixels = np.zeros((h, w, 4), dtype=np.uint8)
    pixels[..., 0] = 100
    pixels[..., 3] = 128
    return b"#?RADIANCE\nFORMAT=32-bit_rle_rgbe\n\n" + f"-Y {h} +X {w}\n".encode() + pixels.tobytes()


def test_hdr_to_jpeg(spark, scratch_dir):
    files = {
        "a.hdr": _radiance(12, 7),
        "d/e/b.v2.HDR": _radiance(5, 9),
        "notes.txt": b"text",
        "bad.hdr": b"not an image: capture aborted\n",  # made up for the test: text under an HDR name
        "x/c.hdr": _radiance(3, 3),
        "x/c.HDR": _radiance(3, 3),
    }
    out = os.path.join(scratch_dir, "jpeg")
    rows = {r["rel_path"]: r for r in image_jobs.convert_job(spark, listing(spark, "/data/raw", files), out).collect()}
    assert set(rows) == {"a.hdr", "d/e/b.v2.HDR", "bad.hdr", "x/c.hdr", "x/c.HDR"}
    assert rows["a.hdr"]["status"] == "converted" and (rows["a.hdr"]["width"], rows["a.hdr"]["height"]) == (12, 7)
    assert rows["d/e/b.v2.HDR"]["dest_rel_path"] == "d/e/b.v2.jpeg"
    assert rows["bad.hdr"]["status"] == "unreadable" and rows["bad.hdr"]["width"] is None
    assert rows["x/c.hdr"]["status"] == rows["x/c.HDR"]["status"] == "duplicate_destination"
    with open(os.path.join(out, "d/e/b.v2.jpeg"), "rb") as f:
        header = jpeg.probe(f.read())
    assert (header.width, header.height) == (5, 9)
    assert not os.path.exists(os.path.join(out, "x/c.jpeg"))
    assert not os.path.exists(os.path.join(out, "bad.jpeg"))


def test_shortfall_matches_the_merge(spark, small, scratch_dir):
    from pyspark.sql import functions as F

    shortfall = {r["label"]: r for r in tree_jobs.merge_shortfall_per_class(spark, small, per_class=40, seed=5).collect()}
    files = spark.read.parquet(os.path.join(small, "class_tree.parquet"))
    merged = tree_jobs.merge_balanced_job(spark, files, os.path.join(scratch_dir, "m"), per_class=40, seed=5, shard_size=100)
    kept = {r["label"]: r["n"] for r in merged.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert all(r["draws"] == 40 for r in shortfall.values())
    assert {k: v["kept_draws"] for k, v in shortfall.items() if v["kept_draws"]} == kept


def test_restarted_merge_and_pack_match_uninterrupted_runs(spark, scratch_dir):
    tree = {f"class_{c:05d}/{i:05d}.tfrecord": frame_records([labelled([c], f"{c}-{i}")]) for c in (1, 2, 3) for i in range(c * 2)}
    df = listing(spark, "/data/tree", tree)
    merge = lambda out, resume: tree_jobs.merge_balanced_job(spark, df, out, per_class=6, seed=4, resume=resume)
    check_restart(merge, os.path.join(scratch_dir, "merge"), "00017")

    images = listing(spark, "/data/raw", {f"s/{i}_rgb.jpg": _tiny_jpeg(4 + i, 4) for i in range(9)})
    check_restart(lambda out, resume: image_jobs.pack_job(spark, images, out, resume=resume), os.path.join(scratch_dir, "pack"), "00008.tfrecord")


def test_only_drawn_files_are_framed(spark, scratch_dir):
    tree = {f"{c}/{i}": frame_records([labelled([c])]) for c in (1, 2) for i in range(5)}
    df = listing(spark, "/data/tree", tree)
    draws = df.filter("rel_path IN ('1/3', '2/0')").select("path")
    assert {r["path"] for r in tree_jobs.drawn_records(df, draws).collect()} == {"/data/tree/1/3", "/data/tree/2/0"}


def test_paths_without_a_scheme_follow_the_default_file_system(spark):
    from tessera.storage import filesystem, qualified

    assert qualified(spark, "/out") in ("/out", "file:/out")
    spark.conf.set("fs.defaultFS", "hdfs://names:8020")
    try:
        assert qualified(spark, "/out/a") == "hdfs://names:8020/out/a"
        assert qualified(spark, "file:/out") == "file:/out"
    finally:
        spark.conf.unset("fs.defaultFS")
    with pytest.raises(ValueError, match="known schemes"):
        filesystem("dbfs://out")
