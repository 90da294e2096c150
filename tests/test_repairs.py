"""Mending folders: damaged shards, class trees that grow or change labels, unpacked images."""

from __future__ import annotations

import os

from tessera.functions import example as ex
from tessera.functions.tfrecord import frame_each, frame_records, salvage_frames
from tessera.plans import images, repairs, shards
from tessera.sources.tables import scan_files
from tests.test_jobs import _tiny_jpeg, labelled, listing, read_shard


def damaged(frame: bytes) -> bytes:
    """The frame with its last data byte changed (made up for the test)."""
    return frame[:-5] + bytes([frame[-5] ^ 255]) + frame[-4:]


def test_salvage_reads_on_behind_damaged_data():
    frames = frame_each([b"a" * 9, b"bb", b"", b"dddd"])
    whole = salvage_frames(b"".join(frames))
    assert (len(whole.frames), whole.lost, whole.before, whole.tail_bytes) == (4, [], 4, 0)
    hurt = salvage_frames(frames[0] + damaged(frames[1]) + frames[2] + frames[3][:-1])
    assert (len(hurt.frames), hurt.lost, hurt.before, hurt.tail_bytes) == (2, [1], 1, len(frames[3]) - 1)
    assert salvage_frames(b"\0" * 100_000).tail_bytes == 100_000  # zeros are no frames
    many = salvage_frames(b"".join(frame_each([b"x"] * 3000)) + b"short")
    assert (len(many.frames), many.tail_bytes) == (3000, 5)


def test_salvage_writes_repaired_shards(spark, scratch_dir):
    records = [labelled([i], f"n{i}") for i in range(4)]
    frames = frame_each(records)
    files = {"b/ok": b"".join(frames), "b/hurt.tfrecord": frames[0] + damaged(frames[1]) + frames[2], "b/lost": damaged(frames[0]), "b/empty": b""}
    df = listing(spark, "/data", files)
    rows = {tuple(r) for r in repairs.salvage_job(spark, df.union(df), scratch_dir + "/out").collect()}
    assert rows == {("b/hurt.tfrecord", 1, 2, 1, 0), ("b/lost", 0, 0, 1, 0)}
    assert read_shard(scratch_dir + "/out/b/hurt.tfrecord") == [records[0], records[2]]
    with open(scratch_dir + "/out/b/hurt.metadata") as f:
        assert f.read().split("\n")[3:] == ["Num Files:     2", "File List:", "n0", "n2", ""]
    assert sorted(os.listdir(scratch_dir + "/out/b")) == ["hurt.metadata", "hurt.tfrecord"]


def test_recall_rewrites_only_shards_with_recalled_images(spark, scratch_dir):
    good, bad = labelled([1], "cam/000001_rgb.jpg"), labelled([1], "cam/000000_rgb.jpg")
    behind = ex.encode_example({"image/filename": (ex.BYTES, [b"cam/2.jpg", b"cam/000000_x"]), "image/bg_filename": (ex.BYTES, [b"\xff/000000_e.jpg"])})
    second = ex.encode_example({"image/filename": (ex.BYTES, [b"cam/2.jpg", b"cam/000000_x"])})  # only a first value counts
    files = {
        "b/mixed.tfrecord": frame_records([good, bad, b"\xff", behind, second]), "b/clean": frame_records([good]), "b/gone": frame_records([bad]),
        "b/hurt": frame_each([bad])[0] + damaged(frame_each([good])[0]), "b/empty": b"", "b/mixed.metadata": b"old",
    }
    df = listing(spark, "/data", files)
    out = scratch_dir + "/out"
    rows = {tuple(r) for r in repairs.recall_job(spark, df.union(df), out, "/000000_").collect()}
    assert rows == {("b/mixed.tfrecord", "rewritten", 3, 2), ("b/clean", "unchanged", 1, 0), ("b/gone", "deleted", 0, 1), ("b/hurt", "damaged", None, None), ("b/empty", "unchanged", 0, 0)}
    assert sorted(os.listdir(out + "/b")) == ["mixed.metadata", "mixed.tfrecord"] and os.listdir(out + "/_damaged/b") == ["hurt"]
    assert read_shard(out + "/b/mixed.tfrecord") == [good, b"\xff", second]
    with open(out + "/b/mixed.metadata") as f:
        assert f.read().split("\n")[3:] == ["Num Files:     3", "File List:", "cam/000001_rgb.jpg", "", "cam/2.jpg", ""]
    assert {(r.rel_path, r.record_idx) for r in spark.read.parquet(out + "/_removed").collect()} == {("b/mixed.tfrecord", 1), ("b/mixed.tfrecord", 3), ("b/gone", 0)}
    again = repairs.recall_job(spark, scan_files(spark, out, "rel_path LIKE 'b/%'"), scratch_dir + "/two", "/000000_").collect()
    assert [tuple(r) for r in again] == [("b/mixed.tfrecord", "unchanged", 3, 0)]


def test_scan_finds_files_whatever_their_names(spark, scratch_dir):
    contents = {name: name.encode() for name in ("a/x.jpg", "a/_cal.jpg", ".cam/y.jpg", "top", "a b/c/d'e")} | {"a/empty": b""}
    for name, content in contents.items():
        os.makedirs(os.path.dirname(os.path.join(scratch_dir, name)), exist_ok=True)
        with open(os.path.join(scratch_dir, name), "wb") as f:
            f.write(content)
    assert {r.rel_path: bytes(r.content) for r in scan_files(spark, scratch_dir).collect()} == contents
    assert [(r.rel_path, r.length) for r in scan_files(spark, scratch_dir, "rel_path LIKE '.cam/%'").collect()] == [(".cam/y.jpg", 10)]


def test_append_numbers_on_from_the_existing_tree(spark, scratch_dir):
    new = listing(spark, "/data", {"s": frame_records([labelled([7]), labelled([7]), labelled([8]), labelled([9])])})
    names = ["class_00007/00004.TFRECORD", "class_00007/9.txt", "7/00050.tfrecord", "class_00008/x1.tfrecord", "class_00009/0.tfrecord", "class_00009/a/5.tfrecord"]
    rows = shards.split_job(spark, new, scratch_dir + "/t", existing=spark.createDataFrame([(n,) for n in names], "rel_path string")).collect()
    assert sorted((r.label, r.file_index) for r in rows) == [(7, 5), (7, 6), (8, 0), (9, 1)]
    assert os.path.isfile(scratch_dir + "/t/class_00007/00006.tfrecord")


def test_relabel_changes_only_the_label(spark, scratch_dir):
    odd = ex.encode_example({"note": (ex.BYTES, [b"kept", b""]), "level": (ex.FLOAT, [0.5]), "image/class/label": (ex.BYTES, [b"3"])})
    right, other = labelled([3]), labelled([4, 3])
    files = {"3/a": frame_records([right, other, odd]), "3/b": b"", "3/c": frame_records([b"\xff"]), "x/d": frame_records([right])}
    rows = repairs.relabel_job(spark, listing(spark, "/data", files), scratch_dir + "/one").collect()
    assert sorted(tuple(r) for r in rows) == [("3/a", 0, 3, 3, False), ("3/a", 1, 3, 4, True), ("3/a", 2, 3, None, True)]
    written = read_shard(scratch_dir + "/one/3/a")
    assert written[0] == right
    assert ex.decode_example(written[2]) == ex.decode_example(odd) | {"image/class/label": (ex.INT64, [3])}
    left_out = {tuple(r) for r in spark.read.parquet(scratch_dir + "/one/_rejects").collect()}
    assert left_out == {("3/b", "empty"), ("3/c", "unparsable")}
    again = repairs.relabel_job(spark, scan_files(spark, scratch_dir + "/one"), scratch_dir + "/two").collect()
    assert len(again) == 3 and not any(r.changed for r in again)


def test_unpack_restores_files_and_reports_conflicts(spark, scratch_dir):
    def packed(name: bytes, content: bytes, **more) -> bytes:
        return ex.encode_example({"image/filename": (ex.BYTES, [name]), "image/encoded": (ex.BYTES, [content])} | more)

    background = {"image/bg_filename": (ex.BYTES, [b"/in/bg.jpg"]), "image/bg_encoded": (ex.BYTES, [b"BG"])}
    records = [
        packed(b"gs://in/a.jpg", b"A", **background), packed(b"in/a.jpg", b"A"), packed(b"/in/c.jpg", b"1"), packed(b"in/c.jpg", b"2"),
        packed(b"in/../up.jpg", b"x"), packed(b"\xff", b"x"), packed(b"//", b"x"), labelled([1]),
    ]
    rows = repairs.unpack_job(spark, listing(spark, "/data", {"s": frame_records(records)}), scratch_dir + "/out").collect()
    assert sorted((r.dest_path, r.status, r.copies, r.length) for r in rows) == [
        ("in/a.jpg", "written", 2, 1), ("in/bg.jpg", "written", 1, 2), ("in/c.jpg", "conflict", 2, None)
    ]
    assert sorted(os.listdir(scratch_dir + "/out/in")) == ["a.jpg", "bg.jpg"]
    assert spark.read.parquet(scratch_dir + "/out/_rejects").count() == 3


def test_packing_without_a_shard_size_fills_one_shard_per_task_slot(spark, scratch_dir):
    slots = spark.sparkContext.defaultParallelism
    df = listing(spark, "/data", {f"{i:03d}.jpg": _tiny_jpeg(2, 2) for i in range(2 * slots)})
    rows = images.pack_job(spark, df, scratch_dir + "/out", shard_size=None).collect()
    assert len({r.shard for r in rows}) == slots
