"""The DataFrame operators the jobs are built from, each on a few rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tessera.operators.filters import filter_classes, filter_extension, filter_path
from tessera.operators.images import mirror_paths
from tessera.operators.joins import attach_background
from tessera.operators.sharding import assign_shards, index_within_class, shard_manifests
from tessera.sinks.files import write_manifests


def test_filters(spark):
    df = spark.createDataFrame(
        [("/r/a.HDR", "a.HDR", 1), ("/r/d.x/b", "d.x/b", 2), ("/r/c_empty_rgb.jpg", "c_empty_rgb.jpg", 7), ("/r/.DS_Store", ".DS_Store", 60)],
        "path string, rel_path string, label int",
    )
    assert {r.rel_path for r in filter_extension(df, [".hdr", ""]).collect()} == {"a.HDR", "d.x/b"}
    assert {r.rel_path for r in filter_path(df, "", "_empty_").collect()} == {"a.HDR", "d.x/b", ".DS_Store"}
    assert {r.label for r in filter_classes(df, "1,50-60").collect()} == {1, 60}
    assert filter_classes(df, "").count() == 4


def test_mirror_paths(spark):
    df = spark.createDataFrame([("a.hdr",), ("d/e/b.v2.HDR",)], "rel_path string")
    got = {r.rel_path: r.dest_path for r in mirror_paths(df, "/out/").collect()}
    assert got == {"a.hdr": "/out/a.jpeg", "d/e/b.v2.HDR": "/out/d/e/b.v2.jpeg"}


def test_attach_background(spark):
    listing = spark.createDataFrame(
        [("/r/s/1_empty_rgb.jpg", "s/1_empty_rgb.jpg"), ("/r/plain.jpg", "plain.jpg"), ("/r/cam_empty_rgb/3_empty_rgb.jpg", "cam_empty_rgb/3_empty_rgb.jpg")],
        "path string, rel_path string",
    ).withColumn("modification_time", F.current_timestamp())
    fg = spark.createDataFrame([("/r/s/1_rgb.jpg",), ("/r/plain.jpg",), ("/r/s/2_rgb.jpg",), ("/r/cam_rgb/3_rgb.jpg",)], "path string")
    got = {r.path: r.bg_rel_path for r in attach_background(fg, listing).collect()}
    assert got == {
        "/r/s/1_rgb.jpg": "s/1_empty_rgb.jpg",
        "/r/plain.jpg": "plain.jpg",
        "/r/s/2_rgb.jpg": None,
        "/r/cam_rgb/3_rgb.jpg": "cam_empty_rgb/3_empty_rgb.jpg",
    }


def test_shards_and_manifests(spark, scratch_dir):
    df = spark.createDataFrame([(f"k{i:02d}", f"/src/{i}") for i in range(7)], "key string, path string")
    placed = assign_shards(df, ["key"], shard_size=3, prefix="p", suffix=".tfrecord")
    rows = sorted((r.key, r.shard, r.slot) for r in placed.collect())
    assert rows[0] == ("k00", "p00000.tfrecord", 0) and rows[-1] == ("k06", "p00002.tfrecord", 0)
    manifests = shard_manifests(placed)
    sizes = {r.shard: r.num_files for r in manifests.collect()}
    assert sizes == {"p00000.tfrecord": 3, "p00001.tfrecord": 3, "p00002.tfrecord": 1}
    write_manifests(manifests, scratch_dir)
    with open(os.path.join(scratch_dir, "p00001.metadata")) as f:
        assert f.read().split("\n")[3:8] == ["Num Files:     3", "File List:", "/src/3", "/src/4", "/src/5"]


def test_index_within_class_is_dense(spark):
    df = spark.createDataFrame([(i % 4 if i % 3 else 0, f"f{i}") for i in range(500)], "label int, rel_path string")
    per = {}
    for r in index_within_class(df).collect():
        per.setdefault(r.label, []).append(r.file_index)
    assert all(sorted(v) == list(range(len(v))) for v in per.values())
