"""Continuous jobs fed in several micro-batches, in shuffled order, equal their batch results."""

from __future__ import annotations

import os
import random
import shutil
from collections import Counter

import pandas as pd
import pyarrow.parquet as pq
import pytest

from tessera.plans import images, shards
from tessera.streaming import jobs as streams
from tests.oracle import _norm


def split_table(src_root: str, name: str, dst: str, parts: int = 3, seed: int = 7) -> None:
    """Write a table as several Parquet files with rows shuffled, so rows arrive late and repeat."""
    table = pq.read_table(os.path.join(src_root, f"{name}.parquet"))
    order = list(range(table.num_rows))
    random.Random(seed).shuffle(order)
    for i in range(parts):
        pq.write_table(table.take(order[i::parts]), os.path.join(dst, f"{name}-{i}.parquet"))


def rows(df, cols=None):
    cols = cols or df.columns
    return Counter(tuple(_norm(r[c]) for c in cols) for r in df.collect())


@pytest.fixture(autouse=True)
def one_file_a_batch(monkeypatch):
    monkeypatch.setattr(streams, "BATCH_BYTES", 1)


@pytest.fixture(scope="module")
def batched(small, tmp_path_factory):
    dst = str(tmp_path_factory.mktemp("stream-input"))
    for name in ("image_files", "shard_files", "class_tree", "job_runs"):
        split_table(small, name, dst)
    return dst


def test_catalog_stream(spark, small, batched):
    assert rows(streams.image_catalog_stream(spark, batched)) == rows(images.upsert_image_catalog(spark, small))


def test_integrity_stream(spark, small, batched):
    assert rows(streams.shard_integrity_stream(spark, batched)) == rows(shards.verify_shard_framing(spark, small))


def test_arrivals_stream(spark, small, batched):
    from pyspark.sql import functions as F

    from tessera.plans import class_tree

    pool = class_tree.pool_entries(spark.read.parquet(os.path.join(small, "class_tree.parquet")))
    expected = pool.groupBy(F.to_date(F.to_utc_timestamp("modification_time", spark.conf.get("spark.sql.session.timeZone"))).alias("day"), "label").agg(F.count(F.lit(1)).alias("files"))
    assert rows(streams.class_arrivals_daily_stream(spark, batched)) == rows(expected)


def test_split_stream(spark, small, batched):
    got = streams.split_by_class_stream(spark, batched)
    want = shards.split_by_class(spark, small)
    cols = ["rel_path", "record_idx", "label", "class_dir", "record_md5"]
    assert rows(got, cols) == rows(want, cols)
    per_label = {}
    for r in got.collect():
        per_label.setdefault(r["label"], []).append(r["file_index"])
    assert all(sorted(v) == list(range(len(v))) for v in per_label.values())


def test_convert_stream(spark, small, batched):
    assert rows(streams.convert_hdr_stream(spark, batched)) == rows(images.hdr_to_jpeg(spark, small))


def test_jpegs_stay_out_of_the_stream_state():
    assert "binary" not in streams._VERSIONS_STATE.simpleString()


@pytest.mark.parametrize(
    "job, table, key",
    [
        (streams.split_by_class_stream, "shard_files", ["rel_path", "record_idx"]),
        (streams.pack_images_stream, "image_files", ["rel_path", "modification_time"]),
        (streams.convert_hdr_stream, "image_files", None),
        (streams.image_catalog_stream, "image_files", None),
    ],
)
def test_a_restarted_stream_goes_on(spark, small, scratch_dir, job, table, key):
    """Run on two files, then again on the same folder once a third has landed."""
    landing, waiting = scratch_dir + "/in", scratch_dir + "/waiting"
    os.makedirs(landing)
    os.makedirs(waiting)
    split_table(small, table, waiting)
    for i in (0, 1, 2):
        if i == 2:
            before = {tuple(r) for r in job(spark, landing, scratch_dir + "/out").collect()}
        os.link(f"{waiting}/{table}-{i}.parquet", f"{landing}/{table}-{i}.parquet")
    after = job(spark, landing, scratch_dir + "/out")
    fresh = job(spark, landing)
    assert rows(after, key) == rows(fresh, key)
    if key:
        assert before and before < {tuple(r) for r in after.collect()}


def test_pack_stream(spark, small, batched):
    got = streams.pack_images_stream(spark, batched).collect()
    shards_seen = sorted(r["shard"] for r in got)
    assert shards_seen == [f"{i:05d}.tfrecord" for i in range(len(got))]
    assert len({(r["rel_path"], r["modification_time"]) for r in got}) == len(got)
    current = {r["rel_path"] for r in images.pack_images(spark, small).collect()}
    assert current <= {r["rel_path"] for r in got}


@pytest.mark.parametrize(
    "job, table, key",
    [
        (streams.class_arrivals_daily_stream, "class_tree", None),
        (streams.convert_hdr_stream, "image_files", None),
        (streams.image_catalog_stream, "image_files", None),
        (streams.pack_images_stream, "image_files", ["rel_path", "modification_time"]),
        (streams.shard_integrity_stream, "shard_files", None),
        (streams.split_by_class_stream, "shard_files", ["rel_path", "record_idx", "record_md5"]),
        (streams.validate_job_runs_stream, "job_runs", None),
    ],
)
def test_a_table_can_be_a_folder_of_part_files(spark, batched, scratch_dir, job, table, key):
    os.makedirs(f"{scratch_dir}/{table}.parquet")
    for i in range(3):
        shutil.copy(f"{batched}/{table}-{i}.parquet", f"{scratch_dir}/{table}.parquet/part-{i}.parquet")
    got = rows(job(spark, scratch_dir), key)
    assert got and got == rows(job(spark, batched), key)


def test_readable_and_unreadable_sources_of_one_destination():
    """Pandas gives the missing size of an unreadable file as NaN when another row has one."""

    class State:
        exists = False

        def update(self, values):
            self.values = values

    arrived = pd.DataFrame(
        {
            "path": ["/a.hdr", "/a.HDR"],
            "rel_path": ["a.hdr", "a.HDR"],
            "modification_time": pd.to_datetime(["2024-01-01", "2024-01-02"]),
            "readable": [True, False],
            "width": [4.0, float("nan")],
            "height": [3.0, float("nan")],
            "version": ["v.jpeg", None],
        }
    )
    state = State()
    (out,) = streams._destination_update(("a.jpeg",), [arrived], state)
    assert out["status"].tolist() == ["converted", "unreadable"]
    assert state.values[4:6] == ([4, None], [3, None])
