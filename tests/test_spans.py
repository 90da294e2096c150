"""Large shard files read in spans give the same records as files read whole."""

from __future__ import annotations

import io
import os
import random

import pytest
from pyspark.sql import functions as F

from tessera.functions.tfrecord import frame_records, frame_spans, scan_frames
from tessera.plans.shards import split_job
from tessera.sources.records import read_records, read_records_with_stops
from tessera.sources.spans import index_shards
from tessera.sources.tables import scan_files
from tests.test_jobs import labelled


def shards() -> dict[str, bytes]:
    rng = random.Random(2)
    records = [rng.randbytes(rng.randrange(3000)) for _ in range(60)]
    whole = frame_records(records)
    third = len(frame_records(records[:20]))
    # Deliberately corrupted copies: a record's data, a length, a cut inside a record, and one inside a header.
    return {
        "whole.tfrecord": whole,
        "b/data.tfrecord": whole[: third + 13] + bytes([whole[third + 13] ^ 1]) + whole[third + 14 :],
        "b/length.tfrecord": whole[:third] + b"\xff" + whole[third + 1 :],
        "b/cut": whole[:-5],
        "b/header": whole + whole[:7],
        "empty.tfrecord": b"",
        "one": frame_records([b"x" * 50_000]),
    }


@pytest.mark.parametrize("span_bytes", [1, 5000, 1 << 30])
def test_spans_cover_what_can_be_read(span_bytes):
    for name, content in shards().items():
        spans = frame_spans(io.BytesIO(content), len(content), span_bytes)
        scans = scan_frames([content[offset:end] for _, offset, end in spans])
        stopped = next((i for i, s in enumerate(scans) if s.stop_index is not None), len(scans) - 1)
        (expected,) = scan_frames([content])
        assert [(offset + at, n) for (_, offset, _), s in zip(spans[: stopped + 1], scans) for at, n in s.frames] == expected.frames, name
        assert scans[stopped].status == expected.status
        if expected.stop_index is not None:
            assert spans[stopped][0] + scans[stopped].stop_index == expected.stop_index


def test_many_tasks_read_one_file(spark, scratch_dir):
    for name, content in shards().items():
        os.makedirs(os.path.dirname(os.path.join(scratch_dir, name)), exist_ok=True)
        with open(os.path.join(scratch_dir, name), "wb") as file:
            file.write(content)
    index = index_shards(spark, scratch_dir, span_bytes=5000)
    whole = index.filter("rel_path = 'whole.tfrecord'")
    assert whole.select(F.spark_partition_id()).distinct().count() > 1
    assert index.filter("span.end - span.offset > 5000 + 3016 AND rel_path <> 'one'").count() == 0
    files = scan_files(spark, scratch_dir)
    for read in (read_records, read_records_with_stops):
        found, expected = ([tuple(r) for r in read(listing, ["rel_path"]).collect()] for listing in (index, files))
        assert sorted(found, key=str) == sorted(expected, key=str) and found


def test_split_from_spans_equals_split_from_contents(spark, scratch_dir):
    source = os.path.join(scratch_dir, "shards")
    os.makedirs(source)
    for shard in range(3):
        with open(os.path.join(source, f"{shard}.tfrecord"), "wb") as file:
            file.write(frame_records([labelled([i % 4], f"{shard}-{i}") for i in range(20)]))
    listings = {"spans": index_shards(spark, source, span_bytes=300), "contents": scan_files(spark, source)}
    results = {name: split_job(spark, files, os.path.join(scratch_dir, name)).drop("file_index").collect() for name, files in listings.items()}
    assert sorted(results["spans"]) == sorted(results["contents"]) and len(results["spans"]) == 60
    trees = [{f.rel_path: f.content for f in scan_files(spark, os.path.join(scratch_dir, name), "rel_path LIKE 'class_%'").collect()} for name in listings]
    assert sorted(trees[0].values()) == sorted(trees[1].values())
