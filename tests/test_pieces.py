"""Batches are cut by bytes, so that steps which copy their input hold little at a time."""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.sql import functions as F

from tessera.functions.batches import PIECE_BYTES, pieces
from tessera.functions.tfrecord import frame_records
from tessera.sinks.files import publish_files, run_sink, write_files
from tessera.sources.spans import with_contents


def test_pieces_hold_all_rows_in_order():
    values = [b"a" * 4, None, b"b" * 7, b"", b"c" * 30, b"d", b"e" * 9]
    batch = pa.RecordBatch.from_pydict({"n": list(range(7)), "v": pa.array(values, pa.binary())})
    cut = [piece.to_pydict() for piece in pieces([batch.slice(0, 0), batch], "v", 10)]
    assert [p["n"] for p in cut] == [[0, 1], [2, 3], [4], [5, 6]]
    assert [v for p in cut for v in p["v"]] == values


def test_shards_are_framed_a_few_bytes_at_a_time():
    shard = frame_records([b"r" * (PIECE_BYTES // 3)])
    batch = pa.RecordBatch.from_pydict({"path": [str(i) for i in range(9)], "content": [shard] * 9})
    held = [sum(map(len, contents)) for _, contents, _ in with_contents([batch], "content")]
    assert len(held) > 1 and max(held) <= PIECE_BYTES and sum(held) == 9 * len(shard)


def test_a_restarted_run_publishes_what_it_had_staged(spark, scratch_dir):
    out = scratch_dir + "/tree"
    files = spark.createDataFrame([(f"c/{i}", bytes([i])) for i in range(5)], "file string, content binary")
    run_sink(write_files(files.limit(3), out, "file", "content", run_id="stopped"))
    staged = {f"c/{name}" for name in os.listdir(f"{out}/_staging-stopped/ready/c")}
    publish_files(files.filter(~F.col("file").isin(list(staged))), out, "file", "content", run_id="stopped", resumed=files)
    assert len(staged) == 3 and sorted(os.listdir(out + "/c")) == list("01234") and not os.path.exists(out + "/_staging-stopped")
