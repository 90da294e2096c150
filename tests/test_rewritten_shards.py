"""Jobs that write files or read headers and filters, checked against plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import threading

from tessera.functions import example as ex
from tessera.functions.tfrecord import scan_frames
from tessera.plans import images, shards
from tests.test_brute_force import _ext, _once_per_path, _rows
from tests.test_jobs import  read_shard


def stored_records(folder: str) -> dict[str, tuple[str, list[bytes]]]:
    """Path and readable records of every shard file, by relative path."""
    found = {}
    for r in _once_per_path(_rows(folder, "shard_files")):
        if _ext(r["rel_path"]) in (".tfrecord", ""):
            (scan,) = scan_frames([r["content"]])
            found[r["rel_path"]] = r["path"], [r["content"][o : o + n] for o, n in scan.frames]
    return found


def test_resharding_keeps_every_record_in_order(spark, small, scratch_dir):
    stored = sorted(stored_records(small).items(), key=lambda item: item[0].encode())
    records = [(rel, i, record) for rel, (_, contents) in stored for i, record in enumerate(contents)]
    expected = {(rel, i, f"part-{pos // 100:05d}.tfrecord", pos % 100, hashlib.md5(record).hexdigest()) for pos, (rel, i, record) in enumerate(records)}
    assert {tuple(r) for r in shards.reshard_records(spark, small, 100, scratch_dir).collect()} == expected
    written = [record for n in range(-(-len(records) // 100)) for record in read_shard(f"{scratch_dir}/part-{n:05d}.tfrecord")]
    assert written == [record for _, _, record in records]


def first_name(record: bytes) -> str:
    try:
        kind, values = ex.decode_example(record).get("image/filename", (None, []))
    except ex.DecodeError:
        return ""
    return values[0].decode() if kind == ex.BYTES and values else ""


def test_rebuilt_sidecars_list_the_records(spark, small, scratch_dir):
    expected = {}
    for rel, (path, records) in stored_records(small).items():
        if records:
            names = [first_name(record) for record in records]
            head = ["# Generated meta-data file", "Worker ID:     0", f"Record File:   {path}", f"Num Files:     {len(names)}", "File List:"]
            expected[rel] = "".join(line + "\n" for line in head + names)
    rows = shards.rebuild_manifests(spark, small, scratch_dir).collect()
    assert {r.rel_path: r.text for r in rows} == expected
    for r in rows:
        with open(f"{scratch_dir}/{r.sidecar_rel_path}", newline="") as sidecar:
            assert sidecar.read() == r.text


def test_selected_classes_are_those_of_the_whole_split(spark, small):
    whole = shards.split_by_class(spark, small).collect()
    some = shards.split_selected_classes(spark, small).collect()
    kept = {(r.rel_path, r.record_idx, r.label) for r in whole if 0 <= r.label <= 99 or r.label in (1002, -42)}
    assert {(r.rel_path, r.record_idx, r.label) for r in some} == kept and len(some) == len(kept)
    for label in {r.label for r in some}:
        numbers = sorted(r.file_index for r in some if r.label == label)
        assert numbers == list(range(len(numbers)))


def frame_header(data: bytes) -> tuple | None:
    """Width, height, components and whether progressive, from the first frame header before the scan."""
    at = 2
    while data[:2] == b"\xff\xd8" and at + 1 < len(data) and data[at] == 0xFF:
        marker = data[at + 1]
        if marker == 0xFF:
            at += 1
        elif 0xC0 <= marker <= 0xCF and marker not in (0xC4, 0xC8, 0xCC):
            header = data[at + 5 : at + 10]
            return (int.from_bytes(header[2:4], "big"), int.from_bytes(header[:2], "big"), header[4], marker & 3 == 2) if len(header) == 5 else None
        elif marker == 0xDA:
            return None
        else:
            at += 2 + int.from_bytes(data[at + 2 : at + 4], "big")
    return None


def test_jpeg_headers(spark, small):
    latest = {r["path"]: r for r in sorted(_rows(small, "image_files"), key=lambda r: r["modification_time"]) if _ext(r["rel_path"]) in (".jpg", ".jpeg")}
    expected = {}
    for r in latest.values():
        header = frame_header(r["content"])
        expected[r["rel_path"]] = (header is not None, *(header or (None,) * 4))
    rows = images.probe_jpeg_headers(spark, small).collect()
    assert {r.rel_path: (r.readable, r.width, r.height, r.components, r.progressive) for r in rows} == expected


def request_table(spark, folder: str, requests: list[tuple[str, list[str] | None]]) -> None:
    """Invented job requests, one minute apart."""
    start = dt.datetime(2026, 5, 1)
    rows = [(i, start + dt.timedelta(minutes=i), command, args) for i, (command, args) in enumerate(requests)]
    spark.createDataFrame(rows, "run_id long, submitted_at timestamp, command string, args array<string>").write.parquet(folder + "/job_runs.parquet")
