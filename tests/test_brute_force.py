"""Queries checked against plain Python over the same table rows."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from tessera.functions import example as ex
from tessera.functions.tfrecord import scan_frames
from tessera.plans import class_tree, shards


def _rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def _once_per_path(rows: list[dict]) -> list[dict]:
    return list({r["path"]: r for r in rows}.values())


def _ext(rel_path: str) -> str:
    name = rel_path.rsplit("/", 1)[-1]
    return name[name.rfind("."):].lower() if "." in name else ""


_DIR = re.compile(r"(?:class_)?([+-]?[0-9]+)")


def _dir_label(rel_path: str):
    parts = rel_path.split("/")
    if len(parts) != 2:
        return None
    m = _DIR.fullmatch(parts[0])
    if not m:
        return None
    v = int(m.group(1))
    return v if -(2**31) <= v < 2**31 else None


def test_label_records(spark, small):
    expected = set()
    for r in _once_per_path(_rows(small, "shard_files")):
        if _ext(r["rel_path"]) not in (".tfrecord", ""):
            continue
        (scan,) = scan_frames([r["content"]])
        for idx, (off, n) in enumerate(scan.frames):
            try:
                feats = ex.decode_example(r["content"][off : off + n])
            except ex.DecodeError:
                expected.add((r["rel_path"], idx, "unparsable", None, 0))
                continue
            kind, values = feats.get("image/class/label", (None, None))
            if "image/class/label" not in feats:
                expected.add((r["rel_path"], idx, "missing", None, 0))
            elif kind != ex.INT64:
                expected.add((r["rel_path"], idx, "wrong_kind", None, 0))
            elif not values:
                expected.add((r["rel_path"], idx, "empty", None, 0))
            else:
                expected.add((r["rel_path"], idx, "ok", values[0], len(values) - 1))
    got = {tuple(r) for r in shards.label_records(spark, small).collect()}
    assert got == expected


def test_class_pools(spark, small):
    pools = defaultdict(lambda: [set(), 0, 0])
    for r in _once_per_path(_rows(small, "class_tree")):
        label = _dir_label(r["rel_path"])
        if label is None or _ext(r["rel_path"]) not in (".tfrecord", ""):
            continue
        (scan,) = scan_frames([r["content"]], max_frames=1)
        p = pools[label]
        p[0].add(r["rel_path"].split("/")[0])
        p[1] += 1
        p[2] += 1 if scan.frames else 0
    expected = {(k, tuple(sorted(v[0])), v[1], v[2]) for k, v in pools.items()}
    got = {(r["label"], tuple(r["class_dirs"]), r["pool_size"], r["readable"]) for r in class_tree.class_pools(spark, small).collect()}
    assert got == expected


def test_read_first_records(spark, small):
    expected = set()
    for r in _once_per_path(_rows(small, "class_tree")):
        (scan,) = scan_frames([r["content"]], max_frames=1)
        if scan.frames:
            off, n = scan.frames[0]
            rec = r["content"][off : off + n]
            expected.add((r["rel_path"], n, hashlib.md5(rec).hexdigest(), scan.valid_bytes != len(r["content"])))
    assert {tuple(r) for r in class_tree.read_first_records(spark, small).collect()} == expected


def _pool_sizes(small: str) -> dict:
    sizes = Counter()
    for r in _once_per_path(_rows(small, "class_tree")):
        label = _dir_label(r["rel_path"])
        if label is not None and _ext(r["rel_path"]) in (".tfrecord", ""):
            sizes[label] += 1
    return sizes


def test_merge_plan_per_class(spark, small):
    sizes = _pool_sizes(small)
    got = {r["label"]: r for r in class_tree.merge_plan_per_class(spark, small).collect()}
    assert set(got) == set(sizes)
    for label, n in sizes.items():
        r = got[label]
        assert (r["pool_size"], r["draws"], r["distinct_drawn"]) == (n, 1000, min(n, 1000))
        assert (r["min_per_file"], r["max_per_file"], r["extra_files"]) == (1000 // n, -(-1000 // n), 1000 % n)


def test_frequent_classes_guarantees(spark, small):
    sizes = _pool_sizes(small)
    n = sum(sizes.values())
    got = {r["label"]: r["est_files"] for r in class_tree.approx_frequent_classes(spark, small).collect()}
    assert {k for k, v in sizes.items() if v >= 0.02 * n} <= set(got)
    assert all(sizes[k] >= 0.01 * n for k in got)
    assert all(abs(got[k] - sizes[k]) <= 0.005 * n for k in got)


def test_distinct_sources_within_tolerance(spark, small):
    sources = defaultdict(set)
    records = Counter()
    for r in _once_per_path(_rows(small, "shard_files")):
        if _ext(r["rel_path"]) not in (".tfrecord", ""):
            continue
        (scan,) = scan_frames([r["content"]])
        for off, n in scan.frames:
            try:
                feats = ex.decode_example(r["content"][off : off + n])
            except ex.DecodeError:
                continue
            kind, values = feats.get("image/class/label", (None, []))
            if kind != ex.INT64 or not values:
                continue
            records[values[0]] += 1
            name = feats.get("image/filename", (None, []))
            if name[0] == ex.BYTES and name[1]:
                sources[values[0]].add(name[1][0])
    got = {r["label"]: (r["records"], r["distinct_sources"]) for r in shards.approx_distinct_sources_per_class(spark, small).collect()}
    assert {k: v[0] for k, v in got.items()} == dict(records)
    assert all(abs(got[k][1] - len(sources[k])) <= 0.05 * max(len(sources[k]), 1) for k in got)


def _current_images(small: str) -> list[dict]:
    latest = {}
    for r in _rows(small, "image_files"):
        old = latest.get(r["path"])
        if old is None or r["modification_time"] > old["modification_time"]:
            latest[r["path"]] = r
    return list(latest.values())


def test_image_resolution_counts(spark, small):
    from tessera.functions import jpeg
    from tessera.plans import images

    groups = defaultdict(lambda: [0, 0, set()])
    for r in _current_images(small):
        if _ext(r["rel_path"]) not in (".jpg", ".jpeg"):
            continue
        h = jpeg.probe(r["content"])
        if h is None:
            continue
        g = groups[(h.width, h.height)]
        g[0] += 1
        g[1] += 1 if h.components == 1 else 0
        g[2].add(r["rel_path"].split("/")[0])
    expected = {k: (v[0], v[1], len(v[2])) for k, v in groups.items()}
    got = {(r["width"], r["height"]): (r["images"], r["greyscale"], r["sites"]) for r in images.image_resolution_counts(spark, small).collect()}
    assert got == expected


def test_audit_shard_sizes(spark, small):
    per_batch = defaultdict(lambda: {"shards": 0, "empty": 0, "records": 0, "counts": [], "sidecars": 0})
    for r in _once_per_path(_rows(small, "shard_files")):
        b = per_batch[r["rel_path"].split("/")[0]]
        if r["rel_path"].endswith(".metadata"):
            b["sidecars"] += 1
        if _ext(r["rel_path"]) in (".tfrecord", ""):
            (scan,) = scan_frames([r["content"]])
            n = len(scan.frames)
            b["shards"] += 1
            b["empty"] += n == 0
            b["records"] += n
            b["counts"].append(n)
    expected = {}
    for batch, b in per_batch.items():
        top = max(b["counts"], default=0)
        short = sum(1 for c in b["counts"] if 0 < c < top)
        expected[batch] = (b["shards"], b["empty"], b["records"], top, short, b["sidecars"])
    got = {r["batch"]: tuple(r)[1:] for r in shards.audit_shard_sizes(spark, small).collect()}
    assert got == expected


def _sidecar_name(rel_path: str) -> str:
    return rel_path[: -len(".tfrecord")] + ".metadata" if _ext(rel_path) == ".tfrecord" else rel_path + ".metadata"


def _listed(text: str):
    lines = text.split("\n")
    heads = [
        lines[0] == "# Generated meta-data file" if lines else False,
        len(lines) > 1 and re.fullmatch(r"Worker ID:[ \t]+[+-]?[0-9]+", lines[1]) is not None,
        len(lines) > 2 and re.fullmatch(r"Record File:[ \t]+.+", lines[2]) is not None,
        len(lines) > 3 and re.fullmatch(r"Num Files:[ \t]+[+-]?[0-9]+", lines[3]) is not None,
        len(lines) > 4 and lines[4] == "File List:",
    ]
    if not all(heads):
        return None, None
    return int(lines[3].split(":", 1)[1]), [x for x in lines[5:] if x != ""]


def test_reconcile_manifests(spark, small):
    files = {r["rel_path"]: r for r in _once_per_path(_rows(small, "shard_files"))}
    expected = set()
    shard_sidecars = set()
    for rel, r in files.items():
        if _ext(rel) not in (".tfrecord", ""):
            continue
        side = _sidecar_name(rel)
        shard_sidecars.add(side)
        (scan,) = scan_frames([r["content"]])
        names = []
        for off, n in scan.frames:
            try:
                feats = ex.decode_example(r["content"][off : off + n])
                v = feats.get("image/filename", (None, []))
                names.append(v[1][0].decode() if v[0] == ex.BYTES and v[1] else "")
            except (ex.DecodeError, UnicodeDecodeError):
                names.append("")
        if side not in files:
            expected.add((rel, side, len(names), None, "no_sidecar"))
            continue
        num, listed = _listed(files[side]["content"].decode("utf-8", "replace"))
        status = "match" if listed is not None and listed == names and num == len(names) else "mismatch"
        expected.add((rel, side, len(names), None if listed is None else len(listed), status))
    for rel, r in files.items():
        if rel.endswith(".metadata") and rel not in shard_sidecars:
            num, listed = _listed(r["content"].decode("utf-8", "replace"))
            expected.add((rel, rel, None, None if listed is None else len(listed), "orphan_sidecar"))
    got = {tuple(r) for r in shards.reconcile_manifests(spark, small).collect()}
    assert got == expected


def _shard_examples(small: str):
    """(rel_path, record_idx, modification_time, features) of every parsed shard record."""
    for r in _once_per_path(_rows(small, "shard_files")):
        if _ext(r["rel_path"]) not in (".tfrecord", ""):
            continue
        (scan,) = scan_frames([r["content"]])
        for idx, (off, n) in enumerate(scan.frames):
            try:
                yield r["rel_path"], idx, r["modification_time"], ex.decode_example(r["content"][off : off + n])
            except ex.DecodeError:
                continue


def test_feature_key_inventory(spark, small):
    stats = {}
    for _, _, mtime, feats in _shard_examples(small):
        for key, (kind, values) in feats.items():
            s = stats.setdefault((key, kind), [0, None, None, None])
            s[0] += 1
            s[1] = len(values) if s[1] is None else min(s[1], len(values))
            s[2] = len(values) if s[2] is None else max(s[2], len(values))
            t = mtime.replace(tzinfo=None)
            s[3] = t if s[3] is None else min(s[3], t)
    got = {(r["feature_key"], r["kind"]): (r["records"], r["min_values"], r["max_values"], r["first_seen"]) for r in shards.feature_key_inventory(spark, small).collect()}
    assert got == {k: tuple(v) for k, v in stats.items()}


def test_extract_image_records(spark, small):
    def first(feats, key, kind):
        k, v = feats.get(key, (None, []))
        return v[0] if k == kind and v else None

    def text(b):
        try:
            return None if b is None else b.decode("utf-8")
        except UnicodeDecodeError:
            return None

    expected = set()
    for rel, idx, _, feats in _shard_examples(small):
        enc = first(feats, "image/encoded", ex.BYTES)
        bg = feats.get("image/bg_encoded", (None, []))
        expected.add((
            rel, idx, text(first(feats, "image/filename", ex.BYTES)),
            first(feats, "image/width", ex.INT64), first(feats, "image/height", ex.INT64), first(feats, "image/class/label", ex.INT64),
            text(first(feats, "image/format", ex.BYTES)), text(first(feats, "image/colorspace", ex.BYTES)),
            None if enc is None else len(enc), None if enc is None else hashlib.md5(enc).hexdigest(),
            bg[0] == ex.BYTES and len(bg[1]) > 0,
        ))
    got = {tuple(r) for r in shards.extract_image_records(spark, small).collect()}
    assert got == expected


def test_decode_example_features(spark, small):
    expected = set()
    for rel, idx, _, feats in _shard_examples(small):
        for key, (kind, values) in feats.items():
            first_int = values[0] if kind == ex.INT64 and values else None
            first_float = float(values[0]) if kind == ex.FLOAT and values else None
            first_text = None
            if kind == ex.BYTES and values and len(values[0]) <= 200:
                try:
                    first_text = values[0].decode("utf-8")
                except UnicodeDecodeError:
                    first_text = None
            expected.add((rel, idx, key, kind, len(values), first_int, first_float, first_text))
    got = {tuple(r) for r in shards.decode_example_features(spark, small).collect()}
    assert got == expected


def test_class_label_mismatches(spark, small):
    expected = set()
    for r in _once_per_path(_rows(small, "class_tree")):
        label = _dir_label(r["rel_path"])
        if label is None or _ext(r["rel_path"]) not in (".tfrecord", ""):
            continue
        (scan,) = scan_frames([r["content"]], max_frames=1)
        if not scan.frames:
            continue
        off, n = scan.frames[0]
        try:
            kind, values = ex.decode_example(r["content"][off : off + n]).get("image/class/label", (None, []))
        except ex.DecodeError:
            continue
        if kind == ex.INT64 and values and values[0] != label:
            expected.add((r["rel_path"], label, values[0]))
    assert {tuple(r) for r in class_tree.class_label_mismatches(spark, small).collect()} == expected


def test_read_shard_records(spark, small):
    expected = set()
    for r in _once_per_path(_rows(small, "shard_files")):
        (scan,) = scan_frames([r["content"]])
        for idx, (off, n) in enumerate(scan.frames):
            expected.add((r["rel_path"], idx, n, hashlib.md5(r["content"][off : off + n]).hexdigest()))
    assert {tuple(r) for r in shards.read_shard_records(spark, small).collect()} == expected


def test_audit_class_tree(spark, small):
    dirs = defaultdict(lambda: [None, 0, 0, 0, 0, 0])
    for r in _once_per_path(_rows(small, "class_tree")):
        parts = r["rel_path"].split("/")
        if len(parts) != 2:
            continue
        d = dirs[parts[0]]
        d[0] = _dir_label(r["rel_path"])
        d[1] += 1
        if _ext(r["rel_path"]) not in (".tfrecord", ""):
            continue
        d[2] += 1
        (scan,) = scan_frames([r["content"]], max_frames=1)
        if not scan.frames:
            d[3] += 1
            continue
        d[4] += scan.valid_bytes < len(r["content"])
        off, n = scan.frames[0]
        try:
            kind, values = ex.decode_example(r["content"][off : off + n]).get("image/class/label", (None, []))
        except ex.DecodeError:
            continue
        if d[0] is not None and kind == ex.INT64 and values and values[0] != d[0]:
            d[5] += 1
    expected = {(k, *v) for k, v in dirs.items()}
    assert {tuple(r) for r in class_tree.audit_class_tree(spark, small).collect()} == expected


def test_record_class_histogram(spark, small):
    records = Counter()
    shard_sets = defaultdict(set)
    for rel, _, _, feats in _shard_examples(small):
        kind, values = feats.get("image/class/label", (None, []))
        if kind == ex.INT64 and values:
            records[values[0]] += 1
            shard_sets[values[0]].add(rel)
    total = sum(records.values())
    got = {r["label"]: (r["records"], r["shards"], round(r["share"], 12)) for r in shards.record_class_histogram(spark, small).collect()}
    assert got == {k: (v, len(shard_sets[k]), round(v / total, 12)) for k, v in records.items()}


def test_class_tree_to_table(spark, small):
    expected = set()
    for r in _once_per_path(_rows(small, "class_tree")):
        label = _dir_label(r["rel_path"])
        if label is None or _ext(r["rel_path"]) not in (".tfrecord", ""):
            continue
        (scan,) = scan_frames([r["content"]], max_frames=1)
        if scan.frames:
            off, n = scan.frames[0]
            expected.add((label, r["rel_path"], n, hashlib.md5(r["content"][off : off + n]).hexdigest()))
    assert {tuple(r) for r in class_tree.class_tree_to_table(spark, small).collect()} == expected
