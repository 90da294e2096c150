"""The training set from a small capture tree: quotas, order, shards, sidecars and rejects."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

from tessera.functions import example as ex
from tessera.plans.training_set import training_set_job
from tests.test_end_to_end import _radiance
from tests.test_jobs import _tiny_jpeg, listing, read_shard


def test_every_site_gives_its_quota(spark, scratch_dir):
    files = {f"site_000001/{i}_rgb.jpg": _tiny_jpeg(8 + i, 8) for i in range(9)}
    files |= {"site_2/a/x.HDR": _radiance(6, 5, 90), "site_2/b.jpg": _tiny_jpeg(4, 4), "site_2/b_empty_rgb.jpg": _tiny_jpeg(4, 4), "site_3/only.hdr": _radiance(3, 3, 50)}
    files |= {"other/c.jpg": _tiny_jpeg(4, 4), "site_x/c.jpg": _tiny_jpeg(4, 4), "site_99999999999999999999/c.jpg": _tiny_jpeg(4, 4)}
    files |= {"site_4/broken.jpg": b"made up: not an image", "site_4/broken.hdr": b"made up: not an image"}
    out = os.path.join(scratch_dir, "set")
    rows = training_set_job(spark, listing(spark, "/captures", files), out, per_site=5, shard_size=4, seed=1).collect()
    draws = defaultdict(list)
    for row in sorted(rows, key=lambda r: (r.shard, r.slot)):
        draws[row.label].append(row)
    assert sorted(draws) == [1, 2, 3] and all([r.draw for r in site] == list(range(5)) for site in draws.values())
    assert set(Counter(r.rel_path for r in draws[1]).values()) == {1}
    assert sorted(Counter(r.rel_path for r in draws[2]).values()) == [2, 3] and {r.rel_path: r.converted for r in draws[2]} == {"site_2/a/x.HDR": True, "site_2/b.jpg": False}
    assert {(r.rel_path, r.width, r.height) for r in draws[3]} == {("site_3/only.hdr", 3, 3)}

    places = sorted((r.shard, r.slot, r.label, r.width) for r in rows)
    assert [p[:2] for p in places] == [(f"train{i // 4:05d}", i % 4) for i in range(15)]
    for shard in sorted({r.shard for r in rows}):
        features = [ex.decode_example(record) for record in read_shard(os.path.join(out, shard))]
        assert [(shard, i, f["image/class/label"][1][0], f["image/width"][1][0]) for i, f in enumerate(features)] == [p for p in places if p[0] == shard]
        with open(os.path.join(out, shard + ".metadata")) as sidecar:
            assert sidecar.read().splitlines()[5:] == [f["image/filename"][1][0].decode() for f in features]
    rejects = {(r.rel_path, r.reason) for r in spark.read.parquet(os.path.join(out, "_rejects")).collect()}
    assert rejects == {("site_4/broken.jpg", "not_jpeg"), ("site_4/broken.hdr", "unreadable")}
