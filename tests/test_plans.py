"""Physical plans: no single-task steps over data rows, no file bytes in sampling shuffles."""

from __future__ import annotations

import os
import re

import pyarrow.parquet as pq
import pytest

from tessera.functions.tfrecord import scan_frames
from tessera.plans import class_tree, shards


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_distributed(plan: str) -> None:
    assert "SinglePartition" not in plan
    for line in plan.splitlines():
        if re.search(r"\bWindow \[", line):
            assert not re.search(r"\], \[\], \[", line), line


def test_numbering_within_class_is_salted(spark, small):
    plan = plan_text(class_tree.sample_per_class(spark, small))
    assert_distributed(plan)
    assert re.search(r"Exchange hashpartitioning\(label#\d+L?, _bucket", plan)


def test_label_scan_prunes_columns(spark, small):
    plan = plan_text(class_tree.scan_class_tree(spark, small))
    assert not re.search(r"\bcontent#", plan)


@pytest.mark.parametrize(
    "query",
    [
        shards.label_records,
        shards.read_shard_records,
        shards.decode_example_features,
        shards.feature_key_inventory,
        shards.approx_distinct_sources_per_class,
        shards.audit_shard_sizes,
        class_tree.class_pools,
        class_tree.read_first_records,
        class_tree.class_label_mismatches,
        class_tree.audit_class_tree,
    ],
)
def test_no_file_bytes_are_shuffled(spark, small, query):
    """Nothing that an exchange or a sort sends on is a record, a file or a feature map."""
    nodes, exchanged = [query(spark, small)._jdf.queryExecution().executedPlan()], []
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.initialPlan())
            continue
        if node.nodeName() == "Exchange":
            exchanged.append(node.output().mkString(" "))
        children = node.children()
        nodes += [children.apply(i) for i in range(children.size())]
    assert exchanged
    assert not re.search(r"\b(content|record|features|f)#", " ".join(exchanged))


def test_framing_matches_a_plain_scan(spark, small):
    table = pq.read_table(os.path.join(small, "shard_files.parquet")).to_pylist()
    seen = {}
    for row in table:
        name = row["rel_path"].rsplit("/", 1)[-1]
        ext = name[name.rfind("."):].lower() if "." in name else ""
        if ext in (".tfrecord", ""):
            seen[row["path"]] = row
    expected = set()
    for row in seen.values():
        (scan,) = scan_frames([row["content"]])
        expected.add((row["rel_path"], row["length"], len(scan.frames), scan.valid_bytes, scan.status))
    got = {tuple(r) for r in shards.verify_shard_framing(spark, small).collect()}
    assert got == expected
