"""Only wanted files' bytes move: by broadcast, or through a Bloom filter in the scan."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.operators.joins import may_contain, wanted_rows
from tests.test_jobs import listing


@pytest.mark.parametrize("max_broadcast", [0, 1 << 20])
def test_wanted_rows_are_those_of_a_semi_join(spark, max_broadcast):
    files = spark.range(20_000).select(F.concat(F.lit("/p/"), "id").alias("path"), (F.col("id") % 3).alias("time"), F.lit(b"x").alias("content"))
    wanted = files.filter("crc32(path) % 40 = 0").select("path", "time", F.lit(1).alias("other")).union(spark.createDataFrame([("/p/1", 7, 1), ("/p/1", 7, 1)], "path string, time long, other int"))
    found = wanted_rows(files, wanted.checkpoint(), ["path", "time"], max_broadcast)
    assert found.columns == files.columns
    assert sorted(r.path for r in found.collect()) == sorted(r.path for r in wanted.filter("time < 3").collect())


def test_few_unwanted_files_pass_the_filter(spark):
    files = spark.range(200_000).select(F.concat(F.lit("/p/"), "id").alias("path"))
    wanted = files.filter("crc32(path) % 100 = 0").checkpoint()
    passed = files.filter(may_contain(wanted, ["path"]))
    others = passed.join(wanted, "path", "left_anti").count()
    assert passed.count() - others == wanted.count() and others < 0.005 * files.count()
    assert files.filter(may_contain(wanted.limit(0), ["path"])).count() == 0


def test_the_filter_works_below_the_exchange(spark):
    files = listing(spark, "/p", {f"{i}": bytes(10) for i in range(50)})
    wanted = files.filter("rel_path LIKE '1%'").select("path").checkpoint()
    plan = wanted_rows(files, wanted, ["path"], max_broadcast=-1)._jdf.queryExecution().optimizedPlan().toString()
    join, scan = plan.index("Join LeftSemi"), plan.index("getbit(")
    assert join < scan
