"""Running sums in segments equal plain ones, and one class's clock is worked out by many tasks."""

from __future__ import annotations

from itertools import accumulate
from pyspark.sql import functions as F

from tessera.operators.ranking import running_totals


def test_totals_do_not_depend_on_segments(spark):
    rows = spark.range(1000).select((F.col("id") % 3).alias("g"), (F.floor(F.col("id") / 3) * 2).alias("n"), (F.hash("id") % 50).alias("v"))
    plain = {}
    for r in sorted(rows.collect()):
        plain.setdefault(r.g, []).append((r.n, r.v))
    expected = {(g, n, total) for g, items in plain.items() for (n, _), total in zip(items, accumulate(v for _, v in items), strict=True)}
    for segment in (1, 7, 10_000):
        found = running_totals(rows, ["g"], "n", {"total": F.col("v"), "count": F.lit(1)}, segment)
        assert found.columns == ["g", "n", "v", "total", "count"]
        assert {(r.g, r.n, r.total) for r in found.collect()} == expected
