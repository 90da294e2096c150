"""Class filter specs and job argument resolution."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from tessera.operators.filters import class_ranges, class_spec_selection, parse_class_spec

# Class filter cases: (spec, selected classes or None when malformed).
FILTER_CASES = [
    ("", []),
    ("42", [42]),
    ("-42", [-42]),
    ("--42", None),
    ("10-12", [10, 11, 12]),
    ("10-12,13", [10, 11, 12, 13]),
    ("10,12,14", [10, 12, 14]),
    ("32,50-52", [32, 50, 51, 52]),
    ("1,,2", [1, 2]),
    ("-5-3", None),
    ("5-", None),
    ("1, 2", None),
    ("2147483648", None),
    ("5-3", []),
    ("+7,3", [3, 7]),
]


@pytest.mark.parametrize("spec,expected", FILTER_CASES)
def test_parse_class_spec(spec, expected):
    if expected is None:
        with pytest.raises(ValueError):
            parse_class_spec(spec)
    else:
        assert [c for low, high in class_ranges(spec) for c in range(low, high + 1)] == expected


def test_spark_selection_matches_python(spark):
    df = spark.createDataFrame([(s,) for s, _ in FILTER_CASES], "spec string")
    got = {r["spec"]: r["classes"] for r in df.select("spec", class_spec_selection(F.col("spec")).alias("classes")).collect()}
    assert got == {s: e for s, e in FILTER_CASES}
