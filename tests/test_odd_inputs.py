"""Damaged or unusual names, filters, options and image headers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from tessera.functions.paths import class_dir_label
from tessera.operators.filters import class_spec_selection


def test_names_and_filters_ending_in_a_newline_are_not_numbers(spark):
    rows = spark.createDataFrame([("class_7\n", "5\n"), ("class_7", "5")], "dir string, spec string")
    found = rows.select(class_dir_label(F.col("dir")).alias("label"), class_spec_selection(F.col("spec")).alias("classes")).collect()
    assert [(r.label, r.classes) for r in found] == [(None, None), (7, [5])]
