"""Row filters shared by the jobs: class filter specs and path substrings."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_INT32_MIN, _INT32_MAX = -(2**31), 2**31 - 1
_SINGLE = re.compile(r"[+-]?[0-9]+")
_RANGE = re.compile(r"(\+?[0-9]+)-(\+?[0-9]+)")


def parse_class_spec(spec: str | None) -> tuple[list[int], list[tuple[int, int]]]:
    """Split a class filter such as '32,50-52' into single values and inclusive ranges.

    Items are separated by ',' and empty items are skipped.  A single value is
    an optional sign and ASCII digits; a range 'a-b' has non-negative bounds
    (an optional '+').  Values must fit in 32 bits.  A reversed range selects
    nothing.  Anything else raises ValueError.
    """
    singles: list[int] = []
    ranges: list[tuple[int, int]] = []
    for item in (spec or "").split(","):
        if item == "":
            continue
        if _SINGLE.fullmatch(item):
            value = int(item)
            if not _INT32_MIN <= value <= _INT32_MAX:
                raise ValueError(f"class {item!r} is out of range")
            singles.append(value)
            continue
        m = _RANGE.fullmatch(item)
        if not m:
            raise ValueError(f"malformed class filter item {item!r}")
        lo, hi = int(m.group(1)), int(m.group(2))
        if lo > _INT32_MAX or hi > _INT32_MAX:
            raise ValueError(f"class range {item!r} is out of range")
        if lo <= hi:
            ranges.append((lo, hi))
    return singles, ranges


def class_ranges(spec: str | None) -> list[tuple[int, int]]:
    """The classes a spec selects as sorted inclusive ranges that neither touch nor overlap."""
    singles, ranges = parse_class_spec(spec)
    merged: list[tuple[int, int]] = []
    for low, high in sorted([*ranges, *((value, value) for value in singles)]):
        if merged and low <= merged[-1][1] + 1:
            merged[-1] = (merged[-1][0], max(high, merged[-1][1]))
        else:
            merged.append((low, high))
    return merged


def class_filter(label: str | Column, spec: str | None) -> Column:
    """Predicate keeping labels the spec selects; a spec selecting nothing keeps all."""
    col = F.col(label) if isinstance(label, str) else label
    ranges = class_ranges(spec)
    if not ranges:
        return F.lit(True)
    cond = col.isin([low for low, high in ranges if low == high])
    for low, high in ranges:
        if low < high:
            cond = cond | col.between(low, high)
    return cond


def path_filter(path: str | Column, include: str = "", exclude: str = "_empty_") -> Column:
    """Keep paths containing ``include`` and not ``exclude`` (literal, case-sensitive).

    An empty exclusion excludes nothing.
    """
    col = F.col(path) if isinstance(path, str) else path
    cond = F.lit(True)
    if include:
        cond = cond & col.contains(include)
    if exclude:
        cond = cond & ~col.contains(exclude)
    return cond


# Selections of more classes than this stay ranges: listing them would not fit in a row.
MAX_LISTED_CLASSES = 1_000_000


def class_spec_ranges(spec: Column) -> Column:
    """For a column of class filter specs: the ranges of ``class_ranges`` as an array, null if invalid.

    The same rules as ``parse_class_spec``, written with Spark's higher-order
    functions so specs held in a table are parsed on the executors.
    """
    items = F.filter(F.split(spec, ",", -1), lambda s: s != "")

    def bounds(item: Column) -> Column:
        single = item.rlike(r"^[+-]?[0-9]+\z")
        low = F.when(single, item).otherwise(F.substring_index(item, "-", 1)).try_cast("int")
        high = F.when(single, item).otherwise(F.substring_index(item, "-", -1)).try_cast("int")
        known = single | item.rlike(r"^\+?[0-9]+-\+?[0-9]+\z")
        return F.when(known & low.isNotNull() & high.isNotNull(), F.struct(low.cast("bigint").alias("low"), high.cast("bigint").alias("high")))

    def add(merged: Column, r: Column) -> Column:
        last = F.try_element_at(merged, F.lit(-1))
        joined = F.struct(last["low"].alias("low"), F.greatest(last["high"], r["high"]).alias("high"))
        touches = F.coalesce(r["low"] <= last["high"] + 1, F.lit(False))
        return F.when(touches, F.concat(F.slice(merged, 1, F.greatest(F.size(merged) - 1, F.lit(0))), F.array(joined))).otherwise(F.concat(merged, F.array(r)))

    parsed = F.transform(items, bounds)
    selecting = F.array_sort(F.filter(parsed, lambda r: r["low"] <= r["high"]))
    merged = F.aggregate(selecting, F.array().cast("array<struct<low:bigint,high:bigint>>"), add)
    return F.when(F.forall(parsed, lambda r: r.isNotNull()), merged)


def listed_classes(ranges: Column) -> Column:
    """All classes in an array of ranges, in order; null for more than ``MAX_LISTED_CLASSES``."""
    size = F.aggregate(ranges, F.lit(0).cast("bigint"), lambda total, r: total + r["high"] - r["low"] + 1)
    return F.when(size <= MAX_LISTED_CLASSES, F.flatten(F.transform(ranges, lambda r: F.sequence(r["low"].cast("int"), r["high"].cast("int")))))


def class_spec_selection(spec: Column) -> Column:
    """For a column of class filter specs: the sorted distinct selected classes.

    Null if the spec is invalid or selects more classes than ``listed_classes``
    lists; ``class_spec_ranges`` tells the two apart.
    """
    return listed_classes(class_spec_ranges(spec))


def filter_extension(df: DataFrame, extensions: list[str], col: str = "rel_path") -> DataFrame:
    """Rows whose last extension (ASCII case-insensitive, dot included, '' for none) is listed."""
    from tessera.functions.paths import extension

    return df.filter(extension(col).isin([e.lower() for e in extensions]))


def filter_path(df: DataFrame, include: str = "", exclude: str = "_empty_", col: str = "path") -> DataFrame:
    """Rows whose full path contains ``include`` and not ``exclude`` (literal, case-sensitive)."""
    return df.filter(path_filter(col, include, exclude))


def filter_classes(df: DataFrame, spec: str | None = "", label: str = "label") -> DataFrame:
    """Rows whose label a class filter such as '32,50-52' selects; a spec selecting nothing keeps all."""
    return df.filter(class_filter(label, spec))
