"""Column expressions over file paths, built only from Spark built-ins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"

# Integer text as the jobs accept it: optional sign, ASCII digits only.
_CLASS_DIR = r"^(?:class_)?([+-]?[0-9]+)\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ascii_lower(c: str | Column) -> Column:
    """Lower-case ASCII letters only, leaving every other character as it is."""
    return F.translate(_col(c), _UPPER, _LOWER)


def extension(c: str | Column) -> Column:
    """Last extension of the final path segment, lower-cased, dot included; '' without one."""
    return ascii_lower(F.regexp_extract(_col(c), r"(\.[^/.]*)$", 1))


def file_kind(c: str | Column) -> Column:
    ext = extension(c)
    return (
        F.when(ext == ".hdr", F.lit("hdr"))
        .when(ext.isin(".jpg", ".jpeg"), F.lit("jpeg"))
        .otherwise(F.lit("other"))
    )


def is_hdr_name(c: str | Column) -> Column:
    return extension(c) == ".hdr"


def is_jpeg_name(c: str | Column) -> Column:
    return extension(c).isin(".jpg", ".jpeg")


def is_record_name(c: str | Column) -> Column:
    """Record files: last extension .tfrecord in any case, or none at all."""
    return extension(c).isin(".tfrecord", "")


def first_segment(c: str | Column) -> Column:
    return F.substring_index(_col(c), "/", 1)


def last_segment(c: str | Column) -> Column:
    return F.substring_index(_col(c), "/", -1)


def depth(c: str | Column) -> Column:
    return F.size(F.split(_col(c), "/", -1))


def replace_extension(c: str | Column, new_ext: str) -> Column:
    """Swap only the last extension of the final segment, keeping directories and case."""
    return F.regexp_replace(_col(c), r"\.[^/.]*$", new_ext)


def sidecar_path(c: str | Column) -> Column:
    """Shard path with a final '.tfrecord' (any case) replaced by '.metadata', or appended."""
    col = _col(c)
    return F.when(
        extension(col) == ".tfrecord", F.regexp_replace(col, r"\.[^/.]*$", ".metadata")
    ).otherwise(F.concat(col, F.lit(".metadata")))


def class_dir_label(dir_col: str | Column) -> Column:
    """Integer a class directory names ('class_00007', '7', 'class_-0042'), else null."""
    digits = F.regexp_extract(_col(dir_col), _CLASS_DIR, 1)
    return F.when(digits != "", digits.try_cast("int"))


def class_tree_label(rel_path: str | Column) -> Column:
    """Label of a class-tree entry exactly two levels down, else null."""
    rp = _col(rel_path)
    two_levels = depth(rp) == 2
    return F.when(two_levels, class_dir_label(first_segment(rp)))


def class_dir_name(label: str | Column) -> Column:
    """'class_' plus the label printed as %05d ('class_-0042', 'class_123456')."""
    return F.concat(F.lit("class_"), F.format_string("%05d", _col(label)))


def pad5(c: str | Column) -> Column:
    return F.format_string("%05d", _col(c))


def utc_date(ts: str | Column, session_time_zone: str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session's time zone."""
    return F.to_date(F.to_utc_timestamp(_col(ts), session_time_zone))
