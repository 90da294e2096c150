"""Shared pieces of the training-data operators: reading tables, keeping intermediates, words."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import prepare, written

__all__ = ["WHITE", "WORD", "bound", "running", "table", "text_or_empty", "written"]

WHITE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``<root>/<name>.parquet``, in a session ready to run this package."""
    return prepare(spark).read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often it is used, also inside lambda functions."""
    return F.get(F.transform(F.array(value), use), 0)


def running(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Running results of ``combine`` over an array of whole numbers from 0 on, such as running totals.

    Growing an array copies it, so a long array is worked on in as many chunks
    as a chunk has numbers.
    """
    none = F.array().cast("array<bigint>")

    def results(chunk: Column, start: Column) -> Column:
        return F.aggregate(chunk, none, lambda done, x: F.concat(done, F.array(combine(F.coalesce(F.try_element_at(done, F.lit(-1)), start), x))))

    def in_chunks(all_numbers: Column) -> Column:
        width = F.ceil(F.sqrt(F.size(all_numbers))).cast("int")
        starts = F.sequence(F.lit(1), F.size(all_numbers), width)
        return bound(F.transform(starts, lambda at: F.slice(all_numbers, at, width)), from_chunks)

    def from_chunks(chunks: Column) -> Column:
        zero = F.lit(0).cast("bigint")
        wholes = F.transform(chunks, lambda chunk: F.aggregate(chunk, zero, combine))
        before = F.concat(F.array(zero), results(wholes, zero))  # one more than there are chunks
        return F.flatten(F.zip_with(chunks, before, lambda chunk, start: results(F.coalesce(chunk, none), start)))

    return bound(numbers.cast("array<bigint>"), lambda n: F.when(F.size(n) > 0, in_chunks(n)).otherwise(none))


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))
