"""Reading large shard files in spans, straight from storage.

Frames carry no marks to begin at, so a first pass follows the headers of each
file and notes where records begin: an index of spans with their first record's
number and byte offset.  Many tasks can then read one large file, and no row ever
holds a whole file.  A listing of spans takes the place of a listing with file
contents wherever records are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.batches import pieces
from tessera.functions.tfrecord import frame_spans, scan_frames
from tessera.session import prepare
from tessera.sources.tables import list_files
from tessera.storage import open_file, qualified

SPAN_BYTES = 32 * 1024 * 1024
_SPANS_PER_TASK = 4
_BYTES_AT_ONCE = 32 * 1024 * 1024
_LISTED = "path string, rel_path string, length long, modification_time timestamp"
_SPAN = "span struct<first_record: long, offset: long, end: long>"


def index_shards(spark: SparkSession, root: str, where: str = "true", span_bytes: int = SPAN_BYTES) -> DataFrame:
    """The record files under a folder in spans of about ``span_bytes``: the listing's columns and ``span``.

    ``where`` is a condition on ``rel_path``, ``length`` and
    ``modification_time``.  Reading a file stops at its first damaged frame, so
    checksums are verified here, span by span, and spans behind a damaged frame
    are left out.  A single record has to fit in a row.
    """
    folder = qualified(prepare(spark), root).rstrip("/")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    files = list_files(spark, root).filter(where).withColumn("path", F.concat(F.lit(folder + "/"), "rel_path"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, spans = [], []
            for row, (path, length) in enumerate(zip(batch.column("path").to_pylist(), batch.column("length").to_pylist(), strict=True)):
                with open_file(path) as file:
                    found = frame_spans(file, length, span_bytes)
                rows += [row] * len(found)
                spans += [dict(zip(("first_record", "offset", "end"), span, strict=True)) for span in found]
            kind = pa.struct([("first_record", pa.int64()), ("offset", pa.int64()), ("end", pa.int64())])
            columns = [batch.column(c).take(pa.array(rows, pa.int64())) for c in batch.schema.names]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(spans, kind)], names=[*batch.schema.names, "span"])

    listed = files.select("path", "rel_path", "length", "modification_time").repartition(tasks, "rel_path")
    spans = listed.mapInArrow(cut, f"{_LISTED}, {_SPAN}").checkpoint()
    # Spans are small rows that stand for much reading: their number decides how many tasks share them, not their size.
    tasks = max(tasks, spans.count() // _SPANS_PER_TASK)

    def damaged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, contents, _ in with_contents(batches, None):
            yield part.select(["path", "first_record"]).filter(pa.array([s.stop_index is not None for s in scan_frames(contents)], pa.bool_()))

    source = spans.select("path", "span", F.col("span.first_record").alias("first_record")).repartition(tasks, "path", "first_record")
    stops = source.mapInArrow(damaged, "path string, first_record long").groupBy("path").agg(F.min("first_record").alias("last"))
    readable = F.col("last").isNull() | (F.col("span.first_record") <= F.col("last"))
    return spans.join(stops, "path", "left").filter(readable).drop("last").repartition(tasks, "path", "span.offset").checkpoint()


def source_columns(files: DataFrame, content: str) -> list:
    """What a reader of records needs of a listing: file contents, or spans of stored files."""
    return [content] if content in files.columns else [F.col("path").alias("_path"), F.col("span").alias("_span")]


def with_contents(batches: Iterator[pa.RecordBatch], content: str | None) -> Iterator[tuple[pa.RecordBatch, list[bytes], list[int]]]:
    """Batches with the bytes of each row and the number of its first record; spans are read a bounded number of bytes at a time."""
    for batch in batches:
        if content in batch.schema.names:
            for piece in pieces([batch], content):
                yield piece, piece.column(content).to_pylist(), [0] * piece.num_rows
            continue
        paths = batch.column("_path" if "_path" in batch.schema.names else "path").to_pylist()
        spans = batch.column("_span" if "_span" in batch.schema.names else "span").to_pylist()
        begun, held, contents = 0, 0, []
        for row, (path, span) in enumerate(zip(paths, spans, strict=True)):
            with open_file(path) as file:
                file.seek(span["offset"])
                contents.append(file.read(span["end"] - span["offset"]))
            held += len(contents[-1])
            if held >= _BYTES_AT_ONCE or row == len(paths) - 1:
                yield batch.slice(begun, len(contents)), contents, [s["first_record"] for s in spans[begun : row + 1]]
                begun, held, contents = row + 1, 0, []
