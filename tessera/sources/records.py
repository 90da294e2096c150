"""Record-level sources over file listings: TFRecord frames and tf.Example maps.

These operators run as ``mapInArrow`` over the listing: each Arrow batch of files
is framed, checksummed and decoded inside the task, and only the selected
columns travel to Python.  Where a listing has spans of stored files
(``spans.index_shards``) instead of contents, tasks read those from storage.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tessera.functions import example as ex
from tessera.functions.batches import pieces
from tessera.functions.tfrecord import scan_frames
from tessera.session import ship_package
from tessera.sources.spans import source_columns, with_contents

FEATURE_TYPE = T.StructType(
    [
        T.StructField("bytes_list", T.ArrayType(T.BinaryType())),
        T.StructField("float_list", T.ArrayType(T.FloatType())),
        T.StructField("int64_list", T.ArrayType(T.LongType())),
    ]
)
FEATURES_TYPE = T.MapType(T.StringType(), FEATURE_TYPE)

_ARROW_FEATURE = pa.struct(
    [
        pa.field("bytes_list", pa.list_(pa.binary())),
        pa.field("float_list", pa.list_(pa.float32())),
        pa.field("int64_list", pa.list_(pa.int64())),
    ]
)
_ARROW_FEATURES = pa.map_(pa.string(), _ARROW_FEATURE)


def _schema_of(df: DataFrame, keep: list[str], extra: list[T.StructField]) -> T.StructType:
    ship_package(df.sparkSession)
    return T.StructType([df.schema[c] for c in keep] + extra)


def read_records(files: DataFrame, keep: list[str], content: str = "content") -> DataFrame:
    """One row per intact record of each file: ``keep`` columns, record_idx, record.

    Reading a file stops at its end, at a frame cut short, or at the first frame
    whose length or data checksum fails; earlier records are kept.
    """
    schema = _schema_of(files, keep, [T.StructField("record_idx", T.LongType()), T.StructField("record", T.BinaryType())])
    names = list(keep)

    def run(batches):
        for batch, contents, firsts in with_contents(batches, content):
            take, idx, recs = [], [], []
            for i, (buf, scan) in enumerate(zip(contents, scan_frames(contents))):
                for j, (off, length) in enumerate(scan.frames, firsts[i]):
                    take.append(i)
                    idx.append(j)
                    recs.append(buf[off : off + length])
            taken = pa.array(take, pa.int64())
            cols = [batch.column(c).take(taken) for c in names]
            cols += [pa.array(idx, pa.int64()), pa.array(recs, pa.binary())]
            yield pa.RecordBatch.from_arrays(cols, names=names + ["record_idx", "record"])

    return files.select(*keep, *source_columns(files, content)).mapInArrow(run, schema)


def frame_summary(files: DataFrame, keep: list[str], content: str = "content") -> DataFrame:
    """One row per file: intact records, bytes read, status and the stopping frame.

    status is 'empty', 'ok', 'truncated' or 'bad_checksum'; stop_index is the
    index of the frame that stopped reading, null when reading reached the end.
    """
    schema = _schema_of(
        files,
        keep,
        [
            T.StructField("records", T.LongType()),
            T.StructField("valid_bytes", T.LongType()),
            T.StructField("status", T.StringType()),
            T.StructField("stop_index", T.LongType()),
        ],
    )
    names = list(keep)

    def run(batches):
        for batch in pieces(batches, content):
            scans = scan_frames(batch.column(content).to_pylist())
            cols = [batch.column(c) for c in names]
            cols += [
                pa.array([len(s.frames) for s in scans], pa.int64()),
                pa.array([s.valid_bytes for s in scans], pa.int64()),
                pa.array([s.status for s in scans], pa.string()),
                pa.array([s.stop_index for s in scans], pa.int64()),
            ]
            yield pa.RecordBatch.from_arrays(cols, names=names + ["records", "valid_bytes", "status", "stop_index"])

    return files.select(*keep, content).mapInArrow(run, schema)


def first_records(files: DataFrame, keep: list[str], content: str = "content") -> DataFrame:
    """One row per file with its first record, read without looking further.

    ``record`` is null unless the first frame is complete and passes both
    checksums; ``more_bytes`` is true when the file continues past that frame.
    """
    schema = _schema_of(
        files,
        keep,
        [
            T.StructField("record", T.BinaryType()),
            T.StructField("more_bytes", T.BooleanType()),
        ],
    )
    names = list(keep)

    def run(batches):
        for batch in pieces(batches, content):
            contents = batch.column(content).to_pylist()
            scans = scan_frames(contents, max_frames=1)
            recs, more = [], []
            for buf, scan in zip(contents, scans):
                if scan.frames:
                    off, length = scan.frames[0]
                    recs.append(buf[off : off + length])
                    more.append(scan.valid_bytes < len(buf))
                else:
                    recs.append(None)
                    more.append(None)
            cols = [batch.column(c) for c in names]
            cols += [pa.array(recs, pa.binary()), pa.array(more, pa.bool_())]
            yield pa.RecordBatch.from_arrays(cols, names=names + ["record", "more_bytes"])

    return files.select(*keep, content).mapInArrow(run, schema)


def _feature_value(kind, values):
    if kind == ex.BYTES:
        return {"bytes_list": values, "float_list": None, "int64_list": None}
    if kind == ex.FLOAT:
        return {"bytes_list": None, "float_list": values, "int64_list": None}
    if kind == ex.INT64:
        return {"bytes_list": None, "float_list": None, "int64_list": values}
    return {"bytes_list": None, "float_list": None, "int64_list": None}


def decode_examples(records: DataFrame, keep: list[str], record: str = "record", keys: list[str] | None = None) -> DataFrame:
    """Parse serialised Examples into ``features`` (a map of typed lists).

    ``parsed`` is false, and ``features`` null, for records that are not
    Examples.  A feature with no list set has all three list fields null.
    With ``keys``, the map holds only those features (the rest are still
    validated), so image bytes need not travel back from Python.
    """
    only = frozenset(keys) if keys is not None else None
    schema = _schema_of(
        records,
        keep,
        [T.StructField("parsed", T.BooleanType()), T.StructField("features", FEATURES_TYPE)],
    )
    names = list(keep)

    def run(batches):
        for batch in pieces(batches, record):
            parsed, maps = [], []
            for buf in batch.column(record).to_pylist():
                if buf is None:
                    parsed.append(None)
                    maps.append(None)
                    continue
                try:
                    feats = ex.decode_example(buf, only)
                except ex.DecodeError:
                    parsed.append(False)
                    maps.append(None)
                    continue
                parsed.append(True)
                maps.append([(k, _feature_value(kind, vals)) for k, (kind, vals) in feats.items()])
            cols = [batch.column(c) for c in names]
            cols += [pa.array(parsed, pa.bool_()), pa.array(maps, _ARROW_FEATURES)]
            yield pa.RecordBatch.from_arrays(cols, names=names + ["parsed", "features"])

    return records.select(*keep, record).mapInArrow(run, schema)


def read_records_with_stops(files: DataFrame, keep: list[str], content: str = "content") -> DataFrame:
    """Records and reading stops in one pass over the bytes.

    One row per intact record (``stop`` null), plus one row per file whose
    reading stopped early, with ``stop`` 'bad_checksum' or 'truncated',
    ``record_idx`` the stopping frame and ``record`` null.
    """
    schema = _schema_of(
        files,
        keep,
        [
            T.StructField("record_idx", T.LongType()),
            T.StructField("record", T.BinaryType()),
            T.StructField("stop", T.StringType()),
        ],
    )
    names = list(keep)

    def run(batches):
        for batch, contents, firsts in with_contents(batches, content):
            take, idx, recs, stops = [], [], [], []
            for i, (buf, scan) in enumerate(zip(contents, scan_frames(contents))):
                for j, (off, length) in enumerate(scan.frames, firsts[i]):
                    take.append(i)
                    idx.append(j)
                    recs.append(buf[off : off + length])
                    stops.append(None)
                if scan.stop_index is not None:
                    take.append(i)
                    idx.append(firsts[i] + scan.stop_index)
                    recs.append(None)
                    stops.append(scan.status)
            taken = pa.array(take, pa.int64())
            cols = [batch.column(c).take(taken) for c in names]
            cols += [pa.array(idx, pa.int64()), pa.array(recs, pa.binary()), pa.array(stops, pa.string())]
            yield pa.RecordBatch.from_arrays(cols, names=names + ["record_idx", "record", "stop"])

    return files.select(*keep, *source_columns(files, content)).mapInArrow(run, schema)
