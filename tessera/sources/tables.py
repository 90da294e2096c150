"""Reading the listing tables and reducing them to one row per path.

The file tables are directory listings as a binary-file reader returns them
(``path, rel_path, length, modification_time, content``).  A path can be
listed more than once: exact copies from overlapping listings, and, for the
image tree, re-uploads with a later ``modification_time``.
"""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import prepare
from tessera.storage import filesystem, qualified

IMAGE_FILES = "image_files"
SHARD_FILES = "shard_files"
CLASS_TREE = "class_tree"
JOB_RUNS = "job_runs"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A listing table stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


LISTING = "path string, rel_path string, length long, modification_time timestamp, content binary"
_BYTES_AT_ONCE = 32 * 1024 * 1024


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """``rel_path, length, modification_time`` of every file at any depth under a folder, whatever its name or size.

    Spark's own file readers skip empty files and names that start with '_' or
    '.', so folders are listed here, level by level, on the executors.
    """
    folder = qualified(spark, root)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def children(batches):
        fs, base = filesystem(folder)
        base = base.rstrip("/")
        for batch in batches:
            for rel in batch.column("rel_path").to_pylist():
                found = fs.get_file_info(pafs.FileSelector(f"{base}/{rel}".rstrip("/")))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([info.path[len(base) + 1 :] for info in found], pa.string()),
                        pa.array([info.size for info in found], pa.int64()),
                        pa.array([info.mtime for info in found], pa.timestamp("us", "UTC")),
                        pa.array([info.type == pafs.FileType.Directory for info in found], pa.bool_()),
                    ],
                    names=["rel_path", "length", "modification_time", "is_folder"],
                )

    level, folders, levels = spark.createDataFrame([("",)], "rel_path string"), 1, []
    while folders:
        listed = level.repartition(min(tasks, folders), "rel_path").mapInArrow(children, "rel_path string, length long, modification_time timestamp, is_folder boolean").checkpoint()
        levels.append(listed.filter("NOT is_folder").drop("is_folder"))
        level = listed.filter("is_folder").select("rel_path")
        folders = level.count()
    return reduce(DataFrame.union, levels)


def scan_files(spark: SparkSession, root: str, where: str = "true") -> DataFrame:
    """One row per file at any depth under a folder, with its content, in the listing schema.

    ``where`` is a condition on ``rel_path``, ``length`` and
    ``modification_time``; files that it leaves out are not read.
    """
    return read_files(list_files(prepare(spark), root).filter(where), root, "rel_path")


def read_files(names: DataFrame, root: str, name_col: str) -> DataFrame:
    """The listing rows of the files ``root/<name_col>``, read a bounded number of bytes at a time."""
    folder = qualified(names.sparkSession, root)
    schema = pa.schema([("path", pa.string()), ("rel_path", pa.string()), ("length", pa.int64()), ("modification_time", pa.timestamp("us", "UTC")), ("content", pa.binary())])

    def run(batches):
        fs, base = filesystem(folder)
        rows, held = [], 0
        for batch in batches:
            for rel in batch.column(name_col).to_pylist():
                path = f"{base.rstrip('/')}/{rel}"
                with fs.open_input_stream(path) as stream:
                    content = stream.read()
                rows.append({"path": f"{folder.rstrip('/')}/{rel}", "rel_path": rel, "length": len(content),
                             "modification_time": fs.get_file_info(path).mtime, "content": content})
                held += len(content)
                if held >= _BYTES_AT_ONCE:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    return names.select(name_col).mapInArrow(run, LISTING)


def latest_versions(df: DataFrame, key: str = "path", order: str = "modification_time") -> DataFrame:
    """One row per ``key``: the version with the greatest ``order``.

    Rows equal in (key, order) are copies, so any of them is that version.
    Callers keep only narrow columns here; byte-derived values (digests,
    header fields) are computed before this step, so content is not shuffled.
    """
    others = [c for c in df.columns if c != key]
    return (
        df.groupBy(key)
        .agg(F.max_by(F.struct(*others), F.col(order)).alias("_v"))
        .select(key, *[F.col("_v." + c).alias(c) for c in others])
    )


def once_per_path(df: DataFrame, key: str = "path") -> DataFrame:
    """Drop repeated listings of a path whose rows are exact copies."""
    return df.dropDuplicates([key])
