"""One rule for where a path points, for Spark and for the file writers alike.

Spark resolves a path without a scheme against the cluster's default file
system.  ``qualified`` asks Spark for that full address on the driver; the
writers on the executors then open the same place with ``filesystem``.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import SparkSession

# Hadoop's names of stores that Arrow knows under another name.
_SAME_STORE = {"s3a": "s3", "s3n": "s3", "wasb": "abfs", "wasbs": "abfss"}
_WRITABLE = ("file", "s3", "gs", "gcs", "hdfs", "viewfs", "abfs", "abfss")


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme and host that Spark itself would use for it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    settings = spark._jsparkSession.sessionState().newHadoopConf()
    default = settings.get("fs.defaultFS", "file:///")
    if hadoop_path.toUri().getScheme() is None and not default.startswith("file:"):
        uri = spark.sparkContext._jvm.java.net.URI(default)
        home = spark.sparkContext._jvm.org.apache.hadoop.fs.Path("/")
        return hadoop_path.makeQualified(uri, home).toString()
    return path


def filesystem(root: str) -> tuple[pafs.FileSystem, str]:
    """The file system of ``root`` and the path inside it; unknown schemes are refused."""
    scheme, found, rest = root.partition("://")
    if root.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + root[5:].lstrip("/")
    if not found:
        return pafs.LocalFileSystem(), root
    scheme = _SAME_STORE.get(scheme.lower(), scheme.lower())
    if scheme not in _WRITABLE:
        raise ValueError(f"files can't be written to {root!r}: known schemes are {', '.join(_WRITABLE)}")
    return pafs.FileSystem.from_uri(f"{scheme}://{rest}")


@lru_cache(maxsize=64)
def _folder(root: str) -> tuple[pafs.FileSystem, str]:
    return filesystem(root)


def open_file(path: str) -> pa.NativeFile:
    """Open a file for reading at any place; only the parts that are read are fetched."""
    folder, _, name = path.rpartition("/")
    fs, base = _folder(folder)
    return fs.open_input_file(f"{base.rstrip('/')}/{name}")


def is_file(spark: SparkSession, path: str) -> bool:
    fs, inside = filesystem(qualified(spark, path))
    return fs.get_file_info(inside).type == pafs.FileType.File
