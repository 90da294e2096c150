"""File sinks that write from executors: one file per row, or framed shards.

Spark's own writers choose their file names; these sinks write files at computed
paths, in two steps.  First all files are written to the run's staging folder,
where a file appears under its name only once it is complete.  Only when every
task has succeeded are they moved to their final names, again by many tasks.  A run
that fails leaves nothing under a final name, and can go on from what it staged.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.batches import pieces
from tessera.functions.paths import class_dir_name, pad5
from tessera.functions.tfrecord import frame_each
from tessera.storage import filesystem, qualified

WRITTEN = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("bytes", T.LongType()),
        T.StructField("written", T.BooleanType()),
    ]
)


STAGING = "_staging"


# Stores that show a file only once it is closed, so that it can be written in its place.
_WHOLE_FILES = ("s3", "gcs", "abfs")


def _ready(base: str, run_id: str) -> str:
    """Where a run keeps complete files until it publishes them."""
    return f"{base.rstrip('/')}/{STAGING}-{run_id}/ready"


class _Publisher:
    """Writes whole files atomically: to the run's staged files or, if ``direct``, to their final names.

    A stopped run can leave partial files only in its own staging folder.
    """

    def __init__(self, root: str, skip_existing: bool, run_id: str, direct: bool = False):
        self.fs, base = filesystem(root)
        self.base = base.rstrip("/")
        self.skip_existing = skip_existing
        self.staging = f"{self.base}/{STAGING}-{run_id}"
        self.target = self.base if direct else _ready(self.base, run_id)
        self._dirs: set[str] = set()

    def path(self, rel: str) -> str:
        return f"{self.base}/{rel}"

    def exists(self, rel: str) -> bool:
        return self.fs.get_file_info(self.path(rel)).type == pafs.FileType.File

    def _mkdir(self, d: str) -> None:
        if d not in self._dirs:
            self.fs.create_dir(d, recursive=True)
            self._dirs.add(d)

    def stage(self, rel: str) -> tuple[pa.NativeFile, str]:
        """An open stream for the file ``rel``, and the path that it writes to."""
        tmp = f"{self.target}/{rel}" if self.fs.type_name in _WHOLE_FILES else f"{self.staging}/{uuid.uuid4().hex}.tmp"
        self._mkdir(tmp.rpartition("/")[0])
        return self.fs.open_output_stream(tmp), tmp

    def finish(self, tmp: str, rel: str) -> None:
        final = f"{self.target}/{rel}"
        if tmp != final:
            self._mkdir(final.rpartition("/")[0])
            self.fs.move(tmp, final)

    def publish(self, rel: str, data: bytes) -> bool:
        if self.skip_existing and self.exists(rel):
            return False
        out, tmp = self.stage(rel)
        with out:
            out.write(data)
        self.finish(tmp, rel)
        return True


def remove_staging(root: str, run_id: str) -> None:
    """Remove the staging folder that the run ``run_id`` made under ``root``."""
    fs, base = filesystem(root)
    path = f"{base.rstrip('/')}/{STAGING}-{run_id}"
    if fs.get_file_info(path).type == pafs.FileType.Directory:
        fs.delete_dir(path)


def unpublished(df: DataFrame, root: str, file_col: str, run_id: str) -> DataFrame:
    """The rows whose file is neither under ``root`` nor staged by the run, looked up on the executors and kept.

    The answer is checkpointed: files appear while it is in use, and a repeated
    task must not take half of a shard for published.
    """
    root = qualified(df.sparkSession, root)

    def run(batches):
        fs, base = filesystem(root)
        for batch in batches:
            names = batch.column(file_col).to_pylist()
            published, staged = (fs.get_file_info([f"{folder}/{name}" for name in names]) for folder in (base.rstrip("/"), _ready(base, run_id)))
            yield batch.filter(pa.array([pafs.FileType.File not in (p.type, s.type) for p, s in zip(published, staged)], pa.bool_()))

    return df.mapInArrow(run, df.schema).checkpoint()


def write_files(
    df: DataFrame,
    root: str,
    path_col: str,
    content_col: str,
    skip_existing: bool = False,
    framed: bool = False,
    run_id: str | None = None,
) -> DataFrame:
    """Stage each row's bytes as ``root/<path_col>``; returns one row per file.  ``publish_files`` also publishes them.

    With ``framed``, each row's bytes are written as a one-record TFRecord file.
    """
    root = qualified(df.sparkSession, root)
    run_id = run_id or uuid.uuid4().hex

    def run(batches):
        pub = _Publisher(root, skip_existing, run_id)
        for batch in pieces(batches, content_col):
            paths = batch.column(path_col).to_pylist()
            datas = batch.column(content_col).to_pylist()
            if framed:
                present = [d for d in datas if d is not None]
                framed_iter = iter(frame_each(present))
                datas = [None if d is None else next(framed_iter) for d in datas]
            files, sizes, written = [], [], []
            for rel, data in zip(paths, datas):
                if rel is None or data is None:
                    continue
                written.append(pub.publish(rel, data))
                files.append(rel)
                sizes.append(len(data))
            yield _report(files, sizes, written)

    return df.select(path_col, content_col).mapInArrow(run, WRITTEN)


def _report(files: list[str], sizes: list[int], written: list[bool]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(files, pa.string()), pa.array(sizes, pa.int64()), pa.array(written, pa.bool_())],
        names=["file", "bytes", "written"],
    )


def manifest_text(record_file: str, sources: list[str], worker_id: int = 0) -> str:
    """The text sidecar listing a shard's source files in record order."""
    lines = [
        "# Generated meta-data file",
        f"Worker ID:     {worker_id}",
        f"Record File:   {record_file}",
        f"Num Files:     {len(sources)}",
        "File List:",
        *sources,
    ]
    return "".join(line + "\n" for line in lines)


def sidecar_name(shard: str) -> str:
    """A shard's sidecar: a final '.tfrecord' (any case) becomes '.metadata', else appended."""
    head, dot, ext = shard.rpartition(".")
    if dot and "/" not in ext and ext.lower() == "tfrecord":
        return head + ".metadata"
    return shard + ".metadata"


BYTES_PER_WRITER = 1 << 30


def writer_count(df: DataFrame) -> int:
    """Tasks to write ``df`` with: the shuffle default, or one per GiB of the files that it reads if that is more.

    Writers sort on disk and stream, so a task's share doesn't have to fit in memory.
    """
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    plans = [leaves.apply(i) for i in range(leaves.size())]
    # Only file tables know their size; other inputs report guesses.
    read = sum(int(str(p.stats().sizeInBytes())) for p in plans if p.nodeName().startswith("LogicalRelation"))
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-read // BYTES_PER_WRITER))


def write_shards(
    df: DataFrame,
    root: str,
    shard_col: str = "shard",
    slot_col: str = "slot",
    record_col: str = "record",
    source_col: str | None = None,
    skip_existing: bool = False,
    run_id: str | None = None,
    single_record: bool = False,
) -> DataFrame:
    """Stage one TFRecord file per shard, records in slot order; ``publish_shards`` also publishes them.

    With ``source_col``, a text sidecar listing the sources in record order is
    written beside each shard, before the shard itself, so an existing shard
    file always has its sidecar.  Rows of a shard are brought together by one
    shuffle on the shard column and streamed to the open file in slot order, so
    a task holds one batch of records, not a shard.  A slot given more than once
    (its file was listed twice) is written once.  With ``single_record`` (every
    shard holds one record) rows are written where they are.
    """
    cols = [shard_col, slot_col, record_col] + ([source_col] if source_col else [])
    ordered = df.select(*cols)
    if not single_record:
        ordered = ordered.repartition(writer_count(ordered), shard_col).sortWithinPartitions(shard_col, slot_col)
    root = qualified(df.sparkSession, root)
    run_id = run_id or uuid.uuid4().hex

    def run(batches):
        pub = _Publisher(root, skip_existing, run_id)
        shard, slot, out, tmp, size, sources = None, None, None, None, 0, []

        def finish():
            if out is not None:
                out.close()
                if source_col:
                    pub.publish(sidecar_name(shard), manifest_text(pub.path(shard), sources).encode("utf-8"))
                pub.finish(tmp, shard)
            return shard, size, out is not None

        for batch in pieces(batches, record_col):
            done = []
            frames = frame_each(batch.column(record_col).to_pylist())
            names = batch.column(source_col).to_pylist() if source_col else [None] * len(frames)
            places = zip(batch.column(shard_col).to_pylist(), batch.column(slot_col).to_pylist())
            for (of_shard, of_slot), frame, source in zip(places, frames, names):
                if (of_shard, of_slot) == (shard, slot):
                    continue
                slot = of_slot
                if of_shard != shard:
                    if shard is not None:
                        done.append(finish())
                    shard, size, sources = of_shard, 0, []
                    out, tmp = (None, None) if skip_existing and pub.exists(shard) else pub.stage(shard)
                if out is not None:
                    out.write(frame)
                size += len(frame)
                sources.append(source or "")
            if done:
                yield _report(*map(list, zip(*done)))
        if shard is not None:
            yield _report(*([value] for value in finish()))

    return ordered.mapInArrow(run, WRITTEN)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "errorifexists") -> DataFrame:
    """Write a Parquet table and read it back, cutting the lineage at the table."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def run_sink(written: DataFrame) -> int:
    """Run a plan that reports files and return their number."""
    return written.agg(F.count(F.lit(1))).collect()[0][0]


def _move(names: DataFrame, root: str, run_id: str, sidecars: bool, back: bool = False) -> DataFrame:
    """Move staged files to their final names, a shard's sidecar first, or back."""

    def run(batches):
        fs, base = filesystem(root)
        folders = [_ready(base, run_id), base.rstrip("/")]
        source, target = reversed(folders) if back else folders
        made = set()
        for batch in batches:
            names = batch.column("file").to_pylist()
            for rel in [n for name in names for n in ([sidecar_name(name), name] if sidecars else [name])]:
                if fs.get_file_info(f"{source}/{rel}").type == pafs.FileType.File:
                    folder = f"{target}/{rel}".rpartition("/")[0]
                    if folder not in made:
                        fs.create_dir(folder, recursive=True)
                        made.add(folder)
                    fs.move(f"{source}/{rel}", f"{target}/{rel}")
                elif not back and fs.get_file_info(f"{target}/{rel}").type != pafs.FileType.File:
                    raise FileNotFoundError(f"{rel} was neither staged nor published")
            yield _report(names, [0] * len(names), [True] * len(names))

    return names.select("file").mapInArrow(run, WRITTEN)


def _staged(names: DataFrame, root: str, run_id: str) -> DataFrame:
    """Those of the files that the run has staged, looked up on the executors and kept, since files move while it is in use."""

    def run(batches):
        fs, base = filesystem(root)
        for batch in batches:
            found = fs.get_file_info([f"{_ready(base, run_id)}/{name}" for name in batch.column("file").to_pylist()])
            yield batch.filter(pa.array([f.type == pafs.FileType.File for f in found], pa.bool_()))

    return names.mapInArrow(run, names.schema).checkpoint()


def _publish(staged: DataFrame, root: str, run_id: str, resumed: DataFrame | None, sidecars: bool = False) -> int:
    """Stage files, publish them together once all are complete, and return their number.

    If publishing fails, what was moved is moved back, so no part of the run's
    output is seen; its staged files remain for a restart.
    """
    spark = staged.sparkSession
    root = qualified(spark, root)
    files = staged.checkpoint()
    names = files.filter("written")
    if resumed is not None:
        # Also what the stopped run had staged: its files are looked up by name, since a folder of any size is listed by one task.
        names = _staged(resumed.distinct(), root, run_id)
    # A file may have been staged twice, from a repeated row; its name stands for work, so tasks are not merged by size.
    names = names.select("file").repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "file").distinct()
    try:
        run_sink(_move(names, root, run_id, sidecars))
    except Exception:
        run_sink(_move(names, root, run_id, sidecars, back=True))
        raise
    remove_staging(root, run_id)
    return files.count()


def publish_shards(df: DataFrame, root: str, shard_col: str = "shard", slot_col: str = "slot", record_col: str = "record",
                   source_col: str | None = None, skip_existing: bool = False, run_id: str | None = None,
                   single_record: bool = False, resumed: DataFrame | None = None) -> int:
    """Write shards (see ``write_shards``) and publish them together; a restarted run names all its shards in ``resumed`` to publish also what it had staged."""
    run_id = run_id or uuid.uuid4().hex
    staged = write_shards(df, root, shard_col, slot_col, record_col, source_col, skip_existing, run_id, single_record)
    names = None if resumed is None else resumed.select(F.col(shard_col).alias("file"))
    return _publish(staged, root, run_id, names, sidecars=source_col is not None)


def publish_files(df: DataFrame, root: str, path_col: str, content_col: str, skip_existing: bool = False,
                  framed: bool = False, run_id: str | None = None, resumed: DataFrame | None = None) -> int:
    """Write one file per row (see ``write_files``) and publish them together; ``resumed`` as in ``publish_shards``."""
    run_id = run_id or uuid.uuid4().hex
    names = None if resumed is None else resumed.select(F.col(path_col).alias("file"))
    return _publish(write_files(df, root, path_col, content_col, skip_existing, framed, run_id), root, run_id, names)


def refuse_used(spark: SparkSession, output: str, trace: str) -> None:
    """Raise FileExistsError if an earlier run left its ``trace`` (a table of every run) under ``output``."""
    fs, base = filesystem(qualified(spark, output))
    if fs.get_file_info(f"{base.rstrip('/')}/{trace}").type != pafs.FileType.NotFound:
        raise FileExistsError(f"{output} holds the output of an earlier run: resume that run or choose a new folder")


def kept_layout(spark: SparkSession, output: str, resume: bool, plan: Callable[[], DataFrame]) -> tuple[str, DataFrame]:
    """The run id and file layout of a job writing to ``output``.

    A layout says which record goes to which file.  It is written once, below
    ``output/_layout/<run id>``, before any file is published.  With
    ``resume``, the layout of the stopped run is read back instead of planned
    again, and that run goes on under its own id; if the run stopped before its
    layout was complete, it had published nothing and a new one starts.
    Without it, a folder that an earlier run has used is refused.
    """
    folder = f"{output.rstrip('/')}/_layout"
    if resume:
        fs, base = filesystem(qualified(spark, folder))
        for run in fs.get_file_info(pafs.FileSelector(base, allow_not_found=True)):
            if fs.get_file_info(f"{run.path}/_SUCCESS").type == pafs.FileType.File:
                return run.base_name, spark.read.parquet(f"{folder}/{run.base_name}")
    else:
        refuse_used(spark, output, "_layout")
    run_id = uuid.uuid4().hex
    return run_id, write_table(plan(), f"{folder}/{run_id}")


def store_aside(df: DataFrame, root: str, name_col: str, content_col: str, run_id: str) -> DataFrame:
    """``df`` without its bytes, which are written to ``root/<name_col>`` on the way; null names are passed on.

    A repeated task finds the same names and leaves them as they are.
    """
    root = qualified(df.sparkSession, root)
    narrow = [c for c in df.columns if c != content_col]

    def run(batches):
        pub = _Publisher(root, True, run_id, direct=True)
        for batch in batches:
            for name, data in zip(batch.column(name_col), batch.column(content_col)):
                if name.is_valid:
                    pub.publish(name.as_py(), data.as_py())
            yield batch.select(narrow)

    return df.mapInArrow(run, df.select(*narrow).schema)


def copy_files(df: DataFrame, source: str, source_col: str, root: str, path_col: str, run_id: str) -> DataFrame:
    """Copy ``source/<source_col>`` to ``root/<path_col>`` for each row, replacing what is there."""
    source, root = qualified(df.sparkSession, source), qualified(df.sparkSession, root)

    def run(batches):
        pub = _Publisher(root, False, run_id, direct=True)
        fs, base = filesystem(source)
        for batch in batches:
            files, sizes = batch.column(path_col).to_pylist(), []
            for name, rel in zip(batch.column(source_col).to_pylist(), files):
                with fs.open_input_stream(f"{base.rstrip('/')}/{name}") as stream:
                    data = stream.read()
                pub.publish(rel, data)
                sizes.append(len(data))
            yield _report(files, sizes, [True] * len(files))

    return df.select(source_col, path_col).mapInArrow(run, WRITTEN)


def remove_files(df: DataFrame, root: str, path_col: str) -> DataFrame:
    """Remove files this library published under ``root`` at the given relative paths.

    Used by continuous jobs to withdraw an output whose source no longer
    justifies it; paths come from the job's own publication log.
    """
    root = qualified(df.sparkSession, root)

    def run(batches):
        fs, base = filesystem(root)
        for batch in batches:
            files, written = [], []
            for rel in batch.column(path_col).to_pylist():
                if rel is None:
                    continue
                path = f"{base.rstrip('/')}/{rel}"
                present = fs.get_file_info(path).type == pafs.FileType.File
                if present:
                    fs.delete_file(path)
                files.append(rel)
                written.append(present)
            yield pa.RecordBatch.from_arrays(
                [pa.array(files, pa.string()), pa.array([0] * len(files), pa.int64()), pa.array(written, pa.bool_())],
                names=["file", "bytes", "written"],
            )

    return df.select(path_col).mapInArrow(run, WRITTEN)


def write_class_tree(df: DataFrame, root: str, label: str = "label", index: str = "file_index", record: str = "record",
                     skip_existing: bool = False, run_id: str | None = None) -> int:
    """Write each record alone as ``class_%05d/%05d.tfrecord`` under ``root``; returns files handled."""
    files = df.withColumn("_file", class_tree_file(label, index))
    return publish_files(files, root, "_file", record, skip_existing=skip_existing, framed=True, run_id=run_id)


def class_tree_file(label: str = "label", index: str = "file_index") -> Column:
    return F.concat(class_dir_name(label), F.lit("/"), pad5(index), F.lit(".tfrecord"))


def write_manifests(manifests: DataFrame, root: str, shard_col: str = "shard", files_col: str = "files",
                    record_root: str | None = None) -> int:
    """Write the text sidecar of each non-empty shard beside it (see ``manifest_text``)."""
    base = (record_root or root).rstrip("/")
    header = F.concat(
        F.lit("# Generated meta-data file\nWorker ID:     0\nRecord File:   "),
        F.lit(base + "/"),
        F.col(shard_col),
        F.lit("\nNum Files:     "),
        F.size(files_col).cast("string"),
        F.lit("\nFile List:\n"),
        F.array_join(files_col, "\n"),
        F.lit("\n"),
    )
    sidecars = manifests.filter(F.size(files_col) > 0).select(
        F.when(F.lower(F.col(shard_col)).endswith(".tfrecord"), F.regexp_replace(F.col(shard_col), r"(?i)\.tfrecord$", ".metadata"))
        .otherwise(F.concat(F.col(shard_col), F.lit(".metadata")))
        .alias("_sidecar"),
        F.encode(header, "UTF-8").alias("_text"),
    )
    return publish_files(sidecars, root, "_sidecar", "_text")
