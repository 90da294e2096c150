"""Continuous versions of the jobs, built on Structured Streaming.

Listing tables are read as file streams.  Stateless work (framing, header
probes, argument resolution) runs per micro-batch; per-key state (the
catalog, per-day counts, "seen" paths) lives in Spark's state store; jobs
that write files run in ``foreachBatch`` and keep their progress in tables
partitioned by batch id, so replaying a batch after a failure rewrites the
same partition instead of adding to it.

Every job takes an ``output`` folder for its files, tables and progress.  Run
again on the same folder, it goes on where it stopped and takes only new input;
without one, each call starts afresh in a new folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from tessera.functions import paths as P
from tessera.operators import images as I
from tessera.operators.filters import listed_classes, path_filter
from tessera.operators.joins import fetch_records
from tessera.operators.ranking import broadcast_if_small, global_positions, hash52, rank_within
from tessera.plans import images as image_jobs
from tessera.plans import jobs as run_jobs
from tessera.plans import shards as shard_jobs
from tessera.session import new_run_dir, prepare
from tessera.sinks.files import copy_files, publish_files, publish_shards, remove_files, remove_staging, run_sink, store_aside
from tessera.sources import records as R
from tessera.sources import tables
from tessera.storage import filesystem, qualified

BATCH = "batch_id"

# Bytes of new files, as stored, that one micro-batch takes; it always takes one file at least.
BATCH_BYTES = 128 * 1024 * 1024


def table_stream(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A listing table read as a file stream (new Parquet files become new batches).

    The table is any number of ``<name>*.parquet`` files, folders of part files, or both.
    """
    prepare(spark)
    found = f"{root.rstrip('/')}/{name}*.parquet"
    schema = spark.read.parquet(found).schema
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", BATCH_BYTES).parquet(found)


class BatchLog:
    """Tables partitioned by micro-batch id: idempotent writes, reads of earlier batches."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(self, name: str, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path(name)}/{BATCH}={batch_id}")

    def read(self, name: str, before: int | None = None) -> DataFrame | None:
        fs, base = filesystem(qualified(self.spark, self.path(name)))
        if fs.get_file_info(base).type != pafs.FileType.Directory:
            return None
        df = self.spark.read.parquet(self.path(name))
        return df if before is None else df.filter(F.col(BATCH) < before)

    def latest_before(self, name: str, batch_id: int) -> DataFrame | None:
        """The partition of the latest batch before ``batch_id`` (a small cumulative table)."""
        fs, base = filesystem(qualified(self.spark, self.path(name)))
        if fs.get_file_info(base).type != pafs.FileType.Directory:
            return None
        ids = []
        for info in fs.get_file_info(pafs.FileSelector(base)):
            part = info.base_name
            if info.type == pafs.FileType.Directory and part.startswith(BATCH + "="):
                bid = int(part.split("=", 1)[1])
                if bid < batch_id:
                    ids.append(bid)
        if not ids:
            return None
        return self.spark.read.parquet(f"{self.path(name)}/{BATCH}={max(ids)}")


def run_stream(stream: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None] | None = None,
               output_mode: str = "append", sink: str | None = None) -> None:
    """Run a stream over everything available now, then stop."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode).trigger(availableNow=True)
    if handler is not None:
        writer = writer.foreachBatch(handler)
    else:
        writer = writer.format("parquet").option("path", sink)
    writer.start().awaitTermination()


def latest_per_key(changes: DataFrame, keys: list[str]) -> DataFrame:
    """The row of the highest batch id per key in a changelog."""
    others = [c for c in changes.columns if c not in keys and c != BATCH]
    return changes.groupBy(*keys).agg(F.max_by(F.struct(*others), F.col(BATCH)).alias("_v")).select(*keys, *[F.col("_v." + c).alias(c) for c in others])


# ---------------------------------------------------------------------------
# Keyed state in the state store


def image_catalog_stream(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Current-file catalog kept up to date from the listing stream.

    The per-path aggregate (latest version, set of upload times) is Spark
    state; each micro-batch emits only the paths it changed, which are
    upserted into a changelog keyed by path.
    """
    base = output or new_run_dir(spark, "catalog-stream")
    log = BatchLog(spark, base)
    files = table_stream(spark, root, tables.IMAGE_FILES)
    narrow = files.select("path", "rel_path", "length", "modification_time", F.md5("content").alias("content_md5"))
    agg = narrow.groupBy("path").agg(
        F.max_by(F.struct("rel_path", "length", "modification_time", "content_md5"), "modification_time").alias("_v"),
        F.collect_set("modification_time").alias("_times"),
    )
    rows = agg.select("path", "_v.rel_path", "_v.length", "_v.modification_time", "_v.content_md5", F.size("_times").cast("bigint").alias("versions"))
    run_stream(rows, base + "/_checkpoint", lambda df, bid: log.write("changes", df, bid), output_mode="update")
    return latest_per_key(log.read("changes"), ["path"])


def class_arrivals_daily_stream(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Pool entries arriving per UTC day and class, counted once per path, late rows included."""
    base = output or new_run_dir(spark, "arrivals-stream")
    log = BatchLog(spark, base)
    files = table_stream(spark, root, tables.CLASS_TREE)
    entries = files.filter(P.is_record_name("rel_path")).select(
        "path", P.utc_date("modification_time", spark.conf.get("spark.sql.session.timeZone")).alias("day"), P.class_tree_label("rel_path").alias("label")
    ).filter(F.col("label").isNotNull())
    first_sighting = entries.dropDuplicates(["path"])
    counts = first_sighting.groupBy("day", "label").agg(F.count(F.lit(1)).alias("files"))
    run_stream(counts, base + "/_checkpoint", lambda df, bid: log.write("changes", df, bid), output_mode="update")
    return latest_per_key(log.read("changes"), ["day", "label"])


def shard_integrity_stream(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Framing verdict of every shard as it lands; damaged files are quarantined in the same batch."""
    base = output or new_run_dir(spark, "integrity-stream")
    log = BatchLog(spark, base)
    files = shard_jobs.shard_listing(table_stream(spark, root, tables.SHARD_FILES))
    summary = R.frame_summary(files, ["path", "rel_path", "length"]).dropDuplicates(["path"])

    def handle(df: DataFrame, bid: int) -> None:
        rows = df.select("rel_path", "length", "records", "valid_bytes", "status")
        log.write("verdicts", rows, bid)
        log.write("quarantine", rows.filter(F.col("status").isin("bad_checksum", "truncated")), bid)

    run_stream(summary, base + "/_checkpoint", handle)
    return log.read("verdicts").drop(BATCH)


def validate_job_runs_stream(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Resolve job requests as they are submitted; invalid ones are rejected with a reason."""
    base = output or new_run_dir(spark, "runs-stream")
    log = BatchLog(spark, base)
    runs = run_jobs.resolve_runs(table_stream(spark, root, tables.JOB_RUNS)).dropDuplicates(["run_id"])

    def handle(df: DataFrame, bid: int) -> None:
        log.write("resolved", df, bid)
        log.write("rejected", df.filter(~F.col("valid")).select("run_id", "command", "reason"), bid)

    run_stream(runs, base + "/_checkpoint", handle)
    return log.read("resolved").select("run_id", "job", "valid", "input", "output", listed_classes(F.col("classes")).alias("classes"), "shard_size", "max_count")


# ---------------------------------------------------------------------------
# File-writing streams


def split_by_class_stream(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Split shard files into the class tree as they land, numbering each class across batches.

    "A path is processed once" is kept by streaming deduplication (the state
    store holds paths only).  Each batch numbers its records after the
    per-label counts of the previous batch, a small cumulative table, so a
    batch costs what its own files cost.  Published files are never rewritten.
    """
    base = output or new_run_dir(spark, "split-stream")
    out = base + "/tree"
    log = BatchLog(spark, base)
    files = shard_jobs.shard_listing(table_stream(spark, root, tables.SHARD_FILES)).dropDuplicates(["path"])

    def handle(batch: DataFrame, bid: int) -> None:
        recs = shard_jobs.labelled_records(shard_jobs.shard_records(batch)).drop("features")
        kept = recs.filter(F.col("status") == "ok").withColumn("_h", hash52(F.lit("split"), F.col("rel_path"), F.col("record_idx")))
        numbered = rank_within(kept, ["label"], "_h", ["rel_path", "record_idx"], rank_col="_batch_rank")
        counters = log.latest_before("counters", bid)
        if counters is not None:
            numbered = numbered.join(broadcast_if_small(counters.select("label", F.col("files").alias("_offset"))), "label", "left")
        else:
            numbered = numbered.withColumn("_offset", F.lit(0).cast("bigint"))
        numbered = numbered.withColumn("file_index", F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_batch_rank"))
        numbered = numbered.withColumn("class_dir", P.class_dir_name("label")).withColumn(
            "file", F.concat(F.col("class_dir"), F.lit("/"), P.pad5("file_index"), F.lit(".tfrecord"))
        )
        numbered = numbered.select("rel_path", "record_idx", "label", "class_dir", "file_index", "file", "record").persist()
        publish_files(numbered, out, "file", "record", skip_existing=True, framed=True)
        log.write("rows", numbered.select("rel_path", "record_idx", "label", "class_dir", "file_index", F.md5("record").alias("record_md5")), bid)
        added = numbered.groupBy("label").agg(F.count(F.lit(1)).alias("files"))
        totals = added if counters is None else counters.select("label", "files").unionByName(added).groupBy("label").agg(F.sum("files").alias("files"))
        log.write("counters", totals, bid)
        numbered.unpersist()

    run_stream(files, base + "/_checkpoint", handle)
    return log.read("rows").drop(BATCH)


def pack_images_stream(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Pack each accepted upload once as it lands, shards numbered without gaps over the stream.

    Each (path, modification_time) upload is kept once by streaming
    deduplication; each batch numbers its accepted uploads after the running
    total of the previous batch.
    """
    base = output or new_run_dir(spark, "pack-stream")
    out = base + "/shards"
    log = BatchLog(spark, base)
    stream = table_stream(spark, root, tables.IMAGE_FILES)
    uploads = stream.filter(P.is_jpeg_name("rel_path") & path_filter("path", "", "_empty_")).dropDuplicates(["path", "modification_time"])

    def handle(batch: DataFrame, bid: int) -> None:
        batch = batch.select("path", "rel_path", "modification_time", "content").persist()
        probed = batch.withColumn("jpeg", I.probe_jpeg(F.col("content")))
        accepted = probed.filter(F.col("jpeg").getField("packable")).select(
            "path", "rel_path", "modification_time", F.col("jpeg.width").alias("width"), F.col("jpeg.height").alias("height")
        )
        counters = log.latest_before("counters", bid)
        offset = counters.collect()[0]["packed"] if counters is not None else 0
        placed = global_positions(accepted, ["rel_path", "modification_time"]).withColumn("pos", F.col("pos") + F.lit(offset))
        placed = placed.withColumn("shard", F.concat(P.pad5("pos"), F.lit(".tfrecord"))).withColumn("slot", F.lit(0).cast("bigint"))
        contents = fetch_records(placed, batch.drop("rel_path"), ["path", "modification_time"])
        recs = I.image_examples(contents, image_jobs.DEFAULT_LABEL).withColumn("record", I.encode_examples(F.col("features")))
        publish_shards(recs, out, "shard", "slot", "record", source_col="path", skip_existing=True, single_record=True)
        rows = placed.select("rel_path", "modification_time", "width", "height", F.lit(image_jobs.DEFAULT_LABEL).cast("bigint").alias("label"), "shard", "slot")
        log.write("rows", rows, bid)
        log.write("counters", spark.createDataFrame([(offset + placed.count(),)], "packed long"), bid)
        batch.unpersist()

    run_stream(uploads, base + "/_checkpoint", handle)
    return log.read("rows").drop(BATCH)


_VERSIONS_STATE = T.StructType(
    [
        T.StructField("paths", T.ArrayType(T.StringType())),
        T.StructField("rel_paths", T.ArrayType(T.StringType())),
        T.StructField("times", T.ArrayType(T.TimestampType())),
        T.StructField("readable", T.ArrayType(T.BooleanType())),
        T.StructField("widths", T.ArrayType(T.IntegerType())),
        T.StructField("heights", T.ArrayType(T.IntegerType())),
        T.StructField("versions", T.ArrayType(T.StringType())),
        T.StructField("published", T.StringType()),
        T.StructField("published_time", T.TimestampType()),
    ]
)

_DESTINATION_OUTCOME = T.StructType(
    [
        T.StructField("rel_path", T.StringType()),
        T.StructField("dest_rel_path", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("action", T.StringType()),
        T.StructField("version", T.StringType()),
    ]
)


def _destination_update(key, batches, state):
    """Per destination: merge newer source versions, decide the outcome, and what to publish.

    State holds the current version of every source path mapping to this
    destination (with the file of its converted JPEG when readable) and which version is
    published.  A destination is converted only when exactly one current
    source is readable; otherwise nothing may be published there.
    """
    import pandas as pd

    (dest,) = key
    if state.exists:
        st = state.get
        current = {
            p: (rp, t, r, w, h, j)
            for p, rp, t, r, w, h, j in zip(st[0], st[1], st[2], st[3], st[4], st[5], st[6])
        }
        published, published_time = st[7], st[8]
    else:
        current, published, published_time = {}, None, None
    for pdf in batches:
        for row in pdf.itertuples(index=False):
            old = current.get(row.path)
            if old is None or row.modification_time > old[1]:
                # Sizes of unreadable versions are null, which pandas gives as NaN beside readable ones.
                width, height = (None if pd.isna(size) else int(size) for size in (row.width, row.height))
                current[row.path] = (row.rel_path, row.modification_time, bool(row.readable), width, height, row.version)
    readable = [p for p, v in current.items() if v[2]]
    winner = readable[0] if len(readable) == 1 else None
    out = []
    for p, (rp, t, r, w, h, j) in current.items():
        status = "unreadable" if not r else ("converted" if p == winner else "duplicate_destination")
        out.append([rp, dest, status, w if status == "converted" else None, h if status == "converted" else None, None, None])
    want = (winner, current[winner][1]) if winner else (None, None)
    if want != (published, published_time):
        if winner:
            row = next(o for o in out if o[2] == "converted")
            row[5], row[6] = "publish", current[winner][5]
        else:
            out[0][5] = "remove"
    paths = list(current)
    state.update(
        (
            paths,
            [current[p][0] for p in paths],
            [current[p][1] for p in paths],
            [current[p][2] for p in paths],
            [current[p][3] for p in paths],
            [current[p][4] for p in paths],
            [current[p][5] for p in paths],
            want[0],
            want[1],
        )
    )
    yield pd.DataFrame(out, columns=[f.name for f in _DESTINATION_OUTCOME.fields])


def convert_hdr_stream(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Keep a converted JPEG tree in step with the HDR captures as versions land.

    Every version is converted once on arrival and its JPEG kept in a file of its
    own, since it can be wanted again when a collision ends; the state holds only
    file names.  Versions are grouped by
    destination in Spark's state store (``applyInPandasWithState``), so a
    batch touches only the destinations it changes: a newer readable version
    republishes its JPEG, and a destination that becomes shared (or whose
    source becomes unreadable) has its JPEG removed.
    """
    base = output or new_run_dir(spark, "convert-stream")
    out = base + "/jpeg"
    log = BatchLog(spark, base)
    convert = I.hdr_converter()
    hdrs = table_stream(spark, root, tables.IMAGE_FILES).filter(P.is_hdr_name("rel_path"))
    versions = hdrs.withColumn("_c", convert(F.col("content"))).select(
        "path",
        "rel_path",
        "modification_time",
        P.replace_extension("rel_path", ".jpeg").alias("dest_rel_path"),
        F.col("_c").isNotNull().alias("readable"),
        F.col("_c.width").alias("width"),
        F.col("_c.height").alias("height"),
        F.when(F.col("_c").isNotNull(), F.concat(F.md5(F.concat_ws("@", "path", F.unix_micros("modification_time"))), F.lit(".jpeg"))).alias("version"),
        F.col("_c.jpeg").alias("jpeg"),
    )
    kept, run_id = base + "/versions", uuid.uuid4().hex
    versions = store_aside(versions, kept, "version", "jpeg", run_id)
    outcomes = versions.groupBy("dest_rel_path").applyInPandasWithState(
        _destination_update, _DESTINATION_OUTCOME, _VERSIONS_STATE, "update", GroupStateTimeout.NoTimeout
    )

    def handle(batch: DataFrame, bid: int) -> None:
        batch = batch.persist()
        run_sink(copy_files(batch.filter(F.col("action") == "publish"), kept, "version", out, "dest_rel_path", run_id))
        run_sink(remove_files(batch.filter(F.col("action") == "remove").select("dest_rel_path"), out, "dest_rel_path"))
        log.write("outcome", batch.select("rel_path", "dest_rel_path", "status", "width", "height"), bid)
        batch.unpersist()

    run_stream(outcomes, base + "/_checkpoint", handle, output_mode="update")
    for folder in (kept, out):
        remove_staging(qualified(spark, folder), run_id)
    return latest_per_key(log.read("outcome"), ["rel_path"])
