"""Image-tree jobs: listing, catalogs, probes, backgrounds, conversion and packing.

The image tree is a listing in which a path may appear several times: exact
copies, and re-uploads with a later ``modification_time``.  "Current" files
are each path's latest version.  Byte-derived values (digests, header
fields) are computed in the scan stage so that deduplication and the joins
after it move narrow rows, not file contents.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import paths as P
from tessera.operators import images as I
from tessera.operators.filters import path_filter
from tessera.operators.joins import attach_background, wanted_rows
from tessera.operators.sharding import assign_shards
from tessera.session import new_run_dir, prepare
from tessera.sinks.files import kept_layout, publish_files, publish_shards, refuse_used, unpublished, write_table
from tessera.sources import tables
from tessera.storage import is_file

DEFAULT_LABEL = 1002
DEFAULT_BACKGROUND_LABEL = 1003
DEFAULT_REMAP = ("_rgb", "_empty_rgb")
CATALOG_CUTOFF = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
CHANGE_WATERMARK = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)


def _images(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return tables.read_table(spark, root, tables.IMAGE_FILES)


def _ts(value: dt.datetime):
    return F.lit(value).cast("timestamp")


def distinct_versions(files: DataFrame) -> DataFrame:
    """One row per (path, modification_time): exact repeated rows count once."""
    return files.dropDuplicates(["path", "modification_time"])


def current_files(files: DataFrame, cols: list[str]) -> DataFrame:
    """Each path's latest version, with ``cols`` (narrow columns or derived values)."""
    keep = ["path", *[c for c in cols if c != "path"]]
    if "modification_time" not in keep:
        keep.append("modification_time")
    return tables.latest_versions(files.select(*keep))


def with_kind(df: DataFrame) -> DataFrame:
    return df.withColumn("extension", P.extension("rel_path")).withColumn("kind", P.file_kind("rel_path"))


# ---------------------------------------------------------------------------
# Listing and catalog queries


def scan_image_tree(spark: SparkSession, root: str) -> DataFrame:
    """Current files with extension, kind and depth."""
    cur = current_files(_images(spark, root), ["rel_path", "length"])
    return with_kind(cur).select("path", "rel_path", "extension", "kind", "length", "modification_time", P.depth("rel_path").alias("depth"))


def image_catalog_as_of(spark: SparkSession, root: str, cutoff: dt.datetime = CATALOG_CUTOFF) -> DataFrame:
    """The image tree as it stood at ``cutoff``: each path's latest version at or before it."""
    files = _images(spark, root).filter(F.col("modification_time") <= _ts(cutoff))
    files = files.select("path", "rel_path", "length", "modification_time", F.md5("content").alias("content_md5"))
    return current_files(files, ["rel_path", "length", "content_md5"]).select("path", "rel_path", "length", "modification_time", "content_md5")


def images_changed_since(spark: SparkSession, root: str, watermark: dt.datetime = CHANGE_WATERMARK) -> DataFrame:
    """Uploads after ``watermark``, flagged new when the path had no earlier version."""
    files = _images(spark, root).select("path", "rel_path", "length", "modification_time")
    before = files.filter(F.col("modification_time") <= _ts(watermark)).select("path").distinct()
    after = distinct_versions(files.filter(F.col("modification_time") > _ts(watermark)))
    return after.join(before.withColumn("_old", F.lit(True)), "path", "left").select(
        "path", "modification_time", "rel_path", "length", F.col("_old").isNull().alias("is_new")
    )


def version_history(files: DataFrame) -> DataFrame:
    """Every distinct upload of every path with its number, change flag and currency."""
    versions = distinct_versions(files.select("path", "modification_time", "length", F.md5("content").alias("content_md5")))
    w = Window.partitionBy("path").orderBy("modification_time")
    return versions.select(
        "path",
        "modification_time",
        F.row_number().over(w).cast("int").alias("version"),
        "length",
        "content_md5",
        F.coalesce(F.lag("content_md5").over(w) != F.col("content_md5"), F.lit(False)).alias("changed"),
        (F.col("modification_time") == F.max("modification_time").over(Window.partitionBy("path"))).alias("is_latest"),
    )


def image_version_history(spark: SparkSession, root: str, history: str | None = None) -> DataFrame:
    """Version history of every image path, appended to a history table.

    Uploads already in the table are not appended again, so rerunning over the
    same listing leaves the table unchanged; version numbers and flags are
    recomputed from the whole history when read.
    """
    table = history or new_run_dir(spark, "image-history")
    fresh = distinct_versions(_images(spark, root).select("path", "modification_time", "length", F.md5("content").alias("content_md5")))
    # A history that was never written whole has no marker; any other fault of the store is raised.
    begun = is_file(spark, f"{table.rstrip('/')}/_SUCCESS")
    existing = spark.read.parquet(table) if begun else None
    new_rows = fresh if existing is None else fresh.join(existing.select("path", "modification_time"), ["path", "modification_time"], "left_anti")
    new_rows.write.mode("append").parquet(table)
    stored = spark.read.parquet(table)
    w = Window.partitionBy("path").orderBy("modification_time")
    return stored.select(
        "path",
        "modification_time",
        F.row_number().over(w).cast("int").alias("version"),
        "length",
        "content_md5",
        F.coalesce(F.lag("content_md5").over(w) != F.col("content_md5"), F.lit(False)).alias("changed"),
        (F.col("modification_time") == F.max("modification_time").over(Window.partitionBy("path"))).alias("is_latest"),
    )


def catalog_rows(files: DataFrame) -> DataFrame:
    """Per path: the latest version's fields and the number of distinct upload times."""
    narrow = files.select("path", "rel_path", "length", "modification_time", F.md5("content").alias("content_md5"))
    return narrow.groupBy("path").agg(
        F.max_by(F.struct("rel_path", "length", "modification_time", "content_md5"), "modification_time").alias("_v"),
        F.count_distinct("modification_time").alias("versions"),
    ).select("path", "_v.rel_path", "_v.length", "_v.modification_time", "_v.content_md5", "versions")


def merge_catalog(existing: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Merge catalog rows keyed by path: the later version wins, version counts add up per upload time.

    Both inputs carry per-path upload times (``times``), so merging the same
    rows again, or in another order or batching, gives the same catalog.
    """
    rows = updates if existing is None else existing.unionByName(updates)
    return rows.groupBy("path").agg(
        F.max_by(F.struct("rel_path", "length", "modification_time", "content_md5"), "modification_time").alias("_v"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("times")))).alias("times"),
    ).select("path", "_v.rel_path", "_v.length", "_v.modification_time", "_v.content_md5", "times")


def catalog_updates(files: DataFrame) -> DataFrame:
    narrow = files.select("path", "rel_path", "length", "modification_time", F.md5("content").alias("content_md5"))
    return narrow.groupBy("path").agg(
        F.max_by(F.struct("rel_path", "length", "modification_time", "content_md5"), "modification_time").alias("_v"),
        F.array_sort(F.collect_set("modification_time")).alias("times"),
    ).select("path", "_v.rel_path", "_v.length", "_v.modification_time", "_v.content_md5", "times")


def upsert_image_catalog(spark: SparkSession, root: str, catalog: str | None = None) -> DataFrame:
    """Upsert the listing into a persistent catalog keyed by path, one current row each.

    Each run writes a new catalog version under ``catalog`` and never rewrites
    the one it reads, so a failed run leaves the previous version intact.
    """
    base = catalog or new_run_dir(spark, "image-catalog")
    current = _latest_catalog_version(spark, base)
    existing = spark.read.parquet(current) if current else None
    merged = merge_catalog(existing, catalog_updates(_images(spark, root)))
    version = 0 if current is None else int(current.rsplit("=", 1)[1]) + 1
    out = write_table(merged.repartition(F.col("path")), f"{base}/version={version}")
    return out.select("path", "rel_path", "length", "modification_time", "content_md5", F.size("times").cast("bigint").alias("versions"))


def _latest_catalog_version(spark: SparkSession, base: str) -> str | None:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(base)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return None
    versions = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if name.startswith("version=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            versions.append(int(name.split("=", 1)[1]))
    return f"{base}/version={max(versions)}" if versions else None


def duplicate_images(spark: SparkSession, root: str) -> DataFrame:
    """Contents stored under two or more current paths."""
    files = _images(spark, root).select("path", "rel_path", "length", "modification_time", F.md5("content").alias("content_md5"))
    cur = current_files(files, ["rel_path", "length", "content_md5"]).filter(F.col("length") > 0)
    return (
        cur.groupBy("content_md5")
        .agg(F.array_sort(F.collect_list("rel_path")).alias("rel_paths"), F.max("length").alias("length"))
        .withColumn("n_paths", F.size("rel_paths"))
        .filter(F.col("n_paths") >= 2)
        .select("content_md5", "rel_paths", "n_paths", "length")
    )


def approx_distinct_images(spark: SparkSession, root: str, rsd: float = 0.005) -> DataFrame:
    """Estimated number of distinct contents among current, non-empty files."""
    files = _images(spark, root).select("path", "length", "modification_time", F.md5("content").alias("content_md5"))
    cur = current_files(files, ["length", "content_md5"]).filter(F.col("length") > 0)
    return cur.agg(F.approx_count_distinct("content_md5", rsd).cast("double").alias("distinct_contents"))


def approx_image_size_quantiles(spark: SparkSession, root: str, accuracy: int = 100000) -> DataFrame:
    """Per kind: file count and approximate 50th, 90th and 99th percentile sizes."""
    cur = with_kind(current_files(_images(spark, root), ["rel_path", "length"]))
    q = F.percentile_approx("length", [0.5, 0.9, 0.99], accuracy)
    return cur.groupBy("kind").agg(F.count(F.lit(1)).alias("files"), q.alias("_q")).select(
        "kind", "files", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


# ---------------------------------------------------------------------------
# Probes


def probed_files(files: DataFrame) -> DataFrame:
    """Current files with header probes computed before deduplication (no content shuffle)."""
    kinds = files.withColumn("kind", P.file_kind("rel_path"))
    probed = kinds.select(
        "path",
        "rel_path",
        "length",
        "modification_time",
        "kind",
        F.when(F.col("kind") == "jpeg", I.probe_jpeg(F.when(F.col("kind") == "jpeg", F.col("content")))).alias("jpeg"),
        F.when(F.col("kind") == "hdr", I.probe_hdr(F.when(F.col("kind") == "hdr", F.col("content")))).alias("hdr"),
    )
    return tables.latest_versions(probed)


def probe_jpeg_headers(spark: SparkSession, root: str) -> DataFrame:
    """Frame-header fields of every current JPEG-named file."""
    cur = probed_files(_images(spark, root).filter(P.is_jpeg_name("rel_path")))
    j = F.col("jpeg")
    ok = j.getField("readable")
    return cur.select(
        "rel_path",
        ok.alias("readable"),
        F.when(ok, j.getField("width")).alias("width"),
        F.when(ok, j.getField("height")).alias("height"),
        F.when(ok, j.getField("components")).alias("components"),
        F.when(ok, j.getField("progressive")).alias("progressive"),
    )


def probe_hdr_headers(spark: SparkSession, root: str) -> DataFrame:
    """Resolution, exposure and format of every current HDR-named file."""
    cur = probed_files(_images(spark, root).filter(P.is_hdr_name("rel_path")))
    h = F.col("hdr")
    return cur.select(
        "rel_path",
        h.getField("readable").alias("readable"),
        h.getField("width").alias("width"),
        h.getField("height").alias("height"),
        h.getField("format").alias("format"),
        h.getField("exposure").alias("exposure"),
    )


def image_size_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per site and kind: files, bytes, largest file and readable images."""
    cur = probed_files(_images(spark, root)).withColumn("site", P.first_segment("rel_path"))
    readable = F.coalesce(F.col("jpeg").getField("readable"), F.col("hdr").getField("readable"))
    return cur.groupBy("site", "kind").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("length").cast("bigint").alias("total_bytes"),
        F.max("length").alias("max_length"),
        F.when(F.first("kind") == "other", F.lit(None)).otherwise(F.count(F.when(readable, 1))).cast("bigint").alias("readable"),
    )


def image_resolution_counts(spark: SparkSession, root: str) -> DataFrame:
    """Readable JPEGs per resolution, with greyscale counts and contributing sites."""
    cur = probed_files(_images(spark, root).filter(P.is_jpeg_name("rel_path")))
    ok = cur.filter(F.col("jpeg").getField("readable"))
    return ok.groupBy(F.col("jpeg").getField("width").alias("width"), F.col("jpeg").getField("height").alias("height")).agg(
        F.count(F.lit(1)).alias("images"),
        F.count(F.when(F.col("jpeg").getField("components") == 1, 1)).alias("greyscale"),
        F.countDistinct(P.first_segment("rel_path")).alias("sites"),
    )


# ---------------------------------------------------------------------------
# Job inputs by name


def classify_files_by_job(spark: SparkSession, root: str) -> DataFrame:
    """For every listed file of the three tables, which job would take it by name."""
    prepare(spark)
    parts = []
    for name in (tables.IMAGE_FILES, tables.SHARD_FILES, tables.CLASS_TREE):
        df = tables.read_table(spark, root, name).select("path", "rel_path").dropDuplicates(["path"])
        parts.append(df.withColumn("source_table", F.lit(name)))
    files = parts[0].unionByName(parts[1]).unionByName(parts[2])
    ext = P.extension("rel_path")
    record = ext.isin(".tfrecord", "")
    return files.select(
        "source_table",
        "path",
        (ext == ".hdr").alias("hdr_input"),
        (ext.isin(".jpg", ".jpeg") & ~F.col("path").contains("_empty_")).alias("jpeg_input"),
        record.alias("record_input"),
        ((F.col("source_table") == tables.CLASS_TREE) & record & P.class_tree_label("rel_path").isNotNull()).alias("pool_entry"),
    )


def plan_hdr_conversion(spark: SparkSession, root: str, output: str = "/mnt/out/jpeg") -> DataFrame:
    """Dry run: source and destination of every current HDR-named file."""
    cur = current_files(_images(spark, root).filter(P.is_hdr_name("rel_path")), ["rel_path", "length"])
    return cur.select("path", F.concat(F.lit(output.rstrip("/") + "/"), P.replace_extension("rel_path", ".jpeg")).alias("dest_path"), "length")


def duplicate_destinations(spark: SparkSession, root: str) -> DataFrame:
    """Destinations that two or more HDR files would be converted to."""
    hdrs = _images(spark, root).filter(P.is_hdr_name("rel_path")).select("path", "rel_path").dropDuplicates(["path"])
    return (
        hdrs.groupBy(P.replace_extension("rel_path", ".jpeg").alias("dest_rel_path"))
        .agg(F.array_sort(F.collect_set("rel_path")).alias("sources"))
        .withColumn("n_sources", F.size("sources"))
        .filter(F.col("n_sources") >= 2)
    )


# ---------------------------------------------------------------------------
# Backgrounds


def background_candidates(files: DataFrame, remap: tuple[str, str] = DEFAULT_REMAP, exclude: str = "_empty_") -> DataFrame:
    """Current JPEG candidates with the background path their path rewrites to, and whether it exists.

    The lookup side is every current file, before the exclusion filter, since
    the default exclusion removes exactly the background files.
    """
    pre, post = remap
    if not pre:
        raise ValueError("background remap pattern must not be empty")
    cur = current_files(files, ["rel_path", "length"])
    cands = cur.filter(P.is_jpeg_name("rel_path") & path_filter("path", "", exclude)).withColumn("self_background", ~F.col("path").contains(pre))
    return attach_background(cands, cur, remap).withColumn("found", F.col("bg_rel_path").isNotNull())


def match_backgrounds(spark: SparkSession, root: str) -> DataFrame:
    """Every foreground candidate's background path and whether a current file is there."""
    return background_candidates(_images(spark, root)).select("rel_path", "bg_path", "found", "self_background")


def orphan_backgrounds(spark: SparkSession, root: str) -> DataFrame:
    """Background images that no candidate's path rewrites to."""
    files = _images(spark, root)
    cur = current_files(files, ["rel_path", "length"])
    bgs = cur.filter(F.col("path").contains("_empty_rgb") & P.is_jpeg_name("rel_path"))
    targets = background_candidates(files).select(F.col("bg_path").alias("path")).distinct()
    return bgs.join(targets, "path", "left_anti").select("rel_path", "length", "modification_time")


def background_coverage_by_site(spark: SparkSession, root: str) -> DataFrame:
    """Per site: candidates with a background, using their own, or lacking one."""
    c = background_candidates(_images(spark, root)).withColumn("site", P.first_segment("rel_path"))
    return c.groupBy("site").agg(
        F.count(F.lit(1)).alias("candidates"),
        F.count(F.when(~F.col("self_background") & F.col("found"), 1)).alias("with_background"),
        F.count(F.when(F.col("self_background"), 1)).alias("self_background"),
        F.count(F.when(~F.col("self_background") & ~F.col("found"), 1)).alias("missing"),
    )


# ---------------------------------------------------------------------------
# Packing


def pack_candidates(files: DataFrame, include: str = "", exclude: str = "_empty_", *derived: Column) -> DataFrame:
    """Current JPEG-named files passing the path filters, with their probed header and other ``derived`` values."""
    named = files.filter(P.is_jpeg_name("rel_path") & path_filter("path", include, exclude))
    probed = named.select("path", "rel_path", "modification_time", I.probe_jpeg(F.col("content")).alias("jpeg"), *derived)
    return tables.latest_versions(probed)


def pack_job(
    spark: SparkSession,
    files: DataFrame,
    output: str,
    prefix: str = "",
    include: str = "",
    exclude: str = "_empty_",
    label: int = DEFAULT_LABEL,
    include_background: bool = False,
    remap: tuple[str, str] = DEFAULT_REMAP,
    background_label: int = DEFAULT_BACKGROUND_LABEL,
    shard_size: int | None = 1,
    features: list[str] | None = None,
    resume: bool = False,
) -> DataFrame:
    """Pack readable foreground JPEGs into labelled Example shards with sidecars.

    Candidates are numbered in ``rel_path`` order over narrow rows; contents
    (and background contents) are joined back only for writing.  Rejected
    candidates are reported under ``output/_rejects``.  Without a
    ``shard_size``, each task slot of the cluster gets one shard.  With ``resume``, a
    stopped run on the same output goes on with the shards that it had not
    published.
    """
    prepare(spark)
    if shard_size is not None and shard_size < 1:
        raise ValueError("shard_size must be at least 1")
    if prefix.startswith(("_", ".")):
        raise ValueError("shard prefix must not start with '_' or '.'")

    def plan() -> DataFrame:
        cands = pack_candidates(files, include, exclude).checkpoint()
        packable = F.coalesce(F.col("jpeg").getField("packable"), F.lit(False))
        rejects = cands.filter(~packable).select("rel_path", F.lit("not_jpeg").alias("reason"))
        write_table(rejects, output.rstrip("/") + "/_rejects", mode="overwrite")
        accepted = cands.filter(packable).select("path", "rel_path", "modification_time", "jpeg.width", "jpeg.height")
        if include_background:
            accepted = attach_background(accepted, current_files(files, ["rel_path"]), remap)
        else:
            accepted = accepted.selectExpr("*", "string(null) AS bg_path", "string(null) AS bg_rel_path", "timestamp(null) AS bg_time")
        per_shard = shard_size or max(1, -(-accepted.count() // spark.sparkContext.defaultParallelism))
        return assign_shards(accepted, ["rel_path"], per_shard, prefix, ".tfrecord")

    run_id, layout = kept_layout(spark, output, resume, plan)
    placed = unpublished(layout, output, "shard", run_id) if resume else layout
    # Only the versions that are packed, as images or as backgrounds, are
    # shuffled.  Both lookups join them on the same keys, so one exchange serves both.
    backgrounds = placed.select(F.col("bg_path").alias("path"), F.col("bg_time").alias("modification_time"))
    used = placed.select("path", "modification_time").union(backgrounds).distinct()
    contents = wanted_rows(files.select("path", "modification_time", "content"), used, ["path", "modification_time"])
    contents = distinct_versions(contents)
    fg, bg = contents.alias("fg"), contents.alias("bg")
    rows = placed.alias("p").join(
        fg, (F.col("p.path") == F.col("fg.path")) & (F.col("p.modification_time") == F.col("fg.modification_time")), "inner"
    ).select("p.*", F.col("fg.content").alias("content"))
    if include_background:
        rows = rows.alias("r").join(
            bg, (F.col("r.bg_path") == F.col("bg.path")) & (F.col("r.bg_time") == F.col("bg.modification_time")), "left"
        ).select("r.*", F.col("bg.content").alias("bg_content"))
    else:
        rows = rows.withColumn("bg_content", F.lit(None).cast("binary"))
    rows = I.image_examples(rows, label)
    rows = I.with_constant_features(rows, features)
    rows = I.with_background_features(rows, "bg_path", "bg_content", background_label)
    rows = rows.withColumn("record", I.encode_examples(F.col("features")))
    publish_shards(rows, output, "shard", "slot", "record", source_col="path", run_id=run_id, single_record=shard_size == 1, resumed=layout if resume else None)
    return layout.select(
        "rel_path",
        "width",
        "height",
        F.lit(label).cast("bigint").alias("label"),
        "bg_rel_path",
        F.when(F.col("bg_rel_path").isNotNull(), F.lit(background_label)).cast("bigint").alias("bg_label"),
        "shard",
        "slot",
    )


def pack_images(spark: SparkSession, root: str) -> DataFrame:
    """Pack the image tree with the job's defaults: one record per shard."""
    files = _images(spark, root)
    out = pack_job(spark, files, new_run_dir(spark, "pack-images"))
    return out.select("rel_path", "width", "height", "label", "shard", "slot")


def pack_images_with_backgrounds(spark: SparkSession, root: str) -> DataFrame:
    """Pack foregrounds with their backgrounds into shards 'train%05d.tfrecord' of 64."""
    files = _images(spark, root)
    return pack_job(spark, files, new_run_dir(spark, "pack-backgrounds"), prefix="train", shard_size=64, include_background=True)


BUILD_CONSTANTS = ["source=rig-4", "split=train", "image/class/label=7", "note", "split=val"]


def build_examples(spark: SparkSession, root: str, items: list[str] | None = None) -> DataFrame:
    """Feature maps of packable images with constant features, one row per feature."""
    cands = pack_candidates(_images(spark, root)).filter(F.col("jpeg").getField("packable"))
    cands = cands.select("path", "rel_path", "modification_time", F.col("jpeg").getField("width").alias("width"), F.col("jpeg").getField("height").alias("height"))
    contents = distinct_versions(_images(spark, root).select("path", "modification_time", "content"))
    rows = cands.join(contents, ["path", "modification_time"], "inner")
    rows = I.with_constant_features(I.image_examples(rows, DEFAULT_LABEL), BUILD_CONSTANTS if items is None else items)
    feats = rows.select("rel_path", F.explode("features").alias("feature_key", "f"))
    f = F.col("f")
    first_bytes = F.get(f.getField("bytes_list"), 0)
    kind = F.when(f.getField("bytes_list").isNotNull(), F.lit("bytes")).when(f.getField("int64_list").isNotNull(), F.lit("int64")).when(
        f.getField("float_list").isNotNull(), F.lit("float")
    )
    value = (
        F.when(F.col("feature_key") == "image/encoded", F.md5(first_bytes))
        .when(kind == "bytes", first_bytes.cast("string"))
        .when(kind == "int64", F.get(f.getField("int64_list"), 0).cast("string"))
        .otherwise(F.get(f.getField("float_list"), 0).cast("string"))
    )
    return feats.select("rel_path", "feature_key", kind.alias("kind"), value.alias("value_text"))


# ---------------------------------------------------------------------------
# HDR conversion


def convert_job(
    spark: SparkSession,
    files: DataFrame,
    output: str,
    exposure: float = 0.0,
    gamma: float | None = None,
    resize: float | None = None,
    quality: int = 92,
    skip_existing: bool = False,
) -> DataFrame:
    """Convert current HDR captures to JPEGs at mirrored paths under ``output``.

    Readable files whose destinations collide are all rejected; rejects are
    reported under ``output/_rejects``.  Returns rel_path, dest_rel_path,
    status, width and height (of the written JPEG) per HDR file.  A used output
    folder is refused unless existing files are to be skipped.
    """
    prepare(spark)
    if not skip_existing:
        refuse_used(spark, output, "_rejects")
    hdrs = files.filter(P.is_hdr_name("rel_path")).select("path", "rel_path", "modification_time", "content")
    current = tables.latest_versions(hdrs.select("path", "modification_time")).checkpoint()
    cur = wanted_rows(hdrs, current, ["path", "modification_time"])
    # Current versions are decoded where they are read: a null JPEG means unreadable.
    # Only the converted bytes are kept, never the source captures.  A file that is
    # listed twice gives the same JPEG twice, under one name.
    converted = I.convert_hdr(I.mirror_paths(cur, output), "content", exposure=exposure, gamma=gamma, resize=resize, quality=quality)
    work = new_run_dir(spark, "convert")
    converted = converted.select("path", "rel_path", "dest_rel_path", "jpeg", "width", "height").persist(StorageLevel.MEMORY_AND_DISK)
    outcome = tables.once_per_path(converted.select("path", "rel_path", "dest_rel_path", "width", "height", F.col("jpeg").isNotNull().alias("readable")))
    users = outcome.filter("readable").groupBy("dest_rel_path").agg(F.count(F.lit(1)).alias("_users"))
    outcome = outcome.join(users, "dest_rel_path", "left").withColumn(
        "status",
        F.when(~F.col("readable"), F.lit("unreadable")).when(F.col("_users") > 1, F.lit("duplicate_destination")).otherwise(F.lit("converted")),
    ).checkpoint()
    jpegs = wanted_rows(converted.select("path", "dest_rel_path", "jpeg"), outcome.filter(F.col("status") == "converted"), ["path"])
    publish_files(jpegs, output, "dest_rel_path", "jpeg", skip_existing=skip_existing)
    report = outcome.select(
        "rel_path",
        "dest_rel_path",
        "status",
        F.when(F.col("status") == "converted", F.col("width")).alias("width"),
        F.when(F.col("status") == "converted", F.col("height")).alias("height"),
    )
    report = write_table(report, work + "/report")
    write_table(report.filter(F.col("status") != "converted"), output.rstrip("/") + "/_rejects", mode="overwrite")
    converted.unpersist()
    return report


def hdr_to_jpeg(spark: SparkSession, root: str) -> DataFrame:
    """Convert every current HDR capture to a JPEG with default settings."""
    return convert_job(spark, _images(spark, root), new_run_dir(spark, "hdr-to-jpeg"))


def hdr_to_jpeg_with_options(spark: SparkSession, root: str) -> DataFrame:
    """Convert HDR captures at half size, one stop brighter, gamma 2.2 and quality 85."""
    return convert_job(spark, _images(spark, root), new_run_dir(spark, "hdr-to-jpeg-options"), exposure=1.0, gamma=2.2, resize=0.5, quality=85)


def convert_and_pack(spark: SparkSession, root: str) -> DataFrame:
    """Convert HDR captures, then pack the converted tree with the packing defaults."""
    out = new_run_dir(spark, "convert-and-pack")
    converted = convert_job(spark, _images(spark, root), out + "/jpeg")
    done = converted.filter(F.col("status") == "converted").select("rel_path", "dest_rel_path")
    packed = pack_job(spark, tables.read_files(done, out + "/jpeg", "dest_rel_path"), out + "/shards")
    return done.join(packed.withColumnRenamed("rel_path", "dest_rel_path"), "dest_rel_path", "inner").select(
        "rel_path", "dest_rel_path", "width", "height", "label", "shard", "slot"
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the results of the listing queries above, over
# the tables registered as views under their names.

CURRENT_IMAGE_FILES = """
    SELECT path,
           arg_max(rel_path, modification_time) AS rel_path,
           arg_max(length, modification_time) AS length,
           arg_max(md5(content), modification_time) AS content_md5,
           max(modification_time) AS modification_time,
           count(DISTINCT modification_time) AS versions
    FROM image_files GROUP BY path
"""

EXTENSION_OF_REL_PATH = "translate(regexp_extract(rel_path, '(\\.[^/.]*)$', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

CURRENT_FILES_WITH_KIND_SQL = f"""
WITH cur AS ({CURRENT_IMAGE_FILES})
SELECT path, rel_path, {EXTENSION_OF_REL_PATH} AS extension,
       CASE WHEN {EXTENSION_OF_REL_PATH} = '.hdr' THEN 'hdr'
            WHEN {EXTENSION_OF_REL_PATH} IN ('.jpg', '.jpeg') THEN 'jpeg' ELSE 'other' END AS kind,
       length, modification_time, CAST(len(string_split(rel_path, '/')) AS INTEGER) AS depth
FROM cur
"""

CATALOG_AS_OF_SQL = """
SELECT path,
       arg_max(rel_path, modification_time) AS rel_path,
       arg_max(length, modification_time) AS length,
       max(modification_time) AS modification_time,
       arg_max(md5(content), modification_time) AS content_md5
FROM image_files WHERE modification_time <= TIMESTAMPTZ '2026-05-01 00:00:00+00'
GROUP BY path
"""

UPLOADS_SINCE_WATERMARK_SQL = """
WITH v AS (SELECT DISTINCT path, modification_time, rel_path, length FROM image_files),
     before AS (SELECT DISTINCT path FROM image_files WHERE modification_time <= TIMESTAMPTZ '2026-06-01 00:00:00+00')
SELECT v.path, v.modification_time, v.rel_path, v.length, b.path IS NULL AS is_new
FROM v LEFT JOIN before b ON v.path = b.path
WHERE v.modification_time > TIMESTAMPTZ '2026-06-01 00:00:00+00'
"""

VERSION_HISTORY_SQL = """
WITH v AS (SELECT DISTINCT path, modification_time, length, md5(content) AS content_md5 FROM image_files)
SELECT path, modification_time,
       CAST(row_number() OVER (PARTITION BY path ORDER BY modification_time) AS INTEGER) AS version,
       length, content_md5,
       coalesce(lag(content_md5) OVER (PARTITION BY path ORDER BY modification_time) <> content_md5, false) AS changed,
       modification_time = max(modification_time) OVER (PARTITION BY path) AS is_latest
FROM v
"""

CURRENT_CATALOG_SQL = f"""
SELECT path, rel_path, length, modification_time, content_md5, versions FROM ({CURRENT_IMAGE_FILES})
"""

DUPLICATE_CONTENTS_SQL = f"""
SELECT content_md5, list_sort(list(rel_path)) AS rel_paths, CAST(count(*) AS INTEGER) AS n_paths, max(length) AS length
FROM ({CURRENT_IMAGE_FILES}) WHERE length > 0
GROUP BY content_md5 HAVING count(*) >= 2
"""

DISTINCT_CONTENTS_SQL = f"""
SELECT CAST(count(DISTINCT content_md5) AS DOUBLE) AS distinct_contents FROM ({CURRENT_IMAGE_FILES}) WHERE length > 0
"""

SIZE_QUANTILES_SQL = f"""
WITH k AS (SELECT kind, length FROM ({CURRENT_FILES_WITH_KIND_SQL})),
     r AS (SELECT kind, length, row_number() OVER (PARTITION BY kind ORDER BY length) AS rk, count(*) OVER (PARTITION BY kind) AS n FROM k)
SELECT kind, max(n) AS files,
       max(CASE WHEN rk = greatest(1, ceil(0.5 * n)) THEN length END) AS p50,
       max(CASE WHEN rk = greatest(1, ceil(0.9 * n)) THEN length END) AS p90,
       max(CASE WHEN rk = greatest(1, ceil(0.99 * n)) THEN length END) AS p99
FROM r GROUP BY kind
"""

CLASS_DIR_LABEL = "TRY_CAST(nullif(regexp_extract(split_part(rel_path, '/', 1), '^(?:class_)?([+-]?[0-9]+)$', 1), '') AS INTEGER)"

FILES_BY_JOB_INPUT_SQL = f"""
WITH files AS (
    SELECT DISTINCT 'image_files' AS source_table, path, rel_path FROM image_files
    UNION ALL SELECT DISTINCT 'shard_files', path, rel_path FROM shard_files
    UNION ALL SELECT DISTINCT 'class_tree', path, rel_path FROM class_tree),
e AS (SELECT *, {EXTENSION_OF_REL_PATH} AS ext FROM files)
SELECT source_table, path,
       ext = '.hdr' AS hdr_input,
       ext IN ('.jpg', '.jpeg') AND NOT contains(path, '_empty_') AS jpeg_input,
       ext IN ('.tfrecord', '') AS record_input,
       source_table = 'class_tree' AND ext IN ('.tfrecord', '') AND len(string_split(rel_path, '/')) = 2
           AND {CLASS_DIR_LABEL} IS NOT NULL AS pool_entry
FROM e
"""

HDR_DESTINATIONS_SQL = f"""
SELECT path, '/mnt/out/jpeg/' || regexp_replace(rel_path, '\\.[^/.]*$', '.jpeg') AS dest_path, length
FROM ({CURRENT_IMAGE_FILES}) WHERE {EXTENSION_OF_REL_PATH} = '.hdr'
"""

COLLIDING_DESTINATIONS_SQL = f"""
WITH h AS (SELECT DISTINCT rel_path FROM image_files WHERE {EXTENSION_OF_REL_PATH} = '.hdr')
SELECT regexp_replace(rel_path, '\\.[^/.]*$', '.jpeg') AS dest_rel_path,
       list_sort(list(rel_path)) AS sources, CAST(count(*) AS INTEGER) AS n_sources
FROM h GROUP BY 1 HAVING count(*) >= 2
"""

BACKGROUND_CANDIDATES = f"""
    SELECT c.rel_path, replace(c.path, '_rgb', '_empty_rgb') AS bg_path,
           b.path IS NOT NULL AS found, NOT contains(c.path, '_rgb') AS self_background
    FROM ({CURRENT_IMAGE_FILES}) c
    LEFT JOIN ({CURRENT_IMAGE_FILES}) b ON b.path = replace(c.path, '_rgb', '_empty_rgb')
    WHERE {EXTENSION_OF_REL_PATH.replace('rel_path', 'c.rel_path')} IN ('.jpg', '.jpeg') AND NOT contains(c.path, '_empty_')
"""

BACKGROUND_MATCHES_SQL = f"SELECT rel_path, bg_path, found, self_background FROM ({BACKGROUND_CANDIDATES})"

ORPHAN_BACKGROUNDS_SQL = f"""
SELECT rel_path, length, modification_time FROM ({CURRENT_IMAGE_FILES}) b
WHERE contains(path, '_empty_rgb') AND {EXTENSION_OF_REL_PATH} IN ('.jpg', '.jpeg')
  AND path NOT IN (SELECT bg_path FROM ({BACKGROUND_CANDIDATES}))
"""

BACKGROUND_COVERAGE_SQL = f"""
SELECT split_part(rel_path, '/', 1) AS site, count(*) AS candidates,
       count(*) FILTER (WHERE NOT self_background AND found) AS with_background,
       count(*) FILTER (WHERE self_background) AS self_background,
       count(*) FILTER (WHERE NOT self_background AND NOT found) AS missing
FROM ({BACKGROUND_CANDIDATES}) GROUP BY 1
"""
