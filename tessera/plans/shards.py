"""Jobs over folders of packed TFRecord shards and their text sidecars.

Shards are files whose last extension is .tfrecord in any case, or none.
Their records are read frame by frame (stopping a file at its first damaged
frame), parsed as tf.Example, and labelled from the first int64 value of
'image/class/label'.  Splitting writes each labelled record alone into a
class tree; resharding and rebalancing write new shards with sidecars.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import paths as P
from tessera.operators.filters import class_filter
from tessera.operators.joins import fetch_records, wanted_rows
from tessera.operators.labels import with_class_label
from tessera.operators.ranking import broadcast_if_small, global_positions
from tessera.operators.sampling import balance_classes, interleave_classes
from tessera.operators.sharding import index_within_class, with_shard_names
from tessera.session import new_run_dir, prepare
from tessera.sinks.files import class_tree_file, kept_layout, publish_files, publish_shards, unpublished, write_table
from tessera.sources import records as R
from tessera.sources import tables

LABEL_KEY = "image/class/label"
FILENAME_KEY = "image/filename"
SIDECAR_SUFFIX = ".metadata"


# ---------------------------------------------------------------------------
# Building blocks


def _feature(key: str):
    return F.try_element_at(F.col("features"), F.lit(key))


def _first_text(key: str):
    """First bytes value of a feature as UTF-8 text, null if absent or not valid UTF-8."""
    raw = F.get(_feature(key).getField("bytes_list"), 0)
    text = raw.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def _first_int(key: str):
    return F.get(_feature(key).getField("int64_list"), 0)


def shard_listing(files: DataFrame) -> DataFrame:
    """Record-named files of a shard listing."""
    return files.filter(P.is_record_name("rel_path"))


def shard_records(files: DataFrame, keep: tuple[str, ...] = ("path", "rel_path")) -> DataFrame:
    """Every intact record of every shard, a path once: keep columns, record_idx, record."""
    recs = R.read_records(shard_listing(files), list(keep))
    return recs.dropDuplicates(["path", "record_idx"]) if "path" in keep else recs


def decoded_records(files: DataFrame, keep: list[str], keys: list[str] | None = None) -> DataFrame:
    """Records of a shard listing as feature maps.

    A path listed twice gives its records twice: callers drop the repeats once
    they have reduced the records to narrow rows, so no file bytes are shuffled.
    """
    return R.decode_examples(R.read_records(shard_listing(files), keep), [*keep, "record_idx"], keys=keys)


def labelled_records(records: DataFrame) -> DataFrame:
    """Decode records and add parse status, label and extra label count (features and bytes kept)."""
    return with_class_label(_decode_keep_record(records))


def _decode_keep_record(records: DataFrame) -> DataFrame:
    """Decode the label and filename features while keeping the record bytes alongside."""
    keep = [c for c in records.columns if c != "record"] + ["_record"]
    decoded = R.decode_examples(records.withColumn("_record", F.col("record")), keep, keys=[LABEL_KEY, FILENAME_KEY])
    return decoded.withColumnRenamed("_record", "record")


def kept_records(files: DataFrame, classes: str = "") -> DataFrame:
    """Records a split keeps: parsed, labelled, and in the class filter."""
    recs = labelled_records(shard_records(files, ("path", "rel_path", "modification_time")))
    return recs.filter((F.col("status") == "ok") & class_filter("label", classes))


def split_job(spark: SparkSession, files: DataFrame, output: str, classes: str = "", resume: bool = False,
              existing: DataFrame | None = None) -> DataFrame:
    """Split shards into a class tree ``class_%05d/%05d.tfrecord``, one record per file.

    With ``existing``, the listing of a class tree that already holds files, each
    class goes on behind its highest file number, so nothing is overwritten.

    Records are labelled and numbered as narrow rows, by a salted two-level
    rank, so a label holding a third of all records is numbered by many tasks.
    Their bytes are read again only to be written.  Unreadable files and dropped
    records are reported under ``output/_rejects``.  With ``resume``, a stopped
    run on the same output goes on: published files are neither read nor
    written again.
    """
    prepare(spark)

    def plan() -> DataFrame:
        found = record_outcomes(files).checkpoint()
        dropped = F.when(F.col("stop").isNotNull(), F.col("stop")).when(F.col("status") == "unparsable", "unparsable").when(
            F.col("status") != "ok", "unlabelled"
        ).when(~class_filter("label", classes), "class_filtered")
        found = found.withColumn("reason", dropped)
        rejects = found.filter(F.col("reason").isNotNull()).select("rel_path", "record_idx", "reason")
        write_table(rejects, output.rstrip("/") + "/_rejects", mode="overwrite")
        kept = found.filter(F.col("reason").isNull()).select("path", "rel_path", "record_idx", "label", "record_md5")
        numbered = index_within_class(kept, "label", ("path", "record_idx"), "file_index")
        numbered = numbered.withColumn("class_dir", P.class_dir_name("label"))
        if existing is not None:
            next_index = F.col("file_index") + F.coalesce(F.col("last") + 1, F.lit(0))
            numbered = numbered.join(last_file_numbers(existing), "class_dir", "left").withColumn("file_index", next_index).drop("last")
        return numbered.withColumn("file", class_tree_file())

    run_id, layout = kept_layout(spark, output, resume, plan)
    places = layout.select("path", "record_idx", "file")
    wanted = unpublished(places, output, "file", run_id) if resume else places
    sources = wanted_rows(shard_listing(files), wanted, ["path"])
    # A path listed twice gives the same file twice, with the same bytes.
    records = fetch_records(wanted, R.read_records(sources, ["path"]), ["path", "record_idx"])
    publish_files(records, output, "file", "record", framed=True, run_id=run_id, resumed=layout if resume else None)
    return layout.select("rel_path", "record_idx", "label", "class_dir", "file_index", "record_md5")


def last_file_numbers(tree: DataFrame) -> DataFrame:
    """Per class directory, the highest N among its files ``N.tfrecord``."""
    number = F.regexp_extract("rel_path", r"\A[^/]+/([0-9]{1,18})\.(?i:tfrecord)\z", 1)
    numbers = tree.select(P.first_segment("rel_path").alias("class_dir"), number.try_cast("bigint").alias("n"))
    return numbers.filter(F.col("n").isNotNull()).groupBy("class_dir").agg(F.max("n").alias("last"))


def record_outcomes(files: DataFrame) -> DataFrame:
    """Every record and reading stop of a shard listing, without bytes, a path once.

    Columns: path, rel_path, record_idx, ``stop`` (why reading ended there, else
    null), record_md5, status, label and extra_labels.
    """
    scanned = R.read_records_with_stops(shard_listing(files), ["path", "rel_path"]).withColumn("record_md5", F.md5("record"))
    decoded = R.decode_examples(scanned, ["path", "rel_path", "record_idx", "stop", "record_md5"], keys=[LABEL_KEY])
    return with_class_label(decoded).drop("features", "parsed").dropDuplicates(["path", "record_idx"])


# ---------------------------------------------------------------------------
# Queries over a folder of listing tables


def _shard_files(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return tables.read_table(spark, root, tables.SHARD_FILES)


def read_shard_records(spark: SparkSession, root: str) -> DataFrame:
    """Every intact frame of every shard-folder file, whatever its name."""
    recs = R.read_records(_shard_files(spark, root), ["path", "rel_path"])
    rows = recs.select(
        "path", "rel_path", "record_idx", F.length("record").cast("bigint").alias("record_length"), F.md5("record").alias("record_md5")
    )
    return rows.dropDuplicates(["path", "record_idx"]).drop("path")


def verify_shard_framing(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Classify each shard as ok, empty, truncated or bad_checksum; quarantine the damaged ones."""
    summary = R.frame_summary(shard_listing(_shard_files(spark, root)), ["path", "rel_path", "length"])
    summary = tables.once_per_path(summary).select("rel_path", "length", "records", "valid_bytes", "status")
    out = quarantine or new_run_dir(spark, "quarantine")
    summary = write_table(summary, out + "/framing")
    write_table(summary.filter(~F.col("status").isin("ok", "empty")), out + "/quarantined")
    return summary


def label_records(spark: SparkSession, root: str) -> DataFrame:
    """Every shard record with its label, or the reason it has none."""
    recs = record_outcomes(_shard_files(spark, root)).filter(F.col("stop").isNull())
    return recs.select("rel_path", "record_idx", "status", "label", "extra_labels")


def decode_example_features(spark: SparkSession, root: str) -> DataFrame:
    """One row per (record, feature): kind, value count and first values."""
    recs = decoded_records(_shard_files(spark, root), ["path", "rel_path"])
    feats = recs.filter(F.col("parsed")).select("path", "rel_path", "record_idx", F.explode("features").alias("feature_key", "f"))
    rows = feature_rows(feats).drop("f").dropDuplicates(["path", "record_idx", "feature_key"])
    return rows.select("rel_path", "record_idx", "feature_key", "kind", "value_count", "first_int", "first_float", "first_text")


def feature_rows(feats: DataFrame) -> DataFrame:
    """Kind, value count and first values of exploded (feature_key, f) pairs."""
    f = F.col("f")
    kind = (
        F.when(f.getField("bytes_list").isNotNull(), F.lit("bytes"))
        .when(f.getField("float_list").isNotNull(), F.lit("float"))
        .when(f.getField("int64_list").isNotNull(), F.lit("int64"))
    )
    count = F.coalesce(F.size(f.getField("bytes_list")), F.size(f.getField("float_list")), F.size(f.getField("int64_list")))
    first_bytes = F.get(f.getField("bytes_list"), 0)
    text = first_bytes.cast("string")
    return feats.select(
        "*",
        kind.alias("kind"),
        F.coalesce(count, F.lit(0)).cast("bigint").alias("value_count"),
        F.get(f.getField("int64_list"), 0).alias("first_int"),
        F.get(f.getField("float_list"), 0).cast("double").alias("first_float"),
        F.when(F.is_valid_utf8(text) & (F.octet_length(first_bytes) <= 200), text).alias("first_text"),
    )


def feature_key_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Every (feature key, kind) seen: records holding it, value count range, first sighting."""
    recs = decoded_records(_shard_files(spark, root), ["path", "modification_time"])
    feats = recs.filter(F.col("parsed")).select("path", "record_idx", "modification_time", F.explode("features").alias("feature_key", "f"))
    rows = feature_rows(feats).select("path", "record_idx", "modification_time", "feature_key", "kind", "value_count")
    return rows.dropDuplicates(["path", "record_idx", "feature_key"]).groupBy("feature_key", "kind").agg(
        F.count(F.lit(1)).alias("records"),
        F.min(F.coalesce("value_count", F.lit(0))).cast("bigint").alias("min_values"),
        F.max(F.coalesce("value_count", F.lit(0))).cast("bigint").alias("max_values"),
        F.min("modification_time").alias("first_seen"),
    )


def extract_image_records(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Flat table of the standard image features of every parsed record, written as Parquet."""
    standard = [FILENAME_KEY, "image/width", "image/height", LABEL_KEY, "image/format", "image/colorspace", "image/encoded", "image/bg_encoded"]
    recs = decoded_records(_shard_files(spark, root), ["path", "rel_path"], standard).filter(F.col("parsed"))
    encoded = F.get(_feature("image/encoded").getField("bytes_list"), 0)
    flat = recs.select(
        "path",
        "rel_path",
        "record_idx",
        _first_text(FILENAME_KEY).alias("filename"),
        _first_int("image/width").alias("width"),
        _first_int("image/height").alias("height"),
        _first_int(LABEL_KEY).alias("label"),
        _first_text("image/format").alias("format"),
        _first_text("image/colorspace").alias("colorspace"),
        F.octet_length(encoded).cast("bigint").alias("encoded_length"),
        F.md5(encoded).alias("encoded_md5"),
        F.coalesce(F.size(_feature("image/bg_encoded").getField("bytes_list")) > 0, F.lit(False)).alias("has_background"),
    )
    flat = flat.dropDuplicates(["path", "record_idx"]).drop("path")
    return write_table(flat, output or new_run_dir(spark, "image-records"))


def record_class_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Labelled records per class, shards holding the class, and its share of all."""
    ok = record_outcomes(_shard_files(spark, root)).filter(F.col("stop").isNull() & (F.col("status") == "ok"))
    per = ok.groupBy("label").agg(F.count(F.lit(1)).alias("records"), F.countDistinct("rel_path").alias("shards")).persist()
    total = per.agg(F.sum("records")).collect()[0][0] or 0
    return per.select("label", "records", "shards", (F.col("records") / F.lit(float(total) if total else None)).alias("share"))


def approx_distinct_sources_per_class(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Per class: exact record count and an estimate of distinct source filenames."""
    ok = with_class_label(decoded_records(_shard_files(spark, root), ["path"], [LABEL_KEY, FILENAME_KEY])).filter(F.col("status") == "ok")
    named = ok.select("path", "record_idx", "label", F.get(_feature(FILENAME_KEY).getField("bytes_list"), 0).alias("source"))
    return named.dropDuplicates(["path", "record_idx"]).groupBy("label").agg(
        F.count(F.lit(1)).alias("records"),
        F.approx_count_distinct(F.hex("source"), rsd).cast("double").alias("distinct_sources"),
    )


def split_by_class(spark: SparkSession, root: str) -> DataFrame:
    """Split all shards into a class tree of one-record files."""
    return split_job(spark, _shard_files(spark, root), new_run_dir(spark, "split-by-class"))


def append_to_class_tree(spark: SparkSession, root: str) -> DataFrame:
    """Split all shards into the class tree that is already there, numbering on from its files."""
    tree = tables.read_table(spark, root, tables.CLASS_TREE).select("rel_path")
    return split_job(spark, _shard_files(spark, root), new_run_dir(spark, "append-to-tree"), existing=tree)


def split_selected_classes(spark: SparkSession, root: str) -> DataFrame:
    """Split shards into a class tree keeping classes 0-99, 1002 and -42."""
    return split_job(spark, _shard_files(spark, root), new_run_dir(spark, "split-selected"), classes="0-99,1002,-42")


def reshard_records(spark: SparkSession, root: str, shard_size: int = 256, output: str | None = None) -> DataFrame:
    """Rewrite all readable records into shards 'part-%05d.tfrecord' of ``shard_size``, in input order."""
    out = output or new_run_dir(spark, "reshard")
    files = _shard_files(spark, root)
    found = R.read_records(shard_listing(files), ["path", "rel_path"]).withColumn("record_md5", F.md5("record")).drop("record")
    placed = global_positions(found.dropDuplicates(["path", "record_idx"]), ["rel_path", "path", "record_idx"])
    # A file's records stay together, so its first position places them all and
    # their bytes move once, to the task that writes their shard.
    starts = placed.groupBy("path").agg(F.min("pos").alias("start")).checkpoint()
    records = R.read_records(shard_listing(files), ["path"]).join(broadcast_if_small(starts), "path")
    records = with_shard_names(records.withColumn("pos", F.col("start") + F.col("record_idx")), shard_size, "part-", ".tfrecord")
    publish_shards(records, out, "shard", "slot", "record", source_col="path")
    return with_shard_names(placed, shard_size, "part-", ".tfrecord").select("rel_path", "record_idx", "shard", "slot", "record_md5")


def manifest_files(files: DataFrame) -> DataFrame:
    """Per shard of a listing: the first filename of its records in order ('' when none)."""
    decoded = decoded_records(files, ["path", "rel_path"], [FILENAME_KEY])
    name = F.coalesce(F.when(F.col("parsed"), _first_text(FILENAME_KEY)), F.lit(""))
    named = decoded.select("path", "rel_path", "record_idx", name.alias("name")).dropDuplicates(["path", "record_idx"])
    return named.groupBy("path", "rel_path").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("record_idx", "name"))), lambda s: s.getField("name")).alias("files")
    )


def sidecar_text(record_file: str, files: str) -> Column:
    """The text listing a shard's source files in record order."""
    return F.concat(
        F.lit("# Generated meta-data file\nWorker ID:     0\nRecord File:   "),
        F.col(record_file),
        F.lit("\nNum Files:     "),
        F.size(files).cast("string"),
        F.lit("\nFile List:\n"),
        F.array_join(files, "\n"),
        F.lit("\n"),
    )


def rebuild_manifests(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Regenerate every shard's sidecar text from the records it holds, and write it."""
    out = output or new_run_dir(spark, "manifests")
    per_shard = manifest_files(_shard_files(spark, root))
    rows = per_shard.select(
        "rel_path",
        P.sidecar_path("rel_path").alias("sidecar_rel_path"),
        F.size("files").cast("bigint").alias("num_files"),
        "files",
        sidecar_text("path", "files").alias("text"),
    )
    rows = write_table(rows, out + "/_manifests")
    publish_files(rows.withColumn("bytes", F.encode("text", "UTF-8")), out, "sidecar_rel_path", "bytes")
    return rows


def parsed_manifests(files: DataFrame) -> DataFrame:
    """Well-formed sidecars: one row per listed line with the header fields."""
    side = files.filter(F.col("rel_path").endswith(SIDECAR_SUFFIX)).select("path", "rel_path", F.col("content").cast("string").alias("text"))
    side = side.dropDuplicates(["path"])
    lines = F.split(F.col("text"), "\n", -1)
    head = side.select(
        "rel_path",
        lines.alias("lines"),
        F.regexp_extract(F.get(lines, 1), r"\AWorker ID:[ \t]+([+-]?[0-9]+)\z", 1).alias("_w"),
        F.regexp_extract(F.get(lines, 2), r"(?s)\ARecord File:[ \t]+(.+)\z", 1).alias("record_file"),
        F.regexp_extract(F.get(lines, 3), r"\ANum Files:[ \t]+([+-]?[0-9]+)\z", 1).alias("_n"),
    )
    ok = (
        (F.get(F.col("lines"), 0) == "# Generated meta-data file")
        & (F.col("_w") != "")
        & F.col("_w").try_cast("int").isNotNull()
        & (F.col("record_file") != "")
        & (F.col("_n") != "")
        & F.col("_n").try_cast("bigint").isNotNull()
        & (F.get(F.col("lines"), 4) == "File List:")
    )
    good = head.filter(F.coalesce(ok, F.lit(False)))
    listed = good.select(
        "rel_path",
        F.col("_w").try_cast("int").alias("worker_id"),
        "record_file",
        F.col("_n").try_cast("bigint").alias("num_files"),
        F.filter(F.slice(F.col("lines"), 6, F.greatest(F.size("lines") - 5, F.lit(1))), lambda x: x != "").alias("listed"),
    )
    return listed


def parse_manifests(spark: SparkSession, root: str) -> DataFrame:
    """One row per source file listed in a well-formed sidecar."""
    listed = parsed_manifests(_shard_files(spark, root))
    return listed.select(
        "rel_path", "worker_id", "record_file", "num_files", F.posexplode("listed").alias("position", "file")
    ).withColumn("position", F.col("position").cast("bigint"))


def reconcile_manifests(spark: SparkSession, root: str) -> DataFrame:
    """Check each shard against its sidecar, and find sidecars without a shard."""
    files = _shard_files(spark, root)
    shards = tables.once_per_path(shard_listing(files).select("path", "rel_path")).select(
        "rel_path", P.sidecar_path("rel_path").alias("sidecar_rel_path")
    )
    per_shard = manifest_files(files).select("rel_path", "files")
    sidecars = parsed_manifests(files).select(F.col("rel_path").alias("sidecar_rel_path"), "num_files", "listed")
    all_sidecars = files.filter(F.col("rel_path").endswith(SIDECAR_SUFFIX)).select(F.col("rel_path").alias("sidecar_rel_path")).distinct()
    joined = (
        shards.join(per_shard, "rel_path", "left")
        .join(all_sidecars.withColumn("_exists", F.lit(True)), "sidecar_rel_path", "left")
        .join(sidecars, "sidecar_rel_path", "left")
    )
    files_col = F.coalesce(F.col("files"), F.array().cast("array<string>"))
    record_count = F.size(files_col).cast("bigint")
    status = (
        F.when(F.col("_exists").isNull(), F.lit("no_sidecar"))
        .when(F.col("listed").isNotNull() & (F.col("listed") == files_col) & (F.col("num_files") == record_count), F.lit("match"))
        .otherwise(F.lit("mismatch"))
    )
    shard_rows = joined.select(
        "rel_path", "sidecar_rel_path", record_count.alias("record_count"), F.size("listed").cast("bigint").alias("listed_count"), status.alias("status")
    )
    orphans = all_sidecars.join(shards.select("sidecar_rel_path"), "sidecar_rel_path", "left_anti").join(sidecars, "sidecar_rel_path", "left")
    orphan_rows = orphans.select(
        F.col("sidecar_rel_path").alias("rel_path"),
        "sidecar_rel_path",
        F.lit(None).cast("bigint").alias("record_count"),
        F.size("listed").cast("bigint").alias("listed_count"),
        F.lit("orphan_sidecar").alias("status"),
    )
    return shard_rows.unionByName(orphan_rows)


def audit_shard_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Per batch folder: shards, empty and short shards, records and sidecars."""
    listing = _shard_files(spark, root)
    files = tables.once_per_path(listing.select("path", "rel_path"))
    summary = tables.once_per_path(R.frame_summary(shard_listing(listing), ["path", "rel_path"]).select("path", "rel_path", "records"))
    summary = summary.withColumn("batch", P.first_segment("rel_path"))
    per_batch = summary.groupBy("batch").agg(
        F.count(F.lit(1)).alias("shards"),
        F.count(F.when(F.col("records") == 0, 1)).alias("empty_shards"),
        F.sum("records").cast("bigint").alias("records"),
        F.max("records").cast("bigint").alias("max_records"),
    )
    # Short shards need each batch's maximum first: a second aggregation over
    # the per-shard counts joined with the per-batch maxima.
    short = (
        summary.join(per_batch.select("batch", "max_records"), "batch")
        .groupBy("batch")
        .agg(F.count(F.when((F.col("records") > 0) & (F.col("records") < F.col("max_records")), 1)).alias("short_shards"))
    )
    per_batch = per_batch.join(short, "batch", "left")
    sidecars = (
        files.filter(F.col("rel_path").endswith(SIDECAR_SUFFIX))
        .groupBy(P.first_segment("rel_path").alias("batch"))
        .agg(F.count(F.lit(1)).alias("sidecars"))
    )
    batches = files.select(P.first_segment("rel_path").alias("batch")).distinct()
    return batches.join(per_batch, "batch", "left").join(sidecars, "batch", "left").select(
        "batch",
        F.coalesce("shards", F.lit(0)).cast("bigint").alias("shards"),
        F.coalesce("empty_shards", F.lit(0)).cast("bigint").alias("empty_shards"),
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        F.coalesce("max_records", F.lit(0)).cast("bigint").alias("max_records"),
        F.coalesce("short_shards", F.lit(0)).cast("bigint").alias("short_shards"),
        F.coalesce("sidecars", F.lit(0)).cast("bigint").alias("sidecars"),
    )


def rebalance_shards(
    spark: SparkSession, root: str, per_class: int = 500, shard_size: int = 100, prefix: str = "balanced-", seed: int = 0, output: str | None = None
) -> DataFrame:
    """Turn packed shards straight into class-balanced, interleaved shards of ``shard_size``."""
    out = output or new_run_dir(spark, "rebalance")
    kept = kept_records(_shard_files(spark, root)).select("path", "rel_path", "record_idx", "label", "record")
    work = new_run_dir(spark, "rebalance-work")
    kept = write_table(kept, work + "/kept")
    members = kept.select("rel_path", "record_idx", "label", F.concat_ws("#", "rel_path", F.col("record_idx").cast("string")).alias("member"))
    draws = balance_classes(members, "member", "label", per_class, seed)
    placed = with_shard_names(interleave_classes(draws, "label", "draw", seed), shard_size, prefix, ".tfrecord")
    rows = fetch_records(placed, kept.select("rel_path", "record_idx", "path", "record"), ["rel_path", "record_idx"])
    rows = write_table(rows.select("shard", "slot", "label", "rel_path", "record_idx", "path", "record"), work + "/rows")
    publish_shards(rows, out, "shard", "slot", "record", source_col="path")
    return rows.select("shard", "slot", "label", "rel_path", "record_idx", F.md5("record").alias("record_md5"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the sidecar parser, over the tables registered as
# views under their names.

LISTED_SOURCES_SQL = """
WITH s AS (SELECT DISTINCT path, rel_path, string_split(decode(content), chr(10)) AS lines
           FROM shard_files WHERE suffix(rel_path, '.metadata')),
h AS (SELECT rel_path, lines,
             regexp_extract(lines[2], '^Worker ID:[ \\t]+([+-]?[0-9]+)$', 1) AS w,
             regexp_extract(lines[3], '^Record File:[ \\t]+(.+)$', 1) AS record_file,
             regexp_extract(lines[4], '^Num Files:[ \\t]+([+-]?[0-9]+)$', 1) AS n
      FROM s
      WHERE lines[1] = '# Generated meta-data file' AND lines[5] = 'File List:'),
ok AS (SELECT rel_path, TRY_CAST(w AS INTEGER) AS worker_id, record_file, TRY_CAST(n AS BIGINT) AS num_files,
              list_filter(lines[6:], lambda x: x <> '') AS listed
       FROM h WHERE w <> '' AND record_file <> '' AND n <> '' AND TRY_CAST(w AS INTEGER) IS NOT NULL AND TRY_CAST(n AS BIGINT) IS NOT NULL)
SELECT rel_path, worker_id, record_file, num_files, CAST(i - 1 AS BIGINT) AS position, listed[i] AS file
FROM (SELECT *, unnest(range(1, len(listed) + 1)) AS i FROM ok)
"""
