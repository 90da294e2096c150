"""Jobs that mend existing folders: damaged shards, recalled images, mislabelled class trees, lost image files."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import example as ex
from tessera.functions import paths as P
from tessera.functions.tfrecord import BAD_CHECKSUM, TRUNCATED, frame_records, salvage_frames, scan_frames
from tessera.operators.joins import wanted_rows
from tessera.plans.shards import FILENAME_KEY, LABEL_KEY, manifest_files, shard_listing, sidecar_text
from tessera.session import new_run_dir, prepare
from tessera.sinks.files import publish_files, write_table
from tessera.sources import records as R
from tessera.sources import tables


def salvaged(files: DataFrame) -> DataFrame:
    """Damaged or cut shard files: what was recovered and lost, and the intact frames as ``content``."""
    schema = "path string, rel_path string, before long, recovered long, lost long, tail_bytes long, lost_at array<long>, content binary"

    def run(batches):
        for batch in batches:
            rows = []
            for path, rel_path, content in zip(*(batch.column(c).to_pylist() for c in ("path", "rel_path", "content"))):
                found = salvage_frames(content)
                if found.lost or found.tail_bytes:
                    intact = b"".join(content[o : o + 16 + n] for o, n in found.frames)
                    rows.append((path, rel_path, found.before, len(found.frames), len(found.lost), found.tail_bytes, found.lost, intact))
            if rows:
                kinds = [pa.string(), pa.string(), *[pa.int64()] * 4, pa.list_(pa.int64()), pa.binary()]
                names = ["path", "rel_path", "before", "recovered", "lost", "tail_bytes", "lost_at", "content"]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    return shard_listing(files).select("path", "rel_path", "content").mapInArrow(run, schema)


def salvage_job(spark: SparkSession, files: DataFrame, output: str) -> DataFrame:
    """Write every damaged shard's intact records, with a sidecar, to the same place below ``output``.

    Lost records are listed under ``output/_lost`` by file and position.
    """
    report = write_table(tables.once_per_path(salvaged(files).drop("content")), output + "/_salvage")
    write_table(report.select("rel_path", F.explode("lost_at").alias("record_idx")), output + "/_lost")
    damaged = files.join(report.filter("recovered > 0").select("path"), "path", "left_semi")
    repaired = tables.once_per_path(salvaged(damaged)).withColumn("path", F.concat(F.lit(output + "/"), "rel_path"))
    publish_files(repaired, output, "rel_path", "content")
    sidecars = manifest_files(repaired).select(
        P.sidecar_path("rel_path").alias("sidecar"), F.encode(sidecar_text("path", "files"), "UTF-8").alias("text")
    )
    publish_files(sidecars, output, "sidecar", "text")
    return report.select("rel_path", "before", "recovered", "lost", "tail_bytes")


def salvage_damaged_shards(spark: SparkSession, root: str) -> DataFrame:
    """Recover the intact records of every damaged or cut shard."""
    files = tables.read_table(prepare(spark), root, tables.SHARD_FILES)
    return salvage_job(spark, files, new_run_dir(spark, "salvage"))


BACKGROUND_KEY = "image/bg_filename"
FIRST_FRAMES = "/000000_"  # in the path of every camera's first, badly exposed frame


def recalled_source(record: bytes, marked: bytes) -> bytes | None:
    """The path of the image or background for which a record is recalled: the first that contains ``marked``."""
    try:
        features = ex.decode_example(record, frozenset((FILENAME_KEY, BACKGROUND_KEY)))
    except ex.DecodeError:
        return None
    for kind, values in (features.get(key, (None, [])) for key in (FILENAME_KEY, BACKGROUND_KEY)):
        if kind == ex.BYTES and values and marked in values[0]:
            return values[0]
    return None


def without_recalled(files: DataFrame, marked: str) -> DataFrame:
    """Shard files with what a recall does to them, and the kept records' frames as ``content``.

    ``status`` is 'unchanged', 'rewritten', 'deleted' (no record is left) or
    'damaged' (unread records may be recalled ones; counts are null).
    ``recalled`` lists the removed records with the path they came from.
    """
    schema = "path string, rel_path string, status string, kept long, removed long, recalled array<struct<record_idx:long,source:binary>>, content binary"
    listed = pa.list_(pa.struct([("record_idx", pa.int64()), ("source", pa.binary())]))
    text = marked.encode()

    def judge(content: bytes, scan) -> tuple:
        if scan.status in (BAD_CHECKSUM, TRUNCATED):
            return "damaged", None, None, [], None
        sources = [recalled_source(content[o : o + n], text) for o, n in scan.frames]
        recalled = [{"record_idx": i, "source": source} for i, source in enumerate(sources) if source is not None]
        kept = len(sources) - len(recalled)
        if not recalled:
            return "unchanged", kept, 0, [], None
        frames = b"".join(content[o - 12 : o + n + 4] for (o, n), source in zip(scan.frames, sources) if source is None)
        return "rewritten" if kept else "deleted", kept, len(recalled), recalled, frames

    def run(batches):
        for batch in batches:
            contents = [content or b"" for content in batch.column("content").to_pylist()]
            columns = zip(*map(judge, contents, scan_frames(contents))) if contents else [[]] * 5
            kinds = [pa.string(), pa.int64(), pa.int64(), listed, pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("path"), batch.column("rel_path"), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                names=["path", "rel_path", "status", "kept", "removed", "recalled", "content"],
            )

    return shard_listing(files).select("path", "rel_path", "content").mapInArrow(run, schema)


def recall_job(spark: SparkSession, files: DataFrame, output: str, marked: str) -> DataFrame:
    """Remove every record whose image or background path contains ``marked``.

    Only shards that hold some are written, to the same place below ``output``,
    with a sidecar of the kept records.  Damaged shards are copied to
    ``output/_damaged``; removed records are listed under ``output/_removed``.
    """
    done = without_recalled(files, marked)
    report = write_table(tables.once_per_path(done.drop("content")), output + "/_recall")
    removed = report.select("rel_path", F.explode("recalled").alias("r")).select("rel_path", "r.record_idx", F.col("r.source").cast("string").alias("source"))
    write_table(removed, output + "/_removed")
    damaged = wanted_rows(files.select("path", "rel_path", "content"), report.filter("status = 'damaged'"), ["path"])
    publish_files(damaged, output + "/_damaged", "rel_path", "content")
    changed = wanted_rows(files.select("path", "rel_path", "content"), report.filter("status = 'rewritten'"), ["path"])
    # A path listed twice is written twice with the same bytes.
    rewritten = without_recalled(changed, marked).withColumn("path", F.concat(F.lit(output + "/"), "rel_path"))
    publish_files(rewritten, output, "rel_path", "content")
    sidecars = manifest_files(rewritten).select(P.sidecar_path("rel_path").alias("sidecar"), F.encode(sidecar_text("path", "files"), "UTF-8").alias("text"))
    publish_files(sidecars, output, "sidecar", "text")
    return report.select("rel_path", "status", "kept", "removed")


def recall_images(spark: SparkSession, root: str) -> DataFrame:
    """Remove the first frame of every camera from all packed shards."""
    files = tables.read_table(prepare(spark), root, tables.SHARD_FILES)
    return recall_job(spark, files, new_run_dir(spark, "recall"), FIRST_FRAMES)


def relabelled(files: DataFrame) -> DataFrame:
    """Class-tree files (path, rel_path, label, content) with their records' labels set to the directory's.

    ``reason`` says why a file is left out: 'empty', a framing fault, or
    'unparsable'.  ``records`` tells each record's old label and whether it changed.
    """
    schema = "path string, rel_path string, label int, reason string, records array<struct<old_label:long,changed:boolean>>, content binary"
    record_type = pa.list_(pa.struct([("old_label", pa.int64()), ("changed", pa.bool_())]))

    def rewrite(record: bytes, label: int) -> tuple[bytes, dict]:
        features = ex.decode_example(record)
        kind, values = features.get(LABEL_KEY, (None, []))
        old = values if kind == ex.INT64 else []
        changed = old != [label]
        if changed:
            record = ex.encode_example(features | {LABEL_KEY: (ex.INT64, [label])})
        return record, {"old_label": old[0] if old else None, "changed": changed}

    def run(batches):
        for batch in batches:
            contents = batch.column("content").to_pylist()
            reasons, outcomes, rewritten = [], [], []
            for content, label, scan in zip(contents, batch.column("label").to_pylist(), scan_frames(contents)):
                reason, done = (None if scan.status == "ok" else scan.status), []
                try:
                    done = [] if reason else [rewrite(content[o : o + n], label) for o, n in scan.frames]
                except ex.DecodeError:
                    reason = "unparsable"
                reasons.append(reason)
                outcomes.append(None if reason else [outcome for _, outcome in done])
                rewritten.append(None if reason else frame_records([record for record, _ in done]))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("path", "rel_path", "label")), pa.array(reasons, pa.string()), pa.array(outcomes, record_type), pa.array(rewritten, pa.binary())],
                names=["path", "rel_path", "label", "reason", "records", "content"],
            )

    return files.select("path", "rel_path", "label", "content").mapInArrow(run, schema)


def relabel_job(spark: SparkSession, files: DataFrame, output: str) -> DataFrame:
    """Rewrite a class tree below ``output`` so that every record names the class of its directory.

    Files left out are listed with the reason under ``output/_rejects``.
    """
    pool = files.filter(P.is_record_name("rel_path")).withColumn("label", P.class_tree_label("rel_path")).filter("label IS NOT NULL")
    done = relabelled(pool)
    report = write_table(tables.once_per_path(done.drop("content")), output + "/_relabelled")
    write_table(report.filter("reason IS NOT NULL").select("rel_path", "reason"), output + "/_rejects")
    # A path listed twice is written twice with the same bytes.
    publish_files(done, output, "rel_path", "content")
    return report.select("rel_path", "label", F.posexplode("records").alias("record_idx", "r")).select(
        "rel_path", F.col("record_idx").cast("bigint").alias("record_idx"), "label", "r.old_label", "r.changed"
    )


def relabel_class_tree(spark: SparkSession, root: str) -> DataFrame:
    """Make the records of the whole class tree name the class they are filed under."""
    files = tables.read_table(prepare(spark), root, tables.CLASS_TREE)
    return relabel_job(spark, files, new_run_dir(spark, "relabel"))


def packed_files(files: DataFrame) -> DataFrame:
    """Every image and background that packed records hold: path, record_idx, part, name and content."""
    keys = [FILENAME_KEY, "image/encoded", "image/bg_filename", "image/bg_encoded"]
    decoded = R.decode_examples(R.read_records(shard_listing(files), ["path"]), ["path", "record_idx"], keys=keys).filter("parsed")

    def first(key: str):
        return F.get(F.try_element_at("features", F.lit(key)).getField("bytes_list"), 0)

    parts = F.array(*[F.struct(F.lit(i).alias("part"), first(keys[i]).alias("name"), first(keys[i + 1]).alias("content")) for i in (0, 2)])
    return decoded.select("path", "record_idx", F.explode(parts).alias("f")).select("path", "record_idx", "f.*").filter("name IS NOT NULL AND content IS NOT NULL")


def unpack_job(spark: SparkSession, files: DataFrame, output: str) -> DataFrame:
    """Write packed images back below ``output`` at the paths they were packed from.

    Conflicts (one path, different contents) are listed under ``output/_conflicts``
    and not written; names that can't be paths below it are under ``output/_rejects``.
    """
    text = F.col("name").cast("string")
    dest = F.regexp_replace(F.regexp_replace(text, r"(?s)\A.*?://", ""), r"\A/+", "")
    usable = F.is_valid_utf8(text) & (dest != "") & ~F.array_contains(F.split(dest, "/", -1), "..")
    named = packed_files(files).withColumn("dest_path", F.when(usable, dest))
    found = named.select("path", "record_idx", "part", "name", "dest_path", F.md5("content").alias("content_md5"), F.octet_length("content").cast("bigint").alias("length"))
    found = write_table(found.dropDuplicates(["path", "record_idx", "part"]), output + "/_packed")
    write_table(found.filter("dest_path IS NULL").select("path", "record_idx", "name"), output + "/_rejects")
    one = F.min("content_md5") == F.max("content_md5")
    # The copy to write is the first by place, so that contents are moved once per path.
    report = found.filter("dest_path IS NOT NULL").groupBy("dest_path").agg(
        F.when(one, "written").otherwise("conflict").alias("status"),
        F.count(F.lit(1)).alias("copies"),
        F.when(one, F.min("content_md5")).alias("content_md5"),
        F.when(one, F.min("length")).alias("length"),
        F.min(F.struct("path", "record_idx", "part")).alias("place"),
    )
    report = write_table(report, output + "/_unpacked")
    write_table(report.filter("status = 'conflict'").select("dest_path", "copies"), output + "/_conflicts")
    places = report.filter("status = 'written'").select("place.*")
    publish_files(named.join(places, ["path", "record_idx", "part"], "left_semi"), output, "dest_path", "content")
    return report.drop("place")


def unpack_images(spark: SparkSession, root: str) -> DataFrame:
    """Restore the image files of all packed shards."""
    files = tables.read_table(prepare(spark), root, tables.SHARD_FILES)
    return unpack_job(spark, files, new_run_dir(spark, "unpack"))
