"""One report of everything the jobs skip, with the reason."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import paths as P
from tessera.operators.filters import path_filter
from tessera.plans import class_tree as tree_jobs
from tessera.plans import images as image_jobs
from tessera.plans import shards as shard_jobs
from tessera.session import new_run_dir, prepare
from tessera.sinks.files import write_table
from tessera.sources import records as R
from tessera.sources import tables


def quarantine_rejects(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Every file or record the jobs skip with default settings, with the reason, as one table."""
    prepare(spark)
    images = tables.read_table(spark, root, tables.IMAGE_FILES)
    shard_files = tables.read_table(spark, root, tables.SHARD_FILES)
    tree = tables.read_table(spark, root, tables.CLASS_TREE)

    # Image tree: HDR conversion rejects and packing candidates that are not JPEGs.
    probed = image_jobs.probed_files(images)
    hdr = probed.filter(F.col("kind") == "hdr").withColumn("dest", P.replace_extension("rel_path", ".jpeg"))
    readable = F.col("hdr").getField("readable")
    users = hdr.filter(readable).groupBy("dest").agg(F.count(F.lit(1)).alias("_users"))
    hdr = hdr.join(users, "dest", "left")
    hdr_rejects = hdr.filter(~readable | (F.col("_users") > 1)).select(
        F.lit(tables.IMAGE_FILES).alias("source_table"),
        "rel_path",
        F.lit(None).cast("bigint").alias("record_idx"),
        F.when(~readable, F.lit("unreadable_hdr")).otherwise(F.lit("duplicate_destination")).alias("reason"),
    )
    not_jpeg = probed.filter((F.col("kind") == "jpeg") & path_filter("path", "", "_empty_") & ~F.coalesce(F.col("jpeg").getField("packable"), F.lit(False)))
    not_jpeg = not_jpeg.select(
        F.lit(tables.IMAGE_FILES).alias("source_table"), "rel_path", F.lit(None).cast("bigint").alias("record_idx"), F.lit("not_jpeg").alias("reason")
    )

    # Shard folders: files that stop early, unparsable and unlabelled records,
    # from one pass over the shard bytes.
    scanned = R.read_records_with_stops(shard_jobs.shard_listing(shard_files), ["path", "rel_path"]).dropDuplicates(["path", "record_idx"])
    framing = scanned.filter(F.col("stop").isNotNull()).select(
        F.lit(tables.SHARD_FILES).alias("source_table"), "rel_path", "record_idx", F.col("stop").alias("reason")
    )
    labelled = shard_jobs.labelled_records(scanned.filter(F.col("stop").isNull()).drop("stop")).filter(F.col("status") != "ok")
    records = labelled.select(
        F.lit(tables.SHARD_FILES).alias("source_table"),
        "rel_path",
        "record_idx",
        F.when(F.col("status") == "unparsable", F.lit("unparsable")).otherwise(F.lit("unlabelled")).alias("reason"),
    )

    # Class tree: pool entries whose first record cannot be read.
    pool = tree_jobs.pool_with_records(tree).filter(F.col("record").isNull())
    unreadable = pool.select(
        F.lit(tables.CLASS_TREE).alias("source_table"), "rel_path", F.lit(None).cast("bigint").alias("record_idx"), F.lit("unreadable_record").alias("reason")
    )

    rejects = hdr_rejects.unionByName(not_jpeg).unionByName(framing).unionByName(records).unionByName(unreadable)
    return write_table(rejects, output or new_run_dir(spark, "rejects"))
