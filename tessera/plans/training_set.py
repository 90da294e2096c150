"""A training set straight from the capture tree, balanced over capture sites.

Photographs and converted HDR captures form one pool per site.  Every site gives the
same number of draws, however many images it has, so a busy site does not outweigh
the others; draws are interleaved and packed into shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import images as I
from tessera.operators.joins import wanted_rows
from tessera.operators.sampling import balance_classes, interleave_classes
from tessera.operators.sharding import with_shard_names
from tessera.plans.images import convert_job, distinct_versions, pack_candidates
from tessera.session import new_run_dir, prepare
from tessera.sinks.files import kept_layout, publish_shards, unpublished, write_table
from tessera.sources import tables

PER_SITE, SHARD_SIZE, PREFIX = 200, 64, "train"


def site_number(rel_path: str = "rel_path"):
    """N of paths below a directory ``site_N``, null for others."""
    return F.regexp_extract(rel_path, r"\Asite_([0-9]+)/", 1).try_cast("bigint")


def training_set_job(spark: SparkSession, files: DataFrame, output: str, per_site: int = PER_SITE, shard_size: int = SHARD_SIZE,
                     prefix: str = PREFIX, seed: int = 0, resume: bool = False) -> DataFrame:
    """Convert, pool, balance, interleave and pack an image listing into ``output``.

    The label of an image is the number of its site; images elsewhere are left
    out.  Converted captures are kept under ``output/_converted``; unreadable or
    colliding ones and unreadable photographs are reported under
    ``output/_rejects``.  Returns one row per draw.  With ``resume``, a stopped
    run on the same output goes on.
    """
    prepare(spark)
    converted_dir = output.rstrip("/") + "/_converted"

    def plan() -> DataFrame:
        captures = convert_job(spark, files, converted_dir, skip_existing=resume)
        done = captures.filter(F.col("status") == "converted").select("dest_rel_path", F.col("rel_path").alias("source"))
        photos = pack_candidates(files).withColumn("converted", F.lit(False))
        jpegs = pack_candidates(tables.read_files(done, converted_dir, "dest_rel_path")).withColumn("converted", F.lit(True))
        jpegs = jpegs.join(done, F.col("rel_path") == F.col("dest_rel_path")).withColumn("rel_path", F.col("source")).select(photos.columns)
        found = photos.unionByName(jpegs).checkpoint()
        packable = F.coalesce(F.col("jpeg.packable"), F.lit(False))
        rejects = found.filter(~packable).select("rel_path", F.lit("not_jpeg").alias("reason"))
        rejects = rejects.unionByName(captures.filter(F.col("status") != "converted").select("rel_path", F.col("status").alias("reason")))
        write_table(rejects, output.rstrip("/") + "/_rejects", mode="overwrite")

        pool = found.filter(packable).withColumn("label", site_number()).filter("label is not null")
        pool = pool.select("path", "rel_path", "modification_time", "jpeg.width", "jpeg.height", "converted", "label")
        return with_shard_names(interleave_classes(balance_classes(pool, "rel_path", "label", per_site, seed), seed=seed), shard_size, prefix)

    run_id, layout = kept_layout(spark, output, resume, plan)
    placed = unpublished(layout, output, "shard", run_id) if resume else layout
    photos = wanted_rows(files.select("path", "modification_time", "content"), placed.filter("NOT converted"), ["path", "modification_time"])
    drawn = placed.filter("converted").select("path", "modification_time").distinct().withColumn("name", F.expr("regexp_extract(path, '/_converted/(.*)', 1)"))
    jpegs = tables.read_files(drawn, converted_dir, "name").select("path", "modification_time", "content")
    rows = placed.join(distinct_versions(photos).unionByName(jpegs).drop("modification_time"), "path")
    rows = I.image_examples(rows, F.col("label")).withColumn("record", I.encode_examples(F.col("features")))
    publish_shards(rows, output, "shard", "slot", "record", source_col="path", run_id=run_id, single_record=shard_size == 1, resumed=layout if resume else None)
    return layout.select("label", "draw", "shard", "slot", "rel_path", "width", "height", "converted")


def build_training_set(spark: SparkSession, root: str) -> DataFrame:
    """200 draws of every capture site, interleaved in shards 'train%05d' of 64."""
    prepare(spark)
    return training_set_job(spark, tables.read_table(spark, root, tables.IMAGE_FILES), new_run_dir(spark, "training-set"))
