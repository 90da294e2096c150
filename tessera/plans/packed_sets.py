"""Packed image sets for training: one split from its validation set, and one kept up to date.

Frames of one folder look alike, and copies of an image turn up in several
folders.  A validation set that shares either with the training set measures
memory instead of skill, so images that belong together are never divided.

A packed set is a table of places, one row per image, and the shard files that
it names.  A refresh writes new files only for shards that change and names the
others where they are, so readers of the earlier set are not disturbed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import images as I
from tessera.operators.components import components
from tessera.operators.joins import wanted_rows
from tessera.operators.ranking import global_positions, hash52, running_totals
from tessera.operators.sharding import with_shard_names
from tessera.plans.images import DEFAULT_LABEL, distinct_versions, pack_candidates
from tessera.session import new_run_dir, prepare, written
from tessera.sinks.files import kept_layout, publish_shards, unpublished, write_table
from tessera.sources import tables

VERSION = ["path", "modification_time"]


def accepted_images(files: DataFrame, output: str, *derived: Column) -> DataFrame:
    """The images that can be packed, with ``derived`` values; others are reported under ``output/_rejects``."""
    found = pack_candidates(files, "", "_empty_", *derived).checkpoint()
    packable = F.coalesce(F.col("jpeg.packable"), F.lit(False))
    write_table(found.filter(~packable).select("rel_path", F.lit("not_jpeg").alias("reason")), output.rstrip("/") + "/_rejects", mode="overwrite")
    return found.filter(packable).select("*", "jpeg.width", "jpeg.height").drop("jpeg")


def with_examples(placed: DataFrame, files: DataFrame, label: int) -> DataFrame:
    """The placed images with their standard features, moving only their own bytes."""
    contents = distinct_versions(wanted_rows(files.select(*VERSION, "content"), placed, VERSION))
    return I.image_examples(placed.join(contents, VERSION), label)


# ---------------------------------------------------------------------------
# Training and validation


def related_groups(images: DataFrame) -> DataFrame:
    """Add ``group``, equal for images that share a folder or their content, directly or through others.

    Needs ``rel_path`` and ``digest``.  Folders and contents are the nodes and
    images the links, so a folder of a million images is one node, not all its pairs.
    """
    folder = F.concat(F.lit("folder:"), F.regexp_extract("rel_path", r"(?s)\A(.*)/", 1))
    images = images.withColumn("_folder", folder)
    roots = components(images.select(F.col("_folder").alias("a"), F.concat(F.lit("content:"), "digest").alias("b")))
    return images.join(roots.select(F.col("node").alias("_folder"), F.col("root").alias("group")), "_folder").drop("_folder")


def split_groups(groups: DataFrame, share: float, seed: int = 0) -> DataFrame:
    """Add ``split`` ('train' or 'val') to groups (``group, group_size``), so that 'val' holds about ``share`` of all members.

    The largest group trains.  The others are taken for validation in a random
    order until they reach the share, so it is missed by less than the largest
    group's size, and two groups or more leave neither split empty.
    """
    total, largest = groups.agg(F.sum("group_size"), F.max(F.struct("group_size", "group"))["group"]).first()
    others = groups.filter(F.col("group") != F.lit(largest)).withColumn("_order", hash52(F.lit(seed), "group"))
    summed = running_totals(global_positions(others, ["_order", "group"]), [], "pos", {"_sum": F.col("group_size")})
    chosen = summed.filter(F.col("_sum") - F.col("group_size") < F.lit((total or 0) * share)).select("group", F.lit("val").alias("split"))
    return groups.join(chosen, "group", "left").withColumn("split", F.coalesce("split", F.lit("train")))


def pack_split_job(spark: SparkSession, files: DataFrame, output: str, share: float = 0.1, shard_size: int = 16,
                   label: int = DEFAULT_LABEL, seed: int = 0, resume: bool = False) -> DataFrame:
    """Pack an image listing into 'train' and 'val' shards that share neither a folder nor a content.

    Every record names its split in the feature 'split'.  Returns one row per
    image.  With ``resume``, a stopped run on the same output goes on.
    """
    prepare(spark)

    def plan() -> DataFrame:
        images = written(related_groups(accepted_images(files, output, F.sha2("content", 256).alias("digest"))), "related-images")
        groups = written(images.groupBy("group").agg(F.count(F.lit(1)).alias("group_size")), "image-groups")
        # In the order of their names, all training images come before the others.
        placed = global_positions(images.join(split_groups(groups, share, seed), "group").drop("group", "digest"), ["split", "rel_path"])
        training = placed.filter("split = 'train'").count()
        placed = placed.withColumn("pos", F.when(F.col("split") == "val", F.col("pos") - training).otherwise(F.col("pos")))
        return with_shard_names(placed, shard_size, F.col("split"), ".tfrecord")

    run_id, layout = kept_layout(spark, output, resume, plan)
    placed = unpublished(layout, output, "shard", run_id) if resume else layout
    split = F.create_map(F.lit("split"), I.bytes_feature(F.col("split")))
    rows = with_examples(placed, files, label).withColumn("features", F.map_concat("features", split))
    rows = rows.withColumn("record", I.encode_examples(F.col("features")))
    publish_shards(rows, output, source_col="path", run_id=run_id, resumed=layout if resume else None)
    return layout.select("rel_path", "split", "group_size", "shard", "slot")


def pack_train_validation(spark: SparkSession, root: str) -> DataFrame:
    """A tenth of the image tree for validation, the rest for training, in shards of 16."""
    return pack_split_job(spark, tables.read_table(prepare(spark), root, tables.IMAGE_FILES), new_run_dir(spark, "train-validation"))


# ---------------------------------------------------------------------------
# Refreshing


def packed_set(spark: SparkSession, folder: str) -> DataFrame:
    """Where the images of the set packed or refreshed into ``folder`` are; ``folder`` names that of each shard file."""

    def missing() -> DataFrame:
        raise FileNotFoundError(f"{folder} holds no packed set")

    layout = kept_layout(spark, folder, True, missing)[1]
    return layout if "folder" in layout.columns else layout.withColumn("folder", F.lit(folder))


def refresh_job(spark: SparkSession, files: DataFrame, packed: str, output: str, shard_size: int = 1, prefix: str = "",
                label: int = DEFAULT_LABEL, resume: bool = False) -> DataFrame:
    """Bring the set in the folder ``packed`` up to date with an image listing, as a new set in ``output``.

    Images stay in their shards; those uploaded again are replaced there and
    those no longer readable removed.  Only such shards are written again.  New
    images fill further shards.  ``packed_set(output)`` tells where each shard
    of the new set is; one left without images is no longer part of it, though
    its file remains for readers of the old set.

    ``prefix`` and ``label`` are those that the set was packed with; sets with
    background images are not handled.  Returns one row per image of either set
    with its ``change``: 'kept', 'replaced', 'removed' or 'added'.
    """
    prepare(spark)

    def plan() -> DataFrame:
        before = packed_set(spark, packed)
        last = before.agg(F.max(F.regexp_extract(F.substring("shard", len(prefix) + 1, 1 << 30), "[0-9]+", 0).cast("bigint"))).first()[0]
        old = before.filter("slot IS NOT NULL").select("path", F.col("rel_path").alias("_rel_path"), F.col("modification_time").alias("_time"), "shard", F.col("slot").alias("_slot"), "folder")
        change = (
            F.when(F.col("_slot").isNull(), "added")
            .when(F.col("rel_path").isNull(), "removed")
            .when(F.col("_time") == F.col("modification_time"), "kept")
            .otherwise("replaced")
        )
        images = accepted_images(files, output).join(old, "path", "full").withColumn("change", change)
        images = written(images.withColumn("rel_path", F.coalesce("rel_path", "_rel_path")), "image-changes")

        shard = Window.partitionBy("shard")
        stays = F.col("change") != "removed"
        earlier = images.filter("change <> 'added'").withColumns({
            "slot": F.when(stays, F.count_if(stays).over(shard.orderBy("_slot")) - 1),
            "rewritten": F.max(F.col("change") != "kept").over(shard),
        })
        first = 0 if last is None else (last + 1) * shard_size
        added = global_positions(images.filter("change = 'added'").drop("shard"), ["rel_path"]).withColumn("pos", F.col("pos") + first)
        added = with_shard_names(added, shard_size, prefix, ".tfrecord").withColumn("rewritten", F.lit(True))
        layout = earlier.unionByName(added.drop("pos")).withColumn("folder", F.when(F.col("rewritten"), F.lit(output)).otherwise(F.col("folder")))
        return layout.drop("_rel_path", "_time", "_slot")

    run_id, layout = kept_layout(spark, output, resume, plan)
    placed = layout.filter("rewritten AND slot IS NOT NULL")
    placed = unpublished(placed, output, "shard", run_id) if resume else placed
    rows = with_examples(placed, files, label).withColumn("record", I.encode_examples(F.col("features")))
    publish_shards(rows, output, source_col="path", run_id=run_id, resumed=layout if resume else None)
    return layout.select("rel_path", "change", "modification_time", "width", "height", "shard", "slot")
