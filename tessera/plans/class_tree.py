"""Class-tree jobs: scanning, auditing, sampling and the balanced merge.

A class tree holds one record per file at ``<class dir>/<file>``, where the
directory is ``class_%05d`` or a bare number.  Pool entries are files exactly
two levels down under a valid directory whose last extension is .tfrecord or
none.  The balanced merge draws an exact quota per class, interleaves classes
uniformly at random, and reshards the drawn files' first records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import paths as P
from tessera.operators.filters import class_filter
from tessera.operators.joins import fetch_records, wanted_rows
from tessera.operators.ranking import global_positions
from tessera.operators.sharding import with_shard_names
from tessera.operators.sampling import balance_classes, interleave_classes, times_drawn
from tessera.session import new_run_dir, prepare
from tessera.sinks.files import kept_layout, publish_shards, unpublished, write_table
from tessera.sources import records as R
from tessera.sources import tables

DEFAULT_QUOTA = 1000
DEFAULT_SEED = 0


# ---------------------------------------------------------------------------
# Building blocks


def tree_entries(files: DataFrame) -> DataFrame:
    """Valid two-level entries with their class: path, rel_path, class_dir, label."""
    return (
        files.select("path", "rel_path", "modification_time")
        .withColumn("class_dir", P.first_segment("rel_path"))
        .withColumn("label", P.class_tree_label("rel_path"))
        .filter(F.col("label").isNotNull())
    )


def with_first_record(files: DataFrame) -> DataFrame:
    """Listing rows plus the first record (null when unreadable), read once per path."""
    first = R.first_records(files, ["path", "rel_path", "modification_time"])
    return tables.once_per_path(first)


def pool_with_records(files: DataFrame) -> DataFrame:
    """Pool entries with their first record: path, rel_path, class_dir, label, record, more_bytes."""
    candidates = files.filter(P.is_record_name("rel_path") & P.class_tree_label("rel_path").isNotNull())
    first = with_first_record(candidates)
    return (
        first.withColumn("class_dir", P.first_segment("rel_path"))
        .withColumn("label", P.class_tree_label("rel_path"))
    )


def pool_readable(files: DataFrame) -> DataFrame:
    """Pool entries with ``readable`` instead of the record, found before repeated listings are dropped."""
    candidates = files.filter(P.is_record_name("rel_path") & P.class_tree_label("rel_path").isNotNull())
    first = R.first_records(candidates, ["path", "rel_path"])
    first = first.select("path", "rel_path", F.col("record").isNotNull().alias("readable"), F.md5("record").alias("record_md5"))
    return (
        tables.once_per_path(first)
        .withColumn("class_dir", P.first_segment("rel_path"))
        .withColumn("label", P.class_tree_label("rel_path"))
    )


def pool_entries(files: DataFrame) -> DataFrame:
    """Pool entries without bytes: path, rel_path, class_dir, label, modification_time."""
    return tables.once_per_path(tree_entries(files.filter(P.is_record_name("rel_path"))))


def record_label(first: DataFrame) -> DataFrame:
    """Add ``record_label``: the first int64 'image/class/label' value of the record, if any."""
    keep = [c for c in first.columns if c != "record"]
    decoded = R.decode_examples(first, keep, keys=["image/class/label"])
    feat = F.try_element_at(F.col("features"), F.lit("image/class/label"))
    return decoded.withColumn("record_label", F.get(feat.getField("int64_list"), 0)).drop("features")


def drawn_records(files: DataFrame, draws: DataFrame) -> DataFrame:
    """First record of every drawn file (null when unreadable); other files are never framed."""
    drawn = wanted_rows(files, draws, ["path"])
    return R.first_records(drawn, ["path"]).drop("more_bytes")


def layout_shards(draws: DataFrame, shard_size: int, prefix: str, seed: int, suffix: str = "") -> DataFrame:
    """Order kept draws by class interleaving and cut them into numbered shards."""
    if shard_size < 1:
        raise ValueError("shard_size must be at least 1")
    return with_shard_names(interleave_classes(draws, "label", "draw", seed), shard_size, prefix, suffix)


def merge_balanced_job(
    spark: SparkSession,
    files: DataFrame,
    output: str,
    classes: str = "",
    per_class: int = DEFAULT_QUOTA,
    shard_size: int = 1,
    prefix: str = "",
    seed: int = DEFAULT_SEED,
    resume: bool = False,
) -> DataFrame:
    """Balanced merge of a class-tree listing into ``output``.

    Draws exactly ``per_class`` files of every selected class by name, reads
    only the drawn files, drops draws whose first record is unreadable (reported
    under ``output/_rejects``), orders the rest by class interleaving, writes
    shards '<prefix>%05d' with sidecars, and returns one row per written record.
    With ``resume``, a stopped run on the same output goes on with the shards
    that it had not published.
    """
    prepare(spark)

    def plan() -> DataFrame:
        pool = pool_entries(files).filter(class_filter("label", classes)).select("path", "rel_path", "label")
        draws = balance_classes(pool, "rel_path", "label", per_class, seed).checkpoint()
        digests = tables.once_per_path(drawn_records(files, draws).select("path", F.md5("record").alias("record_md5")))
        read = draws.join(digests, "path").checkpoint()
        unreadable = F.col("record_md5").isNull()
        write_table(
            read.filter(unreadable).select("rel_path", "label", "draw", F.lit("unreadable_record").alias("reason")),
            output.rstrip("/") + "/_rejects",
            mode="overwrite",
        )
        laid = layout_shards(read.filter(~unreadable), shard_size, prefix, seed)
        return laid.select("shard", "slot", "label", "path", "rel_path", "record_md5")

    run_id, layout = kept_layout(spark, output, resume, plan)
    wanted = unpublished(layout, output, "shard", run_id) if resume else layout
    records = tables.once_per_path(drawn_records(files, wanted))
    rows = fetch_records(wanted, records, "path")
    publish_shards(rows, output, "shard", "slot", "record", source_col="path", run_id=run_id, single_record=shard_size == 1, resumed=layout if resume else None)
    return layout.select("shard", "slot", "label", "rel_path", "record_md5")


# ---------------------------------------------------------------------------
# Queries over a folder of listing tables


def _class_tree(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return tables.read_table(spark, root, tables.CLASS_TREE)


def scan_class_tree(spark: SparkSession, root: str) -> DataFrame:
    """Valid class-tree entries with the class their directory names."""
    entries = tables.once_per_path(tree_entries(_class_tree(spark, root)))
    return entries.select("rel_path", "class_dir", "label")


def read_first_records(spark: SparkSession, root: str) -> DataFrame:
    """First record of every class-tree file whose first frame is intact."""
    first = R.first_records(_class_tree(spark, root), ["path", "rel_path"]).filter(F.col("record").isNotNull())
    rows = first.select(
        "path",
        "rel_path",
        F.length("record").cast("bigint").alias("record_length"),
        F.md5("record").alias("record_md5"),
        F.col("more_bytes").alias("records_ignored"),
    )
    return tables.once_per_path(rows).drop("path")


def class_pools(spark: SparkSession, root: str) -> DataFrame:
    """Per class: the directory spellings, pool size and readable entries."""
    pool = pool_readable(_class_tree(spark, root))
    return pool.groupBy("label").agg(
        F.array_sort(F.collect_set("class_dir")).alias("class_dirs"),
        F.count(F.lit(1)).alias("pool_size"),
        F.count(F.when(F.col("readable"), 1)).alias("readable"),
    )


def merge_plan_per_class(spark: SparkSession, root: str, per_class: int = DEFAULT_QUOTA) -> DataFrame:
    """Per class: pool size, readable entries and how often each file will be drawn."""
    pool = pool_readable(_class_tree(spark, root))
    k = F.lit(per_class).cast("bigint")
    agg = pool.groupBy("label").agg(F.count(F.lit(1)).alias("pool_size"), F.count(F.when(F.col("readable"), 1)).alias("readable"))
    return agg.select(
        "label",
        "pool_size",
        "readable",
        k.alias("draws"),
        F.least(F.col("pool_size"), k).alias("distinct_drawn"),
        F.floor(k / F.col("pool_size")).cast("bigint").alias("min_per_file"),
        F.ceil(k / F.col("pool_size")).cast("bigint").alias("max_per_file"),
        (k % F.col("pool_size")).alias("extra_files"),
    )


def sample_per_class(spark: SparkSession, root: str, per_class: int = DEFAULT_QUOTA, seed: int = DEFAULT_SEED) -> DataFrame:
    """Every pool entry with how many times the balanced draw takes it."""
    pool = pool_entries(_class_tree(spark, root))
    return times_drawn(pool.select("rel_path", "label"), "rel_path", "label", per_class, seed)


def _merge_query(spark: SparkSession, root: str, name: str, **params) -> DataFrame:
    files = _class_tree(spark, root)
    return merge_balanced_job(spark, files, new_run_dir(spark, name), **params)


def merge_balanced(spark: SparkSession, root: str) -> DataFrame:
    """The balanced merge with the job's defaults: all classes, quota 1000, one record per shard."""
    return _merge_query(spark, root, "merge-balanced")


def merge_selected_classes(spark: SparkSession, root: str) -> DataFrame:
    """Balanced merge of classes 2-5 and 7: 64 draws each, shards 'train%05d' of 50."""
    return _merge_query(spark, root, "merge-selected", classes="2-5,7", per_class=64, shard_size=50, prefix="train", seed=42)


def interleave_classes_query(spark: SparkSession, root: str, per_class: int = DEFAULT_QUOTA, seed: int = DEFAULT_SEED) -> DataFrame:
    """The interleaved order of a balanced draw: pos, label, draw and the drawn entry."""
    pool = pool_entries(_class_tree(spark, root)).select("rel_path", "label")
    placed = interleave_classes(balance_classes(pool, "rel_path", "label", per_class, seed), "label", "draw", seed)
    return placed.select("pos", "label", "draw", "rel_path", "clock")


def class_label_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Pool entries whose record's own label disagrees with their directory's class."""
    files = _class_tree(spark, root).filter(P.is_record_name("rel_path") & P.class_tree_label("rel_path").isNotNull())
    labelled = record_label(R.first_records(files, ["path", "rel_path"])).withColumn("dir_label", P.class_tree_label("rel_path"))
    differing = labelled.filter(F.col("parsed") & F.col("record_label").isNotNull() & (F.col("record_label") != F.col("dir_label")))
    return tables.once_per_path(differing.select("path", "rel_path", "dir_label", "record_label")).drop("path")


def audit_class_tree(spark: SparkSession, root: str) -> DataFrame:
    """Per directory holding a two-level entry: entries, record files, unreadable, multi-record, mismatches."""
    files = _class_tree(spark, root).filter(P.depth("rel_path") == 2)
    labelled = tables.once_per_path(record_label(R.first_records(files, ["path", "rel_path"])))
    labelled = labelled.withColumn("class_dir", P.first_segment("rel_path")).withColumn("label", P.class_dir_label("class_dir"))
    labelled = labelled.withColumn("is_record", P.is_record_name("rel_path"))
    mismatch = (
        F.col("is_record")
        & F.col("label").isNotNull()
        & F.coalesce(F.col("parsed"), F.lit(False))
        & F.col("record_label").isNotNull()
        & (F.col("record_label") != F.col("label"))
    )
    return labelled.groupBy("class_dir").agg(
        F.first("label").alias("label"),
        F.count(F.lit(1)).alias("entries"),
        F.count(F.when(F.col("is_record"), 1)).alias("record_entries"),
        F.count(F.when(F.col("is_record") & F.col("parsed").isNull(), 1)).alias("unreadable"),
        F.count(F.when(F.col("is_record") & F.col("more_bytes"), 1)).alias("multi_record"),
        F.count(F.when(mismatch, 1)).alias("label_mismatch"),
    )


def class_tree_to_table(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Load readable pool entries into a Parquet table partitioned by label, record bytes included."""
    out = output or new_run_dir(spark, "class-table")
    pool = pool_with_records(_class_tree(spark, root)).filter(F.col("record").isNotNull())
    table = pool.select(
        "rel_path",
        "record",
        F.length("record").cast("bigint").alias("record_length"),
        F.md5("record").alias("record_md5"),
        "label",
    )
    # The rebalance hint gives each class few files and splits a large class over several tasks.
    written = write_table(table.hint("rebalance", "label"), out, partition_by=["label"])
    return written.select("label", "rel_path", "record_length", "record_md5")


def compact_class_tree(spark: SparkSession, root: str, output: str | None = None, shard_size: int = 1000) -> DataFrame:
    """Compact the class tree into per-class shards 'class_%05d/part-%05d.tfrecord' with sidecars."""
    out = output or new_run_dir(spark, "compact-tree")
    files = _class_tree(spark, root)
    pool = pool_readable(files).filter("readable").select("label", "rel_path", "path", "record_md5")
    placed = global_positions(pool, ["label", "rel_path"])
    firsts = placed.groupBy("label").agg(F.min("pos").alias("_first"))
    placed = placed.join(firsts, "label").withColumn("_k", F.col("pos") - F.col("_first"))
    placed = placed.withColumn(
        "shard",
        F.concat(P.class_dir_name("label"), F.lit("/part-"), P.pad5(F.floor(F.col("_k") / shard_size)), F.lit(".tfrecord")),
    ).withColumn("slot", (F.col("_k") % shard_size).cast("bigint"))
    records = fetch_records(placed.select("path", "shard", "slot"), drawn_records(files, placed), "path")
    publish_shards(records, out, "shard", "slot", "record", source_col="path")
    return placed.select("label", "rel_path", "shard", "slot", "record_md5")


def approx_frequent_classes(spark: SparkSession, root: str, support: float = 0.02, floor: float = 0.01) -> DataFrame:
    """Classes holding at least ``support`` of the pool entries, with their sizes.

    One pass of per-class counts combined map-side: memory is bounded by the
    number of distinct classes in a task, never by the pool size.  Classes are
    reported from midway between ``floor`` and ``support``, so every class at
    ``support`` or above is listed and none below ``floor``.
    """
    pool = pool_entries(_class_tree(spark, root)).select("label")
    counts = pool.groupBy("label").agg(F.count(F.lit(1)).alias("est_files")).persist()
    total = counts.agg(F.sum("est_files")).collect()[0][0] or 0
    threshold = total * (support + floor) / 2
    return counts.filter(F.col("est_files") >= F.lit(threshold)).select("label", "est_files")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the entry listing and the sampling plan, over the
# tables registered as views under their names.

CLASS_DIR_LABEL = "TRY_CAST(nullif(regexp_extract(split_part(rel_path, '/', 1), '^(?:class_)?([+-]?[0-9]+)$', 1), '') AS INTEGER)"
RECORD_NAME = (
    "translate(regexp_extract(rel_path, '(\\.[^/.]*)$', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    " IN ('.tfrecord', '')"
)

CLASS_TREE_ENTRIES_SQL = f"""
SELECT DISTINCT rel_path, split_part(rel_path, '/', 1) AS class_dir, {CLASS_DIR_LABEL} AS label
FROM class_tree WHERE len(string_split(rel_path, '/')) = 2 AND {CLASS_DIR_LABEL} IS NOT NULL
"""

POOL_ENTRIES = f"""
    SELECT DISTINCT rel_path, {CLASS_DIR_LABEL} AS label FROM class_tree
    WHERE len(string_split(rel_path, '/')) = 2 AND {CLASS_DIR_LABEL} IS NOT NULL AND {RECORD_NAME}
"""

HASH52 = "('0x' || substr(md5(concat_ws(':', {})), 1, 13))::BIGINT"

DRAW_COUNTS_SQL = f"""
WITH p AS ({POOL_ENTRIES}),
s AS (SELECT *, count(*) OVER (PARTITION BY label) AS n FROM p),
q AS (SELECT *, 1000 // n AS q, 1000 % n AS m FROM s),
r AS (SELECT *, row_number() OVER (PARTITION BY label ORDER BY {HASH52.format("0, 'pick', q, rel_path")}, rel_path) - 1 AS rk FROM q)
SELECT rel_path, label, CAST(q + CASE WHEN rk < m THEN 1 ELSE 0 END AS INTEGER) AS times_drawn FROM r
"""

INTERLEAVED_DRAWS_SQL = f"""
WITH p AS ({POOL_ENTRIES}),
s AS (SELECT *, count(*) OVER (PARTITION BY label) AS n FROM p),
passes AS (SELECT *, unnest(range((1000 + n - 1) // n)) AS pass FROM s),
draws AS (
  SELECT rel_path, label, pass * n - 1 + row_number() OVER (
    PARTITION BY label, pass ORDER BY {HASH52.format("0, 'pick', pass, rel_path")}, rel_path) AS draw
  FROM passes QUALIFY draw < 1000),
clock AS (
  SELECT *, sum(floor(-ln(({HASH52.format("0, 'mix', label, draw")} + 0.5::DOUBLE) / 4503599627370496) * 1048576)::BIGINT)
         OVER (PARTITION BY label ORDER BY draw ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS clock
  FROM draws)
SELECT row_number() OVER (ORDER BY clock, label, draw) - 1 AS pos, label, draw, rel_path, clock FROM clock
"""


def merge_shortfall_per_class(spark: SparkSession, root: str, per_class: int = DEFAULT_QUOTA, seed: int = DEFAULT_SEED) -> DataFrame:
    """Per class, before merging: how many of its draws will be dropped as unreadable.

    Uses the same seeded draw as the balanced merge, so ``kept_draws`` is
    exactly the number of records the class will contribute.
    """
    pool = pool_readable(_class_tree(spark, root)).select("rel_path", "label", "readable")
    drawn = times_drawn(pool, "rel_path", "label", per_class, seed)
    return drawn.groupBy("label").agg(
        F.count(F.lit(1)).alias("pool_size"),
        F.count(F.when(~F.col("readable"), 1)).alias("unreadable_files"),
        F.sum("times_drawn").cast("bigint").alias("draws"),
        F.sum(F.when(~F.col("readable"), F.col("times_drawn")).otherwise(0)).cast("bigint").alias("dropped_draws"),
        F.sum(F.when(F.col("readable"), F.col("times_drawn")).otherwise(0)).cast("bigint").alias("kept_draws"),
    )
