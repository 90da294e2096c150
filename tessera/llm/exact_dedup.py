"""Exact deduplication of texts as a stream with keyed state on disk.

Arriving documents are reduced to a digest, a stable identifier and a locator
of their content (file and row).  A streaming aggregation keeps one entry per
digest in a RocksDB state store, without expiry: the row that stays and the
number of rows seen.  Documents that hit an existing digest are then compared
with the kept document by their full text, so a digest collision never drops
a document.  With a ``state_dir``, the state outlives the run and later runs
see the documents of earlier ones; their texts are then kept beside the state,
where a hit finds the one to compare with.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import WHITE, table, text_or_empty, written
from tessera.session import new_run_dir, prepare

_STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Each partition has a store of its own; without this, each reserves megabytes for logs that stay small.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def sha256_of(text: Column) -> Column:
    return F.sha2(text, 256)


def normalised() -> Column:
    """The text without any space, tab, line or page break; null counts as empty."""
    return F.regexp_replace(text_or_empty(), f"{WHITE}+", "")


def mark_exact_copies(docs: DataFrame, state_dir: str | None = None, digest: Callable[[Column], Column] = sha256_of) -> DataFrame:
    """Group documents whose texts are equal but for white space, and pick the one that stays.

    Of equal texts the longest original stays, then the smallest ``doc_id``
    (null last), then the first stored row, so exactly one row of a group is
    kept even if whole rows repeat.  Null texts are equal to empty ones.
    Other columns of ``docs`` play no part, whatever their names; an empty
    table gives an empty result.  With a ``state_dir``, groups include the
    documents of earlier runs, but only rows of ``docs`` are returned.

    Returns ``doc_id, keep_id, group_size, kept, text_digest, file, row``, one
    row per input row; ``file`` and ``row`` locate it in the stored table.
    """
    docs = _stored(docs)
    spark = docs.sparkSession
    place = docs.metadataColumn("_metadata")
    run = new_run_dir(spark, "exact-dedup")
    batch = run.rsplit("-", 1)[-1]
    texts = docs.select(
        "doc_id",
        place["file_path"].alias("file"),
        place["row_index"].alias("row"),
        F.lit(batch).alias("batch"),
        F.length(text_or_empty()).alias("n_chars"),
        normalised().alias("content"),
    ).withColumn("text_digest", digest(F.col("content")))
    arrivals = f"{state_dir or run}/arrivals"

    def stored_texts(batches: list[str]) -> DataFrame:
        return spark.read.schema(texts.schema).parquet(*[f"{arrivals}/{name}" for name in batches])

    narrow = texts.drop("content")
    (texts if state_dir else narrow).write.parquet(f"{arrivals}/{batch}")
    arrived = spark.read.schema(narrow.schema).parquet(f"{arrivals}/{batch}")
    groups = _update_state(arrived, state_dir or run, run)

    repeated = groups.filter("group_size > 1")
    hits = written((stored_texts([batch]) if state_dir else texts).drop("batch").join(repeated, "text_digest"), "digest-hits")
    original = [F.col("text_digest"), F.col("content").alias("original")]
    originals = hits.filter(_stays()).select(*original)
    if state_dir:
        elsewhere = repeated.filter(F.col("keep.batch") != batch)
        # One name per earlier run at most.
        runs = [r[0] for r in elsewhere.select("keep.batch").distinct().collect()]
        if runs:
            earlier = stored_texts(runs).join(elsewhere, "text_digest").filter(_stays() & (F.col("batch") == F.col("keep.batch")))
            originals = originals.unionByName(earlier.select(*original))
    collided = hits.join(originals, "text_digest").filter("content <> original").select("text_digest")
    collided = written(collided, "digest-collisions")
    if collided.isEmpty():
        return _decide(arrived, groups, "text_digest")
    clear = _decide(arrived.join(collided, "text_digest", "left_anti"), groups, "text_digest")
    apart = hits.drop("keep", "group_size").join(collided, "text_digest", "left_semi")
    members = apart.withColumn("batch", F.lit(batch))
    if state_dir:
        everything = spark.read.schema(texts.schema).option("recursiveFileLookup", "true").parquet(arrivals)
        members = everything.join(collided, "text_digest", "left_semi")
    return clear.unionByName(_decide(apart, members.groupBy("content").agg(*_entry()), "content"))


def _stored(docs: DataFrame) -> DataFrame:
    """``docs`` as read from files, which gives every row a locator of its own; written first if it was not.

    Only columns may have been picked or computed and rows left out since the
    files were read: after ``explode``, joins or unions, rows share locators.
    """
    prepare(docs.sparkSession)
    plan = docs._jdf.queryExecution().analyzed()
    repeatable = plan.deterministic()
    while plan.nodeName() in ("Project", "Filter", "SubqueryAlias"):
        plan = plan.children().head()
    if repeatable and plan.nodeName().startswith("LogicalRelation"):
        try:
            docs.select(docs.metadataColumn("_metadata")["row_index"])
            return docs
        except AnalysisException:
            pass
    return written(docs, "documents")


def _stays() -> Column:
    """Whether a row is the one that its group's entry keeps."""
    return (F.col("file") == F.col("keep.file")) & (F.col("row") == F.col("keep.row"))


def _entry() -> list[Column]:
    """What the state keeps per digest: the row that stays and how many rows were seen."""
    order = F.struct((-F.col("n_chars")).alias("longest"), F.col("doc_id").isNull().alias("unnamed"), "doc_id", "file", "row", "batch")
    return [F.min(order).alias("keep"), F.count(F.lit(1)).alias("group_size")]


def _update_state(arrived: DataFrame, state_dir: str, run: str) -> DataFrame:
    """Feed new arrivals to the keyed state and return the entries they touched."""
    spark = arrived.sparkSession
    arrivals = spark.readStream.schema(arrived.schema).option("recursiveFileLookup", "true").parquet(state_dir + "/arrivals")
    state = arrivals.groupBy("text_digest").agg(*_entry())

    def keep(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{run}/entries/batch={number}")

    before = {key: spark.conf.get(key, None) for key in _STATE_STORE}
    for key, value in _STATE_STORE.items():
        spark.conf.set(key, value)
    try:
        query = (
            state.writeStream.outputMode("update")
            .option("checkpointLocation", state_dir + "/state")
            .trigger(availableNow=True)
            .foreachBatch(keep)
            .start()
        )
        query.awaitTermination()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    touched = spark.read.schema(state.schema.add("batch", "long")).parquet(f"{run}/entries")
    latest = touched.groupBy("text_digest").agg(F.max_by(F.struct("keep", "group_size"), "batch").alias("e"))
    # Written, so that joins with it can split a digest that very many documents share.
    return written(latest.select("text_digest", "e.keep", "e.group_size"), "digest-groups")


def _decide(rows: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    joined = rows.join(groups, key)
    return joined.select("doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size", _stays().alias("kept"), "text_digest", "file", "row")


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The documents that stay, with all their columns."""
    docs = _stored(docs)
    kept = mark_exact_copies(docs).filter("kept").select(F.col("file").alias("_kept_file"), F.col("row").alias("_kept_row"))
    place = docs.metadataColumn("_metadata")
    return docs.join(kept, (place["file_path"] == kept["_kept_file"]) & (place["row_index"] == kept["_kept_row"]), "left_semi")


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Exact copies among all documents: the row that stays for each, and its group's size."""
    marked = mark_exact_copies(table(spark, root, "documents"))
    return marked.select("doc_id", "keep_id", "group_size", "kept", F.col("text_digest").alias("text_sha256"))
