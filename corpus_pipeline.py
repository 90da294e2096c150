"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, root)`` and returns a table; all but the last
return the columns of ``documents``.  Stage results are written before the next
stage reads them, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.llm.exact_dedup import drop_exact_copies
from tessera.llm.mixing import taken_documents
from tessera.llm.packing import pack_documents
from tessera.llm.simhash import drop_near_copies
from tessera.llm.tables import table, written
from tessera.llm.toxicity import drop_toxic


def without_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity classifier rejects go."""
    return drop_toxic(docs, table(spark, root, "labels"))


def without_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document stays of those with equal texts."""
    return drop_exact_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document stays of each group linked by near-equal fingerprints."""
    return drop_near_copies(docs, shingle_words=3, max_bits=3)


def mixed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Each document as often as its source's target weight takes it."""
    return taken_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenised pieces with their tokens and places in the training sequences."""
    return pack_documents(docs, with_ids=True)


STAGES = [
    ("toxicity", without_toxic),
    ("exact copies", without_exact_copies),
    ("near copies", without_near_copies),
    ("source mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages, applied to the whole of ``documents``."""
    docs = table(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = written(stage(spark, docs, root), f"pipeline-{number}")
    return docs
