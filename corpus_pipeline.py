"""A training corpus from raw documents: toxic texts and near copies go, secrets are
blanked out, sources are mixed, and the rest is packed into sequences.

Each stage takes (spark, docs, sf_dir) and returns the documents it keeps, with the
columns of ``documents``; the last one returns the packed sequences. Stages that need labels
read them from ``sf_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climhaz.llm.mixing import in_mix_order, mix_sources
from climhaz.llm.near_duplicates import near_duplicates
from climhaz.llm.packing import pack_documents
from climhaz.llm.secrets import find_secrets, redact
from climhaz.llm.storage import stored, table, with_places
from climhaz.llm.toxicity import score_toxicity, train_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are less likely toxic than not."""
    model = train_toxicity(docs, table(spark, sf_dir, "labels"))
    return score_toxicity(docs, model).where("toxicity < 0.5").drop("toxicity")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies over runs of five words.

    Ids tell documents apart. Where an id is missing or repeated, the id and the text do,
    and rows equal in both are one document.
    """
    shared = docs.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL").select(F.col("doc_id").alias("_shared"))
    shared = stored(shared, "shared-ids")
    is_shared = F.col("doc_id").eqNullSafe(F.col("_shared"))
    plain = docs.join(shared, is_shared, "left_anti").withColumn("_key", F.col("doc_id").cast("long"))
    others = docs.join(shared, is_shared, "left_semi").withColumn("_key", F.xxhash64("doc_id", "text")).dropDuplicates(["_key"])
    keyed = plain.unionByName(others)
    found = near_duplicates(keyed.select(F.col("_key").alias("doc_id"), "text"), words=5)
    copies = stored(found.where("NOT kept").select(F.col("doc_id").alias("_key")), "near-copies")
    return keyed.join(copies, "_key", "left_anti").select(docs.columns)


def blank_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret."""
    clean = find_secrets(docs).withColumn("text", redact(F.col("text"), F.col("secrets"))).drop("secrets")
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents in an order that interleaves the sources by their weights."""
    return in_mix_order(mix_sources(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document in the training sequences, which follow the order of the stored
    documents: reading them by ``bin_id`` keeps the sources in their shares."""
    return pack_documents(with_places(docs, "_place"), order="_place")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("secrets", blank_secrets),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written and read again."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
