"""A training corpus from raw documents: five stages, each over all that the one before kept.

Toxic documents go, one document of each group of near duplicates stays, personal data is
replaced by its kind, sources are repeated or thinned to their target weights, and the
result is packed into training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.mixing import mix_sources
from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.personal_data import find_personal_data, redact
from tallyhouse.llm.shingle_join import duplicate_groups
from tallyhouse.llm.storage import broadcast_if_small, keep
from tallyhouse.llm.tokens import tokenizer_path
from tallyhouse.llm.toxicity import score_toxicity, train_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier scores below one half."""
    model = train_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_toxicity(docs, model).where("score < 0.5").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near duplicates.

    If several rows of a group have that doc_id, one of them stays.  Documents without words
    or without a doc_id stay; rows equal in all columns count once.
    """
    groups = keep(duplicate_groups(docs).where("doc_id IS NOT NULL AND n_shingles > 0"), "groups")
    lowest = groups.where("doc_id = component_id")
    shared = keep(lowest.groupBy("root").agg(F.min("text_key").alias("first"), F.max("text_key").alias("last"))
                  .where("first < last"), "shared-ids")
    others = (groups.where("component_id < doc_id").select("doc_id", "text_key")
              .union(lowest.join(broadcast_if_small(shared), "root").where("text_key > first")
                     .select("doc_id", "text_key")).distinct())

    # What is left of a group has one doc_id and text, but may differ in other columns.
    grouped = F.isnotnull("doc_id") & F.coalesce(F.col("text").rlike(r"\S"), F.lit(False))
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.struct("*").alias("row"),
                       F.when(~grouped, F.struct("*")).alias("alone"))
    return (rows.join(others, ["doc_id", "text_key"], "left_anti").groupBy("doc_id", "text_key", "alone")
            .agg(F.min("row").alias("row")).select("row.*"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    clean = redact(find_personal_data(docs))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as its source's target weight asks for."""
    return mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of 2048 tokens, as pieces of documents with their ids."""
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json"), end_id=1)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", replace_personal_data),
    ("source_mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir), name)
    return docs
