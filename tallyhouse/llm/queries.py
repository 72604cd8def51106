"""The operators applied to whole tables: functions of ``(spark, folder)``.

``folder`` holds one Parquet table per name (``documents.parquet`` and so on).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.exact_search import nearest_by_product
from tallyhouse.llm.mixing import draw_copies
from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.personal_data import find_personal_data, personal_digest
from tallyhouse.llm.piece_counts import count_pieces
from tallyhouse.llm.projected_search import nearest_by_cosine
from tallyhouse.llm.quality import score_quality, train_quality
from tallyhouse.llm.secrets import find_secrets, secret_digest
from tallyhouse.llm.shingle_join import near_duplicates
from tallyhouse.llm.storage import work_folder
from tallyhouse.llm.token_codes import read_tokens, write_token_files
from tallyhouse.llm.tokens import tokenizer_path
from tallyhouse.llm.toxicity import held_out, score_toxicity, train_toxicity


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The words that a mix of all sources takes from each document."""
    return draw_copies(documents(spark, folder)).select(
        "row.doc_id", "size", "source_size", "target",
        (F.col("size") * F.col("copies")).alias("taken"), "copies")


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place and checksum in the token files written from all texts."""
    path = work_folder(spark, "token-files")
    write_token_files(documents(spark, folder), path, tokenizer_path("word_bpe_49k.json"), end_id=2)
    return read_tokens(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document in training sequences of 2048 tokens."""
    return piece_digests(pack_documents(
        documents(spark, folder), tokenizer_path("byte_bpe_50k.json"), end_id=1))


def piece_digests(pieces: DataFrame) -> DataFrame:
    return pieces.select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "document")


def word_piece_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and greedy word pieces of every document."""
    return count_pieces(documents(spark, folder), tokenizer_path("word_bpe_49k.json"))


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 largest integer inner products of every hundredth embedding, among all."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest_by_product(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """5 near neighbours by cosine of every fiftieth embedding, among all."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest_by_cosine(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicate documents that each document belongs to."""
    return near_duplicates(documents(spark, folder)).drop("text_key")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds secrets."""
    return secret_digest(find_secrets(documents(spark, folder)))


def personal_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data."""
    return personal_digest(find_personal_data(documents(spark, folder)))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, learned from labels outside the held-out fifth."""
    docs = documents(spark, folder)
    model = train_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return score_toxicity(docs, model).select(
        "row.doc_id", held_out(F.col("row.doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality, learned from labels outside the held-out fifth.

    Few texts are bad, and losing a good one costs more, so 0.3 is enough to pass.
    """
    docs = documents(spark, folder)
    weights = train_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return score_quality(docs, weights).select(
        "row.doc_id", held_out(F.col("row.doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))
