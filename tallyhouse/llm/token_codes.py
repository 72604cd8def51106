"""Token files with directly addressable codes: any token is read without decoding a block.

A file is a Parquet table of segments in document order.  Each id is split into 8-bit
chunks; level 0 holds every id's lowest chunk, and level n + 1 holds the next chunk of
the ids that go on beyond level n.  A level's bitmap says which ids go on, and its rank
directory counts those before every 512th, which gives an id's place in the next level.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.llm.tokens import encoder

RANK_STEP = 512
SEGMENT_TOKENS = 1 << 20
LEVELS = "levels array<struct<chunks: binary, more: binary, ranks: binary>>"
SEGMENT = ("shard int, shard_start long, n_tokens long, null_ids int, doc_ids array<long>, "
           f"doc_tokens array<long>, {LEVELS}")


def encode_levels(ids: np.ndarray) -> list[dict]:
    levels, rest = [], ids
    while True:
        more = rest > 255
        counts = np.add.reduceat(more, np.arange(0, len(more), RANK_STEP), dtype="u4") \
            if len(more) else np.zeros(0, "u4")
        levels.append({
            "chunks": (rest & 255).astype("u1").tobytes(),
            "more": np.packbits(more, bitorder="little").tobytes(),
            "ranks": np.concatenate([[0], np.cumsum(counts)]).astype("<u4").tobytes(),
        })
        if not more.any():
            return levels
        rest = rest[more] >> 8


def decode_levels(levels) -> np.ndarray:
    """All ids of a segment."""
    above = np.zeros(0, "u4")
    for level in reversed(list(levels)):
        ids = np.frombuffer(level["chunks"], "u1").astype("u4")
        more = np.unpackbits(np.frombuffer(level["more"], "u1"), count=len(ids), bitorder="little")
        ids[more == 1] |= above << 8
        above = ids
    return above


def token_at(levels, position: int) -> int:
    """One id, by one chunk, bit and rank per level."""
    value = 0
    for n, level in enumerate(levels):
        value |= level["chunks"][position] << 8 * n
        if not level["more"][position >> 3] >> (position & 7) & 1:
            break
        block = position // RANK_STEP
        bitmap = np.frombuffer(level["more"], "u1")[block * RANK_STEP // 8:position // 8 + 1]
        before = np.unpackbits(bitmap, bitorder="little")[:position - block * RANK_STEP].sum()
        position = int(np.frombuffer(level["ranks"], "<u4")[block]) + int(before)
    return value


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode every text, append ``end_id`` and write the ids in ascending doc_id order.

    A NULL text is an empty one.  NULL ids come first; rows with one id follow each other
    in the order of their texts' hashes.
    """

    def segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, start = TaskContext.get().partitionId(), 0
        nulls, docs_in, held = 0, [], []
        end = np.array([end_id], "<u4").tobytes()

        def segment() -> pd.DataFrame:
            ids = np.frombuffer(b"".join(held), "<u4")
            return pd.DataFrame([{
                "shard": shard, "shard_start": start, "n_tokens": len(ids), "null_ids": nulls,
                "doc_ids": docs_in, "doc_tokens": [len(x) // 4 for x in held], "levels": encode_levels(ids)}])

        size = 0
        for batch in batches:
            for doc_id, no_id, ids in zip(
                    batch["doc_id"], batch["no_id"], encoder(tokenizer).encode_each(batch["text"])):
                held.append(ids + end)
                docs_in.append(doc_id)
                nulls += no_id
                size += len(held[-1]) // 4
                if size >= SEGMENT_TOKENS:
                    yield segment()
                    start, size = start + size, 0
                    nulls, docs_in, held = 0, [], []
        if held:
            yield segment()

    order = ["doc_id", F.xxhash64("text")]
    (docs.select(F.col("doc_id").cast("long"), "text")
     .repartitionByRange(*order).sortWithinPartitions(*order)
     .select(F.coalesce("doc_id", F.lit(0)).alias("doc_id"), F.isnull("doc_id").alias("no_id"), "text")
     .mapInPandas(segments, SEGMENT).write.option("compression", "zstd").parquet(path))


def shard_starts(files: DataFrame) -> DataFrame:
    """The number of ids before each shard: a row for each task that wrote, so few."""
    sizes = files.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select("shard", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents of the files: doc_id, start, ids (little-endian unsigned 32-bit)."""

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids = decode_levels(row.levels).astype("<u4")
                ends = np.cumsum(row.doc_tokens)
                starts = ends - row.doc_tokens
                known = np.arange(len(ends)) >= row.null_ids  # NULL ids come first
                yield pd.DataFrame({
                    "doc_id": pd.Series(row.doc_ids, dtype="Int64").where(known),
                    "start": starts + row.before + row.shard_start,
                    "ids": [ids[a:b].tobytes() for a, b in zip(starts, ends)]})

    files = spark.read.schema(SEGMENT).parquet(path)
    return (files.join(F.broadcast(shard_starts(files)), "shard")
            .mapInPandas(documents, "doc_id long, start long, ids binary"))


def read_token(spark: SparkSession, path: str, position: int) -> int:
    """The id at a position of the whole corpus, from the one segment that holds it."""
    files = spark.read.schema(SEGMENT).parquet(path)
    at = F.lit(position) - F.col("before") - F.col("shard_start")
    row = (files.join(F.broadcast(shard_starts(files)), "shard")
           .where((at >= 0) & (at < F.col("n_tokens"))).select("levels", at.alias("at")).first())
    if row is None:
        raise IndexError(position)
    return token_at(row["levels"], row["at"])
