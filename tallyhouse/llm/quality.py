"""Text quality by logistic regression on hashed word n-grams.

The weights are learned by follow-the-regularised-leader updates: every n-gram keeps its own sum
of gradients and of their squares, rare ones learn in larger steps, and weights that the evidence
doesn't carry stay exactly 0.  A text's score is a sparse dot product.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.storage import keep
from tallyhouse.llm.toxicity import held_out

TOKEN = re.compile(r"\w+|[^\w\s]+")
BUCKET_BITS = 20
INTERCEPT = 1 << BUCKET_BITS
LONGEST = 2  # tokens in an n-gram
MAX_WORDS = 1_000_000
REPEATED = 1
MIXERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


class WordHashes(dict):
    """Hashes of tokens, worked out when first asked for."""

    def __missing__(self, token: str) -> int:
        self[token] = value = crc32(token.encode()) + 2
        return value


class WordGrams:
    """Turns texts into sparse vectors of length 1 with a place for each hashed n-gram.

    Tokens are words and runs of punctuation.  One that repeats either of the two before it
    counts as a repetition, whatever the word, so that texts which go round in circles look alike.
    """

    def __init__(self):
        self.known = WordHashes()

    def of(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        if len(self.known) > MAX_WORDS:
            self.known.clear()
        tokens = TOKEN.findall(text or "")
        hashes = np.fromiter(map(self.known.__getitem__, tokens), "u8", len(tokens))
        marked = hashes.copy()
        for back in (1, 2):
            marked[back:][hashes[back:] == hashes[:-back]] = REPEATED
        grams, mixed = [], np.zeros(len(tokens), "u8")
        for n in range(min(LONGEST, len(tokens))):
            mixed = (mixed[:len(tokens) - n] * np.uint64(MIXERS[0]) + marked[n:] + np.uint64(n)) * np.uint64(MIXERS[1])
            mixed ^= mixed >> np.uint64(29)
            grams.append(mixed >> np.uint64(64 - BUCKET_BITS))
        places, counts = np.unique(np.concatenate([np.zeros(0, "u8"), *grams]), return_counts=True)
        return (np.append(places, INTERCEPT).astype("i4"),
                np.append(np.sqrt(counts / max(1, counts.sum())), 1).astype("f4"))


class RegularisedLeader:
    """Logistic regression that sees one example after another."""

    def __init__(self, rate: float = 1.0, least: float = 0.1, shrink: float = 0.01):
        self.rate, self.least, self.shrink = rate, least, shrink
        self.slopes, self.squares = np.zeros(INTERCEPT + 1), np.zeros(INTERCEPT + 1)

    def weights(self, places) -> np.ndarray:
        slopes = self.slopes[places]
        beyond = np.sign(slopes) * np.maximum(np.abs(slopes) - self.least, 0)
        return -beyond / ((1 + np.sqrt(self.squares[places])) / self.rate + self.shrink)

    def learn(self, places: np.ndarray, values: np.ndarray, good: int) -> None:
        weights = self.weights(places)
        slope = (chance((weights * values).sum()) - good) * values
        squares = self.squares[places]
        steps = (np.sqrt(squares + slope ** 2) - np.sqrt(squares)) / self.rate
        self.slopes[places] += slope - steps * weights
        self.squares[places] += slope ** 2


def chance(evidence):
    return 1 / (1 + np.exp(-np.clip(evidence, -30, 30)))


def labelled_vectors(docs: DataFrame, labels: DataFrame, sample_rows: int) -> DataFrame:
    """Vectors of at most ``sample_rows`` labelled documents outside the held-out fifth, by hash of their id.

    If several rows have one doc_id, one of them counts, and the lowest of its labels.
    """
    known = (labels.select("doc_id", (F.col("quality") > 0).cast("int").alias("good"))
             .where(F.isnotnull("good") & F.isnotnull("doc_id") & ~held_out(F.col("doc_id")))
             .groupBy("doc_id").agg(F.min("good").alias("good"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))

    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        grams = WordGrams()
        for batch in batches:
            found = [grams.of(text) for text in batch["text"]]
            yield batch[["doc_id", "good"]].assign(
                places=[p.tobytes() for p, _ in found], values=[v.tobytes() for _, v in found])

    found = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").mapInPandas(
        vectors, "doc_id long, good int, places binary, `values` binary")
    return (found.groupBy("doc_id", "good").agg(F.min(F.struct("places", "values")).alias("vector"))
            .select("good", "vector.*", F.xxhash64("doc_id").alias("turn")))


def train_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = 10_000, passes: int = 3) -> np.ndarray:
    """Learn the weights of all n-grams from at most ``sample_rows`` labelled documents.

    The examples are read one partition at a time in every pass.  Without any labels all
    weights are 0, and every text scores one half.
    """
    examples = keep(labelled_vectors(docs, labels, sample_rows).orderBy("turn"), "quality-examples")
    model = RegularisedLeader()
    for _ in range(passes):
        for row in examples.toLocalIterator():
            model.learn(np.frombuffer(row["places"], "i4"), np.frombuffer(row["values"], "f4"), row["good"])
    return model.weights(slice(None)).astype("f4")


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add to every row of ``docs``, as ``row``, its ``score`` from 0 to 1; higher is better.

    The score depends on the text alone.  NULL, empty and blank texts get the score that the
    intercept gives.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        grams, learned = WordGrams(), shared.value
        for batch in texts:
            vectors = map(grams.of, batch)
            yield pd.Series(chance(np.array([(learned[p] * v).sum(dtype="f8") for p, v in vectors], "f8")))

    scored = F.pandas_udf(score, "double")
    return docs.select(F.struct("*").alias("row")).select("row", scored("row.text").alias("score"))
