"""Toxicity scores learned by weak supervision.

Words and word beginnings typical of toxic texts make a lexicon.  Slices of it, and
patterns such as shouting, are voters; none is reliable alone.  A generative label model
estimates how often each voter fires on toxic and on clean texts, and which voters fire
together for other reasons.  A linear classifier is trained on the labels it infers.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W\d_]+")
LONG_WORD = re.compile(r"\S{3,}")
BEGINNINGS = (4, 5, 6)
LEXICON_VOTERS = 12
MAX_WORDS = 300_000
FOLDS = 5


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fifth that no label is learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def word_features(word: str) -> tuple[str, ...]:
    return word, *(f"{word[:n]}-" for n in BEGINNINGS if len(word) > n)


def patterns(text: str, hits: int) -> list[bool]:
    """Votes that use no single word: shouting, outcry, and several lexicon hits."""
    shouted = (w for w in LONG_WORD.finditer(text) if w[0].isupper())
    return [len(list(islice(shouted, 5))) == 5,
            text.count("!") + text.count("?") >= 5, hits >= 3, hits >= 6]


class Features:
    """Finds a lexicon's entries in texts; remembers which words have any."""

    def __init__(self, lexicon: list[str]):
        self.places = {feature: i for i, feature in enumerate(lexicon)}
        self.known: dict[str, tuple[int, ...]] = {}

    def of(self, text: str) -> set[int]:
        if len(self.known) > MAX_WORDS:
            self.known.clear()
        found: set[int] = set()
        for word in set(WORD.findall(text.lower())):
            if (places := self.known.get(word)) is None:
                places = tuple(self.places[f] for f in word_features(word) if f in self.places)
                self.known[word] = places
            found.update(places)
        return found


@dataclass
class ToxicityModel:
    lexicon: list[str]
    weights: np.ndarray  # one for each entry of the lexicon, then the intercept


def training_rows(docs: DataFrame, labels: DataFrame, sample_rows: int) -> DataFrame:
    """At most ``sample_rows`` labelled texts outside the held-out fifth, by hash of their id."""
    known = (labels.select("doc_id", F.col("toxic").cast("int").alias("toxic"))
             .where(F.isnotnull("toxic") & F.isnotnull("doc_id") & ~held_out(F.col("doc_id")))
             .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(
        F.broadcast(known), "doc_id").select("text", "toxic")


def toxic_lexicon(rows: DataFrame) -> list[str]:
    """Features that toxic texts hold too often for chance, most telling first.

    The likelihood ratio has to exceed the number of features tried.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            held: dict[str, list[int]] = {"": [0, 0]}
            for text, toxic in zip(batch["text"], batch["toxic"]):
                found = {f for w in set(WORD.findall(text.lower())) for f in word_features(w)}
                for feature in found | {""}:
                    held.setdefault(feature, [0, 0])[toxic > 0] += 1
            yield pd.DataFrame([(f, c, t) for f, (c, t) in held.items()],
                               columns=["feature", "clean", "toxic"])

    counts = (rows.mapInPandas(count, "feature string, clean long, toxic long").groupBy("feature")
              .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).persist())
    texts = counts.where("feature = ''").first()
    if texts is None or not texts["toxic"] or not texts["clean"]:
        counts.unpersist()
        return []
    share = texts["toxic"] / (texts["toxic"] + texts["clean"])
    part = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    ratio = (F.col("toxic") * F.log(part / share)
             + F.when(F.col("clean") > 0, F.col("clean") * F.log((1 - part) / (1 - share))).otherwise(0))
    telling = (counts.where((F.col("feature") != "") & (F.col("toxic") > 2) & (part > share))
               .withColumn("ratio", ratio).where(F.col("ratio") > math.log(counts.count()))
               .orderBy(F.desc("ratio"), "feature").toPandas())
    counts.unpersist()
    return list(telling["feature"])


def correlated_groups(votes: np.ndarray, belief: np.ndarray, limit: float = 0.3) -> list[list[int]]:
    """Voters grouped where they fire together more than the inferred labels explain."""
    left = votes - np.where(belief[:, None] > 0.5, np.average(votes, axis=0, weights=belief + 1e-9),
                            np.average(votes, axis=0, weights=1 - belief + 1e-9))
    spread = np.sqrt((left ** 2).mean(axis=0)) + 1e-6
    related = np.abs(left.T @ left / len(left)) / np.outer(spread, spread) > limit
    groups, free = [], set(range(votes.shape[1]))
    while free:
        group, todo = [], [min(free)]
        while todo:
            if (voter := todo.pop()) in free:
                free.discard(voter)
                group.append(voter)
                todo += [v for v in np.flatnonzero(related[voter]) if v in free]
        groups.append(sorted(group))
    return groups


def inferred_labels(votes: np.ndarray, marked: np.ndarray, rounds: int = 25) -> np.ndarray:
    """Each text's probability of being toxic under the generative label model.

    The given labels are one more voter, whose errors are estimated like the others'.  The
    evidence of voters that are correlated beyond the label is averaged within their group.
    """
    belief = np.where(marked > 0, 0.95, 0.05)
    voters = np.column_stack([votes, marked > 0]).astype(float)
    for step in range(rounds):
        if step % 5 == 0:
            groups = correlated_groups(votes.astype(float), belief)
            shares = np.ones(voters.shape[1])
            for group in groups:
                shares[group] = 1 / len(group)
        fires = [(voters * w[:, None]).sum(axis=0) + 0.5 for w in (1 - belief, belief)]
        rates = [np.clip(f / (w.sum() + 1), 1e-4, 1 - 1e-4) for f, w in zip(fires, (1 - belief, belief))]
        rates[1][-1], rates[0][-1] = min(rates[1][-1], 0.98), max(rates[0][-1], 0.02)
        evidence = (voters * np.log(rates[1] / rates[0])
                    + (1 - voters) * np.log((1 - rates[1]) / (1 - rates[0]))) @ shares
        prior = np.clip(belief.mean(), 1e-3, 1 - 1e-3)
        belief = 1 / (1 + np.exp(-np.clip(evidence + np.log(prior / (1 - prior)), -30, 30)))
    return belief


def train_linear(hits: list[np.ndarray], belief: np.ndarray, size: int, steps: int = 1500) -> np.ndarray:
    """Logistic regression on soft labels, by accelerated gradient steps.

    Only the entries that texts hold are stored, so the lexicon may be of any size.
    """
    rows, entries = np.repeat(np.arange(len(hits)), [len(h) for h in hits]), np.concatenate(hits)

    def sums(weights: np.ndarray) -> np.ndarray:
        return np.bincount(rows, weights[entries], len(hits)) + weights[size]

    def by_entry(values: np.ndarray) -> np.ndarray:
        return np.append(np.bincount(entries, values[rows], size), values.sum())

    direction = np.ones(size + 1)
    for _ in range(20):  # the steepest curvature bounds the step
        direction = by_entry(sums(direction / np.linalg.norm(direction)))
    rate = 4 * len(hits) / np.linalg.norm(direction)
    weights = ahead = np.zeros(size + 1)
    for step in range(steps):
        slope = by_entry(1 / (1 + np.exp(-sums(ahead))) - belief) / len(hits)
        new = ahead - rate * (slope + 1e-5 * ahead)
        ahead, weights = new + step / (step + 3) * (new - weights), new
    return weights


def train_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000) -> ToxicityModel:
    """Learn from at most ``sample_rows`` labelled documents, none of the held-out fifth.

    Without toxic and clean examples the model scores every text 0.
    """
    rows = training_rows(docs, labels, sample_rows)
    lexicon = toxic_lexicon(rows)
    if not lexicon:
        return ToxicityModel([], np.array([-20.0]))

    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        features = Features(lexicon)
        for batch in batches:
            found = [features.of(text) for text in batch["text"]]
            yield pd.DataFrame({"hits": [sorted(f) for f in found], "toxic": batch["toxic"],
                                "patterns": [patterns(t, len(f)) for t, f in zip(batch["text"], found)]})

    sample = rows.mapInPandas(vote, "hits array<int>, toxic int, patterns array<boolean>").toPandas()
    hits = [np.array(h, "i4") for h in sample["hits"]]
    slices = np.array([np.bincount(h % LEXICON_VOTERS, minlength=LEXICON_VOTERS) > 0 for h in hits])
    votes = np.column_stack([slices, np.stack(sample["patterns"])])
    belief = inferred_labels(votes, sample["toxic"].to_numpy())
    return ToxicityModel(lexicon, train_linear(hits, belief, len(lexicon)))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add to every row of ``docs``, as ``row``, its ``score`` from 0 to 1.

    The score depends on the text alone; NULL and empty texts score like texts without
    any entry of the lexicon.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        features, weights = Features(shared.value.lexicon), shared.value.weights
        for batch in texts:
            sums = np.array([sum(weights[i] for i in sorted(features.of(t or ""))) for t in batch], float)
            yield pd.Series(1 / (1 + np.exp(-np.clip(sums + weights[-1], -30, 30))))

    scored = F.pandas_udf(score, "double")
    return docs.select(F.struct("*").alias("row")).select("row", scored("row.text").alias("score"))
