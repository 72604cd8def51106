"""Held-out accuracy of the quality classifier on texts made up for the test."""

import random
import zlib

import numpy as np
import pytest

from tallyhouse.llm.quality import INTERCEPT, WordGrams, score_quality, train_quality

LABELS = "doc_id long, quality int, toxic int"


def made_up(rng, good):
    words = ["".join(rng.choices("abcdefghiklmnorstu", k=rng.randint(2, 9))) for _ in range(rng.randint(20, 60))]
    if good:
        return " ".join(words).capitalize() + "."
    return rng.choice([" | ".join(words), "!! ".join(words).upper(), " ".join(w for w in words[:9] for _ in range(7))])


def test_held_out_texts(spark, documents):
    rng = random.Random(4)
    rows = [(n, made_up(rng, n % 4 > 0), "a") for n in range(1500)]
    labels = [(n, int(n % 4 > 0), 0) for n in range(1500)]
    odd = [(9000, None, "a"), (9001, "", "a"), (9002, " \n", None), (None, rows[1][1], "a"), rows[0],
           (9003, "word " * 40_000, "a")]
    labels += [(9000, None, None), (None, 0, 1), labels[0], (9004, 1, 0)]
    table = documents(rows + odd)
    weights = train_quality(table, spark.createDataFrame(labels, LABELS))
    scores = score_quality(table, weights).selectExpr("row.doc_id", "score").collect()
    assert len(scores) == len(rows + odd) and all(0 <= r.score <= 1 for r in scores)
    tested = [r for r in scores if r.doc_id is not None and r.doc_id < 1500 and zlib.crc32(str(r.doc_id).encode()) % 5 == 0]
    assert len(tested) > 250
    assert sum((r.score >= 0.5) == (r.doc_id % 4 > 0) for r in tested) >= 0.97 * len(tested)
    blank = {r.score for r in scores if r.doc_id in (9000, 9001, 9002)}
    assert len(blank) == 1
    assert [r.score < 0.5 for r in scores if r.doc_id == 9003] == [True]
    assert np.count_nonzero(weights) < 0.05 * len(weights)  # most n-grams never earn a weight


def test_without_labels(spark, documents):
    table = documents([(1, "some text", "a")])
    weights = train_quality(table, spark.createDataFrame([], LABELS))
    assert [r.score for r in score_quality(table, weights).collect()] == [0.5]
    assert score_quality(table.limit(0), weights).count() == 0


def test_vectors_have_length_one_and_mark_repetition():
    grams = WordGrams()
    places, values = grams.of("to be or not to be")
    assert places[-1] == INTERCEPT and (values[:-1] ** 2).sum() == pytest.approx(1)
    a, b = (set(grams.of(f"{w} {w} {w} {w}")[0]) for w in ("blue", "green"))
    assert len(a & b) >= 3
