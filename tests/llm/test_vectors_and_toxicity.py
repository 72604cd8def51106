"""Vector searches against brute force, and held-out accuracy of the toxicity classifier."""

import random
import zlib

import numpy as np
import pytest

from tallyhouse.llm import exact_search
from tallyhouse.llm.exact_search import nearest_by_product
from tallyhouse.llm.projected_search import chi_square_share, nearest_by_cosine
from tallyhouse.llm.toxicity import held_out, patterns, score_toxicity, train_toxicity

VECTORS = "vec_id long, embedding array<float>, label int, id int, uid string"


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(9)
    centres = rng.standard_normal((12, 16))
    rows = [(n, [float(np.float32(x)) for x in centres[n % 12] + rng.standard_normal(16) * 0.4]) for n in range(1500)]
    rows += [(n, rows[100][1]) for n in range(1500, 1530)]  # many ties
    odd = [(2000, None), (2001, []), (2002, [None] * 16), (2003, [float("nan")] * 16), (2004, [0.0] * 16),
           (None, [1.0] * 16), (2005, [1.0, 2.0]), (2006, [float("inf")] + [0.0] * 15)]
    table = spark.createDataFrame([(*r, 0, 1, "u") for r in rows + odd], VECTORS)
    return table, dict(rows)


def expected(rows, query, k, measure):
    scores = sorted((-measure(np.array(rows[query]), np.array(v)), n) for n, v in rows.items() if n != query)
    return [(n, -s) for s, n in scores[:k]]


def test_exact_products(vectors):
    table, rows = vectors
    found = nearest_by_product(table, table.where("vec_id % 300 = 0 OR vec_id IN (2003, 2005, 2006)"), k=7).collect()
    usable = rows | {2004: [0.0] * 16}
    for query in range(0, 1501, 300):
        got = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        want = expected(usable, query, 7, lambda a, b: int(np.floor(1024 * a) @ np.floor(1024 * b)))
        assert [g[1:] for g in got] == want
    assert not [r for r in found if r.query_id in (2003, 2005, 2006) or r.vec_id in (2003, 2006)]
    assert nearest_by_product(table.limit(0), table, k=3).count() == 0


def test_exact_products_beyond_the_sampled_values(spark, monkeypatch):
    monkeypatch.setattr(exact_search, "SAMPLE_ROWS", 50)
    tails = np.random.default_rng(2).standard_t(2, (2000, 2)).clip(-90, 90)
    close = np.column_stack([np.zeros(1000), 127.5 + np.arange(1000) / 10_000])
    values = np.concatenate([[[1, 1], [128, 0]], close, tails])  # row 1 alone holds the largest first component
    table = spark.createDataFrame([(n, v, 0, 1, "u") for n, v in enumerate(values.astype("f4").tolist())], VECTORS)
    found = nearest_by_product(table, table.where("vec_id % 100 = 0"), k=10).collect()
    whole = np.floor(1024 * values.astype("f4").astype("f8")).astype("i8")
    for query in range(0, len(values), 100):
        scores = sorted((-int(s), n) for n, s in enumerate(whole @ whole[query]) if n != query)
        got = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert [g[1:] for g in got] == [(n, -s) for s, n in scores[:10]]


def test_near_cosines_reach_nine_tenths(vectors):
    table, rows = vectors
    found = nearest_by_cosine(table, table.where("vec_id % 50 = 0"), k=5).collect()
    hits = total = 0
    for query in range(0, 1501, 50):
        want = expected(rows, query, 5, lambda a, b: round(a @ b / np.linalg.norm(a) / np.linalg.norm(b), 12))
        got = {r.vec_id: r.score for r in found if r.query_id == query}
        assert len(got) == 5
        hits, total = hits + len(got.keys() & dict(want).keys()), total + 5
        assert all(got[n] == pytest.approx(s, abs=1e-9) for n, s in want if n in got)
    assert hits >= 0.9 * total
    assert nearest_by_cosine(table.limit(0), table, k=3).count() == 0


def test_chi_square_share():
    draws = (np.random.default_rng(0).standard_normal((20_000, 8)) ** 2).sum(axis=1)
    for x in (3.0, 8.0, 15.0):
        assert chi_square_share(x) == pytest.approx((draws <= x).mean(), abs=0.02)


def test_toxicity_on_held_out_texts(spark, documents):
    rng = random.Random(1)
    words, insults = [f"w{a}{b}" for a in "abcdefgh" for b in "klmnopqr"], ["vilex", "grumpot", "snarfle"]
    rows, labels = [], []
    for n in range(600):
        toxic = n % 5 == 0
        rows.append((n, " ".join(rng.choices(words, k=30) + rng.choices(insults, k=2) * toxic), "a"))
        labels.append((n, 0, int(toxic)))
    rows += [(9000, None, "a"), (9001, "", "a"), (None, "grumpot snarfle vilex", "a"), rows[0]]
    labels += [(9000, None, None), (None, 0, 1), labels[0]]
    table = documents(rows)
    model = train_toxicity(table, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    scored = score_toxicity(table, model).selectExpr("row.doc_id", "score")
    scored = scored.withColumn("out", held_out(scored.doc_id)).collect()
    assert len(scored) == len(rows) and all(0 <= r.score <= 1 for r in scored)
    tested = [r for r in scored if r.doc_id is not None and r.doc_id < 600 and r.out]
    assert all(r.out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in scored if r.doc_id is not None)
    assert len(tested) > 80
    assert sum((r.score >= 0.5) == (r.doc_id % 5 == 0) for r in tested) >= 0.95 * len(tested)
    assert max(r.score for r in scored if r.doc_id in (9000, 9001)) < 0.5


def test_every_telling_word_is_learned(spark, documents):
    rng = random.Random(2)
    insults = ["".join(rng.choices("bcdfghklmnprstvz", k=8)) for _ in range(150)]  # each with beginnings of its own
    texts = [f"you {insults[n // 5 % 150]} there" if n % 5 == 0 else "you are there" for n in range(9000)]
    labels = spark.createDataFrame([(n, int(n % 5 == 0)) for n in range(9000)], "doc_id long, toxic int")
    model = train_toxicity(documents([(n, t, "a") for n, t in enumerate(texts)]), labels)
    assert set(insults) <= set(model.lexicon)
    scored = score_toxicity(documents([(n, f"you {w}", "a") for n, w in enumerate([*insults, "are"])]), model)
    assert [r.row.doc_id for r in scored.collect() if r.score < 0.5] == [150]


def test_shouting_counts_anywhere_in_a_text():
    calm = "calm words OK " * 3000
    assert patterns(calm + "YOU ALL GET OUT NOW", 0)[0] and patterns("YOU ALL " + calm + "GET OUT NOW", 0)[0]
    assert not patterns(calm + "ALL GET OUT NOW", 0)[0]


def test_toxicity_without_examples(spark, documents):
    table = documents([(1, "some text", "a")])
    model = train_toxicity(table, spark.createDataFrame([], "doc_id long, toxic int"))
    assert [r.score < 0.5 for r in score_toxicity(table, model).collect()] == [True]
    assert score_toxicity(table.limit(0), model).count() == 0
