"""The shingle join against all pairs, on copies, near copies, shared passages and odd rows."""

import random

import numpy as np

from corpus_pipeline import drop_near_duplicates
from tallyhouse.llm.components import components
from tallyhouse.llm.shingle_join import distinct_meetings, meeting_pairs, near_duplicates, tree_pairs


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def all_pairs(rows):
    sets, root = [shingles(t) for _, t, _ in rows], list(range(len(rows)))

    def top(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in range(len(rows)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                root[top(a)] = top(b)
    groups = {}
    for n, (doc_id, *_) in enumerate(rows):
        groups.setdefault(top(n), []).append(doc_id)
    return sorted(((doc_id, len(sets[n]), min((i for i in groups[top(n)] if i is not None), default=None)
                    if sets[n] else doc_id) for n, (doc_id, *_) in enumerate(rows)), key=str)


def test_links_match_all_pairs(documents):
    rng = random.Random(5)
    words = [f"w{n}" for n in range(400)]
    passage, base = rng.choices(words, k=60), rng.choices(words, k=80)
    texts = [" ".join(rng.choices(words, k=rng.randint(5, 90)) + passage * (n % 3 == 0)) for n in range(60)]
    for _ in range(80):  # near copies, some of which link only through others
        copy = list(base)
        for _ in range(rng.randint(0, 4)):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        texts.append(" ".join(copy))
    texts += [texts[0]] * 5 + [texts[1].upper()] + [None, "", " \n", "one two", "One\ttwo", "one two three"]
    rows = [(n, t, "s") for n, t in enumerate(rng.sample(texts, len(texts)))]
    rows += [rows[7], (None, "no id and no copy of this text", None), (None, base and " ".join(base), None)]
    found = near_duplicates(documents(rows)).drop("text_key").collect()
    assert sorted(map(tuple, found), key=str) == all_pairs(rows)


def test_one_row_of_each_group_stays_where_ids_repeat(documents, spark):
    rng = random.Random(6)
    a, b, c, d, e = (" ".join(f"{x}{rng.randrange(10**6)}" for _ in range(60)) for x in "abcde")
    rows = [(1, a, "s"), (2, a + " end", "s"), (2, b, "s"),  # b is no copy, though its id has one
            (3, c, "s"), (3, c + " end", "s"), (3, d, "s"),  # copies under one id, and another text
            (4, e, "s"), (4, e, "t"), (2, None, "s"), (2, " ", "s"), (2, " ", "t"), (None, a, "s"), (None, a, "t"),
            (1, a, "s")]
    table = documents(rows)
    left = drop_near_duplicates(spark, table, "")
    assert left.columns == table.columns
    found = [(r.doc_id, (r.text or "").removesuffix(" end"), r.source) for r in left.collect()]
    assert sorted(found, key=str) == sorted([
        (1, a, "s"), (2, b, "s"), (3, c, "s"), (3, d, "s"), (4, e, "s"), (2, "", "s"), (2, " ", "s"), (2, " ", "t"),
        (None, a, "s"), (None, a, "t")], key=str)


def test_empty_table(documents):
    assert near_duplicates(documents([])).count() == 0


def test_tree_leaves_out_only_pairs_beyond_the_bound():
    rng = np.random.default_rng(4)
    counts = rng.poisson(3, (300, 8)) + np.repeat(rng.integers(0, 9, (30, 8)), 10, axis=0)
    sizes, roots = counts.sum(axis=1), rng.integers(0, 40, 300)
    for sides in (np.zeros(300, int), rng.integers(0, 2, 300)):
        found = {frozenset((int(a), int(b))) for x, y in tree_pairs(counts, sizes, roots, sides, 80)
                 for a, b in zip(x, y)}
        expected = {frozenset((a, b)) for a in range(300) for b in range(a)
                    if roots[a] != roots[b] and (not sides.any() or sides[a] != sides[b])
                    and np.minimum(counts[a], counts[b]).sum() * 180 >= (sizes[a] + sizes[b]) * 80
                    and min(sizes[a], sizes[b]) * 100 >= 80 * max(sizes[a], sizes[b])}
        assert found == expected


def test_documents_sharing_several_keys_meet_once(spark):
    groups = {1: [1, 2, 3], 2: [1, 2, 3], 3: [1, 2, 4], 4: [2, 3, 4, 5], 5: [1, 2, 3], 6: [1, 3, 4]}
    rows = [(key, node, 10 * node) for key, nodes in groups.items() for node in nodes]
    found = {}
    for r in distinct_meetings(spark.createDataFrame(rows, "key long, node long, size long")).collect():
        assert r["size"] == 10 * r["node"]
        found.setdefault((r["key"], r["keys"]), set()).add(r["node"])
    assert found == {(1, 3): {1, 2, 3}, (3, 1): {1, 2, 4}, (4, 1): {2, 3, 4, 5}, (6, 1): {1, 3, 4}}


def test_a_pair_sharing_many_keys_comes_out_of_one_tree(spark):
    # Every key lacks another node, so no two keys are shared by the same nodes.
    rows = [(key, node, node) for key in range(12) for node in range(12) if node != key]
    rows += [(20, node, node) for node in (3, 30)] + [(21, node, 40) for node in (40, 41)]
    members = spark.createDataFrame(rows, "key long, node long, root long")
    nodes = sorted({node for _, node, _ in rows})
    points = spark.createDataFrame([(node, 8, [4, 4]) for node in nodes], "node long, size long, counts array<int>")
    found = sorted(map(tuple, meeting_pairs(members, points, 80).collect()))
    assert found == sorted([(a, b) for b in range(12) for a in range(b)] + [(3, 30)])


def test_components_of_chains_and_stars(spark):
    links = [(n, n + 1) for n in range(1, 40)] + [(50, n) for n in range(51, 70)] + [(69, 45)]
    found = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {n: 1 for n in range(1, 41)} | {n: 45 for n in [45, *range(50, 70)]}
