"""Spelling variants against all pairs of words, on words made up for the test."""

import random
from collections import Counter

from tallyhouse.llm.spelling_variants import group_variants, words_of


def is_near(a, b):
    """Whether one inserted, deleted or replaced letter turns one word into the other."""
    if len(a) > len(b):
        a, b = b, a
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    if len(a) == len(b):
        return a != b and a[start + 1:] == b[start + 1:]
    return len(b) == len(a) + 1 and a[start:] == b[start + 1:]


def all_pairs(occurrences):
    counts = {w: n for w, n in Counter(filter(None, occurrences)).items() if len(w) >= 5 and n >= 3}
    forms, found = {}, []
    for word, n in counts.items():
        near = sorted((-m, w) for w, m in counts.items() if is_near(word, w))
        best = near[0] if near and -near[0][0] >= 2 * n else (None, None)
        forms[word] = best[1]
        found.append((word, best[1], n, len(near), best[0] and -best[0]))
    out = []
    for word, form, *rest in found:
        root = word
        while forms[root]:
            root = forms[root]
        out.append((word, form, root, *rest))
    return sorted(out)


def test_groups_match_all_pairs(spark):
    rng = random.Random(3)
    letters = "abeiost" + "éÀß÷"
    words = ["".join(rng.choices(letters, k=rng.randint(4, 9))) for _ in range(60)]
    for _ in range(500):
        word = list(rng.choice(words))
        at = rng.randrange(len(word))
        word[at:at + rng.randint(0, 1)] = rng.choice([[], [rng.choice(letters)]])
        words.append("".join(word))
    words += ["aaaaa", "aaaaaa", "aaaaaaa", "ababab", "bababa", "tiesto", "stoite"]
    chain = ["chains", "chainst", "chainste", "chainstea", "chainsteat"]
    occurrences = [w for w in words for _ in range(rng.choice([1, 3, 3, 4, 7, 15, 40]))] + [None, "", None]
    occurrences += [w for n, w in enumerate(chain) for _ in range(3 * 2 ** n)]
    found = group_variants(spark.createDataFrame([(w, 1) for w in occurrences], "word string, n int"))
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    rows = sorted(map(tuple, found.collect()), key=lambda r: r[0])
    assert rows == all_pairs(occurrences)
    assert {r[2] for r in rows if r[0] in chain} == {"chainsteat"}
    assert sum(r[3] for r in rows) > 500


def test_words_of_texts(documents):
    table = documents([(1, "École's CAFÉ-bar, x2y ×÷\nnäh ΑΒΓ", "a"), (2, None, "a"), (3, "", "a"), (4, "12 .", "a"),
                       (None, "one", None), (5, "long " * 30_000, "a")])
    found = words_of(table).collect()
    assert sorted((r.word for r in found if r.doc_id == 1)) == sorted(
        ["École", "s", "cafÉ", "bar", "x", "y", "×÷", "na", "h"])
    assert Counter(r.doc_id for r in found if r.doc_id != 1) == {5: 30_000, None: 1}


def test_nothing_to_group(spark, documents):
    assert group_variants(words_of(documents([]))).count() == 0
    assert group_variants(words_of(documents([(1, "alone alone alone short", "a")]))).collect() == [
        ("alone", None, "alone", 3, 0, None)]
