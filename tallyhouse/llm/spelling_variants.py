"""Spelling variants: words one letter apart, grouped under their most frequent form.

A word's letters, in any order, are a multiset.  One replaced letter changes it in two places,
one inserted or deleted letter in one.  So if the alphabet is dealt into four parts, two near
words agree on all letters of at least two parts; each choice of two parts is a signature, and
near words share one.  A single edit also leaves one half of a word as it was, which is made part
of the signature, so that common letters do not bring whole vocabularies together.  Words that
share a signature are compared letter by letter.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.storage import keep

WORD = r"[A-Za-zÀ-ÿ]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LETTERS = "".join(map(chr, [*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)]))
PARTS = 4


def words_of(docs: DataFrame) -> DataFrame:
    """Every occurrence of every word of ``text``, as (doc_id, word).

    A word is a run of Latin letters; only A-Z are put in lower case.  NULL texts have none.
    """
    small = F.translate("text", CAPITALS, CAPITALS.lower())
    return docs.select("doc_id", F.explode(F.regexp_extract_all(small, F.lit(WORD), F.lit(0))).alias("word"))


def frequent_words(words: DataFrame, least_length: int, least_count: int) -> DataFrame:
    """(word, n) of the words with enough letters and occurrences."""
    return (words.where(F.length("word") >= least_length).groupBy("word")
            .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count))


def near_words(words: DataFrame) -> DataFrame:
    """Each pair of different words one inserted, deleted or replaced letter apart, once.

    ``words`` are (word, n), each word once; returns (a, a_n, b, b_n) with a before b.
    """
    length = F.length("word")
    dealt = ["".join(c for c in LETTERS if ord(c) % PARTS != part) for part in range(PARTS)]
    parts = [F.array_join(F.array_sort(F.split(F.translate("word", others, ""), "")), "").alias(f"part{n}")
             for n, others in enumerate(dealt)]

    def signatures(shorter: Column, longer: bool, kept: list[tuple[int, int]]) -> list[Column]:
        """One for each two parts and half; both words are halved by the length of the shorter."""
        half = F.floor(shorter / 2).cast("int")
        sides = F.left("word", half), F.right("word", shorter - half)
        return [F.struct(F.xxhash64(shorter, F.lit(f"{pair} {side}"), *(f"part{p}" for p in pair), half_word)
                         .alias("signature"), F.lit(longer).alias("longer"))
                for pair in kept for side, half_word in enumerate(sides)]

    # An inserted letter changes one part only, so keeping either these two or the others is enough.
    signed = keep(words.select("word", "n", *parts).select("word", "n", F.explode(F.array(
        *signatures(length, False, list(combinations(range(PARTS), 2))),
        *signatures(length - 1, True, [(0, 1), (2, 3)]))).alias("of")).select("word", "n", "of.*"), "signatures")
    a, b = signed.alias("a"), signed.alias("b")
    near = ((F.col("a.word") < F.col("b.word")) & ~(F.col("a.longer") & F.col("b.longer"))
            & (F.levenshtein("a.word", "b.word", 1) == 1))
    return (a.join(b, (F.col("a.signature") == F.col("b.signature")) & near)
            .select(F.col("a.word").alias("a"), F.col("a.n").alias("a_n"),
                    F.col("b.word").alias("b"), F.col("b.n").alias("b_n")).distinct())


def last_forms(forms: DataFrame) -> DataFrame:
    """``forms`` (word, form) to (word, root): where following forms ends.

    Every round doubles the steps taken, and a form is at least twice as frequent as its
    word, so there are few rounds.
    """
    roots = keep(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("ahead"))
        roots = keep(roots.select("word", "root").join(ahead, "root", "left").select(
            "word", F.coalesce("ahead", "root").alias("root"), F.isnotnull("ahead").alias("moved")), "roots")
        if roots.where("moved").isEmpty():
            return roots.select("word", "root")


def group_variants(words: DataFrame, least_length: int = 5, least_count: int = 3, times: int = 2) -> DataFrame:
    """The words of ``words`` (a row per occurrence, column ``word``) with the form each stands for.

    A word's form is its most frequent near word, the first in code-point order among equals,
    if it occurs at least ``times`` (2 or more) as often.  Returns word, form (or NULL), root (the last form
    reached, or the word itself), n, n_near and form_n.  NULL words, and those with too few
    letters or occurrences, are left out; without any words the result is empty.
    """
    counted = keep(frequent_words(words, least_length, least_count), "words")
    pairs = keep(near_words(counted), "near-words")
    best = (pairs.select(F.col("a").alias("word"), F.struct(-F.col("b_n"), F.col("b")).alias("near"))
            .union(pairs.select("b", F.struct(-F.col("a_n"), F.col("a"))))
            .groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min("near").alias("best")))
    enough = -F.col("best.col1") >= times * F.col("n")
    found = keep(counted.join(best, "word", "left").select(
        "word", F.when(enough, F.col("best.b")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(enough, -F.col("best.col1")).alias("form_n")), "forms")
    return (found.join(last_forms(found.where("form IS NOT NULL")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
