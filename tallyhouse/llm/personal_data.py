"""Personal data in texts: plain patterns, and identifiers learned from their contexts.

What the plain patterns find are seed entities.  The two words before a seed are a
lexical pattern; patterns and the identifiers that follow them make a graph, on which
trust spreads from seeds to patterns and on to unseen identifiers, round by round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.spans import count_kind, match_spans, span_list
from tallyhouse.llm.storage import broadcast_if_small, keep

KINDS = ("email", "ip", "card", "phone")
# A match starts where a run of its characters does, or right after the match before it.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Numbers that no plain pattern may know: 4 or more digits and inner marks, up to 3 letters first.
# A match ends at the last digit; marks after it, such as a full stop, belong to the sentence.
IDENTIFIER = (r"(?<![\w@.+/-])[A-Z]{0,3}(?=[0-9][0-9./-]{2,}[0-9])"
              r"[0-9]++(?:[./-]++[0-9]++)*+(?!\w)")
CONTEXT = r"(\S+\s+\S+)\s*$"
SPAN = "array<struct<place: int, start: int, end: int, kind: string>>"


def passes_luhn(digits: Column) -> Column:
    """Whether the check digit of a number is right."""
    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, -place, F.lit(1)).cast("int")
        return total + F.when(place % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def is_valid(kind: str, hit: Column) -> Column:
    digits = F.regexp_replace(hit, "[^0-9]", "")
    if kind == "ip":
        small = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
        return hit.rlike(rf"^{small}\.{small}\.{small}\.{small}$")
    if kind == "card":
        return F.when(F.length(digits).between(16, 19), passes_luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def base_spans(text: Column) -> Column:
    """Matches of the plain patterns with the words before them, by kind, then start."""
    has = {"email": text.contains("@"), "phone": text.contains("+"),
           "ip": text.rlike(r"[0-9]\.[0-9]"), "card": text.rlike(r"[0-9][0-9\x20-]{14}")}

    def spans(place: int, kind: str) -> Column:
        valid = F.filter(match_spans(text, PATTERNS[kind], 60), lambda s: is_valid(kind, s["hit"]))
        return F.when(has[kind], F.transform(valid, lambda s: F.struct(
            F.lit(place).alias("place"), s["start"].alias("start"), s["end"].alias("end"),
            F.lit(kind).alias("kind"), s["hit"].alias("hit"), s["before"].alias("before"))))

    none = F.array().cast(SPAN.replace("kind: string", "kind: string, hit: string, before: string"))
    return F.concat(*[F.coalesce(spans(place, kind), none) for place, kind in enumerate(KINDS)])


def trusted_patterns(mentions: DataFrame, rounds: int, support: float, share: float) -> DataFrame:
    """Score the graph of ``mentions`` (pattern, hit, kind; kind is NULL for unseen identifiers).

    A pattern's score is the trust in its distinct identifiers over their number; an unseen
    identifier is trusted as its best pattern with enough support is.  Returns the patterns
    whose summed trust reaches ``support`` and whose score reaches ``share``, and their kind.
    """
    edges = keep(mentions.groupBy("pattern", "hit").agg(F.max("kind").alias("kind")), "mentions")
    trust = edges.withColumn("trust", F.isnotnull("kind").cast("double"))
    for _ in range(rounds):
        scored = (trust.groupBy("pattern").agg(
            F.sum("trust").alias("support"), F.avg("trust").alias("score"),
            F.mode("kind", deterministic=True).alias("of_kind"))
            .where((F.col("support") >= support) & (F.col("score") >= share)))
        patterns = keep(scored, "patterns")
        learned = (edges.where("kind IS NULL").join(patterns, "pattern").groupBy("hit")
                   .agg(F.max("score").alias("learned"), F.max_by("of_kind", "score").alias("as_kind")))
        trust = (edges.join(learned, "hit", "left")
                 .withColumn("trust", F.when(F.isnotnull("kind"), 1.0).otherwise(F.coalesce("learned", F.lit(0.0))))
                 .withColumn("kind", F.coalesce("kind", "as_kind")).drop("learned", "as_kind"))
    return patterns.select("pattern", F.col("of_kind").alias("kind"))


def find_personal_data(docs: DataFrame, rounds: int = 3, support: float = 3, share: float = 0.5) -> DataFrame:
    """Personal data of every text: ``row`` (all columns of ``docs``), ``base`` and ``added``.

    Both are arrays of place, start, end and kind; ``added`` holds identifiers that follow
    a trusted pattern and overlap no base span.  A pattern needs ``support`` distinct
    identifiers, so copies of one text do not make one.  A NULL text is an empty one.
    """
    docs = docs.select(F.struct("*").alias("row")).select(
        "row", F.coalesce("row.text", F.lit("")).alias("text"))
    docs = docs.withColumn("text_key", F.xxhash64("text"))
    told = docs.where(F.col("text").rlike("[0-9@]")).select(
        "text_key", base_spans(F.col("text")).alias("base"),
        match_spans(F.col("text"), IDENTIFIER, 60).alias("others"))
    unseen = F.transform("others", lambda o: F.struct(
        F.lit(len(KINDS)).alias("place"), o["start"].alias("start"), o["end"].alias("end"),
        F.lit(None).cast("string").alias("kind"), o["hit"].alias("hit"), o["before"].alias("before")))
    spans = told.select("text_key", F.explode(F.concat("base", unseen)).alias("span")).select("text_key", "span.*")
    # An identifier is free if plain spans that start before it have ended, and later ones start behind it.
    of_text = Window.partitionBy("text_key")
    earlier, later = (of_text.orderBy(order).rangeBetween(Window.unboundedPreceding, 0)
                      for order in (F.asc("start"), F.desc("start")))
    ended = F.coalesce(F.max(F.when(F.isnotnull("kind"), F.col("end"))).over(earlier) <= F.col("start"), F.lit(True))
    begins = F.coalesce(F.min(F.when(F.isnotnull("kind"), F.col("start"))).over(later) >= F.col("end"), F.lit(True))
    mentions = keep(
        spans.withColumn("free", ended & begins).where(F.isnotnull("kind") | F.col("free"))
        .select("text_key", "start", "end", "kind", "hit",
                F.lower(F.regexp_extract("before", CONTEXT, 1)).alias("pattern"))
        .where("pattern != ''").distinct(), "contexts")

    patterns = trusted_patterns(mentions.select("pattern", "hit", "kind"), rounds, support, share)
    added = keep(mentions.where("kind IS NULL").drop("kind").join(broadcast_if_small(patterns), "pattern")
                 .groupBy("text_key").agg(F.array_sort(F.collect_set(F.struct(
                     F.lit(len(KINDS)).alias("place"), "start", "end", "kind"))).alias("added")), "added")
    plain = F.transform(base_spans(F.col("text")), lambda s: F.struct(
        s["place"].alias("place"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    return docs.join(broadcast_if_small(added), "text_key", "left").select(
        "row", "text", plain.alias("base"), F.coalesce("added", F.array().cast(SPAN)).alias("added"))


def personal_digest(found: DataFrame) -> DataFrame:
    """Counts and spans of `find_personal_data` as flat columns."""
    counts = [count_kind(F.col("base"), kind) for kind in KINDS]
    places = F.create_map(*[F.lit(x) for place, kind in enumerate(KINDS) for x in (kind, place)])
    by_kind = F.transform("added", lambda s: s.withField("place", places[s["kind"]]))
    kept = found.select("row.doc_id", "base", F.array_sort(F.concat("base", by_kind)).alias("all"))
    return kept.select("doc_id", *counts, F.sha2(span_list(F.col("base")), 256).alias("base_sha256"),
                       span_list(F.col("all")).alias("spans"))


def redact(found: DataFrame) -> DataFrame:
    """The documents of `find_personal_data` with each span replaced by its kind, as ``<EMAIL>``.

    Spans that overlap are replaced as one.
    """
    by_start = F.array_sort(F.transform(F.concat("base", "added"), lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def replace(done: Column, span: Column) -> Column:
        gap = F.substring(F.col("text"), done["at"] + 1, span["start"] - done["at"])
        return F.when(span["start"] < done["at"], F.struct(
            F.greatest(done["at"], span["end"]).alias("at"), done["out"].alias("out"))).otherwise(
            F.struct(span["end"].alias("at"),
                     F.concat(done["out"], gap, F.lit("<"), F.upper(span["kind"]), F.lit(">")).alias("out")))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    text = F.aggregate("spans", start, replace, lambda done: F.concat(
        done["out"], F.substring(F.col("text"), done["at"] + 1, F.length("text"))))
    clean = found.select("row", "text", by_start.alias("spans")).select(
        "row", F.when(F.size("spans") > 0, text).otherwise(F.col("row.text")).alias("clean"))
    return clean.select(F.col("row").withField("text", F.col("clean")).alias("row")).select("row.*")
