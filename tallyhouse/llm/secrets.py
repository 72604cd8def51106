"""Secrets in texts, found through a trigram inverted index.

Each rule's pattern gives a Boolean query over trigrams.  The index lists the texts that
hold each trigram; intersecting its postings leaves the few texts worth matching.  Rules
without a mandatory trigram scan every text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.spans import count_kind, match_spans, span_list
from tallyhouse.llm.storage import broadcast_if_small, keep
from tallyhouse.llm.trigrams import trigram_query


@dataclass(frozen=True)
class Rule:
    """A kind of secret: a pattern, and the least length of its group ``measured``."""

    kind: str
    pattern: str
    least: int = 0
    measured: int = 0


BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                   r"([A-Za-z0-9+/_.=-]+)", 6, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# Published prefixes of common credentials.
PREFIX_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    Rule("code_host_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("cloud_key", r"AIza[A-Za-z0-9_-]{35,}"),
    Rule("payment_key", r"[sr]k_live_[A-Za-z0-9]{16,}"),
)


def candidate_texts(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Texts (by ``text_key``) whose trigrams satisfy the queries of some rules, with those rules."""
    wanted: dict[str, list[Column]] = {}
    for rule in rules:
        for number, trigrams in enumerate(trigram_query(rule.pattern) or []):
            query = F.struct(F.lit(rule.kind).alias("rule"), F.lit(number).alias("way"),
                             F.lit(len(trigrams)).alias("needed"))
            for trigram in trigrams:
                wanted.setdefault(trigram, []).append(query)
    if not wanted:
        return docs.select("text_key", F.array().cast("array<string>").alias("rules")).limit(0)
    lower = F.col("lower")
    held = F.array_compact(F.array(*[F.when(lower.contains(t), F.lit(t)) for t in sorted(wanted)]))
    postings = keep(docs.select("text_key", F.lower("text").alias("lower"))
                    .select("text_key", F.explode(held).alias("trigram")).distinct(), "trigram-index")
    queries = F.create_map(*[c for t, q in wanted.items() for c in (F.lit(t), F.array(*q))])
    return keep(postings.select("text_key", F.explode(queries[F.col("trigram")]).alias("query"))
                .groupBy("text_key", "query").agg(F.count("*").alias("held"))
                .where("held = query.needed")
                .groupBy("text_key").agg(F.collect_set("query.rule").alias("rules")), "candidates")


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + PREFIX_RULES) -> DataFrame:
    """Every match of every rule: ``row`` (all columns of ``docs``) and ``secrets``.

    ``secrets`` is an array of start, place (of the rule in ``rules``), kind and end, in
    that order.  Matches of a rule are leftmost and do not overlap; too short ones are
    dropped.  A NULL text is an empty one.  Repeated rows are found alike.
    """
    docs = docs.select(F.struct("*").alias("row")).select(
        "row", F.coalesce("row.text", F.lit("")).alias("text"))
    docs = docs.withColumn("text_key", F.xxhash64("text"))
    candidates = broadcast_if_small(candidate_texts(docs, rules))

    def found(place: int, rule: Rule) -> Column:
        spans = match_spans(F.col("text"), rule.pattern)
        if rule.least:
            spans = F.filter(spans, lambda s: F.length(F.regexp_extract(
                s["hit"], rule.pattern, rule.measured)) >= rule.least)
        spans = F.transform(spans, lambda s: F.struct(
            s["start"].alias("start"), F.lit(place).alias("place"), F.lit(rule.kind).alias("kind"),
            s["end"].alias("end")))
        scanned = F.col("text").rlike(rule.pattern) if trigram_query(rule.pattern) is None \
            else F.array_contains("rules", rule.kind)
        return F.when(scanned, spans)

    none = F.array().cast("array<struct<start: int, place: int, kind: string, end: int>>")
    parts = [F.coalesce(found(place, rule), none) for place, rule in enumerate(rules)]
    return docs.join(candidates, "text_key", "left").select(
        "row", F.array_sort(F.concat(*parts)).alias("secrets"))


def secret_digest(found: DataFrame) -> DataFrame:
    """Counts and spans of `find_secrets` as flat columns."""
    base = F.filter("secrets", lambda s: s["place"] < len(BASE_RULES))
    counts = [count_kind(F.col("secrets"), rule.kind) for rule in BASE_RULES]
    return found.select("row.doc_id", *counts, F.sha2(span_list(base), 256).alias("base_sha256"),
                        span_list(F.col("secrets")).alias("spans"))
