"""Places of pattern matches in a text, as DataFrame expressions.

Positions count code points from 0, ends exclusive.  Patterns must not loop over plain
(non-possessive) groups, which could exhaust the stack on very long matches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK = 256
FOUND = "array<struct<start: int, end: int, hit: string, before: string>>"


def match_spans(text: Column, pattern: str, context: int = 0) -> Column:
    """All matches, left to right: start, end, hit, and up to ``context`` characters before.

    Splitting by the pattern gives the texts between matches, whose lengths and those of
    the matches add up to the positions.
    """
    parts = F.zip_with(
        F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda gap, hit: F.struct(F.length(gap).alias("gap"), hit.alias("hit"),
                                  F.right(gap, F.lit(context)).alias("before")))

    def add(found: Column, part: Column) -> Column:
        start = found["at"] + part["gap"]
        end = start + F.length(part["hit"])
        span = F.struct(start.alias("start"), end.alias("end"), part["hit"].alias("hit"),
                        part["before"].alias("before"))
        return F.when(part["hit"].isNull(), found).otherwise(
            F.struct(end.alias("at"), F.concat(found["spans"], F.array(span)).alias("spans")))

    def of_block(parts: Column, block: Column) -> Column:
        none = F.struct(F.lit(0).alias("at"), F.array().cast(FOUND).alias("spans"))
        return F.aggregate(F.slice(parts, block * BLOCK + 1, F.lit(BLOCK)), none, add)

    def moved(spans: Column, by: Column) -> Column:
        return F.transform(spans, lambda s: F.struct(
            (s["start"] + by).alias("start"), (s["end"] + by).alias("end"), s["hit"].alias("hit"),
            s["before"].alias("before")))

    def join(blocks: Column) -> Column:
        starts = F.aggregate(blocks, F.array(F.lit(0)), lambda ends, block: F.concat(
            ends, F.array(F.element_at(ends, -1) + block["at"])))
        return F.flatten(F.zip_with(blocks, F.slice(starts, F.lit(1), F.size(blocks)),
                                    lambda block, start: moved(block["spans"], start)))

    # Adding to a list copies it, so positions are summed up in blocks, which are then moved into place.
    blocks = bound(parts, lambda ps: F.transform(
        F.sequence(F.lit(0), F.floor((F.size(ps) - 1) / BLOCK).cast("int")), lambda block: of_block(ps, block)))
    return bound(blocks, join)


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
