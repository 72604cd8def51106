"""Sizes of join sides, and which of them may be broadcast together.

A size is a count of rows and text bytes, never an estimate.  It is either measured by a job that
reads only the columns to be sent, or was recorded when the table was written.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_ROWS = 1_000_000
BROADCAST_BYTES = 256 << 20
ROW_BYTES = 96  # a surrogate key and the hash table's own needs


@dataclass(frozen=True)
class SideSize:
    rows: int
    text_bytes: int = 0

    @property
    def total_bytes(self) -> int:
        return self.text_bytes + ROW_BYTES * self.rows


def text_bytes(df: DataFrame) -> Column:
    """The sum over all rows of the bytes of all text columns."""
    sizes = [F.coalesce(F.octet_length(F.col(f"`{f.name}`")), F.lit(0)).cast("bigint")
             for f in df.schema if f.dataType.typeName() == "string"]
    return F.coalesce(F.sum(reduce(Column.__add__, sizes)), F.lit(0)) if sizes else F.lit(0).cast("bigint")


def measure_sizes(sides: Mapping[str, DataFrame]) -> dict[str, SideSize]:
    """Count all ``sides`` in one job; each should hold just the columns that a join would send."""
    if not sides:
        return {}
    parts = [df.agg(F.count(F.lit(1)).alias("rows"), text_bytes(df).alias("size"))
             .select(F.lit(name).alias("side"), "rows", "size") for name, df in sides.items()]
    return {r["side"]: SideSize(r["rows"], r["size"]) for r in reduce(DataFrame.union, parts).collect()}


def choose_broadcasts(sizes: Mapping[str, SideSize], max_rows: int = DEFAULT_BROADCAST_ROWS,
                      max_bytes: int = BROADCAST_BYTES) -> dict[str, bool]:
    """Whether to broadcast each side, smallest first while they fit ``max_bytes`` together.

    Every executor holds all sides of a plan at once, so they share one limit.
    """
    chosen, held = {}, 0
    for name, size in sorted(sizes.items(), key=lambda item: (item[1].total_bytes, item[0])):
        chosen[name] = size.rows <= max_rows and held + size.total_bytes <= max_bytes
        held += size.total_bytes * chosen[name]
    return chosen
