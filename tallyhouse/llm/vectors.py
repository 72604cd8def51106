"""Searches of a table's own rows over a grid of candidate blocks and query blocks."""

from __future__ import annotations

from collections.abc import Callable
from math import ceil

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.storage import keep


def usable_vectors(table: DataFrame, id_column: str, vector: str) -> DataFrame:
    """Rows with a whole, finite, non-empty vector: uid, id, vector (doubles), dims.

    ``uid`` numbers the rows of the written table, so rows with one id stay apart.
    """
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = table.where(F.isnotnull(id_column) & F.isnotnull(vector)).where(sound & (F.size(vector) > 0))
    return keep(rows.select(
        F.monotonically_increasing_id().alias("uid"), F.col(id_column).cast("long").alias("id"),
        F.col(vector).cast("array<double>").alias("vector"), F.size(vector).alias("dims")), "vectors")


def search_grid(candidates: DataFrame, queries: DataFrame,
                search: Callable[[tuple, pd.DataFrame, pd.DataFrame], pd.DataFrame], schema: str,
                block: int = 4096, query_block: int = 1024) -> DataFrame:
    """Call ``search(key, candidates, queries)`` for each pair of blocks.

    Both tables have uid and dims; only vectors of the same length meet.  Blocks are cut
    by row number, so they are even whatever the values are, and a task holds one pair.
    """
    blocks = ceil(candidates.count() / block) or 1
    query_blocks = ceil(queries.count() / query_block) or 1

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    left = candidates.select("*", F.pmod("uid", F.lit(blocks)).cast("int").alias("block"),
                             every(query_blocks).alias("query_block"))
    queries = queries.select(*[F.col(c).alias(c) for c in queries.columns])  # may be the candidates
    right = queries.select("*", F.pmod(F.xxhash64("uid"), F.lit(query_blocks)).cast("int")
                           .alias("query_block"), every(blocks).alias("block"))
    keys = ["dims", "block", "query_block"]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(search, schema)
