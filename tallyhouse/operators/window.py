"""Ranking of validity ranges and the current-range flag."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.joins import DEFAULT_BROADCAST_ROWS, bounded_broadcast, has_at_most


def dense_rank_newest(
    df: DataFrame, partition: Sequence[str], order: Sequence[str], out: str = "ranking", fits: bool | None = None
) -> DataFrame:
    """Rank rows within ``partition`` by ``order`` descending, NULLs last; ties share a rank.

    A dense rank depends only on the distinct (partition, order) values, so
    those are ranked (a partially aggregated distinct, small even when one
    partition key holds most rows) and the ranks joined back to every row.
    The ranks have at most as many rows as ``df``; they are broadcast when a
    bounded count of ``df`` proves it small (or when ``fits`` says so).
    """
    keys = [*partition, *order]
    distinct_keys = df.select(*keys).distinct()
    w = Window.partitionBy(*partition).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    ranked = distinct_keys.select(*[F.col(c).alias(f"_rk_{c}") for c in keys],
                                  F.dense_rank().over(w).cast("bigint").alias(out))
    cond = None
    for c in keys:
        eq = F.col(c).eqNullSafe(F.col(f"_rk_{c}"))
        cond = eq if cond is None else cond & eq
    ranked = bounded_broadcast(ranked, fits=has_at_most(df, DEFAULT_BROADCAST_ROWS) if fits is None else fits)
    return df.join(ranked, cond, "left").select(*df.columns, out)


def yes_no(condition: Column, yes: str = "Y", no: str = "N") -> Column:
    """Two-way label: a false or NULL condition takes ``no``."""
    return F.when(condition, F.lit(yes)).otherwise(F.lit(no))


def flag_newest(
    df: DataFrame, partition: Sequence[str], order: Sequence[str], out: str = "is_current", fits: bool | None = None
) -> DataFrame:
    """'Y' on rows whose ``order`` values are the greatest of their partition, else 'N'.

    Equal to ``dense_rank_newest(...) == 1`` with NULLs counting as the
    oldest, but computed as a grouped max joined back: the max is partially
    aggregated before the shuffle, so a partition key holding most rows never
    lands whole in one task.  The maxima (one row per key, so no more rows
    than ``df``) are broadcast when a bounded count of ``df`` proves it small,
    or when ``fits`` says so.
    """
    newest = F.struct(*[F.col(c) for c in order])
    keys = list(partition)
    tops = df.groupBy(*keys).agg(F.max(newest).alias("_newest"))
    tops = tops.select(*[F.col(k).alias(f"_top_{k}") for k in keys], "_newest")
    cond = None
    for k in keys:
        eq = F.col(k).eqNullSafe(F.col(f"_top_{k}"))
        cond = eq if cond is None else cond & eq
    tops = bounded_broadcast(tops, fits=has_at_most(df, DEFAULT_BROADCAST_ROWS) if fits is None else fits)
    joined = df.join(tops, cond, "left")
    return joined.select(*df.columns, yes_no(newest.eqNullSafe(F.col("_newest"))).alias(out))
