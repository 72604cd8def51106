"""Key lookups, bridges, interval matches and list unnesting.

Broadcast policy: a side is broadcast only after its counted rows and text bytes
prove it small (a scan task sends one row of sums); otherwise the join is left
to Spark's shuffle joins, where adaptive execution still switches to a
broadcast if the *measured* shuffle output is small and splits skewed keys
(such as a walk-in customer on a tenth of all sales) across tasks.  Adaptive execution
leaves a key whole that is frequent but below its thresholds, so the sales fact
counts frequent keys and deals their rows into pieces of bounded size.

Interval matches (equal key and a day inside a closed range) are equi-joins on
(key, month) with the range as a further test: each range is listed once per
month it touches.  Rates are few, so a join on the rate alone would send each
rate to one task and compare every sale with every range of its rate; months
spread the work, and a range without a real end stays small.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import split_literal
from tallyhouse.operators.sizes import DEFAULT_BROADCAST_ROWS, choose_broadcasts, measure_sizes

ROWS_PER_PIECE = 1_000_000
TRACKED_KEYS = 10_000


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows and `BROADCAST_BYTES` of data."""
    return fit_for_broadcast([df], max_rows)[0]


def fit_for_broadcast(dfs: Sequence[DataFrame], max_rows: int = DEFAULT_BROADCAST_ROWS) -> list[bool]:
    """For each DataFrame, whether to broadcast it in a plan that joins them all (see `choose_broadcasts`)."""
    chosen = choose_broadcasts(measure_sizes({str(i): df for i, df in enumerate(dfs)}), max_rows)
    return [chosen[str(i)] for i in range(len(dfs))]


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, fits: bool | None = None) -> DataFrame:
    """``broadcast(df)`` when counted rows and bytes prove it small, else ``df`` unchanged.

    Pass ``fits`` when the check was already made (see `fit_for_broadcast`).
    """
    if fits is None:
        fits = has_at_most(df, max_rows)
    return F.broadcast(df) if fits else df


def swap_key(
    child: DataFrame,
    parent: DataFrame,
    child_key: str,
    parent_key: str,
    parent_id: str,
    fits: bool | None = None,
) -> DataFrame:
    """Inner join replacing ``child_key`` by the matching parent rows' ``parent_id``.

    Children without a parent, or with a NULL key, are dropped; a parent key
    listed twice doubles its children.  The output keeps the child's columns in
    order, with ``child_key`` holding the parent's surrogate.  The parent side
    is broadcast when ``fits`` says so, or, by default, when its counted size
    proves it small.
    """
    side = parent.select(F.col(parent_key).alias("_swap_k"), F.col(parent_id).alias("_swap_v"))
    side = bounded_broadcast(side, fits=fits)
    joined = child.join(side, child[child_key] == side["_swap_k"], "inner")
    return joined.select(*[F.col("_swap_v").alias(c) if c == child_key else child[c] for c in child.columns])


def frequent_keys(df: DataFrame, keys: Sequence[str], rows_per_piece: int = ROWS_PER_PIECE) -> dict[str, dict[str, int]]:
    """For each text column, its values on more than ``rows_per_piece`` rows, with the number of pieces they make.

    One job reads just these columns.  Its counts are approximate, which only affects how
    evenly a join spreads the rows.
    """
    if not keys or df.isStreaming:
        return {key: {} for key in keys}
    counts = df.agg(*[F.expr(f"approx_top_k(`{key}`, {TRACKED_KEYS // 10}, {TRACKED_KEYS})").alias(key)
                      for key in keys]).first()
    return {key: {r["item"]: -(-r["count"] // rows_per_piece) for r in counts[key] or []
                  if r["item"] is not None and r["count"] > rows_per_piece} for key in keys}


def spread_frequent(fact: DataFrame, side: DataFrame, fact_key: Column, side_key: str,
                    pieces: Mapping[str, int]) -> tuple[DataFrame, DataFrame]:
    """Both sides of a lookup with a column ``_lk_piece`` that deals the rows of frequent keys into pieces.

    The side's rows are repeated for every piece of their key, so each fact row meets them once.
    """
    listed = F.create_map(*[F.lit(v) for item in pieces.items() for v in item])

    def count(key: Column) -> Column:
        return F.coalesce(listed[key], F.lit(1))

    row = F.xxhash64(*[F.col(f"`{c}`") for c in fact.columns])
    return (fact.withColumn("_lk_piece", F.pmod(row, count(fact_key)).cast("int")),
            side.withColumn("_lk_side_piece", F.explode(F.sequence(F.lit(0), count(F.col(side_key)) - 1))))


def left_lookup(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: Column | str,
    dim_key: str,
    values: Sequence[tuple[str, str]],
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    fits: bool | None = None,
    frequent: Mapping[str, int] | None = None,
) -> DataFrame:
    """Left join adding ``dim`` columns (``(dim_column, new_name)`` pairs) by key.

    Unmatched or NULL keys give NULLs; a key matching several rows repeats the
    fact row once per match.  ``frequent`` names keys whose fact rows several tasks
    should share (see `frequent_keys`).
    """
    tag = "_lk_key"
    side = dim.select(F.col(dim_key).alias(tag), *[F.col(src).alias(dst) for src, dst in values]).where(F.col(tag).isNotNull())
    side = bounded_broadcast(side, max_broadcast_rows, fits)
    key = F.col(fact_key) if isinstance(fact_key, str) else fact_key
    if frequent:
        fact, side = spread_frequent(fact, side, key, tag, frequent)
        met = (key == side[tag]) & (fact["_lk_piece"] == side["_lk_side_piece"])
        return fact.join(side, met, "left").drop(tag, "_lk_piece", "_lk_side_piece")
    return fact.join(side, key == side[tag], "left").drop(tag)


def month_number(day: Column) -> Column:
    """Months since year 0, equal for all days of one month."""
    return F.year(day) * 12 + F.month(day)


def range_months(dim: DataFrame, start: str, end: str, month: str = "_month") -> DataFrame:
    """One row per month that each closed [start, end] range touches; ranges with a NULL bound give none."""
    valid = dim.where(F.col(start).isNotNull() & F.col(end).isNotNull() & (F.col(start) <= F.col(end)))
    return valid.withColumn(month, F.explode(F.sequence(month_number(F.col(start)), month_number(F.col(end)))))


def interval_side(dim: DataFrame, dim_key: str, start: str, end: str, values: Sequence[tuple[str, str]]) -> DataFrame:
    """The lookup side of `interval_lookup`: one row per (key, month) of every range."""
    months = range_months(dim.where(F.col(dim_key).isNotNull()), start, end, "_iv_month")
    return months.select(F.col(dim_key).alias("_iv_k"), "_iv_month", F.col(start).alias("_iv_start"),
                         F.col(end).alias("_iv_end"), *[F.col(src).alias(dst) for src, dst in values])


def in_interval(key: Column, day: Column, side: DataFrame) -> Column:
    """The join condition that ``day`` lies in a range of ``key`` listed by `interval_side`."""
    return ((key == side["_iv_k"]) & (month_number(day) == side["_iv_month"])
            & day.between(side["_iv_start"], side["_iv_end"]))


def interval_lookup(
    fact: DataFrame,
    fact_key: Column,
    fact_day: Column,
    dim: DataFrame,
    dim_key: str,
    start: str,
    end: str,
    values: Sequence[tuple[str, str]],
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    fits: bool | None = None,
) -> DataFrame:
    """Left join to every ``dim`` row with an equal key whose closed date range holds the day.

    Every match is kept (this is not an as-of join).  A fact row with no match,
    or a NULL key or day, gets one row of NULLs.  ``fits`` is the broadcast
    verdict for `interval_side`, if already known.
    """
    side = interval_side(dim, dim_key, start, end, values)
    side = bounded_broadcast(side, max_broadcast_rows, fits)
    return (fact.join(side, in_interval(fact_key, fact_day, side), "left")
            .drop("_iv_k", "_iv_month", "_iv_start", "_iv_end"))


def explode_tokens(df: DataFrame, carry: Sequence[str], column: str, out: str, delimiter: str = "|") -> DataFrame:
    """One row per token of a delimited list, carrying ``carry`` columns.

    Empty tokens are kept; a NULL list gives no rows.
    """
    return df.select(*carry, F.explode(split_literal(column, delimiter)).alias(out))


def bridge(
    pairs: DataFrame,
    left_key: str,
    right_key: str,
    left_dim: DataFrame,
    left_dim_key: str,
    right_dim: DataFrame,
    right_dim_key: str,
    left_out: str,
    right_out: str,
    dim_id: str = "id",
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    fits: tuple[bool, bool] | None = None,
) -> DataFrame:
    """Resolve both halves of natural-key pairs to surrogate keys with two inner joins.

    Both dimension sides are broadcast when ``fits`` says so, or, by default, when one job that
    counts them proves them small.
    """
    left = left_dim.select(F.col(left_dim_key).alias("_bl_k"), F.col(dim_id).alias("_bl_v"))
    right = right_dim.select(F.col(right_dim_key).alias("_br_k"), F.col(dim_id).alias("_br_v"))
    left_fits, right_fits = fits or fit_for_broadcast([left, right], max_broadcast_rows)
    left, right = bounded_broadcast(left, fits=left_fits), bounded_broadcast(right, fits=right_fits)
    step = pairs.join(left, pairs[left_key] == left["_bl_k"], "inner")
    step = step.join(right, step[right_key] == right["_br_k"], "inner")
    return step.select(F.col("_bl_v").alias(left_out), F.col("_br_v").alias(right_out))
