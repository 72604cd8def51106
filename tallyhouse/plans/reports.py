"""Data-quality reports over bronze and the silver build.

* `bronze_cast_check` lists every value the silver casts would reject, so a
  build can be checked before it fails.
* `orphan_key_report` counts sales lines whose natural keys resolve to nothing,
  the cause of NULL ids in the fact.
* `duplicate_key_report` lists natural keys held by more than one bronze row.
* `discount_overlap_report` finds overlapping ranges of one rate, the cause of
  sales lines matching several promotions.
* `fact_fanout_report` finds lines the fact repeats beyond their bronze copies.

All of them aggregate before they shuffle: counts per key are partially
aggregated map-side, so a hot key costs one row per map task.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.casts import (
    calendar_day,
    datetime_or_null,
    double_or_null,
    is_valid_bigint,
    is_valid_date,
    is_valid_datetime,
    is_valid_double,
    plain_decimal_text,
)
from tallyhouse.functions.names import normalize_column_names
from tallyhouse.operators.dedup import distinct_rows
from tallyhouse.operators.joins import (
    bounded_broadcast,
    in_interval,
    interval_side,
    month_number,
    range_months,
)
from tallyhouse.plans.silver import SALES, KeyedDimensions, discounts_t1, keyed_dimensions, sales_t1

# Columns the silver build casts, with the rule each must pass.
CAST_RULES: dict[str, list[tuple[str, str]]] = {
    "invoice_lines": [
        ("line", "integer"), ("quantity", "integer"), ("unit_price", "number"), ("invoice_total", "number"),
        ("line_total", "number"), ("discount", "number"), ("date", "datetime"),
    ],
    "stores": [("number_of_employees", "integer")],
    "products": [("production_cost", "number")],
    "discounts": [("discont", "number"), ("start", "date"), ("end", "date")],
}

VALIDATORS = {
    "integer": is_valid_bigint,
    "number": is_valid_double,
    "date": is_valid_date,
    "datetime": is_valid_datetime,
}

def bronze_cast_check(bronze: Mapping[str, DataFrame]) -> DataFrame:
    """One row per (table, column, value) that breaks its cast rule, with its row count.

    Each table is scanned once: its checked columns are unpivoted into
    (column, value, ok) rows, the failures kept and counted.  NULLs pass.  An
    empty result means the build's casts cannot fail.
    """
    parts = []
    for table, rules in CAST_RULES.items():
        df = normalize_column_names(bronze[table])
        cells = F.array(*[
            F.struct(F.lit(col).alias("column_name"), F.col(col).alias("value"),
                     VALIDATORS[rule](F.col(col)).alias("ok"))
            for col, rule in rules
        ])
        bad = df.select(F.inline(cells)).where(~F.col("ok"))
        parts.append(bad.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(table).alias("table_name"), "column_name", "value", "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _unmatched(keys: DataFrame, known: DataFrame, lookup: str) -> DataFrame:
    """(lookup, unmatched_rows, unmatched_keys) for pre-counted keys absent from ``known``."""
    missing = keys.join(known, keys["key"] == known["known"], "left_anti")
    return missing.agg(
        F.lit(lookup).alias("lookup"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("unmatched_rows"),
        F.count(F.lit(1)).cast("bigint").alias("unmatched_keys"),
    )


def orphan_key_report(bronze: Mapping[str, DataFrame], dims: KeyedDimensions | None = None) -> DataFrame:
    """Per lookup of the fact: lines with a non-NULL key that resolves to nothing.

    Lines are first counted per key text (map-side partial counts), so the
    anti-joins see one row per distinct key, however skewed the sales are.
    Known-key sides are broadcast when one bounded count job proves them small.
    """
    dims = dims or keyed_dimensions(bronze)
    lines = normalize_column_names(bronze[SALES])

    def counted(col: str) -> DataFrame:
        return (lines.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("key"))
                .agg(F.count(F.lit(1)).alias("n")))

    def known(dim: DataFrame, col: str) -> DataFrame:
        return dim.select(F.col(col).alias("known")).where(F.col("known").isNotNull()).distinct()

    lookups = [("customer", "customer_id", "customers"), ("product", "product_id", "products"),
               ("size", "size", "sizes"), ("store", "store_id", "stores"), ("employee", "employee_id", "employees")]
    sides = [known(getattr(dims, dim), col) for _, col, dim in lookups]
    campaigns = interval_side(dims.discounts, "discount", "start_date", "end_date", []).distinct()
    fits = dims.fits(*(dim for _, _, dim in lookups), "campaign_months")
    sides = [F.broadcast(side) if fits[dim] else side for side, (_, _, dim) in zip(sides, lookups)]
    if fits["campaign_months"]:
        campaigns = F.broadcast(campaigns)

    parts = [_unmatched(counted(col), side, name) for (name, col, _), side in zip(lookups, sides)]
    # Discount: count lines per (rate text, day); a group is matched when a
    # campaign of the same numeric rate holds the day.
    per_day = (lines.where(F.col("discount").isNotNull())
               .groupBy(F.col("discount").alias("key"), calendar_day(datetime_or_null("date")).alias("day"))
               .agg(F.count(F.lit(1)).alias("n")))
    unmatched = per_day.join(
        campaigns, in_interval(double_or_null(per_day["key"]), per_day["day"], campaigns), "left_anti")
    parts.append(unmatched.agg(
        F.lit("discount").alias("lookup"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("unmatched_rows"),
        F.countDistinct("key").cast("bigint").alias("unmatched_keys"),
    ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _natural_key(table: str, df: DataFrame) -> list[Column]:
    if table == "invoice_lines":
        return [F.col("invoice_id"), F.col("line")]
    if table == "discounts":
        # The report never fails: a rate that is not a number has no key and is skipped.
        return [plain_decimal_text(double_or_null(F.col("discont"))), F.col("start"), F.col("end")]
    return [F.col(df.columns[0])]


def duplicate_key_report(bronze: Mapping[str, DataFrame]) -> DataFrame:
    """Natural keys held by more than one row of a bronze table.

    Keys are counted first, which shuffles keys and counts alone; only the rows of
    repeated keys are then compared in full.
    """
    parts = []
    for table, df in bronze.items():
        df = normalize_column_names(df)
        key = [part.alias(f"part{i}") for i, part in enumerate(_natural_key(table, df))]
        names = [f"part{i}" for i in range(len(key))]
        keyed = df.select(*key, F.struct(*df.columns).alias("row")).dropna(subset=names)
        repeated = keyed.groupBy(*names).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)
        copies = (keyed.join(bounded_broadcast(repeated.select(*names)), names, "left_semi")
                  .groupBy(*names, "row").agg(F.count(F.lit(1)).alias("copies")))
        parts.append(copies.groupBy(*names).agg(
            F.sum("copies").cast("bigint").alias("rows"), F.count(F.lit(1)).cast("bigint").alias("distinct_rows"))
            .select(F.lit(table).alias("table_name"), F.concat_ws("|", *names).alias("natural_key"),
                    "rows", "distinct_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def discount_overlap_report(discounts: DataFrame) -> DataFrame:
    """Pairs of distinct campaigns of one rate whose closed date ranges share a day.

    Two ranges overlap when the later one starts inside the earlier one, so the
    months of each range are joined to the ranges that start in them: a pair
    meets once, and no rate's campaigns are paired wholesale.
    """
    unique = distinct_rows(discounts_t1(discounts)).where("start_date <= end_date")
    columns = ("discount", "description", "start_date", "end_date", "month")
    a = range_months(unique, "start_date", "end_date", "month").select(*[F.col(c).alias(f"{c}_a") for c in columns])
    b = (unique.withColumn("month", month_number(F.col("start_date")))
         .select(*[F.col(c).alias(f"{c}_b") for c in columns]))
    first = (
        (F.col("start_date_a") < F.col("start_date_b"))
        | ((F.col("start_date_a") == F.col("start_date_b"))
           & ((F.col("end_date_a") < F.col("end_date_b"))
              | ((F.col("end_date_a") == F.col("end_date_b"))
                 & ((F.col("description_a").isNull() & F.col("description_b").isNotNull())
                    | (F.col("description_a") < F.col("description_b"))))))
    )
    cond = (
        (F.col("discount_a") == F.col("discount_b"))
        & (F.col("month_a") == F.col("month_b"))
        & first
        & (F.col("start_date_b") <= F.col("end_date_a"))
    )
    # One side is broadcast only when its counted size proves it small.
    return a.join(bounded_broadcast(b), cond, "inner").select(
        F.col("discount_a").alias("discount"),
        "description_a", F.col("start_date_a").alias("start_a"), F.col("end_date_a").alias("end_a"),
        "description_b", F.col("start_date_b").alias("start_b"), F.col("end_date_b").alias("end_b"),
    )


def fact_fanout_report(bronze: Mapping[str, DataFrame], dims: KeyedDimensions | None = None) -> DataFrame:
    """(invoice_id, line) pairs whose fact rows outnumber their bronze rows.

    The fact repeats a line once per combination of matches, so its row count
    per line is the product over the six lookups of max(1, matches).  Match
    counts per key come from small grouped counts of each dimension, joined to
    the lines; the multiplied fact itself is never built.
    """
    dims = dims or keyed_dimensions(bronze)
    t = sales_t1(bronze[SALES]).where(F.col("invoice_id").isNotNull() & F.col("line").isNotNull())

    def counts(dim: DataFrame, col: str, name: str) -> DataFrame:
        return dim.where(F.col(col).isNotNull()).groupBy(F.col(col).alias(f"_{name}_k")).agg(
            F.count(F.lit(1)).alias(f"_{name}_n"))

    lookups = [("customers", "customer_id", "customer_id", "c"), ("products", "product_id", "product_id", "p"),
               ("stores", "store_id", "store_id", "s"), ("employees", "employee_id", "employee_id", "e"),
               ("sizes", "size", "size", "z")]
    sides = [counts(getattr(dims, dim), dim_col, name) for dim, _, dim_col, name in lookups]
    # Campaigns are counted for the days on which a rate really sold, however long they run.
    sold = t.select(F.col("rate").alias("_d_k"), calendar_day(F.col("date")).alias("_d_day")).distinct()
    campaigns = bounded_broadcast(interval_side(dims.discounts, "discount", "start_date", "end_date", []))
    dcount = (sold.join(campaigns, in_interval(sold["_d_k"], sold["_d_day"], campaigns))
              .groupBy("_d_k", "_d_day").agg(F.count(F.lit(1)).alias("_d_n")))
    fits = dims.fits(*(dim for dim, _, _, _ in lookups))
    for (dim, fact_col, _, name), side in zip(lookups, sides):
        side = F.broadcast(side) if fits[dim] else side
        t = t.join(side, t[fact_col] == side[f"_{name}_k"], "left").drop(f"_{name}_k")
    dcount = bounded_broadcast(dcount)
    t = t.join(dcount, (t["rate"] == dcount["_d_k"]) & (calendar_day(t["date"]) == dcount["_d_day"]), "left")
    fan = F.lit(1).cast("bigint")
    for name in ("c", "p", "s", "e", "z", "d"):
        fan = fan * F.greatest(F.coalesce(F.col(f"_{name}_n"), F.lit(0)), F.lit(1))
    per_line = t.groupBy("invoice_id", "line").agg(
        F.count(F.lit(1)).cast("bigint").alias("bronze_rows"), F.sum(fan).cast("bigint").alias("fact_rows"))
    return per_line.where(F.col("fact_rows") > F.col("bronze_rows"))
