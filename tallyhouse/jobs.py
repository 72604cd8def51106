"""Runnable jobs over a folder of bronze tables.

Each function takes a Spark session and a folder holding the bronze extracts
as ``<table>.parquet`` and returns a lazy DataFrame; the caller decides where
the result goes (a sink in `tallyhouse.sinks`, ``show()``, a test).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.casts import (
    calendar_day,
    local_time_text,
    rate_key,
    strict_bigint,
    strict_date,
    strict_datetime,
    strict_double,
)
from tallyhouse.functions.keys import with_surrogate_key
from tallyhouse.functions.stringify import stringify_inferred
from tallyhouse.functions.text import split_literal, trim_unicode
from tallyhouse.operators.dedup import distinct_rows
from tallyhouse.operators.joins import (
    bridge,
    explode_tokens,
    interval_lookup,
    left_lookup,
    swap_key,
)
from tallyhouse.operators.partitioning import spread_thin_input
from tallyhouse.operators.project import publish_columns
from tallyhouse.operators.window import dense_rank_newest, yes_no
from tallyhouse.plans import reports, sales_reports, silver
from tallyhouse.sources.bronze import read_bronze, read_table

SILVER_ATTRIBUTES = {
    "customers": ["name", "email", "telephone", "city", "country", "gender", "date_of_birth", "job_title"],
}


def _bronze(spark: SparkSession, folder: str, *names: str):
    return read_bronze(spark, folder, names) if names else read_bronze(spark, folder)


# ---------------------------------------------------------------- silver tables


def silver_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customer dimension: one keyed row per bronze row, source ID dropped."""
    return silver.published("customers", silver.keyed_customers(read_table(spark, folder, "customers")))


def silver_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Store dimension: head count typed, one keyed row per bronze row."""
    return silver.published("stores", silver.keyed_stores(read_table(spark, folder, "stores")))


def silver_products(spark: SparkSession, folder: str) -> DataFrame:
    """Product dimension: whole-row deduplicated without sizes, cost typed."""
    return silver.published("products", silver.keyed_products(read_table(spark, folder, "products")))


def silver_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Size dimension: distinct trimmed tokens of every product's size list."""
    return silver.published("sizes", silver.keyed_sizes(read_table(spark, folder, "products")))


def silver_discounts(spark: SparkSession, folder: str) -> DataFrame:
    """Discount dimension: distinct campaigns, dates parsed, newest range of each rate flagged."""
    return silver.published("discounts", silver.keyed_discounts(read_table(spark, folder, "discounts")))


def silver_employees(spark: SparkSession, folder: str) -> DataFrame:
    """Employee dimension: store ID swapped for the store's key; unknown stores dropped."""
    b = _bronze(spark, folder, "employees", "stores")
    return silver.published("employees", silver.keyed_employees(b["employees"], silver.keyed_stores(b["stores"])))


def silver_product_size(spark: SparkSession, folder: str) -> DataFrame:
    """Product-size bridge: distinct (product id, size id) pairs."""
    products = read_table(spark, folder, "products")
    return silver.product_size(products, silver.keyed_products(products), silver.keyed_sizes(products))


def silver_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Sales fact: typed lines with six natural keys swapped for surrogate keys."""
    b = _bronze(spark, folder)
    return silver.transactions(b[silver.SALES], silver.keyed_dimensions(b))


def silver_values_inferred(spark: SparkSession, folder: str) -> DataFrame:
    """The sales fact as published from type-inferred bronze text."""
    return silver.build_silver(silver.with_inferred_values(_bronze(spark, folder)))["transactions"]


def sale_discount_match(spark: SparkSession, folder: str) -> DataFrame:
    """Which promotion applied to each sale: every campaign of the sale's rate holding its day."""
    b = _bronze(spark, folder, "invoice_lines", "discounts")
    lines = silver.conform(spread_thin_input(b["invoice_lines"]), silver.SALES)
    t = lines.select(
        "invoice_id",
        strict_bigint("line").alias("line"),
        strict_datetime("date").alias("sale_date"),
        strict_double("discount").alias("rate"),
    )
    campaigns = distinct_rows(silver.discounts_t1(b["discounts"]))
    matched = interval_lookup(
        t, F.col("rate"), calendar_day("sale_date"), campaigns, "discount", "start_date", "end_date",
        [("description", "description"), ("start_date", "start_date"), ("end_date", "end_date")],
    )
    return matched.select("invoice_id", "line", "sale_date", "rate", "description", "start_date", "end_date")


# ---------------------------------------------------------------- operators on the tables


def distinct_discount_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct discount rows over their four text columns, text compared exactly."""
    return distinct_rows(read_table(spark, folder, "discounts"), ["discont", "description", "start", "end"])


def ranked_discounts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct campaigns ranked newest first within their rate (dense rank)."""
    unique = distinct_rows(silver.discounts_t1(read_table(spark, folder, "discounts")))
    return dense_rank_newest(unique, ["discount"], ["start_date", "end_date"], "ranking")


def flagged_discounts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct campaigns with is_current 'Y' where their dense rank is 1, else 'N'."""
    ranked = ranked_discounts(spark, folder)
    return ranked.select("discount", "description", "start_date", "end_date",
                         yes_no(F.col("ranking") == 1).alias("is_current"))


def typed_integers(spark: SparkSession, folder: str) -> DataFrame:
    lines = read_table(spark, folder, "invoice_lines")
    return lines.select("invoice_id", strict_bigint("line").alias("line"), strict_bigint("quantity").alias("quantity"))


def typed_money(spark: SparkSession, folder: str) -> DataFrame:
    lines = read_table(spark, folder, "invoice_lines")
    return lines.select("invoice_id", "line", *[strict_double(c).alias(c) for c in ("unit_price", "invoice_total", "line_total")])


def rate_keys(spark: SparkSession, folder: str) -> DataFrame:
    lines = read_table(spark, folder, "invoice_lines")
    return lines.select("invoice_id", "line", "discount", rate_key("discount").alias("rate_key"))


def parsed_discount_dates(spark: SparkSession, folder: str) -> DataFrame:
    d = read_table(spark, folder, "discounts")
    return d.select("discont", "description", strict_date("start").alias("start_date"), strict_date("end").alias("end_date"))


def parsed_sale_times(spark: SparkSession, folder: str) -> DataFrame:
    lines = read_table(spark, folder, "invoice_lines")
    return lines.select("invoice_id", "line", strict_datetime("date").alias("sale_time"))


def sale_days(spark: SparkSession, folder: str) -> DataFrame:
    lines = read_table(spark, folder, "invoice_lines")
    return lines.select("invoice_id", "line", calendar_day(strict_datetime("date")).alias("sale_day"))


def sale_local_times(spark: SparkSession, folder: str) -> DataFrame:
    """Sale times read as UTC instants, shown as Asia/Bangkok wall time to whole seconds."""
    lines = read_table(spark, folder, "invoice_lines")
    return lines.select("invoice_id", "line", local_time_text(strict_datetime("date"), "Asia/Bangkok").alias("local_time"))


def split_sizes(spark: SparkSession, folder: str) -> DataFrame:
    p = read_table(spark, folder, "products")
    return p.select("product_id", "sizes", split_literal("sizes", "|").alias("tokens"))


def size_token_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One row per raw (untrimmed) size token, carrying product_id."""
    return explode_tokens(read_table(spark, folder, "products"), ["product_id"], "sizes", "size")


def trimmed_size_tokens(spark: SparkSession, folder: str) -> DataFrame:
    tokens = size_token_rows(spark, folder)
    return tokens.select("product_id", "size", trim_unicode("size").alias("size_trimmed"))


def keyed_customer_ids(spark: SparkSession, folder: str) -> DataFrame:
    keyed = with_surrogate_key(read_table(spark, folder, "customers"), "customers")
    return keyed.select("customer_id", "id")


def published_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed customer stage in published shape: id and the eight attributes."""
    stage = silver.keyed_customers(read_table(spark, folder, "customers"))
    return publish_columns(stage, "id", SILVER_ATTRIBUTES["customers"])


def inferred_store_text(spark: SparkSession, folder: str) -> DataFrame:
    return stringify_inferred(read_table(spark, folder, "stores"))


def employees_with_store_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Employees with store_id swapped for the keyed store's id; orphans dropped."""
    b = _bronze(spark, folder, "employees", "stores")
    return swap_key(silver.employees_t1(b["employees"]), silver.keyed_stores(b["stores"]), "store_id", "store_id", "id")


def product_size_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Every (product, token) pair resolved through products and sizes, nothing deduplicated."""
    products = read_table(spark, folder, "products")
    return bridge(silver.size_tokens(products), "product_id", "size", silver.keyed_products(products), "product_id",
                  silver.keyed_sizes(products), "size", "product_id", "size_id")


def sales_key_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """Sales lines with five natural keys swapped by left lookups (no discount)."""
    b = _bronze(spark, folder)
    dims = silver.keyed_dimensions(b)
    t = silver.conform(spread_thin_input(b["invoice_lines"]), silver.SALES).select(
        "invoice_id", "line", "customer_id", "product_id", "size", "store_id", "employee_id")
    lookups = [("employees", "employee_id", "_employee_sid"), ("sizes", "size", "_size_sid"),
               ("stores", "store_id", "_store_sid"), ("customers", "customer_id", "_customer_sid"),
               ("products", "product_id", "_product_sid")]
    fits = dims.fits(*(dim for dim, _, _ in lookups))
    for dim, key, out in lookups:
        t = left_lookup(t, getattr(dims, dim), key, key, [("id", out)], fits=fits[dim])
    return t.select(
        "invoice_id", "line", F.col("_customer_sid").alias("customer_id"), F.col("_product_sid").alias("product_id"),
        F.col("_size_sid").alias("size_id"), F.col("_store_sid").alias("store_id"),
        F.col("_employee_sid").alias("employee_id"))


def sales_discount_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Sales lines matched to every discount id of their rate whose range holds the day."""
    b = _bronze(spark, folder, "invoice_lines", "discounts")
    lines = silver.conform(spread_thin_input(b["invoice_lines"]), silver.SALES)
    t = lines.select("invoice_id", "line", "date", strict_double("discount").alias("_rate"),
                     calendar_day(strict_datetime("date")).alias("_day"))
    matched = interval_lookup(t, F.col("_rate"), F.col("_day"), silver.keyed_discounts(b["discounts"]), "discount",
                              "start_date", "end_date", [("id", "discount_id")])
    return matched.select("invoice_id", "line", "date", "discount_id")


def table_row_counts_sorted(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of each bronze table, ordered by table name (code-point order)."""
    b = _bronze(spark, folder)
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in b.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("table_name")


# ---------------------------------------------------------------- reports


def bronze_cast_check(spark: SparkSession, folder: str) -> DataFrame:
    return reports.bronze_cast_check(_bronze(spark, folder))


def bronze_cast_check_inferred(spark: SparkSession, folder: str) -> DataFrame:
    """The values of type-inferred bronze text that the silver build would reject."""
    return reports.bronze_cast_check(silver.with_inferred_values(_bronze(spark, folder)))


def orphan_key_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.orphan_key_report(_bronze(spark, folder))


def duplicate_key_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.duplicate_key_report(_bronze(spark, folder))


def discount_overlap_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.discount_overlap_report(read_table(spark, folder, "discounts"))


def fact_fanout_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.fact_fanout_report(_bronze(spark, folder))


# ---------------------------------------------------------------- sales


def promotion_results(spark: SparkSession, folder: str) -> DataFrame:
    b = _bronze(spark, folder, "invoice_lines", "discounts")
    return sales_reports.promotion_results(b["invoice_lines"], b["discounts"])


def store_sales_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return sales_reports.store_sales_monthly(read_table(spark, folder, "invoice_lines"))


def customer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return sales_reports.customer_cohorts(read_table(spark, folder, "invoice_lines"))


def invoice_total_check(spark: SparkSession, folder: str) -> DataFrame:
    return sales_reports.invoice_total_check(read_table(spark, folder, "invoice_lines"))
