"""Each job against an independent DuckDB statement of what it returns, over the given tables."""

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import pytest

from tallyhouse import jobs
from tallyhouse.plans import duckdb_sql as sql

TABLES = ("customers", "stores", "employees", "products", "discounts", "invoice_lines")

PAIRS = {
    "silver_customers": (jobs.silver_customers, sql.SILVER_CUSTOMERS),
    "silver_stores": (jobs.silver_stores, sql.SILVER_STORES),
    "silver_products": (jobs.silver_products, sql.SILVER_PRODUCTS),
    "silver_sizes": (jobs.silver_sizes, sql.SILVER_SIZES),
    "silver_discounts": (jobs.silver_discounts, sql.SILVER_DISCOUNTS),
    "silver_employees": (jobs.silver_employees, sql.SILVER_EMPLOYEES),
    "silver_product_size": (jobs.silver_product_size, sql.SILVER_PRODUCT_SIZE),
    "silver_transactions": (jobs.silver_transactions, sql.SILVER_TRANSACTIONS),
    "sale_discount_match": (jobs.sale_discount_match, sql.SALE_DISCOUNT_MATCH),
    "distinct_discount_rows": (jobs.distinct_discount_rows, sql.DISTINCT_DISCOUNT_ROWS),
    "ranked_discounts": (jobs.ranked_discounts, sql.RANKED_DISCOUNTS),
    "flagged_discounts": (jobs.flagged_discounts, sql.FLAGGED_DISCOUNTS),
    "typed_integers": (jobs.typed_integers, sql.TYPED_INTEGERS),
    "typed_money": (jobs.typed_money, sql.TYPED_MONEY),
    "rate_keys": (jobs.rate_keys, sql.RATE_KEYS),
    "parsed_discount_dates": (jobs.parsed_discount_dates, sql.PARSED_DISCOUNT_DATES),
    "parsed_sale_times": (jobs.parsed_sale_times, sql.PARSED_SALE_TIMES),
    "sale_days": (jobs.sale_days, sql.SALE_DAYS),
    "sale_local_times": (jobs.sale_local_times, sql.SALE_LOCAL_TIMES),
    "split_sizes": (jobs.split_sizes, sql.SPLIT_SIZES),
    "size_token_rows": (jobs.size_token_rows, sql.SIZE_TOKEN_ROWS),
    "trimmed_size_tokens": (jobs.trimmed_size_tokens, sql.TRIMMED_SIZE_TOKENS),
    "keyed_customer_ids": (jobs.keyed_customer_ids, sql.KEYED_CUSTOMER_IDS),
    "published_customers": (jobs.published_customers, sql.PUBLISHED_CUSTOMERS),
    "employees_with_store_keys": (jobs.employees_with_store_keys, sql.EMPLOYEES_WITH_STORE_KEYS),
    "product_size_pairs": (jobs.product_size_pairs, sql.PRODUCT_SIZE_PAIRS),
    "sales_key_lookups": (jobs.sales_key_lookups, sql.SALES_KEY_LOOKUPS),
    "sales_discount_ids": (jobs.sales_discount_ids, sql.SALES_DISCOUNT_IDS),
    "table_row_counts_sorted": (jobs.table_row_counts_sorted, sql.TABLE_ROW_COUNTS_SORTED),
    "bronze_cast_check": (jobs.bronze_cast_check, sql.BRONZE_CAST_CHECK),
    "orphan_key_report": (jobs.orphan_key_report, sql.ORPHAN_KEY_REPORT),
    "duplicate_key_report": (jobs.duplicate_key_report, sql.DUPLICATE_KEY_REPORT),
    "discount_overlap_report": (jobs.discount_overlap_report, sql.DISCOUNT_OVERLAP_REPORT),
    "fact_fanout_report": (jobs.fact_fanout_report, sql.FACT_FANOUT_REPORT),
    "promotion_results": (jobs.promotion_results, sql.PROMOTION_RESULTS),
    "store_sales_monthly": (jobs.store_sales_monthly, sql.STORE_SALES_MONTHLY),
    "customer_cohorts": (jobs.customer_cohorts, sql.CUSTOMER_COHORTS),
    "invoice_total_check": (jobs.invoice_total_check, sql.INVOICE_TOTAL_CHECK),
}


# Long sums of money, whose last digits depend on the order of the rows.
SUMS = {"promotion_results", "store_sales_monthly"}


def norm(v, digits=9):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def bag(rows, digits=9):
    return Counter(tuple(norm(x, digits) for x in r) for r in rows)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is absent")
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    return path, con


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_sql(spark, folder, name):
    path, con = folder
    job, statement = PAIRS[name]
    got = job(spark, path).collect()
    want = con.sql(statement).fetchall()
    digits = 4 if name in SUMS else 9
    assert bag(got, digits) == bag(want, digits)


def test_sorted_report_order(spark, data_dir):
    rows = jobs.table_row_counts_sorted(spark, os.path.join(data_dir, "sf0.001")).collect()
    names = [r["table_name"] for r in rows]
    assert names == sorted(names)
