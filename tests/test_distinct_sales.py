"""Sales reports count identical lines once, but keep only the columns they read."""

from tallyhouse.plans.sales_reports import store_sales_monthly
from tallyhouse.specs import BRONZE_COLUMNS

LINE = {"invoice_id": "i1", "line": "1", "store_id": "1", "date": "2024-03-01 10:00:00", "currency": "EUR",
        "transaction_type": "Sale", "line_total": "5", "sku": "a"}


def sales_lines(spark, *changes):
    columns = BRONZE_COLUMNS["invoice_lines"]
    rows = [tuple((LINE | change).get(c) for c in columns) for change in changes]
    return spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in columns))


def test_only_lines_alike_in_every_column_count_once(spark):
    lines = sales_lines(spark, {}, {}, {"sku": "b"}, {"sku": None}, {"line_total": "5.0"}, {"date": None})
    rows = store_sales_monthly(lines).collect()
    assert [(r["invoices"], r["sales"]) for r in rows] == [(1, 20.0)]


def test_unread_columns_are_not_grouped(spark):
    plan = store_sales_monthly(sales_lines(spark, {}))._jdf.queryExecution().optimizedPlan().toString()
    groups = [line for line in plan.splitlines() if "Aggregate [" in line]
    assert groups and not any("sku" in line for line in groups)
