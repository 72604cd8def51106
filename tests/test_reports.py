"""Quality reports on rows made up for the test, with bad values the given tables lack."""

import pytest

from tallyhouse.plans import reports
from tallyhouse.specs import BRONZE_COLUMNS


def table(spark, name, rows, **fill):
    cols = BRONZE_COLUMNS[name]
    full = []
    for r in rows:
        row = {c: fill.get(c) for c in cols}
        row.update(r)
        full.append(tuple(row[c] for c in cols))
    return spark.createDataFrame(full, ", ".join(f"`{c}` string" for c in cols))


@pytest.fixture(scope="module")
def bronze(spark):
    good_line = {"invoice_id": "A", "line": "1", "quantity": "2", "unit_price": "1.50", "invoice_total": "3.00",
                 "line_total": "3.00", "discount": "0", "date": "2024-01-05 10:00:00"}
    return {
        "invoice_lines": table(spark, "invoice_lines", [
            good_line,
            {**good_line, "line": "3.0"},
            {**good_line, "line": "3.0"},
            {**good_line, "quantity": " 5"},
            {**good_line, "unit_price": "12,5"},
            {**good_line, "date": "2024-02-30 10:00:00"},
            {**good_line, "date": None, "discount": None},
        ]),
        "stores": table(spark, "stores", [{"store_id": "1", "number_of_employees": "7"},
                                          {"store_id": "2", "number_of_employees": "seven"}]),
        "products": table(spark, "products", [{"product_id": "1", "production_cost": "4.5"},
                                              {"product_id": "2", "production_cost": "n/a"}]),
        "discounts": table(spark, "discounts", [{"discont": "0.4", "start": "2024-01-01", "end": "2024-13-01"},
                                                {"discont": ".4", "start": "2024-1-1", "end": "2024-01-31"}]),
        "customers": table(spark, "customers", [{"customer_id": "1"}]),
        "employees": table(spark, "employees", [{"employee_id": "1", "store_id": "1"}]),
    }


def test_cast_check_lists_every_rejected_value_without_failing(bronze):
    got = {(r["table_name"], r["column_name"], r["value"]): r["rows"]
           for r in reports.bronze_cast_check(bronze).collect()}
    assert got == {
        ("invoice_lines", "line", "3.0"): 2,
        ("invoice_lines", "quantity", " 5"): 1,
        ("invoice_lines", "unit_price", "12,5"): 1,
        ("invoice_lines", "date", "2024-02-30 10:00:00"): 1,
        ("stores", "number_of_employees", "seven"): 1,
        ("products", "production_cost", "n/a"): 1,
        ("discounts", "end", "2024-13-01"): 1,
    }


def test_duplicate_keys_use_the_numeric_rate(bronze):
    rows = {(r["table_name"], r["natural_key"]): (r["rows"], r["distinct_rows"])
            for r in reports.duplicate_key_report(bronze).collect()}
    # '0.4' and '.4' are one rate, but their ranges differ, so no discount key repeats.
    assert rows[("invoice_lines", "A|1")] == (5, 5)
    assert rows[("invoice_lines", "A|3.0")] == (2, 1)
    assert not [k for k in rows if k[0] == "discounts"]


def test_key_parts_do_not_run_together(spark):
    lines = table(spark, "invoice_lines", [{"invoice_id": "a|b", "line": "c"}, {"invoice_id": "a", "line": "b|c"}])
    assert reports.duplicate_key_report({"invoice_lines": lines}).count() == 0


@pytest.fixture(scope="module")
def sales_bronze(spark):
    money = {"unit_price": "10.00", "invoice_total": "20.00", "line_total": "10.00", "quantity": "1", "line": "1",
             "number_of_employees": "5", "production_cost": "4.50"}
    sales = [
        ("T1", "100", "1", "S", "0.4", "1", "10", "2024-01-01 00:00:00"),
        ("T2", "100", "1", "M", "0.4", "1", "10", "2024-01-10 23:59:59"),
        ("T3", "100", "2", None, "0.4", "2", "11", "2024-01-21 00:00:00"),
        ("T4", "101", "3", "S", "0.0", "2", "11", "2024-02-01 12:00:00"),
        ("T5", "999", "9", " L ", "0.2", "9", "12", "2024-03-05 08:00:00"),
    ]
    return {
        "stores": table(spark, "stores", [{"store_id": "1"}, {"store_id": "2"}], **money),
        "employees": table(spark, "employees", [{"employee_id": "10", "store_id": "1"},
                                                {"employee_id": "11", "store_id": "2"},
                                                {"employee_id": "12", "store_id": "9"}]),
        "customers": table(spark, "customers", [{"customer_id": "100"}, {"customer_id": "101"},
                                                {"customer_id": "101"}]),
        "products": table(spark, "products", [{"product_id": "1", "sizes": "S|M| L"}, {"product_id": "2"},
                                              {"product_id": "3", "sizes": "S"}], **money),
        "discounts": table(spark, "discounts", [
            {"discont": "0.4", "start": "2024-01-01", "end": "2024-01-10"},
            {"discont": "0.40", "start": "2024-01-10", "end": "2024-01-20"},
            {"discont": "0.2", "start": "2024-03-01", "end": "2024-03-05"}]),
        "invoice_lines": table(spark, "invoice_lines", [
            {"invoice_id": i, "customer_id": c, "product_id": p, "size": z, "discount": r, "store_id": s,
             "employee_id": e, "date": d} for i, c, p, z, r, s, e, d in sales], **money),
    }


def test_orphan_report_counts_unresolved_keys(sales_bronze):
    got = {r["lookup"]: (r["unmatched_rows"], r["unmatched_keys"])
           for r in reports.orphan_key_report(sales_bronze).collect()}
    # T3 falls after every 0.4 range and no campaign has rate 0, so two lines and two rate texts are unmatched.
    assert got == {"customer": (1, 1), "product": (1, 1), "size": (1, 1), "store": (1, 1), "employee": (1, 1),
                   "discount": (2, 2)}


def test_fanout_report_finds_multiplied_lines(sales_bronze):
    got = {(r["invoice_id"], r["line"]): (r["bronze_rows"], r["fact_rows"])
           for r in reports.fact_fanout_report(sales_bronze).collect()}
    # T2 sits on the day both 0.4 ranges share; T4's customer is listed twice.
    assert got == {("T2", 1): (1, 2), ("T4", 1): (1, 2)}


def test_overlap_pairs_are_ordered_and_skip_null_dates(spark):
    import datetime as dt

    discounts = table(spark, "discounts", [
        {"discont": "0.4", "description": "winter", "start": "2024-01-01", "end": "2024-01-10"},
        {"discont": "0.40", "description": "clearance", "start": "2024-01-10", "end": "2024-01-20"},
        {"discont": "0.4", "description": None, "start": "2024-01-01", "end": "2024-01-10"},
        {"discont": "0.4", "description": "spring", "start": "2024-03-01", "end": "2024-03-05"},
        {"discont": "0.4", "description": "open", "start": None, "end": "2024-01-05"},
        {"discont": "0.2", "description": "other rate", "start": "2024-01-01", "end": "2024-01-31"},
    ])
    got = sorted((r["description_a"] or "", r["start_a"], r["description_b"], r["start_b"])
                 for r in reports.discount_overlap_report(discounts).collect())
    jan1, jan10 = dt.date(2024, 1, 1), dt.date(2024, 1, 10)
    assert got == [("", jan1, "clearance", jan10), ("", jan1, "winter", jan1), ("winter", jan1, "clearance", jan10)]
