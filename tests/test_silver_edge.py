"""The silver build on a handful of rows, made up for the test, whose results are worked out by hand.

Rows cover ties, overlapping ranges, inclusive bounds, orphans, duplicate keys,
rate spellings, untrimmed and empty size tokens.  Columns that affect no join
hold constants.
"""

import datetime as dt
from collections import Counter

import pytest

from tallyhouse.plans import silver
from tallyhouse.specs import BRONZE_COLUMNS


def table(spark, name, rows, **fill):
    cols = BRONZE_COLUMNS[name]
    full = []
    for r in rows:
        row = {c: fill.get(c, f"{c}-x") for c in cols}
        row.update(r)
        full.append(tuple(row[c] for c in cols))
    return spark.createDataFrame(full, ", ".join(f"`{c}` string" for c in cols))


@pytest.fixture(scope="module")
def bronze(spark):
    money = {"unit_price": "10.00", "invoice_total": "20.00", "line_total": "10.00", "quantity": "1",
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
        "employees": table(spark, "employees", [
            {"employee_id": "10", "store_id": "1"}, {"employee_id": "11", "store_id": "2"},
            {"employee_id": "12", "store_id": "9"}]),
        "customers": table(spark, "customers", [{"customer_id": "100"}, {"customer_id": "101"},
                                                {"customer_id": "101"}]),
        "products": table(spark, "products", [
            {"product_id": "1", "sizes": "S|M"}, {"product_id": "1", "sizes": "M| L "},
            {"product_id": "2", "sizes": None}, {"product_id": "3", "sizes": "S||S"}], **money),
        "discounts": table(spark, "discounts", [
            {"discont": "0.40", "start": "2024-01-01", "end": "2024-01-10", "description": "winter"},
            {"discont": "0.4", "start": "2024-01-01", "end": "2024-01-10", "description": "winter"},
            {"discont": "0.4", "start": "2024-01-10", "end": "2024-01-20", "description": "clearance"},
            {"discont": "0.2", "start": "2024-03-01", "end": "2024-03-05", "description": "spring A"},
            {"discont": "0.2", "start": "2024-03-01", "end": "2024-03-05", "description": "spring B"}]),
        "invoice_lines": table(spark, "invoice_lines", [
            {"invoice_id": i, "line": "1", "customer_id": c, "product_id": p, "size": z, "discount": r,
             "store_id": s, "employee_id": e, "date": d} for i, c, p, z, r, s, e, d in sales], **money),
    }


@pytest.fixture(scope="module")
def built(bronze):
    dims = silver.keyed_dimensions(bronze)
    tables = silver.build_silver(bronze, dims=dims)
    return dims, {k: v.collect() for k, v in tables.items()}


def test_dimension_row_counts(built):
    _, t = built
    counts = {k: len(v) for k, v in t.items()}
    assert counts == {"customers": 3, "stores": 2, "products": 3, "sizes": 4, "discounts": 4, "employees": 2,
                      "product_size": 5, "transactions": 8}


def test_sizes_are_trimmed_tokens_including_empty(built):
    _, t = built
    assert sorted(r["size"] for r in t["sizes"]) == ["", "L", "M", "S"]


def test_only_the_older_range_of_a_rate_is_not_current(built):
    _, t = built
    flags = {(r["discount"], r["description"], r["start_date"]): r["is_current"] for r in t["discounts"]}
    assert flags == {
        (0.4, "winter", dt.date(2024, 1, 1)): "N",
        (0.4, "clearance", dt.date(2024, 1, 10)): "Y",
        (0.2, "spring A", dt.date(2024, 3, 1)): "Y",
        (0.2, "spring B", dt.date(2024, 3, 1)): "Y",
    }


def test_fact_rows_per_invoice(built):
    dims, t = built
    per_invoice = Counter(r["invoice_id"] for r in t["transactions"])
    assert per_invoice == {"T1": 1, "T2": 2, "T3": 1, "T4": 2, "T5": 2}
    discounts = {r["id"]: r["description"] for r in t["discounts"]}
    sizes = {r["id"]: r["size"] for r in t["sizes"]}
    by_invoice = {}
    for r in t["transactions"]:
        by_invoice.setdefault(r["invoice_id"], []).append(r)
    assert [discounts[r["discount_id"]] for r in by_invoice["T1"]] == ["winter"]
    assert sorted(discounts[r["discount_id"]] for r in by_invoice["T2"]) == ["clearance", "winter"]
    t3 = by_invoice["T3"][0]
    assert t3["discount_id"] is None and t3["size_id"] is None and t3["store_id"] is not None
    assert all(r["discount_id"] is None for r in by_invoice["T4"])
    assert len({r["customer_id"] for r in by_invoice["T4"]}) == 2
    assert sorted(discounts[r["discount_id"]] for r in by_invoice["T5"]) == ["spring A", "spring B"]
    assert all(r[k] is None for r in by_invoice["T5"]
               for k in ("customer_id", "product_id", "size_id", "store_id", "employee_id"))
    assert sizes[by_invoice["T1"][0]["size_id"]] == "S"


def test_employee_of_unknown_store_is_dropped(built):
    _, t = built
    assert len(t["employees"]) == 2
    store_ids = {r["id"] for r in t["stores"]}
    assert {r["store_id"] for r in t["employees"]} <= store_ids


def test_inferred_values_add_a_nan_size(bronze):
    inferred = silver.with_inferred_values(bronze)
    sizes = sorted(r["size"] for r in silver.build_silver(inferred)["sizes"].collect())
    assert sizes == ["", "L", "M", "S", "nan"]
    fact = silver.build_silver(inferred)["transactions"].collect()
    t3 = [r for r in fact if r["invoice_id"] == "T3"]
    assert len(t3) == 1 and t3[0]["size_id"] is not None
