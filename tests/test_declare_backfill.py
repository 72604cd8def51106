"""Tables declared up front with their layouts, and rebuilt days of the fact."""

import os
import uuid

from tallyhouse.plans.ingest import truncate_load
from tallyhouse.sinks.tables import declare_tables, ensure_namespace, partition_row_counts
from tallyhouse.sources.bronze import read_bronze
from tallyhouse.specs import Partitioning, bronze_specs

FACT = ["invoice_id", "line", "customer_id", "product_id", "size_id", "discount_id", "store_id", "employee_id",
        "date", "transaction_type", "line_total"]


def fresh(spark, scratch, base):
    name = f"{base}_{uuid.uuid4().hex[:8]}"
    ensure_namespace(spark, name, f"{scratch}/{name}.db")
    return name


def test_a_load_replaces_every_earlier_load_day(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "odd")
    specs = bronze_specs(fresh(spark, scratch, "bronze"), {
        n: (Partitioning("INGESTION"), ("store_id",)) for n in ("stores", "employees")})
    specs = {n: specs[n] for n in ("stores", "employees", "discounts")}
    declare_tables(spark, specs.values())
    assert {(r[1], r[2], r[3]) for r in partition_row_counts(spark, specs.values()).collect()} == {
        (n, None, 0) for n in specs}
    truncate_load(spark, folder, specs, load_day="2024-03-01")
    truncate_load(spark, folder, specs, load_day="2024-03-02")
    declare_tables(spark, specs.values())
    got = {(r[1], str(r[2]), r[3]) for r in partition_row_counts(spark, specs.values()).collect()}
    sizes = {n: df.count() for n, df in read_bronze(spark, folder, list(specs)).items()}
    assert got == {("stores", "2024-03-02", sizes["stores"]), ("employees", "2024-03-02", sizes["employees"]),
                   ("discounts", "None", sizes["discounts"])}
