"""The command line runs stages against the current Spark session."""

import os
import uuid

from tallyhouse.__main__ import main


def test_report_stage_writes_parquet(spark, data_dir, scratch):
    out = f"{scratch}/overlaps"
    assert main(["report", "discount_overlap_report", "--bronze", os.path.join(data_dir, "sf0.001"), "--out", out]) == 0
    df = spark.read.parquet(out)
    assert df.columns[:2] == ["discount", "description_a"] and df.count() >= 0


def test_silver_stage_publishes_eight_tables(spark, data_dir, scratch):
    ns = f"silver_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE `{ns}` LOCATION '{scratch}/{ns}.db'")
    assert main(["silver", "--bronze", os.path.join(data_dir, "sf0.001"), "--run-id", "cli", "--namespace", ns]) == 0
    tables = {t.name for t in spark.catalog.listTables(ns) if not t.isTemporary}
    assert {"customers", "stores", "products", "sizes", "discounts", "employees", "product_size",
            "transactions"} <= tables
