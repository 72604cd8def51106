"""Projection and deduplication operators."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.dedup import distinct_rows
from tallyhouse.operators.joins import frequent_keys, interval_lookup, interval_side, left_lookup
from tallyhouse.operators.partitioning import THIN_SPLITS, spread_thin_input
from tallyhouse.operators.project import publish_columns, rename_columns


def test_rename_matches_ignoring_case_and_drops_unmapped(spark):
    df = spark.createDataFrame([("7", "Ann", "x")], "`Customer ID` string, Name string, extra string")
    out = rename_columns(df, {"customer id": "customer_id", "name": "name"})
    assert out.columns == ["customer_id", "name"] and tuple(out.first()) == ("7", "Ann")
    with pytest.raises(ValueError):
        rename_columns(df, {"Customer ID": "customer_id", "Job Title": "job_title"})


def test_publish_keeps_key_and_attributes(spark):
    df = spark.createDataFrame([("id-1", "7", "Ann")], "id string, customer_id string, name string")
    assert publish_columns(df, "id", ["name"]).columns == ["id", "name"]


def test_distinct_rows_treats_nulls_as_equal_and_text_exactly(spark):
    df = spark.createDataFrame([("0.4", None), ("0.4", None), ("0.40", None), ("0.4", "a")], "r string, d string")
    assert sorted(map(tuple, distinct_rows(df).collect()), key=repr) == sorted(
        [("0.4", None), ("0.40", None), ("0.4", "a")], key=repr)


def test_range_without_a_real_end_matches_exactly_and_stays_small(spark):
    day = dt.date.fromisoformat
    ranges = spark.createDataFrame(
        [(0.4, day("2024-01-31"), day("9999-12-31"), "open"), (0.4, day("2024-01-10"), day("2024-02-01"), "short")],
        "rate double, s date, e date, name string")
    assert interval_side(ranges, "rate", "s", "e", []).count() < 100_000
    sales = spark.createDataFrame([(d, 0.4, day(d)) for d in ("2024-01-09", "2024-01-30", "2024-02-01", "2031-05-05")],
                                  "id string, rate double, day date")
    for fits in (True, False):
        out = interval_lookup(sales, F.col("rate"), F.col("day"), ranges, "rate", "s", "e", [("name", "name")], fits=fits)
        assert out.columns == ["id", "rate", "day", "name"]
        assert sorted((r["id"], r["name"] or "") for r in out.collect()) == [
            ("2024-01-09", ""), ("2024-01-30", "short"), ("2024-02-01", "open"), ("2024-02-01", "short"),
            ("2031-05-05", "open")]


def test_only_thin_inputs_are_spread(spark):
    assert spread_thin_input(spark.range(10, numPartitions=1), 1000).rdd.getNumPartitions() == 1000
    many = spark.range(1000, numPartitions=THIN_SPLITS + 1)
    assert spread_thin_input(many, 10_000) is many


def test_rows_of_a_frequent_key_are_shared_by_several_tasks(spark):
    key = F.when(F.col("id") % 2 == 0, F.lit("7")).when(F.col("id") % 5 > 0, F.col("id").cast("string"))
    sales = spark.range(1000).select("id", key.alias("customer"))
    customers = spark.createDataFrame([("7", "a"), ("7", "b"), ("1", "c"), (None, "d")], "customer string, sid string")
    frequent = frequent_keys(sales, ["customer"], 100)["customer"]
    assert set(frequent) == {"7"} and frequent["7"] >= 5
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        out = left_lookup(sales, customers, "customer", "customer", [("sid", "sid")], fits=False, frequent=frequent)
        assert out.columns == ["id", "customer", "sid"]
        rows = out.withColumn("task", F.spark_partition_id()).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    expected = [(i, s) for i in range(1000) for s in ("ab" if i % 2 == 0 or i == 7 else "c" if i == 1 else [None])]
    assert sorted((r["id"], r["sid"] or "") for r in rows) == sorted((i, s or "") for i, s in expected)
    assert len({r["task"] for r in rows if r["customer"] == "7"}) > 1
