"""Properties of the silver build that hold for any input."""

import os

import pytest
from pyspark.sql import functions as F

from tallyhouse.plans import silver
from tallyhouse.sources.bronze import read_bronze


@pytest.fixture(scope="module")
def bronze(spark, data_dir):
    return read_bronze(spark, os.path.join(data_dir, "sf0.001"))


@pytest.fixture(scope="module")
def tables(bronze):
    return silver.build_silver(bronze)


@pytest.mark.parametrize("name", ["customers", "stores", "products", "sizes", "discounts", "employees"])
def test_dimension_keys_unique_and_present(tables, name):
    df = tables[name]
    stats = df.agg(F.count(F.lit(1)).alias("n"), F.countDistinct("id").alias("d"),
                   F.sum(F.col("id").isNull().cast("int")).alias("nulls")).first()
    assert stats["n"] == stats["d"] and not stats["nulls"]


def test_every_foreign_key_resolves(tables):
    pairs = [("transactions", "customer_id", "customers"), ("transactions", "product_id", "products"),
             ("transactions", "size_id", "sizes"), ("transactions", "discount_id", "discounts"),
             ("transactions", "store_id", "stores"), ("transactions", "employee_id", "employees"),
             ("employees", "store_id", "stores"), ("product_size", "product_id", "products"),
             ("product_size", "size_id", "sizes")]
    for child, fk, parent in pairs:
        keys = tables[child].where(F.col(fk).isNotNull()).select(fk)
        orphans = keys.join(tables[parent].select(F.col("id").alias(fk)), fk, "left_anti").count()
        assert orphans == 0, (child, fk)


def test_fact_never_loses_a_line(tables, bronze):
    assert tables["transactions"].count() >= bronze["invoice_lines"].count()
    per_line = tables["transactions"].select("invoice_id", "line").distinct().count()
    assert per_line == bronze["invoice_lines"].select("invoice_id", "line").distinct().count()


def test_result_does_not_depend_on_input_partitioning(bronze, tables):
    shuffled = {k: v.repartition(7) for k, v in bronze.items()}
    again = silver.build_silver(shuffled)
    for name in ("customers", "employees", "transactions"):
        assert tables[name].exceptAll(again[name]).count() == 0
        assert again[name].exceptAll(tables[name]).count() == 0


def test_fact_plan_has_no_nested_loops_products_or_python(tables):
    plan = tables["transactions"]._jdf.queryExecution().executedPlan().toString()
    for bad in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan


def test_scans_read_only_needed_columns(spark, data_dir):
    from tallyhouse import jobs

    plan = jobs.sale_days(spark, os.path.join(data_dir, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<invoice_id:string,line:string,date:string>" in plan


def test_interval_match_keeps_every_overlapping_range(spark):
    from tallyhouse.operators.joins import interval_lookup

    fact = spark.createDataFrame([(1, 0.4, "2024-01-10"), (2, 0.4, "2024-01-21"), (3, None, "2024-01-05")],
                                 "n int, rate double, day string").withColumn("day", F.to_date("day"))
    dim = spark.createDataFrame([(0.4, "2024-01-01", "2024-01-10", "a"), (0.4, "2024-01-10", "2024-01-20", "b"),
                                 (0.4, None, "2024-01-20", "c")], "rate double, s string, e string, name string")
    dim = dim.withColumn("s", F.to_date("s")).withColumn("e", F.to_date("e"))
    out = interval_lookup(fact, F.col("rate"), F.col("day"), dim, "rate", "s", "e", [("name", "name")], fits=True)
    got = sorted((r["n"], r["name"]) for r in out.collect())
    assert got == [(1, "a"), (1, "b"), (2, None), (3, None)]
    shuffled = interval_lookup(fact, F.col("rate"), F.col("day"), dim, "rate", "s", "e", [("name", "name")],
                               fits=False)
    assert sorted((r["n"], r["name"]) for r in shuffled.collect()) == got


def test_shuffle_joined_fact_equals_broadcast_fact(spark, bronze):
    dims = silver.keyed_dimensions(bronze)
    broadcast = silver.transactions(bronze["invoice_lines"], dims)
    expected = broadcast.collect()
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    before = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "-1")
        shuffled = silver.transactions(bronze["invoice_lines"], dims, max_broadcast_rows=0)
        plan = shuffled._jdf.queryExecution().sparkPlan().toString()
        got = shuffled.collect()
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    # The six lookups of the fact are shuffle joins; joins inside the small dimensions may still broadcast.
    assert plan.count("SortMergeJoin") >= 6
    assert sorted(map(tuple, got), key=repr) == sorted(map(tuple, expected), key=repr)


def test_hot_key_lookup_is_exact(spark):
    from tallyhouse.operators.joins import left_lookup

    # A third of the lines share one key, as a walk-in account would.
    fact = spark.range(3000).select(F.when(F.col("id") % 3 == 0, F.lit("7")).otherwise(
        F.concat(F.lit("c"), (F.col("id") % 97).cast("string"))).alias("k"), F.col("id"))
    dim = spark.createDataFrame([("7", "walk-in"), ("7", "walk-in again"), ("5", "five")], "k string, v string")
    for fits in (True, False):
        out = left_lookup(fact, dim, "k", "k", [("v", "v")], fits=fits)
        counts = {r["v"]: r["count"] for r in out.groupBy("v").count().collect()}
        assert counts["walk-in"] == 1000 and counts["walk-in again"] == 1000
        assert out.count() == 4000 and "five" not in counts


def test_thin_inputs_are_spread_and_wide_ones_left_alone(spark):
    from tallyhouse.operators.partitioning import spread_thin_input

    thin = spark.range(100).coalesce(1)
    spread = spread_thin_input(thin, min_partitions=8)
    assert spread.rdd.getNumPartitions() == 8 and spread.count() == 100
    wide = spark.range(100).repartition(8)
    assert spread_thin_input(wide, min_partitions=8) is wide


def test_size_checks_count_no_further_than_the_bound(spark):
    from tallyhouse.operators.joins import fit_for_broadcast

    small, exact, large = spark.range(3), spark.range(5), spark.range(10_000)
    assert fit_for_broadcast([small, exact, large], max_rows=5) == [True, True, False]
    assert fit_for_broadcast([], max_rows=5) == []
