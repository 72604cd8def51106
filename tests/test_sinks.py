"""Sinks: declared tables, day partitions, clustering, stages and publishing."""

import datetime as dt
import os
import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, TimestampNTZType

from tallyhouse.sinks import tables as sinks
from tallyhouse.specs import Partitioning, TableSpec, text_schema, typed_schema


def ns_name(base):
    return f"{base}_{uuid.uuid4().hex[:8]}"


def local(path):
    return path.removeprefix("file:")


def test_declared_table_created_once_and_nulls_rejected(spark, scratch):
    ns = ns_name("bronze")
    spec = TableSpec("stores", ns, text_schema(["store_id", "city"], required=["store_id"]))
    rows = spark.createDataFrame([("1", "A"), ("1", "A"), ("2", None)], "store_id string, city string")
    sinks.write_table(spark, rows, spec, namespace_location=f"{scratch}/{ns}.db")
    sinks.write_table(spark, rows.limit(0), spec)
    assert sorted(tuple(r) for r in spark.table(spec.qualified).collect()) == [("1", "A"), ("1", "A"), ("2", None)]
    bad = spark.createDataFrame([("3", "B"), (None, "C")], "store_id string, city string")
    with pytest.raises(Exception):
        sinks.write_table(spark, bad, spec)
    assert spark.table(spec.qualified).count() == 3


def test_write_binds_by_name_and_rejects_missing_columns(spark, scratch):
    ns = ns_name("silver")
    spec = TableSpec("t", ns, text_schema(["a", "b"]))
    sinks.write_table(spark, spark.createDataFrame([("x", "y", "z")], "b string, a string, extra string"), spec,
                      namespace_location=f"{scratch}/{ns}.db")
    assert [tuple(r) for r in spark.table(spec.qualified).collect()] == [("y", "x")]
    with pytest.raises(Exception):
        sinks.append_by_name(spark, spark.createDataFrame([("q",)], "a string"), spec)
    assert spark.table(spec.qualified).count() == 1


def test_unknown_partitioning_type_is_rejected():
    with pytest.raises(ValueError):
        Partitioning("HOUR", "ts")


def test_partition_by_column_day(spark, scratch):
    rows = spark.createDataFrame([("a", "2024-01-01 23:59:59"), ("b", "2024-01-02 00:00:00"), ("c", None)],
                                 "k string, ts string").withColumn("ts", F.to_timestamp_ntz("ts"))
    sinks.write_partitioned_by_day(rows, f"{scratch}/t", ts_column="ts")
    folders = sorted(p for p in os.listdir(local(f"{scratch}/t")) if p.startswith("partition_date="))
    assert folders == ["partition_date=2024-01-01", "partition_date=2024-01-02",
                       "partition_date=__HIVE_DEFAULT_PARTITION__"]
    back = {r["k"]: r["partition_date"] for r in spark.read.parquet(f"{scratch}/t").collect()}
    assert back == {"a": dt.date(2024, 1, 1), "b": dt.date(2024, 1, 2), "c": None}


def test_partition_by_ingestion_day_appends(spark, scratch):
    rows = spark.createDataFrame([("a",), ("a",)], "k string")
    sinks.write_partitioned_by_day(rows, f"{scratch}/t", load_day="2024-03-01")
    sinks.write_partitioned_by_day(rows, f"{scratch}/t", load_day="2024-03-02")
    got = spark.read.parquet(f"{scratch}/t").groupBy("partition_date").count().collect()
    assert {r["partition_date"]: r["count"] for r in got} == {dt.date(2024, 3, 1): 2, dt.date(2024, 3, 2): 2}


def test_clustered_files_are_sorted(spark, scratch):
    rows = spark.range(2000).select(
        (F.col("id") % 7).cast("string").alias("store"), (F.col("id") % 13).cast("string").alias("cust"))
    rows = rows.union(spark.createDataFrame([(None, "1")], "store string, cust string"))
    sinks.write_clustered(rows, f"{scratch}/t", ["store", "cust"])
    folder = local(f"{scratch}/t")
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            t = pq.read_table(os.path.join(folder, name)).to_pylist()
            keys = [(r["store"] is not None, r["store"] or "", r["cust"] or "") for r in t]
            assert keys == sorted(keys)
    assert spark.read.parquet(f"{scratch}/t").count() == 2001


def test_stage_replaces_rows_and_schema(spark, scratch):
    ns = ns_name("silver")
    sinks.ensure_namespace(spark, ns, f"{scratch}/{ns}.db")
    sinks.stage(spark.createDataFrame([("1", "a", 3)], "a string, b string, c int"), ns, "t1_x")
    sinks.stage(spark.createDataFrame([("9", "z")], "a string, b string"), ns, "t1_x")
    df = spark.table(f"{ns}.t1_x")
    assert df.columns == ["a", "b"] and [tuple(r) for r in df.collect()] == [("9", "z")]


def test_publish_and_clear_stages(spark, scratch):
    ns = ns_name("silver")
    sinks.ensure_namespace(spark, ns, f"{scratch}/{ns}.db")
    one = spark.createDataFrame([("1",)], "a string")
    for name in ("t4_a", "t1_a", "t2_a", "keep_a"):
        sinks.stage(one, ns, name)
    one.createOrReplaceTempView("t1_view")
    with pytest.raises(ValueError):
        sinks.publish_and_clear(spark, {}, ns, ["t1_", ""])
    spec = TableSpec("a", ns, text_schema(["a"]))
    result = sinks.publish_and_clear(spark, {"t4_a": spec}, ns, ["t1_", "t2_", "t3_", "t4_"])
    left = sorted(t.name for t in spark.catalog.listTables(ns) if not t.isTemporary)
    assert left == ["a", "keep_a"] and not result.failed
    assert spark.table("t1_view").count() == 1
    assert spark.table(spec.qualified).count() == 1


def test_frequent_cluster_value_spans_files(spark, scratch):
    from pyspark.sql import functions as F

    from tallyhouse.sinks.tables import write_clustered

    rows = spark.range(40_000).selectExpr("if(id % 2 = 0, 'hot', cast(id AS string)) AS k", "id AS v")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_clustered(rows, f"{scratch}/hot", ["k"])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    written = spark.read.parquet(f"{scratch}/hot").withColumn("file", F.input_file_name())
    assert written.where("k = 'hot'").select("file").distinct().count() > 2
    for part in written.groupBy("file").agg(F.collect_list("k").alias("ks")).collect():
        assert part.ks == sorted(part.ks)


@pytest.mark.parametrize("session_mode", ["static", "dynamic"])
def test_replacing_some_days_or_all(spark, scratch, session_mode):
    spec = TableSpec("t", f"days_{uuid.uuid4().hex[:8]}", typed_schema([("n", LongType()), ("at", TimestampNTZType())]),
                     Partitioning("TIME", "at"))
    sinks.ensure_namespace(spark, spec.namespace, f"{scratch}/{spec.namespace}.db")

    def write(n, day, **how):
        row = spark.sql(f"SELECT {n}L AS n, CAST({day} AS timestamp_ntz) AS at")
        sinks.write_table(spark, row, spec, **how)
        return sorted(r["n"] for r in spark.table(spec.qualified).collect())

    setting = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(setting)
    spark.conf.set(setting, session_mode)
    try:
        write(1, "'2024-01-01'")
        write(2, "'2024-01-02'")
        assert write(3, "NULL") == [1, 2, 3]
        assert write(4, "'2024-01-02'", mode="overwrite", replace="partitions") == [1, 3, 4]
        assert write(5, "NULL", mode="overwrite", replace="partitions") == [1, 4, 5]
        assert write(6, "'2024-01-03'", mode="overwrite") == [6]
    finally:
        spark.conf.set(setting, before)
