"""Sizes recorded by writes, and the broadcasts chosen from them."""

from pyspark.sql import functions as F

from tallyhouse.operators.sizes import SideSize, choose_broadcasts, measure_sizes
from tallyhouse.sinks.statistics import recorded_numbers, recorded_size
from tallyhouse.sinks.tables import ensure_namespace, stage


def test_sides_share_one_limit():
    sizes = {"a": SideSize(10, 400), "b": SideSize(10, 500), "c": SideSize(1, 10), "d": SideSize(10_000, 0)}
    assert choose_broadcasts(sizes, max_rows=100, max_bytes=2500) == {"a": True, "b": False, "c": True, "d": False}


def test_recorded_sizes_equal_measured_ones(spark, scratch):
    rows = spark.createDataFrame([("é", 1, None), ("ab", 2, "x"), (None, None, "")], "`a b` string, n int, c string")
    ensure_namespace(spark, "recorded_sizes", scratch)
    name = stage(rows, "recorded_sizes", "t", {"total": F.col("n") + 1})
    table = spark.table(name)
    for columns in (["a b"], ["a b", "c"], ["n"]):
        quoted = table.select(*[f"`{c}`" for c in columns])
        assert recorded_size(spark, name, columns) == measure_sizes({"t": quoted})["t"]
    assert recorded_numbers(spark, name)["total"] == 5
    rows.write.insertInto(name)
    assert recorded_size(spark, name, ["c"]) is None
    spark.sql("DROP DATABASE recorded_sizes CASCADE")
