"""Tables replaced as a whole keep their old rows until the new ones are complete."""

import pytest
from pyspark.sql import functions as F

from tallyhouse.plans.ingest import truncate_load
from tallyhouse.sinks.statistics import recorded_size
from tallyhouse.sinks.tables import old_versions, publish_and_clear, stage, write_table
from tallyhouse.specs import TableSpec, text_schema


@pytest.fixture()
def spec(spark, scratch):
    spark.sql(f"CREATE DATABASE versions LOCATION '{scratch}'")
    yield TableSpec("versions", "stores", text_schema(["id", "city"]))
    spark.sql("DROP DATABASE versions CASCADE")


def stopped_after(rows, n):
    """``rows`` that fail half-way through the write."""
    stop = F.when(F.col("id") == str(n), F.raise_error(F.lit("made-up failure"))).otherwise(F.col("city"))
    return rows.withColumn("city", stop)


def test_a_stopped_write_leaves_the_old_rows(spark, spec):
    old = spark.createDataFrame([("1", "a"), ("2", "b")], "id string, city string")
    write_table(spark, old, spec, mode="overwrite")
    reader = spark.table(spec.qualified)
    new = spark.range(0, 5000, 1, 4).selectExpr("string(id) AS id", "'c' AS city")
    with pytest.raises(Exception, match="made-up failure"):
        write_table(spark, stopped_after(new, 4990), spec, mode="overwrite")
    assert sorted(map(tuple, spark.table(spec.qualified).collect())) == [("1", "a"), ("2", "b")]
    write_table(spark, new, spec, mode="overwrite")
    assert spark.table(spec.qualified).count() == 5000
    assert reader.count() == 2  # whoever began to read the old version can finish
    assert recorded_size(spark, spec.qualified, ["city"]).text_bytes == 5000
    assert len(old_versions(spark, spec)) >= 1
    write_table(spark, old, spec, mode="append")
    assert spark.table(spec.qualified).count() == 5002 and recorded_size(spark, spec.qualified, ["city"]) is None


def test_a_stopped_publish_keeps_target_and_stage(spark, spec):
    old = spark.createDataFrame([("1", "a")], "id string, city string")
    write_table(spark, old, spec, mode="overwrite")
    stage(spark.createDataFrame([("2", "b"), ("3", None)], "id string, city string"), "versions", "t4_stores")
    strict = TableSpec("versions", "stores", spec.schema.__class__([f.__class__(f.name, f.dataType, False)
                                                                      for f in spec.schema]))
    with pytest.raises(Exception, match="NULL in non-nullable"):
        publish_and_clear(spark, {"t4_stores": strict}, "versions", ["t4_"])
    assert [tuple(r) for r in spark.table(spec.qualified).collect()] == [("1", "a")]
    assert publish_and_clear(spark, {"t4_stores": spec}, "versions", ["t4_"]).dropped == ["t4_stores"]
    assert spark.table(spec.qualified).count() == 2


def test_loading_twice_leaves_one_copy(spark, spec, scratch):
    spark.createDataFrame([("1", "a"), ("1", "a")], "city string, id string").write.parquet(f"{scratch}/in/stores.parquet")
    for _ in range(2):
        assert [r.row_count for r in truncate_load(spark, f"{scratch}/in", {"stores": spec}).collect()] == [2]
    assert [tuple(r) for r in spark.table(spec.qualified).collect()] == [("a", "1"), ("a", "1")]
