"""CSV landing, bronze loads and reconciliation."""

import datetime as dt
import os
import uuid

import pytest

from tallyhouse.plans import reconcile
from tallyhouse.plans.ingest import bronze_ingest, truncate_load
from tallyhouse.sources.csv import land_csv_folder, read_csv_strings
from tallyhouse.sources.parquet import MissingColumnError, read_declared
from tallyhouse.specs import TableSpec, text_schema

# A made-up extract: leading zeros, a gap, doubled quotes, a quoted comma and a quoted line break.
CSV = 'id,zip,qty,rate,flag,note\n1,01234,1,0.40,true,"a ""b"", c"\n2,00501,,0,false,NA\n3,+77,3,0.25,,"x\ny"\n4,"",5,1,true,""\n'


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def local(path):
    return path.removeprefix("file:")


def test_csv_read_as_written_text(spark, scratch):
    write(local(f"{scratch}/in/t.csv"), CSV)
    rows = [tuple(r) for r in read_csv_strings(spark, f"{scratch}/in/t.csv").collect()]
    assert rows == [
        ("1", "01234", "1", "0.40", "true", 'a "b", c'),
        ("2", "00501", None, "0", "false", "NA"),
        ("3", "+77", "3", "0.25", None, "x\ny"),
        ("4", None, "5", "1", "true", None),
    ]


def test_line_breaks_in_quotes_are_detected(spark, scratch):
    from tallyhouse.sources.csv import has_quoted_line_breaks

    write(local(f"{scratch}/a.csv"), CSV)
    write(local(f"{scratch}/b.csv"), 'id,note\n1,"a ""quoted"" word"\n2,""\n3,plain\n')
    assert has_quoted_line_breaks(spark, f"{scratch}/a.csv")
    assert not has_quoted_line_breaks(spark, f"{scratch}/b.csv")
    split = [tuple(r) for r in read_csv_strings(spark, f"{scratch}/b.csv").collect()]
    whole = [tuple(r) for r in read_csv_strings(spark, f"{scratch}/b.csv", multi_line=True).collect()]
    assert split == whole == [("1", 'a "quoted" word'), ("2", None), ("3", "plain")]


def test_land_folder_ignores_other_entries_and_replaces_output(spark, scratch):
    write(local(f"{scratch}/in/t.csv"), CSV)
    write(local(f"{scratch}/in/notes.txt"), "not an extract\n")
    write(local(f"{scratch}/in/old/u.csv"), "a\n1\n")
    spark.createDataFrame([("x",)], "q string").write.parquet(f"{scratch}/out/t.parquet")
    landed = {r["table_name"]: (r["row_count"], r["column_names"])
              for r in land_csv_folder(spark, f"{scratch}/in", f"{scratch}/out").collect()}
    assert landed == {"t": (4, ["id", "zip", "qty", "rate", "flag", "note"])}
    back = spark.read.parquet(f"{scratch}/out/t.parquet")
    assert back.count() == 4 and back.columns[0] == "id"
    with pytest.raises(FileNotFoundError):
        land_csv_folder(spark, f"{scratch}/missing", f"{scratch}/out")


def test_inferred_landing_prints_values_by_column_type(spark, scratch):
    write(local(f"{scratch}/in/t.csv"), CSV)
    land_csv_folder(spark, f"{scratch}/in", f"{scratch}/out", values="inferred")
    assert sorted(map(tuple, spark.read.parquet(f"{scratch}/out/t.parquet").collect())) == [
        ("1", "1234.0", "1.0", "0.4", "True", 'a "b", c'),
        ("2", "501.0", "nan", "0.0", "False", "nan"),
        ("3", "77.0", "3.0", "0.25", "nan", "x\ny"),
        ("4", "nan", "5.0", "1.0", "True", "nan"),
    ]
    with pytest.raises(ValueError):
        land_csv_folder(spark, f"{scratch}/in", f"{scratch}/out", values="typed")


def test_declared_read_binds_by_name_and_refuses_missing(spark, scratch):
    spark.createDataFrame([("1", "a")], "ID string, name string").write.parquet(f"{scratch}/p")
    df = read_declared(spark, f"{scratch}/p", text_schema(["name", "id"]))
    assert df.columns == ["name", "id"] and tuple(df.first()) == ("a", "1")
    with pytest.raises(MissingColumnError):
        read_declared(spark, f"{scratch}/p", text_schema(["name", "id", "region"]))


def test_truncate_load_twice_leaves_one_copy(spark, scratch):
    ns = f"bronze_{uuid.uuid4().hex[:8]}"
    spec = TableSpec("t", ns, text_schema(["id", "zip"]))
    write(local(f"{scratch}/in/t.csv"), CSV)
    land_csv_folder(spark, f"{scratch}/in", f"{scratch}/landing")
    from tallyhouse.sinks.tables import write_table

    write_table(spark, spark.createDataFrame([("old", "x")], "id string, zip string"), spec,
                namespace_location=f"{scratch}/{ns}.db")
    truncate_load(spark, f"{scratch}/landing", {"t": spec})
    counts = truncate_load(spark, f"{scratch}/landing", {"t": spec}).collect()
    assert [tuple(r) for r in counts] == [("t", 4)]
    assert "old" not in {r["id"] for r in spark.table(spec.qualified).collect()}
    bad = TableSpec("t", ns, text_schema(["id", "region"]))
    with pytest.raises(MissingColumnError):
        truncate_load(spark, f"{scratch}/landing", {"t": bad})
    assert spark.table(spec.qualified).count() == 4


def test_bronze_ingest_counts(spark, scratch):
    ns = f"bronze_{uuid.uuid4().hex[:8]}"
    write(local(f"{scratch}/in/t.csv"), CSV)
    spec = TableSpec("t", ns, text_schema(["id", "zip", "qty", "rate", "flag", "note"]))
    out = bronze_ingest(spark, f"{scratch}/in", f"{scratch}/landing", {"t": spec},
                        namespace_location=f"{scratch}/{ns}.db")
    assert [tuple(r) for r in out.collect()] == [("t", 4, 4)]


def test_reconciliation_cases(spark):
    source = spark.createDataFrame([("same", 3), ("fewer", 3), ("only_source", 3), ("unreadable", None)],
                                   "table_name string, row_count bigint")
    target = spark.createDataFrame([("same", 3), ("fewer", 2), ("only_target", 2), ("empty", 0),
                                    ("unreadable", 0)], "table_name string, row_count bigint")
    run_time = dt.datetime(2024, 1, 1, 18, 30, 0, 900000, tzinfo=dt.timezone.utc)
    rows = reconcile.compare_counts(source, target, "r1", run_time).collect()
    got = [(r["table_name"], r["source_rows"], r["target_rows"], r["match_status"]) for r in rows]
    assert got == [
        ("empty", 0, 0, "Match"),
        ("fewer", 3, 2, "Mismatch"),
        ("only_source", 3, 0, "Mismatch"),
        ("only_target", 0, 2, "Mismatch"),
        ("same", 3, 3, "Match"),
        ("unreadable", None, 0, "Mismatch"),
    ]
    assert {r["load_date"] for r in rows} == {dt.datetime(2024, 1, 2, 1, 30, 0)}
    assert {r["run_id"] for r in rows} == {"r1"}


def test_count_files_gives_null_for_unreadable(spark, scratch):
    spark.range(3).write.parquet(f"{scratch}/landing/a.parquet")
    # A deliberately corrupt file, made up for the test.
    write(local(f"{scratch}/landing/broken.parquet"), "not parquet\n")
    write(local(f"{scratch}/landing/notes.txt"), "x\n")
    got = {r["table_name"]: r["row_count"] for r in reconcile.count_parquet_files(spark, f"{scratch}/landing").collect()}
    assert got == {"a": 3, "broken": None}
    with pytest.raises(FileNotFoundError):
        reconcile.count_parquet_files(spark, f"{scratch}/nowhere")


def test_log_appends_into_day_partitions(spark, scratch):
    from tallyhouse.specs import reconciliation_spec

    ns = f"reconcile_{uuid.uuid4().hex[:8]}"
    spec = reconciliation_spec(ns)
    counts = spark.createDataFrame([("t", 3)], "table_name string, row_count bigint")
    reconcile.append_log(spark, reconcile.compare_counts(counts, counts, "r1", "2024-01-01 18:30:00.9"), spec,
                         namespace_location=f"{scratch}/{ns}.db")
    reconcile.append_log(spark, reconcile.compare_counts(counts, counts, "r2", "2024-01-02 16:59:59"), spec)
    rows = spark.table(spec.qualified).collect()
    assert sorted((r["run_id"], r["load_date"], r["partition_date"]) for r in rows) == [
        ("r1", dt.datetime(2024, 1, 2, 1, 30), dt.date(2024, 1, 2)),
        ("r2", dt.datetime(2024, 1, 2, 23, 59, 59), dt.date(2024, 1, 2)),
    ]


def test_counting_tables_gives_zero_for_empty_and_fails_for_missing(spark, scratch):
    ns = f"bronze_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE `{ns}` LOCATION '{scratch}/{ns}.db'")
    spark.createDataFrame([], "a string").write.saveAsTable(f"`{ns}`.`refunds`")
    got = {r["table_name"]: r["row_count"] for r in reconcile.count_tables(spark, [f"`{ns}`.`refunds`"]).collect()}
    assert got == {"refunds": 0}
    with pytest.raises(Exception):
        reconcile.count_tables(spark, [f"`{ns}`.`refunds`", f"`{ns}`.`nowhere`"]).collect()
