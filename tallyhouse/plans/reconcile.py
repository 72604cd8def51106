"""Reconciliation: compare landed and loaded row counts and log the verdict.

* `count_parquet_files` counts each ``*.parquet`` entry of a landing folder as
  its own job, so one unreadable file yields a NULL count (never 0) without
  stopping the others.
* `count_tables` counts named tables exactly; an empty table gives 0.
* `compare_counts` full-outer-joins the two sides by table name.  An absent
  side counts 0, an unreadable one stays NULL, and only two equal non-NULL
  counts `Match`.  Rows carry the run id and the run time as Asia/Bangkok wall
  time cut to whole seconds, and come ordered by table name.
* `append_log` creates the day-partitioned log when absent and appends.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tallyhouse.functions.casts import cut_to_seconds, utc_to_wall_time
from tallyhouse.sinks.tables import table_row_counts, write_table
from tallyhouse.sources.files import list_entries
from tallyhouse.specs import TableSpec, reconciliation_spec

COUNT_SCHEMA = StructType([StructField("table_name", StringType()), StructField("row_count", LongType())])
NAME_SCHEMA = StructType([StructField("table_name", StringType())])


# Spark's error conditions for a file that is no Parquet table; other errors are not the file's.
UNREADABLE = ("FAILED_READ_FILE", "UNABLE_TO_INFER_SCHEMA")


def _count_one(spark: SparkSession, path: str) -> int | None:
    try:
        return int(spark.read.parquet(path).count())
    except Exception as error:
        if any(f"[{condition}" in str(error) for condition in UNREADABLE):
            return None
        raise


def count_parquet_files(spark: SparkSession, folder: str, parallelism: int = 8) -> DataFrame:
    """(table_name, row_count) per ``*.parquet`` entry of ``folder``; NULL if unreadable.

    A missing folder raises.  Counts run as concurrent Spark jobs.
    """
    entries = [e for e in list_entries(spark, folder) if e.name.endswith(".parquet")]
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        counts = list(pool.map(lambda e: _count_one(spark, e.path), entries))
    rows = [(e.name[: -len(".parquet")], c) for e, c in zip(entries, counts)]
    return spark.createDataFrame(rows, COUNT_SCHEMA)


def count_tables(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """(table_name, row_count) for each named table; a missing table fails the job."""
    return table_row_counts(spark, list(names))


def landed_names(spark: SparkSession, folder: str) -> DataFrame:
    """Names of the ``*.parquet`` entries of a landing folder, without the suffix."""
    rows = [(e.name[: -len(".parquet")],) for e in list_entries(spark, folder) if e.name.endswith(".parquet")]
    return spark.createDataFrame(rows, NAME_SCHEMA)


def namespace_tables(spark: SparkSession, namespace: str) -> list[str]:
    """Names of the (non-temporary) tables of a namespace."""
    return sorted(t.name for t in spark.catalog.listTables(namespace) if not t.isTemporary)


def union_distinct_names(left: DataFrame, right: DataFrame, column: str = "table_name") -> DataFrame:
    """Every name present on either side, once; names compare exactly."""
    return left.select(column).union(right.select(column)).distinct()


def run_time_literal(run_time: dt.datetime | str):
    """A run time (aware, naive UTC, or ISO text in UTC) as a zoneless UTC timestamp column."""
    if isinstance(run_time, dt.datetime):
        if run_time.tzinfo is not None:
            run_time = run_time.astimezone(dt.timezone.utc).replace(tzinfo=None)
        run_time = run_time.isoformat(sep=" ")
    return F.to_timestamp_ntz(F.lit(run_time))


def compare_counts(
    source: DataFrame,
    target: DataFrame,
    run_id: str,
    run_time: dt.datetime | str,
    tz: str = "Asia/Bangkok",
) -> DataFrame:
    """One labelled row per table name on either side, ordered by name."""
    s = source.select("table_name", F.col("row_count").alias("_s"), F.lit(True).alias("_in_s"))
    t = target.select("table_name", F.col("row_count").alias("_t"), F.lit(True).alias("_in_t"))
    both = s.join(t, "table_name", "full")
    source_rows = F.when(F.col("_in_s").isNull(), F.lit(0)).otherwise(F.col("_s")).cast("bigint")
    target_rows = F.when(F.col("_in_t").isNull(), F.lit(0)).otherwise(F.col("_t")).cast("bigint")
    load_date = cut_to_seconds(utc_to_wall_time(run_time_literal(run_time), tz))
    out = both.select(
        "table_name",
        source_rows.alias("source_rows"),
        target_rows.alias("target_rows"),
    ).select(
        "*",
        F.when(F.col("source_rows").isNotNull() & F.col("target_rows").isNotNull()
               & (F.col("source_rows") == F.col("target_rows")), F.lit("Match"))
        .otherwise(F.lit("Mismatch")).alias("match_status"),
        load_date.alias("load_date"),
        F.lit(run_id).alias("run_id"),
    )
    return out.orderBy("table_name")


def append_log(spark: SparkSession, rows: DataFrame, spec: TableSpec | None = None,
               namespace_location: str | None = None) -> None:
    """Create the day-partitioned log if absent and append ``rows``; nothing is replaced."""
    write_table(spark, rows, spec or reconciliation_spec(), mode="append", namespace_location=namespace_location)


def reconcile_run(
    spark: SparkSession,
    landing_folder: str,
    bronze_namespace: str,
    run_id: str,
    run_time: dt.datetime | str,
    log_spec: TableSpec | None = None,
    tz: str = "Asia/Bangkok",
    namespace_location: str | None = None,
) -> DataFrame:
    """Count landed files and bronze tables, compare, append to the log; returns the appended rows."""
    source = count_parquet_files(spark, landing_folder)
    present = namespace_tables(spark, bronze_namespace)
    if present:
        target = count_tables(spark, [f"`{bronze_namespace}`.`{n}`" for n in present])
    else:
        target = spark.createDataFrame([], COUNT_SCHEMA)
    # One row per table: small and bounded by the table count, so it is
    # materialised once and the same rows are both logged and returned.
    compared = compare_counts(source, target, run_id, run_time, tz)
    report = spark.createDataFrame(compared.collect(), compared.schema)
    append_log(spark, report, log_spec, namespace_location)
    return report
