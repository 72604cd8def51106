"""Bronze ingestion: land CSV extracts as Parquet, then truncate-load bronze tables.

Both steps replace rather than append, so a run stopped at any point (after
some files landed, after some tables loaded, or mid-write) is repaired by
simply running again: every landed file and bronze table ends holding
exactly one copy of its extract.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tallyhouse.concurrency import DEFAULT_CONCURRENT_JOBS, run_all
from tallyhouse.sinks.tables import create_table, ensure_namespace, write_table
from tallyhouse.sources.bronze import table_path
from tallyhouse.sources.csv import land_csv_folder
from tallyhouse.sources.parquet import read_declared
from tallyhouse.specs import TableSpec

LOADED_SCHEMA = StructType([StructField("table_name", StringType()), StructField("row_count", LongType())])


def truncate_load(
    spark: SparkSession,
    landing_folder: str,
    specs: Mapping[str, TableSpec],
    namespace_location: str | None = None,
    max_jobs: int = DEFAULT_CONCURRENT_JOBS,
    load_day: str | None = None,
) -> DataFrame:
    """Replace each declared bronze table with its landed ``<table>.parquet``.

    ``load_day`` dates the rows of tables partitioned by ingestion day; rows of
    earlier load days are replaced too.
    Columns bind by name.  A file lacking a declared column fails that table's
    load before anything is written, leaving the table as it was.  Tables load
    as concurrent jobs.  Returns (table_name, row_count) per table, counted
    from the loaded tables.
    """
    for spec in {s.namespace: s for s in specs.values()}.values():
        ensure_namespace(spark, spec.namespace, namespace_location)
    for spec in specs.values():
        create_table(spark, spec)

    def load(name: str, spec: TableSpec) -> None:
        rows = read_declared(spark, table_path(landing_folder, name), spec.schema)
        write_table(spark, rows, spec, mode="overwrite", load_day=load_day)

    run_all([lambda n=n, s=s: load(n, s) for n, s in specs.items()], max_jobs)
    parts = [spark.table(spec.qualified).agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count") for name, spec in specs.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def bronze_ingest(
    spark: SparkSession,
    csv_folder: str,
    landing_folder: str,
    specs: Mapping[str, TableSpec],
    multi_line: bool | str | Mapping[str, bool | str] = "auto",
    namespace_location: str | None = None,
    values: str = "text",
) -> DataFrame:
    """Land every CSV of a folder, then truncate-load each declared table found among them.

    ``values`` is ``"text"`` or ``"inferred"``, as for `land_csv`.
    Returns (table_name, landed_rows, bronze_rows), one row per CSV landed.
    """
    landed = land_csv_folder(spark, csv_folder, landing_folder, multi_line, values=values)
    landed_names = {r["table_name"] for r in landed.select("table_name").collect()}
    to_load = {n: s for n, s in specs.items() if n in landed_names}
    loaded = truncate_load(spark, landing_folder, to_load, namespace_location) if to_load else None
    out = landed.select("table_name", F.col("row_count").alias("landed_rows"))
    if loaded is None:
        return out.withColumn("bronze_rows", F.lit(None).cast("bigint"))
    loaded = loaded.withColumnRenamed("row_count", "bronze_rows")
    # One row per declared table: bounded by the specs passed in.
    return out.join(F.broadcast(loaded), "table_name", "left")
