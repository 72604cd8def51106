"""Table sinks: declared tables, day partitions, clustering, stages and publishing.

Tables live in the session catalog as Parquet tables.  Writes bind columns by
*name* (inputs are projected onto the declared column list first, then
inserted in table order), never by position.

* `create_table` creates a namespace and a declared table when absent.
* `write_table` conforms rows to a spec and appends or replaces them; a
  NULL in a non-nullable column fails the write task, so the job commits none
  of its rows.
* Day partitioning adds ``partition_date``: the day of a timestamp column
  (TIME) or the load day passed in (INGESTION, never the wall clock).  Rows
  are rebalanced on it before writing, so each day is written by few tasks
  (adaptive execution splits a hot day and merges quiet ones) instead of
  every task writing a small file for every day.
* Clustering range-partitions on the clustering columns (partition column
  first) and sorts within each file, so a key's rows sit in as few files as
  their volume needs and readers skip files by Parquet min/max statistics.
* Replacing a whole table writes a new version beside the old one and then points the
  catalog to it: readers find the old rows until the new ones are complete, also
  when the write stops half-way.  Old versions stay on disk; `old_versions` lists them.
  Tables partitioned by day are replaced in place.
* `stage` replaces a named table's rows and schema; `publish_and_clear`
  publishes stages and then drops every table with a stage prefix.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.casts import calendar_day
from tallyhouse.sinks.statistics import table_location, write_recorded
from tallyhouse.sources.files import list_entries
from tallyhouse.sources.parquet import conform_to_schema
from tallyhouse.specs import PARTITION_COLUMN, TableSpec


VERSION = "-version-"


def _q(name: str) -> str:
    return f"`{name}`"


def ensure_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_q(namespace)}{loc}")


def _ddl(schema: StructType) -> str:
    return ", ".join(
        f"{_q(f.name)} {f.dataType.simpleString()}{'' if f.nullable else ' NOT NULL'}" for f in schema.fields
    )


def create_table(spark: SparkSession, spec: TableSpec, namespace_location: str | None = None) -> None:
    """Create the namespace and the declared table if absent; an existing table is kept as is."""
    ensure_namespace(spark, spec.namespace, namespace_location)
    cols = _ddl(spec.schema)
    partition = ""
    if spec.partitioning is not None:
        cols += f", {PARTITION_COLUMN} date"
        partition = f" PARTITIONED BY ({PARTITION_COLUMN})"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {spec.qualified} ({cols}) USING parquet{partition}")


def declare_tables(spark: SparkSession, specs: Iterable[TableSpec]) -> None:
    """Create every table that is absent, empty; existing tables and their rows stay as they are."""
    for spec in specs:
        create_table(spark, spec)


def require_non_null(df: DataFrame, schema: StructType) -> DataFrame:
    """Fail the task on a NULL in any non-nullable field."""
    out = []
    for f in schema.fields:
        c = F.col(_q(f.name))
        if not f.nullable:
            c = F.when(c.isNull(), F.raise_error(F.lit(f"NULL in non-nullable column {f.name}"))).otherwise(c)
        out.append(c.alias(f.name))
    return df.select(*out)


def partition_day(spec: TableSpec, load_day: str | None) -> Column:
    p = spec.partitioning
    if p.kind == "TIME":
        return calendar_day(F.col(_q(p.column)))
    if load_day is None:
        raise ValueError(f"{spec.name} is partitioned by ingestion day; pass load_day")
    return F.to_date(F.lit(load_day))


def conform_rows(df: DataFrame, spec: TableSpec, load_day: str | None = None) -> DataFrame:
    """Rows projected onto the spec by name, typed, checked and partition-tagged."""
    rows = require_non_null(conform_to_schema(df, spec.schema), spec.schema)
    if spec.partitioning is not None:
        rows = rows.withColumn(PARTITION_COLUMN, partition_day(spec, load_day))
    return rows


def cluster(df: DataFrame, columns: Sequence[str], partition_first: bool = False) -> DataFrame:
    """Co-locate rows by ``columns`` (ascending, NULLs first) across and within files.

    A hash of the whole row ends the range key, so that one frequent value can span files.
    """
    keys = ([PARTITION_COLUMN] if partition_first else []) + list(columns)
    spread = F.xxhash64(*[F.col(_q(c)) for c in df.columns])
    return df.repartitionByRange(*keys, spread).sortWithinPartitions(*keys)


def write_table(
    spark: SparkSession,
    df: DataFrame,
    spec: TableSpec,
    mode: str = "append",
    load_day: str | None = None,
    namespace_location: str | None = None,
    replace: str = "table",
) -> None:
    """Create the table if absent, then append or replace its rows.

    ``mode="overwrite"`` replaces the whole table (``replace="table"``) or only
    the day partitions the new rows hold (``replace="partitions"``), whatever
    the session's partition-overwrite setting.
    """
    if mode not in ("append", "overwrite"):
        raise ValueError(f"mode must be 'append' or 'overwrite', not {mode!r}")
    if replace not in ("table", "partitions"):
        raise ValueError(f"replace must be 'table' or 'partitions', not {replace!r}")
    create_table(spark, spec, namespace_location)
    rows = conform_rows(df, spec, load_day)
    if spec.clustering:
        rows = cluster(rows, spec.clustering, spec.partitioning is not None)
    elif spec.partitioning is not None:
        rows = rows.hint("rebalance", PARTITION_COLUMN)
    rows = rows.select(*[_q(c) for c in spark.table(spec.qualified).columns])
    if mode == "append":
        rows.write.insertInto(spec.qualified)
        return
    if spec.partitioning is None:
        write_recorded(spark, rows, spec.qualified, lambda new: switch_version(spark, new, spec))
        return
    # Only writes to a path take the scope as an option; inserts follow the session's setting.
    path = table_location(spark, spec.qualified)
    scope = "dynamic" if replace == "partitions" else "static"
    (rows.write.mode("overwrite").option("partitionOverwriteMode", scope)
     .partitionBy(PARTITION_COLUMN).parquet(path))
    spark.sql(f"MSCK REPAIR TABLE {spec.qualified} SYNC PARTITIONS")


def switch_version(spark: SparkSession, rows: DataFrame, spec: TableSpec) -> None:
    """Write ``rows`` to a new folder beside the table's present one, then make it the table's."""
    folder = table_location(spark, spec.qualified).rstrip("/").rpartition("/")[0]
    version = f"{folder}/{spec.name}{VERSION}{uuid.uuid4().hex[:12]}"
    rows.write.parquet(version)
    spark.sql(f"ALTER TABLE {spec.qualified} SET LOCATION '{version}'")


def old_versions(spark: SparkSession, spec: TableSpec) -> list[str]:
    """Folders of a table's earlier versions and stopped writes, which may be deleted once nobody reads them."""
    current = table_location(spark, spec.qualified).rstrip("/")
    folder, _, name = current.rpartition("/")
    return [e.path for e in list_entries(spark, folder)
            if e.is_dir and e.name != name and e.name.startswith(f"{spec.name}{VERSION}")]


def write_partitioned_by_day(df: DataFrame, path: str, ts_column: str | None = None, load_day: str | None = None,
                             mode: str = "append") -> None:
    """Write Parquet under ``path`` partitioned by ``partition_date``.

    The day is that of ``ts_column`` when given, else the ``load_day`` passed in.
    """
    if ts_column is not None:
        day = calendar_day(F.col(_q(ts_column)))
    elif load_day is not None:
        day = F.to_date(F.lit(load_day))
    else:
        raise ValueError("pass ts_column or load_day")
    rows = df.withColumn(PARTITION_COLUMN, day).hint("rebalance", PARTITION_COLUMN)
    rows.write.mode(mode).partitionBy(PARTITION_COLUMN).parquet(path)


def write_clustered(df: DataFrame, path: str, columns: Sequence[str], mode: str = "overwrite") -> None:
    """Write Parquet under ``path`` with rows clustered by ``columns``."""
    cluster(df, columns).write.mode(mode).parquet(path)


def stage(df: DataFrame, namespace: str, name: str, sums: Mapping[str, Column] | None = None) -> str:
    """Store ``df`` as table ``namespace.name``, replacing its rows and schema; returns the name.

    The table's size is recorded with it, and so are ``sums``, numbers added up over all rows.
    """
    qualified = f"{_q(namespace)}.{_q(name)}"
    write_recorded(df.sparkSession, df, qualified,
                   lambda rows: rows.write.mode("overwrite").format("parquet").saveAsTable(qualified), sums)
    return qualified


def append_by_name(spark: SparkSession, source: DataFrame, spec: TableSpec) -> None:
    """Append ``source``'s declared columns to the target, matched by name.

    Extra source columns are ignored; a missing declared column fails before
    anything is written.
    """
    write_table(spark, source, spec, mode="append")


@dataclass
class DropResult:
    dropped: list[str]
    failed: list[tuple[str, str]]


def drop_by_prefixes(spark: SparkSession, namespace: str, prefixes: Sequence[str]) -> DropResult:
    """Drop every table of ``namespace`` whose name starts with one of ``prefixes``.

    Temporary views are skipped.  One failed drop does not stop the others;
    failures are returned.  An empty prefix would match everything and raises.
    """
    if not prefixes or any(not p for p in prefixes):
        raise ValueError("stage prefixes must be non-empty")
    result = DropResult([], [])
    for t in spark.catalog.listTables(namespace):
        if t.isTemporary or not any(t.name.startswith(p) for p in prefixes):
            continue
        try:
            spark.sql(f"DROP TABLE IF EXISTS {_q(namespace)}.{_q(t.name)}")
            result.dropped.append(t.name)
        except Exception as exc:
            result.failed.append((t.name, str(exc)))
    return result


def publish_and_clear(
    spark: SparkSession,
    publish: Mapping[str, TableSpec],
    stage_namespace: str,
    prefixes: Sequence[str],
    mode: str = "overwrite",
) -> DropResult:
    """Publish each stage table (``stage name -> target spec``), then drop stages by prefix.

    Prefixes are checked first, and stages are dropped only after every
    publish succeeded, so a failed publish leaves them for a rerun.
    """
    if not prefixes or any(not p for p in prefixes):
        raise ValueError("stage prefixes must be non-empty")
    for stage_name, spec in publish.items():
        write_table(spark, spark.table(f"{_q(stage_namespace)}.{_q(stage_name)}"), spec, mode=mode)
    return drop_by_prefixes(spark, stage_namespace, prefixes)


def table_row_counts(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """(table_name, row_count) for each named table, as one lazy union of counts.

    An empty table gives 0; a missing one fails the job.
    """
    parts = [spark.table(n).agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
             .select(F.lit(n.split(".")[-1].strip("`")).alias("table_name"), "row_count") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def partition_row_counts(spark: SparkSession, specs: Iterable[TableSpec]) -> DataFrame:
    """(namespace, table_name, partition_date, row_count) of each table's day partitions.

    A table that is unpartitioned or empty has one row without a date.
    """
    parts = []
    for spec in specs:
        rows = spark.table(spec.qualified)
        count = F.count(F.lit(1)).alias("row_count")
        counts = rows.agg(F.lit(None).cast("date").alias(PARTITION_COLUMN), count)
        if spec.partitioning is not None:
            counts = rows.groupBy(PARTITION_COLUMN).agg(count).union(counts.where("row_count = 0"))
        parts.append(counts.select(F.lit(spec.namespace).alias("namespace"), F.lit(spec.name).alias("table_name"),
                                   PARTITION_COLUMN, "row_count"))
    return reduce(DataFrame.union, parts)
