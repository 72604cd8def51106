"""Reading bronze tables from a folder of landed Parquet files."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.specs import BRONZE_TABLES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<folder>/<name>.parquet`` as a DataFrame (a file or a folder of part files)."""
    return spark.read.parquet(table_path(folder, name))


def read_bronze(spark: SparkSession, folder: str, names: Iterable[str] = BRONZE_TABLES) -> dict[str, DataFrame]:
    """The bronze tables of a folder, by name.  Nothing is read until an action runs."""
    return {name: read_table(spark, folder, name) for name in names}


def read_bronze_tables(spark: SparkSession, namespace: str, names: Iterable[str] = BRONZE_TABLES) -> dict[str, DataFrame]:
    """The loaded bronze tables of a catalog namespace, by name."""
    return {name: spark.table(f"`{namespace}`.`{name}`") for name in names}
