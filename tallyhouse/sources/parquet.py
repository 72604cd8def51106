"""Landed Parquet read under a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class MissingColumnError(ValueError):
    """A declared column is absent from the file."""


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """``df``'s columns in declared order and types, bound by name ignoring case.

    Columns the schema does not declare are dropped.  A declared column that
    ``df`` lacks raises instead of reading as NULL.
    """
    by_lower = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in by_lower]
    if missing:
        raise MissingColumnError(f"declared columns missing from the data: {missing}; it has {df.columns}")
    return df.select(*[F.col(f"`{by_lower[f.name.lower()]}`").cast(f.dataType).alias(f.name) for f in schema.fields])


def read_declared(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A landed Parquet table under its declared schema (see `conform_to_schema`)."""
    return conform_to_schema(spark.read.parquet(path), schema)
