"""Projections: explicit renames and published column lists."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select the mapped columns under their new names, in mapping order.

    Source names match ignoring case.  Columns absent from the map are dropped;
    a mapped column the source lacks fails with the missing names.
    """
    by_lower: dict[str, str] = {}
    for name in df.columns:
        by_lower.setdefault(name.lower(), name)
    missing = [src for src in mapping if src.lower() not in by_lower]
    if missing:
        raise ValueError(f"mapped columns missing from the source: {missing}; it has {df.columns}")
    return df.select(*[F.col(f"`{by_lower[src.lower()]}`").alias(dst) for src, dst in mapping.items()])


def publish_columns(df: DataFrame, key: str, attributes: Sequence[str]) -> DataFrame:
    """Keep a keyed stage's surrogate key and attributes, dropping everything else."""
    return df.select(key, *attributes)
