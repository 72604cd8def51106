"""Duplicate removal."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def distinct_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per distinct combination of ``columns`` (all by default); NULLs are equal.

    Planned as a partial hash aggregate before the shuffle, so a value repeated
    millions of times crosses the network once per map task.
    """
    cols = list(columns) if columns is not None else df.columns
    return df.select(*cols).distinct()
