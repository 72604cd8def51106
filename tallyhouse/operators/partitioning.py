"""Guarding against inputs that arrive in too few splits.

A table stored as one large row group, or a compressed CSV, is read by a
single task, and every narrow step after it (strict casts, broadcast lookups)
runs in that task too.  `spread_thin_input` round-robins such an input across
the cluster's cores before the heavy per-row work.  An input that arrives in
more than `THIN_SPLITS` splits, as large tables do, is returned untouched on a
cluster of any size, so no large table is shuffled for this.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

THIN_SPLITS = 64


def spread_thin_input(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """``df`` repartitioned round-robin when it has at most `THIN_SPLITS` and half ``min_partitions`` splits.

    ``min_partitions`` defaults to the cluster's default parallelism.  Streams
    are returned as they are.
    """
    if df.isStreaming:
        return df
    try:
        target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without the RDD API (Spark Connect) cannot tell; leave the input as it is.
        return df
    if splits <= THIN_SPLITS and splits * 2 <= target:
        return df.repartition(target)
    return df
