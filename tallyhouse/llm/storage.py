"""Intermediate tables in the cluster's shared folder, and size-checked broadcasts."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.session import new_work_folder

BROADCAST_ROWS = 500_000
BROADCAST_BYTES = 32 << 20


def work_folder(spark: SparkSession, label: str) -> str:
    """A fresh path under ``spark.checkpoint.dir``; a local session without one gets a folder."""
    sc = spark.sparkContext
    unset = not sc.getCheckpointDir() and not spark.conf.get("spark.checkpoint.dir", None)
    if unset and sc.master.startswith("local["):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    return new_work_folder(spark, label)


def keep(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared folder and return the written table.

    Later steps read the files, so nothing is computed twice and a lost executor
    costs no more than the tasks it was running.
    """
    path = work_folder(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Mark a written table for broadcast if its counted rows and text bytes are within bounds.

    A larger table is returned as it is, for a shuffled join.
    """
    wide = [F.octet_length(F.col(f"`{f.name}`")) for f in df.schema
            if isinstance(f.dataType, (T.StringType, T.BinaryType))]
    text = sum((F.coalesce(w, F.lit(0)) for w in wide), F.lit(0)).cast("long")
    rows, size = df.agg(F.count(F.lit(1)), F.coalesce(F.sum(text), F.lit(0))).first()
    return F.broadcast(df) if rows <= BROADCAST_ROWS and size <= BROADCAST_BYTES else df
