"""Session settings and the shared working folder.

`RECOMMENDED_CONF` lists the settings the warehouse jobs are tuned for: adaptive
execution (runtime partition coalescing, skew-join splitting and runtime
broadcast of a join side whose *measured* shuffle output is small), no
broadcasts chosen from size *estimates* (a side is broadcast only after a
bounded count or a measured shuffle proves it small), a UTC session zone and
ANSI casts.  Jobs never assume these are set; every cast and
parse in `tallyhouse.functions` behaves the same with ANSI on or off.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Apply the runtime-settable part of `RECOMMENDED_CONF` to a session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that must cut lineage or keep restartable state (stages, streaming
    progress) put it under this folder, which every executor can reach.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by all executors"
        )
    return found.rstrip("/")


def new_work_folder(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder path under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
