"""Listing a folder on any Hadoop-compatible file system (local, HDFS, object stores)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Entry:
    name: str
    path: str
    is_dir: bool


def _fs_and_path(spark: SparkSession, folder: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, path


def list_entries(spark: SparkSession, folder: str) -> list[Entry]:
    """Entries directly inside ``folder``, by name; raises if the folder is missing."""
    fs, path = _fs_and_path(spark, folder)
    if not fs.exists(path) or not fs.getFileStatus(path).isDirectory():
        raise FileNotFoundError(f"input folder does not exist: {folder}")
    out = [Entry(s.getPath().getName(), s.getPath().toString(), s.isDirectory()) for s in fs.listStatus(path)]
    return sorted(out, key=lambda e: e.name)


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _fs_and_path(spark, location)
    return bool(fs.exists(path))


def total_length(spark: SparkSession, location: str) -> int:
    """The bytes of all files in a folder and below it."""
    fs, path = _fs_and_path(spark, location)
    return int(fs.getContentSummary(path).getLength())
