"""CSV extracts: read as text, land as Parquet.

Extracts are headed, comma-separated and quoted, with quotes doubled inside
quoted fields.  Values stay exactly as written (no trimming, no type
inference, leading zeros kept); an empty field, quoted or not, is NULL.

``multi_line=True`` lets a quoted field hold line breaks and has one task parse each
file; ``False`` lets Spark split files at any line break.  The default, ``"auto"``, splits
every file and decides how: quotes inside fields are doubled, so a quoted field spans a
line break exactly when some physical line holds an odd number of quote
characters.  A parallel text scan that stops at the first such line settles it, and files
that have one are split at the ends of records (`tallyhouse.sources.csv_records`).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from tallyhouse.concurrency import DEFAULT_CONCURRENT_JOBS, run_all
from tallyhouse.functions.stringify import stringify_inferred
from tallyhouse.sources.csv_records import read_records
from tallyhouse.sources.files import list_entries

LANDED_SCHEMA = StructType([
    StructField("table_name", StringType()),
    StructField("row_count", LongType()),
    StructField("column_names", ArrayType(StringType())),
])


MultiLine = bool | str
FORMAT = {"quote": '"', "escape": '"', "mode": "FAILFAST"}


def has_quoted_line_breaks(spark: SparkSession, path: str) -> bool:
    """Whether a quoted field of the CSV at ``path`` holds a line break."""
    lines = spark.read.text(path)
    quotes = F.length("value") - F.length(F.regexp_replace("value", '"', ""))
    return not lines.where(quotes % 2 == 1).isEmpty()


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def read_csv_strings(spark: SparkSession, path: str, multi_line: MultiLine = "auto") -> DataFrame:
    """A headed CSV as text columns named and ordered by its header."""
    if multi_line not in (True, False, "auto"):
        raise ValueError(f"multi_line must be True, False or 'auto', not {multi_line!r}")
    breaks = has_quoted_line_breaks(spark, path) if multi_line == "auto" else multi_line
    df = (spark.read.options(**FORMAT).option("header", True).option("inferSchema", False)
          .option("multiLine", breaks).option("enforceSchema", False).csv(path))
    if breaks and multi_line == "auto":
        schema = ", ".join(f"{quoted(c)} string" for c in df.columns)
        df = read_records(spark, path).select(F.from_csv("record", schema, FORMAT).alias("row")).select("row.*")
    return df.select(*[F.when(F.col(quoted(c)) != "", F.col(quoted(c))).alias(c) for c in df.columns])


def land_csv(spark: SparkSession, csv_path: str, parquet_path: str, multi_line: MultiLine = "auto",
             values: str = "text") -> tuple[int, list[str]]:
    """Write one CSV as an all-text Parquet table, replacing earlier output.

    ``values="text"`` keeps values as written; ``"inferred"`` prints them by the type of
    their whole column (see `stringify_inferred`), which reads the file once more.
    Returns the row count, observed while writing, and the header.
    """
    if values not in ("text", "inferred"):
        raise ValueError(f"values must be 'text' or 'inferred', not {values!r}")
    df = read_csv_strings(spark, csv_path, multi_line)
    if values == "inferred":
        df = stringify_inferred(df)
    seen = Observation()
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(parquet_path)
    return int(seen.get["rows"]), list(df.columns)


def land_csv_folder(
    spark: SparkSession,
    csv_folder: str,
    parquet_folder: str,
    multi_line: MultiLine | Mapping[str, MultiLine] = "auto",
    max_jobs: int = DEFAULT_CONCURRENT_JOBS,
    values: str = "text",
) -> DataFrame:
    """Convert every ``*.csv`` directly in ``csv_folder`` to ``<parquet_folder>/<stem>.parquet``.

    Other files and subfolders are ignored.  A missing input folder raises; a
    missing output folder is created.  Files are landed as concurrent jobs.
    Returns (table_name, row_count, column_names), one row per file written.
    """
    tasks = []
    for entry in list_entries(spark, csv_folder):
        if entry.is_dir or not entry.name.endswith(".csv"):
            continue
        stem = entry.name[: -len(".csv")]
        ml = multi_line.get(stem, "auto") if isinstance(multi_line, Mapping) else multi_line
        target = f"{parquet_folder.rstrip('/')}/{stem}.parquet"

        def task(path=entry.path, target=target, ml=ml, stem=stem):
            rows, cols = land_csv(spark, path, target, ml, values)
            return stem, rows, cols

        tasks.append(task)
    return spark.createDataFrame(run_all(tasks, max_jobs), LANDED_SCHEMA)
