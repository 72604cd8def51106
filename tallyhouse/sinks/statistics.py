"""Table sizes recorded by the writes themselves, so that readers need no counting job.

Rows and the text bytes of each column are observed while a table is written and kept in its
properties.  The total length of its files is kept with them: if somebody else changes the table
afterwards, the lengths differ and the record counts for nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.sizes import SideSize
from tallyhouse.sources.files import total_length

PREFIX = "tallyhouse.size."


def table_location(spark: SparkSession, qualified: str) -> str:
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified}")
    return described.where("col_name = 'Location'").first()["data_type"]


def write_recorded(spark: SparkSession, df: DataFrame, qualified: str, write: Callable[[DataFrame], None],
                   sums: Mapping[str, Column] | None = None) -> None:
    """Run ``write`` on ``df``, which replaces all rows of the table, and record the table's size.

    ``sums`` are further numbers to add up over all rows, each kept under its name.
    """
    texts = [f.name for f in df.schema if f.dataType.typeName() == "string"]
    numbers = {f"bytes.{name}": F.octet_length(F.col(f"`{name}`")) for name in texts} | dict(sums or {})
    seen = Observation()
    write(df.observe(seen, F.count(F.lit(1)).alias("rows"),
                     *(F.coalesce(F.sum(value), F.lit(0)).cast("bigint").alias(f"n{i}")
                       for i, value in enumerate(numbers.values()))))
    found = {"rows": seen.get["rows"], "files": total_length(spark, table_location(spark, qualified))}
    found |= {name: seen.get[f"n{i}"] for i, name in enumerate(numbers)}
    listed = ", ".join(f"'{PREFIX}{name}' = '{value}'" for name, value in found.items())
    spark.sql(f"ALTER TABLE {qualified} SET TBLPROPERTIES ({listed})")


def recorded_numbers(spark: SparkSession, qualified: str) -> dict[str, int] | None:
    """What `write_recorded` noted about a table, or None if it was never noted or changed since."""
    rows = spark.sql(f"SHOW TBLPROPERTIES {qualified}").collect()
    found = {r["key"].removeprefix(PREFIX): int(r["value"]) for r in rows if r["key"].startswith(PREFIX)}
    if not found or found["files"] != total_length(spark, table_location(spark, qualified)):
        return None
    return found


def recorded_size(spark: SparkSession, qualified: str, columns: Sequence[str]) -> SideSize | None:
    """The size of some columns of a table as recorded, or None."""
    found = recorded_numbers(spark, qualified)
    return found and SideSize(found["rows"], sum(found.get(f"bytes.{name}", 0) for name in columns))
