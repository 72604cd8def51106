"""Surrogate keys.

A surrogate key is the md5 of the entity name, a salt and every column of the
row, plus the row's copy number among identical rows, shaped as a lower-case
8-4-4-4-12 UUID.  Being a pure function of row content it is:

* deterministic: recomputing a lost partition, or building the fact in another
  job, gives the same keys, so dimensions need not be materialised to stay
  consistent with the fact;
* unique: identical rows get copy numbers 1..n, so each still has its own key;
* separable by run: a different salt (such as a run id) gives a disjoint key set.

Identical rows are numbered by collapsing them with a grouped count (partially
aggregated before the shuffle, so a hot group costs one row per map task) and
regenerating the copies with ``explode(sequence(1, n))``.  A group with more
than a chunk of copies is first cut into chunks that are spread over the
cluster, so no single task regenerates a hot group alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COPY_COLUMN = "_copy"
COPIES_PER_TASK = 1_000_000


def key_part(c: Column) -> Column:
    """Length-prefixed text of one value, '~' for NULL, so no two rows encode alike."""
    text = c.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("~"))


def uuid_shape(hex32: Column) -> Column:
    return F.concat_ws(
        "-",
        F.substring(hex32, 1, 8),
        F.substring(hex32, 9, 4),
        F.substring(hex32, 13, 4),
        F.substring(hex32, 17, 4),
        F.substring(hex32, 21, 12),
    )


def key_digest(entity: str, salt: str, columns: Sequence[Column], copy: Column | None = None) -> Column:
    """md5 hex digest of the entity, salt, every value and the copy number."""
    copy_part = (copy if copy is not None else F.lit(1)).cast("string")
    return F.md5(F.concat_ws("|", F.lit(entity), F.lit(salt), *[key_part(c) for c in columns], copy_part))


def surrogate_key(entity: str, salt: str, columns: Sequence[Column], copy: Column | None = None) -> Column:
    return uuid_shape(key_digest(entity, salt, columns, copy))


def number_copies(df: DataFrame, copies_per_task: int = COPIES_PER_TASK) -> DataFrame:
    """Give each row its copy number among rows identical to it (1..n).

    Groups of at most ``copies_per_task`` copies are regenerated where they were
    counted.  Larger groups become one row per chunk of copies; those rows are
    hash-partitioned across the cluster before each chunk is regenerated.
    """
    cols = df.columns
    copies, chunk = F.col("_copies"), F.lit(copies_per_task).cast("bigint")
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    small = counted.where(copies <= chunk).select(
        *cols, F.explode(F.sequence(F.lit(1).cast("bigint"), copies)).alias(COPY_COLUMN))
    chunks = counted.where(copies > chunk).select(
        *cols, "_copies", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((copies - 1) / chunk))).alias("_chunk"))
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    spread = chunks.repartition(max(parallelism, 1), "_chunk", *cols)
    first = F.col("_chunk") * chunk + 1
    last = F.least(copies, (F.col("_chunk") + 1) * chunk)
    large = spread.select(*cols, F.explode(F.sequence(first, last)).alias(COPY_COLUMN))
    return small.unionByName(large)


def with_surrogate_key(
    df: DataFrame,
    entity: str,
    salt: str = "",
    id_column: str = "id",
    distinct_rows: bool = False,
) -> DataFrame:
    """Prefix ``df`` with a surrogate key column.

    Set ``distinct_rows`` when ``df`` is already deduplicated: the copy number
    is then always 1 and no grouping is needed, so the key is a projection.
    """
    cols = df.columns
    if distinct_rows:
        digest = key_digest(entity, salt, [F.col(c) for c in cols])
        hashed = df.select(digest.alias("_digest"), *cols)
    else:
        digest = key_digest(entity, salt, [F.col(c) for c in cols], F.col(COPY_COLUMN))
        hashed = number_copies(df).select(digest.alias("_digest"), *cols)
    # The digest is a column of its own so the five slices below reuse one md5.
    return hashed.select(uuid_shape(F.col("_digest")).alias(id_column), *cols)
