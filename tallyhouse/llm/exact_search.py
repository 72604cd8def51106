"""Exact top-k inner products through a vector-approximation file.

Each component is replaced by the number of its cell, one byte.  Scanning the cells gives
bounds of every score, and only vectors that the bounds cannot rule out are read.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.storage import broadcast_if_small, keep
from tallyhouse.llm.vectors import search_grid, usable_vectors

CELLS = 256
SAMPLE_ROWS = 5000
BOUNDS = "query long, candidate long, low double, high double"


def cell_edges(vectors: DataFrame) -> dict[int, np.ndarray]:
    """For each vector length, the cells' edges by dimension.

    Half of them are even steps between the true extremes of all rows, so bounds always
    hold; the others are quantiles of at most `SAMPLE_ROWS` rows, which keeps cells narrow
    where values are dense.
    """
    ends = (vectors.select("dims", F.posexplode("vector"))
            .groupBy("dims", "pos").agg(F.min("col").alias("low"), F.max("col").alias("high"))
            .toPandas().sort_values(["dims", "pos"]))
    sample = (vectors.orderBy(F.xxhash64("uid")).limit(SAMPLE_ROWS).select("dims", "vector").toPandas())
    edges = {}
    for dims, rows in ends.groupby("dims"):
        low, high = rows["low"].to_numpy(), rows["high"].to_numpy()
        steps = np.linspace(low, high, CELLS // 2 + 1)
        seen = [np.asarray(v) for v in sample.loc[sample["dims"] == dims, "vector"]] or [low]
        between = np.quantile(np.stack(seen), np.linspace(0, 1, CELLS // 2), axis=0)
        edges[dims] = np.sort(np.concatenate([steps, between]), axis=0).T
    return edges


def nearest_by_product(table: DataFrame, queries: DataFrame, k: int, id_column: str = "vec_id",
                       vector: str = "embedding", scale: int = 1024) -> DataFrame:
    """For each query row, the k rows of another id with the largest integer inner product.

    Components count as ``floor(scale * x)``.  ``queries`` holds some ids of the table.
    Returns query_id, rank (from 1), the id and score; ties go to the smaller id.  Vectors
    that are NULL, empty or hold NULL or non-finite components take no part, vectors of
    different lengths do not meet, repeated rows count each, and a score that does not
    fit in a long is left out.
    """
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    finite = F.forall(vector, lambda x: ~F.isnan(x) & (F.abs(x) < float("inf")))  # flooring would hide the others
    vectors = usable_vectors(table.where(finite).withColumn(vector, whole), id_column, vector)
    asked = vectors.join(queries.select(F.col(id_column).alias("id")).distinct(), "id", "left_semi")
    edges = cell_edges(vectors)

    def approximate(batches):
        for batch in batches:
            cells = [b"".join(np.uint8(np.clip(np.searchsorted(e, x, "right") - 1, 0, CELLS - 1)).tobytes()
                              for e, x in zip(edges[d], v))
                     for d, v in zip(batch["dims"], batch["vector"])]
            yield batch[["uid", "id", "dims"]].assign(cells=cells)

    def bound(key, rows: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or asking.empty:
            return pd.DataFrame(columns=["query", "candidate", "low", "high"])
        cells = np.frombuffer(b"".join(rows["cells"]), "u1").reshape(len(rows), -1)
        of_dim = np.arange(cells.shape[1])
        least, most = edges[key[0]][of_dim, cells], edges[key[0]][:, 1:][of_dim, cells]  # a byte's 255 + 1 is 0
        q = np.stack(asking["vector"])
        up, down = np.maximum(q, 0), np.minimum(q, 0)
        high, low = up @ most.T + down @ least.T, up @ least.T + down @ most.T
        slack = 1e-9 * (np.abs(high) + np.abs(low))  # for sums beyond what doubles hold exactly
        own = asking["id"].to_numpy()[:, None] == rows["id"].to_numpy()
        high, low = np.where(own, -np.inf, high + slack), np.where(own, -np.inf, low - slack)
        at = max(0, low.shape[1] - k)
        sure = np.partition(low, at, axis=1)[:, at, None]
        query, candidate = np.nonzero((high >= sure) & ~own)
        return pd.DataFrame({"query": asking["uid"].to_numpy()[query],
                             "candidate": rows["uid"].to_numpy()[candidate],
                             "low": low[query, candidate], "high": high[query, candidate]})

    cells = keep(vectors.mapInPandas(approximate, "uid long, id long, dims int, cells binary"), "cells")
    near = keep(search_grid(cells, asked, bound, BOUNDS), "bounds")
    lowest = Window.partitionBy("query").orderBy(F.desc("low"))
    sure = (near.withColumn("place", F.row_number().over(lowest)).where(F.col("place") <= k)
            .groupBy("query").agg(F.min("low").alias("sure")))
    left = keep(near.join(sure, "query").where("high >= sure").select("query", "candidate"), "left")

    exact = (vectors.select(F.col("uid").alias("candidate"), F.col("id").alias(id_column), "vector")
             .join(broadcast_if_small(left), "candidate")
             .join(asked.select(F.col("uid").alias("query"), F.col("id").alias("query_id"),
                                F.col("vector").alias("asked")), "query"))
    product = F.expr("aggregate(zip_with(vector, asked, (a, b) -> try_multiply(bigint(a), bigint(b))), "
                     "0L, (s, p) -> try_add(s, p))")
    best = Window.partitionBy("query").orderBy(F.desc("score"), id_column)
    return (exact.withColumn("score", product).where("score IS NOT NULL")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", id_column, "score"))
