"""Approximate nearest neighbours by cosine through a few stable projections.

Unit vectors are projected on a few Gaussian directions and indexed by a kd-tree.  For a
query, the tree's leaves are opened in the order of projected distance and their vectors
verified, until a chi-square test says that what is left is farther than the kth found.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.vectors import search_grid, usable_vectors

DIRECTIONS = 8  # even, for the closed form of the chi-square distribution
LEAF = 32


def chi_square_share(x: np.ndarray, freedom: int = DIRECTIONS) -> np.ndarray:
    """The chi-square distribution function for an even number of degrees of freedom."""
    half, term, total = np.asarray(x) / 2, 1.0, 1.0
    for i in range(1, freedom // 2):
        term = term * half / i
        total = total + term
    return 1 - np.exp(-half) * total


def kd_leaves(points: np.ndarray) -> list[np.ndarray]:
    """Row numbers by leaf; nodes are halved along the dimension in which they spread most."""
    todo, leaves = [np.arange(len(points))], []
    while todo:
        rows = todo.pop()
        spread = np.ptp(points[rows], axis=0)
        if len(rows) <= LEAF or not spread.max() > 0:
            leaves.append(rows)
            continue
        half = len(rows) // 2
        order = np.argpartition(points[rows, spread.argmax()], half)
        todo += [rows[order[:half]], rows[order[half:]]]
    return leaves


def nearest_by_cosine(table: DataFrame, queries: DataFrame, k: int, id_column: str = "vec_id",
                      vector: str = "embedding", certainty: float = 0.95, seed: int = 5) -> DataFrame:
    """For each query row, k near rows of another id by cosine.

    ``queries`` holds some ids of the table.  A leaf stays closed only if a vector nearer
    than the kth found would lie in it with a chance of at most ``1 - certainty``.
    Returns query_id, rank (from 1), the id and the cosine of the original vectors; ties
    go to the smaller id.  Vectors that are NULL, empty, all zeros or hold NULL or
    non-finite components take no part, vectors of different lengths do not meet, and
    repeated rows count each.
    """

    def search(key, rows: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(rows) and len(asking):
            vectors, asked = np.stack(rows["vector"]), np.stack(asking["vector"])
            ids, sizes = rows["id"].to_numpy(), np.linalg.norm(vectors, axis=1)
            asked_sizes = np.linalg.norm(asked, axis=1)
            units, asked_units = vectors / sizes[:, None], asked / asked_sizes[:, None]
            directions = np.random.default_rng(seed).standard_normal((units.shape[1], DIRECTIONS))
            points, asked_points = units @ directions, asked_units @ directions
            leaves = kd_leaves(points)
            low = np.stack([points[x].min(axis=0) for x in leaves])
            high = np.stack([points[x].max(axis=0) for x in leaves])
            for q, (uid, own) in enumerate(zip(asking["uid"], asking["id"])):
                outside = np.maximum(np.maximum(low - asked_points[q], asked_points[q] - high), 0)
                gaps = (outside ** 2).sum(axis=1)
                order, opened, step = np.argsort(gaps), 0, 4
                best = best_cosines = np.zeros(0)
                while opened < len(order):
                    new = np.concatenate([leaves[i] for i in order[opened:opened + step]])
                    new = new[ids[new] != own]
                    best = np.concatenate([best, new]).astype(int)
                    # Rounded, so that equal vectors tie whatever their place in the product.
                    best_cosines = np.concatenate(
                        [best_cosines, np.round(units[new] @ asked_units[q], 13)])
                    top = np.lexsort((ids[best], -best_cosines))[:k]
                    best, best_cosines = best[top], best_cosines[top]
                    opened, step = opened + step, step * 2
                    if len(best) == k and opened < len(order):
                        kth = max(2 - 2 * best_cosines[-1], 1e-12)
                        if chi_square_share(gaps[order[opened]] / kth) >= certainty:
                            break
                score = np.einsum("ij,j->i", vectors[best], asked[q]) / (sizes[best] * asked_sizes[q]) \
                    if len(best) else []
                found.append(pd.DataFrame({"query": uid, "query_id": own, id_column: ids[best],
                                           "score": score}))
        return pd.concat(found) if found else pd.DataFrame(
            columns=["query", "query_id", id_column, "score"])

    vectors = usable_vectors(table.where(F.exists(vector, lambda x: x != 0)), id_column, vector)
    asked = vectors.join(queries.select(F.col(id_column).alias("id")).distinct(), "id", "left_semi")
    near = search_grid(vectors, asked, search,
                       f"query long, query_id long, `{id_column}` long, score double", block=8192)
    order = Window.partitionBy("query").orderBy(F.desc("score"), id_column)
    return (near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", id_column, "score"))
