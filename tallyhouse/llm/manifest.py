"""Merkle manifest of a dataset: one root digest, and a proof for each document.

The documents of a source are the leaves of a tree in which every three consecutive nodes become
one; the sources' roots are the leaves of a last tree, whose root stands for the whole dataset.

Only every sixth level is written.  Those levels cut a tree into aligned blocks of 729 nodes, so
a block's missing levels are worked out again from its lowest nodes whenever proofs are asked for,
and thrown away afterwards.  Blocks are independent of each other: a source of any size is spread
over the cluster.

A proof is text.  It has an item for each level from the leaf to the root, comma-separated: the
digests of the run's other nodes, with ``*`` where the node itself goes.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.storage import broadcast_if_small, keep

RUN = 3
STEP = 6
NODE = "tree long, place long, size long, digest string"
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(**changed: Column) -> Column:
    """The sha256 of a document's fields, each with its length in bytes; ``-`` stands for NULL.

    ``changed`` replaces fields by other expressions.
    """
    texts = [changed.get(name, F.col(name)).cast("string") for name in FIELDS]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with their ``position`` from 0 in ascending order, NULLs first.

    Rows are sorted by ranges; only the number of rows of each range is added up in one place.
    """
    ordered = keep(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                   .withColumn("slot", F.monotonically_increasing_id()), "ordered")
    task = F.shiftright("slot", 33)
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ordered.groupBy(task.alias("task")).agg(F.count(F.lit(1)).alias("rows"))
              .select("task", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start")))
    return (ordered.join(F.broadcast(starts), task == F.col("task"))
            .withColumn("position", F.col("start") + F.col("slot").bitwiseAND((1 << 33) - 1))
            .drop("slot", "task", "start"))


def runs(digests: list[str]) -> list[str]:
    """The level above: the sha256 of every run's digests as text."""
    return [sha256("".join(digests[i:i + RUN]).encode()).hexdigest() for i in range(0, len(digests), RUN)]


def block_levels(digests: list[str], size: int, step: int) -> list[list[str]]:
    """A block's levels from its lowest nodes upwards.

    Blocks of a tree with more than one block all end ``step`` levels higher; else the root ends it.
    """
    levels = [digests]
    while len(levels) <= step if size > RUN ** step else len(levels[-1]) > 1:
        levels.append(runs(levels[-1]))
    return levels


def written_levels(leaves: DataFrame, step: int) -> list[DataFrame]:
    """Every level that is a multiple of ``step``, from the ``leaves`` (tree, place, size, digest) to one root a tree.

    ``size`` is the number of a tree's nodes on the level, and ``place`` counts them from 0.
    """
    block = RUN ** step

    def roots(nodes: pd.DataFrame) -> pd.DataFrame:
        nodes, first = nodes.sort_values("place"), nodes.iloc[0]
        root = block_levels(list(nodes["digest"]), first["size"], step)[-1][0]
        return pd.DataFrame([(first["tree"], first["place"] // block, -(-first["size"] // block), root)],
                            columns=["tree", "place", "size", "digest"])

    levels = [leaves]
    while not levels[-1].where("size > 1").isEmpty():
        levels.append(keep(levels[-1].select("tree", "place", "size", "digest")
                           .groupBy("tree", F.expr(f"place div {block}")).applyInPandas(roots, NODE), "level"))
    return levels


def with_proofs(levels: list[DataFrame], above: DataFrame, step: int) -> DataFrame:
    """The leaves with their ``proof``, from the written levels and the proofs of the trees' roots.

    ``above`` has (tree, proof), one for each tree.
    """
    proofs = above.select("tree", F.lit(0).cast("long").alias("place"), "proof")
    for number, nodes in reversed(list(enumerate(levels[:-1]))):
        def extend(lower: pd.DataFrame, upper: pd.DataFrame) -> pd.DataFrame:
            lower = lower.sort_values("place")
            known = [upper["proof"].iloc[0]]
            for digests in reversed(block_levels(list(lower["digest"]), lower["size"].iloc[0], step)[:-1]):
                known = [",".join(filter(None, (
                    "".join(digests[i - i % RUN:i]) + "*" + "".join(digests[i + 1:i - i % RUN + RUN]),
                    known[i // RUN]))) for i in range(len(digests))]
            return lower.assign(proof=known)

        nodes = nodes if number == 0 else nodes.select("tree", "place", "size", "digest")
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema) + ", proof string"
        proofs = (nodes.groupBy("tree", F.expr(f"place div {RUN ** step}"))
                  .cogroup(proofs.groupBy("tree", "place")).applyInPandas(extend, schema))
        if number:
            proofs = keep(proofs.select("tree", "place", "proof"), "proofs")
    return proofs if len(levels) > 1 else levels[0].join(above, "tree")


def folded(digest: Column, proof: Column) -> Column:
    """The root that a leaf's digest and its proof lead to."""
    items = F.filter(F.split(proof, ","), lambda item: item != "")
    return F.aggregate(items, digest, lambda below, item: F.sha2(
        F.replace(item, F.lit("*"), below).cast("binary"), 256))


def proof_digest(proof: Column) -> Column:
    """The sha256 of a proof's digests, from the leaf's level to the root."""
    return F.sha2(F.translate(proof, "*,", "").cast("binary"), 256)


def prove_documents(docs: DataFrame, step: int = STEP, **seen: Column) -> DataFrame:
    """Build the manifest of ``docs`` and return doc_id, leaf, subroot, root and proof of each row.

    Leaves follow each other by doc_id within their source, NULLs first; rows with one doc_id
    follow by digest, so the root depends on the rows alone and not on their order.  NULL is a
    source of its own.  Repeated rows are leaves of their own, columns other than `FIELDS`
    don't count, and without rows the result is empty.  Levels are written ``step`` apart.
    ``seen`` adds text columns computed from the rows of ``docs``.
    """
    extra = [value.cast("string").alias(name) for name, value in seen.items()]
    leaves = keep(docs.select("doc_id", F.col("source").cast("string").alias("source"),
                              leaf_digest().alias("digest"), *extra), "leaves")
    placed = keep(numbered(leaves, "source", "doc_id", "digest"), "placed")
    sources = numbered(placed.groupBy("source").agg(F.min("position").alias("first"), F.count(F.lit(1)).alias("size")),
                       "source").withColumnRenamed("position", "tree")
    sources = keep(sources.withColumnRenamed("source", "of"), "sources")
    nodes = keep(placed.join(broadcast_if_small(sources), F.col("source").eqNullSafe(F.col("of")))
                 .withColumn("place", F.col("position") - F.col("first"))
                 .drop("source", "of", "first", "position"), "nodes")

    levels = written_levels(nodes, step)
    subroots = levels[-1].select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"),
                                 F.lit(sources.count()).alias("size"), "digest")
    top = written_levels(subroots, step)
    root = top[-1].first()
    whole = with_proofs(top, top[-1].select("tree", F.lit("").alias("proof")), step)
    above = keep(whole.select(F.col("place").alias("tree"), F.col("digest").alias("subroot"), "proof"), "above")
    return (with_proofs(levels, above.select("tree", "proof"), step)
            .join(broadcast_if_small(above.select("tree", "subroot")), "tree")
            .select("doc_id", F.col("digest").alias("leaf"), "subroot",
                    F.lit(root and root["digest"]).alias("root"), "proof", *seen))
