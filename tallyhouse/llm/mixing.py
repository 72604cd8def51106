"""Sources mixed to target weights by Pareto order sampling.

Every document is due a number of copies.  The whole copies are certain; whether a
document gets one more is drawn by ranking documents by their random odds divided by
their odds of inclusion, and taking the lowest ranks until the source's target is met.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.storage import broadcast_if_small, keep

WORD = r"[^\x20\x09-\x0D]+"
SLOTS = 4096


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def share_out(rows: DataFrame, total: Column, within: list[str]) -> DataFrame:
    """Add ``share``: the total split by ``weight``, with nobody above their ``most``.

    Resharing the excess by weight until nobody is above ends at one level L with
    ``share = least(most, L * weight)``.  It is the highest of the levels found when the
    rows that reach their most first are filled first.
    """
    order = Window.partitionBy(*within).orderBy(F.col("most") / F.col("weight"))
    filled = F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    level = F.max("level").over(Window.partitionBy(*within))
    return (rows.withColumn("level", (total - F.coalesce(filled, F.lit(0.0))) / open_weight)
            .withColumn("share", F.least("most", level * F.col("weight"))).drop("level"))


def source_targets(groups: DataFrame, weights: tuple[float, ...], max_copies: int) -> DataFrame:
    """Each source's words and its target in words."""
    sources = groups.groupBy("source").agg(F.sum("words").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.array(*[F.lit(float(w)) for w in weights])[F.pmod(place, F.lit(len(weights)))]
    rows = sources.select("*", weight.alias("weight"),
                          (F.col("source_size") * max_copies).cast("double").alias("most"))
    total = F.sum("source_size").over(Window.partitionBy())
    return share_out(rows, total, []).select("source", "source_size", F.col("share").alias("target"))


def ranked(docs: DataFrame, due: DataFrame) -> DataFrame:
    """Add each document's whole copies, chance of one more, and Pareto rank from 0 to 1."""
    luck = (F.pmod("mark", F.lit(1 << 52)) + 0.5) / (1 << 52)
    chance = F.col("chance")
    odds = luck / (1 - luck) * (1 - chance) / F.nullif(chance, F.lit(0.0))
    rank = odds / (1 + odds)
    return (docs.join(broadcast_if_small(due.withColumnRenamed("source", "due_source")
                                         .withColumnRenamed("digits", "due_digits")),
                      F.col("source").eqNullSafe(F.col("due_source"))
                      & (F.col("digits") == F.col("due_digits")), "left")
            .withColumn("rank", rank).withColumn("slot", F.floor(rank * SLOTS)))


def draw_copies(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_copies: int = 3,
                seed: int = 17) -> DataFrame:
    """Decide how many copies of each document the mix takes.

    Sources in code point order, NULL last, weigh ``weights`` in turn and share the words
    of all documents; a target above ``max_copies`` times its source's words is cut there
    and the excess reshared.  Within a source the copies due grow with the number of
    binary digits of a document's word count, so fragments are repeated less than full
    texts.  Last, the one document whose size is nearest to what is still missing joins.

    Returns ``row`` (all columns of ``docs``), size, source_size, target and copies.
    Documents without words are kept once.  The draw depends only on the seed, doc_id and
    text, so reruns agree, and rows equal in both are drawn alike.
    """
    size = word_count(F.col("row.text"))
    docs = docs.select(F.struct("*").alias("row")).select(
        "row", F.col("row.source").cast("string").alias("source"), size.alias("size"),
        F.xxhash64(F.lit(seed), "row.doc_id", "row.text").alias("mark"),
    ).withColumn("digits", F.when(F.col("size") > 0, F.length(F.bin("size"))).otherwise(0))
    slim = keep(docs.drop("row"), "mix-sizes")

    groups = slim.groupBy("source", "digits").agg(F.sum("size").alias("words"))
    targets = keep(source_targets(groups, weights, max_copies), "mix-targets")
    of_source = F.col("source").eqNullSafe(F.col("target_source"))
    named = broadcast_if_small(targets.withColumnRenamed("source", "target_source"))
    rows = groups.join(named, of_source).where("words > 0").select(
        "source", "digits", "words", "target",
        (F.col("digits") * F.col("words")).cast("double").alias("weight"),
        (F.col("words") * max_copies).cast("double").alias("most"))
    copies = F.round(F.col("share") / F.col("words"), 9)
    due = keep(share_out(rows, F.col("target"), ["source"]).select(
        "source", "digits", F.floor(copies).alias("whole"), (copies - F.floor(copies)).alias("chance"),
        (F.col("target") - F.sum(F.floor(copies) * F.col("words")).over(
            Window.partitionBy("source"))).alias("wanted")), "mix-due")

    # The slot of ranks in which each source's sample is full, then the last document before that.
    drawn = ranked(slim, due).where("chance > 0")
    by_slot = Window.partitionBy("source").orderBy("slot")
    slots = (drawn.groupBy("source", "slot", "wanted").agg(F.sum("size").alias("words"))
             .withColumn("before", F.sum("words").over(by_slot) - F.col("words")))
    edges = keep(slots.where("before + words > wanted").groupBy("source").agg(
        F.min(F.struct("slot", "before")).alias("edge")), "mix-edges")
    edged = drawn.join(broadcast_if_small(edges.withColumnRenamed("source", "edge_source")),
                       F.col("source").eqNullSafe(F.col("edge_source")))
    in_order = Window.partitionBy("source").orderBy("rank", "mark")
    fitting = (edged.where("slot = edge.slot")
               .withColumn("taken", F.col("edge.before") + F.sum("size").over(in_order))
               .where("taken <= wanted").groupBy("source")
               .agg(F.max(F.struct("rank", "mark")).alias("last"), F.max("taken").alias("taken")))
    cuts = keep(edges.join(fitting, edges.source.eqNullSafe(fitting.source), "left").select(
        edges.source.alias("cut_source"), "edge", "last",
        F.coalesce("taken", "edge.before").alias("taken")), "mix-cuts")
    beyond = ~F.expr("slot < edge.slot OR coalesce(struct(rank, mark) <= last, false) AND slot = edge.slot")
    of_cut = F.col("source").eqNullSafe(F.col("cut_source"))
    missing = F.col("wanted") - F.col("taken")
    closing = (drawn.join(broadcast_if_small(cuts), of_cut).where(beyond)
               .withColumn("off", F.abs(F.col("size") - missing)).where(F.col("off") < missing)
               .groupBy("cut_source").agg(F.min(F.struct("off", "mark")).alias("closing")))
    closed = keep(cuts.join(closing.withColumnRenamed("cut_source", "closing_source"),
                            F.col("cut_source").eqNullSafe(F.col("closing_source")), "left")
                  .drop("closing_source"), "mix-closed")

    extra = F.expr("chance > 0") & (F.isnull("edge") | ~beyond
                                    | F.coalesce(F.col("mark") == F.col("closing.mark"), F.lit(False)))
    return (ranked(docs, due).join(broadcast_if_small(closed), of_cut, "left")
            .join(named, of_source, "left")
            .select("row", "size", "source_size", "target",
                    F.when(F.col("size") == 0, 1).otherwise(F.col("whole") + extra.cast("long"))
                    .cast("long").alias("copies")))


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: each document's row as often as `draw_copies` says."""
    return (draw_copies(docs, **options).where("copies > 0")
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*"))
