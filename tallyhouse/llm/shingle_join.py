"""Near-duplicate documents: an exact Jaccard join on word shingles.

Shingles are hashed into groups, and a document is the point of its group counts.  Two
documents share at most the sum of the smaller of their counts, so a tree of boxes over
the points rules out most pairs, and the rest are verified on their texts.

What meets in a tree is decided by rare shingles: two documents similar enough have one
in common among the first few of each, in an order that puts the corpus's common shingles
last.  So no pair is missed, and no tree spans the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.components import components
from tallyhouse.llm.shingles import Shingler
from tallyhouse.llm.storage import broadcast_if_small, keep

GROUPS = 256  # the top 8 bits of a hash
BRANCHES = 16
COMMON_SHINGLES = 65_536
COUNTED_AT_ONCE = 1 << 20
MEET_AT_ONCE = 2048
LARGER_KEYS = 8
LEADS = 8
LEAD_ROUNDS = 2


def common_shingles(docs: DataFrame, width: int) -> np.ndarray:
    """The most frequent shingles of all texts, rarest first; at most `COMMON_SHINGLES`.

    Texts are counted in runs of about a million shingles, and what a run holds once or
    twice is left out.  The list only orders shingles, so it cannot change a result.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler, held, size = Shingler(width), [], 0

        def counted() -> pd.DataFrame:
            found = np.concatenate(held or [np.zeros(0, "u8")])
            slots = (found >> np.uint64(42)).astype("i8")
            found = found[np.bincount(slots, minlength=1)[slots] > 2]  # leaves few to sort
            values, counts = np.unique(found, return_counts=True)
            return pd.DataFrame({"shingle": values[counts > 2].view("i8"), "count": counts[counts > 2]})

        for batch in batches:
            for text in batch["text"]:
                held.append(shingler.all_hashes(text))
                size += len(held[-1])
                if size >= COUNTED_AT_ONCE:
                    yield counted()
                    held, size = [], 0
        yield counted()

    rows = (docs.select("text").mapInPandas(count, "shingle long, count long").groupBy("shingle")
            .agg(F.sum("count").alias("count")).orderBy(F.desc("count"), "shingle")
            .limit(COMMON_SHINGLES).toPandas())
    return rows["shingle"].to_numpy("i8").view("u8")[::-1]


def signatures(docs: DataFrame, width: int, percent: int, common: np.ndarray) -> DataFrame:
    """Per document: the digest of its shingle set, its size, group counts and rare shingles."""
    by_value = np.argsort(common)
    spread = docs.sparkSession.sparkContext.broadcast((common[by_value], by_value))

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler, (values, places) = Shingler(width), spread.value
        for batch in batches:
            rows = []
            for text in batch["text"]:
                found = shingler.hashes(text)
                size = len(found)
                at = np.minimum(np.searchsorted(values, found), max(len(values) - 1, 0))
                often = values[at] == found if len(values) else np.zeros(size, bool)
                ordered = np.concatenate([found[~often], found[often][np.argsort(places[at[often]])]]) \
                    if often.any() else found
                first = size - (percent * size + 99) // 100 + 1 if size else 0
                rows.append((size, xxhash.xxh3_128_digest(found.tobytes()),
                             np.bincount((found >> np.uint64(56)).astype("i8"), minlength=GROUPS),
                             ordered[:first].view("i8")))
            sizes, digests, counts, keys = zip(*rows) if rows else ([], [], [], [])
            yield batch[["doc_id", "no_id", "text_key"]].assign(
                size=sizes, digest=digests, counts=counts, keys=keys)

    return docs.mapInPandas(sign, "doc_id long, no_id boolean, text_key long, size long, "
                                  "digest binary, counts array<int>, keys array<long>")


def alike_in_size(size: str, other: str, percent: int) -> Column:
    """Whether sets of these sizes can be similar enough at all."""
    return F.least(size, other) * 100 >= F.greatest(size, other) * percent


def within_bound(pairs: DataFrame, points: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sizes and group counts leave room for enough common shingles.

    Sizes rule out most pairs before any counts, which are wide, have to move.
    """
    sizes = points.select("node", "size")
    near = keep(pairs.join(sizes.toDF("a", "size"), "a").join(sizes.toDF("b", "b_size"), "b")
                .where(alike_in_size("size", "b_size", percent)).select("a", "b"), "near-sizes")
    near = broadcast_if_small(near)
    overlap = F.expr("aggregate(zip_with(counts, b_counts, (x, y) -> least(x, y)), 0L, (s, x) -> s + x)")
    return (points.toDF("a", "size", "counts").join(near, "a")
            .join(points.toDF("b", "b_size", "b_counts").join(near, "b"), ["a", "b"])
            .where(overlap * (100 + percent) >= (F.col("size") + F.col("b_size")) * percent)
            .select("a", "b"))


def tree_pairs(counts: np.ndarray, sizes: np.ndarray, roots: np.ndarray, sides: np.ndarray,
               percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row pairs of different roots that the count bound leaves, by a join of the tree with itself.

    A node keeps the upper corner of its box, its sizes' range, and its root if its rows
    share one.  ``sides`` is 0 and 1 if only rows of different sides are to meet.
    """
    order = np.lexsort((sizes, roots, sides))
    levels = [(counts[order], sizes[order], sizes[order], roots[order], roots[order],
               sides[order], sides[order])]
    while len(levels[-1][1]) > 1:
        starts = np.arange(0, len(levels[-1][1]), BRANCHES)
        merges = (np.maximum, np.minimum, np.maximum) + (np.minimum, np.maximum) * 2
        levels.append(tuple(m.reduceat(x, starts, axis=0) for m, x in zip(merges, levels[-1])))
    cross = sides.any() and not sides.all()
    todo = [(len(levels) - 1, np.zeros(1, int), np.zeros(1, int))]
    while todo:
        depth, a, b = todo.pop()
        if len(a) > 16384:
            todo += [(depth, a[16384:], b[16384:]), (depth, a[:16384], b[:16384])]
            continue
        upper, least, most, low, high, side, other = levels[depth]
        keep_ = (np.minimum(upper[a], upper[b]).sum(axis=1) * (100 + percent)
                 >= (least[a] + least[b]) * percent)
        keep_ &= (most[a] * 100 >= least[b] * percent) & (most[b] * 100 >= least[a] * percent)
        keep_ &= ~((low[a] == high[b]) & (high[a] == low[b]))
        if cross:
            keep_ &= (side[a] == 0) & (other[b] == 1)
        a, b = a[keep_], b[keep_]
        if depth == 0:
            if len(a):
                yield order[a], order[b]
            continue
        below, branch = len(levels[depth - 1][1]), np.arange(BRANCHES)
        a = (a[:, None] * BRANCHES + branch)[:, :, None].repeat(BRANCHES, axis=2).ravel()
        b = (b[:, None] * BRANCHES + branch)[:, None, :].repeat(BRANCHES, axis=1).ravel()
        inside = (a < below) & (b < below) & ((a <= b) if depth > 1 else (a < b))
        if inside.any():
            todo.append((depth - 1, a[inside], b[inside]))


def with_larger_keys(members: DataFrame) -> DataFrame:
    """Add ``larger``: which of the node's `LARGER_KEYS` keys of most ``nodes`` come before the row's own key."""
    order = Window.partitionBy("node").orderBy(F.desc("nodes"), "key")
    first = F.when(F.col("place") <= LARGER_KEYS, F.col("key"))
    return members.withColumn("place", F.row_number().over(order)).withColumn(
        "larger", F.collect_list(first).over(order.rowsBetween(Window.unboundedPreceding, -1))).drop("place")


def share_any(lists: pd.Series) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A test of row pairs for a common number in their ``lists`` of at most `LARGER_KEYS`."""
    known = np.arange(LARGER_KEYS) < lists.map(len).to_numpy()[:, None]
    table = np.zeros(known.shape, "i8")
    table[known] = np.concatenate(lists.to_list())

    def test(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        equal = table[a][:, :, None] == table[b][:, None, :]
        return (equal & known[a][:, :, None] & known[b][:, None, :]).any(axis=(1, 2))

    return test


def meeting_pairs(members: DataFrame, points: DataFrame, percent: int) -> DataFrame:
    """Candidate pairs (a, b) of different roots among the nodes that share a key.

    A key's nodes are dealt into chunks of about `MEET_AT_ONCE`, and every two chunks
    meet in a tree of their own, so no key has to fit one task.  Long texts can share hundreds
    of keys.  A pair is left to the largest of them, so a tree passes over pairs
    known to share a larger key; few pairs come out of more than one tree.
    """
    sizes = members.groupBy("key").agg(F.count("*").alias("nodes"),
                                       F.min("root").alias("least"), F.max("root").alias("most"))
    mixed = keep(sizes.where("least < most").select(
        "key", "nodes", F.ceil(F.col("nodes") / MEET_AT_ONCE).alias("chunks")), "mixed-keys")
    chunk = F.pmod(F.xxhash64("node"), F.col("chunks"))
    dealt = with_larger_keys(members.join(broadcast_if_small(mixed), "key")).join(points, "node")
    dealt = dealt.withColumn("chunk", chunk)
    dealt = dealt.withColumn("other", F.explode(F.expr("sequence(0L, chunks - 1)"))).select(
        F.xxhash64("key", F.least("chunk", "other"), F.greatest("chunk", "other")).alias("tree"),
        (F.col("chunk") > F.col("other")).cast("int").alias("side"), "node", "size", "root", "counts", "larger")

    def pairs_of(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        trees, nodes = rows["tree"].to_numpy(), rows["node"].to_numpy()
        counts, sizes = np.stack(rows["counts"]), rows["size"].to_numpy()
        roots, sides = rows["root"].to_numpy(), rows["side"].to_numpy()
        met_before = share_any(rows["larger"])
        edges = np.flatnonzero(np.diff(trees)) + 1
        for start, end in zip([0, *edges], [*edges, len(trees)]):
            own = slice(start, end)
            if (roots[own] != roots[start]).any():
                for a, b in tree_pairs(counts[own], sizes[own], roots[own], sides[own], percent):
                    new = ~met_before(a + start, b + start)
                    a, b = nodes[own][a[new]], nodes[own][b[new]]
                    yield pd.DataFrame({"a": np.minimum(a, b), "b": np.maximum(a, b)})

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:  # sorted by tree; the last tree of a batch may go on in the next
            batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            if batch.empty:
                continue
            last = batch["tree"] == batch["tree"].iloc[-1]
            rest = batch[last]
            if not last.all():
                yield from pairs_of(batch[~last])
        if rest is not None:
            yield from pairs_of(rest)

    return (dealt.repartition("tree").sortWithinPartitions("tree")
            .mapInPandas(search, "a long, b long"))


def with_roots(rows: DataFrame, roots: DataFrame) -> DataFrame:
    """Add each node's ``root``, itself if nothing links it yet."""
    return rows.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))


def lead_pairs(members: DataFrame, percent: int) -> DataFrame:
    """For nodes outside the largest component of a key, pairs with a few of its nodes.

    Every key proposes one node, picked by hash, to nodes of about its size; a node's `LEADS`
    most proposed ones are kept.  This only joins early what belongs together; trees search
    all the rest.
    """
    place = F.xxhash64("node", "key")
    parts = members.groupBy("key", "root").agg(
        F.count("*").alias("nodes"), F.min_by("node", place).alias("lead"), F.min_by("size", place).alias("lead_size"))
    largest = keep(parts.groupBy("key").agg(
        F.max(F.struct("nodes", "root", "lead", "lead_size")).alias("top")), "leads")
    proposed = (members.join(broadcast_if_small(largest), "key").where("root != top.root")
                .where(alike_in_size("size", "top.lead_size", percent))
                .groupBy("node", "top.lead").agg(F.sum("keys").alias("keys")))
    order = Window.partitionBy("node").orderBy(F.desc("keys"), "lead")
    return (proposed.withColumn("place", F.row_number().over(order)).where(F.col("place") <= LEADS)
            .select(F.least("node", "lead").alias("a"), F.greatest("node", "lead").alias("b")).distinct())


def distinct_meetings(crowded: DataFrame) -> DataFrame:
    """``crowded`` (key, node, size) with one key for each set of nodes, and ``keys``, how many had it.

    All shingles of a passage are shared by the same documents, which need to meet only once.
    """
    sets = crowded.groupBy("key").agg(F.count("*").alias("nodes"), F.min("node").alias("least"),
                                      F.bit_xor(F.xxhash64("node")).alias("members"))
    kept = keep(sets.groupBy("nodes", "least", "members").agg(
        F.min("key").alias("key"), F.count("*").alias("keys")).select("key", "keys"), "meetings")
    return crowded.join(broadcast_if_small(kept), "key")


def verified(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose shingle sets, taken from the texts, are similar enough."""
    wanted = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    wanted = keep(nodes.join(wanted, "node", "left_semi").select("node", "text_key"), "wanted")
    texts = keep(docs.select("text_key", "text").join(broadcast_if_small(wanted), "text_key")
                 .groupBy("node").agg(F.first("text").alias("text")), "texts")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler, last, of_last = Shingler(width), None, None
        for batch in batches:
            similar = []
            for a, left, right in zip(batch["a"], batch["left"], batch["right"]):
                if a != last:
                    last, of_last = a, shingler.hashes(left)
                found = shingler.hashes(right)
                both = len(np.intersect1d(of_last, found, assume_unique=True))
                similar.append(100 * both >= percent * (len(of_last) + len(found) - both))
            yield batch.loc[similar, ["a", "b"]]

    return (pairs.join(texts.select(F.col("node").alias("b"), F.col("text").alias("right")), "b")
            .join(texts.select(F.col("node").alias("a"), F.col("text").alias("left")), "a")
            .mapInPandas(compare, "a long, b long"))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Link documents whose sets of ``width``-word shingles have a Jaccard index of ``percent``.

    Returns doc_id, n_shingles and component_id, the smallest doc_id reachable by links,
    for every row of ``docs``; ``text_key`` is the xxhash64 of the row's text.  Texts that
    are NULL or have no words link with nothing and are their own component.  Rows with
    equal sets are one node of the graph, so copies are never paired with each other.  A
    component without any doc_id has a NULL one.
    """
    return duplicate_groups(docs, width, percent).drop("root")


def duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """`near_duplicates` with ``root``, a number of each component's own; NULL without words.

    Where doc_ids repeat, components of different texts can have one component_id.
    """
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("doc_id"),
                       F.isnull("doc_id").alias("no_id"), F.xxhash64("text").alias("text_key"), "text")
    signed = keep(signatures(docs, width, percent, common_shingles(docs, width)), "signatures")
    own_id = F.expr("if(no_id, NULL, doc_id)")
    nodes = keep(signed.where("size > 0").groupBy("digest").agg(
        F.min(own_id).alias("low_id"), *[F.first(c).alias(c) for c in ("text_key", "size", "counts", "keys")])
        .withColumn("node", F.monotonically_increasing_id()), "nodes")

    # Each node is first compared with the one that leads most of its keys (a key's lowest
    # node), which joins large groups of near copies.
    keyed = nodes.select("node", "size", F.explode("keys").alias("key"))
    shared = keep(keyed.groupBy("key").agg(F.min("node").alias("a"), F.max("node").alias("b"),
                                           F.count("*").alias("nodes")).where("a < b"), "shared-keys")
    crowded = keep(keyed.join(broadcast_if_small(shared.where("nodes > 2").select("key")), "key"), "crowded-keys")
    crowded = keep(distinct_meetings(crowded), "crowds")
    couples = keep(shared.where("nodes = 2").groupBy("a", "b").agg(F.count("*").alias("keys")), "couples")
    lowest = crowded.groupBy("key").agg(F.min("node").alias("a"))
    led = (crowded.join(lowest, "key").where("a < node").groupBy("a", F.col("node").alias("b"))
           .agg(F.sum("keys").alias("keys")))
    first = (couples.unionByName(led).groupBy("b").agg(F.max(F.struct("keys", "a")).alias("lead"))
             .select("lead.a", "b"))
    points = nodes.select("node", "size", "counts")
    tried = keep(first, "first-pairs")
    links = keep(verified(keep(within_bound(tried, points, percent), "first-near"), nodes, docs, width, percent),
                 "first-links")

    # Then those left outside a key's largest component are compared with a few of its nodes.
    for _ in range(LEAD_ROUNDS):
        members = with_roots(crowded, components(links))
        more = keep(lead_pairs(members, percent).join(tried, ["a", "b"], "left_anti"), "lead-pairs")
        tried = tried.union(more)
        near = keep(within_bound(more, points, percent), "lead-near")
        links = keep(links.union(verified(near, nodes, docs, width, percent)), "lead-links")

    # What shares a key but is still apart: couples by themselves, larger groups in trees.
    roots = components(links)
    members = with_roots(crowded.select("key", "node"), roots)
    apart = (couples.join(roots.toDF("a", "a_root"), "a", "left").join(roots.toDF("b", "b_root"), "b", "left")
             .where(F.coalesce("a_root", "a") != F.coalesce("b_root", "b")).select("a", "b")
             .join(tried, ["a", "b"], "left_anti"))
    # Written first: a pair that met in several trees then counts once in what follows.
    met = keep(meeting_pairs(members, points, percent).distinct(), "met-pairs").join(tried, ["a", "b"], "left_anti")
    rest = keep(within_bound(apart, points, percent).union(met).distinct(), "other-pairs")
    links = links.union(verified(rest, nodes, docs, width, percent))
    roots = keep(nodes.select("node", "digest", "low_id").join(components(links), "node", "left")
                 .withColumn("root", F.coalesce("root", "node")), "joined")
    lowest = roots.groupBy("root").agg(F.min("low_id").alias("component_id"))
    of_digest = keep(roots.join(lowest, "root").select("digest", "component_id", "root"), "components")
    return signed.drop("counts", "keys").join(of_digest, "digest", "left").select(
        own_id.alias("doc_id"), F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("component_id")).otherwise(own_id).alias("component_id"),
        "text_key", "root")
