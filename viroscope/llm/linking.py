"""Finding groups of linked items among candidates, without listing all their pairs.

Items that share a bucket may be linked.  Buckets that have items in common form a pool,
and an item's links lie within its pool.  Most pools are small and are settled in one
comparison.  A large pool is cut into blocks that fit a task: items meet within their block,
then the best linked item of each block meets those of the others.  A group of near copies is one class by then,
so only the few items outside the largest class still have to meet the rest of the pool.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viroscope.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every linked node: (node, class).

    Nodes take the smallest class among their neighbours, then that class's own class,
    until nothing changes; the second step halves the way that is left.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = stored(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("class"))
                    .withColumnRenamed("a", "node"), "classes")
    while True:
        near = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("class").alias("near"))
        moved = labels.join(near, labels["node"] == near["a"]).select(
            "node", F.col("class").alias("old"), F.least("class", "near").alias("class"))
        up = moved.select(F.col("node").alias("class"), F.col("class").alias("upper"))
        moved = stored(moved.join(up, "class", "left").select(
            "node", "old", F.least("class", "upper").alias("class")), "classes")
        labels = moved.select("node", "class")
        if moved.filter("class != old").isEmpty():
            return labels


def pools(members: DataFrame) -> DataFrame:
    """Nodes that hang together through shared buckets: (node, pool), without nodes that are alone.

    ``members`` has a row (node, bucket) for every bucket of every node.
    """
    heads = members.groupBy("bucket").agg(F.min("node").alias("head"), F.max("node").alias("last")).filter("head < last")
    # a node is linked with the smallest head of its buckets alone, and that one with the other heads: many nodes
    # have the same heads, so few links are left
    own = members.join(heads, "bucket").groupBy("node").agg(F.array_sort(F.collect_set("head")).alias("heads"))
    links = own.select(F.col("heads")[0].alias("a"), F.explode(F.array_union("heads", F.array("node"))).alias("b"))
    return components(links.filter("a != b").distinct()).withColumnRenamed("class", "pool")


def stars(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links (a, b) that hold together what ``linked``, a matrix of left by right nodes, holds together.

    The best linked node of every class is linked with each of the others.
    """
    nodes, at = np.unique(np.concatenate([left, right]), return_inverse=True)
    rows, columns = at[:len(left)], at[len(left):]
    degree = (np.bincount(rows, linked.sum(axis=1), len(nodes)) + np.bincount(columns, linked.sum(axis=0), len(nodes)))
    ranked = np.lexsort((nodes, -degree))
    label = np.empty(len(nodes), np.int64)
    label[ranked] = np.arange(len(nodes))
    while True:
        before = label.copy()
        np.minimum.at(label, columns, np.where(linked, label[rows][:, None], len(nodes)).min(axis=0, initial=len(nodes)))
        np.minimum.at(label, rows, np.where(linked, label[columns][None], len(nodes)).min(axis=1, initial=len(nodes)))
        if (label == before).all():
            break
    centre = nodes[ranked[label]]
    return centre[centre != nodes], nodes[centre != nodes]


def link_pools(items: DataFrame, compare: Callable[[DataFrame], DataFrame], room: int) -> DataFrame:
    """Links (a, b) that join all linked items of every pool into one class.

    ``items`` has node, pool and size, and what ``compare`` needs.  ``compare`` takes items with
    the columns ``meeting``, ``left`` and ``right``; it compares the left with the right ones of each
    meeting and returns links, best linked node first.  ``room`` is the summed size of a block.
    """
    sizes = items.groupBy("pool").agg(F.ceil(F.sum("size") / room).alias("blocks"), F.count("*").alias("n"))
    placed = stored(items.join(sizes.filter("n > 1").drop("n"), "pool")
                    .withColumn("block", F.pmod(F.xxhash64("node"), "blocks")), "blocks")
    both = {"left": F.lit(True), "right": F.lit(True)}
    links = stored(compare(placed.withColumns({"meeting": F.concat_ws(" ", "pool", "block"), **both})), "block-links")
    large = placed.filter("blocks > 1")
    if large.isEmpty():
        return links
    best = links.groupBy(F.col("a").alias("node")).agg(F.count("*").alias("degree"))
    heads = large.select("pool", "block", "node").join(best, "node").groupBy("pool", "block").agg(
        F.max_by("node", F.struct("degree", "node")).alias("node"))
    links = links.union(stored(compare(large.join(heads.select("node"), "node", "left_semi").withColumns(
        {"meeting": F.col("pool").cast("string"), **both})), "head-links"))
    now = large.join(components(links), "node", "left").withColumn("class", F.coalesce("class", "node"))
    main = now.groupBy("pool", "class").agg(F.count("*").alias("n")).groupBy("pool").agg(
        F.max_by("class", F.struct("n", "class")).alias("main"), F.count("*").alias("classes"))
    now = stored(now.join(main.filter("classes > 1").drop("classes"), "pool"), "open-pools")
    outside = now.filter("class != main")
    rest = outside.groupBy("pool").agg(F.ceil(F.sum("size") / room).alias("outer"))

    def meet(rows: DataFrame, own: F.Column, other: str, left: bool) -> DataFrame:
        partners = F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1))
        pair = ("own", "other") if left else ("other", "own")
        return rows.join(rest, "pool").withColumn("own", own).withColumn("other", partners).withColumns({
            "meeting": F.concat_ws(" ", "pool", *pair), "left": F.lit(left), "right": F.lit(not left)})

    hashed = F.xxhash64("node", F.lit(1))
    return links.union(stored(compare(meet(outside, F.pmod(hashed, "outer"), "blocks", True).unionByName(
        meet(now, F.col("block"), "outer", False))), "outer-links"))
