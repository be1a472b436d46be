"""Exact joining of texts whose sets of word n-grams overlap.

Texts are linked when the Jaccard similarity of their sets of five-word shingles is 0.8 or more.
Shingles have a global order, that of their fingerprints, which is cut into fragments.  Overlaps are counted
in every fragment by itself and then summed:

1. Each fragment counts how many of a text's shingles occur in another text as well.  A text whose sum
   is below the share that a link needs is linked with nothing; that settles most texts.
2. The others meet if they share one of their rarest shingles, as linked texts must.
3. For texts that meet, each fragment counts the overlap of every pair, and the sums decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viroscope.llm.arrays import Words, mixed, pieces, shingles
from viroscope.llm.linking import components, link_pools, pools, stars
from viroscope.llm.storage import read, stored

SHINGLE = 5                 # words
PERCENT = 80                # Jaccard similarity of linked texts, at least
FRAGMENT = 1 << 22          # shingles that one fragment holds when all texts are counted
PARTS = 3                   # bits: fragments in which pairs are counted, 2 ** PARTS
HELD = 1 << 21              # shingles that a task gathers before it deals them to fragments
ROOM = 1 << 19              # summed size of a block of texts; a text's size is its shingles + 512


def distinct_shingles(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Different shingles of each text, sorted by text and fingerprint, and the text of each."""
    keys, of = shingles(words, SHINGLE, lower=True)
    order = np.lexsort((keys, of))
    keys, of = keys[order], of[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (of[1:] != of[:-1])
    return keys[new], of[new]


def set_names(keys: np.ndarray, of: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Number of shingles of each of ``n`` texts and a fingerprint of the set."""
    counts = np.bincount(of, minlength=n)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(keys ^ np.uint64(0x2545F4914F6CDD1D)), dtype=np.uint64)])
    ends = np.cumsum(counts)
    return counts, mixed(sums[ends] - sums[ends - counts] + counts.astype(np.uint64)).view(np.int64)


def name_sets(texts: DataFrame) -> DataFrame:
    """Replace ``text`` by ``n_shingles`` and ``node``, which equal sets have in common."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, words in pieces(batch.column(batch.num_columns - 1)):
                counts, nodes = set_names(*distinct_shingles(words), end - start)
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(start, end - start).columns[:-1], pa.array(counts, pa.int64()), pa.array(nodes)],
                    schema=pa.schema([*list(batch.schema)[:-1], ("n_shingles", pa.int64()), ("node", pa.int64())]))

    texts = texts.select(*[c for c in texts.columns if c != "text"], "text")
    return texts.mapInArrow(run, texts.drop("text").withColumns(
        {"n_shingles": F.lit(0).cast("long"), "node": F.lit(0).cast("long")}).schema)


def shared_shingles(texts: DataFrame, fragments: int) -> DataFrame:
    """How many shingles of each set may occur in another set too: (node, shared).

    A fragment compares 32 bits of each fingerprint, so a shingle can count as shared by
    chance; none that is shared is missed.
    """
    def deal(nodes: np.ndarray, counts: np.ndarray, keys: np.ndarray) -> Iterator[pa.RecordBatch]:
        of = np.repeat(np.arange(len(nodes)), counts)
        first = np.zeros(len(nodes), bool)
        first[np.unique(nodes, return_index=True)[1]] = True     # copies say nothing new
        keys, of = keys[first[of]], of[first[of]]
        fragment = ((keys >> np.uint64(32)) * np.uint64(fragments)) >> np.uint64(32)
        order = np.argsort(fragment, kind="stable")
        keys, of = keys[order].astype(np.uint32), of[order]
        names, starts = np.unique(fragment[order], return_index=True)
        rows = []
        for begin, end in zip(starts, [*starts[1:], len(keys)]):
            text, count = np.unique(of[begin:end], return_counts=True)
            rows.append((nodes[text].tobytes(), count.astype(np.uint32).tobytes(), keys[begin:end].tobytes()))
        yield pa.RecordBatch.from_arrays(
            [pa.array(names.astype(np.int64)), *(pa.array(c, pa.binary()) for c in zip(*rows))],
            ["fragment", "nodes", "counts", "keys"])

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for start, end, words in pieces(batch.column(0)):
                keys, of = distinct_shingles(words)
                if len(keys):
                    counts, nodes = set_names(keys, of, end - start)
                    held.append((nodes, counts, keys))
                    size += len(keys)
                if size > HELD:
                    yield from deal(*map(np.concatenate, zip(*held)))
                    held, size = [], 0
        if held:
            yield from deal(*map(np.concatenate, zip(*held)))

    def settle(rows: list[tuple[bytes, bytes, bytes]]) -> pa.RecordBatch:
        nodes, counts, keys = (np.frombuffer(b"".join(c), t) for c, t in zip(zip(*rows), (np.int64, np.uint32, np.uint32)))
        order = np.argsort(keys, kind="stable")
        keys, nodes = keys[order], np.repeat(nodes, counts)[order]
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        several = np.minimum.reduceat(nodes, starts) != np.maximum.reduceat(nodes, starts)
        shared = np.repeat(several, np.diff([*starts, len(keys)]))
        keys, nodes = keys[shared], nodes[shared]
        order = np.lexsort((keys, nodes))
        keys, nodes = keys[order], nodes[order]
        new = np.ones(len(keys), bool)
        new[1:] = (keys[1:] != keys[:-1]) | (nodes[1:] != nodes[:-1])
        nodes, counts = np.unique(nodes[new], return_counts=True)
        owner = nodes.view(np.uint64) % np.uint64(fragments)
        order = np.argsort(owner, kind="stable")
        owners, starts = np.unique(owner[order], return_index=True)
        cut = [order[a:b] for a, b in zip(starts, [*starts[1:], len(order)])]
        return pa.RecordBatch.from_arrays(
            [pa.array(owners.astype(np.int64)), pa.array([nodes[c].tobytes() for c in cut], pa.binary()),
             pa.array([counts[c].astype(np.uint32).tobytes() for c in cut], pa.binary())], ["owner", "nodes", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, now = [], None
        for batch in batches:
            for fragment, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if fragment != now and held:
                    yield settle(held)
                    held = []
                now = fragment
                held.append(row)
        if held:
            yield settle(held)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for parts in batch.column(0).to_pylist():
                nodes, counts = (np.frombuffer(b"".join(part[name] for part in parts), kind)
                                 for name, kind in (("nodes", np.int64), ("counts", np.uint32)))
                names, at = np.unique(nodes, return_inverse=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names), pa.array(np.bincount(at, counts, len(names)).astype(np.int64))], ["node", "shared"])

    # counts of many texts travel together: a text has some in every fragment
    return (texts.select("text").mapInArrow(spread, "fragment long, nodes binary, counts binary, keys binary")
            .repartition(fragments, "fragment").sortWithinPartitions("fragment")
            .mapInArrow(count, "owner long, nodes binary, counts binary")
            .groupBy("owner").agg(F.collect_list(F.struct("nodes", "counts")).alias("parts")).select("parts")
            .mapInArrow(add, "node long, shared long"))


def shingle_sets(texts: DataFrame) -> DataFrame:
    """The different sets of shingles of some texts: (node, n, shingles)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            for start, end, words in pieces(batch.column(0)):
                keys, of = distinct_shingles(words)
                counts, nodes = set_names(keys, of, end - start)
                new = np.array([not (node in seen or seen.add(node)) for node in nodes.tolist()], bool)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(nodes[new]), pa.array(counts[new], pa.int64()), pa.ListArray.from_arrays(
                        pa.array(np.concatenate([[0], np.cumsum(counts[new])]), pa.int32()),
                        pa.array(keys[new[of]].view(np.int64)))], ["node", "n", "shingles"])

    return texts.select("text").mapInArrow(run, "node long, n long, shingles array<long>").dropDuplicates(["node"])


def compare_sets(items: DataFrame) -> DataFrame:
    """Links among the items of every meeting, from overlaps counted by fragment and summed by pair."""
    def overlap(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for texts in batch.column(1):
                texts = texts.values
                counts = texts.field("part").value_lengths().to_numpy()
                keys = texts.field("part").flatten().to_numpy()
                left, right = (texts.field(side).to_numpy(zero_copy_only=False) for side in ("left", "right"))
                _, column, uses = np.unique(keys, return_inverse=True, return_counts=True)
                of = np.repeat(np.arange(len(texts)), counts)
                common = uses[column] > 1
                names, column = np.unique(column[common], return_inverse=True)
                of = of[common]
                total = np.zeros((left.sum(), right.sum()), np.float32)
                for begin in range(0, len(names), 2048):
                    here = (column >= begin) & (column < begin + 2048)
                    has = np.zeros((len(texts), 2048), np.float32)
                    has[of[here], column[here] - begin] = 1
                    total += has[left] @ has[right].T
                kind = np.uint8 if total.max(initial=0) < 256 else np.uint32
                nodes = texts.field("node").to_numpy()
                rows.append((nodes[left].tobytes(), nodes[right].tobytes(), total.astype(kind).tobytes()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.binary()) for c in zip(*rows))], ["meeting", "lefts", "rights", "overlaps"])

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = [(np.empty(0, np.int64),) * 2]
            for sizes, parts in zip(batch.column(1), batch.column(2)):
                sizes, parts = sizes.values, parts.values.to_pylist()
                nodes, n = sizes.field("node").to_numpy(), sizes.field("n").to_numpy()
                left, right = (np.flatnonzero(sizes.field(s).to_numpy(zero_copy_only=False)) for s in ("left", "right"))
                left, right = left[np.argsort(nodes[left])], right[np.argsort(nodes[right])]
                total = np.zeros((len(left), len(right)), np.int64)
                for part in parts:
                    rows, columns = (np.searchsorted(nodes[side], np.frombuffer(part[name], np.int64))
                                     for side, name in ((left, "lefts"), (right, "rights")))
                    if len(rows) and len(columns):
                        kind = np.uint8 if len(part["overlaps"]) == len(rows) * len(columns) else np.uint32
                        total[np.ix_(rows, columns)] += np.frombuffer(part["overlaps"], kind).reshape(len(rows), -1)
                union = n[left][:, None] + n[right][None] - total
                linked = (100 * total >= PERCENT * union) & (nodes[left][:, None] != nodes[right][None])
                links.append(stars(linked, nodes[left], nodes[right]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*links)], ["a", "b"])

    parts = (items.select("meeting", "node", "left", "right", F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(2 ** PARTS - 1)), lambda k: F.struct(k.alias("fragment"), F.filter(
            "shingles", lambda x: F.shiftrightunsigned(x, 64 - PARTS) == k).alias("part")))).alias("cut"))
        .filter(F.size("cut.part") > 0).groupBy("meeting", "cut.fragment").agg(
            F.collect_list(F.struct("node", "left", "right", "cut.part")).alias("texts"))
        .select("meeting", "texts").mapInArrow(overlap, "meeting string, lefts binary, rights binary, overlaps binary")
        .groupBy("meeting").agg(F.collect_list(F.struct("lefts", "rights", "overlaps")).alias("parts")))
    sizes = items.groupBy("meeting").agg(F.collect_list(F.struct("node", "n", "left", "right")).alias("sizes"))
    return sizes.join(parts, "meeting").select("meeting", "sizes", "parts").mapInArrow(decide, "a long, b long")


def join_similar(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Classes of texts that are linked, directly or through others: one row per row of ``docs``.

    Returns ``key``, ``n_shingles`` and ``component_id``, the smallest key of the class.  Words are separated by
    ASCII white space; A to Z count as a to z.  A text of fewer than five words is one shingle as a whole.  Empty and null
    texts have none and are linked with nothing.  Equal texts and repeated rows are linked; a null key counts as the largest.
    Other columns of ``docs`` play no part, whatever their names, and a text's length only adds to the work.  An empty
    table gives an empty one.  Sets are known by 64-bit fingerprints.
    """
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    texts = docs.select("key", F.xxhash64("text").alias("content"), "text")
    rows = stored(name_sets(texts), "named-sets")
    sets = rows.filter("n_shingles > 0").groupBy("node", "n_shingles").agg(F.min("key").alias("first"), F.min("content").alias("content"))
    total = rows.agg(F.sum("n_shingles")).first()[0] or 0
    shared = shared_shingles(texts, total // FRAGMENT + 1)
    able = stored(sets.join(shared, "node").filter(F.col("shared") * 100 >= F.col("n_shingles") * PERCENT).select("content"),
                  "texts-in-common")
    found = stored(shingle_sets(texts.join(able, "content", "left_semi")), "shingle-sets")

    single = found.select("node", "n", F.explode("shingles").alias("shingle"))
    common = single.groupBy("shingle").agg(F.count("*").alias("texts")).filter("texts > 1")
    least = F.ceil(F.col("n") * PERCENT / 100)
    items = stored(single.join(common, "shingle").groupBy("node", "n").agg(
        F.sort_array(F.collect_list(F.struct("texts", "shingle")))["shingle"].alias("shingles"))
        .filter(F.size("shingles") >= least), "rare-first")
    rarest = items.select("node", F.explode(F.slice("shingles", 1, (F.size("shingles") - least + 1).cast("int"))).alias("bucket"))
    met = items.join(pools(rarest), "node").withColumn("size", F.size("shingles") + 512)
    labels = components(link_pools(met, compare_sets, ROOM))

    placed = stored(sets.join(labels, "node", "left").select("node", "first", F.coalesce("class", "node").alias("class")), "placed-sets")
    smallest = placed.groupBy("class").agg(F.min("first").alias("component_id"))
    ids = placed.join(smallest, "class").select("node", "component_id")
    linked = rows.filter("n_shingles > 0").join(ids, "node").select("key", "n_shingles", "component_id")
    alone = rows.filter("n_shingles = 0").select("key", "n_shingles", F.col("key").alias("component_id"))
    return linked.union(alone).withColumnRenamed("key", key)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of linked texts among all ``documents``."""
    return join_similar(read(spark, folder, "documents"))
