"""Near-duplicate texts by ProbMinHash.

A text is a set of five-word shingles, each with a weight that grows slowly with its repetitions.  Texts are
compared by probability Jaccard similarity, which depends on the shares of the weights only; without repetitions it is
the Jaccard similarity of the sets.  Each shingle sends arrivals of a Poisson process, whose rate is its weight, to
random components of the text's signature; a component keeps the shingle that arrives first, and a text is done
when no later arrival can win.  Two texts agree in a component with the probability of their similarity.

Texts that agree in a whole band of components are compared exactly, by the same similarity; see
:mod:`viroscope.llm.linking` for how large groups are settled without comparing all their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viroscope.llm.arrays import Words, mixed, pieces, shingles
from viroscope.llm.linking import components, link_pools, pools, stars
from viroscope.llm.storage import SPACE, read, stored

SHINGLE = 5                 # words
SIMILAR = 0.8               # probability Jaccard similarity, at least
BANDS, ROWS = 24, 6         # a pair at 0.8 shares no band with a chance of 0.0007
SIZE = BANDS * ROWS
ROOM = 1 << 19              # summed size of a block of texts; a text's size is its shingles + 512


def signatures(keys: np.ndarray, weights: np.ndarray, of: np.ndarray, n: int, size: int = SIZE) -> np.ndarray:
    """ProbMinHash of ``n`` weighted sets: key i of set ``of[i]`` weighs ``weights[i]``.

    Returns the winning key of every component, n x size; empty sets have zeros.
    """
    first = np.full(n * size, np.inf)
    winner = np.zeros(n * size, np.uint64)
    time, step = np.zeros(len(keys)), 0
    while len(keys):
        # few keys left: look at several arrivals of each at once
        many = int(np.clip(16_384 // len(keys), 1, 64))
        draw = mixed(keys[:, None] + np.arange(step + 1, step + many + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        waits = -np.log(((draw >> np.uint64(11)).astype(float) + 0.5) * 2.0**-53) / weights[:, None]
        times = time[:, None] + np.cumsum(waits, axis=1)
        slots = of[:, None] * size + (mixed(draw ^ np.uint64(0x5851F42D4C957F2D)) % np.uint64(size)).astype(np.int64)
        np.minimum.at(first, slots.ravel(), times.ravel())
        won = first[slots] == times
        winner[slots[won]] = np.broadcast_to(keys[:, None], slots.shape)[won]
        open_until = first.reshape(n, size).max(axis=1)
        time, step = times[:, -1], step + many
        going = time < open_until[of]
        keys, weights, of, time = keys[going], weights[going], of[going], time[going]
    return winner.reshape(n, size)


def weighted_shingles(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Different shingles of each text, sorted, their weights (1 + ln of the occurrences) and the text of each."""
    keys, of = shingles(words, SHINGLE)
    order = np.lexsort((keys, of))
    keys, of = keys[order], of[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (of[1:] != of[:-1])
    at = np.flatnonzero(new)
    return keys[at], 1 + np.log(np.diff([*at, len(keys)])), of[at].astype(np.int64)


@F.arrow_udf(T.ArrayType(T.LongType()))
def bands(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """A hash of each band of a text's signature; none for a text without words."""
    for column in texts:
        found = []
        for start, end, words in pieces(column, 1 << 19):
            n = end - start
            won = signatures(*weighted_shingles(words), n)
            hashes = np.zeros((n, BANDS), np.uint64)
            for k in range(ROWS):
                hashes = mixed(hashes + won[:, k::ROWS] + np.uint64(k))
            hashes = mixed(hashes + np.arange(BANDS, dtype=np.uint64))
            filled = words.counts > 0
            edges = np.concatenate([[0], np.cumsum(filled)]).astype(np.int32) * BANDS
            found.append(pa.ListArray.from_arrays(edges, pa.array(hashes[filled].view(np.int64).ravel())))
        yield pa.concat_arrays(found) if found else pa.array([], pa.list_(pa.int64()))


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Probability Jaccard similarity of two weighted sets, each of sorted keys and weights.

    A common key i counts 1 / sum over all keys j of max(x_j / x_i, y_j / y_i).  Sorted by y / x, the keys up to i
    have the first of the two as their maximum and the others the second.
    """
    (keys, x), (others, y) = a, b
    _, left, right = np.intersect1d(keys, others, assume_unique=True, return_indices=True)
    only_x, only_y, x, y = x.sum() - x[left].sum(), y.sum() - y[right].sum(), x[left], y[right]
    order = np.argsort(y / x)
    x, y = x[order], y[order]
    return float((1 / ((only_x + np.cumsum(x)) / x + (only_y + y.sum() - np.cumsum(y)) / y)).sum())


def similar(sets: list[tuple[np.ndarray, np.ndarray]], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Which of the ``left`` sets are similar to which of the ``right`` ones.

    Sets whose weights are all equal are compared by counting, all at once.  A pair of others is
    compared only if it could be similar and earlier links don't join it already.
    """
    counts = np.array([len(keys) for keys, _ in sets])
    even = np.array([np.ptp(w) == 0 for _, w in sets])
    of = np.repeat(np.arange(len(sets)), counts)
    _, column, uses = np.unique(np.concatenate([k for k, _ in sets]), return_inverse=True, return_counts=True)
    share = np.concatenate([w / w.sum() for _, w in sets]).astype(np.float32)
    common = uses[column] > 1
    names, column = np.unique(column[common], return_inverse=True)
    of, share = of[common], share[common]
    both, first, second = (np.zeros((len(left), len(right)), np.float32) for _ in range(3))
    for begin in range(0, len(names), 2048):
        here = (column >= begin) & (column < begin + 2048)
        has, part = np.zeros((2, len(sets), 2048), np.float32)
        has[of[here], column[here] - begin], part[of[here], column[here] - begin] = 1, share[here]
        both += has[left] @ has[right].T
        if not even.all():
            first += part[left] @ has[right].T
            second += has[left] @ part[right].T
    plain = even[left][:, None] & even[right][None]
    union = counts[left][:, None] + counts[right][None] - both
    linked = plain & (both >= SIMILAR * union - 1e-3)
    linked &= left[:, None] != right[None]
    # a common key counts no more than its share of either set
    group = np.arange(len(sets))
    for i, j in zip(*np.nonzero(linked)) if not plain.all() else ():
        group[group == group[right[j]]] = group[left[i]]
    for i, j in zip(*np.nonzero(~plain & (np.minimum(first, second) >= SIMILAR - 1e-3))):
        a, b = left[i], right[j]
        if group[a] != group[b] and similarity(sets[a], sets[b]) >= SIMILAR - 1e-9:
            linked[i, j] = True
            group[group == group[b]] = group[a]
    return linked


def compare_texts(items: DataFrame) -> DataFrame:
    """Links among the texts of every meeting."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in batch.column(0):
                texts = texts.values
                left, right = (np.flatnonzero(texts.field(side).to_numpy(zero_copy_only=False)) for side in ("left", "right"))
                if not len(left) or not len(right):
                    continue
                sets = []
                for _, _, words in pieces(texts.field("text")):
                    keys, weights, of = weighted_shingles(words)
                    edges = np.searchsorted(of, np.arange(len(words.offsets)))
                    sets += [(keys[a:b], weights[a:b]) for a, b in zip(edges[:-1], edges[1:])]
                nodes = texts.field("node").to_numpy()
                a, b = stars(similar(sets, left, right), nodes[left], nodes[right])
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return items.groupBy("meeting").agg(F.collect_list(F.struct("node", "left", "right", "text")).alias("texts")).select(
        "texts").mapInArrow(run, "a long, b long")


def mark_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Group texts that are near duplicates of each other, directly or through others.

    Adds ``class_id`` (the smallest key of the class), ``class_size`` and ``kept`` (true for
    one row of each class).  Texts with the same words are alike whatever their white space;
    shorter texts than a shingle are alike only then, and so are texts without words and
    nulls.  A null key counts as the largest; repeated rows fall into one class.  Long texts are compared as a whole.  An
    empty table gives an empty one.  Columns of ``docs`` with the name of an added one are replaced.
    """
    docs = docs.drop("class_id", "class_size", "kept")
    words = F.btrim(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), SPACE, " "))
    rows = stored(docs.withColumns({"_digest": F.sha2(words, 256), "_row": F.monotonically_increasing_id()}),
                  "numbered-texts")
    alike = stored(rows.groupBy("_digest").agg(F.min("_row").alias("node"), F.min(key).alias("key"), F.count("*").alias("n"),
                                               F.coalesce(F.min_by("_row", key), F.min("_row")).alias("first")), "equal-texts")
    texts = rows.select(F.col("_row").alias("node"), F.col(text).alias("text")).join(alike.select("node"), "node", "left_semi")
    members = stored(texts.select("node", F.explode(bands("text")).alias("bucket")), "text-bands")
    met = texts.join(pools(members), "node").withColumn("size", (F.octet_length("text") / 6 + 512).cast("long"))
    labels = components(link_pools(met, compare_texts, ROOM))

    placed = stored(alike.join(labels, "node", "left").withColumn("class", F.coalesce("class", "node")), "placed-texts")
    groups = placed.groupBy("class").agg(F.min("key").alias("class_id"), F.sum("n").alias("class_size"),
                                         F.coalesce(F.min_by("first", "key"), F.min("first")).alias("keep"))
    marks = placed.join(groups, "class").select("_digest", "class_id", "class_size", "keep")
    return rows.join(marks, "_digest").select(*docs.columns, "class_id", "class_size", (F.col("_row") == F.col("keep")).alias("kept"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of near duplicates among all ``documents``."""
    return mark_near_copies(read(spark, folder, "documents").select("doc_id", "text")).drop("text")
