"""Scoring texts with a hashed maximum-entropy language model.

A token's probability is a product of yes-or-no decisions.  The low bits of its key, an
ending and then a hash of the word, lead through a binary tree to a leaf; within
the leaf the token follows smoothed corpus counts.  Each decision is a logistic model over
hashed features of the words before the token: the last one, the last two, skips to
the second and third, and the endings of the last two, which tell languages and kinds of
words apart where the words themselves are new.  Without features the decisions
follow the corpus counts.

Every task learns from all its training texts, and the weights are averaged in Spark by
how much each task has learned about them.  The table of weights grows with the corpus
up to a size that can be broadcast.  Token counts live in a Spark table; only the
frequent ones are broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viroscope.llm.arrays import Words, fingerprints, mixed, pieces
from viroscope.llm.storage import read, stored

CLASSES = 32                # 1: a text's end, from 2 on: hashed endings
END = np.uint64(0x0E0D)     # stands for the token that ends every text
DEPTH = 10                  # decisions a token takes
CELLS = (14, 21)            # powers of two: fewest and most weights, by the number of tokens
BLOCK = 1 << 12             # weights that are averaged together
ROUNDS = 1                  # passes over the training texts
RATE = 0.3
CAUTION = 4.0               # holds back weights that few tokens speak for
SHARE = 1 << 22             # training tokens per task
TOGETHER = 1 << 12          # tokens whose weights fit into a processor's cache
FREQUENT = 1 << 18          # most tokens whose counts are broadcast (4 MB)

_tail = mixed(np.arange(1 << 16, dtype=np.uint64) + np.uint64(77)) % np.uint64(CLASSES - 2) + np.uint64(2)


def tokens(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Key, text and place in the text of every token, each text's end included.

    The low bits of a key are the token's class: its hashed ending.
    """
    n_texts = len(words.offsets) - 1
    at = np.cumsum(words.counts) + np.arange(n_texts)       # positions of the ends
    n = len(words.starts) + n_texts
    is_end = np.zeros(n, bool)
    is_end[at] = True
    hashes = np.full(n, END)
    hashes[~is_end] = fingerprints(words, lower=True)
    last = words.data[words.ends - 1].astype(np.int64)
    before = np.where(words.ends - words.starts > 1, words.data[words.ends - 2], 0).astype(np.int64)
    upper = [(x >= 65) & (x <= 90) for x in (last, before)]
    kind = np.ones(n, np.uint64)
    kind[~is_end] = _tail[(before + 32 * upper[1]) * 256 + last + 32 * upper[0]]
    text = np.zeros(n, np.int64)
    text[at[:-1] + 1] = 1
    text = np.cumsum(text)
    place = np.arange(n) - np.concatenate([[0], at[:-1] + 1])[text]
    return (hashes & ~np.uint64(CLASSES - 1)) | kind, text, place


def features(keys: np.ndarray, place: np.ndarray, cells: int) -> list[np.ndarray]:
    """Hashed features of the tokens before each token, one array per feature."""
    def past(k: int) -> np.ndarray:
        found = np.zeros(len(keys), np.uint64)
        found[k:] = keys[:-k]
        found[place < k] = 0
        return found

    one, two, three = past(1), past(2), past(3)
    ending, size = np.uint64(CLASSES - 1), np.uint64(CLASSES)
    parts = [one, mixed(two) + one, two, three, one & ending, (two & ending) * size + (one & ending)]
    return [(mixed(part ^ np.uint64((i + 1) << 56)) & np.uint64(cells - 1)).astype(np.int64)
            for i, part in enumerate(parts)]


def count(docs: DataFrame, text: str) -> DataFrame:
    """Count tokens by key."""
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [tokens(words)[0] for _, _, words in pieces(batch.column(0))]
            if found:
                keys, n = np.unique(np.concatenate(found), return_counts=True)
                yield pa.record_batch({"key": keys.view(np.int64), "n": n})

    return docs.select(text).mapInArrow(counts, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


@dataclass
class Model:
    """Chances of the leaves that tokens lead to, given the tokens before them."""

    sizes: np.ndarray       # smoothed count of every leaf
    weights: np.ndarray

    def __post_init__(self):
        self.depth = len(self.sizes).bit_length() - 1
        self.odds = np.zeros(len(self.sizes), np.float32)
        for k in range(self.depth):
            no, yes = self.sizes.reshape(-1, 2, 1 << k).sum(axis=0)
            self.odds[1 << k:2 << k] = np.log(yes / no)
        # the nodes of four decisions in a row have their weights side by side, which caches reward
        node = np.arange(len(self.sizes))
        depth = np.frexp(node)[1] - 1
        top = node & ((1 << depth // 4 * 4) - 1) | 1 << depth // 4 * 4
        local = (node >> depth // 4 * 4) & ((1 << depth % 4) - 1) | 1 << depth % 4
        self.salt = (mixed(top.astype(np.uint64)) & np.uint64(len(self.weights) - 16)).astype(np.int64) | local

    def decisions(self, keys: np.ndarray, place: np.ndarray) -> Iterator[tuple[slice, np.ndarray, np.ndarray, list]]:
        """For some tokens at a time and each of their decisions: the tokens, the log-odds of
        yes, what the tokens do (1 for yes), and the weights that took part."""
        rows = features(keys, place, len(self.weights))
        leaves = (keys & np.uint64(len(self.sizes) - 1)).astype(np.int64)
        for start in range(0, len(keys), TOGETHER):
            part = slice(start, start + TOGETHER)
            leaf, own = leaves[part], [row[part] for row in rows]
            for k in range(self.depth):
                node = leaf & ((1 << k) - 1) | 1 << k
                salt, odds = self.salt.take(node), self.odds.take(node)
                used = [row ^ salt for row in own]
                for cells in used:
                    odds += self.weights.take(cells)
                yield part, np.clip(odds, -8, 8, out=odds), (leaf >> k & 1).astype(np.float32), used

    def log_chance(self, keys: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Natural logarithm of each token's probability if its leaf held nothing else."""
        inverse = np.ones(len(keys))
        for part, odds, bit, _ in self.decisions(keys, place):
            inverse[part] *= 1 + np.exp(odds * (1 - 2 * bit))
        return -np.log(inverse)

    def learn(self, keys: np.ndarray, place: np.ndarray, squares: np.ndarray) -> None:
        """Take one step with a learning rate per weight; ``squares`` sums squared gradients."""
        step = np.zeros(len(self.weights), np.float32)
        for _, odds, bit, used in self.decisions(keys, place):
            error = bit - 1 / (1 + np.exp(-odds))
            for cells in used:
                np.add.at(step, cells, error)
        squares += step ** 2
        self.weights += np.float32(RATE) * step / np.sqrt(squares + np.float32(CAUTION))


def train(docs: DataFrame, text: str, sizes: np.ndarray, n_tokens: int, rounds: int = ROUNDS) -> Model:
    """Fit the decisions to all tokens of ``docs``, which has ``n_tokens``.

    In each round every task goes on from the shared weights with its own texts; a weight's
    new value is the mean over tasks, by the root of the squared gradients they saw.
    """
    cells = 1 << int(np.clip(n_tokens.bit_length() - 2, *CELLS))
    model = Model(sizes, np.zeros(cells, np.float32))
    texts = docs.select(text).coalesce(1 + n_tokens // SHARE)
    for _ in range(rounds if n_tokens else 0):
        shared = docs.sparkSession.sparkContext.broadcast(model.weights)

        def learned(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            own, squares = Model(sizes, shared.value.copy()), np.zeros(cells, np.float32)
            for batch in batches:
                for _, _, words in pieces(batch.column(0), cells // 2):
                    keys, _, place = tokens(words)
                    own.learn(keys, place, squares)
            trust = np.minimum(np.sqrt(squares), 60_000).astype(np.float16).reshape(-1, BLOCK)
            change = (own.weights - shared.value).astype(np.float16).reshape(-1, BLOCK)
            yield pa.record_batch({
                "block": pa.array(range(len(trust)), pa.int32()),
                "task": pa.array([TaskContext.get().partitionId()] * len(trust), pa.int32()),
                "trust": pa.array([x.tobytes() for x in trust], pa.binary()),
                "change": pa.array([x.tobytes() for x in change], pa.binary())})

        def mean(table: pa.Table) -> pa.Table:
            table = table.sort_by("task")
            total, change = np.full(BLOCK, 1e-6), np.zeros(BLOCK)
            for row in table.to_pylist():
                number = f"<f{len(row['trust']) // BLOCK}"      # tasks send short numbers, teams longer ones
                trust = np.frombuffer(row["trust"], number).astype(float)
                total += trust
                change += trust * np.frombuffer(row["change"], number)
            return pa.table({"block": table["block"][:1], "task": table["task"][:1],
                             "trust": pa.array([total.astype(np.float32).tobytes()], pa.binary()),
                             "change": pa.array([(change / total).astype(np.float32).tobytes()], pa.binary())})

        # tasks are averaged in teams and then the teams, so no group holds more than the root of their number
        columns = "block int, task int, trust binary, change binary"
        teams = 1 + math.isqrt(n_tokens // SHARE)
        found = (texts.mapInArrow(learned, columns)
                 .groupBy("block", F.col("task") % teams).applyInArrow(mean, columns)
                 .groupBy("block").applyInArrow(mean, columns).select("block", "change").collect())
        change = np.concatenate([np.frombuffer(row["change"], np.float32) for row in sorted(found)])
        model = Model(sizes, model.weights + change)
    return model


def frequent(counts: DataFrame, most: int = FREQUENT) -> tuple[np.ndarray, np.ndarray, int]:
    """Keys and counts of the most frequent tokens, at most ``most``, and the count they all reach."""
    level = F.floor(F.log2("n") * 8)
    sizes = counts.groupBy(level.alias("level")).agg(F.count("*").alias("size"), F.min("n").alias("n"))
    least, total = 1 << 62, 0
    for _, size, n in sorted(sizes.collect(), reverse=True):
        total += size
        if total > most:
            break
        least = n
    found = counts.filter(F.col("n") >= least).select("key", "n").toPandas().sort_values("key")
    return found["key"].to_numpy(np.int64), found["n"].to_numpy(np.int64), least


def score(docs: DataFrame, training: Column, text: str = "text") -> DataFrame:
    """Add the log10 probability of every text under the model and under token counts.

    ``training`` marks the rows to learn from.  Added columns: ``n_tokens`` and
    ``n_known`` (tokens of the text, its end included, and those seen in training),
    ``train_tokens``, ``base_score`` (add-one smoothed counts) and ``score`` (the model).
    A null text is an empty one and still has its end; a null ``training`` counts as
    false; repeated rows are scored alike; without training rows every token is
    unknown.  Columns of ``docs`` with the name of an added one are replaced.
    """
    added = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    docs = docs.drop(*added)
    counts = stored(count(docs.filter(training), text), "lm-counts")
    n_all, n_distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    leaves = 1 << DEPTH
    # the sum of count + 1 over a leaf, with one more for its unseen tokens; the end is alone in its class
    sizes = np.where(np.arange(leaves) % CLASSES > 1, 1.0, 1e-3)
    for leaf, n in counts.groupBy(F.col("key").bitwiseAND(leaves - 1)).agg(F.sum(F.col("n") + 1)).collect():
        sizes[leaf] = n + (leaf % CLASSES > 1)
    end = (int(END) & ~(CLASSES - 1) | 1) & (leaves - 1)
    sizes[end] = max(sizes[end], 1.0)
    model = train(docs.filter(training), text, sizes, n_all)

    keys, values, _ = frequent(counts)
    shared = docs.sparkSession.sparkContext.broadcast((sizes, model.weights, keys, np.log10(values + 1.0)))

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes, weights, keys, logs = shared.value
        model, within = Model(sizes, weights), np.log(sizes)
        for batch in batches:
            for first, end, words in pieces(batch.column(batch.schema.get_field_index(text))):
                found, of, at = tokens(words)
                rows, key = end - first, found.view(np.int64)
                chance = (model.log_chance(found, at) - within[key & (len(sizes) - 1)]) / np.log(10)
                place = np.minimum(np.searchsorted(keys, key), max(len(keys) - 1, 0))
                known = keys[place] == key if len(keys) else np.zeros(len(key), bool)
                rare = np.flatnonzero(~known)
                ends = np.concatenate([[0], np.cumsum(np.bincount(of[rare], minlength=rows))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(first, rows).drop_columns([text]).columns,
                     pa.array(np.bincount(of, minlength=rows)),
                     pa.array(np.bincount(of[known], minlength=rows)),
                     pa.array(np.bincount(of, chance, minlength=rows)),
                     pa.array(np.bincount(of[known], logs[place[known]], minlength=rows) if len(keys)
                              else np.zeros(rows)),
                     pa.ListArray.from_arrays(ends, pa.array(key[rare]))],
                    schema=pa.schema([*[f for f in batch.schema if f.name != text], ("n_tokens", pa.int64()),
                                      ("_known", pa.int64()), ("_model", pa.float64()), ("_counts", pa.float64()),
                                      ("_rare", pa.list_(pa.int64()))]))

    kept = [f for f in docs.schema.fields if f.name != text]
    schema = T.StructType([*kept, *T._parse_datatype_string(
        "n_tokens long, _known long, _model double, _counts double, _rare array<long>").fields])
    scored = stored(docs.mapInArrow(parts, schema).withColumn("_row", F.monotonically_increasing_id()), "lm-parts")

    rare = (scored.select("_row", F.explode("_rare").alias("key"))
            .join(counts.select("key", "n"), "key")
            .groupBy("_row").agg(F.count("*").alias("_more_known"), F.sum(F.log10(F.col("n") + 1)).alias("_more")))
    of_counts = F.col("_counts") + F.coalesce("_more", F.lit(0.0))
    return scored.join(rare, "_row", "left").select(
        *[f.name for f in kept], "n_tokens",
        (F.col("_known") + F.coalesce("_more_known", F.lit(0))).alias("n_known"),
        F.lit(n_all).cast("long").alias("train_tokens"),
        (of_counts - F.col("n_tokens") * F.log10(F.lit(n_all + n_distinct + 1.0))).alias("base_score"),
        (of_counts + F.col("_model")).alias("score"))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; those with crc32(doc_id) mod 7 = 2 are held out of training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    docs = read(spark, folder, "documents").select("doc_id", "text", held_out.alias("held_out"))
    return score(docs, ~F.col("held_out"))
