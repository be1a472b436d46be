"""Phrases whose words occur together more often than apart.

Every frequent phrase is found in two passes over all texts.  The first deals all runs of words to hash partitions, each of which
keeps a Misra-Gries summary.  A summary has room for more runs than its partition's mass divided by
the threshold, so no frequent run can drop out.  What survives marks bits of a filter; the second pass
counts the runs that the filter lets through, exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viroscope.llm.arrays import Words, find_words, fingerprints, mixed, pieces
from viroscope.llm.storage import read, stored

LEAST = 30                  # occurrences of a frequent run of words
LONGEST = 4                 # words in a phrase
INSIDE = 80                 # a phrase is dropped if a longer one has this percentage of its occurrences
TOP = 2000                  # phrases of each language
PIECE = 2 << 20             # bytes of text handled together
MASS = 1 << 23              # runs of words dealt to one hash partition, roughly
SPARE = 4                   # room of a summary, times the least that the guarantee needs
BITS = 27                   # of the filter, 2 ** BITS; a fuller one only lets more through to be counted

# Words end at blanks and tabs; phrases also end at these signs and line breaks.
_CLASS = np.arange(256, dtype=np.uint8)
_CLASS[ord("A"):ord("Z") + 1] += 32
_CLASS[[*b".,;:!?\x0a\x0b\x0c\x0d"]] = 0x0A
_CLASS[[0x20, 0x09]] = 0x20


def runs(batch: pa.RecordBatch) -> Iterator[tuple[Words, list[tuple[np.ndarray, np.ndarray]], list[str]]]:
    """Words of texts, and for each length the first words of all runs with a fingerprint of language and words.

    ``batch`` has a language and a text.  The languages of the texts come along.
    """
    for start, end, words in pieces(batch.column(1), PIECE):
        data = _CLASS[words.data]
        words = find_words(data, words.offsets)
        languages = batch.column(0).slice(start, end - start).to_pylist()
        seeds = {lang: int.from_bytes(blake2b(lang.encode(), digest_size=8).digest(), "little") for lang in set(languages)}
        seed = np.array([seeds[lang] for lang in languages], np.uint64)[words.text]
        breaks = np.concatenate([[0], np.cumsum(data == 0x0A)])[words.starts]
        single = fingerprints(words)
        key, found = mixed(single ^ seed), []
        for n in range(1, LONGEST + 1):
            if n > 1:
                key = mixed(key[:-1] * np.uint64(0x9E3779B97F4A7C15) + single[n - 1:]) if len(key) else key
            last = slice(n - 1, None)
            whole = np.flatnonzero((breaks[last] == breaks[:len(key)]) & (words.text[last] == words.text[:len(key)]))
            found.append((whole, key[whole]))
        yield words, found, languages


def places(keys: np.ndarray) -> np.ndarray:
    """Bit of the filter for each fingerprint."""
    return (mixed(keys) >> np.uint64(64 - BITS)).astype(np.int64)


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
    return keys[starts], np.add.reduceat(counts, starts) if len(keys) else counts


class Summary:
    """Misra-Gries summary with room for ``room`` keys of 32 bits; ``missing`` bounds what a key's count lacks."""

    def __init__(self, room: int):
        self.room, self.missing = room, 0
        self.keys, self.counts = np.empty(0, np.uint32), np.empty(0, np.int64)
        self.waiting, self.size = [], 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.waiting.append((keys, counts))
        self.size += len(keys)
        if self.size > self.room:
            self.settle()

    def settle(self) -> None:
        self.keys, self.counts = summed(*map(np.concatenate, zip((self.keys, self.counts), *self.waiting)))
        self.waiting, self.size = [], 0
        if len(self.keys) > self.room:
            cut = np.partition(self.counts, -self.room - 1)[-self.room - 1]
            left = self.counts > cut
            self.keys, self.counts = self.keys[left], self.counts[left] - cut
            self.missing += int(cut)


def frequent_filter(texts: DataFrame, least: int) -> np.ndarray:
    """Bits of all runs of words that may occur ``least`` times or more, and of few others."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    partitions = int(size / 6 * LONGEST / MASS) + 1

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, found, _ in runs(batch):
                keys = np.sort(np.concatenate([keys for _, keys in found]))
                starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
                counts = np.diff([*starts, len(keys)]).astype(np.uint32)
                keys = keys[starts]
                # sorted fingerprints fall into ranges, one a partition; 32 more bits tell them apart there
                owner = ((keys >> np.uint64(32)) * np.uint64(partitions) >> np.uint64(32)).astype(np.int64)
                edges = np.searchsorted(owner, np.arange(partitions + 1))
                cut = [slice(a, b) for a, b in zip(edges[:-1], edges[1:])]
                mass = [int(counts[c].sum()) for c in cut]
                short = ((keys * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(32)).astype(np.uint32)
                # most runs occur once; only the other counts are sent, for the last keys
                cut = [np.arange(c.start, c.stop)[np.argsort(counts[c] > 1, kind="stable")] for c in cut]
                part = np.arange(partitions)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([part, part])), pa.array(np.repeat([0, 1], partitions)), pa.array([*mass, *mass]),
                     pa.array([None] * partitions + [short[c].tobytes() for c in cut], pa.binary()),
                     pa.array([None] * partitions + [counts[c][counts[c] > 1].tobytes() for c in cut], pa.binary())],
                    ["part", "turn", "mass", "keys", "counts"])

    def survive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def close() -> pa.RecordBatch:
            summary.settle()
            kept = summary.keys[summary.counts + summary.missing >= least]
            bits = np.unique(places(kept.astype(np.uint64) + (np.uint64(part) << np.uint64(32))))
            slices, starts = np.unique(bits >> 20, return_index=True)
            ends = [*starts[1:], len(bits)]
            return pa.RecordBatch.from_arrays(
                [pa.array(slices), pa.array([bits[a:b].astype(np.uint32).tobytes() for a, b in zip(starts, ends)], pa.binary())],
                ["slice", "bits"])

        part, mass, summary = None, 0, None
        for batch in batches:
            for here, turn, more, keys, counts in zip(*(c.to_pylist() for c in batch.columns[:3]), *batch.columns[3:]):
                if here != part:
                    if summary:
                        yield close()
                    part, mass, summary = here, 0, None
                if turn == 0:               # all masses come first, so that the room is known
                    mass += more
                    continue
                summary = summary or Summary(SPARE * mass // least + 1)
                keys, several = (np.frombuffer(c.as_buffer(), np.uint32) for c in (keys, counts))
                summary.add(keys, np.concatenate([np.ones(len(keys) - len(several), np.uint32), several]))
        if summary:
            yield close()

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = []
            for found in batch.column(1).to_pylist():
                bits = np.zeros(1 << 20, bool)
                for some in found:
                    bits[np.frombuffer(some, np.uint32) & 0xFFFFF] = True
                packed.append(np.packbits(bits).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], ["slice", "bits"])

    survivors = (texts.mapInArrow(deal, "part long, turn long, mass long, keys binary, counts binary")
                 .repartition(partitions, "part").sortWithinPartitions("part", "turn").mapInArrow(survive, "slice long, bits binary")
                 .groupBy("slice").agg(F.collect_list("bits").alias("bits")).mapInArrow(join, "slice long, bits binary"))
    bits = np.zeros((1 << BITS) // 8, np.uint8)
    for number, some in survivors.toLocalIterator():         # 2 ** BITS bits in all, however large the corpus
        bits[number << 17:(number + 1) << 17] = np.frombuffer(some, np.uint8)
    return bits


def spelled(words: Words, first: np.ndarray, n: int) -> pa.Array:
    """Runs of ``n`` words as text, joined by blanks."""
    at = (first[:, None] + np.arange(n)).ravel()
    lengths = words.ends[at] - words.starts[at] + 1
    ends = np.cumsum(lengths)
    source = np.arange(ends[-1] if len(ends) else 0) + np.repeat(words.starts[at] - ends + lengths, lengths)
    text = words.data[np.minimum(source, len(words.data) - 1)]
    text[ends - 1] = 0x20
    text = np.delete(text, ends[n - 1::n] - 1)
    offsets = np.concatenate([[0], ends[n - 1::n] - np.arange(1, len(first) + 1)])
    return pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(text)).cast(pa.string())


def count_runs(texts: DataFrame, bits: np.ndarray, partitions: int) -> DataFrame:
    """Occurrences (lang, phrase, f) of runs whose bit is set; a null phrase has the language's number of words."""
    shared = texts.sparkSession.sparkContext.broadcast(bits)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        for batch in batches:
            for words, found, languages in runs(batch):
                names = pa.array(languages)
                totals = words.counts
                yield pa.RecordBatch.from_arrays([names, pa.nulls(len(names), pa.string()), pa.array(totals, pa.int64())],
                                                 ["lang", "phrase", "f"])
                for n, (first, keys) in enumerate(found, 1):
                    owner = (keys >> np.uint64(32)) * np.uint64(partitions) >> np.uint64(32)
                    short = (keys * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(32)
                    place = places(short + (owner << np.uint64(32)))
                    passed = (bits[place >> 3] >> (7 - (place & 7)).astype(np.uint8)) & 1 == 1
                    _, at, f = np.unique(keys[passed], return_index=True, return_counts=True)
                    first = first[passed][at]
                    yield pa.RecordBatch.from_arrays(
                        [names.take(pa.array(words.text[first])), spelled(words, first, n), pa.array(f, pa.int64())],
                        ["lang", "phrase", "f"])

    return texts.mapInArrow(count, "lang string, phrase string, f long").groupBy("lang", "phrase").agg(F.sum("f").alias("f"))


def find_phrases(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = LEAST, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of two to four words of each language whose words belong together most.

    A phrase occurs ``least`` times or more.  It is cut in two where the parts are least bound to each other; ``score`` is its
    number of occurrences ``a`` over those of the parts, ``l`` and ``r``, in millionths of their mean.  Phrases that mostly
    occur within a longer one are left out.  ``n`` counts the words of the language.  A to Z count as a to z.

    A null text is empty, a null language is ``und``; an empty table gives an empty one.  Repeated rows count each time.  Equal
    scores go by ``a``, then by the phrase's bytes.  Other columns of ``docs`` play no part.  Long texts are read as a whole.
    """
    texts = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    counted = stored(count_runs(texts, frequent_filter(texts, least), int(size / 6 * LONGEST / MASS) + 1)
                     .filter(F.col("phrase").isNull() | (F.col("f") >= least)), "frequent-runs")
    runs_ = counted.filter("phrase is not null").withColumn("words", F.split("phrase", " "))
    length = F.size("words")
    phrases = runs_.filter(length > 1)

    part = lambda begin, n: F.array_join(F.slice("words", begin, n), " ")
    cuts = phrases.select("lang", "phrase", F.col("f").alias("a"), "words", F.explode(F.sequence(F.lit(1), length - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(1, F.col("k")).alias("head"), part(F.col("k") + 1, length).alias("tail"))
    parts = runs_.select("lang", "phrase", "f")
    cuts = (cuts.join(parts.toDF("lang", "head", "l"), ["lang", "head"]).join(parts.toDF("lang", "tail", "r"), ["lang", "tail"])
            .withColumn("score", F.expr("cast(a as decimal(20, 0)) * 2000000 div (cast(l as decimal(20, 0)) + r)")))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    within = phrases.filter(length > 2).select("lang", F.col("f").alias("longer"), F.explode(F.expr(
        "flatten(transform(sequence(2, size(words) - 1), n -> transform(sequence(1, size(words) - n + 1), "
        "i -> array_join(slice(words, i, n), ' '))))")).alias("phrase"))
    covered = within.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    own = scored.join(covered, ["lang", "phrase"], "left").filter(
        F.col("longer").isNull() | (F.col("longer").cast("decimal(20,0)") * 100 < F.col("a").cast("decimal(20,0)") * INSIDE))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = own.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    totals = counted.filter("phrase is null").select("lang", F.col("f").alias("n"))
    return best.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", F.col("cut.score").alias("score"))


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Phrases of each language of all ``documents``."""
    return find_phrases(read(spark, folder, "documents"))
