"""Exact duplicates, found with counting quotient filters.

A filter holds 64-bit fingerprints with their counts.  The upper bits of a
fingerprint, its quotient, choose a run; the run stores the rest, the remainder, in
order.  Nothing of a fingerprint is lost, so filters built by separate tasks merge
without error by merging their sorted remainders.  Texts whose fingerprint was counted
more than once are then compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viroscope.llm.storage import SPACE, read, stored

RUNS = 256                  # quotients in one block of a filter
COLUMNS = "block int, runs binary, remainders binary, counts binary"


@dataclass(frozen=True)
class CountingFilter:
    """Fingerprints below ``2**bits`` with counts: run lengths by quotient, then sorted remainders."""

    bits: int
    runs: np.ndarray
    remainders: np.ndarray
    counts: np.ndarray

    @classmethod
    def build(cls, fingerprints: np.ndarray, counts: np.ndarray, bits: int) -> CountingFilter:
        """From fingerprints in any order; equal ones add up."""
        values, place = np.unique(fingerprints, return_inverse=True)
        totals = np.zeros(len(values), np.int64)
        np.add.at(totals, place, counts)
        shift = np.uint64(bits - 8)
        runs = np.bincount((values >> shift).astype(np.int64), minlength=RUNS)
        return cls(bits, runs.astype(np.uint32), values & ((np.uint64(1) << shift) - np.uint64(1)), totals)

    def fingerprints(self) -> np.ndarray:
        quotients = np.repeat(np.arange(RUNS, dtype=np.uint64), self.runs)
        return (quotients << np.uint64(self.bits - 8)) | self.remainders

    @classmethod
    def merge(cls, filters: list[CountingFilter]) -> CountingFilter:
        return cls.build(np.concatenate([f.fingerprints() for f in filters]),
                         np.concatenate([f.counts for f in filters]), filters[0].bits)

    def row(self, block: int) -> tuple:
        return block, self.runs.tobytes(), self.remainders.tobytes(), self.counts.tobytes()

    @classmethod
    def of_row(cls, row, bits: int) -> CountingFilter:
        return cls(bits, np.frombuffer(row.runs, np.uint32), np.frombuffer(row.remainders, np.uint64),
                   np.frombuffer(row.counts, np.int64))


def repeated(fingerprints: DataFrame) -> DataFrame:
    """The values that a column of 64-bit fingerprints holds more than once.

    Every task builds filters of its own rows, one per block of fingerprints; blocks
    merge in parallel.  A value repeated a million times is one entry per task.
    """
    tasks = int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block_bits = max(1, (2 * tasks - 1).bit_length())
    bits = 64 - block_bits

    def build(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            values = np.sort(frame.iloc[:, 0].to_numpy(np.int64).view(np.uint64))
            blocks = values >> np.uint64(bits)
            edges = np.flatnonzero(np.diff(blocks, prepend=blocks[:1] + np.uint64(1), append=np.uint64(1 << 63)))
            yield pd.DataFrame([
                CountingFilter.build(values[a:b] & np.uint64((1 << bits) - 1), np.ones(b - a, np.int64), bits)
                .row(int(blocks[a])) for a, b in zip(edges[:-1], edges[1:])],
                columns=["block", "runs", "remainders", "counts"])

    def merged(frame: pd.DataFrame) -> pd.DataFrame:
        whole = CountingFilter.merge([CountingFilter.of_row(row, bits) for row in frame.itertuples()])
        found = whole.fingerprints()[whole.counts > 1] | np.uint64(int(frame["block"].iloc[0]) << bits)
        return pd.DataFrame({"fingerprint": found.view(np.int64)})

    return fingerprints.mapInPandas(build, COLUMNS).groupBy("block").applyInPandas(merged, "fingerprint long")


def mark_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Find rows whose texts are equal up to the amount of white space.

    Adds ``keep_id`` (the smallest key of the row's group), ``group_size``, ``kept``
    (true for one row of each group) and ``text_sha256`` of the normalised text.  A null
    text is an empty one.  A null key counts as the largest; of rows that repeat key and
    text, one is kept.  An empty table gives an empty result.  Columns of ``docs`` with
    the name of an added one are replaced.
    """
    docs = docs.drop("keep_id", "group_size", "kept", "text_sha256")
    flat = F.regexp_replace(F.coalesce(F.col(text), F.lit("")), SPACE, " ")
    rows = stored(docs.withColumn("_flat", flat).select(
        "*", F.sha2("_flat", 256).alias("text_sha256"), F.xxhash64("_flat").alias("_fingerprint"),
        F.monotonically_increasing_id().alias("_row")).drop("_flat"), "hashed-texts")

    suspects = rows.join(repeated(rows.select("_fingerprint")).withColumnRenamed("fingerprint", "_fingerprint"),
                         "_fingerprint", "left_semi")
    # grouping by the text itself compares bytes; copies within a task collapse before the shuffle
    groups = (suspects.groupBy(flat.alias("_flat"))
              .agg(F.min(key).alias("keep_id"), F.count("*").alias("group_size"),
                   F.coalesce(F.min_by("_row", key), F.min("_row")).alias("_keep_row"))
              .select(F.sha2("_flat", 256).alias("text_sha256"), "keep_id", "group_size", "_keep_row"))
    alone = F.col("group_size").isNull()
    return rows.join(groups, "text_sha256", "left").select(
        *docs.columns, F.when(alone, F.col(key)).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("_row") == F.col("_keep_row"))).alias("kept"), "text_sha256")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group the ``documents`` table by equal texts."""
    return mark_copies(read(spark, folder, "documents").select("doc_id", "text")).drop("text")
