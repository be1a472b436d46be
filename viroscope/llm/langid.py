"""Languages of texts, as mixtures.

A text may hold several languages.  Its letter trigrams are taken to come from a
mixture of the learned languages; expectation-maximisation finds each language's
proportion, and a penalised likelihood chooses how many languages the text needs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viroscope.llm.storage import read

BINS = 1 << 15              # trigrams are hashed to
PER_LANGUAGE = 5_000        # most training texts a language is learned from
STEPS = 12                  # of expectation-maximisation
PENALTY = 2.0               # per further language, times log(number of trigrams)
UNKNOWN = "und"

_letters: list[np.ndarray] = []


def _fold() -> np.ndarray:
    """Lower case of every letter, 0 for every other character."""
    if not _letters:
        table = np.zeros(0x110000, np.uint32)
        for code in range(0x110000):
            char = chr(code)
            if char.isalpha():
                table[code] = ord(char.lower()[0])
        _letters.append(table)
    return _letters[0]


def trigrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Bins of a text's letter trigrams and their counts; words are padded with a gap on both sides."""
    codes = _fold()[np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32)]
    codes = np.concatenate([[0], codes, [0]]).astype(np.uint64)
    codes = codes[(codes > 0) | np.append(True, codes[:-1] > 0)]     # one gap between words
    if len(codes) < 3:
        return np.empty(0, np.int64), np.empty(0)
    grams = (codes[:-2] * np.uint64(0x9E3779B97F4A7C15) + codes[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F)
             + codes[2:] * np.uint64(0x165667B19E3779F9))
    bins = (grams >> np.uint64(49)).astype(np.int64)
    if len(bins) < 2_000:
        return np.unique(bins, return_counts=True)
    counts = np.bincount(bins, minlength=BINS)
    found = np.flatnonzero(counts)
    return found, counts[found]


def learn(labelled: DataFrame, text: str, lang: str, per_language: int = PER_LANGUAGE) -> tuple[list[str], np.ndarray]:
    """Learn trigram log-probabilities, languages x BINS.

    At most about ``per_language`` distinct texts of each language are used, chosen by a hash of
    the text, so the work and the model are bounded by the number of languages.
    """
    labelled = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).dropna()
    share = {row["lang"]: min(1.0, per_language / row["n"]) for row in labelled.groupBy("lang").agg(
        F.count_distinct(F.xxhash64("text")).alias("n")).collect()}
    names = sorted(share)
    if not names:
        return [], np.zeros((0, BINS))
    limit = F.element_at(F.create_map(*[F.lit(x) for item in share.items() for x in item]), F.col("lang"))
    sample = labelled.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < limit * 1_000_000).distinct()

    def tally(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for frame in frames:
            for name, value in zip(frame["lang"], frame["text"]):
                bins, counts = trigrams(value)
                totals.setdefault(name, np.zeros(BINS, np.int64))[bins] += counts.astype(np.int64)
        for name, counts in totals.items():
            bins = np.flatnonzero(counts)
            yield pd.DataFrame({"lang": name, "bin": bins, "n": counts[bins]})

    table = np.full((len(names), BINS), 0.5)
    place = {name: i for i, name in enumerate(names)}
    rows = sample.mapInPandas(tally, "lang string, bin int, n long").groupBy("lang", "bin").agg(F.sum("n").alias("n"))
    counted = rows.toPandas()
    table[counted["lang"].map(place).to_numpy(np.int64), counted["bin"].to_numpy(np.int64)] += counted["n"].to_numpy()
    return names, np.log(table / table.sum(axis=1, keepdims=True))


def mixture(chances: np.ndarray, counts: np.ndarray, steps: int = STEPS) -> tuple[np.ndarray, float]:
    """Proportions of languages and the log-likelihood; ``chances`` is trigrams x languages."""
    weights = np.full(chances.shape[1], 1 / chances.shape[1])
    total = counts.sum()
    for _ in range(steps):
        joint = chances * weights
        weights = (counts / joint.sum(axis=1)) @ joint / total
    return weights, float(counts @ np.log(chances @ weights))


def languages_of(log_chances: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The languages a text needs, with proportions, largest first.

    Languages enter by their proportion in the full mixture and stay while the
    likelihood gains more than the penalty.
    """
    single = counts @ log_chances
    best = int(np.argmax(single))
    scale = log_chances.max(axis=1, keepdims=True)
    chances = np.exp(log_chances - scale)
    base = float(counts @ scale[:, 0])
    full, most = mixture(chances, counts)
    penalty = PENALTY * np.log(counts.sum() + 1)
    chosen, weights, value = np.array([best]), np.ones(1), single[best]
    if most + base - penalty <= value:       # no mixture can be worth a second language
        return chosen, weights
    order = [best, *[i for i in np.argsort(-full) if i != best]]
    for size in range(2, len(order) + 1):
        trial, reached = mixture(chances[:, order[:size]], counts)
        if reached + base - penalty <= value:
            break
        chosen, weights, value = np.array(order[:size]), trial, reached + base
    rank = np.argsort(-weights)
    return chosen[rank], weights[rank]


def identify(docs: DataFrame, training: Column, text: str = "text", lang: str = "lang") -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``languages`` (a map of proportions) to every row.

    ``training`` marks the rows whose text and ``lang`` may be learned from; predictions
    use the text alone.  ``score`` is the proportion of the predicted language.  A
    text that is null or has no letter gets ``und``, 0 and an empty map, and so does every
    text when nothing could be learned.  Repeated rows get equal results.  Columns of
    ``docs`` with the name of an added one are replaced.
    """
    docs = docs.drop("lang_pred", "score", "languages")
    names, table = learn(docs.filter(training), text, lang)
    shared = docs.sparkSession.sparkContext.broadcast(np.ascontiguousarray(table.T.astype(np.float32)))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for value in batch.column(batch.schema.get_field_index(text)):
                bins, counts = trigrams(value.as_py())
                if not len(bins) or not names:
                    found.append((UNKNOWN, 0.0, []))
                    continue
                chosen, weights = languages_of(shared.value[bins].astype(float), counts)
                found.append((names[chosen[0]], float(min(weights[0], 1.0)),
                              [(names[i], float(w)) for i, w in zip(chosen, weights)]))
            pred, score, languages = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(pred, pa.string()), pa.array(score, pa.float64()),
                 pa.array(languages, pa.map_(pa.string(), pa.float64()))],
                schema=pa.schema([*batch.schema, ("lang_pred", pa.string()), ("score", pa.float64()),
                                  ("languages", pa.map_(pa.string(), pa.float64()))]))

    added = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
             T.StructField("languages", T.MapType(T.StringType(), T.DoubleType()))]
    return docs.mapInArrow(predict, T.StructType([*docs.schema.fields, *added]))


def identify_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Identify every document; those with crc32(doc_id) mod 4 = 2 are held out of training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    docs = read(spark, folder, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    return identify(docs, ~F.col("held_out")).select("doc_id", "held_out", "lang_pred", "score")
