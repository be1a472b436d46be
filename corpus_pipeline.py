"""Preparing a corpus of documents for training, stage by stage.

``run(spark, folder)`` takes ``{folder}/documents.parquet`` through all stages.  Each one
works on everything that its predecessor kept, written as Parquet in the shared folder that
``spark.checkpoint.dir`` names.

Null and empty texts go with the first stage; repeated rows and copies leave one document each.  Texts of any length
are handled as a whole, an empty table gives an empty result, and further columns may have any name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viroscope.llm import bpe, copies, langid, mixing, near
from viroscope.llm.storage import read, stored


NEEDED = ("doc_id", "text", "lang", "source")


def _apart(docs: DataFrame) -> DataFrame:
    """``docs`` with all further columns in one, so that none has the name of a column that an operator adds."""
    needed = [c for c in docs.columns if c in NEEDED]
    return docs.select(*needed, F.struct(F.lit(0).alias("_"), *[f"`{c}`" for c in docs.columns if c not in NEEDED]).alias("_further"))


def _together(rows: DataFrame, columns: list[str]) -> DataFrame:
    return rows.select(*[c if c in NEEDED else F.col(f"_further.`{c}`").alias(c) for c in columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without any text to tell a language by, and fill in the language of those that lack it.

    A text with letters stays even if no document has a label to learn languages from.
    """
    found = langid.identify(_apart(docs), F.col("lang").isNotNull())
    known = F.col("lang_pred") != langid.UNKNOWN
    return _together(found.filter(known | F.col("text").rlike(r"\p{L}")).withColumn(
        "lang", F.coalesce("lang", F.when(known, F.col("lang_pred")))), docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group of equal texts."""
    return _together(copies.mark_copies(_apart(docs)).filter("kept"), docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every class of near duplicates."""
    return _together(near.mark_near_copies(_apart(docs)).filter("kept"), docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents by the weights of their sources; some come twice."""
    return _together(mixing.mix(mixing.plan_mix(_apart(docs))), docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, packed as in :mod:`viroscope.llm.bpe`, and a digest of the text they decode to."""
    vocabulary = bpe.read_vocabulary(bpe.default_vocabulary())
    return bpe.encode(docs.select(*NEEDED), vocabulary, decoded=True).select(
        "doc_id", "lang", "source", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids",
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


STAGES = [
    ("language ID", keep_known_languages),
    ("exact dedup", drop_exact_copies),
    ("MinHash near-dedup", drop_near_copies),
    ("source mixing", mix_sources),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; returns what the last one keeps."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-").lower())
    return docs
