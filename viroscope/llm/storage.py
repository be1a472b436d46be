"""Intermediate tables that several steps of one job read."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viroscope.session import ensure_checkpoint_dir

# Words are separated by the six ASCII white-space characters and nothing else.
SPACE = "[\\x20\\x09-\\x0D]+"


def share_code(spark: SparkSession) -> None:
    """Let Python workers import this library from the driver's own copy.

    This serves local sessions started from any folder.  Machines of a cluster need
    the library installed or sent with ``--py-files``.
    """
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    env = spark.sparkContext.environment
    if root not in env.get("PYTHONPATH", "").split(os.pathsep):
        env["PYTHONPATH"] = os.pathsep.join(filter(None, [root, env.get("PYTHONPATH")]))


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    share_code(spark)
    return spark.read.parquet(f"{folder}/{table}.parquet")


def new_folder(spark: SparkSession, label: str) -> str:
    """A path of its own below the shared folder that ``spark.checkpoint.dir`` names."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    The rows are then fixed: a lost executor re-reads them instead of computing
    them again, and joins know their size.
    """
    path = new_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    bare = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\f\r"))
    return F.when(bare == "", 0).otherwise(F.size(F.split(bare, SPACE))).cast("long")
