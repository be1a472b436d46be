"""Mixing sources to target weights by systematic sampling.

Every document expects a number of copies, its source's target over its source's size.
The documents of a source stand in a row, each as long as its expected copies; marks lie
at all whole numbers plus one random offset, and a document is taken once for every
mark on it.  As documents are ordered by size, the words taken stay close to the
target whichever offset comes up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viroscope.llm.storage import read, stored, word_count

WEIGHTS = (5, 2, 1)         # of the sources in order of their names, repeating
TOTAL = 1.5                 # words of the mix over words of the corpus
MOST = 2.0                  # a source's target over its size, at most
UNIT = 1 << 32              # copies are counted in fractions of this, exactly
BLOCK = 50_000              # documents that are sorted together, about


def targets(sizes: DataFrame, weights=WEIGHTS, total: float = TOTAL, most: float = MOST) -> DataFrame:
    """Share ``total`` times all words among sources by weight, each at most ``most`` times its size.

    ``sizes`` has one row per ``source`` with its ``source_size``.  Sources that reach
    their limit leave the rest to the others.  These are the ones with the smallest limit
    per weight, so prefix sums in that order show where sharing settles.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    df = sizes.withColumn("weight", weight).withColumn("limit", most * F.col("source_size"))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = total * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    to_share = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    df = df.withColumn("share", left / to_share)
    # the first source below its limit sets the share per weight of all that follow
    settled = F.min(F.when(F.col("share") * F.col("weight") <= F.col("limit"), F.struct(
        F.col("limit") / F.col("weight"), F.col("source").isNull(), "source", "share"))).over(everything)["share"]
    return df.select("source", "source_size", F.least(
        F.col("limit"), F.coalesce(settled * F.col("weight"), F.col("limit"))).alias("target"))


def plan_mix(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
             seed: int = 0) -> DataFrame:
    """Decide how often each document goes into the mix.

    Adds ``size`` in words, the source's ``source_size`` and ``target``, ``copies`` and ``taken``
    (copies times size).  The same table gives the same mix.  A null source is a source
    like any other; a null text has no words and may be taken without adding any; repeated
    rows are drawn one by one.  Columns of ``docs`` with the name of an added one are replaced.

    No task sorts a whole source: prefix sums run over blocks of a source first (by size
    class and a hash of the row) and then within each block.  They are exact integers.
    """
    docs = docs.drop("size", "source_size", "target", "copies", "taken")
    blocks = max(1, docs.count() // BLOCK)
    sized = docs.withColumn("size", word_count(F.col(text))).withColumns({
        "_source": F.col(source), "_class": F.floor(F.log2(F.col("size") + 1) * 4).cast("int"),
        "_hash": F.xxhash64(key, "size", F.lit(seed))}).withColumn("_block", F.pmod("_hash", F.lit(blocks)))
    keys = ["_source", "_class", "_block"]
    cells = stored(sized.groupBy(*keys).agg(F.count("*").alias("n"), F.sum("size").alias("size")), "source-blocks")

    goals = targets(cells.groupBy(F.col("_source").alias("source")).agg(F.sum("size").alias("source_size")))
    units = F.round(F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)) * UNIT).cast("long")
    exact = "decimal(38,0)"
    earlier = Window.partitionBy("_source").orderBy("_class", "_block").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum(F.col("n").cast("decimal(19,0)") * F.col("units").cast("decimal(19,0)")).over(earlier),
                        F.lit(0)).cast(exact)
    offset = F.pmod(F.xxhash64("_source", F.lit(seed)), F.lit(UNIT)).cast(exact)
    starts = stored(cells.drop("size").join(goals.withColumn("units", units), F.col("_source").eqNullSafe(F.col("source")))
                    .select(*keys, "source_size", "target", "units",
                            F.pmod(before + offset, F.lit(UNIT).cast(exact)).cast("long").alias("start")), "block-starts")

    joined = sized.alias("d").join(starts.alias("s"), [F.col(f"d.{k}").eqNullSafe(F.col(f"s.{k}")) for k in keys]).select(
        "d.*", "s.source_size", "s.target", "s.units", "s.start")
    place = F.row_number().over(Window.partitionBy(*keys).orderBy("size", "_hash"))
    upto = F.col("start") + place * F.col("units")
    return joined.withColumn("_upto", upto).select(
        *docs.columns, "size", "source_size", "target",
        (F.floor(F.col("_upto") / UNIT) - F.floor((F.col("_upto") - F.col("units")) / UNIT)).cast("int").alias("copies"),
    ).withColumn("taken", F.col("copies") * F.col("size"))


def mix(planned: DataFrame) -> DataFrame:
    """Repeat every row of a plan as often as it is taken, without the plan's columns."""
    return planned.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).drop(
        "_copy", "size", "source_size", "target", "copies", "taken")


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Plan the mix of all ``documents``."""
    return plan_mix(read(spark, folder, "documents").select("doc_id", "text", "source")).drop("text")
