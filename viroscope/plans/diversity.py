"""Diversity within samples, dissimilarity between them, and tests between cohorts."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viroscope.functions.counting import chance_drawn
from viroscope.operators.merge import dense_ids
from viroscope.schemas import CASE_COHORT, CONTROL_COHORT
from viroscope.sources.tables import Warehouse

RANK_BLOCK = 100_000        # ranks that one task of the adjustment looks at together
SAMPLE_BLOCK = 1_000        # samples with the same vOTU that meet under one join key


def _shares(wh: Warehouse) -> DataFrame:
    """Each detected vOTU's share ``p`` of its sample's summed rpkm."""
    amounts = wh.facts.filter(F.col("rpkm") > 0).groupBy("sample_id", "votu_id").agg(F.sum("rpkm").alias("_rpkm"))
    totals = amounts.groupBy("sample_id").agg(F.sum("_rpkm").cast("double").alias("_total"))
    return amounts.join(totals, "sample_id").select(
        "sample_id", "votu_id", (F.col("_rpkm").cast("double") / F.col("_total")).alias("p"))


def sample_diversity(wh: Warehouse) -> DataFrame:
    """Richness, Shannon and Simpson diversity and evenness of every sample."""
    measures = _shares(wh).groupBy("sample_id").agg(
        F.count("*").alias("_richness"),
        (0.0 - F.sum(F.col("p") * F.ln("p"))).alias("shannon"),
        (1.0 - F.sum(F.col("p") * F.col("p"))).alias("simpson"))
    return wh.samples.select("sample_id", "sample_name", "cohort_type").join(measures, "sample_id", "left").select(
        "sample_id", "sample_name", "cohort_type", F.coalesce("_richness", F.lit(0)).cast("bigint").alias("richness"),
        "shannon", "simpson",
        F.when(F.col("_richness") > 1, F.col("shannon") / F.ln("_richness")).alias("evenness"))


def rarefied_richness(wh: Warehouse, depth: int | None = None) -> DataFrame:
    """Number of vOTUs to expect in each sample if only ``depth`` of its reads had been taken.

    By default that is the smallest number of reads of any sample that has some.
    """
    reads = wh.facts.groupBy("sample_id", "votu_id").agg(F.sum(F.greatest("raw_read_count", F.lit(0))).alias("n")).filter("n > 0")
    totals = reads.groupBy("sample_id").agg(F.sum("n").alias("total_reads"), F.count("*").alias("richness"))
    known = wh.samples.select("sample_id", "sample_name", "cohort_type")
    limit = known.join(totals, "sample_id").agg(F.min("total_reads").alias("depth")) if depth is None else (
        wh.facts.sparkSession.range(1).select(F.lit(depth).cast("long").alias("depth")))
    samples = known.join(totals, "sample_id", "left").crossJoin(limit)          # one row
    expected = reads.join(samples.select("sample_id", "total_reads", "depth"), "sample_id").groupBy("sample_id").agg(
        F.sum(chance_drawn(F.col("n"), F.col("total_reads"), F.col("depth"))).alias("expected"))
    total = F.coalesce("total_reads", F.lit(0))
    return samples.join(expected, "sample_id", "left").select(
        "sample_id", "sample_name", "cohort_type", total.cast("bigint").alias("total_reads"),
        F.coalesce("richness", F.lit(0)).cast("bigint").alias("richness"), "depth",
        F.when(total >= F.col("depth"), F.coalesce("expected", F.lit(0.0))).alias("expected_richness"))


def sample_pair_dissimilarity(wh: Warehouse, block: int = SAMPLE_BLOCK) -> DataFrame:
    """Bray-Curtis dissimilarity of all pairs of samples that share a vOTU.

    Samples meet at the vOTUs they share only, and each task adds up its pairs before
    they are shuffled, so what moves grows with the result.  The samples of a widespread
    vOTU are dealt into blocks of about ``block``; every two blocks meet under a key of
    their own, so its pairs are spread over many tasks.
    """
    shares = _shares(wh).join(wh.samples.select("sample_id"), "sample_id")
    blocks = shares.groupBy("votu_id").agg(F.ceil(F.count("*") / block).cast("bigint").alias("_blocks"))
    shares = shares.join(blocks, "votu_id").withColumn("_own", F.pmod(F.xxhash64("sample_id"), "_blocks"))
    a = shares.select("votu_id", F.col("_own").alias("_first"), F.explode(F.expr("sequence(_own, _blocks - 1)")).alias("_second"),
                      F.col("sample_id").alias("_a"), F.col("p").alias("_pa"))
    b = shares.select("votu_id", F.explode(F.expr("sequence(0L, _own)")).alias("_first"), F.col("_own").alias("_second"),
                      F.col("sample_id").alias("_b"), F.col("p").alias("_pb"))
    pairs = a.join(b, ["votu_id", "_first", "_second"]).filter("_first < _second OR _a < _b").groupBy(
        F.least("_a", "_b").alias("sample_a"), F.greatest("_a", "_b").alias("sample_b")).agg(
        F.count("*").alias("shared_votus"), F.sum(F.least("_pa", "_pb")).alias("_common"))
    cohorts = wh.samples.select("sample_id", "cohort_type")
    return (pairs.join(cohorts.toDF("sample_a", "_cohort_a"), "sample_a")
            .join(cohorts.toDF("sample_b", "_cohort_b"), "sample_b")
            .select("sample_a", "sample_b", (F.col("_cohort_a") == F.col("_cohort_b")).alias("same_cohort"),
                    "shared_votus", F.greatest(F.lit(0.0), 1.0 - F.col("_common")).alias("bray_curtis")))


def two_sided_tail(z: Column) -> Column:
    """Chance that a standard normal value lies at least as far from 0 as ``z``.

    A power series near 0 and a continued fraction further out, both summed from their
    last term, keep the relative error below 1e-12 for tiny chances too.
    """
    x = F.abs(z) / math.sqrt(2)
    density = F.exp(-x * x) / math.sqrt(math.pi)
    steps = F.sequence(F.lit(80), F.lit(1), F.lit(-1))
    series = F.aggregate(steps, F.lit(1.0), lambda total, k: 1.0 + total * 2.0 * x * x / (2.0 * k + 1.0))
    fraction = F.aggregate(steps, x, lambda rest, k: x + k / 2.0 / rest)
    return F.when(x < 2, 1.0 - 2.0 * density * x * series).otherwise(density / fraction)


def adjusted(rows: DataFrame, p: str, key: str, out: str) -> DataFrame:
    """Add the Benjamini-Hochberg adjustment of the column ``p``, which has no nulls.

    Every value takes the least of ``p * n / rank`` from its own rank on.  The least value of
    later blocks of ranks comes from a small table, so no task sees all ranks.
    """
    ranked = dense_ids(rows, "_rank", [p, key], 0)
    ranked = ranked.crossJoin(ranked.agg(F.count("*").alias("_n"))).withColumns({
        "_scaled": F.col(p) * F.col("_n") / F.col("_rank"), "_block": F.floor(F.col("_rank") / RANK_BLOCK)})
    later = Window.orderBy(F.col("_block").desc()).rowsBetween(Window.unboundedPreceding, -1)
    blocks = ranked.groupBy("_block").agg(F.min("_scaled").alias("_least")).select(
        "_block", F.min("_least").over(later).alias("_later"))
    within = Window.partitionBy("_block").orderBy(F.col("_rank").desc())
    return ranked.join(blocks, "_block").withColumn(
        out, F.least(F.lit(1.0), F.min("_scaled").over(within), "_later")).drop(
        "_rank", "_n", "_scaled", "_block", "_later")


def votu_cohort_rank_test(wh: Warehouse) -> DataFrame:
    """Rank-sum test of every detected vOTU's abundance between the two cohorts.

    Only the samples that have a vOTU are ranked; all others tie at 0 and enter as one
    counted group.
    """
    samples = wh.samples.filter(F.col("cohort_type").isin(CASE_COHORT, CONTROL_COHORT)).select(
        "sample_id", (F.col("cohort_type") == CASE_COHORT).alias("case"))
    values = (wh.facts.select("sample_id", "votu_id", "rpkm").join(samples, "sample_id")
              .join(wh.taxonomy.select("votu_id"), "votu_id", "left_semi")
              .groupBy("votu_id", "sample_id", "case").agg(F.coalesce(F.max("rpkm"), F.lit(0)).alias("value")))
    sizes = values.select("sample_id", "case").distinct().agg(
        F.count_if("case").alias("n1"), F.count_if(~F.col("case")).alias("n2"))
    ties = values.filter("value != 0").groupBy("votu_id", "value").agg(
        F.count_if("case").alias("in_case"), F.count_if(~F.col("case")).alias("in_control"))
    zeros = ties.groupBy("votu_id").agg(F.sum("in_case").alias("c"), F.sum("in_control").alias("d")).crossJoin(sizes).select(
        "votu_id", F.lit(0).alias("value"), (F.col("n1") - F.col("c")).alias("in_case"),
        (F.col("n2") - F.col("d")).alias("in_control"))
    t = (F.col("in_case") + F.col("in_control")).cast("double")
    upto = F.sum("t").over(Window.partitionBy("votu_id").orderBy("value"))
    positive = F.col("value") > 0
    tested = (ties.unionByName(zeros).withColumn("t", t).withColumn("rank", upto - (F.col("t") - 1) / 2)
              .groupBy("votu_id").agg(
        F.sum(F.when(positive, F.col("in_case")).otherwise(0)).alias("detected_case"),
        F.sum(F.when(positive, F.col("in_control")).otherwise(0)).alias("detected_control"),
        F.sum(F.col("in_case") * F.col("rank")).alias("rank_sum"),
        F.sum(F.col("t") * F.col("t") * F.col("t") - F.col("t")).alias("tied"))
        .filter("detected_case + detected_control > 0").crossJoin(sizes))
    n1, n2 = F.col("n1").cast("double"), F.col("n2").cast("double")
    n = n1 + n2
    variance = n1 * n2 / 12 * (n + 1 - F.try_divide(F.col("tied"), n * (n - 1)))
    tested = tested.withColumn("u", F.col("rank_sum") - n1 * (n1 + 1) / 2).withColumn(
        "z", F.when(variance > 0, F.try_divide(F.col("u") - n1 * n2 / 2, F.sqrt(variance)))).withColumn(
        "p_value", two_sided_tail(F.col("z")))
    q = adjusted(tested.filter("p_value IS NOT NULL").select("votu_id", "p_value"), "p_value", "votu_id", "q_value")
    return (tested.join(wh.taxonomy.select("votu_id", "contig_id"), "votu_id")
            .join(q.select("votu_id", "q_value"), "votu_id", "left")
            .select("votu_id", "contig_id", "detected_case", "detected_control", "u", "z", "p_value", "q_value"))
