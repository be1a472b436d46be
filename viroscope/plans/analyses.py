"""The standing analyses of the warehouse.

Each function takes a :class:`~viroscope.sources.tables.Warehouse` and returns
a lazy DataFrame; nothing is collected.  Thresholds are parameters with the
study's defaults.

Plan notes (they hold at any scale):

* Filters compare decimal columns with decimal literals, so they are pushed
  into the Parquet scan.
* Where an analysis groups fact or gene rows, it aggregates them by their
  foreign key *before* joining the dimensions, so the wide dimension columns
  meet one row per vOTU instead of one per observation.  Partial (map-side)
  aggregation then absorbs a hot key, such as a pooled sample holding a large
  share of all rows.
* The per-cohort ranking has only a handful of window partitions; it stays
  cheap because the rank filter is planned as a ``WindowGroupLimit`` that cuts
  each input partition to its top ranks before the shuffle.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viroscope.functions.scalar import (
    classify_enrichment,
    decimal_lit,
    exclusivity_bucket,
    json_fdr,
    json_topology,
    parse_classification,
    round_percent,
)
from viroscope.schemas import CASE_COHORT, CONTROL_COHORT, HALLMARK, HIGH_CONFIDENCE_TIERS, UNKNOWN_FUNCTIONS
from viroscope.sources.tables import Warehouse

RPKM = T.DecimalType(12, 4)


def _tier_filter(quality: DataFrame, tiers) -> DataFrame:
    return quality if tiers is None else quality.filter(F.col("checkv_quality").isin(*tiers))


def is_known_function(c="genomad_annotation"):
    col = F.col(c)
    return col.isNotNull() & ~col.isin(*UNKNOWN_FUNCTIONS)


def is_hallmark(c="virus_hallmark"):
    return F.col(c) == F.lit(HALLMARK)


# --------------------------------------------------------------------------- ranking


def cohort_abundance_ranking(wh: Warehouse, top_n: int = 10, min_coverage=Decimal("0.75"),
                             tiers=None) -> DataFrame:
    """Most abundant well-covered vOTU observations in each cohort.

    Fact rows with ``covered_fraction >= min_coverage`` and ``rpkm > 0`` whose
    sample, taxonomy and quality rows exist are ranked densely by rpkm within
    their cohort; ranks up to ``top_n`` are returned with all ties.  With
    ``tiers`` only observations of vOTUs in those quality tiers are ranked.

    Existence of the taxonomy and quality rows is tested with semi joins that
    carry only the keys; the wide dimension columns are joined to the few
    ranked rows at the end.  A dense rank does not depend on how often a row
    repeats, so this gives exactly the rows of joining first.
    """
    facts = wh.facts.filter(
        (F.col("covered_fraction") >= decimal_lit(min_coverage)) & (F.col("rpkm") > 0)
    ).select("sample_id", "votu_id", "quality_id", "rpkm", "raw_read_count", "covered_fraction")
    quality = _tier_filter(wh.quality, tiers)
    observed = (
        facts.join(wh.samples.select("sample_id", "cohort_type"), "sample_id")
        .join(wh.taxonomy.select("votu_id"), "votu_id", "left_semi")
        .join(quality.select("quality_id"), "quality_id", "left_semi")
    )
    window = Window.partitionBy("cohort_type").orderBy(F.col("rpkm").desc())
    ranked = observed.withColumn("abundance_rank", F.dense_rank().over(window)).filter(
        F.col("abundance_rank") <= top_n)
    return (
        ranked.join(wh.taxonomy.select("votu_id", "contig_id", "predicted_taxonomy"), "votu_id")
        .join(quality.select("quality_id", "checkv_quality", "completeness", "virus_length_bp"), "quality_id")
        .select(
            "cohort_type",
            F.col("abundance_rank").cast("bigint").alias("abundance_rank"),
            "contig_id", "checkv_quality", "completeness", "virus_length_bp", "rpkm", "raw_read_count",
            round_percent(F.col("covered_fraction")).alias("coverage_pct"),
            "predicted_taxonomy",
        )
        .orderBy("cohort_type", "abundance_rank", "contig_id")
    )


def cohort_abundance_high_confidence(wh: Warehouse, top_n: int = 10, min_coverage=Decimal("0.75"),
                                     tiers=HIGH_CONFIDENCE_TIERS) -> DataFrame:
    """The cohort ranking over observations of medium-quality-or-better vOTUs only."""
    return cohort_abundance_ranking(wh, top_n=top_n, min_coverage=min_coverage, tiers=tiers)


# --------------------------------------------------------------------------- genes


def gene_counts_by_contig(genes: DataFrame) -> DataFrame:
    """Per contig: gene rows, hallmark rows and the sorted distinct hallmark functions.

    The distinct set is bounded by the number of distinct functions, so even a
    contig holding a large share of all genes aggregates in bounded memory.
    """
    functions = F.array_sort(F.collect_set(F.when(is_hallmark(), F.col("genomad_annotation"))))
    return genes.groupBy("contig_id").agg(
        F.count(F.lit(1)).alias("total_genes"),
        F.count_if(is_hallmark()).alias("hallmark_genes"),
        functions.alias("_functions"),
    ).select(
        "contig_id", "total_genes", "hallmark_genes",
        F.when(F.size("_functions") > 0, F.array_join("_functions", "; ")).alias("hallmark_functions"),
    )


def hallmark_gene_inventory(wh: Warehouse, tiers=None) -> DataFrame:
    """Per vOTU with genes: gene count, hallmark gene count and hallmark functions."""
    quality = _tier_filter(wh.quality, tiers)
    counts = gene_counts_by_contig(wh.genes)
    return (
        counts.join(wh.taxonomy.select("contig_id", "predicted_taxonomy"), "contig_id")
        .join(quality.select("contig_id", "checkv_quality", "completeness"), "contig_id")
        .select("contig_id", "predicted_taxonomy", "checkv_quality", "completeness",
                "total_genes", "hallmark_genes", "hallmark_functions")
        .orderBy(F.col("hallmark_genes").desc(), F.col("total_genes").desc(), "contig_id")
    )


def hallmark_inventory_high_confidence(wh: Warehouse, tiers=HIGH_CONFIDENCE_TIERS) -> DataFrame:
    return hallmark_gene_inventory(wh, tiers=tiers)


def function_categories(genes: DataFrame, exact: bool = True, rsd: float = 0.01) -> DataFrame:
    """Per known function: gene rows, distinct contigs and whether any row is a hallmark."""
    votus = (F.count_distinct("contig_id").alias("votu_count") if exact
             else F.approx_count_distinct("contig_id", rsd).cast("double").alias("votu_count_estimate"))
    return genes.filter(is_known_function()).groupBy("genomad_annotation").agg(
        F.count(F.lit(1)).alias("gene_count"), votus, F.bool_or(is_hallmark()).alias("is_hallmark"))


def top_functional_categories(wh: Warehouse, limit: int = 25) -> DataFrame:
    """The ``limit`` most frequent known gene functions (ties go to the smaller name)."""
    return (function_categories(wh.genes)
            .orderBy(F.col("gene_count").desc(), "genomad_annotation").limit(limit)
            .select("genomad_annotation", "gene_count", "votu_count", "is_hallmark"))


def approx_top_functional_categories(wh: Warehouse, limit: int = 25, rsd: float = 0.01) -> DataFrame:
    """As :func:`top_functional_categories`, with a HyperLogLog++ estimate of the
    distinct vOTUs per function instead of an exact distinct count."""
    return (function_categories(wh.genes, exact=False, rsd=rsd)
            .orderBy(F.col("gene_count").desc(), "genomad_annotation").limit(limit)
            .select("genomad_annotation", "gene_count", "votu_count_estimate", "is_hallmark"))


# --------------------------------------------------------------------------- JSON


def json_annotation_extract(wh: Warehouse) -> DataFrame:
    """Topology and false-discovery rate from each vOTU's classification JSON.

    Every document is parsed once.  A non-numeric fdr text fails the job.
    """
    parsed = wh.taxonomy.filter(F.col("raw_genomad_annotations").isNotNull()).withColumn(
        "_doc", parse_classification(F.col("raw_genomad_annotations")))
    return parsed.select(
        "contig_id", "virus_score", "genome_type", "host_type", "predicted_taxonomy",
        json_topology(F.col("_doc")).alias("topology"),
        json_fdr(F.col("_doc")).alias("fdr"),
    )


def topology_summary(wh: Warehouse) -> DataFrame:
    """vOTUs per topology and genome type, with the range of their fdr values."""
    return json_annotation_extract(wh).groupBy("topology", "genome_type").agg(
        F.count(F.lit(1)).alias("n_votus"),
        F.count("fdr").alias("n_with_fdr"),
        F.min("fdr").alias("min_fdr"),
        F.max("fdr").alias("max_fdr"),
    )


# --------------------------------------------------------------------------- snapshot


def high_confidence_votus(wh: Warehouse, tiers=HIGH_CONFIDENCE_TIERS) -> DataFrame:
    """vOTUs of medium quality or better, with their taxonomy and quality columns."""
    quality = wh.quality.filter(F.col("checkv_quality").isin(*tiers)).select(
        "contig_id", "checkv_quality", "completeness", "virus_length_bp", "provirus",
        "gene_count", "viral_genes", "host_genes")
    return wh.taxonomy.select(
        "votu_id", "contig_id", "cluster_members", "virus_score", "predicted_taxonomy",
        "genome_type", "n_hallmarks",
    ).join(quality, "contig_id").select(
        "votu_id", "contig_id", "cluster_members", "virus_score", "predicted_taxonomy", "genome_type",
        "n_hallmarks", "checkv_quality", "completeness", "virus_length_bp", "provirus", "gene_count",
        "viral_genes", "host_genes")


# --------------------------------------------------------------------------- differential


def cohort_maxima(wh: Warehouse, case: str = CASE_COHORT, control: str = CONTROL_COHORT,
                  tiers=None) -> DataFrame:
    """Per vOTU (contig and its dimension attributes): maximum rpkm and maximum
    covered fraction in case and in control samples, taken independently.

    Facts are first reduced to one row per (votu_id, quality_id) with the
    cohort pivot, then joined to the dimensions.
    """
    samples = wh.samples.select("sample_id", "cohort_type")
    facts = wh.facts.select("sample_id", "votu_id", "quality_id", "rpkm", "covered_fraction")
    in_case, in_control = F.col("cohort_type") == case, F.col("cohort_type") == control
    per_key = facts.join(samples, "sample_id").groupBy("votu_id", "quality_id").agg(
        F.max(F.when(in_case, F.col("rpkm"))).alias("nd"),
        F.max(F.when(in_control, F.col("rpkm"))).alias("nt"),
        F.max(F.when(in_case, F.col("covered_fraction"))).alias("cov_nd"),
        F.max(F.when(in_control, F.col("covered_fraction"))).alias("cov_nt"),
    )
    quality = _tier_filter(wh.quality, tiers).select(
        "quality_id", "checkv_quality", "virus_length_bp", "provirus")
    joined = (per_key.join(wh.taxonomy.select("votu_id", "contig_id", "predicted_taxonomy"), "votu_id")
              .join(quality, "quality_id"))
    return joined.groupBy("contig_id", "predicted_taxonomy", "checkv_quality", "virus_length_bp",
                          "provirus").agg(
        F.max("nd").alias("nd"), F.max("nt").alias("nt"),
        F.max("cov_nd").alias("cov_nd"), F.max("cov_nt").alias("cov_nt"))


def differential_abundance(wh: Warehouse, case: str = CASE_COHORT, control: str = CONTROL_COHORT,
                           fold=2, tiers=None, ordered: bool = True) -> DataFrame:
    """Classes each vOTU as exclusive to, enriched in or shared between the cohorts."""
    m = cohort_maxima(wh, case, control, tiers)
    zero = F.lit(0).cast(RPKM)
    nd = F.coalesce(F.col("nd"), zero).cast(RPKM)
    nt = F.coalesce(F.col("nt"), zero).cast(RPKM)
    cov_zero = F.lit(0).cast(T.DecimalType(7, 6))
    out = m.select(
        "contig_id", "checkv_quality", "virus_length_bp", "provirus",
        nd.alias("rpkm_nd"), nt.alias("rpkm_nt"),
        "predicted_taxonomy",
        F.coalesce(F.col("cov_nd"), cov_zero).alias("_cov_nd"),
        F.coalesce(F.col("cov_nt"), cov_zero).alias("_cov_nt"),
    ).filter(F.col("rpkm_nd") + F.col("rpkm_nt") > 0).select(
        "contig_id", "checkv_quality", "virus_length_bp", "provirus", "rpkm_nd", "rpkm_nt",
        classify_enrichment(F.col("rpkm_nd"), F.col("rpkm_nt"), fold).alias("enrichment_pattern"),
        round_percent(F.col("_cov_nd")).alias("coverage_pct_nd"),
        round_percent(F.col("_cov_nt")).alias("coverage_pct_nt"),
        "predicted_taxonomy",
    )
    if not ordered:
        return out
    return out.orderBy(
        exclusivity_bucket(F.col("rpkm_nd"), F.col("rpkm_nt")),
        F.greatest("rpkm_nd", "rpkm_nt").desc(),
        "contig_id",
    )


def differential_abundance_high_confidence(wh: Warehouse, case: str = CASE_COHORT,
                                           control: str = CONTROL_COHORT, fold=2,
                                           tiers=HIGH_CONFIDENCE_TIERS) -> DataFrame:
    """Differential abundance over facts of medium-quality-or-better vOTUs only."""
    return differential_abundance(wh, case, control, fold, tiers=tiers)
