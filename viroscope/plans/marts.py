"""Summary marts over the warehouse: prevalence, per-sample, per-tier,
per-lineage and per-function views, cheap sketches and a wide vOTU profile.

As in :mod:`viroscope.plans.analyses`, fact and gene rows are reduced by
their foreign keys before the dimensions are joined, and distinct counts are
computed on pre-grouped keys so that a hot sample or vOTU is absorbed by
partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viroscope.plans.analyses import differential_abundance, gene_counts_by_contig, is_hallmark, is_known_function
from viroscope.schemas import CASE_COHORT, CONTROL_COHORT, HIGH_CONFIDENCE_TIERS
from viroscope.sources.tables import Warehouse

SUM = T.DecimalType(22, 4)
RPKM = T.DecimalType(12, 4)


def _facts_with_cohort(wh: Warehouse, *cols: str) -> DataFrame:
    return wh.facts.select("sample_id", *cols).join(wh.samples.select("sample_id", "cohort_type"), "sample_id")


def cohort_votu_prevalence(wh: Warehouse) -> DataFrame:
    """Per vOTU and cohort: samples detecting it (rpkm > 0) out of the cohort's samples."""
    detected = (_facts_with_cohort(wh, "votu_id", "rpkm").filter(F.col("rpkm") > 0)
                .select("votu_id", "cohort_type", "sample_id").distinct()
                .groupBy("votu_id", "cohort_type").agg(F.count(F.lit(1)).alias("n_detected"))
                .join(wh.taxonomy.select("votu_id", "contig_id"), "votu_id"))
    cohort_size = wh.samples.groupBy("cohort_type").agg(F.count_distinct("sample_id").alias("n_samples"))
    return detected.join(cohort_size, "cohort_type").select(
        "contig_id", "cohort_type", F.col("n_detected").cast("bigint"), F.col("n_samples").cast("bigint"),
        (F.col("n_detected") / F.col("n_samples")).cast("double").alias("prevalence"))


def votu_cohort_abundance_summary(wh: Warehouse) -> DataFrame:
    """Per vOTU and cohort: abundance statistics over the samples where it was observed."""
    per_votu = _facts_with_cohort(wh, "votu_id", "rpkm", "raw_read_count", "covered_fraction").groupBy(
        "votu_id", "cohort_type").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("rpkm").alias("_sum_rpkm"), F.count("rpkm").alias("_n_rpkm"),
        F.max("rpkm").alias("max_rpkm"),
        F.sum(F.col("raw_read_count").cast("bigint")).alias("total_reads"),
        F.sum("covered_fraction").alias("_sum_cov"), F.count("covered_fraction").alias("_n_cov"))
    joined = per_votu.join(wh.taxonomy.select("votu_id", "contig_id"), "votu_id")
    # A contig_id is unique in the taxonomy table, so per-votu rows are per-contig rows;
    # re-grouping keeps the result exact even if it were not.
    out = joined.groupBy("contig_id", "cohort_type").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("_sum_rpkm").alias("_sum_rpkm"), F.sum("_n_rpkm").alias("_n_rpkm"),
        F.max("max_rpkm").alias("max_rpkm"), F.sum("total_reads").alias("total_reads"),
        F.sum("_sum_cov").alias("_sum_cov"), F.sum("_n_cov").alias("_n_cov"))
    return out.select(
        "contig_id", "cohort_type", F.col("n_rows").cast("bigint"),
        (F.col("_sum_rpkm").cast("double") / F.col("_n_rpkm")).alias("mean_rpkm"),
        F.col("max_rpkm").cast(RPKM),
        F.col("total_reads").cast("bigint"),
        (F.col("_sum_cov").cast("double") / F.col("_n_cov")).alias("mean_covered_fraction"))


def sample_detection_summary(wh: Warehouse, tiers=HIGH_CONFIDENCE_TIERS) -> DataFrame:
    """Per sample: vOTUs with reads, total reads and rpkm, and high-confidence detections."""
    hc = wh.quality.filter(F.col("checkv_quality").isin(*tiers)).select("quality_id").distinct() \
        .withColumn("_hc", F.lit(True))
    facts = wh.facts.select("sample_id", "quality_id", "raw_read_count", "rpkm").join(hc, "quality_id", "left")
    with_reads = F.col("raw_read_count") > 0
    per_sample = facts.groupBy("sample_id").agg(
        F.count_if(with_reads).alias("n_votus"),
        F.sum(F.col("raw_read_count").cast("bigint")).alias("total_reads"),
        F.sum("rpkm").alias("total_rpkm"),
        F.count_if(with_reads & F.col("_hc").isNotNull()).alias("n_high_confidence"))
    zero = F.lit(0).cast("bigint")
    return wh.samples.select("sample_id", "sample_name", "cohort_type").join(per_sample, "sample_id", "left").select(
        "sample_id", "sample_name", "cohort_type",
        F.coalesce(F.col("n_votus"), zero).alias("n_votus"),
        F.coalesce(F.col("total_reads"), zero).alias("total_reads"),
        F.coalesce(F.col("total_rpkm"), F.lit(0)).cast(SUM).alias("total_rpkm"),
        F.coalesce(F.col("n_high_confidence"), zero).alias("n_high_confidence"))


def quality_tier_summary(wh: Warehouse) -> DataFrame:
    """Per quality tier: vOTUs, proviruses, mean completeness and detected vOTUs."""
    detected = wh.facts.filter(F.col("rpkm") > 0).select("quality_id").distinct().withColumn("_det", F.lit(True))
    q = wh.quality.select("quality_id", "checkv_quality", "provirus", "completeness").join(
        detected, "quality_id", "left")
    return q.groupBy("checkv_quality").agg(
        F.count(F.lit(1)).alias("n_votus"),
        F.count_if(F.col("provirus")).alias("n_provirus"),
        F.avg(F.col("completeness").cast("double")).alias("mean_completeness"),
        F.count_if(F.col("_det").isNotNull()).alias("n_detected"),
    ).select("checkv_quality", F.col("n_votus").cast("bigint"), F.col("n_provirus").cast("bigint"),
             "mean_completeness", F.col("n_detected").cast("bigint"))


def taxonomy_cohort_abundance(wh: Warehouse) -> DataFrame:
    """Per lineage and cohort: detected vOTUs, summed rpkm and share of the cohort's rpkm."""
    per_votu = _facts_with_cohort(wh, "votu_id", "rpkm").groupBy("votu_id", "cohort_type").agg(
        F.sum("rpkm").alias("_rpkm"), F.max(F.col("rpkm") > 0).alias("_detected"))
    joined = per_votu.join(wh.taxonomy.select("votu_id", "predicted_taxonomy"), "votu_id")
    per_lineage = joined.groupBy("predicted_taxonomy", "cohort_type").agg(
        F.count_if(F.col("_detected")).alias("n_votus"), F.sum("_rpkm").alias("total_rpkm"))
    cohort_total = joined.groupBy("cohort_type").agg(F.sum("_rpkm").alias("_cohort_rpkm"))
    return per_lineage.join(cohort_total, "cohort_type").select(
        "predicted_taxonomy", "cohort_type", F.col("n_votus").cast("bigint"),
        F.col("total_rpkm").cast(SUM),
        F.when(F.col("_cohort_rpkm") != 0, F.col("total_rpkm").cast("double") / F.col("_cohort_rpkm").cast("double"))
        .alias("share"))


def enrichment_pattern_summary(wh: Warehouse, tiers=HIGH_CONFIDENCE_TIERS) -> DataFrame:
    """Per differential-abundance class: vOTUs, high-confidence vOTUs and proviruses."""
    return differential_abundance(wh, ordered=False).groupBy("enrichment_pattern").agg(
        F.count(F.lit(1)).alias("n_votus"),
        F.count_if(F.col("checkv_quality").isin(*tiers)).alias("n_high_confidence"),
        F.count_if(F.col("provirus")).alias("n_provirus"))


def enriched_votu_functions(wh: Warehouse) -> DataFrame:
    """Known gene functions carried by the vOTUs of each differential-abundance class."""
    classes = differential_abundance(wh, ordered=False).select("contig_id", "enrichment_pattern")
    per_contig = wh.genes.filter(is_known_function()).groupBy("contig_id", "genomad_annotation").agg(
        F.count(F.lit(1)).alias("_genes"), F.count_if(is_hallmark()).alias("_hallmarks"))
    return per_contig.join(classes, "contig_id").groupBy("enrichment_pattern", "genomad_annotation").agg(
        F.count(F.lit(1)).alias("n_votus"), F.sum("_genes").alias("n_genes"),
        F.sum("_hallmarks").alias("n_hallmark_genes"),
    ).select("enrichment_pattern", "genomad_annotation", F.col("n_votus").cast("bigint"),
             F.col("n_genes").cast("bigint"), F.col("n_hallmark_genes").cast("bigint"))


def _detected_votus(wh: Warehouse, cohorts=(CASE_COHORT, CONTROL_COHORT)) -> DataFrame:
    """Per vOTU: whether some fact row with rpkm > 0 belongs to each cohort."""
    facts = _facts_with_cohort(wh, "votu_id", "rpkm").filter(F.col("rpkm") > 0)
    return facts.groupBy("votu_id").agg(
        *[F.max(F.col("cohort_type") == c).alias(f"_in_{i}") for i, c in enumerate(cohorts)])


def function_cohort_presence(wh: Warehouse) -> DataFrame:
    """Per known function: carrying vOTUs detected in each cohort."""
    carriers = (wh.genes.filter(is_known_function()).select("contig_id", "genomad_annotation").distinct()
                .join(wh.taxonomy.select("contig_id", "votu_id"), "contig_id"))
    joined = carriers.join(_detected_votus(wh), "votu_id")
    per_contig = joined.groupBy("genomad_annotation", "contig_id").agg(
        F.max("_in_0").alias("_nd"), F.max("_in_1").alias("_nt"))
    return per_contig.groupBy("genomad_annotation").agg(
        F.count_if(F.col("_nd")).alias("n_votus_nd"), F.count_if(F.col("_nt")).alias("n_votus_nt"),
    ).filter((F.col("n_votus_nd") + F.col("n_votus_nt")) > 0).select(
        "genomad_annotation", F.col("n_votus_nd").cast("bigint"), F.col("n_votus_nt").cast("bigint"))


def _cohort_max_rpkm(wh: Warehouse) -> DataFrame:
    facts = _facts_with_cohort(wh, "votu_id", "rpkm")
    return facts.groupBy("votu_id").agg(
        F.max(F.when(F.col("cohort_type") == CASE_COHORT, F.col("rpkm"))).alias("max_rpkm_nd"),
        F.max(F.when(F.col("cohort_type") == CONTROL_COHORT, F.col("rpkm"))).alias("max_rpkm_nt"))


def amr_gene_inventory(wh: Warehouse) -> DataFrame:
    """vOTUs carrying resistance-like genes, with quality, lineage and peak abundance."""
    amr = wh.genes.filter(F.col("amr_annotation").isNotNull()).groupBy("contig_id", "amr_annotation").agg(
        F.count(F.lit(1)).alias("n_genes"))
    tax = wh.taxonomy.select("contig_id", "votu_id", "predicted_taxonomy")
    # few vOTUs carry such genes; only their facts are aggregated
    carriers = tax.join(amr.select("contig_id"), "contig_id", "left_semi").select("votu_id")
    carried = wh.facts.join(carriers, "votu_id", "left_semi")
    return (amr.join(tax, "contig_id")
            .join(wh.quality.select("contig_id", "checkv_quality"), "contig_id", "left")
            .join(_cohort_max_rpkm(wh.with_table("fact_votu_metrics", carried)), "votu_id", "left")
            .select("contig_id", "amr_annotation", F.col("n_genes").cast("bigint"), "predicted_taxonomy",
                    "checkv_quality", F.col("max_rpkm_nd").cast(RPKM), F.col("max_rpkm_nt").cast(RPKM)))


def provirus_cohort_share(wh: Warehouse) -> DataFrame:
    """Per cohort: total rpkm, the part from proviruses, its share and detected proviruses."""
    facts = (_facts_with_cohort(wh, "votu_id", "quality_id", "rpkm")
             .join(wh.quality.select("quality_id", "provirus"), "quality_id"))
    per_votu = facts.groupBy("cohort_type", "votu_id").agg(
        F.sum("rpkm").alias("_rpkm"),
        F.sum(F.when(F.col("provirus"), F.col("rpkm"))).alias("_prov_rpkm"),
        F.max(F.col("provirus") & (F.col("rpkm") > 0)).alias("_prov_detected"))
    out = per_votu.groupBy("cohort_type").agg(
        F.sum("_rpkm").alias("total_rpkm"), F.sum("_prov_rpkm").alias("provirus_rpkm"),
        F.count_if(F.col("_prov_detected")).alias("n_provirus_votus"))
    provirus_rpkm = F.coalesce(F.col("provirus_rpkm"), F.lit(0)).cast(SUM)
    return out.select(
        "cohort_type", F.col("total_rpkm").cast(SUM).alias("total_rpkm"), provirus_rpkm.alias("provirus_rpkm"),
        F.when(F.col("total_rpkm") != 0, provirus_rpkm.cast("double") / F.col("total_rpkm").cast("double"))
        .alias("share"),
        F.col("n_provirus_votus").cast("bigint"))


def top_votus_by_rpkm(wh: Warehouse, k: int = 25) -> DataFrame:
    """The ``k`` vOTUs with the highest rpkm summed over all samples."""
    per_votu = wh.facts.groupBy("votu_id").agg(
        F.sum("rpkm").alias("_rpkm"), F.count_if(F.col("rpkm") > 0).alias("_n"))
    per_contig = per_votu.join(wh.taxonomy.select("votu_id", "contig_id"), "votu_id").groupBy("contig_id").agg(
        F.sum("_rpkm").cast(SUM).alias("total_rpkm"), F.sum("_n").cast("bigint").alias("n_samples"))
    return per_contig.orderBy(F.col("total_rpkm").desc(), "contig_id").limit(k)


def cluster_member_lookup(wh: Warehouse) -> DataFrame:
    """Every assembled contig with the vOTUs whose clusters hold it."""
    listed = F.filter(F.transform(F.split("cluster_members", ","), lambda name: F.btrim(name)), lambda name: name != "")
    names = F.array_distinct(F.concat(F.coalesce(listed, F.array().cast("array<string>")), F.array("contig_id")))
    members = wh.taxonomy.select("votu_id", "contig_id", F.explode(names).alias("member_contig"))
    counts = members.groupBy("member_contig").agg(F.count("*").alias("n_votus"))
    return members.join(counts, "member_contig").select(
        "member_contig", "votu_id", "contig_id", (F.col("member_contig") == F.col("contig_id")).alias("is_representative"),
        "n_votus")


def votu_profile_mart(wh: Warehouse) -> DataFrame:
    """One wide row per vOTU: quality, lineage, gene and hallmark counts,
    detection, cohort maxima and differential-abundance class."""
    base = wh.taxonomy.select("contig_id", "votu_id", "predicted_taxonomy").join(
        wh.quality.select("contig_id", "checkv_quality", "completeness", "virus_length_bp"), "contig_id")
    genes = gene_counts_by_contig(wh.genes).select("contig_id", "total_genes", "hallmark_genes")
    facts = (wh.facts.select("sample_id", "votu_id", "rpkm")
             .join(wh.samples.select("sample_id", "cohort_type"), "sample_id", "left").groupBy("votu_id").agg(
        F.max(F.when(F.col("cohort_type") == CASE_COHORT, F.col("rpkm"))).alias("_nd"),
        F.max(F.when(F.col("cohort_type") == CONTROL_COHORT, F.col("rpkm"))).alias("_nt"),
        F.count_if(F.col("rpkm") > 0).alias("_n_all")))
    classes = differential_abundance(wh, ordered=False).select("contig_id", "enrichment_pattern")
    zero = F.lit(0).cast("bigint")
    rpkm_zero = F.lit(0).cast(RPKM)
    return (base.join(genes, "contig_id", "left").join(facts, "votu_id", "left")
            .join(classes, "contig_id", "left")
            .select("contig_id", "checkv_quality", "completeness", "virus_length_bp", "predicted_taxonomy",
                    F.coalesce(F.col("total_genes"), zero).alias("total_genes"),
                    F.coalesce(F.col("hallmark_genes"), zero).alias("hallmark_genes"),
                    F.coalesce(F.col("_n_all"), zero).cast("bigint").alias("n_samples_detected"),
                    F.coalesce(F.col("_nd"), rpkm_zero).cast(RPKM).alias("rpkm_nd"),
                    F.coalesce(F.col("_nt"), rpkm_zero).cast(RPKM).alias("rpkm_nt"),
                    "enrichment_pattern"))


# --------------------------------------------------------------------------- sketches


def cohort_rpkm_quantiles(wh: Warehouse, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of detected rpkm per cohort.

    ``percentile_approx`` keeps a bounded Greenwald-Khanna summary per group,
    merged map-side, so a cohort's rows never meet in one task; its rank error
    is at most n / accuracy.
    """
    facts = _facts_with_cohort(wh, "rpkm").filter(F.col("rpkm") > 0)
    q = F.percentile_approx(F.col("rpkm").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return facts.groupBy("cohort_type").agg(F.count(F.lit(1)).alias("n_rows"), q.alias("_q")).select(
        "cohort_type", F.col("n_rows").cast("bigint"),
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def approx_distinct_votus_per_cohort(wh: Warehouse, rsd: float = 0.005) -> DataFrame:
    """Estimated distinct detected vOTUs per cohort (HyperLogLog++), with exact row counts."""
    facts = _facts_with_cohort(wh, "votu_id", "rpkm")
    detected = F.col("rpkm") > 0
    return facts.groupBy("cohort_type").agg(
        F.count_if(detected).alias("n_rows"),
        F.approx_count_distinct(F.when(detected, F.col("votu_id")), rsd).cast("double")
        .alias("distinct_votus_estimate"),
    ).select("cohort_type", F.col("n_rows").cast("bigint"), "distinct_votus_estimate")


def lineage_rollup(wh: Warehouse) -> DataFrame:
    """Abundance per cohort at every node of the lineage tree.

    Facts are summed per vOTU and then per whole lineage; only those few rows are repeated for the nodes above them.
    """
    cohorts = wh.samples.select("sample_id", "cohort_type")
    rpkm = F.coalesce("rpkm", F.lit(0).cast("decimal(12,4)"))
    votus = wh.facts.join(cohorts, "sample_id").groupBy("votu_id", "cohort_type").agg(
        F.sum(rpkm).alias("total"), F.max(F.when(rpkm > 0, 1).otherwise(0)).alias("detected"))
    lineage = F.coalesce("predicted_taxonomy", F.lit("Unclassified"))
    whole = votus.join(wh.taxonomy.select("votu_id", lineage.alias("whole")), "votu_id").groupBy("whole", "cohort_type").agg(
        F.sum("total").alias("total"), F.sum("detected").alias("n_votus"))
    names = F.split("whole", ";", -1)
    nodes = whole.select("whole", "cohort_type", "total", "n_votus", F.explode(F.transform(
        F.sequence(F.lit(1), F.size(names)), lambda n: F.struct(
            n.alias("level"), F.array_join(F.slice(names, 1, n), ";").alias("lineage")))).alias("node"))
    own = F.when(F.col("node.lineage") == F.col("whole"), F.col("total")).otherwise(0)
    sums = nodes.groupBy("node.lineage", "node.level", "cohort_type").agg(
        F.sum("n_votus").alias("n_votus"), F.sum("total").alias("total"), F.sum(own).alias("own"))
    cohort = whole.groupBy("cohort_type").agg(F.sum("total").alias("cohort_total"))
    return sums.join(cohort, "cohort_type").select(
        "lineage", "level", "cohort_type", "n_votus", F.col("total").cast("decimal(22,4)").alias("total_rpkm"),
        F.col("own").cast("decimal(22,4)").alias("direct_rpkm"),
        F.try_divide(F.col("total").cast("double"), F.col("cohort_total").cast("double")).alias("share"))
