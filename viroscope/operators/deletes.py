"""Deleting vOTUs and samples with the schema's reference rules.

A vOTU or sample that abundance rows still use is refused (restrict); removing
a vOTU also removes its gene rows (cascade).  Refusal is decided before any
cascade.  The functions return the per-request report together with the
changed tables; nothing is modified in place.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viroscope.session import ensure_checkpoint_dir
from viroscope.sources.tables import Warehouse


@dataclass(frozen=True)
class DeleteResult:
    report: DataFrame
    warehouse: Warehouse


def delete_votus(wh: Warehouse, contigs: DataFrame) -> DeleteResult:
    """Remove the requested contigs (column ``contig_id``) and their genes,
    refusing any contig whose vOTU or quality id is used by a fact row."""
    ensure_checkpoint_dir(contigs.sparkSession)
    requested = contigs.select("contig_id").filter(F.col("contig_id").isNotNull()).distinct()
    tax = wh.taxonomy.select("contig_id", "votu_id")
    qual = wh.quality.select("contig_id", "quality_id")
    keys = (requested.join(tax, "contig_id", "left").join(qual, "contig_id", "left")
            .withColumn("_held", F.col("votu_id").isNotNull() | F.col("quality_id").isNotNull()))
    ids = wh.facts.select("votu_id", "quality_id")
    of_votus = ids.join(keys.select("votu_id"), "votu_id", "left_semi")
    by_votu = of_votus.groupBy("votu_id").agg(F.count(F.lit(1)).alias("_by_votu"))
    by_quality = ids.join(keys.select("quality_id"), "quality_id", "left_semi").groupBy("quality_id").agg(
        F.count(F.lit(1)).alias("_by_quality"))
    by_both = of_votus.groupBy("votu_id", "quality_id").agg(F.count(F.lit(1)).alias("_by_both"))
    zero = F.lit(0).cast("bigint")
    counted = (keys.join(by_votu, "votu_id", "left").join(by_quality, "quality_id", "left")
               .join(by_both, ["votu_id", "quality_id"], "left"))
    blocking = (F.coalesce(F.col("_by_votu"), zero) + F.coalesce(F.col("_by_quality"), zero)
                - F.coalesce(F.col("_by_both"), zero))
    decided = counted.select(
        "contig_id", blocking.cast("bigint").alias("blocking_facts"),
        F.when(~F.col("_held"), F.lit("absent")).when(blocking > 0, F.lit("refused"))
        .otherwise(F.lit("deleted")).alias("status")).checkpoint()
    deleted = decided.filter(F.col("status") == "deleted").select("contig_id")
    genes_per_contig = wh.genes.join(deleted, "contig_id", "left_semi").groupBy("contig_id").agg(
        F.count(F.lit(1)).alias("_genes"))
    report = decided.join(genes_per_contig, "contig_id", "left").select(
        "contig_id", "status", "blocking_facts", F.coalesce(F.col("_genes"), zero).alias("genes_removed"))
    changed = (wh.with_table("dim_viral_taxonomy", wh.taxonomy.join(deleted, "contig_id", "left_anti"))
               .with_table("dim_quality_benchmarks", wh.quality.join(deleted, "contig_id", "left_anti"))
               .with_table("dim_gene_annotations", wh.genes.join(deleted, "contig_id", "left_anti")))
    return DeleteResult(report, changed)


def delete_samples(wh: Warehouse, names: DataFrame) -> DeleteResult:
    """Remove the requested samples (column ``sample_name``), refusing any that
    fact rows still reference."""
    ensure_checkpoint_dir(names.sparkSession)
    requested = names.select("sample_name").filter(F.col("sample_name").isNotNull()).distinct()
    keyed = requested.join(wh.samples.select("sample_name", "sample_id"), "sample_name", "left")
    per_sample = wh.facts.select("sample_id").join(keyed.select("sample_id"), "sample_id", "left_semi").groupBy("sample_id").agg(F.count(F.lit(1)).alias("_facts"))
    counted = keyed.join(per_sample, "sample_id", "left").groupBy("sample_name").agg(
        F.max(F.col("sample_id").isNotNull()).alias("_held"),
        F.coalesce(F.sum("_facts"), F.lit(0)).cast("bigint").alias("blocking_facts"))
    report = counted.select(
        "sample_name",
        F.when(~F.col("_held"), F.lit("absent")).when(F.col("blocking_facts") > 0, F.lit("refused"))
        .otherwise(F.lit("deleted")).alias("status"),
        "blocking_facts").checkpoint()
    deleted = report.filter(F.col("status") == "deleted").select("sample_name")
    return DeleteResult(report, wh.with_table("dim_samples", wh.samples.join(deleted, "sample_name", "left_anti")))
