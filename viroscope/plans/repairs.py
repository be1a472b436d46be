"""Completing stored tables: stale values, missing vOTUs and explicit zeros."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viroscope.operators.merge import dense_ids, max_id
from viroscope.plans import lines as L
from viroscope.plans.load import accepted_only, conform
from viroscope.schemas import SCHEMAS
from viroscope.sources.tables import RawRuns, Warehouse


def recompute_stale_tpm(facts: DataFrame) -> DataFrame:
    """Fact rows with tpm derived from their sample's current rpkm.

    Reloads update rpkm but not tpm.  Both are counted in ten-thousandths here, so the
    quotient is exact and rounded once, half away from zero.
    """
    totals = facts.groupBy("sample_id").agg((F.sum("rpkm") * 10_000).cast("decimal(26,0)").alias("_total"))
    part = (F.abs("rpkm") * 10_000).cast("decimal(12,0)")
    units = F.expr("CAST(20000000000 AS DECIMAL(11,0))") * part + F.col("_total")
    quotient = F.call_function("div", units, F.col("_total") * 2).cast("decimal(18,0)") / 10_000
    tpm = F.when(F.col("rpkm").isNull(), None).when(F.col("_total") > 0, F.signum("rpkm").cast("int") * quotient).otherwise(0)
    return facts.join(totals, "sample_id").withColumn("tpm", tpm.cast(SCHEMAS["fact_votu_metrics"]["tpm"].dataType)).select(
        *facts.columns)


def missing_votus(wh: Warehouse) -> DataFrame:
    """Taxonomy rows, with declared defaults, for contigs that only the gene table names."""
    contigs = wh.genes.select("contig_id").distinct().join(wh.taxonomy.select("contig_id"), "contig_id", "left_anti")
    rows = dense_ids(contigs, "votu_id", ["contig_id"], max_id(wh.taxonomy, "votu_id"))
    return conform(rows, "dim_viral_taxonomy")


def undetected_metrics(raw: RawRuns, merged: Warehouse, status: DataFrame) -> DataFrame:
    """Zero rows for the vOTUs of a run that a mapped sample of the run does not show.

    ``merged`` is the warehouse after loading the runs.  Samples without a coverage file
    were not measured and get none.
    """
    files = raw.coverage.select("run_id", "source_path").distinct()
    mapped = accepted_only(L.listed_files(raw).join(files, ["run_id", "source_path"], "left_semi"), status).select(
        "run_id", F.col("listed_sample").alias("sample_name"))
    mapped = mapped.join(merged.samples.select("sample_name", "sample_id"), "sample_name")
    votus = (L.run_contigs(raw).select("run_id", "contig_id").join(merged.taxonomy.select("contig_id", "votu_id"), "contig_id")
             .join(merged.quality.select("contig_id", "quality_id"), "contig_id"))
    keys = ["sample_name", "contig_id", "sample_id", "votu_id", "quality_id"]
    due = mapped.join(votus, "run_id").select(*keys).distinct().join(
        merged.facts.select("sample_id", "votu_id"), ["sample_id", "votu_id"], "left_anti")
    rows = dense_ids(due, "metric_id", ["sample_id", "votu_id"], max_id(merged.facts, "metric_id"))
    return rows.select("sample_name", "contig_id", *[
        (F.col(f.name) if f.name in rows.columns else F.lit(0)).cast(f.dataType).alias(f.name)
        for f in SCHEMAS["fact_votu_metrics"].fields])
