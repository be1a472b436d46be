"""Reports about a load: what it skips, what it counts and what it changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viroscope.plans import lines as L
from viroscope.plans.analyses import high_confidence_votus
from viroscope.plans.load import (
    QUALITY_UPDATES,
    TAXONOMY_UPDATES,
    metric_changes,
    quality_changes,
    taxonomy_changes,
)
from viroscope.plans.validation import run_ids
from viroscope.sources.tables import RawRuns, Warehouse


def skipped_lines_report(raw: RawRuns) -> DataFrame:
    """Per run and reason, the inputs a load passes over without error."""
    cov = L.coverage_lines(raw)
    cov_reason = (F.when(~F.col("listed"), F.lit("coverage_unlisted_sample"))
                  .when(~F.col("known"), F.lit("coverage_unknown_contig")))
    coverage = cov.select("run_id", cov_reason.alias("reason")).filter(F.col("reason").isNotNull())
    genes = L.gene_lines(raw).select("run_id", F.col("skip_reason").alias("reason")).filter(
        F.col("reason").isNotNull())
    files = raw.coverage.select("run_id", "source_path").distinct()
    no_file = (L.listed_files(raw).join(files, ["run_id", "source_path"], "left_anti")
               .select("run_id", F.lit("coverage_file_missing").alias("reason")))
    lines = coverage.unionByName(genes).unionByName(no_file).groupBy("run_id", "reason").agg(
        F.count(F.lit(1)).alias("n"))
    runs = run_ids(raw)
    absent = None
    for reason, table in (("manifest_missing", raw.manifest), ("summary_missing", raw.summary)):
        part = runs.join(table.select("run_id").distinct(), "run_id", "left_anti").select(
            "run_id", F.lit(reason).alias("reason"), F.lit(1).cast("bigint").alias("n"))
        absent = part if absent is None else absent.unionByName(part)
    return lines.unionByName(absent).select("run_id", "reason", F.col("n").cast("bigint"))


def load_sample_counts(raw: RawRuns) -> DataFrame:
    """Per run and listed sample: whether its coverage file exists, its lines
    and how many of them the load keeps."""
    per_file = L.coverage_lines(raw).filter("listed").groupBy("run_id", "source_path").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("known")).alias("kept"))
    return L.listed_files(raw).join(per_file, ["run_id", "source_path"], "left").select(
        "run_id", F.col("listed_sample").alias("sample_name"),
        F.col("lines").isNotNull().alias("file_present"),
        F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.col("kept"), F.lit(0)).cast("bigint").alias("kept"),
    )


def _differs(pairs) -> F.Column:
    out = F.lit(False)
    for old, new in pairs:
        out = out | ~F.col(old).eqNullSafe(F.col(new))
    return out


def reload_change_report(raw: RawRuns, stored: Warehouse, status: DataFrame) -> DataFrame:
    """Old and new updated values of stored vOTUs that accepted runs re-report."""
    q_new = quality_changes(raw, status).select(
        "contig_id", *[F.col(c).alias(f"new_{c}") for c in QUALITY_UPDATES])
    t_new = taxonomy_changes(raw, status).select(
        "contig_id", *[F.col(c).alias(f"new_{c}") for c in TAXONOMY_UPDATES])
    q_old = stored.quality.select("contig_id", *[F.col(c).alias(f"old_{c}") for c in QUALITY_UPDATES])
    t_old = stored.taxonomy.select("contig_id", *[F.col(c).alias(f"old_{c}") for c in TAXONOMY_UPDATES])
    out = (q_old.join(q_new, "contig_id").join(t_old, "contig_id", "left").join(t_new, "contig_id", "left"))
    cols = ("checkv_quality", "completeness", "virus_score", "predicted_taxonomy")
    return out.select(
        "contig_id",
        *[F.col(f"{p}_{c}") for c in cols for p in ("old", "new")],
        _differs([(f"old_{c}", f"new_{c}") for c in cols]).alias("changed"),
    )


def metric_update_report(raw: RawRuns, stored: Warehouse, status: DataFrame) -> DataFrame:
    """Stored (sample, vOTU) metrics that the load overwrites, old against new.

    tpm is the stored value: the load leaves it as it was.
    """
    changes = (metric_changes(raw, status)
               .join(stored.samples.select("sample_name", "sample_id"), "sample_name")
               .join(stored.taxonomy.select("contig_id", "votu_id"), "contig_id")
               .select("sample_name", "contig_id", "sample_id", "votu_id", "rpkm", "raw_read_count",
                       "covered_fraction"))
    facts = stored.facts.select("sample_id", "votu_id", "rpkm", "raw_read_count", "covered_fraction", "tpm")
    old = facts.select("sample_id", "votu_id", *[F.col(c).alias(f"old_{c}") for c in
                                                 ("rpkm", "raw_read_count", "covered_fraction")], "tpm")
    return changes.join(old, ["sample_id", "votu_id"]).select(
        "sample_name", "contig_id",
        "old_rpkm", F.col("rpkm").alias("new_rpkm"),
        "old_raw_read_count", F.col("raw_read_count").alias("new_raw_read_count"),
        "old_covered_fraction", F.col("covered_fraction").alias("new_covered_fraction"),
        "tpm",
    )


def snapshot_diff(before: DataFrame, after: DataFrame, key: str = "contig_id") -> DataFrame:
    """Rows that differ between two snapshots: entered, left or changed."""
    cols = [c for c in before.columns if c != key]
    b = before.select(key, *[F.col(c).alias(f"b_{c}") for c in cols], F.lit(True).alias("_b"))
    a = after.select(key, *[F.col(c).alias(f"a_{c}") for c in cols], F.lit(True).alias("_a"))
    joined = b.join(a, key, "full_outer")
    change = (F.when(F.col("_b").isNull(), F.lit("entered"))
              .when(F.col("_a").isNull(), F.lit("left"))
              .when(_differs([(f"b_{c}", f"a_{c}") for c in cols]), F.lit("changed")))
    return joined.select(key, change.alias("change"), F.col("b_checkv_quality").alias("old_checkv_quality"),
                         F.col("a_checkv_quality").alias("new_checkv_quality")).filter(
        F.col("change").isNotNull())


def high_confidence_refresh_diff(before: Warehouse, after: Warehouse) -> DataFrame:
    """How refreshing the high-confidence snapshot after a load changes it."""
    return snapshot_diff(high_confidence_votus(before), high_confidence_votus(after))
