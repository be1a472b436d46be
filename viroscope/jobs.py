"""Runnable jobs: each takes a session and the folder holding the tables.

These are the entry points a scheduler calls.  Each reads the tables it needs
from ``folder`` (``{folder}/{table}.parquet``), runs one plan and returns the
result DataFrame; jobs that store results write them to a new folder under
the session's shared checkpoint folder, or to ``out`` when one is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viroscope.operators import deletes as D
from viroscope.operators import integrity as I
from viroscope.plans import analyses as A
from viroscope.plans import annotations as AN
from viroscope.plans import diversity as DV
from viroscope.plans import genes as GN
from viroscope.plans import lines as LN
from viroscope.plans import load as LD
from viroscope.plans import marts as M
from viroscope.plans import repairs as FX
from viroscope.plans import reports as RP
from viroscope.plans import runs as R
from viroscope.plans import validation as V
from viroscope.session import new_work_folder, snapshot_folder
from viroscope.sources import tsv
from viroscope.sources.sinks import commit_folder, materialize_view, write_along_curve, write_clustered, write_tables
from viroscope.sources.tables import read_raw, read_table, read_warehouse, table_path


def cohort_abundance_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return A.cohort_abundance_ranking(read_warehouse(spark, folder))


def cohort_abundance_high_confidence(spark: SparkSession, folder: str) -> DataFrame:
    return A.cohort_abundance_high_confidence(read_warehouse(spark, folder))


def hallmark_gene_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return A.hallmark_gene_inventory(read_warehouse(spark, folder))


def hallmark_inventory_high_confidence(spark: SparkSession, folder: str) -> DataFrame:
    return A.hallmark_inventory_high_confidence(read_warehouse(spark, folder))


def top_functional_categories(spark: SparkSession, folder: str) -> DataFrame:
    return A.top_functional_categories(read_warehouse(spark, folder))


def approx_top_functional_categories(spark: SparkSession, folder: str) -> DataFrame:
    return A.approx_top_functional_categories(read_warehouse(spark, folder))


def json_annotation_extract(spark: SparkSession, folder: str) -> DataFrame:
    return A.json_annotation_extract(read_warehouse(spark, folder))


def topology_summary(spark: SparkSession, folder: str) -> DataFrame:
    return A.topology_summary(read_warehouse(spark, folder))


def differential_abundance(spark: SparkSession, folder: str) -> DataFrame:
    return A.differential_abundance(read_warehouse(spark, folder))


def differential_abundance_high_confidence(spark: SparkSession, folder: str) -> DataFrame:
    return A.differential_abundance_high_confidence(read_warehouse(spark, folder))


# --------------------------------------------------------------------------- snapshot and marts


def _out(spark: SparkSession, label: str, out: str | None) -> str:
    return out or new_work_folder(spark, label)


def high_confidence_votus(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Store the high-confidence snapshot of a warehouse folder and return its rows.

    Running the job again replaces the snapshot; one with a repeated votu_id never does.
    """
    out = out or snapshot_folder(spark, folder)
    return materialize_view(A.high_confidence_votus(read_warehouse(spark, folder)),
                            table_path(out, "high_confidence_votus"), ["votu_id"])


def _mart(name):
    plan = getattr(M, name)

    def job(spark: SparkSession, folder: str) -> DataFrame:
        return plan(read_warehouse(spark, folder))

    job.__name__ = name
    job.__doc__ = plan.__doc__
    return job


cohort_votu_prevalence = _mart("cohort_votu_prevalence")
votu_cohort_abundance_summary = _mart("votu_cohort_abundance_summary")
sample_detection_summary = _mart("sample_detection_summary")
quality_tier_summary = _mart("quality_tier_summary")
taxonomy_cohort_abundance = _mart("taxonomy_cohort_abundance")
enrichment_pattern_summary = _mart("enrichment_pattern_summary")
enriched_votu_functions = _mart("enriched_votu_functions")
function_cohort_presence = _mart("function_cohort_presence")
amr_gene_inventory = _mart("amr_gene_inventory")
provirus_cohort_share = _mart("provirus_cohort_share")
top_votus_by_rpkm = _mart("top_votus_by_rpkm")
cohort_rpkm_quantiles = _mart("cohort_rpkm_quantiles")
approx_distinct_votus_per_cohort = _mart("approx_distinct_votus_per_cohort")
lineage_rollup = _mart("lineage_rollup")


def overlapping_genes(spark: SparkSession, folder: str) -> DataFrame:
    return GN.overlapping_genes(read_warehouse(spark, folder))


def hallmark_gene_runs(spark: SparkSession, folder: str) -> DataFrame:
    return GN.hallmark_gene_runs(read_warehouse(spark, folder))


def rarefied_richness(spark: SparkSession, folder: str, depth: int | None = None) -> DataFrame:
    return DV.rarefied_richness(read_warehouse(spark, folder), depth)


def annotation_json_profile(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Profile the classification documents; the invalid ones are set aside in a folder of their own."""
    parsed = AN.documents(read_warehouse(spark, folder))
    write_tables(spark, {"invalid_annotations": AN.invalid_documents(parsed)}, _out(spark, "invalid-annotations", out))
    return AN.annotation_json_profile(parsed)



def votu_profile_mart(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the wide per-vOTU profile as a table and return it."""
    path = table_path(_out(spark, "profile", out), "votu_profile_mart")
    write_clustered(M.votu_profile_mart(read_warehouse(spark, folder)), path, ["contig_id"])
    return spark.read.parquet(path)


def cluster_member_lookup(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write an index from cluster members to vOTUs, laid out by member, and return it."""
    path = table_path(_out(spark, "members", out), "cluster_member_lookup")
    write_clustered(M.cluster_member_lookup(read_warehouse(spark, folder)), path, ["member_contig"])
    return spark.read.parquet(path)


def sample_diversity(spark: SparkSession, folder: str) -> DataFrame:
    return DV.sample_diversity(read_warehouse(spark, folder))


def sample_pair_dissimilarity(spark: SparkSession, folder: str) -> DataFrame:
    return DV.sample_pair_dissimilarity(read_warehouse(spark, folder))


def votu_cohort_rank_test(spark: SparkSession, folder: str) -> DataFrame:
    return DV.votu_cohort_rank_test(read_warehouse(spark, folder))


# --------------------------------------------------------------------------- repairs


def recompute_stale_tpm(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the fact table with tpm that fits the current rpkm to a new folder and return it."""
    out = _out(spark, "tpm", out)
    write_tables(spark, {"fact_votu_metrics": FX.recompute_stale_tpm(read_warehouse(spark, folder).facts)}, out)
    return read_table(spark, out, "fact_votu_metrics")


def restore_missing_votus(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the taxonomy table with the vOTUs that only genes name; return the added rows."""
    wh = read_warehouse(spark, folder)
    added = FX.missing_votus(wh)
    write_tables(spark, {"dim_viral_taxonomy": wh.taxonomy.unionByName(added)}, _out(spark, "restored", out))
    return added


def fill_undetected_metrics(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Load all runs, write the facts with explicit zeros for undetected vOTUs; return the added rows."""
    raw, status = _raw_and_status(spark, folder)
    merged = LD.merge_runs(raw, read_warehouse(spark, folder), status)
    added = FX.undetected_metrics(raw, merged, status)
    write_tables(spark, {"fact_votu_metrics": merged.facts.unionByName(added.drop("sample_name", "contig_id"))},
                 _out(spark, "filled", out))
    return added


# --------------------------------------------------------------------------- integrity


def warehouse_integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    return I.warehouse_integrity_report(read_warehouse(spark, folder))


def orphan_rows(spark: SparkSession, folder: str) -> DataFrame:
    return I.orphan_rows(read_warehouse(spark, folder))


def duplicate_gene_rows(spark: SparkSession, folder: str) -> DataFrame:
    return I.duplicate_gene_rows(read_warehouse(spark, folder).genes)


def dedupe_gene_annotations(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the deduplicated gene table to a new folder and return it."""
    path = table_path(_out(spark, "dedupe", out), "dim_gene_annotations")
    write_clustered(I.dedupe_gene_annotations(read_warehouse(spark, folder).genes), path, ["contig_id"])
    return spark.read.parquet(path)


def cluster_warehouse_tables(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Rewrite facts ranged and sorted by (sample_id, votu_id), genes by contig and
    quality rows by tier, into a new folder; return the rewritten facts."""
    wh = read_warehouse(spark, folder)
    out = _out(spark, "clustered", out)
    layouts = {"fact_votu_metrics": ["sample_id", "votu_id"], "dim_gene_annotations": ["contig_id"],
               "dim_quality_benchmarks": ["checkv_quality", "contig_id"]}

    def write(staging: str) -> None:
        for name, df in wh.items():
            keys = layouts.get(name)
            if keys:
                write_clustered(df, table_path(staging, name), keys)
            else:
                df.write.parquet(table_path(staging, name))

    commit_folder(spark, out, write)
    return read_table(spark, out, "fact_votu_metrics")


def interleave_facts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Rewrite the facts so that a filter on samples and one on vOTUs both read few files; return them."""
    out = _out(spark, "interleaved", out)
    facts = read_table(spark, folder, "fact_votu_metrics")
    commit_folder(spark, out, lambda staging: write_along_curve(
        facts, table_path(staging, "fact_votu_metrics"), ["sample_id", "votu_id"]))
    return read_table(spark, out, "fact_votu_metrics")


def delete_votus(spark: SparkSession, folder: str, contigs: DataFrame, out: str | None = None) -> DataFrame:
    """Delete the requested contigs; write the changed tables to a new folder."""
    result = D.delete_votus(read_warehouse(spark, folder), contigs)
    out = _out(spark, "delete-votus", out)
    report = result.report
    write_tables(spark, [(n, result.warehouse.table(n)) for n in
                         ("dim_viral_taxonomy", "dim_quality_benchmarks", "dim_gene_annotations")]
                 + [("_delete_report", report)], out)
    return spark.read.parquet(table_path(out, "_delete_report"))


def delete_samples(spark: SparkSession, folder: str, names: DataFrame, out: str | None = None) -> DataFrame:
    """Delete the requested samples; write the changed sample table to a new folder."""
    result = D.delete_samples(read_warehouse(spark, folder), names)
    out = _out(spark, "delete-samples", out)
    write_tables(spark, [("dim_samples", result.warehouse.samples), ("_delete_report", result.report)], out)
    return spark.read.parquet(table_path(out, "_delete_report"))


# --------------------------------------------------------------------------- raw lines and validation


def validate_batch(spark: SparkSession, folder: str) -> DataFrame:
    return V.validate_batch(read_raw(spark, folder))


def list_violating_lines(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write every violating raw line to a quarantine folder and return them."""
    path = table_path(_out(spark, "quarantine", out), "violating_lines")
    found = V.violating_lines(read_raw(spark, folder))
    found.write.partitionBy("run_id").parquet(path)
    return spark.read.schema(found.schema).parquet(path).select("run_id", "source", "source_path", "line_no", "table_name", "rule",
                                           "value")


def skipped_lines_report(spark: SparkSession, folder: str) -> DataFrame:
    return RP.skipped_lines_report(read_raw(spark, folder))


def load_sample_counts(spark: SparkSession, folder: str) -> DataFrame:
    return RP.load_sample_counts(read_raw(spark, folder))


def scan_coverage_files(spark: SparkSession, folder: str) -> DataFrame:
    return LN.scan_coverage_files(read_raw(spark, folder))


def clean_votu_summary(spark: SparkSession, folder: str) -> DataFrame:
    return LN.clean_votu_summary(read_raw(spark, folder))


def collapse_summary_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return LD.collapse_summary_duplicates(read_raw(spark, folder))


def _raw_and_status(spark: SparkSession, folder: str):
    raw = read_raw(spark, folder)
    return raw, LD.validated_status(raw)


def assign_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    raw, status = _raw_and_status(spark, folder)
    stored = read_warehouse(spark, folder)
    merged = stored.with_table("dim_viral_taxonomy", LD.load_taxonomy(raw, stored.taxonomy, status)) \
        .with_table("dim_quality_benchmarks", LD.load_quality(raw, stored.quality, status))
    return LD.surrogate_keys(stored, merged)


def reload_change_report(spark: SparkSession, folder: str) -> DataFrame:
    raw, status = _raw_and_status(spark, folder)
    return RP.reload_change_report(raw, read_warehouse(spark, folder), status)


def metric_update_report(spark: SparkSession, folder: str) -> DataFrame:
    raw, status = _raw_and_status(spark, folder)
    return RP.metric_update_report(raw, read_warehouse(spark, folder), status)


def load_samples(spark: SparkSession, folder: str) -> DataFrame:
    raw, status = _raw_and_status(spark, folder)
    return LD.load_samples(raw, read_warehouse(spark, folder).samples, status)


def load_quality(spark: SparkSession, folder: str) -> DataFrame:
    raw, status = _raw_and_status(spark, folder)
    return LD.load_quality(raw, read_warehouse(spark, folder).quality, status)


def load_taxonomy(spark: SparkSession, folder: str) -> DataFrame:
    raw, status = _raw_and_status(spark, folder)
    return LD.load_taxonomy(raw, read_warehouse(spark, folder).taxonomy, status)


def load_metrics(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Merge kept coverage lines into the fact table, write it (without the
    name columns) to a new folder and return the merged rows with names."""
    raw, status = _raw_and_status(spark, folder)
    stored = read_warehouse(spark, folder)
    samples = LD.load_samples(raw, stored.samples, status)
    taxonomy = LD.load_taxonomy(raw, stored.taxonomy, status)
    quality = LD.load_quality(raw, stored.quality, status)
    facts = LD.load_metrics(raw, stored, samples, taxonomy, quality, status)
    out = _out(spark, "facts", out)
    write_tables(spark, {"fact_votu_metrics": facts}, out)
    return LD.with_names(read_table(spark, out, "fact_votu_metrics"), samples, taxonomy)


def load_genes(spark: SparkSession, folder: str) -> DataFrame:
    raw, status = _raw_and_status(spark, folder)
    return LD.load_genes(raw, read_warehouse(spark, folder).genes, status)


def load_genes_replacing(spark: SparkSession, folder: str) -> DataFrame:
    raw, status = _raw_and_status(spark, folder)
    return LD.load_genes_replacing(raw, read_warehouse(spark, folder).genes, status)


# --------------------------------------------------------------------------- whole loads


def load_warehouse(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return R.load_warehouse(spark, read_raw(spark, folder), read_warehouse(spark, folder),
                            _out(spark, "warehouse", out))


def load_tsv_run(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Load the run folders whose text lines are in ``tsv_lines`` into the stored warehouse."""
    return R.load_run_folders(spark, read_table(spark, folder, "tsv_lines"), read_warehouse(spark, folder),
                              new_work_folder(spark, "parsed-runs"), _out(spark, "warehouse", out))


def load_run_folder(spark: SparkSession, run_folder: str, run_id: int, folder: str, out: str | None = None) -> DataFrame:
    """Load one pipeline run's output folder into the warehouse stored in ``folder``."""
    return R.load_run_folders(spark, tsv.read_lines(spark, run_folder, run_id), read_warehouse(spark, folder),
                              new_work_folder(spark, "parsed-runs"), _out(spark, "warehouse", out))


def malformed_lines_report(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of run folders with more or fewer fields than their file's header."""
    return tsv.malformed_lines(read_table(spark, folder, "tsv_lines"))


def load_dry_run(spark: SparkSession, folder: str) -> DataFrame:
    return R.load_dry_run(read_raw(spark, folder))


def load_new_warehouse(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return R.load_new_warehouse(spark, read_raw(spark, folder), _out(spark, "new-warehouse", out))


def load_and_refresh(spark: SparkSession, folder: str, out: str | None = None, snapshot: str | None = None) -> DataFrame:
    """Load all runs, write the standing analyses and refresh the snapshot that :func:`high_confidence_votus` stores."""
    return R.load_and_refresh(spark, read_raw(spark, folder), read_warehouse(spark, folder),
                              _out(spark, "refresh", out),
                              table_path(snapshot or snapshot_folder(spark, folder), "high_confidence_votus"))


def load_resume(spark: SparkSession, raw_folder: str, stored_folder: str, out: str | None = None,
                last_run: int | None = None) -> DataFrame:
    """Apply the runs of ``raw_folder`` not yet merged into ``stored_folder``."""
    return R.load_resume(spark, read_raw(spark, raw_folder), stored_folder, _out(spark, "resume", out), last_run)


def high_confidence_refresh_diff(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Load all runs into a new folder and compare the snapshot before and after."""
    out = _out(spark, "warehouse", out)
    R.load_warehouse(spark, read_raw(spark, folder), read_warehouse(spark, folder), out)
    return RP.high_confidence_refresh_diff(read_warehouse(spark, folder), read_warehouse(spark, out))
