"""Merging accepted pipeline runs into the warehouse.

Runs apply in ascending ``run_id``, lines in ``line_no`` order, each run all
or nothing.  Every validation rule looks at one line at a time, so whether a
run is accepted does not depend on what earlier runs left behind; and the net
effect of applying accepted runs one after another is, per key, "first line
for insert-only columns, last line for updated columns" over all of their
lines together.  The load therefore merges all accepted runs in one set-based
pass instead of looping over runs:

1. ``run_status`` validates every run (see :mod:`viroscope.plans.validation`);
2. samples, quality and taxonomy rows are collapsed per natural key and
   upserted, new keys receiving dense surrogate ids in first-seen order;
3. kept coverage lines resolve their three keys against the merged
   dimensions and are upserted per (sample, vOTU);
4. kept gene lines are appended (or replace a reloaded contig's genes).

Which columns an upsert updates follows the study's loader: cohort and
accession for samples; tier and completeness for quality; score and lineage
for taxonomy; mean depth, rpkm, read count and covered fraction for facts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viroscope.functions.cleaning import present
from viroscope.operators.merge import collapse_duplicates, dense_ids, max_id, split_changes
from viroscope.plans import lines as L
from viroscope.plans.validation import run_ids, run_status
from viroscope.schemas import DEFAULTS, ID_COLUMNS, SCHEMAS
from viroscope.session import at_once
from viroscope.sources.tables import RawRuns, Warehouse

SAMPLE_UPDATES = ("cohort_type", "read_accession")
QUALITY_UPDATES = ("checkv_quality", "completeness")
TAXONOMY_UPDATES = ("virus_score", "predicted_taxonomy")
METRIC_UPDATES = ("mean_depth", "rpkm", "raw_read_count", "covered_fraction")
LINE_ORDER = ("run_id", "line_no")


def _cols(table: str) -> list[str]:
    return [f.name for f in SCHEMAS[table].fields]


def accepted_only(df: DataFrame, status: DataFrame) -> DataFrame:
    return df.join(status.filter("accepted").select("run_id"), "run_id", "left_semi")


def conform(df: DataFrame, table: str) -> DataFrame:
    """``df`` in the declared columns and types of ``table``; a column that it lacks takes its default, or null."""
    defaults = DEFAULTS[table]
    return df.select(*[
        (F.col(f.name) if f.name in df.columns else F.lit(defaults.get(f.name))).cast(f.dataType).alias(f.name)
        for f in SCHEMAS[table].fields])


def _merge(stored: DataFrame, changes: DataFrame, table: str, keys: list[str], update_cols, order_cols,
           generated: dict[str, Column] | None = None) -> DataFrame:
    """``table`` after ``changes``: stored keys take ``update_cols``, new keys get dense ids above the stored maximum.

    ``generated`` holds further columns of new rows.
    """
    updated, new = split_changes(stored, changes, keys, update_cols)
    id_col = ID_COLUMNS[table]
    new = dense_ids(new.withColumns(generated or {}), id_col, order_cols, max_id(stored, id_col))
    return conform(updated, table).unionByName(conform(new, table))


# --------------------------------------------------------------------------- dimensions


def sample_changes(raw: RawRuns, status: DataFrame) -> DataFrame:
    lines = accepted_only(L.manifest_lines(raw), status).filter(F.col("sample_name").isNotNull())
    return collapse_duplicates(lines, ["sample_name"], LINE_ORDER, SAMPLE_UPDATES, SAMPLE_UPDATES)


def load_samples(raw: RawRuns, stored: DataFrame, status: DataFrame) -> DataFrame:
    """Merged sample table: stored names update cohort and accession, new names
    are inserted with a new id, a random UUID, the load time and defaults."""
    return _merge(stored, sample_changes(raw, status), "dim_samples", ["sample_name"], SAMPLE_UPDATES,
                  ["first_run_id", "first_line_no"],
                  {"sample_uuid": F.expr("uuid()"), "created_at": F.current_timestamp()})


def summary_lines(raw: RawRuns, status: DataFrame | None = None) -> DataFrame:
    """Cleaned summary lines (of accepted runs when ``status`` is given) with a contig."""
    lines = raw.summary.select("run_id", "line_no", *L.summary_values())
    if status is not None:
        lines = accepted_only(lines, status)
    return lines.filter(F.col("contig_id").isNotNull())


def quality_changes(raw: RawRuns, status: DataFrame | None) -> DataFrame:
    insert = [c for c in L.QUALITY_COLUMNS if c != "contig_id"]
    return collapse_duplicates(summary_lines(raw, status), ["contig_id"], LINE_ORDER, insert, QUALITY_UPDATES)


def taxonomy_changes(raw: RawRuns, status: DataFrame | None) -> DataFrame:
    insert = [c for c in L.TAXONOMY_COLUMNS if c != "contig_id"]
    return collapse_duplicates(summary_lines(raw, status), ["contig_id"], LINE_ORDER, insert, TAXONOMY_UPDATES)


def load_quality(raw: RawRuns, stored: DataFrame, status: DataFrame, changes: DataFrame | None = None) -> DataFrame:
    """Merged quality table; ``changes`` overrides the collapsed summary lines."""
    changes = quality_changes(raw, status) if changes is None else changes
    return _merge(stored, changes, "dim_quality_benchmarks", ["contig_id"], QUALITY_UPDATES,
                  ["first_run_id", "first_line_no"])


def load_taxonomy(raw: RawRuns, stored: DataFrame, status: DataFrame, changes: DataFrame | None = None) -> DataFrame:
    """Merged taxonomy table; ``changes`` overrides the collapsed summary lines."""
    changes = taxonomy_changes(raw, status) if changes is None else changes
    return _merge(stored, changes, "dim_viral_taxonomy", ["contig_id"], TAXONOMY_UPDATES,
                  ["first_run_id", "first_line_no"])


def collapse_summary_duplicates(raw: RawRuns) -> DataFrame:
    """Per run and contig: first line's values with the last line's tier,
    completeness, score and lineage, and the number of lines."""
    updates = ("checkv_quality", "completeness", "virus_score", "predicted_taxonomy")
    insert = ("virus_length_bp", "provirus", "gene_count", "cluster_members", "genome_type", "host_type")
    out = collapse_duplicates(summary_lines(raw), ["run_id", "contig_id"], ["line_no"], insert, updates,
                              count_col="n_lines")
    return out.select("run_id", "contig_id", F.col("n_lines").cast("bigint"), "checkv_quality", "completeness",
                      "virus_length_bp", "provirus", "gene_count", "virus_score", "predicted_taxonomy",
                      "cluster_members", "genome_type", "host_type")


def surrogate_keys(stored: Warehouse, merged: Warehouse) -> DataFrame:
    """Per merged contig: its vOTU and quality ids and whether it is new."""
    t = merged.taxonomy.select("contig_id", "votu_id")
    q = merged.quality.select("contig_id", "quality_id")
    known = (stored.taxonomy.select("contig_id").unionByName(stored.quality.select("contig_id"))
             .distinct().withColumn("_known", F.lit(True)))
    return (t.join(q, "contig_id", "full_outer").join(known, "contig_id", "left")
            .select("contig_id", "votu_id", "quality_id", F.col("_known").isNull().alias("is_new")))


# --------------------------------------------------------------------------- facts


def kept_coverage(raw: RawRuns, status: DataFrame) -> DataFrame:
    """Kept coverage lines of accepted runs with typed measures."""
    return accepted_only(L.coverage_lines(raw).filter("kept"), status).select(
        "run_id", "source_path", "line_no", F.col("sample").alias("sample_name"),
        F.col("contig").alias("contig_id"), *[dst for _, dst, _ in L.COVERAGE_MEASURES])


def metric_changes(raw: RawRuns, status: DataFrame) -> DataFrame:
    """Per (sample, contig): the net measures of its kept lines over accepted runs."""
    insert = [dst for _, dst, _ in L.COVERAGE_MEASURES]
    return collapse_duplicates(kept_coverage(raw, status), ["sample_name", "contig_id"],
                               ("run_id", "source_path", "line_no"), insert, METRIC_UPDATES)


def load_metrics(raw: RawRuns, stored: Warehouse, samples: DataFrame, taxonomy: DataFrame, quality: DataFrame,
                 status: DataFrame, changes: DataFrame | None = None) -> DataFrame:
    """Merged fact rows, one per (sample, vOTU).

    ``changes`` (per sample_name and contig_id, as :func:`metric_changes`
    returns) overrides the collapsed coverage lines.
    """
    changes = metric_changes(raw, status) if changes is None else changes
    changes = (changes
               .join(samples.select("sample_name", "sample_id"), "sample_name")
               .join(taxonomy.select("contig_id", "votu_id"), "contig_id")
               .join(quality.select("contig_id", "quality_id"), "contig_id")
               .drop("sample_name", "contig_id"))
    return _merge(stored.facts, changes, "fact_votu_metrics", ["sample_id", "votu_id"], METRIC_UPDATES,
                  ["first_run_id", "first_source_path", "first_line_no"])


def with_names(facts: DataFrame, samples: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Fact rows with their sample name and contig."""
    return (facts.join(samples.select("sample_id", "sample_name"), "sample_id", "left")
            .join(taxonomy.select("votu_id", "contig_id"), "votu_id", "left")
            .select("sample_name", "contig_id", *_cols("fact_votu_metrics")))


# --------------------------------------------------------------------------- genes


def kept_genes(raw: RawRuns, status: DataFrame) -> DataFrame:
    return accepted_only(L.gene_lines(raw).filter("kept"), status).select("run_id", "line_no", *L.GENE_COLUMNS)


def new_gene_rows(lines: DataFrame, stored: DataFrame) -> DataFrame:
    return conform(dense_ids(lines, "gene_id", LINE_ORDER, max_id(stored, "gene_id")), "dim_gene_annotations")


def load_genes(raw: RawRuns, stored: DataFrame, status: DataFrame) -> DataFrame:
    """Stored gene rows plus one new row per kept line of an accepted run."""
    return conform(stored, "dim_gene_annotations").unionByName(new_gene_rows(kept_genes(raw, status), stored))


def load_genes_replacing(raw: RawRuns, stored: DataFrame, status: DataFrame) -> DataFrame:
    """Gene rows where a contig's genes are those of the last accepted run that
    reports it; contigs no accepted run reports keep their stored rows."""
    lines = kept_genes(raw, status)
    latest = lines.groupBy("contig_id").agg(F.max("run_id").alias("_latest"))
    newest = lines.join(latest, "contig_id").filter(F.col("run_id") == F.col("_latest")).drop("_latest")
    kept_stored = stored.join(latest.select("contig_id"), "contig_id", "left_anti")
    return conform(kept_stored, "dim_gene_annotations").unionByName(new_gene_rows(newest, stored))


# --------------------------------------------------------------------------- whole load


def merge_runs(raw: RawRuns, stored: Warehouse, status: DataFrame, replace_genes: bool = False) -> Warehouse:
    """The merged warehouse after all accepted runs (lazy apart from id numbering)."""
    samples, quality, taxonomy, genes = at_once(
        raw.manifest.sparkSession,
        lambda: load_samples(raw, stored.samples, status),
        lambda: load_quality(raw, stored.quality, status),
        lambda: load_taxonomy(raw, stored.taxonomy, status),
        lambda: (load_genes_replacing if replace_genes else load_genes)(raw, stored.genes, status))
    facts = load_metrics(raw, stored, samples, taxonomy, quality, status)
    return Warehouse(samples=samples, quality=quality, taxonomy=taxonomy, genes=genes, facts=facts)


def run_report(raw: RawRuns, status: DataFrame) -> DataFrame:
    """One row per run: status and the counts of samples, vOTUs, metric lines,
    gene lines and violations (counted the same way for rejected runs)."""
    samples = (L.manifest_lines(raw).filter(F.col("sample_name").isNotNull()).groupBy("run_id")
               .agg(F.count_distinct("sample_name").alias("samples")))
    votus = (raw.summary.select("run_id", present("representative_sequence").alias("c"))
             .filter(F.col("c").isNotNull()).groupBy("run_id").agg(F.count_distinct("c").alias("votus")))
    metrics = L.coverage_lines(raw).filter("kept").groupBy("run_id").agg(F.count(F.lit(1)).alias("metrics"))
    genes = L.gene_lines(raw).filter("kept").groupBy("run_id").agg(F.count(F.lit(1)).alias("genes"))
    out = status
    for part in (samples, votus, metrics, genes):
        out = out.join(part, "run_id", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "run_id",
        F.when(F.col("accepted"), F.lit("loaded")).otherwise(F.lit("rejected")).alias("status"),
        *[F.coalesce(F.col(c).cast("bigint"), zero).alias(c) for c in ("samples", "votus", "metrics", "genes")],
        F.col("violations").cast("bigint"),
    )


def missing_inputs(raw: RawRuns) -> DataFrame:
    """Per run, each input it lacks: manifest, summary, gene table, or a listed
    sample's coverage file (named by the sample)."""
    runs = run_ids(raw)
    out = None
    for name, table in (("manifest", raw.manifest), ("summary", raw.summary), ("genes", raw.genes)):
        part = runs.join(table.select("run_id").distinct(), "run_id", "left_anti").select(
            "run_id", F.lit(name).alias("input"), F.lit(None).cast("string").alias("sample"))
        out = part if out is None else out.unionByName(part)
    files = raw.coverage.select("run_id", "source_path").distinct()
    no_file = L.listed_files(raw).join(files, ["run_id", "source_path"], "left_anti").select(
        "run_id", F.lit("coverage").alias("input"), F.col("listed_sample").alias("sample"))
    return out.unionByName(no_file)


def filter_runs(raw: RawRuns, after: int | None = None, upto: int | None = None) -> RawRuns:
    """Restrict the raw tables to runs with ``after < run_id <= upto``."""
    def keep(df: DataFrame) -> DataFrame:
        cond = F.lit(True)
        if after is not None:
            cond = cond & (F.col("run_id") > after)
        if upto is not None:
            cond = cond & (F.col("run_id") <= upto)
        return df.filter(cond)
    return RawRuns(keep(raw.manifest), keep(raw.summary), keep(raw.coverage), keep(raw.genes))


def validated_status(raw: RawRuns) -> DataFrame:
    """Run status, computed once so that every merge step sees one fixed decision.

    The status has one row per pipeline run, so it is small metadata: it is
    brought to the driver and handed back as a local relation, which cuts the
    validation plan out of every later step.
    """
    status = run_status(raw)
    rows = status.collect()
    return raw.manifest.sparkSession.createDataFrame(rows, status.schema)
