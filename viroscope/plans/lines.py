"""Raw pipeline lines, cleaned and classified.

A pipeline run delivers four line tables: the sample manifest, the vOTU
summary, one coverage file per sample and the gene annotation table.  This
module turns their text cells into typed warehouse values and marks which
coverage and gene lines a load keeps:

* a coverage line is kept when its file belongs to a sample listed in the
  same run's manifest and its contig is a representative sequence of the
  same run's summary;
* a gene line is kept when its gene id and contig name are present and the
  contig is a representative sequence of the same run's summary.

Both tests are joins against small per-run key sets (listed files, run
contigs), left outer so that every line keeps its classification.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viroscope.functions.cleaning import (
    blank_to_null,
    is_missing,
    parse_yes,
    present,
    to_decimal,
    to_double,
    to_int,
)
from viroscope.schemas import COHORT_ACCESSIONS, TEXT_LIMITS
from viroscope.sources.tables import RawRuns

COVERAGE_ROOT = "04_READ_MAPPING"


def coverage_path(sample: Column) -> Column:
    """Path of a sample's coverage file relative to the pipeline root."""
    return F.concat(F.lit(COVERAGE_ROOT + "/"), sample, F.lit("/"), sample, F.lit("_CoverM.tsv"))


def sample_of_path(path: Column) -> Column:
    """Sample named by a coverage path: the text after the root folder up to the next '/'."""
    return F.regexp_extract(path, r"^04_READ_MAPPING/([^/]*)/", 1)


def _fit(value: Column, table: str, column: str) -> Column:
    limit = TEXT_LIMITS.get(table, {}).get(column)
    return value if limit is None else F.when(F.length(value) <= limit, value)


# --------------------------------------------------------------------------- manifest


def accession_of(sample_name: Column) -> Column:
    pairs = []
    for name, acc in COHORT_ACCESSIONS.items():
        pairs += [F.lit(name), F.lit(acc)]
    return F.try_element_at(F.create_map(*pairs), sample_name)


def manifest_lines(raw: RawRuns) -> DataFrame:
    """Manifest lines with the sample values they propose."""
    return manifest_values(raw.manifest)


def manifest_values(m: DataFrame) -> DataFrame:
    cohort_cell = F.when(is_missing("cohort"), F.col("sample")).otherwise(F.col("cohort"))
    return m.select(
        "run_id", "line_no", "sample", "cohort",
        present("sample").alias("sample_name"),
        present(cohort_cell).alias("cohort_type"),
        cohort_cell.alias("cohort_cell"),
        accession_of(present("sample")).alias("read_accession"),
    )


def listed_files(raw: RawRuns) -> DataFrame:
    """Per run, the coverage file path of each distinct listed sample."""
    return listed_in(raw.manifest)


def listed_in(manifest: DataFrame) -> DataFrame:
    return (manifest_values(manifest).filter(F.col("sample_name").isNotNull())
            .select("run_id", F.col("sample_name").alias("listed_sample")).distinct()
            .withColumn("source_path", coverage_path(F.col("listed_sample"))))


def run_contigs(raw: RawRuns) -> DataFrame:
    """Per run, the distinct non-missing representative sequences of its summary."""
    return contigs_in(raw.summary)


def contigs_in(summary: DataFrame) -> DataFrame:
    return (summary.select("run_id", present("representative_sequence").alias("contig_id"))
            .filter(F.col("contig_id").isNotNull()).distinct())


# --------------------------------------------------------------------------- summary

QUALITY_COLUMNS = ("contig_id", "checkv_quality", "miuvig_quality", "completeness", "completeness_method",
                   "virus_length_bp", "provirus", "provirus_coordinates", "gene_count", "viral_genes",
                   "host_genes", "kmer_freq")
TAXONOMY_COLUMNS = ("contig_id", "cluster_members", "representative_sample", "virus_score", "genetic_code",
                    "n_hallmarks", "marker_enrichment", "predicted_taxonomy", "genome_type", "host_type")


def _default(value: Column, cell: str, default) -> Column:
    return F.when(is_missing(cell), F.lit(default)).otherwise(value)


def summary_values(q: str = "dim_quality_benchmarks", t: str = "dim_viral_taxonomy") -> list[Column]:
    """Cleaned quality and taxonomy values of a summary line.

    Missing cells take the load's defaults; a present cell that does not parse
    or does not fit its column gives null.
    """
    return [
        present("representative_sequence").alias("contig_id"),
        _fit(_default(F.col("checkv_quality"), "checkv_quality", "Not-determined"), q, "checkv_quality")
        .alias("checkv_quality"),
        _fit(present("miuvig_quality"), q, "miuvig_quality").alias("miuvig_quality"),
        _default(to_decimal("completeness", 6, 2), "completeness", 0).cast("decimal(6,2)").alias("completeness"),
        _fit(present("completeness_method"), q, "completeness_method").alias("completeness_method"),
        to_int("virus_length").alias("virus_length_bp"),
        parse_yes(F.col("provirus")).alias("provirus"),
        _fit(blank_to_null("coordinates"), q, "provirus_coordinates").alias("provirus_coordinates"),
        _default(to_int("gene_count"), "gene_count", 0).cast("int").alias("gene_count"),
        _default(to_int("viral_genes"), "viral_genes", 0).cast("int").alias("viral_genes"),
        _default(to_int("host_genes"), "host_genes", 0).cast("int").alias("host_genes"),
        to_decimal("kmer_freq", 5, 2).alias("kmer_freq"),
        present("sequences").alias("cluster_members"),
        _fit(present("sample"), t, "representative_sample").alias("representative_sample"),
        _default(to_decimal("virus_score", 5, 4), "virus_score", 0).cast("decimal(5,4)").alias("virus_score"),
        _default(to_int("genetic_code"), "genetic_code", 11).cast("int").alias("genetic_code"),
        _default(to_int("n_hallmarks"), "n_hallmarks", 0).cast("int").alias("n_hallmarks"),
        to_decimal("marker_enrichment", 7, 4).alias("marker_enrichment"),
        _fit(_default(F.col("taxonomy"), "taxonomy", "Unclassified"), t, "predicted_taxonomy")
        .alias("predicted_taxonomy"),
        _fit(_default(F.col("genome_type"), "genome_type", "Unknown"), t, "genome_type").alias("genome_type"),
        _fit(_default(F.col("host_type"), "host_type", "Unknown"), t, "host_type").alias("host_type"),
    ]


CLEAN_SUMMARY_COLUMNS = (
    "run_id", "line_no", "contig_id", "checkv_quality", "miuvig_quality", "completeness", "completeness_method",
    "virus_length_bp", "provirus", "provirus_coordinates", "gene_count", "viral_genes", "host_genes", "kmer_freq",
    "cluster_members", "representative_sample", "virus_score", "genetic_code", "n_hallmarks",
    "marker_enrichment", "predicted_taxonomy", "genome_type", "host_type",
)


def clean_votu_summary(raw: RawRuns) -> DataFrame:
    """Every summary line of every run as typed, cleaned quality and taxonomy values."""
    return raw.summary.select("run_id", "line_no", *summary_values()).select(*CLEAN_SUMMARY_COLUMNS)


# --------------------------------------------------------------------------- coverage

# Coverage measures: source header, warehouse column, type (None: integer).
COVERAGE_MEASURES = (
    ("mean", "mean_depth", (12, 4)),
    ("trimmed_mean", "trimmed_mean_depth", (12, 4)),
    ("covered_bases", "covered_bases", None),
    ("covered_fraction", "covered_fraction", (7, 6)),
    ("variance", "coverage_variance", (12, 4)),
    ("length", "contig_length", None),
    ("read_count", "raw_read_count", None),
    ("reads_per_base", "reads_per_base", (12, 8)),
    ("rpkm", "rpkm", (12, 4)),
    ("tpm", "tpm", (14, 4)),
)


def measure_value(cell: str, spec) -> Column:
    return to_int(cell) if spec is None else to_decimal(cell, *spec)


def typed_coverage(coverage: DataFrame) -> DataFrame:
    """Coverage lines with the sample named by their path and typed measures;
    the raw cells are kept as ``cell_{header}``."""
    return coverage.select(
        "run_id", "source_path", "line_no", "contig",
        *[F.col(src).alias(f"cell_{src}") for src, _, _ in COVERAGE_MEASURES],
        sample_of_path(F.col("source_path")).alias("sample"),
        *[measure_value(src, spec).alias(dst) for src, dst, spec in COVERAGE_MEASURES],
    )


def classify_coverage(typed: DataFrame, listed: DataFrame, contigs: DataFrame) -> DataFrame:
    """Mark typed coverage lines as listed (file of a listed sample), known
    (contig in the run's summary) and kept (both)."""
    listed = listed.select("run_id", "source_path", F.lit(True).alias("_listed"))
    known = contigs.select("run_id", F.col("contig_id").alias("contig"), F.lit(True).alias("_known"))
    lines = typed.join(listed, ["run_id", "source_path"], "left").join(known, ["run_id", "contig"], "left")
    listed_flag = F.coalesce(F.col("_listed"), F.lit(False))
    known_flag = F.coalesce(F.col("_known"), F.lit(False))
    return lines.withColumns({
        "listed": listed_flag, "known": known_flag, "kept": listed_flag & known_flag}).drop("_listed", "_known")


def coverage_lines(raw: RawRuns) -> DataFrame:
    """Coverage lines with their sample, whether they are listed, known and kept,
    and their typed measures."""
    return classify_coverage(typed_coverage(raw.coverage), listed_files(raw), run_contigs(raw))


SCAN_COLUMNS = ("run_id", "sample", "line_no", "contig") + tuple(dst for _, dst, _ in COVERAGE_MEASURES)


def scan_coverage_files(raw: RawRuns) -> DataFrame:
    """Typed coverage rows of the files of listed samples, sample taken from the path."""
    return coverage_lines(raw).filter("listed").select(*SCAN_COLUMNS)


# --------------------------------------------------------------------------- genes

# Gene columns: source header, warehouse column, kind ('int', (p, s), 'double', 'text').
GENE_VALUES = (
    ("viral_gene_id", "viral_gene_id", "text"),
    ("contig_name", "contig_id", "text"),
    ("gene_number", "gene_number", "int"),
    ("gene_start", "gene_start", "int"),
    ("gene_end", "gene_end", "int"),
    ("gene_length", "gene_length", "int"),
    ("strand", "strand", "int"),
    ("genomad_annotation", "genomad_annotation", "text"),
    ("genomad_annotation_accessions", "genomad_accession", "text"),
    ("genomad_score", "genomad_score", (10, 3)),
    ("genomad_evalue", "genomad_evalue", "double"),
    ("genomad_gc_content", "gc_content", (5, 3)),
    ("genomad_rbs_motif", "rbs_motif", "text"),
    ("genomad_marker", "genomad_marker", "text"),
    ("genomad_virus_hallmark", "virus_hallmark", "text"),
    ("genomad_annotation_amr", "amr_annotation", "text"),
)


def gene_value(src: str, dst: str, kind) -> Column:
    if kind == "int":
        return to_int(src)
    if kind == "double":
        return to_double(src)
    if isinstance(kind, tuple):
        return to_decimal(src, *kind)
    if dst == "genomad_annotation":
        return _default(F.col(src), src, "Unknown")
    return _fit(present(src), "dim_gene_annotations", dst)


def typed_genes(genes: DataFrame) -> DataFrame:
    """Gene lines with typed values; the raw cells are kept as ``cell_{header}``."""
    return genes.select(
        "run_id", "line_no", *[F.col(src).alias(f"cell_{src}") for src, _, _ in GENE_VALUES],
        *[gene_value(src, dst, kind).alias(dst) for src, dst, kind in GENE_VALUES],
    )


def classify_genes(typed: DataFrame, contigs: DataFrame) -> DataFrame:
    """Give typed gene lines their skip reason (first that applies) and kept flag."""
    known = contigs.select("run_id", F.col("contig_id").alias("cell_contig_name"), F.lit(True).alias("_known"))
    lines = typed.join(known, ["run_id", "cell_contig_name"], "left")
    reason = (F.when(is_missing("cell_contig_name"), F.lit("gene_missing_contig"))
              .when(F.col("_known").isNull(), F.lit("gene_unknown_contig"))
              .when(is_missing("cell_viral_gene_id"), F.lit("gene_missing_id")))
    return lines.withColumns({"skip_reason": reason, "kept": reason.isNull()}).drop("_known")


def gene_lines(raw: RawRuns) -> DataFrame:
    """Gene lines with their skip reason, kept flag and typed values."""
    return classify_genes(typed_genes(raw.genes), run_contigs(raw))


GENE_COLUMNS = tuple(dst for _, dst, _ in GENE_VALUES)
