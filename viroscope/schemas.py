"""Declared schemas, column limits and vocabularies of the virome warehouse.

The warehouse is a star schema: one fact table of per-sample abundance
measures (``fact_votu_metrics``) around four dimensions (samples, vOTU
quality, vOTU taxonomy and gene annotations).  Everything that other modules
need to know about column types, text limits, defaults and allowed values is
declared here once.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Cohort labels allowed in dim_samples.cohort_type, case then control.
CASE_COHORT = "Neurodysbiosis_Cohort"
CONTROL_COHORT = "Neurotypical_Control"
COHORTS = (CASE_COHORT, CONTROL_COHORT)

# Read accessions that a sample named after a cohort receives on load.
COHORT_ACCESSIONS = {CASE_COHORT: "ERR3144321", CONTROL_COHORT: "ERR3144319"}

# CheckV quality tiers, best first, and the three counted as high confidence.
QUALITY_TIERS = ("Complete", "High-quality", "Medium-quality", "Low-quality", "Not-determined")
HIGH_CONFIDENCE_TIERS = ("Complete", "High-quality", "Medium-quality")

# Value of virus_hallmark that marks a hallmark gene (exact, case-sensitive).
HALLMARK = "Virus_hallmark"

# Gene annotations that do not name a known function (exact text).
UNKNOWN_FUNCTIONS = ("Unknown", "NA", "")

# Cell values that the upstream TSV reader (pandas 2.x) treats as missing,
# matched exactly and without trimming.
NA_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Values that a new row takes in columns its input does not have.
DEFAULTS = {
    "dim_samples": {"sequencing_platform": "Illumina HiSeq", "study_accession": "ERP113632"},
    "dim_quality_benchmarks": {"completeness": 0, "provirus": False, "gene_count": 0, "viral_genes": 0,
                               "host_genes": 0},
    "dim_viral_taxonomy": {"virus_score": 0, "genetic_code": 11, "n_hallmarks": 0,
                           "predicted_taxonomy": "Unclassified", "genome_type": "dsDNA", "host_type": "Prokaryote"},
    "dim_gene_annotations": {"genomad_annotation": "Unknown"},
    "fact_votu_metrics": {"mean_depth": 0, "trimmed_mean_depth": 0, "covered_bases": 0, "covered_fraction": 0,
                          "coverage_variance": 0, "contig_length": 0, "raw_read_count": 0, "reads_per_base": 0,
                          "rpkm": 0, "tpm": 0},
}

TABLES = (
    "dim_samples",
    "dim_quality_benchmarks",
    "dim_viral_taxonomy",
    "dim_gene_annotations",
    "fact_votu_metrics",
)

RAW_TABLES = ("raw_manifest", "raw_votu_summary", "raw_coverage", "raw_gene_annotations")


# Column layout of the raw line tables: every source cell is text.
RAW_SCHEMAS = {
    "raw_manifest": "run_id bigint, line_no bigint, written_at timestamp, sample string, cohort string",
    "raw_votu_summary": ("run_id bigint, line_no bigint, written_at timestamp, representative_sequence string, "
                         "sequences string, sample string, virus_length string, provirus string, "
                         "gene_count string, viral_genes string, host_genes string, checkv_quality string, "
                         "miuvig_quality string, completeness string, completeness_method string, "
                         "kmer_freq string, coordinates string, virus_score string, genetic_code string, "
                         "n_hallmarks string, marker_enrichment string, taxonomy string, genome_type string, "
                         "host_type string"),
    "raw_coverage": ("run_id bigint, source_path string, line_no bigint, written_at timestamp, contig string, "
                     "mean string, trimmed_mean string, covered_bases string, covered_fraction string, "
                     "variance string, length string, read_count string, reads_per_base string, rpkm string, "
                     "tpm string"),
    "raw_gene_annotations": ("run_id bigint, line_no bigint, written_at timestamp, viral_gene_id string, "
                             "contig_name string, gene_number string, gene_start string, gene_end string, "
                             "gene_length string, strand string, genomad_annotation string, "
                             "genomad_annotation_accessions string, genomad_score string, genomad_evalue string, "
                             "genomad_gc_content string, genomad_rbs_motif string, genomad_marker string, "
                             "genomad_virus_hallmark string, genomad_annotation_amr string"),
}


def _dec(p: int, s: int) -> T.DecimalType:
    return T.DecimalType(p, s)


_S, _I, _L, _B, _D, _TS = (
    T.StringType(), T.IntegerType(), T.LongType(), T.BooleanType(), T.DoubleType(), T.TimestampType(),
)

SCHEMAS: dict[str, T.StructType] = {
    "dim_samples": T.StructType([
        T.StructField("sample_id", _L),
        T.StructField("sample_uuid", _S),
        T.StructField("sample_name", _S),
        T.StructField("cohort_type", _S),
        T.StructField("read_accession", _S),
        T.StructField("sequencing_platform", _S),
        T.StructField("study_accession", _S),
        T.StructField("created_at", _TS),
    ]),
    "dim_quality_benchmarks": T.StructType([
        T.StructField("quality_id", _L),
        T.StructField("contig_id", _S),
        T.StructField("checkv_quality", _S),
        T.StructField("miuvig_quality", _S),
        T.StructField("completeness", _dec(6, 2)),
        T.StructField("completeness_method", _S),
        T.StructField("virus_length_bp", _I),
        T.StructField("provirus", _B),
        T.StructField("provirus_coordinates", _S),
        T.StructField("gene_count", _I),
        T.StructField("viral_genes", _I),
        T.StructField("host_genes", _I),
        T.StructField("kmer_freq", _dec(5, 2)),
    ]),
    "dim_viral_taxonomy": T.StructType([
        T.StructField("votu_id", _L),
        T.StructField("contig_id", _S),
        T.StructField("cluster_members", _S),
        T.StructField("representative_sample", _S),
        T.StructField("virus_score", _dec(5, 4)),
        T.StructField("genetic_code", _I),
        T.StructField("n_hallmarks", _I),
        T.StructField("marker_enrichment", _dec(7, 4)),
        T.StructField("predicted_taxonomy", _S),
        T.StructField("genome_type", _S),
        T.StructField("host_type", _S),
        T.StructField("raw_genomad_annotations", _S),
    ]),
    "dim_gene_annotations": T.StructType([
        T.StructField("gene_id", _L),
        T.StructField("viral_gene_id", _S),
        T.StructField("contig_id", _S),
        T.StructField("gene_number", _I),
        T.StructField("gene_start", _I),
        T.StructField("gene_end", _I),
        T.StructField("gene_length", _I),
        T.StructField("strand", _I),
        T.StructField("genomad_annotation", _S),
        T.StructField("genomad_accession", _S),
        T.StructField("genomad_score", _dec(10, 3)),
        T.StructField("genomad_evalue", _D),
        T.StructField("gc_content", _dec(5, 3)),
        T.StructField("rbs_motif", _S),
        T.StructField("genomad_marker", _S),
        T.StructField("virus_hallmark", _S),
        T.StructField("amr_annotation", _S),
    ]),
    "fact_votu_metrics": T.StructType([
        T.StructField("metric_id", _L),
        T.StructField("sample_id", _L),
        T.StructField("votu_id", _L),
        T.StructField("quality_id", _L),
        T.StructField("mean_depth", _dec(12, 4)),
        T.StructField("trimmed_mean_depth", _dec(12, 4)),
        T.StructField("covered_bases", _I),
        T.StructField("covered_fraction", _dec(7, 6)),
        T.StructField("coverage_variance", _dec(12, 4)),
        T.StructField("contig_length", _I),
        T.StructField("raw_read_count", _I),
        T.StructField("reads_per_base", _dec(12, 8)),
        T.StructField("rpkm", _dec(12, 4)),
        T.StructField("tpm", _dec(14, 4)),
    ]),
}

# Primary key column of each table.
ID_COLUMNS = {
    "dim_samples": "sample_id",
    "dim_quality_benchmarks": "quality_id",
    "dim_viral_taxonomy": "votu_id",
    "dim_gene_annotations": "gene_id",
    "fact_votu_metrics": "metric_id",
}

# Maximum text length (characters) of the limited text columns, per table.
TEXT_LIMITS = {
    "dim_samples": {"sample_name": 100, "cohort_type": 50, "read_accession": 20,
                    "sequencing_platform": 50, "study_accession": 20},
    "dim_quality_benchmarks": {"contig_id": 255, "checkv_quality": 50, "miuvig_quality": 50,
                               "completeness_method": 80, "provirus_coordinates": 50},
    "dim_viral_taxonomy": {"contig_id": 255, "representative_sample": 100, "predicted_taxonomy": 512,
                           "genome_type": 20, "host_type": 20},
    "dim_gene_annotations": {"viral_gene_id": 255, "contig_id": 255, "genomad_accession": 100,
                             "rbs_motif": 30, "genomad_marker": 100, "virus_hallmark": 50,
                             "amr_annotation": 255},
}


def column_type(table: str, column: str) -> T.DataType:
    return SCHEMAS[table][column].dataType


def empty_table(spark, table: str):
    """An empty DataFrame with the declared schema of ``table``."""
    return spark.createDataFrame([], SCHEMAS[table])
