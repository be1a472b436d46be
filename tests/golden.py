"""A small pipeline run built in the test, with results derived by hand.

Two samples named after the cohorts, six vOTUs with cleaning and rounding
edge cases, two coverage files (the control file with its columns in another
order does not matter here: cells are matched by name), and a gene table
with a hallmark mix, a missing gene id and an unknown contig.  The values are
made up for the test.
"""

from __future__ import annotations

from viroscope.schemas import RAW_SCHEMAS
from viroscope.sources.tables import RawRuns

ND, NT = "Neurodysbiosis_Cohort", "Neurotypical_Control"
TS = "2025-01-01 00:00:00"

SUMMARY_COLUMNS = ("representative_sequence", "checkv_quality", "completeness", "virus_length", "provirus",
                   "virus_score", "taxonomy")
SUMMARY = [
    ("c1", "Complete", "100", "40000", "No", "0.99", "Viruses;A"),
    ("c2", "High-quality", "91.255", "30000", "  YES \t", "0.9", "Viruses;B"),
    ("c3", "Medium-quality", "55", "20000", "No", "0.8", "NA"),
    ("c4", "Low-quality", "10", "10000", "No", "0.7", "Viruses;A"),
    ("c5", "NA", "NA", "5000", "NA", "NA", "NA"),
    ("c6", "Low-quality", "20", "6000", "No", "0.75", "Viruses;B"),
]

# contig, rpkm, covered_fraction per file
COVERAGE = {
    ND: [("c1", "100", "0.9"), ("c2", "100", "0.75"), ("c3", "0", "0.8"), ("c4", "10", "0.7499994"),
         ("c5", "20", "0.8"), ("c6", "0.00004", "0.9"), ("cX", "999", "7.0")],
    NT: [("c1", "50", "0.7565"), ("c3", "30", "0.7499995"), ("c4", "25", "1.0"), ("c5", "39.9999", "0.5"),
         ("c6", "0", "0")],
}

GENES = [
    ("g1", "c1", "terminase", "Virus_hallmark"),
    ("g2", "c1", "capsid", "Virus_hallmark"),
    ("g3", "c1", "capsid", "Virus_hallmark"),
    ("g4", "c1", "NA", "NA"),
    ("g5", "c2", "capsid", "Unknown"),
    ("g6", "c2", "integrase", "NA"),
    ("g7", "c3", "lysin", "Unknown"),
    ("g8", "cX", "capsid", "Virus_hallmark"),
    ("NA", "c1", "capsid", "Virus_hallmark"),
]


def path_of(sample: str) -> str:
    return f"04_READ_MAPPING/{sample}/{sample}_CoverM.tsv"


def summary_row(run_id, line_no, contig, tier, completeness, length, provirus, score, taxonomy, **over):
    cells = dict(representative_sequence=contig, sequences=f"{contig},m_{contig}", sample=ND,
                 virus_length=length, provirus=provirus, gene_count="10", viral_genes="8", host_genes="2",
                 checkv_quality=tier, miuvig_quality="NA", completeness=completeness,
                 completeness_method="AAI-based", kmer_freq="1.0", coordinates="  ", virus_score=score,
                 genetic_code="11", n_hallmarks="3", marker_enrichment="12.5", taxonomy=taxonomy,
                 genome_type="dsDNA", host_type="Prokaryote")
    cells.update(over)
    return (run_id, line_no, None, *[cells[c] for c in _cols("raw_votu_summary")[3:]])


def coverage_row(run_id, sample, line_no, contig, rpkm, fraction, **over):
    cells = dict(contig=contig, mean="1.5", trimmed_mean="1.25", covered_bases="900", covered_fraction=fraction,
                 variance="0.5", length="1000", read_count="10", reads_per_base="0.01", rpkm=rpkm, tpm="5")
    cells.update(over)
    return (run_id, path_of(sample), line_no, None, *[cells[c] for c in _cols("raw_coverage")[4:]])


def gene_row(run_id, line_no, gene, contig, annotation, hallmark, **over):
    cells = dict(viral_gene_id=gene, contig_name=contig, gene_number="1", gene_start="10", gene_end="400",
                 gene_length="391", strand="1", genomad_annotation=annotation,
                 genomad_annotation_accessions="PF00001", genomad_score="1.2345", genomad_evalue="1e-300",
                 genomad_gc_content="0.4215", genomad_rbs_motif="AGGAGG", genomad_marker="NA",
                 genomad_virus_hallmark=hallmark, genomad_annotation_amr="NA")
    cells.update(over)
    return (run_id, line_no, None, *[cells[c] for c in _cols("raw_gene_annotations")[3:]])


def _cols(table: str) -> list[str]:
    return [part.strip().split(" ")[0] for part in RAW_SCHEMAS[table].split(",")]


def golden_rows(run_id: int = 1):
    manifest = [(run_id, 1, None, ND, None), (run_id, 2, None, NT, None)]
    summary = [summary_row(run_id, i + 1, *row) for i, row in enumerate(SUMMARY)]
    coverage = []
    for sample, rows in COVERAGE.items():
        for i, (contig, rpkm, fraction) in enumerate(rows):
            over = {"read_count": "NA", "mean": "NA"} if contig == "cX" else {}
            coverage.append(coverage_row(run_id, sample, i + 1, contig, rpkm, fraction, **over))
    genes = [gene_row(run_id, i + 1, *row) for i, row in enumerate(GENES)]
    return {"raw_manifest": manifest, "raw_votu_summary": summary, "raw_coverage": coverage,
            "raw_gene_annotations": genes}


def to_raw(spark, rows: dict) -> RawRuns:
    frames = {}
    for table in ("raw_manifest", "raw_votu_summary", "raw_coverage", "raw_gene_annotations"):
        frames[table] = spark.createDataFrame(rows.get(table, []), RAW_SCHEMAS[table])
    return RawRuns(frames["raw_manifest"], frames["raw_votu_summary"], frames["raw_coverage"],
                   frames["raw_gene_annotations"])


def combine(*row_sets: dict) -> dict:
    out: dict = {}
    for rows in row_sets:
        for table, values in rows.items():
            out.setdefault(table, []).extend(values)
    return out
