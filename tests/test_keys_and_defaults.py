"""Keys, references and defaults of stored tables, on rows made up for the tests."""

from __future__ import annotations

import os
from datetime import datetime
from decimal import Decimal

import pytest

from golden import combine, gene_row, golden_rows, to_raw
from viroscope.operators import merge
from viroscope.plans.load import conform, load_genes_replacing
from viroscope.schemas import ID_COLUMNS, SCHEMAS
from viroscope.sources.tables import Warehouse

COHORT = "Neurodysbiosis_Cohort"


def rows(spark, table, *values):
    """Rows of ``table`` from dictionaries; columns that none of them has are null."""
    return spark.createDataFrame([tuple(v.get(f.name) for f in SCHEMAS[table].fields) for v in values], SCHEMAS[table])


def faulty_warehouse(spark) -> Warehouse:
    sample = {"sample_id": 1, "sample_name": "a", "sample_uuid": "u1", "cohort_type": COHORT, "created_at": datetime(2025, 1, 1)}
    quality = {"quality_id": 1, "contig_id": "c1", "checkv_quality": "Complete", "virus_length_bp": 9,
               "completeness": Decimal(100)}
    fact = {"metric_id": 1, "sample_id": 1, "votu_id": 1, "quality_id": 1, "covered_fraction": Decimal(1), "raw_read_count": 0}
    return Warehouse(
        samples=rows(spark, "dim_samples", sample, sample | {"sample_id": 2, "sample_uuid": None, "cohort_type": "other"},
                     sample | {"sample_id": 3, "sample_uuid": None, "sample_name": None}),
        quality=rows(spark, "dim_quality_benchmarks", quality,
                     quality | {"quality_id": 2, "contig_id": "c2", "completeness": Decimal("100.01")}),
        taxonomy=rows(spark, "dim_viral_taxonomy", {"votu_id": 1, "contig_id": "c1", "virus_score": Decimal(1)},
                      {"votu_id": 2, "contig_id": "c2"}),
        genes=rows(spark, "dim_gene_annotations", {"gene_id": 1, "viral_gene_id": "g", "contig_id": "c1"},
                   {"gene_id": 2, "viral_gene_id": "g", "contig_id": "gone"},
                   {"gene_id": 3, "viral_gene_id": "g", "contig_id": "gone"}, {"gene_id": 4, "viral_gene_id": "g"}),
        facts=rows(spark, "fact_votu_metrics", fact, fact | {"metric_id": 2, "raw_read_count": -1},
                   fact | {"metric_id": 3, "votu_id": 7}, fact | {"metric_id": 4, "sample_id": None}))


@pytest.mark.parametrize("table, filled", [
    ("dim_samples", {"sequencing_platform": "Illumina HiSeq", "study_accession": "ERP113632"}),
    ("dim_quality_benchmarks", {"completeness": Decimal("0.00"), "provirus": False, "gene_count": 0, "kmer_freq": None}),
    ("dim_viral_taxonomy", {"genetic_code": 11, "genome_type": "dsDNA", "marker_enrichment": None}),
    ("dim_gene_annotations", {"genomad_annotation": "Unknown", "strand": None}),
    ("fact_votu_metrics", {"rpkm": Decimal("0.0000"), "covered_bases": 0, "votu_id": None}),
])
def test_omitted_columns_take_their_defaults(spark, table, filled):
    row = conform(spark.createDataFrame([(5,)], f"{ID_COLUMNS[table]} long"), table).first().asDict()
    assert row[ID_COLUMNS[table]] == 5 and {c: row[c] for c in filled} == filled


@pytest.mark.parametrize("few", [0, 100])
def test_changes_reach_stored_rows_either_way(spark, monkeypatch, few):
    monkeypatch.setattr(merge, "FEW", few)
    stored = spark.createDataFrame([("a", 1, 1), ("b", 2, 2), ("b", 3, 3), (None, 4, 4)], "k string, kept int, v int")
    changes = spark.createDataFrame([("b", 9, None), ("c", 8, 7)], "k string, kept int, v int")
    updated, new = merge.split_changes(stored, changes, ["k"], ["v"])
    assert sorted(map(tuple, updated.collect()), key=lambda r: r[1]) == [
        ("a", 1, 1), ("b", 2, None), ("b", 3, None), (None, 4, 4)]
    assert [tuple(r) for r in new.select("k", "kept", "v").collect()] == [("c", 8, 7)]


def test_reloaded_contigs_replace_their_genes(spark):
    stored = rows(spark, "dim_gene_annotations", {"gene_id": 5, "viral_gene_id": "old1", "contig_id": "c1"},
                  {"gene_id": 6, "viral_gene_id": "old9", "contig_id": "c9"})
    again = golden_rows(2)
    again["raw_gene_annotations"] = [gene_row(2, 1, "n1", "c1", "capsid", "NA"), gene_row(2, 2, "n2", "c1", "lysin", "NA")]
    status = spark.createDataFrame([(1, True), (2, True)], "run_id long, accepted boolean")
    got = load_genes_replacing(to_raw(spark, combine(golden_rows(), again)), stored, status).collect()
    assert sorted((r.contig_id, r.viral_gene_id, r.gene_id) for r in got) == [
        ("c1", "n1", 10), ("c1", "n2", 11), ("c2", "g5", 7), ("c2", "g6", 8), ("c3", "g7", 9), ("c9", "old9", 6)]
