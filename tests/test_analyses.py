"""The standing analyses on small tables with known results."""

from __future__ import annotations

import pytest

from datasets import data_dir
from compare import diff_rows, duckdb_rows, same_rows, spark_rows
from viroscope.plans import analyses as A
from viroscope.plans.plain_sql import sql_text
from viroscope.schemas import COHORTS, empty_table
from viroscope.sources.tables import Warehouse, read_warehouse


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_json_fields_match_sql(spark, scale):
    folder = data_dir(scale)
    got = spark_rows(A.json_annotation_extract(read_warehouse(spark, folder)))
    want = duckdb_rows(folder, sql_text("json_annotation_extract"))
    assert same_rows(got, want), diff_rows(got, want)


def _rows(spark, table, *rows):
    """A warehouse table with the given values; other columns are null."""
    schema = empty_table(spark, table).schema
    names = schema.fieldNames()
    text = spark.createDataFrame([tuple(None if r.get(n) is None else str(r[n]) for n in names) for r in rows],
                                 ", ".join(f"{n} string" for n in names))
    return text.select(*[text[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


@pytest.fixture(scope="module")
def small(spark):
    """Two samples and three vOTUs: c1 in both cohorts, c2 and c3 in the case cohort alone."""
    nd, nt = (next(c for c in COHORTS if c.startswith(p)) for p in ("Neurodysbiosis", "Neurotypical"))
    samples = _rows(spark, "dim_samples", {"sample_id": 1, "sample_name": "a", "cohort_type": nd},
                    {"sample_id": 2, "sample_name": "b", "cohort_type": nt})
    contigs = ((1, "c1", "High-quality"), (2, "c2", "Low-quality"), (3, "c3", "Complete"))
    quality = _rows(spark, "dim_quality_benchmarks", *[
        {"quality_id": i, "contig_id": c, "checkv_quality": q, "completeness": 90, "virus_length_bp": 1000}
        for i, c, q in contigs])
    taxonomy = _rows(spark, "dim_viral_taxonomy", *[{"votu_id": i, "contig_id": c, "virus_score": 0.9} for i, c, _ in contigs])
    facts = _rows(spark, "fact_votu_metrics", *[
        {"metric_id": n, "sample_id": s, "votu_id": v, "quality_id": v, "covered_fraction": 0.9, "rpkm": rpkm, "raw_read_count": 5}
        for n, (s, v, rpkm) in enumerate([(1, 1, 30), (1, 2, 10), (1, 3, 30), (2, 1, 2)])])
    genes = _rows(spark, "dim_gene_annotations", *[
        {"gene_id": i, "viral_gene_id": f"c1_{i}", "contig_id": "c1", "genomad_annotation": text, "virus_hallmark": mark}
        for i, text, mark in ((1, "portal", "Virus_hallmark"), (2, "capsid", "Virus_hallmark"), (3, "lysin", "Unknown"))])
    return Warehouse(samples=samples, quality=quality, taxonomy=taxonomy, genes=genes, facts=facts)


def test_ranking_is_dense_and_keeps_ties(small):
    rows = {(r.cohort_type[:9], r.contig_id): r.abundance_rank for r in A.cohort_abundance_ranking(small).collect()}
    assert rows == {("Neurodysb", "c1"): 1, ("Neurodysb", "c3"): 1, ("Neurodysb", "c2"): 2, ("Neurotypi", "c1"): 1}


def test_ranking_of_high_confidence_votus(small):
    found = A.cohort_abundance_high_confidence(small).collect()
    assert sorted((r.contig_id, r.abundance_rank) for r in found) == [("c1", 1), ("c1", 1), ("c3", 1)]


def test_differential_classes(small):
    rows = {r.contig_id: " ".join(str(v) for v in r) for r in A.differential_abundance(small).collect()}
    assert set(rows) == {"c1", "c2", "c3"}
    assert "nrich" in rows["c1"] and "xclusive" in rows["c2"] and "xclusive" in rows["c3"]


def test_hallmark_inventory(small):
    (row,) = A.hallmark_gene_inventory(small).collect()
    assert row.contig_id == "c1" and {3, 2} <= set(row)
    assert "capsid" in str(row) and "portal" in str(row) and "lysin" not in str(row)


def test_top_functional_categories(spark, small):
    genes = [("tail", "c1", "Virus_hallmark"), ("tail", "c1", None), ("tail", "c2", "Unknown"), ("lysin", "c1", None), ("lysin", "c3", None),
             ("portal", "c2", "virus_hallmark"), *[(f, "c1", "Virus_hallmark") for f in ("Unknown", "NA", "", None) for _ in range(9)]]
    table = _rows(spark, "dim_gene_annotations", *[
        {"gene_id": i, "genomad_annotation": f, "contig_id": c, "virus_hallmark": h} for i, (f, c, h) in enumerate(genes)])
    found = A.top_functional_categories(small.with_table("dim_gene_annotations", table))
    assert [tuple(r) for r in found.collect()] == [("tail", 3, 2, True), ("lysin", 2, 2, None), ("portal", 1, 1, False)]
    assert A.top_functional_categories(small.with_table("dim_gene_annotations", table), limit=2).count() == 2


def test_high_confidence_votus(small):
    rows = {r.contig_id: r for r in A.high_confidence_votus(small).collect()}
    assert set(rows) == {"c1", "c3"}
    assert (rows["c3"].votu_id, rows["c3"].checkv_quality, rows["c3"].virus_length_bp) == (3, "Complete", 1000)
