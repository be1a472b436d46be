"""Deletes over a small warehouse built for the test."""

from __future__ import annotations

import pytest

from viroscope.operators import deletes as D
from viroscope.schemas import SCHEMAS, TABLES
from viroscope.sources.tables import Warehouse


@pytest.fixture(scope="module")
def wh(spark):
    rows = {
        "dim_samples": [dict(sample_id=1, sample_name="used"), dict(sample_id=2, sample_name="idle")],
        "dim_quality_benchmarks": [dict(quality_id=10 + i, contig_id=c) for i, c in enumerate("abc")],
        "dim_viral_taxonomy": [dict(votu_id=20 + i, contig_id=c) for i, c in enumerate("abc")],
        "dim_gene_annotations": [dict(gene_id=i, contig_id=c) for i, c in enumerate("aabbb")],
        # a is used by its vOTU id, c by its quality id only
        "fact_votu_metrics": [dict(metric_id=1, sample_id=1, votu_id=20, quality_id=10),
                              dict(metric_id=2, sample_id=1, votu_id=99, quality_id=12)],
    }
    frames = [spark.createDataFrame([tuple(r.get(f.name) for f in SCHEMAS[t].fields) for r in rows[t]], SCHEMAS[t])
              for t in TABLES]
    return Warehouse(**dict(zip(("samples", "quality", "taxonomy", "genes", "facts"), frames)))


def test_used_votus_are_refused_and_genes_go_with_deleted_ones(spark, wh):
    result = D.delete_votus(wh, spark.createDataFrame([(c,) for c in ["a", "b", "b", "c", "x", None]], "contig_id string"))
    assert sorted(tuple(r) for r in result.report.collect()) == [
        ("a", "refused", 1, 0), ("b", "deleted", 0, 3), ("c", "refused", 1, 0), ("x", "absent", 0, 0)]
    left = result.warehouse
    assert sorted(r.contig_id for r in left.taxonomy.collect()) == sorted(r.contig_id for r in left.quality.collect()) == ["a", "c"]
    assert [r.contig_id for r in left.genes.collect()] == ["a", "a"]


def test_used_samples_are_refused(spark, wh):
    result = D.delete_samples(wh, spark.createDataFrame([("used",), ("idle",), ("none",)], "sample_name string"))
    assert sorted(tuple(r) for r in result.report.collect()) == [("idle", "deleted", 0), ("none", "absent", 0), ("used", "refused", 2)]
    assert [r.sample_name for r in result.warehouse.samples.collect()] == ["used"]
