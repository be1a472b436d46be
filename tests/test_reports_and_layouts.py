"""Reports over small hand-made warehouses with known results, and the layout of stored tables."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from compare import same_rows, spark_rows
from datasets import data_dir, warehouse_of
from viroscope import jobs
from viroscope.plans import marts
from viroscope.schemas import CASE_COHORT, CONTROL_COHORT, HALLMARK
from viroscope.sources.sinks import write_along_curve
from viroscope.sources.tables import read_table


def _files_per_value(stored, column: str) -> float:
    """Files, on average, whose value range includes a value of ``column``."""
    files = stored.groupBy(F.input_file_name()).agg(F.min(column), F.max(column)).collect()
    values = [r[0] for r in stored.select(column).distinct().collect()]
    return sum(low <= v <= high for v in values for _, low, high in files) / len(values)


def test_curve_lets_filters_on_either_column_skip_files(spark, scratch):
    path = os.path.join(scratch, "facts")
    rows = spark.range(64 * 64).select((F.col("id") % 64 + 5).alias("sample_id"), F.floor(F.col("id") / 64).alias("votu_id"))
    write_along_curve(rows, path, ["sample_id", "votu_id"], files=16)
    stored = spark.read.parquet(path)
    assert same_rows(spark_rows(stored), spark_rows(rows))
    assert stored.select(F.input_file_name()).distinct().count() == 16
    assert _files_per_value(stored, "sample_id") <= 5 and _files_per_value(stored, "votu_id") <= 5


@pytest.mark.parametrize("values", [[], [(None, None)], [(3, 3), (3, 3), (None, 9), (-4, None)]])
def test_curve_keeps_odd_rows(spark, scratch, values):
    path = os.path.join(scratch, "odd")
    write_along_curve(spark.createDataFrame(values, "a bigint, b bigint"), path, ["a", "b"], files=4)
    assert same_rows(spark_rows(spark.read.schema("a bigint, b bigint").parquet(path)), values)


@pytest.mark.parametrize("job", [jobs.cluster_warehouse_tables, jobs.interleave_facts])
def test_new_layouts_keep_all_rows(spark, scratch, job):
    folder = data_dir("odd")
    found = job(spark, folder, os.path.join(scratch, "out"))
    assert same_rows(spark_rows(found), spark_rows(read_table(spark, folder, "fact_votu_metrics")))


def test_clustered_facts_have_narrow_sample_ranges(spark, scratch):
    out = os.path.join(scratch, "out")
    jobs.cluster_warehouse_tables(spark, data_dir("sf0.001"), out)
    for name, column in (("fact_votu_metrics", "sample_id"), ("dim_gene_annotations", "contig_id")):
        assert _files_per_value(read_table(spark, out, name), column) < 2
        assert same_rows(spark_rows(read_table(spark, out, name)), spark_rows(read_table(spark, data_dir("sf0.001"), name)))


def test_classes_of_abundance_and_their_functions(spark):
    amounts = {"only_case": (4, 0), "more_case": (4, 2), "alike": (3, 2), "more_control": (1, 2), "only_control": (0, 1), "absent": (0, 0)}
    tiers = ["Complete", "Low-quality", "Medium-quality", "High-quality", "Not-determined", "Complete"]
    gene = {"viral_gene_id": "g", "virus_hallmark": None}
    wh = warehouse_of(
        spark,
        samples=[{"sample_id": i, "sample_name": c, "cohort_type": c} for i, c in enumerate((CASE_COHORT, CONTROL_COHORT))],
        quality=[{"quality_id": i, "contig_id": c, "checkv_quality": tiers[i], "provirus": (True, False, None)[i % 3]}
                 for i, c in enumerate(amounts)],
        taxonomy=[{"votu_id": i, "contig_id": c} for i, c in enumerate(amounts)],
        facts=[{"metric_id": 2 * i + s, "sample_id": s, "votu_id": i, "quality_id": i, "rpkm": Decimal(pair[s])}
               for i, pair in enumerate(amounts.values()) for s in (0, 1)],
        genes=[{**gene, "contig_id": c, "genomad_annotation": a, "virus_hallmark": h} for c, a, h in [
            ("only_case", "capsid", HALLMARK), ("only_case", "capsid", None), ("only_case", "NA", HALLMARK), ("only_case", "", None),
            ("alike", "capsid", "virus_hallmark"), ("alike", "tail", None), ("absent", "tail", None), ("alike", None, HALLMARK)]])
    assert set(spark_rows(marts.enrichment_pattern_summary(wh))) == {
        ("ND_exclusive", 1, 1, 1), ("ND_enriched", 1, 0, 0), ("Shared", 1, 1, 0), ("NT_enriched", 1, 1, 1), ("NT_exclusive", 1, 0, 0)}
    assert set(spark_rows(marts.enriched_votu_functions(wh))) == {
        ("ND_exclusive", "capsid", 1, 2, 1), ("Shared", "capsid", 1, 1, 0), ("Shared", "tail", 1, 1, 0)}
