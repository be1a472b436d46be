"""Physical plans: pushed filters, pruned columns, a cut-down ranking window,
no Python UDFs and no Cartesian products."""

from __future__ import annotations

import pytest

from datasets import data_dir
from viroscope.plans import analyses as A
from viroscope.plans import marts as M
from viroscope.sources.tables import read_warehouse


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def wh(spark):
    return read_warehouse(spark, data_dir("sf0.01"))


@pytest.mark.parametrize("plan", [
    A.cohort_abundance_ranking, A.hallmark_gene_inventory, A.top_functional_categories,
    A.json_annotation_extract, A.high_confidence_votus, A.differential_abundance,
    M.votu_profile_mart, M.cohort_votu_prevalence, M.taxonomy_cohort_abundance,
])
def test_no_python_and_no_cartesian(wh, plan):
    text = plan_of(plan(wh))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_ranking_pushes_filters_prunes_columns_and_cuts_window(wh):
    df = A.cohort_abundance_ranking(wh)
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    formatted = df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "WindowGroupLimit" in formatted or "WindowGroupLimit" in text
    assert "GreaterThanOrEqual(covered_fraction,0.750000)" in formatted
    assert "GreaterThan(rpkm,0.0000)" in formatted
    fact_scan = [line for line in formatted.splitlines() if "ReadSchema" in line and "covered_fraction" in line]
    assert fact_scan and all("tpm" not in line and "mean_depth" not in line for line in fact_scan)


def test_tier_filter_reaches_the_scan(wh):
    formatted = A.high_confidence_votus(wh)._jdf.queryExecution().explainString(
        wh.samples.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "In(checkv_quality, [Complete,High-quality,Medium-quality])" in formatted
