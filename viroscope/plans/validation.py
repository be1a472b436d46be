"""Validation of raw runs against the warehouse constraints, before any merge.

Every proposed row is checked: all manifest and summary lines, and the
coverage and gene lines the load keeps.  A rule is named ``kind:column``
after the warehouse column it protects:

* ``not_null`` - a required value is missing (null or an NA token);
* ``domain`` - a cohort label or quality tier outside its vocabulary;
* ``range`` - a value outside its bounds after rounding to the column scale;
* ``type`` - a present cell that is no number, an integer beyond 32 bits, a
  decimal beyond its precision, or text beyond its length limit.

Domain and range rules pass on null.  Each raw line is checked in one pass:
its violated rules are collected into an array and exploded, so a line
produces one row per rule it breaks and no scan is repeated per rule.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viroscope.functions.cleaning import blank_to_null, is_missing, parse_error, present, to_decimal, to_int
from viroscope.functions.scalar import decimal_lit
from viroscope.plans import lines as L
from viroscope.schemas import COHORTS, QUALITY_TIERS, TEXT_LIMITS
from viroscope.sources.tables import RawRuns

Q, TX, G, FACT, S = ("dim_quality_benchmarks", "dim_viral_taxonomy", "dim_gene_annotations",
                     "fact_votu_metrics", "dim_samples")


@dataclass(frozen=True)
class Rule:
    table: str
    rule: str
    broken: Column
    value: Column


def _too_long(value: Column, table: str, column: str) -> Column:
    return F.length(value) > F.lit(TEXT_LIMITS[table][column])


def _outside(value: Column, lo, hi=None) -> Column:
    """True when a non-null value lies outside [lo, hi] (exact decimal bounds)."""
    out = value < decimal_lit(lo)
    if hi is not None:
        out = out | (value > decimal_lit(hi))
    return F.coalesce(out, F.lit(False))


def manifest_rules() -> list[Rule]:
    cell = F.col("cohort_cell")
    return [
        Rule(S, "not_null:sample_name", is_missing("sample"), F.col("sample")),
        Rule(S, "domain:cohort_type",
             F.col("cohort_type").isNotNull() & ~F.col("cohort_type").isin(*COHORTS), cell),
        Rule(S, "type:sample_name", F.coalesce(_too_long(F.col("sample_name"), S, "sample_name"), F.lit(False)),
             F.col("sample")),
        Rule(S, "type:cohort_type", F.coalesce(_too_long(F.col("cohort_type"), S, "cohort_type"), F.lit(False)),
             cell),
    ]


def _text_rule(table: str, column: str, cell: str, value: Column | None = None) -> Rule:
    value = present(cell) if value is None else value
    return Rule(table, f"type:{column}", F.coalesce(_too_long(value, table, column), F.lit(False)), F.col(cell))


def _parse_rule(table: str, column: str, cell: str, parsed: Column) -> Rule:
    return Rule(table, f"type:{column}", parse_error(cell, parsed), F.col(cell))


def summary_rules() -> list[Rule]:
    c = F.col
    return [
        Rule(Q, "not_null:contig_id", is_missing("representative_sequence"), c("representative_sequence")),
        _text_rule(Q, "contig_id", "representative_sequence"),
        Rule(Q, "not_null:virus_length_bp", is_missing("virus_length"), c("virus_length")),
        _parse_rule(Q, "virus_length_bp", "virus_length", to_int("virus_length")),
        Rule(Q, "domain:checkv_quality", ~is_missing("checkv_quality") & ~c("checkv_quality").isin(*QUALITY_TIERS),
             c("checkv_quality")),
        _text_rule(Q, "checkv_quality", "checkv_quality"),
        _text_rule(Q, "miuvig_quality", "miuvig_quality"),
        Rule(Q, "range:completeness", _outside(to_decimal("completeness", 6, 2), 0, 100), c("completeness")),
        _parse_rule(Q, "completeness", "completeness", to_decimal("completeness", 6, 2)),
        _text_rule(Q, "completeness_method", "completeness_method"),
        _text_rule(Q, "provirus_coordinates", "coordinates", blank_to_null("coordinates")),
        _parse_rule(Q, "gene_count", "gene_count", to_int("gene_count")),
        _parse_rule(Q, "viral_genes", "viral_genes", to_int("viral_genes")),
        _parse_rule(Q, "host_genes", "host_genes", to_int("host_genes")),
        _parse_rule(Q, "kmer_freq", "kmer_freq", to_decimal("kmer_freq", 5, 2)),
        _text_rule(TX, "representative_sample", "sample"),
        Rule(TX, "range:virus_score", _outside(to_decimal("virus_score", 5, 4), 0, 1), c("virus_score")),
        _parse_rule(TX, "virus_score", "virus_score", to_decimal("virus_score", 5, 4)),
        _parse_rule(TX, "genetic_code", "genetic_code", to_int("genetic_code")),
        _parse_rule(TX, "n_hallmarks", "n_hallmarks", to_int("n_hallmarks")),
        _parse_rule(TX, "marker_enrichment", "marker_enrichment", to_decimal("marker_enrichment", 7, 4)),
        _text_rule(TX, "predicted_taxonomy", "taxonomy"),
        _text_rule(TX, "genome_type", "genome_type"),
        _text_rule(TX, "host_type", "host_type"),
    ]


def coverage_rules() -> list[Rule]:
    rules = []
    for src, dst, _ in L.COVERAGE_MEASURES:
        cell = f"cell_{src}"
        rules.append(Rule(FACT, f"not_null:{dst}", is_missing(cell), F.col(cell)))
        rules.append(Rule(FACT, f"type:{dst}", parse_error(cell, F.col(dst)), F.col(cell)))
    rules.append(Rule(FACT, "range:covered_fraction", _outside(F.col("covered_fraction"), 0, "1.000001"),
                      F.col("cell_covered_fraction")))
    rules.append(Rule(FACT, "range:raw_read_count", _outside(F.col("raw_read_count"), 0), F.col("cell_read_count")))
    return rules


def gene_rules() -> list[Rule]:
    rules = []
    for src, dst, kind in L.GENE_VALUES:
        cell = f"cell_{src}"
        if kind != "text":
            rules.append(Rule(G, f"type:{dst}", parse_error(cell, F.col(dst)), F.col(cell)))
        elif dst in TEXT_LIMITS[G]:
            rules.append(_text_rule(G, dst, cell))
    return rules


def _explode(df: DataFrame, source: str, rules: list[Rule], path: Column) -> DataFrame:
    hits = F.array(*[
        F.when(r.broken, F.struct(F.lit(r.table).alias("table_name"), F.lit(r.rule).alias("rule"),
                                  r.value.cast("string").alias("value")))
        for r in rules
    ])
    return df.select(
        "run_id", F.lit(source).alias("source"), path.alias("source_path"), "line_no",
        F.explode(F.filter(hits, lambda h: h.isNotNull())).alias("_hit"),
    ).select("run_id", "source", "source_path", "line_no", "_hit.table_name", "_hit.rule", "_hit.value")


SOURCES = ("raw_manifest", "raw_votu_summary", "raw_coverage", "raw_gene_annotations")


def _null_path():
    return F.lit(None).cast("string")


def manifest_violations(manifest: DataFrame) -> DataFrame:
    return _explode(L.manifest_values(manifest), "raw_manifest", manifest_rules(), _null_path())


def summary_violations(summary: DataFrame) -> DataFrame:
    return _explode(summary, "raw_votu_summary", summary_rules(), _null_path())


def coverage_violations(lines: DataFrame) -> DataFrame:
    """Violations of typed coverage lines (classify them first to keep only kept lines)."""
    return _explode(lines, "raw_coverage", coverage_rules(), F.col("source_path"))


def gene_violations(lines: DataFrame) -> DataFrame:
    return _explode(lines, "raw_gene_annotations", gene_rules(), _null_path())


def violating_lines(raw: RawRuns, sources=SOURCES) -> DataFrame:
    """One row per raw line and rule it breaks, with the offending cell's text."""
    parts = []
    if "raw_manifest" in sources:
        parts.append(manifest_violations(raw.manifest))
    if "raw_votu_summary" in sources:
        parts.append(summary_violations(raw.summary))
    if "raw_coverage" in sources:
        parts.append(coverage_violations(L.coverage_lines(raw).filter("kept")))
    if "raw_gene_annotations" in sources:
        parts.append(gene_violations(L.gene_lines(raw).filter("kept")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def validate_batch(raw: RawRuns, sources=SOURCES) -> DataFrame:
    """Violation counts per run, table and rule (only counts above zero)."""
    return violating_lines(raw, sources).groupBy("run_id", "table_name", "rule").agg(
        F.count(F.lit(1)).alias("n_rows"))


def run_ids(raw: RawRuns) -> DataFrame:
    """Every run id found in any raw table."""
    return (raw.manifest.select("run_id").unionByName(raw.summary.select("run_id"))
            .unionByName(raw.coverage.select("run_id")).unionByName(raw.genes.select("run_id")).distinct())


def run_status(raw: RawRuns, violations: DataFrame | None = None, runs: DataFrame | None = None) -> DataFrame:
    """Per run: total violations and whether the run is accepted (no violation)."""
    violations = validate_batch(raw) if violations is None else violations
    per_run = violations.groupBy("run_id").agg(F.sum("n_rows").alias("violations"))
    n = F.coalesce(F.col("violations"), F.lit(0)).cast("bigint")
    runs = run_ids(raw) if runs is None else runs
    return runs.join(per_run, "run_id", "left").select(
        "run_id", n.alias("violations"), (n == 0).alias("accepted"))
