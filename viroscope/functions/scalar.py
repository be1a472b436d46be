"""Scalar rules of the analyses: percentages, enrichment classes, JSON fields."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viroscope.schemas import CASE_COHORT, CONTROL_COHORT

PERCENT = T.DecimalType(9, 1)


def round_percent(fraction: Column) -> Column:
    """A decimal fraction times 100, rounded half away from zero to one place."""
    return F.round(fraction * F.lit(100), 1).cast(PERCENT)


def decimal_lit(value) -> Column:
    """A decimal literal, so that comparisons with decimal columns stay exact
    and can be pushed down into the Parquet scan."""
    d = Decimal(str(value))
    exponent = d.as_tuple().exponent
    scale = max(0, -exponent) if isinstance(exponent, int) else 0
    digits = max(len(d.as_tuple().digits), scale + 1)
    return F.lit(d).cast(T.DecimalType(min(38, digits), scale))


def classify_enrichment(nd: Column, nt: Column, fold=2) -> Column:
    """Enrichment class of a vOTU from its case (nd) and control (nt) maxima.

    First rule that holds: exclusive to one cohort, at least ``fold`` times
    higher in one, else shared.
    """
    k = decimal_lit(fold)
    return (
        F.when((nt == 0) & (nd > 0), F.lit("ND_exclusive"))
        .when((nd == 0) & (nt > 0), F.lit("NT_exclusive"))
        .when(nd >= k * nt, F.lit("ND_enriched"))
        .when(nt >= k * nd, F.lit("NT_enriched"))
        .otherwise(F.lit("Shared"))
    )


def exclusivity_bucket(nd: Column, nt: Column) -> Column:
    """Sort bucket of the differential table: case-only, control-only, the rest."""
    return F.when(nt == 0, 1).when(nd == 0, 2).otherwise(3)


# Fields read from a vOTU's classification JSON document.  A text field also
# receives the raw text of a number; a key given twice keeps its last value.
_JSON_SCHEMA = "topology string, classification struct<fdr: string>"


def parse_classification(doc: Column) -> Column:
    return F.from_json(doc, _JSON_SCHEMA)


def json_topology(parsed: Column) -> Column:
    return parsed.getField("topology")


def json_fdr(parsed: Column) -> Column:
    """classification.fdr as a double; non-numeric text makes the job fail."""
    return parsed.getField("classification").getField("fdr").cast(T.DoubleType())


__all__ = [
    "CASE_COHORT", "CONTROL_COHORT", "round_percent", "decimal_lit", "classify_enrichment",
    "exclusivity_bucket", "parse_classification", "json_topology", "json_fdr",
]
