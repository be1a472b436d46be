"""Where the test tables lie, and warehouses of a test's own rows."""

from __future__ import annotations

import os

from viroscope.schemas import SCHEMAS, empty_table
from viroscope.sources.tables import Warehouse


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def warehouse_of(spark, **tables) -> Warehouse:
    """A warehouse of the given rows; other columns and tables are empty."""
    names = {"samples": "dim_samples", "quality": "dim_quality_benchmarks", "taxonomy": "dim_viral_taxonomy",
             "genes": "dim_gene_annotations", "facts": "fact_votu_metrics"}

    def table(attribute: str, name: str):
        rows = [tuple(row.get(f.name) for f in SCHEMAS[name].fields) for row in tables.get(attribute, [])]
        return spark.createDataFrame(rows, SCHEMAS[name]) if rows else empty_table(spark, name)
    return Warehouse(**{a: table(a, n) for a, n in names.items()})
