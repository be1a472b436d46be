"""Reading and writing the warehouse tables and the raw pipeline lines.

Each table lives at ``{folder}/{name}.parquet`` (a file or a Spark output
folder).  Warehouse tables are read with their declared schema, so a column
that is stored with a narrower or wider type is cast on read and the jobs
always see the types declared in :mod:`viroscope.schemas`.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viroscope.schemas import RAW_TABLES, SCHEMAS, TABLES


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table; warehouse tables come back in their declared types."""
    df = spark.read.parquet(table_path(folder, name))
    schema = SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


@dataclass(frozen=True)
class Warehouse:
    """The five warehouse tables as DataFrames."""

    samples: DataFrame
    quality: DataFrame
    taxonomy: DataFrame
    genes: DataFrame
    facts: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, _ATTR[name])

    def with_table(self, name: str, df: DataFrame) -> "Warehouse":
        return replace(self, **{_ATTR[name]: df})

    def items(self):
        return [(name, self.table(name)) for name in TABLES]


_ATTR = {
    "dim_samples": "samples",
    "dim_quality_benchmarks": "quality",
    "dim_viral_taxonomy": "taxonomy",
    "dim_gene_annotations": "genes",
    "fact_votu_metrics": "facts",
}
assert {f.name for f in fields(Warehouse)} == set(_ATTR.values())


def read_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    return Warehouse(**{_ATTR[name]: read_table(spark, folder, name) for name in TABLES})


@dataclass(frozen=True)
class RawRuns:
    """The four raw line tables of one or more pipeline runs (all cells text)."""

    manifest: DataFrame
    summary: DataFrame
    coverage: DataFrame
    genes: DataFrame


def read_raw(spark: SparkSession, folder: str) -> RawRuns:
    manifest, summary, coverage, genes = (read_table(spark, folder, n) for n in RAW_TABLES)
    return RawRuns(manifest, summary, coverage, genes)


def write_warehouse(wh: Warehouse, out: str, mode: str = "errorifexists") -> None:
    """Write the five tables under ``out``; by default refuses to overwrite."""
    for name, df in wh.items():
        df.write.mode(mode).parquet(table_path(out, name))
