"""Writing results: whole-folder commits, snapshots and clustered layouts.

Parquet folders have no transactions, so a multi-table result is written to a
new staging folder beside its destination and renamed into place only after
every table was written.  A failed job leaves no destination folder; the
staging folder it created itself is removed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viroscope.functions.curve import curve_key
from viroscope.sources.tables import table_path

CURVE_BITS = 16             # each column's range is cut into 2^16 cells


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def _rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    parent = d.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(s, d):
        raise IOError(f"could not move {src} to {dst}")


def _remove_own(spark: SparkSession, path: str) -> None:
    """Remove a staging folder that this process created."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def commit_folder(spark: SparkSession, out: str, write: Callable[[str], None]) -> str:
    """Run ``write(staging)`` and move the staging folder to ``out``.

    ``out`` must not exist yet: a previous result is never overwritten.
    """
    if path_exists(spark, out):
        raise FileExistsError(f"{out} already exists; write results to a new folder")
    staging = f"{out.rstrip('/')}.staging-{uuid.uuid4().hex[:12]}"
    try:
        write(staging)
        _rename(spark, staging, out)
    except BaseException:
        _remove_own(spark, staging)
        raise
    return out


def write_tables(spark: SparkSession, tables: Mapping[str, DataFrame] | Iterable, out: str) -> str:
    """Write named DataFrames as ``{out}/{name}.parquet`` in one commit."""
    items = list(tables.items()) if isinstance(tables, Mapping) else list(tables)

    def write(staging: str) -> None:
        for name, df in items:
            df.write.parquet(table_path(staging, name))

    return commit_folder(spark, out, write)


def materialize_view(df: DataFrame, path: str, unique: list[str]) -> DataFrame:
    """Store ``df`` as the newest snapshot at ``path``; :func:`read_snapshot` gives its rows from then on.

    The rows are written aside and checked first.  If ``unique`` repeats, or the job fails at any
    point, the earlier snapshot stays in force.  A snapshot does not follow later changes of the tables it
    was computed from; calling this again is the refresh.  Earlier snapshots are kept for jobs that still read them.
    """
    spark = df.sparkSession

    def write(aside: str) -> None:
        df.write.parquet(aside)
        fresh = spark.read.schema(df.schema).parquet(aside)
        if not fresh.groupBy(*unique).count().filter("count > 1").isEmpty():
            raise ValueError(f"{', '.join(unique)} is not unique; the snapshot at {path} was not replaced")

    newest = commit_folder(spark, f"{path.rstrip('/')}/{next_version(newest_version(spark, path))}", write)
    return spark.read.schema(df.schema).parquet(newest)


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The snapshot last stored at ``path``."""
    return spark.read.parquet(f"{path.rstrip('/')}/{newest_version(spark, path)}")


def write_clustered(df: DataFrame, path: str, keys: list[str], range_partition: bool = True,
                    mode: str = "errorifexists") -> None:
    """Lay a table out by its usual filter keys so that selective reads skip files.

    Range partitioning gives each file a narrow key range (tight Parquet
    min/max statistics); sorting within files keeps row groups selective.
    """
    out = df.repartitionByRange(*keys) if range_partition else df
    out.sortWithinPartitions(*keys).write.mode(mode).parquet(path)


def write_along_curve(df: DataFrame, path: str, columns: list[str], files: int | None = None) -> None:
    """Lay a table out so that a filter on any one of ``columns`` skips most files.

    Each column's range is cut into equal cells, which suits ids that are dense.  A null counts as
    the smallest value.  Without ``files`` their number follows ``spark.sql.shuffle.partitions``.
    """
    ends = df.agg(*[f(c).cast("double").alias(f"{name}{i}") for i, c in enumerate(columns)
                    for name, f in (("low", F.min), ("high", F.max))]).first()
    top = (1 << CURVE_BITS) - 1
    cells = []
    for i, c in enumerate(columns):
        low, width = ends[f"low{i}"] or 0.0, (ends[f"high{i}"] or 0.0) - (ends[f"low{i}"] or 0.0)
        cells.append(F.coalesce(F.floor((F.col(c).cast("double") - low) / (width or 1.0) * top), F.lit(0)))
    key = curve_key(cells, CURVE_BITS)
    ranged = df.repartitionByRange(files, key) if files else df.repartitionByRange(key)
    ranged.sortWithinPartitions(key).write.parquet(path)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder, in order; none if it does not exist."""
    fs, p = _fs(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(p)) if fs.exists(p) else []


def newest_version(spark: SparkSession, path: str) -> str | None:
    """The highest numbered result below ``path``, ignoring those still being written."""
    done = [name for name in folder_names(spark, path) if name.isdigit()]
    return done[-1] if done else None


def next_version(name: str | None) -> str:
    return f"{0 if name is None else int(name) + 1:09d}"
