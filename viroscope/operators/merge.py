"""Order-dependent upserts and surrogate keys as set-based DataFrame operations.

Applying lines one by one in file order to a keyed table, where a repeated key
overwrites only some columns, has a simple net effect per key: the
insert-only columns come from the key's *first* line and the updated columns
from its *last* line.  :func:`collapse_duplicates` computes that with
``min_by``/``max_by`` over the line order; both are ordinary aggregates, so
Spark combines them map-side and a key holding a large share of all lines
costs no more than any other.  :func:`upsert` then merges the collapsed rows
into the stored table with one outer join on the natural key;
:func:`split_changes` does so without moving the stored table when the changes are few.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viroscope.session import ensure_checkpoint_dir


FEW = 100_000        # changed rows, of at most a few hundred bytes each, that may be sent to every task


def _order(order_cols: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in order_cols])


def collapse_duplicates(lines: DataFrame, keys: Sequence[str], order_cols: Sequence[str],
                        insert_cols: Sequence[str], update_cols: Sequence[str],
                        count_col: str | None = None) -> DataFrame:
    """Net effect per key of applying ``lines`` in ``order_cols`` order.

    Returns one row per key with ``insert_cols`` from the first line,
    ``update_cols`` from the last line, the first line's order columns
    (prefixed ``first_``) and optionally the number of lines.
    """
    order = _order(order_cols)
    first = F.min_by(F.struct(*[F.col(c) for c in (*insert_cols, *order_cols)]), order).alias("_first")
    last = F.max_by(F.struct(*[F.col(c) for c in update_cols]), order).alias("_last")
    aggs = [first, last]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    out = lines.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys]
    cols += [F.col(f"_first.{c}").alias(c) for c in insert_cols if c not in update_cols]
    cols += [F.col(f"_last.{c}").alias(c) for c in update_cols]
    cols += [F.col(f"_first.{c}").alias(f"first_{c}") for c in order_cols]
    if count_col:
        cols.append(F.col(count_col))
    return out.select(*cols)


def upsert(stored: DataFrame, changes: DataFrame, keys: Sequence[str], update_cols: Sequence[str],
           columns: Sequence[str]) -> DataFrame:
    """Merge collapsed ``changes`` into ``stored`` on ``keys``.

    A stored key keeps every column except ``update_cols``, which take the
    change's values (also when they are null).  A new key takes the change's
    columns.  The result has ``columns`` plus a boolean ``is_new``.  Values of
    columns that ``changes`` lacks are null for new keys (the caller assigns
    them, for example generated ids).
    """
    s = stored.select(*[F.col(c).alias(f"s_{c}") for c in columns], F.lit(True).alias("_stored"))
    c_cols = [c for c in columns if c in changes.columns]
    n = changes.select(*[F.col(c).alias(f"n_{c}") for c in changes.columns], F.lit(True).alias("_changed"))
    cond = [F.col(f"s_{k}") == F.col(f"n_{k}") for k in keys]
    joined = s.join(n, cond, "full_outer")
    is_stored = F.col("_stored").isNotNull()
    out = []
    for c in columns:
        if c in keys:
            out.append(F.coalesce(F.col(f"s_{c}"), F.col(f"n_{c}")).alias(c))
        elif c in update_cols:
            out.append(F.when(F.col("_changed").isNotNull(), F.col(f"n_{c}"))
                       .otherwise(F.col(f"s_{c}")).alias(c))
        elif c in c_cols:
            out.append(F.when(is_stored, F.col(f"s_{c}")).otherwise(F.col(f"n_{c}")).alias(c))
        else:
            out.append(F.col(f"s_{c}").alias(c))
    extra = [F.col(f"n_{c}").alias(c) for c in changes.columns if c not in columns]
    return joined.select(*out, *extra, (~is_stored).alias("is_new"))


def split_changes(stored: DataFrame, changes: DataFrame, keys: Sequence[str],
                  update_cols: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """The stored rows after collapsed ``changes``, and the changes whose key is not stored yet.

    The changes are computed once and counted.  Up to ``FEW`` of them are sent to every task, so
    that the stored table is read where it lies; more of them are joined by shuffling both sides.
    """
    ensure_checkpoint_dir(stored.sparkSession)
    changes = changes.checkpoint()
    few = changes.count() <= FEW
    keys = list(keys)

    def sent(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if few else df

    known = stored.select(*keys).join(sent(changes.select(*keys)), keys, "left_semi").distinct()
    values = changes.select(*keys, F.struct(*update_cols).alias("_change"))
    updated = stored.join(sent(values), keys, "left").select(*[
        F.when(F.col("_change").isNotNull(), F.col(f"_change.{c}")).otherwise(F.col(c)).alias(c)
        if c in update_cols else F.col(c) for c in stored.columns])
    return updated, changes.join(known, keys, "left_anti")


def max_id(df: DataFrame, id_col: str) -> int:
    """Largest stored id (0 for an empty table); one scalar reaches the driver."""
    value = df.agg(F.max(id_col)).first()[0]
    return int(value or 0)


def dense_ids(rows: DataFrame, id_col: str, order_cols: Sequence[str], start: int) -> DataFrame:
    """Number ``rows`` ``start + 1, start + 2, ...`` in ``order_cols`` order.

    A distributed ``zipWithIndex``: rows are range-partitioned and sorted on
    the order columns, each partition's row count is computed (one small row
    per partition reaches the driver), and each row gets its partition's
    offset plus its position inside the partition.  The numbered frame is
    checkpointed to the shared checkpoint folder first, so that the counting
    pass and the numbering pass see the same partitions, also when a lost
    executor forces recomputation.  ``order_cols`` should identify a row.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    ranged = (rows.repartitionByRange(*[F.col(c) for c in order_cols])
              .sortWithinPartitions(*order_cols)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id()))
    cached = ranged.persist(StorageLevel.MEMORY_AND_DISK)
    ranged = cached.checkpoint(eager=True)
    cached.unpersist()
    counts = sorted((r[0], r[1]) for r in ranged.groupBy("_pid").count().collect())
    offsets, total = [], 0
    for pid, n in counts:
        offsets.append((pid, total))
        total += n
    # joined, as a literal map would be searched entry by entry for every row
    by_part = rows.sparkSession.createDataFrame(offsets, "_pid int, _offset bigint")
    local = F.col("_pos") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return ranged.join(F.broadcast(by_part), "_pid").withColumn(
        id_col, (F.lit(start + 1) + F.col("_offset") + local).cast("bigint")).drop("_pid", "_pos", "_offset")
