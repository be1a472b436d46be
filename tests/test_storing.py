"""Stored results: snapshots, the quarantine of bad lines and the log of a stream."""

from __future__ import annotations

import os

import pytest

from golden import golden_rows
from viroscope import jobs
from viroscope.functions.cleaning import blank_to_null, parse_yes
from viroscope.schemas import RAW_SCHEMAS
from viroscope.sources import sinks
from viroscope.sources.sinks import materialize_view, read_snapshot


def test_snapshot_is_replaced_only_by_a_good_one(spark, scratch):
    path = os.path.join(scratch, "snapshot.parquet")
    one, two = (spark.createDataFrame([(i,)], "votu_id bigint") for i in (1, 2))
    materialize_view(one, path, ["votu_id"])
    assert [r[0] for r in materialize_view(two, path, ["votu_id"]).collect()] == [2]
    with pytest.raises(ValueError):
        materialize_view(one.union(one), path, ["votu_id"])
    assert [r[0] for r in read_snapshot(spark, path).collect()] == [2]


def test_snapshot_survives_a_failed_refresh(spark, scratch, monkeypatch):
    path = os.path.join(scratch, "snapshot.parquet")
    one, two = (spark.createDataFrame([(i,)], "votu_id bigint") for i in (1, 2))
    reader = materialize_view(one, path, ["votu_id"])

    def fail(*_):
        raise OSError("storage is gone")
    with monkeypatch.context() as broken:
        broken.setattr(sinks, "_rename", fail)
        with pytest.raises(OSError):
            materialize_view(two, path, ["votu_id"])
    assert [r[0] for r in read_snapshot(spark, path).collect()] == [1]
    materialize_view(two, path, ["votu_id"])
    assert [r[0] for r in read_snapshot(spark, path).collect()] == [2] and [r[0] for r in reader.collect()] == [1]


def test_white_space_beyond_ascii(spark):
    cells = ["\u00a0Yes\u2003", "yes\x1c", "yes", "y es", "\u3000", " \u0085", "a\u00a0"]
    rows = spark.createDataFrame([(c,) for c in cells], "c string").select(parse_yes("c"), blank_to_null("c")).collect()
    assert [r[0] for r in rows] == [True, True, True, False, False, False, False]
    assert [r[1] for r in rows] == [*cells[:4], None, None, "a\u00a0"]


def test_quarantine_of_a_clean_batch_is_empty(spark, scratch):
    rows = golden_rows()
    for table, schema in RAW_SCHEMAS.items():
        spark.createDataFrame(rows[table], schema).write.parquet(os.path.join(scratch, f"{table}.parquet"))
    found = jobs.list_violating_lines(spark, scratch)
    assert found.count() == 0 and dict(found.dtypes)["run_id"] == "bigint"
