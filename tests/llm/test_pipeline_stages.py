"""The whole pipeline on a small corpus."""

from __future__ import annotations

import hashlib
import os

import numpy as np

import corpus_pipeline
from viroscope.llm.storage import share_code

SCHEMA = "doc_id long, text string, lang string, source string, size long, copies string, `class_id` string, `odd.name` int"


def _text(seed: int) -> str:
    return " ".join("".join(part) for part in np.random.default_rng(seed).choice(list("abcdeiou"), (80, 5)))


def test_pipeline_keeps_one_of_each_text(spark, scratch):
    share_code(spark)
    texts = {i: _text(i) for i in range(30)}
    near = texts[3].rsplit(" ", 1)[0] + " changed"
    rows = [(i, t, ("en", None)[i % 2], f"s{i % 3}", 1, "x", "y", 2) for i, t in texts.items()]
    rows += [(100, texts[1].replace(" ", "\n"), "en", "s1", 1, "x", "y", 2), (101, near, "en", "s1", 1, "x", "y", 2),
             (102, None, "en", "s1", 1, "x", "y", 2), (103, "12 !", "en", "s1", 1, "x", "y", 2)]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, "")
        assert kept.columns == docs.columns, name
    assert {r.doc_id for r in kept.collect()} == set(texts) and kept.filter("lang is null").count() == 0
    docs.write.parquet(os.path.join(scratch, "documents.parquet"))
    found = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in found} <= set(texts)
    assert 1.2 < len(found) / len(texts) < 1.8          # the sources share half as much again as there is
    assert {(r.doc_id, r.decoded_sha256) for r in found} <= {(i, hashlib.sha256(t.encode()).hexdigest()) for i, t in texts.items()}
