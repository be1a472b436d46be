"""Stages of corpus preparation."""

from __future__ import annotations

import hashlib

import corpus_pipeline
from viroscope.llm.storage import share_code


def test_texts_stay_without_any_language_label(spark):
    share_code(spark)
    rows = [(1, "a text", None), (2, "été", None), (3, "12 !?", None), (4, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()} == {1, 2}


def test_encoded_texts_decode_to_themselves(spark):
    share_code(spark)
    rows = [(1, "a text, été", "en", "s"), (2, "", "en", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = {r.doc_id: r.decoded_sha256 for r in corpus_pipeline.encode(spark, docs, "").collect()}
    assert found == {i: hashlib.sha256(text.encode()).hexdigest() for i, text, *_ in rows}
