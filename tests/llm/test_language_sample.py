"""Learning languages from texts with many copies."""

from __future__ import annotations

import numpy as np

from viroscope.llm import langid
from viroscope.llm.storage import share_code


def test_copies_of_a_text_do_not_change_what_is_learned(spark):
    share_code(spark)
    texts = [("en", "the one"), ("en", "another thing"), ("fr", "le mot")]
    once, often = (langid.learn(spark.createDataFrame(rows, "lang string, text string"), "text", "lang", per_language=2)
                   for rows in (texts, texts * 500))
    assert once[0] == often[0] == ["en", "fr"] and np.array_equal(once[1], often[1])
