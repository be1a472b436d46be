"""Near duplicates of which one repeats passages."""

from __future__ import annotations

from viroscope.llm import near
from viroscope.llm.storage import share_code


def test_a_text_repeated_as_a_whole_stays_alike(spark):
    share_code(spark)
    passage = " ".join(f"w{i}" for i in range(100))
    rows = [(1, passage + " " + passage), (2, " ".join([passage] * 20)), (3, passage + " w1 w2 w3 w4 w5" * 200 + passage[::-1])]
    found = near.mark_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in found} == {1: 1, 2: 1, 3: 3}
