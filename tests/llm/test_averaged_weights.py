"""Weights that many training tasks learned are averaged as one mean over all tasks."""

from __future__ import annotations

import numpy as np

from viroscope.llm import lm
from viroscope.llm.storage import share_code


def test_teams_of_tasks_learn_what_single_ones_do(spark, monkeypatch):
    share_code(spark)
    rng = np.random.default_rng(5)
    words = ["bata", "gota", "fita", "data", "so", "we", "go"]
    texts = [(" ".join(rng.choice(words, 50)),) for _ in range(60)]
    docs = spark.createDataFrame(texts, "text string").repartition(9).cache()
    sizes = np.ones(1 << lm.DEPTH)
    monkeypatch.setattr(lm, "SHARE", 300)           # 3,060 tokens: eleven tasks wanted, four teams
    teams = lm.train(docs, "text", sizes, 3060).weights
    monkeypatch.setattr(lm.math, "isqrt", lambda _: 0)
    assert np.abs(teams).max() > 0.05
    assert np.allclose(teams, lm.train(docs, "text", sizes, 3060).weights, atol=1e-5)
