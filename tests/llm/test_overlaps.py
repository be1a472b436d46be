"""Similarity joins, phrase mining and whitening, against brute force on small tables with odd rows."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from viroscope.llm import jaccard, linking, phrases, whitening
from viroscope.llm.storage import share_code

SCHEMA = "doc_id bigint, text string, lang string, n string, bucket string, f string"
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _words(rng, count: int) -> list[str]:
    return [f"w{i}" for i in rng.integers(0, 5000, count)]


def _family(rng, size: int) -> list[str]:
    """Variants of one text; some are close to each other, some are not."""
    base = _words(rng, 120)
    out = []
    for _ in range(size):
        words = list(base)
        for at in rng.integers(0, len(words), rng.integers(0, 6)):
            words[at] = f"x{rng.integers(0, 40)}"
        out.append(" ".join(words))
    return out


@pytest.fixture(scope="module")
def docs(spark):
    share_code(spark)
    rng = np.random.default_rng(3)
    texts = _family(rng, 60) + [" ".join(_words(rng, 60)) for _ in range(20)] + _family(rng, 8)
    long = " ".join(_words(rng, 6000))
    texts += [texts[0].upper(), texts[0].replace(" ", "\n\t "), None, "", " \x0b\n", "one two", "One  two", "one two three",
              "a b c d e", "a b c d e", long, long + " end", "É é é"]
    rows = [(i, t, ("en", None, "fr")[i % 3], "x", "y", "z") for i, t in enumerate(texts)]
    rows += [(500, "same id", "en", "x", "y", "z"), (500, "same id", "en", "x", "y", "z"), (None, texts[0], "en", "x", "y", "z")]
    return spark.createDataFrame(rows, SCHEMA).repartition(4).cache()


def _components(rows) -> dict:
    sets = []
    for row in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (row.text or "").translate(FOLD))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    smallest = {g: min((r.doc_id for r, h in zip(rows, group) if h == g and r.doc_id is not None), default=None) for g in group}
    return Counter((r.doc_id, len(s), smallest[g]) for r, s, g in zip(rows, sets, group))


@pytest.mark.parametrize("room", [jaccard.ROOM, 4000])
def test_similar_texts_are_joined(docs, monkeypatch, room):
    monkeypatch.setattr(jaccard, "ROOM", room)          # the smaller room cuts the large family into blocks
    monkeypatch.setattr(jaccard, "FRAGMENT", 1000)
    found = Counter(map(tuple, jaccard.join_similar(docs).collect()))
    assert found == _components(docs.collect())


def test_nothing_to_join(spark, docs):
    assert jaccard.join_similar(docs.limit(0)).collect() == []
    rows = jaccard.join_similar(docs.filter("text is null")).collect()
    assert [(r.n_shingles, r.component_id == r.doc_id) for r in rows] == [(0, True)]


def test_stars_keep_classes_together():
    rng = np.random.default_rng(5)
    left, right = np.array([1, 2, 3, 9]), np.array([4, 5, 2, 7])
    for _ in range(50):
        linked = rng.random((4, 4)) < 0.25
        pairs = {(a, b) for i, a in enumerate(left) for j, b in enumerate(right) if linked[i, j]}

        def groups(links):
            group = {n: {n} for n in (1, 2, 3, 4, 5, 7, 9)}
            for a, b in links:
                both = group[a] | group[b]
                for n in both:
                    group[n] = both
            return {frozenset(g) for g in group.values()}
        assert groups(pairs) == groups(zip(*linking.stars(linked, left, right)))


def _phrases(rows, least: int, top: int) -> list[tuple]:
    f, n = Counter(), Counter()
    for row in rows:
        lang = row.lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (row.text or "").translate(FOLD)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            f.update((lang, *words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    found = {}
    for (lang, *words), a in f.items():
        if a < least or len(words) < 2:
            continue
        found[lang, tuple(words)] = min((2_000_000 * a // (f[lang, *words[:k]] + f[lang, *words[k:]]), k,
                                         f[lang, *words[:k]], f[lang, *words[k:]]) for k in range(1, len(words)))

    def covered(lang, words):
        return any(other == lang and len(longer) > len(words) and 100 * f[lang, *longer] >= 80 * f[lang, *words]
                   and any(longer[i:i + len(words)] == words for i in range(len(longer))) for other, longer in found)

    rows = []
    for lang in n:
        best = sorted(((-cut[0], -f[lang, *words], " ".join(words).encode(), cut) for (other, words), cut in found.items()
                       if other == lang and not covered(lang, words)))[:top]
        rows += [(lang, i, text.decode(), -a, cut[2], cut[3], n[lang], -score) for i, (score, a, text, cut) in enumerate(best, 1)]
    return sorted(rows)


@pytest.mark.parametrize("least, top", [(3, 2000), (2, 7)])
def test_phrases(spark, docs, least, top):
    rng = np.random.default_rng(8)
    vocabulary = ["New", "york", "the", "é", "a(b)", "of", "x", "ice", "cream"]
    texts = [" ".join(rng.choice(vocabulary, 30)) + rng.choice([". ", ", New york", "\n", "\x0b"]) + "ice\t cream the new  York" for _ in range(40)]
    more = spark.createDataFrame([(i, t, ("en", None)[i % 2], "x", "y", "z") for i, t in enumerate(texts)], SCHEMA)
    table = docs.union(more).cache()
    found = phrases.find_phrases(table, least=least, top=top).collect()
    assert sorted(map(tuple, found)) == _phrases(table.collect(), least, top)
    assert phrases.find_phrases(table.limit(0)).collect() == []


def test_summary_keeps_what_is_frequent():
    rng = np.random.default_rng(1)
    keys = np.concatenate([np.repeat(np.arange(20), 30), rng.integers(1000, 10**9, 6000)]).astype(np.uint32)
    rng.shuffle(keys)
    summary = phrases.Summary(len(keys) // 30 + 1)
    for some in np.array_split(keys, 50):
        summary.add(*np.unique(some, return_counts=True))
    summary.settle()
    kept = set(summary.keys[summary.counts + summary.missing >= 30].tolist())
    assert set(range(20)) <= kept and len(summary.keys) <= summary.room


def test_rank_one_terms_give_the_spectrum():
    rng = np.random.default_rng(2)
    values, vectors, matrix = np.zeros(12), np.eye(12), np.zeros((12, 12))
    for i in range(80):
        x = rng.integers(-3, 4, 12).astype(float) * (rng.random(12) < 0.4) if i % 3 else np.eye(12)[i % 12]
        weight = rng.random() + 0.1
        matrix += weight * np.outer(x, x)
        values, vectors = whitening.rank_one(values, vectors, x, weight)
    assert np.allclose(vectors.T @ vectors, np.eye(12), atol=1e-10)
    assert np.allclose(vectors * values @ vectors.T, matrix, atol=1e-6)


def test_whitened_vectors(spark):
    share_code(spark)
    rng = np.random.default_rng(4)
    data = (rng.normal(size=(300, 6)) * [5, 3, 2, 1, 0.5, 0.1]).astype(np.float32)
    data[:100] = data[0]                                     # one very common vector
    rows = [(i, v.tolist(), "x", 1) for i, v in enumerate(data)]
    odd = [(900, None, "x", 1), (901, [1.0, None, 0.0, 0.0, 0.0, 0.0], "x", 1), (902, [math.nan] * 6, "x", 1),
           (903, [math.inf] * 6, "x", 1), (904, [], "x", 1), (905, [1.0], "x", 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, component string, n int").repartition(20)
    found = whitening.whiten(table, components=4)
    assert found.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    found = found.toPandas()
    x = np.floor(1024 * data.astype(float)).astype(np.int64) + 100000
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = (x - x.mean(axis=0)) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    wide = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    signs = np.sign((wide * expected).sum(axis=0))
    assert np.allclose(wide, expected * signs, atol=1e-7) and (found.n == 300).all() and found.identity_error.max() < 1e-9
    assert np.allclose(found.groupby("component").explained.first(), values[::-1][:4] / values.sum())
    exact = ((300 * x - x.sum(axis=0))**2).sum(axis=1)
    assert (found.groupby("vec_id").deviation.first().to_numpy() == exact).all()


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]] * 3])
def test_vectors_without_variance(spark, vectors):
    share_code(spark)
    table = spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    assert whitening.whiten(table).collect() == []


def test_fewer_directions_than_components(spark):
    share_code(spark)
    table = spark.createDataFrame([(1, [1.0, 1.0]), (2, [3.0, 3.0]), (2, [3.0, 3.0])], "vec_id long, embedding array<float>")
    assert whitening.whiten(table).groupBy().agg(F.max("component"), F.count("*")).first()[:] == (1, 3)
