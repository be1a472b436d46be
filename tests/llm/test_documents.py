"""Operators on documents, against brute force on small tables with odd rows."""

from __future__ import annotations

import hashlib
import math
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from viroscope.llm import arrays, bpe, copies, langid, lm, mixing, near, quality
from viroscope.llm.storage import share_code

SCHEMA = "doc_id bigint, text string, lang string, source string, size string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _prose(seed: int, words: int, syllables: str) -> str:
    rng = np.random.default_rng(seed)
    parts = syllables.split()
    return " ".join("".join(rng.choice(parts, rng.integers(1, 4))) for _ in range(words))


ENGLISH, FRENCH = "the ing and er th on re at", "le eau que é tion oi ou des"


def _documents() -> list[tuple]:
    rows = [(i, _prose(i, 20 + 7 * i, (ENGLISH, FRENCH)[i % 2]), ("en", "fr")[i % 2], f"s{i % 4}", "x") for i in range(40)]
    long = _prose(99, 400, ENGLISH)
    changed = long.split()
    changed[200] = "other"
    rows += [
        (100, long, "en", "s1", None), (101, long.replace(" ", "\n\t", 5), "en", None, None),     # equal but for spaces
        (102, " ".join(changed), "en", "s1", None), (103, long, None, "s1", None),
        (104, None, "en", "s2", None), (105, "", "fr", "s2", None), (106, " \n ", None, None, None),
        (107, "12 34 !?", "en", "s2", None), (108, "same same same same same same same\n" * 4, "en", "s3", None),
        (109, "É" * 3000 + " <|endoftext|> x", "fr", "s3", None), (None, "one of a kind, no key", "en", "s3", None),
        (110, "a repeated row", "en", "s0", None), (110, "a repeated row", "en", "s0", None)]
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    share_code(spark)
    return spark.createDataFrame(_documents(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_word_fingerprints_tell_words_apart():
    texts = [b"The cat\x0bthe  CAT", b"", b"cat", b"x y z"]
    data = np.frombuffer(b"".join(texts), np.uint8)
    words = arrays.find_words(data, np.cumsum([0, *map(len, texts)]))
    found = [data[a:b].tobytes() for a, b in zip(words.starts, words.ends)]
    assert found == [b"The", b"cat", b"the", b"CAT", b"cat", b"x", b"y", b"z"] and words.counts.tolist() == [4, 0, 1, 3]
    assert len(set(arrays.fingerprints(words))) == 7 and len(set(arrays.fingerprints(words, lower=True))) == 5


def test_quality_measures(docs, empty):
    def expected(text):
        words = WORD.findall(text or "")
        at = defaultdict(list)
        for i in range(len(words) - 4):
            at[tuple(words[i:i + 5])].append(i)
        covered = {j for v in at.values() if len(v) > 1 for i in v for j in range(i, i + 5)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
                len(covered))

    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    got = quality.measure(docs).select("text", *columns).collect()
    assert all(tuple(r)[1:] == expected(r.text) for r in got)
    judged = {r.doc_id: r for r in quality.judge(docs).collect()}
    assert not judged[104].kept and not judged[108].kept and judged[100].kept and judged[39].kept
    assert quality.judge(empty).count() == 0


def test_merged_sketches_equal_one_sketch(docs):
    scored = quality.signals(quality.measure(docs))
    merged = quality.merge(quality.sketch(scored, ["lang", "source"]), ["lang"])
    assert sorted(map(str, merged.collect())) == sorted(map(str, quality.sketch(scored, ["lang"]).select(merged.columns).collect()))


def test_exact_copies(docs, empty):
    groups = defaultdict(list)
    for doc_id, text, *_ in _documents():
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    rows = copies.mark_copies(docs).collect()
    for text, ids in groups.items():
        digest = hashlib.sha256(text.encode()).hexdigest()
        found = [r for r in rows if r.text_sha256 == digest]
        known = [i for i in ids if i is not None]
        assert len(found) == len(ids) and {r.group_size for r in found} == {len(ids)}
        assert {r.keep_id for r in found} == {min(known, default=None)}
        assert [r.doc_id for r in found if r.kept] == [min(known, default=None)]
    assert copies.mark_copies(empty).count() == 0


def test_filters_merge_without_loss():
    rng = np.random.default_rng(1)
    parts = [rng.integers(0, 1000, 500).astype(np.uint64) << np.uint64(40) for _ in range(3)]
    merged = copies.CountingFilter.merge([copies.CountingFilter.build(p, np.ones(500, np.int64), 60) for p in parts])
    assert dict(zip(merged.fingerprints().tolist(), merged.counts.tolist())) == Counter(np.concatenate(parts).tolist())


def test_near_copies(docs, empty):
    rows = {r.doc_id: r for r in near.mark_near_copies(docs).collect()}
    assert {rows[i].class_id for i in (100, 101, 102, 103)} == {100} and rows[102].class_size == 4
    assert rows[104].class_id == rows[105].class_id == rows[106].class_id == 104
    assert all(rows[i].class_size == 1 and rows[i].kept for i in range(40))
    assert near.mark_near_copies(docs).filter("kept").count() == len(_documents()) - 3 - 2 - 1
    assert near.mark_near_copies(empty).count() == 0


@pytest.mark.parametrize("room", [near.ROOM, 6000])
def test_near_copies_equal_all_pairs(spark, monkeypatch, room):
    """A family of variants, some with a passage repeated, and unlike texts; the smaller room cuts the family into blocks."""
    share_code(spark)
    monkeypatch.setattr(near, "ROOM", room)
    rng, base = np.random.default_rng(6), _prose(77, 150, ENGLISH).split()
    texts = [_prose(500 + i, 60, ENGLISH) for i in range(20)]
    for i in range(60):
        words = list(base)
        for at in rng.integers(0, len(words), rng.integers(0, 7)):
            words[at] = f"x{rng.integers(0, 30)}"
        texts.append(" ".join(words + words[:40] * int(rng.integers(0, 3) * (i % 4 == 0))))
    sets = []
    for text in texts:
        words = text.split()
        sets.append({k: 1 + math.log(n) for k, n in Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4)).items()})

    def similarity(x: dict, y: dict) -> float:
        return sum(1 / sum(max(x.get(j, 0) / x[i], y.get(j, 0) / y[i]) for j in x.keys() | y.keys()) for i in x.keys() & y.keys())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if group[i] != group[j] and a.keys() & b.keys() and similarity(a, b) >= 0.8 - 1e-9:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    found = near.mark_near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in found} == dict(enumerate(group)) and len(set(group)) > 21


def test_signatures_estimate_similarity():
    keys = arrays.mixed(np.arange(300, dtype=np.uint64))
    both = np.concatenate([keys[:200], keys[100:]])
    found = near.signatures(both, np.ones(400), np.repeat([0, 1], 200), 2, size=4096)
    assert abs((found[0] == found[1]).mean() - 1 / 3) < 0.04


def test_mix_reaches_its_targets(docs, empty):
    rows = mixing.plan_mix(docs).collect()
    assert len(rows) == len(_documents())
    total = sum(r.size for r in []) or sum(len(WORD.findall(t or "")) for _, t, *_ in _documents())
    goals = {r.source: (r.source_size, r.target) for r in rows}
    assert math.isclose(sum(t for _, t in goals.values()), 1.5 * total, rel_tol=1e-9)
    for source, (size, target) in goals.items():
        largest = max(r.size for r in rows if r.source == source)
        assert target <= 2 * size and abs(sum(r.taken for r in rows if r.source == source) - target) <= 2 * largest
    assert all(r.copies <= 2 for r in rows)
    assert sorted(map(str, rows)) == sorted(map(str, mixing.plan_mix(docs.repartition(5)).collect()))
    assert mixing.mix(mixing.plan_mix(docs)).count() == sum(r.copies for r in rows)
    assert mixing.plan_mix(empty).count() == 0


def test_languages(docs, empty):
    found = {r.doc_id: r for r in langid.identify(docs, F.col("doc_id") < 30).collect()}
    assert all(found[i].lang_pred == ("en", "fr")[i % 2] for i in range(30, 40))
    assert all(found[i].lang_pred == "und" and found[i].score == 0 for i in (104, 105, 106, 107))
    assert langid.identify(empty, F.lit(True)).count() == 0


def test_mixed_text_has_two_languages(spark, docs):
    mixed = _prose(7, 300, ENGLISH) + " " + _prose(8, 100, FRENCH)
    names, table = langid.learn(docs.filter("doc_id < 40"), "text", "lang")
    bins, counts = langid.trigrams(mixed)
    chosen, weights = langid.languages_of(table.T[bins], counts)
    assert [names[i] for i in chosen] == ["en", "fr"] and 0.6 < weights[0] < 0.85


def test_language_model(docs, empty):
    rows = lm.score(docs, F.col("doc_id") % 3 != 0).collect()
    tokens = {i: (t or "").encode().lower().split() + [None] for i, t, *_ in _documents()}
    counts = Counter(w for i, t, *_ in _documents() if i is not None and i % 3 for w in tokens[i])
    n, v = sum(counts.values()), len(counts)
    for r in rows:
        words = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), n)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in words), rel_tol=1e-9)
    held_out = [r for r in rows if r.doc_id is not None and r.doc_id % 3 == 0 and r.doc_id < 40]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)
    assert lm.score(empty, F.lit(True)).count() == 0


def test_language_model_learns_which_word_follows(spark):
    """Four words with one ending: only the word before tells which of them comes next."""
    share_code(spark)
    follower = {"bata": "gota", "fita": "data", "gota": "bata", "data": "fita"}
    rng = np.random.default_rng(3)
    texts = []
    for _ in range(300):
        words = [str(rng.choice(list(follower)))]
        while len(words) < 30:
            words.append(follower[words[-1]])
        texts.append(" ".join(words))
    rows = [(i, t) for i, t in enumerate(texts)] + [(1000, "bata gota bata gota"), (1001, "bata data gota fita")]
    found = {r.doc_id: r for r in lm.score(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < 300).collect()}
    assert abs(found[1000].base_score - found[1001].base_score) < 0.2
    assert found[1000].score > found[1001].score + 1


def test_chances_of_all_leaves_add_up_to_one():
    rng = np.random.default_rng(4)
    model = lm.Model(rng.random(128) + 0.1, rng.normal(size=1 << 14).astype(np.float32) / 4)
    before = rng.integers(0, 2**63, 3).astype(np.uint64)
    total = sum(np.exp(model.log_chance(np.append(before, np.uint64(leaf)), np.arange(4))[3]) for leaf in range(128))
    assert math.isclose(total, 1, rel_tol=1e-4)


def test_bpe_equals_the_tokenizers_library(docs, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, vocabulary = Tokenizer.from_file(path), bpe.read_vocabulary(path)
    for r in bpe.decode(bpe.encode(docs, vocabulary), vocabulary).collect():
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert ids == tokenizer.encode(r.text or "", add_special_tokens=False).ids
        assert r.decoded == tokenizer.decode(ids, skip_special_tokens=False) == (r.text or "")
    assert bpe.encode(empty, vocabulary).count() == 0


def test_chunks_are_reused():
    encoder = bpe.ChunkEncoder(bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))
    shared = _prose(5, 5000, ENGLISH)
    encoder.encode("one " + shared)
    encoder.encode("another beginning " + shared)
    assert encoder.reused > 5
