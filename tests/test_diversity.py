"""Diversity, dissimilarity, cohort tests and repairs against plain Python on the same rows."""

from __future__ import annotations

import math
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from datasets import data_dir
from viroscope.plans import diversity as DV
from viroscope.plans import marts as M
from viroscope.plans import repairs as FX
from viroscope.schemas import CASE_COHORT, CONTROL_COHORT
from viroscope.sources.tables import read_warehouse


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def wh(spark, request):
    return read_warehouse(spark, data_dir(request.param))


def _shares(wh):
    amounts = defaultdict(lambda: defaultdict(float))
    for r in wh.facts.select("sample_id", "votu_id", "rpkm").collect():
        if r.rpkm and r.rpkm > 0:
            amounts[r.sample_id][r.votu_id] += float(r.rpkm)
    return {s: {v: x / sum(d.values()) for v, x in d.items()} for s, d in amounts.items()}


def test_sample_diversity(wh):
    shares = _shares(wh)
    rows = DV.sample_diversity(wh).collect()
    assert len(rows) == wh.samples.count()
    for r in rows:
        p = list(shares.get(r.sample_id, {}).values())
        assert r.richness == len(p)
        if p:
            assert r.shannon == pytest.approx(-sum(x * math.log(x) for x in p), abs=1e-12)
            assert r.simpson == pytest.approx(1 - sum(x * x for x in p), abs=1e-12)
        else:
            assert r.shannon is None and r.simpson is None
        assert (r.evenness is None) == (len(p) < 2)


@pytest.mark.parametrize("block", [DV.SAMPLE_BLOCK, 3])
def test_sample_pair_dissimilarity(wh, block):
    known = {r.sample_id for r in wh.samples.select("sample_id").collect()}
    shares = {s: d for s, d in _shares(wh).items() if s in known}
    want = {(a, b): (len(shares[a].keys() & shares[b]), 1 - sum(min(shares[a][v], shares[b][v]) for v in shares[a].keys() & shares[b]))
            for a in shares for b in shares if a < b and shares[a].keys() & shares[b]}
    got = {(r.sample_a, r.sample_b): (r.shared_votus, r.bray_curtis) for r in DV.sample_pair_dissimilarity(wh, block).collect()}
    assert got.keys() == want.keys()
    assert all(got[k][0] == want[k][0] and got[k][1] == pytest.approx(want[k][1], abs=1e-12) for k in want)


def test_votu_cohort_rank_test(wh):
    cohort = {r.sample_id: r.cohort_type for r in wh.samples.collect() if r.cohort_type in (CASE_COHORT, CONTROL_COHORT)}
    votus = {r.votu_id for r in wh.taxonomy.select("votu_id").collect()}
    values = defaultdict(dict)
    for r in wh.facts.select("sample_id", "votu_id", "rpkm").collect():
        if r.sample_id in cohort and r.votu_id in votus:
            values[r.votu_id][r.sample_id] = max(values[r.votu_id].get(r.sample_id, -math.inf), float(r.rpkm or 0))
    samples = sorted({s for d in values.values() for s in d})
    n1 = sum(cohort[s] == CASE_COHORT for s in samples)
    n2, n = len(samples) - n1, len(samples)
    want = {}
    for votu, d in values.items():
        x = [d.get(s, 0.0) for s in samples]
        if max(x) <= 0:
            continue
        rank = {v: sum(y < v for y in x) + (x.count(v) + 1) / 2 for v in set(x)}
        u = sum(rank[v] for v, s in zip(x, samples) if cohort[s] == CASE_COHORT) - n1 * (n1 + 1) / 2
        s2 = n1 * n2 / 12 * (n + 1 - sum(x.count(v) ** 3 - x.count(v) for v in set(x)) / (n * (n - 1))) if n > 1 else 0
        z = (u - n1 * n2 / 2) / math.sqrt(s2) if s2 > 0 else None
        want[votu] = (u, z, None if z is None else math.erfc(abs(z) / math.sqrt(2)))
    ordered = sorted(p for _, _, p in want.values() if p is not None)
    rows = {r.votu_id: r for r in DV.votu_cohort_rank_test(wh).collect()}
    assert rows.keys() == want.keys()
    for votu, (u, z, p) in want.items():
        r = rows[votu]
        assert r.u == u and r.z == pytest.approx(z) and r.p_value == pytest.approx(p, rel=1e-9)
        if p is not None:
            q = min([1.0] + [y * len(ordered) / (i + 1) for i, y in enumerate(ordered) if y >= p * (1 - 1e-12)])
            assert r.q_value == pytest.approx(q)


def test_normal_tail_keeps_small_chances(spark):
    points = [0.0, 1e-9, 0.5, 1.96, 2.82, 2.83, 5.0, 12.0, -37.0]
    rows = spark.createDataFrame([(z,) for z in points], "z double").select("z", DV.two_sided_tail(F.col("z")).alias("p")).collect()
    assert all(r.p == pytest.approx(math.erfc(abs(r.z) / math.sqrt(2)), rel=1e-11) for r in rows)


def test_adjustment_across_blocks_of_ranks(spark, monkeypatch):
    monkeypatch.setattr(DV, "RANK_BLOCK", 3)
    ps = [0.5, 0.001, 0.04, 0.04, 0.03, 0.9, 0.2, 0.0001, 0.6, 0.04]
    got = DV.adjusted(spark.createDataFrame(list(enumerate(ps)), "id long, p double"), "p", "id", "q").collect()
    ordered = sorted(ps)
    for r in got:
        assert r.q == pytest.approx(min(1.0, *(p * len(ps) / (i + 1) for i, p in enumerate(ordered) if p >= r.p)))


def test_tpm_is_exact_and_stable(wh):
    facts = wh.facts
    totals = defaultdict(Decimal)
    rows = facts.collect()
    for r in rows:
        totals[r.sample_id] += r.rpkm or 0
    fixed = FX.recompute_stale_tpm(facts)
    got = {r.metric_id: r.tpm for r in fixed.collect()}
    assert len(got) == len(rows)
    for r in rows:
        want = None if r.rpkm is None else Decimal(0) if totals[r.sample_id] <= 0 else (
            1_000_000 * r.rpkm / totals[r.sample_id]).quantize(Decimal("0.0001"), ROUND_HALF_UP)
        assert got[r.metric_id] == want
    assert {r.metric_id: r.tpm for r in FX.recompute_stale_tpm(fixed).collect()} == got


def test_missing_votus_are_added_once(wh):
    added = FX.missing_votus(wh)
    known = {r.contig_id for r in wh.taxonomy.select("contig_id").collect()}
    named = {r.contig_id for r in wh.genes.select("contig_id").collect()} - {None}
    assert sorted(r.contig_id for r in added.collect()) == sorted(named - known)
    assert FX.missing_votus(wh.with_table("dim_viral_taxonomy", wh.taxonomy.unionByName(added))).isEmpty()


def test_cluster_members(wh):
    want = set()
    for r in wh.taxonomy.select("votu_id", "contig_id", "cluster_members").collect():
        names = {name.strip(" ") for name in (r.cluster_members or "").split(",")} - {""} | {r.contig_id}
        want |= {(name, r.votu_id) for name in names}
    rows = M.cluster_member_lookup(wh).collect()
    assert len(rows) == len(want) and {(r.member_contig, r.votu_id) for r in rows} == want
    assert all(r.n_votus == sum(name == r.member_contig for name, _ in want) for r in rows[:200])
