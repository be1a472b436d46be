"""Gene positions, lineage sums, rarefied richness and document profiles, against plain Python."""

from __future__ import annotations

import json
import random
from collections import Counter, defaultdict
from decimal import Decimal
from fractions import Fraction
from math import comb

import pytest
from pyspark.sql import functions as F

from datasets import data_dir, warehouse_of
from viroscope.plans import annotations, diversity, genes, marts
from viroscope.sources.tables import read_warehouse


def _gene(i, contig, name, start, end, **more):
    return {"gene_id": i, "contig_id": contig, "viral_gene_id": name, "gene_start": start, "gene_end": end, **more}


def test_overlapping_genes(spark):
    rng = random.Random(1)
    rows = [_gene(i, rng.choice("ab"), f"g{rng.randrange(150)}", s := rng.randrange(1, 30_000), s + rng.choice([0, 90, 900, 9000]),
                  strand=rng.choice([1, -1, None])) for i in range(200)]
    rows += [_gene(900, "a", "back", 50, 40), _gene(901, "a", "open", None, 40), _gene(902, "c", "x", 1, 10),
             _gene(903, "c", "y", 11, 20), _gene(904, "c", "z", 2048, 2048), _gene(905, "c", "w", 2000, 5000)]
    first = {}
    for g in rows:
        if g["gene_start"] is not None and g["gene_start"] <= g["gene_end"]:
            first.setdefault((g["contig_id"], g["viral_gene_id"]), g)
    expected = set()
    for a in first.values():
        for b in first.values():
            common = min(a["gene_end"], b["gene_end"]) - max(a["gene_start"], b["gene_start"]) + 1
            if a["contig_id"] == b["contig_id"] and a["gene_id"] < b["gene_id"] and common > 0:
                inner = min(g["gene_end"] - g["gene_start"] for g in (a, b)) + 1
                strands = a.get("strand"), b.get("strand")
                expected.add((a["contig_id"], a["gene_id"], b["gene_id"], common, common == inner,
                              None if None in strands else strands[0] == strands[1]))
    found = list(map(tuple, genes.overlapping_genes(warehouse_of(spark, genes=rows)).collect()))
    assert len(found) == len(set(found)) and set(found) == expected


def test_hallmark_gene_runs(spark):
    mark = {"virus_hallmark": "Virus_hallmark"}
    rows = [_gene(1, "a", "1", 5, 9, gene_number=1, genomad_annotation="tail", **mark),
            _gene(2, "a", "1", 5, 9, gene_number=1, genomad_annotation="tail", **mark),
            _gene(3, "a", "2", None, 20, gene_number=2, genomad_annotation=None, **mark),
            _gene(4, "a", "3", 21, 30, gene_number=3, virus_hallmark="virus_hallmark"),
            _gene(5, "a", "4", 31, 40, gene_number=4, genomad_annotation=None, **mark),
            _gene(6, "a", "6", 51, 60, gene_number=6, genomad_annotation="b", **mark),
            _gene(7, "a", "7", 61, 70, gene_number=7, genomad_annotation="B", **mark),
            _gene(8, "a", "7", 61, 70, gene_number=7, virus_hallmark="Unknown"),
            _gene(9, "b", "x", 1, 2, gene_number=None, **mark)]
    found = sorted(map(tuple, genes.hallmark_gene_runs(warehouse_of(spark, genes=rows)).collect()))
    assert found == [("a", 1, 2, 2, 5, 20, "tail"), ("a", 4, 4, 1, 31, 40, None), ("a", 6, 7, 2, 51, 70, "B; b")]


def test_lineage_rollup(spark):
    lineages = {1: "R;K;P", 2: "R;K", 3: "R", 4: None, 5: "R;K;P", 6: "R;;x", 7: "Unclassified"}
    taxonomy = [{"votu_id": v, "predicted_taxonomy": t} for v, t in lineages.items()]
    samples = [{"sample_id": s, "cohort_type": "ND" if s < 3 else "NT"} for s in range(1, 5)]
    rng = random.Random(2)
    facts = [{"sample_id": s, "votu_id": v, "rpkm": rng.choice([None, Decimal(0), Decimal("1.5"), Decimal("7.0001")])}
             for s in range(1, 4) for v in range(1, 9)] + [{"sample_id": 4, "votu_id": 1, "rpkm": Decimal(0)}]
    total, own, seen = defaultdict(Decimal), defaultdict(Decimal), defaultdict(set)
    for f in facts:
        if f["votu_id"] in lineages:
            names, cohort = (lineages[f["votu_id"]] or "Unclassified").split(";"), "ND" if f["sample_id"] < 3 else "NT"
            for n in range(1, len(names) + 1):
                node = ";".join(names[:n]), n, cohort
                total[node] += f["rpkm"] or 0
                own[node] += (f["rpkm"] or 0) if n == len(names) else 0
                seen[node] |= {f["votu_id"]} if f["rpkm"] else set()
    found = marts.lineage_rollup(warehouse_of(spark, taxonomy=taxonomy, samples=samples, facts=facts)).collect()
    assert {(r.lineage, r.level, r.cohort_type): (r.n_votus, r.total_rpkm, r.direct_rpkm) for r in found} == {
        node: (len(seen[node]), total[node], own[node]) for node in total}
    for cohort in ("ND", "NT"):
        assert sum(r.share for r in found if r.cohort_type == cohort and r.level == 1) == pytest.approx(1)


@pytest.mark.parametrize("depth", [None, 1, 40, 10**6])
def test_rarefied_richness(spark, depth):
    rng = random.Random(3)
    reads = {s: {v: rng.choice([1, 2, 3, 15, 16, 17, 400, 90_000]) for v in range(rng.randrange(1, 12))} for s in range(1, 9)}
    reads[8] = {1: 1_000_000, 2: 1, 3: 5}
    facts = [{"sample_id": s, "votu_id": v, "raw_read_count": n} for s, votus in reads.items() for v, n in votus.items()]
    facts += [{"sample_id": 1, "votu_id": 50, "raw_read_count": -4}, {"sample_id": 9, "votu_id": 1, "raw_read_count": None}]
    wh = warehouse_of(spark, samples=[{"sample_id": s, "sample_name": str(s)} for s in range(1, 11)], facts=facts)
    level = depth or min(sum(votus.values()) for votus in reads.values())
    rows = {r.sample_id: r for r in diversity.rarefied_richness(wh, depth).collect()}
    assert set(rows) == set(range(1, 11))
    for s, row in rows.items():
        counts, total = list(reads.get(s, {}).values()), sum(reads.get(s, {}).values())
        assert (row.total_reads, row.richness, row.depth) == (total, len(counts), level)
        if total < level:
            assert row.expected_richness is None
        elif total < 3000:
            exact = sum(1 - Fraction(comb(total - n, level), comb(total, level)) for n in counts)
            assert row.expected_richness == pytest.approx(float(exact), rel=1e-9)
        else:
            assert 1 - 1e-9 <= row.expected_richness <= len(counts) + 1e-9


VALID = ['{"a": 1, "a": "x"}', ' {"a": [1, 2.5, {"b": null}], "c": {"D": true, "d": {}}} ', "null", '"\\ud83d\\ude00"', "1e400", "[]",
         '{"a.b": false, "": "\\\\u0000"}', '{"a": {"b": 3}}']
INVALID = ['{"a": 1} x', '{"a": 1}{"b": 2}', "1, 2", "1], [2", "1}, {2", "{'a': 1}", '{"a": 1,}', "NaN", "", "  ", '"\\u0000"',
           '"\\ud800"', '"\\udc00\\ud800"', "01", '{"a": Infinity}']


def test_annotation_json_profile(spark):
    expected = defaultdict(Counter)

    def walk(path: str, value, document: int) -> None:
        kinds = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}
        expected[path, kinds.get(type(value), "number")][document] += 1
        for key, item in value.items() if isinstance(value, dict) else ():
            walk(f"{path}.{key}", item, document)
        for item in value if isinstance(value, list) else ():
            walk(f"{path}[]", item, document)
    for i, text in enumerate(VALID):
        walk("$", json.loads(text), i)
    expected["$", "invalid"] = Counter(range(len(INVALID)))
    wh = warehouse_of(spark, taxonomy=[{"votu_id": i, "raw_genomad_annotations": t} for i, t in enumerate([*VALID, *INVALID, None])])
    parsed = annotations.documents(wh)
    found = {(r.path, r.value_type): (r.n_documents, r.n_values) for r in annotations.annotation_json_profile(parsed).collect()}
    assert found == {key: (len(c), c.total()) for key, c in expected.items()}
    assert {r.text for r in annotations.invalid_documents(parsed).collect()} == set(INVALID)


def test_stored_documents_are_all_profiled(spark):
    wh = read_warehouse(spark, data_dir("odd"))
    profile = annotations.annotation_json_profile(annotations.documents(wh)).filter("path = '$'").agg(F.sum("n_documents")).first()[0]
    assert profile == wh.taxonomy.filter("raw_genomad_annotations is not null").count()
