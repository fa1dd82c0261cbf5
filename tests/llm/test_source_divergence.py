"""Divergence of sources against a plain version over small tables with odd rows.  All texts are made up."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from keyflux.llm import source_divergence as sd
from keyflux.llm.jobs import document_source_divergence
from tests.conftest import data_dir

SCHEMA = "lang string, source string, text string, value string, term string, count string"


def plain_version(rows):
    docs, counts = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        lang, source = lang or "", source or ""
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        docs[lang].update(set(terms))
        counts[lang, source].update(terms)
    out = set()
    for lang in docs:
        sources = [s for g, s in counts if g == lang]
        kept = [t for t, n in docs[lang].items() if n >= 3]

        def weights(*group):
            n = {t: sum(counts[lang, s][t] for s in group) for t in kept}
            return {t: 1 + 10**9 * (n[t] + 1) // (sum(n.values()) + len(kept)) for t in kept}

        own, all_ = {s: weights(s) for s in sources}, weights(*sources)
        for s in sources:
            pairs = [(sum((own[s][t] - own[o][t])**2 // own[o][t] for t in kept), o) for o in sources if o != s]
            terms = [((own[s][t] - all_[t])**2 // all_[t], t) for t in kept if counts[lang, s][t] and own[s][t] > all_[t]]
            for part, found, top in (("pair", pairs, None), ("term", terms, 200)):
                ordered = sorted(found, key=lambda x: (-x[0], x[1].encode()))[:top]
                out |= {(lang, s, part, item, value, k) for k, (value, item) in enumerate(ordered, 1)}
    return out


@pytest.fixture(scope="module")
def rows():
    r = random.Random(3)
    words = [f"{a}{b}" for a in "abcdefghijklmnoé" for b in "abcdefghijklmnopqrstuvwxyz日"]
    weights = [1 / (k + 1) for k in range(len(words))]
    rows = [(lang, f"s{r.randrange(5)}", " ".join(r.choices(words, weights, k=r.randrange(200))))
            for lang in ("aa", "bb") for _ in range(60)]
    return rows + [rows[0], (None, None, None), (None, "x", "a a"), ("aa", None, "AA-ab_Ac é9É"), ("cc", "alone", "one two"),
                   ("dd", "p", ""), ("dd", "q", "rare"), ("aa", "bare", None), ("aa", "long", "ab " * 50_000)]


@pytest.mark.parametrize("block_terms, tile, held", [(128, 2048, 1 << 17), (7, 3, 10)])
def test_equals_a_plain_version(spark, rows, monkeypatch, block_terms, tile, held):
    monkeypatch.setattr(sd, "BLOCK_TERMS", block_terms)
    monkeypatch.setattr(sd, "TILE_COLUMNS", tile)
    monkeypatch.setattr(sd, "HELD_TERMS", held)
    df = spark.createDataFrame([(*r, "a", "b", "c") for r in rows], SCHEMA).repartition(3)
    got = list(map(tuple, sd.source_divergence(df).collect()))
    assert len(got) == len(set(got)) and set(got) == plain_version(rows)


def test_joint_distances_equal_a_sum_over_terms():
    levels = np.random.default_rng(1).poisson(2, (90, 6))
    totals = [int(t) + 5 for t in levels.sum(axis=0)]
    p = [[sd._weight(int(c), totals[g], 200) for c in levels[:, g]] for g in range(6)]
    want = [[sum((a - b)**2 // b for a, b in zip(p[i], p[j])) for j in range(6)] for i in range(6)]
    assert sd.joint_distances(levels, totals, 200).tolist() == want


def test_empty_table(spark):
    assert sd.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_document_job(spark, sf):
    docs = spark.read.parquet(f"{data_dir(sf)}/documents.parquet").select("lang", "source", "text").collect()
    assert set(map(tuple, document_source_divergence(spark, data_dir(sf)).collect())) == plain_version(docs)
