"""Corpus jobs and latent concepts on the sf0.01 and odd tables, against plain Python."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from docdigest.plans import articles as J
from docdigest.plans import corpus as C
from tests import brute


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf(data_root, request):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def corpus(sf):
    forms = defaultdict(set)
    for r in pq.read_table(os.path.join(sf, "lemma_forms.parquet")).to_pylist():
        forms[r["form"]].add(r["lemma"])
    dictionary = {f: min(ls, key=lambda s: s.encode("utf-8")) for f, ls in forms.items()}
    lines, collection = {}, {}
    for r in pq.read_table(os.path.join(sf, "corpus_lines.parquet")).to_pylist():
        p = r["file_path"]
        if "/" not in p and p.lower().endswith(".txt") and len(r["line"]) > 0:
            lines[(p, r["line_no"])] = r["line"]
            collection[(p, r["line_no"])] = r["corpus"]
    return dictionary, lines, collection


def test_lemma_arrays(spark, sf, corpus):
    dictionary, lines, _ = corpus
    got = {(r["file_path"], r["line_no"]): r["lemmas"] for r in C.lemma_arrays(spark, sf).collect()}
    assert got == {k: brute.lemmas(v, dictionary) for k, v in lines.items()}


def test_capped_vocabulary_and_idf(spark, sf, corpus):
    dictionary, lines, _ = corpus
    capped = brute.model(list(lines.values()), dictionary, vocab_size=5000)
    got = {r["lemma"]: (r["vocab_id"], r["term_count"]) for r in C.fit_vocabulary(spark, sf).collect()}
    assert got == {k: (v[0], v[1]) for k, v in capped.items()}
    full = brute.model(list(lines.values()), dictionary)
    for r in C.fit_idf(spark, sf).collect():
        assert r["m"] == len(lines)
        assert (r["doc_freq"], r["idf"]) == (full[r["lemma"]][2], pytest.approx(full[r["lemma"]][3], abs=1e-12))


def test_term_counts(spark, sf, corpus):
    dictionary, lines, _ = corpus
    expected = {}
    for key, text in lines.items():
        for lemma, n in Counter(brute.lemmas(text, dictionary)).items():
            expected[(*key, lemma)] = n
    got = {(r["file_path"], r["line_no"], r["lemma"]): r["tf"] for r in C.corpus_term_counts(spark, sf).collect()}
    assert got == expected


def test_models_per_collection(spark, sf, corpus):
    dictionary, lines, collection = corpus
    got = defaultdict(dict)
    for r in C.train_idf_model_per_corpus(spark, sf).collect():
        got[r["corpus"]][r["lemma"]] = r
    for name in set(collection.values()):
        texts = [t for k, t in lines.items() if collection[k] == name]
        expected = brute.model(texts, dictionary)
        assert set(got[name]) == set(expected)
        for lemma, (vid, tc, df, idf) in expected.items():
            r = got[name][lemma]
            assert (r["vocab_id"], r["term_count"], r["doc_freq"]) == (vid, tc, df)
            assert r["idf"] == pytest.approx(idf, abs=1e-12)


def test_top_lemmas_bounds(spark, sf, corpus):
    dictionary, lines, _ = corpus
    exact = Counter(l for t in lines.values() for l in brute.lemmas(t, dictionary))
    n = sum(exact.values())
    got = {r["lemma"]: r["est_count"] for r in C.approx_top_lemmas(spark, sf).collect()}
    assert len(got) == 100
    for lemma, est in got.items():
        assert abs(est - exact[lemma]) <= 0.001 * n
    kth = sorted(exact.values(), reverse=True)[99]
    assert all(lemma in got for lemma, c in exact.items() if c > kth + 0.002 * n)


def test_concept_invariants(spark, sf):
    cells = J.sentence_lemma_cells(spark, sf).collect()
    sigma = defaultdict(list)
    for r in J.lsa_concepts(spark, sf).collect():
        sigma[r["article_id"]].append((r["concept"], r["sigma"]))
    energy = defaultdict(float)
    for r in cells:
        energy[r["article_id"]] += r["tfidf"] ** 2
    assert set(sigma) == set(energy)
    for aid, values in sigma.items():
        ordered = [s for _, s in sorted(values)]
        assert ordered == sorted(ordered, reverse=True)
        assert sum(s * s for s in ordered) == pytest.approx(energy[aid], rel=1e-9)
    ranked = {(r["article_id"], r["sentence_id"]): r["raw_score"] for r in J.rank_article_sentences(spark, sf).collect()}
    reduced = {(r["article_id"], r["sentence_id"]): r["raw_k"] for r in J.reduced_rank_scores(spark, sf).collect()}
    assert set(reduced) == set(ranked)
    for key, raw in ranked.items():
        if len(sigma[key[0]]) <= 3:
            assert reduced[key] == pytest.approx(raw, rel=1e-9)
        else:
            assert reduced[key] <= raw * (1 + 1e-9)
    assert math.isfinite(sum(reduced.values()))
