"""Latent concepts: few concepts of large matrices, documents without weight, one decomposition per document."""

import numpy as np
import pandas as pd

from docdigest.operators import lsa


def _cells(spark, weights):
    rows = [(1, s, f"lemma{t}", w) for (t, s), w in weights.items()]
    return spark.createDataFrame(rows, "doc_id long, sentence_id long, lemma string, tfidf double")


def test_few_concepts_of_large_matrices_equal_the_full_decomposition():
    rng = np.random.default_rng(5)
    for shape in ((260, 230), (230, 260)):
        a = rng.random(shape) * (rng.random(shape) < 0.1) + np.outer(rng.random(shape[0]), rng.random(shape[1]))
        s, vt = lsa.strongest_concepts(a, 3)
        _, full_s, full_vt = np.linalg.svd(a, full_matrices=False)
        assert len(s) == 3 and np.allclose(s, full_s[:3], rtol=1e-9)
        assert np.allclose(np.abs((vt * full_vt[:3]).sum(axis=1)), 1, atol=1e-9)


def test_few_concepts_of_a_matrix_of_low_rank():
    a = np.outer(np.arange(1.0, 251), np.ones(240))
    s, _ = lsa.strongest_concepts(a, 3)
    assert (s > lsa.RELATIVE_ZERO * s[0]).sum() == 1


def test_equal_magnitudes_take_their_sign_from_the_first_sentence():
    pdf = pd.DataFrame({"doc_key": 1, "lemma": ["a", "a", "b", "b"], "sentence_id": [0, 1, 0, 1], "tfidf": [1.0, -1.0, 1.0, -1.0]})
    out = lsa._decompose(pdf, 1, frozenset(["sentence"]))
    assert np.allclose(out["value"], [0.5 ** 0.5, -(0.5 ** 0.5)]) and np.allclose(out["sigma"], 2)


def test_a_document_without_weight_scores_zero(spark):
    cells = _cells(spark, {(0, 0): 0.0, (0, 1): 0.0, (1, 1): 0.0})
    rows = lsa.reduced_rank_scores(cells, "doc_id").orderBy("rank_k").collect()
    assert [(r["sentence_id"], r["raw_k"], r["score_k"], r["rank_k"]) for r in rows] == [(0, 0.0, 0.0, 1), (1, 0.0, 0.0, 2)]


def test_each_matrix_is_decomposed_once(spark):
    cells = _cells(spark, {(0, 0): 1.0, (1, 1): 2.0})
    for df in (lsa.reduced_rank_scores(cells, "doc_id"), lsa.top_concept_lemmas(cells, "doc_id")):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("FlatMapGroupsInPandas") == 1
