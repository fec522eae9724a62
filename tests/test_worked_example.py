"""The hand-computed example: model, weights, scores, summaries, keywords, concepts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from docdigest.operators import lsa
from docdigest.operators.scoring import DocumentScorer
from tests import example as X


@pytest.fixture(scope="module")
def scorer(spark):
    return DocumentScorer(X.documents(spark, [X.DOCUMENT]), ["doc_id"], X.model(spark))


def test_model_terms(spark):
    rows = {r["lemma"]: r for r in X.model(spark).terms.collect()}
    assert set(rows) == set(X.TERMS)
    for lemma, (vocab_id, doc_freq, idf, _, _) in X.TERMS.items():
        assert rows[lemma]["vocab_id"] == vocab_id
        assert rows[lemma]["doc_freq"] == doc_freq
        assert rows[lemma]["idf"] == pytest.approx(idf, abs=1e-6)


def test_line_of_stop_words_counts_in_m(spark):
    m = X.model(spark).extra["terms_with_m"].select(F.max("m")).head()[0]
    assert m == 4


def test_term_weights(scorer):
    rows = {r["lemma"]: r for r in scorer.term_weights.collect()}
    for lemma, (_, _, _, tf, tfidf) in X.TERMS.items():
        assert rows[lemma]["tf"] == tf
        assert rows[lemma]["tfidf"] == pytest.approx(tfidf, abs=1e-6)
    assert sorted(r["lemma_id"] for r in rows.values()) == list(range(6))


def test_sentence_scores(scorer):
    rows = {r["sentence_pos"]: r for r in scorer.sentence_scores.collect()}
    assert set(rows) == set(X.SENTENCES)
    for pos, (sid, raw, count, own, positional) in X.SENTENCES.items():
        r = rows[pos]
        assert r["sentence_id"] == sid and r["lemma_count"] == count and r["n"] == 3 and r["n_kept"] == 1
        assert r["raw_score"] == pytest.approx(raw, abs=1e-6)
        assert r["score_own"] == pytest.approx(own, abs=1e-6)
        assert r["score_positional"] == pytest.approx(positional, abs=1e-6)


def test_summaries_and_keywords(scorer):
    own = scorer.summaries("own").head()
    assert (own["n_sentences"], own["n_kept"], own["summary"]) == (3, 1, "Dogs.")
    assert scorer.summaries("positional").head()["summary"] == "Cats chase cats and mice and dogs."
    assert [(r["rank"], r["lemma"]) for r in scorer.keywords().collect()] == [(1, "dog")]
    lead = scorer.summaries(selection="lead").head()["summary"]
    assert lead == "Cats chase cats and mice and dogs."


def test_cells_weight_per_sentence(scorer):
    dog = [r for r in scorer.cells.collect() if r["lemma"] == "dog"]
    assert len(dog) == 2 and all(r["sentence_count"] == 2 for r in dog)
    assert dog[0]["tfidf"] / dog[0]["sentence_count"] == pytest.approx(0.916291, abs=1e-6)


def test_singular_values(scorer):
    sig = [r["sigma"] for r in lsa.concepts(scorer.cells, "doc_id").orderBy("concept").collect()]
    assert sig == pytest.approx(X.SINGULAR_VALUES, abs=1e-6)


def test_loadings_rebuild_raw_scores(scorer):
    v = lsa.sentence_loadings(scorer.cells, "doc_id", k=10).collect()
    sig = {r["concept"]: r["sigma"] for r in lsa.concepts(scorer.cells, "doc_id").collect()}
    raw = {r["sentence_id"]: r["raw_score"] for r in scorer.sentence_scores.collect()}
    for sid, expected in raw.items():
        total = sum((sig[r["concept"]] * r["loading"]) ** 2 for r in v if r["sentence_id"] == sid)
        assert total ** 0.5 == pytest.approx(expected, abs=1e-9)
    u = lsa.lemma_loadings(scorer.cells, "doc_id", k=10).collect()
    for c in sig:
        assert sum(r["loading"] ** 2 for r in u if r["concept"] == c) == pytest.approx(1.0, abs=1e-9)
    # Sign rule: the largest entry of every sentence vector is positive.
    for c in sig:
        vec = [r["loading"] for r in v if r["concept"] == c]
        assert max(vec, key=abs) > 0


def test_reduced_rank_equals_full_when_few_concepts(scorer):
    rr = {r["sentence_id"]: r for r in lsa.reduced_rank_scores(scorer.cells, "doc_id", k=3).collect()}
    for pos, (sid, raw, _, own, _) in X.SENTENCES.items():
        assert rr[sid]["raw_k"] == pytest.approx(raw, abs=1e-6)
        assert rr[sid]["score_k"] == pytest.approx(own, abs=1e-6)
