"""Comparing scoring settings, and how summaries survive edits, against plain Python."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from docdigest.operators.churn import summary_stability
from docdigest.operators.scoring import DocumentScorer
from docdigest.plans import articles, evaluation
from tests import example as X


def test_settings_against_plain_python(spark, data_root):
    data = f"{data_root}/sf0.01"
    scorer, consensus, counts = evaluation._judged(spark, data)
    agreed = {(r["article_id"], r["revision"], r["sentence_pos"]) for r in consensus.collect()}
    docs: dict = {}
    for c in scorer.cells.collect():
        docs.setdefault((c["article_id"], c["revision"]), {}).setdefault(c["sentence_pos"], []).append((c["tfidf"], c["idf"]))
    got = {(r["cell"], r["penalty"]): r for r in evaluation.tune_summary_scoring(spark, data).collect()}
    overlaps = {}
    for cell, value in {"tfidf": lambda w, i: w, "log": lambda w, i: math.log(1 + w), "idf": lambda w, i: i}.items():
        for penalty, power in {"none": 0, "root": 0.5, "linear": 1}.items():
            overlap = 0
            for key, sentences in docs.items():
                own = {s: math.sqrt(sum(value(*c) ** 2 for c in cs)) / len(cs) ** power for s, cs in sentences.items()}
                top = max(own.values()) or 1.0
                ranked = sorted(own, key=lambda s: (-round(own[s] / top, 9), s))
                overlap += sum((*key, s) in agreed for s in ranked[:math.floor(len(own) * (1 - 0.666667) + 0.5)])
            overlaps[cell, penalty] = overlap
    assert {k: r["overlap"] for k, r in got.items()} == overlaps
    assert {k: r["rank"] for k, r in got.items()} == {k: 1 + sum(o > v for o in overlaps.values()) for k, v in overlaps.items()}
    tests = evaluation.overlap_significance(spark, data).collect()
    same = {(r["n_revisions"], r["n_selected"], round(r["expected"], 6)) for r in got.values()}
    assert same == {(len(tests), sum(t["n_selected"] for t in tests), round(
        sum(t["n_selected"] * t["n_consensus"] / t["n_sentences"] for t in tests), 6))}
    assert overlaps["tfidf", "linear"] == sum(t["overlap"] for t in tests) and counts.count() == len(tests)


def expected_stability(scorer):
    texts = {}
    for r in scorer.sentence_texts().collect():
        texts.setdefault(r["article_id"], {})[r["revision"]] = (Counter(r["sentences"]), Counter(r["kept_sentences"]))
    out = set()
    for article, revisions in texts.items():
        order = sorted(revisions)
        for a, b in zip(order, order[1:]):
            kept, (text, after) = revisions[a][1], revisions[b]
            n, survived = kept.total(), (kept & after).total()
            out.add((article, a, b, n, after.total(), survived, (kept & text).total(), survived / n if n else None))
    return out


def test_repeated_sentences_and_gaps(spark):
    docs = [(1, 1, "Cat dog. Cat dog. Cat dog. The dog barks. A cat sits. Dog."), (1, 3, "Cat dog. The dog barks. Cat. Dog ran."),
            (1, 4, None), (1, 9, "Cat dog."), (2, 1, "Dog."), (3, 2, ""), (3, 5, " ")]
    scorer = DocumentScorer(spark.createDataFrame(docs, "article_id long, revision int, text string"),
                            ["article_id", "revision"], X.model(spark))
    got = {tuple(r) for r in summary_stability(scorer).collect()}
    assert got == expected_stability(scorer)
    assert {r[:3] for r in got} == {(1, 1, 3), (1, 3, 4), (1, 4, 9), (3, 2, 5)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stability_of_edited_articles(spark, data_root, folder):
    rows = articles.summary_stability_across_revisions(spark, f"{data_root}/{folder}").collect()
    assert rows and all(r["n_survived"] <= r["n_in_text"] <= r["n_kept"] for r in rows)
    assert any(0 < r["n_survived"] < r["n_kept"] for r in rows)
