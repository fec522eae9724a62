"""Consensus, hypergeometric overlap test and Holm correction."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from docdigest.functions.stats import hypergeometric_tail
from docdigest.operators import evaluate as E
from tests import brute


def test_consensus_example(spark):
    picks = [(1, 1, "a", p) for p in (0, 2, 5)] + [(1, 1, "b", p) for p in (2, 5, 7)]
    valid = spark.createDataFrame(picks, "article_id long, revision int, summarizer string, sentence_pos long")
    rows = sorted((r["sentence_pos"], r["n_systems"]) for r in E.consensus(valid).collect())
    assert rows == [(2, 2), (5, 2)]


def test_valid_picks_drop_bad_rows(spark):
    revisions = spark.createDataFrame([(1, 1, "One. Two. Three."), (1, 2, None), (2, 1, "   ")],
                                      "article_id long, revision int, body string")
    picks = spark.createDataFrame(
        [(1, 1, "a", 0), (1, 1, "a", 0), (1, 1, "a", 2), (1, 1, "a", 3), (1, 1, "a", None), (1, 1, "b", -1),
         (1, 2, "a", 0), (2, 1, "a", 0), (9, 1, "a", 0)],
        "article_id long, revision int, summarizer string, sentence_pos long",
    )
    rows = sorted(tuple(r) for r in E.valid_picks(picks, revisions).collect())
    assert rows == [(1, 1, "a", 0), (1, 1, "a", 2)]


@pytest.mark.parametrize("overlap, n, k, d, expected", [(7, 41, 14, 14, 0.11682), (0, 41, 14, 14, 1.0)])
def test_tail_examples(spark, overlap, n, k, d, expected):
    df = spark.createDataFrame([(overlap, n, k, d)], "o long, n long, k long, d long")
    p = df.select(hypergeometric_tail(F.col("o"), F.col("n"), F.col("k"), F.col("d")).alias("p")).head()["p"]
    assert p == pytest.approx(expected, abs=5e-6)


def test_tail_matches_exact_sums(spark):
    rng = random.Random(7)
    cases = []
    for _ in range(200):
        n = rng.randint(1, 300)
        k, d = rng.randint(0, n), rng.randint(0, n)
        cases.append((rng.randint(0, min(k, d) + 1), n, k, d))
    df = spark.createDataFrame(cases, "o long, n long, k long, d long")
    got = df.select("o", "n", "k", "d", hypergeometric_tail(F.col("o"), F.col("n"), F.col("k"), F.col("d")).alias("p"))
    for r in got.collect():
        assert r["p"] == pytest.approx(brute.hypergeometric_tail(r["o"], r["n"], r["k"], r["d"]), rel=1e-9, abs=1e-12)


def test_holm_example(spark):
    tests = spark.createDataFrame([(1, 1, 0.1168), (2, 1, 0.0264), (3, 1, 0.0656)],
                                  "article_id long, revision int, p_value double")
    rows = {r["article_id"]: r for r in E.holm_bonferroni(tests).collect()}
    assert [round(rows[i]["p_adjusted"], 4) for i in (1, 2, 3)] == [0.1312, 0.0792, 0.1312]
    assert not any(r["rejected"] for r in rows.values())


def test_holm_across_many_slices_and_families(spark):
    rng = random.Random(3)
    rows = [(i, 1, rng.choice([0.001, 0.01, 0.2, rng.random()]), fam) for i in range(400) for fam in ("x", "y")]
    tests = spark.createDataFrame(rows, "article_id long, revision int, p_value double, method string")
    got = {(r["method"], r["article_id"]): r["p_adjusted"]
           for r in E.holm_bonferroni(tests, family="method", slices=7).collect()}
    for fam in ("x", "y"):
        expected = brute.holm([((i, 1), p) for i, _, p, f in rows if f == fam])
        for (i, _), adj in expected.items():
            assert got[(fam, i)] == pytest.approx(adj, abs=1e-12)
