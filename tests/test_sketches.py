"""Approximate top lemmas and distinct counts against exact answers."""

from __future__ import annotations

import random
from collections import Counter

from docdigest.operators.sketches import approx_top_k


def test_top_k_bounds(spark):
    rng = random.Random(11)
    # A skewed invented stream: one item holds a third of all rows.
    items = ["hot"] * 30000 + [f"w{int(rng.paretovariate(1.1)) % 5000}" for _ in range(60000)]
    rng.shuffle(items)
    df = spark.createDataFrame([(x,) for x in items], "lemma string").repartition(6)
    exact = Counter(items)
    n, k = len(items), 20
    got = {r["lemma"]: r for r in approx_top_k(df, "lemma", k=k).collect()}
    assert len(got) == k and sorted(r["rank"] for r in got.values()) == list(range(1, k + 1))
    for lemma, r in got.items():
        assert abs(r["est_count"] - exact[lemma]) <= 0.001 * n
    kth = sorted(exact.values(), reverse=True)[k - 1]
    for lemma, c in exact.items():
        if c > kth + 0.002 * n:
            assert lemma in got
