"""Column expressions for the hypergeometric overlap test.

Spark has no log-gamma function, so binomial coefficients are summed as
logarithms with ``aggregate`` over a ``sequence``.  The work per row is
linear in the sentence count of one document, and it all stays in built-in
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def log_choose(n: Column, k: Column) -> Column:
    """``ln C(n, k)`` for ``0 <= k <= n``: the sum of ``ln((n - k + i) / i)``, i = 1…k."""
    terms = F.aggregate(
        F.sequence(F.lit(1).cast("bigint"), F.greatest(k, F.lit(1)).cast("bigint")),
        F.lit(0.0),
        lambda acc, i: acc + F.log((n - k + i).cast("double")) - F.log(i.cast("double")),
    )
    return F.when(k <= 0, F.lit(0.0)).otherwise(terms)


def hypergeometric_tail(overlap: Column, population: Column, successes: Column, draws: Column) -> Column:
    """``P(H >= overlap)`` for ``H`` hypergeometric: ``draws`` from ``population``
    holding ``successes`` marked items.

    The first term comes from log binomials, the rest from the ratio of
    neighbouring terms, ``P(x+1)/P(x) = (K-x)(d-x) / ((x+1)(N-K-d+x+1))``, all
    in log space so that no term underflows before it is added.  Overlaps at
    or below the smallest possible value give 1; above the largest, 0.
    """
    o, n, k, d = (c.cast("bigint") for c in (overlap, population, successes, draws))
    low = F.greatest(F.lit(0).cast("bigint"), d - (n - k))
    high = F.least(k, d)
    first = log_choose(k, o) + log_choose(n - k, d - o) - log_choose(n, d)
    steps = F.sequence(o, F.greatest(high - 1, o))
    start = F.struct(first.alias("lp"), F.exp(first).alias("total"))

    def step(acc, x):
        lp = (acc["lp"] + F.log((k - x).cast("double")) + F.log((d - x).cast("double"))
              - F.log((x + 1).cast("double")) - F.log((n - k - d + x + 1).cast("double")))
        return F.struct(lp.alias("lp"), (acc["total"] + F.exp(lp)).alias("total"))

    tail = F.aggregate(steps, start, step, lambda acc: acc["total"])
    one_term = F.exp(first)
    value = F.when(high > o, tail).otherwise(one_term)
    return (
        F.when(o <= low, F.lit(1.0))
        .when(o > high, F.lit(0.0))
        .otherwise(F.least(F.lit(1.0), value))
    )
