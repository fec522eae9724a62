"""Latent semantic analysis of every document's lemma × sentence matrix.

Each document's matrix ``A[t, s] = tfidf(t)`` (when lemma ``t`` occurs in
sentence ``s``) is decomposed as ``A = U·diag(sigma)·Vᵀ`` by one
``applyInPandas`` task per document.  The cells arrive hash-partitioned by
document, so grouping adds no shuffle; one group is one document, whose size
is bounded by the length of its text.

Sign rule: in each concept's sentence vector the entry of largest magnitude
(ties up to rounding: smallest sentence id) is positive, and the lemma vector follows from
``A·v = sigma·u``.  Singular values at most ``1e-9`` times the largest are
treated as zero and dropped.
"""

from __future__ import annotations

import sys

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ZERO = 1e-9

# From this many sentences and lemmas on, a few concepts are found faster from
# the products of all sentences (or lemmas) than by decomposing the matrix ...
GRAM_FROM = 200
# ... which is as exact while their squared singular values are above this share of the largest.
GRAM_SHARE = 1e-3

FACTOR_SCHEMA = (
    "doc_key long, kind string, concept long, sentence_id long, lemma string, value double, sigma double"
)

# Ship this module's task functions by value, so executors run them without
# having the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def strongest_concepts(a: np.ndarray, k: int | None) -> tuple[np.ndarray, np.ndarray]:
    """Singular values, largest first, and the matching rows of ``Vᵀ``: at least ``k``, or all."""
    if k is not None and min(a.shape) > max(k, GRAM_FROM):
        wide = a.shape[1] > a.shape[0]
        squares, vectors = np.linalg.eigh(a @ a.T if wide else a.T @ a)
        squares, vectors = squares[:-k - 1:-1], vectors[:, :-k - 1:-1]
        if squares[-1] > GRAM_SHARE * squares[0]:
            s = np.sqrt(squares)
            return s, ((a.T @ vectors / s) if wide else vectors).T
    _, s, vt = np.linalg.svd(a, full_matrices=False)
    return s, vt


def _decompose(pdf: pd.DataFrame, k: int | None, kinds: frozenset[str]) -> pd.DataFrame:
    key = pdf["doc_key"].iloc[0]
    lemmas, row = np.unique(pdf["lemma"].to_numpy(dtype=object), return_inverse=True)
    sentences, col = np.unique(pdf["sentence_id"].to_numpy(dtype=np.int64), return_inverse=True)
    a = np.zeros((len(lemmas), len(sentences)))
    a[row, col] = pdf["tfidf"].to_numpy(dtype=float)
    out = []
    if "lemma" in kinds or "sentence" in kinds:
        s, vt = strongest_concepts(a, None if "sigma" in kinds else k)
    else:
        vt = None
        s = np.linalg.svd(a, compute_uv=False)
    keep = s > RELATIVE_ZERO * (s[0] if len(s) else 0.0)
    s = s[keep]
    r = len(s)
    if "sigma" in kinds:
        out.append(pd.DataFrame({
            "doc_key": key, "kind": "sigma", "concept": np.arange(r, dtype=np.int64),
            "sentence_id": None, "lemma": None, "value": s, "sigma": s,
        }))
    if vt is not None:
        kk = r if k is None else min(k, r)
        v = vt[:kk, :].T.copy()
        u = np.empty((len(lemmas), kk))
        for c in range(kk):
            top = int(np.argmax(np.round(np.abs(v[:, c]), 9)))
            if v[top, c] < 0:
                v[:, c] = -v[:, c]
            # Lemma vector from A·v = sigma·u keeps U consistent with the flipped V.
            u[:, c] = a @ v[:, c] / s[c]
        if "sentence" in kinds:
            ci, si = np.meshgrid(np.arange(kk), np.arange(len(sentences)), indexing="ij")
            out.append(pd.DataFrame({
                "doc_key": key, "kind": "sentence", "concept": ci.ravel().astype(np.int64),
                "sentence_id": sentences[si.ravel()], "lemma": None, "value": v.T.ravel(), "sigma": s[ci.ravel()],
            }))
        if "lemma" in kinds:
            ci, li = np.meshgrid(np.arange(kk), np.arange(len(lemmas)), indexing="ij")
            out.append(pd.DataFrame({
                "doc_key": key, "kind": "lemma", "concept": ci.ravel().astype(np.int64),
                "sentence_id": None, "lemma": lemmas[li.ravel()].astype(str), "value": u.T.ravel(), "sigma": s[ci.ravel()],
            }))
    if not out:
        return pd.DataFrame(columns=["doc_key", "kind", "concept", "sentence_id", "lemma", "value", "sigma"])
    return pd.concat(out, ignore_index=True)


def lsa_factors(cells: DataFrame, key: str, k: int | None = None,
                kinds: Sequence[str] = ("sigma", "sentence", "lemma")) -> DataFrame:
    """Long table of factors: ``key, kind, concept, sentence_id, lemma, value, sigma``.

    ``kind`` is ``sigma`` (one row per concept), ``sentence`` (V, for the
    first ``k`` concepts) or ``lemma`` (U, for the first ``k`` concepts);
    ``sigma`` is the concept's singular value in every row.
    ``cells`` needs ``key`` (a bigint), ``sentence_id``, ``lemma``, ``tfidf``.
    """
    wanted = frozenset(kinds)
    prepared = cells.select(F.col(key).alias("doc_key"), "sentence_id", "lemma", "tfidf")
    factors = prepared.groupBy("doc_key").applyInPandas(
        lambda pdf: _decompose(pdf, k, wanted), schema=FACTOR_SCHEMA
    )
    return factors.withColumnRenamed("doc_key", key)


def concepts(cells: DataFrame, key: str) -> DataFrame:
    """``key, concept, sigma``: every nonzero singular value, largest first."""
    f = lsa_factors(cells, key, kinds=("sigma",))
    return f.select(key, "concept", F.col("value").alias("sigma"))


def sentence_loadings(cells: DataFrame, key: str, k: int = 10) -> DataFrame:
    """``key, concept, sentence_id, loading``: V for the ``k`` strongest concepts."""
    f = lsa_factors(cells, key, k=k, kinds=("sentence",))
    return f.select(key, "concept", "sentence_id", F.col("value").alias("loading"))


def lemma_loadings(cells: DataFrame, key: str, k: int = 10) -> DataFrame:
    """``key, concept, lemma, loading``: U for the ``k`` strongest concepts."""
    f = lsa_factors(cells, key, k=k, kinds=("lemma",))
    return f.select(key, "concept", "lemma", F.col("value").alias("loading"))


def reduced_rank_scores(cells: DataFrame, key: str, k: int = 3) -> DataFrame:
    """Sentence scores from the ``k`` strongest concepts, with the documented penalty.

    ``raw_k = sqrt(sum over c < k of (sigma_c·V[s, c])²)``; ``score_k`` is
    ``raw_k / lemma_count`` over its document maximum (0 when that is 0);
    ``rank_k`` orders by ``score_k`` rounded to 9 decimals, then sentence id.
    A document whose weights are all 0 has no concepts and scores 0.
    """
    raw = lsa_factors(cells, key, k=k, kinds=("sentence",)).groupBy(key, "sentence_id").agg(
        F.sqrt(F.sum(F.pow(F.col("sigma") * F.col("value"), 2))).alias("raw_k")
    )
    counts = cells.groupBy(key, "sentence_id").agg(F.count(F.lit(1)).alias("lemma_count"))
    doc = Window.partitionBy(key)
    pen = F.col("raw_k") / F.col("lemma_count")
    every = counts.join(raw, [key, "sentence_id"], "left").withColumn("raw_k", F.coalesce("raw_k", F.lit(0.0)))
    scored = every.withColumn("_pen", pen).withColumn(
        "score_k", F.coalesce(F.try_divide(F.col("_pen"), F.max("_pen").over(doc)), F.lit(0.0))
    )
    rank = F.row_number().over(doc.orderBy(F.round("score_k", 9).desc(), F.col("sentence_id").asc()))
    return scored.select(key, "sentence_id", "raw_k", "score_k", rank.cast("bigint").alias("rank_k"))


def top_concept_lemmas(cells: DataFrame, key: str, concepts_k: int = 3, lemmas_k: int = 5) -> DataFrame:
    """The ``lemmas_k`` lemmas of largest |loading| for each of the ``concepts_k`` strongest concepts."""
    u = lsa_factors(cells, key, k=concepts_k, kinds=("lemma",)).withColumn("weight", F.abs("value"))
    rank = F.row_number().over(
        Window.partitionBy(key, "concept").orderBy(F.round("weight", 9).desc(), F.col("lemma").asc())
    )
    ranked = u.withColumn("rank", rank.cast("bigint")).where(F.col("rank") <= lemmas_k)
    return ranked.select(key, "concept", "rank", "lemma", "sigma", "weight")
