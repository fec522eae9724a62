"""Plain-Python reference versions of the rules, for comparing small results."""

from __future__ import annotations

import math
import re
from collections import Counter

from docdigest.functions.stopwords import ENGLISH_STOP_WORDS

_WS = re.compile(r"[ \t\n\x0b\f\r]+")
_TAG = re.compile(r"<[^>]*>")
_STOP = set(ENGLISH_STOP_WORDS)


def shrink(text):
    return None if text is None else _WS.sub(" ", text).strip(" ")


def clean(text):
    return None if text is None else shrink(_TAG.sub(" ", shrink(text)))


def lemmas(text, dictionary=None):
    out = []
    for token in (clean(text) or "").split(" "):
        t = re.sub(r"[^A-Za-z0-9_]", "", token).lower()
        if t and t not in _STOP:
            out.append((dictionary or {}).get(t, t))
    return out


def model(units, dictionary=None, vocab_size=262_144):
    """units: list of texts -> {lemma: (vocab_id, term_count, doc_freq, idf)}."""
    total, df = Counter(), Counter()
    for text in units:
        ls = lemmas(text, dictionary)
        total.update(ls)
        df.update(set(ls))
    order = sorted(total, key=lambda w: (-total[w], w.encode("utf-8")))[:vocab_size]
    m = len(units)
    return {w: (i, total[w], df[w], math.log((m + 1) / (df[w] + 1))) for i, w in enumerate(order)}


def hypergeometric_tail(overlap, n, k, d):
    if overlap <= 0:
        return 1.0
    den = math.comb(n, d)
    return sum(math.comb(k, x) * math.comb(n - k, d - x) for x in range(overlap, min(k, d) + 1)) / den


def holm(pvalues):
    """pvalues: list of (key, p) -> {key: adjusted}."""
    order = sorted(pvalues, key=lambda kp: (kp[1], kp[0]))
    m, run, out = len(order), 0.0, {}
    for i, (key, p) in enumerate(order, start=1):
        run = max(run, (m - i + 1) * p)
        out[key] = min(1.0, run)
    return out
