"""Whole-table checks on the sf0.01 and odd tables against a plain-Python reading of the rules."""

from __future__ import annotations

import math
import os
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from docdigest.plans import articles as J
from docdigest.plans import corpus as C
from docdigest.plans import evaluation as V
from tests import brute

ABBREV = {"mr.", "mrs.", "ms.", "dr.", "prof.", "sr.", "jr.", "st.", "no.", "vs.", "etc.", "inc.", "ltd.", "co."}
TERMINAL = re.compile(r"[.!?;][\"')\]]*$")
INITIALISM = re.compile(r"(?:[^\W\d_]\.){2,}")


def sentences(clean):
    if not clean:
        return []
    out, current = [], []
    for token in clean.split(" "):
        current.append(token)
        if TERMINAL.search(token) and token.lower() not in ABBREV and not INITIALISM.fullmatch(token):
            out.append(" ".join(current))
            current = []
    if current:
        out.append(" ".join(current))
    return out


def positional_summary(sents, scored, kept):
    n = len(scored)
    asc = sorted(range(n), key=lambda i: (round(scored[i][1], 9), i))
    pen = [0.0] * n
    for position, i in enumerate(asc):
        pen[i] = scored[i][1] / scored[position][2]
    top = max(pen, default=0.0)
    score = [(p / top if top > 0 else 0.0) for p in pen]
    order = sorted(range(n), key=lambda i: (-round(score[i], 9), i))
    return "\n".join(sents[scored[i][0]] for i in sorted(order[:kept]))


def table(data_dir, name):
    return pq.read_table(os.path.join(data_dir, f"{name}.parquet")).to_pylist()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf(data_root, request):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def reference(sf):
    forms = defaultdict(set)
    for r in table(sf, "lemma_forms"):
        forms[r["form"]].add(r["lemma"])
    dictionary = {f: min(ls, key=lambda s: s.encode("utf-8")) for f, ls in forms.items()}
    lines = {}
    for r in table(sf, "corpus_lines"):
        p = r["file_path"]
        if "/" not in p and p.lower().endswith(".txt") and len(r["line"]) > 0:
            lines[(p, r["line_no"])] = r["line"]
    model = brute.model(list(lines.values()), dictionary)
    latest = {}
    for r in table(sf, "articles"):
        if r["article_id"] not in latest or r["revision"] > latest[r["article_id"]]["revision"]:
            latest[r["article_id"]] = r
    out = {}
    for aid, r in latest.items():
        sents = sentences(brute.clean(r["body"]))
        per_sentence = [[l for l in brute.lemmas(s, dictionary) if l in model] for s in sents]
        tf = Counter(l for ls in per_sentence for l in ls)
        scored = []
        for pos, ls in enumerate(per_sentence):
            distinct = set(ls)
            if distinct:
                raw = math.sqrt(sum((tf[l] * model[l][3]) ** 2 for l in distinct))
                scored.append((pos, raw, len(distinct)))
        n = len(scored)
        own = [raw / cnt for _, raw, cnt in scored]
        top = max(own, default=0.0)
        score = [(o / top if top > 0 else 0.0) for o in own]
        order = sorted(range(n), key=lambda i: (-round(score[i], 9), i))
        kept = math.floor(n * (1 - 0.666667) + 0.5)
        chosen = sorted(order[:kept])
        out[aid] = {
            "revision": r["revision"], "n": n, "kept": kept,
            "summary": "\n".join(sents[scored[i][0]] for i in chosen),
            "ranks": {i: order.index(i) + 1 for i in range(n)}, "scores": score,
            "raw": [s[1] for s in scored], "pos": [s[0] for s in scored],
            "kept_pos": {scored[i][0] for i in chosen}, "n_all": len(sents),
            "keywords": [l for l in sorted(tf, key=lambda l: (-round(tf[l] * model[l][3], 9), l.encode("utf-8")))][:kept],
            "positional": positional_summary(sents, scored, kept),
            "lead": "\n".join(sents[scored[i][0]] for i in range(kept)),
            "kept_half": math.floor(n * 0.5 + 0.5),
            "all_lemmas": [l for s_ in sents for l in brute.lemmas(s_, dictionary)],
            "spread": Counter(l for ls in per_sentence for l in set(ls)), "tf": tf,
            "source": r["source"], "clean_chars": len(brute.clean(r["body"]) or ""),
        }
    return {"model": model, "articles": out}


def test_model_matches(spark, sf, reference):
    got = {r["lemma"]: r for r in C.train_idf_model(spark, sf).collect()}
    model = reference["model"]
    assert set(got) == set(model)
    for lemma, (vid, tc, df, idf) in model.items():
        r = got[lemma]
        assert (r["vocab_id"], r["term_count"], r["doc_freq"]) == (vid, tc, df)
        assert r["idf"] == pytest.approx(idf, abs=1e-12)


def test_summaries_match(spark, sf, reference):
    got = {r["article_id"]: r for r in J.summarize_articles(spark, sf).collect()}
    assert set(got) == set(reference["articles"])
    for aid, ref in reference["articles"].items():
        r = got[aid]
        assert (r["revision"], r["n_sentences"], r["n_kept"]) == (ref["revision"], ref["n"], ref["kept"])
        assert r["summary"] == ref["summary"]


def test_ranked_sentences_match(spark, sf, reference):
    rows = J.rank_article_sentences(spark, sf).collect()
    by_article = defaultdict(dict)
    for r in rows:
        by_article[r["article_id"]][r["sentence_id"]] = r
    for aid, ref in reference["articles"].items():
        assert len(by_article.get(aid, {})) == ref["n"]
        for i in range(ref["n"]):
            r = by_article[aid][i]
            assert r["sentence_pos"] == ref["pos"][i]
            assert r["raw_score"] == pytest.approx(ref["raw"][i], rel=1e-9)
            assert r["score"] == pytest.approx(ref["scores"][i], abs=1e-9)
            assert r["rank"] == ref["ranks"][i]


def test_overlap_tests_match(spark, sf, reference):
    arts = reference["articles"]
    picks = defaultdict(lambda: defaultdict(set))
    for r in table(sf, "summary_picks"):
        a = arts.get(r["article_id"])
        if a and r["revision"] == a["revision"] and r["sentence_pos"] is not None \
                and 0 <= r["sentence_pos"] < a["n_all"]:
            picks[r["article_id"]][r["summarizer"]].add(r["sentence_pos"])
    got = {(r["article_id"], r["revision"]): r for r in V.overlap_significance(spark, sf).collect()}
    checked = 0
    for aid, systems in picks.items():
        a = arts[aid]
        consensus = set.intersection(*systems.values())
        r = got[(aid, a["revision"])]
        overlap = len(a["kept_pos"] & consensus)
        assert (r["n_sentences"], r["n_selected"], r["n_consensus"], r["overlap"]) == (
            a["n_all"], a["kept"], len(consensus), overlap)
        assert r["p_value"] == pytest.approx(
            brute.hypergeometric_tail(overlap, a["n_all"], len(consensus), a["kept"]), abs=1e-9)
        checked += 1
    assert checked > 0


def test_own_method_equals_single_tests(spark, sf):
    single = {(r["article_id"], r["revision"]): r for r in V.holm_bonferroni(spark, sf).collect()}
    own = {(r["article_id"], r["revision"]): r
           for r in V.evaluate_summaries(spark, sf).collect() if r["method"] == "own"}
    assert set(single) == set(own)
    for k, r in single.items():
        assert own[k]["p_value"] == pytest.approx(r["p_value"], abs=1e-12)
        assert own[k]["p_adjusted"] == pytest.approx(r["p_adjusted"], abs=1e-12)
        assert own[k]["rejected"] == r["rejected"]


def summarize_reference(texts_by_key, units):
    model = brute.model(units)
    out = {}
    for key, text in texts_by_key.items():
        sents = sentences(brute.clean(text))
        per_sentence = [[l for l in brute.lemmas(s) if l in model] for s in sents]
        tf = Counter(l for ls in per_sentence for l in ls)
        scored = [(pos, math.sqrt(sum((tf[l] * model[l][3]) ** 2 for l in set(ls))), len(set(ls)))
                  for pos, ls in enumerate(per_sentence) if ls]
        own = [raw / cnt for _, raw, cnt in scored]
        top = max(own, default=0.0)
        score = [(o / top if top > 0 else 0.0) for o in own]
        order = sorted(range(len(scored)), key=lambda i: (-round(score[i], 9), i))
        kept = math.floor(len(scored) * (1 - 0.666667) + 0.5)
        out[key] = (len(scored), kept, "\n".join(sents[scored[i][0]] for i in sorted(order[:kept])))
    return out


def test_documents_summaries_match(spark, sf):
    from docdigest.plans import shared

    docs = table(sf, "documents")
    units = [line for d in docs if d["text"] is not None for line in d["text"].split("\n") if len(line) > 0]
    expected = summarize_reference({d["doc_id"]: d["text"] for d in docs}, units)
    got = {r["doc_id"]: (r["n_sentences"], r["n_kept"], r["summary"]) for r in shared.summarize_documents(spark, sf).collect()}
    assert got == expected


def test_vocabulary_size_estimates_within_bound(spark, sf, reference):
    rows = {r["corpus"]: r for r in C.approx_vocabulary_size(spark, sf).collect()}
    exact = len(reference["model"])
    assert abs(rows[None]["n_lemmas_est"] - exact) <= 0.05 * exact
    assert sum(r["n_lines"] for k, r in rows.items() if k is not None) == rows[None]["n_lines"]


def test_keywords_and_positional_match(spark, sf, reference):
    arts = reference["articles"]
    words = defaultdict(list)
    for r in sorted(J.article_keywords(spark, sf).collect(), key=lambda r: r["rank"]):
        words[r["article_id"]].append(r["lemma"])
    for aid, a in arts.items():
        assert words.get(aid, []) == a["keywords"]
    positional = {r["article_id"]: r["summary"] for r in J.summarize_articles_positional(spark, sf).collect()}
    for aid, a in arts.items():
        assert positional[aid] == a["positional"]


def test_lead_budget_coverage_and_report(spark, sf, reference):
    arts, model = reference["articles"], reference["model"]
    lead = {r["article_id"]: r["summary"] for r in J.lead_baseline_summary(spark, sf).collect()}
    budget = {r["article_id"]: (r["n_sentences"], r["n_kept"]) for r in J.summary_budget(spark, sf).collect()}
    coverage = {r["article_id"]: r for r in J.vocabulary_coverage(spark, sf).collect()}
    report = defaultdict(dict)
    for r in J.lemma_report(spark, sf).collect():
        report[r["article_id"]][r["lemma"]] = r
    for aid, a in arts.items():
        assert lead[aid] == a["lead"]
        assert budget[aid] == (a["n"], a["kept_half"])
        known = [l for l in a["all_lemmas"] if l in model]
        c = coverage[aid]
        assert (c["n_lemmas"], c["n_known"], c["n_distinct"], c["n_distinct_known"]) == (
            len(a["all_lemmas"]), len(known), len(set(a["all_lemmas"])), len(set(known)))
        assert set(report[aid]) == set(a["tf"])
        for lemma, r in report[aid].items():
            tfidf = a["tf"][lemma] * model[lemma][3]
            assert r["sentence_count"] == a["spread"][lemma]
            assert r["tfidf"] == pytest.approx(tfidf, rel=1e-12, abs=1e-12)
            assert r["tfidf_per_sentence"] == pytest.approx(tfidf / a["spread"][lemma], rel=1e-12, abs=1e-12)


def test_length_by_source(spark, sf, reference):
    expected = defaultdict(lambda: [0, 0, 0, 0, 0, 0])
    for a in reference["articles"].values():
        e = expected[a["source"]]
        e[0] += 1
        e[1] += a["n"] == 0
        e[2] += a["n"]
        e[3] += a["kept"]
        e[4] += a["clean_chars"]
        e[5] += len(a["summary"])
    got = {r["source"]: r for r in J.summary_length_by_source(spark, sf).collect()}
    assert set(got) == set(expected)
    for source, e in expected.items():
        r = got[source]
        assert [r["n_articles"], r["n_empty"], r["sentences"], r["kept"], r["clean_chars"], r["summary_chars"]] == e
        assert r["kept_share"] == (pytest.approx(e[3] / e[2]) if e[2] else None)
