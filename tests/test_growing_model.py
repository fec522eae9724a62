"""A saved model that grows collection by collection, and one model per language."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from docdigest.operators.model import train_model_per_group, train_on_corpus, training_line_keys
from docdigest.operators.scoring import DocumentScorer
from docdigest.plans import corpus, shared
from docdigest.sources.growing import GrowingModel
from docdigest.sources.models import load_model, save_model
from docdigest.sources.tables import read_table

LINES = "file_path string, line_no long, line string"
PARTS = {
    "news": [("a.txt", 1, "storm hits coast"), ("a.txt", 2, "storm ends"), ("a.txt", 2, "storm ends"), ("a.txt", 3, "")],
    "web": [("b.TXT", 1, "coast coast coast harbour"), ("b.md", 1, "storm")],
    "odd's": [("c.txt", 1, " "), ("c.txt", 2, "harbours and storms")],
    "empty": [],
}


def rows(terms):
    return {r["lemma"]: (r["vocab_id"], r["term_count"], r["doc_freq"], round(r["idf"], 12)) for r in terms.collect()}


@pytest.mark.parametrize("order", [list(PARTS), list(PARTS)[::-1]])
def test_growing_equals_training_at_once(spark, workdir, order):
    forms = spark.createDataFrame([("storms", "storm"), ("harbours", "harbour")], "form string, lemma string")
    model = GrowingModel(spark, f"{workdir}/m")
    with pytest.raises(ValueError):
        model.load()
    for name in order:
        assert model.add(name, spark.createDataFrame(PARTS[name], LINES), forms, vocab_size=2)
    whole = train_on_corpus(spark.createDataFrame(sum(PARTS.values(), []), LINES), forms, vocab_size=2)
    # "harbour" is beyond the cap until the last collection comes, and its earlier counts still matter.
    assert rows(model.load().terms) == rows(whole.terms)
    assert not model.add("web", spark.createDataFrame(PARTS["web"], LINES)) and model.version() == len(PARTS)
    assert {tuple(r) for r in model.collections().collect()} == {("news", 2), ("web", 1), ("odd's", 2), ("empty", 0)}


def test_lemmas_beyond_the_cap_keep_their_counts(spark, workdir):
    model = GrowingModel(spark, workdir)
    model.add("1", spark.createDataFrame([("a.txt", 1, "x x x y y z z")], LINES), vocab_size=1)
    assert set(rows(model.load().terms)) == {"x"}
    model.add("2", spark.createDataFrame([("b.txt", 1, "z z")], LINES))
    assert rows(model.load().terms) == {"z": (0, 4, 2, 0.0)}


def test_grown_corpus_model_equals_the_trained_one(spark, data_root):
    data = f"{data_root}/sf0.01"
    assert rows(corpus.extend_idf_model(spark, data)) == rows(corpus.train_idf_model(spark, data))


# Made-up reports in three scripts.
REPORTS = [
    (1, "ru", "Буря пришла. Буря ушла с моря; море спокойно.\nГавань закрыта. Ю.А. Иванов молчит."),
    (2, "el", "Η θάλασσα είναι ήρεμη. Το λιμάνι έκλεισε! Η θάλασσα."),
    (3, "en", "The storm came. Don't go to the harbour. The harbour is shut."),
    (4, "en", None), (5, "ru", " \n"), (6, "fr", "L'été arrive. Le port ferme."),
]
STOP_WORDS = [("en", "The"), ("en", "the"), ("en", "Don't"), ("ru", "с"), ("ru", "море"), ("el", "η")]


def language_scorer(spark, reports, path=None):
    docs = spark.createDataFrame(reports, "report_id long, language string, body string")
    model = train_model_per_group(docs, ["report_id", "language"], "language",
                                  spark.createDataFrame(STOP_WORDS, "language string, word string"), text="body")
    if path:
        model = load_model(spark, save_model(model, path))
    return DocumentScorer(docs, ["report_id", "language"], model, text="body")


def test_a_model_per_language(spark, workdir):
    scorer = language_scorer(spark, REPORTS)
    held = {(r["language"], r["lemma"]) for r in scorer.model.terms.collect()}
    assert {("ru", "буря"), ("el", "θάλασσα"), ("en", "dont"), ("fr", "lété")} <= held
    assert not held & {("en", "the"), ("ru", "море"), ("ru", "с"), ("el", "η"), ("en", "le")}
    out = {r["report_id"]: r for r in scorer.summaries().collect()}
    assert len(out) == 6 and (out[4]["n_sentences"], out[4]["summary"], out[5]["n_sentences"]) == (0, "", 0)
    assert out[1]["n_sentences"] == 5 and out[1]["summary"]  # the initials don't end a sentence
    reloaded = {r["report_id"]: r for r in language_scorer(spark, REPORTS, workdir).summaries().collect()}
    assert reloaded == out
    # Reports in other languages don't matter.
    alone = language_scorer(spark, [r for r in REPORTS if r[1] == "ru"]).summaries().collect()
    assert {r["report_id"]: r for r in alone} == {i: r for i, r in out.items() if r["language"] == "ru"}


def test_weights_of_one_language(spark):
    terms = language_scorer(spark, REPORTS).model.terms.where(F.col("language") == "en")
    assert {r["lemma"]: (r["vocab_id"], r["term_count"]) for r in terms.collect()} == {
        "harbour": (0, 2), "came": (1, 1), "dont": (2, 1), "go": (3, 1), "is": (4, 1), "shut": (5, 1), "storm": (6, 1), "to": (7, 1)}


def test_lemmas_of_one_collection_drift_by_its_share(spark, data_root):
    data = f"{data_root}/sf0.001"
    lines = {r["corpus"]: r["m"] for r in training_line_keys(read_table(spark, data, "corpus_lines"), ["corpus"])
             .groupBy("corpus").agg(F.count(F.lit(1)).alias("m")).collect()}
    rows = corpus.corpus_idf_drift(spark, data).collect()
    found = Counter(r["lemma"] for r in rows)
    alone = [r for r in rows if found[r["lemma"]] == 1]
    assert alone and all(r["drift"] == pytest.approx(math.log((lines[r["corpus"]] + 1) / (sum(lines.values()) + 1)), abs=1e-8)
                         for r in alone)


def test_page_keywords_match_page_summaries(spark, data_root):
    data = f"{data_root}/sf0.001"
    kept = {r["page_id"]: r["n_kept"] for r in shared.summarize_pages(spark, data).collect()}
    words = Counter(r["page_id"] for r in shared.summarize_pages_keywords(spark, data).collect())
    assert words and all(0 < n <= kept[page] for page, n in words.items()) and set(words) == {p for p, n in kept.items() if n}
