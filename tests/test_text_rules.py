"""Text preparation rules on small invented inputs, including odd rows."""

from __future__ import annotations

import pytest
from pyspark.ml.feature import StopWordsRemover

from docdigest.functions import text as T
from docdigest.functions.stopwords import ENGLISH_STOP_WORDS
from docdigest.operators import text as P


def one(spark, value, expr):
    df = spark.createDataFrame([(value,)], "t string")
    return df.select(expr("t").alias("r")).head()["r"]


@pytest.mark.parametrize("raw, expected", [
    ("  a \t b\r\n\x0bc\x0c ", "a b c"),
    ("", ""),
    (" \t\r\n ", ""),
    (None, None),
    ("a  b", "a  b"),
])
def test_shrink_whitespace(spark, raw, expected):
    assert one(spark, raw, T.shrink_whitespace) == expected


@pytest.mark.parametrize("raw, expected", [
    ("a<br>b &amp; c", "a b &amp; c"),
    ("x < 3 and y > 2", "x 2"),
    ("<p>Hi</p>\n<script>var x;</script>", "Hi var x;"),
    ("open < never closed", "open < never closed"),
    (None, None),
])
def test_strip_markup(spark, raw, expected):
    assert one(spark, raw, T.strip_markup) == expected


@pytest.mark.parametrize("clean, expected", [
    ("Dr. Vale paid $4.50 in the U.S. today. Was it fair? Yes!",
     ["Dr. Vale paid $4.50 in the U.S. today.", "Was it fair?", "Yes!"]),
    ('They said "go." We went.', ['They said "go."', "We went."]),
    ("a &amp; b", ["a &amp;", "b"]),
    ("Mr. Mrs. Ms. Prof. Smith came. No. e.g. this (x). y", ["Mr. Mrs. Ms. Prof. Smith came.", "No. e.g. this (x).", "y"]),
    ("ETC. stays lowercased etc. too", ["ETC. stays lowercased etc. too"]),
    ("end?!\" next", ['end?!"', "next"]),
    ("no terminator at all", ["no terminator at all"]),
    ("", []),
    (None, []),
])
def test_sentences(spark, clean, expected):
    got = one(spark, clean, T.sentence_array)
    assert got == expected
    if clean:
        assert " ".join(got) == clean


def test_line_breaks_never_end_a_sentence(spark):
    clean = one(spark, "one two\nthree", T.strip_markup)
    assert one(spark, clean, T.sentence_array) == ["one two three"]


def test_normalize_and_stop_words(spark):
    sentences = spark.createDataFrame(
        [(1, 0, "für $26.3 COVID-19 a_b -- Don't It's THE")], "doc_id long, sentence_pos long, sentence string"
    )
    tokens = P.tokenize(sentences, ["doc_id"])
    normalized = P.normalize_tokens(tokens)
    assert [r["token"] for r in normalized.orderBy("token_pos").collect()] == [
        "fr", "263", "covid19", "a_b", "dont", "its", "the"
    ]
    assert [r["token_pos"] for r in normalized.orderBy("token_pos").collect()] == [0, 1, 2, 3, 5, 6, 7]
    kept = P.remove_stop_words(normalized)
    assert [r["token"] for r in kept.orderBy("token_pos").collect()] == ["fr", "263", "covid19", "a_b", "dont"]


def test_stop_list_matches_spark_default(spark):
    assert list(ENGLISH_STOP_WORDS) == list(StopWordsRemover.loadDefaultStopWords("english"))


def test_clean_dictionary_and_lemmatize(spark):
    forms = spark.createDataFrame(
        [("walked", "walk"), ("walked", "walk"), ("walked", "amble"), ("Walked", "walk"), ("runs ", "run"),
         ("mice", "mouse")],
        "form string, lemma string",
    )
    clean = {r["form"]: (r["lemma"], r["n_lemmas"]) for r in P.clean_dictionary(forms).collect()}
    assert clean == {"walked": ("amble", 2), "Walked": ("walk", 1), "runs ": ("run", 1), "mice": ("mouse", 1)}
    tokens = spark.createDataFrame([(1, 0, 0, "walked"), (1, 0, 1, "runs"), (1, 0, 2, "zebra"), (1, 0, 3, "mice")],
                                   "doc_id long, sentence_pos long, token_pos long, token string")
    lemmas = P.lemmatize(tokens, P.clean_dictionary(forms), 6)
    assert [r["lemma"] for r in lemmas.orderBy("token_pos").collect()] == ["amble", "runs", "zebra", "mouse"]


def test_lemma_arrays_keep_order_repeats_and_empty_rows(spark):
    docs = spark.createDataFrame([(1, "b z b"), (2, "The and of."), (3, ""), (4, None)], "doc_id long, text string")
    rows = {r["doc_id"]: r["lemmas"] for r in P.lemma_arrays(docs, ["doc_id"], None).collect()}
    assert rows == {1: ["b", "z", "b"], 2: [], 3: [], 4: []}


def test_training_file_names(spark):
    names = ["a.txt", "B.TXT", "c.Txt", "n.md", "x.txt.bak", "archive/s.txt", "d.csv"]
    df = spark.createDataFrame([(n,) for n in names], "p string")
    kept = [r["p"] for r in df.where(T.is_training_file("p")).collect()]
    assert sorted(kept) == ["B.TXT", "a.txt", "c.Txt"]


def test_markup_law_idempotent(spark):
    df = spark.createDataFrame([("a <b>x</b> <c <d> e > f",)], "t string")
    once = df.select(T.strip_markup("t").alias("t"))
    twice = once.select(T.strip_markup("t").alias("t"))
    assert once.head()["t"] == twice.head()["t"]
