"""Corpus preparation, vocabulary, IDF, file units and saved models."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from docdigest.operators.file_units import file_unit_texts
from docdigest.operators.model import prepare_corpus, train_model, train_on_corpus
from docdigest.sources.models import load_or_train, save_model
from tests import brute


def units(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_vocabulary_orders_by_total_count(spark):
    model = train_model(units(spark, ["a1 a1 a1 a1 z", "b z", "b z"]), ["doc_id"])
    rows = {r["lemma"]: r for r in model.terms.collect()}
    assert [l for l, _ in sorted(rows.items(), key=lambda kv: kv[1]["vocab_id"])] == ["a1", "z", "b"]
    assert rows["a1"]["idf"] == pytest.approx(0.693147, abs=1e-6)
    assert rows["z"]["idf"] == pytest.approx(0.0, abs=1e-12)
    assert rows["b"]["idf"] == pytest.approx(0.287682, abs=1e-6)


def test_vocabulary_cap_and_ties(spark):
    texts = ["q w e r t y", "q w e", "q", "zz yy xx"]
    model = train_model(units(spark, texts), ["doc_id"], vocab_size=4)
    got = [r["lemma"] for r in model.terms.orderBy("vocab_id").collect()]
    expected = sorted(brute.model(texts), key=lambda w: brute.model(texts)[w][0])[:4]
    assert got == expected == ["q", "e", "w", "r"]


def test_prepare_corpus_rules(spark):
    lines = spark.createDataFrame(
        [("a.txt", 1, ""), ("a.txt", 2, " "), ("a.txt", 3, "x"), ("a.txt", 3, "x"), ("B.TXT", 1, "y"),
         ("n.md", 1, "z"), ("archive/s.txt", 1, "w"), ("c.txt.bak", 1, "v")],
        "file_path string, line_no long, line string",
    )
    rows = prepare_corpus(lines).collect()
    assert sorted((r["file_path"], r["line_no"], r["text"]) for r in rows) == [
        ("B.TXT", 1, "y"), ("a.txt", 2, " "), ("a.txt", 3, "x")
    ]
    assert len({r["doc_id"] for r in rows}) == 3


def test_training_matches_brute_force(spark):
    texts = ["The cats <b>chase</b> mice, don't they?", "Dogs chase cats & run.", "  ", "Mice run; dogs sleep."]
    dictionary = {"cats": "cat", "dogs": "dog", "mice": "mouse"}
    forms = spark.createDataFrame(list(dictionary.items()), "form string, lemma string")
    model = train_model(units(spark, texts), ["doc_id"], forms)
    expected = brute.model(texts, dictionary)
    got = {r["lemma"]: (r["vocab_id"], r["term_count"], r["doc_freq"], r["idf"]) for r in model.terms.collect()}
    assert set(got) == set(expected)
    for lemma, (vid, tc, df, idf) in expected.items():
        assert got[lemma][:3] == (vid, tc, df)
        assert got[lemma][3] == pytest.approx(idf, abs=1e-12)


# Made-up corpus lines whose tags span lines, to test file units.
FILE_LINES = [
    ("f.txt", 1, "alpha <tag"), ("f.txt", 2, "hidden words"), ("f.txt", 3, "end> beta <x> gamma <open"),
    ("f.txt", 5, "delta"), ("f.txt", 7, ""), ("g.txt", 1, "lonely < sign"), ("g.txt", 2, "still here"),
    ("h.txt", 1, ""), ("h.txt", 2, ""), ("k.txt", 1, "one > two"), ("k.txt", 2, "<a"), ("k.txt", 3, "b>c"),
]


@pytest.mark.parametrize("bucket", [4096, 2, 1])
def test_file_units_match_joined_files(spark, monkeypatch, bucket):
    from docdigest.operators import file_units

    monkeypatch.setattr(file_units, "LINES_PER_BUCKET", bucket)
    lines = spark.createDataFrame(FILE_LINES, "file_path string, line_no long, line string")
    files = {}
    for path, no, line in sorted(FILE_LINES):
        if line:
            files.setdefault(path, []).append(line)
    joined = {p: " ".join(ls) for p, ls in files.items()}
    joined["h.txt"] = ""
    expected = brute.model(list(joined.values()))
    model = train_on_corpus(lines, None, unit="file")
    got = {r["lemma"]: (r["term_count"], r["doc_freq"], r["idf"]) for r in model.terms.collect()}
    assert {k: v[1:3] for k, v in expected.items()} == {k: v[:2] for k, v in got.items()}
    for lemma, v in expected.items():
        assert got[lemma][2] == pytest.approx(v[3], abs=1e-12)
    texts, n_files = file_unit_texts(lines)
    assert n_files.head()[0] == 4


def test_saved_model_round_trip(spark, workdir):
    from tests import example as X

    model = X.model(spark)
    path = save_model(model, workdir, name="m")
    loaded = load_or_train(spark, model_path=path)
    cols = ["lemma", "vocab_id", "term_count", "doc_freq", "idf"]
    assert sorted(loaded.terms.select(*cols).collect()) == sorted(model.terms.select(*cols).collect())
    assert loaded.settings() == model.settings()
    assert loaded.dictionary.count() == model.dictionary.count()


def test_load_or_train_needs_something(spark):
    with pytest.raises(ValueError):
        load_or_train(spark)


def test_trained_when_no_path(spark, workdir):
    from tests import example as X

    model = load_or_train(spark, corpus=X.corpus_frame(spark), forms=X.forms_frame(spark), models_dir=workdir)
    assert model.terms.where(F.col("lemma") == "cat").head()["vocab_id"] == 0
