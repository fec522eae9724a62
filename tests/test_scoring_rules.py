"""Budget, degenerate documents, ties and independence of scoring."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from docdigest.operators.scoring import DocumentScorer, check_reduction_ratio, summary_budget
from tests import example as X


@pytest.mark.parametrize("n, ratio, kept", [(1, 0.666667, 0), (2, 0.666667, 1), (3, 0.666667, 1),
                                            (5, 0.666667, 2), (41, 0.666667, 14), (5, 0.5, 3), (0, 0.5, 0)])
def test_budget(spark, n, ratio, kept):
    df = spark.createDataFrame([(n,)], "n long")
    assert df.select(summary_budget("n", ratio).alias("k")).head()["k"] == kept


@pytest.mark.parametrize("ratio", [-0.1, 1.5])
def test_bad_ratio_rejected(ratio):
    with pytest.raises(ValueError):
        check_reduction_ratio(ratio)


def test_degenerate_documents_get_empty_rows(spark):
    texts = [None, "", "   ", "The and of it.", "Zebras graze quietly.", "Dogs. Dogs."]
    scorer = DocumentScorer(X.documents(spark, texts), ["doc_id"], X.model(spark))
    rows = {r["doc_id"]: r for r in scorer.summaries().collect()}
    assert len(rows) == len(texts)
    for i in range(5):
        assert (rows[i]["n_sentences"], rows[i]["n_kept"], rows[i]["summary"]) == (0, 0, "")
    # Two identical scorable sentences: no error, and the first one is kept.
    assert (rows[5]["n_sentences"], rows[5]["n_kept"], rows[5]["summary"]) == (2, 1, "Dogs.")
    ranked = scorer.ranked_sentences().where(F.col("doc_id") == 5).orderBy("rank").collect()
    assert [r["sentence_id"] for r in ranked] == [0, 1]


def test_scores_do_not_depend_on_other_documents(spark):
    alone = DocumentScorer(X.documents(spark, [X.DOCUMENT]), ["doc_id"], X.model(spark)).ranked_sentences()
    many = DocumentScorer(X.documents(spark, [X.DOCUMENT, "Cats sing. Birds chase dogs!", None]), ["doc_id"],
                          X.model(spark)).ranked_sentences().where(F.col("doc_id") == 0)
    def key(r):
        return (r["sentence_id"], round(r["score"], 9), r["rank"])

    assert sorted(map(key, alone.collect())) == sorted(map(key, many.collect()))


def test_summary_is_ordered_subsequence(spark):
    text = " ".join(f"Cats chase mice {i}. Dogs sing {i}! Birds." for i in range(7))
    scorer = DocumentScorer(X.documents(spark, [text]), ["doc_id"], X.model(spark))
    summary = scorer.summaries().head()["summary"].split("\n")
    sentences = [r["sentence"] for r in scorer.ranked_sentences().orderBy("sentence_id").collect()]
    it = iter(sentences)
    assert all(s in it for s in summary)
    assert len(summary) == scorer.summaries().head()["n_kept"]
    scores = [r["score"] for r in scorer.ranked_sentences().collect()]
    assert all(0.0 <= s <= 1.0 for s in scores) and max(scores) == pytest.approx(1.0)


def test_convenience_functions(spark):
    from docdigest import keywords, rank_sentences, summarize

    docs = X.documents(spark, [X.DOCUMENT])
    assert summarize(docs, X.model(spark)).head()["summary"] == "Dogs."
    assert summarize(docs, X.model(spark), length_penalty="positional").head()["summary"].startswith("Cats chase")
    assert rank_sentences(docs, X.model(spark)).count() == 3
    assert [r["lemma"] for r in keywords(docs, X.model(spark)).collect()] == ["dog"]
