"""Plan checks: scoring runs without Python, without global windows, and without new shuffles.

Documents come hash-partitioned by their key; every later grouping, window
and join of the scoring chain must reuse that partitioning.  Broadcast
subtrees (the model lookup) and cached tables are not part of the chain.
"""

from __future__ import annotations

import pytest

from docdigest.operators.scoring import DocumentScorer
from docdigest.plans import shared
from docdigest.plans.context import article_scorer, revision_scorer
from docdigest.sources.results import write_results
from tests import example as X


def walk(node, out):
    name = node.nodeName()
    out.append((name, node))
    if name == "BroadcastExchange":
        return
    children = node.children()
    for i in range(children.size()):
        walk(children.apply(i), out)


def plan_nodes(df):
    root = df._jdf.queryExecution().executedPlan()
    if root.nodeName() == "AdaptiveSparkPlan":
        root = root.inputPlan()
    nodes = []
    walk(root, nodes)
    return nodes


@pytest.fixture(scope="module")
def scorer(spark):
    docs = X.documents(spark, [X.DOCUMENT, "Dogs sing. Cats chase mice!", None])
    return DocumentScorer(docs, ["doc_id"], X.model(spark))


@pytest.mark.parametrize("output", ["summaries", "positional", "ranked", "keywords", "terms", "budget"])
def test_scoring_chain_shape(scorer, output):
    df = {
        "summaries": lambda: scorer.summaries(),
        "positional": lambda: scorer.summaries("positional"),
        "ranked": lambda: scorer.ranked_sentences(),
        "keywords": lambda: scorer.keywords(),
        "terms": lambda: scorer.term_weights,
        "budget": lambda: scorer.budget(),
    }[output]()
    nodes = plan_nodes(df)
    names = [n for n, _ in nodes]
    assert "Exchange" in names and "Window" in names
    assert not any("EvalPython" in n or "InPandas" in n for n in names)
    for name, node in nodes:
        if name == "Window":
            assert node.partitionSpec().size() > 0
        if name == "Exchange":
            partitioning = node.outputPartitioning().toString()
            assert partitioning.startswith("hashpartitioning(doc_id") and ", 4)" in partitioning, partitioning
            assert node.shuffleOrigin().toString() == "REPARTITION_BY_NUM"


@pytest.mark.parametrize(("table", "summaries"), [
    ("articles", lambda spark, data: article_scorer(spark, data).summaries()),
    ("articles", lambda spark, data: revision_scorer(spark, data).summaries()),
    ("pages", shared.summarize_pages),
])
def test_texts_are_read_once(spark, data_root, table, summaries):
    df = summaries(spark, f"{data_root}/sf0.001")
    df.collect()  # the plan that ran is final only now
    final = df._jdf.queryExecution().executedPlan().toString().partition("== Initial Plan ==")[0]
    assert final.count(f"sf0.001/{table}.parquet") == final.count("ReusedExchange") == 1


def test_results_come_from_one_scoring_run(spark, workdir, monkeypatch):
    written = []
    monkeypatch.setattr("pyspark.sql.DataFrameWriter.parquet", lambda writer, path: written.append(writer._df))
    docs = X.documents(spark, [X.DOCUMENT, "Dogs sing. Cats chase mice!", None])
    write_results(DocumentScorer(docs, ["doc_id"], X.model(spark)), workdir)
    plans = [df._jdf.queryExecution().withCachedData().toString() for df in written]
    assert len(plans) == 3 and all("InMemoryRelation" in p for p in plans)
