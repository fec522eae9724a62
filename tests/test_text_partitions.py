"""Texts are dealt out by their length, so that a task's memory doesn't grow with the table."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from docdigest.operators import util
from docdigest.operators.model import prepare_corpus
from docdigest.plans import articles
from docdigest.plans.context import article_scorer, revision_scorer
from docdigest.streaming.upsert import SummaryTable, merge_backlog, summarize_batch
from tests import example as X


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(util, "TEXT_BYTES_PER_TASK", 1000)


def longest_task(df, text):
    """Bytes of text in the fullest partition of ``df``, and the number of partitions."""
    sizes = df.select(F.octet_length(text).alias("n")).rdd.mapPartitions(lambda rows: [sum(r["n"] or 0 for r in rows)]).collect()
    return max(sizes), len(sizes)


def test_a_task_gets_no_more_text_of_a_larger_table(spark):
    small = spark.sparkContext.defaultParallelism * (4 << 20)
    assert 10 * small / util.text_partitions(10 * small, spark) == small / util.text_partitions(small, spark)


def test_corpus_lines_are_dealt_by_length(spark, small_tasks):
    lines = spark.range(4000).select(
        F.format_string("%d.txt", F.col("id") % 7).alias("file_path"), F.col("id").alias("line_no"),
        F.format_string("dog %016d", "id").alias("line"))
    longest, n = longest_task(prepare_corpus(lines), "text")
    assert n == 80 and longest < 3000


def test_articles_are_dealt_by_length(spark, small_tasks, workdir):
    rows = spark.range(2000).select(
        F.col("id").alias("article_id"), F.lit(1).alias("revision"), F.repeat(F.lit("Dogs sing. "), 4).alias("body"))
    rows.write.parquet(f"{workdir}/articles.parquet")
    for scorer in (article_scorer, revision_scorer):
        longest, n = longest_task(scorer(spark, workdir, X.model(spark)).documents, "clean")
        assert n == 88 and longest < 3000
    assert summarize_batch(rows, X.model(spark)).count() == 2000


@pytest.mark.parametrize("query", [
    articles.lsa_concepts,
    articles.lsa_sentence_loadings,
    articles.reduced_rank_scores,
    articles.summarize_article_revisions,
    articles.lsa_top_concept_lemmas,
    articles.lemma_report,
    articles.sentence_lemma_cells,
    articles.summarize_articles_positional,
])
def test_bodies_are_dealt_in_the_plan(spark, data_root, small_tasks, query):
    plan = query(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    dealt = re.findall(r"hashpartitioning\(article_id[^)]*, (\d+)\), REPARTITION_BY_NUM", plan)
    assert dealt and min(map(int, dealt)) > spark.sparkContext.defaultParallelism


def test_each_batch_of_a_backlog_is_one_small_file(spark, workdir):
    days = spark.range(600).select(
        F.col("id").alias("article_id"), F.lit(1).alias("revision"), F.lit("Dogs sing.").alias("body"),
        F.format_string("2026-01-%02d", F.col("id") % 3 + 1).alias("day"))
    table = SummaryTable(f"{workdir}/table")
    merge_backlog(spark, days, X.model(spark), table, F.col("day"))
    assert table.read(spark).count() == 600
    assert len(spark.read.parquet(f"{workdir}/table").inputFiles()) == 3
