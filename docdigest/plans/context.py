"""Shared building blocks of the jobs: tables of a data folder and the model.

Jobs take ``(spark, data_dir)``, where ``data_dir`` holds the input tables
as ``<name>.parquet``.  The corpus model is trained once per job plan from
``corpus_lines`` and ``lemma_forms``; every query of one plan reuses it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docdigest.operators.articles import distinct_revisions, latest_revisions
from docdigest.operators.model import DEFAULT_VOCAB_SIZE, SummaryModel, train_on_corpus
from docdigest.operators.scoring import DEFAULT_REDUCTION_RATIO, DocumentScorer
from docdigest.operators.util import deal_texts
from docdigest.sources.tables import read_table


# Models trained in this process, by session and inputs: a session trains the
# model of a data folder once and every later job reuses the persisted tables.
_TRAINED: dict[tuple, SummaryModel] = {}


def corpus_model(spark: SparkSession, data_dir: str, vocab_size: int = DEFAULT_VOCAB_SIZE,
                 unit: str = "line") -> SummaryModel:
    """The model trained on the corpus lines with the form dictionary, once per session."""
    key = (id(spark.sparkContext), spark.sparkContext.applicationId, data_dir, vocab_size, unit)
    model = _TRAINED.get(key)
    if model is None:
        lines = read_table(spark, data_dir, "corpus_lines")
        forms = read_table(spark, data_dir, "lemma_forms")
        model = train_on_corpus(lines, forms, vocab_size=vocab_size, unit=unit).persisted()
        _TRAINED[key] = model
    return model


# What scoring needs of an article; other columns aren't read.
BODY_COLUMNS = ["article_id", "revision", "body"]


def latest_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current revision of every article, partitioned by ``article_id``."""
    return latest_revisions(read_table(spark, data_dir, "articles"))


def article_scorer(spark: SparkSession, data_dir: str, model: SummaryModel | None = None,
                   reduction_ratio: float = DEFAULT_REDUCTION_RATIO) -> DocumentScorer:
    """Scoring run over the latest revision of every article."""
    model = model or corpus_model(spark, data_dir)
    deliveries = read_table(spark, data_dir, "articles").select(*BODY_COLUMNS)
    latest = deal_texts(latest_revisions(deliveries), ["article_id"], "body", deliveries)
    return DocumentScorer(latest, ["article_id"], model, text="body",
                          reduction_ratio=reduction_ratio, carry=["revision"])


def revision_scorer(spark: SparkSession, data_dir: str, model: SummaryModel | None = None,
                    reduction_ratio: float = DEFAULT_REDUCTION_RATIO) -> DocumentScorer:
    """Scoring run over every distinct revision of every article."""
    model = model or corpus_model(spark, data_dir)
    deliveries = read_table(spark, data_dir, "articles").select(*BODY_COLUMNS)
    revisions = deal_texts(distinct_revisions(deliveries), ["article_id", "revision"], "body", deliveries)
    return DocumentScorer(revisions, ["article_id", "revision"], model, text="body",
                          reduction_ratio=reduction_ratio)
