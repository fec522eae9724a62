"""Summarizing reports in several languages and scripts.

Each language has its own vocabulary, weights and stop words.  All models are
trained and used in one plan; the language is part of every key, so reports in
one language never affect summaries in another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docdigest.operators.model import train_model_per_group
from docdigest.operators.scoring import DocumentScorer
from docdigest.operators.util import deal_texts, shared_path
from docdigest.sources.models import load_model, save_model
from docdigest.sources.tables import read_table

REPORT_KEYS = ["report_id", "language"]


def summarize_world_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model per language, and summarize every report with the reloaded models."""
    sent = read_table(spark, data_dir, "world_reports").select(*REPORT_KEYS, "body")
    reports = deal_texts(sent.dropDuplicates(REPORT_KEYS), REPORT_KEYS, "body", sent)
    stop_words = read_table(spark, data_dir, "stop_words").select("language", "word")
    trained = train_model_per_group(reports, REPORT_KEYS, "language", stop_words, text="body")
    models = load_model(spark, save_model(trained, shared_path(spark, "language-models")))
    return DocumentScorer(reports, REPORT_KEYS, models, text="body").summaries()
