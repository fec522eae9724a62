"""Summarizing folders of text files, one summary per file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docdigest.operators.model import SummaryModel
from docdigest.operators.scoring import DocumentScorer
from docdigest.sources.files import read_article_files, read_document_folder


def summarize_folder(spark: SparkSession, folder: str, model: SummaryModel) -> DataFrame:
    """Summarize every ``.txt`` file of one flat folder, whatever its name or bytes hold.

    Columns: ``file_name, n_sentences, n_kept, summary``.
    """
    return DocumentScorer(read_document_folder(spark, folder, by_name=True), ["file_name"], model).summaries("own")


def summarize_files(spark: SparkSession, folder: str, model: SummaryModel) -> DataFrame:
    """Read ``<folder>/<source>/*.txt`` and summarize each file as one document."""
    return DocumentScorer(read_article_files(spark, folder, by_name=True), ["file_name"], model).summaries("own")
