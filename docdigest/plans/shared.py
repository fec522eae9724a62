"""Jobs over other text tables: documents, web pages, conversations, benchmark items.

Each job is a function ``(spark, data_dir) -> DataFrame``.  Tables that do
not come partitioned by their key are hash-partitioned on it once, so the
scoring chain that follows needs no other shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docdigest.functions import text as T
from docdigest.operators.model import SummaryModel, train_model
from docdigest.operators.scoring import DocumentScorer
from docdigest.operators.text import explode_positions
from docdigest.operators.util import deal_texts
from docdigest.plans.context import corpus_model
from docdigest.sources.tables import read_table


def _partitioned(df: DataFrame, key: str, text: str = "text") -> DataFrame:
    # Keys are always set.  Saying so lets joined branches share one read and shuffle of the texts.
    return deal_texts(df.where(F.col(key).isNotNull()), [key], text)


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return _partitioned(read_table(spark, data_dir, "documents").select("doc_id", "text"), "doc_id")


def documents_model(documents: DataFrame) -> SummaryModel:
    """Model trained on the lines of a documents table, every token its own lemma.

    Lines are the pieces of each text split at ``\\n``; zero-length pieces are
    dropped, and a text repeated in several rows contributes each time.
    """
    lines = explode_positions(documents, ["doc_id"], F.split("text", "\n"), "line_pos", "text").where(
        F.length("text") > 0
    )
    return train_model(lines, ["doc_id", "line_pos"], forms=None, unit="line")


def _documents_scorer(spark: SparkSession, data_dir: str) -> DocumentScorer:
    docs = _documents(spark, data_dir)
    return DocumentScorer(docs, ["doc_id"], documents_model(docs))


def summarize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model trained on the documents' lines; every document summarized."""
    return _documents_scorer(spark, data_dir).summaries("own")


def document_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's ``n_kept`` lemmas of highest TF-IDF."""
    return _documents_scorer(spark, data_dir).keywords()


def strip_page_markup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Web pages with tags replaced by spaces; scripts and entities stay."""
    pages = read_table(spark, data_dir, "pages")
    return pages.select("page_id", T.strip_markup("html").alias("text"))


def _pages_scorer(spark: SparkSession, data_dir: str) -> DocumentScorer:
    pages = _partitioned(read_table(spark, data_dir, "pages").select("page_id", "html"), "page_id", "html")
    return DocumentScorer(pages, ["page_id"], corpus_model(spark, data_dir), text="html")


def summarize_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every web page summarized with the corpus model."""
    return _pages_scorer(spark, data_dir).summaries("own")


def summarize_pages_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """As many highest-TF-IDF lemmas per web page as its summary keeps sentences."""
    return _pages_scorer(spark, data_dir).keywords()


def conversation_documents(conversations: DataFrame) -> DataFrame:
    """One text per conversation: distinct rows by turn, then text, joined by spaces."""
    rows = conversations.dropDuplicates().where(F.col("text").isNotNull())
    turns = F.array_sort(F.collect_list(F.struct("turn", "text")))
    per_conv = rows.groupBy("conv_id").agg(F.array_join(F.transform(turns, lambda t: t["text"]), " ").alias("text"))
    every = conversations.select("conv_id").distinct()
    return every.join(per_conv, "conv_id", "left")


def summarize_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation summarized as one document with the corpus model."""
    turns = read_table(spark, data_dir, "conversations")
    convs = deal_texts(conversation_documents(turns), ["conv_id"], "text", turns)
    return DocumentScorer(convs, ["conv_id"], corpus_model(spark, data_dir)).summaries("own")


def benchmark_term_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF of every known lemma of each benchmark text under the corpus model."""
    items = _partitioned(read_table(spark, data_dir, "benchmark").select("item_id", "text"), "item_id")
    weights = DocumentScorer(items, ["item_id"], corpus_model(spark, data_dir)).term_weights
    return weights.select("item_id", "lemma", "vocab_id", "tf", "tfidf")


# Reference SQL (DuckDB dialect): tags replaced by spaces between two whitespace shrinks.
STRIP_PAGE_MARKUP_SQL = """
SELECT page_id,
  trim(regexp_replace(regexp_replace(trim(regexp_replace(html, '[ \\t\\n\\x0B\\f\\r]+', ' ', 'g'), ' '),
       '<[^>]*>', ' ', 'g'), '[ \\t\\n\\x0B\\f\\r]+', ' ', 'g'), ' ') AS text
FROM pages
"""
