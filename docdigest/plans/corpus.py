"""Jobs over the training corpus: training rows, lemma arrays, vocabulary, IDF.

Each job is a function ``(spark, data_dir) -> DataFrame`` reading the
``corpus_lines`` and ``lemma_forms`` tables of ``data_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docdigest.functions import text as T
from docdigest.operators import sketches
from docdigest.operators import text as P
from docdigest.operators.model import (
    DEFAULT_VOCAB_SIZE,
    LINE_KEYS,
    fit_terms_per_group,
    prepare_corpus as prepare_corpus_rows,
    prepare_dictionary,
    train_on_corpus,
    training_line_keys,
    unit_lemma_counts,
)
from docdigest.operators.util import bounded_broadcast, shared_path
from docdigest.plans.context import corpus_model
from docdigest.sources.growing import GrowingModel
from docdigest.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "corpus_lines")


def _forms(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lemma_forms")


def prepare_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows: top-level ``.txt`` lines, once each, zero-length lines dropped."""
    return prepare_corpus_rows(_lines(spark, data_dir))


def lemma_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every training line with the ordered array of its lemmas."""
    units = prepare_corpus_rows(_lines(spark, data_dir))
    dictionary, rows = prepare_dictionary(_forms(spark, data_dir))
    return P.lemma_arrays(units, LINE_KEYS, dictionary, rows)


def train_idf_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The line-based model: one row per vocabulary lemma with its weights."""
    return corpus_model(spark, data_dir).terms


def fit_vocabulary(spark: SparkSession, data_dir: str, vocab_size: int = 5_000) -> DataFrame:
    """The ``vocab_size`` most frequent lemmas of the training lines, numbered."""
    model = train_on_corpus(_lines(spark, data_dir), _forms(spark, data_dir), vocab_size=vocab_size)
    return model.terms.select("lemma", "vocab_id", "term_count")


def corpus_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each vocabulary lemma in each training line."""
    model = corpus_model(spark, data_dir)
    units = prepare_corpus_rows(_lines(spark, data_dir))
    counts = unit_lemma_counts(units, LINE_KEYS, model.dictionary, model.dictionary_rows, model.stop_words)
    vocab = bounded_broadcast(model.terms.select("lemma", "vocab_id"), model.vocab_size)
    return counts.join(vocab, "lemma").select(*LINE_KEYS, "lemma", "vocab_id", F.col("tf").cast("bigint"))


def fit_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document frequency and IDF of every vocabulary lemma over the training lines."""
    return corpus_model(spark, data_dir).extra["terms_with_m"].select("lemma", "m", "doc_freq", "idf")


def load_or_train_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model trained on the corpus, saved, and loaded again from its folder."""
    from docdigest.sources.models import load_or_train

    model = load_or_train(spark, corpus=_lines(spark, data_dir), forms=_forms(spark, data_dir),
                          models_dir=shared_path(spark, "models"))
    return model.terms


def train_idf_model_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same model with one training unit per corpus file."""
    return train_on_corpus(_lines(spark, data_dir), _forms(spark, data_dir), unit="file").terms


def train_idf_model_per_corpus(spark: SparkSession, data_dir: str,
                               vocab_size: int = DEFAULT_VOCAB_SIZE) -> DataFrame:
    """One line-based model per corpus collection, all computed in one plan.

    The collection becomes part of every grouping key, so all collections are
    trained by the same aggregations instead of one job per collection.
    """
    lines = _lines(spark, data_dir)
    units = prepare_corpus_rows(lines, carry=["corpus"])
    dictionary, rows = prepare_dictionary(_forms(spark, data_dir))
    tokens = P.prepared_tokens(units, [*LINE_KEYS, "corpus"], "text")
    tokens = P.lemmatize(tokens, dictionary, rows)
    counts = tokens.groupBy(*LINE_KEYS, "corpus", "lemma").agg(F.count(F.lit(1)).alias("tf"))
    m = training_line_keys(lines, ["corpus"]).groupBy("corpus").agg(F.count(F.lit(1)).alias("m"))
    return fit_terms_per_group(counts, m, "corpus", vocab_size)


def extend_idf_model(spark: SparkSession, data_dir: str, vocab_size: int = DEFAULT_VOCAB_SIZE) -> DataFrame:
    """A model that starts with the first corpus collection and takes in the others one by one."""
    lines = _lines(spark, data_dir)
    model = GrowingModel(spark, shared_path(spark, "growing-model"))
    for row in lines.select("corpus").distinct().orderBy("corpus").toLocalIterator():
        model.add(row["corpus"], lines.where(F.col("corpus") == row["corpus"]), _forms(spark, data_dir), vocab_size)
    return model.load().terms


def corpus_idf_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each lemma's IDF in the model of every collection against the pooled model, to see who biases the weights.

    ``drift`` is null for lemmas that the vocabulary cap keeps out of the pooled model.
    """
    model = corpus_model(spark, data_dir)
    pooled = bounded_broadcast(model.terms.select("lemma", F.col("idf").alias("pooled_idf")), model.vocab_size)
    own = train_idf_model_per_corpus(spark, data_dir).select("corpus", "lemma", F.col("idf").alias("corpus_idf"))
    return own.join(pooled, "lemma", "left").select(
        "corpus", "lemma", "corpus_idf", "pooled_idf", F.round(F.col("corpus_idf") - F.col("pooled_idf"), 9).alias("drift"))


def corpus_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every corpus file with row and line counts, repeats and training status."""
    lines = _lines(spark, data_dir)
    per_line = lines.groupBy("file_path", "line_no").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("corpus").alias("corpus"),
        F.max(F.length("line") == 0).alias("_empty"),
        F.max((F.length("line") > 0) & (F.trim(F.regexp_replace("line", T.WHITESPACE_RUN, "")) == "")).alias("_blank"),
    )
    per_file = per_line.groupBy("file_path").agg(
        F.min("corpus").alias("corpus"),
        F.sum("_rows").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("_empty"), True)).alias("n_empty"),
        F.count(F.when(F.col("_blank"), True)).alias("n_blank"),
    )
    return per_file.select(
        "file_path", "corpus", "n_rows", "n_lines",
        (F.col("n_rows") - F.col("n_lines")).alias("n_repeated"),
        "n_empty", "n_blank", T.is_training_file("file_path").alias("is_training"),
    )


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct lemmas per corpus collection and overall, from HLL sketches."""
    lines = _lines(spark, data_dir)
    units = prepare_corpus_rows(lines, carry=["corpus"])
    dictionary, rows = prepare_dictionary(_forms(spark, data_dir))
    return sketches.distinct_lemmas_by_group(units, ["doc_id"], "corpus", dictionary, rows)


def approx_top_lemmas(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent lemmas of the corpus with bounded-error counts."""
    units = prepare_corpus_rows(_lines(spark, data_dir))
    dictionary, rows = prepare_dictionary(_forms(spark, data_dir))
    tokens = P.lemmatize(P.prepared_tokens(units, ["doc_id"], "text"), dictionary, rows)
    return sketches.approx_top_k(tokens.select("lemma"), "lemma", k)


# Reference SQL (DuckDB dialect) for the corpus folder inventory.
CORPUS_FILE_INVENTORY_SQL = """
WITH l AS (
  SELECT file_path, line_no, count(*) AS n, min(corpus) AS corpus,
         bool_or(length(line) = 0) AS is_empty,
         bool_or(length(line) > 0 AND regexp_full_match(line, '[ \\t\\n\\x0B\\f\\r]+')) AS is_blank
  FROM corpus_lines GROUP BY file_path, line_no
)
SELECT file_path, min(corpus) AS corpus, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_lines,
       CAST(sum(n) - count(*) AS BIGINT) AS n_repeated,
       count(*) FILTER (WHERE is_empty) AS n_empty, count(*) FILTER (WHERE is_blank) AS n_blank,
       (strpos(file_path, '/') = 0 AND lower(file_path) LIKE '%.txt') AS is_training
FROM l GROUP BY file_path
"""
