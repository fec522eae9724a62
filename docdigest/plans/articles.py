"""Jobs over the article feed: cleaning, sentences, weights, scores, summaries.

Each job is a function ``(spark, data_dir) -> DataFrame`` reading the
``articles``, ``corpus_lines`` and ``lemma_forms`` tables of ``data_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docdigest.operators import articles as A
from docdigest.operators import lsa as L
from docdigest.operators import text as P
from docdigest.operators.churn import summary_stability
from docdigest.operators.model import prepare_dictionary
from docdigest.operators.scoring import DocumentScorer
from docdigest.operators.util import bounded_broadcast, deal_texts
from docdigest.plans.context import article_scorer, corpus_model, latest_articles, revision_scorer
from docdigest.sources.results import results_dir, write_results
from docdigest.sources.tables import read_table

REVISION_KEYS = ["article_id", "revision"]


def _revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.distinct_revisions(read_table(spark, data_dir, "articles"))


# ------------------------------------------------------------------ the feed
def latest_article_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current revision of every article, all columns as stored."""
    return latest_articles(spark, data_dir)


def validate_article_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per revision: deliveries, body state, and latest and late flags."""
    return A.validate_rows(read_table(spark, data_dir, "articles"))


# --------------------------------------------------------- text preparation
def shrink_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct revision's body, trimmed with whitespace runs collapsed."""
    return P.shrink_whitespace(_revisions(spark, data_dir), REVISION_KEYS, "body", "text")


def strip_markup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct revision's body with markup tags replaced by spaces."""
    return P.strip_markup(_revisions(spark, data_dir), REVISION_KEYS, "body", "clean")


def _sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = P.strip_markup(_revisions(spark, data_dir), REVISION_KEYS, "body", "clean")
    return P.split_sentences(clean, REVISION_KEYS)


def split_article_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per sentence of every distinct revision, in text order."""
    return _sentences(spark, data_dir)


def tokenize_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per whitespace token of every sentence."""
    return P.tokenize(_sentences(spark, data_dir), REVISION_KEYS)


def normalize_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens reduced to lower-case ASCII letters, digits and underscores."""
    return P.normalize_tokens(P.tokenize(_sentences(spark, data_dir), REVISION_KEYS))


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized tokens without English stop words."""
    return P.remove_stop_words(normalize_tokens(spark, data_dir))


def lemmatize_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remaining tokens with their lemma from the form dictionary."""
    dictionary, rows = prepare_dictionary(read_table(spark, data_dir, "lemma_forms"))
    return P.lemmatize(remove_stop_words(spark, data_dir), dictionary, rows)


def clean_lemma_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One lemma per exact form, with the number of candidate lemmas."""
    return P.clean_dictionary(read_table(spark, data_dir, "lemma_forms"))


# ------------------------------------------------------------ term weights
def article_term_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF of every known lemma of every current article."""
    return article_scorer(spark, data_dir).term_weights


def sentence_lemma_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lemma-by-sentence matrix of every current article as cells."""
    return article_scorer(spark, data_dir).cells.select(
        "article_id", "sentence_id", "lemma", "sentence_pos",
        F.col("vocab_id").alias("_vocab_id"), "idf", "tfidf",
    ).transform(_with_lemma_id).drop("_vocab_id")


def _with_lemma_id(cells: DataFrame) -> DataFrame:
    # lemma_id numbers an article's known lemmas in vocabulary order.
    lemma_id = F.dense_rank().over(Window.partitionBy("article_id").orderBy("_vocab_id")) - 1
    return cells.select(
        "article_id", "sentence_id", "lemma", "sentence_pos", lemma_id.cast("bigint").alias("lemma_id"),
        "idf", "tfidf", "_vocab_id",
    )


def lemma_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each article's known lemmas with IDF, TF-IDF and sentence spread."""
    cells = article_scorer(spark, data_dir).cells
    per_lemma = cells.groupBy("article_id", "lemma").agg(
        F.first("idf").alias("idf"), F.first("tfidf").alias("tfidf"),
        F.count(F.lit(1)).alias("sentence_count"),
    )
    rank = F.row_number().over(
        Window.partitionBy("article_id").orderBy(F.round("tfidf", 9).desc(), F.col("lemma").asc())
    )
    return per_lemma.select(
        "article_id", "lemma", "idf", "tfidf", "sentence_count",
        (F.col("tfidf") / F.col("sentence_count")).alias("tfidf_per_sentence"),
        rank.cast("bigint").alias("rank"),
    )


def scorable_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentences holding at least one known lemma, in text order, with their count."""
    s = article_scorer(spark, data_dir).ranked_sentences()
    n = F.count(F.lit(1)).over(Window.partitionBy("article_id"))
    return s.select("article_id", "sentence_id", "sentence_pos", "sentence", n.cast("bigint").alias("n"))


def lemma_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """One sparse vector per article lemma over the article's scorable sentences."""
    cells = sentence_lemma_cells(spark, data_dir)
    size = F.max("sentence_id").over(Window.partitionBy("article_id")) + 1
    entries = F.array_sort(F.collect_list(F.struct(
        F.col("sentence_id").alias("sentence_id"), F.col("tfidf").alias("weight")
    )))
    return cells.withColumn("_size", size).groupBy("article_id", "lemma_id", "lemma").agg(
        F.max("_size").cast("bigint").alias("size"), entries.alias("entries")
    )


# ------------------------------------------------------- scores and summaries
def rank_article_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scorable sentence with raw score, lemma count, score and rank."""
    return article_scorer(spark, data_dir).ranked_sentences("own")


def summarize_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best third of every current article's scorable sentences, in text order.

    Summaries, keywords and ranked sentences are written as tables, from one
    scoring run, under ``articles/`` in the folder that the session sets as
    ``spark.docdigest.resultsDir``, or else in a new folder in shared storage.
    The summaries are returned from the written table.
    """
    paths = write_results(article_scorer(spark, data_dir), results_dir(spark, "articles"), "own")
    return spark.read.parquet(paths["summaries"])


def summarize_articles_positional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summaries with the length penalty matched to sentences by raw-score position."""
    return article_scorer(spark, data_dir).summaries("positional")


def lead_baseline_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ``n_kept`` scorable sentences of every current article."""
    return article_scorer(spark, data_dir).summaries(selection="lead")


def article_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """As many highest-TF-IDF lemmas per article as its summary keeps sentences."""
    return article_scorer(spark, data_dir).keywords()


def summary_budget(spark: SparkSession, data_dir: str, reduction_ratio: float = 0.5) -> DataFrame:
    """Sentences each current article keeps at ``reduction_ratio`` (0.5 here)."""
    return article_scorer(spark, data_dir, reduction_ratio=reduction_ratio).budget().drop("revision")


def summarize_article_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """A summary of every distinct revision, not only the current one."""
    return revision_scorer(spark, data_dir).summaries("own")


def summary_stability_across_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many summary sentences of each revision of an edited article survive into the next one."""
    saved = read_table(spark, data_dir, "edited_articles").select(*REVISION_KEYS, "body")
    revisions = deal_texts(A.distinct_revisions(saved), REVISION_KEYS, "body", saved)
    return summary_stability(DocumentScorer(revisions, REVISION_KEYS, corpus_model(spark, data_dir), text="body"))


def penalty_rule_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the documented and the coded length penalty disagree per article."""
    s = article_scorer(spark, data_dir).sentence_scores
    both = (F.col("rank_own") <= F.col("n_kept")) & (F.col("rank_positional") <= F.col("n_kept"))
    per = s.groupBy("article_id").agg(
        F.max("n").alias("n_sentences"), F.max("n_kept").alias("n_kept"),
        F.count(F.when(both, True)).cast("bigint").alias("n_common"),
    )
    return per.where(F.col("n_kept") >= 1).withColumn("same", F.col("n_common") == F.col("n_kept"))


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each current article's lemma occurrences that the model knows."""
    model = corpus_model(spark, data_dir)
    deliveries = read_table(spark, data_dir, "articles").select("article_id", "revision", "body")
    latest = deal_texts(A.latest_revisions(deliveries).select("article_id", "body"), ["article_id"], "body", deliveries)
    tokens = P.prepared_tokens(latest, ["article_id"], "body", model.stop_words)
    lemmas = P.lemmatize(tokens, model.dictionary, model.dictionary_rows)
    known = lemmas.join(
        bounded_broadcast(model.terms.select("lemma", F.lit(True).alias("_known")), model.vocab_size), "lemma", "left"
    ).withColumn("_known", F.coalesce("_known", F.lit(False)))
    per_lemma = known.groupBy("article_id", "lemma", "_known").agg(F.count(F.lit(1)).alias("_occ"))
    per_doc = per_lemma.groupBy("article_id").agg(
        F.sum("_occ").alias("n_lemmas"),
        F.sum(F.when(F.col("_known"), F.col("_occ")).otherwise(0)).alias("n_known"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.count(F.when(F.col("_known"), True)).alias("n_distinct_known"),
    )
    out = latest.select("article_id").join(per_doc, "article_id", "left")
    return out.select(
        "article_id", _zero_if_null("n_lemmas").alias("n_lemmas"), _zero_if_null("n_known").alias("n_known"),
        F.try_divide(_zero_if_null("n_known").cast("double"), _zero_if_null("n_lemmas").cast("double")).alias("known_share"),
        _zero_if_null("n_distinct").alias("n_distinct"), _zero_if_null("n_distinct_known").alias("n_distinct_known"),
    )


def _zero_if_null(c: str):
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint")


def summary_length_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source desk: articles summarized, empty ones, and text kept."""
    scorer = article_scorer(spark, data_dir)
    summaries = scorer.summaries("own").join(scorer.documents.select("article_id", "clean"), "article_id")
    latest = latest_articles(spark, data_dir).select("article_id", "source")
    joined = summaries.join(latest, "article_id")
    per = joined.groupBy("source").agg(
        F.count(F.lit(1)).alias("n_articles"),
        F.count(F.when(F.col("n_sentences") == 0, True)).alias("n_empty"),
        F.sum("n_sentences").alias("sentences"),
        F.sum("n_kept").alias("kept"),
        F.sum(F.coalesce(F.char_length("clean"), F.lit(0))).alias("clean_chars"),
        F.sum(F.char_length("summary")).alias("summary_chars"),
    )
    return per.select(
        "source", *[F.col(c).cast("bigint").alias(c) for c in
                    ("n_articles", "n_empty", "sentences", "kept", "clean_chars", "summary_chars")],
        F.try_divide(F.col("kept").cast("double"), F.col("sentences").cast("double")).alias("kept_share"),
    )


# ------------------------------------------------------------ latent concepts
def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return article_scorer(spark, data_dir).cells


def lsa_concepts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every nonzero singular value of each article's lemma × sentence matrix."""
    return L.concepts(_cells(spark, data_dir), "article_id")


def lsa_sentence_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concept × sentence loadings (V) for each article's ten strongest concepts."""
    return L.sentence_loadings(_cells(spark, data_dir), "article_id", k=10)


def lsa_lemma_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lemma × concept loadings (U) for each article's ten strongest concepts."""
    return L.lemma_loadings(_cells(spark, data_dir), "article_id", k=10)


def reduced_rank_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentence scores from the three strongest concepts, documented penalty."""
    return L.reduced_rank_scores(_cells(spark, data_dir), "article_id", k=3)


def lsa_top_concept_lemmas(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five lemmas that drive each of an article's three strongest concepts."""
    return L.top_concept_lemmas(_cells(spark, data_dir), "article_id", concepts_k=3, lemmas_k=5)


# ------------------------------------------------ reference SQL (DuckDB dialect)
# ASCII whitespace class shared by the statements below.
_WS_SQL = "'[ \\t\\n\\x0B\\f\\r]+'"

LATEST_ARTICLE_REVISIONS_SQL = """
SELECT article_id, revision, source, file_name, lang, title, body, published_at, received_at
FROM (SELECT *, row_number() OVER (PARTITION BY article_id ORDER BY revision DESC) AS rn FROM articles)
WHERE rn = 1
"""

VALIDATE_ARTICLE_ROWS_SQL = f"""
WITH r AS (
  SELECT article_id, revision, count(*) AS n_deliveries, any_value(body) AS body, min(received_at) AS received_at
  FROM articles GROUP BY article_id, revision
)
SELECT article_id, revision, n_deliveries,
  CASE WHEN body IS NULL THEN 'null' WHEN body = '' THEN 'empty'
       WHEN regexp_full_match(body, {_WS_SQL}) THEN 'blank' ELSE 'text' END AS body_state,
  revision = max(revision) OVER (PARTITION BY article_id) AS is_latest,
  EXISTS (SELECT 1 FROM r AS h WHERE h.article_id = r.article_id AND h.revision > r.revision
          AND h.received_at < r.received_at) AS arrived_late
FROM r
"""

SHRINK_WHITESPACE_SQL = f"""
SELECT DISTINCT article_id, revision, trim(regexp_replace(body, {_WS_SQL}, ' ', 'g'), ' ') AS text FROM articles
"""

STRIP_MARKUP_SQL = f"""
SELECT DISTINCT article_id, revision,
  trim(regexp_replace(regexp_replace(trim(regexp_replace(body, {_WS_SQL}, ' ', 'g'), ' '),
       '<[^>]*>', ' ', 'g'), {_WS_SQL}, ' ', 'g'), ' ') AS clean
FROM articles
"""

CLEAN_LEMMA_DICTIONARY_SQL = """
SELECT form, min(lemma) AS lemma, count(DISTINCT lemma) AS n_lemmas FROM lemma_forms GROUP BY form
"""
