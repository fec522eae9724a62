"""Jobs that evaluate summaries against outside summarizers' choices.

Each job is a function ``(spark, data_dir) -> DataFrame`` reading the
``summary_picks``, ``articles``, ``corpus_lines`` and ``lemma_forms`` tables.
Only revisions that some outside system judged are summarized.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docdigest.functions import text as T
from docdigest.operators import evaluate as E
from docdigest.operators.articles import distinct_revisions
from docdigest.operators.scoring import DocumentScorer
from docdigest.operators.tuning import compare_settings
from docdigest.operators.util import deal_texts, materialize, written
from docdigest.plans.context import corpus_model
from docdigest.sources.tables import read_table

REVISION = ["article_id", "revision"]
METHODS = ("own", "positional", "lead")


def _revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_revisions(read_table(spark, data_dir, "articles"))


def _valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.valid_picks(read_table(spark, data_dir, "summary_picks"), _revisions(spark, data_dir))


def valid_summary_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct outside picks that name a real revision and sentence."""
    return _valid(spark, data_dir)


def consensus_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per judged revision, the sentences every outside system chose."""
    return E.consensus(_valid(spark, data_dir))


def _judged(spark: SparkSession, data_dir: str):
    """Scorer over the judged revisions, their consensus and sentence counts.

    Bodies are read and split once, those of revisions that somebody picked
    from; all later steps use the stored sentences.
    """
    picks = E.distinct_picks(read_table(spark, data_dir, "summary_picks"))
    named = _revisions(spark, data_dir).join(picks.select(*REVISION), REVISION, "left_semi")
    split = written(named.select(*REVISION, T.sentence_array(T.strip_markup("body")).alias("sentences")), "judged-sentences")
    # A few numbers per pick, read three times below.
    valid = materialize(E.picks_within(picks, split.select(*REVISION, F.size("sentences").cast("bigint").alias("n_all"))))
    judged = split.join(valid.select(*REVISION), REVISION, "left_semi")
    docs = deal_texts(judged, REVISION, "body", read_table(spark, data_dir, "articles"))
    scorer = DocumentScorer(docs, REVISION, corpus_model(spark, data_dir), sentences="sentences")
    return scorer, E.consensus(valid), judged.select(*REVISION, F.size("sentences").cast("bigint").alias("n_all"))


def _selections(scorer: DocumentScorer, methods) -> DataFrame:
    """``article_id, revision, method, sentence_pos`` of every kept sentence, one pass for all methods."""
    rules = {
        "own": F.col("rank_own") <= F.col("n_kept"),
        "positional": F.col("rank_positional") <= F.col("n_kept"),
        "lead": F.col("sentence_id") < F.col("n_kept"),
    }
    flags = F.array(*[F.struct(F.lit(m).alias("method"), rules[m].alias("kept")) for m in methods])
    rows = scorer.sentence_scores.select(*REVISION, "sentence_pos", F.explode(flags).alias("_m"))
    return rows.where(F.col("_m.kept")).select(*REVISION, F.col("_m.method").alias("method"), "sentence_pos")


def _tests(scorer: DocumentScorer, consensus: DataFrame, counts: DataFrame, methods) -> DataFrame:
    selected = _selections(scorer, methods)
    judged = counts.join(scorer.budget(), REVISION).select(
        *REVISION, F.col("n_all").alias("n_sentences"), F.col("n_kept").alias("n_selected")
    )
    per_method = judged.select("*", F.explode(F.array(*[F.lit(m) for m in methods])).alias("method"))
    return E.overlap_test(selected, per_method, consensus, keys=[*REVISION, "method"])


def overlap_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per judged revision: overlap of the summary with the consensus and its p-value."""
    scorer, consensus, counts = _judged(spark, data_dir)
    return _tests(scorer, consensus, counts, ["own"]).select(
        *REVISION, "n_sentences", "n_selected", "n_consensus", "overlap", "p_value"
    )


def tune_summary_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine settings of cell value and length penalty, ranked by their overlap with the consensus."""
    return compare_settings(*_judged(spark, data_dir))


def holm_bonferroni(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holm-corrected p-values of the overlap tests, and which reject at 0.05."""
    tests = overlap_significance(spark, data_dir)
    return E.holm_bonferroni(tests).select(*REVISION, "p_value", "p_adjusted", "rejected")


def evaluate_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Own, positional and lead selections tested against the consensus, one family each."""
    scorer, consensus, counts = _judged(spark, data_dir)
    tests = _tests(scorer, consensus, counts, list(METHODS))
    corrected = E.holm_bonferroni(tests, family="method")
    return corrected.select(*REVISION, "method", "n_selected", "overlap", "p_value", "p_adjusted", "rejected")


# Reference SQL (DuckDB dialect).  Sentence counts come from a token-by-token
# reading of the boundary rule: every token but the last that ends in a
# terminator run (plus closing characters) and is not a listed abbreviation
# or a dotted initialism ends a sentence.
_CLEAN_BODY_SQL = (
    "trim(regexp_replace(regexp_replace(trim(regexp_replace(body, '[ \\t\\n\\x0B\\f\\r]+', ' ', 'g'), ' '), "
    "'<[^>]*>', ' ', 'g'), '[ \\t\\n\\x0B\\f\\r]+', ' ', 'g'), ' ')"
)

VALID_SUMMARY_PICKS_SQL = f"""
WITH rev AS (
  SELECT article_id, revision, any_value({_CLEAN_BODY_SQL}) AS clean FROM articles GROUP BY article_id, revision
), counted AS (
  SELECT article_id, revision,
    CASE WHEN clean IS NULL OR clean = '' THEN 0 ELSE 1 + len(list_filter(
      list_slice(string_split(clean, ' '), 1, len(string_split(clean, ' ')) - 1),
      lambda t: regexp_matches(t, '[.!?;]["'')\\]]*$')
           AND lower(t) NOT IN ('mr.', 'mrs.', 'ms.', 'dr.', 'prof.', 'sr.', 'jr.', 'st.', 'no.', 'vs.',
                                'etc.', 'inc.', 'ltd.', 'co.')
           AND NOT regexp_full_match(t, '(?:\\pL\\.){{2,}}'))) END AS n_all
  FROM rev
)
SELECT DISTINCT p.article_id, p.revision, p.summarizer, p.sentence_pos
FROM summary_picks AS p JOIN counted AS c USING (article_id, revision)
WHERE p.sentence_pos IS NOT NULL AND p.sentence_pos >= 0 AND p.sentence_pos < c.n_all
"""

CONSENSUS_SENTENCES_SQL = f"""
WITH v AS ({VALID_SUMMARY_PICKS_SQL}),
n AS (SELECT article_id, revision, count(DISTINCT summarizer) AS n_systems FROM v GROUP BY article_id, revision)
SELECT v.article_id, v.revision, v.sentence_pos, n.n_systems
FROM v JOIN n USING (article_id, revision)
GROUP BY v.article_id, v.revision, v.sentence_pos, n.n_systems
HAVING count(*) = n.n_systems
"""
