"""How much of a summary survives when its document is edited."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docdigest.operators.scoring import DocumentScorer


def summary_stability(scorer: DocumentScorer, document: str = "article_id", revision: str = "revision") -> DataFrame:
    """Compare each revision's summary with the next revision that is there.

    The scorer's keys are ``document`` and ``revision``.  Sentences match when
    their texts are equal, wherever they stand; a text that one side has ``a``
    times and the other ``b`` times matches min(a, b) times.

    One row per revision with a successor: ``next_revision``, ``n_kept`` and
    ``next_n_kept`` (sentences of both summaries), ``n_survived`` (sentences of
    the first summary in the second), ``n_in_text`` (in the next text) and
    ``survived_share``, null when nothing was kept.

    Each revision's sentences are counted by text; neighbours then meet in a
    window over one document and one text, so no revision is joined with another.
    """
    by_document = Window.partitionBy(document).orderBy(revision)
    texts = scorer.sentence_texts()
    entries = F.concat(
        F.transform("sentences", lambda s: F.struct(s.alias("sentence"), F.lit(0).alias("kept"))),
        F.transform("kept_sentences", lambda s: F.struct(s.alias("sentence"), F.lit(1).alias("kept"))))
    counted = texts.select(document, revision, F.explode(entries).alias("e")).groupBy(document, revision, "e.sentence").agg(
        F.sum("e.kept").alias("in_summary"), F.sum(1 - F.col("e.kept")).alias("in_text"))
    same_text = Window.partitionBy(document, "sentence").orderBy(revision)
    met = counted.where("in_text > 0").select(
        document, revision, "in_summary", *[F.lead(c).over(same_text).alias(f"next_{c}") for c in (revision, "in_summary", "in_text")])
    survivors = met.where("in_summary > 0").groupBy(document, revision, F.col(f"next_{revision}").alias("met_revision")).agg(
        F.sum(F.least("in_summary", "next_in_summary")).alias("n_survived"),
        F.sum(F.least("in_summary", "next_in_text")).alias("n_in_text"))
    revisions = scorer.budget().select(
        document, revision, F.lead(revision).over(by_document).alias("next_revision"), "n_kept",
        F.lead("n_kept").over(by_document).alias("next_n_kept")).where(F.col("next_revision").isNotNull())
    found = survivors.withColumnsRenamed({document: "_document", revision: "_revision"})
    joined = revisions.join(found, (F.col(document) == F.col("_document")) & (F.col(revision) == F.col("_revision"))
                            & (F.col("next_revision") == F.col("met_revision")), "left")
    filled = joined.withColumns({c: F.coalesce(c, F.lit(0)).cast("bigint") for c in ("n_survived", "n_in_text")})
    return filled.select(
        document, revision, "next_revision", "n_kept", "next_n_kept", "n_survived", "n_in_text",
        F.try_divide(F.col("n_survived").cast("double"), F.col("n_kept").cast("double")).alias("survived_share"))
