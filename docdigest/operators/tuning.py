"""Comparing scoring settings by how well their summaries agree with outside summarizers.

A setting is a cell value and a length penalty.  All settings are computed in
one pass over the lemma × sentence cells: each sentence gets one raw score per
cell value, and each of these is divided by every penalty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docdigest.operators.scoring import RANK_DECIMALS, DocumentScorer, summary_budget

#: What a cell of the matrix may hold: the lemma's TF-IDF, ln(1 + TF-IDF) or its IDF alone.
CELL_VALUES = ("tfidf", "log", "idf")
#: The power of a sentence's lemma count by which its raw score is divided.
PENALTY_POWERS = {"none": 0.0, "root": 0.5, "linear": 1.0}


def selections_by_setting(scorer: DocumentScorer) -> DataFrame:
    """``keys, cell, penalty, sentence_pos`` of every sentence that each setting would keep."""
    values = {"tfidf": F.col("tfidf"), "log": F.log1p("tfidf"), "idf": F.col("idf")}
    sentences = scorer.cells.groupBy(*scorer.keys, "sentence_pos", "sentence_id").agg(
        F.count(F.lit(1)).alias("lemma_count"),
        *[F.sqrt(F.sum(values[cell] * values[cell])).alias(f"raw_{cell}") for cell in CELL_VALUES])
    n = F.count(F.lit(1)).over(Window.partitionBy(*scorer.keys))
    settings = F.array(*[
        F.struct(F.lit(cell).alias("cell"), F.lit(penalty).alias("penalty"),
                 (F.col(f"raw_{cell}") / F.pow(F.col("lemma_count").cast("double"), F.lit(power))).alias("own"))
        for cell in CELL_VALUES for penalty, power in PENALTY_POWERS.items()])
    kept = [*scorer.keys, "sentence_pos", "sentence_id", "n"]
    # Counted before the generator, which would multiply the rows.
    rows = sentences.select("*", n.alias("n")).select(*kept, F.explode(settings).alias("s")).select(*kept, "s.*")
    one = Window.partitionBy(*scorer.keys, "cell", "penalty")
    score = F.coalesce(F.try_divide(F.col("own"), F.max("own").over(one)), F.lit(0.0))
    rank = F.row_number().over(one.orderBy(F.round("score", RANK_DECIMALS).desc(), F.col("sentence_id").asc()))
    ranked = rows.select("*", score.alias("score")).select("*", rank.alias("rank"))
    return ranked.where(F.col("rank") <= summary_budget("n", scorer.reduction_ratio)).select(
        *scorer.keys, "cell", "penalty", "sentence_pos")


def compare_settings(scorer: DocumentScorer, consensus: DataFrame, counts: DataFrame) -> DataFrame:
    """One row per setting with its total overlap with the consensus, ranked.

    ``consensus`` has the agreed sentences (``keys, sentence_pos``) and ``counts``
    the number of all sentences ``n_all`` of every judged document.  ``expected``
    is the total overlap of random choices of as many sentences.
    """
    keys = scorer.keys
    agreed = selections_by_setting(scorer).join(consensus.select(*keys, "sentence_pos"), [*keys, "sentence_pos"], "left_semi")
    per_setting = agreed.groupBy("cell", "penalty").agg(F.count(F.lit(1)).alias("overlap"))
    # The budget doesn't depend on the setting, so these totals are the same for all.
    judged = counts.join(scorer.budget().select(*keys, "n_kept"), keys).join(
        consensus.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_consensus")), keys, "left")
    by_chance = F.try_divide((F.col("n_kept") * F.coalesce("n_consensus", F.lit(0))).cast("double"), F.col("n_all").cast("double"))
    totals = judged.agg(
        F.count(F.lit(1)).alias("n_revisions"), F.coalesce(F.sum("n_kept"), F.lit(0)).cast("bigint").alias("n_selected"),
        F.coalesce(F.sum(by_chance), F.lit(0.0)).alias("expected"))
    spark = consensus.sparkSession
    settings = spark.createDataFrame([(c, p) for c in CELL_VALUES for p in PENALTY_POWERS], "cell string, penalty string")
    # Nine settings and one row of totals.
    every = settings.join(F.broadcast(per_setting), ["cell", "penalty"], "left").join(F.broadcast(totals), how="cross")
    every = every.withColumn("overlap", F.coalesce("overlap", F.lit(0)).cast("bigint"))
    return every.select("cell", "penalty", "n_revisions", "n_selected", "overlap", "expected",
                        F.rank().over(Window.orderBy(F.desc("overlap"))).cast("bigint").alias("rank"))
