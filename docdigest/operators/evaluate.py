"""Evaluation of summaries against the choices of outside summarizers.

The consensus of a revision is the set of sentences every outside system
chose.  A summary's overlap with it is tested against random choice with a
one-sided hypergeometric test, and the p-values of many revisions are
corrected with Holm's step-down method.  Holm needs one global order over a
whole family of tests; it is computed on range-partitioned slices whose
counts and running maxima are carried across slices, so no single task
sorts the family.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docdigest.functions import text as T
from docdigest.functions.stats import hypergeometric_tail
from docdigest.operators.util import materialize

PICK_KEYS = ["article_id", "revision", "summarizer", "sentence_pos"]
REVISION = ["article_id", "revision"]


def sentence_counts(revisions: DataFrame) -> DataFrame:
    """``article_id, revision, n_all``: sentences of each revision's clean body."""
    clean = T.strip_markup("body")
    return revisions.select(*REVISION, F.size(T.sentence_array(clean)).cast("bigint").alias("n_all"))


def distinct_picks(picks: DataFrame) -> DataFrame:
    """The picks that name a position, once each."""
    return picks.where(F.col("sentence_pos").isNotNull()).select(*PICK_KEYS).dropDuplicates(PICK_KEYS)


def valid_picks(picks: DataFrame, revisions: DataFrame) -> DataFrame:
    """Distinct picks naming a known revision and a position inside its sentences."""
    distinct = distinct_picks(picks)
    # Only revisions that somebody judged are split into sentences.
    return picks_within(distinct, sentence_counts(revisions.join(distinct.select(*REVISION), REVISION, "left_semi")))


def picks_within(distinct: DataFrame, counts: DataFrame) -> DataFrame:
    """The picks whose position lies inside the ``n_all`` sentences of their revision."""
    joined = distinct.join(counts, REVISION)
    return joined.where((F.col("sentence_pos") >= 0) & (F.col("sentence_pos") < F.col("n_all"))).select(*PICK_KEYS)


def consensus(valid: DataFrame) -> DataFrame:
    """Sentences chosen by every system that judged the revision, with ``n_systems``."""
    per_revision = Window.partitionBy(*REVISION)
    with_n = valid.withColumn("n_systems", F.size(F.collect_set("summarizer").over(per_revision)))
    per_sentence = with_n.groupBy(*REVISION, "sentence_pos").agg(
        F.count(F.lit(1)).alias("_chosen_by"), F.max("n_systems").alias("n_systems")
    )
    return per_sentence.where(F.col("_chosen_by") == F.col("n_systems")).select(
        *REVISION, "sentence_pos", F.col("n_systems").cast("bigint")
    )


def overlap_test(selected: DataFrame, judged: DataFrame, consensus_rows: DataFrame,
                 keys: Sequence[str] = tuple(REVISION)) -> DataFrame:
    """Overlap of selections with the consensus and its hypergeometric p-value.

    ``selected``: ``keys, sentence_pos`` of chosen sentences (plus any
    grouping columns in ``keys``).  ``judged``: one row per tested unit with
    ``keys, n_sentences, n_selected``.  The p-value is ``P(H >= overlap)``
    for ``n_selected`` draws out of ``n_sentences`` holding ``n_consensus``.
    """
    keys = list(keys)
    rev = [k for k in keys if k in REVISION]
    k_count = consensus_rows.groupBy(*rev).agg(F.count(F.lit(1)).alias("n_consensus"))
    hits = selected.join(consensus_rows.select(*rev, "sentence_pos"), [*rev, "sentence_pos"], "left_semi")
    overlap = hits.groupBy(*keys).agg(F.count(F.lit(1)).alias("overlap"))
    out = judged.join(k_count, rev, "left").join(overlap, keys, "left")
    out = out.withColumn("n_consensus", F.coalesce("n_consensus", F.lit(0)).cast("bigint")).withColumn(
        "overlap", F.coalesce("overlap", F.lit(0)).cast("bigint")
    )
    p = hypergeometric_tail(F.col("overlap"), F.col("n_sentences"), F.col("n_consensus"), F.col("n_selected"))
    return out.withColumn("p_value", p)


def holm_bonferroni(tests: DataFrame, p_col: str = "p_value", tie_keys: Sequence[str] = tuple(REVISION),
                    family: str | None = None, alpha: float = 0.05, slices: int | None = None) -> DataFrame:
    """Add ``p_adjusted`` and ``rejected`` by Holm's step-down correction.

    Within each family (all rows when ``family`` is None) rows are ordered
    by p-value, then ``tie_keys``; the row at 1-based position ``i`` gets
    ``min(1, max over j <= i of (M - j + 1)·p_j)``, with M the family size.
    ``rejected`` is ``p_adjusted <= alpha``.

    The order is cut into range slices, materialized once.  Each slice numbers its rows and
    keeps a running maximum; per-slice counts and maxima (one row per slice
    and family) are carried forward with small windows and broadcast back.
    """
    spark = tests.sparkSession
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    fam = F.col(family) if family else F.lit(0)
    order = [F.col("_family").asc(), F.col(p_col).asc(), *[F.col(k).asc() for k in tie_keys]]
    ranged = (
        tests.withColumn("_family", fam)
        .repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_slice", F.shiftright(F.monotonically_increasing_id(), 33))
    )
    # Range bounds are sampled per reading plan; the branches below must see
    # the same slices, so the sliced rows (one per test) are materialized.
    ranged = materialize(ranged)
    in_slice = Window.partitionBy("_slice", "_family").orderBy(*order)
    local = ranged.withColumn("_local", F.row_number().over(in_slice))
    sizes = ranged.groupBy("_slice", "_family").agg(F.count(F.lit(1)).alias("_size"))
    by_family = Window.partitionBy("_family").orderBy("_slice")
    offsets = sizes.select(
        "_slice", "_family",
        F.coalesce(F.sum("_size").over(by_family.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.sum("_size").over(Window.partitionBy("_family")).alias("_m"),
    )
    # ``offsets`` and ``carry`` hold one row per (slice, family): bounded by
    # the number of slices times the number of families.
    positioned = local.join(F.broadcast(offsets), ["_slice", "_family"]).withColumn(
        "_term", (F.col("_m") - (F.col("_before") + F.col("_local")) + 1) * F.col(p_col)
    )
    running = positioned.withColumn(
        "_run", F.max("_term").over(in_slice.rowsBetween(Window.unboundedPreceding, 0))
    )
    slice_max = positioned.groupBy("_slice", "_family").agg(F.max("_term").alias("_slice_max"))
    carry = slice_max.select(
        "_slice", "_family",
        F.max("_slice_max").over(by_family.rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"),
    )
    adjusted = running.join(F.broadcast(carry), ["_slice", "_family"]).withColumn(
        "p_adjusted",
        F.least(F.lit(1.0), F.greatest(F.col("_run"), F.coalesce(F.col("_carry"), F.col("_run")))),
    )
    return adjusted.withColumn("rejected", F.col("p_adjusted") <= F.lit(alpha)).drop(
        "_family", "_slice", "_local", "_before", "_m", "_term", "_run", "_carry"
    )
