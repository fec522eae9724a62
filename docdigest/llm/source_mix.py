"""Mixing sources to target weights by entropy balancing.

Every source gets a target number of words.  Among all ways of repeating or
leaving out its documents that reach the target, the one that stays closest to
"each document once" (in relative entropy) tilts the rates exponentially:
``rate = min(limit, exp(tilt * size))``.  The tilts solve a convex dual problem.
Newton steps over all documents, pre-aggregated by source and size, find them.
Rates are then rounded to whole copies so that each source's words stay close
to its target.  Sources with few documents, which one rounding may miss widely,
are rounded in many ways, and the closest one is taken.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docdigest.llm.common import free_name, numbered, running_total, stage
from docdigest.operators.util import global_row_number

#: Weights of the sources in ascending order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: Words in the mix for every word in the input.
MIX_SHARE = 1.5
#: No document, and so no source, is repeated more often than this.
MAX_COPIES = 2

# Rates are rounded as whole multiples of 1 / RATE_UNIT, which makes their sums exact.
RATE_UNIT = 1 << 20
# Rounding starts that are tried for each source.
STARTS = 32
# A source of up to so many documents that misses its target by more than this
# share of it is rounded again, in so many ways.
FEW_DOCUMENTS = 1000
NEAR = 0.001
TRIES = 4096
# Newton steps end when every source is this close to its target.
TOLERANCE = 1e-6
MAX_STEPS = 60

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = MIX_SHARE,
                   limit: int = MAX_COPIES) -> DataFrame:
    """Words to take from each source: ``source``, ``source_size`` and ``target``.

    ``sizes`` has ``source`` and ``size``.  Sources share ``share`` times all
    words by weight.  A source gets at most ``limit`` times its own words;
    what it can't take is shared among the others again.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = global_row_number(totals, [F.col("source").asc_nulls_last()], "rank")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("rank") - 1, F.lit(len(weights))) + 1).cast("int"))
    ranked = stage(ranked.select("source", "source_size", weight.cast("double").alias("weight")), "source-weights")
    most = F.col("source_size") * limit
    level, n_full = 0.0, -1
    while True:
        full = F.col("weight") * level >= most if n_full >= 0 else F.col("source_size") == 0
        x = ranked.agg(F.sum("source_size").alias("all"), F.sum(F.when(full, most).otherwise(0)).alias("given"),
                       F.sum(F.when(~full, F.col("weight"))).alias("open"), F.count_if(full).alias("n")).first()
        if x["n"] == n_full or not x["open"]:
            break
        level, n_full = (share * x["all"] - x["given"]) / x["open"], x["n"]
    target = F.least(most.cast("double"), F.col("weight") * level) if x["open"] else most.cast("double")
    return ranked.select("source", "source_size", target.alias("target"))


def _rate(size: Column, limit: int) -> Column:
    """Copies expected of a document: the exponential tilt, up to ``limit``."""
    return F.when(F.col("full"), F.lit(float(limit))).otherwise(
        F.least(F.lit(float(limit)), F.exp(F.least(F.col("tilt") * size / F.col("scale"), F.lit(50.0)))))


def entropy_tilts(sizes: DataFrame, targets: DataFrame, limit: int = MAX_COPIES) -> DataFrame:
    """Solve the dual problem: per source its ``tilt`` per ``scale`` words, or ``full`` where all goes in.

    Each step sums over every (source, size) class, as exact decimals, so
    that reruns agree to the last bit.
    """
    classes = stage(sizes.filter("size > 0").groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")), "size-classes")
    bounds = classes.groupBy("source").agg(F.min("size").alias("least"), F.sum("n").alias("docs"))
    share = F.col("target") / F.col("source_size")
    state = stage(
        targets.join(bounds, targets["source"].eqNullSafe(bounds["source"]), "left").select(
            targets["source"], "source_size", "target", (F.col("source_size") / F.col("docs")).alias("scale"),
            (share >= limit * (1 - 1e-12)).alias("full"),
            F.lit(0.0).alias("tilt"),
            # Where every document is at the limit, or below its share.
            (F.least(F.log(share), F.lit(0.0)) * F.col("source_size") / F.col("docs") / F.col("least")).alias("low"),
            (F.lit(math.log(limit) + 1e-9) * F.col("source_size") / F.col("docs") / F.col("least")).alias("high")),
        "tilts")

    def exact(x: Column) -> Column:
        return F.sum(x.cast("decimal(38,9)")).cast("double")

    for _ in range(MAX_STEPS):
        words = F.col("n") * F.col("size") * _rate(F.col("size"), limit)
        slope = F.when(_rate(F.col("size"), limit) < limit, words * F.col("size") / F.col("scale")).otherwise(0.0)
        sums = classes.join(state.filter("not full").withColumnRenamed("source", "s"),
                            F.col("source").eqNullSafe(F.col("s"))).groupBy("source").agg(
            exact(words).alias("words"), exact(slope).alias("slope"))
        now = state.join(sums.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")), "left")
        above = F.col("words") > F.col("target")
        low, high = F.when(above, F.col("low")).otherwise(F.col("tilt")), F.when(above, F.col("tilt")).otherwise(F.col("high"))
        # Newton's step for the logarithm of the words, which is nearly straight.
        step = F.col("tilt") + F.log(F.col("target") / F.col("words")) * F.col("words") / F.col("slope")
        inside = (F.col("slope") > 0) & (step > low) & (step < high)
        off = F.when(F.col("words").isNull(), 0.0).otherwise(F.abs(F.col("words") / F.col("target") - 1))
        done = off < TOLERANCE
        state = stage(now.select(
            "source", "source_size", "target", "scale", "full",
            F.when(done, F.col("tilt")).when(inside, step).otherwise((low + high) / 2).alias("tilt"),
            low.alias("low"), high.alias("high"), off.alias("off")), "tilts")
        if (state.agg(F.max("off")).first()[0] or 0) < TOLERANCE:
            break
    return state.select("source", "source_size", "target", "scale", "full", "tilt")


def _tried_copies(rate: Column, shuffled: Column, turn: Column, limit: int) -> Column:
    """A document's rate rounded by chance, which depends on the document and the ``turn``; null without a turn.

    Every other turn may go one copy further up or down, within the ``limit``.
    """
    chance = F.xxhash64(shuffled, turn)
    near, far = F.pmod(chance, F.lit(RATE_UNIT)), F.pmod(chance, F.lit(2 * RATE_UNIT)) - RATE_UNIT // 2
    copies = F.floor((rate + F.when(turn % 2 == 0, near).when(turn % 2 == 1, far)) / RATE_UNIT)
    return F.when(turn.isNotNull(), F.when(rate == 0, 0).otherwise(F.greatest(F.lit(0), F.least(copies, F.lit(limit)))))


def _closest_tries(rated: DataFrame, limit: int) -> DataFrame:
    """For each small source that is off its target the best of many roundings, if it is closer: ``t`` and ``try``."""
    off = rated.filter(F.col("miss") > NEAR * F.col("target"))
    few = off.groupBy("source").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") <= FEW_DOCUMENTS).select(F.col("source").alias("t"))
    docs = off.join(few, F.col("source").eqNullSafe(F.col("t")), "left_semi").groupBy("source").agg(
        F.first("target").alias("target"), F.first("miss").alias("miss"),
        F.collect_list(F.struct("size", "rate", "shuffled")).alias("docs"))

    def missed(turn: Column) -> Column:
        words = F.aggregate("docs", F.lit(0).cast("bigint"), lambda sum_, d: (
            sum_ + d["size"] * _tried_copies(d["rate"], d["shuffled"], turn, limit)).cast("bigint"))
        return F.struct(F.abs(words - F.col("target")).alias("miss"), turn.alias("try"))

    best = F.array_min(F.transform(F.sequence(F.lit(1), F.lit(TRIES)), missed))
    return docs.select(F.col("source").alias("t"), best.alias("best"), "miss").filter("best.miss < miss").select("t", "best.try")


def plan_mix(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
             weights: tuple[int, ...] = WEIGHTS, share: float = MIX_SHARE, limit: int = MAX_COPIES,
             row: str | None = None) -> DataFrame:
    """How often each row goes into the mix.

    A text's size is its number of words; null has none.  Null is a source of
    its own, the last one.  Returns one row per input row: ``key``, ``size``,
    ``source_size`` and ``target`` of its source, ``copies`` from 0 to
    ``limit``, ``taken`` (copies times size) and, if given, the column
    ``row``.  The same input gives the same plan again; rows that repeat a key
    may share copies between them in any way.
    """
    sizes = stage(docs.select(
        F.col(key).alias("row_key"), F.col(source).alias("source"),
        F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
        (F.col(row) if row else F.lit(None).cast("bigint")).alias("row_no")), "sizes")
    tilts = entropy_tilts(sizes, source_targets(sizes, weights, share, limit), limit)
    rated = sizes.join(tilts.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).select(
        "row_key", "source", "size", "row_no", "source_size", "target", F.xxhash64("row_key").alias("shuffled"),
        F.when(F.col("size") == 0, F.lit(0)).otherwise(F.round(_rate(F.col("size"), limit) * RATE_UNIT))
        .cast("bigint").alias("rate"))
    # Neighbours in this order are alike, so what rounding takes from one the next one gives back.
    total = stage(running_total(rated, ["source", "size", "shuffled"], "rate", "total"), "rates")

    def copies(start: int | Column) -> Column:
        return F.floor((F.col("total") + start) / RATE_UNIT) - F.floor((F.col("total") - F.col("rate") + start) / RATE_UNIT)

    starts = [i * RATE_UNIT // STARTS for i in range(STARTS)]
    miss = total.groupBy("source").agg(*[
        F.abs(F.sum(F.col("size") * copies(s)) - F.first("target")).alias(f"miss{s}") for s in starts])
    best = F.array_min(F.array(*[F.struct(F.col(f"miss{s}").alias("miss"), F.lit(s).alias("start")) for s in starts]))
    chosen = stage(miss.select(F.col("source").alias("s"), best["start"].alias("start"), best["miss"].alias("miss")), "starts")
    started = total.join(chosen, F.col("source").eqNullSafe(F.col("s")))
    tries = stage(_closest_tries(started, limit), "tries")
    rounded = started.join(tries, F.col("source").eqNullSafe(F.col("t")), "left").withColumn(
        "copies", F.coalesce(_tried_copies(F.col("rate"), F.col("shuffled"), F.col("try"), limit), copies(F.col("start"))))
    return rounded.select(
        F.col("row_key").alias(key), "size", "source_size", "target",
        (F.col("copies") * F.col("size")).alias("taken"), F.col("copies").cast("int").alias("copies"),
        *([F.col("row_no").alias(row)] if row else []))


def mix(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", **options) -> DataFrame:
    """The mix itself: every row as often as :func:`plan_mix` says, columns unchanged."""
    rows, row = numbered(docs)
    n = free_name(rows, "n_copies")
    plan = plan_mix(rows, key, text, source, row=row, **options).filter("copies > 0").select(row, F.col("copies").alias(n))
    return rows.join(plan, row).withColumn(n, F.explode(F.sequence(F.lit(1), F.col(n)))).select(*docs.columns)


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the mix of the table ``documents``."""
    return plan_mix(spark.read.parquet(f"{data_dir}/documents.parquet"))
