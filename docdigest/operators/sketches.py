"""Approximate corpus statistics in bounded memory.

``distinct_lemmas_by_group`` sizes the vocabulary with HyperLogLog sketches:
one sketch per group, merged for the overall row, so the lemmas are read
once.  ``approx_top_k`` finds the most frequent items.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docdigest.operators.text import lemmatize, prepared_tokens

# log2 of the number of HLL buckets; 2^16 buckets give about 0.4% standard error.
HLL_LG_CONFIG_K = 16


def distinct_lemmas_by_group(units: DataFrame, keys: Sequence[str], group: str,
                             dictionary: DataFrame | None, dictionary_rows: int | None,
                             lg_config_k: int = HLL_LG_CONFIG_K) -> DataFrame:
    """Per ``group`` and overall (``group`` null): exact unit count and estimated distinct lemmas."""
    tokens = lemmatize(prepared_tokens(units, [*keys, group], "text"), dictionary, dictionary_rows)
    sketches = tokens.groupBy(group).agg(F.hll_sketch_agg("lemma", lg_config_k).alias("_sketch"))
    n_lines = units.groupBy(group).agg(F.count(F.lit(1)).alias("n_lines"))
    per_group = n_lines.join(sketches, group, "left")
    overall = per_group.agg(
        F.lit(None).cast("string").alias(group),
        F.sum("n_lines").alias("n_lines"),
        F.hll_union_agg("_sketch", True).alias("_sketch"),
    )
    both = per_group.select(group, "n_lines", "_sketch").unionByName(overall)
    return both.select(
        group, F.col("n_lines").cast("bigint"),
        F.coalesce(F.hll_sketch_estimate("_sketch").cast("double"), F.lit(0.0)).alias("n_lemmas_est"),
    )


def approx_top_k(items: DataFrame, column: str, k: int = 100, relative_error: float = 0.0005) -> DataFrame:
    """The ``k`` items of highest estimated count: ``rank, <column>, est_count``.

    Spark's frequent-items sketch keeps a bounded number of counters, enough
    for every estimate to be within ``relative_error`` times the number of
    items.
    """
    tracked = max(k, math.ceil(7 / relative_error))
    top = items.agg(F.expr(f"approx_top_k({column}, {int(k)}, {tracked})").alias("top")).select(F.inline("top"))
    rank = F.row_number().over(Window.orderBy(F.desc("count"), F.asc("item")))
    return top.where(F.col("item").isNotNull()).select(
        rank.cast("bigint").alias("rank"), F.col("item").alias(column), F.col("count").cast("bigint").alias("est_count"))
