"""Helpers shared by the corpus operators: staged tables, worker caches, skew-safe joins."""

from __future__ import annotations

import os
import sys
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docdigest.operators.util import shared_path

# White space as the corpus rules define it: blank, tab, line feed, vertical
# tab, form feed and carriage return.
BLANKS = " \t\n\x0b\x0c\r"

# A group is "hot" when it holds at least this share of all rows, so there are
# never more than 1 / HOT_SHARE hot groups, whatever the size of the table.
HOT_SHARE = 0.001


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and read it back.

    This computes the rows once and cuts their lineage: later jobs read files
    that outlive the loss of any executor.  Many staged tables hold whole texts,
    so they are compressed well.
    """
    path = shared_path(df.sparkSession, name)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` staged with a column that tells every row from all others, and that column's name.

    Keys may be null or repeated, so decisions about rows are joined back by
    this number.
    """
    row = free_name(docs, "row_no")
    return stage(docs.withColumn(row, F.monotonically_increasing_id()), "rows"), row


def running_total(df: DataFrame, order: list[str], value: str, out: str) -> DataFrame:
    """Add ``out``: the sum of the whole numbers ``value`` up to and including each row, in ``order``.

    Rows are cut into slices by ranges of ``order``; the sums of whole slices,
    of which there are as many as shuffle partitions, are broadcast.  Rows
    with equal ``order`` count in any order.
    """
    n = max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    sliced = stage(df.repartitionByRange(n, *order).withColumn("slice_no", F.spark_partition_id()), "slices")
    sums = sliced.groupBy("slice_no").agg(F.sum(value).alias("slice_sum"))
    before = Window.orderBy("slice_no").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("slice_no", F.coalesce(F.sum("slice_sum").over(before), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("slice_no").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (sliced.withColumn(out, F.sum(value).over(inside)).join(F.broadcast(offsets), "slice_no")
            .withColumn(out, F.col(out) + F.col("offset")).drop("slice_no", "offset"))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def worker_cached(key: object, build: Callable[[], object]) -> object:
    """What ``build`` returns, made once in each Python worker process.

    Task functions travel by value, so their own globals last for one task
    only; this cache lasts as long as the process.
    """
    cache = sys.__dict__.setdefault("_docdigest_worker_cache", {})
    if key not in cache:
        cache[key] = build()
    return cache[key]


def arrow_column(returns: str) -> Callable[[Callable], Callable[..., Column]]:
    """Make a function of Arrow arrays one of columns.

    Spark's own decorator needs a session; this one waits until the function is
    used.  The optimizer doesn't repeat such calls where a result is used twice.
    """
    def decorate(function: Callable) -> Callable[..., Column]:
        return lambda *columns: F.arrow_udf(function, returns).asNondeterministic()(*columns)

    return decorate


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def without_blanks(text: Column) -> Column:
    """``text`` with every character of :data:`BLANKS` deleted."""
    for blank in BLANKS:
        text = F.replace(text, F.lit(blank), F.lit(""))
    return text


def join_groups(rows: DataFrame, groups: DataFrame, on: str, size: str, n_rows: int) -> DataFrame:
    """Inner join of ``rows`` to their ``groups`` that no hot group can slow down.

    ``groups`` has one row per value of ``on`` and the number of its rows in
    column ``size``.  Groups that hold at least a thousandth of all ``n_rows``
    rows are joined by broadcast: there are at most a thousand of them.  The
    others are joined by shuffle.
    """
    hot = groups.filter(F.col(size) >= F.lit(max(2, int(n_rows * HOT_SHARE))))
    few = F.broadcast(hot)
    return rows.join(few, on).unionByName(
        rows.join(few.select(on), on, "left_anti").join(groups.join(few.select(on), on, "left_anti"), on)
    )
