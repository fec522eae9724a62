"""Training units of one whole file each, without building a file in one row.

A file unit's text is its distinct non-empty lines in ``line_no`` order,
joined by single spaces.  Tokens never cross a line break, so the unit's
token multiset is the union of its lines' tokens; the one exception is a
tag whose ``<`` and ``>`` lie on different lines, which removes everything
between them.  Those spans are found with window functions over each file's
lines (cut into line-number buckets, so a huge file spreads over many
tasks), and each line is reduced to the text that survives in the joined
file.  Counts per line then add up to counts per file.

State of a line, in the joined text: it starts *inside* a tag when some
earlier line ends with a ``<`` that no ``>`` on that line follows, no line
in between holds a ``>``, and some ``>`` exists at or after this line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docdigest.functions import text as T

# A '<' that no '>' follows on the rest of its line.
_DANGLING = "<[^>]*$"

# Width of the line-number buckets that cut each file for the windowed scan.
LINES_PER_BUCKET = 4096


def file_unit_texts(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Surviving text per training line, and the one-row count of training files.

    Returns ``(units, n_files)``: ``units`` has ``file_path, line_no, text``
    where ``text`` is what the line contributes to its file's joined text;
    ``n_files`` counts every training file, also those whose lines are all
    empty.
    """
    training = lines.where(T.is_training_file("file_path"))
    n_files = training.select(F.count_distinct("file_path"))
    kept = (
        training.where(F.length("line") > 0)
        .select("file_path", "line_no", F.col("line").alias("text"))
        .distinct()
    )
    flagged = kept.select(
        "file_path", "line_no", "text",
        F.col("text").contains(">").alias("_gt"),
        F.col("text").rlike(_DANGLING).alias("_open"),
        F.floor(F.col("line_no") / F.lit(LINES_PER_BUCKET)).alias("_bucket"),
    )
    # Two-level scan: windows inside each (file, bucket) of consecutive line
    # numbers, and state carried between a file's buckets through a small
    # table with one row per (file, bucket).  A huge file is thereby cut into
    # many window partitions instead of one.
    in_bucket = Window.partitionBy("file_path", "_bucket").orderBy("line_no")
    before = in_bucket.rowsBetween(Window.unboundedPreceding, -1)
    after = in_bucket.rowsBetween(1, Window.unboundedFollowing)
    local = flagged.select(
        "file_path", "line_no", "text", "_gt", "_bucket",
        F.max(F.when(F.col("_gt"), F.col("line_no"))).over(before).alias("_gt_in"),
        F.max(F.when(F.col("_open"), F.col("line_no"))).over(before).alias("_open_in"),
        F.max(F.col("_gt").cast("int")).over(after).alias("_gt_after_in"),
    )
    per_bucket = flagged.groupBy("file_path", "_bucket").agg(
        F.max(F.when(F.col("_gt"), F.col("line_no"))).alias("_b_gt"),
        F.max(F.when(F.col("_open"), F.col("line_no"))).alias("_b_open"),
        F.max(F.col("_gt").cast("int")).alias("_b_any_gt"),
    )
    by_file = Window.partitionBy("file_path").orderBy("_bucket")
    carry = per_bucket.select(
        "file_path", "_bucket",
        F.max("_b_gt").over(by_file.rowsBetween(Window.unboundedPreceding, -1)).alias("_gt_prev"),
        F.max("_b_open").over(by_file.rowsBetween(Window.unboundedPreceding, -1)).alias("_open_prev"),
        F.max("_b_any_gt").over(by_file.rowsBetween(1, Window.unboundedFollowing)).alias("_gt_next"),
    )
    with_state = local.join(carry, ["file_path", "_bucket"]).select(
        "file_path", "line_no", "text", "_gt",
        F.coalesce("_gt_in", "_gt_prev").alias("_last_gt"),
        F.coalesce("_open_in", "_open_prev").alias("_last_open"),
        F.greatest(F.coalesce("_gt_after_in", F.lit(0)), F.coalesce("_gt_next", F.lit(0))).alias("_gt_after"),
    )
    gt_later = F.col("_gt_after") == 1
    inside = (
        F.col("_last_open").isNotNull()
        & (F.col("_last_gt").isNull() | (F.col("_last_open") >= F.col("_last_gt")))
        & (F.col("_gt") | gt_later)
    )
    after_first_gt = F.expr("substring(text, instr(text, '>') + 1)")
    rest = F.when(inside, F.when(F.col("_gt"), after_first_gt).otherwise(F.lit(""))).otherwise(F.col("text"))
    survived = F.when(gt_later & rest.rlike(_DANGLING), F.regexp_replace(rest, _DANGLING, " ")).otherwise(rest)
    return with_state.select("file_path", "line_no", survived.alias("text")), n_files
