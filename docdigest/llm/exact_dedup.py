"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest.  A new batch is reduced to
one candidate per digest, the candidates that the index lacks are found by a
sort-merge anti-join, and only those are appended.  Texts never move: only
digests, keys and lengths are shuffled.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docdigest.llm.common import join_groups, numbered, shared_path, stage, without_blanks

#: What ``deduplicate_documents`` returns, stated in SQL over the table ``documents``.
EXACT_DUPLICATES_SQL = r"""
WITH d AS (
  SELECT doc_id, length(coalesce(text, '')) AS n,
         sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
  FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY text_sha256 ORDER BY n DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       row_number() OVER (PARTITION BY text_sha256 ORDER BY n DESC, doc_id) = 1 AS kept,
       text_sha256
FROM d
"""


class DigestIndex:
    """Digests of all texts seen so far, with the key of the row that stands for each.

    ``table`` names a table of the session's catalog, made on first use with
    ``buckets`` buckets; ``path`` places its files (default: the warehouse).
    A job that fails leaves the index as it was.  Each entry carries the name of
    the batch that brought it; a batch that is added again under its name gets
    the same answer again and changes nothing.
    """

    def __init__(self, spark: SparkSession, table: str, path: str | None = None, buckets: int = 64):
        self.spark, self.table, self.path, self.buckets = spark, table, path, buckets

    def _append(self, entries: DataFrame) -> None:
        writer = (entries.repartition(self.buckets, "digest").write.format("parquet")
                  .bucketBy(self.buckets, "digest").sortBy("digest").mode("append"))
        (writer.option("path", self.path) if self.path else writer).saveAsTable(self.table)

    def add(self, docs: DataFrame, key: str = "doc_id", text: str = "text", row: str | None = None,
            batch: str | None = None) -> DataFrame:
        """Add a batch and tell for each of its rows which row stays.

        Two texts are equal when they are identical without blanks (space, tab,
        line feed, vertical tab, form feed, carriage return); null counts as
        empty, and empty texts are equal to each other.  If the index knows the
        text, the row that it names stays and the batch's rows go.  Otherwise
        the row with the longest original text stays, then the one with the
        smallest key; a null key comes after all others.  Of rows that repeat
        key and text, exactly one is marked as kept.

        Returns one row per input row: ``key``, ``keep_id``, ``group_size``
        (rows of this batch with the text), ``kept``, ``text_sha256`` and, if
        ``row`` names a column of unique row numbers, that column.  Without a
        name in ``batch`` the batch counts as one that was never added before.
        An empty table gives no rows.
        """
        batch = batch or uuid.uuid4().hex
        body = F.coalesce(F.col(text), F.lit(""))
        rows = stage(docs.select(
            F.col(key).alias("row_key"),
            F.length(body).alias("n_chars"),
            F.unhex(F.sha2(without_blanks(body), 256)).alias("digest"),
            (F.col(row) if row else F.monotonically_increasing_id()).alias("row_no"),
        ), "digests")
        order = F.struct(-F.col("n_chars"), F.col("row_key").isNull(), "row_key", "row_no")
        groups = stage(
            rows.groupBy("digest").agg(F.count(F.lit(1)).alias("group_size"), F.min(order).alias("best"))
            .select("digest", "group_size", F.col("best.row_key").alias("keep_id"),
                    F.col("best.row_no").alias("keep_row")), "digest-groups")
        new = groups
        known = self.spark.catalog.tableExists(self.table)
        if known:
            new = groups.join(self.spark.table(self.table).hint("merge"), "digest", "left_anti")
            earlier = self.spark.table(self.table).filter(F.col("batch") != batch)
            groups = stage(
                groups.join(earlier.select("digest", F.col("keep_id").alias("old_id"),
                                                                F.lit(True).alias("old")).hint("merge"),
                            "digest", "left")
                .select("digest", "group_size",
                        F.when(F.col("old"), F.col("old_id")).otherwise(F.col("keep_id")).alias("keep_id"),
                        F.when(F.col("old").isNull(), F.col("keep_row")).alias("keep_row")), "digest-groups")
        self._append(new.select("digest", "keep_id", F.lit(batch).alias("batch")))
        return join_groups(rows, groups, "digest", "group_size", rows.count()).select(
            F.col("row_key").alias(key), "keep_id", "group_size",
            F.coalesce(F.col("row_no") == F.col("keep_row"), F.lit(False)).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"), *([F.col("row_no").alias(row)] if row else []))


def deduplicate(docs: DataFrame, index: DigestIndex, key: str = "doc_id", text: str = "text",
                batch: str | None = None) -> DataFrame:
    """The rows of ``docs`` whose text is new to ``index``, one row per text, columns unchanged.

    Name the ``batch`` if the job may run again before its result is saved: it
    then gets the same rows.
    """
    rows, row = numbered(docs)
    kept = index.add(rows, key, text, row, batch).filter("kept").select(row)
    return rows.join(kept, row, "left_semi").select(*docs.columns)


def deduplicate_table(docs: DataFrame, index: DigestIndex, key: str = "doc_id", text: str = "text", batches: int = 2) -> DataFrame:
    """Tell for each row of a whole table which row stays, adding it to ``index`` in ``batches``.

    Longer texts come in earlier batches.  So the index knows the row that
    stays before it meets any other row with that text: the longest, then the
    one with the smallest key.  Returns what :meth:`DigestIndex.add` does, with
    ``group_size`` over all batches.
    """
    length = F.coalesce(F.length(text), F.lit(0))
    shares = [i / batches for i in range(1, batches)]
    bounds = docs.agg(F.percentile_approx(length, shares, 1000)).first()[0] or []
    edges = [None, *sorted(set(bounds), reverse=True), None]
    found = None
    for above, upto in zip(edges[1:], edges):
        part = docs.select(key, text).filter((F.lit(True) if above is None else length > above)
                                             & (F.lit(True) if upto is None else length <= upto))
        rows = stage(index.add(part, key, text), "decisions")
        found = rows if found is None else found.unionByName(rows)
    sizes = found.groupBy("text_sha256").agg(F.count(F.lit(1)).alias("group_size"))
    return join_groups(found.drop("group_size"), stage(sizes, "group-sizes"), "text_sha256", "group_size", found.count()).select(
        key, "keep_id", "group_size", "kept", "text_sha256")


def deduplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact copies in the table ``documents``, starting from an empty index."""
    path = shared_path(spark, "digest-index")
    index = DigestIndex(spark, "digest_index_" + path.rpartition("-")[2], path)
    return deduplicate_table(spark.read.parquet(f"{data_dir}/documents.parquet"), index)
