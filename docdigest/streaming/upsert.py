"""A summary table keyed by article, maintained by merging batches.

The table is a folder of batches, ``<path>/merge=<number>-<batch>``, numbered in
the order of merging.  Each is written once; merging a batch again changes
nothing.  Only batches with Spark's ``_SUCCESS`` marker count, so a reader never
sees half of one, and one that was cut off is merged anew.

Reading takes the highest revision of each article over all batches, and the
row that was merged first where revisions are equal.  So a stored row is
replaced by a higher revision only.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docdigest.operators.articles import latest_revisions
from docdigest.operators.model import SummaryModel
from docdigest.operators.scoring import DocumentScorer
from docdigest.operators.util import deal_texts, finished_folders, written

SUMMARY_SCHEMA = "article_id bigint, revision int, n_sentences bigint, n_kept bigint, summary string"
COLUMNS = ("article_id", "revision", "n_sentences", "n_kept", "summary")
_BATCH = re.compile(r"^merge=(\d+)-(.+)$")


def summarize_batch(batch: DataFrame, model: SummaryModel) -> DataFrame:
    """Summaries of the highest revision per article within one batch of deliveries."""
    deliveries = batch.select("article_id", "revision", "body")
    latest = deal_texts(latest_revisions(deliveries), ["article_id"], "body", deliveries)
    scorer = DocumentScorer(latest, ["article_id"], model, text="body", carry=["revision"])
    return scorer.summaries("own").select("article_id", "revision", "n_sentences", "n_kept", "summary")


class SummaryTable:
    """Parquet table of article summaries under ``path``."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def _merged(self, spark: SparkSession) -> dict[str, tuple[int, str]]:
        """Number and folder of every complete batch, by its name."""
        found = {}
        for name in finished_folders(spark, self.path):
            if m := _BATCH.match(name):
                found.setdefault(m[2], (int(m[1]), f"{self.path}/{name}"))
        return found

    def batches(self, spark: SparkSession) -> list[str]:
        """Names of the complete batches, in the order of merging."""
        found = self._merged(spark)
        return sorted(found, key=found.get)

    def read(self, spark: SparkSession) -> DataFrame:
        """The highest revision of every article."""
        found = [folder for _, folder in self._merged(spark).values()]
        if not found:
            return spark.createDataFrame([], SUMMARY_SCHEMA)
        rows = spark.read.schema(f"{SUMMARY_SCHEMA}, merge_no bigint").parquet(*found)
        order = F.struct("revision", -F.col("merge_no"))
        best = rows.groupBy("article_id").agg(F.max_by(F.struct(*COLUMNS[1:]), order).alias("_row"))
        return best.select("article_id", *[F.col("_row")[c].alias(c) for c in COLUMNS[1:]])

    def merge(self, spark: SparkSession, incoming: DataFrame, batch: str) -> None:
        """Add a batch with one row per article.  ``batch`` must name it for good: merging it again changes nothing."""
        self.merge_all(spark, [(batch, incoming)])

    def merge_all(self, spark: SparkSession, batches: Iterable[tuple[str, DataFrame]]) -> None:
        """Merge several named batches in turn, looking up only once which ones are stored."""
        merged = self._merged(spark)
        names, number = set(merged), max((n for n, _ in merged.values()), default=0)
        for batch, incoming in batches:
            if not re.fullmatch(r"[\w.-]+", batch):
                raise ValueError(f"a batch id has letters, digits, '_', '.' and '-' only: {batch!r}")
            if batch not in names:
                names.add(batch)
                number += 1
                self._write(incoming, batch, number)

    def _write(self, incoming: DataFrame, batch: str, number: int) -> None:
        incoming.select(*COLUMNS, F.lit(number).cast("bigint").alias("merge_no")).write.mode("overwrite").parquet(
            f"{self.path}/merge={number:09d}-{batch}")

    def compact(self, spark: SparkSession, path: str) -> SummaryTable:
        """Fold all batches into the first batch of a new table at ``path``, which reads faster."""
        table = SummaryTable(path)
        table.merge(spark, self.read(spark), "compacted")
        return table


def merge_deliveries(spark: SparkSession, articles: DataFrame, model: SummaryModel, table: SummaryTable,
                     batch: str) -> None:
    """Summarize the highest revision of each delivered article and merge the summaries as ``batch``.

    ``batch`` names this set of deliveries, for example by the days it covers.
    """
    table.merge(spark, summarize_batch(articles, model), batch)


def merge_backlog(spark: SparkSession, articles: DataFrame, model: SummaryModel, table: SummaryTable, batch: Column) -> None:
    """Merge deliveries that have piled up, one batch for each value of ``batch``, in ascending order.

    The result is that of :func:`merge_deliveries` for one batch after another,
    but all batches are summarized in one job.  ``batch`` might be the day of
    arrival; there is one small write for each of its values.  The summaries are
    stored by batch first, so each of these writes reads its own rows only.
    """
    latest = articles.groupBy(batch.cast("string").alias("batch"), "article_id").agg(
        F.max_by(F.struct("revision", "body"), "revision").alias("row")).select("batch", "article_id", "row.*")
    latest = deal_texts(latest, ["batch", "article_id"], "body", articles)
    summaries = DocumentScorer(latest, ["batch", "article_id"], model, text="body", carry=["revision"]).summaries()
    # Spark splits the rows of a large batch over several tasks and puts small batches together.
    stored = written(summaries.hint("rebalance", F.col("batch")), "backlog", by="batch")
    names = [row["batch"] for row in stored.select("batch").distinct().orderBy("batch").collect()]
    table.merge_all(spark, ((name, stored.where(F.col("batch") == name)) for name in names))
