"""Operators over the raw article feed: deduplication, revisions, validation.

The feed delivers one row per delivery of one revision; two rows with the
same ``(article_id, revision)`` are identical.  Every operator here groups
by ``article_id`` first, with partial aggregation before the shuffle, so an
article delivered many times costs one row per map task, and the result is
hash-partitioned by ``article_id`` for the scoring chain that follows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docdigest.functions.text import WHITESPACE_RUN

ARTICLE_COLUMNS = (
    "article_id", "revision", "source", "file_name", "lang", "title", "body", "published_at", "received_at",
)


def latest_revisions(articles: DataFrame) -> DataFrame:
    """One row per article: the row of its highest revision, columns as stored.

    Arrival order plays no part, so a late lower revision never replaces a
    higher one.  ``max_by`` keeps one candidate per article in each map task
    before the shuffle.  The grouping key itself is returned (not a copy
    from the struct), so later steps see the data as partitioned by it.
    Rows without an ``article_id`` belong to no article.  Leaving them out here
    also lets branches that are joined by the key share one read of the feed.
    """
    cols = [c for c in ARTICLE_COLUMNS if c in articles.columns and c != "article_id"]
    best = articles.where(F.col("article_id").isNotNull()).groupBy("article_id").agg(F.max_by(F.struct(*cols), "revision").alias("_row"))
    return best.select("article_id", *[F.col("_row")[c].alias(c) for c in cols])


def distinct_revisions(articles: DataFrame) -> DataFrame:
    """One row per ``(article_id, revision)``; repeated deliveries count once.  Both are set in every row."""
    known = F.col("article_id").isNotNull() & F.col("revision").isNotNull()
    return articles.where(known).dropDuplicates(["article_id", "revision"])


# Body classes, in the order of their codes.
BODY_STATES = ("null", "empty", "blank", "text")


def body_state(body: str = "body"):
    """``'null'``, ``'empty'``, ``'blank'`` (only ASCII whitespace) or ``'text'``."""
    b = F.col(body)
    return (
        F.when(b.isNull(), "null")
        .when(b == "", "empty")
        .when(b.rlike(f"^{WHITESPACE_RUN}\\z"), "blank")
        .otherwise("text")
    )


def validate_rows(articles: DataFrame) -> DataFrame:
    """Per distinct revision: deliveries, body state, latest and late flags.

    ``is_latest``: no higher revision of the article exists.  ``arrived_late``:
    some higher revision of the same article was received earlier.  Both come
    from windows over the article, after the deliveries are counted, so the
    windows see one row per revision.
    """
    # The body is classified before the shuffle, as a small code, so the text
    # itself never moves; copies agree, so any row's code stands for all.
    code = (
        F.when(F.col("body").isNull(), 0).when(F.col("body") == "", 1)
        .when(F.col("body").rlike(f"^{WHITESPACE_RUN}\\z"), 2).otherwise(3)
    )
    per_rev = articles.select("article_id", "revision", "received_at", code.alias("_state")).groupBy(
        "article_id", "revision"
    ).agg(
        F.count(F.lit(1)).alias("n_deliveries"),
        F.max("_state").alias("_state"),
        F.min("received_at").alias("received_at"),
    )
    by_article = Window.partitionBy("article_id")
    # Earliest arrival among strictly higher revisions of the same article.
    higher = Window.partitionBy("article_id").orderBy(F.col("revision").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return per_rev.select(
        "article_id", "revision", "n_deliveries",
        F.element_at(F.array(*[F.lit(x) for x in BODY_STATES]), F.col("_state") + 1).alias("body_state"),
        (F.col("revision") == F.max("revision").over(by_article)).alias("is_latest"),
        F.coalesce(F.min("received_at").over(higher) < F.col("received_at"), F.lit(False)).alias("arrived_late"),
    )
