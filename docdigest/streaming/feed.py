"""The article feed as a stream: exactly-once landing and summary upserts.

Both jobs read a folder of Parquet files as a Structured Streaming source,
taking files in arrival order, and keep their progress in a checkpoint
folder, so a stopped job resumes at the next batch without losing or
repeating work.

``ingest_feed`` drops repeated deliveries with streaming deduplication on
``(article_id, revision)`` and appends to a Parquet file sink, whose commit
log makes the output exactly-once.  ``summarize_feed`` summarizes each
micro-batch with a fixed model and merges it into a ``SummaryTable``; the
merge writes the version numbered after the batch, so a replayed batch
rewrites the same version.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from docdigest.operators.model import SummaryModel
from docdigest.sources.models import load_model, save_model
from docdigest.streaming.upsert import SummaryTable, summarize_batch


def feed_stream(spark: SparkSession, source_dir: str, schema, max_files_per_trigger: int = 1) -> DataFrame:
    """The article files of ``source_dir`` as a stream, oldest file first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("latestFirst", "false")
        .parquet(source_dir)
    )


def ingest_feed(spark: SparkSession, source_dir: str, schema, table_dir: str, checkpoint_dir: str,
                max_files_per_trigger: int = 1, available_now: bool = True) -> StreamingQuery:
    """Land each distinct ``(article_id, revision)`` once in a Parquet table."""
    stream = feed_stream(spark, source_dir, schema, max_files_per_trigger)
    distinct = stream.dropDuplicates(["article_id", "revision"])
    writer = (
        distinct.writeStream.format("parquet")
        .option("path", table_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def freeze_model(model: SummaryModel, folder: str) -> SummaryModel:
    """Save ``model`` under ``folder`` and read it back, so a stream scores with fixed weights.

    Its tables are kept for the many small batches that use them.
    """
    path = save_model(model, folder, name="model")
    return load_model(model.terms.sparkSession, path).persisted()


def summarize_feed(spark: SparkSession, source_dir: str, schema, model: SummaryModel, table: SummaryTable,
                   checkpoint_dir: str, max_files_per_trigger: int = 1, available_now: bool = True) -> StreamingQuery:
    """Summarize every micro-batch and upsert it into ``table`` by article.

    ``model`` should be fixed (see ``freeze_model``) so every batch scores
    with the same weights.  A stream is told from others by its checkpoint
    folder, so one that starts anew with another checkpoint adds to the table.
    """
    stream = feed_stream(spark, source_dir, schema, max_files_per_trigger)

    name = hashlib.sha256(checkpoint_dir.encode()).hexdigest()[:16]

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.merge(spark, summarize_batch(batch, model), f"{name}-{batch_id}")

    writer = stream.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
