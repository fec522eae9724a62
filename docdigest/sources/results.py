"""Writing the outputs of a scoring run as tables."""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import SparkSession

from docdigest.operators.scoring import DocumentScorer
from docdigest.operators.util import shared_path

# Session setting naming a folder where summarizing jobs also write their tables.
RESULTS_DIR_SETTING = "spark.docdigest.resultsDir"


def write_results(scorer: DocumentScorer, out_dir: str, penalty: str = "own", mode: str = "overwrite") -> dict:
    """Write ``summaries``, ``keywords`` and ``ranked_sentences`` under ``out_dir`` as Parquet.

    Returns the path of each table.  The texts are scored once: the matrix
    cells and the sentence scores are kept, in memory or on disk, until all
    three tables are written.  What a lost executor held is computed again.
    """
    paths = {name: os.path.join(out_dir, name) for name in ("summaries", "keywords", "ranked_sentences")}
    kept = [table.persist(StorageLevel.MEMORY_AND_DISK) for table in (scorer.cells, scorer.sentence_scores)]
    try:
        scorer.summaries(penalty).write.mode(mode).parquet(paths["summaries"])
        scorer.keywords().write.mode(mode).parquet(paths["keywords"])
        scorer.ranked_sentences(penalty).write.mode(mode).parquet(paths["ranked_sentences"])
    finally:
        for table in kept:
            table.unpersist()
    return paths


def results_dir(spark: SparkSession, job: str) -> str:
    """``<resultsDir>/<job>`` when the session names a results folder, else a new folder in shared storage."""
    base = spark.conf.get(RESULTS_DIR_SETTING, None)
    return os.path.join(base, job) if base else shared_path(spark, f"{job}-results")
