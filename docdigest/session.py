"""A Spark session configured for the summarizer's jobs.

On a cluster the caller's session is used as it is; this helper is for
local runs and tests.  Adaptive execution stays on so shuffle partitions
coalesce and skewed joins split at run time.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Folder holding the ``docdigest`` package, so Python workers can import it.
PACKAGE_ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def local_session(cores: str = "*", shuffle_partitions: int = 8, app_name: str = "docdigest",
                  driver_memory: str = "8g", extra: dict | None = None) -> SparkSession:
    """Build or reuse a local session with settings suited to these jobs."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        # Text shuffles are small next to the work done after them (one body
        # becomes thousands of token rows), so keep small shuffle partitions
        # apart instead of coalescing them into a few large tasks.
        .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "16KB")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.executorEnv.PYTHONPATH", os.pathsep.join(
            p for p in (PACKAGE_ROOT, os.environ.get("PYTHONPATH", "")) if p))
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if not spark.sparkContext.getCheckpointDir():
        configured = spark.conf.get("spark.checkpoint.dir", None)
        # Local runs only: a folder on this machine stands in for shared storage.
        spark.sparkContext.setCheckpointDir(configured or tempfile.mkdtemp(prefix="docdigest-checkpoint-"))
    return spark
