"""Small plan helpers shared by the operators."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Largest number of rows a lookup table may have to be broadcast.  Lookup
# tables here are the vocabulary (bounded by its size cap) and the lemma
# dictionary; beyond this bound the join falls back to a shuffle.
BROADCAST_ROW_LIMIT = 2_000_000

# Text for one task.  Its tokens take many times as much memory while they are counted.  Tables with less
# than this for each core give a task less, so a small limit also keeps memory alike on small and large tables.
TEXT_BYTES_PER_TASK = 4 << 20


def bounded_broadcast(df: DataFrame, row_bound: int | None, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only when its row count is known to be small.

    ``row_bound`` is an upper bound on the rows of ``df`` that the caller can
    prove (a vocabulary cap, a counted dictionary).  Without one, ``df`` is
    counted here.  Above ``limit`` the frame is returned unchanged and Spark
    plans a shuffle join.
    """
    if row_bound is None:
        row_bound = df.count()
    return F.broadcast(df) if row_bound <= limit else df


def text_partitions(n_bytes: int, spark: SparkSession) -> int:
    """Partitions for ``n_bytes`` of text that will be split into tokens: one for each core, and more for much text."""
    return max(spark.sparkContext.defaultParallelism, -(-n_bytes // TEXT_BYTES_PER_TASK))


def deal_texts(docs: DataFrame, keys: Sequence[str], text: str, source: DataFrame | None = None) -> DataFrame:
    """``docs`` hash-partitioned by ``keys`` into partitions of a few megabytes of ``text``.

    Spark sizes partitions by the bytes that it shuffles, which say little
    about the tokens that come out of them.  So the length of all texts is
    summed up first.  ``source`` is a table whose column ``text`` is at least as
    long in all, where that is cheaper to read than ``docs``.
    """
    total = (docs if source is None else source).select(F.sum(F.octet_length(text).cast("bigint"))).first()[0]
    return docs.repartition(text_partitions(total or 0, docs.sparkSession), *keys)


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder, if the session names one."""
    d = spark.sparkContext.getCheckpointDir()
    if d:
        return d
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        spark.sparkContext.setCheckpointDir(conf)
        return spark.sparkContext.getCheckpointDir()
    return None


def shared_path(spark: SparkSession, name: str) -> str:
    """A new path in the folder that all machines of the session share.

    That is the session's checkpoint folder.  Where none is set, a local session
    makes and sets a temporary one; on a cluster that is an error.
    """
    if not checkpoint_dir(spark):
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="docdigest-checkpoint-"))
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str, by: str | None = None) -> DataFrame:
    """Write ``df`` once in the shared folder and read it back, for rows that several branches of a plan need.

    With ``by``, rows are stored by the values of that column, and a filter on it reads only the rows that it keeps.
    """
    path = shared_path(df.sparkSession, name)
    df.write.parquet(path, partitionBy=by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def finished_folders(spark: SparkSession, folder: str, marker: str = "_SUCCESS") -> list[str]:
    """Names of the folders in ``folder`` that hold the file ``marker``, in order; none if ``folder`` is missing."""
    path_of = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    root = path_of(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(root) if fs.exists(path_of(s.getPath(), marker)))


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage, for small results read many times.

    With a checkpoint folder on the session (``spark.checkpoint.dir``, a
    folder shared by the cluster) the rows are checkpointed there; without
    one they are persisted in memory and on local disk, which still survives
    the loss of an executor by recomputation.
    """
    from pyspark import StorageLevel

    spark = df.sparkSession
    if checkpoint_dir(spark):
        cached = df.persist(StorageLevel.MEMORY_AND_DISK)
        out = cached.checkpoint(eager=True)
        cached.unpersist()
        return out
    out = df.persist(StorageLevel.MEMORY_AND_DISK)
    out.count()
    return out


def global_row_number(df: DataFrame, order: Sequence[Column], out: str = "row_number",
                      partitions: int | None = None) -> DataFrame:
    """Number all rows of ``df`` 1…N by ``order`` without a single-task sort.

    The rows are range-partitioned on ``order`` and sorted within each slice,
    so slice ``k`` holds the ``k``-th run of the global order.  The id from
    ``monotonically_increasing_id`` carries the slice in its upper bits and
    the position inside the slice in its lower 33 bits.  Slice sizes (one row
    per slice) give the offsets, added back through a broadcast join.  Both
    branches must see the same slices, and Spark seeds the sample behind
    range bounds with the id of the plan that reads it, so the sliced rows
    are materialized once and both branches read them.  ``order`` must be a
    total order.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    mid = F.monotonically_increasing_id()
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", mid)
        .withColumn("_slice", F.shiftright("_mid", 33))
        .withColumn("_local", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)) + 1)
    )
    ranged = materialize(ranged)
    sizes = ranged.groupBy("_slice").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_slice", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    # One row per slice: at most the number of range partitions.
    return (
        ranged.join(F.broadcast(offsets), "_slice")
        .withColumn(out, (F.col("_offset") + F.col("_local")).cast("bigint"))
        .drop("_slice", "_local", "_offset", "_mid")
    )
