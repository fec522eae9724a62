"""Reading corpus and article text files from folders, whatever the files are named.

Spark's own file sources pass over names that start with ``_`` or ``.``.  The
readers here list a folder themselves, distribute the list and open the files
inside the tasks.  Only names and sizes are gathered on the driver.  Files are
reached through Arrow's file systems (local, HDFS, S3, GCS and Azure paths).

Article files are read whole, one row each.  Corpus files may be large: names
that Spark reads go through its text source, which splits them across tasks,
and only the others are read in tasks of their own, some lines at a time.
Bytes that aren't UTF-8 become replacement characters.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docdigest.operators.util import text_partitions

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Line separators inside an article file, longest first.
_LINE_BREAK = "\\r\\n|\\n|\\r"

# A task hands on its rows when it has read so many bytes.
_BATCH_BYTES = 16 << 20


def _file_system(spark: SparkSession, root: str) -> tuple[str, str]:
    """A URI of the file system that holds ``root``, and the folder's path in it."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    path = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path)
    uri = path.toUri()
    if uri.getScheme() == "file":
        return "file:///", uri.getPath()
    system = f"{uri.getScheme()}://{uri.getAuthority()}"
    return system, fs.FileSystem.from_uri(uri.toString())[1]


def _list_files(spark: SparkSession, root: str, suffix: str, ignore_case: bool = False, folders: bool = False) -> list[tuple]:
    """System, path, name under ``root`` and size of the files whose names end in ``suffix``.

    Subfolders aren't read; with ``folders``, those directly in ``root`` are.
    """
    system, base = _file_system(spark, root)
    files = fs.FileSystem.from_uri(system)[0]
    found, waiting = [], [(base, "")]
    while waiting:
        folder, inside = waiting.pop()
        for info in files.get_file_info(fs.FileSelector(folder)):
            name = info.base_name
            if info.type == fs.FileType.Directory and folders and not inside:
                waiting.append((info.path, f"{name}/"))
            elif info.type == fs.FileType.File and (name.lower() if ignore_case else name).endswith(suffix):
                found.append((system, info.path, inside + name, info.size))
    return found


def _distributed(spark: SparkSession, files: list[tuple]) -> DataFrame:
    """The listing as a table, dealt out so that tasks get about as many files each."""
    n = max(1, min(len(files), 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))))
    return spark.createDataFrame(files, "system string, path string, name string, size bigint").repartition(n)


def _rows(names: list[str], values: list[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(values, pa.binary())], names=["name", "content"])


def _read_whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names, values, size = [], [], 0
    for batch in batches:
        for row in batch.to_pylist():
            with fs.FileSystem.from_uri(row["system"])[0].open_input_stream(row["path"], compression=None) as data:
                values.append(data.read())
            names.append(row["name"])
            size += len(values[-1])
            if size >= _BATCH_BYTES:
                yield _rows(names, values)
                names, values, size = [], [], 0
    yield _rows(names, values)


def _read_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            with fs.FileSystem.from_uri(row["system"])[0].open_input_stream(row["path"], compression=None) as data:
                rest = b""
                while part := data.read(_BATCH_BYTES):
                    *lines, rest = (rest + part).split(b"\n")
                    yield _rows([row["name"]] * len(lines), lines)
                if rest:
                    yield _rows([row["name"]], [rest])


def read_corpus_files(spark: SparkSession, root: str) -> DataFrame:
    """One row per line of every top-level file of ``root`` ending in ``.txt`` in any case.

    Columns: ``file_path`` (relative to ``root``), ``line_no`` (a unique,
    increasing id of the line within its file split, not a line number) and
    ``line`` without its terminator; a trailing ``\\r`` is part of the
    terminator, so a line holding only ``\\r`` reads as ``''``.
    """
    files = _list_files(spark, root, ".txt", ignore_case=True)
    passed_over = [f for f in files if f[2][:1] in "_."]
    lines = spark.createDataFrame([], "file_path string, value binary")
    if len(files) > len(passed_over):
        # The path is a URI, in which a plus sign stands for itself.
        name = F.url_decode(F.replace(F.regexp_extract(F.col("_metadata.file_path"), "([^/]+)$", 1), F.lit("+"), F.lit("%2B")))
        lines = spark.read.option("lineSep", "\n").text(f"{root.rstrip('/')}/*.[tT][xX][tT]").select(
            name.alias("file_path"), F.col("value").cast("binary").alias("value"))
    if passed_over:
        lines = lines.unionByName(_distributed(spark, passed_over).mapInArrow(_read_lines, "name string, content binary")
                                  .toDF("file_path", "value"))
    return lines.select(
        "file_path", F.monotonically_increasing_id().alias("line_no"),
        F.regexp_replace(F.make_valid_utf8(F.col("value").cast("string")), "\\r\\z", "").alias("line"))


def _read_texts(spark: SparkSession, root: str, folders: bool, by_name: bool) -> DataFrame:
    files = _list_files(spark, root, ".txt", folders=folders)
    read = _distributed(spark, files).mapInArrow(_read_whole, "name string, content binary")
    no_final_break = F.regexp_replace(F.make_valid_utf8(F.col("content").cast("string")), f"(?:{_LINE_BREAK})\\z", "")
    texts = read.select(F.col("name").alias("file_name"), F.regexp_replace(no_final_break, _LINE_BREAK, " ").alias("text"))
    return texts.repartition(text_partitions(sum(f[3] for f in files), spark), "file_name") if by_name else texts


def read_document_folder(spark: SparkSession, root: str, by_name: bool = False) -> DataFrame:
    """One row per file of the folder ``root`` whose name ends exactly in ``.txt``; subfolders aren't read.

    Empty files are included.  ``file_name`` is the name as it is; ``text`` is
    the file's lines joined by one space, lines being separated by ``\\r\\n``,
    ``\\n`` or ``\\r``, with a final separator adding no line.  With ``by_name`` the
    rows are hash-partitioned by ``file_name``, a few megabytes each, so that scoring needs no other shuffle.
    """
    return _read_texts(spark, root, folders=False, by_name=by_name)


def read_article_files(spark: SparkSession, root: str, by_name: bool = False) -> DataFrame:
    """The same for ``root`` and the folders directly under it; ``file_name`` is ``<name>`` or ``<folder>/<name>``."""
    return _read_texts(spark, root, folders=True, by_name=by_name)
