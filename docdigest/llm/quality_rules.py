"""Quality rules that clean line by line first and judge the document after.

Each line is tested for punctuation, navigation and boilerplate.  Lines that
fail are removed; a document that loses too much of its text this way is
rejected, and so is one that is too short or repeats itself.
"""

from __future__ import annotations

import re
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docdigest.llm.common import BLANKS, arrow_column, free_name

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: A document is rejected when more than this share of its words was in removed lines.
MAX_LOST_SHARE = 0.5

SYMBOLS = "#*$%&|<>"

#: Notices that websites add to every page; a short line with one of them is removed.
BOILERPLATE = re.compile(
    r"all rights reserved|cookie policy|we use cookies|accept (all )?cookies|terms of (use|service)|privacy policy"
    r"|enable javascript|subscribe to our|sign up for our|click here to|share this (page|article|post)"
    r"|copyright (©|\(c\)|\d{4})|lorem ipsum", re.IGNORECASE)
MAX_NOTICE_WORDS = 30

#: Signs that separate the entries of a menu or the cells of a table.
SEPARATORS = re.compile(r"(?:^|\s)(?:\||»|›|•|·|/|>)(?=\s|$)")

NOT_LETTERS = re.compile(r"[\W_]+")

LINE_RESULT = ("text string, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
               "n_repeat_words bigint, n_lost_words bigint, base_failed boolean, kept boolean")


def line_fails(line: str, n_words: int) -> str | None:
    """The rule that ``line``, which has ``n_words`` words, breaks, or None.

    - ``navigation``: a menu or table row, with a separator for every third word or more.
    - ``punctuation``: decorated text, with a sign such as ``*`` or ``%`` for every
      second word or more, or a line that is mostly punctuation.
    - ``boilerplate``: a short line with a notice such as "all rights reserved".
    """
    if 3 * len(SEPARATORS.findall(line)) >= max(n_words, 6):
        return "navigation"
    if 2 * sum(map(line.count, SYMBOLS)) >= max(n_words, 6) or 2 * len(NOT_LETTERS.sub("", line)) < len(line) - n_words:
        return "punctuation"
    if n_words <= MAX_NOTICE_WORDS and BOILERPLATE.search(line):
        return "boilerplate"
    return None


def repeated_words(words: list[bytes]) -> int:
    """Number of words inside three-word windows that occur at least twice."""
    if len(words) < 4:
        return 0
    h = np.fromiter(map(hash, words), dtype=np.int64, count=len(words)).view(np.uint64)
    grams = (h[:-2] * np.uint64(0x9E3779B97F4A7C15) + h[1:-1]) * np.uint64(0xC2B2AE3D27D4EB4F) + h[2:]
    order = np.argsort(grams, kind="stable")
    same = grams[order[1:]] == grams[order[:-1]]
    if not same.any():
        return 0
    often = np.zeros(len(words), dtype=bool)
    starts = np.concatenate((order[1:][same], order[:-1][same]))
    for step in range(3):
        often[starts + step] = True
    return int(often.sum())


def judge(text: str | None) -> tuple:
    """One document through all rules, as the columns of :data:`LINE_RESULT`."""
    text = text or ""
    words = text.encode("utf-8", "replace").split()
    n_words = len(words)
    seen: set[str] = set()
    kept_lines, n_dup, n_lost = [], 0, 0
    for line in text.split("\n"):
        n = len(line.encode("utf-8", "replace").split())
        if n:
            if line in seen:
                n_dup += 1
            seen.add(line)
        if n and line_fails(line, n):
            n_lost += n
        else:
            kept_lines.append(line)
    repeats = repeated_words(words)
    failed = n_words < MIN_WORDS or 100 * repeats > MAX_REPEATED_PERCENT * n_words
    return ("\n".join(kept_lines), n_words, len(text) - sum(map(text.count, BLANKS)), sum(map(text.count, SYMBOLS)),
            n_dup, repeats, n_lost, failed, not failed and n_lost <= MAX_LOST_SHARE * n_words)


@arrow_column(LINE_RESULT)
def judge_texts(texts: pa.Array) -> pa.Array:
    fields = [pa.field(*x) for x in zip(
        ("text", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lost_words",
         "base_failed", "kept"), (pa.string(), *[pa.int64()] * 6, pa.bool_(), pa.bool_()))]
    columns = list(zip(*(judge(t.as_py()) for t in texts))) or [()] * len(fields)
    return pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, fields)], fields=fields)


def quality_report(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Judge every row: its key, the cleaned text, the counts behind the verdict, and ``kept``.

    A null or empty text has no words and is rejected.  Repeated rows are
    judged alike.  Other columns are not read.
    """
    return docs.select(F.col(key), judge_texts(F.col(text)).alias("report")).select(key, "report.*")


def clean_documents(docs: DataFrame, text: str = "text", n_chars: str | None = "n_chars") -> DataFrame:
    """The rows that pass, with failed lines removed from ``text`` and ``n_chars`` counted anew.

    All other columns stay as they are, whatever their names.
    """
    report = free_name(docs, "report")
    passed = docs.withColumn(report, judge_texts(F.col(text))).filter(F.col(f"{report}.kept"))
    out = passed.withColumn(text, F.col(f"{report}.text"))
    if n_chars in docs.columns:
        out = out.withColumn(n_chars, F.length(text).cast(docs.schema[n_chars].dataType))
    return out.select(*docs.columns)


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document of the table ``documents``."""
    return quality_report(spark.read.parquet(f"{data_dir}/documents.parquet")).drop("text")
