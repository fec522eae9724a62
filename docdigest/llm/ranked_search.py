"""Finding the documents that match each of many queries best, by exact ranked lexical search.

Documents are read once and reduced to the query terms that they hold.  Each
task then indexes its documents in shards: one posting list per term, with the
score that the term adds to each document, and a sparse table that answers
"which posting of this range adds most" at once (range-maximum query).

A shard is searched best-first.  The score of a range of documents is at most
the sum of the largest scores that each term adds in it.  The range with the
highest bound is split at the document to which a term adds most; this document
is scored, and both sides go back with their own bounds.  Short ranges are
scored whole.  The search ends when no range can hold a better document than
those found, so nothing is missed.
"""

from __future__ import annotations

import heapq
import math
import sys
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docdigest.llm.common import stage

cloudpickle.register_pickle_by_value(sys.modules[__name__])

TOP = 50
#: Characters of query texts that are searched for at a time.  Their terms are sent to all tasks.
BLOCK_CHARS = 8_000_000
#: A shard is indexed when it has so many postings; it then takes about 100 MB.
SHARD_POSTINGS = 1_000_000
#: Ranges of documents with fewer postings than this for a query are scored whole.
SHORT_RANGE = 4096

# Every byte that is neither a letter, a digit nor part of a non-ASCII character becomes a blank; A-Z become a-z.
_TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def terms(text: bytes) -> list[bytes]:
    """The terms of a text in UTF-8: runs of letters, digits and non-ASCII characters, only A-Z in lower case."""
    return text.translate(_TERM_BYTES).split()


def term_weight(n_docs: int, doc_freq: int) -> int:
    """Weight of a term that ``doc_freq`` of ``n_docs`` documents hold."""
    return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freq + 1)))


def added_scores(weight: np.ndarray, tf: np.ndarray, length: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
    """What a term adds to the score of a document that holds it ``tf`` times among ``length`` terms."""
    norm = 50 + 50 * length * n_docs // max(1, n_terms)
    return weight * (1_000_000_000 * tf // (1000 * tf + 20 * norm))


class Shard:
    """Posting lists of some documents, with range-maximum tables."""

    def __init__(self, n_docs: int, term: np.ndarray, doc: np.ndarray, score: np.ndarray):
        self.n_docs = n_docs
        key = term.astype(np.int64) * n_docs + doc
        order = np.argsort(key, kind="stable")
        #: Term and document of each posting in one number, ascending.
        self.key, self.score = key[order], score[order]
        self.table = [np.arange(len(key), dtype=np.int32)]
        longest, width = int(np.bincount(term).max(initial=0)), 1
        while 2 * width <= longest:
            left, right = self.table[-1][:-width], self.table[-1][width:]
            self.table.append(np.where(self.score[left] >= self.score[right], left, right))
            width *= 2

    def largest(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place and score of the largest posting from ``low`` to before ``high``, for several ranges; empty ones score 0."""
        place, score = np.zeros(len(low), np.int64), np.zeros(len(low), np.int64)
        full = np.flatnonzero(high > low)
        if len(full):
            lows, highs = low[full], high[full]
            level = np.frexp((highs - lows).astype(np.float64))[1] - 1
            for step in np.unique(level):
                at, table = level == step, self.table[step]
                left, right = table[lows[at]], table[highs[at] - (1 << int(step))]
                place[full[at]] = np.where(self.score[left] >= self.score[right], left, right)
            score[full] = self.score[place[full]]
        return place, score

    def search(self, query: np.ndarray, k: int) -> list[tuple[int, int]]:
        """Score and document of the ``k`` best for the given terms; the first document wins a tie."""
        base = query.astype(np.int64) * self.n_docs
        low, high = np.searchsorted(self.key, base), np.searchsorted(self.key, base + self.n_docs)
        held = high > low
        base, low, high = base[held], low[held], high[held]
        best: list[tuple[int, int]] = []
        ranges: list[tuple] = []

        def keep(score: int, doc: int) -> None:
            if score > 0:
                (heapq.heappush if len(best) < k else heapq.heappushpop)(best, (score, -doc))

        def wait(low: np.ndarray, high: np.ndarray, first: int) -> None:
            place, score = self.largest(low, high)
            bound = int(score.sum())
            if bound > 0 and (len(best) < k or bound >= best[0][0]):
                heapq.heappush(ranges, (-bound, first, low, high, int(place[score.argmax()])))

        wait(low, high, 0)
        while ranges:
            bound, first, low, high, top = heapq.heappop(ranges)
            if len(best) == k and -bound < best[0][0]:
                break
            n = high - low
            if n.sum() <= SHORT_RANGE:
                at = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
                docs = self.key[at] - np.repeat(base, n)
                order = np.argsort(docs, kind="stable")
                docs, starts = np.unique(docs[order], return_index=True)
                scores = np.add.reduceat(self.score[at][order], starts)
                if len(best) == k:
                    good = scores >= best[0][0]
                    docs, scores = docs[good], scores[good]
                elif len(docs) > k:
                    good = scores >= np.partition(scores, -k)[-k]
                    docs, scores = docs[good], scores[good]
                for score, doc in zip(scores.tolist(), docs.tolist()):
                    keep(score, doc)
                continue
            doc = int(self.key[top] % self.n_docs)
            left = np.searchsorted(self.key, base + doc)
            right = np.searchsorted(self.key, base + doc + 1)
            keep(int(self.score[left[right > left]].sum()), doc)
            wait(low, left, first)
            wait(right, high, doc + 1)
        return [(score, -doc) for score, doc in sorted(best, reverse=True)]


def _matches_column(vocabulary: dict[bytes, int]):
    @F.arrow_udf("struct<n_terms: bigint, terms: array<int>, tfs: array<int>>")
    def matches(texts: pa.Array) -> pa.Array:
        lengths, ids, tfs, ends = [], [], [], [0]
        for text in texts.cast(pa.binary()).to_pylist():
            found = terms(text or b"")
            lengths.append(len(found))
            counts = Counter(found)
            held = counts.keys() & vocabulary.keys()
            ids += map(vocabulary.__getitem__, held)
            tfs += map(counts.__getitem__, held)
            ends.append(len(ids))
        ends = pa.array(ends, pa.int32())
        return pa.StructArray.from_arrays(
            [pa.array(lengths, pa.int64()), *(pa.ListArray.from_arrays(ends, pa.array(x, pa.int32())) for x in (ids, tfs))],
            names=["n_terms", "terms", "tfs"])

    return matches.asNondeterministic()


def _search_task(queries: list[tuple[int, np.ndarray]], weights: np.ndarray, n_docs: int, n_terms: int, k: int):
    def found(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(batches).sort_by("id").combine_chunks()
        held = rows["terms"].combine_chunks()
        n = np.diff(held.offsets.to_numpy())
        doc, term = np.repeat(np.arange(len(rows)), n), held.flatten().to_numpy()
        tf = rows["tfs"].combine_chunks().flatten().to_numpy().astype(np.int64)
        score = added_scores(weights[term], tf, np.repeat(rows["n_terms"].to_numpy(), n), n_docs, n_terms)
        shard, ids = Shard(len(rows), term, doc, score), rows["id"].to_numpy()
        out = [(query, ids[d], score) for query, ids_of_terms in queries for score, d in shard.search(ids_of_terms, k)]
        return pa.RecordBatch.from_arrays(
            [pa.array([row[i] for row in out], kind) for i, kind in enumerate((pa.int32(), pa.int64(), pa.int64()))],
            names=["query", "id", "score"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            waiting.append(batch)
            size += len(batch.column("terms").flatten())
            if size >= SHARD_POSTINGS:
                yield found(waiting)
                waiting, size = [], 0
        if size:
            yield found(waiting)

    return search


def _search_block(docs: DataFrame, queries: list[tuple[object, set[bytes]]], k: int) -> DataFrame:
    """The best documents for some queries: ``query`` (its place in the list), ``id`` and ``score``."""
    spark = docs.sparkSession
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*(held for _, held in queries))))}
    matches = stage(docs.select("id", _matches_column(vocabulary)("text").alias("m")).select("id", "m.*"), "term-matches")
    total = matches.agg(F.count_if(F.col("n_terms") > 0).alias("docs"), F.coalesce(F.sum("n_terms"), F.lit(0)).alias("terms")).first()
    # One row per query term at most.
    weights = np.zeros(len(vocabulary), np.int64)
    for row in matches.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        weights[row["term"]] = term_weight(total["docs"], row["count"])
    ids = [(i, np.array(sorted(map(vocabulary.__getitem__, held)), np.int64)) for i, (_, held) in enumerate(queries)]
    task = _search_task(ids, weights, total["docs"], total["terms"], k)
    return matches.filter("size(terms) > 0").mapInArrow(task, "query int, id bigint, score bigint")


def search(docs: DataFrame, queries: DataFrame, k: int = TOP, key: str = "doc_id", text: str = "text",
           query_key: str = "item_id", query_text: str = "text") -> DataFrame:
    """Rank all documents for each query and return the ``k`` best.

    A term of the query adds to a document's score, once, the more the fewer
    documents hold it, the more often this document does and the shorter it is
    (see :func:`term_weight` and :func:`added_scores`).  Documents that score 0
    are left out; equal scores rank by key.  Null and empty texts match nothing.
    Document keys are whole numbers; documents without one are not ranked, but count in the
    statistics, and repeated documents are ranked each.  Rows with the same
    query key are one query.

    Returns ``query_key``, ``rank`` from 1, ``key`` and ``score``.  Queries are
    searched in blocks of ``BLOCK_CHARS`` characters, each in one pass over the
    documents.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(key).cast("bigint").alias("id"), F.col(text).alias("text"))
    asked = queries.select(F.col(query_key).alias("query_key"), F.col(query_text).alias("text")).filter("text is not null")
    n_blocks = (asked.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS + 1
    kind = queries.schema[query_key].dataType.simpleString()
    found = None
    for block in range(n_blocks):
        held: dict[object, set[bytes]] = {}
        for row in asked.filter(F.pmod(F.xxhash64("query_key"), F.lit(n_blocks)) == block).toLocalIterator():
            held.setdefault(row["query_key"], set()).update(terms(row["text"].encode()))
        if not held:
            continue
        names = spark.createDataFrame([(i, name) for i, name in enumerate(held)], f"query int, query_key {kind}")
        best = _search_block(texts, list(held.items()), k).filter("id is not null")
        order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
        best = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).join(F.broadcast(names), "query")
        found = best if found is None else found.unionByName(best)
    if found is None:
        found = spark.createDataFrame([], f"query_key {kind}, rank int, id bigint, score bigint")
    return found.select(F.col("query_key").alias(query_key), "rank", F.col("id").alias(key), "score")


def search_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the table ``documents`` for each item of the table ``benchmark``."""
    return search(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
