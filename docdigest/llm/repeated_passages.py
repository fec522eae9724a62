"""Passages that repeat across documents, whole or nearly so.

Paragraphs are lines of any length.  Equal ones are folded into one.  MinHash
bands bring similar ones together, the exact Jaccard similarity of whole
paragraphs is tested, and linked paragraphs form clusters.

A passage may also stand in the middle of other text.  For these, documents are
cut into overlapping pieces of 30 words that are compared for equality.  Pieces
start where the hash of three words is the smallest nearby, so a passage is cut
alike wherever it stands, and any of 51 words or more holds at least one whole.

One document keeps the passages of a cluster; elsewhere they can go.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docdigest.llm import set_join
from docdigest.llm.common import arrow_column, join_groups, stage
from docdigest.llm.components import components
from docdigest.llm.shingles import mixed, windows, word_hashes
from docdigest.operators.util import bounded_broadcast

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PIECE_WORDS = 30
#: A piece starts at least once in so many words; this and its length make up the 51 words found for certain.
START_GAP = 19
SHINGLE_WORDS = 5
SIMILARITY = 80
#: Shorter repeats, such as "Read more" or a greeting, are ordinary text and no passages.
MIN_WORDS = 20

#: Five bands of two rows: similar paragraphs (0.8) meet with probability 0.994, those at 0.9 with 0.9997.
BANDS, ROWS = 5, 2

UNITS = "array<struct<start: int, n_words: int, whole: bigint, bands: array<bigint>>>"


def piece_starts(words: np.ndarray) -> np.ndarray:
    """Where pieces start: at the smallest of ``START_GAP`` neighbouring three-word hashes."""
    if len(words) < PIECE_WORDS:
        return np.zeros(0, np.int64)
    grams = windows(words, 3)
    near = np.lib.stride_tricks.sliding_window_view(grams, min(START_GAP, len(grams)))
    starts = np.unique(near.argmin(axis=1) + np.arange(len(near)))
    return starts[starts <= len(words) - PIECE_WORDS]


def paragraph_sizes(text: str) -> np.ndarray:
    """The number of words of each line that has any."""
    sizes = np.array([len(line.split()) for line in text.encode("utf-8", "replace").splitlines()], dtype=np.int64)
    return sizes[sizes > 0]


def paragraph_hashes(words: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One hash of all words and their order for each paragraph."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    place = (np.arange(len(words)) - np.repeat(starts, sizes)).astype(np.uint64)
    return mixed(np.add.reduceat(mixed(words + place * np.uint64(0x9E3779B97F4A7C15)), starts) + sizes.astype(np.uint64))


def band_hashes(words: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One row of MinHash bands per paragraph; each has ``SHINGLE_WORDS`` words or more."""
    out = np.empty((len(starts), BANDS), dtype=np.uint64)
    if not len(starts):
        return out
    edges = np.stack((starts, starts + sizes - SHINGLE_WORDS + 1), axis=1).ravel()
    padded = np.append(windows(words, SHINGLE_WORDS), np.uint64(0))
    for band in range(BANDS):
        key = np.full(len(starts), band, dtype=np.uint64)
        for row in range(ROWS):
            seed = np.uint64((band * ROWS + row + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
            key = mixed(key + np.minimum.reduceat(mixed(padded ^ seed), edges)[::2])
        out[:, band] = key
    return out


@arrow_column(UNITS)
def unit_column(texts: pa.Array) -> pa.Array:
    """The paragraphs and pieces of each text.  Pieces, and paragraphs too short to be merely similar, have no bands."""
    starts, sizes, wholes, bands, n_bands, n_units = [], [], [], [], [], [0]
    for t in texts:
        text = t.as_py() or ""
        words = word_hashes(text)
        size = paragraph_sizes(text)
        start = np.cumsum(size) - size
        long = size >= SHINGLE_WORDS
        pieces = piece_starts(words)
        starts += [start, pieces]
        sizes += [size, np.full(len(pieces), PIECE_WORDS)]
        wholes += [paragraph_hashes(words, start, size), windows(words, PIECE_WORDS)[pieces]]
        bands.append(band_hashes(words, start[long], size[long]).ravel())
        n_bands += [long * BANDS, np.zeros(len(pieces), np.int64)]
        n_units.append(len(start) + len(pieces))

    def joined(parts: list[np.ndarray], kind: type) -> np.ndarray:
        return np.concatenate(parts).astype(kind) if parts else np.zeros(0, kind)

    ends = pa.array(np.append(0, np.cumsum(joined(n_bands, np.int64))).astype(np.int32))
    rows = pa.StructArray.from_arrays(
        [pa.array(joined(starts, np.int32)), pa.array(joined(sizes, np.int32)), pa.array(joined(wholes, np.uint64).view(np.int64)),
         pa.ListArray.from_arrays(ends, pa.array(joined(bands, np.uint64).view(np.int64)))],
        names=["start", "n_words", "whole", "bands"])
    return pa.ListArray.from_arrays(pa.array(np.cumsum(n_units, dtype=np.int32)), rows)


@arrow_column("array<struct<n_shingles: bigint, shingles: binary, bits: binary>>")
def shingles_at_column(texts: pa.Array, places: pa.Array) -> pa.Array:
    """The shingle sets of the paragraphs at the given places, with their parity sketches."""
    out = []
    for text, at in zip(texts, places):
        shingles = windows(word_hashes(text.as_py() or ""), SHINGLE_WORDS)
        sets = [np.unique(shingles[p["start"]:p["start"] + p["n_words"] - SHINGLE_WORDS + 1]) for p in at.as_py()]
        out.append([{"n_shingles": len(s), "shingles": s.tobytes(), "bits": set_join.sketch_bits(s, SIMILARITY).tobytes()}
                    for s in sets])
    return pa.array(out, pa.list_(pa.struct([("n_shingles", pa.int64()), ("shingles", pa.binary()), ("bits", pa.binary())])))


def _similar_paragraphs(texts: DataFrame, distinct: DataFrame) -> DataFrame:
    """The ``component`` of every paragraph (``id`` is its hash) that is linked to a different one.

    Members of a band are first compared with a few of them.  Those that are
    still apart are then compared with all others, in blocks.
    """
    bands = distinct.select(F.col("whole").alias("id"), F.explode("bands").alias("part"))
    members = set_join.shared_parts(bands)
    wanted = members.select(F.col("id").alias("whole")).distinct()
    places = stage(distinct.join(wanted, "whole", "left_semi").groupBy(F.col("id").alias("place_id")).agg(
        F.collect_list(F.struct("start", "n_words", "whole")).alias("places")), "places")  # as many as a document has lines
    sets = stage(texts.join(bounded_broadcast(places, None), F.col("id") == F.col("place_id"))
                 .withColumn("sets", shingles_at_column("text", "places"))
                 .select(F.explode(F.arrays_zip("places", "sets")).alias("s"))
                 .select(F.col("s.places.whole").alias("id"), "s.sets.*"), "paragraph-sets")
    left, right = (sets.select(F.col("id").alias(i), F.col("shingles").alias(side)) for i, side in (("a", "left"), ("b", "right")))
    links = found = None
    for turn in range(set_join.PIVOT_ROUNDS + 1):
        apart = set_join._labelled(members, found)
        if turn < set_join.PIVOT_ROUNDS:
            new = set_join._pairs_with_pivots(apart, turn).distinct().join(left, "a").join(right, "b").filter(
                set_join._similar_column(SIMILARITY)("left", "right")).select("a", "b")
        else:
            new = set_join.links_in_blocks(apart, sets, SIMILARITY)
        new = stage(new, "links")
        links = new if links is None else links.unionByName(new)
        found = stage(components(links), "components")
    return found


def repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """The passages of every document that other documents have too.

    Found are paragraphs that are equal or similar to others, and equal runs of
    51 words or more (some of 30 or more) anywhere.  Those that touch are joined;
    then any with fewer than ``min_words`` words are left alone.  Keys are
    whole numbers; rows with a null key, and null or empty texts, have no
    passages, and an empty table has none.  Rows that repeat a key count as one
    document, and repeats within one document don't count.
    Returns one row per passage: ``key``, ``first_word`` (from 0) and
    ``n_words``, ``cluster_id``, ``n_copies`` (members of that cluster in all
    documents), and ``kept``: whether this document is the one that keeps it, which is
    the one with the smallest key.  A part at the edge of a passage may
    have another first document, so it may be kept twice, but never lost.
    """
    texts = docs.select(F.col(key).cast("bigint").alias("id"), F.col(text).alias("text")).filter("id is not null")
    units = stage(texts.select("id", F.explode(unit_column("text")).alias("p")).select("id", "p.*"), "units")
    distinct = stage(units.groupBy("whole").agg(
        F.min(F.struct("id", "start", "n_words", "bands")).alias("first"), F.max("id").alias("last_id"),
        F.count(F.lit(1)).alias("n")).select("whole", "first.*", "last_id", "n"), "distinct-units")
    found = _similar_paragraphs(texts, distinct)
    clusters = distinct.drop("bands").join(found.withColumnRenamed("id", "whole"), "whole", "left").filter(
        "component is not null or id < last_id").withColumn("cluster_id", F.coalesce("component", "whole"))
    sizes = (clusters.groupBy("cluster_id")
             .agg(F.min("id").alias("keeper"), F.max("last_id").alias("last_id"), F.sum("n").alias("n_copies"))
             .filter("keeper < last_id").drop("last_id"))
    repeated = stage(clusters.select("whole", "n", "cluster_id").join(sizes, "cluster_id"), "clusters")
    hits = join_groups(units.select("id", "start", "n_words", "whole"), repeated, "whole", "n", units.count()).withColumn(
        "kept", F.col("id") == F.col("keeper")).withColumn("end", F.col("start") + F.col("n_words"))
    # Parts that overlap or touch are one passage.
    in_text = Window.partitionBy("id", "kept").orderBy("start", "end", "whole")
    gap = F.col("start") > F.coalesce(F.max("end").over(in_text.rowsBetween(Window.unboundedPreceding, -1)), F.lit(-1))
    return (hits.withColumn("gap", gap.cast("int")).withColumn("passage", F.sum("gap").over(in_text))
            .groupBy("id", "kept", "passage").agg(
                F.min("start").alias("first_word"), (F.max("end") - F.min("start")).alias("n_words"),
                F.min("cluster_id").alias("cluster_id"), F.max("n_copies").alias("n_copies"))
            .filter(F.col("n_words") >= min_words)
            .select(F.col("id").alias(key), "first_word", "n_words", "cluster_id", "n_copies", "kept"))


def find_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the passages that documents of the table ``documents`` share."""
    return repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
