"""Preparing a table of documents for training, in five stages.

Each stage takes all that the stage before it kept.  All but the last return
the columns of ``documents``; the last returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docdigest.llm import byte_bpe, exact_dedup, quality_rules, set_join, source_mix
from docdigest.llm.common import shared_path, stage, tokenizer_file


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that fail the quality rules, and documents that the rules reject."""
    return quality_rules.clean_documents(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    path = shared_path(spark, "digest-index")
    return exact_dedup.deduplicate(docs, exact_dedup.DigestIndex(spark, "digest_index_" + path.rpartition("-")[2], path))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return set_join.drop_similar(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until the sources have their target shares."""
    return source_mix.mix(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts as token ids."""
    return byte_bpe.encode_texts(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("exact dedup", drop_exact_copies),
    ("n-gram jaccard join", drop_near_copies),
    ("source mix", mix_sources),
    ("byte-level bpe", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, step in STAGES[:-1]:
        docs = stage(step(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
