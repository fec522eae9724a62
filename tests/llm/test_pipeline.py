"""The whole preparation of a small table of documents, stage by stage."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline
from docdigest.llm import byte_bpe
from docdigest.llm.common import tokenizer_file
from tests.llm.test_corpus_operators import ODD_TEXTS, documents, prose


def test_each_stage_takes_effect_and_clean_documents_stay(spark, workdir):
    rng = random.Random(12)
    clean = [". ".join(" ".join(prose(rng, 12)).capitalize() for _ in range(8)) + "." for _ in range(12)]
    near = clean[0].replace(clean[0].split()[40], "changed")
    texts = [*clean, clean[1], near, " | ".join(prose(rng, 60)), *ODD_TEXTS]
    docs = documents(spark, texts, extra=True)
    kept = []
    for _, step in corpus_pipeline.STAGES[:3]:
        docs = step(spark, docs, workdir)
        kept.append(sorted(r["doc_id"] for r in docs.select("doc_id").collect()))
        assert docs.columns == documents(spark, texts, extra=True).columns
    assert kept[0] == list(range(14))
    assert len(kept[1]) == 13 and len({1, 12} & set(kept[1])) == 1
    assert len(kept[2]) == 12 and len({0, 13} & set(kept[2])) == 1 and set(range(2, 12)) <= set(kept[2])

    documents(spark, texts).write.parquet(f"{workdir}/documents.parquet")
    rows = corpus_pipeline.run(spark, workdir).withColumn(
        "decoded", byte_bpe.decode_column(tokenizer_file("byte_bpe_50k.tiktoken"))("token_ids")).collect()
    assert rows and {r["doc_id"] for r in rows} <= set(range(14))
    assert all(bytes(r["decoded"]).decode() == texts[r["doc_id"]] for r in rows)


def test_empty_table(spark, workdir):
    documents(spark, ["x"]).filter(F.lit(False)).write.parquet(f"{workdir}/documents.parquet")
    assert corpus_pipeline.run(spark, workdir).count() == 0
