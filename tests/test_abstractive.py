"""Batch inference plumbing with a stand-in generator (no real model is used)."""

from __future__ import annotations

from docdigest.operators.abstractive import summarize_abstractive


def make_stand_in():
    # Made up for the test: echoes the first words of the prompt.
    def generate(prompt: str, limit: int) -> str:
        return " ".join(prompt.split(" ")[:4]) + f" limit {limit} " + "x" * 1000

    return generate


def test_prompts_limits_and_nulls(spark):
    docs = spark.createDataFrame([(1, "  First   line.\nSecond."), (2, None), (3, "")], "doc_id long, text string")
    rows = {r["doc_id"]: r["summary"] for r in summarize_abstractive(docs, "doc_id", make_stand_in).collect()}
    assert rows[1].startswith("summarize: First line. Second.") and rows[1].endswith(" limit 600 " + "x" * 1000)
    assert rows[2] is None
    assert rows[3].startswith("summarize:")
