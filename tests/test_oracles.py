"""Queries compared with their reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest

from docdigest.plans import articles, corpus, evaluation, shared

CASES = [
    ("latest_article_revisions", articles.latest_article_revisions, articles.LATEST_ARTICLE_REVISIONS_SQL),
    ("validate_article_rows", articles.validate_article_rows, articles.VALIDATE_ARTICLE_ROWS_SQL),
    ("shrink_whitespace", articles.shrink_whitespace, articles.SHRINK_WHITESPACE_SQL),
    ("strip_markup", articles.strip_markup, articles.STRIP_MARKUP_SQL),
    ("clean_lemma_dictionary", articles.clean_lemma_dictionary, articles.CLEAN_LEMMA_DICTIONARY_SQL),
    ("strip_page_markup", shared.strip_page_markup, shared.STRIP_PAGE_MARKUP_SQL),
    ("corpus_file_inventory", corpus.corpus_file_inventory, corpus.CORPUS_FILE_INVENTORY_SQL),
    ("valid_summary_picks", evaluation.valid_summary_picks, evaluation.VALID_SUMMARY_PICKS_SQL),
    ("consensus_sentences", evaluation.consensus_sentences, evaluation.CONSENSUS_SENTENCES_SQL),
]
TABLES = ["articles", "corpus_lines", "lemma_forms", "summary_picks", "pages"]


def normalize(value):
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None) if value.tzinfo is None else value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def duck(data_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name, job, sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, name, job, sql):
    data_dir = os.path.join(data_root, folder)
    df = job(spark, data_dir)
    cols, expected = duck(data_dir, sql)
    assert df.columns == cols
    got = sorted((tuple(normalize(v) for v in r) for r in df.collect()), key=repr)
    want = sorted((tuple(normalize(v) for v in r) for r in expected), key=repr)
    assert got == want
