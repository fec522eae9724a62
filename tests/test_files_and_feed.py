"""Folder readers, the summary table and the streaming feed jobs."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from docdigest.sources.files import read_article_files, read_corpus_files, read_document_folder
from docdigest.streaming.feed import ingest_feed
from docdigest.streaming.upsert import SummaryTable, merge_backlog, merge_deliveries


def write(path, data: bytes):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)


def test_read_corpus_files(spark, workdir):
    write(f"{workdir}/a.txt", b"one\r\ntwo\n\r\n")
    write(f"{workdir}/B.TXT", b"three\n")
    write(f"{workdir}/n.md", b"skip\n")
    write(f"{workdir}/sub/s.txt", b"skip too\n")
    rows = sorted((r["file_path"], r["line"]) for r in read_corpus_files(spark, workdir).collect())
    assert rows == [("B.TXT", "three"), ("a.txt", ""), ("a.txt", "one"), ("a.txt", "two")]


def test_read_article_files(spark, workdir):
    write(f"{workdir}/wire/a1.txt", b"Line one.\r\nLine two.\n")
    write(f"{workdir}/wire/a2.txt", b"")
    write(f"{workdir}/wire/a3.TXT", b"skip")
    write(f"{workdir}/wire/deep/a4.txt", b"skip")
    write(f"{workdir}/desk/b1.txt", b"x\ry\n\n")
    rows = sorted((r["file_name"], r["text"]) for r in read_article_files(spark, workdir).collect())
    assert rows == [("desk/b1.txt", "x y "), ("wire/a1.txt", "Line one. Line two."), ("wire/a2.txt", "")]


def summaries(spark, rows):
    return spark.createDataFrame(rows, "article_id long, revision int, n_sentences long, n_kept long, summary string")


def test_summary_table_merge_rules(spark, workdir):
    table = SummaryTable(f"{workdir}/t")
    table.merge(spark, summaries(spark, [(1, 2, 3, 1, "b"), (2, 1, 1, 0, "")]), "day-1")
    table.merge(spark, summaries(spark, [(1, 1, 5, 2, "late"), (3, 1, 2, 1, "c")]), "day-2")
    table.merge(spark, summaries(spark, [(2, 4, 4, 1, "d")]), "other-stream-0")
    # An equal revision changes nothing, whatever it says.
    table.merge(spark, summaries(spark, [(1, 2, 9, 9, "zz"), (2, 4, 9, 9, "a")]), "day-3")
    again = {r["article_id"]: tuple(r) for r in table.read(spark).collect()}
    table.merge(spark, summaries(spark, [(1, 1, 5, 2, "late"), (3, 1, 2, 1, "c")]), "day-2")
    rows = {r["article_id"]: tuple(r) for r in table.read(spark).collect()}
    assert rows == again == {1: (1, 2, 3, 1, "b"), 2: (2, 4, 4, 1, "d"), 3: (3, 1, 2, 1, "c")}
    assert table.batches(spark) == ["day-1", "day-2", "other-stream-0", "day-3"]
    assert {r["article_id"]: tuple(r) for r in table.compact(spark, f"{workdir}/u").read(spark).collect()} == rows


def test_flat_folder_names_and_invalid_bytes(spark, workdir):
    write(f"{workdir}/a b+c.txt", b"caf\xe9\nau lait\n")
    write(f"{workdir}/empty.txt", b"")
    write(f"{workdir}/news/n.txt", b"x\ny")
    assert {tuple(r) for r in read_article_files(spark, workdir).collect()} == {
        ("a b+c.txt", "caf\ufffd au lait"), ("empty.txt", ""), ("news/n.txt", "x y")}
    assert {(r["file_path"], r["line"]) for r in read_corpus_files(spark, workdir).collect()} == {
        ("a b+c.txt", "caf\ufffd"), ("a b+c.txt", "au lait")}


ODD_NAMES = ["_under.txt", ".dot.txt", "a b.txt", "p%20q.txt", "plus+#?.txt", "ünï.txt", "x{1}[2].txt"]


def test_any_file_name_is_read(spark, workdir):
    for name in ODD_NAMES:
        write(f"{workdir}/{name}", f"{name}\r\nsecond\n".encode() + b"\xff\r")
    write(f"{workdir}/_empty.txt", b"")
    write(f"{workdir}/no.TXT", b"x")
    write(f"{workdir}/sub/_in.txt", b"x")
    flat = {(n, f"{n} second \ufffd") for n in ODD_NAMES} | {("_empty.txt", "")}
    assert {tuple(r) for r in read_document_folder(spark, workdir).collect()} == flat
    assert {tuple(r) for r in read_article_files(spark, workdir).collect()} == flat | {("sub/_in.txt", "x")}
    lines = [(r["file_path"], r["line"]) for r in read_corpus_files(spark, workdir).collect()]
    assert sorted(lines) == sorted([(n, line) for n in ODD_NAMES for line in (n, "second", "\ufffd")] + [("no.TXT", "x")])
    os.makedirs(f"{workdir}/none")
    assert read_document_folder(spark, f"{workdir}/none").count() == read_corpus_files(spark, f"{workdir}/none").count() == 0


def test_ingest_resumes_without_repeats(spark, workdir):
    schema = "article_id long, revision int, body string, received_at timestamp"
    rows = [(1, 1, "a", "2026-01-01 00:00:00"), (1, 1, "a", "2026-01-01 00:00:00"), (2, 1, "b", "2026-01-02 00:00:00"),
            (1, 2, "c", "2026-01-03 00:00:00"), (2, 1, "b", "2026-01-02 00:00:00")]
    df = spark.createDataFrame(rows, "article_id long, revision int, body string, received_at string").withColumn(
        "received_at", F.to_timestamp("received_at"))
    source, table, ckpt = f"{workdir}/src", f"{workdir}/out", f"{workdir}/ckpt"
    for i, chunk in enumerate([rows[:2], rows[2:4], rows[4:]]):
        part = df.where(F.col("article_id").isNotNull()).limit(0).unionByName(
            spark.createDataFrame(chunk, "article_id long, revision int, body string, received_at string")
            .withColumn("received_at", F.to_timestamp("received_at")))
        part.coalesce(1).write.parquet(f"{source}/batch-{i}")
        ingest_feed(spark, f"{source}/*", schema, table, ckpt).awaitTermination()
    got = sorted((r["article_id"], r["revision"]) for r in spark.read.parquet(table).collect())
    assert got == [(1, 1), (1, 2), (2, 1)]


def test_results_written_as_tables(spark, workdir):
    from docdigest.operators.scoring import DocumentScorer
    from docdigest.sources.results import write_results
    from tests import example as X

    scorer = DocumentScorer(X.documents(spark, [X.DOCUMENT, None]), ["doc_id"], X.model(spark))
    paths = write_results(scorer, workdir)
    assert spark.read.parquet(paths["summaries"]).count() == 2
    assert [r["lemma"] for r in spark.read.parquet(paths["keywords"]).collect()] == ["dog"]
    assert spark.read.parquet(paths["ranked_sentences"]).count() == 3


def test_backlog_equals_daily_merges(spark, workdir):
    from tests import example as X

    rows = [(1, 2, X.DOCUMENT, "2026-01-03"), (1, 1, "Dog.", "2026-01-01"), (2, 1, "Cats chase.", "2026-01-01"),
            (1, 1, "Dog.", "2026-01-04"), (2, 3, None, "2026-01-04"), (2, 2, "Mice. Cats.", "2026-01-04")]
    articles = spark.createDataFrame(rows, "article_id long, revision int, body string, day string")
    daily, backlog = SummaryTable(f"{workdir}/daily"), SummaryTable(f"{workdir}/backlog")
    for day in sorted({r[3] for r in rows}):
        merge_deliveries(spark, articles.where(F.col("day") == day), X.model(spark), daily, day)
    merge_backlog(spark, articles, X.model(spark), backlog, F.col("day"))
    assert backlog.batches(spark) == daily.batches(spark) == ["2026-01-01", "2026-01-03", "2026-01-04"]
    result = {tuple(r) for r in daily.read(spark).collect()}
    assert {tuple(r) for r in backlog.read(spark).collect()} == result and {r[:2] for r in result} == {(1, 2), (2, 3)}


def test_half_written_batch_is_ignored(spark, workdir):
    table = SummaryTable(f"{workdir}/t")
    table.merge(spark, summaries(spark, [(1, 1, 2, 1, "a")]), "1")
    # A batch folder left without its success marker, as after a crash mid-write.
    write(f"{workdir}/t/merge=000000002-2/part-00000.parquet", b"not parquet")
    assert [tuple(r) for r in table.read(spark).collect()] == [(1, 1, 2, 1, "a")]
    table.merge(spark, summaries(spark, [(1, 3, 4, 2, "c")]), "2")
    assert [tuple(r) for r in table.read(spark).collect()] == [(1, 3, 4, 2, "c")]
