"""Corpus operators on small tables against brute force, round trips and other libraries."""

from __future__ import annotations

import base64
import os
import random
import re
import zlib
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql import functions as F

from docdigest.llm import (
    byte_bpe, common, exact_dedup, license_scan, page_text, personal_data, quality_rules, repeated_passages, set_join, source_mix,
    token_store,
)
from docdigest.llm.common import shared_path, tokenizer_file
from docdigest.llm.components import components

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
# Columns that have the names the operators use inside.
EXTRA = ", kept boolean, row_no long, digest string"


def prose(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8))) for _ in range(n)]


def documents(spark, texts, extra=False):
    rows = [(i, t, "en", f"s{i % 3}" if i % 7 else None, len(t or "")) + ((None, 5, "x") if extra else ())
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS + (EXTRA if extra else ""))


ODD_TEXTS = [None, "", " \n\t", "one", "one", "o ne", "Two  words \n", "é 日本 \U0001f600 ok", "long " * 30000, "x" * 50000]


def test_exact_copies_against_an_index_that_grows(spark):
    path = shared_path(spark, "index")
    index = exact_dedup.DigestIndex(spark, "digests_" + path[-32:], path, buckets=4)
    rows = {r["doc_id"]: r for r in index.add(documents(spark, ODD_TEXTS)).collect()}
    assert len(rows) == len(ODD_TEXTS)
    assert [rows[i]["keep_id"] for i in range(7)] == [2, 2, 2, 5, 5, 5, 6] and rows[5]["group_size"] == 3
    assert [i for i in rows if rows[i]["kept"]] and sum(r["kept"] for r in rows.values()) == 6
    again = documents(spark, ["one", "new", "new"]).withColumn("doc_id", F.col("doc_id") + 100)
    assert {r["doc_id"]: (r["keep_id"], r["kept"]) for r in index.add(again).collect()} == {
        100: (5, False), 101: (101, True), 102: (101, False)}
    repeated = documents(spark, ["same", "same"], extra=True).withColumn("doc_id", F.lit(None).cast("long"))
    assert exact_dedup.deduplicate(repeated, index).columns == repeated.columns
    empty = documents(spark, ["x"]).limit(0)
    assert index.add(empty).count() == 0
    # A job that runs again before its result was saved gets the same rows.
    batch = documents(spark, ["one", "fresh", "fresh "]).withColumn("doc_id", F.col("doc_id") + 200)
    runs = [{r["doc_id"] for r in exact_dedup.deduplicate(batch, index, batch="monday").collect()} for _ in range(2)]
    assert runs == [{202}, {202}] and exact_dedup.deduplicate(batch, index, batch="tuesday").count() == 0


def test_later_batches_are_decided_by_the_index(spark):
    path = shared_path(spark, "index")
    texts = ["a b", "ab", "a  b", "a  b", None, "", "c" * 50, " ", "d"]
    index = exact_dedup.DigestIndex(spark, "digests_" + path[-32:], path, buckets=4)
    got = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in exact_dedup.deduplicate_table(
        documents(spark, texts), index, batches=3).collect()}
    assert got == {0: (2, 4, False), 1: (2, 4, False), 2: (2, 4, True), 3: (2, 4, False), 4: (7, 3, False), 5: (7, 3, False),
                   6: (6, 1, True), 7: (7, 3, True), 8: (8, 1, True)}
    assert spark.table(index.table).select("batch").distinct().count() > 1


def test_small_sources_come_near_their_targets(spark, data_root):
    plan = source_mix.plan_mix(spark.read.parquet(f"{data_root}/sf0.001/documents.parquet"), row=None)
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "source")
    per_source = plan.join(docs, "doc_id").groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"))
    assert [r for r in per_source.collect() if abs(r["taken"] - r["target"]) > 0.01 * r["target"]] == []


def linked(texts, words, percent):
    """Smallest id reachable by links, by comparing all pairs."""
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or ""))
        w = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in w]
        sets.append({tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return [(len(s), g) for s, g in zip(sets, group)]


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80)])
def test_similar_groups_lose_no_link(spark, words, percent):
    rng = random.Random(words)
    texts = list(ODD_TEXTS)
    for size in (4, 9, 10, 11, 12, 20, 60, 300):
        base = prose(rng, size)
        for edits in (0, 0, 1, 1, 2, 3, 5, 8):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = prose(rng, 1)[0]
            texts.append(" ".join(copy[: len(copy) - rng.randint(0, 1)]))
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"])
           for r in set_join.similar_groups(documents(spark, texts), words=words, percent=percent).collect()}
    assert [got[i] for i in range(len(texts))] == linked(texts, words, percent)


def test_similar_groups_store_little_beside_the_texts(spark, monkeypatch):
    """No stored table of the join comes near the size of the texts themselves."""
    sizes = []

    def stage(df, name):
        stored = common.stage(df, name)
        sizes.append(sum(os.path.getsize(urlparse(f).path) for f in stored.inputFiles()))
        return stored

    monkeypatch.setattr(set_join, "stage", stage)
    rng = random.Random(9)
    texts = [" ".join(prose(rng, 3000)) for _ in range(40)]
    assert set_join.similar_groups(documents(spark, texts).coalesce(2)).count() == 40
    assert sizes and max(sizes) < sum(map(len, texts)) / 8


def test_pairs_of_near_copies_do_not_grow_with_the_square_of_their_group(spark, monkeypatch):
    """Half of the copies are just too different from all others, so that only their whole sets tell."""
    pairs = []

    def stage(df, name):
        stored = common.stage(df, name)
        if {"a", "b"} <= set(stored.columns):
            pairs.append(stored.count())
        return stored

    monkeypatch.setattr(set_join, "stage", stage)
    rng = random.Random(3)
    base = prose(rng, 400)
    texts = []
    for i in range(120):
        copy = list(base)
        for place in rng.sample(range(5, 395, 5), 4 + i % 2):
            copy[place] = f"changed{i}x{place}"
        texts.append(" ".join(copy))
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in set_join.similar_groups(documents(spark, texts)).collect()}
    assert [got[i] for i in range(len(texts))] == linked(texts, 5, 80)
    assert max(pairs) <= 2 * len(texts)


def test_sketches_never_miss_a_similar_pair():
    rng = np.random.default_rng(5)
    for percent in (80, 90):
        for size in (9, 10, 15, 40, 200, 1000):
            for _ in range(40):
                a = rng.integers(0, 1 << 63, size, dtype=np.uint64)
                differ = set_join.most_different(size, percent) // 2
                b = np.unique(np.concatenate((a[differ:], rng.integers(0, 1 << 63, differ, dtype=np.uint64))))
                a = np.unique(a)
                if 100 * len(np.intersect1d(a, b)) >= percent * len(np.union1d(a, b)):
                    assert np.intersect1d(set_join.sketch_parts(a, percent), set_join.sketch_parts(b, percent)).size


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(10, 60)] + [(100, i) for i in range(101, 130)] + [(7, 7), (130, 129), (10, 11)]
    found = {r["id"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 10 for i in range(10, 61)} | {i: 100 for i in range(100, 131)}


def test_mix_reaches_its_targets_again_and_again(spark):
    rng = random.Random(2)
    texts = [" ".join(prose(rng, rng.randint(1, 60))) for _ in range(600)] + [None, "", "\n"]
    docs = documents(spark, texts, extra=True)
    rows = {r["doc_id"]: r for r in source_mix.plan_mix(docs).collect()}
    assert rows == {r["doc_id"]: r for r in source_mix.plan_mix(docs).collect()}
    assert len(rows) == len(texts) and all(0 <= r["taken"] <= 2 * r["size"] for r in rows.values())
    totals = {}
    for r in rows.values():
        totals.setdefault(r["target"], []).append(r["taken"])
    assert sum(totals) == pytest.approx(1.5 * sum(r["size"] for r in rows.values()))
    assert all(abs(sum(taken) - target) < 30 for target, taken in totals.items())
    mixed = source_mix.mix(docs)
    assert mixed.columns == docs.columns
    assert {r["doc_id"]: r["count"] for r in mixed.groupBy("doc_id").count().collect()} == {
        i: r["copies"] for i, r in rows.items() if r["copies"]}
    assert source_mix.plan_mix(docs.limit(0)).count() == 0


def test_bpe_equals_the_reference_tokenizer(spark):
    import tiktoken

    path = tokenizer_file("byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    other = tiktoken.Encoding("own", pat_str=byte_bpe.PIECES, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(1)
    parts = ["a", " ", "  ", "\n", " \n", "\t", "é", "日本", "'s", "12", "!!", "\0", "\x1c", "　", "the", "ing", "zzzz"]
    texts = ODD_TEXTS + ["".join(rng.choices(parts, k=rng.randint(1, 15))) for _ in range(2000)]
    ids = byte_bpe.encode_texts(documents(spark, texts), path)
    rows = ids.withColumn("decoded", byte_bpe.decode_column(path)("token_ids")).collect()
    for r in rows:
        text = texts[r["doc_id"]] or ""
        assert r["token_ids"] == other.encode_ordinary(text) and bytes(r["decoded"]).decode() == text


def test_token_store_round_trip(spark):
    from tokenizers import Tokenizer

    path = tokenizer_file("byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    folder = shared_path(spark, "store")
    docs = documents(spark, [*ODD_TEXTS, "twice a", "twice b"]).withColumn(
        "doc_id", F.when(F.col("doc_id") >= 10, 10).otherwise(F.col("doc_id")))
    entries = token_store.write_store(docs, folder, path)
    assert entries.count() == 12 and entries.filter("key = 10").agg(F.max("copy")).first()[0] == 1
    found = {r["doc_id"]: r["token_ids"] for r in token_store.look_up(
        spark.range(-3, 10).withColumnRenamed("id", "doc_id"), entries, folder).collect()}
    for i in range(-3, 10):
        want = None if i < 0 else plain.encode(ODD_TEXTS[i] or "", add_special_tokens=False).ids + [0]
        assert found[i] == want


def test_perfect_hash_is_minimal():
    keys = np.unique(np.random.default_rng(3).integers(0, 1 << 63, 20000, dtype=np.uint64))
    index = token_store.PerfectHash.build(keys)
    assert sorted(index.slots(keys)) == list(range(len(keys)))


def test_quality_rules(spark):
    rng = random.Random(4)
    good = ". ".join(" ".join(prose(rng, 12)).capitalize() for _ in range(8)) + "."
    menu = " | ".join(prose(rng, 60))
    texts = [*ODD_TEXTS, good, menu, good + "\nAll rights reserved.", good + "\n" + good, "\n".join([good, "short one.", "short one."])]
    rows = {r["doc_id"]: r for r in quality_rules.quality_report(documents(spark, texts)).collect()}
    assert [rows[i]["kept"] for i in range(10, 15)] == [True, False, True, False, True]
    assert rows[12]["text"] == good and rows[14]["n_dup_lines"] == 1 and rows[13]["n_repeat_words"] == 192
    for i, t in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        assert (rows[i]["n_words"], rows[i]["word_chars"]) == (len(words), sum(map(len, words)))
    docs = documents(spark, texts, extra=True)
    cleaned = quality_rules.clean_documents(docs)
    assert cleaned.columns == docs.columns and {r["doc_id"] for r in cleaned.collect()} == {10, 12, 14}


def test_personal_data_spans(spark):
    # Made up for the test: no real person, card or password.
    texts = [*ODD_TEXTS, "mail a.b@x.example.org, a@@b.c and call +1 (555) 010-2030.", "1.2.3.4.5.6.7.8 and 300.1.1.1",
             "card 4111 1111 1111 1111 or 4111111111111112", "1" * 50000, 'password=0123abcd4567ef89 token = "89ab01cd23ef45670"']
    rows = {r["doc_id"]: r for r in personal_data.find_personal_data(documents(spark, texts))
            .select("doc_id", personal_data.written(F.col("base")).alias("base"), "found").collect()}
    assert [rows[i]["base"] for i in range(10, 15)] == [
        "email:5:22,phone:40:57", "ip:0:7,ip:8:15", "card:5:24", "", ""]
    assert all(not rows[i]["base"] for i in range(10)) and len(rows[10]["found"]) >= 2


def test_names_after_other_capitalised_words(spark):
    # Made up for the test: no real persons.
    texts = [f"{first} John Smith{rest}" for first in ("By", "Yesterday", "Dr", "Contact Dr") for rest in (" came.", "", ", Paris")]
    texts += [f"the {a} {b} was closed" for a in ("Old", "New", "Grand") for b in ("Bridge", "Market", "Station", "Harbour")] * 5
    rows = {r["doc_id"]: r["spans"] for r in personal_data.find_personal_data(documents(spark, texts))
            .select("doc_id", personal_data.written(F.col("found")).alias("spans")).collect()}
    for i, text in enumerate(texts):
        at = text.find("John Smith")
        assert rows[i] == (f"name:{at}:{at + 10}" if at >= 0 else "")


def test_main_text(spark):
    # Made-up pages of one host without an article element: only the wrapper tells content from template.
    pages = [f"<body><div class=top>The Daily &amp; Site</div><div><h2>Head {i}</h2><p>Body\n of <b>page</b> {i}</div>"
             f"<div class='cookie-notice'>note {i}</div><div>Write to the desk</div></body>" for i in range(5)]
    article = "<nav>menu</nav><article><h1>A</h1><p>b &lt; c<br><p>d</p><div class=comments>hi</div></article><footer>f</footer>"
    rows = [(i, f"http://h.example/{i}", p) for i, p in enumerate(pages)] + [(5, None, article), (6, "x", None), (7, "", "")]
    docs = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in page_text.extract_text(docs).collect()}
    assert found == {i: f"Head {i}\nBody of page {i}" for i in range(5)} | {5: "A\nb < c\nd", 6: "", 7: ""}


def test_main_text_where_articles_hold_notices_and_teasers(spark):
    # Made-up pages: a notice inside main on every page, and a story outside the only article element.
    pages = [f"<main><p>Story {i} of the day</p><div>Call the desk</div></main>" for i in range(4)]
    pages += [f"<div><p>Long story {i}</p></div><aside><article class=card>Teaser {i}</article></aside>" for i in range(4)]
    rows = [(i, f"http://{'ab'[i // 4]}.example/{i}", p) for i, p in enumerate(pages)]
    found = page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in found} == {i: f"Story {i} of the day" for i in range(4)} | {
        i + 4: f"Long story {i}" for i in range(4)}


def test_main_text_keeps_paragraphs_whose_markup_only_looks_like_an_aside():
    # Made-up markup: words such as "hidden" or "related" in an attribute say nothing by themselves.
    kept = ['<p title="The hidden valley">', '<p class="related-work">', '<section class="social-history">', "<p data-x='class=ad'>",
            '<p aria-hidden="false">', '<div id="public-notice">', '<p class="post-header">']
    dropped = ["<p hidden>", '<p style="display: none">', '<div class="related-posts">', '<div class="box article-comments">',
               "<div class=ad>", '<div id="cookie-notice">', '<p class="x newsletter">']
    page = "<article>" + "".join(f"{tag}{i}</{tag[1:].split()[0].rstrip('>')}>" for i, tag in enumerate(kept + dropped)) + "</article>"
    assert page_text.main_text(page, [], set()) == "\n".join(map(str, range(len(kept))))


def test_main_text_of_long_pages(spark):
    # Made-up pages with more headings and paragraphs than most; a last block without a telling class is the same on all.
    parts = [[f"{word} {i} {n}" for n in range(150 + 10 * i) for word in ("Head", "Body")] for i in range(4)]
    pages = ["<body>" + "".join(f"<{'hp'[n % 2]}{'2' * (1 - n % 2)}>{x}</{'hp'[n % 2]}{'2' * (1 - n % 2)}>" for n, x in enumerate(p))
             + "<div>Write to the desk</div>" for p in parts]
    rows = [(i, f"http://h.example/{i}", p) for i, p in enumerate(pages)]
    found = page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in found} == {i: "\n".join(p) for i, p in enumerate(parts)}


def test_repeated_passages_inside_other_text(spark):
    rng = random.Random(6)
    passage = prose(rng, 51)
    texts = [None, "", *[" ".join(prose(rng, 80) + (passage if i % 2 else []) + prose(rng, 80)) for i in range(12)]]
    rows = repeated_passages.repeated_passages(documents(spark, texts)).collect()
    assert {r["doc_id"] for r in rows if not r["kept"]} == set(range(5, 14, 2))
    assert all(r["kept"] for r in rows if r["doc_id"] == 3) and {r["doc_id"] for r in rows} == set(range(3, 14, 2))
    assert all(80 <= r["first_word"] and r["first_word"] + r["n_words"] <= 131 for r in rows)


def test_repeated_passages_with_changed_words(spark):
    rng = random.Random(8)
    paragraph = prose(rng, 50)
    changed = [*paragraph[:25], "changed", *paragraph[26:]]
    texts = ["\n".join(" ".join(p) for p in (prose(rng, 40), middle, prose(rng, 40))) for middle in (paragraph, changed)]
    rows = repeated_passages.repeated_passages(documents(spark, texts)).collect()
    assert sorted((r["doc_id"], r["first_word"], r["n_words"], r["kept"]) for r in rows) == [(0, 40, 50, True), (1, 40, 50, False)]


def test_short_common_lines_are_no_passages(spark):
    rng = random.Random(10)
    lines = [" ".join(prose(rng, 12)) for _ in range(3)]
    texts = ["\n".join([" ".join(prose(rng, 40)), "Read more", " ".join(prose(rng, 40)), *lines[:n]]) for n in (1, 1, 3, 3)]
    rows = repeated_passages.repeated_passages(documents(spark, [*texts, *ODD_TEXTS], extra=True)).collect()
    # Lines that are short by themselves make a passage together.
    assert sorted((r["doc_id"], r["first_word"], r["n_words"]) for r in rows if r["doc_id"] in (2, 3))[-1] == (3, 82, 36)
    assert not {r["doc_id"] for r in rows} & {0, 1}
    assert repeated_passages.repeated_passages(documents(spark, texts).limit(0)).count() == 0


def test_families_that_share_a_band_lose_no_link(spark, monkeypatch):
    # Every paragraph gets the same bands, so only the comparison inside a band can tell the families apart.
    monkeypatch.setattr(repeated_passages, "band_hashes", lambda words, starts, sizes: np.ones((len(starts), 5), np.uint64))
    rng = random.Random(9)
    texts = []
    for _ in range(12):
        family = prose(rng, 60)
        texts += [" ".join([*family[:30], f"w{i}", *family[31:]]) for i in range(2)]
    rows = repeated_passages.repeated_passages(documents(spark, texts)).collect()
    whole = {r["doc_id"]: r for r in rows if r["n_words"] == 60}
    assert {i for i, r in whole.items() if not r["kept"]} == set(range(1, 24, 2)) and len(whole) == 24


def test_license_texts(spark):
    rng = random.Random(7)
    around = " ".join(prose(rng, 70))
    names = sorted(license_scan.LICENSE_TEXTS)
    texts = [None, "", around, *[f"{around} {license_scan.LICENSE_TEXTS[n].upper()} {around}" for n in names]]
    rows = license_scan.scan_licenses(documents(spark, texts)).collect()
    found = {(r["doc_id"], r["license"]) for r in rows}
    assert {(i + 3, n) for i, n in enumerate(names)} <= found and min(r["doc_id"] for r in rows) == 3
    assert all(r["containment"] >= 0.8 for r in rows)


def test_licence_versions_are_told_apart(spark):
    names = ["GPL-2.0-or-later", "GPL-3.0-or-later", "LGPL-2.1-or-later", "LGPL-3.0-or-later", "AGPL-3.0-or-later", "MPL-2.0", "Unlicense"]
    other = license_scan.LICENSE_TEXTS["GPL-3.0-or-later"].replace("version 3", "version 9")
    rows = license_scan.scan_licenses(documents(spark, [*map(license_scan.LICENSE_TEXTS.get, names), other])).collect()
    assert sorted((r["doc_id"], r["license"]) for r in rows) == list(enumerate(names))


def test_licence_in_a_block_comment(spark):
    words = license_scan.LICENSE_TEXTS["Apache-2.0"].split()
    lines = [" * " + " ".join(words[i:i + 10]) for i in range(0, len(words), 10)]
    rows = license_scan.scan_licenses(documents(spark, ["\n".join(["/*", *lines, " */"])])).collect()
    assert [(r["license"], r["first_word"], r["n_words"], r["containment"]) for r in rows] == [
        ("Apache-2.0", 2, len(words) + len(lines) - 1, 1.0)]


def test_digests_are_those_of_zlib(spark, data_root):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect()}
    want, start = [], 0
    for i in sorted(texts):
        ids = [*plain.encode(texts[i] or "", add_special_tokens=False).ids, 0]
        want.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    rows = token_store.store_documents(spark, f"{data_root}/sf0.001").orderBy("doc_id").collect()
    assert [(r["doc_id"], r["start"], r["n_tokens"], r["ids_crc32"]) for r in rows] == want


def certain_spans(text: str) -> str:
    """E-mail addresses, IP addresses, cards and phone numbers by one plain pattern each."""
    def luhn(digits: str) -> bool:
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m.split("."))),
        (r"[0-9]([ -]?[0-9])+", lambda m: 14 <= len(re.sub("[^0-9]", "", m)) <= 19 and luhn(re.sub("[^0-9]", "", m))),
        (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 10 <= len(re.sub("[^0-9]", "", m)) <= 15),
    ]
    found = [(m.start(), kind, m.end()) for kind, (pattern, valid) in enumerate(rules)
             for m in re.finditer(pattern, text) if valid(m[0])]
    return ",".join(f"{('email', 'ip', 'card', 'phone')[kind]}:{start}:{end}" for start, kind, end in sorted(found))


def test_certain_personal_data_equals_plain_patterns(spark, data_root):
    # Made up for the test: random strings of the characters that such data consist of.
    rng = random.Random(11)
    parts = ["1", "23", "255", "256", ".", ".", "-", " ", "+", "+1 555 010 2030", "@", "a", "b.c", "4111 1111 1111 1111", "(", ")", "é", "\U0001f600", "\n"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(1500)]
    texts += [r["text"] for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect()]
    rows = personal_data.find_personal_data(documents(spark, texts)).select("doc_id", personal_data.written(F.col("base")).alias("base"))
    assert {r["doc_id"]: r["base"] for r in rows.collect()} == {i: certain_spans(t or "") for i, t in enumerate(texts)}


def test_exact_copies_as_sql_states_them(spark, data_root):
    import duckdb

    want = duckdb.sql(exact_dedup.EXACT_DUPLICATES_SQL.replace(
        "FROM documents", f"FROM '{data_root}/sf0.01/documents.parquet'")).fetchall()
    got = exact_dedup.deduplicate_documents(spark, f"{data_root}/sf0.01").collect()
    assert sorted(map(tuple, got)) == sorted(want)
