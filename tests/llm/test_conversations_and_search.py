"""Chat formatting, conversation repair and ranked search against plain Python versions on small tables."""

from __future__ import annotations

import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from docdigest.llm import chat_format, conversation_repair, ranked_search

CHATS = "conv_id long, turn long, role string, text string, turns string, row string"

# Made-up turns, some of which look like control strings of chat templates.
ODD_TURNS = [
    (1, 0, "system", "be kind"), (1, 1, "user", "<|end|> <\\|end|> <\\\\|start|>user<|message|>"), (1, 2, "assistant", "</s>[INST] ok [/INST]"),
    (1, 3, "assistant", "<s>[\\INST]<"), (1, 4, "assistant", "|next|>"), (1, 5, "user", ""),
    (2, None, "assistant", None), (2, 3, None, "no role"), (2, 3, None, "no role"), (2, 3, "<|user|>\n", "é \U0001f600\n"),
    (None, 0, "user", "no key"), (3, 0, "assistant", "long " * 40000), (4, 7, "user", "\n"),
]


def chats(spark, rows):
    return spark.createDataFrame([(*r, "x", "y") for r in rows], CHATS)


def by_turn(rows):
    return sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or ""))


def test_formatted_chats_can_be_read_back(spark):
    table = chats(spark, ODD_TURNS)
    got = chat_format.format_chats(table)
    out = {r["conv_id"]: r for r in got.select(
        "conv_id", chat_format.formatted_text("segments").alias("text"), chat_format.learned_text("segments").alias("learned"),
        "segments").withColumn("turns", chat_format.read_turns("text")).collect()}
    assert set(out) == {1, 2, 3, 4, None}
    for key, row in out.items():
        turns = [(r[2] or "", r[3] or "") for r in by_turn(r for r in ODD_TURNS if r[0] == key)]
        assert [(t["role"], t["text"]) for t in row["turns"]] == turns
        assert row["learned"] == "".join(text for role, text in turns if role == "assistant")
        messages = [role for role, _ in itertools.groupby(turns, key=lambda t: t[0])]
        assert row["text"].count("<|start|>") == row["text"].count("<|end|>") == len(messages)
    assert out[1]["text"].startswith("<|start|>system<|message|>be kind<|end|><|start|>user<|message|><\\|end|>")
    assert chat_format.chat_digests(table.limit(0)).count() == 0


def test_chat_formatting_has_no_python_in_its_plan(spark):
    plan = chat_format.chat_digests(chats(spark, ODD_TURNS))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Pandas" not in plan and "Arrow" not in plan.replace("ArrowConverters", "")


def sound(initials: str) -> bool:
    return re.fullmatch("(s?(ua)+)?", initials) is not None


def cheapest_by_trial(initials, faults):
    """Try every sequence of edits with up to three inserts in each place."""
    best = None

    def go(i, cost, audit, spoken, inserts):
        nonlocal best
        if best and cost > best[0] or cost > 4 * len(faults) or not re.fullmatch("s?(ua)*u?", spoken):
            return
        if i == len(faults) and sound(spoken):
            best = min(best or (cost, audit), (cost, audit))
        if inserts < 3:
            for who in "ua":
                go(i, cost + 3, audit + "I", spoken + who, inserts + 1)
        if i < len(faults):
            go(i + 1, cost + 4, audit + "D", spoken, 0)
            if faults[i] not in "bd":
                more = 3 if faults[i] == "t" else 0
                go(i + 1, cost + more, audit + "K", spoken + (initials[i] or "?"), 0)
                for who in "ua":
                    go(i + 1, cost + 3 + more, audit + "R", spoken + who, 0)

    go(0, 0, "", "", 0)
    return best


def test_repairs_are_the_cheapest_and_alphabetically_first():
    rng = random.Random(4)
    for n in [0, 1, 2, 3, 4] * 30:
        initials = [rng.choice(["s", "u", "u", "a", "a", "x", ""]) for _ in range(n)]
        faults = "".join(rng.choice("bdt---") for _ in range(n))
        cost, audit, messages = conversation_repair.cheapest_repair(initials, faults)
        assert (cost, audit) == cheapest_by_trial(initials, faults), (initials, faults)
        assert sound("".join(role[0] if role else initials[row] for row, role in messages))
    cost, audit, _ = conversation_repair.cheapest_repair(["u", "a"] * 50_000, "-" * 100_000)
    assert cost == 0 and audit == "K" * 100_000


def test_repaired_conversations(spark):
    # Made-up conversations with deliberate faults.
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"),
        (2, 0, "user", "Hi."), (2, 0, "user", "Hi."), (2, 4, "user", "And then"), (2, 5, "assistant", " "),
        (3, None, None, None), (5, 2, "assistant", "Why? " * 50000),
    ]
    keys = chats(spark, [(k, 0, "", "") for k in (1, 2, 3, 4, 4)]).select("conv_id")
    table = chats(spark, rows)
    out = {r["conv_id"]: r for r in conversation_repair.repair_conversations(table, keys).collect()}
    assert set(out) == {1, 2, 3, 4, 5}
    assert out[1]["audit"] == "KK" and [m["text"] for m in out[1]["repaired"]] == ["Hi.", "Hello!"]
    two = out[2]
    assert (two["gaps"], two["blank"], two["duplicate"], two["truncated"], two["illegal"]) == (3, 1, 1, 1, 2)
    assert (two["cost"], two["audit"]) == (15, "DDDIK") or two["cost"] < 16
    assert (out[3]["gaps"], out[3]["blank"], out[3]["audit"], out[3]["repaired"]) == (0, 1, "D", [])
    assert (out[4]["gaps"], out[4]["cost"], out[4]["audit"], out[4]["repaired"]) == (0, 0, "", [])
    assert (out[5]["cost"], out[5]["audit"]) == (3, "IK") and out[5]["repaired"][0]["role"] == "user"
    assert conversation_repair.repair_digests(table.limit(0)).count() == 0


def ranked_by_counting(docs, queries, k):
    def split(text):
        return [re.sub("[A-Z]", lambda m: m[0].lower(), w)
                for w in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]

    held = {i: Counter(split(t)) for i, t in docs}
    n, total = sum(bool(c) for c in held.values()), sum(c.total() for c in held.values())
    df = Counter(w for c in held.values() for w in c)
    out = set()
    for item, text in queries:
        scores = {}
        for i, c in held.items():
            if c:
                m = 100 - 50 + (50 * c.total() * n) // total
                scores[i] = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1)))
                                * ((1000000000 * c[w]) // (1000 * c[w] + 20 * m)) for w in set(split(text)) if c[w])
        best = sorted((-s, i) for i, s in scores.items() if s > 0)[:k]
        out |= {(item, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    return out


@pytest.mark.parametrize(("short", "shard"), [(4096, 1_000_000), (4, 300)])
def test_ranked_search_equals_counting(spark, monkeypatch, short, shard):
    monkeypatch.setattr(ranked_search, "SHORT_RANGE", short)
    monkeypatch.setattr(ranked_search, "SHARD_POSTINGS", shard)
    rng = random.Random(2)
    words = ["the", "of", "Été", "é2", "日本"] * 5 + [f"w{i}" for i in range(60)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 30))) for _ in range(300)]
    texts += [None, "", "-- _ --", texts[0], texts[0], "The-THE_the", "w1 " * 30000]
    docs = list(enumerate(texts, -5))
    queries = [(i, " ".join(rng.choices(words, k=12))) for i in range(8)] + [(90, "nowhere"), (91, ""), (92, None)]
    table = spark.createDataFrame([(i, t, 1, "x") for i, t in docs], "doc_id long, text string, score int, terms string")
    asked = spark.createDataFrame(queries, "item_id long, text string")
    got = ranked_search.search(table.repartition(3), asked, k=7)
    assert {tuple(r) for r in got.collect()} == ranked_by_counting(docs, queries, 7)
    assert ranked_search.search(table.limit(0), asked).count() == 0 == ranked_search.search(table, asked.limit(0)).count()


def test_range_maxima():
    rng = np.random.default_rng(1)
    term = np.sort(rng.integers(0, 5, 200))
    doc = np.concatenate([rng.permutation(500)[:n] for n in np.bincount(term)])
    shard = ranked_search.Shard(500, term, doc, rng.integers(1, 9, 200))
    edges = np.concatenate(([0], np.cumsum(np.bincount(term))))
    for a, b in itertools.pairwise(edges):
        low = rng.integers(a, b, 50)
        high = rng.integers(low, b + 1)
        place, score = shard.largest(low, high)
        assert all(s == (shard.score[x:y].max() if y > x else 0) for x, y, s in zip(low, high, score))
        assert all(x <= p < y for x, y, p in zip(low, high, place) if y > x)
