"""Repairing the structure of conversations with as few edits as possible.

A sound conversation may begin with a system message; after that user and
assistant take turns, and the assistant has the last word.  Rows may be kept,
given another role or deleted, and empty ones inserted, at the costs below.

The cheapest edits are found by a depth-first branch and bound.  Choices wait
on an explicit stack, in alphabetical order of the edits.  For every row and
state of the conversation a lower bound of what the rest must cost is worked
out from the end.  A branch ends when its cost and that bound don't beat the
best repair so far, or when its row and state were reached before at no higher
cost.  What comes first on the stack is also first in the alphabet, so of
equally cheap repairs the alphabetically first one is found.
"""

from __future__ import annotations

import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docdigest.llm.common import BLANKS, arrow_column

cloudpickle.register_pickle_by_value(sys.modules[__name__])

DELETE_COST, INSERT_COST, ROLE_COST, TRUNCATED_COST = 4, 3, 3, 3
SENTENCE_ENDS = ".!?"

# States: nothing said yet, and the role that spoke last.  A conversation may
# end in the first and the last of them.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
# Who may speak next, user or assistant, in each state.
_ANSWER = (USER, USER, ASSISTANT, USER)
_SPEAKS = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
_NAMES = {USER: "user", ASSISTANT: "assistant"}

_FAR = 1 << 60

REPAIR = ("struct<blank: bigint, duplicate: bigint, truncated: bigint, illegal: bigint, cost: bigint, audit: string, "
          "edits: array<struct<row: int, role: string>>>")


def find_faults(rows: list[tuple[str, str]]) -> str:
    """The first fault of each row of roles and texts: ``b``lank, ``d``uplicate, ``t``runcated or none (``-``)."""
    seen, out = set(), []
    for row in rows:
        text = row[1].rstrip(BLANKS)
        out.append("b" if not text else "d" if row in seen else "-" if text[-1] in SENTENCE_ENDS else "t")
        seen.add(row)
    return "".join(out)


def _choices(initial: str, fault: str, state: int) -> list[tuple[str, int, int]]:
    """What can be done with a row: edit, cost and next state, in alphabetical order."""
    out = [("D", DELETE_COST, state)]
    if fault not in "bd":
        extra = TRUNCATED_COST if fault == "t" else 0
        if (state, initial) in _SPEAKS:
            out.append(("K", extra, _SPEAKS[state, initial]))
        out.append(("R", ROLE_COST + extra, _ANSWER[state]))
    return out


_TABLE = {(initial, fault): tuple(tuple(_choices(initial, fault, s)) for s in range(4))
          for initial in ("s", "u", "a", "") for fault in "bdt-"}


def _with_inserts(costs: list[int]) -> tuple[int, ...]:
    """Lower ``costs`` where inserting up to three messages first makes the rest cheaper."""
    for _ in range(3):
        costs = [min(c, INSERT_COST + costs[_ANSWER[s]]) for s, c in enumerate(costs)]
    return tuple(costs)


def cheapest_repair(initials: list[str], faults: str) -> tuple[int, str, list[tuple[int, str | None]]]:
    """Cost and initials of the edits, and the repaired messages.

    A message is the number of its row, or -1 if inserted, and its new role, or
    None if the row keeps its own.
    """
    n = len(faults)
    options = [_TABLE[i if i in ("s", "u", "a") else "", f] for i, f in zip(initials, faults)]
    bounds = [_with_inserts([0, _FAR, _FAR, 0])] * (n + 1)
    for i in range(n - 1, -1, -1):
        after = bounds[i + 1]
        bounds[i] = _with_inserts([min(cost + after[to] for _, cost, to in choices) for choices in options[i]])

    best, found = bounds[0][NOTHING] + 1, None  # dearer repairs than the first bound can't be the best
    reached: list[list[int]] = [[_FAR] * 4 for _ in range(n + 1)]
    stack = [(0, NOTHING, 0, None)]
    while stack:
        i, state, cost, path = stack.pop()
        if cost + bounds[i][state] >= best or cost >= reached[i][state]:
            continue
        reached[i][state] = cost
        if i == n and state in (NOTHING, ASSISTANT):
            best, found = cost, path
            continue
        branches = [(i, _ANSWER[state], cost + INSERT_COST, ("I", _ANSWER[state], -1, path))]
        if i < n:
            branches += [(i + 1, to, cost + price, (edit, to, i, path)) for edit, price, to in options[i][state]]
            branches[0], branches[1] = branches[1], branches[0]  # D comes before I
        stack += reversed(branches)

    audit, messages = [], []
    while found:
        edit, state, row, found = found
        audit.append(edit)
        if edit != "D":
            messages.append((row, None if edit == "K" else _NAMES[state]))
    return best, "".join(reversed(audit)), messages[::-1]


@arrow_column(REPAIR)
def repair_column(conversations: pa.Array) -> pa.Array:
    """Faults and cheapest repair of each array of ``role`` and ``text``."""
    out = []
    for conversation in conversations:
        rows = [(r["role"], r["text"]) for r in conversation.as_py() or []]
        faults, initials = find_faults(rows), [r[0][:1] for r in rows]
        cost, audit, messages = cheapest_repair(initials, faults)
        out.append({
            "blank": faults.count("b"), "duplicate": faults.count("d"), "truncated": faults.count("t"),
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            "cost": cost, "audit": audit, "edits": [{"row": r, "role": role} for r, role in messages]})
    number = pa.int64()
    edits = pa.list_(pa.struct([("row", pa.int32()), ("role", pa.string())]))
    return pa.array(out, pa.struct([(c, number) for c in ("blank", "duplicate", "truncated", "illegal", "cost")]
                                   + [("audit", pa.string()), ("edits", edits)]))


def repair_conversations(conversations: DataFrame, keys: DataFrame | None = None, key: str = "conv_id", turn: str = "turn",
                         role: str = "role", text: str = "text") -> DataFrame:
    """Repair every conversation, at the least cost.

    Rows are sorted by turn, null first, then by role and text; a null role or
    text counts as one blank.  A row's first fault counts: it is blank, repeats
    role and text of an earlier row, or doesn't end like a sentence.  Blank and
    repeated rows must go; the others may.  ``keys`` adds conversations that may
    have no rows left.

    Returns one row per conversation: ``key``, ``gaps`` (turn numbers that are
    missing between the first and the last), ``blank``, ``duplicate``,
    ``truncated``, ``illegal`` (neighbouring roles in a wrong order), ``cost``,
    ``audit`` (initials of the edits: Delete, Insert, Keep, Rerole) and
    ``repaired``, an array of ``role`` and ``text``.  An empty table gives no rows.
    """
    blank = F.lit(" ")
    row = F.struct(F.col(turn).cast("bigint").alias("turn"), F.coalesce(F.col(role), blank).alias("role"),
                   F.coalesce(F.col(text), blank).alias("text"))
    rows = conversations.select(F.col(key).alias("chat"), row.alias("row"))
    if keys is not None:
        rows = rows.unionByName(keys.select(F.col(key).alias("chat")).distinct(), allowMissingColumns=True)
    chats = rows.groupBy("chat").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    turns = F.filter(F.transform("rows", lambda r: r["turn"]), lambda t: t.isNotNull())
    found = chats.withColumn("turns", F.array_distinct(turns)).withColumn(
        "repair", repair_column(F.transform("rows", lambda r: F.struct(r["role"].alias("role"), r["text"].alias("text")))))
    repaired = F.transform("repair.edits", lambda e: F.struct(
        F.coalesce(e["role"], F.get("rows", e["row"])["role"]).alias("role"),
        F.when(e["row"] < 0, F.lit("")).otherwise(F.get("rows", F.greatest(e["row"], F.lit(0)))["text"]).alias("text")))
    gaps = F.coalesce(F.array_max("turns") - F.array_min("turns") + 1 - F.size("turns"), F.lit(0))
    return found.select(F.col("chat").alias(key), gaps.cast("bigint").alias("gaps"), *[
        F.col("repair")[c].alias(c) for c in ("blank", "duplicate", "truncated", "illegal", "cost", "audit")],
        repaired.alias("repaired"))


def repair_digests(conversations: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Repair ``conversations`` and give a digest of each result: its lines ``role:text`` joined by line feeds."""
    lines = F.array_join(F.transform("repaired", lambda m: F.concat(m["role"], F.lit(":"), m["text"])), "\n")
    return repair_conversations(conversations, keys).withColumn("repaired_sha256", F.sha2(lines, 256)).drop("repaired")
