r"""Formatting conversations as training text, with Spark expressions only.

The turns of a conversation are collected, sorted and merged into messages:
neighbouring turns of one role make one message.  A message reads ::

    <|start|>role<|message|>first turn<|next|>second turn<|end|>

Control strings always begin with ``<|``.  Roles and texts may hold anything,
so whatever looks like a control string in them, of this template or of other
common ones, gets a backslash after its first character, and one more if it
has some already.  Taking one away gives the text back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, BODY, NEXT, END = "<|start|>", "<|message|>", "<|next|>", "<|end|>"
#: Turns of this role are what a model learns to write.
LEARNED_ROLE = "assistant"

# How the control strings of common templates go on after "<" or "[": "<|",
# "<s>", "</s>", "[INST]", "[/INST]".
_CONTROL = r"(\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """``text`` without control strings; :func:`unescape` gives it back."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2$3")


def _split(text: Column, control: str) -> Column:
    return F.split(text, control.replace("|", "[|]"))


def merge_turns(conversations: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role",
                text: str = "text") -> DataFrame:
    """One row per conversation: ``key`` and ``messages``, an array of ``role`` and ``texts``.

    Turns are sorted by number, null first, then by role and text.  Null roles
    and texts count as empty.  Every input row is a turn, repeated ones too.
    """
    row = F.struct(F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"),
                   F.coalesce(F.col(text), F.lit("")).alias("text"))
    sorted_turns = conversations.groupBy(F.col(key).alias("chat")).agg(F.sort_array(F.collect_list(row)).alias("turns"))
    # The places where another role begins to speak, and the end.
    begins = F.filter(F.sequence(F.lit(1), F.size("turns")), lambda i: (i == 1) | (
        F.get("turns", i - 1)["role"] != F.get("turns", F.greatest(i - 2, F.lit(0)))["role"]))
    marked = sorted_turns.select("chat", "turns", F.concat(begins, F.array(F.size("turns") + 1)).alias("begins"))
    messages = F.transform(F.slice("begins", 1, F.size("begins") - 1), lambda b, i: F.struct(
        F.get("turns", b - 1)["role"].alias("role"),
        F.transform(F.slice("turns", b, F.get("begins", i + 1) - b), lambda t: t["text"]).alias("texts")))
    return marked.select(F.col("chat").alias(key), messages.alias("messages"))


def format_chats(conversations: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text", learned: str = LEARNED_ROLE) -> DataFrame:
    """Format every conversation: ``key`` and ``segments``, one row per conversation.

    The texts of all segments, joined, are the formatted conversation.  A
    segment with ``loss`` holds one turn of the role ``learned`` and nothing
    else; a model is trained on these segments only.  An empty table gives no
    rows; see :func:`merge_turns` for nulls, ties and repeated rows.  All turns
    of one conversation end up in one row, as its text does.
    """
    def segment(value: Column | str, loss: Column | bool = False) -> Column:
        value = F.lit(value) if isinstance(value, str) else value
        return F.struct(value.alias("text"), (F.lit(loss) if isinstance(loss, bool) else loss).alias("loss"))

    def rendered(message: Column) -> Column:
        turns = F.flatten(F.transform(message["texts"], lambda t, i: F.array(
            segment(F.when(i == 0, F.concat(F.lit(START), escape(message["role"]), F.lit(BODY))).otherwise(NEXT)),
            segment(escape(t), message["role"] == learned))))
        return F.concat(turns, F.array(segment(END)))

    merged = merge_turns(conversations, key, turn, role, text)
    return merged.select(key, F.flatten(F.transform("messages", rendered)).alias("segments"))


def formatted_text(segments: Column | str) -> Column:
    """The formatted conversation as one text."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: Column | str) -> Column:
    """All text that a model is trained on, as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def read_turns(formatted: Column | str) -> Column:
    """Read a formatted conversation back: an array of ``role`` and ``text``, one entry per turn."""
    text = F.col(formatted) if isinstance(formatted, str) else formatted
    messages = F.filter(_split(text, END), lambda m: m != "")

    def turns(message: Column) -> Column:
        head = F.substring_index(message, BODY, 1)
        body = F.substring(message, F.length(head) + len(BODY) + 1, F.length(message))
        return F.transform(_split(body, NEXT), lambda t: F.struct(
            unescape(F.replace(head, F.lit(START), F.lit(""))).alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(messages, turns))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format ``conversations`` and describe what can be read back from the result.

    One row per ``conv_id``: ``n_turns`` and ``turns_sha256`` (role and text of
    every turn, each followed by a line feed), ``loss_chars`` and
    ``loss_sha256`` of the text that a model is trained on, and
    ``formatted_chars``.
    """
    chats = format_chats(conversations).select(
        "conv_id", formatted_text("segments").alias("formatted"), learned_text("segments").alias("learned"))
    chats = chats.withColumn("turns", read_turns("formatted"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"))
