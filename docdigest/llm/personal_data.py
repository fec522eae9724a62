"""Finding personal data: fixed patterns, and a span classifier trained by weak supervision.

E-mail addresses, IP addresses, card numbers and phone numbers are found by
pattern.  Credentials and names have no fixed form.  For these, simple
labelers vote on candidate spans: patterns, gazetteers and the context in front
of the span.  Expectation-maximisation estimates from all votes how reliable
each labeler is and how likely each span is personal data.  A naive Bayes
classifier trained on these likelihoods takes the final decision by the span's
shape and context, so it also finds what no single labeler is sure of.

Everything runs as SQL functions.  A text is read once; only spans are kept.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docdigest.llm.common import stage

# Possessive quantifiers and look-behinds keep these linear on long runs of
# letters or digits; they match the same spans as the plain patterns.
LOCAL = "[A-Za-z0-9._%+-]"
EMAIL = rf"(?:(?<!{LOCAL})|\G){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[ -]?[0-9]){13,}+"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"

BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
KINDS = ("email", "ip", "card", "phone")

#: Long words with letters and digits, and capitalised words that another one follows.
CANDIDATES = {
    "secret": r"(?<![A-Za-z0-9_/+-])(?=[A-Za-z_/+-]*+[0-9])(?=[0-9_/+-]*+[A-Za-z])[A-Za-z0-9_/+-]{12,}+",
    "name": r"(?<![\p{L}\p{N}])\p{Lu}\p{Ll}++(?= \p{Lu}\p{Ll}++(?![\p{L}\p{N}]))",
}
#: What follows a match and belongs to the candidate.  It may be the start of the next one, so every pair of words is a candidate.
FOLLOWING = {"name": r"^ \p{Lu}\p{Ll}++"}
#: Characters in front of a candidate that count as its context.
CONTEXT = 24

FIELD_NAMES = r"(?i)(?:passw(?:or)?d|pwd|secret|token|api[_ -]?key|access[_ -]?key|private[_ -]?key|credential|auth)"
GIVEN_NAMES = ("Alice|Andrew|Anna|Anthony|Barbara|Carlos|Charles|Christopher|Claire|Daniel|David|Elizabeth|Emily|Emma|George|Hans|"
               "Helen|Isabel|Jacques|James|Jean|Jennifer|Jessica|John|Joseph|Juan|Karen|Klaus|Laura|Linda|Lucas|Margaret|Maria|"
               "Mary|Matthew|Michael|Nancy|Patricia|Paul|Peter|Pierre|Richard|Robert|Sarah|Sofia|Susan|Thomas|William|Wolfgang")

#: Labelers by kind: each votes for a span or doesn't.
LABELERS = {
    "secret": (
        ("known form", lambda span, before: span.rlike(r"^(?:AKIA|ASIA)[A-Z0-9]{16}$|^gh[pousr]_[A-Za-z0-9]{36,}$|^sk[_-]")),
        ("hexadecimal", lambda span, before: span.rlike(r"^[0-9a-f]{16,}$")),
        ("field name", lambda span, before: before.rlike(FIELD_NAMES)),
        ("assignment", lambda span, before: before.rlike(r"""[=:]\s*["']?$""")),
        ("mixed characters", lambda span, before: span.rlike(r"(?:[0-9]+[A-Za-z]+){3,}")),
    ),
    "name": (
        ("given name", lambda span, before: span.rlike(f"^(?:{GIVEN_NAMES}) ")),
        ("title", lambda span, before: before.rlike(r"(?:Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Mme|Sr|Sra)\.? $")),
        ("introduction", lambda span, before: before.rlike(r"(?i)(?:name is|name:|called|signed|regards,|sincerely,|contact|by)\s+$")),
    ),
}

EM_STEPS = 25


def _once(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` repeats it for every item of an array."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _found(text: Column, pattern: str, context: int = 0, following: str | None = None) -> Column:
    """Leftmost matches that don't overlap: ``start`` and ``end`` in code points, ``span`` and the text ``before``.

    Text after a match that has the form ``following`` is added to its span; such spans may overlap.
    """
    def lengths(x: Column) -> Column:
        both = F.transform(F.arrays_zip(x["gaps"], x["spans"]),
                           lambda y: F.length(y["gaps"]) + F.coalesce(F.length(y["spans"]), F.lit(0)))
        return _once(F.struct(x["gaps"].alias("gaps"), x["spans"].alias("spans"), both.alias("lengths")), places)

    def places(x: Column) -> Column:
        def place(span: Column, i: Column) -> Column:
            gap = F.element_at(x["gaps"], i + 1)
            start = F.aggregate(F.slice(x["lengths"], 1, i), F.lit(0), lambda a, n: a + n) + F.length(gap)
            before = gap
            if following:
                after = F.concat(F.get(x["gaps"], i + 1), F.coalesce(F.get(x["spans"], i + 1), F.lit("")))
                span = F.concat(span, F.regexp_extract(after, following, 0))
                before = F.concat(F.coalesce(F.concat(F.get(x["gaps"], i - 1), F.get(x["spans"], i - 1)), F.lit("")), gap)
            parts = [start.alias("start"), (start + F.length(span)).alias("end"), span.alias("span")]
            return F.struct(*parts, F.right(before, F.lit(context)).alias("before")) if context else F.struct(*parts)

        return F.transform(x["spans"], place)

    return _once(F.struct(F.split(text, pattern, -1).alias("gaps"),
                          F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("spans")), lengths)


def _digits(span: Column) -> Column:
    return F.regexp_replace(span, "[^0-9]", "")


def base_spans(text: Column) -> Column:
    """All spans of the four fixed kinds as structs ``start``, ``rank`` (place in :data:`KINDS`) and ``end``."""
    rules = (
        (EMAIL, F.contains(text, F.lit("@")), lambda s: F.lit(True)),
        (IP, text.rlike(r"[0-9]\.[0-9]"), lambda s: s.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")),
        (CARD, text.rlike(CARD), lambda s: F.length(_digits(s)).between(14, 19) & F.call_function("luhn_check", _digits(s))),
        (PHONE, F.contains(text, F.lit("+")), lambda s: F.length(_digits(s)).between(10, 15)),
    )
    none = F.array().cast("array<struct<start:int,rank:int,end:int>>")

    def spans(rank: int, pattern: str, possible: Column, valid) -> Column:
        right = F.filter(_found(text, pattern), lambda x: valid(x["span"]))
        return F.when(possible, F.transform(right, lambda x: F.struct(
            x["start"].alias("start"), F.lit(rank).alias("rank"), x["end"].alias("end")))).otherwise(none)

    return F.concat(*[spans(rank, *rule) for rank, rule in enumerate(rules)])


def _candidates(text: Column) -> Column:
    """Candidates of all free kinds with their votes and the features of the classifier."""

    def described(kind: str):
        def describe(x: Column) -> Column:
            span, before = x["span"], x["before"]
            votes = [F.coalesce(rule(span, before), F.lit(False)) for _, rule in LABELERS[kind]]
            features = {
                "length": F.least(F.floor(F.length(span) / 4), F.lit(12)).cast("string"),
                "digits": F.floor(F.length(_digits(span)) * 4 / F.length(span)).cast("string"),
                "case": F.concat(span.rlike("[a-z]").cast("string"), span.rlike("[A-Z]").cast("string")),
                "last sign": F.right(F.rtrim(before), F.lit(1)),
                "field": before.rlike(FIELD_NAMES).cast("string"),
                "known": F.array_join(F.transform(F.array(*votes), lambda v: v.cast("int").cast("string")), ""),
            }
            return F.struct(x["start"], x["end"], F.lit(kind).alias("kind"), F.array(*votes).alias("votes"),
                            F.array(*[F.concat(F.lit(f"{kind}|{n}|"), v) for n, v in features.items()]).alias("features"))
        return describe

    return F.concat(*[F.transform(_found(text, pattern, CONTEXT, FOLLOWING.get(kind)), described(kind))
                      for kind, pattern in CANDIDATES.items()])


def labeler_reliability(patterns: DataFrame, kind: str) -> tuple[float, list[float], list[float]]:
    """Estimate by expectation-maximisation how labelers vote on spans that are personal data, and on others.

    ``patterns`` counts (``n``) how often each combination of ``votes`` occurs.
    Returns the share of personal data among candidates and, for each
    labeler, how often it votes for a span of either sort.
    """
    own = patterns.filter(F.col("kind") == kind)
    count = len(LABELERS[kind])
    share, hit, false = 0.2, [0.6] * count, [0.05] * count
    for _ in range(EM_STEPS):
        p = likelihood(F.col("votes"), share, hit, false)
        sums = own.agg(F.sum("n"), F.sum(F.col("n") * p), *[
            F.sum(F.when(F.col("votes")[i], F.col("n") * w)) for i in range(count) for w in (p, 1 - p)]).first()
        if not sums[0]:
            break
        total, inside = sums[0], sums[1]
        # One made-up vote either way keeps shares off 0 and 1.
        share = (inside + 1) / (total + 2)
        hit = [((sums[2 + 2 * i] or 0) + 1) / (inside + 2) for i in range(count)]
        false = [((sums[3 + 2 * i] or 0) + 0.02) / (total - inside + 2) for i in range(count)]
    return share, hit, false


def likelihood(votes: Column, share: float, hit: list[float], false: list[float]) -> Column:
    """Probability that a span with these votes is personal data."""
    odds = F.lit(math.log(share / (1 - share)))
    for i, (a, b) in enumerate(zip(hit, false)):
        odds += F.when(votes[i], F.lit(math.log(a / b))).otherwise(F.lit(math.log((1 - a) / (1 - b))))
    return 1 / (1 + F.exp(-odds))


def train_classifier(candidates: DataFrame) -> dict[str, float]:
    """Log-odds by feature of a naive Bayes classifier, trained on the likelihoods of all ``candidates``.

    The features have a few hundred different values, whatever the number of
    spans.
    """
    patterns = stage(candidates.groupBy("kind", "votes").agg(F.count(F.lit(1)).alias("n")), "vote-patterns")
    weights: dict[str, float] = {}
    for kind in CANDIDATES:
        p = likelihood(F.col("votes"), *labeler_reliability(patterns, kind))
        own = candidates.filter(F.col("kind") == kind).withColumn("p", p)
        yes, no = own.agg(F.coalesce(F.sum("p"), F.lit(0.0)), F.coalesce(F.sum(1 - F.col("p")), F.lit(0.0))).first()
        weights[kind] = math.log((yes + 1) / (no + 1))
        for feature, a, b in own.select("p", F.explode("features").alias("feature")).groupBy("feature").agg(
                F.sum("p"), F.sum(1 - F.col("p"))).collect():
            weights[feature] = math.log((a + 0.1) / (yes + 1)) - math.log((b + 0.1) / (no + 1))
    return weights


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """All spans of personal data in every whole text.

    Returns one row per input row: ``key``, ``base`` with the spans of the
    four fixed kinds and ``found`` with those and the ones that the classifier
    adds where they don't overlap; of those that overlap each other, the likeliest counts.  Both are arrays of ``start``, ``rank`` and
    ``end`` in code points, in order; ranks count through :data:`KINDS`, then
    through :data:`CANDIDATES`.  A null or empty text has no spans.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    found = stage(docs.select(F.col(key), F.array_sort(base_spans(body)).alias("base"), _candidates(body).alias("free")), "spans")
    weights = train_classifier(found.select(F.explode("free").alias("c")).select("c.*"))
    table = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])
    ranks = F.create_map(*[F.lit(x) for i, kind in enumerate(CANDIDATES) for x in (kind, len(KINDS) + i)])

    def scored(c: Column) -> Column:
        score = F.aggregate(c["features"], F.element_at(table, c["kind"]),
                            lambda a, f: a + F.coalesce(F.element_at(table, f), F.lit(0.0)))
        return F.struct((-score).alias("loss"), c["start"].alias("start"), F.element_at(ranks, c["kind"]).alias("rank"),
                        c["end"].alias("end"))

    def overlaps(spans: Column | str, c: Column) -> Column:
        return F.exists(spans, lambda b: (b["start"] < c["end"]) & (c["start"] < b["end"]))

    likely = F.filter(F.transform("free", scored), lambda c: (c["loss"] < 0) & ~overlaps("base", c))
    none = F.array().cast("array<struct<start:int,rank:int,end:int>>")
    more = F.aggregate(F.array_sort(likely), none, lambda chosen, c: F.when(overlaps(chosen, c), chosen).otherwise(
        F.concat(chosen, F.array(F.struct(c["start"].alias("start"), c["rank"].alias("rank"), c["end"].alias("end"))))))
    return found.select(key, "base", F.array_sort(F.concat("base", more)).alias("found"))


def written(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, (*KINDS, *CANDIDATES)))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["rank"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find personal data in the table ``documents``."""
    found = find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))
    ranks = F.transform("base", lambda s: s["rank"])
    counts = [(F.size(ranks) - F.size(F.array_remove(ranks, i))).cast("bigint").alias(f"n_{kind}")
              for i, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(written(F.col("base")), 256).alias("base_sha256"),
                        written(F.col("found")).alias("spans"))
