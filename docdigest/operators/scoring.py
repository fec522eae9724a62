"""Sentence scoring, ranking, summaries and keywords for a table of documents.

``DocumentScorer`` takes any DataFrame with key columns and a raw text
column, plus a trained ``SummaryModel``, and exposes every intermediate
table as a lazy DataFrame.  The caller's table should be hash-partitioned on
its keys, a few megabytes of text each (``deal_texts`` does that); all later
aggregations and windows group by the keys plus more columns, so Spark
reuses that partitioning and the whole chain runs without another shuffle.
The model enters through one broadcast lookup whose size is bounded by the
vocabulary cap.

Scoring rules, for a document ``d`` and ``L(s)`` the distinct known lemmas of
sentence ``s``::

    w(t)   = occurrences of t in d  *  idf(t)
    raw(s) = sqrt(sum of w(t)^2 over L(s))         sentences with empty L(s) drop out
    own(s) = raw(s) / |L(s)|                       the documented length penalty
    pos(s) = raw(s) / |L(i)|, i = rank of s in ascending raw order (0-based)
    score  = penalized / max penalized of d        0 when that maximum is 0
    n_kept = floor(n * (1 - reduction_ratio) + 0.5)

With every concept of the lemma × sentence matrix kept, the length of a
sentence's column of ``S·Vᵀ`` equals the length of its column of the matrix,
so ``raw`` needs no decomposition; ``docdigest.operators.lsa`` computes the
factors when they are wanted.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docdigest.functions import text as T
from docdigest.operators.model import SummaryModel
from docdigest.operators.text import explode_positions

DEFAULT_REDUCTION_RATIO = 0.666667
PENALTIES = ("own", "positional")

# Scores are compared after rounding to this many decimals, so that values
# equal up to floating-point noise tie and fall to the stated tie rule.
RANK_DECIMALS = 9


def check_reduction_ratio(ratio: float) -> float:
    """Reject a reduction ratio outside [0, 1] before any work is planned."""
    r = float(ratio)
    if not 0.0 <= r <= 1.0:
        raise ValueError(f"reduction_ratio must lie in [0, 1], got {ratio}")
    return r


def summary_budget(n: Column | str, reduction_ratio: float = DEFAULT_REDUCTION_RATIO) -> Column:
    """Sentences to keep out of ``n``: ``floor(n * (1 - ratio) + 0.5)``; halves round up."""
    r = check_reduction_ratio(reduction_ratio)
    n_col = F.col(n) if isinstance(n, str) else n
    return F.floor(n_col.cast("double") * F.lit(1.0 - r) + F.lit(0.5)).cast("bigint")


class DocumentScorer:
    """Lazy tables of one scoring run over many documents.

    ``docs`` holds ``keys`` and a raw ``text`` column (null allowed).  Join
    keys must equal the partitioning keys of ``docs`` for joins to stay
    shuffle-free, so columns that merely ride along (such as the revision of
    a latest article) go in ``carry``: they appear in ``documents`` and in
    the per-document outputs.  A model of several groups needs its group
    column among ``keys``.  Texts that are split already come as arrays in the
    column ``sentences`` instead.  Nothing runs until a table is used.
    """

    def __init__(self, docs: DataFrame, keys: Sequence[str], model: SummaryModel,
                 text: str = "text", reduction_ratio: float = DEFAULT_REDUCTION_RATIO,
                 carry: Sequence[str] = (), sentences: str | None = None):
        self.keys = list(keys)
        self.carry = list(carry)
        self.model = model
        self.reduction_ratio = check_reduction_ratio(reduction_ratio)
        self._docs = docs
        self._text = text
        self._sentences = sentences

    # ---------------------------------------------------------------- text
    @cached_property
    def documents(self) -> DataFrame:
        """``keys, clean, sentences``: cleaned text and its sentence array."""
        if self._sentences:
            split = F.col(self._sentences)
            return self._docs.select(*self.keys, *self.carry, F.array_join(split, " ").alias("clean"), split.alias("sentences"))
        clean = T.strip_markup(self._text, self.model.markup_patterns)
        return self._docs.select(*self.keys, *self.carry, clean.alias("clean")).withColumn(
            "sentences", T.sentence_array("clean")
        )

    @cached_property
    def known_tokens(self) -> DataFrame:
        """``keys, sentence_pos, lemma, vocab_id, idf``: one row per known token."""
        model = self.model
        stop = [w.lower() for w in model.stop_words]
        sentences = explode_positions(self.documents, self.keys, F.col("sentences"), "sentence_pos", "sentence")
        tokens = explode_positions(
            sentences, [*self.keys, "sentence_pos"], T.normalized_token_array("sentence", model.token_characters),
            "_token_pos", "token"
        ).where((F.col("token") != "") & ~F.col("token").isin(*stop)).drop("_token_pos")
        return tokens.join(model.lookup(), model.lookup_keys()).drop("token")

    # --------------------------------------------------------------- cells
    @cached_property
    def cells(self) -> DataFrame:
        """One row per (document, sentence, distinct known lemma).

        ``tf`` counts the lemma over the whole document and ``tfidf = tf·idf``
        is the same in every sentence holding it.  ``sentence_id`` numbers
        the sentences with at least one known lemma, in text order.
        """
        by_lemma = Window.partitionBy(*self.keys, "lemma")
        occ = self.known_tokens.groupBy(*self.keys, "sentence_pos", "lemma", "vocab_id", "idf").agg(
            F.count(F.lit(1)).alias("occurrences")
        )
        # Both per-lemma windows share one partitioning and run as one Window.
        cells = occ.select(
            "*",
            F.sum("occurrences").over(by_lemma).cast("bigint").alias("tf"),
            F.count(F.lit(1)).over(by_lemma).alias("sentence_count"),
        )
        ids = F.dense_rank().over(Window.partitionBy(*self.keys).orderBy("sentence_pos")) - 1
        return cells.select("*", (F.col("tf") * F.col("idf")).alias("tfidf"), ids.cast("bigint").alias("sentence_id"))

    @cached_property
    def term_weights(self) -> DataFrame:
        """``keys, lemma, vocab_id, lemma_id, tf, idf, tfidf``: one row per known lemma.

        ``lemma_id`` numbers a document's lemmas in vocabulary order.
        """
        terms = self.known_tokens.groupBy(*self.keys, "lemma", "vocab_id", "idf").agg(
            F.count(F.lit(1)).cast("bigint").alias("tf")
        )
        lemma_id = F.row_number().over(Window.partitionBy(*self.keys).orderBy("vocab_id")) - 1
        return terms.select(
            *self.keys, "lemma", "vocab_id", lemma_id.cast("bigint").alias("lemma_id"), "tf", "idf",
            (F.col("tf") * F.col("idf")).alias("tfidf"),
        )

    # ------------------------------------------------------------ sentences
    @cached_property
    def sentence_scores(self) -> DataFrame:
        """One row per scorable sentence with both penalties and ranks.

        Columns: ``keys, sentence_pos, sentence_id, n, n_kept, raw_score,
        lemma_count, score_own, rank_own, score_positional, rank_positional``.

        Everything is computed by windows over the document on one stream of
        rows, so the cells are produced once and never joined back.
        """
        doc = Window.partitionBy(*self.keys)
        sent = self.cells.groupBy(*self.keys, "sentence_pos", "sentence_id").agg(
            F.count(F.lit(1)).alias("lemma_count"),
            F.sqrt(F.sum(F.col("tfidf") * F.col("tfidf"))).alias("raw_score"),
        )
        ascending = F.row_number().over(
            doc.orderBy(F.round("raw_score", RANK_DECIMALS).asc(), F.col("sentence_id").asc())
        ) - 1
        sent = sent.select("*", F.count(F.lit(1)).over(doc).cast("bigint").alias("n"), ascending.alias("_asc"))
        sent = self._with_positional(sent)
        # Both normalizations share the unordered document window.
        sent = sent.select("*", *[
            F.coalesce(F.try_divide(F.col(f"_pen_{rule}"), F.max(f"_pen_{rule}").over(doc)), F.lit(0.0))
            .alias(f"score_{rule}") for rule in PENALTIES
        ])
        for rule in PENALTIES:
            rank = F.row_number().over(
                doc.orderBy(F.round(f"score_{rule}", RANK_DECIMALS).desc(), F.col("sentence_id").asc())
            )
            sent = sent.select("*", rank.cast("bigint").alias(f"rank_{rule}"))
        return sent.drop("_pen_own", "_pen_positional")

    def _with_positional(self, sent: DataFrame) -> DataFrame:
        """Add ``n_kept`` and both penalized scores (before normalization).

        Coded penalty: the sentence at 0-based position ``i`` of the ascending
        raw order is divided by the lemma count of the sentence whose id is
        ``i``.  Each sentence emits two rows: one in slot ``sentence_id``
        carrying its lemma count, one in slot ``_asc`` carrying itself.  A
        window over (document, slot) pairs them, in one pass and with no
        join, so even a document with many thousands of sentences costs
        linear work.
        """
        cols = [*self.keys, "sentence_pos", "sentence_id", "lemma_count", "raw_score", "n"]
        slots = F.array(
            F.struct(F.col("sentence_id").alias("_slot"), F.lit(False).alias("_self")),
            F.struct(F.col("_asc").alias("_slot"), F.lit(True).alias("_self")),
        )
        rows = sent.select(*cols, F.explode(slots).alias("_s")).select(*cols, "_s._slot", "_s._self")
        slot = Window.partitionBy(*self.keys, "_slot")
        divisor = F.max(F.when(~F.col("_self"), F.col("lemma_count"))).over(slot)
        paired = rows.select("*", divisor.alias("_divisor")).where(F.col("_self"))
        return paired.select(
            *cols, summary_budget("n", self.reduction_ratio).alias("n_kept"),
            (F.col("raw_score") / F.col("lemma_count")).alias("_pen_own"),
            (F.col("raw_score") / F.col("_divisor")).alias("_pen_positional"),
        )

    def ranked_sentences(self, penalty: str = "own") -> DataFrame:
        """Every scorable sentence with text, raw score, lemma count, score and rank."""
        _check_penalty(penalty)
        s = self.sentence_scores.join(self.documents.select(*self.keys, "sentences"), self.keys)
        return s.select(
            *self.keys, "sentence_id", "sentence_pos",
            F.get("sentences", F.col("sentence_pos").cast("int")).alias("sentence"),
            "raw_score", "lemma_count",
            F.col(f"score_{penalty}").alias("score"), F.col(f"rank_{penalty}").alias("rank"),
        )

    # ------------------------------------------------------------ summaries
    def summaries(self, penalty: str = "own", selection: str | None = None) -> DataFrame:
        """One row per input document: ``keys, n_sentences, n_kept, summary``.

        ``selection`` picks the kept sentences: by default the ``n_kept``
        best under ``penalty``; ``"lead"`` takes the first ``n_kept``
        scorable sentences instead.  Kept sentences are joined with ``\\n``
        in text order.  Documents with nothing scorable get ``0, 0, ''``.
        """
        return self.sentence_texts(penalty, selection).select(
            *self.keys, *self.carry, "n_sentences", "n_kept", F.array_join("kept_sentences", "\n").alias("summary"))

    def sentence_texts(self, penalty: str = "own", selection: str | None = None) -> DataFrame:
        """One row per input document with its ``sentences`` and, in text order, its ``kept_sentences``.

        ``n_sentences`` counts the scorable ones, and ``n_kept`` those kept.
        """
        kept = self.kept_sentences(penalty, selection)
        # The sentence text is taken from ``documents`` again, joined on the
        # document keys alone (co-partitioned, no shuffle).  Splitting the text
        # twice costs CPU; caching or shuffling the split text would cost
        # memory, disk and network in proportion to the whole input.
        per_doc = kept.groupBy(*self.keys).agg(
            F.max("n").alias("n"), F.max("n_kept").alias("k"),
            F.array_sort(F.collect_list(F.when(F.col("kept"), F.col("sentence_pos")))).alias("positions"),
        )
        docs = self.documents.select(*self.keys, *self.carry, "sentences").join(per_doc, self.keys, "left")
        texts = F.transform("positions", lambda p: F.get(F.col("sentences"), p.cast("int")))
        return docs.select(
            *self.keys, *self.carry,
            F.coalesce("n", F.lit(0)).cast("bigint").alias("n_sentences"),
            F.coalesce("k", F.lit(0)).cast("bigint").alias("n_kept"),
            "sentences", F.coalesce(texts, F.array().cast("array<string>")).alias("kept_sentences"),
        )

    def kept_sentences(self, penalty: str = "own", selection: str | None = None) -> DataFrame:
        """Scorable sentences with a boolean ``kept`` for the chosen selection."""
        _check_penalty(penalty)
        s = self.sentence_scores
        if selection == "lead":
            chosen = F.col("sentence_id") < F.col("n_kept")
        elif selection is None:
            chosen = F.col(f"rank_{penalty}") <= F.col("n_kept")
        else:
            raise ValueError(f"selection must be None or 'lead', got {selection!r}")
        return s.select(*self.keys, "sentence_id", "sentence_pos", "n", "n_kept", chosen.alias("kept"))

    def _cells_with_budget(self) -> DataFrame:
        """Cells with ``n`` (scorable sentences of the document) and ``n_kept``."""
        n = (F.max("sentence_id").over(Window.partitionBy(*self.keys)) + 1).cast("bigint")
        with_n = self.cells.select("*", n.alias("n"))
        return with_n.select("*", summary_budget("n", self.reduction_ratio).alias("n_kept"))

    def budget(self) -> DataFrame:
        """``keys, n_sentences, n_kept`` for every input document."""
        per_doc = self.cells.groupBy(*self.keys).agg((F.max("sentence_id") + 1).alias("n"))
        docs = self._docs.select(*self.keys, *self.carry).join(per_doc, self.keys, "left")
        n = F.coalesce("n", F.lit(0)).cast("bigint")
        return docs.select(*self.keys, *self.carry, n.alias("n_sentences"),
                           summary_budget(n, self.reduction_ratio).alias("n_kept"))

    def keywords(self) -> DataFrame:
        """The ``n_kept`` lemmas of highest TF-IDF per document, ties by lemma.

        Taken from the cells, which already carry each lemma's document-level
        TF-IDF and, through a window, the document's ``n_kept``.
        """
        cells = self._cells_with_budget()
        first = F.row_number().over(Window.partitionBy(*self.keys, "lemma").orderBy("sentence_id"))
        per_lemma = cells.select("*", first.alias("_first")).where(F.col("_first") == 1)
        rank = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(F.round("tfidf", RANK_DECIMALS).desc(), F.col("lemma").asc())
        )
        ranked = per_lemma.select(*self.keys, "lemma", "tfidf", "n_kept", rank.cast("bigint").alias("rank"))
        return ranked.where(F.col("rank") <= F.col("n_kept")).select(*self.keys, "rank", "lemma", "tfidf")


def _check_penalty(penalty: str) -> None:
    if penalty not in PENALTIES:
        raise ValueError(f"penalty must be one of {PENALTIES}, got {penalty!r}")


def summarize(documents: DataFrame, model: SummaryModel, key: str = "doc_id", text: str = "text",
              reduction_ratio: float = DEFAULT_REDUCTION_RATIO, length_penalty: str = "own") -> DataFrame:
    """``key, n_sentences, n_kept, summary`` for every row of ``documents``.

    ``documents`` should be hash-partitioned by ``key`` (for example with
    ``repartition(n, key)``) so that scoring needs no further shuffle.
    """
    return DocumentScorer(documents, [key], model, text, reduction_ratio).summaries(length_penalty)


def rank_sentences(documents: DataFrame, model: SummaryModel, key: str = "doc_id", text: str = "text",
                   length_penalty: str = "own") -> DataFrame:
    """Every scorable sentence of every document with its scores and rank, best first."""
    return DocumentScorer(documents, [key], model, text).ranked_sentences(length_penalty)


def keywords(documents: DataFrame, model: SummaryModel, key: str = "doc_id", text: str = "text",
             reduction_ratio: float = DEFAULT_REDUCTION_RATIO) -> DataFrame:
    """As many highest-TF-IDF lemmas per document as its summary keeps sentences."""
    return DocumentScorer(documents, [key], model, text, reduction_ratio).keywords()
