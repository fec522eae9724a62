"""Vocabulary and IDF model learned from a training corpus.

A model is the table ``terms`` (lemma, vocab_id, term_count, doc_freq, idf)
together with the lemma dictionary and the text settings used to prepare
the corpus, so documents scored with it are prepared the same way.

Training is two aggregations over the token stream: counts per (training
unit, lemma), then per lemma.  The text is shuffled once, by line; the first
aggregation reuses that partitioning, the second runs after map-side partial
aggregation, so frequent lemmas never pile up in one task.  The vocabulary order is a
distributed global numbering (``global_row_number``), not a one-task sort.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docdigest.functions import text as T
from docdigest.functions.stopwords import ENGLISH_STOP_WORDS
from docdigest.operators.text import (
    clean_dictionary, explode_positions, lemmatize, lookup_dictionary, prepared_tokens,
)
from docdigest.operators.util import bounded_broadcast, deal_texts, global_row_number

# Default vocabulary cap: the lemmas with the highest total count are kept.
DEFAULT_VOCAB_SIZE = 262_144

LINE_KEYS = ["file_path", "line_no"]
TERM_COLUMNS = ("lemma", "vocab_id", "term_count", "doc_freq", "idf")


@dataclass
class SummaryModel:
    """A trained vocabulary with IDF weights and the settings that made it.

    ``terms`` has one row per vocabulary lemma.  ``dictionary`` is the clean
    ``(form, lemma, n_lemmas)`` table or None when every token is its own
    lemma.  ``dictionary_rows`` bounds the dictionary for broadcasting.
    ``token_characters`` is the class of characters that tokens keep.

    One model object can hold a model for each value of a column, such as a
    language: ``group`` names that column of ``terms``, and
    ``group_stop_words`` has the stop words of each value (``group, word``).
    """

    terms: DataFrame
    dictionary: DataFrame | None = None
    dictionary_rows: int | None = None
    vocab_size: int = DEFAULT_VOCAB_SIZE
    stop_words: tuple[str, ...] = ENGLISH_STOP_WORDS
    markup_patterns: tuple[str, ...] = ()
    unit: str = "line"
    token_characters: str = T.TOKEN_CHARACTERS
    group: str | None = None
    group_stop_words: DataFrame | None = None
    extra: dict = field(default_factory=dict)

    def persisted(self) -> "SummaryModel":
        """A copy whose tables are kept in memory (and on disk) once computed.

        Lost blocks are recomputed from lineage, so a lost executor costs a
        recomputation, never a wrong result.
        """
        from pyspark import StorageLevel

        level = StorageLevel.MEMORY_AND_DISK
        copy = replace(
            self, terms=self.terms.persist(level), extra=dict(self.extra),
            dictionary=self.dictionary.persist(level) if self.dictionary is not None else None,
        )
        copy.extra["lookup"] = copy._lookup_table().persist(level)
        return copy

    def lookup(self) -> DataFrame:
        """``(token, lemma, vocab_id, idf)`` for every token that maps to a known lemma.

        Folding the dictionary into the vocabulary gives one lookup table, so
        each token is joined once.  A token that is a dictionary form takes
        that form's lemma; any other token is its own lemma.  The table has at
        most ``vocab_size`` plus dictionary rows, a proven bound, and is
        broadcast when that bound is small enough.  A model of several groups
        has its group column in front, and its rows are counted.
        """
        table = self.extra.get("lookup")
        if table is None:
            table = self._lookup_table()
        bound = None if self.group else self.vocab_size + (self.dictionary_rows or 0)
        return bounded_broadcast(table, bound)

    def lookup_keys(self) -> list[str]:
        """The columns by which tokens are looked up."""
        return [self.group, "token"] if self.group else ["token"]

    def _lookup_table(self) -> DataFrame:
        group = [self.group] if self.group else []
        terms = self.terms.select(*group, "lemma", "vocab_id", "idf")
        if self.dictionary is None:
            table = terms.withColumn("token", F.col("lemma"))
        else:
            forms = lookup_dictionary(self.dictionary, self.token_characters)
            via_form = forms.join(terms, "lemma").select(
                *group, F.col("form").alias("token"), "lemma", "vocab_id", "idf"
            )
            as_is = terms.join(forms.select(F.col("form").alias("lemma")), "lemma", "left_anti").select(
                *group, F.col("lemma").alias("token"), "lemma", "vocab_id", "idf"
            )
            table = via_form.unionByName(as_is)
        if self.group_stop_words is not None:
            table = without_stop_words(table, self.group_stop_words, self.group)
        return table.select(*group, "token", "lemma", "vocab_id", "idf")

    def settings(self) -> dict:
        """Preparation and training settings, as stored with a saved model."""
        return {
            "vocab_size": self.vocab_size,
            "stop_words": list(self.stop_words),
            "markup_patterns": list(self.markup_patterns),
            "unit": self.unit,
            "has_dictionary": self.dictionary is not None,
            "token_characters": self.token_characters,
            "group": self.group,
        }


def prepare_dictionary(forms: DataFrame | None) -> tuple[DataFrame | None, int | None]:
    """Clean a raw ``(form, lemma)`` table and bound its size for broadcasting."""
    if forms is None:
        return None, None
    clean = clean_dictionary(forms)
    # The raw table bounds the clean one; counting Parquet rows reads footers only.
    return clean, forms.count()


def prepare_corpus(lines: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Training rows from raw corpus lines: ``doc_id, file_path, line_no, text``.

    Keeps top-level files with extension ``txt`` in any case, counts a
    repeated ``(file_path, line_no)`` once and drops zero-length lines;
    lines of only whitespace stay.  Repeated rows are identical in every
    column, so whole-row ``distinct`` removes them with a hash aggregate.
    The rows are partitioned by ``file_path`` and ``line_no``; counts grouped
    by these need no other shuffle.
    ``doc_id`` is unique by construction: its upper bits hold the partition
    index and its lower bits the row's place in that partition.  ``carry``
    names further columns to keep, such as the collection.
    """
    kept = lines.where(T.is_training_file("file_path") & (F.length("line") > 0)).select(
        "file_path", "line_no", F.col("line").alias("text"), *carry)
    return deal_texts(kept, LINE_KEYS, "text").distinct().select(F.monotonically_increasing_id().alias("doc_id"), "file_path", "line_no", "text", *carry)


def training_line_keys(lines: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """The keys of the rows that :func:`prepare_corpus` returns, found without moving any text."""
    kept = lines.where(T.is_training_file("file_path") & (F.length("line") > 0))
    return kept.select(*LINE_KEYS, *carry).distinct()


def unit_lemma_counts(units: DataFrame, keys: Sequence[str], dictionary: DataFrame | None,
                      dictionary_rows: int | None, stop_words: tuple[str, ...] = ENGLISH_STOP_WORDS,
                      markup_patterns: tuple[str, ...] = ()) -> DataFrame:
    """``keys, lemma, tf``: occurrences of each lemma in each training unit."""
    tokens = prepared_tokens(units, keys, "text", stop_words, markup_patterns)
    tokens = lemmatize(tokens, dictionary, dictionary_rows)
    return tokens.groupBy(*keys, "lemma").agg(F.count(F.lit(1)).alias("tf"))


def lemma_statistics(counts: DataFrame) -> DataFrame:
    """``lemma, term_count, doc_freq`` over all training units."""
    return counts.groupBy("lemma").agg(
        F.sum("tf").cast("bigint").alias("term_count"), F.count(F.lit(1)).alias("doc_freq")
    )


def fit_vocabulary(stats: DataFrame, vocab_size: int = DEFAULT_VOCAB_SIZE) -> DataFrame:
    """Keep the ``vocab_size`` lemmas of highest ``term_count``; ties by lemma.

    ``vocab_id`` is the 0-based position in that order.  Document frequency
    plays no part in the choice.
    """
    if vocab_size < 1:
        raise ValueError(f"vocab_size must be positive, got {vocab_size}")
    numbered = global_row_number(stats, [F.desc("term_count"), F.asc("lemma")], out="_rn")
    return numbered.where(F.col("_rn") <= vocab_size).withColumn("vocab_id", F.col("_rn") - 1).drop("_rn")


def fit_idf(vocabulary: DataFrame, n_units: DataFrame) -> DataFrame:
    """Add ``m`` and ``idf = ln((m + 1) / (doc_freq + 1))`` to the vocabulary.

    ``n_units`` is a one-row, one-column frame holding ``m``, the number of
    training units (including those without any lemma).  It is used as a
    scalar subquery, so the count runs once inside the same plan.
    """
    m = n_units.scalar()
    return vocabulary.withColumn("m", m.cast("bigint")).withColumn(
        "idf", F.log((F.col("m") + 1).cast("double") / (F.col("doc_freq") + 1).cast("double"))
    )


def train_model(units: DataFrame, keys: Sequence[str], forms: DataFrame | None = None,
                vocab_size: int = DEFAULT_VOCAB_SIZE, stop_words: tuple[str, ...] = ENGLISH_STOP_WORDS,
                markup_patterns: tuple[str, ...] = (), unit: str = "line",
                n_units: DataFrame | None = None) -> SummaryModel:
    """Fit the vocabulary and IDF weights on ``units`` (``keys`` + ``text``).

    Rows of ``units`` with the same ``keys`` are one training unit; ``forms``
    is the raw form dictionary or None.  ``n_units`` is a one-row frame with
    the number of units; without it, each row counts as one.  The call counts
    the lemmas and numbers the vocabulary; the weights are computed on use.
    """
    dictionary, dictionary_rows = prepare_dictionary(forms)
    counts = unit_lemma_counts(units, keys, dictionary, dictionary_rows, stop_words, markup_patterns)
    vocabulary = fit_vocabulary(lemma_statistics(counts), vocab_size)
    terms = fit_idf(vocabulary, units.select(F.count(F.lit(1))) if n_units is None else n_units)
    return SummaryModel(
        terms=terms.select(*TERM_COLUMNS),
        dictionary=dictionary,
        dictionary_rows=dictionary_rows,
        vocab_size=vocab_size,
        stop_words=tuple(stop_words),
        markup_patterns=tuple(markup_patterns),
        unit=unit,
        extra={"counts": counts, "terms_with_m": terms},
    )


def train_on_corpus(lines: DataFrame, forms: DataFrame | None = None,
                    vocab_size: int = DEFAULT_VOCAB_SIZE, unit: str = "line",
                    stop_words: tuple[str, ...] = ENGLISH_STOP_WORDS) -> SummaryModel:
    """Train from raw corpus lines (``file_path, line_no, line``).

    ``unit="line"`` makes each training line a unit.  ``unit="file"`` makes
    each training file one unit whose text is its lines joined by spaces;
    see ``docdigest.operators.files_as_units`` for how that join is done
    without building a whole file in one row.
    """
    if unit == "line":
        n_lines = training_line_keys(lines).select(F.count(F.lit(1)))
        return train_model(prepare_corpus(lines), LINE_KEYS, forms, vocab_size, stop_words, unit="line", n_units=n_lines)
    if unit == "file":
        from docdigest.operators.file_units import file_unit_texts

        units, n_files = file_unit_texts(lines)
        return train_model(units, ["file_path"], forms, vocab_size, stop_words, unit="file", n_units=n_files)
    raise ValueError(f"unit must be 'line' or 'file', got {unit!r}")


def without_stop_words(tokens: DataFrame, stop_words: DataFrame, group: str) -> DataFrame:
    """``tokens`` without those that equal a stop word of their ``group``, ignoring case.

    ``stop_words`` has ``group`` and ``word``; a group without words loses none.
    """
    listed = stop_words.select(F.col(group).alias("_group"), F.lower("word").alias("_word")).distinct()
    return tokens.join(bounded_broadcast(listed, None), (F.col(group) == F.col("_group")) & (F.col("token") == F.col("_word")),
                       "left_anti")


def fit_vocabulary_per_group(stats: DataFrame, group: str, vocab_size: int = DEFAULT_VOCAB_SIZE) -> DataFrame:
    """Per ``group``, keep the ``vocab_size`` lemmas of highest term count.

    The numbering is global over ``(group, -term_count, lemma)``; each group's
    first number is subtracted.
    """
    numbered = global_row_number(stats, [F.asc(group), F.desc("term_count"), F.asc("lemma")], out="_rn")
    starts = numbered.groupBy(group).agg((F.min("_rn") - 1).alias("_start"))
    within = numbered.join(bounded_broadcast(starts, None), group).withColumn("vocab_id", F.col("_rn") - F.col("_start") - 1)
    return within.where(F.col("vocab_id") < vocab_size).drop("_rn", "_start")


def fit_terms_per_group(counts: DataFrame, n_units: DataFrame, group: str, vocab_size: int = DEFAULT_VOCAB_SIZE) -> DataFrame:
    """One vocabulary with weights for each value of ``group``, all in one plan.

    ``counts`` has one row per training unit and lemma with ``group`` and
    ``tf``; ``n_units`` has ``group`` and its number of units ``m``.
    """
    stats = counts.groupBy(group, "lemma").agg(
        F.sum("tf").cast("bigint").alias("term_count"), F.count(F.lit(1)).alias("doc_freq"))
    vocab = fit_vocabulary_per_group(stats, group, vocab_size)
    return vocab.join(bounded_broadcast(n_units, None), group).select(
        group, "lemma", "vocab_id", "term_count", "doc_freq",
        F.log((F.col("m") + 1).cast("double") / (F.col("doc_freq") + 1).cast("double")).alias("idf"))


def train_model_per_group(docs: DataFrame, keys: Sequence[str], group: str, stop_words: DataFrame, text: str = "text",
                          vocab_size: int = DEFAULT_VOCAB_SIZE,
                          token_characters: str = T.UNICODE_TOKEN_CHARACTERS) -> SummaryModel:
    """Train a model for every value of the column ``group``, such as a language, in one plan.

    The training units are the lines of the documents, split at ``\\n``, without
    empty ones.  ``docs`` has one row per value of ``keys``, among them
    ``group``.  Every token is its own lemma.  ``stop_words`` has the stop words
    of each group (``group, word``).
    """
    lines = explode_positions(docs, keys, F.split(text, "\n"), "line_pos", "text").where(F.length("text") > 0)
    tokens = prepared_tokens(lines, [*keys, "line_pos"], stop_words=(), characters=token_characters)
    counts = without_stop_words(tokens, stop_words, group).groupBy(*keys, "line_pos", F.col("token").alias("lemma")).agg(
        F.count(F.lit(1)).alias("tf"))
    n_lines = F.size(F.filter(F.split(text, "\n"), lambda line: F.length(line) > 0))
    n_units = docs.groupBy(group).agg(F.sum(F.when(F.col(text).isNotNull(), n_lines).otherwise(0)).alias("m"))
    return SummaryModel(terms=fit_terms_per_group(counts, n_units, group, vocab_size), vocab_size=vocab_size, stop_words=(),
                        token_characters=token_characters, group=group, group_stop_words=stop_words)


def model_terms(model: SummaryModel) -> DataFrame:
    """The vocabulary with ids and weights: ``lemma, vocab_id, idf``."""
    return model.terms.select("lemma", "vocab_id", "idf")
