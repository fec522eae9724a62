"""Text preparation as DataFrame operators over whole tables of documents.

Each operator keeps the caller's key columns, so documents of any source
(article revisions, corpus lines, web pages, conversations) go through the
same steps.  All work is done with built-in expressions and generators; the
only join is the lemma lookup, which broadcasts the dictionary after its
size has been checked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docdigest.functions import text as T
from docdigest.functions.stopwords import ENGLISH_STOP_WORDS
from docdigest.operators.util import bounded_broadcast


def shrink_whitespace(docs: DataFrame, keys: Sequence[str], text: str = "text", out: str = "text") -> DataFrame:
    """``keys`` plus ``out`` = the text trimmed with whitespace runs collapsed."""
    return docs.select(*keys, T.shrink_whitespace(text).alias(out))


def strip_markup(docs: DataFrame, keys: Sequence[str], text: str = "text", out: str = "clean",
                 extra_patterns: tuple[str, ...] = ()) -> DataFrame:
    """``keys`` plus ``out`` = the text with markup tags replaced by spaces."""
    return docs.select(*keys, T.strip_markup(text, extra_patterns).alias(out))


def explode_positions(df: DataFrame, keep: Sequence[str], array, pos: str, value: str) -> DataFrame:
    """``keep`` plus one row per element of ``array`` with its 0-based position.

    An outer generator followed by a null filter gives the same rows as
    ``posexplode`` but stops Spark from inferring a ``size(array) > 0``
    filter, which it would push below shuffles and evaluate twice; for text
    arrays built by regular expressions that doubles the costliest work.
    """
    out = df.select(*keep, F.posexplode_outer(array).alias(pos, value))
    return out.where(F.col(pos).isNotNull()).withColumn(pos, F.col(pos).cast("bigint"))


def split_sentences(clean_docs: DataFrame, keys: Sequence[str], clean: str = "clean") -> DataFrame:
    """One row per sentence: ``keys, sentence_pos, sentence`` in text order."""
    return explode_positions(clean_docs, keys, T.sentence_array(clean), "sentence_pos", "sentence")


def tokenize(sentences: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per whitespace token, with ``sentence_pos`` and ``token_pos``."""
    return explode_positions(sentences, [*keys, "sentence_pos"], T.token_array("sentence"), "token_pos", "token")


def normalize_tokens(tokens: DataFrame, characters: str = T.TOKEN_CHARACTERS) -> DataFrame:
    """Reduce each token to ``characters`` in lower case (``[a-z0-9_]``) and drop tokens left empty."""
    return tokens.withColumn("token", T.normalize_token("token", characters)).where(F.col("token") != "")


def remove_stop_words(tokens: DataFrame, stop_words: tuple[str, ...] = ENGLISH_STOP_WORDS) -> DataFrame:
    """Drop every token equal to a stop word, ignoring case; others are unchanged."""
    return tokens.where(~T.is_stop_word("token", stop_words))


def clean_dictionary(forms: DataFrame) -> DataFrame:
    """Resolve a raw ``(form, lemma)`` table to one lemma per exact form.

    The smallest distinct lemma in code-point order wins; ``n_lemmas`` tells
    how many distinct lemmas the form had.  Partial aggregation runs before
    the shuffle, so repeated or hot forms cost little.
    """
    return forms.where(F.col("form").isNotNull() & F.col("lemma").isNotNull()).groupBy("form").agg(
        F.min("lemma").alias("lemma"), F.count_distinct("lemma").alias("n_lemmas")
    )


def lookup_dictionary(dictionary: DataFrame, characters: str = T.TOKEN_CHARACTERS) -> DataFrame:
    """The part of a clean dictionary that normalized tokens can ever hit.

    Forms that normalization would change are dropped before the dictionary
    is broadcast.
    """
    same = (F.col("form") != "") & (T.normalize_token("form", characters) == F.col("form"))
    return dictionary.where(same).select("form", "lemma")


def lemmatize(tokens: DataFrame, dictionary: DataFrame | None, dictionary_rows: int | None = None,
              characters: str = T.TOKEN_CHARACTERS) -> DataFrame:
    """Add ``lemma``: the dictionary lemma of the token, or the token itself.

    ``dictionary`` must hold one row per form (see ``clean_dictionary``).  It
    is broadcast when ``dictionary_rows`` (or its counted size) is small
    enough, and joined with a shuffle otherwise.
    """
    if dictionary is None:
        return tokens.withColumn("lemma", F.col("token"))
    d = lookup_dictionary(dictionary, characters).withColumnRenamed("lemma", "_dict_lemma")
    d = bounded_broadcast(d, dictionary_rows)
    return (
        tokens.join(d, tokens["token"] == d["form"], "left")
        .withColumn("lemma", F.coalesce("_dict_lemma", "token"))
        .drop("form", "_dict_lemma")
    )


def prepared_tokens(docs: DataFrame, keys: Sequence[str], text: str = "text",
                    stop_words: tuple[str, ...] = ENGLISH_STOP_WORDS,
                    extra_patterns: tuple[str, ...] = (), characters: str = T.TOKEN_CHARACTERS) -> DataFrame:
    """Content tokens of whole documents: ``keys, token_pos, token``.

    Sentence boundaries never change which tokens a text holds, so corpus
    training skips sentence splitting and normalizes each text at once.
    ``token_pos`` counts all whitespace tokens of the clean text.
    """
    # Clean once in its own projection so the generator does not repeat it.
    clean = docs.select(*keys, T.strip_markup(text, extra_patterns).alias("_clean"))
    tokens = explode_positions(clean, keys, T.normalized_token_array("_clean", characters), "token_pos", "token")
    return tokens.where((F.col("token") != "") & ~F.col("token").isin(*[w.lower() for w in stop_words]))


def lemma_arrays(docs: DataFrame, keys: Sequence[str], dictionary: DataFrame | None,
                 dictionary_rows: int | None = None, text: str = "text",
                 stop_words: tuple[str, ...] = ENGLISH_STOP_WORDS) -> DataFrame:
    """One row per document: its lemmas in order, repeats kept, ``[]`` when none.

    Tokens come out of ``posexplode_outer`` so a document without any still
    keeps one row and ends with an empty array, never null.  Grouping is on
    the document keys, which the exploded rows share with their source row.
    """
    clean = docs.select(*keys, T.strip_markup(text).alias("_clean"))
    kept = T.content_tokens("_clean", stop_words)
    rows = clean.select(*keys, F.posexplode_outer(kept).alias("token_pos", "token"))
    rows = lemmatize(rows, dictionary, dictionary_rows)
    ordered = F.array_sort(
        F.collect_list(F.when(F.col("token_pos").isNotNull(), F.struct("token_pos", "lemma")))
    )
    return rows.groupBy(*keys).agg(F.transform(ordered, lambda s: s["lemma"]).alias("lemmas"))
