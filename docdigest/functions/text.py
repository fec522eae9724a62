"""Column expressions that prepare raw text for scoring.

Every function here takes and returns a ``Column`` built only from Spark's
built-in functions, so the work stays inside whole-stage code generation and
runs on the executors next to the data.  The rules follow one fixed order:

1. ``shrink_whitespace``: trim and collapse runs of ASCII whitespace.
2. ``strip_markup``: replace every ``<...>`` run by a space, shrink again.
3. ``sentence_array``: cut the clean text at sentence boundaries.
4. ``normalized_token_array``: whitespace tokens, reduced to ``[a-z0-9_]``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from docdigest.functions.stopwords import ENGLISH_STOP_WORDS

# ASCII whitespace: space, tab, line feed, vertical tab, form feed, carriage
# return.  Spelled out because ``\s`` differs between regex engines.
WHITESPACE_RUN = "[ \\t\\n\\x0B\\f\\r]+"

# A markup tag: '<', any run of characters other than '>', then '>'.
TAG_PATTERN = "<[^>]*>"

# Abbreviations after which a period does not end a sentence (case ignored).
ABBREVIATIONS = (
    "Mr.", "Mrs.", "Ms.", "Dr.", "Prof.", "Sr.", "Jr.", "St.", "No.", "vs.",
    "etc.", "Inc.", "Ltd.", "Co.",
)

# Characters that end a sentence, and closing characters that may follow them.
SENTENCE_TERMINATORS = ".!?;"
CLOSING_CHARACTERS = "\"')]"

# Characters kept by token normalization; everything else is deleted.
TOKEN_CHARACTERS = "A-Za-z0-9_"

# The same for texts in any script: letters, marks, decimal digits and "_".
UNICODE_TOKEN_CHARACTERS = r"\p{L}\p{M}\p{Nd}_"

# Markers used while splitting.  Clean text never holds a tab or a newline,
# so both are free to mark protected spaces and boundaries.
_PROTECTED = "\t"
_BOUNDARY = "\n"


def shrink_whitespace(text: Column | str) -> Column:
    """Trim ``text`` and collapse every run of ASCII whitespace to one space.

    Null stays null; empty or all-whitespace text becomes ``''``.  Other
    characters, including non-ASCII spaces, are kept as they are.
    """
    return F.trim(F.regexp_replace(_col(text), WHITESPACE_RUN, " "))


def strip_markup(text: Column | str, extra_patterns: tuple[str, ...] = ()) -> Column:
    """Remove markup tags: shrink, replace each tag by a space, shrink again.

    Matching is leftmost and non-overlapping, and tag names are not checked,
    so ``'x < 3 and y > 2'`` becomes ``'x 2'``.  Entities and script bodies
    stay.  ``extra_patterns`` are further regular expressions replaced by a
    space in the same step.
    """
    replaced = shrink_whitespace(text)
    for pattern in (TAG_PATTERN, *extra_patterns):
        replaced = F.regexp_replace(replaced, pattern, " ")
    return shrink_whitespace(replaced)


def _abbreviation_pattern() -> str:
    words = "|".join(a[:-1].lower() for a in ABBREVIATIONS)
    return f"(?i)(?<=^| )({words})\\. "


def _initialism_pattern() -> str:
    # Two or more single letters each followed by '.', as a whole token.  The
    # token may follow a space or a space already protected by the rule above.
    return "(?<=^|[ \\t])((?:\\p{L}\\.){2,}) "


def _boundary_pattern() -> str:
    terminators = "".join("\\" + c for c in SENTENCE_TERMINATORS)
    closers = "".join("\\" + c for c in CLOSING_CHARACTERS)
    return f"([{terminators}][{closers}]*) "


def sentence_array(clean: Column | str) -> Column:
    """Split clean text into an array of sentences, in text order.

    A boundary is the single space after a run of ``. ! ? ;`` and any
    directly following closing quotes or brackets, unless the token that
    ends there is a listed abbreviation or a dotted initialism such as
    ``U.S.``.  Null or empty text gives an empty array.  Joining the result
    with single spaces gives the input back.
    """
    c = _col(clean)
    protected = F.regexp_replace(c, _abbreviation_pattern(), "$1." + _PROTECTED)
    protected = F.regexp_replace(protected, _initialism_pattern(), "$1" + _PROTECTED)
    marked = F.regexp_replace(protected, _boundary_pattern(), "$1" + _BOUNDARY)
    pieces = F.transform(F.split(marked, _BOUNDARY), lambda s: F.translate(s, _PROTECTED, " "))
    return F.when(c.isNull() | (c == ""), F.array().cast("array<string>")).otherwise(pieces)


def token_array(sentence: Column | str) -> Column:
    """Whitespace tokens of a clean sentence; empty array for empty text."""
    c = _col(sentence)
    return F.when(c == "", F.array().cast("array<string>")).otherwise(F.split(c, " "))


def normalize_token(token: Column | str, characters: str = TOKEN_CHARACTERS) -> Column:
    """Delete every character outside the class ``characters`` (ASCII letters, digits, ``_``); lower-case."""
    return F.lower(F.regexp_replace(_col(token), f"[^{characters}]", ""))


def normalized_token_array(clean: Column | str, characters: str = TOKEN_CHARACTERS) -> Column:
    """Normalized tokens of clean text, positions kept, empty strings included.

    Deleting characters never creates or removes a space, so normalizing the
    whole text at once and splitting afterwards gives, position by position,
    the same tokens as normalizing each token alone.  Tokens left empty show
    up as ``''`` and are dropped by the caller, which keeps the gaps in
    ``token_pos`` that per-token normalization would leave.  Empty text
    gives ``['']`` and null gives null; both yield no tokens.
    """
    kept = F.lower(F.regexp_replace(_col(clean), f"[^{characters} ]", ""))
    return F.split(kept, " ")


def is_stop_word(token: Column | str, stop_words: tuple[str, ...] = ENGLISH_STOP_WORDS) -> Column:
    """True when the token equals a stop word, ignoring case."""
    return F.lower(_col(token)).isin(*[w.lower() for w in stop_words])


def content_tokens(clean: Column | str, stop_words: tuple[str, ...] = ENGLISH_STOP_WORDS) -> Column:
    """Normalized tokens of clean text without empty tokens and stop words."""
    return F.filter(
        normalized_token_array(clean),
        lambda t: (t != "") & ~t.isin(*[w.lower() for w in stop_words]),
    )


def is_training_file(path: Column | str) -> Column:
    """Top-level path (no ``/``) whose extension is ``txt`` in any letter case."""
    p = _col(path)
    return ~p.contains("/") & F.lower(p).endswith(".txt")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
