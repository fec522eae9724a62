"""Column expressions: text cleaning, sentence splitting, tokens, statistics."""

from docdigest.functions.stopwords import ENGLISH_STOP_WORDS
from docdigest.functions.text import (
    content_tokens,
    is_stop_word,
    is_training_file,
    normalize_token,
    normalized_token_array,
    sentence_array,
    shrink_whitespace,
    strip_markup,
    token_array,
)

__all__ = [
    "ENGLISH_STOP_WORDS",
    "content_tokens",
    "is_stop_word",
    "is_training_file",
    "normalize_token",
    "normalized_token_array",
    "sentence_array",
    "shrink_whitespace",
    "strip_markup",
    "token_array",
]
