"""Column expressions for word tokenization and lowercasing."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# A run of characters other than ASCII whitespace. ``bytes.split`` produces the same words in Python.
WORD_PATTERN = r"\S+"


def ascii_lower(word: Column) -> Column:
    """Lowercase A-Z in ``word``, leaving all other characters unchanged."""
    # F.translate is slow, so use it only for the few words that mix A-Z with non-ASCII characters.
    translated = F.translate(word, string.ascii_uppercase, string.ascii_lowercase)
    is_ascii = F.octet_length(word) == F.length(word)
    return (
        F.when(is_ascii, F.lower(word))
        .when(word.rlike("[A-Z]"), translated)
        .otherwise(word)
    )


def words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Return all matches of ``pattern`` in ``text`` as an array. Null text gives an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), 0)


def has_word(text: Column) -> Column:
    """Return whether ``text`` contains any character other than ASCII whitespace."""
    return text.rlike(WORD_PATTERN)
