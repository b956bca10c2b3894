"""Per-document text statistics, computed row by row without a shuffle."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureloom.functions.evaluation import bind_once, build_struct, evaluate_once
from featureloom.llm.corpus import prepare_documents
from featureloom.llm.staging import stage
from featureloom.llm.text import has_word, words

REPEAT_WINDOW = 3

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    *("the", "of", "and", "to", "a", "in", "is", "that", "it", "for", "with", "was"),
    *("der", "die", "und", "den", "von", "zu", "das", "mit", "ist", "nicht"),
    *("de", "la", "le", "et", "les", "des", "un", "du", "une", "est"),
    *("que", "el", "en", "y", "los", "del", "se", "las", "por", "con"),
)

# Most text is lowercase letters and spaces. Collapsing each such run to one letter gives a much shorter
# string to scan without changing the match counts of the patterns below.
_PLAIN_RUN = r"\p{Ll}[ \p{Ll}]*\p{Ll}"
_PATTERN_COUNTS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_non_letters": r"[^\p{L}\s\p{M}]",
    "n_letterless_words": r"(?<!\S)[^\p{L}\s]++(?!\S)",
    "n_outbursts": r"[!?]{2,}",
    "n_ended_lines": r"""[.!?…。！？]["'”’»)]?[^\S\n]*+(?![^\n])""",
}


def _filter_adjacent_duplicates(
    sorted_array: Column, is_equal: Callable[[Column, Column], Column]
) -> Column:
    """Keep the elements of a sorted array that match an adjacent element according to ``is_equal``."""

    def has_duplicate(item: Column, index: Column) -> Column:
        return is_equal(item, F.get(sorted_array, index - 1)) | is_equal(
            item, F.get(sorted_array, index + 1)
        )

    return F.filter(sorted_array, has_duplicate)


def _window_tokens(tokens: Column, start: Column) -> list[Column]:
    """Return the n-gram at ``start``. N-grams truncated by the end of the text have unique lengths, so never match."""
    return [F.get(tokens, start + offset) for offset in range(REPEAT_WINDOW)]


def _window_codes(tokens: Column) -> Column:
    """Return a sorted array of longs, each packing an n-gram's hash (high bits) and start index (low bits)."""

    def encode_ngram(word: Column, start: Column) -> Column:
        return F.shiftleft(
            F.xxhash64(word, *_window_tokens(tokens, start)[1:]), 32
        ).bitwiseOR(start)

    return F.sort_array(F.transform(tokens, encode_ngram))


def _count_repeated_words(tokens: Column, codes: Column) -> Column:
    """Count the words covered by a repeated n-gram. Hash matches are verified by text to rule out collisions."""

    def decode_ngram(code: Column) -> Column:
        start = code.bitwiseAND((1 << 32) - 1).cast("int")
        return build_struct(
            {"words": F.concat_ws(" ", *_window_tokens(tokens, start)), "start": start}
        )

    def count_covered_words(ngrams: Column) -> Column:
        starts = _filter_adjacent_duplicates(
            ngrams, lambda left, right: left["words"] == right["words"]
        )["start"]
        spans = F.transform(
            starts,
            lambda start: F.array(*(start + offset for offset in range(REPEAT_WINDOW))),
        )
        return F.size(F.array_distinct(F.flatten(spans)))

    candidates = _filter_adjacent_duplicates(
        codes, lambda left, right: F.shiftright(left.bitwiseXOR(right), 32) == 0
    )
    return bind_once(
        F.sort_array(F.transform(candidates, decode_ngram)), count_covered_words
    )


def text_statistics(docs: DataFrame) -> DataFrame:
    """Return a materialized table of ``doc_id`` and the counts below as longs, all 0 for empty or null text.

    Words are split on ASCII whitespace. Lines are split on line feeds and count only if they contain a word.

    - ``n_words``, ``n_distinct_words``, ``n_stop_words``, ``n_letterless_words``.
    - ``n_repeat_words``: words in trigrams that occur more than once, including the first occurrence.
    - ``n_lines``, ``n_dup_lines`` (duplicates of an earlier line), ``n_ended_lines`` (with terminal punctuation).
    - ``word_chars``: code points in words, including ``n_symbols``, ``n_capitals`` and ``n_non_letters``.
    - ``n_outbursts``: runs of two or more exclamation or question marks.
    """
    text = F.col("text")
    tokens = F.col("words")
    lines = F.col("lines")
    collapsed_text = F.col("outline")
    tokenized = prepare_documents(docs).withColumn("words", evaluate_once(words(text)))
    tokenized = tokenized.withColumns(
        {
            "codes": _window_codes(tokens),
            "lines": F.filter(F.split(text, "\n"), has_word),
            "outline": F.regexp_replace(text, _PLAIN_RUN, "a"),
        }
    )
    counts = {
        "n_words": F.size(tokens),
        "word_chars": F.length(F.concat_ws("", tokens)),
        "n_distinct_words": F.size(F.array_distinct(tokens)),
        "n_stop_words": F.size(F.filter(tokens, lambda word: word.isin(*STOP_WORDS))),
        "n_repeat_words": _count_repeated_words(tokens, F.col("codes")),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        **{
            name: F.regexp_count(collapsed_text, F.lit(pattern))
            for name, pattern in _PATTERN_COUNTS.items()
        },
    }
    return stage(
        tokenized.select(
            "doc_id",
            *(count.cast("long").alias(name) for name, count in counts.items()),
        )
    )


def count_ratio(numerator: str, denominator: str) -> Column:
    """Return the ratio of a count to its total, or 0 when the total is 0."""
    return F.col(numerator) / F.greatest(F.col(denominator), F.lit(1))


def lexical_diversity() -> Column:
    """Return the log type-token ratio (log distinct words / log total words), which varies little with text length."""
    return F.log1p("n_distinct_words") / F.log1p(F.greatest(F.col("n_words"), F.lit(1)))
