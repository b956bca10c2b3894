"""Pre-tokenization rules, derived from a tokenizer file, that split text without changing its tokens.

Spark splits the text. The tokenizer library is only used to count the tokens in a single pre-token.
"""

from __future__ import annotations

import base64
import json
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from featureloom.llm.text import words

TokenCounter = Callable[[str], int]

# The byte-level BPE split pattern, which tiktoken rank files do not include.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Characters with the Unicode White_Space property.
_SPACE = r"\x09-\x0D\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
# JVM version of the split pattern: letters, contractions, numbers, other symbols and whitespace.
_PRE_TOKEN = (
    rf" ?\p{{L}}++|'(?:s|t|re|ve|m|ll|d)| ?\p{{N}}++| ?[^\p{{L}}\p{{N}}{_SPACE}]++"
    rf"|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
)
# Fallback for text with code points that are unassigned in the JVM but may be known to the tokenizer. Splits
# only where whitespace follows non-whitespace, which is a pre-token boundary in every Unicode version.
_PRE_TOKEN_RUN = rf"[{_SPACE}]*+[^{_SPACE}]++|[{_SPACE}]++"
_UNASSIGNED = r"\p{Cn}"

_WHITESPACE_CHARS = " \t\n\r"
# The symbol SentencePiece uses to represent a space.
_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
# Every built-in SentencePiece normalisation rule modifies this string.
_NORMALISATION_PROBE = (
    "  A  b\t\N{LATIN SMALL LIGATURE FI}e\N{COMBINING ACUTE ACCENT}\n "
)

_MAX_FILE_BYTES = 64 << 20


@dataclass(frozen=True)
class PreTokenizer:
    """A tokenizer for which a text's token count is the sum of the counts of its pre-tokens.

    Attributes:
        split: Maps non-null text to an array of its pre-tokens, in no particular order.
        definition: The serialised tokenizer sent to executors, read from a file of at most 64 MB.
        load_counter: Builds a function from ``definition`` that counts the tokens in one pre-token.
    """

    split: Callable[[Column], Column]
    definition: bytes
    load_counter: Callable[[bytes], TokenCounter]


def _split_byte_level(text: Column, added: Sequence[str] = ()) -> Column:
    """Split text into byte-level BPE pre-tokens. Each ``added`` token counts as one, so the first replaces them all."""

    def split(segment: Column) -> Column:
        return F.when(
            segment.rlike(_UNASSIGNED), words(segment, _PRE_TOKEN_RUN)
        ).otherwise(words(segment, _PRE_TOKEN))

    if not added:
        return split(text)
    segments = F.split(
        text, "|".join(map(re.escape, sorted(added, key=len, reverse=True)))
    )
    return F.concat(
        F.flatten(F.transform(segments, split)),
        F.array_repeat(F.lit(added[0]), F.size(segments) - 1),
    )


def _split_before_spaces(text: Column) -> Column:
    """Split text into words with their leading spaces. SentencePiece prepends a space to non-empty text."""
    return words(
        F.when(text != "", F.concat(F.lit(" "), text)),
        f"[ {_SPACE_MARK}]++[^ {_SPACE_MARK}]*+",
    )


def _load_json_counter(definition: bytes) -> TokenCounter:
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda pre_token: len(tokenizer.encode(pre_token, add_special_tokens=False))


def _load_tiktoken_counter(definition: bytes) -> TokenCounter:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, definition.strip().splitlines())
    }
    encoding = tiktoken.Encoding(
        "ranks", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda pre_token: len(encoding.encode_ordinary(pre_token))


def _load_sentencepiece_counter(definition: bytes) -> TokenCounter:
    model = SentencePieceProcessor(model_proto=definition)
    # The model restores the stripped leading space, unless the remaining text is empty.
    return lambda pre_token: len(model.encode(pre_token[1:])) or 1


def _ignores_whitespace(counter: TokenCounter) -> bool:
    return all(
        counter(sep) == 0 and counter(f"{sep}a{sep}b") == counter("a") + counter("b")
        for sep in _WHITESPACE_CHARS
    )


def _from_json(definition: bytes) -> PreTokenizer:
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    added = config["added_tokens"]
    contents = [token["content"] for token in added]
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    rewrites_text = config["normalizer"] or pre_tokenizer.get("add_prefix_space")
    has_contextual_tokens = any(
        token["lstrip"] or token["rstrip"] or token["single_word"] for token in added
    )
    if is_byte_level and not rewrites_text and not has_contextual_tokens:
        return PreTokenizer(
            partial(_split_byte_level, added=contents), definition, _load_json_counter
        )
    if set(_WHITESPACE_CHARS).isdisjoint("".join(contents)) and _ignores_whitespace(
        _load_json_counter(definition)
    ):
        return PreTokenizer(
            partial(words, pattern=f"[^{_WHITESPACE_CHARS}]++"),
            definition,
            _load_json_counter,
        )
    raise ValueError(
        "the tokenizer neither is plain byte-level BPE nor drops white space, so its cuts are unknown"
    )


def _from_tiktoken(definition: bytes) -> PreTokenizer:
    return PreTokenizer(_split_byte_level, definition, _load_tiktoken_counter)


def _from_sentencepiece(definition: bytes) -> PreTokenizer:
    model = SentencePieceProcessor(model_proto=definition)
    if model.normalize(_NORMALISATION_PROBE) != f" {_NORMALISATION_PROBE}".replace(
        " ", _SPACE_MARK
    ):
        raise ValueError(
            "the model must put a space before a text and otherwise leave it as it is"
        )
    if any(
        _SPACE_MARK in model.id_to_piece(piece_id).lstrip(_SPACE_MARK)
        for piece_id in range(len(model))
    ):
        raise ValueError(
            "the model has pieces that span words, so its texts cannot be cut"
        )
    return PreTokenizer(_split_before_spaces, definition, _load_sentencepiece_counter)


_READERS = {
    ".json": _from_json,
    ".tiktoken": _from_tiktoken,
    ".model": _from_sentencepiece,
}


def read_tokenizer(path: str) -> PreTokenizer:
    """Load a tokenizer from a local file by extension. Raise ``ValueError`` if its input cannot be split safely.

    - ``.json`` (``tokenizers``): plain byte-level BPE, or any model that drops whitespace between
      words. A special token in the text counts as one token.
    - ``.tiktoken``: ranks for :data:`BYTE_LEVEL_PATTERN`. Special tokens are treated as ordinary text.
    - ``.model`` (``sentencepiece``): a model without normalisation. Special tokens are treated as ordinary text.
    """
    file = Path(path)
    if file.suffix not in _READERS:
        raise ValueError(f"{path} does not end in one of {', '.join(_READERS)}")
    if file.stat().st_size > _MAX_FILE_BYTES:
        raise ValueError(f"{path} is too large to send to every executor")
    return _READERS[file.suffix](file.read_bytes())
