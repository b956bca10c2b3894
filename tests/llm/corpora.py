"""Helpers for building small test corpora. All words and documents are synthetic."""

from __future__ import annotations

import random
from collections.abc import Callable, Hashable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_df_from_ddl

# Column names that the operators use internally, added to test inputs to detect name collisions.
CONFLICTING_COLUMNS = (
    "doc",
    "row",
    "rank",
    "words",
    "lines",
    "size",
    "count",
    "score",
    "n_words",
    "position",
    "root",
    "_salt",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two WORDS",
    "ÉCOLE École école İstanbul Straße \N{KELVIN SIGN}elvin",
    "no\N{NO-BREAK SPACE}break\x85next\x1cfile\N{LINE SEPARATOR}line \x00 zero",
    "\N{GRINNING FACE}\N{GRINNING FACE} 漢字かな #1 <a|b> 50% *$&\r\n\r\nlast line\n",
    "again " * 300,
]

_SYLLABLES = "ba co di fu ga he ki lo mu na pe ri so tu va we xi yo zu an".split()
_FUNCTION_WORDS = "the of and to a in is".split()


def generate_words(rng: random.Random, count: int) -> list[str]:
    """Generate ``count`` random words, about a quarter of which are stop words."""
    return [
        (
            rng.choice(_FUNCTION_WORDS)
            if rng.random() < 0.25
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(count)
    ]


def generate_prose(
    rng: random.Random, num_lines: int = 4, words_per_line: int = 25
) -> str:
    return "\n".join(
        " ".join(generate_words(rng, words_per_line)).capitalize() + "."
        for _ in range(num_lines)
    )


def replace_random_words(
    rng: random.Random, words: Sequence[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with new words substituted at ``num_edits`` random positions."""
    edit_positions = set(rng.sample(range(len(words)), num_edits))
    return [
        f"new{rng.randrange(10**5)}" if position in edit_positions else word
        for position, word in enumerate(words)
    ]


def split(text: str | None) -> list[bytes]:
    """Tokenize ``text`` on ASCII whitespace, lowercasing ASCII letters only."""
    return (text or "").encode().lower().split()


def make_documents_df(
    spark: SparkSession, texts: Sequence[str | None], sources: Sequence[str | None] = ()
) -> DataFrame:
    """Build a multi-partition DataFrame of ``texts`` with list indices as IDs, plus ``CONFLICTING_COLUMNS``."""
    rows = [
        (doc_id, text, sources[doc_id] if sources else None)
        for doc_id, text in enumerate(texts)
    ]
    return _add_conflicting_columns(
        make_df_from_ddl(spark, "doc_id long, text string, source string", rows)
    )


def add_duplicate_and_null_ids(docs: DataFrame) -> DataFrame:
    """Append rows that must not affect results: an exact duplicate, a duplicate ID with null text and a null ID."""
    first_doc = docs.filter("doc_id = 0")
    null_text_doc = first_doc.withColumn("text", F.lit(None).cast("string"))
    return (
        docs.union(first_doc)
        .union(null_text_doc)
        .union(first_doc.withColumn("doc_id", F.lit(None).cast("long")))
        .coalesce(3)
    )


def _add_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns(
        {name: F.lit(f"own {name}") for name in CONFLICTING_COLUMNS}
    )


def reference_connected_components(
    nodes: Sequence[Hashable], are_linked: Callable[[Hashable, Hashable], bool]
) -> dict:
    """Map each node to the first node of its connected component, using brute-force pairwise comparison."""
    labels = {node: index for index, node in enumerate(nodes)}
    for left, right in combinations(nodes, 2):
        if labels[left] != labels[right] and are_linked(left, right):
            low, high = sorted((labels[left], labels[right]))
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return {node: nodes[label] for node, label in labels.items()}
