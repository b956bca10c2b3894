"""A positional inverted index with phrase and proximity search, using only DataFrame operations.

The index is partitioned by document: each file holds the postings of a subset of documents, sorted by term.
Building it requires no shuffle, frequent terms are spread across all files, and new documents add new files.
Terms are stored as 64-bit word hashes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featureloom.llm.corpus import prepare_documents
from featureloom.llm.joins import lookup
from featureloom.llm.staging import stage
from featureloom.llm.text import ascii_lower, words
from featureloom.sources.files import Location
from featureloom.sources.scratch import temporary_dir

# A token is a run of ASCII alphanumerics and non-ASCII characters. Java matches listed characters faster than ranges.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_TOKEN = f"[^{_SEPARATORS}]+"
_POSTINGS_SCHEMA = "term long, doc_id long, position int"
_CANDIDATE_KEYS = ("phrase_id", "doc_id", "start")


def tokens(text: Column) -> Column:
    """Tokenize text for indexing: split on non-alphanumeric ASCII characters and lowercase A-Z."""
    return F.transform(words(text, _TOKEN), ascii_lower)


@dataclass(frozen=True)
class PositionalIndex:
    """A positional inverted index over a corpus.

    Attributes:
        postings: ``term``, ``doc_id`` and zero-based ``position`` of every word. A document without
            words has one row with a null term and position.
    """

    postings: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, path: str) -> PositionalIndex:
        """Index every word in ``docs`` and write the postings to the new directory ``path``."""
        doc_words = prepare_documents(docs).select(
            "doc_id",
            F.posexplode_outer(words(F.col("text"), _TOKEN)).alias("position", "word"),
        )
        term = F.when(F.col("word").isNotNull(), F.xxhash64(ascii_lower(F.col("word"))))
        postings = doc_words.select(term.alias("term"), "doc_id", "position")
        postings.sortWithinPartitions("term").write.parquet(path, compression="zstd")
        return cls.open(docs.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> PositionalIndex:
        """Open an existing index at ``path``."""
        return cls(spark.read.schema(_POSTINGS_SCHEMA).parquet(path))

    def lengths(self) -> DataFrame:
        """Return ``doc_id`` and ``n_words`` for every document."""
        return self.postings.groupBy("doc_id").agg(F.count("position").alias("n_words"))

    def search(self, phrases: DataFrame, slack: int = 0) -> DataFrame:
        """Find all occurrences of ``phrases``, a table of unique ``phrase_id`` and ``words`` from :func:`tokens`.

        Each occurrence of a phrase's rarest word determines the expected positions of its other words. The
        phrase matches if every word is within ``slack`` of its expected position. Returns ``phrase_id``,
        ``doc_id``, the ``first`` and ``last`` position of the closest matching words, and an ``is_exact`` flag.

        The posting lists of the two rarest words are intersected first, so the long lists of common words
        are read only for the remaining documents. An empty phrase matches nothing.
        """
        if slack < 0:
            raise ValueError("slack cannot be negative")
        with temporary_dir(phrases.sparkSession, "search") as work_dir:
            terms = self._by_rarity(phrases, work_dir)
            rarest = lookup(
                self.postings,
                terms.filter("rarity = 1").select("term", "phrase_id", "offset"),
                ["term"],
            )
            candidates = rarest.select(
                "phrase_id", "doc_id", F.expr("position - offset").alias("start")
            )

            second_rarest = terms.filter("rarity = least(2, length)")
            pair_matches = _intersect_postings(
                candidates, second_rarest, self.postings, slack
            )
            pruned_candidates = stage(
                pair_matches.select(*_CANDIDATE_KEYS).distinct(), work_dir
            )

            pruned_postings = lookup(
                self.postings,
                pruned_candidates.select("doc_id").distinct(),
                ["doc_id"],
                "semi",
            )
            return stage(
                _filter_complete_matches(
                    _intersect_postings(
                        pruned_candidates, terms, pruned_postings, slack
                    )
                )
            )

    def _by_rarity(self, phrases: DataFrame, work_dir: Location) -> DataFrame:
        """Return each phrase's ``length`` and its terms, with ``offset`` and ``rarity`` rank (1 is the rarest)."""
        exploded = phrases.select(
            "phrase_id",
            F.size("words").alias("length"),
            F.posexplode("words").alias("offset", "word"),
        )
        terms = stage(
            exploded.select(
                "phrase_id", "length", "offset", F.xxhash64("word").alias("term")
            ),
            work_dir,
        )
        frequencies = _get_posting_lists(self.postings, terms).groupBy("term").count()
        rarity_window = Window.partitionBy("phrase_id").orderBy(
            F.asc_nulls_first("count"), "offset"
        )
        term_counts = lookup(terms, stage(frequencies, work_dir), ["term"], "left")
        return stage(
            term_counts.withColumn("rarity", F.row_number().over(rarity_window)).drop(
                "count"
            ),
            work_dir,
        )


def _get_posting_lists(postings: DataFrame, terms: DataFrame) -> DataFrame:
    return lookup(postings, terms.select("term").distinct(), ["term"], "semi")


def _intersect_postings(
    candidates: DataFrame, terms: DataFrame, postings: DataFrame, slack: int
) -> DataFrame:
    """Return the occurrences of each candidate's ``terms`` within ``slack`` of their expected positions."""
    candidate_terms = lookup(candidates, terms.drop("rarity"), ["phrase_id"])
    shifted = candidate_terms.withColumn(
        "shift", F.explode(F.sequence(F.lit(-slack), F.lit(slack)))
    )
    probes = shifted.withColumn("position", F.expr("start + offset + shift"))
    return probes.join(
        _get_posting_lists(postings, terms), ["doc_id", "position", "term"], "semi"
    )


def _filter_complete_matches(term_matches: DataFrame) -> DataFrame:
    """Keep the candidates for which every word matched, using each word's closest occurrence."""
    nearest = term_matches.groupBy(*_CANDIDATE_KEYS, "length", "offset").agg(
        F.expr("min_by(shift, 3 * abs(shift) + sign(shift)) AS shift")
    )
    position = F.expr("start + offset + shift")
    matches = nearest.groupBy(*_CANDIDATE_KEYS, "length").agg(
        F.count("*").alias("found"),
        F.min(position).alias("first"),
        F.max(position).alias("last"),
        F.bool_and(F.col("shift") == 0).alias("is_exact"),
    )
    return matches.filter("found = length").select(
        "phrase_id", "doc_id", "first", "last", "is_exact"
    )
