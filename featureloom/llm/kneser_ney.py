"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1998) for perplexity scoring.

Text is split on ASCII whitespace, ASCII letters are lowercased, and one end token is appended per text.
All n-grams are kept, with no pruning, sampling or quantisation. The model is a directory of sorted hash
arrays that workers memory-map, so scoring needs no shuffle and each host caches a page only once.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass
from urllib.parse import unquote, urlsplit

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureloom.llm.corpus import prepare_documents
from featureloom.llm.hash_arrays import MappedTable
from featureloom.llm.ngram_counts import (
    CONTEXT_WIDTH,
    START,
    WORD_WIDTH,
    count_ngrams_of_order,
    count_words,
    partition_ngrams,
    encode,
    sum_shard_stats,
)
from featureloom.llm.staging import stage
from featureloom.llm.word_arrays import (
    CHUNK_BYTES,
    split_batches,
    hash_sequences,
    sliding_window_views,
)
from featureloom.operators.rows import union_by_name
from featureloom.sources.files import Location
from featureloom.sources.scratch import temporary_dir

# Discounts for counts of 1, 2 and 3+, used when the corpus is too small or too regular to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_METADATA_FILE = "model.json"
_VOCABULARY_LEVEL = 0
_NUM_WAVES = 2
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, unigram_score double, score double"
)


def estimate_discounts(counts_of_counts: Sequence[int]) -> tuple[float, ...]:
    """Estimate the three discounts for one order from the number of n-grams with counts of 1, 2, 3 and 4."""
    if not all(counts_of_counts):
        return FALLBACK_DISCOUNTS
    ratio = counts_of_counts[0] / (counts_of_counts[0] + 2 * counts_of_counts[1])
    discounts = tuple(
        k - (k + 1) * ratio * counts_of_counts[k] / counts_of_counts[k - 1]
        for k in (1, 2, 3)
    )
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def _table_width(level: int, order: int) -> int:
    return (
        WORD_WIDTH
        if level == _VOCABULARY_LEVEL
        else 1 if level == order else 1 + CONTEXT_WIDTH
    )


def _table_uri(model_uri: str, model_id: str, level: int) -> str:
    """Return a table's directory URI. The basename must be unique because ``SparkFiles`` resolves by basename."""
    return f"{model_uri}/order-{level}-{model_id}"


def _make_table_loader(
    spark: SparkSession, uri: str, n_shards: int, width: int
) -> Callable[[], MappedTable]:
    """Return a loader that memory-maps a table in a task: in place on a shared mount, else from the executor's copy."""
    parsed_uri = urlsplit(uri)
    if parsed_uri.scheme == "file":
        return lambda: MappedTable(unquote(parsed_uri.path), n_shards, width)
    spark.sparkContext.addFile(uri, recursive=True)
    return lambda: MappedTable(
        SparkFiles.get(parsed_uri.path.rpartition("/")[2]), n_shards, width
    )


def _interpolate_probabilities(
    ids: np.ndarray,
    token_indices: np.ndarray,
    tables: Sequence[MappedTable],
    discounts_by_order: Sequence[Sequence[float]],
    empty_context: Sequence[int],
    vocab_size: int,
) -> np.ndarray:
    """Return the probability of each token in ``ids[token_indices]``, skipping start tokens.

    Interpolation starts from the uniform distribution and proceeds from the lowest order to the highest.
    """
    tokens = ids[token_indices]
    positions = np.flatnonzero(tokens != START)
    probabilities = np.full(len(positions), 1 / (vocab_size + 1))
    contexts = np.array([empty_context])
    context_codes = 0
    for level, (table, discounts) in enumerate(
        zip(tables, discounts_by_order, strict=True), start=1
    ):
        if level == 1:
            entries, codes = table.coded(hash_sequences([ids]))
            codes = codes[token_indices]
        else:
            entries, codes = table.coded(
                hash_sequences(sliding_window_views(tokens, level))
            )
        counts = entries[:, 0]
        context_totals = contexts[:, 0].take(context_codes)
        discounted_counts = (counts - np.array([0, *discounts])[np.minimum(counts, 3)])[
            codes[positions - (level - 1)]
        ]
        backoff_mass = (contexts[:, 1:] @ np.array(discounts))[context_codes]
        np.divide(
            discounted_counts + backoff_mass * probabilities,
            context_totals,
            out=probabilities,
            where=context_totals > 0,
        )
        if level < len(tables):
            contexts = entries[:, 1:]
            context_codes = codes[positions - level]
    return probabilities


@dataclass(frozen=True)
class KneserNeyModel:
    """A trained Kneser-Ney language model.

    Attributes:
        uri: The model directory.
        model_id: Unique id that distinguishes this model's tables from others, even if the directory is moved.
        order: The maximum n-gram length.
        shards: The number of hash arrays per table.
        tokens: The number of training tokens.
        words: The vocabulary size (number of distinct training tokens).
        discounts: The discounts for counts of 1, 2 and 3+, for each order starting at 1.
        empty_context: The total unigram count, followed by the number of unigrams with counts of 1, 2 and 3+.
    """

    uri: str
    model_id: str
    order: int
    shards: int
    tokens: int
    words: int
    discounts: Sequence[Sequence[float]]
    empty_context: Sequence[int]

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        path: str,
        *,
        order: int = 3,
        shard_bytes: int = CHUNK_BYTES,
    ) -> KneserNeyModel:
        """Train on all of ``docs`` and save to the new shared directory ``path``, one shard per ``shard_bytes`` of text."""
        spark = docs.sparkSession
        model_dir = Location(docs.sparkSession, path)
        if order < 1:
            raise ValueError("the order must be at least 1")
        if model_dir.names():
            raise FileExistsError(path)
        docs = prepare_documents(docs)
        corpus_bytes = docs.agg(F.sum(F.octet_length("text") + 1)).collect()[0][0] or 0
        # Use an odd shard count so that a hash's shard id is independent of its stored bits.
        n_shards = corpus_bytes // shard_bytes | 1
        model_id = uuid.uuid4().hex
        with temporary_dir(spark, "ngrams") as work_dir:
            vocab_uri = _table_uri(model_dir.uri, model_id, _VOCABULARY_LEVEL)
            n_tokens, vocab_size, *_ = sum_shard_stats(
                stage(count_words(docs, n_shards, vocab_uri), work_dir)
            )
            blocks_df = partition_ngrams(
                docs,
                order,
                n_shards,
                _make_table_loader(spark, vocab_uri, n_shards, WORD_WIDTH),
            )
            discounts = []
            for level in range(order, 0, -1):
                width, uri = _table_width(level, order), _table_uri(
                    model_dir.uri, model_id, level
                )
                # Shuffle staged blocks in waves to avoid holding a second full copy on disk.
                n_waves = 1 if level == order else _NUM_WAVES
                waves = [
                    range(first_shard, n_shards, n_waves)
                    for first_shard in range(min(n_waves, n_shards))
                ]
                blocks_df = union_by_name(
                    *(
                        stage(
                            count_ngrams_of_order(blocks_df, level, width, wave, uri),
                            work_dir,
                        )
                        for wave in waves
                    )
                )
                total_count, n_entries, *counts_of_counts = sum_shard_stats(blocks_df)
                discounts.insert(0, estimate_discounts(counts_of_counts))
        n_singletons, n_doubletons = counts_of_counts[:2]
        empty_context = (
            total_count,
            n_singletons,
            n_doubletons,
            n_entries - n_singletons - n_doubletons,
        )
        model = cls(
            model_dir.uri,
            model_id,
            order,
            n_shards,
            n_tokens,
            vocab_size,
            discounts,
            empty_context,
        )
        (model_dir / _METADATA_FILE).publish_text(json.dumps(asdict(model)))
        return model

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> KneserNeyModel:
        """Load the model at ``path``. The directory may have been moved or copied since training."""
        model_dir = Location(spark, path)
        return cls(
            **json.loads((model_dir / _METADATA_FILE).read_text())
            | {"uri": model_dir.uri}
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Score ``docs``, returning one row per ``doc_id`` with the following columns.

        - ``n_tokens`` and ``n_known``: the number of tokens, and how many of them were seen in training.
        - ``score`` and ``perplexity``: the log10 probability of the text, and its per-token perplexity.
        - ``unigram_score``: the log10 probability under an add-one smoothed unigram model, as a baseline.

        An empty or null text is scored as just the end token. All out-of-vocabulary words share one
        vocabulary entry, so a model trained on no documents scores every text as 0. See :mod:`featureloom.llm`
        for how null and duplicate ids, extra columns and empty tables are handled, in both training and scoring.
        """
        spark = docs.sparkSession
        table_loaders = [
            _make_table_loader(
                spark,
                _table_uri(self.uri, self.model_id, level),
                self.shards,
                _table_width(level, self.order),
            )
            for level in range(self.order + 1)
        ]
        n_train_tokens = self.tokens
        vocab_size = self.words
        discounts = self.discounts
        empty_context = self.empty_context

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            vocabulary, *tables = (load_table() for load_table in table_loaders)
            for chunk in split_batches(batches):
                ids, counts, token_indices, lengths = encode(
                    chunk["text"], vocabulary, len(tables)
                )
                scored_indices = token_indices[(ids != START)[token_indices]]
                token_metrics = {
                    "n_known": (counts > 0)[scored_indices].astype(np.int64),
                    "unigram_score": np.log10(
                        (counts + 1) / (n_train_tokens + vocab_size + 1)
                    )[scored_indices],
                    "score": np.log10(
                        _interpolate_probabilities(
                            ids,
                            token_indices,
                            tables,
                            discounts,
                            empty_context,
                            vocab_size,
                        )
                    ),
                }
                doc_metrics = {
                    name: np.add.reduceat(values, np.cumsum(lengths) - lengths)
                    for name, values in token_metrics.items()
                }
                yield pa.record_batch(
                    {"doc_id": chunk["doc_id"], "n_tokens": lengths, **doc_metrics}
                )

        scored_df = prepare_documents(docs).mapInArrow(score_batches, _SCORES_SCHEMA)
        return scored_df.withColumn(
            "perplexity", F.pow(10, -F.col("score") / F.col("n_tokens"))
        )
