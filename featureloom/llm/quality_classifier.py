"""A quality classifier: kernel ridge regression on document statistics, with isotonic calibration.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel. The normal equations are
accumulated per partition, so training uses all labelled rows but only solves a fixed-size system. The
calibration is fitted to leave-one-out scores, which have a closed form for ridge regression, so no
holdout set is needed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureloom.llm.staging import stage
from featureloom.llm.text_statistics import (
    count_ratio,
    text_statistics,
    lexical_diversity,
)
from featureloom.sources.scratch import temporary_dir

# Ratio features, as (numerator, denominator) column pairs.
_RATIO_FEATURES = (
    ("word_chars", "n_words"),
    ("n_symbols", "n_words"),
    ("n_outbursts", "n_words"),
    ("n_stop_words", "n_words"),
    ("n_letterless_words", "n_words"),
    ("n_repeat_words", "n_words"),
    ("n_capitals", "word_chars"),
    ("n_non_letters", "word_chars"),
    ("n_dup_lines", "n_lines"),
    ("n_ended_lines", "n_lines"),
)
_N_FEATURES = len(_RATIO_FEATURES) + 2
# Floor the scale so that a feature with low training variance does not turn small differences into large distances.
_MIN_FEATURE_SCALE = 0.05
_CALIBRATION_STEPS = 512


def document_features(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and a ``features`` array computed from the text alone."""
    feature_cols = [
        F.log1p("n_words"),
        lexical_diversity(),
        *(F.log1p(count_ratio(num, denom)) for num, denom in _RATIO_FEATURES),
    ]
    return text_statistics(docs).select(
        "doc_id", F.array(*feature_cols).alias("features")
    )


@dataclass(frozen=True)
class RandomFourierFeatures:
    """A random feature map whose inner products approximate a Gaussian kernel, plus an intercept column."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, bandwidths: np.ndarray, n_components: int, seed: int
    ) -> RandomFourierFeatures:
        """Sample a feature map for a kernel with one bandwidth per input feature."""
        rng = np.random.default_rng(seed)
        return cls(
            rng.normal(size=(len(bandwidths), n_components)) / bandwidths[:, None],
            rng.uniform(0, 2 * np.pi, n_components),
        )

    def __call__(self, features: pa.Array) -> np.ndarray:
        inputs = features.flatten().to_numpy().reshape(-1, len(self.frequencies))
        components = np.sqrt(2 / len(self.phases)) * np.cos(
            inputs @ self.frequencies + self.phases
        )
        return np.column_stack([components, np.ones(len(inputs))])


def _compute_normal_equations(
    examples: DataFrame, feature_map: RandomFourierFeatures
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Gram matrix ``X.T @ X`` and the vector ``X.T @ y`` for the mapped features and their labels."""
    size = len(feature_map.phases) + 1

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((size, size + 1))
        for batch in batches:
            design_matrix = feature_map(batch["features"])
            sums += design_matrix.T @ np.column_stack(
                [design_matrix, batch["label"].to_numpy()]
            )
        yield pa.record_batch({"row": np.arange(size), "sums": list(sums)})

    def sum_row(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        sums = sum(
            batch["sums"].flatten().to_numpy().reshape(-1, size + 1).sum(axis=0)
            for batch in batches
        )
        yield pa.record_batch({"row": [key[0].as_py()], "sums": [sums]})

    schema = "row long, sums array<double>"
    equations = np.zeros((size, size + 1))
    for row, sums in (
        examples.mapInArrow(sum_partition, schema)
        .groupBy("row")
        .applyInArrow(sum_row, schema)
        .collect()
    ):
        equations[row] = sums
    return equations[:, :-1], equations[:, -1]


def isotonic_fit(
    points: Sequence[tuple[float, float, float]],
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression to ``(x, y, weight)`` points by pooling adjacent violators, and return its knots."""
    pools: list[np.ndarray] = []
    for x, y, weight in sorted(points):
        pool = np.array([x * weight, y * weight, weight])
        while pools and pools[-1][1] / pools[-1][2] > pool[1] / pool[2]:
            pool += pools.pop()
        pools.append(pool)
    x_sums, y_sums, weights = np.transpose(pools)
    return x_sums / weights, y_sums / weights


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted quality classifier.

    Attributes:
        lift: The random Fourier feature map.
        weights: The ridge regression coefficients.
        knots: Raw ridge scores and their calibrated probabilities.
    """

    lift: RandomFourierFeatures
    weights: np.ndarray
    knots: tuple[np.ndarray, np.ndarray]

    @classmethod
    def fit(
        cls,
        features: DataFrame,
        labels: DataFrame,
        *,
        n_components: int = 256,
        ridge: float = 0.1,
        seed: int = 0,
    ) -> QualityClassifier:
        """Fit on all :func:`document_features` rows that have a ``quality`` of 0 or 1 in ``labels``.

        Other labels, including nulls, are ignored, and multiple labels for one document are averaged.
        With no labels, the classifier scores every document 0.5.
        """
        if ridge <= 0:
            raise ValueError("ridge must be positive")
        doc_labels = (
            labels.filter(F.col("quality").isin(0, 1))
            .groupBy("doc_id")
            .agg(F.avg("quality").alias("label"))
        )
        with temporary_dir(features.sparkSession, "classifier") as work_dir:
            examples = stage(
                features.join(doc_labels, "doc_id").select("features", "label"),
                work_dir,
            )
            scales = (
                F.greatest(
                    F.stddev_pop(F.col("features")[i]), F.lit(_MIN_FEATURE_SCALE)
                )
                for i in range(_N_FEATURES)
            )
            feature_map = RandomFourierFeatures.draw(
                np.sqrt(_N_FEATURES) * np.array(examples.agg(*scales).collect()[0]),
                n_components,
                seed,
            )
            gram, moments = _compute_normal_equations(examples, feature_map)
            # Avoid LU factorisation: some OpenBLAS releases deadlock in it after a fork, such as launching the JVM.
            inverse = np.linalg.pinv(gram + ridge * np.eye(len(gram)), hermitian=True)
            weights = inverse @ moments

            @F.arrow_udf("double")
            def predict_leave_one_out(batch: pa.Array, label: pa.Array) -> pa.Array:
                design_matrix = feature_map(batch)
                leverage = ((design_matrix @ inverse) * design_matrix).sum(axis=1)
                return pa.array(
                    np.clip(
                        (design_matrix @ weights - leverage * label.to_numpy())
                        / (1 - leverage),
                        -1,
                        2,
                    )
                )

            scored = examples.withColumn(
                "raw", predict_leave_one_out("features", "label")
            )
            binned = scored.groupBy(F.floor(F.col("raw") * _CALIBRATION_STEPS))
            bin_stats = binned.agg(F.avg("raw"), F.avg("label"), F.count("*"))
            return cls(
                feature_map,
                weights,
                isotonic_fit(
                    [row[1:] for row in bin_stats.collect()] or [(0.0, 0.5, 1.0)]
                ),
            )

    def score(self, features: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score``, the calibrated probability of label 1."""
        feature_map = self.lift
        weights = self.weights
        knots = self.knots

        @F.arrow_udf("double")
        def predict_probability(batch: pa.Array) -> pa.Array:
            return pa.array(
                np.clip(np.interp(feature_map(batch) @ weights, *knots), 0, 1)
            )

        return features.select("doc_id", predict_probability("features").alias("score"))


def classify_quality(
    docs: DataFrame, labels: DataFrame, **fit_params: float
) -> DataFrame:
    """Fit a :class:`QualityClassifier` on the labelled documents and return a ``score`` for every document.

    Empty and null texts are scored normally, with counts of 0, and identical texts get the same score. See
    :mod:`featureloom.llm` for how null and duplicate ids, extra columns and empty tables are handled.
    """
    features = document_features(docs)
    return QualityClassifier.fit(features, labels, **fit_params).score(features)
