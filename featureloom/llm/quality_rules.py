"""Quality filtering with weak supervision, using only DataFrame operations.

Each rule votes a document good or bad, or abstains. No labels are needed: expectation-maximisation
estimates each rule's accuracy on good and bad documents from the agreement between rules (Dawid and
Skene, 1979). Documents are then filtered on their posterior probability of being good, so a single bad
vote from an unreliable rule does not drop a document.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureloom.llm.text_statistics import (
    count_ratio,
    text_statistics,
    lexical_diversity,
)

BAD, ABSTAIN, GOOD = -1, 0, 1

# The model is fitted on one count per vote pattern, so at most 3 ** MAX_RULES rows are collected.
MAX_RULES = 12

# Priors that prevent a degenerate fit on a small or entirely clean corpus: pseudo-counts of bad and good
# documents, and a rule's vote probabilities (bad, abstain, good) for each class.
_PRIOR_DOCUMENTS = np.array([10.0, 40.0])
_PRIOR_VOTES = np.array([[0.35, 0.15, 0.50], [0.01, 0.09, 0.90]])
_MAX_ITERATIONS, _TOLERANCE = 500, 1e-9


@dataclass(frozen=True)
class LabelingRule:
    """Good and bad conditions on the columns of :func:`text_statistics`. The rule abstains if neither holds."""

    name: str
    good: Column
    bad: Column

    def vote(self) -> Column:
        """Return a column that evaluates to ``BAD``, ``ABSTAIN`` or ``GOOD``."""
        return F.when(self.bad, BAD).when(self.good, GOOD).otherwise(ABSTAIN)


def build_prose_rules() -> list[LabelingRule]:
    """Build rules that distinguish prose from menus, markup, all-caps text and keyword stuffing."""

    def upper_bound_rule(
        name: str, value: Column, good_max: float, bad_above: float
    ) -> LabelingRule:
        return LabelingRule(name, value <= good_max, value > bad_above)

    def lower_bound_rule(
        name: str, value: Column, good_min: float, bad_below: float
    ) -> LabelingRule:
        return LabelingRule(name, value >= good_min, value < bad_below)

    word_length = count_ratio("word_chars", "n_words")
    return [
        LabelingRule(
            "word_length", word_length.between(3, 8), ~word_length.between(2, 10)
        ),
        upper_bound_rule("symbols", count_ratio("n_symbols", "n_words"), 0.05, 0.1),
        upper_bound_rule(
            "non_letters", count_ratio("n_non_letters", "word_chars"), 0.12, 0.2
        ),
        upper_bound_rule("capitals", count_ratio("n_capitals", "word_chars"), 0.2, 0.4),
        upper_bound_rule(
            "outbursts", count_ratio("n_outbursts", "n_words"), 0.01, 0.05
        ),
        upper_bound_rule(
            "repeated_lines", count_ratio("n_dup_lines", "n_lines"), 0.3, 0.5
        ),
        upper_bound_rule(
            "repeated_phrases", count_ratio("n_repeat_words", "n_words"), 0.4, 0.5
        ),
        upper_bound_rule(
            "letterless_words", count_ratio("n_letterless_words", "n_words"), 0.1, 0.2
        ),
        lower_bound_rule(
            "stop_words", count_ratio("n_stop_words", "n_words"), 0.05, 0.02
        ),
        lower_bound_rule(
            "sentence_ends", count_ratio("n_ended_lines", "n_lines"), 0.4, 0.2
        ),
        lower_bound_rule("word_variety", lexical_diversity(), 0.8, 0.7),
    ]


@dataclass(frozen=True)
class LabelModel:
    """A Dawid-Skene model of how rules vote on bad and good documents.

    Attributes:
        kinds: The class priors (bad, good).
        vote_chances: Conditional vote probabilities, indexed by rule, class (bad, good) and vote (bad, abstain, good).
    """

    kinds: np.ndarray
    vote_chances: np.ndarray

    @classmethod
    def fit(cls, votes: DataFrame, n_rules: int) -> LabelModel:
        """Fit the model on every row of ``votes``, whose ``votes`` column holds one vote per rule."""
        if not 0 < n_rules <= MAX_RULES:
            raise ValueError(
                f"between 1 and {MAX_RULES} rules are needed, not {n_rules}"
            )
        pattern_rows = sorted(votes.groupBy("votes").count().collect())
        patterns = np.array([row.votes for row in pattern_rows], dtype=np.int8).reshape(
            -1, n_rules
        )
        counts = np.array([row["count"] for row in pattern_rows], dtype=float)
        one_hot_votes = patterns[:, :, None] == np.array([BAD, ABSTAIN, GOOD])

        model = cls._maximise(one_hot_votes, np.zeros((len(counts), 2)))
        for _ in range(_MAX_ITERATIONS):
            p_good = 1 / (
                1
                + np.exp(
                    -model.prior_log_odds
                    - np.einsum("prv,rv->p", one_hot_votes, model.evidence)
                )
            )
            previous = model
            model = cls._maximise(
                one_hot_votes, counts[:, None] * np.column_stack([1 - p_good, p_good])
            )
            if np.abs(model.vote_chances - previous.vote_chances).max() < _TOLERANCE:
                break
        return model

    @classmethod
    def _maximise(
        cls, one_hot_votes: np.ndarray, expected_counts: np.ndarray
    ) -> LabelModel:
        """Run the M-step: estimate the model from the expected bad and good document counts per vote pattern."""
        class_counts = expected_counts.sum(axis=0) + _PRIOR_DOCUMENTS
        vote_counts = (
            np.einsum("prv,pk->rkv", one_hot_votes, expected_counts)
            + _PRIOR_DOCUMENTS[:, None] * _PRIOR_VOTES
        )
        return cls(
            class_counts / class_counts.sum(), vote_counts / class_counts[:, None]
        )

    @property
    def prior_log_odds(self) -> float:
        """The prior log odds that a document is good."""
        return float(np.log(self.kinds[1] / self.kinds[0]))

    @property
    def evidence(self) -> np.ndarray:
        """The log-likelihood ratio added to the log odds, indexed by rule and vote. Abstentions contribute 0."""
        non_abstain_probs = self.vote_chances / (1 - self.vote_chances[:, :, [1]])
        return np.log(non_abstain_probs[:, 1] / non_abstain_probs[:, 0]) * [1, 0, 1]

    @property
    def accuracies(self) -> np.ndarray:
        """The estimated accuracy of each rule, excluding abstentions."""
        joint = self.vote_chances * self.kinds[:, None]
        return (joint[:, 0, 0] + joint[:, 1, 2]) / joint[:, :, [0, 2]].sum(axis=(1, 2))

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a document is good, given its array of votes."""
        log_odds = F.lit(self.prior_log_odds)
        for rule_index, weights in enumerate(self.evidence):
            log_odds += F.lit(weights.tolist())[votes[rule_index] - BAD]
        return 1 / (1 + F.exp(-log_odds))


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[LabelingRule] | None = None,
    *,
    min_probability: float = 0.5,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Return one row per document with the columns of :func:`text_statistics` and the quality filter results.

    - ``votes`` has one vote per rule, and ``objections`` lists the rules that voted bad.
    - ``quality`` is the posterior probability of being good, from a model fitted on all of ``docs``.
    - ``base_failed`` flags texts that are too short or too repetitive to train on, regardless of the votes.
    - ``kept`` is true for the remaining texts whose quality is at least ``min_probability``.

    Empty and null texts have counts of 0 and fail the base check. Identical texts get the same results. See
    :mod:`featureloom.llm` for how null and duplicate ids, extra columns and empty tables are handled.
    """
    rules = build_prose_rules() if rules is None else rules
    with_votes = text_statistics(docs).withColumn(
        "votes", F.array(*(rule.vote() for rule in rules))
    )
    votes, n_words = F.col("votes"), F.col("n_words")
    model = LabelModel.fit(with_votes.filter(n_words > 0), len(rules))
    failed_rules = F.array(
        *(F.when(votes[i] == BAD, rule.name) for i, rule in enumerate(rules))
    )
    scored = with_votes.withColumns(
        {
            "objections": F.array_compact(failed_rules),
            "quality": model.probability(votes),
            "base_failed": (n_words < min_words)
            | (100 * F.col("n_repeat_words") > max_repeat_percent * n_words),
        }
    )
    return scored.withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= min_probability)
    )
