"""Evaluate quality by weak supervision: rules vote or abstain, and no single rule decides.

Each rule's accuracy is estimated from the votes alone by expectation-maximisation (Dawid and
Skene, 1979). Documents are filtered on their posterior probability of being good.

Each row is evaluated on its text alone, so duplicate rows get the same result and other columns
may be null. Null or empty text has no words, so only the length rules vote on it and it fails the
baseline check. With no training documents, the accuracies stay at their priors.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, expr, lit, struct

from gapwise.llm.text_statistics import text_statistics

GOOD, ABSTAIN, BAD = 1, 0, -1
# Documents that are too short or too repetitive are rejected regardless of the votes.
BASELINE_FAILURE_CONDITION = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"

# Each prior is weighted by _PRIOR_VOTES pseudo-counts, and accuracies are floored at chance level.
_PRIOR_VOTES = 10.0
_PRIOR_ON_GOOD = 0.98
_PRIOR_ON_BAD = 0.4
_PRIOR_GOOD_SHARE = 0.8


@dataclass(frozen=True)
class Rule:
    """SQL predicates on text statistics for voting good or bad. Abstains if neither holds."""

    name: str
    good: str
    bad: str


def _max_ratio_rule(
    name: str, numerator: str, denominator: str, good: float, bad: float
) -> Rule:
    return Rule(
        name,
        f"{numerator} < {good} * {denominator}",
        f"{numerator} > {bad} * {denominator}",
    )


RULES = (
    Rule("length", "n_words >= 50", "n_words < 10"),
    Rule(
        "word length",
        "try_divide(word_chars, n_words) BETWEEN 4 AND 7",
        "try_divide(word_chars, n_words) NOT BETWEEN 3 AND 10",
    ),
    Rule(
        "plain words", "n_plain_words > 0.9 * n_words", "n_plain_words < 0.7 * n_words"
    ),
    Rule(
        "function words",
        "try_divide(n_short_words, n_words) BETWEEN 0.15 AND 0.6",
        "n_words >= 20 AND try_divide(n_short_words, n_words) NOT BETWEEN 0.08 AND 0.8",
    ),
    # Vocabulary grows as a power of a text's length (Heaps' law).
    Rule(
        "vocabulary",
        "n_distinct_words > pow(n_words, 0.9)",
        "n_distinct_words < pow(n_words, 0.7)",
    ),
    _max_ratio_rule("symbols", "n_symbols", "n_words", good=0.02, bad=0.1),
    _max_ratio_rule("capitals", "n_capitals", "word_chars", good=0.1, bad=0.3),
    _max_ratio_rule("digits", "n_digits", "word_chars", good=0.1, bad=0.3),
    _max_ratio_rule("exclamations", "n_exclamations", "n_words", good=0.05, bad=0.3),
    _max_ratio_rule("stutter", "n_stutters", "n_words", good=0.05, bad=0.2),
    _max_ratio_rule(
        "repeated passages", "n_repeat_words", "n_words", good=0.1, bad=0.5
    ),
    _max_ratio_rule("repeated lines", "n_dup_lines", "n_lines", good=0.1, bad=0.4),
)


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good documents and each rule's accuracy on good and bad documents."""

    rules: Sequence[Rule]
    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def weights(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log odds of being good and each rule's good and bad vote weights."""
        accuracy_on_good = self.accuracy_on_good
        accuracy_on_bad = self.accuracy_on_bad
        prior = np.log(self.good_share / (1 - self.good_share))
        return (
            float(prior),
            np.log(accuracy_on_good / (1 - accuracy_on_bad)),
            np.log((1 - accuracy_on_good) / accuracy_on_bad),
        )

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a document is good, given its votes."""
        prior, good_weights, bad_weights = self.weights()
        log_odds = lit(prior)
        for i, (good_weight, bad_weight) in enumerate(
            zip(good_weights.tolist(), bad_weights.tolist())
        ):
            log_odds += lit([bad_weight, 0.0, good_weight])[votes[i] - BAD]
        return 1 / (1 + exp(-log_odds))


def fit_label_model(docs: DataFrame, rules: Sequence[Rule] = RULES) -> LabelModel:
    """Estimate the rules' accuracies from their votes on all documents.

    Documents with the same votes are equivalent to the model, so only the count per vote pattern
    is collected to the driver: at most ``3 ** len(rules)`` rows, regardless of corpus size.
    """
    pattern_counts = (
        _with_text_statistics(docs)
        .groupBy(_build_votes_column(rules))
        .count()
        .collect()
    )
    patterns = np.array([row[0] for row in pattern_counts]).reshape(-1, len(rules))
    return estimate_accuracies(
        rules, patterns, np.array([row[1] for row in pattern_counts], float)
    )


def estimate_accuracies(
    rules: Sequence[Rule],
    patterns: np.ndarray,
    counts: np.ndarray,
    max_steps: int = 500,
) -> LabelModel:
    """Run expectation-maximisation over vote patterns, weighted by ``counts``."""
    order = np.lexsort(patterns.T)
    voted_good = patterns[order] == GOOD
    voted_bad = patterns[order] == BAD
    counts = counts[order]
    voted = voted_good | voted_bad

    def smooth_rate(
        successes: np.ndarray, total: np.ndarray, prior: float
    ) -> np.ndarray:
        return (successes + _PRIOR_VOTES * prior) / (total + _PRIOR_VOTES)

    n_good = n_bad = np.zeros(len(counts))
    for _ in range(max_steps):
        accuracy_on_good = smooth_rate(
            n_good @ voted_good, n_good @ voted, _PRIOR_ON_GOOD
        )
        accuracy_on_bad = np.maximum(
            smooth_rate(n_bad @ voted_bad, n_bad @ voted, _PRIOR_ON_BAD),
            1 - accuracy_on_good,
        )
        good_share = smooth_rate(
            n_good.sum(), n_good.sum() + n_bad.sum(), _PRIOR_GOOD_SHARE
        )
        model = LabelModel(rules, float(good_share), accuracy_on_good, accuracy_on_bad)
        prior, good_weights, bad_weights = model.weights()
        expected_good = counts / (
            1 + np.exp(-(prior + voted_good @ good_weights + voted_bad @ bad_weights))
        )
        if np.allclose(expected_good, n_good, rtol=1e-10, atol=0):
            break
        n_good = expected_good
        n_bad = counts - expected_good
    return model


def evaluate_quality(
    docs: DataFrame, model: LabelModel, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, statistics, ``votes``, ``quality``, ``base_failed`` and ``kept`` per row.

    ``kept`` is true when ``quality`` is at least ``threshold`` and ``base_failed`` is false.
    """
    return (
        _with_quality_verdicts(docs, model, threshold)
        .select("row.doc_id", "*")
        .drop("row")
    )


def filter_by_quality(
    docs: DataFrame, model: LabelModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows ``evaluate_quality`` marks as kept, with all columns. No text is shuffled."""
    return _with_quality_verdicts(docs, model, threshold).where("kept").select("row.*")


def _with_text_statistics(docs: DataFrame) -> DataFrame:
    rows = docs.select(
        struct("*").alias("row"), text_statistics("text").alias("statistics")
    )
    return rows.select("row", "statistics.*")


def _build_votes_column(rules: Sequence[Rule]) -> Column:
    cases = (
        f"WHEN {rule.bad} THEN {BAD} WHEN {rule.good} THEN {GOOD}" for rule in rules
    )
    return array(*(expr(f"CASE {case} ELSE {ABSTAIN} END") for case in cases))


def _with_quality_verdicts(
    docs: DataFrame, model: LabelModel, threshold: float
) -> DataFrame:
    return (
        _with_text_statistics(docs)
        .withColumns(
            {
                "votes": _build_votes_column(model.rules),
                "base_failed": expr(BASELINE_FAILURE_CONDITION),
            }
        )
        .withColumn("quality", model.probability(col("votes")))
        .withColumn("kept", ~col("base_failed") & (col("quality") >= threshold))
    )
