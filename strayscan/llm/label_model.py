"""Weak supervision: estimate each rule's accuracy from agreement between rules, without labels.

This is the two-class model of Dawid and Skene (1979). A rule votes 1 (good), -1 (bad) or 0 (abstain).
Rules are conditionally independent given the true class, and abstentions are uninformative.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp, lit, when

# Caps the number of distinct vote patterns at 3**MAX_RULES, regardless of the row count.
MAX_RULES = 10
MAX_ITERATIONS = 200
TOLERANCE = 1e-9

# Priors for the model parameters. A bad row usually triggers only some of the rules.
PRIOR_GOOD_FRACTION = 0.8
PRIOR_ACCURACY_ON_GOOD = 0.95
PRIOR_ACCURACY_ON_BAD = 0.5
# The prior's weight is this pseudocount plus this fraction of the row count. Without it, the model
# would split even an entirely clean corpus into two classes.
PRIOR_PSEUDOCOUNT = 5
PRIOR_WEIGHT_FRACTION = 0.02


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good rows, and each rule's accuracy on good and on bad rows."""

    good_share: float
    accuracy_on_good: tuple[float, ...]
    accuracy_on_bad: tuple[float, ...]

    def evidence(self) -> list[dict[int, float]]:
        """Return each rule's log-likelihood ratios (good vs. bad), keyed by vote."""
        return [
            {
                1: math.log(sensitivity / (1 - specificity)),
                0: 0.0,
                -1: math.log((1 - sensitivity) / specificity),
            }
            for sensitivity, specificity in zip(
                self.accuracy_on_good, self.accuracy_on_bad
            )
        ]

    @property
    def prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a row is good, given its array of votes."""
        log_odds = lit(self.prior_log_odds)
        for rule, weights in enumerate(self.evidence()):
            vote = votes[rule]
            log_odds += (
                when(vote > 0, weights[1]).when(vote < 0, weights[-1]).otherwise(0.0)
            )
        return 1 / (1 + exp(-log_odds))


def fit_label_model(df: DataFrame, n_rules: int) -> LabelModel:
    """Fit the model to the `votes` arrays of all rows by expectation-maximization (EM).

    Fitting needs only the count of each vote pattern, so it costs a single aggregation.
    """
    if n_rules > MAX_RULES:
        raise ValueError(f"at most {MAX_RULES} rules are supported, not {n_rules}")
    patterns = sorted(map(tuple, df.groupBy("votes").count().collect()))
    model = LabelModel(
        PRIOR_GOOD_FRACTION,
        (PRIOR_ACCURACY_ON_GOOD,) * n_rules,
        (PRIOR_ACCURACY_ON_BAD,) * n_rules,
    )
    posteriors = _e_step(model, patterns)
    for _ in range(MAX_ITERATIONS):
        model = _m_step(patterns, posteriors, n_rules)
        prev_posteriors = posteriors
        posteriors = _e_step(model, patterns)
        if math.dist(prev_posteriors, posteriors) < TOLERANCE:
            break
    return model


def _e_step(
    model: LabelModel, patterns: Sequence[tuple[list[int], int]]
) -> list[float]:
    """Compute the posterior probability of the good class for each vote pattern."""
    rule_weights = model.evidence()
    prior = model.prior_log_odds
    scores = (
        sum(weights[vote] for weights, vote in zip(rule_weights, votes))
        for votes, _ in patterns
    )
    return [1 / (1 + math.exp(-prior - score)) for score in scores]


def _m_step(
    patterns: Sequence[tuple[list[int], int]], posteriors: Sequence[float], n_rules: int
) -> LabelModel:
    """Compute the maximum a posteriori (MAP) model, given each vote pattern's posterior."""
    prior_weight = PRIOR_PSEUDOCOUNT + PRIOR_WEIGHT_FRACTION * sum(
        count for _, count in patterns
    )
    good_counts = [count * p_good for (_, count), p_good in zip(patterns, posteriors)]
    bad_counts = [
        count * (1 - p_good) for (_, count), p_good in zip(patterns, posteriors)
    ]

    def estimate_rate(successes: float, failures: float, prior: float) -> float:
        return (successes + prior_weight * prior) / (
            successes + failures + prior_weight
        )

    def count_votes(counts: Sequence[float], rule: int, vote: int) -> float:
        return sum(
            count for (votes, _), count in zip(patterns, counts) if votes[rule] == vote
        )

    accuracy_on_good, accuracy_on_bad = [], []
    for rule in range(n_rules):
        accuracy = estimate_rate(
            count_votes(good_counts, rule, 1),
            count_votes(good_counts, rule, -1),
            PRIOR_ACCURACY_ON_GOOD,
        )
        accuracy_on_good.append(accuracy)
        accuracy = estimate_rate(
            count_votes(bad_counts, rule, -1),
            count_votes(bad_counts, rule, 1),
            PRIOR_ACCURACY_ON_BAD,
        )
        # Clamp so that a rule can be uninformative, but its votes never favor the opposite class.
        accuracy_on_bad.append(max(accuracy, 1 - accuracy_on_good[-1]))
    good_fraction = estimate_rate(
        sum(good_counts), sum(bad_counts), PRIOR_GOOD_FRACTION
    )
    return LabelModel(good_fraction, tuple(accuracy_on_good), tuple(accuracy_on_bad))
