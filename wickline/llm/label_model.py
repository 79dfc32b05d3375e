"""Label model that estimates rule accuracies from their agreement, without ground truth (Dawid and Skene, 1979)."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GOOD, ABSTAIN, BAD = 1, 0, -1

# Each rule has three outcomes, so there are at most 3 ** 12 vote patterns regardless of corpus size.
MAX_RULES = 12

# Priors, each weighted as a few pseudo-documents: most texts are good, a rule rarely rejects a good text, and it only
# detects some kinds of bad text. The priors also determine which of the two latent classes is the good one.
_PRIOR_GOOD = 0.8
_PRIOR_ON_GOOD = 0.97
_PRIOR_ON_BAD = 0.4
_PRIOR_DOCUMENTS = 10.0


class RuleAccuracy(NamedTuple):
    """A rule's accuracy on good texts and on bad texts, excluding abstentions."""

    on_good: float
    on_bad: float

    def evidence(self, vote: int) -> float:
        """Return the vote's log-likelihood ratio in favour of the text being good."""
        if vote == GOOD:
            return math.log(self.on_good / (1 - self.on_bad))
        return math.log((1 - self.on_good) / self.on_bad) if vote == BAD else 0.0


class LabelModel(NamedTuple):
    """The class prior and per-rule accuracies. Votes are assumed conditionally independent given the true label."""

    good_share: float
    accuracies: Mapping[str, RuleAccuracy]

    def probability_good(self, votes: Column) -> Column:
        """Return the posterior probability that a text is good, given a struct with one vote per rule."""
        log_odds = F.lit(self._prior_log_odds())
        for name, accuracy in self.accuracies.items():
            term = F.when(votes[name] == GOOD, accuracy.evidence(GOOD)).when(
                votes[name] == BAD, accuracy.evidence(BAD)
            )
            log_odds += term.otherwise(0.0)
        return 1 / (1 + F.exp(-log_odds))

    def posterior(self, pattern: Sequence[int]) -> float:
        """Return the posterior probability that a text is good, given one vote per rule in rule order."""
        evidence = sum(
            accuracy.evidence(vote)
            for accuracy, vote in zip(self.accuracies.values(), pattern)
        )
        return 1 / (1 + math.exp(-self._prior_log_odds() - evidence))

    def _prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))


def fit_label_model(
    votes: DataFrame, max_iterations: int = 200, tolerance: float = 1e-7
) -> LabelModel:
    """Fit a label model by expectation-maximisation (EM). ``votes`` has one column per rule; nulls are abstentions.

    Rows with the same votes have the same posterior, so Spark counts the vote patterns in a single pass and EM
    iterates over those counts only. Empty input returns the prior.
    """
    rule_names = votes.columns
    if len(rule_names) > MAX_RULES:
        raise ValueError(f"At most {MAX_RULES} rules can vote.")
    count_rows = votes.fillna(ABSTAIN).groupBy(*rule_names).agg(F.count("*")).collect()
    counts = dict(sorted((row[:-1], row[-1]) for row in count_rows))

    model = _maximisation_step(rule_names, {}, {})
    posteriors = dict.fromkeys(counts, math.inf)
    for _ in range(max_iterations):
        previous, posteriors = posteriors, {
            pattern: model.posterior(pattern) for pattern in counts
        }
        if all(
            abs(posteriors[pattern] - previous[pattern]) < tolerance
            for pattern in counts
        ):
            break
        n_good = {pattern: n * posteriors[pattern] for pattern, n in counts.items()}
        model = _maximisation_step(
            rule_names,
            n_good,
            {pattern: n - n_good[pattern] for pattern, n in counts.items()},
        )
    return model


def _maximisation_step(
    names: Sequence[str], n_good: Mapping[tuple, float], n_bad: Mapping[tuple, float]
) -> LabelModel:
    """Return the maximum a posteriori model, given the expected counts of good and bad texts per vote pattern."""

    def smoothed_rate(successes: float, failures: float, prior: float) -> float:
        return (successes + prior * _PRIOR_DOCUMENTS) / (
            successes + failures + _PRIOR_DOCUMENTS
        )

    def count_votes(
        pattern_counts: Mapping[tuple, float], rule_idx: int, vote: int
    ) -> float:
        return sum(
            count
            for pattern, count in pattern_counts.items()
            if pattern[rule_idx] == vote
        )

    accuracies = {
        name: RuleAccuracy(
            smoothed_rate(
                count_votes(n_good, rule_idx, GOOD),
                count_votes(n_good, rule_idx, BAD),
                _PRIOR_ON_GOOD,
            ),
            smoothed_rate(
                count_votes(n_bad, rule_idx, BAD),
                count_votes(n_bad, rule_idx, GOOD),
                _PRIOR_ON_BAD,
            ),
        )
        for rule_idx, name in enumerate(names)
    }
    return LabelModel(
        smoothed_rate(sum(n_good.values()), sum(n_bad.values()), _PRIOR_GOOD),
        accuracies,
    )
