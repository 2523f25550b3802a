"""Label model that estimates labeler accuracy from agreement alone, without ground truth."""

from dataclasses import dataclass

import numpy as np

from batledger.llm.logistic import sigmoid

# The prior credits each labeler with 8 correct votes out of 10, which also determines which class
# is positive. Estimates are clipped away from 0 and 1 so that votes can still override them.
_PRIOR_VOTES, _PRIOR_RELIABILITY = 10, 0.8
_RELIABILITY_RANGE = (0.55, 0.98)
_PREVALENCE_RANGE = (0.25, 0.75)


@dataclass(frozen=True)
class LabelModel:
    """Accuracy per labeler, positive rate per group and positive-class probability per row."""

    reliabilities: np.ndarray
    prevalences: np.ndarray
    chances: np.ndarray


def fit_label_model(
    votes: np.ndarray, groups: np.ndarray, counts: np.ndarray, iterations: int = 200
) -> LabelModel:
    """Fit a label model by expectation-maximization, following Dawid and Skene (1979).

    Each row of `votes` (1, -1, or 0 to abstain) represents `counts` items, with group membership
    given by the boolean matrix `groups`. Labeler errors are assumed to be independent.
    """
    reliabilities = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    prevalences = np.full(groups.shape[1], 0.5)
    for _ in range(iterations):
        posteriors = sigmoid(
            groups @ _log_odds(prevalences) + votes @ _log_odds(reliabilities)
        )
        positives = counts * posteriors
        correct_votes = positives @ (votes > 0) + (counts - positives) @ (votes < 0)
        total_votes = counts @ (votes != 0)
        reliabilities = (correct_votes + _PRIOR_VOTES * _PRIOR_RELIABILITY) / (
            total_votes + _PRIOR_VOTES
        )
        reliabilities = reliabilities.clip(*_RELIABILITY_RANGE)
        prevalences = (positives @ groups + _PRIOR_VOTES / 2) / (
            counts @ groups + _PRIOR_VOTES
        )
        prevalences = prevalences.clip(*_PREVALENCE_RANGE)
    return LabelModel(reliabilities, prevalences, posteriors)


def _log_odds(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))
