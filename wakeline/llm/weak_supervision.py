"""Estimate labeler accuracy without ground truth, from the counts of each vote combination."""

from typing import NamedTuple

import numpy as np

_MIN_PRIOR_ROWS = 10
_PRIOR_SHARE = 0.1
_MAX_STEPS = 500


class LabelModel(NamedTuple):
    """The positive rate among rows with a vote, and each labeler's sensitivity and specificity when not abstaining."""

    positive_share: float
    sensitivity: np.ndarray
    specificity: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that each row is positive, given a vote of -1, 0 (abstain) or 1 from each labeler."""
        joint_positive = self.positive_share * _likelihood(votes, self.sensitivity)
        return joint_positive / (
            joint_positive
            + (1 - self.positive_share) * _likelihood(-votes, self.specificity)
        )


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, prior: LabelModel
) -> LabelModel:
    """Fit by expectation-maximization (Dawid and Skene, 1979). ``counts`` is the frequency of each row of ``votes``.

    Votes alone cannot identify the positive class or resolve disagreement between only two labelers. The
    prior therefore keeps a fixed share of the weight in every estimate, regardless of the row count.
    """
    counts = counts * votes.any(axis=1)
    model = prior
    for _ in range(_MAX_STEPS):
        positives = counts * model.posterior(votes)
        negatives = counts - positives
        previous = model
        model = LabelModel(
            _smoothed_rate(
                positives.sum(), counts.sum(), counts.sum(), prior.positive_share
            ),
            _smoothed_rate(
                positives @ (votes > 0),
                positives @ (votes != 0),
                counts @ (votes != 0),
                prior.sensitivity,
            ),
            _smoothed_rate(
                negatives @ (votes < 0),
                negatives @ (votes != 0),
                counts @ (votes != 0),
                prior.specificity,
            ),
        )
        if np.abs(np.hstack(model) - np.hstack(previous)).max() < 1e-9:
            break
    return model


def _likelihood(agreement: np.ndarray, accuracy: np.ndarray) -> np.ndarray:
    return np.select([agreement > 0, agreement < 0], [accuracy, 1 - accuracy], 1).prod(
        axis=1
    )


def _smoothed_rate(
    successes: np.ndarray,
    trials: np.ndarray,
    n_rows: np.ndarray,
    prior_rate: np.ndarray | float,
) -> np.ndarray:
    prior_trials = _MIN_PRIOR_ROWS + _PRIOR_SHARE * n_rows
    return (successes + prior_rate * prior_trials) / (trials + prior_trials)
