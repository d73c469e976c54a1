"""A weak supervision label model, fitted without ground truth on small tables of observed vote and feature patterns."""

import numpy as np

# Prior on each labeler's reliability, and its strength as a pseudo-count of votes.
_PRIOR_RELIABILITY = 0.8
_PRIOR_VOTES = 10
# Reliability is identifiable only up to a label flip, so assume each labeler is better than chance but not perfect.
_RELIABILITY_RANGE = (0.65, 0.99)
# Prior log-odds: the score of a candidate when the labelers all abstain or tie.
DOUBT = -0.5
# Sample weight when all labelers abstain. They miss most true spans, so this is only a weak negative example.
_SILENCE = 0.04
_L2_PENALTY = 1.0
_MAX_ITERATIONS = 200


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy when it votes, using expectation-maximisation (Dawid and Skene, 1979).

    ``votes`` has one row per pattern, with values 1, -1 and 0 (abstain). Patterns with a single vote are ignored,
    since without agreement or disagreement they carry no information about the labeler.
    """
    has_vote = votes != 0
    counts = counts * (has_vote.sum(axis=1) > 1)
    reliabilities = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    for _ in range(_MAX_ITERATIONS):
        positive_prob = _sigmoid(votes @ log_odds(reliabilities))[:, None]
        expected_correct = counts @ (
            has_vote * np.where(votes > 0, positive_prob, 1 - positive_prob)
        )
        estimate = (expected_correct + _PRIOR_VOTES * _PRIOR_RELIABILITY) / (
            counts @ has_vote + _PRIOR_VOTES
        )
        reliabilities, previous = estimate.clip(*_RELIABILITY_RANGE), reliabilities
        if np.allclose(reliabilities, previous, rtol=0, atol=1e-9):
            break
    return reliabilities


def weighted_vote(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    """Return the posterior log-odds for each row of votes."""
    return DOUBT + votes @ log_odds(reliabilities)


def train_classifier(
    features: np.ndarray, margins: np.ndarray, counts: np.ndarray, n_buckets: int
) -> np.ndarray:
    """Fit logistic regression weights, one per column and bucket, to predict weighted votes from non-vote features.

    ``features`` holds a bucket index per example and column. Examples are weighted by the confidence of their vote.
    Each coordinate descent step minimises a quadratic bound on the regularised loss for one column, whose buckets
    contain disjoint examples.
    """
    labels = margins > 0
    counts = counts * np.where(
        margins == DOUBT, _SILENCE, np.abs(2 * _sigmoid(margins) - 1)
    )
    weights = np.zeros((features.shape[1], n_buckets))
    logits = np.full(len(features), DOUBT)
    curvatures = [
        np.bincount(column, counts / 4, n_buckets) + _L2_PENALTY
        for column in features.T
    ]
    for _ in range(_MAX_ITERATIONS):
        for col_weights, column, curvature in zip(
            weights, features.T, curvatures, strict=True
        ):
            step = (
                np.bincount(column, counts * (_sigmoid(logits) - labels), n_buckets)
                + _L2_PENALTY * col_weights
            ) / curvature
            col_weights -= step
            logits -= step[column]
    return weights


def log_odds(probability: np.ndarray) -> np.ndarray:
    """Convert a probability to log-odds, which is the weight of a vote with that reliability."""
    return np.log(probability / (1 - probability))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
