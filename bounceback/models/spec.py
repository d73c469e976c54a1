"""Configuration for the modelling jobs."""

from dataclasses import dataclass


@dataclass(frozen=True)
class ModelSpec:
    """Model hyperparameters. A single seed controls all sampling and training."""

    seed: int = 0
    # Number of negatives to keep when undersampling; None matches the number of positives.
    negatives: int | None = None

    # Shared by all boosted models.
    depth: int = 3
    learning_rate: float = 0.1
    # Boosting rounds, and the number of rounds without validation AUC improvement that triggers early stopping.
    rounds: int = 100
    auc_patience: int = 20
    # Fraction of slots the booster samples for each split. Without subsampling, one of two correlated
    # features masks the other, and the slot ranking becomes sensitive to the random data split.
    slot_share: float = 0.5
    # Stages of the long model. In its early-stopping variant, a stage must beat a recent loss by the tolerance.
    stages: int = 500
    loss_patience: int = 5
    loss_tolerance: float = 0.01

    forest_trees: int = 5
    top_forest_trees: int = 100
    # Maximum number of labelled stays sampled to train forest classifiers and the feature sweep. This bounds memory:
    # a deep tree has a leaf for every few stays, and the sweep holds 360 margins per stay.
    most_fit_rows: int = 200_000
    # The regression forest for days between stays. The target is noisy, so each leaf averages many stays.
    days_trees: int = 100
    days_depth: int = 7
    days_leaf_stays: int = 15

    top_slots: int = 82
    feature_counts: range = range(10, 100)
    folds: int = 4


DEFAULT_MODELS = ModelSpec()
# Boosters without a validation set cannot stop early, so they use fewer rounds to avoid overfitting.
UNVALIDATED_MODELS = ModelSpec(rounds=40)
