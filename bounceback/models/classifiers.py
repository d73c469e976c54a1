"""MLlib-style random forests and gradient-boosted trees, with early stopping criteria that MLlib lacks.

MLlib supports neither patience nor AUC-based early stopping. A booster's first k trees do not depend
on later ones, so we train extra rounds, evaluate them in blocks until the stopping criterion is met,
and truncate the model accordingly. MLlib has no public API for constructing a model, reading its leaf
values or truncating it, which is why the package is pinned to one minor version of Spark.
"""

import math
import re
import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bounceback.columns import ENCOUNTER, LABEL
from bounceback.functions.numbers import flag
from bounceback.models.binning import MAX_BINS
from bounceback.models.boosting import train_booster
from bounceback.models.encoding import Encoder
from bounceback.models.forest import MAX_TREE_DEPTH, Forest, train_forest
from bounceback.models.round_areas import compute_round_aucs
from bounceback.models.scoring import Scorer, booster_scorer, predict_probabilities
from bounceback.models.spec import ModelSpec
from bounceback.models.splits import labelled_stays, sample_condition
from bounceback.operators.frames import literal_frame
from bounceback.sources.storage import (
    checkpoint_rows,
    children,
    resolve_input_path,
    staged,
)

# MLlib keeps one node on the driver for every few stays in each tree, so only use it up to this trees * stays limit.
_MOST_MLLIB_TREE_STAYS = 250_000
# MLlib shuffles aggregates over all slots and stays at every tree level, so only use it for small, short boosting runs.
_MOST_MLLIB_BOOSTED_STAYS = 50_000
_MAX_MLLIB_ROUNDS = 120
_MOST_ROWS_PER_TASK = 250_000
_PATIENCE_WINDOWS_PER_BLOCK = 3
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


def choose_fit_partitions(rows: int) -> int:
    """Choose a partition count for iterative training that limits both task overhead and partition size."""
    return max(
        1, math.ceil(math.sqrt(rows / 1000)), math.ceil(rows / _MOST_ROWS_PER_TASK)
    )


def repartition_for_fit(stays: DataFrame, count: int) -> DataFrame:
    """Repartition, sort and checkpoint ``count`` stays for training.

    MLlib samples by row position, so partitioning and sorting by key makes the fit deterministic.
    """
    return checkpoint_rows(
        stays.repartition(choose_fit_partitions(count), ENCOUNTER).sortWithinPartitions(
            ENCOUNTER
        )
    )


@dataclass(frozen=True)
class EncodedSet:
    """Labelled stays encoded as ``label`` and ``features``, checkpointed for iterative training."""

    encoder: Encoder
    rows: DataFrame
    size: int
    positives: int

    @classmethod
    def of(cls, rows: DataFrame, encoder: Encoder) -> Self:
        """Deduplicate and encode the labelled stays in ``rows``."""
        size, positives = (
            labelled_stays(rows)
            .selectExpr("count(*)", f"count_if({LABEL} = 1)")
            .first()
        )
        label = (
            F.col(LABEL).cast("double").alias("label", metadata=_BINARY_LABEL_METADATA)
        )
        encoded_df = encoder.encode(
            labelled_stays(rows, encoder.columns), ENCOUNTER, label
        )
        return cls(encoder, repartition_for_fit(encoded_df, size), size, positives)

    def where(self, condition: Column) -> Self:
        """Filter the stays by a condition on the encounter key."""
        filtered_df = self.rows.where(condition)
        return type(self)(
            self.encoder,
            filtered_df,
            *filtered_df.selectExpr("count(*)", "count_if(label = 1)").first(),
        )

    def at_most(self, stays: int, seed: int) -> Self:
        """Randomly downsample to exactly ``stays`` rows if the set is larger than that."""
        if self.size <= stays:
            return self
        sample = self.where(sample_condition(self.rows, stays, seed, "fitted"))
        return replace(sample, rows=repartition_for_fit(sample.rows, stays))

    def keeping(self, indexes: Sequence[int]) -> Self:
        """Select the given feature slots, preserving their current order."""
        sliced_df = VectorSlicer(
            indices=sorted(indexes), inputCol="features", outputCol="kept"
        ).transform(self.rows)
        selected_df = sliced_df.drop("features").withColumnRenamed("kept", "features")
        return replace(
            self,
            encoder=self.encoder.keeping(indexes),
            rows=checkpoint_rows(selected_df),
        )

    @property
    def has_both_classes(self) -> bool:
        """Whether the set contains both positive and negative labels."""
        return 0 < self.positives < self.size


@dataclass(frozen=True)
class Classifier:
    """A tree ensemble and its encoder. With no training rows, ``model`` is None and every probability is 0.5."""

    encoder: Encoder
    model: GBTClassificationModel | RandomForestClassificationModel | Forest | None
    fit_seconds: float = 0.0

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a classifier written by ``save`` or published by a job."""
        path = resolve_input_path(spark, path)
        encoder = Encoder.load(spark, f"{path}/encoding")
        if "forest" in children(spark, path):
            return cls(encoder, Forest.load(spark, f"{path}/forest", encoder))
        stages = PipelineModel.load(f"{path}/model").stages
        return cls(encoder, stages[0] if stages else None)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the encoder and model. Large forests are written as tables, other models in MLlib's format."""
        self.encoder.save(f"{path}/encoding")
        if isinstance(self.model, Forest):
            self.model.save(spark, f"{path}/forest")
        else:
            PipelineModel([self.model] if self.model else []).write().session(
                spark
            ).save(f"{path}/model")

    @property
    def tree_count(self) -> int:
        """The number of trees (rounds, for a booster). A classifier without a model counts as one tree."""
        if isinstance(self.model, Forest):
            return len(self.model.trees)
        return len(self.model.treeWeights) if self.model else 1

    def importances(self) -> list[float]:
        """Return each slot's share of the total split gain, or all zeros if no tree has a split."""
        if isinstance(self.model, Forest):
            return list(self.model.importances)
        importances = (
            self.model.featureImportances.toArray().tolist() if self.model else []
        )
        return importances + [0.0] * (self.encoder.size - len(importances))

    def used_slots(self) -> DataFrame:
        """Return the ``slot_name`` and ``importance`` of each slot used in a split."""
        nonzero_importances = [
            (index, importance)
            for index, importance in enumerate(self.importances())
            if importance
        ]
        importances_df = literal_frame(
            self.encoder.table.sparkSession,
            nonzero_importances,
            "slot_index int, importance double",
        )
        return self.encoder.named(importances_df).select("slot_name", "importance")

    def scorer(self) -> Scorer | None:
        """Return a batch scorer for arrays, or None if there is no model or only MLlib can apply it."""
        if isinstance(self.model, Forest):
            return self.model.scorer()
        return (
            booster_scorer(self.model, self.encoder)
            if isinstance(self.model, GBTClassificationModel)
            else None
        )

    def score(self, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return one row per stay with the ``probability`` of label 1 and a ``prediction`` that is 1 above 0.5.

        ``keep`` lists the passthrough columns and must include the key. Rows are deduplicated after
        scoring, when they have fewer columns.
        """
        if scorer := self.scorer():
            rows = predict_probabilities(
                {"probability": scorer}, self.encoder, rows, keep
            )
            probability = F.col("probability")
        elif self.model:
            rows = self.model.transform(self.encoder.encode(rows, *keep))
            probability = vector_to_array("probability")[1]
        else:
            probability = F.lit(0.5)
        scored_df = rows.select(*keep, probability.alias("probability")).distinct()
        return scored_df.withColumn("prediction", flag(F.col("probability") > 0.5))

    def cut_at(self, rounds: int) -> Self:
        """Truncate the booster to its first ``rounds`` trees. Only the JVM class has the required constructor."""
        if rounds >= self.tree_count:
            return self
        java_model = self.model._java_obj
        java_model_class = (
            SparkSession.active()._jvm.org.apache.spark.ml.classification.GBTClassificationModel
        )
        truncated_model = java_model_class(
            java_model.uid(),
            java_model.trees()[:rounds],
            java_model.treeWeights()[:rounds],
        )
        return replace(self, model=GBTClassificationModel(truncated_model))


def probabilities(
    classifiers: Mapping[str, Classifier], rows: DataFrame, keep: Sequence[str]
) -> list[DataFrame]:
    """Return a DataFrame of per-stay probabilities for each classifier, scoring in a single pass when possible.

    Each probability column is named after its classifier.
    """
    scorers = {name: classifier.scorer() for name, classifier in classifiers.items()}
    encoder, *other_encoders = {
        classifier.encoder for classifier in classifiers.values()
    }
    if other_encoders or None in scorers.values():
        scores = {
            name: classifier.score(rows, keep)
            for name, classifier in classifiers.items()
        }
        return [
            df.select(*keep, F.col("probability").alias(name))
            for name, df in scores.items()
        ]
    scored_df = staged(
        predict_probabilities(scorers, encoder, rows, keep), "probabilities"
    )
    return [scored_df.select(*keep, name).distinct() for name in classifiers]


def fit_forest(train: EncodedSet, trees: int, spec: ModelSpec) -> Classifier:
    """Fit a random forest with Gini impurity, bootstrapping, a minimum leaf size of 1 and sqrt feature sampling."""
    train = train.at_most(spec.most_fit_rows, spec.seed)
    start_time = time.monotonic()
    if trees * train.size > _MOST_MLLIB_TREE_STAYS:
        model = train_forest(train.rows, train.size, train.encoder, trees, spec.seed)
    else:
        forest = RandomForestClassifier(
            numTrees=trees,
            maxDepth=MAX_TREE_DEPTH,
            maxBins=MAX_BINS,
            featureSubsetStrategy="sqrt",
            impurity="gini",
            seed=spec.seed,
        )
        model = forest.fit(train.rows) if train.size else None
    return Classifier(train.encoder, model, time.monotonic() - start_time)


def fit_booster(train: EncodedSet, rounds: int, spec: ModelSpec) -> Classifier:
    """Fit gradient-boosted trees with log loss for a fixed number of rounds."""
    start_time = time.monotonic()
    if not train.size:
        model = None
    elif train.size > _MOST_MLLIB_BOOSTED_STAYS or rounds > _MAX_MLLIB_ROUNDS:
        model = train_booster(train.rows, train.size, train.encoder, rounds, spec)
    else:
        model = GBTClassifier(
            maxIter=rounds,
            maxDepth=spec.depth,
            maxBins=MAX_BINS,
            stepSize=spec.learning_rate,
            featureSubsetStrategy=str(float(spec.slot_share)),
            seed=spec.seed,
        ).fit(train.rows)
    return Classifier(train.encoder, model, time.monotonic() - start_time)


def _leaf_contributions(model: GBTClassificationModel) -> list[np.ndarray]:
    """Return each leaf's contribution to the margin, per tree. MLlib indexes leaves in debug string order."""
    tree_dumps = model.toDebugString.split("\n  Tree ")[1:]
    return [
        weight * np.array(re.findall(r"Predict: (\S+)", tree_dump), float)
        for tree_dump, weight in zip(tree_dumps, model.treeWeights, strict=True)
    ]


def auc_by_round(
    booster: Classifier, validation: EncodedSet, rounds: range
) -> list[float]:
    """Compute the exact AUC after each of the consecutive, 1-based ``rounds``. Both classes must be present."""
    model = booster.model
    leaves_df = model.transform(validation.rows, {model.leafCol: "leaves"})
    leaves_df = leaves_df.select("label", vector_to_array("leaves").alias("leaves"))
    return compute_round_aucs(
        leaves_df, validation.size, _leaf_contributions(model), rounds
    )


def best_rounds(aucs: Sequence[float], patience: int) -> list[int]:
    """Return the running best round by AUC, stopping after ``patience`` rounds without improvement.

    Ties go to the earliest round.
    """
    running_best: list[int] = []
    for round_number, auc in enumerate(aucs, start=1):
        running_best.append(
            round_number
            if not running_best or auc > aucs[running_best[-1] - 1]
            else running_best[-1]
        )
        if round_number - running_best[-1] >= patience:
            break
    return running_best


def find_early_stop_stage(
    losses: Sequence[float], patience: int, tolerance: float
) -> int | None:
    """Return the first 1-based stage at which the loss plateaus, or None if it never does.

    A loss has plateaued if it improves on none of the previous ``patience`` losses by more than ``tolerance``.
    """
    for stage in range(patience, len(losses)):
        if losses[stage] + tolerance >= max(losses[stage - patience : stage]):
            return stage + 1
    return None


@dataclass(frozen=True)
class EarlyStoppingResult:
    """A booster truncated by early stopping, and the validation metric for each round up to the stop."""

    classifier: Classifier
    measures: list[float]

    @classmethod
    def since(
        cls, start_time: float, classifier: Classifier, metrics: list[float]
    ) -> Self:
        """Build a result timed from ``start_time``, covering all training attempts, evaluation and truncation."""
        return cls(
            replace(classifier, fit_seconds=time.monotonic() - start_time), metrics
        )


def fit_with_auc_early_stopping(
    train: EncodedSet, validation: EncodedSet, spec: ModelSpec
) -> EarlyStoppingResult:
    """Fit a booster with early stopping on validation AUC and truncate it to the best round.

    If either set is missing a class, rounds cannot be compared and only the first is kept.
    """
    if not (train.has_both_classes and validation.has_both_classes):
        return EarlyStoppingResult(fit_booster(train, 1, spec), [])
    start_time, aucs = time.monotonic(), []
    booster = fit_booster(train, spec.rounds, spec)
    while True:
        next_rounds = range(len(aucs) + 1, spec.rounds + 1)[
            : _PATIENCE_WINDOWS_PER_BLOCK * max(spec.auc_patience, 1)
        ]
        aucs += auc_by_round(booster, validation, next_rounds)
        running_best = best_rounds(aucs, spec.auc_patience)
        if (
            len(running_best) - running_best[-1] >= spec.auc_patience
            or len(aucs) == spec.rounds
        ):
            return EarlyStoppingResult.since(
                start_time, booster.cut_at(running_best[-1]), aucs[: len(running_best)]
            )


def fit_with_loss_early_stopping(
    train: EncodedSet, validation: EncodedSet, spec: ModelSpec
) -> EarlyStoppingResult:
    """Fit a booster until validation deviance plateaus, keeping every stage up to that point.

    The loss usually plateaus early, so start with a short fit and refit with more stages only if needed.
    """
    start_time = time.monotonic()
    num_stages = min(6 * spec.loss_patience, spec.stages)
    while True:
        booster = fit_booster(train, num_stages, spec)
        if not (train.size and validation.size):
            return EarlyStoppingResult(booster, [])
        losses = list(booster.model.evaluateEachIteration(validation.rows))
        stop_stage = find_early_stop_stage(
            losses, spec.loss_patience, spec.loss_tolerance
        )
        if stop_stage or num_stages == spec.stages:
            return EarlyStoppingResult.since(
                start_time,
                booster.cut_at(stop_stage or num_stages),
                losses[:stop_stage],
            )
        num_stages = min(4 * num_stages, spec.stages)
