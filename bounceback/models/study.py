"""Train six classifiers on a shared data split and build their reports."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial
from statistics import fmean
from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bounceback.columns import CATEGORIES, ENCOUNTER, LABEL, numeric_features
from bounceback.models import splits
from bounceback.models.classifiers import (
    Classifier,
    EncodedSet,
    EarlyStoppingResult,
    best_rounds,
    fit_booster,
    fit_forest,
    fit_with_auc_early_stopping,
    fit_with_loss_early_stopping,
)
from bounceback.models.correlations import compute_max_correlations
from bounceback.models.encoding import Encoder, build_vocabulary
from bounceback.models.nested_boosting import cross_validate_nested
from bounceback.models.spec import DEFAULT_MODELS, ModelSpec
from bounceback.operators.copies import deduplicate_stored_rows
from bounceback.operators.frames import literal_frame, union_all
from bounceback.operators.ordered import add_row_numbers
from bounceback.session import locked_cached_property, run_in_parallel
from bounceback.sources.storage import checkpoint_rows, staged

# Columns included alongside each score.
SCORED_STAY_COLUMNS = (ENCOUNTER, LABEL, "set_name")
_CORRELATED_IMPORTANCE_NOTE = "Correlated features share their importance: a low rank with a high max_correlation proves nothing."


class ClassifierStudy:
    """Lazily compute and cache splits and models, so each report runs only the steps it needs.

    The models are ``forest``, ``booster``, their refits on the top feature slots ``forest_top`` and
    ``booster_top``, and the long boosters ``fixed_length`` and ``early_stop``. All are trained on the fit
    set only. The holdout set never affects training or model selection.
    """

    def __init__(self, extract: DataFrame, spec: ModelSpec = DEFAULT_MODELS):
        self.spark = extract.sparkSession
        self.spec = spec
        self._labelled = splits.labelled_rows(extract)
        self._numeric = numeric_features(extract)
        self._timed_fit = Lock()

    @locked_cached_property
    def _keys(self) -> DataFrame:
        return checkpoint_rows(splits.labelled_stays(self._labelled))

    @locked_cached_property
    def _set_name(self) -> Column:
        return splits.assign_balanced_sets(
            self._keys, self.spec.seed, self.spec.negatives
        )

    @property
    def stays(self) -> DataFrame:
        """Each labelled stay's key, label and ``set_name``."""
        return self._keys.withColumn("set_name", self._set_name)

    @property
    def rows(self) -> DataFrame:
        """The extract's labelled rows, including duplicates, with their ``set_name``."""
        return self._labelled.withColumn("set_name", self._set_name)

    def _rows_of(self, *set_names: str) -> DataFrame:
        return self.rows.where(F.col("set_name").isin(*set_names))

    @locked_cached_property
    def encoder(self) -> Encoder:
        """The encoder for all features, with categories learned from the fit set."""
        return Encoder.fit(self._rows_of("fit"), self._numeric)

    @locked_cached_property
    def _fit_set(self) -> EncodedSet:
        return EncodedSet.of(self._rows_of("fit"), self.encoder)

    @locked_cached_property
    def _validation_set(self) -> EncodedSet:
        return EncodedSet.of(self._rows_of("validation"), self.encoder)

    @locked_cached_property
    def forest(self) -> Classifier:
        """A small random forest trained on all feature slots."""
        return fit_forest(self._fit_set, self.spec.forest_trees, self.spec)

    @locked_cached_property
    def _booster_fit(self) -> EarlyStoppingResult:
        return fit_with_auc_early_stopping(
            self._fit_set, self._validation_set, self.spec
        )

    @property
    def booster(self) -> Classifier:
        """Boosted trees trained on all feature slots, truncated at the round with the best validation AUC."""
        return self._booster_fit.classifier

    @locked_cached_property
    def ranking(self) -> list[int]:
        """Slot indexes in descending order of booster feature importance; ties go to the lower index."""
        importances = self.booster.importances()
        return sorted(range(len(importances)), key=lambda index: -importances[index])

    @property
    def _top_slots(self) -> list[int]:
        return self.ranking[: self.spec.top_slots]

    @locked_cached_property
    def _top_fit_set(self) -> EncodedSet:
        return self._fit_set.keeping(self._top_slots)

    @locked_cached_property
    def forest_top(self) -> Classifier:
        """A large random forest trained on the top feature slots."""
        return fit_forest(self._top_fit_set, self.spec.top_forest_trees, self.spec)

    @locked_cached_property
    def booster_top(self) -> Classifier:
        """The booster refitted on the top feature slots."""
        validation_set = self._validation_set.keeping(self._top_slots)
        return fit_with_auc_early_stopping(
            self._top_fit_set, validation_set, self.spec
        ).classifier

    @property
    def _long_spec(self) -> ModelSpec:
        return replace(self.spec, slot_share=1.0)

    @locked_cached_property
    def fixed_length(self) -> Classifier:
        """A long booster trained without feature subsampling or early stopping."""
        with self._timed_fit:
            return fit_booster(self._fit_set, self.spec.stages, self._long_spec)

    @locked_cached_property
    def _early_stop_fit(self) -> EarlyStoppingResult:
        with self._timed_fit:
            fit_set = self._fit_set
            is_eval = splits.sample_condition(
                fit_set.rows, splits.FIFTH, self.spec.seed, "held back"
            )
            return fit_with_loss_early_stopping(
                fit_set.where(~is_eval), fit_set.where(is_eval), self._long_spec
            )

    @property
    def early_stop(self) -> Classifier:
        """The long booster, stopped early when its loss plateaus on a reserved 20% of the fit set."""
        return self._early_stop_fit.classifier

    def models(self, names: Sequence[str]) -> dict[str, Classifier]:
        """Return the named models, fitted in parallel except for the two whose fit times are compared."""
        classifiers = run_in_parallel(
            self.spark, *(partial(getattr, self, name) for name in names)
        )
        return dict(zip(names, classifiers, strict=True))

    def scores(self, sets_by_model: Mapping[str, Sequence[str]]) -> DataFrame:
        """Score the given sets with each model, materializing its scores as soon as it is fitted."""

        def score_model(name: str) -> DataFrame:
            scores = getattr(self, name).score(
                self._rows_of(*sets_by_model[name]), SCORED_STAY_COLUMNS
            )
            return staged(scores, "scores").select(F.lit(name).alias("model_name"), "*")

        return union_all(
            run_in_parallel(
                self.spark, *(partial(score_model, name) for name in sets_by_model)
            )
        )

    def fit_facts(self, model_names: Sequence[str]) -> DataFrame:
        """Return each named model's slot count, tree count and fit time in seconds."""
        models = self.models(model_names)
        rows = [
            (name, model.encoder.size, model.tree_count, model.fit_seconds)
            for name, model in models.items()
        ]
        return literal_frame(
            self.spark,
            rows,
            "model_name string, slot_count int, stage_count int, fit_seconds double",
        )

    def validation_curve(self) -> DataFrame:
        """Return the booster's validation AUC and best round so far, for each round until it stopped."""
        aucs = self._booster_fit.measures
        running_best = best_rounds(aucs, self.spec.auc_patience)
        rows = [
            (n, auc, running_best[n - 1], int(n == running_best[-1]))
            for n, auc in enumerate(aucs, start=1)
        ]
        return literal_frame(
            self.spark,
            rows,
            "round_number int, validation_auc double, best_round int, is_chosen int",
        )

    def held_back_losses(self) -> DataFrame:
        """Return the deviance monitored by ``early_stop`` at each boosting stage."""
        rows = enumerate(self._early_stop_fit.measures, start=1)
        return literal_frame(
            self.spark, rows, "stage_number int, held_back_deviance double"
        )

    def kept_slots(self) -> DataFrame:
        """Return the feature slots selected for the refitted models, ordered by importance rank."""
        importances = self.booster.importances()
        rows = [
            (rank, index, importances[index])
            for rank, index in enumerate(self._top_slots, start=1)
        ]
        selected_df = literal_frame(
            self.spark, rows, "importance_rank int, slot_index int, importance double"
        )
        named_df = self.encoder.named(selected_df).select(
            "importance_rank", "slot_index", "slot_name", "importance"
        )
        return named_df.orderBy("importance_rank")

    def importances(self, model_names: Sequence[str]) -> DataFrame:
        """Rank all feature slots of the labelled stays per model. Slots unseen in training have importance 0."""
        models = self.models(model_names)
        used_df = union_all(
            model.used_slots().withColumn("model_name", F.lit(name))
            for name, model in models.items()
        )
        model_name_col = F.explode(F.lit(list(model_names))).alias("model_name")
        slots_df = build_vocabulary(self._labelled, self._numeric).select(
            model_name_col, "slot_name"
        )
        importance_df = slots_df.join(
            used_df, ["model_name", "slot_name"], "left"
        ).fillna(0.0, ["importance"])
        importance_df = importance_df.withColumn("descending", -F.col("importance"))
        return add_row_numbers(
            importance_df, ["model_name"], ["descending", "slot_name"], "place", start=1
        ).selectExpr(
            "model_name",
            "slot_name",
            "importance",
            "int(place) AS importance_rank",
            "int(importance > 0) AS is_used",
        )

    def fixed_length_importances(self) -> DataFrame:
        """Return the ``fixed_length`` importances with each slot's maximum correlation and an explanatory ``note``."""

        def compute_correlations() -> DataFrame:
            stays = deduplicate_stored_rows(
                self._labelled.select(ENCOUNTER, LABEL, *self._numeric, *CATEGORIES),
                ENCOUNTER,
            )
            return compute_max_correlations(stays, self._numeric, CATEGORIES)

        ranking, correlations = run_in_parallel(
            self.spark,
            partial(self.importances, ["fixed_length"]),
            compute_correlations,
        )
        ranking = ranking.select("slot_name", "importance", "importance_rank")
        return ranking.join(correlations, "slot_name", "left").withColumn(
            "note", F.lit(_CORRELATED_IMPORTANCE_NOTE)
        )

    def cross_validation(self) -> DataFrame:
        """Return the accuracy of a full-length booster on the top feature slots for each fold of the fit set.

        Feature selection used these same rows, so the estimates are slightly optimistic.
        """
        fit_set = self._top_fit_set
        fold_number = splits.assign_folds(fit_set.rows, self.spec.folds, self.spec.seed)

        def evaluate_fold(fold: int) -> tuple[int, int, int, int]:
            train_set = fit_set.where(fold_number != fold)
            booster = fit_booster(train_set, self.spec.rounds, self.spec)
            scores = booster.score(
                self._rows_of("fit").where(fold_number == fold), [ENCOUNTER, LABEL]
            )
            return (
                fold,
                train_set.size,
                *scores.selectExpr(
                    "count(*)", f"count_if(prediction = {LABEL})"
                ).first(),
            )

        rows = run_in_parallel(
            self.spark,
            *(partial(evaluate_fold, fold) for fold in range(self.spec.folds)),
        )
        schema = "fold_number int, train_count bigint, test_count bigint, correct_count bigint"
        results = literal_frame(self.spark, rows, schema)
        return results.withColumn(
            "accuracy", F.try_divide("correct_count", "test_count")
        )

    def feature_count_sweep(self) -> DataFrame:
        """Return cross-validated accuracy per top-feature count, flagging the smallest count that scores best."""
        feature_counts = list(self.spec.feature_counts)
        fit_set = self._fit_set
        fold_number = splits.assign_folds(fit_set.rows, self.spec.folds, self.spec.seed)
        results = cross_validate_nested(
            fit_set, fold_number, self.ranking, feature_counts, self.spec
        )
        accuracies = [
            [correct / total for total, correct in folds if total] for folds in results
        ]
        accuracy_stats = [
            (fmean(folds), min(folds), max(folds)) if folds else (None, None, None)
            for folds in accuracies
        ]
        best_index = max(
            range(len(feature_counts)),
            key=lambda index: accuracy_stats[index][0] or 0.0,
        )
        rows = [
            (count, *accuracy_stats[index], int(index == best_index))
            for index, count in enumerate(feature_counts)
        ]
        schema = "feature_count int, mean_accuracy double, min_accuracy double, max_accuracy double, is_best int"
        return literal_frame(self.spark, rows, schema)
