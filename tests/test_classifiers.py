from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from bounceback.columns import ENCOUNTER, LABEL
from bounceback.models import classifiers, nested_boosting
from bounceback.models.classifiers import (
    Classifier,
    EncodedSet,
    auc_by_round,
    best_rounds,
    fit_booster,
    fit_forest,
    fit_with_auc_early_stopping,
    fit_with_loss_early_stopping,
    find_early_stop_stage,
)
from bounceback.models.encoding import Encoder
from bounceback.models.nested_boosting import cross_validate_nested
from bounceback.models.spec import DEFAULT_MODELS
from bounceback.models.splits import in_fit_period
from bounceback.models.study import ClassifierStudy
from bounceback.operators.frames import name_at, unpivot_array
from bounceback.session import run_in_parallel
from bounceback.sources.tables import read_extract_from_folder
from tests.support import assert_matches_reference_sql, pairwise_auc, collect_rows


@pytest.fixture(scope="module")
def stays(spark):
    """Generate stays whose label depends mostly on ``strong``, less on ``weak`` and ``ward``, and not on ``noise``."""
    rng = np.random.default_rng(4)
    noise, weak, strong = rng.integers(0, 6, (3, 3000))
    ward = rng.choice(["east", "west", "north"], 3000)
    labels = (
        strong + 0.4 * weak * (ward == "east") + rng.logistic(size=3000) > 3
    ).astype("int32")
    columns = {
        ENCOUNTER: np.arange(3000),
        LABEL: labels,
        "noise": noise,
        "weak": weak,
        "strong": strong,
        "ward": ward,
    }
    return spark.createDataFrame(pa.table(columns))


@pytest.fixture(scope="module")
def encoded(stays) -> EncodedSet:
    return EncodedSet.of(
        stays, Encoder.fit(stays, ["noise", "weak", "strong"], ["ward"])
    )


def collect_labels_and_scores(
    classifier: Classifier, stays
) -> tuple[np.ndarray, np.ndarray]:
    """Return labels and predicted probabilities, sorted by encounter key."""
    _, labels, probabilities, _ = zip(
        *sorted(collect_rows(classifier.score(stays, [ENCOUNTER, LABEL]))), strict=True
    )
    return np.array(labels), np.array(probabilities)


def test_encoded_features_match_reference_design_matrix(spark, awkward_folder):
    extract = read_extract_from_folder(spark, awkward_folder)
    encoder = Encoder.fit(extract.where(in_fit_period()))
    encoded = encoder.encode(extract, ENCOUNTER)
    nonzero_df = (
        unpivot_array(encoded, vector_to_array("features"), ENCOUNTER)
        .where("value != 0")
        .distinct()
    )
    actual = nonzero_df.select(ENCOUNTER, "position", name_at(encoder.names), "value")
    assert_matches_reference_sql(
        actual.toDF(ENCOUNTER, "slot_index", "slot_name", "slot_value"),
        "design_matrix",
        awkward_folder,
    )


def test_best_round_is_earliest_with_highest_auc():
    assert best_rounds([0.5, 0.7, 0.7, 0.6, 0.9], patience=2) == [1, 2, 2, 2]
    assert best_rounds([0.5, 0.7, 0.7, 0.6, 0.9], patience=3) == [1, 2, 2, 2, 5]
    assert best_rounds([], patience=2) == []


def test_early_stopping_triggers_when_loss_improvement_is_below_tolerance():
    assert find_early_stop_stage([1.0] * 9, patience=5, tolerance=0.01) == 6
    assert (
        find_early_stop_stage(
            [1.0, 0.5, 0.5, 0.5, 0.5, 0.5, 0.495], patience=5, tolerance=0.01
        )
        == 7
    )
    assert (
        find_early_stop_stage(
            [1 - 0.003 * stage for stage in range(50)], patience=5, tolerance=0.01
        )
        is None
    )


def test_truncated_booster_matches_shorter_fit_after_save_and_load(
    spark, stays, encoded, tmp_path
):
    long, short = (fit_booster(encoded, rounds, DEFAULT_MODELS) for rounds in (7, 3))
    truncated = long.cut_at(3)
    truncated.save(spark, str(tmp_path))
    reloaded = Classifier.load(spark, str(tmp_path))
    assert (reloaded.tree_count, reloaded.encoder.blocks) == (3, encoded.encoder.blocks)
    assert sorted(collect_rows(reloaded.encoder.table)) == sorted(
        collect_rows(encoded.encoder.table)
    )
    assert collect_labels_and_scores(reloaded, stays)[1] == pytest.approx(
        collect_labels_and_scores(short, stays)[1], abs=1e-12
    )
    assert truncated.importances() == pytest.approx(short.importances())

    aucs = auc_by_round(long, encoded, range(1, 5)) + auc_by_round(
        long, encoded, range(5, 8)
    )
    assert [aucs[2], aucs[6]] == pytest.approx(
        [
            pairwise_auc(*collect_labels_and_scores(model, stays))
            for model in (short, long)
        ]
    )


def test_forest_ranks_strongest_feature_first_and_is_independent_of_partitioning(
    stays, encoded
):
    forest = fit_forest(encoded, 5, DEFAULT_MODELS)
    importances = forest.importances()
    assert (encoded.encoder.names[np.argmax(importances)], sum(importances)) == (
        "strong",
        pytest.approx(1),
    )
    refitted = fit_forest(
        EncodedSet.of(stays.union(stays).repartition(7), encoded.encoder),
        5,
        DEFAULT_MODELS,
    )
    assert list(collect_labels_and_scores(refitted, stays)[1]) == list(
        collect_labels_and_scores(forest, stays)[1]
    )


def test_forest_allows_single_row_leaves_and_is_limited_only_by_training_size(stays):
    noise = {f"noise_{n}": F.xxhash64(ENCOUNTER, F.lit(n)) % 15 for n in range(9)}
    noise_set = EncodedSet.of(
        stays.withColumns(noise), Encoder.fit(stays, list(noise), [])
    )
    assert fit_forest(noise_set, 1, DEFAULT_MODELS).model.totalNumNodes > 2 * 500
    assert (
        fit_forest(
            noise_set, 1, replace(DEFAULT_MODELS, most_fit_rows=40)
        ).model.totalNumNodes
        < 2 * 40
    )
    assert noise_set.at_most(40, seed=0).rows.count() == 40


def test_improving_loss_triggers_longer_refit_and_fit_time_covers_all_attempts(
    stays, encoded, monkeypatch
):
    attempts = []

    def fit_booster_spy(*args) -> Classifier:
        attempts.append(fit_booster(*args))
        return attempts[-1]

    monkeypatch.setattr(classifiers, "fit_booster", fit_booster_spy)
    is_validation = F.col(ENCOUNTER) < 600
    spec = replace(DEFAULT_MODELS, stages=8, loss_patience=1, loss_tolerance=-1.0)
    result = fit_with_loss_early_stopping(
        encoded.where(~is_validation), encoded.where(is_validation), spec
    )
    assert result.classifier.tree_count == len(result.measures) == 8
    assert [attempt.tree_count for attempt in attempts] == [6, 8]
    assert result.classifier.fit_seconds > sum(
        attempt.fit_seconds for attempt in attempts
    )
    labels, scores = collect_labels_and_scores(
        result.classifier, stays.where(is_validation)
    )
    assert result.measures[-1] == pytest.approx(
        -2 * np.mean(np.log(np.where(labels == 1, scores, 1 - scores)))
    )


@pytest.mark.parametrize(
    ("condition", "prediction"), [("label = 0", 0), ("label = 1", 1), ("false", 0)]
)
def test_single_class_or_empty_training_set_predicts_one_class(
    spark, stays, encoded, tmp_path, condition, prediction
):
    train = encoded.where(F.expr(condition))
    result = fit_with_auc_early_stopping(train, encoded, DEFAULT_MODELS)
    assert result.measures == []
    result.classifier.save(spark, str(tmp_path))
    for classifier in (
        Classifier.load(spark, str(tmp_path)),
        fit_forest(train, 2, DEFAULT_MODELS),
    ):
        assert set(collect_labels_and_scores(classifier, stays)[1] > 0.5) == {
            prediction
        }
        assert not any(classifier.importances())


def test_batched_cross_validation_matches_individual_mllib_fits(
    spark, stays, encoded, monkeypatch
):
    monkeypatch.setattr(nested_boosting, "_UPDATES_PER_CHECKPOINT", 2)
    monkeypatch.setattr(nested_boosting, "_BLOCK_ROWS", 301)
    # Disable feature subsampling because the two implementations sample features differently.
    spec = replace(
        DEFAULT_MODELS, rounds=10, folds=2, learning_rate=0.8, slot_share=1.0
    )
    ranking = [2, 1, 3, 0, 5, 4]
    counts = [1, 2, 3, 4]
    fold_col = F.col(ENCOUNTER) % 2

    def score_fold(feature_count: int, fold: int) -> float:
        booster = fit_booster(
            encoded.keeping(ranking[:feature_count]).where(fold_col != fold),
            spec.rounds,
            spec,
        )
        labels, scores = collect_labels_and_scores(
            booster, stays.where(fold_col == fold)
        )
        return np.mean((scores > 0.5) == labels)

    expected = run_in_parallel(
        spark,
        *(partial(score_fold, count, fold) for count in counts for fold in range(2)),
    )
    assert len(set(expected)) > 4
    actual = cross_validate_nested(encoded, fold_col, ranking, counts, spec)
    assert [fold.right / fold.tested for folds in actual for fold in folds] == expected


def test_cross_validation_evaluates_all_rows_when_training_is_subsampled(
    stays, encoded
):
    spec = replace(
        DEFAULT_MODELS, rounds=5, folds=2, slot_share=1.0, most_fit_rows=1000
    )
    fold_col = F.col(ENCOUNTER) % 2
    train_sample = encoded.at_most(1000, spec.seed).keeping([2, 1])

    def evaluate_fold(fold: int) -> tuple[int, int]:
        booster = fit_booster(train_sample.where(fold_col != fold), spec.rounds, spec)
        labels, scores = collect_labels_and_scores(
            booster, stays.where(fold_col == fold)
        )
        return 1500, np.sum((scores > 0.5) == labels)

    assert cross_validate_nested(encoded, fold_col, [2, 1], [2], spec) == [
        [evaluate_fold(0), evaluate_fold(1)]
    ]


def test_feature_count_sweep_folds_cover_entire_fit_set(
    spark, small_folder, monkeypatch
):
    results = []

    def cross_validate_spy(*args) -> list:
        results.extend(cross_validate_nested(*args))
        return results

    monkeypatch.setattr(
        "bounceback.models.study.cross_validate_nested", cross_validate_spy
    )
    spec = replace(
        DEFAULT_MODELS, rounds=2, feature_counts=range(2, 4), most_fit_rows=20
    )
    study = ClassifierStudy(read_extract_from_folder(spark, small_folder), spec)
    study.feature_count_sweep()
    fit_size = study.stays.where("set_name = 'fit'").count()
    assert fit_size > 20 and [
        sum(fold.tested for fold in folds) for folds in results
    ] == [fit_size, fit_size]


def test_batched_cross_validation_is_unaffected_by_cache_eviction(encoded, monkeypatch):
    monkeypatch.setattr(nested_boosting, "_ROUNDS_PER_UPDATE", 1)
    monkeypatch.setattr(nested_boosting, "_UPDATES_PER_CHECKPOINT", 2)
    spec = replace(DEFAULT_MODELS, rounds=3, folds=2)
    cross_validate = partial(
        cross_validate_nested, encoded, F.col(ENCOUNTER) % 2, [2, 1, 3, 0], [2, 4], spec
    )
    baseline = cross_validate()
    add_tree = nested_boosting._MultiBoosterTrainer.add_tree

    def add_tree_and_unpersist(trainer):
        add_tree(trainer)
        trainer.blocks.unpersist(blocking=True)

    monkeypatch.setattr(
        nested_boosting._MultiBoosterTrainer, "add_tree", add_tree_and_unpersist
    )
    assert cross_validate() == baseline
