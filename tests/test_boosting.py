"""Test the gradient-boosted trees against MLlib's implementation on synthetic stays."""

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import functions as F

from bounceback.models import boosting, classifiers
from bounceback.models.classifiers import Classifier, fit_booster
from bounceback.models.spec import ModelSpec
from tests.tree_support import (
    make_encoded_set,
    capture_job_ids,
    make_synthetic_stays,
    collect_labels_and_scores,
)


@pytest.fixture(scope="module")
def stays(spark):
    """Generate more stays than the 10,000 rows MLlib samples to compute split thresholds."""
    return make_synthetic_stays(spark, 12_000)


@pytest.fixture(scope="module")
def encoded(stays):
    return make_encoded_set(stays)


@pytest.fixture(autouse=True)
def as_if_large(monkeypatch):
    monkeypatch.setattr(classifiers, "_MOST_MLLIB_BOOSTED_STAYS", 0)


def dump_trees(booster: Classifier) -> str:
    return booster.model.toDebugString.partition("\n")[2]


@pytest.mark.parametrize(
    "spec",
    [ModelSpec(), ModelSpec(seed=-5, depth=2, learning_rate=0.4, slot_share=1.0)],
)
def test_booster_scores_and_feature_importances_match_mllib(stays, encoded, spec):
    params = {
        "maxDepth": spec.depth,
        "stepSize": spec.learning_rate,
        "featureSubsetStrategy": str(spec.slot_share),
    }
    expected = Classifier(
        encoded.encoder,
        GBTClassifier(maxIter=14, seed=spec.seed, **params).fit(encoded.rows),
    )
    booster = fit_booster(encoded, 14, spec)
    assert collect_labels_and_scores(booster, stays)[1] == pytest.approx(
        collect_labels_and_scores(expected, stays)[1], abs=1e-9
    )
    assert booster.importances() == pytest.approx(expected.importances(), abs=1e-9)


def test_long_fit_runs_fewer_spark_jobs_than_total_tree_levels(spark, encoded):
    assert (
        len(
            capture_job_ids(
                spark, lambda: fit_booster(encoded, 30, ModelSpec(slot_share=1.0))
            )
        )
        < 30 * 3
    )


@pytest.mark.parametrize("condition", ["label = 1", "encounter_key = 0"])
def test_unsplittable_data_produces_single_node_trees(encoded, condition):
    booster = fit_booster(encoded.where(F.expr(condition)), 3, ModelSpec())
    assert booster.tree_count == booster.model.totalNumNodes == 3 and not any(
        booster.importances()
    )


def test_trees_are_unaffected_by_speculative_splits_partitioning_and_cache_eviction(
    encoded, monkeypatch
):
    baseline = dump_trees(fit_booster(encoded, 6, ModelSpec()))
    add_tree = boosting._Booster.add_tree

    def add_tree_and_unpersist(booster, feature_subsets):
        add_tree(booster, feature_subsets)
        booster.blocks.unpersist(blocking=True)

    monkeypatch.setattr(boosting._Booster, "add_tree", add_tree_and_unpersist)
    monkeypatch.setattr(boosting, "_GUESSED_ROOTS", 1)
    monkeypatch.setattr(boosting, "_MOST_ROWS_PER_TASK", 3000)
    for name in ("_SUMS_PER_MERGE", "_ROUNDS_PER_UPDATE", "_UPDATES_PER_CHECKPOINT"):
        monkeypatch.setattr(boosting, name, 2)
    assert dump_trees(fit_booster(encoded, 6, ModelSpec())) == baseline
