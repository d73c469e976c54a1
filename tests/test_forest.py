"""Tests for random forests trained inside Spark tasks, using synthetic stays."""

import pickle

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import functions as F

from bounceback.models import classifiers, forest
from bounceback.models.classifiers import Classifier, EncodedSet, fit_forest
from bounceback.models.spec import DEFAULT_MODELS
from tests.support import pairwise_auc
from tests.tree_support import (
    make_encoded_set,
    make_synthetic_stays,
    collect_labels_and_scores,
)


@pytest.fixture(scope="module")
def stays(spark):
    return make_synthetic_stays(spark, 3000)


@pytest.fixture(scope="module")
def encoded(stays):
    return make_encoded_set(stays)


@pytest.fixture
def as_if_large(monkeypatch):
    monkeypatch.setattr(classifiers, "_MOST_MLLIB_TREE_STAYS", 0)
    monkeypatch.setattr(forest, "_MOST_SUBTREE_STAYS", 700)


def node_count(model: forest.Forest) -> int:
    return sum(
        len(top_nodes)
        + sum(
            forest._deserialize_subtree(subtree).shape[1]
            for subtree in subtrees.values()
        )
        for top_nodes, subtrees in model.trees
    )


def test_large_forest_serializes_compactly_and_survives_save_and_load(
    spark, stays, encoded, tmp_path
):
    classifier = fit_forest(encoded, 100, DEFAULT_MODELS)
    assert classifier.tree_count == 100 and len(
        pickle.dumps(classifier.model)
    ) < 5 * node_count(classifier.model)
    classifier.save(spark, str(tmp_path))
    reloaded = Classifier.load(spark, str(tmp_path))
    assert list(collect_labels_and_scores(reloaded, stays)[1]) == list(
        collect_labels_and_scores(classifier, stays)[1]
    )
    assert reloaded.importances() == classifier.importances()


def test_forest_matches_mllib_auc_node_count_and_importances(
    spark, encoded, as_if_large
):
    mllib_model = RandomForestClassifier(
        numTrees=30, maxDepth=30, featureSubsetStrategy="sqrt", seed=0
    ).fit(encoded.rows)
    expected = Classifier(encoded.encoder, mllib_model)
    actual = fit_forest(encoded, 30, DEFAULT_MODELS)
    holdout_df = make_synthetic_stays(spark, 3000, seed=2)
    assert pairwise_auc(
        *collect_labels_and_scores(actual, holdout_df)
    ) == pytest.approx(
        pairwise_auc(*collect_labels_and_scores(expected, holdout_df)), abs=0.01
    )
    assert node_count(actual.model) == pytest.approx(
        mllib_model.totalNumNodes, rel=0.15
    )
    assert actual.importances() == pytest.approx(expected.importances(), abs=0.05)


def test_forest_is_invariant_to_partitioning_and_duplicate_rows(
    stays, encoded, as_if_large
):
    repartitioned = EncodedSet.of(stays.union(stays).repartition(7), encoded.encoder)
    assert (
        fit_forest(repartitioned, 3, DEFAULT_MODELS).model.trees
        == fit_forest(encoded, 3, DEFAULT_MODELS).model.trees
    )


def test_single_class_training_set_produces_trees_without_splits(
    stays, encoded, as_if_large
):
    classifier = fit_forest(encoded.where(F.col("label") == 1), 2, DEFAULT_MODELS)
    assert set(collect_labels_and_scores(classifier, stays)[1]) == {1.0} and not any(
        classifier.importances()
    )
