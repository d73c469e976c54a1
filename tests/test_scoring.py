"""Tests comparing batched array scoring with MLlib's vector scoring, using synthetic stays."""

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from bounceback.columns import ENCOUNTER
from bounceback.models import classifiers
from bounceback.models.classifiers import (
    EncodedSet,
    fit_booster,
    fit_forest,
    probabilities,
)
from bounceback.models.encoding import Encoder
from bounceback.models.spec import ModelSpec
from bounceback.sources.storage import staged
from tests.support import (
    LARGE_SCALE_SETTINGS,
    collect_rows,
    get_stage_metrics,
    override_settings,
)
from tests.tree_support import NUMERIC_COLUMNS, make_encoded_set, make_synthetic_stays


@pytest.mark.parametrize(
    ("numeric", "categories", "depth"),
    [
        (NUMERIC_COLUMNS, ["ward", "bed"], 11),
        (NUMERIC_COLUMNS, [], 3),
        ([], ["ward"], 2),
    ],
)
def test_booster_scores_match_mllib_without_building_vectors(
    spark, monkeypatch, numeric, categories, depth
):
    train_df = make_synthetic_stays(spark, 4000)
    booster = fit_booster(
        EncodedSet.of(train_df, Encoder.fit(train_df, numeric, categories)),
        3,
        ModelSpec(depth=depth),
    )
    edge_case_columns = {
        "strong": F.expr(
            f"array(strong, NULL, double('nan'), double('-inf'), strong)[int({ENCOUNTER} % 5)]"
        ),
        "ward": F.expr(f"IF({ENCOUNTER} % 7 = 0, 'unseen', ward)"),
    }
    stays_df = make_synthetic_stays(spark, 2000, seed=2).withColumns(edge_case_columns)
    mllib_scores_df = booster.model.transform(
        booster.encoder.encode(stays_df, ENCOUNTER)
    )
    expected = dict(
        collect_rows(
            mllib_scores_df.select(ENCOUNTER, vector_to_array("probability")[1])
        )
    )
    monkeypatch.delattr(Encoder, "encode")
    for settings in ({}, LARGE_SCALE_SETTINGS):
        with override_settings(spark, settings):
            actual = collect_rows(
                booster.score(stays_df.union(stays_df), [ENCOUNTER]).drop("prediction")
            )
        assert len(actual) == len(expected) and dict(actual) == pytest.approx(
            expected, abs=1e-14
        )


def test_forest_and_booster_score_stays_in_a_single_scan(spark, monkeypatch):
    monkeypatch.setattr(classifiers, "_MOST_MLLIB_TREE_STAYS", 0)
    train_df = make_synthetic_stays(spark, 2000)
    stays_df = staged(train_df.union(train_df), "stays")
    train_set = make_encoded_set(train_df)
    models = {
        "forest": fit_forest(train_set, 2, ModelSpec()),
        "booster": fit_booster(train_set, 2, ModelSpec()),
    }
    metrics_before = get_stage_metrics(spark)
    score_dfs = probabilities(models, stays_df, [ENCOUNTER])
    assert 4000 <= (get_stage_metrics(spark) - metrics_before).total() < 4100
    for actual_df, model in zip(score_dfs, models.values(), strict=True):
        assert sorted(collect_rows(actual_df)) == sorted(
            collect_rows(model.score(stays_df, [ENCOUNTER]).drop("prediction"))
        )
