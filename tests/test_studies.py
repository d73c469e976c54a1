"""End-to-end tests for the modelling jobs, using small ensembles evaluated on held-out rows."""

import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from bounceback.definitions import build_sql
from bounceback.models.spec import DEFAULT_MODELS
from bounceback.models.study import ClassifierStudy
from bounceback.sources.tables import read_extract_from_folder
from tests.support import run_sql

SMALL_MODEL_SPEC = replace(
    DEFAULT_MODELS,
    rounds=12,
    auc_patience=4,
    stages=16,
    top_forest_trees=15,
    top_slots=20,
    feature_counts=range(10, 14),
)
TINY_MODEL_SPEC = replace(SMALL_MODEL_SPEC, rounds=3, stages=7, top_forest_trees=3)


@pytest.fixture(scope="module")
def best_feature(medium_folder) -> tuple[str, float]:
    return max(
        run_sql(medium_folder, build_sql("single_feature_auc"))[1],
        key=lambda row: row[1],
    )[:2]


def test_cross_validation_evaluates_each_training_row_once(spark, awkward_folder):
    study = ClassifierStudy(
        read_extract_from_folder(spark, awkward_folder), TINY_MODEL_SPEC
    )
    folds_pdf = study.cross_validation().toPandas()
    num_fit_rows = study.stays.where("set_name = 'fit'").count()
    assert list(folds_pdf.fold_number) == [0, 1, 2, 3]
    assert (
        set(folds_pdf.train_count + folds_pdf.test_count)
        == {num_fit_rows}
        == {folds_pdf.test_count.sum()}
    )
    assert list(folds_pdf.accuracy) == list(
        folds_pdf.correct_count / folds_pdf.test_count
    )
