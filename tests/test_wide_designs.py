"""Tests for models on a synthetic extract with free-text categories, where nearly every value gets its own feature."""

import pytest
from pyspark.ml.linalg import SparseVector

from bounceback.columns import CATEGORIES, ENCOUNTER, GAP, LABEL, NUMERIC_FEATURES
from bounceback.models.classifiers import EncodedSet, fit_booster
from bounceback.models.encoding import Encoder
from bounceback.models.spec import ModelSpec
from bounceback.sources.tables import read_extract_from_folder
from tests.support import write_tables

STAY_COUNT = 900
SLOT_COUNT = len(NUMERIC_FEATURES) + (len(CATEGORIES) - 1) * STAY_COUNT + 2


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    """Write an extract where only the last categorical column (the last two feature slots) predicts the label."""
    rows = [
        dict.fromkeys(CATEGORIES, f"text {n}")
        | {CATEGORIES[-1]: "ab"[n % 2], ENCOUNTER: n, LABEL: n % 2, GAP: n % 7}
        for n in range(STAY_COUNT)
    ]
    return write_tables(tmp_path_factory.mktemp("wide"), stay_extract=rows)


def test_feature_vectors_are_sparse_and_trees_split_on_last_slots(spark, folder):
    extract_df = read_extract_from_folder(spark, folder)
    encoded = EncodedSet.of(extract_df, Encoder.fit(extract_df))
    features = encoded.rows.first()["features"]
    assert isinstance(features, SparseVector) and (
        features.size,
        len(features.indices),
    ) == (SLOT_COUNT, len(CATEGORIES))
    assert (
        sum(fit_booster(encoded, 1, ModelSpec(slot_share=1.0)).importances()[-2:]) == 1
    )
