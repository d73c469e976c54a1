"""Tests for the table-backed encoder on synthetic rows: vectors against a Python reference, and join strategies."""

import math

import pytest
from pyspark.sql import functions as F

from bounceback.models.encoding import Encoder, active_entries
from bounceback.operators.frames import literal_frame
from bounceback.operators.skew import BROADCAST_SETTING
from tests.support import LARGE_SCALE_SETTINGS, collect_rows, override_settings

SCHEMA = "id int, dose double, ward string, `ward=a` string, blank string"
CATEGORIES = ["ward", "ward=a", "blank"]
TRAINING_ROWS = [
    (0, 0.1 + 0.2, "a=b", "b", None),
    (1, 5e-324, "", "\U0001f600", None),
    (2, -1.7976931348623157e308, "A ", "～", None),
    (3, math.nan, 'a "quoted"\nline', None, None),
    (3, math.nan, 'a "quoted"\nline', None, None),
    (4, -math.inf, None, "b" * 5000, None),
]
UNSEEN_ROWS = [(5, None, "a", "B", "x"), (6, -0.0, "b", "a=b", "")]
NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def encode_reference(row: tuple) -> list[float]:
    dose = row[1] if row[1] is not None and math.isfinite(row[1]) else 0.0
    vocabulary = [
        (col_index, value)
        for col_index in (2, 3, 4)
        for value in sorted(
            {training_row[col_index] for training_row in TRAINING_ROWS} - {None}
        )
    ]
    return [dose, *(float(row[col_index] == value) for col_index, value in vocabulary)]


def collect_vectors(encoder: Encoder, df) -> list[tuple]:
    return sorted(
        (key, list(features.toArray()))
        for key, features in encoder.encode(df, "id").collect()
    )


def get_final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture(scope="module")
def rows(spark):
    return literal_frame(spark, TRAINING_ROWS + UNSEEN_ROWS, SCHEMA)


@pytest.fixture(scope="module")
def encoder(spark) -> Encoder:
    return Encoder.fit(
        literal_frame(spark, TRAINING_ROWS, SCHEMA), ["dose"], CATEGORIES
    )


@pytest.mark.parametrize(
    "values", [{}, LARGE_SCALE_SETTINGS], ids=["broadcast", "shuffled"]
)
def test_vectors_match_python_reference(spark, rows, encoder, values):
    with override_settings(spark, values):
        assert collect_vectors(encoder, rows) == [
            (row[0], encode_reference(row)) for row in TRAINING_ROWS + UNSEEN_ROWS
        ]


def test_selected_features_are_reindexed_and_survive_save_and_load(
    spark, rows, encoder, tmp_path
):
    encoder.keeping([8, 5]).save(str(tmp_path / "slots"))
    reloaded = Encoder.load(spark, str(tmp_path / "slots"))
    assert (reloaded.columns, reloaded.names) == (
        ["ward=a"],
        ["ward=a=b", "ward=a=\U0001f600"],
    )
    assert collect_vectors(reloaded, rows) == [
        (row[0], encode_reference(row)[5::3]) for row in TRAINING_ROWS + UNSEEN_ROWS
    ]


def test_empty_training_set_encodes_only_numeric_features(rows, encoder):
    numeric_encoder = Encoder.fit(rows.limit(0), ["dose"], CATEGORIES)
    assert collect_vectors(numeric_encoder, rows) == [
        (row[0], encode_reference(row)[:1]) for row in TRAINING_ROWS + UNSEEN_ROWS
    ]
    assert collect_vectors(encoder, rows.limit(0)) == []


def test_small_categories_reuse_broadcast_that_excludes_oversized_values(
    spark, rows, encoder
):
    plan = get_final_plan(encoder.encode(rows, "ward"))
    assert (
        plan.count("BroadcastHashJoin"),
        plan.count("ReusedExchange"),
        plan.count("ShuffleQueryStage"),
    ) == (2, 1, 0)
    assert "Python" not in plan
    with override_settings(spark, NO_AUTOMATIC_BROADCAST | {BROADCAST_SETTING: "100"}):
        plan = get_final_plan(encoder.encode(rows, "ward"))
    assert (plan.count("BroadcastHashJoin"), plan.count("SortMergeJoin")) == (1, 1)


def test_high_cardinality_category_is_not_collected_and_uses_skew_join(
    spark, monkeypatch
):
    physician = F.when(F.col("id") < 40_000, F.format_string("%05d", "id")).otherwise(
        "on call"
    )
    stays_df = spark.range(0, 60_000, 1, 12).withColumn("physician", physician)
    collected = []
    original_collect = type(stays_df).collect
    with monkeypatch.context() as patch:
        patch.setattr(
            type(stays_df),
            "collect",
            lambda df: collected.append(original_collect(df)) or collected[-1],
        )
        physician_encoder = Encoder.fit(stays_df, [], ["physician"])
    assert physician_encoder.size == 40_001 and sum(map(len, collected)) <= 2

    skew_join_settings = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with override_settings(spark, LARGE_SCALE_SETTINGS | skew_join_settings):
        indices_df = physician_encoder.encode(stays_df, "id").select(
            "id", active_entries()[0]
        )
        assert "skew=true" in get_final_plan(indices_df)
        assert sorted(collect_rows(indices_df)) == [
            (n, [min(n, 40_000)]) for n in range(60_000)
        ]
