import pytest

from bounceback.operators.bloom import split_by_bloom_filter
from bounceback.operators.copies import deduplicate_with_key_counts
from bounceback.operators.frames import literal_frame
from bounceback.operators.skew import BROADCAST_SETTING
from bounceback.sources.storage import staged
from bounceback.sources.versioned import VersionedTable
from bounceback.streaming.batches import filter_new_keys, deduplicate_new_rows
from tests.support import LARGE_SCALE_SETTINGS, collect_rows, override_settings

SCHEMA = "key bigint, note string, score double, weight float"
UNIQUE_ROWS = [(key, "alone", -0.0, -0.0) for key in range(100, 300)] + [
    (-(2**63), None, float("nan"), 0.1)
]
DUPLICATE_ROWS = [
    (None, None, None, None),
    (1, "", float("nan"), 1.5),
    (2**63 - 1, "last", float("inf"), 0.1),
] * 3
CONFLICTING_ROWS = [
    (None, "other", 1.0, 1.0),
    (1, None, 1.0, 1.0),
    (2, "zero", 0.0, 0.0),
    (2, "zero", -0.0, -0.0),
]


def stage_key_counts(df):
    return staged(df.groupBy("key").count(), "counts")


@pytest.mark.parametrize("values", [{}, LARGE_SCALE_SETTINGS])
@pytest.mark.parametrize(
    "given",
    [
        UNIQUE_ROWS + DUPLICATE_ROWS + CONFLICTING_ROWS,
        UNIQUE_ROWS + CONFLICTING_ROWS[:1],
        UNIQUE_ROWS * 2,
        [],
    ],
)
def test_deduplication_matches_distinct(spark, given, values):
    df = staged(literal_frame(spark, given, SCHEMA).repartition(3), "rows")
    with override_settings(spark, values):
        deduplicated_df = deduplicate_with_key_counts(df, "key", stage_key_counts(df))
        assert sorted(map(repr, collect_rows(deduplicated_df))) == sorted(
            map(repr, collect_rows(df.distinct()))
        )
    assert deduplicated_df.dtypes == df.dtypes


def test_deduplication_skips_bloom_filter_when_most_rows_are_duplicates(spark):
    df = literal_frame(spark, UNIQUE_ROWS + UNIQUE_ROWS[:150], SCHEMA)
    assert deduplicate_with_key_counts(df, "key", stage_key_counts(df)).sameSemantics(
        df.distinct()
    )


def test_batch_deduplication_skips_bloom_filter_when_most_rows_are_duplicates(
    spark, tmp_path
):
    batch_df = literal_frame(spark, UNIQUE_ROWS + UNIQUE_ROWS[:150], SCHEMA)
    assert deduplicate_new_rows(
        batch_df, VersionedTable(spark, str(tmp_path), SCHEMA), "key"
    ).sameSemantics(batch_df.distinct())


@pytest.mark.parametrize(
    "given",
    [
        UNIQUE_ROWS + DUPLICATE_ROWS + CONFLICTING_ROWS,
        UNIQUE_ROWS * 2 + DUPLICATE_ROWS,
        UNIQUE_ROWS[:20],
        UNIQUE_ROWS[20:],
        [],
    ],
)
def test_incremental_batch_returns_distinct_rows_with_new_keys(spark, tmp_path, given):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, order=["key"])
    table.write(literal_frame(spark, UNIQUE_ROWS[:20] + DUPLICATE_ROWS[:1], SCHEMA), 0)
    batch_df = staged(literal_frame(spark, given, SCHEMA).repartition(3), "rows")
    actual_df = deduplicate_new_rows(batch_df, table, "key")
    expected_df = filter_new_keys(batch_df.distinct(), table, "key")
    assert sorted(map(repr, collect_rows(actual_df))) == sorted(
        map(repr, collect_rows(expected_df))
    )


@pytest.mark.parametrize(
    "limit, most_others", [(2_000_000, 10), (5000, 4500), (0, 90_000)]
)
def test_bloom_filter_split_preserves_rows_without_false_negatives(
    spark, limit, most_others
):
    with override_settings(spark, {BROADCAST_SETTING: str(limit)}):
        candidate_rows, unmatched_rows = map(
            collect_rows,
            split_by_bloom_filter(
                spark.range(100_000), spark.range(0, 100_000, 10), "id"
            ),
        )
    assert sorted(candidate_rows + unmatched_rows) == [(key,) for key in range(100_000)]
    assert (
        all(key % 10 for (key,) in unmatched_rows)
        and len(candidate_rows) <= 10_000 + most_others
    )
