import random
from collections import Counter
from fractions import Fraction
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from bounceback.operators import sampling
from bounceback.operators.frames import DuplicateKeyError, literal_frame, require_unique
from bounceback.operators.ordered import (
    fold_preceding,
    preceding_max,
    last_non_null,
    total,
)
from bounceback.operators.rules import INLINE_SETTING, RuleSet
from bounceback.operators.sampling import sample_exact, shuffled, ticket
from bounceback.operators.skew import HOT_KEY_SETTING, find_hot_keys, salted_join
from tests.support import assert_same_rows, collect_rows, override_settings

# Keep one task per shuffle partition so that partition sizes can be measured.
NO_AQE_OR_BROADCAST_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def get_max_partition_size(df) -> int:
    return max(
        Counter(
            row[-1]
            for row in collect_rows(df.withColumn("task", F.spark_partition_id()))
        ).values()
    )


@pytest.mark.parametrize("hot_rows", ["20", "100000"])
@pytest.mark.parametrize("descending", [False, True])
def test_fold_preceding_matches_sequential_aggregation_per_group(
    spark, hot_rows, descending
):
    rng = random.Random(5)
    keys = [rng.choice(("hot", None, f"cold {rng.randrange(30)}")) for _ in range(300)]
    values = [
        None if 90 < position < 200 else rng.choice((None, rng.randrange(-9, 9)))
        for position in range(300)
    ]
    rows = list(zip(keys, range(300), values, strict=True))
    expected = []
    sorted_rows = sorted(
        rows, key=lambda row: (str(row[0]), row[1]), reverse=descending
    )
    for _, group in groupby(sorted_rows, lambda row: row[0]):
        seen = []
        for row in group:
            expected.append(
                (*row, sum(seen), max(seen), seen[-1])
                if seen
                else (*row, None, None, None)
            )
            seen += [] if row[2] is None else [row[2]]

    aggs = {
        "sum": total(F.col("value")),
        "max": preceding_max(F.col("value")),
        "last": last_non_null(F.col("value")),
    }
    df = literal_frame(spark, rng.sample(rows, 300), "key string, place int, value int")
    with override_settings(spark, {HOT_KEY_SETTING: hot_rows}):
        assert_same_rows(
            collect_rows(
                fold_preceding(df, ["key"], ["place"], aggs, descending=descending)
            ),
            expected,
        )


def test_hot_key_is_spread_across_partitions(spark):
    skewed_df = spark.range(30_000).selectExpr("id", "IF(id % 3 = 0, -1, id) AS key")
    lookup_df = spark.range(-1, 30_000, 2).selectExpr("id AS key", "string(id) AS name")
    with override_settings(
        spark, {HOT_KEY_SETTING: "1000", **NO_AQE_OR_BROADCAST_SETTINGS}
    ):
        hot_keys = find_hot_keys(skewed_df, ["key"])
        assert skewed_df.where(hot_keys.holds_row).count() == 10_000
        assert get_max_partition_size(skewed_df.join(lookup_df, "key", "left")) > 10_000
        joined_df = salted_join(skewed_df, lookup_df, ["key"], "left", hot_keys, "id")
        assert get_max_partition_size(joined_df) < 6000
        assert (
            get_max_partition_size(
                fold_preceding(
                    skewed_df, ["key"], ["id"], {"before": last_non_null(F.col("id"))}
                )
            )
            < 6000
        )
        assert_same_rows(
            collect_rows(joined_df),
            collect_rows(skewed_df.join(lookup_df, "key", "left")),
        )


@pytest.mark.parametrize("inline_rules", ["0", "2000"])
def test_first_matching_rule_takes_precedence(spark, inline_rules):
    rng = random.Random(3)
    matchers = {
        "exact": str.__eq__,
        "prefix": str.startswith,
        "suffix": str.endswith,
        "contains": str.__contains__,
    }

    def make_text(min_length: int, max_length: int) -> str:
        return "".join(
            rng.choices("aB %\U0001f600", k=rng.randint(min_length, max_length))
        )

    def get_expected_outcome(value: str) -> str | None:
        value = value.rstrip(" ").lower()
        for _, rule_set, kind, text, outcome in rule_rows:
            if (
                rule_set == "used"
                and kind in matchers
                and matchers[kind](value, text.rstrip(" ").lower())
            ):
                return outcome
        return None

    rule_rows = [
        (
            rank,
            rng.choice(("used", "used", "Used")),
            rng.choice((*matchers, "like")),
            make_text(1, 2) + "a ",
            f"o{rank // 3}",
        )
        for rank in range(40)
    ] + [(40, "used", "exact", " ", "blank")]
    values = [make_text(0, 6) for _ in range(400)]
    schema = "rule_rank bigint, rule_set string, match_kind string, match_text string, outcome string"
    with override_settings(spark, {INLINE_SETTING: inline_rules}):
        rules = RuleSet(literal_frame(spark, rule_rows[::-1], schema))
        df = literal_frame(
            spark, [(value,) for value in [*values, None]], "value string"
        )
        matched = collect_rows(rules.first_match(df, "value", "used", "found"))
    assert_same_rows(
        matched,
        [(value, get_expected_outcome(value)) for value in values] + [(None, None)],
    )


@pytest.mark.parametrize(
    ("size", "expected"),
    [(0, 0), (1, 1), (9100, 9100), (10**6, 20_001), (Fraction(1, 4), 5001)],
)
def test_sample_exact_returns_expected_size(spark, size, expected):
    keys_df = spark.range(20_001)
    sample = sample_exact(keys_df, ticket(0, "test", "id"), size)
    assert (keys_df.where(sample.includes).count(), sample.size, sample.candidates) == (
        expected,
        expected,
        20_001,
    )


def test_sample_exact_selects_lowest_sort_keys_across_multiple_passes(
    spark, monkeypatch
):
    monkeypatch.setattr(sampling, "_BITS_PER_PASS", 2)
    keys_df = spark.range(3000).repartition(5)
    sort_key = ticket(7, "test", "id")
    sampled_df = keys_df.where(sample_exact(keys_df, sort_key, 1234).includes)
    assert_same_rows(
        collect_rows(sampled_df), collect_rows(keys_df.orderBy(sort_key).limit(1234))
    )


def test_sample_exact_rejects_duplicate_keys_at_cutoff(spark):
    with pytest.raises(ValueError, match="distinct"):
        sample_exact(spark.range(10).selectExpr("1L AS id"), ticket(0, "test", "id"), 5)


def test_shuffled_is_a_permutation_determined_only_by_seed(spark):
    keys_df = spark.range(2000)
    positions = dict(collect_rows(shuffled(keys_df, "id", seed=0)))
    assert sorted(positions.values()) == list(range(2000))
    assert (
        abs(np.corrcoef(list(positions), list(positions.values()))[0, 1])
        < 5 / 2000**0.5
    )
    assert dict(collect_rows(shuffled(keys_df, "id", seed=1))) != positions
    with override_settings(spark, {HOT_KEY_SETTING: "500"}):
        assert (
            dict(collect_rows(shuffled(keys_df.repartition(3), "id", seed=0)))
            == positions
        )


def test_require_unique_reports_duplicate_keys(spark):
    require_unique(spark.range(5), "id")
    with pytest.raises(DuplicateKeyError, match="2 values of id"):
        require_unique(spark.range(5).union(spark.range(2)), "id")
