"""Tests for multi-cohort selection and for filtering out non-cohort events before the shuffle."""

from dataclasses import replace
from datetime import date
from functools import partial

import pytest
from pyspark.sql import functions as F

from bounceback.clinical import variants
from bounceback.clinical.cohort import select_cohort, select_cohorts
from bounceback.clinical.feature_table import standard_cohort, standard_features
from bounceback.clinical.spec import CARDIAC_STUDY
from bounceback.clinical.stays import aggregate_in_stay_events
from bounceback.clinical.utilization import ED_VISITS, MISSED_VISITS
from bounceback.clinical.warehouse import Warehouse
from bounceback.columns import ENCOUNTER, LABEL, PATIENT
from bounceback.functions.numbers import bit_mask, has_bit
from bounceback.operators.bloom import apply_bloom_filter
from bounceback.operators.skew import BROADCAST_SETTING
from bounceback.session import run_in_parallel
from bounceback.sources.storage import staged
from tests.support import (
    assert_same_rows,
    collect_rows,
    get_stage_metrics,
    override_settings,
)

STUDY_SPECS = {
    "default": CARDIAC_STUDY,
    "no exclusions": replace(
        CARDIAC_STUDY,
        excluded_services=(),
        excluded_dispositions=(),
        readmission_days=7,
    ),
    "short": replace(
        CARDIAC_STUDY,
        as_of=date(2019, 7, 1),
        adult_age=65,
        history_days=40,
        ed_lookback_days=30,
    ),
}


def test_each_cohort_bit_matches_single_cohort_selection(spark, awkward_folder):
    warehouse = Warehouse.at(spark, awkward_folder)
    cohort_rows = collect_rows(
        select_cohorts(warehouse, list(STUDY_SPECS.values())).select(
            ENCOUNTER, "cohort_bits"
        )
    )
    assert len({bits for _, bits in cohort_rows}) > 2
    for n, spec in enumerate(STUDY_SPECS.values()):
        expected = collect_rows(select_cohort(warehouse, spec).select(ENCOUNTER))
        assert_same_rows(
            [(key,) for key, bits in cohort_rows if bits >> n & 1], expected
        )


def test_bit_mask_supports_up_to_64_conditions(spark):
    masks_df = spark.range(64).withColumn(
        "mask", bit_mask([F.col("id") <= n for n in range(64)])
    )
    assert collect_rows(
        masks_df.select(*(F.count_if(has_bit("mask", n)) for n in (0, 31, 63)))
    ) == [(1, 32, 64)]
    with pytest.raises(ValueError, match="64"):
        bit_mask([F.lit(True)] * 65)


def test_variant_metrics_share_one_scan_and_match_feature_tables(
    spark, awkward_folder, monkeypatch, capsys
):
    def explain_and_stage(df, purpose):
        df.explain("formatted")
        return staged(df, purpose)

    def compute_expected_metrics(name: str) -> tuple:
        features_df = standard_features(
            warehouse, standard_cohort(warehouse, STUDY_SPECS[name]), STUDY_SPECS[name]
        )
        means = map(
            F.avg, (LABEL, "total_admits_within_last_year", ED_VISITS, MISSED_VISITS)
        )
        return (
            name,
            *features_df.select(
                F.count("*"), F.count_distinct(PATIENT), F.sum(LABEL), *means
            ).first(),
        )

    warehouse = Warehouse.at(spark, awkward_folder)
    monkeypatch.setattr(variants, "staged", explain_and_stage)
    metrics_df = explain_and_stage(
        variants.variant_metrics(warehouse, STUDY_SPECS), "figures"
    )
    plans = capsys.readouterr().out
    assert {
        plans.count(f"{name}.parquet")
        for name in ("diagnosis_events", "ed_visits", "outpatient_visits")
    } == {1}
    assert_same_rows(
        collect_rows(metrics_df),
        run_in_parallel(
            spark, *(partial(compute_expected_metrics, name) for name in STUDY_SPECS)
        ),
    )


def test_variant_rates_are_null_for_empty_cohort(spark, empty_folder):
    metrics_df = variants.variant_metrics(
        Warehouse.at(spark, empty_folder), STUDY_SPECS
    )
    assert collect_rows(metrics_df) == [
        (name, 0, 0, 0, None, None, None, None) for name in STUDY_SPECS
    ]


@pytest.mark.parametrize(
    ("words", "most_others"), [(2_000_000, 0.001), (1250, 0.045), (0, 1.0)]
)
def test_bloom_filter_keeps_all_keys_with_bounded_false_positive_rate(
    spark, words, most_others
):
    keys_df = spark.range(10_000).selectExpr("int(10 * id) AS id")
    with override_settings(spark, {BROADCAST_SETTING: str(words)}):
        filtered_df = apply_bloom_filter(
            spark.range(100_000), keys_df.union(keys_df), "id"
        )
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(id % 10 = 0)", "count_if(id % 10 > 0)"
    ).first()
    assert (
        filtered_df.columns == ["id"]
        and true_positives == 10_000
        and false_positives <= most_others * 90_000
    )


def test_events_are_filtered_and_hot_key_is_preaggregated_before_shuffle(spark):
    def run_aggregation(use_bloom_filter: bool) -> tuple[list[tuple], int]:
        metrics_before = get_stage_metrics(spark, "shuffleWriteRecords")
        event_counts = collect_rows(
            aggregate_in_stay_events(
                events_df,
                "date_key",
                F.broadcast(stays_df),
                F.count("*"),
                sieve=use_bloom_filter,
            )
        )
        return (
            sorted(event_counts),
            (get_stage_metrics(spark, "shuffleWriteRecords") - metrics_before).total(),
        )

    key_exprs = (
        f"IF(id % 3 = 0, 0, id) AS {ENCOUNTER}",
        "20190101 + id % 4 AS date_key",
    )
    events_df = spark.range(0, 300_000, 1, 4).selectExpr(*key_exprs)
    date_exprs = (
        "DATE '2019-01-02' AS admit_date",
        "DATE '2019-01-03' AS discharge_date",
    )
    stays_df = spark.range(0, 300_000, 101).selectExpr(
        f"id AS {ENCOUNTER}", *date_exprs
    )
    (baseline_rows, baseline_shuffle_records), (bloom_rows, bloom_shuffle_records) = (
        run_aggregation(False),
        run_aggregation(True),
    )
    assert (
        bloom_rows == baseline_rows
        and 0 < bloom_shuffle_records < 0.02 * baseline_shuffle_records
    )
