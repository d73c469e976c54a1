"""Tests for the extraction jobs, using a few synthetic patients with hand-computed expected features."""

import re
from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from bounceback.cli import main
from bounceback.clinical.cohort import select_cohort
from bounceback.clinical.feature_table import (
    features_for_patient_subset,
    point_in_time_features,
    standard_cohort,
    standard_features,
)
from bounceback.clinical.spec import CARDIAC_STUDY
from bounceback.clinical.warehouse import Warehouse
from bounceback.columns import (
    ADMIT_KEY,
    DISCHARGE_KEY,
    ENCOUNTER,
    FEATURE_TABLE,
    GAP,
    LABEL,
    PATIENT,
    pack_features,
)
from bounceback.definitions import build_sql
from bounceback.plans import extraction, sensitivity
from bounceback.sources.tables import read_extract
from bounceback.streaming.deliveries import run_csv_import
from tests.awkward import make_dimension_tables
from tests.support import (
    Stop,
    assert_same_rows,
    collect_rows,
    run_sql,
    override_settings,
    write_tables,
)

# Encounter key, admit date, discharge date, actual and expected length of stay. The patient key is encounter // 100.
STAYS = (
    (101, 20160101, 20160105, 4, "3.0"),
    (102, 20160204, 20160209, 5, "4.5"),
    (103, 20160311, 20160313, 2, "2.0"),
    (104, 20180601, 20180604, 3, "5.5"),
    (201, 20170501, 20170503, 2, "2.0"),
    (202, 20170530, 20170602, 3, "4.0"),
    (203, 20170609, 20170610, 1, "1.0"),
    (301, 20190101, 20190103, 2, "2.0"),
    (302, 20190110, 20190111, 1, "2.5"),
    (401, 20190301, 20190311, 10, "8.0"),
    (402, 20190301, 20190303, 2, "2.0"),
)
NOT_CARDIAC, BIRTH = (201, 203), 301
_DIMENSION_KEYS = (
    "age_key",
    "primary_coverage_key",
    "admitting_department_key",
    "department_key",
)


def make_hospital_tables(stays=STAYS) -> dict[str, list[dict]]:
    return make_dimension_tables() | {
        "admissions": [
            {
                ENCOUNTER: encounter,
                PATIENT: encounter // 100,
                ADMIT_KEY: admit_key,
                DISCHARGE_KEY: discharge_key,
                "inpatient_length_of_stay_in_days": los_days,
                "expected_inpatient_length_of_stay_in_days": Decimal(expected_los_days),
                "hospital_service": (
                    "Labor and Delivery" if encounter == BIRTH else "Cardiology"
                ),
                "discharge_disposition": "Home",
                **dict.fromkeys(_DIMENSION_KEYS, 0),
            }
            for encounter, admit_key, discharge_key, los_days, expected_los_days in stays
        ],
        "patients": [
            {"patient_key": key, "durable_key": key, "is_current": 1}
            for key in range(1, 5)
        ],
        "diagnosis_events": [
            {
                ENCOUNTER: key,
                "diagnosis_key": 0,
                "diagnosis_type": "Billing Diagnosis",
                "id_type": "FinalDiagnosis",
            }
            for key, *_ in stays
            if key not in NOT_CARDIAC
        ],
        "ed_visits": [
            {ENCOUNTER: 9, PATIENT: 1, "arrival_date_key": date_key}
            for date_key in (20150701, 20150702, 20151220, 20160101)
        ],
    }


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("by-hand"), **make_hospital_tables())


@pytest.fixture(scope="module")
def at_discharge(spark, folder) -> dict[int, dict]:
    return {
        row[ENCOUNTER]: row.asDict()
        for row in point_in_time_features(Warehouse.at(spark, folder)).collect()
    }


def test_interrupted_extraction_resumes_and_export_round_trips(
    spark, folder, tmp_path, monkeypatch
):
    def fail_after_partial_write(df, path, style):
        df.limit(1).write.csv(path)
        raise Stop

    output_dir = tmp_path / "out"
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(extraction, "write_csv", fail_after_partial_write)
        extraction.run_extraction(spark, folder, str(output_dir))
    assert not any(
        path.is_file() for path in (output_dir / "feature_table_csv").rglob("*")
    )
    first_run_files = sorted((output_dir / "feature_table").rglob("*"))

    main(["extract", folder, str(output_dir), "--as-of", "2020-01-15"])
    assert sorted((output_dir / "feature_table").rglob("*")) == first_run_files
    features_df = read_extract(spark, str(output_dir / "feature_table"))
    assert dict(features_df.dtypes) == FEATURE_TABLE
    assert {row[7]: row[:7] for row in collect_rows(features_df)} == {
        101: (0, 0, 0, 3, 3.5, -0.3, 6),
        102: (0, 35, 1, 3, 3.5, -0.3, 6),
        103: (0, 33, 1, 3, 3.5, -0.3, 6),
        104: (0, 813, 1, 3, 3.5, -0.3, 6),
        202: (1, 30, 1, 1, 2.5, -0.5, 0),
        302: (0, 0, 0, 0, 1.0, -1.5, 0),
        401: (0, 0, 0, 1, 6.0, 1.0, 0),
        402: (1, -8, 1, 1, 6.0, 1.0, 0),
    }
    imported_df = run_csv_import(
        spark, str(output_dir / "feature_table_csv"), str(tmp_path / "imported")
    )
    assert_same_rows(collect_rows(imported_df), collect_rows(features_df))


def test_point_in_time_labels_look_forward_and_counts_look_back(at_discharge):
    assert {
        key: (row[LABEL], row[GAP], row["ed_visits_within_last_6months"])
        for key, row in at_discharge.items()
    } == {
        101: (1, 30, 2),
        102: (0, 31, 2),
        103: (0, 810, 2),
        104: (0, None, 0),
        202: (1, 7, 0),
        302: (0, None, 0),
        401: (0, -10, 0),
        402: (0, None, 0),
    }


def test_later_encounter_changes_only_targets_of_earlier_stays(
    spark, at_discharge, tmp_path
):
    tables = make_hospital_tables([*STAYS, (105, 20180610, 20180630, 20, "4.0")])
    later_encounter = {ENCOUNTER: 105, PATIENT: 1}
    tables["ed_visits"].append(later_encounter | {"arrival_date_key": 20180609})
    tables["procedure_events"] = [
        later_encounter
        | {"procedure_code": "33945", "procedure_start_date_key": 20180611}
    ]
    features_df = point_in_time_features(
        Warehouse.at(spark, write_tables(tmp_path, **tables))
    )
    updated_features = {row[ENCOUNTER]: row.asDict() for row in features_df.collect()}
    assert updated_features.pop(105)["heart_transplant"] == 1
    assert updated_features == at_discharge | {
        104: at_discharge[104] | {LABEL: 1, GAP: 6}
    }


def test_stay_enters_cohort_the_day_after_follow_up_ends(spark, folder):
    def collect_cohort_keys(as_of: date) -> list[tuple]:
        cohort_df = select_cohort(
            Warehouse.at(spark, folder), replace(CARDIAC_STUDY, as_of=as_of)
        )
        return collect_rows(cohort_df.select(ENCOUNTER))

    assert (
        collect_cohort_keys(date(2016, 2, 4)),
        collect_cohort_keys(date(2016, 2, 5)),
    ) == ([], [(101,)])


def test_refresh_matches_full_build_and_is_idempotent(spark, awkward_folder, tmp_path):
    query = build_sql("stay_feature_table")
    previous_rows = {
        row[7]: repr(row)
        for row in run_sql(awkward_folder, query.replace("2019-12-16", "2019-06-01"))[1]
    }
    expected = [
        (
            *row,
            (
                "inserted"
                if row[7] not in previous_rows
                else "unchanged" if previous_rows[row[7]] == repr(row) else "updated"
            ),
        )
        for row in run_sql(awkward_folder, query)[1]
    ]
    assert {row[-1] for row in expected} == {"inserted", "updated", "unchanged"}

    extraction.run_refresh(spark, awkward_folder, str(tmp_path), extraction.MID_2019)
    for _ in range(2):
        assert_same_rows(
            collect_rows(
                pack_features(
                    extraction.run_refresh(spark, awkward_folder, str(tmp_path))
                )
            ),
            expected,
        )
    assert extraction.get_refresh_table(spark, str(tmp_path)).versions() == [
        20190701,
        20200115,
    ]
    with pytest.raises(ValueError, match="already past"):
        extraction.run_refresh(
            spark, awkward_folder, str(tmp_path), extraction.MID_2019
        )


def test_plans_use_only_equi_joins_and_push_down_predicates(spark, folder, capsys):
    warehouse = Warehouse.at(spark, folder)
    with override_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        select_cohort(warehouse).select(ENCOUNTER).explain("formatted")
        cohort_plan = capsys.readouterr().out
        standard_features(warehouse, standard_cohort(warehouse)).explain("formatted")
        features_plan = capsys.readouterr().out
    for operator in (
        "CartesianProduct",
        "NestedLoopJoin",
        "EvalPython",
        "SinglePartition",
    ):
        assert operator not in cohort_plan + features_plan
    assert f"GreaterThanOrEqual({ADMIT_KEY},20160101)" in cohort_plan
    assert "smoking_status" not in cohort_plan
    assert "GreaterThanOrEqual(arrival_date_key,20150702)" in features_plan
    for date_column in ("date_key", "score_date_key", "procedure_start_date_key"):
        assert (
            f"GreaterThanOrEqual({date_column},20160101)" in features_plan
            and f"LessThan({date_column},20191216)" in features_plan
        )
    assert features_plan.count("flowsheet_values.parquet") == 1
    broadcast_inputs = re.findall(
        r"\) BroadcastExchange\nInput \S+ (.*)", re.sub(r"#\w+", "", features_plan)
    )
    assert set(broadcast_inputs) == {"[_word, _bits]"}


def test_refresh_filters_sources_by_cohort_date_range_and_keys(spark, folder, capsys):
    warehouse = Warehouse.at(spark, folder)
    with override_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        features_for_patient_subset(
            warehouse, standard_cohort(warehouse).where(f"{PATIENT} = 4")
        ).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "GreaterThanOrEqual(date_key,20190301)" in plan
        and "LessThanOrEqual(arrival_date_key,20190301)" in plan
    )
    assert plan.count("BroadcastHashJoin LeftSemi") == 4


def test_sensitivity_study_computes_cohort_history_and_visits_per_variant(
    spark, tmp_path
):
    tables = make_hospital_tables()
    unused_tables = ("procedure_events", "flowsheet_values", "acuity_scores")
    stays = {row[ENCOUNTER]: row for row in tables["admissions"]}
    stays[202]["age_key"], stays[402]["discharge_disposition"] = 2, None
    assert_same_rows(
        collect_rows(
            sensitivity.cohort_sensitivity_study(
                spark, write_tables(tmp_path, unused_tables, **tables)
            )
        ),
        [
            ("default", 7, 4, 1, 1 / 7, 14 / 7, 24 / 7, 0.0),
            ("age_65", 6, 3, 0, 0.0, 13 / 6, 24 / 6, 0.0),
            ("all_dispositions", 8, 4, 2, 2 / 8, 15 / 8, 24 / 8, 0.0),
            ("all_services", 8, 4, 2, 2 / 8, 16 / 8, 24 / 8, 0.0),
            ("short_lookbacks", 7, 4, 1, 1 / 7, 14 / 7, 4 / 7, 0.0),
        ],
    )
