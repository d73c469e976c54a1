"""Test queries on small synthetic inputs against hand-computed results, independently of the reference SQL."""

import math
from datetime import date, datetime

import pytest

from bounceback.columns import (
    ADMIT_KEY,
    COMORBIDITIES,
    DISCHARGE_KEY,
    ENCOUNTER,
    PATIENT,
)
from bounceback.plans import cohort, stay_features
from tests.awkward import CODES, make_dimension_tables
from tests.support import assert_same_rows, collect_rows, write_tables

MARCH_STAYS = [
    {ENCOUNTER: key, ADMIT_KEY: 20190301, DISCHARGE_KEY: 20190305}
    for key in range(1, 8)
]


def make_records(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: query(
        spark, write_tables(tmp_path, **make_dimension_tables(), **tables)
    )


def test_lace_uses_max_numeric_value_from_last_charted_day_of_stay(run):
    values = make_records(
        f"{ENCOUNTER} date_key flowsheet_row_key charted_value",
        *[(1, 20190301, 0, "12"), (1, 20190305, 1, " 4.9 "), (1, 20190306, 0, "15")],
        *[(2, 20190302, 0, "5"), (2, 20190302, 0, "-7"), (2, 20190302, 0, "n/a")],
        *[(3, 20190301, 0, "9"), (3, 20190301, 0, "10")],
        *[(4, 20190301, 0, "2"), (4, 20190303, 0, "7,5")],
        *[(5, 20190228, 0, "3"), (5, -1, 0, "3"), (5, 20190302, 2, "3")],
    )
    assert sorted(
        collect_rows(
            run(
                stay_features.latest_lace_bands,
                admissions=MARCH_STAYS,
                flowsheet_values=values,
            )
        )
    ) == [
        (1, date(2019, 3, 5), 4.9, "low"),
        (2, date(2019, 3, 2), 5.0, "moderate"),
        (3, date(2019, 3, 1), 10.0, "high"),
        (4, date(2019, 3, 3), None, "high"),
    ]


def test_latest_acuity_breaks_ties_by_highest_score_without_mixing_rows(run):
    early = datetime(2019, 3, 2, 8)
    late = datetime(2019, 3, 9, 8)
    score_records = make_records(
        f"{ENCOUNTER} score_date_key score_instant total_score medication_score",
        *[
            (1, 20190304, early, 90.0, 9.0),
            (1, 20190301, late, 10.0, None),
            (1, 20190305, None, 99.0, 9.0),
        ],
        *[
            (2, 20190302, early, 20.0, 1.0),
            (2, 20190303, early, 20.0, 2.0),
            (2, 20190302, early, None, 8.0),
        ],
        *[(3, 20190302, early, math.nan, 1.0), (3, 20190302, early, math.inf, 2.0)],
        *[(4, 20190306, early, 1.0, 1.0), (5, 20190301, None, 3.0, 3.0)],
    )
    latest_scores = run(
        stay_features.latest_acuity_scores,
        admissions=MARCH_STAYS,
        acuity_scores=score_records,
    )
    expected = [
        (1, late, 10.0, None),
        (2, early, 20.0, 2.0),
        (3, early, math.nan, 1.0),
        (5, None, 3.0, 3.0),
    ]
    assert_same_rows([row[:4] for row in collect_rows(latest_scores)], expected)


def test_diagnosis_code_sets_only_first_matching_comorbidity_flag(run):
    diagnoses = {
        1: ["I11.0"],
        2: ["I50.9", "E66.9", "E66.9"],
        3: ["I10", "E11.22", "I509"],
        4: ["C83.3"],
        5: ["I48.91"],
    }
    events = [
        {ENCOUNTER: key, "diagnosis_key": CODES.index(code)}
        for key, codes in diagnoses.items()
        for code in codes
    ]
    rows = run(
        stay_features.comorbidity_flags, admissions=MARCH_STAYS, diagnosis_events=events
    ).collect()
    flags = {
        row[ENCOUNTER]: [name for name in COMORBIDITIES if row[name] != 0]
        for row in rows
    }
    assert flags == {
        1: ["chf"],
        2: ["chf", "obesity"],
        3: [],
        4: [],
        5: [],
        6: [],
        7: [],
    }


def test_payor_classes(run):
    stays = run(
        stay_features.stay_categories,
        admissions=[{ENCOUNTER: n, "primary_coverage_key": n} for n in range(8)],
    )
    classes = ["MEDICARE", "Commercial", "Aid", "Pending", "OTHER", "MUTUALITÉ", None]
    assert sorted(
        collect_rows(stays.select(ENCOUNTER, "payor_financial_class"))
    ) == list(enumerate(classes))


def test_episode_gap_is_measured_from_running_max_discharge_date(run):
    admissions = make_records(
        f"{ENCOUNTER} {PATIENT} {ADMIT_KEY} {DISCHARGE_KEY} hospital_service",
        (1, 1, 20190101, 20190301, "Cardiology"),
        (2, 1, 20190110, 20190112, "Surgery"),
        (3, 1, 20190331, 20190402, "Cardiology"),
        (4, 1, 20190420, 20190422, "Newborn"),
        (5, 1, 20190503, 20190504, "Cardiology"),
        (6, 2, 20190401, 20190402, "Cardiology"),
        (7, 2, 20190403, -1, "Cardiology"),
        (8, None, 20190401, 20190402, "Cardiology"),
    )
    assert sorted(
        collect_rows(run(cohort.readmission_episodes, admissions=admissions))
    ) == [
        (1, 1, date(2019, 1, 1), date(2019, 4, 2), 3),
        (5, 1, date(2019, 5, 3), date(2019, 5, 4), 1),
        (6, 2, date(2019, 4, 1), date(2019, 4, 2), 1),
    ]
