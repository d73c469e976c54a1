"""A small, fully synthetic hospital dataset with frequent edge cases.

Dates cluster around window boundaries, one patient and one encounter account for a third of their
tables' rows, every nullable column contains nulls, and strings are deliberately malformed.
"""

import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from bounceback.columns import (
    ADMIT_KEY,
    CATEGORIES,
    DISCHARGE_KEY,
    ENCOUNTER,
    EXTRACT,
    GAP,
    LABEL,
    NUMERIC_FEATURES,
    PATIENT,
    SCORES,
)
from bounceback.functions.dates import date_key

_INVALID_DATE_KEYS = (None, -1, 0, 20180230, 20191301, 2018011, 201801011, 2**62)
_ANCHOR_DAYS = (
    date(2016, 1, 1),
    date(2017, 6, 15),
    date(2019, 5, 31),
    date(2019, 12, 15),
    date(2019, 12, 31),
)
_LOOKBACK_OFFSETS = (0, 0, 1, 2, 29, 30, 31, 32, 33, 182, 183, 184, 364, 365, 366)
_EDGE_CASE_NUMBERS = (None, math.nan, math.inf, -math.inf, -0.0)
_CATEGORY_VALUES = (
    "a",
    "A",
    "a ",
    "",
    'x, "y"',
    "two\r\nlines\n",
    "é",
    "～",
    "\U0001f600",
    "it's ${x} \\",
)

# (rule_set, match_kind, match_text, outcome), ordered by rank.
RULES = (
    ("cohort", "exact", "I50.9", "cardiac"),
    ("cohort", "prefix", "I48. ", "cardiac"),
    ("cohort", "pattern", "E11.22", "cardiac"),
    ("comorbidity", "prefix", "I50.", "chf"),
    ("comorbidity", "exact", "I11.0", "chf"),
    ("comorbidity", "prefix", "I10.", "hyper_uncomp"),
    ("comorbidity", "prefix", "I11.", "hypertension"),
    ("comorbidity", "exact", "G83.0 - G83.4", "paralysis"),
    ("comorbidity", "exact", "E11.2", "diabetes_comp"),
    ("comorbidity", "prefix", "C83.", "lymphoma"),
    ("comorbidity", "prefix", "C", "solid_tumour_wm"),
    ("comorbidity", "suffix", ".91", "CHF"),
    ("comorbidity", "pattern", "F32", "depression"),
    ("comorbidity", "contains", "66", "obesity"),
    ("department", "exact", "4S-ICU", "Tower"),
    ("department", "suffix", "ICU", "ICU"),
    ("smoking", "exact", "Former Smoker", "Light"),
    ("service", "prefix", "SUR", "Surgery"),
    ("service", "contains", "Transplant", "Transplant"),
    ("service", "prefix", "*", "Unknwon"),
    ("service", "contains", "_%", "it's literal"),
    ("source", "suffix", "Hospice", "Hospice"),
    ("disposition", "contains", "Home", "Home"),
    ("disposition", "contains", "Acute", "Acute"),
    ("disposition", "contains", "Deceased", "Expired"),
)
CODES = (
    "I50.9",
    "I50.9",
    "I48.91",
    "I509",
    "I11.0",
    "I10",
    "G83.1",
    "G83.5",
    "E11.22",
    "C83.3",
    "F32.9",
    "E66.9",
)
# Entry names by lookup kind. An entry's lookup key is its index.
LOOKUP_NAMES = {
    "coverage": (
        "Medicare",
        "blue cross ",
        "PENDING pending Aid",
        "Pending",
        "*None",
        "Mutualité",
        None,
    ),
    "department": ("4s-icu ", "6-ICU", "Ward", "Annex", None),
    "procedure": (
        "Bedside vad care",
        "LVAD CHECK",
        "VAD CHECK",
        "Ventricular assist device",
        None,
    ),
    "flowsheet_row": (
        "LACE+ Readmission Risk",
        "lace+ readmission risk  ",
        " LACE+ Readmission Risk",
        "Centra line and urinary catheter",
        "Tube feeding by trach",
        "Non-surgical airway",
        "Trach",
        None,
    ),
    "flowsheet_template": ("Adult lda", "LDA", None),
}
AGES = (70, 18, 45, 45, 45, 45, 17, None)


def make_dimension_tables() -> dict[str, list[dict]]:
    """Build the rule, diagnosis code and lookup tables. Key 0 of every dimension qualifies a stay for the cohort."""
    specialties = ("Heart", "Heart", "*Unknown", None, "Brain ")
    lookups = [
        {
            "lookup_kind": kind,
            "lookup_key": key,
            "entry_name": name,
            "specialty": specialties[key % 5],
        }
        for kind, names in LOOKUP_NAMES.items()
        for key, name in enumerate(names)
    ]
    lookups += [
        {"lookup_kind": "duration", "lookup_key": key, "age_years": age}
        for key, age in enumerate(AGES)
    ]
    fields = ("rule_rank", "rule_set", "match_kind", "match_text", "outcome")
    return {
        "lookups": lookups,
        "coding_rules": [
            dict(zip(fields, (rank, *rule), strict=True))
            for rank, rule in enumerate(RULES)
        ][::-1],
        "diagnosis_terms": [
            {"diagnosis_key": key, "code_system": "ICD-10-CM", "code_value": code}
            for key, code in enumerate(CODES)
        ],
    }


class _RandomDataGenerator(random.Random):
    def rarely(self, default, *edge_cases, chance=0.04):
        return self.choice(edge_cases or (None,)) if self.random() < chance else default

    def text(self, *values: str) -> str | None:
        value = self.choice(values)
        return self.rarely(
            self.choice((value, value, value.upper(), value + "  ")),
            None,
            " " + value,
            value + "\t",
        )

    def key(self, count: int) -> int | None:
        return self.rarely(self.randrange(count), None, 99, chance=0.02)

    def day_key(self, day: date) -> int | None:
        return self.rarely(date_key(day), *_INVALID_DATE_KEYS)

    def crowded_day(self) -> date:
        return self.choice(_ANCHOR_DAYS) - timedelta(self.choice(_LOOKBACK_OFFSETS))

    def patient(self) -> int | None:
        return self.rarely(self.choice((0, self.randrange(40), self.randrange(40))))


def _make_admission(
    rng: _RandomDataGenerator, encounter: int, admit_date: date, stay_days: int
) -> dict:
    return {
        ENCOUNTER: encounter,
        PATIENT: rng.patient(),
        ADMIT_KEY: rng.day_key(admit_date),
        DISCHARGE_KEY: rng.day_key(admit_date + timedelta(stay_days)),
        "age_key": rng.key(len(AGES)),
        "primary_coverage_key": rng.key(7),
        "admitting_department_key": rng.key(5),
        "department_key": rng.key(5),
        "patient_class": rng.text("Inpatient", "*Deleted", ""),
        "hospital_service": rng.text(
            "Surgical Transplant",
            "Lung Transplant",
            "*None",
            "Gériatrie",
            "a_%",
            "Newborn",
        ),
        "admission_type": rng.text("Urgent", "*Unspecified"),
        "admission_source": rng.text("From Hospice", "Hospice unit"),
        "discharge_disposition": rng.text(
            "Home", "Home", "Home", "Court", "", "Deceased", "Subacute", "Expired"
        ),
        "inpatient_length_of_stay_in_days": rng.rarely(stay_days, chance=0.2),
        "expected_inpatient_length_of_stay_in_days": rng.rarely(
            Decimal(rng.randrange(50)) / 10, chance=0.2
        ),
    }


def _make_extract_row(rng: _RandomDataGenerator, encounter: int) -> dict:
    admit_date = rng.crowded_day()
    formatted_date = f"{admit_date.month}/{admit_date.day}/{admit_date:%y}"
    edge_case_dates = (
        None,
        None,
        "",
        "2/30/18",
        "2017-06-05",
        " 1/1/17",
        "1/1/2017",
        "01/02/99",
        "1/1/17\n",
    )
    row = {
        name: (
            rng.rarely(rng.randrange(-20, 60) / 4, *_EDGE_CASE_NUMBERS, chance=0.2)
            if EXTRACT[name] == "double"
            else rng.rarely(rng.randrange(3))
        )
        for name in NUMERIC_FEATURES
    }
    row |= {
        name: rng.rarely(rng.choice(_CATEGORY_VALUES[i % 8 :][:3]))
        for i, name in enumerate(CATEGORIES)
    }
    return row | {
        ENCOUNTER: encounter,
        PATIENT: rng.patient(),
        LABEL: rng.rarely(int(rng.random() < 0.15 + 0.25 * (row["age"] or 0)), None, 2),
        GAP: rng.rarely(rng.randrange(-5, 90)),
        ADMIT_KEY: rng.day_key(admit_date),
        DISCHARGE_KEY: rng.day_key(admit_date),
        "admit_date": rng.rarely(formatted_date, *edge_case_dates, chance=0.15),
        "discharge_date": rng.rarely(formatted_date, *edge_case_dates, chance=0.15),
        "sex": rng.choice(("F", "M")),
        "smoking_status": rng.choice(("Light", "Heavy", "Unknown")),
        "marital_status": None,
        "admission_type": f"since {admit_date.year}",
        "lace": rng.text("high", "low"),
        "hyper_uncomp": 0,
        "vad": None,
        "obesity": row["chf"],
    }


def make_extract_with_few_duplicates() -> list[dict]:
    """Build an extract of 5,000 stays with a few exact duplicates, conflicting rows for one key, and null keys."""
    rng = _RandomDataGenerator(2)
    stays = [_make_extract_row(rng, encounter) for encounter in range(5000)]
    edge_cases = [
        stays[0] | {"age": 99},
        *(row | {ENCOUNTER: None, LABEL: 1} for row in stays[1:3]),
    ]
    return edge_cases + stays + stays[:50] + edge_cases


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Build all twelve input tables."""
    rng = _RandomDataGenerator(seed)
    encounters = rng.sample(range(-9, 900), 300)
    stays = [
        (key, rng.crowded_day(), rng.choice((-1, 0, 1, 1, 2, 3, 45)))
        for key in encounters
    ]
    stays[0] = (stays[0][0], date(2017, 6, 1), 45)

    def make_events(count: int, make_fields) -> list[dict]:
        rows = []
        for _ in range(count):
            encounter, admit_date, stay_days = rng.choice(
                (stays[0], rng.choice(stays), rng.choice(stays))
            )
            day_key = rng.day_key(
                admit_date
                + timedelta(rng.choice((-1, 0, 1, stay_days, stay_days, stay_days + 1)))
            )
            rows.append(
                {
                    ENCOUNTER: rng.rarely(encounter, None, 5000),
                    PATIENT: rng.patient(),
                    **make_fields(day_key),
                }
            )
        rows += rng.sample(rows, count // 10)
        return rng.sample(rows, len(rows))

    def make_diagnosis(_) -> dict:
        return {
            "diagnosis_key": rng.key(len(CODES)),
            "diagnosis_type": rng.text(
                "Billing Diagnosis", "Billing Diagnosis", "Hospital Problem"
            ),
            "id_type": rng.text(
                "AccountFinalDiagnosis",
                "FinalDiagnosis",
                "FinalDiagnosis",
                "FinalDiagnosisDraft",
            ),
            "event_count": rng.rarely(1, None, 0, -1, 2**31 - 1, chance=0.3),
        }

    def make_appointment(_) -> dict:
        return {
            "appointment_date_key": rng.day_key(rng.crowded_day()),
            "appointment_status": rng.text(
                "Canceled", "No Show", "Left without seen", "Completed"
            ),
            "visit_count": rng.rarely(1, None, 0, -1, 2**31 - 1, chance=0.3),
        }

    def make_procedure(day_key) -> dict:
        code = rng.text("32851", "33945", *["99213"] * 8)
        return {
            "procedure_key": rng.key(5),
            "procedure_code": code,
            "procedure_start_date_key": day_key,
        }

    def make_flowsheet_value(day_key) -> dict:
        value = rng.text(
            "4",
            "4.99",
            "5",
            "9.9",
            "10",
            "-3",
            "007",
            "7,5",
            "5.",
            ".5",
            "+6",
            "1e1",
            "NaN",
            "6\n",
            "٣",
        )
        keys = {"flowsheet_row_key": rng.key(8), "flowsheet_template_key": rng.key(3)}
        return {**keys, "date_key": day_key, "charted_value": value}

    def make_acuity_score(day_key) -> dict:
        scores = {
            name: rng.rarely(rng.choice((1.0, 2.5)), *_EDGE_CASE_NUMBERS, chance=0.3)
            for name in SCORES
        }
        instant = rng.choice((None, datetime(2018, 3, 25, 2, 30), datetime(2019, 1, 1)))
        return {"score_date_key": day_key, "score_instant": instant, **scores}

    tables = make_dimension_tables()
    tables["diagnosis_terms"] += [
        {
            "diagnosis_key": rng.randrange(len(CODES)),
            "code_system": rng.text("ICD-10-CM", "ICD-10"),
            "code_value": rng.text(*CODES),
        }
        for _ in range(14)
    ] * 2
    extract = [
        _make_extract_row(rng, encounter)
        for encounter in rng.sample(range(10_000), 240)
    ]
    return tables | {
        "admissions": [_make_admission(rng, *stay) for stay in stays],
        "patients": [
            {
                "patient_key": version,
                "durable_key": version % 38,
                "is_current": rng.choice((1, 1, 1, 0, None, 2)) if version else 1,
                "sex": rng.text("Female", "Male", "*Unspecified"),
                "smoking_status": rng.text("Former Smoker", "Never"),
                "marital_status": rng.text("Single", "*Unknown"),
                "state_or_province_abbreviation": rng.text("Ca", "NV"),
            }
            for version in rng.sample(range(114), 114)
        ],
        "diagnosis_events": make_events(3000, make_diagnosis),
        "ed_visits": make_events(
            200, lambda _: {"arrival_date_key": rng.day_key(rng.crowded_day())}
        ),
        "outpatient_visits": make_events(200, make_appointment),
        "procedure_events": make_events(300, make_procedure),
        "flowsheet_values": make_events(3000, make_flowsheet_value),
        "acuity_scores": make_events(1500, make_acuity_score),
        "stay_extract": extract + extract[:20] + extract[:1] * 120,
    }
