"""Study parameters: cohort criteria, the readmission window and lookback periods."""

from dataclasses import dataclass
from datetime import date, timedelta


@dataclass(frozen=True)
class StudySpec:
    """Study configuration. Defaults describe the 2016-2019 adult cardiac study, as of 15 January 2020."""

    as_of: date = date(2020, 1, 15)
    first_admission: date = date(2016, 1, 1)
    last_admission: date = date(2019, 12, 31)
    adult_age: int = 18
    readmission_days: int = 30
    history_days: int = 365
    ed_lookback_days: int = 183
    missed_visit_lookback_days: int = 365
    # Raw warehouse values: dispositions for which readmission is not meaningful, and birth-related services.
    excluded_dispositions: tuple[str, ...] = (
        "Expired",
        "Acute",
        "Against Medical Advice (AMA)",
    )
    excluded_services: tuple[str, ...] = (
        "Obstetrics Gynecology",
        "Labor and Delivery",
        "Newborn",
    )

    @property
    def discharged_before(self) -> date:
        """The exclusive discharge date cutoff for stays with complete follow-up by the as-of date."""
        return self.as_of - timedelta(days=self.readmission_days)


CARDIAC_STUDY = StudySpec()
