"""Convert admissions to stays (inclusive date ranges) and aggregate the events within them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bounceback.clinical.spec import CARDIAC_STUDY, StudySpec
from bounceback.columns import ADMIT_KEY, DISCHARGE_KEY, ENCOUNTER, PATIENT
from bounceback.functions.dates import is_real_date, key_to_date
from bounceback.functions.text import is_not_excluded
from bounceback.operators.bloom import apply_bloom_filter


def with_dates(admissions: DataFrame) -> DataFrame:
    """Add ``admit_date`` and ``discharge_date``, which are null where the date key is invalid."""
    return admissions.withColumns(
        {
            "admit_date": key_to_date(ADMIT_KEY),
            "discharge_date": key_to_date(DISCHARGE_KEY),
        }
    )


def started_stays(admissions: DataFrame) -> DataFrame:
    """Return stays with a valid admission date. ``discharge_date`` is null while the patient is still admitted."""
    return with_dates(admissions.where(is_real_date(ADMIT_KEY)))


def finished_stays(admissions: DataFrame) -> DataFrame:
    """Return stays with valid admission and discharge dates."""
    return started_stays(admissions.where(is_real_date(DISCHARGE_KEY)))


def is_readmission_eligible(spec: StudySpec = CARDIAC_STUDY) -> Column:
    """Return whether an admission has a non-null patient key and is not in an excluded service."""
    return F.col(PATIENT).isNotNull() & is_not_excluded(
        "hospital_service", spec.excluded_services
    )


def eligible_stays(admissions: DataFrame, spec: StudySpec = CARDIAC_STUDY) -> DataFrame:
    """Return finished stays of any diagnosis that are eligible as an index admission or a readmission."""
    return finished_stays(admissions.where(is_readmission_eligible(spec)))


def aggregate_in_stay_events(
    events: DataFrame,
    date_key: str,
    stays: DataFrame,
    *aggregates: Column,
    sieve: bool = False
) -> DataFrame:
    """Aggregate events per encounter and day, from admission through discharge inclusive.

    Events are aggregated before the join to limit skew: even a stay with a large share of all events has
    only one row per day. A stay with no discharge date is open-ended. When ``stays`` is a subset, set ``sieve``
    to apply a Bloom filter that drops most events of other encounters before the aggregation and shuffle.
    """
    valid_events = events.where(F.col(ENCOUNTER).isNotNull() & is_real_date(date_key))
    if sieve:
        valid_events = apply_bloom_filter(valid_events, stays, ENCOUNTER)
    daily = (
        valid_events.groupBy(ENCOUNTER, date_key)
        .agg(*aggregates)
        .withColumn("day", key_to_date(date_key))
    )
    joined = daily.join(
        stays.select(ENCOUNTER, "admit_date", "discharge_date"), ENCOUNTER
    )
    in_stay_days = joined.where(
        "day >= admit_date AND (discharge_date IS NULL OR day <= discharge_date)"
    )
    return in_stay_days.drop(date_key, "admit_date", "discharge_date")
