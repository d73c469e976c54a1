"""Summary metrics of the standard feature table, computed for multiple study settings at once.

Each stay has two bitmasks with one bit per setting: one for cohort membership and one for history eligibility.
Each measure has one column per setting, so all settings share the same scans, shuffles and sorts.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bounceback.clinical import utilization
from bounceback.clinical.cohort import COHORT_TABLES, select_cohorts
from bounceback.clinical.spec import StudySpec
from bounceback.clinical.stays import is_readmission_eligible, finished_stays
from bounceback.clinical.warehouse import Warehouse
from bounceback.columns import DATES, ENCOUNTER, PATIENT
from bounceback.functions.numbers import bit_mask, flag, has_bit
from bounceback.operators.ordered import fold_preceding, last_non_null
from bounceback.operators.timeline import (
    DAY,
    daily_totals,
    lookback_window,
    lookahead_window,
    to_timeline_entries,
)
from bounceback.sources.storage import staged

VARIANT_TABLES = (*COHORT_TABLES, "ed_visits", "outpatient_visits")


def variant_metrics(
    warehouse: Warehouse, settings: Mapping[str, StudySpec]
) -> DataFrame:
    """Per ``setting_name``: the stays, patients and readmissions of its feature table, and its mean look-backs."""
    warehouse.open(*VARIANT_TABLES)
    specs = list(settings.values())
    stays = _stays_with_bitmasks(warehouse, specs)
    stays = warehouse.join_by_patient(
        stays, _admission_day_lookbacks(warehouse, stays, specs), "admit_date"
    )
    lag_aggs = {
        f"previous_{n}": last_non_null(F.when(_in_history(n), F.col("discharge_date")))
        for n in range(len(specs))
    }
    stays = fold_preceding(
        stays,
        [PATIENT],
        ["admit_date", ENCOUNTER],
        lag_aggs,
        hot=warehouse.hot_patients,
    )
    by_patient = stays.groupBy(PATIENT).agg(
        *(_patient_totals(n, spec).alias(f"of_{n}") for n, spec in enumerate(specs))
    )
    metrics = F.array(
        *(_aggregate_metrics(name, F.col(f"of_{n}")) for n, name in enumerate(settings))
    )
    return by_patient.select(metrics.alias("figures")).select(F.inline("figures"))


def _stays_with_bitmasks(warehouse: Warehouse, specs: Sequence[StudySpec]) -> DataFrame:
    """Stage the stays eligible under any setting, with their ``countable_bits`` and ``cohort_bits``."""
    eligibility_mask = bit_mask(
        [is_readmission_eligible(spec) for spec in specs]
    ).alias("countable_bits")
    stays = finished_stays(warehouse.table("admissions")).select(
        ENCOUNTER, PATIENT, *DATES, eligibility_mask
    )
    cohorts = select_cohorts(warehouse, specs).select(ENCOUNTER, "cohort_bits")
    return staged(
        stays.where("countable_bits != 0").join(cohorts, ENCOUNTER, "left"), "cohorts"
    )


def _admission_day_lookbacks(
    warehouse: Warehouse, stays: DataFrame, specs: Sequence[StudySpec]
) -> DataFrame:
    """Count prior visits and cohort stays whose lookback covers the date, per patient, admission date and setting."""
    pruned = utilization.prune_visits_to_lookback(warehouse, *specs)
    cohort_flags = {
        f"taken_{n}": flag(has_bit("cohort_bits", n)) for n in range(len(specs))
    }
    admissions = to_timeline_entries(
        stays, PATIENT, F.col("admit_date"), **cohort_flags
    )
    daily = daily_totals(
        PATIENT,
        admissions,
        utilization.ed_arrivals(pruned),
        utilization.missed_appointments(pruned),
    )
    rolling_sums = {}
    for n, spec in enumerate(specs):
        rolling_sums |= {
            f"ahead_{n}": F.sum(f"taken_{n}").over(
                lookahead_window(PATIENT, spec.history_days)
            ),
            f"ed_{n}": F.sum(utilization.ED_VISITS).over(
                lookback_window(PATIENT, spec.ed_lookback_days)
            ),
            f"missed_{n}": F.sum(utilization.MISSED_VISITS).over(
                lookback_window(PATIENT, spec.missed_visit_lookback_days)
            ),
        }
    by_day = daily.withColumns(rolling_sums).where("taken_0 IS NOT NULL")
    return by_day.select(PATIENT, F.col(DAY).alias("admit_date"), *rolling_sums)


def _in_history(n: int) -> Column:
    return has_bit("countable_bits", n) & (F.col(f"ahead_{n}") > 0)


def _patient_totals(n: int, spec: StudySpec) -> Column:
    in_cohort = has_bit("cohort_bits", n)
    is_readmission = (
        F.datediff("discharge_date", f"previous_{n}") <= spec.readmission_days
    )
    return F.struct(
        F.count_if(in_cohort).alias("stays"),
        F.count_if(in_cohort & is_readmission).alias("readmissions"),
        (F.count_if(_in_history(n)) - 1).alias("other_admits"),
        *(
            F.sum(flag(in_cohort) * F.zeroifnull(f"{kind}_{n}")).alias(f"{kind}_visits")
            for kind in ("ed", "missed")
        ),
    )


def _aggregate_metrics(name: str, totals: Column) -> Column:
    """Aggregate per-patient totals into the metrics for one setting.

    Means are weighted by stay count because the feature table repeats a patient's measures on each stay.
    """
    stays = F.sum(totals["stays"])
    readmissions = F.sum(totals["readmissions"])
    measures = ("other_admits", "ed_visits", "missed_visits")
    return F.struct(
        F.lit(name).alias("setting_name"),
        F.zeroifnull(stays).alias("stay_count"),
        F.count_if(totals["stays"] > 0).alias("patient_count"),
        F.zeroifnull(readmissions).alias("readmit_count"),
        F.try_divide(readmissions, stays).alias("readmit_rate"),
        *(
            F.try_divide(F.sum(totals["stays"] * totals[measure]), stays).alias(
                f"mean_{measure}"
            )
            for measure in measures
        ),
    )
