"""Streaming jobs for readmission alerts and for emergency department (ED) visits before each admission.

Both match two rows for the same patient, which may arrive in either order and arbitrarily late.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bounceback.clinical.spec import CARDIAC_STUDY, StudySpec
from bounceback.clinical.stays import is_readmission_eligible, started_stays
from bounceback.columns import ADMIT_KEY, DATES, ENCOUNTER, PATIENT
from bounceback.functions.dates import key_to_date
from bounceback.functions.numbers import flag
from bounceback.operators.skew import HotKeys, find_hot_keys, salted_join
from bounceback.operators.timeline import (
    DAY,
    daily_totals,
    lookback_window,
    to_timeline_entries,
)
from bounceback.sources.storage import create_scratch_folder
from bounceback.sources.tables import stream_table
from bounceback.sources.versioned import VersionedTable
from bounceback.streaming.batches import (
    AVAILABLE_NOW,
    TriggerConfig,
    write_versioned_stream,
    create_stream_output,
    log_and_read_nearby_rows,
)

_STAYS_SCHEMA = (
    f"{ENCOUNTER} bigint, {PATIENT} bigint, admit_date date, discharge_date date"
)
_ALERTS_SCHEMA = f"index_encounter_key bigint, return_encounter_key bigint, {PATIENT} bigint, return_date date, gap_days int"
_ARRIVALS_SCHEMA = f"{PATIENT} bigint, {DAY} date, {ENCOUNTER} bigint, is_visit boolean"
_LOOKBACKS_SCHEMA = f"{ENCOUNTER} bigint, ed_visit_count bigint, last_arrival_date date"
# The join is quadratic in a patient's stays per month, so the hot key threshold is much lower than usual.
_HOT_PATIENT_THRESHOLD = 1000


def _join_readmissions(
    discharges: DataFrame, admissions: DataFrame, window_days: int, hot_keys: HotKeys
) -> DataFrame:
    """Join each discharge to the patient's subsequent admissions within the readmission window.

    The join key is patient and date bucket, and a window spans at most two buckets. Hot patients use one-day
    buckets instead, so only stays within the window are compared, and each day's admissions are salted.
    """
    bucket_days = F.when(hot_keys.holds_row, 1).otherwise(window_days + 1)
    first_bucket, last_bucket = (
        F.floor((F.unix_date("discharge_date") + days) / bucket_days)
        for days in (0, window_days)
    )
    index_stays = discharges.where("discharge_date IS NOT NULL").select(
        PATIENT,
        F.explode(F.sequence(first_bucket, last_bucket)).alias("period"),
        F.struct(*DATES, ENCOUNTER).alias("earlier"),
    )
    return_stays = admissions.withColumn(
        "period", F.floor(F.unix_date("admit_date") / bucket_days)
    )
    return (
        salted_join(
            return_stays, index_stays, [PATIENT, "period"], "inner", hot_keys, ENCOUNTER
        )
        .where(f"(admit_date, {ENCOUNTER}) > (earlier.admit_date, earlier.{ENCOUNTER})")
        .selectExpr(
            f"earlier.{ENCOUNTER} AS index_encounter_key",
            f"{ENCOUNTER} AS return_encounter_key",
            PATIENT,
            "admit_date AS return_date",
            "datediff(admit_date, earlier.discharge_date) AS gap_days",
        )
        .where(F.col("gap_days").between(0, window_days))
    )


def run_alert_stream(
    spark: SparkSession,
    folder: str,
    output_folder: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    spec: StudySpec = CARDIAC_STUDY,
) -> DataFrame:
    """Append each (discharge, readmission) pair within the readmission window to ``alerts`` exactly once."""
    window_days = spec.readmission_days
    output = create_stream_output(
        spark,
        output_folder,
        folder,
        "alert stream",
        window_days,
        spec.excluded_services,
    )
    stays_log = VersionedTable(
        spark, output.path("stays_seen"), _STAYS_SCHEMA, order=[*DATES, ENCOUNTER]
    )

    def compute_changes(batch_df: DataFrame, batch_id: int) -> DataFrame:
        stays = log_and_read_nearby_rows(
            batch_df, stays_log, batch_id, DATES, window_days
        )
        hot_keys = find_hot_keys(stays, [PATIENT], above=_HOT_PATIENT_THRESHOLD)
        new = stays.where("is_new")
        old = stays.where("NOT is_new")
        return _join_readmissions(new, stays, window_days, hot_keys).union(
            _join_readmissions(old, new, window_days, hot_keys)
        )

    admissions = stream_table(spark, folder, "admissions", pace.files_per_batch)
    stays = started_stays(admissions.where(is_readmission_eligible(spec))).select(
        ENCOUNTER, PATIENT, *DATES
    )
    return write_versioned_stream(
        stays,
        output,
        VersionedTable(spark, output.path("alerts"), _ALERTS_SCHEMA),
        compute_changes,
        pace,
    )


def _compute_changed_lookbacks(arrivals: DataFrame, lookback_days: int) -> DataFrame:
    """Return ED visit counts for admissions that are new or have a new visit in their lookback window."""
    is_visit = F.col("is_visit")
    is_new = F.col("is_new")
    entries = to_timeline_entries(
        arrivals,
        PATIENT,
        F.col(DAY),
        visits=flag(is_visit),
        new_visits=flag(is_visit & is_new),
    )
    window = lookback_window(PATIENT, lookback_days)
    daily_lookbacks = daily_totals(PATIENT, entries).select(
        PATIENT,
        DAY,
        F.sum("visits").over(window).alias("ed_visit_count"),
        F.max(F.when(F.col("visits") > 0, F.col(DAY)))
        .over(window)
        .alias("last_arrival_date"),
        F.sum("new_visits").over(window).alias("new_visits"),
    )
    admissions = arrivals.where(~is_visit)
    hot_keys = find_hot_keys(admissions, [PATIENT])
    joined = salted_join(
        admissions,
        daily_lookbacks.where("ed_visit_count > 0"),
        [PATIENT, DAY],
        "inner",
        hot_keys,
        ENCOUNTER,
    )
    return joined.where("is_new OR new_visits > 0").select(
        ENCOUNTER, "ed_visit_count", "last_arrival_date"
    )


def run_ed_lookback_stream(
    spark: SparkSession,
    folder: str,
    output_folder: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    spec: StudySpec = CARDIAC_STUDY,
) -> DataFrame:
    """Upsert each admission's recent ED visit count into ``ed_lookback``. Redelivered visits are counted once."""
    lookback_days = spec.ed_lookback_days
    output = create_stream_output(
        spark, output_folder, folder, "ed look-back stream", lookback_days
    )
    arrivals_log = VersionedTable(
        spark, output.path("arrivals_seen"), _ARRIVALS_SCHEMA, order=[DAY, ENCOUNTER]
    )

    def stream_arrivals(table_name: str, date_key: str, is_visit: bool) -> DataFrame:
        df = stream_table(spark, folder, table_name, pace.files_per_batch).where(
            F.col(ENCOUNTER).isNotNull()
        )
        return to_timeline_entries(
            df,
            PATIENT,
            key_to_date(date_key),
            encounter_key=F.col(ENCOUNTER),
            is_visit=F.lit(is_visit),
        )

    def compute_changes(batch_df: DataFrame, batch_id: int) -> DataFrame:
        return _compute_changed_lookbacks(
            log_and_read_nearby_rows(
                batch_df, arrivals_log, batch_id, [DAY], lookback_days
            ),
            lookback_days,
        )

    admissions = stream_arrivals("admissions", ADMIT_KEY, is_visit=False)
    visits = stream_arrivals("ed_visits", "arrival_date_key", is_visit=True)
    table = VersionedTable(
        spark, output.path("ed_lookback"), _LOOKBACKS_SCHEMA, [ENCOUNTER]
    )
    return write_versioned_stream(
        admissions.union(visits), output, table, compute_changes, pace
    )


def stream_readmission_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all available admissions and return every readmission within 30 days of a discharge."""
    return run_alert_stream(spark, folder, create_scratch_folder(spark, "alert-stream"))


def stream_ed_lookback(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all available admissions and ED visits and return each admission's visit count for the prior six months."""
    return run_ed_lookback_stream(
        spark, folder, create_scratch_folder(spark, "ed-lookback-stream")
    )
