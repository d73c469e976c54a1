"""Streaming per-stay features, updated as staff chart them, including for patients not yet discharged.

The non-streaming tables are re-read for every batch. A charted row is included only if its admission
record exists when the batch is processed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bounceback.clinical import charting, diagnoses
from bounceback.clinical.stays import started_stays
from bounceback.clinical.warehouse import Warehouse
from bounceback.columns import ENCOUNTER, SCORES
from bounceback.operators.ranges import key_range_filter
from bounceback.sources.schemas import to_ddl
from bounceback.sources.storage import create_scratch_folder
from bounceback.sources.tables import stream_table
from bounceback.sources.versioned import VersionedTable
from bounceback.streaming.batches import (
    AVAILABLE_NOW,
    TriggerConfig,
    write_versioned_stream,
    merge_with_stored,
    create_stream_output,
)

_ACUITY_SCHEMA = to_ddl(
    {
        ENCOUNTER: "bigint",
        "score_instant": "timestamp_ntz",
        **dict.fromkeys(SCORES, "double"),
    }
)
_LACE_SCHEMA = f"{ENCOUNTER} bigint, reading_date date, lace_score double, lace string"
_COMORBIDITIES_SCHEMA = (
    f"{ENCOUNTER} bigint, comorbidity_group string, event_rows bigint"
)


def _get_candidate_stays(
    warehouse: Warehouse, batch_df: DataFrame, batch_id: int
) -> DataFrame:
    """Return the stays that may match a batch. The first batch is the full backlog, so it needs all stays."""
    admissions = warehouse.table("admissions")
    return started_stays(
        admissions.where(key_range_filter(batch_df, ENCOUNTER))
        if batch_id
        else admissions
    )


def run_acuity_stream(
    spark: SparkSession,
    folder: str,
    output_folder: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert each stay's latest acuity scores into ``latest_acuity``. Older scores never overwrite newer ones."""
    output = create_stream_output(spark, output_folder, folder, "acuity stream")
    table = VersionedTable(
        spark, output.path("latest_acuity"), _ACUITY_SCHEMA, [ENCOUNTER]
    )

    def compute_changes(scores: DataFrame, batch_id: int) -> DataFrame:
        stays = _get_candidate_stays(Warehouse.at(spark, folder), scores, batch_id)
        return merge_with_stored(
            charting.select_latest_scores(charting.daily_acuity_scores(scores, stays)),
            table,
            charting.select_latest_scores,
        )

    return write_versioned_stream(
        stream_table(spark, folder, "acuity_scores", pace.files_per_batch),
        output,
        table,
        compute_changes,
        pace,
    )


def run_lace_stream(
    spark: SparkSession,
    folder: str,
    output_folder: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert each stay's latest LACE reading and its band into ``lace_bands``."""
    output = create_stream_output(spark, output_folder, folder, "lace stream")
    table = VersionedTable(spark, output.path("lace_bands"), _LACE_SCHEMA, [ENCOUNTER])

    def compute_changes(batch_df: DataFrame, batch_id: int) -> DataFrame:
        warehouse = Warehouse.at(spark, folder)
        readings = charting.lace_readings(
            warehouse, batch_df, _get_candidate_stays(warehouse, batch_df, batch_id)
        )
        return merge_with_stored(
            charting.latest_lace(readings), table, charting.latest_lace
        )

    flowsheet_values = stream_table(
        spark, folder, "flowsheet_values", pace.files_per_batch
    ).drop("flowsheet_template_key")
    return write_versioned_stream(
        flowsheet_values, output, table, compute_changes, pace
    )


def run_comorbidity_stream(
    spark: SparkSession,
    folder: str,
    output_folder: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert running diagnosis event counts per encounter and comorbidity group into ``comorbidities``."""
    output = create_stream_output(spark, output_folder, folder, "comorbidity stream")
    table = VersionedTable(
        spark,
        output.path("comorbidities"),
        _COMORBIDITIES_SCHEMA,
        [ENCOUNTER, "comorbidity_group"],
    )

    def sum_event_counts(df: DataFrame) -> DataFrame:
        return df.groupBy(*table.keys).agg(F.sum("event_rows").alias("event_rows"))

    def compute_changes(events: DataFrame, _: int) -> DataFrame:
        warehouse = Warehouse.at(spark, folder)
        joined = warehouse.join_by_diagnosis(
            events, diagnoses.first_match_comorbidity_groups(warehouse).distinct()
        )
        return merge_with_stored(
            sum_event_counts(joined.withColumn("event_rows", F.lit(1))),
            table,
            sum_event_counts,
        )

    events = stream_table(spark, folder, "diagnosis_events", pace.files_per_batch)
    return write_versioned_stream(
        events.select(ENCOUNTER, "diagnosis_key").dropna(),
        output,
        table,
        compute_changes,
        pace,
    )


def stream_latest_acuity(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all available acuity scores and return the latest for each stay."""
    return run_acuity_stream(
        spark, folder, create_scratch_folder(spark, "acuity-stream")
    )


def stream_lace_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all available flowsheet values and return each stay's latest LACE band."""
    return run_lace_stream(spark, folder, create_scratch_folder(spark, "lace-stream"))


def stream_encounter_comorbidities(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all available diagnosis events and return each encounter's comorbidity groups."""
    return run_comorbidity_stream(
        spark, folder, create_scratch_folder(spark, "comorbidity-stream")
    )
