"""Jobs that build, export and incrementally refresh the feature table."""

from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bounceback.clinical.feature_table import (
    features_for_patient_subset,
    point_in_time_features,
    standard_cohort,
    standard_features,
)
from bounceback.clinical.spec import CARDIAC_STUDY, StudySpec
from bounceback.clinical.warehouse import Warehouse, warehouse_paths
from bounceback.columns import (
    ALL_COMORBIDITIES,
    ENCOUNTER,
    FEATURE_TABLE,
    PATIENT,
    pack_features,
)
from bounceback.functions.dates import date_key
from bounceback.operators.frames import require_unique
from bounceback.sources.csv_files import EXCHANGE_STYLE, CsvStyle, write_csv
from bounceback.sources.schemas import to_ddl
from bounceback.sources.storage import JobOutput, create_scratch_folder, staged
from bounceback.sources.versioned import VERSION, VersionedTable

MID_2019 = replace(CARDIAC_STUDY, as_of=date(2019, 7, 1))

require_unique_encounters = partial(require_unique, key=ENCOUNTER)


def publish_feature_table(
    output: JobOutput, warehouse: Warehouse, spec: StudySpec
) -> DataFrame:
    """Build, validate and write the standard feature table, reusing a complete one if it already exists."""

    def build_features() -> DataFrame:
        return standard_features(warehouse, standard_cohort(warehouse, spec), spec)

    return output.table("feature_table", build_features, require_unique_encounters)


def run_extraction(
    spark: SparkSession,
    folder: str,
    output_folder: str,
    spec: StudySpec = CARDIAC_STUDY,
    style: CsvStyle = EXCHANGE_STYLE,
) -> DataFrame:
    """Build a warehouse's standard feature table and write it to ``feature_table`` and ``feature_table_csv``."""
    output = JobOutput(
        spark, output_folder, warehouse_paths(folder), "extraction", spec, style
    )
    features_df = publish_feature_table(output, Warehouse.at(spark, folder), spec)
    output.files("feature_table_csv", partial(write_csv, features_df, style=style))
    return features_df


def run_point_in_time_extraction(
    spark: SparkSession,
    folder: str,
    output_folder: str,
    spec: StudySpec = CARDIAC_STUDY,
) -> DataFrame:
    """Build point-in-time features for prediction at discharge and write them to ``feature_table``."""
    output = JobOutput(
        spark, output_folder, warehouse_paths(folder), "point-in-time extraction", spec
    )
    build_features = partial(point_in_time_features, Warehouse.at(spark, folder), spec)
    return output.table("feature_table", build_features, require_unique_encounters)


def get_refresh_table(spark: SparkSession, output_folder: str) -> VersionedTable:
    """Return the table maintained by ``run_refresh``, versioned by as-of date (``yyyyMMdd``)."""
    schema = f"{to_ddl(FEATURE_TABLE)}, change_kind string"
    return VersionedTable(spark, f"{output_folder}/feature_table", schema, [ENCOUNTER])


def _build_upserts(
    warehouse: Warehouse, existing_df: DataFrame, spec: StudySpec
) -> DataFrame:
    """Return the rows to upsert. A new stay affects only that patient's rows, so only those are recomputed."""
    cohort_df = standard_cohort(warehouse, spec)
    patients_df = (
        cohort_df.join(existing_df, ENCOUNTER, "left_anti")
        .selectExpr(PATIENT, "true AS affected")
        .distinct()
    )
    affected_df = staged(
        warehouse.join_by_patient(cohort_df, patients_df)
        .where("affected")
        .drop("affected"),
        "affected",
    )
    row_struct = f"struct({', '.join(FEATURE_TABLE)})"
    previous_df = existing_df.join(affected_df, ENCOUNTER, "left_semi").selectExpr(
        ENCOUNTER, f"{row_struct} AS before"
    )
    return (
        features_for_patient_subset(warehouse, affected_df, spec)
        .join(previous_df, ENCOUNTER, "left")
        .where(f"NOT before <=> {row_struct}")
        .selectExpr(
            *FEATURE_TABLE, "IF(before IS NULL, 'inserted', 'updated') AS change_kind"
        )
    )


def run_refresh(
    spark: SparkSession,
    folder: str,
    output_folder: str,
    spec: StudySpec = CARDIAC_STUDY,
) -> DataFrame:
    """Create the feature table, or refresh it to a later as-of date by upserting new and changed rows.

    Returns the current rows, with ``change_kind`` indicating how the latest refresh affected each one. Only
    patients with a newly matured stay are recomputed; corrections to other patients' historical records
    require a full rebuild.
    """
    JobOutput(spark, output_folder, [], "refresh", replace(spec, as_of=date.min))
    table = get_refresh_table(spark, output_folder)
    version = date_key(spec.as_of)
    warehouse = Warehouse.at(spark, folder)
    if table.has(version + 1):
        raise ValueError(f"{table.path} is already past the as-of date {spec.as_of}")
    if not table.versions():
        features_df = standard_features(
            warehouse, standard_cohort(warehouse, spec), spec
        )
        table.write(features_df.withColumn("change_kind", F.lit("inserted")), version)
    elif not table.has(version):
        table.write(_build_upserts(warehouse, table.read(), spec), version)
    latest_change = F.when(F.col(VERSION) == version, F.col("change_kind")).otherwise(
        "unchanged"
    )
    return table.read_versioned().withColumn("change_kind", latest_change).drop(VERSION)


def stay_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build, write and export the standard feature table for the cardiac cohort."""
    return pack_features(
        run_extraction(spark, folder, create_scratch_folder(spark, "extraction"))
    )


def point_in_time_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build and write the point-in-time feature table for prediction at discharge."""
    features_df = run_point_in_time_extraction(
        spark, folder, create_scratch_folder(spark, "point-in-time")
    )
    return pack_features(features_df, ALL_COMORBIDITIES)


def feature_table_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Build the mid-2019 feature table, refresh it to the study's as-of date and return it with ``change_kind``."""
    output_folder = create_scratch_folder(spark, "refresh")
    run_refresh(spark, folder, output_folder, MID_2019)
    return pack_features(run_refresh(spark, folder, output_folder, CARDIAC_STUDY))
