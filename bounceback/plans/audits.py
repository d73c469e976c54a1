"""Data quality checks to run on the warehouse before a feature build."""

from pyspark.sql import DataFrame, SparkSession

from bounceback.clinical import audits
from bounceback.clinical.diagnoses import code_usage
from bounceback.clinical.feature_table import feature_group_coverage
from bounceback.clinical.warehouse import Warehouse


def broken_reference_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count fact rows with a null or orphaned foreign key."""
    return audits.audit_foreign_keys(Warehouse.at(spark, folder))


def date_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count invalid date keys and report the date range of each fact table."""
    return audits.audit_date_keys(Warehouse.at(spark, folder))


def unmatched_category_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw category values that match no recoding rule."""
    return audits.find_unmatched_values(Warehouse.at(spark, folder))


def comorbidity_code_groups(spark: SparkSession, folder: str) -> DataFrame:
    """List each diagnosis code in use with its comorbidity group, to reveal frequent unclassified codes."""
    return code_usage(Warehouse.at(spark, folder))


def feature_block_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report the cohort coverage of each feature group."""
    return feature_group_coverage(Warehouse.at(spark, folder))


def approx_distinct_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Return each fact table's row count and approximate distinct patient count (about 1% error)."""
    return audits.estimate_patient_counts(Warehouse.at(spark, folder))
