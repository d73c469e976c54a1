"""Data quality checks for warehouse records that a feature build would silently drop or miscode."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bounceback.clinical.warehouse import Warehouse
from bounceback.columns import PATIENT
from bounceback.functions.dates import is_real_date
from bounceback.operators.frames import union_all, fill_missing_groups
from bounceback.sources.schemas import WAREHOUSE_TABLES
from bounceback.sources.storage import checkpoint_rows

# (table, foreign key column, referenced dimension)
_FOREIGN_KEYS = (
    ("admissions", PATIENT, "current_patient"),
    ("admissions", "age_key", "duration"),
    ("admissions", "primary_coverage_key", "coverage"),
    ("admissions", "admitting_department_key", "department"),
    ("admissions", "department_key", "department"),
    ("diagnosis_events", "diagnosis_key", "diagnosis"),
    ("procedure_events", "procedure_key", "procedure"),
    ("flowsheet_values", "flowsheet_row_key", "flowsheet_row"),
    ("flowsheet_values", "flowsheet_template_key", "flowsheet_template"),
)
_DATE_KEYS = tuple(
    (table, column)
    for table, columns in WAREHOUSE_TABLES.items()
    for column in columns
    if column.endswith("date_key")
)
_PATIENT_FACTS = tuple(
    table for table, columns in WAREHOUSE_TABLES.items() if PATIENT in columns
)
_ADMISSION_RULE_SETS = {
    "service": "hospital_service",
    "source": "admission_source",
    "disposition": "discharge_disposition",
}
_AUDITED = "position int, table_name string, column_name string"
# A HyperLogLog sketch with 2 ** 14 registers has a standard error of 0.8%.
_SKETCH_BITS = 14


def _count_keys(warehouse: Warehouse, columns: list[tuple[int, str, str]]) -> DataFrame:
    """Count rows per ``key`` in each indexed column, so downstream steps process only distinct keys."""
    keys = union_all(
        warehouse.table(table).selectExpr(f"{position} AS position", f"{column} AS key")
        for position, table, column in columns
    )
    return keys.groupBy("position", "key").agg(F.count("*").alias("uses"))


def _valid_keys(warehouse: Warehouse, dimension: str) -> DataFrame:
    if dimension == "current_patient":
        return (
            warehouse.table("patients")
            .where("is_current = 1")
            .selectExpr("durable_key AS key")
        )
    if dimension == "diagnosis":
        return warehouse.table("diagnosis_terms").selectExpr("diagnosis_key AS key")
    return warehouse.lookup(dimension, "key")


def audit_foreign_keys(warehouse: Warehouse) -> DataFrame:
    """Count total rows, nulls, orphan rows and distinct orphan keys for each foreign key column."""
    columns = [
        (position, table, column)
        for position, (table, column, _) in enumerate(_FOREIGN_KEYS)
    ]
    valid_keys = union_all(
        _valid_keys(warehouse, dimension).selectExpr(
            f"{position} AS position", "key", "true AS found"
        )
        for position, (_, _, dimension) in enumerate(_FOREIGN_KEYS)
    )
    key_counts = _count_keys(warehouse, columns).join(
        valid_keys.distinct(), ["position", "key"], "left"
    )
    totals = key_counts.groupBy("position").agg(
        F.expr("sum(uses) AS row_count"),
        F.expr("sum(uses) FILTER (WHERE key IS NULL) AS null_count"),
        F.expr(
            "sum(uses) FILTER (WHERE key IS NOT NULL AND found IS NULL) AS orphan_count"
        ),
        F.expr("count(key) FILTER (WHERE found IS NULL) AS orphan_keys"),
    )
    return fill_missing_groups(totals, columns, _AUDITED, totals.columns[1:]).drop(
        "position"
    )


def audit_date_keys(warehouse: Warehouse) -> DataFrame:
    """Count null, sentinel, invalid and valid values in each date key column, and report the valid date range."""
    columns = [(position, *column) for position, column in enumerate(_DATE_KEYS)]
    key_counts = _count_keys(warehouse, columns).withColumn(
        "is_real", is_real_date("key")
    )
    totals = key_counts.groupBy("position").agg(
        F.expr("sum(uses) FILTER (WHERE key IS NULL) AS null_count"),
        F.expr("sum(uses) FILTER (WHERE key <= 0) AS sentinel_count"),
        F.expr("sum(uses) FILTER (WHERE key > 0 AND NOT is_real) AS impossible_count"),
        F.expr("sum(uses) FILTER (WHERE is_real) AS real_count"),
        F.expr("min(key) FILTER (WHERE is_real) AS first_date_key"),
        F.expr("max(key) FILTER (WHERE is_real) AS last_date_key"),
    )
    count_columns = [name for name in totals.columns if name.endswith("_count")]
    return fill_missing_groups(totals, columns, _AUDITED, count_columns).drop(
        "position"
    )


def find_unmatched_values(warehouse: Warehouse) -> DataFrame:
    """Return raw category values that match no rule in their rule set, with their row count and share."""
    stack_args = ", ".join(
        f"'{rule_set}', {column}" for rule_set, column in _ADMISSION_RULE_SETS.items()
    )
    source_dfs = [
        warehouse.table("admissions").selectExpr(
            f"stack({len(_ADMISSION_RULE_SETS)}, {stack_args})"
        ),
        warehouse.table("patients")
        .where("is_current = 1")
        .selectExpr("'smoking'", "smoking_status"),
    ]
    raw_values = union_all(df.toDF("rule_set", "raw_value") for df in source_dfs)
    counts = checkpoint_rows(
        raw_values.groupBy("rule_set", "raw_value").agg(F.count("*").alias("row_count"))
    )
    match_results = union_all(
        warehouse.rules.first_match(
            counts.where(F.col("rule_set") == rule_set),
            "raw_value",
            rule_set,
            "outcome",
        )
        for rule_set in (*_ADMISSION_RULE_SETS, "smoking")
    )
    rule_set_totals = counts.groupBy("rule_set").agg(
        F.sum("row_count").alias("checked")
    )
    return (
        match_results.where("raw_value IS NOT NULL AND outcome IS NULL")
        .join(F.broadcast(rule_set_totals), "rule_set")
        .selectExpr(
            "rule_set", "raw_value", "row_count", "row_count / checked AS row_share"
        )
    )


def estimate_patient_counts(warehouse: Warehouse) -> DataFrame:
    """Count rows and estimate distinct patients per fact table and overall (``all``), shuffling only HLL sketches."""
    agg_exprs = [
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(PATIENT, _SKETCH_BITS).alias("sketch"),
    ]
    table_sketches = union_all(
        warehouse.table(name)
        .agg(*agg_exprs)
        .withColumn("table_name", F.explode(F.lit([name, "all"])))
        for name in _PATIENT_FACTS
    )
    merged = table_sketches.groupBy("table_name").agg(
        F.sum("row_count").alias("row_count"), F.hll_union_agg("sketch").alias("sketch")
    )
    # Union each sketch with itself to discard its running estimate, which depends on row order.
    estimate = F.hll_sketch_estimate(F.hll_union("sketch", "sketch"))
    return merged.select("table_name", "row_count", estimate.alias("patient_estimate"))
