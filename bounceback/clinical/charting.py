"""Features charted during a stay: the LACE risk score, acuity scores, and lines, drains and airways.

The latest record is always selected with ``max`` over a struct. This allows partial aggregation before the
shuffle, breaks ties by value rather than arrival order, and can be reapplied to merge new and stored results.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bounceback.clinical.stays import aggregate_in_stay_events
from bounceback.clinical.warehouse import Warehouse
from bounceback.columns import ENCOUNTER, SCORES
from bounceback.functions.numbers import parse_number
from bounceback.functions.text import contains_any, is_any

LACE_ROW_NAME = "LACE+ Readmission Risk"
LACE_MODERATE_FROM = 5
LACE_HIGH_FROM = 10

# Name substrings that identify lines, drains and airways (LDA) templates and each device's flowsheet rows.
# Leading spaces are required.
DEVICE_FORM = " LDA"
DEVICE_ROWS = {
    "central_line": ("CENTRAL LINE", "CENTRA LINE"),
    "urinary_catheter": ("URINARY CATHETER",),
    "feeding_tube": ("TUBE FEEDING", "FEEDING TUBE"),
    "non_surgical_airway": ("NON-SURGICAL AIRWAY",),
    "trach": (" TRACH",),
}

_SCORE_COLUMNS = ("score_instant", *SCORES)


def _max_row_per_encounter(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return (
        df.groupBy(ENCOUNTER)
        .agg(F.max(F.struct(*columns)).alias("row"))
        .select(ENCOUNTER, "row.*")
    )


def lace_readings(
    warehouse: Warehouse, flowsheet: DataFrame, stays: DataFrame, sieve: bool = False
) -> DataFrame:
    """Return the maximum LACE score per stay and charted day; null if none of that day's values is numeric."""
    lace_rows = warehouse.lookup("flowsheet_row", "flowsheet_row_key").where(
        is_any("entry_name", [LACE_ROW_NAME])
    )
    readings = flowsheet.join(lace_rows, "flowsheet_row_key", "left_semi")
    max_score = F.max(parse_number("charted_value")).alias("lace_score")
    daily_scores = aggregate_in_stay_events(
        readings, "date_key", stays, max_score, sieve=sieve
    )
    return daily_scores.select(
        ENCOUNTER, F.col("day").alias("reading_date"), "lace_score"
    )


def latest_lace(readings: DataFrame) -> DataFrame:
    """Return the latest reading and its risk band for each stay. An unparseable latest value is banded as high."""
    score = F.col("lace_score")
    band = (
        F.when(score < LACE_MODERATE_FROM, "low")
        .when(score < LACE_HIGH_FROM, "moderate")
        .otherwise("high")
    )
    return _max_row_per_encounter(readings, ["reading_date", "lace_score"]).withColumn(
        "lace", band
    )


def lace_bands(
    warehouse: Warehouse, stays: DataFrame, sieve: bool = False
) -> DataFrame:
    """Return the latest LACE reading and risk band for each stay that has a reading."""
    return latest_lace(
        lace_readings(warehouse, warehouse.table("flowsheet_values"), stays, sieve)
    )


def lace_or_unknown() -> Column:
    """Return the LACE band, or ``unknown`` if no score was charted or the latest one is unparseable."""
    return F.expr("IF(lace_score IS NULL, 'unknown', lace)")


def daily_acuity_scores(
    scores: DataFrame, stays: DataFrame, sieve: bool = False
) -> DataFrame:
    """Return the latest acuity record per stay and day."""
    daily_scores = aggregate_in_stay_events(
        scores,
        "score_date_key",
        stays,
        F.max(F.struct(*_SCORE_COLUMNS)).alias("scoring"),
        sieve=sieve,
    )
    return daily_scores.select(ENCOUNTER, "scoring.*")


def select_latest_scores(scorings: DataFrame) -> DataFrame:
    """Return each stay's latest acuity record intact. Null timestamps rank last, and higher scores win ties."""
    return _max_row_per_encounter(scorings, _SCORE_COLUMNS)


def latest_acuity(
    warehouse: Warehouse, stays: DataFrame, sieve: bool = False
) -> DataFrame:
    """Return the latest acuity record for each stay that has one."""
    return select_latest_scores(
        daily_acuity_scores(warehouse.table("acuity_scores"), stays, sieve)
    )


def device_flags(warehouse: Warehouse, stays: DataFrame) -> DataFrame:
    """Return stays with a charted line, drain or airway, with a flag per device: 1 if present, otherwise null."""
    templates = warehouse.lookup("flowsheet_template", "flowsheet_template_key")
    flag_exprs = (
        F.when(contains_any("entry_name", terms), 1).alias(name)
        for name, terms in DEVICE_ROWS.items()
    )
    flowsheet_rows = warehouse.lookup("flowsheet_row", "flowsheet_row_key").select(
        "flowsheet_row_key", *flag_exprs
    )
    device_events = (
        warehouse.table("flowsheet_values")
        .join(
            templates.where(contains_any("entry_name", [DEVICE_FORM])),
            "flowsheet_template_key",
            "left_semi",
        )
        .join(
            flowsheet_rows.dropna(how="all", subset=list(DEVICE_ROWS)),
            "flowsheet_row_key",
        )
    )
    agg_exprs = [F.max(name).alias(name) for name in DEVICE_ROWS]
    return (
        aggregate_in_stay_events(device_events, "date_key", stays, *agg_exprs)
        .groupBy(ENCOUNTER)
        .agg(*agg_exprs)
    )
