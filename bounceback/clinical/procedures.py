"""Transplants and ventricular assist devices, from the procedures performed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bounceback.clinical.stays import aggregate_in_stay_events
from bounceback.clinical.warehouse import Warehouse
from bounceback.columns import ENCOUNTER, PATIENT
from bounceback.functions.dates import key_to_date
from bounceback.functions.numbers import flag
from bounceback.functions.text import contains_any

# CPT code for each transplant type.
TRANSPLANT_CODES = {"lung_transplant": "32851", "heart_transplant": "33945"}
# Procedure name substrings that identify a ventricular assist device. The leading space is required.
ASSIST_DEVICE_NAMES = (" VAD", "VENTRICULAR ASSIST DEVICE")


def _transplant_events(warehouse: Warehouse) -> DataFrame:
    events = warehouse.table("procedure_events").withColumn(
        "code", F.rtrim("procedure_code")
    )
    return events.where(
        F.col("code").isin(*TRANSPLANT_CODES.values()) & F.col(PATIENT).isNotNull()
    )


def transplant_recipients(warehouse: Warehouse) -> DataFrame:
    """Return one row per patient who has ever had a transplant, with a 0/1 flag for each organ."""
    flag_exprs = (
        F.max(flag(F.col("code") == code)).alias(name)
        for name, code in TRANSPLANT_CODES.items()
    )
    return _transplant_events(warehouse).groupBy(PATIENT).agg(*flag_exprs)


def with_transplants_to_date(warehouse: Warehouse, stays: DataFrame) -> DataFrame:
    """Add a 0/1 flag per organ for transplants received on or before the stay's discharge date."""
    event_date = key_to_date("procedure_start_date_key")
    first_dates = (
        F.min(F.when(F.col("code") == code, event_date)).alias(name)
        for name, code in TRANSPLANT_CODES.items()
    )
    joined = warehouse.join_by_patient(
        stays, _transplant_events(warehouse).groupBy(PATIENT).agg(*first_dates)
    )
    return joined.withColumns(
        {
            name: flag(F.col(name) <= F.col("discharge_date"))
            for name in TRANSPLANT_CODES
        }
    )


def assist_device_stays(
    warehouse: Warehouse, stays: DataFrame, sieve: bool = False
) -> DataFrame:
    """Return the stays during which a VAD procedure took place, with ``vad`` set to 1."""
    vad_lookup = warehouse.lookup("procedure", "procedure_key").where(
        contains_any("entry_name", ASSIST_DEVICE_NAMES)
    )
    events = warehouse.table("procedure_events").join(
        vad_lookup, "procedure_key", "left_semi"
    )
    daily_flags = aggregate_in_stay_events(
        events, "procedure_start_date_key", stays, F.lit(1).alias("vad"), sieve=sieve
    )
    return daily_flags.select(ENCOUNTER, "vad").distinct()
