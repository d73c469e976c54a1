"""Rolling lookback aggregations without a range join between anchor rows and events.

Joining each stay to each earlier visit costs O(stays * visits) per patient. Instead, both are pre-aggregated
per key and day before the shuffle, and a sliding window runs over the daily totals. However many rows a
key has, its timeline has at most one row per calendar day.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from bounceback.operators.frames import union_all

DAY = "day"


def to_timeline_entries(
    rows: DataFrame, key: str, day: Column, **measures: Column
) -> DataFrame:
    """Select the key, day and measures as timeline entries, dropping rows with a null key or date."""
    entries = rows.select(
        key, day.alias(DAY), *(value.alias(name) for name, value in measures.items())
    )
    return entries.where(F.col(key).isNotNull() & F.col(DAY).isNotNull())


def daily_totals(key: str, *entries: DataFrame) -> DataFrame:
    """Sum every measure per key and day. A measure with no values on a day is null."""
    rows = union_all(entries)
    measures = [name for name in rows.columns if name not in (key, DAY)]
    return rows.groupBy(key, DAY).agg(*(F.sum(name).alias(name) for name in measures))


def lookback_window(key: str, days: int) -> WindowSpec:
    """Return a window over the preceding ``days`` days, excluding the current day."""
    return Window.partitionBy(key).orderBy(F.unix_date(DAY)).rangeBetween(-days, -1)


def lookahead_window(key: str, days: int) -> WindowSpec:
    """Return a window over the current day and the following ``days`` days."""
    return Window.partitionBy(key).orderBy(F.unix_date(DAY)).rangeBetween(0, days)


def cumulative_window(key: str) -> WindowSpec:
    """Return a window from the start of the timeline through the current day."""
    return (
        Window.partitionBy(key)
        .orderBy(DAY)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
