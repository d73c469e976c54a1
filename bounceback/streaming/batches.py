"""Stream execution, and three ways to combine a micro-batch with stored state: merge, deduplicate, or log and query."""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bounceback.columns import ENCOUNTER, PATIENT
from bounceback.operators.copies import (
    has_mostly_duplicate_keys,
    split_duplicate_candidates,
)
from bounceback.operators.frames import union_all
from bounceback.operators.ranges import date_range_filter, key_range_filter
from bounceback.operators.skew import find_hot_keys, salted_join
from bounceback.sources.storage import JobOutput, require_input, scratch_scope, staged
from bounceback.sources.versioned import VERSION, VersionedTable


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings: process available data and stop, or run indefinitely at an ``interval`` such as '1 minute'."""

    files_per_batch: int = 1000
    interval: str | None = None


AVAILABLE_NOW = TriggerConfig()


def create_stream_output(
    spark: SparkSession, output_folder: str, source_path: str, *settings: object
) -> JobOutput:
    """Create a stream's ``JobOutput``, tied to the source path rather than its files, which keep changing."""
    require_input(spark, source_path)
    return JobOutput(spark, output_folder, [], str(source_path).rstrip("/"), *settings)


def write_versioned_stream(
    stream: DataFrame,
    output: JobOutput,
    table: VersionedTable,
    compute_changes: Callable[[DataFrame, int], DataFrame],
    trigger_config: TriggerConfig,
) -> DataFrame:
    """Write each micro-batch's ``compute_changes`` result as one table version, and return the table's rows.

    The stream's checkpoint is stored next to the table. After a restart, Spark replays the last batch with
    the same ID and rows, and the batch is skipped if its version is already committed.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.has(batch_id):
            with scratch_scope(output.spark):
                table.write(compute_changes(batch_df, batch_id), batch_id)

    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    writer = stream.writeStream.foreachBatch(write_batch).option(
        "checkpointLocation", output.path("offsets")
    )
    query = writer.trigger(**trigger).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return table.read()


def merge_with_stored(
    df: DataFrame, table: VersionedTable, combine: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Merge a batch (one row per key) with the stored rows that have the same keys."""
    if not table.versions():
        return df
    df = staged(df, "batch")
    return combine(df.unionByName(table.lookup(df)))


def filter_new_keys(df: DataFrame, table: VersionedTable, key: str) -> DataFrame:
    """Filter a batch (one row per key) to the rows whose key is not yet in the table."""
    if not table.versions():
        return df
    df = staged(df, "batch")
    return df.join(_find_existing_keys(df, table, key), key, "left_anti")


def deduplicate_new_rows(df: DataFrame, table: VersionedTable, key: str) -> DataFrame:
    """Deduplicate a wide batch and apply ``filter_new_keys``. Rows with a new, unique key can skip the shuffle."""
    counts = staged(df.groupBy(key).count(), "batch")
    if table.versions():
        # An existing key occurs at least twice: once in the table and once in the batch.
        counts = counts.union(
            staged(_find_existing_keys(counts, table, key), "batch").withColumn(
                "count", F.lit(2)
            )
        )
    if has_mostly_duplicate_keys(counts):
        return filter_new_keys(df.distinct(), table, key)
    duplicate_candidates, unique_rows = split_duplicate_candidates(df, key, counts)
    # The table sorts each task's output. Divide each input split between two tasks so neither holds all its rows.
    halves = (
        unique_rows.where(F.hash(key).bitwiseAND(1) == bucket) for bucket in (0, 1)
    )
    return union_all(
        [*halves, filter_new_keys(duplicate_candidates.distinct(), table, key)]
    )


def _find_existing_keys(df: DataFrame, table: VersionedTable, key: str) -> DataFrame:
    return (
        table.read()
        .select(key)
        .where(key_range_filter(df, key))
        .join(df, key, "left_semi")
    )


def log_and_read_nearby_rows(
    df: DataFrame,
    log_table: VersionedTable,
    batch_id: int,
    date_columns: Sequence[str],
    window_days: int,
) -> DataFrame:
    """Append a batch to the log and return its patients' logged rows with nearby dates, with an ``is_new`` flag.

    ``window_days`` is the maximum number of days between two rows that can affect each other. The log is
    sorted by date, so Parquet can skip data outside the batch's date ranges. A late-arriving row adds only
    its own date range to the scan, not the entire period since.
    """
    log_table.write(df.distinct(), batch_id)
    logged_rows = log_table.read_versioned()
    new_rows = logged_rows.where(F.col(VERSION) == batch_id)
    if batch_id == 0:
        return new_rows.drop(VERSION).withColumn("is_new", F.lit(True))
    # Safe to collect: at most one row per calendar day.
    dates = [
        day
        for (day,) in new_rows.select(F.explode(F.array(*date_columns)))
        .distinct()
        .dropna()
        .collect()
    ]
    in_range = logged_rows.where(
        reduce(
            operator.or_,
            (date_range_filter(c, dates, window_days) for c in date_columns),
        )
    )
    patients = staged(new_rows.select(PATIENT).distinct(), "batch")
    matched = salted_join(
        in_range,
        patients,
        [PATIENT],
        "left_semi",
        find_hot_keys(in_range, [PATIENT]),
        ENCOUNTER,
    )
    return staged(
        matched.groupBy(*df.columns).agg((F.min(VERSION) == batch_id).alias("is_new")),
        "batch",
    )
