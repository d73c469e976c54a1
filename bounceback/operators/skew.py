"""Hot key detection and salted joins for skewed data.

Adaptive query execution (AQE) splits a skewed join only when both sides come straight from a shuffle.
Feature groups come from aggregations, so their joins are salted here instead.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

HOT_KEY_SETTING = "spark.bounceback.hotKeyRows"
BROADCAST_SETTING = "spark.bounceback.broadcastRows"
_DEFAULT_HOT_KEY_ROWS = 100_000
_DEFAULT_BROADCAST_ROWS = 2_000_000
_SAMPLES_PER_HOT_KEY = 200
_MIN_SPLITS = 8
# Any key outside the 1,000 most frequent accounts for less than 0.1% of the rows.
_MAX_HOT_KEYS = 1000
# With more salts, replicating the other side of the join would cost more than it saves.
_MAX_SALTS = 1024


@dataclass(frozen=True)
class HotKeys:
    """A table's hot keys, identified by hash, and the number of splits to use for them.

    They only affect how rows are distributed across tasks. Results are the same whichever keys are listed.
    """

    columns: tuple[str, ...]
    hashes: tuple[int, ...] = ()
    pieces: int = 1

    def __bool__(self) -> bool:
        return bool(self.hashes)

    @property
    def holds_row(self) -> Column:
        """Predicate that is true for rows with a hot key."""
        return F.xxhash64(*self.columns).isin(*self.hashes) if self else F.lit(False)


def find_hot_keys(
    df: DataFrame, columns: Sequence[str], above: int | None = None
) -> HotKeys:
    """Estimate which keys have more rows than ``spark.bounceback.hotKeyRows``, or ``above`` if that is lower.

    Only a small sample of the key columns is counted. The sampling never drops rows from any result.
    """
    conf = df.sparkSession.conf
    rows_per_task = int(conf.get(HOT_KEY_SETTING, str(_DEFAULT_HOT_KEY_ROWS)))
    above = min(above or rows_per_task, rows_per_task)
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / above)
    sample_counts = (
        df.sample(fraction, seed=0).groupBy(F.xxhash64(*columns).alias("hash")).count()
    )
    hot_groups = (
        sample_counts.where(F.col("count") > above * fraction)
        .orderBy(F.desc("count"))
        .take(_MAX_HOT_KEYS)
    )
    estimated_hot_rows = sum(group["count"] for group in hot_groups) / fraction
    max_splits = 4 * int(conf.get("spark.sql.shuffle.partitions"))
    num_splits = max(
        _MIN_SPLITS, min(max_splits, math.ceil(4 * estimated_hot_rows / rows_per_task))
    )
    return HotKeys(
        tuple(columns), tuple(group["hash"] for group in hot_groups), num_splits
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    hot_keys: HotKeys,
    salt_by: str,
) -> DataFrame:
    """Perform an inner, left or semi join, salting the hot keys of ``left`` to spread them across tasks.

    Rows with a hot key are salted by the hash of ``salt_by``, and only the matching rows of
    ``right`` are replicated for each salt. All other keys join as usual.
    """
    if not hot_keys:
        return left.join(right, list(on), how)
    num_salts = min(hot_keys.pieces, _MAX_SALTS)
    left_salt = F.when(
        hot_keys.holds_row, F.pmod(F.hash(salt_by), F.lit(num_salts))
    ).otherwise(0)
    right_salts = F.sequence(
        F.lit(0), F.when(hot_keys.holds_row, num_salts - 1).otherwise(0)
    )
    right = right.withColumn("_salt", F.explode(right_salts))
    return (
        left.withColumn("_salt", left_salt)
        .join(right, [*on, "_salt"], how)
        .drop("_salt")
    )


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum number of narrow rows to broadcast, set by ``spark.bounceback.broadcastRows``."""
    return int(spark.conf.get(BROADCAST_SETTING, str(_DEFAULT_BROADCAST_ROWS)))


def fits_broadcast(spark: SparkSession, row_count: int) -> bool:
    """Return whether ``row_count`` narrow rows are within the broadcast limit."""
    return row_count <= broadcast_limit(spark)


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast a narrow DataFrame if ``max_rows``, an upper bound on its row count, is within the limit.

    Otherwise rebalance it, which lets AQE split skewed partitions of the join.
    """
    return (
        F.broadcast(df)
        if fits_broadcast(df.sparkSession, max_rows)
        else df.hint("rebalance")
    )
