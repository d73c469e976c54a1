"""Skew-tolerant running totals, running maxima and previous values over ordered groups.

A window function processes each group in a single task, so plain windows are used only for non-skewed
groups. Groups with hot keys are range-partitioned by their sort order. Each range is windowed separately,
then joined with the aggregate of the preceding ranges, which is one small row per range.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from bounceback.operators.skew import HotKeys, find_hot_keys
from bounceback.sources.storage import checkpoint_rows

_GLOBAL_GROUP_KEY = "_everything"


@dataclass(frozen=True)
class Fold:
    """An aggregate over preceding rows that can be computed per range partition and then merged."""

    value: Column
    over_frame: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    depends_on_order: bool = False


def total(value: Column) -> Fold:
    """Return a fold that sums the preceding values."""
    return Fold(
        value, F.sum, lambda local, prefix: F.coalesce(local + prefix, local, prefix)
    )


def preceding_max(value: Column) -> Fold:
    """Return a fold that takes the maximum of the preceding values."""
    return Fold(value, F.max, F.greatest)


def last_non_null(value: Column) -> Fold:
    """Return a fold that takes the last preceding non-null value."""
    return Fold(
        value,
        lambda column: F.last(column, ignorenulls=True),
        F.coalesce,
        depends_on_order=True,
    )


def fold_preceding(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    folds: Mapping[str, Fold],
    *,
    descending: bool = False,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add one column per fold, aggregating the rows of the same group that strictly precede each row.

    The new columns are null on a group's first row. ``order_by`` must have no ties within a group. With no
    keys, all rows form one group, which is always range-partitioned. If ``hot`` is omitted, the input is
    checkpointed and checked for hot keys.
    """
    if not keys:
        keyed_df = checkpoint_rows(df.withColumn(_GLOBAL_GROUP_KEY, F.lit(0)))
        num_ranges = find_hot_keys(keyed_df, [_GLOBAL_GROUP_KEY]).pieces
        return _fold_by_range(
            keyed_df, [_GLOBAL_GROUP_KEY], order_by, folds, descending, num_ranges
        ).drop(_GLOBAL_GROUP_KEY)
    if hot is None or hot:
        df = checkpoint_rows(df)
    if hot is None:
        hot = find_hot_keys(df, keys)
    if not hot:
        return _fold_whole_groups(df, keys, order_by, folds, descending)
    non_skewed_df = _fold_whole_groups(
        df.where(~hot.holds_row), keys, order_by, folds, descending
    )
    skewed_df = _fold_by_range(
        df.where(hot.holds_row), keys, order_by, folds, descending, hot.pieces
    )
    return non_skewed_df.unionByName(skewed_df)


def add_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    start: int = 0,
) -> DataFrame:
    """Number the rows of each group in ascending order, without gaps, as a ``bigint``."""
    numbered_df = fold_preceding(df, keys, order_by, {output_col: total(F.lit(1))})
    return numbered_df.withColumn(output_col, F.coalesce(output_col, F.lit(0)) + start)


def _preceding_window(
    keys: Sequence[str], order_by: Sequence[str], descending: bool
) -> WindowSpec:
    direction = F.desc if descending else F.asc
    return (
        Window.partitionBy(*keys)
        .orderBy(*map(direction, order_by))
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _fold_whole_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    folds: Mapping[str, Fold],
    descending: bool,
) -> DataFrame:
    window = _preceding_window(keys, order_by, descending)
    return df.withColumns(
        {name: fold.over_frame(fold.value).over(window) for name, fold in folds.items()}
    )


def _fold_by_range(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    folds: Mapping[str, Fold],
    descending: bool,
    num_ranges: int,
) -> DataFrame:
    # Range boundaries are sampled, so checkpoint to ensure both downstream branches see the same partitions.
    ranged_df = checkpoint_rows(
        df.repartitionByRange(num_ranges, *keys, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    ranged_df = ranged_df.withColumn("_piece", F.struct(*keys, "_range"))

    def aggregate_range(fold: Fold) -> Column:
        if not fold.depends_on_order:
            return fold.over_frame(fold.value)
        last_by = F.min_by if descending else F.max_by
        return last_by(fold.value, F.when(fold.value.isNotNull(), F.struct(*order_by)))

    range_aggs = ranged_df.groupBy(*keys, "_range").agg(
        *(aggregate_range(fold).alias(name) for name, fold in folds.items())
    )
    prefix_window = _preceding_window(keys, ["_range"], descending)
    prefix_aggs = range_aggs.select(
        F.struct(*keys, "_range").alias("_piece"),
        *(
            fold.over_frame(F.col(name)).over(prefix_window).alias(f"_far_{name}")
            for name, fold in folds.items()
        ),
    )
    # Safe to broadcast: there is at most one row per range plus one per hot key.
    joined_df = _fold_whole_groups(
        ranged_df, ["_piece"], order_by, folds, descending
    ).join(F.broadcast(prefix_aggs), "_piece")
    combined_cols = (
        fold.combine(F.col(name), F.col(f"_far_{name}")).alias(name)
        for name, fold in folds.items()
    )
    return joined_df.select(*df.columns, *combined_cols)
