"""Exact, scalable per-column distribution drift between two DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bounceback.functions.numbers import double_array, finite_or_zero
from bounceback.operators.frames import name_at, unpivot_array, fill_missing_groups
from bounceback.operators.ordered import fold_preceding, total


def feature_drift(
    reference_df: DataFrame,
    current_df: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
) -> DataFrame:
    """Compute each column's ``distance`` and ``outside_share`` between two materialized DataFrames.

    The distance is the Kolmogorov-Smirnov statistic for numeric columns, treating null and non-finite values as 0,
    and the total variation distance for categorical columns, treating null as a category. ``outside_share`` is the
    fraction of current rows outside the reference range or categories. Both are null if either input is empty.
    """
    reference_total = reference_df.count()
    current_total = current_df.count()
    columns = [*numeric_cols, *categorical_cols]
    combined_df = reference_df.selectExpr(*columns, "true AS is_own").union(
        current_df.selectExpr(*columns, "false")
    )

    def count_values(values: Column) -> DataFrame:
        per_value = unpivot_array(combined_df, values, "is_own").groupBy(
            "position", "value"
        )
        return per_value.agg(
            F.expr("count_if(is_own) AS own"), F.expr("count_if(NOT is_own) AS other")
        )

    def abs_share_diff(reference_count: str, current_count: str) -> Column:
        return F.expr(
            f"abs(try_divide({reference_count}, {reference_total}) - try_divide({current_count}, {current_total}))"
        )

    def aggregate_drift(
        counts: DataFrame, names: Sequence[str], distance: Column, is_outside: str
    ) -> DataFrame:
        outside_share = F.expr(
            f"try_divide(sum(IF({is_outside}, other, 0)), {current_total if reference_total else 0})"
        )
        per_column = counts.groupBy(name_at(names).alias("column_name"))
        return per_column.agg(
            distance.alias("distance"), outside_share.alias("outside_share")
        )

    running_totals = {
        "own_below": total(F.col("own")),
        "other_below": total(F.col("other")),
    }
    numeric_counts = count_values(
        F.transform(double_array(numeric_cols), finite_or_zero)
    )
    numeric_counts = fold_preceding(
        numeric_counts, ["position"], ["value"], running_totals
    ).fillna(0, list(running_totals))
    ks_statistic = F.max(abs_share_diff("own_below + own", "other_below + other"))
    tv_distance = F.sum(abs_share_diff("own", "other")) / 2
    drift_df = aggregate_drift(
        numeric_counts,
        numeric_cols,
        ks_statistic,
        f"own_below + own = 0 OR own_below = {reference_total}",
    ).union(
        aggregate_drift(
            count_values(F.array(*categorical_cols)),
            categorical_cols,
            F.when(tv_distance > 1, 1).otherwise(tv_distance),
            "own = 0",
        )
    )
    column_kinds = [
        (name, "numeric" if name in numeric_cols else "text") for name in columns
    ]
    return fill_missing_groups(
        drift_df, column_kinds, "column_name string, column_kind string", []
    )
