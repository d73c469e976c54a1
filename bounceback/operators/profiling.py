"""Column profiling for arbitrary tables.

Columns are profiled together by unpivoting them into ``(position, value)`` rows and aggregating those,
which allows map-side aggregation and needs a single scan regardless of table width.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from bounceback.functions.numbers import double_array, is_finite
from bounceback.functions.text import quote_identifier
from bounceback.operators.frames import name_at, unpivot_array, fill_missing_groups
from bounceback.operators.ordered import fold_preceding, add_row_numbers, total
from bounceback.sources.storage import checkpoint_rows

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}

# Types that can be inferred for a raw field, from narrowest to widest.
_FIELD_TYPES = ("empty", "integer", "float", "text")
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns, in schema order."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def text_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns, in schema order."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def _stats_by_column_name(
    stats: DataFrame, columns: Sequence[str], zero_fill_columns: Sequence[str]
) -> DataFrame:
    """Add column names to statistics keyed by position, with a row even for columns that have no values."""
    return fill_missing_groups(
        stats, enumerate(columns), "position int, column_name string", zero_fill_columns
    )


def _unpivot_finite_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return unpivot_array(df, double_array(columns)).where(is_finite(F.col("value")))


def _finite_or_null_exprs(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Build SQL expressions that cast each column to double and replace non-finite values with null."""
    float_columns = {name for name, dtype in df.dtypes if dtype in ("float", "double")}
    casts = {name: f"double({quote_identifier(name)})" for name in columns}
    return [
        f"IF(abs({x}) < double('inf'), {x}, NULL)" if name in float_columns else x
        for name, x in casts.items()
    ]


def _to_string_array(columns: Sequence[str]) -> Column:
    casts = ", ".join(f"string({quote_identifier(name)})" for name in columns)
    return F.expr(f"CAST(array({casts}) AS array<string>)")


def text_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast the columns to strings and unpivot their non-null values into ``position`` and ``value``."""
    return unpivot_array(df, _to_string_array(columns)).where("value IS NOT NULL")


def _count_values(values: DataFrame) -> DataFrame:
    return values.groupBy("position", "value").agg(F.count("*").alias("row_count"))


def column_info(df: DataFrame) -> DataFrame:
    """Return each column's position, kind, and present and missing counts. NaN counts as missing."""
    count_exprs = ", ".join(
        (
            f"count(nanvl({quote_identifier(name)}, NULL))"
            if dtype in ("float", "double")
            else f"count({quote_identifier(name)})"
        )
        for name, dtype in df.dtypes
    )
    totals = df.selectExpr("count(*) AS row_count", f"array({count_exprs}) AS present")
    numeric_names = numeric_columns(df)
    return unpivot_array(totals, F.col("present"), "row_count").select(
        name_at(df.columns).alias("column_name"),
        F.expr("position + 1 AS column_position"),
        name_at(
            ["numeric" if name in numeric_names else "text" for name in df.columns]
        ).alias("column_kind"),
        F.expr("value AS present_count"),
        F.expr("row_count - value AS missing_count"),
    )


def distributions(values: DataFrame) -> DataFrame:
    """Compute the cumulative counts of a few columns, with one row per distinct ``(position, value)``.

    Among its column's ``value_count`` sorted values, a value spans indices ``rows_before`` up to
    ``rows_before + row_count``. Each row also includes the column's ``distinct_count`` and ``mean_value``.
    """
    cumulative = fold_preceding(
        _count_values(values),
        ["position"],
        ["value"],
        {"rows_before": total(F.col("row_count"))},
    )
    column_stats = cumulative.groupBy("position").agg(
        F.sum("row_count").alias("value_count"),
        F.count("*").alias("distinct_count"),
        F.expr(
            "IF(count(*) = 1, max(value), sum(value * row_count) / sum(row_count)) AS mean_value"
        ),
    )
    return cumulative.fillna(0, ["rows_before"]).join(
        F.broadcast(column_stats), "position"
    )


def _exact_quantile(quantile: float) -> Column:
    """Build an aggregate over ``distributions`` that interpolates linearly at index ``quantile * (n - 1)``."""
    index = f"{quantile}D * (value_count - 1)"
    lower = f"max(IF(rows_before <= floor({index}), value, NULL))"
    upper = f"max(IF(rows_before <= ceil({index}), value, NULL))"
    return F.expr(f"{lower} + ({upper} - {lower}) * max({index} - floor({index}))")


def numeric_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample standard deviation, range and exact quartiles of each column's finite values."""
    sum_of_squares = "sum(row_count * power(value - mean_value, 2))"
    cumulative = distributions(_unpivot_finite_values(df, columns))
    stats = cumulative.groupBy("position").agg(
        F.sum("row_count").alias("value_count"),
        F.max("mean_value").alias("mean_value"),
        F.expr(f"sqrt(try_divide({sum_of_squares}, sum(row_count) - 1)) AS std_value"),
        F.min("value").alias("min_value"),
        *(
            _exact_quantile(quantile).alias(name)
            for name, quantile in QUARTILES.items()
        ),
        F.max("value").alias("max_value"),
    )
    return _stats_by_column_name(stats, columns, ["value_count"]).drop("position")


def approximate_quartiles(
    df: DataFrame, columns: Sequence[str], rank_error: float = 0.0005
) -> DataFrame:
    """Compute exact count and range, and quartiles accurate to ``rank_error``. Only sketches are shuffled."""
    estimates = F.percentile_approx(
        "value", list(QUARTILES.values()), round(1 / rank_error)
    )
    values = _unpivot_finite_values(df, columns)
    stats = values.groupBy("position").agg(
        F.count("*").alias("value_count"),
        F.min("value").alias("min_value"),
        *(estimates[index].alias(name) for index, name in enumerate(QUARTILES)),
        F.max("value").alias("max_value"),
    )
    return _stats_by_column_name(stats, columns, ["value_count"]).drop("position")


def histograms(df: DataFrame, columns: Sequence[str], bins: int = 10) -> DataFrame:
    """Count each column's finite values in equal-width bins; the last bin includes the maximum."""
    min_max_exprs = ", ".join(
        f"struct(min({value}) AS low, max({value}) AS high)"
        for value in _finite_or_null_exprs(df, columns)
    )
    ranges = unpivot_array(
        df.selectExpr(f"array({min_max_exprs}) AS ranges"), F.col("ranges")
    ).select("position", "value.*")
    column_bounds = checkpoint_rows(
        ranges.where("low IS NOT NULL").selectExpr(
            "position",
            "low - IF(low = high, 0.5D, 0D) AS range_low",
            "high + IF(low = high, 0.5D, 0D) AS range_high",
        )
    )
    bin_expr = (
        f"floor(try_divide({bins} * (value - range_low), range_high - range_low))"
    )
    counts = (
        _unpivot_finite_values(df, columns)
        .join(F.broadcast(column_bounds), "position")
        .groupBy("position", F.expr(f"int(least({bin_expr}, {bins - 1})) AS bin_index"))
        .agg(F.count("*").alias("row_count"))
    )
    all_bins = column_bounds.selectExpr(
        "*", f"explode(sequence(0, {bins - 1})) AS bin_index"
    )
    bin_counts = all_bins.join(counts, ["position", "bin_index"], "left").fillna(
        0, ["row_count"]
    )
    return bin_counts.select(
        name_at(columns).alias("column_name"),
        "bin_index",
        "range_low",
        "range_high",
        "row_count",
    )


def text_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's count, distinct count and mode. Ties go to the value that sorts first."""
    counts = _count_values(text_values(df, columns))
    stats = counts.groupBy("position").agg(
        F.sum("row_count").alias("value_count"),
        F.count("*").alias("distinct_count"),
        F.expr("min(struct(-row_count, value)).value AS top_value"),
        F.max("row_count").alias("top_count"),
    )
    return _stats_by_column_name(
        stats, columns, ["value_count", "distinct_count"]
    ).drop("position")


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count, proportion and frequency rank of each distinct non-null value per column."""
    counts = _count_values(text_values(df, columns)).withColumn(
        "rarity", -F.col("row_count")
    )
    ranked = add_row_numbers(
        counts, ["position"], ["rarity", "value"], "frequency_rank", start=1
    )
    column_totals = ranked.groupBy("position").agg(
        F.sum("row_count").alias("value_count")
    )
    return ranked.join(F.broadcast(column_totals), "position").select(
        name_at(columns).alias("column_name"),
        F.col("value").alias("value_text"),
        "row_count",
        F.expr("row_count / value_count AS row_share"),
        F.col("frequency_rank").cast("int"),
    )


def inferred_types(raw_df: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits each string column's non-empty values, and count those values."""
    value = F.col("value")
    type_index = (
        F.when(value.rlike(_INTEGER_PATTERN), 1)
        .when(value.rlike(_DECIMAL_PATTERN), 2)
        .otherwise(3)
    )
    non_empty = text_values(raw_df, raw_df.columns).where("value != ''")
    stats = non_empty.groupBy("position").agg(
        F.max(type_index).alias("width"), F.count("*").alias("filled_count")
    )
    return _stats_by_column_name(
        stats, raw_df.columns, ["width", "filled_count"]
    ).select(
        "column_name",
        F.expr("position + 1 AS column_position"),
        name_at(_FIELD_TYPES, "width").alias("inferred_type"),
        "filled_count",
    )


def distinct_rows_with_counts(df: DataFrame) -> DataFrame:
    """Deduplicate on all columns, adding each row's number of occurrences as ``copy_count``."""
    return df.groupBy(*map(quote_identifier, df.columns)).agg(
        F.count("*").alias("copy_count")
    )


def preview(df: DataFrame, key: str, num_rows: int = 5) -> DataFrame:
    """Return the first rows by key, transposed to one row per column so that a wide table fits on screen."""
    # Finding the cutoff key first scans one column, and lets Parquet skip nearly all data in the others.
    cutoff_key = df.select(key).orderBy(key).limit(num_rows).agg(F.max(key)).first()[0]
    head_df = (
        df.where((F.col(key) <= cutoff_key) | F.col(key).isNull())
        .orderBy(key)
        .limit(num_rows)
    )
    head_df = head_df.select(
        F.struct(key, _to_string_array(df.columns).alias("cells")).alias("shown")
    )
    return (
        head_df.selectExpr("sort_array(collect_list(shown)).cells AS shown")
        .selectExpr("shown", f"explode(sequence(0, {len(df.columns) - 1})) AS position")
        .select(
            name_at(df.columns).alias("column_name"),
            F.expr("position + 1 AS column_position"),
            *(
                F.expr(f"get(shown, {index})[position] AS row_{index + 1}")
                for index in range(num_rows)
            ),
        )
    )
