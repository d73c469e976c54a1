"""DataFrame construction and reshaping helpers shared by reports."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bounceback.functions.text import sql_string_literal


class DuplicateKeyError(ValueError):
    """Raised when a key that must be unique has duplicate values."""


def literal_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation that is visible to the optimizer and needs no Python task."""
    struct_type, rows = StructType.fromDDL(schema), list(rows)
    columns = {
        name: [row[position] for row in rows]
        for position, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


def text_array(values: Iterable[str]) -> Column:
    """Build an ``array<string>`` literal."""
    return F.expr(
        f"CAST(array({', '.join(map(sql_string_literal, values))}) AS array<string>)"
    )


def name_at(names: Sequence[str], position_col: str = "position") -> Column:
    """Look up a name by 0-based position. Long-format tables store positions, which hash faster than names."""
    return text_array(names)[F.col(position_col)]


def unpivot_array(rows: DataFrame, values: Column, *id_cols: Column | str) -> DataFrame:
    """Explode an array into one row per element, with ``id_cols``, ``position`` and ``value``."""
    return rows.select(*id_cols, F.posexplode(values).alias("position", "value"))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def limit_per_partition(rows: DataFrame, count: int) -> DataFrame:
    """Scan only the first ``count`` rows of each partition. The DataFrame API does not expose ``LocalLimit``."""
    spark = rows.sparkSession
    jvm_sql = rows.sparkSession._jvm.org.apache.spark.sql
    limit = jvm_sql.catalyst.expressions.Literal(
        count, jvm_sql.types.DataTypes.IntegerType
    )
    plan = jvm_sql.catalyst.plans.logical.LocalLimit(
        limit, rows._jdf.queryExecution().analyzed()
    )
    return DataFrame(jvm_sql.classic.Dataset.ofRows(spark._jsparkSession, plan), spark)


def left_join_all(
    rows: DataFrame, key: str, right_dfs: Iterable[DataFrame]
) -> DataFrame:
    """Left join each DataFrame onto ``rows``. All joins use the same key, so ``rows`` is shuffled only once."""
    return reduce(
        lambda acc, right_df: acc.join(right_df, key, "left"), right_dfs, rows
    )


def fill_missing_groups(
    groups_df: DataFrame,
    expected: Iterable[Sequence],
    schema: str,
    zero_cols: Sequence[str],
) -> DataFrame:
    """Return one row per expected group. Missing groups get 0 in ``zero_cols`` and null elsewhere.

    Columns in both ``schema`` and ``groups_df`` are the join keys; the rest of ``schema`` are descriptive attributes.
    """
    expected_df = literal_frame(groups_df.sparkSession, expected, schema)
    join_keys = [name for name in expected_df.columns if name in groups_df.columns]
    return expected_df.join(groups_df, join_keys, "left").fillna(0, list(zero_cols))


def require_unique(rows: DataFrame, key: str) -> None:
    """Raise ``DuplicateKeyError`` if any key occurs more than once."""
    duplicate_key_count = rows.groupBy(key).count().where("count > 1").count()
    if duplicate_key_count:
        raise DuplicateKeyError(
            f"{duplicate_key_count} values of {key} occur more than once"
        )
