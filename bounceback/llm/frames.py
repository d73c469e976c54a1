"""DataFrame helpers for isolating passthrough columns, joining on skewed keys, and configuring the session."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PASSTHROUGH = "carried"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def quoted_col(name: str) -> Column:
    """Return the column with this exact name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any column with the same name.

    The struct is expanded by a generator, so it is evaluated once no matter how its fields are selected or filtered.
    """
    fields = F.inline(F.array(struct_col))
    field_names = {name.lower() for name in df.select(fields).columns}
    return df.select(
        *(quoted_col(name) for name in df.columns if name.lower() not in field_names),
        fields,
    )


class IsolatedFrame:
    """A DataFrame wrapper that exposes only the columns an operator uses, to avoid name collisions.

    ``rows`` contains ``used_cols`` and ``derived_cols``, with all other columns packed into the ``carried`` struct.
    """

    def __init__(self, df: DataFrame, *used_cols: str, **derived_cols: Column):
        self._columns = df.columns
        self._fields = {
            name: f"c{index}"
            for index, name in enumerate(df.columns)
            if name not in used_cols
        }
        passthrough_cols = [
            quoted_col(name).alias(field) for name, field in self._fields.items()
        ]
        self.rows = df.select(
            *used_cols,
            *(value.alias(name) for name, value in derived_cols.items()),
            F.struct(*passthrough_cols or [F.lit(0).alias("nothing")]).alias(
                PASSTHROUGH
            ),
        )

    def result(
        self, df: DataFrame, *added_cols: str, without: tuple[str, ...] = ()
    ) -> DataFrame:
        """Restore the input columns in order, excluding ``without``, and append ``added_cols`` from ``df``."""
        excluded_cols = {name.lower() for name in (*added_cols, *without)}
        restored_cols = (
            (
                F.col(PASSTHROUGH)[self._fields[name]].alias(name)
                if name in self._fields
                else name
            )
            for name in self._columns
            if name.lower() not in excluded_cols
        )
        return df.select(*restored_cols, *added_cols)


@contextmanager
def text_job_settings(
    spark: SparkSession, arrow_batch_bytes: int | None = None
) -> Iterator[None]:
    """Configure the session for the operators in the block. Meant for entry points; operators never change settings.

    Within the block, shuffle files are deleted as soon as a step's result is materialized, rather than at the next
    garbage collection. The Arrow batch size stays set after the block because results are evaluated lazily.
    A tokenization task uses about ten times the batch size in memory. Neither setting affects the output rows.
    """
    if arrow_batch_bytes:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", arrow_batch_bytes)
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP, "false")
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def skew_join_totals(
    df: DataFrame, totals_df: DataFrame, key: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` with an aggregate that has one row per key, spreading hot keys across tasks.

    Adaptive query execution only splits a skewed join when both sides come directly from a shuffle, so the
    aggregate is rebalanced instead of reusing its existing partitioning.
    """
    return df.join(totals_df.hint("rebalance"), key, how)
