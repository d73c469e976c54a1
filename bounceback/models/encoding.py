"""Build the design matrix: unscaled numeric features followed by one-hot encoded categorical features.

Null and non-finite numbers become 0. Category values are matched exactly and ordered by code point; null
or unseen values encode as all zeros. MLlib's indexer and encoder are not used because they reject empty
strings, order values by UTF-16 code unit and hold every value on the driver. Here the vocabulary stays
in a table, slots are looked up with a join, and rows are sparse vectors, regardless of cardinality.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple, Self

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bounceback.columns import CATEGORIES, NUMERIC_FEATURES
from bounceback.functions.numbers import (
    double_array_literal,
    double_array,
    finite_or_zero,
    is_finite,
)
from bounceback.functions.text import quote_identifier
from bounceback.operators.frames import literal_frame, name_at, union_all, unpivot_array
from bounceback.operators.ordered import add_row_numbers
from bounceback.operators.profiling import text_values
from bounceback.operators.skew import fits_broadcast
from bounceback.session import locked_cached_property
from bounceback.sources.storage import staged

_STORED_COLUMNS = ("slot_index", "source_column", "category_value")
_SHORT_ROW_BYTES = 32


class SlotBlock(NamedTuple):
    """The contiguous slots of one source column. ``short_rows`` estimates size, counting long values as several rows."""

    column: str
    slots: range
    is_category: bool
    short_rows: int


@dataclass(frozen=True, eq=False)
class Encoder:
    """A feature encoder backed by a ``table`` of a model's slots on shared storage, with numeric slots first.

    The table has ``slot_index``, ``source_column``, ``category_value`` and ``slot_name``. The driver holds one
    ``SlotBlock`` per column and no category values. A fitted table is temporary, so ``save`` it for use in other jobs.
    """

    table: DataFrame
    blocks: tuple[SlotBlock, ...]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        numeric_cols: Sequence[str] = NUMERIC_FEATURES,
        categorical_cols: Sequence[str] = CATEGORIES,
    ) -> Self:
        """Learn the vocabulary from ``df``, keeping every category value regardless of frequency."""
        return cls._of(
            staged(
                build_vocabulary(df, numeric_cols, categorical_cols).select(
                    *_STORED_COLUMNS
                ),
                "slots",
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load an encoder written by ``save``. It continues to read its table from ``path``."""
        return cls._of(spark.read.parquet(path))

    @classmethod
    def _of(cls, stored_df: DataFrame) -> Self:
        slots_df = stored_df.withColumn(
            "slot_name", F.concat_ws("=", "source_column", "category_value")
        )
        column_stats_df = slots_df.groupBy("source_column").agg(
            F.min("slot_index"),
            F.max("slot_index") + 1,
            F.count("category_value") > 0,
            F.sum(F.ceil(F.octet_length("slot_name") / _SHORT_ROW_BYTES)),
        )
        blocks = (
            SlotBlock(column, range(start, stop), *rest)
            for column, start, stop, *rest in column_stats_df.collect()
        )
        return cls(slots_df, tuple(sorted(blocks, key=lambda block: block.slots.start)))

    def save(self, path: str) -> None:
        """Write the slot table to ``path`` as Parquet."""
        self.table.select(*_STORED_COLUMNS).write.parquet(path)

    @property
    def size(self) -> int:
        """The number of slots."""
        return sum(len(block.slots) for block in self.blocks)

    @property
    def columns(self) -> list[str]:
        """The source column names, in slot order."""
        return [block.column for block in self.blocks]

    @property
    def category_slots(self) -> dict[str, range]:
        """The slot index range of each categorical column with at least one value."""
        return {block.column: block.slots for block in self.blocks if block.is_category}

    @locked_cached_property
    def names(self) -> list[str]:
        """All slot names in order, for models that hold one term per slot on the driver. Otherwise use ``named``."""
        return [
            name
            for _, name in sorted(
                self.table.select("slot_index", "slot_name").collect()
            )
        ]

    def named(self, df: DataFrame) -> DataFrame:
        """Join on ``slot_index`` to add ``slot_name``, formatted as ``column`` or ``column=value``."""
        return df.join(self.table.select("slot_index", "slot_name"), "slot_index")

    def keeping(self, indexes: Iterable[int]) -> Self:
        """Return an encoder with only the given slots, reindexed in their current order."""
        index_map_df = literal_frame(
            self.table.sparkSession,
            enumerate(sorted(indexes)),
            "place int, slot_index int",
        )
        reindexed_df = self.table.join(index_map_df, "slot_index").withColumn(
            "slot_index", F.col("place")
        )
        return self._of(staged(reindexed_df.select(*_STORED_COLUMNS), "slots"))

    def encode(self, df: DataFrame, *keep: Column | str) -> DataFrame:
        """Return the ``keep`` columns and an MLlib ``features`` vector for each row. Row order is not preserved.

        The smallest category lookups share one broadcast, up to ``spark.bounceback.broadcastRows``. Each of
        the rest uses a shuffle join, where adaptive query execution splits skewed partitions.
        """
        numeric_cols = self._numeric_columns
        # The joins are much faster with numeric features packed into one vector than with separate columns.
        numeric_vector = array_to_vector(
            F.transform(double_array(numeric_cols), finite_or_zero)
        )
        df, passthrough_cols, slot_cols = self._with_slots(
            df, keep, _with_size_metadata(numeric_vector, "_numbers", len(numeric_cols))
        )
        if slot_cols:
            indicator_indexes = F.array(
                *(slot - len(numeric_cols) for slot in slot_cols)
            )
            num_indicators = self.size - len(numeric_cols)
            df = df.select(
                *passthrough_cols,
                "_numbers",
                _with_size_metadata(
                    _multi_hot_vector(indicator_indexes, num_indicators),
                    "_indicators",
                    num_indicators,
                ),
            )
        input_cols = ["_numbers"] * bool(numeric_cols) + ["_indicators"] * bool(
            slot_cols
        )
        assembled_df = VectorAssembler(
            inputCols=input_cols, outputCol="features"
        ).transform(df)
        return assembled_df.select(
            *passthrough_cols,
            _with_size_metadata(F.col("features"), "features", self.size),
        )

    def located(self, df: DataFrame, *keep: Column | str) -> DataFrame:
        """Encode as arrays instead of vectors: raw numeric values in ``_numbers``, category slots in ``_filled``.

        Null or unseen category values get slot index -1.
        """
        df, passthrough_cols, slot_cols = self._with_slots(
            df, keep, double_array(self._numeric_columns).alias("_numbers")
        )
        slot_indexes = F.array(
            *(F.coalesce(slot, F.lit(-1)) for slot in slot_cols)
        ).cast("array<int>")
        return df.select(*passthrough_cols, "_numbers", slot_indexes.alias("_filled"))

    @property
    def _numeric_columns(self) -> list[str]:
        return [block.column for block in self.blocks if not block.is_category]

    def _with_slots(
        self, df: DataFrame, keep: Sequence[Column | str], numeric_values: Column
    ) -> tuple[DataFrame, list[str], list[Column]]:
        """Join the lookups and return the result, the ``keep`` column names and each category's slot index column."""
        start_indexes = {
            column: slots.start for column, slots in self.category_slots.items()
        }
        join_keys = [
            _category_key(F.lit(column), F.col(quote_identifier(column))).alias(
                f"_key_{start}"
            )
            for column, start in start_indexes.items()
        ]
        df = df.select(*keep, numeric_values, *join_keys)
        passthrough_cols = [quote_identifier(name) for name in df.columns[: len(keep)]]
        for block, lookup_df in self._lookups():
            join_key = f"_key_{block.slots.start}"
            df = df.join(
                lookup_df.toDF(join_key, f"_slot_{block.slots.start}"), join_key, "left"
            )
        return (
            df,
            passthrough_cols,
            [F.col(f"_slot_{start}") for start in start_indexes.values()],
        )

    def _lookups(self) -> list[tuple[SlotBlock, DataFrame]]:
        """Pair each categorical block with its lookup table. Broadcasts go first to avoid shuffling their string keys."""

        def build_lookup(blocks: Sequence[SlotBlock]) -> DataFrame:
            slots_df = self.table.where(
                F.col("source_column").isin([block.column for block in blocks])
            )
            return slots_df.select(
                _category_key(F.col("source_column"), F.col("category_value")),
                "slot_index",
            )

        categorical_blocks = sorted(
            (block for block in self.blocks if block.is_category),
            key=lambda block: block.short_rows,
        )
        cumulative_sizes = accumulate(block.short_rows for block in categorical_blocks)
        broadcast_blocks = [
            block
            for block, total in zip(categorical_blocks, cumulative_sizes)
            if fits_broadcast(self.table.sparkSession, total)
        ]
        broadcast_df = F.broadcast(build_lookup(broadcast_blocks))
        return [
            (
                block,
                broadcast_df if block in broadcast_blocks else build_lookup([block]),
            )
            for block in categorical_blocks
        ]


def _category_key(column: Column, value: Column) -> Column:
    """Build a join key from a column name and value, length-prefixed to prevent collisions."""
    return F.concat(F.concat_ws(":", F.length(column), column), value.cast("string"))


def _with_size_metadata(vector: Column, name: str, size: int) -> Column:
    return vector.alias(name, metadata={"ml_attr": {"num_attrs": size}})


def _multi_hot_vector(indexes: Column, size: int) -> Column:
    """Build a sparse vector with 1 at each non-null index. Indexes must be ascending.

    Parsing JSON is the only way to construct a sparse vector in Spark SQL.
    """
    indexes_csv = F.array_join(indexes.cast("array<string>"), ",")
    values_csv = F.array_join(
        F.transform(indexes, lambda index: F.when(index.isNotNull(), "1")), ","
    )
    json_prefix = f'{{"vector":{{"type":0,"size":{size},"indices":['
    vector_json = F.concat(
        F.lit(json_prefix), indexes_csv, F.lit('],"values":['), values_csv, F.lit("]}}")
    )
    return F.from_json(
        vector_json, StructType().add("vector", VectorUDT()), {"mode": "FAILFAST"}
    )["vector"]


def active_entries() -> tuple[Column, Column]:
    """Return the slot indexes and values stored in ``features``. MLlib uses dense vectors when few slots are 0."""
    vector = F.unwrap_udt("features")
    return (
        F.coalesce(
            vector["indices"], F.transform(vector["values"], lambda _, index: index)
        ),
        vector["values"],
    )


def weighted_sum(weights: Sequence[float]) -> Column:
    """Compute the dot product of ``features`` and the per-slot ``weights``."""
    products = F.zip_with(
        *active_entries(),
        lambda index, value: double_array_literal(weights)[index] * value,
    )
    return F.aggregate(products, F.lit(0.0), lambda acc, product: acc + product)


def _explode_slots(
    df: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    *keep: str,
) -> DataFrame:
    """Unpivot to one row per finite, nonzero slot, with its ``position``, ``category_value`` and ``slot_value``."""
    feature_exprs = [
        ("string(NULL)", f"double({quote_identifier(name)})") for name in numeric_cols
    ]
    feature_exprs += [
        (quote_identifier(name), f"nvl2({quote_identifier(name)}, 1D, 0D)")
        for name in categorical_cols
    ]
    structs_sql = ", ".join(
        f"struct({category_expr} AS category_value, {value_expr} AS slot_value)"
        for category_expr, value_expr in feature_exprs
    )
    entries_df = unpivot_array(df, F.expr(f"array({structs_sql})"), *keep).select(
        *keep, "position", "value.*"
    )
    return entries_df.where(is_finite(F.col("slot_value")) & (F.col("slot_value") != 0))


def _index_slots(
    entries_df: DataFrame, numeric_cols: Sequence[str], categorical_cols: Sequence[str]
) -> DataFrame:
    """Count and index the slots in ``entries_df``. Every numeric feature gets a slot, even with no entries."""
    numeric_slots_df = literal_frame(
        entries_df.sparkSession,
        [(n, 0) for n in range(len(numeric_cols))],
        "position int, filled int",
    )
    occurrences_df = union_all(
        [
            entries_df.selectExpr("position", "category_value", "1 AS filled"),
            numeric_slots_df,
        ]
    )
    counts_df = occurrences_df.groupBy("position", "category_value").agg(
        F.sum("filled").alias("nonzero_count")
    )
    source_column = name_at([*numeric_cols, *categorical_cols])
    return add_row_numbers(
        counts_df, [], ["position", "category_value"], "slot_index"
    ).select(
        "position",
        F.col("slot_index").cast("int"),
        F.concat_ws("=", source_column, "category_value").alias("slot_name"),
        source_column.alias("source_column"),
        "category_value",
        "nonzero_count",
    )


def slot_table(
    train_df: DataFrame,
    numeric_cols: Sequence[str] = NUMERIC_FEATURES,
    categorical_cols: Sequence[str] = CATEGORIES,
) -> DataFrame:
    """Return the slots ``Encoder.fit`` would learn, with their nonzero row counts, for any vocabulary size."""
    return _index_slots(
        _explode_slots(train_df, numeric_cols, categorical_cols),
        numeric_cols,
        categorical_cols,
    ).drop("position")


def build_vocabulary(
    train_df: DataFrame,
    numeric_cols: Sequence[str] = NUMERIC_FEATURES,
    categorical_cols: Sequence[str] = CATEGORIES,
) -> DataFrame:
    """Build ``slot_table`` without counts. Reads only the categorical columns and tolerates duplicate rows."""
    values_df = text_values(train_df, categorical_cols).selectExpr(
        f"position + {len(numeric_cols)}", "value"
    )
    return _index_slots(
        values_df.toDF("position", "category_value"), numeric_cols, categorical_cols
    ).drop("nonzero_count")


def nonzero_entries(
    df: DataFrame,
    key: str,
    train_df: DataFrame,
    numeric_cols: Sequence[str] = NUMERIC_FEATURES,
    categorical_cols: Sequence[str] = CATEGORIES,
) -> DataFrame:
    """Return the sparse design matrix as one row per key and nonzero slot, for any number of slots.

    The vocabulary is staged first so Spark can use its file size to choose between a broadcast join
    and a shuffle join that splits skewed partitions.
    """
    join_key_exprs = ["position", "coalesce(category_value, '') AS text"]
    slots_df = staged(
        build_vocabulary(train_df, numeric_cols, categorical_cols).selectExpr(
            *join_key_exprs, "slot_index", "slot_name"
        ),
        "slots",
    )
    entries_df = _explode_slots(df, numeric_cols, categorical_cols, key).selectExpr(
        key, *join_key_exprs, "slot_value"
    )
    return entries_df.join(slots_df, ["position", "text"]).select(
        key, "slot_index", "slot_name", "slot_value"
    )
