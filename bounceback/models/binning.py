"""Bin each stay's features into small integer codes, one per source column, for finding tree splits.

A numeric code is the bin index under MLlib's thresholds. A categorical code is the 1-based category index, or 0 for
none. Each row therefore needs one code per column, regardless of the number of one-hot slots.
"""

import sys
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, cloudpickle
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import Column, DataFrame, Row, SparkSession

from bounceback.models.encoding import Encoder, active_entries

# Pickle this module by value so that executors only need NumPy and Arrow installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum number of bins per feature for tree models.
MAX_BINS = 32
BLOCK_ROWS = 2**16
_ENTRY_COLUMNS = ("_slots", "_values")


class Binning(NamedTuple):
    """The thresholds, bin count, source column and base code of each slot, and the number of codes in each column."""

    thresholds: list[np.ndarray]
    bins: np.ndarray
    columns: np.ndarray
    bases: np.ndarray
    widths: np.ndarray
    numbers: int

    @property
    def code_type(self) -> np.dtype:
        """The smallest dtype that fits every code."""
        return np.min_scalar_type(self.widths.max())

    def codes(self, batch: pa.RecordBatch) -> np.ndarray:
        """Compute the bin codes (columns x rows) for a batch containing the ``entry_columns``."""
        slots, values = (batch[name].flatten().to_numpy() for name in _ENTRY_COLUMNS)
        row_indices = np.repeat(
            np.arange(len(batch)), batch["_slots"].value_lengths().to_numpy()
        )
        is_numeric = slots < self.numbers
        numeric_values = np.zeros((self.numbers, len(batch)))
        numeric_values[slots[is_numeric], row_indices[is_numeric]] = values[is_numeric]
        codes = np.zeros((len(self.widths), len(batch)), self.code_type)
        for slot, column in enumerate(numeric_values):
            codes[slot] = np.searchsorted(self.thresholds[slot], column)
        is_set = ~is_numeric & (values != 0)
        codes[self.columns[slots[is_set]], row_indices[is_set]] = (
            self.bases[slots[is_set]] + 1
        )
        return codes

    def located_codes(
        self, numeric_values: np.ndarray, active_slots: np.ndarray
    ) -> np.ndarray:
        """Compute the bin codes (columns x rows) from numeric values and active one-hot slots (-1 for none)."""
        bins = [
            np.searchsorted(self.thresholds[slot], column)
            for slot, column in enumerate(numeric_values)
        ]
        return np.array(
            [*bins, *np.where(active_slots < 0, 0, self.bases[active_slots] + 1)],
            self.code_type,
        )


def entry_columns() -> list[Column]:
    """Return the slot index and value columns of ``features`` that ``Binning.codes`` requires."""
    return [
        entries.alias(name)
        for entries, name in zip(active_entries(), _ENTRY_COLUMNS, strict=True)
    ]


def get_scala_object(spark: SparkSession, name: str):
    """Look up a Scala singleton object by its fully qualified name."""
    return getattr(getattr(spark._jvm, f"{name}$"), "MODULE$")


def _mllib_thresholds(df: DataFrame, seed: int) -> list[np.ndarray]:
    """Return the split thresholds MLlib would choose for each slot with this seed. Only its JVM API exposes them."""
    scala_object = partial(get_scala_object, df.sparkSession)
    regressor = DecisionTreeRegressor()
    strategy = scala_object(
        "org.apache.spark.mllib.tree.configuration.Strategy"
    ).defaultStrategy("Regression")
    strategy.setMaxBins(MAX_BINS)
    dataset_utils = scala_object("org.apache.spark.ml.util.DatasetUtils")
    instances = dataset_utils.extractInstances(
        regressor._java_obj, df._jdf, scala_object("scala.None")
    )
    metadata = scala_object(
        "org.apache.spark.ml.tree.impl.DecisionTreeMetadata"
    ).buildMetadata(instances, strategy)
    splits = scala_object("org.apache.spark.ml.tree.impl.RandomForest").findSplits(
        instances, metadata, seed
    )
    return [
        np.array([split.threshold() for split in slot_splits]) for slot_splits in splits
    ]


def build_binning(thresholds: list[np.ndarray], encoder: Encoder) -> Binning:
    """Build a ``Binning`` from the thresholds of each encoder slot."""
    blocks = encoder.blocks
    sizes = [len(block.slots) for block in encoder.blocks]
    bin_counts = np.array([len(slot_thresholds) + 1 for slot_thresholds in thresholds])
    return Binning(
        thresholds,
        bin_counts,
        np.repeat(np.arange(len(blocks)), sizes),
        np.concatenate([np.arange(size) for size in sizes]),
        np.array(
            [
                (
                    len(block.slots) + 1
                    if block.is_category
                    else bin_counts[block.slots.start]
                )
                for block in blocks
            ]
        ),
        sum(not block.is_category for block in blocks),
    )


def fit_binning(df: DataFrame, encoder: Encoder, seed: int) -> Binning:
    """Fit bins on a non-empty DataFrame with ``label`` and ``features`` columns."""
    return build_binning(_mllib_thresholds(df, seed), encoder)


def iter_binned_blocks(
    binning: Binning, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Bin the batches' ``entry_columns``, yielding (passthrough columns, codes) blocks of up to ``BLOCK_ROWS`` rows."""
    passthrough, codes = [], []
    for chunk in (
        batch[start : start + BLOCK_ROWS]
        for batch in batches
        for start in range(0, len(batch), BLOCK_ROWS)
    ):
        if sum(map(len, passthrough)) + len(chunk) > BLOCK_ROWS:
            yield pa.concat_batches(passthrough), np.hstack(codes)
            passthrough, codes = [], []
        passthrough.append(chunk.drop_columns(_ENTRY_COLUMNS))
        codes.append(binning.codes(chunk))
    if passthrough:
        yield pa.concat_batches(passthrough), np.hstack(codes)


def _serialize_blocks(
    binning: Binning, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Serialize each block as one binary row to avoid creating a Python object per input row."""
    for batch, codes in iter_binned_blocks(binning, batches):
        arrays = codes, batch["label"].to_numpy().astype(np.int8)
        yield pa.record_batch(
            [pa.array([array.tobytes()]) for array in arrays], names=["codes", "labels"]
        )


def _deserialize_block(
    code_type: np.dtype, packed: Row
) -> tuple[np.ndarray, np.ndarray]:
    labels = np.frombuffer(packed.labels, np.int8)
    return np.frombuffer(packed.codes, code_type).reshape(-1, len(labels)), labels


def to_binned_rdd(df: DataFrame, binning: Binning) -> RDD:
    """Convert each partition to blocks of bin codes and 0/1 labels, with at most ``BLOCK_ROWS`` rows per block."""
    packed_df = df.select("label", *entry_columns()).mapInArrow(
        partial(_serialize_blocks, binning), "codes binary, labels binary"
    )
    return packed_df.rdd.map(partial(_deserialize_block, binning.code_type))
