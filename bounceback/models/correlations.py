"""Correlations between slots and numeric features, used to spot features that may share importance."""

import sys
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bounceback.functions.numbers import double_array_literal, double_array
from bounceback.operators.frames import literal_frame, name_at
from bounceback.sources.storage import staged

# Pickle this module's functions by value so executors only need NumPy and Arrow installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SCHEMA = "slot_name string, max_correlation double"
_COLUMN_STATS_SCHEMA = (
    "position bigint, rows bigint, low double, high double, total double"
)
_CROSS_PRODUCTS_SCHEMA = "position int, value string, rows bigint, sums array<double>"


def _to_numeric_matrix(batch: pa.RecordBatch) -> np.ndarray:
    matrix = batch[0].flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
    return np.where(np.isfinite(matrix), matrix, 0)


def _compute_column_stats(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for matrix in map(_to_numeric_matrix, filter(len, batches)):
        (num_rows, num_cols), mins = matrix.shape, matrix.min(axis=0)
        stats = {
            "low": mins,
            "high": matrix.max(axis=0),
            "total": num_rows * mins + (matrix - mins).sum(axis=0),
        }
        yield pa.record_batch(
            {
                "position": np.arange(num_cols),
                "rows": np.full(num_cols, num_rows),
                **stats,
            }
        )


def _build_cross_product_batch(
    positions: np.ndarray, values: pa.Array, row_counts: np.ndarray, sums: np.ndarray
) -> pa.RecordBatch:
    sum_lists = pa.ListArray.from_arrays(
        np.arange(len(sums) + 1) * sums.shape[1], sums.ravel()
    )
    columns = [positions.astype(np.int32), values, row_counts, sum_lists]
    return pa.record_batch(columns, names=["position", "value", "rows", "sums"])


def _compute_cross_products(
    means: np.ndarray, spans: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each slot's cross products with the centred, scaled features. Numeric features use negative positions."""
    for batch in filter(len, batches):
        centred = ((_to_numeric_matrix(batch) - means) / spans).T.copy()
        numeric_positions = np.arange(-len(centred), 0)
        yield _build_cross_product_batch(
            numeric_positions,
            pa.nulls(len(numeric_positions), pa.string()),
            np.full(len(numeric_positions), len(batch)),
            centred @ centred.T,
        )
        for position, category in enumerate(batch.columns[1:]):
            encoded = category.dictionary_encode(null_encoding="encode")
            codes = encoded.indices.to_numpy().astype(np.intp)
            sums = np.column_stack([np.bincount(codes, feature) for feature in centred])
            yield _build_cross_product_batch(
                np.full(len(sums), position),
                encoded.dictionary,
                np.bincount(codes),
                sums,
            )


def compute_max_correlations(
    stays: DataFrame, numeric_cols: Sequence[str], categorical_cols: Sequence[str]
) -> DataFrame:
    """Compute each slot's maximum absolute Pearson correlation with any other numeric feature, ignoring constants.

    ``stays`` is read twice and must be deduplicated and materialised. An indicator's correlations are derived from
    the sums of the centred features over its own rows, so the cost does not grow with category cardinality.
    """
    stats_by_feature = (
        stays.select(double_array(numeric_cols).alias("_numbers"))
        .mapInArrow(_compute_column_stats, _COLUMN_STATS_SCHEMA)
        .groupBy("position")
    )
    stats_df = stats_by_feature.agg(
        *map(
            F.expr,
            ("sum(rows)", "sum(total) / sum(rows)", "max(high) - min(low) AS span"),
        )
    )
    if not (nonconstant_stats := sorted(stats_df.where("span > 0").collect())):
        return literal_frame(stays.sparkSession, [], _SCHEMA)
    positions, (num_rows, *_), means, spans = zip(*nonconstant_stats, strict=True)
    nonconstant_cols = [numeric_cols[position] for position in positions]

    features_df = stays.select(
        double_array(nonconstant_cols).alias("_numbers"),
        *(F.col(name).cast("string") for name in categorical_cols),
    )
    batch_products_df = features_df.mapInArrow(
        partial(_compute_cross_products, np.array(means), np.array(spans)),
        _CROSS_PRODUCTS_SCHEMA,
    )
    sums = F.expr(
        f"array({', '.join(f'sum(sums[{n}])' for n in range(len(nonconstant_cols)))}) AS sums"
    )
    products_df = staged(
        batch_products_df.groupBy("position", "value").agg(
            F.sum("rows").alias("rows"), sums
        ),
        "products",
    )

    gram_matrix = np.array(
        [
            feature_sums
            for _, feature_sums in sorted(
                products_df.where("position < 0").select("position", "sums").collect()
            )
        ]
    )
    norms = np.sqrt(gram_matrix.diagonal())
    max_correlations = (
        np.abs((gram_matrix - np.diag(gram_matrix.diagonal())) / np.outer(norms, norms))
        .max(axis=1)
        .clip(max=1)
    )
    numeric_correlations = (
        zip(nonconstant_cols, max_correlations.tolist(), strict=True)
        if len(nonconstant_cols) > 1
        else []
    )

    max_scaled_sum = F.array_max(
        F.zip_with(
            "sums",
            double_array_literal(norms.tolist()),
            lambda total, norm: F.abs(total) / norm,
        )
    )
    indicator_norm = F.sqrt(F.col("rows") * (1 - F.col("rows") / num_rows))
    indicator_correlations_df = products_df.where(
        F.col("value").isNotNull() & (F.col("rows") < num_rows)
    ).select(
        F.concat_ws("=", name_at(categorical_cols), "value"),
        F.least(max_scaled_sum / indicator_norm, F.lit(1.0)),
    )
    return literal_frame(stays.sparkSession, numeric_correlations, _SCHEMA).union(
        indicator_correlations_df
    )
