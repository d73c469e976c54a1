"""Vectorized batch scoring. Building an MLlib vector per stay costs far more than evaluating the trees."""

import re
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from bounceback.models.binning import BLOCK_ROWS
from bounceback.models.encoding import Encoder

# Pickle this module by value so that executors only need numpy and Arrow installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


class Scorer(NamedTuple):
    """``votes`` maps numeric features and one-hot slots (columns x stays) to raw scores for ``probability``."""

    votes: Callable[[np.ndarray, np.ndarray], np.ndarray]
    probability: Callable[[str], Column] = F.col


def _evaluate_tree(
    node: tuple | np.integer, numbers: np.ndarray, filled: np.ndarray
) -> np.ndarray:
    if not isinstance(node, tuple):
        return node
    column, slot, threshold, *children = node
    values = (
        numbers[column]
        if column < len(numbers)
        else filled[column - len(numbers)] == slot
    )
    left, right = (_evaluate_tree(child, numbers, filled) for child in children)
    return left + (values > threshold) * (right - left)


def _predict_margins(
    trees: Sequence[tuple], numbers: np.ndarray, filled: np.ndarray
) -> np.ndarray:
    margins = np.zeros(numbers.shape[1])
    for root, leaf_values in trees:
        margins += leaf_values.take(_evaluate_tree(root, numbers, filled))
    return margins


def booster_scorer(model: GBTClassificationModel, encoder: Encoder) -> Scorer:
    """Build a scorer by parsing the booster's ``toDebugString``, which lists each tree's nodes in pre-order."""
    columns = [
        column for column, block in enumerate(encoder.blocks) for _ in block.slots
    ]

    def parse_tree(tree: str, weight: float) -> tuple:
        nodes = _NODE_PATTERN.finditer(tree)
        leaf_values = []
        index_type = np.min_scalar_type(tree.count("Predict")).type

        def parse_node() -> tuple | np.integer:
            slot, threshold, prediction = next(nodes).groups()
            if slot:
                return (
                    columns[int(slot)],
                    int(slot),
                    float(threshold),
                    parse_node(),
                    parse_node(),
                )
            leaf_values.append(weight * float(prediction))
            return index_type(len(leaf_values) - 1)

        return parse_node(), np.array(leaf_values)

    trees = list(
        map(parse_tree, model.toDebugString.split("\n  Tree ")[1:], model.treeWeights)
    )
    return Scorer(
        partial(_predict_margins, trees),
        lambda margin: 1 - 1 / (1 + F.exp(2 * F.col(margin))),
    )


def _group_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    block = []
    for batch in filter(len, batches):
        if block and sum(map(len, block)) + len(batch) > BLOCK_ROWS:
            yield block
            block = []
        block.append(batch)
    if block:
        yield block


def _to_matrix(block: Sequence[pa.RecordBatch], column: str) -> np.ndarray:
    parts = [
        batch[column].flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
        for batch in block
    ]
    return np.hstack([part.T.copy() for part in parts])


def _score_batches(
    models: Mapping[str, Callable], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in _group_batches(batches):
        numeric_values = _to_matrix(block, "_numbers")
        active_slots = _to_matrix(block, "_filled")
        numeric_values[~np.isfinite(numeric_values)] = 0
        scored = pa.Table.from_batches(block).drop_columns("_numbers")
        for name, predict in models.items():
            scored = scored.append_column(
                name, pa.array(predict(numeric_values, active_slots))
            )
        yield from scored.drop_columns("_filled").to_batches()


def predict_probabilities(
    scorers: Mapping[str, Scorer],
    encoder: Encoder,
    rows: DataFrame,
    keep: Sequence[str],
) -> DataFrame:
    """Score rows in one pass, returning the ``keep`` columns and the probability of label 1 per named scorer."""
    schema = StructType(
        [
            *rows.select(*keep).schema,
            *(StructField(name, DoubleType()) for name in scorers),
        ]
    )
    models = {name: scorer.votes for name, scorer in scorers.items()}
    scored = encoder.located(rows, *keep).mapInArrow(
        partial(_score_batches, models), schema
    )
    return scored.withColumns(
        {name: scorer.probability(name) for name, scorer in scorers.items()}
    )
