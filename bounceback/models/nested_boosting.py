"""Cross-validation of the booster on many nested feature sets, sharing each data pass among all models.

Ninety feature counts times four folds is 360 boosters. Fitting them one by one would scan the rows over a
hundred thousand times. Here all models share one pass per tree level: each task sums its rows' residuals below
each candidate threshold, Spark aggregates these histograms, and every model picks its splits from
its own feature set. Models with identical splits so far share histograms, models with a node in common
share its row selection, and only the smaller of two siblings is aggregated (histogram subtraction).

The trees match MLlib's ``GBTClassifier``: variance splits on the gradient of the log loss, with
the first tree fitted to the labels. Sums are integers, so results do not depend on partitioning. The rows
are cached as an RDD of numpy blocks to avoid query planning and conversion overhead on hundreds of passes.
"""

import math
import sys
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from bounceback.models.binning import MAX_BINS
from bounceback.models.boosting import summed
from bounceback.models.classifiers import EncodedSet, choose_fit_partitions
from bounceback.models.spec import ModelSpec
from bounceback.operators.frames import unpivot_array
from bounceback.operators.profiling import distributions
from bounceback.sources.storage import checkpoint_rows

# Pickle this module by value so that executors only need numpy and Arrow installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BLOCK_ROWS = 5000
_MOST_ROWS_PER_TASK = 40_000
# Small enough for the matrix multiplication operands to fit in the CPU cache.
_MATMUL_CHUNK_ROWS = 256
_RESIDUAL_SCALE = 2.0**20
_ROUNDS_PER_UPDATE = 4
_UPDATES_PER_CHECKPOINT = 6

# A block of rows: a bit-packed "value <= threshold" mask (thresholds x rows), labels of -1 and 1, fold
# numbers, and cached margins (models x rows).
Block = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


class FoldResult(NamedTuple):
    """The number of test rows and correct predictions in a fold."""

    tested: int
    right: int


class _ModelState(NamedTuple):
    """The state that tasks need for each distinct model."""

    test_folds: np.ndarray
    # Each model's row index into a block's cached margins.
    stored: np.ndarray
    # Trees added since the margins were cached, as level-order threshold indices and leaf values.
    recent: list[tuple[np.ndarray, np.ndarray]]


class _SharedNode(NamedTuple):
    """A node shared by several models: their test fold, and the thresholds and directions on its path from the root."""

    models: np.ndarray
    test_fold: int
    way: np.ndarray
    goes_right: np.ndarray


def _group_identical_rows(keys: np.ndarray) -> list[np.ndarray]:
    """Return the row indices for each distinct row of ``keys``."""
    groups = defaultdict(list)
    for index, key in enumerate(keys.tolist()):
        groups[tuple(key)].append(index)
    return list(map(np.array, groups.values()))


def _serialize_blocks(
    ranks: np.ndarray, thresholds: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Serialize each block as a single binary row to avoid creating a Python object per stay."""
    for chunk in (
        batch[i : i + _BLOCK_ROWS]
        for batch in batches
        for i in range(0, len(batch), _BLOCK_ROWS)
    ):
        values = chunk["slots"].flatten().to_numpy().reshape(len(chunk), -1)
        bits = np.packbits(values.T[ranks] <= thresholds[:, None], axis=1)
        arrays = (
            bits,
            chunk["label"].to_numpy(),
            chunk["fold"].to_numpy().astype(np.int32),
        )
        yield pa.record_batch(
            [pa.array([array.tobytes()]) for array in arrays],
            names=["bits", "labels", "folds"],
        )


def _deserialize_block(packed: Row) -> Block:
    labels = 2 * np.frombuffer(packed.labels) - 1
    bits = np.frombuffer(packed.bits, np.uint8).reshape(-1, math.ceil(len(labels) / 8))
    return (
        bits,
        labels,
        np.frombuffer(packed.folds, np.int32),
        np.zeros((1, len(labels))),
    )


def _below_threshold_mask(block: Block) -> np.ndarray:
    return np.unpackbits(block[0], axis=1, count=len(block[1])).view(bool)


def _leaf_indices(below: np.ndarray, splits: np.ndarray) -> np.ndarray:
    """Return each row's leaf index for each set of splits (sets x rows), numbering left children first."""
    node_masks = np.ones((len(splits), 1, below.shape[1]), bool)
    leaves = np.zeros(
        (len(splits), below.shape[1]), np.min_scalar_type(splits.shape[1])
    )
    while (num_nodes := node_masks.shape[1]) <= splits.shape[1]:
        goes_right = node_masks > below[splits[:, num_nodes - 1 : 2 * num_nodes - 1]]
        leaves += goes_right.any(axis=1) * leaves.dtype.type(num_nodes)
        node_masks = np.concatenate([node_masks > goes_right, goes_right], axis=1)
    return leaves


def _add_trees(
    margins: np.ndarray,
    trees: Sequence[tuple[np.ndarray, np.ndarray]],
    below: np.ndarray,
) -> np.ndarray:
    """Add the trees' leaf values to the margins in place. Models with identical splits share one traversal."""
    for splits, leaf_values in trees:
        groups = _group_identical_rows(splits)
        for group, leaves in zip(
            groups,
            _leaf_indices(below, splits[[group[0] for group in groups]]),
            strict=True,
        ):
            leaves = leaves.astype(np.intp)
            for model in group.tolist():
                margins[model] += leaf_values[model].take(leaves)
    return margins


def _node_histograms(
    models: _ModelState, nodes: Sequence[_SharedNode], is_first_tree: bool, block: Block
) -> np.ndarray:
    """Stack each node's histograms: training row counts below each threshold, then residual sums for each model."""
    (_, labels, folds, cached), below = block, _below_threshold_mask(block)
    margins = _add_trees(cached[models.stored], models.recent, below)
    below_by_row = np.ascontiguousarray(below.T)
    histograms = []
    for node in nodes:
        rows = np.flatnonzero(
            (folds != node.test_fold)
            & (below[node.way] != node.goes_right[:, None]).all(axis=0)
        )
        histograms.append(np.zeros((1 + len(node.models), len(below))))
        for chunk in (
            rows[i : i + _MATMUL_CHUNK_ROWS]
            for i in range(0, len(rows), _MATMUL_CHUNK_ROWS)
        ):
            chunk_margins = margins.take(node.models[:, None] * len(labels) + chunk)
            weights = np.ones((1 + len(chunk_margins), len(chunk)))
            weights[1:] = (
                labels[chunk]
                if is_first_tree
                else 2 * (labels[chunk] - np.tanh(chunk_margins))
            )
            weights[1:] *= _RESIDUAL_SCALE
            histograms[-1] += np.rint(weights) @ below_by_row[chunk].view(
                np.uint8
            ).astype(float)
    return np.vstack(histograms).astype(np.int64)


def _update_margins(models: _ModelState, block: Block) -> Block:
    return *block[:3], _add_trees(
        block[3][models.stored], models.recent, _below_threshold_mask(block)
    )


def _evaluate_test_folds(models: _ModelState, block: Block) -> np.ndarray:
    """Count the test rows and correct predictions for each model."""
    (_, labels, folds, cached), below = block, _below_threshold_mask(block)
    results = np.zeros((2, len(models.stored)), int)
    for group in _group_identical_rows(models.test_folds[:, None]):
        rows = np.flatnonzero(folds == models.test_folds[group[0]])
        trees = [
            (splits[group], leaf_values[group]) for splits, leaf_values in models.recent
        ]
        margins = _add_trees(
            cached[models.stored[group]].take(rows, axis=1),
            trees,
            below.take(rows, axis=1),
        )
        results[0, group], results[1, group] = len(rows), (
            (margins > 0) == (labels[rows] > 0)
        ).sum(axis=1)
    return results


def _candidate_splits(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return candidate splits as feature ranks and thresholds: distinct values if low-cardinality, else quantiles.

    The first candidate sends all rows left. It provides a node's totals and is the sentinel for "do not split".
    """
    crosses_quantile = f"{MAX_BINS} * (rows_before + row_count) div value_count > {MAX_BINS} * rows_before div value_count"
    candidates = distributions(unpivot_array(rows, F.col("slots"))).where(
        f"rows_before + row_count < value_count AND (distinct_count <= {MAX_BINS} OR {crosses_quantile})"
    )
    ranks, thresholds = zip(
        (0, math.inf),
        *sorted(candidates.select("position", "value").collect()),
        strict=True,
    )
    return np.array(ranks), np.array(thresholds)


def _split_gains(nodes: np.ndarray) -> np.ndarray:
    """Compute the reduction in squared error for each threshold, up to a constant factor per node."""
    counts, sums = nodes.astype(float)
    child_count_product = counts * (counts[..., :1] - counts)
    return (sums * counts[..., :1] - sums[..., :1] * counts) ** 2 / np.maximum(
        child_count_product, 1
    )


class _MultiBoosterTrainer:
    """Trains all models in lockstep. Identical models form a ``family``, with one representative in ``heads``."""

    def __init__(
        self, blocks: RDD, ranks: np.ndarray, counts: Sequence[int], spec: ModelSpec
    ):
        self.blocks = blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        self.ranks, self.spec = ranks, spec
        self.allowed = ranks < np.repeat(counts, spec.folds)[:, None]
        self.dice = np.random.default_rng(abs(spec.seed))
        test_folds = np.tile(np.arange(spec.folds), len(counts))
        self.models = _ModelState(test_folds, np.zeros(len(test_folds), int), [])
        self.trees: list[tuple[np.ndarray, np.ndarray]] = []
        self.rounds = 0
        self._regroup(test_folds[:, None])

    def add_tree(self) -> None:
        """Add one tree to every model, using one data pass per level."""
        splits, nodes = np.zeros((len(self.family), 0), int), None
        for _ in range(self.spec.depth):
            nodes = self._next_level(splits[self.heads], nodes)
            candidate_masks = enumerate(self._on_offer(nodes.shape[2]).swapaxes(0, 1))
            gains = (
                np.where(mask, _split_gains(nodes[:, :, i])[self.family], 0)
                for i, mask in candidate_masks
            )
            best = np.column_stack([node_gains.argmax(axis=1) for node_gains in gains])
            splits = np.hstack([splits, best])
            previous_family = self.family
            self._regroup(np.column_stack([previous_family, best]))
            nodes = nodes[:, previous_family[self.heads]]
        left = np.take_along_axis(nodes, best[None, self.heads, :, None], axis=3)[
            ..., 0
        ]
        counts, sums = np.concatenate([left, nodes[..., 0] - left], axis=2)[
            :, self.family
        ]
        weight = self.spec.learning_rate if self.rounds else 1.0
        self.trees.append(
            (splits, weight * sums / _RESIDUAL_SCALE / np.maximum(counts, 1))
        )
        self.models.recent.append(self.trees[-1])
        self.rounds += 1
        if self.rounds % _ROUNDS_PER_UPDATE == 0:
            self._store_margins()

    def test_results(self, blocks: RDD) -> np.ndarray:
        """Count test rows and correct predictions (2 x models). ``blocks`` must not have cached margins yet."""
        trees = [
            (splits[self.heads], leaf_values[self.heads])
            for splits, leaf_values in self.trees
        ]
        full_models = _ModelState(
            self.models.test_folds[self.heads], np.zeros(len(self.heads), int), trees
        )
        return summed(blocks, partial(_evaluate_test_folds, full_models))[
            :, self.family
        ]

    def _next_level(self, splits: np.ndarray, parents: np.ndarray | None) -> np.ndarray:
        """Build cumulative count and residual histograms (2 x families x nodes x thresholds), left children first."""
        num_nodes = max(1, (splits.shape[1] + 1) // 2)
        level_sizes = 2 ** np.arange(splits.shape[1].bit_length())
        is_right = np.zeros((len(splits), num_nodes), bool)
        if parents is not None:
            is_right = (
                2
                * np.take_along_axis(parents[0], splits[:, -num_nodes:, None], axis=2)[
                    ..., 0
                ]
                > parents[0, ..., 0]
            )
        models = self._distinct()
        positions = []
        nodes = []
        for position in range(num_nodes):
            paths = splits[:, level_sizes - 1 + position % level_sizes]
            goes_right = (
                position + num_nodes * is_right[:, position, None]
            ) & level_sizes > 0
            for group in _group_identical_rows(
                np.column_stack([models.test_folds, paths, goes_right])
            ):
                positions.append(position)
                nodes.append(
                    _SharedNode(
                        group,
                        models.test_folds[group[0]],
                        paths[group[0]],
                        goes_right[group[0]],
                    )
                )
        histograms = summed(
            self.blocks, partial(_node_histograms, models, nodes, self.rounds == 0)
        )
        smaller = np.zeros((2, len(splits), num_nodes, len(self.ranks)), np.int64)
        for position, node in zip(positions, nodes, strict=True):
            counts, sums, histograms = np.split(histograms, [1, 1 + len(node.models)])
            smaller[0, node.models, position], smaller[1, node.models, position] = (
                counts,
                sums,
            )
        if parents is None:
            return smaller
        left = np.where(is_right[..., None], parents - smaller, smaller)
        return np.concatenate([left, parents - left], axis=2)

    def _on_offer(self, nodes: int) -> np.ndarray:
        """Return a mask of candidate thresholds per model and node, from a random subset of the model's slots."""
        is_sampled = (
            self.dice.random((nodes, self.ranks.max() + 1)) < self.spec.slot_share
        )
        return self.allowed[:, None] & is_sampled[:, self.ranks]

    def _regroup(self, keys: np.ndarray) -> None:
        _, self.heads, self.family = np.unique(
            keys, axis=0, return_index=True, return_inverse=True
        )

    def _distinct(self) -> _ModelState:
        (test_folds, stored, recent), heads = self.models, self.heads
        return _ModelState(
            test_folds[heads],
            stored[heads],
            [(splits[heads], values[heads]) for splits, values in recent],
        )

    def _store_margins(self) -> None:
        """Apply the recent trees to the cached margins. Lost blocks are recomputed from the last checkpoint."""
        previous = self.blocks
        self.blocks = previous.map(partial(_update_margins, self._distinct())).persist(
            StorageLevel.MEMORY_AND_DISK_DESER
        )
        if self.rounds % (_ROUNDS_PER_UPDATE * _UPDATES_PER_CHECKPOINT) == 0:
            self.blocks.checkpoint()
        self.blocks.count()
        previous.unpersist()
        self.models = _ModelState(self.models.test_folds, self.family, [])


def cross_validate_nested(
    stays: EncodedSet,
    fold_number: Column,
    ranking: Sequence[int],
    counts: Sequence[int],
    spec: ModelSpec,
) -> list[list[FoldResult]]:
    """Cross-validate a booster on the top k slots for each k in ``counts``, returning per-fold results.

    ``ranking`` lists slot indices from best to worst, and ``fold_number`` is an expression over the key column.
    The boosters train on a random sample of at most ``spec.most_fit_rows`` stays, but every stay is evaluated.
    """
    if not stays.size:
        return [[FoldResult(0, 0)] * spec.folds for _ in counts]
    top_slots = F.expr(
        f"array({', '.join(f'slots[{index}]' for index in ranking[: max(counts)])})"
    )

    def prepare_rows(data: EncodedSet) -> DataFrame:
        rows = data.rows.select(
            vector_to_array("features").alias("slots"),
            "label",
            fold_number.alias("fold"),
        )
        min_partitions = min(
            choose_fit_partitions(spec.folds * data.size),
            rows.sparkSession.sparkContext.defaultParallelism,
        )
        return rows.repartition(
            max(min_partitions, math.ceil(data.size / _MOST_ROWS_PER_TASK))
        ).withColumn("slots", top_slots)

    train_rows = checkpoint_rows(
        prepare_rows(stays.at_most(spec.most_fit_rows, spec.seed))
    )
    ranks, thresholds = _candidate_splits(train_rows)

    def to_blocks(rows: DataFrame) -> RDD:
        packed = rows.mapInArrow(
            partial(_serialize_blocks, ranks, thresholds),
            "bits binary, labels binary, folds binary",
        )
        return packed.rdd.map(_deserialize_block)

    test_rows = prepare_rows(stays) if stays.size > spec.most_fit_rows else train_rows
    trainer = _MultiBoosterTrainer(to_blocks(train_rows), ranks, counts, spec)
    try:
        for _ in range(spec.rounds):
            trainer.add_tree()
        results = (
            trainer.test_results(to_blocks(test_rows))
            .T.reshape(len(counts), spec.folds, 2)
            .tolist()
        )
    finally:
        trainer.blocks.unpersist()
    return [[FoldResult(*fold) for fold in folds] for folds in results]
