"""Train the same trees as MLlib's ``GBTClassifier`` with fewer, cheaper passes over the data.

MLlib scans every feature slot of every row and shuffles the histograms once per tree level. This module bundles several
columns into each code and builds a histogram only for the smaller of two siblings. Each pass also speculatively builds
histograms for nodes that earlier rounds suggest will be split next, which often avoids the passes for deeper levels.
Speculation only affects when a histogram is built: every split uses the current round's histograms over all rows.

Thresholds, feature subsampling and the model class come from MLlib, so the trees match until rounding error in MLlib
decides a tie or a node's purity. Histograms hold integers, so they do not depend on partitioning.
"""

import json
import math
import sys
from collections import ChainMap
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import cache, partial, reduce
from itertools import count

import numpy as np
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession

from bounceback.models.binning import (
    Binning,
    to_binned_rdd,
    fit_binning,
    get_scala_object,
)
from bounceback.models.encoding import Encoder
from bounceback.models.spec import ModelSpec
from bounceback.sources.storage import get_checkpoint_folder

# Pickle this module by value so that executors only need NumPy and Arrow installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_BUNDLE_CODES = 1024
_MIN_ROWS_PER_TASK = 40_000
_MOST_ROWS_PER_TASK = 1_000_000
_SUMS_PER_MERGE = 32
_ROUNDS_PER_UPDATE = 12
_UPDATES_PER_CHECKPOINT = 9
_GUESSED_ROOTS = 3
_MAX_CACHED_SUMS = 2_000_000

# A node is identified by its path from the root, as (split index, is_right) pairs.
Node = tuple[tuple[int, bool], ...]
# A split condition (bundle, modulus, start, stop). A row goes right if start <= codes[bundle] % modulus < stop.
Test = tuple[int, int, int, int]
# A block of rows: bundled codes (bundles x rows), -1/+1 labels and cached margins.
Block = tuple[np.ndarray, np.ndarray, np.ndarray]
# A tree as sent to tasks: nested (test, left, right) tuples ending in leaf indices, and each leaf's margin increment.
TreeUpdate = tuple[tuple | int, np.ndarray]


def choose_pass_partitions(spark: SparkSession, rows: int) -> int:
    """Choose a partition count for hundreds of short passes: one wave of tasks, within the rows-per-task limits."""
    parallelism = min(spark.sparkContext.defaultParallelism, rows // _MIN_ROWS_PER_TASK)
    return max(1, parallelism, math.ceil(rows / _MOST_ROWS_PER_TASK))


def _plan_feature_bundles(widths: Iterable[int]) -> list[list[tuple[int, int]]]:
    """Group (column, width) pairs into bundles with a joint cardinality low enough to aggregate as one column."""
    bundles: list[list[tuple[int, int]]] = []
    for column, width in sorted(enumerate(widths), key=lambda pair: -pair[1]):
        candidates = (
            bundle
            for bundle in bundles
            if width * math.prod(w for _, w in bundle) <= _MAX_BUNDLE_CODES
        )
        if (bundle := next(candidates, None)) is None:
            bundles.append(bundle := [])
        bundle.append((column, width))
    return bundles


def _bundle_block(
    bundles: Sequence[Sequence[tuple[int, int]]], block: tuple[np.ndarray, np.ndarray]
) -> Block:
    codes, labels = block
    bundled = np.zeros(
        (len(bundles), len(labels)), np.promote_types(codes.dtype, np.uint16)
    )
    for bundle_codes, bundle in zip(bundled, bundles, strict=True):
        for column, width in bundle:
            bundle_codes *= width
            bundle_codes += codes[column]
    return bundled, 2 * labels - 1, np.zeros(len(labels))


def _goes_right(codes: np.ndarray, test: Test) -> np.ndarray:
    bundle, modulus, start, stop = test
    # Floor division is many times faster than modulo in NumPy.
    remainder = codes[bundle] - codes[bundle] // modulus * modulus
    return (remainder >= start) & (remainder < stop)


def _leaf_indices(
    goes_right: Callable[[Test], np.ndarray], subtree: tuple | int, kind: type
) -> np.ndarray:
    if isinstance(subtree, int):
        return kind(subtree)
    left, right = (_leaf_indices(goes_right, child, kind) for child in subtree[1:])
    return left + goes_right(subtree[0]).view(np.uint8) * (right - left)


def _update_margins(recent: Sequence[TreeUpdate], block: Block) -> Block:
    codes, labels, margins = block
    goes_right = cache(partial(_goes_right, codes))
    for tree, leaf_values in recent:
        margins = margins + leaf_values.take(
            _leaf_indices(goes_right, tree, np.min_scalar_type(len(leaf_values)).type)
        )
    return codes, labels, margins


def _residuals(
    recent: Sequence[TreeUpdate] | None, scale: float, block: Block
) -> np.ndarray:
    _, labels, margins = _update_margins(recent or [], block)
    return np.rint(
        (labels if recent is None else 2 * (labels - np.tanh(margins))) * scale
    )


def _build_histograms(
    bundles: Sequence[Sequence[tuple[int, int]]],
    recent: Sequence[TreeUpdate] | None,
    scale: float,
    nodes: Sequence[tuple[Sequence[tuple[Test, bool]], bool]],
    block: Block,
) -> np.ndarray:
    """Aggregate row counts and scaled residuals by each column's codes (nodes x 2 x codes).

    ``recent`` is None for the first tree. Each node has a flag for whether to count its rows, since counts do not
    change between rounds.
    """
    codes, labels, margins = block
    goes_right = cache(partial(_goes_right, codes))
    # Unless the pass includes the root, residuals are only needed for rows in the requested nodes.
    residuals = (
        None if all(path for path, _ in nodes) else _residuals(recent, scale, block)
    )
    bundle_histograms = [
        np.zeros((len(nodes), 2, math.prod(width for _, width in bundle)))
        for bundle in bundles
    ]
    for node_idx, (path, needs_counts) in enumerate(nodes):
        node_codes, node_residuals = codes, residuals
        if path:
            masks = (
                goes_right(test) if is_right else ~goes_right(test)
                for test, is_right in path
            )
            row_indices = np.flatnonzero(reduce(np.logical_and, masks))
            node_codes = codes.take(row_indices, axis=1)
            if residuals is None:
                node_residuals = _residuals(
                    recent,
                    scale,
                    (node_codes, labels.take(row_indices), margins.take(row_indices)),
                )
            else:
                node_residuals = residuals.take(row_indices)
        for histogram, bundle_codes in zip(bundle_histograms, node_codes, strict=True):
            bundle_codes = bundle_codes.astype(np.intp)
            histogram[node_idx, 1] = np.bincount(
                bundle_codes, node_residuals, histogram.shape[2]
            )
            if needs_counts:
                histogram[node_idx, 0] = np.bincount(
                    bundle_codes, minlength=histogram.shape[2]
                )
    by_column = {}
    for histogram, bundle in zip(bundle_histograms, bundles, strict=True):
        for column, width in bundle:
            histogram = histogram.reshape(len(nodes), 2, width, -1)
            by_column[column], histogram = histogram.sum(axis=3), histogram.sum(axis=2)
    return np.concatenate(
        [by_column[column] for column in sorted(by_column)], axis=2
    ).astype(np.int64)


class _NodeHistogram:
    """A node's row count and residual sum, in ``total`` and to the ``right`` of each split, with each split's gain."""

    def __init__(self, total: np.ndarray, right: np.ndarray):
        self.total, self.right = total, right
        (n_left, sum_left), (n_right, sum_right) = (total[:, None] - right).astype(
            float
        ), right.astype(float)
        self.gains = (sum_right * n_left - sum_left * n_right) ** 2 / np.maximum(
            n_left * n_right * total[0], 1
        )

    def side(self, split: int, is_right: bool) -> np.ndarray:
        """Return the row count and residual sum on one side of a split."""
        return (
            self.right[:, split].copy()
            if is_right
            else self.total - self.right[:, split]
        )


class _Booster:
    """Training state: the fitted trees and the data blocks with their margins. A split is one threshold of one slot."""

    def __init__(self, rows: DataFrame, size: int, binning: Binning, spec: ModelSpec):
        self.spark = rows.sparkSession
        self.spec = spec
        self.slot_count = len(binning.thresholds)
        # Residuals lie in [-4, 4]. This scale keeps per-block sums exact as doubles and all sums within 64 bits.
        self.scale = 2.0 ** min(34, 60 - size.bit_length())
        self.bundles = _plan_feature_bundles(binning.widths.tolist())
        self._list_cuts(binning)
        # Per tree: each node's row count and residual sum, and each internal node's split index and gain.
        self.trees: list[
            tuple[dict[Node, np.ndarray], dict[Node, tuple[int, float]]]
        ] = []
        self.recent: list[TreeUpdate] = []
        self.earlier: dict[Node, _NodeHistogram] = {}
        binned_rdd = to_binned_rdd(
            rows.coalesce(choose_pass_partitions(self.spark, size)), binning
        )
        self.blocks = self._stored(binned_rdd.map(partial(_bundle_block, self.bundles)))

    def _list_cuts(self, binning: Binning) -> None:
        counts = [len(slot_thresholds) for slot_thresholds in binning.thresholds]
        self.slots, self.thresholds = np.repeat(
            np.arange(self.slot_count), counts
        ), np.concatenate(binning.thresholds)
        columns = binning.columns[self.slots]
        starts = (
            binning.bases[self.slots]
            + np.concatenate([np.arange(num_splits) for num_splits in counts])
            + 1
        )
        stops = np.where(
            self.slots < binning.numbers, binning.widths[columns], starts + 1
        )
        offsets = (np.cumsum(binning.widths) - binning.widths)[columns]
        self.first_width, self.starts, self.stops = (
            binning.widths[0],
            offsets + starts,
            offsets + stops,
        )
        column_layout = {}
        for bundle_idx, bundle in enumerate(self.bundles):
            modulus = math.prod(width for _, width in bundle)
            for column, width in bundle:
                column_layout[column] = bundle_idx, modulus, modulus // width
                modulus //= width
        self.tests: list[Test] = []
        for column, start, stop in zip(
            columns.tolist(), starts.tolist(), stops.tolist(), strict=True
        ):
            bundle_idx, modulus, stride = column_layout[column]
            self.tests.append((bundle_idx, modulus, start * stride, stop * stride))

    def _stored(self, blocks: RDD) -> RDD:
        """Persist and periodically checkpoint the blocks. Lost blocks are recomputed from the last checkpoint."""
        blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        if len(self.trees) % (_ROUNDS_PER_UPDATE * _UPDATES_PER_CHECKPOINT) == 0:
            get_checkpoint_folder(self.spark)
            blocks.checkpoint()
        blocks.count()
        return blocks

    def add_tree(self, get_candidates: Callable[[int], np.ndarray]) -> None:
        """Fit the next tree. ``get_candidates(n)`` returns the nth node's candidate splits in tie-breaking order."""
        if len(self.recent) == _ROUNDS_PER_UPDATE:
            previous_blocks = self.blocks
            self.blocks, self.recent = (
                self._stored(
                    previous_blocks.map(partial(_update_margins, self.recent))
                ),
                [],
            )
            previous_blocks.unpersist()
        current: dict[Node, _NodeHistogram] = {}
        while True:
            best_splits, visited = self._choose(current, get_candidates)
            if all(node in current for node in visited):
                break
            histograms = ChainMap(current, self.earlier)
            root_splits = (
                self._likely_roots(get_candidates(0))
                if self.earlier and not current
                else [None]
            )
            pending = [
                node
                for split in root_splits
                for node in self._choose(histograms, get_candidates, split)[1]
                if node not in current
            ]
            self._sum_up(pending, histograms)
        totals = {
            (*node, (split, side)): current[node].side(split, side)
            for node, split in best_splits.items()
            for side in (0, 1)
        }
        splits = {
            node: (split, current[node].gains[split])
            for node, split in best_splits.items()
        }
        self.trees.append((totals | {(): current[()].total}, splits))
        self.recent.append(self._last_steps())
        cache_entries = [
            *(
                (node, histogram)
                for node, histogram in self.earlier.items()
                if node not in current
            ),
            *current.items(),
        ]
        self.earlier = dict(
            cache_entries[
                -max(len(current), _MAX_CACHED_SUMS // (3 * len(self.slots) + 3)) :
            ]
        )

    def _choose(
        self,
        histograms: Mapping[Node, _NodeHistogram],
        get_candidates: Callable[[int], np.ndarray],
        root_split: int | None = None,
    ) -> tuple[dict[Node, int], list[Node]]:
        """Return the best splits given the available histograms, and the visited nodes in MLlib's traversal order."""
        best_splits, visited, level = {}, [], [()]
        while level:
            children = []
            for node in level:
                visited.append(node)
                if node not in histograms or len(node) == self.spec.depth:
                    continue
                histogram = histograms[node]
                candidates = (
                    get_candidates(len(visited) - 1)
                    if node or root_split is None
                    else [root_split]
                )
                if not (gains := histogram.gains[candidates]).any():
                    continue
                split = best_splits[node] = int(candidates[gains.argmax()])
                if len(node) + 1 < self.spec.depth:
                    impure_sides = (
                        side
                        for side in (False, True)
                        if not self._is_pure(*histogram.side(split, side))
                    )
                    children += [(*node, (split, side)) for side in impure_sides]
            level = children[::-1]
        return best_splits, visited

    def _is_pure(self, stays: int, residual_sum: int) -> bool:
        return stays == 1 or (
            not self.trees and abs(residual_sum) == stays * self.scale
        )

    def _likely_roots(self, candidates: np.ndarray) -> list[int | None]:
        """Return the root splits with the highest gain in the previous round, at most one per slot."""
        ranked = candidates[
            np.argsort(-self.earlier[()].gains[candidates], kind="stable")
        ]
        first_indices = np.sort(np.unique(self.slots[ranked], return_index=True)[1])
        return ranked[first_indices[:_GUESSED_ROOTS]].tolist() or [None]

    def _sum_up(self, pending: Sequence[Node], histograms: ChainMap) -> None:
        """Add this round's histograms for the pending nodes and their siblings in one pass. Parents must come first."""

        def get_smaller_sibling(node: Node) -> Node:
            parent, (split, _) = histograms[node[:-1]], node[-1]
            return (
                *node[:-1],
                (split, bool(2 * parent.right[0, split] < parent.total[0])),
            )

        nodes = list(
            dict.fromkeys(node and get_smaller_sibling(node) for node in pending)
        )
        node_specs = [
            (
                [(self.tests[split], side) for split, side in node],
                node not in histograms,
            )
            for node in nodes
        ]
        per_block = partial(
            _build_histograms,
            self.bundles,
            self.recent if self.trees else None,
            self.scale,
            node_specs,
        )
        for node, prefix_sums in zip(
            nodes, summed(self.blocks, per_block).cumsum(axis=2), strict=True
        ):
            total = prefix_sums[:, self.first_width - 1].copy()
            right = prefix_sums[:, self.stops - 1] - prefix_sums[:, self.starts - 1]
            if node in histograms:
                total[0], right[0] = (
                    histograms[node].total[0],
                    histograms[node].right[0],
                )
            histograms[node] = _NodeHistogram(total, right)
            if node:
                parent, (split, side) = histograms[node[:-1]], node[-1]
                histograms[(*node[:-1], (split, not side))] = _NodeHistogram(
                    parent.total - total, parent.right - right
                )

    def _weight(self, tree_idx: int) -> float:
        return float(self.spec.learning_rate) if tree_idx else 1.0

    def _last_steps(self) -> TreeUpdate:
        (totals, splits), leaf_values = self.trees[-1], []

        def build_subtree(node: Node) -> tuple | int:
            if node in splits:
                split = splits[node][0]
                return (
                    self.tests[split],
                    build_subtree((*node, (split, False))),
                    build_subtree((*node, (split, True))),
                )
            leaf_values.append(totals[node][1] / self.scale / totals[node][0])
            return len(leaf_values) - 1

        return build_subtree(()), self._weight(len(self.trees) - 1) * np.array(
            leaf_values
        )

    def offers(self) -> Iterator[Callable[[int], np.ndarray]]:
        """Yield a function per round that returns the nth visited node's candidate splits under MLlib's subsampling."""
        jvm = self.spark._jvm
        subset_size = math.ceil(self.spec.slot_share * self.slot_count)
        new_rng = jvm.java.util.Random
        to_string = jvm.java.util.Arrays.toString
        sample = jvm.org.apache.spark.util.random.SamplingUtils.reservoirSampleAndCount
        slots = get_scala_object(self.spark, "scala.collection.immutable.Range").apply(
            0, self.slot_count
        )
        int_tag = jvm.scala.reflect.ClassTag.Int()

        def get_candidates(rng, seeds: list[int], node_idx: int) -> np.ndarray:
            seeds += [rng.nextLong() for _ in range(len(seeds), node_idx + 1)]
            ranks = np.full(self.slot_count, subset_size)
            ranks[
                json.loads(
                    to_string(
                        sample(
                            slots.iterator(), subset_size, seeds[node_idx], int_tag
                        )._1()
                    )
                )
            ] = range(subset_size)
            return np.argsort(ranks[self.slots], kind="stable")[
                : np.sum(ranks[self.slots] < subset_size)
            ]

        all_splits = np.arange(len(self.slots))
        for seed in count(self.spec.seed):
            yield (
                cache(partial(get_candidates, new_rng(seed), []))
                if subset_size < self.slot_count
                else lambda _: all_splits
            )

    def model(self) -> GBTClassificationModel:
        """Convert the trees to an MLlib model. The constructors exist only on the JVM. Impurities are left at 0."""
        jvm = self.spark._jvm
        new_array = self.spark.sparkContext._gateway.new_array
        ml = jvm.org.apache.spark.ml
        variance_cls = jvm.org.apache.spark.mllib.tree.impurity.VarianceCalculator
        leaf_cls = ml.tree.LeafNode
        internal_cls = ml.tree.InternalNode
        split_cls = ml.tree.ContinuousSplit
        double = jvm.double
        tree_cls = ml.regression.DecisionTreeRegressionModel
        new_uid = ml.util.Identifiable.randomUID

        def build_node(
            totals: Mapping[Node, np.ndarray],
            splits: Mapping[Node, tuple[int, float]],
            node: Node,
        ):
            num_rows, residual_sum = totals[node].tolist()
            stats = new_array(double, 3)
            mean = residual_sum / self.scale / num_rows
            stats[0], stats[1] = float(num_rows), residual_sum / self.scale
            if node not in splits:
                return leaf_cls(mean, 0.0, variance_cls(stats, num_rows))
            split, gain = splits[node]
            children = (
                build_node(totals, splits, (*node, (split, side)))
                for side in (False, True)
            )
            java_split = split_cls(
                int(self.slots[split]), float(self.thresholds[split])
            )
            return internal_cls(
                mean,
                0.0,
                float(gain) / self.scale**2 / num_rows,
                *children,
                java_split,
                variance_cls(stats, num_rows),
            )

        trees = new_array(tree_cls, len(self.trees))
        weights = new_array(double, len(self.trees))
        for tree_idx, (totals, splits) in enumerate(self.trees):
            trees[tree_idx] = tree_cls(
                new_uid("dtr"), build_node(totals, splits, ()), self.slot_count
            )
            weights[tree_idx] = self._weight(tree_idx)
        java_model = ml.classification.GBTClassificationModel(
            new_uid("gbtc"), trees, weights, self.slot_count, 2
        )
        return GBTClassificationModel(java_model)


def summed(blocks: RDD, per_block: Callable[[tuple], np.ndarray]) -> np.ndarray:
    """Sum the arrays that ``per_block`` returns, using ``treeReduce`` when there are many partitions."""
    depth = math.ceil(math.log(blocks.getNumPartitions(), _SUMS_PER_MERGE))
    arrays = blocks.map(per_block)
    return arrays.treeReduce(np.add, depth) if depth > 1 else arrays.reduce(np.add)


def train_booster(
    rows: DataFrame, size: int, encoder: Encoder, rounds: int, spec: ModelSpec
) -> GBTClassificationModel:
    """Train a gradient-boosted tree classifier with log loss.

    ``rows`` must be a materialized, non-empty DataFrame of ``size`` rows with ``label`` and ``features`` columns.
    """
    if (
        rounds < 1
        or spec.depth < 0
        or not (0 < spec.learning_rate <= 1 and 0 < spec.slot_share <= 1)
    ):
        raise ValueError(
            "boosting needs a round, a depth from 0, and a learning rate and a slot share in (0, 1]"
        )
    booster = _Booster(rows, size, fit_binning(rows, encoder, spec.seed), spec)
    try:
        for _, get_candidates in zip(range(rounds), booster.offers(), strict=False):
            booster.add_tree(get_candidates)
    finally:
        booster.blocks.unpersist()
    return booster.model()
