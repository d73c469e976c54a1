"""Random forests too large for MLlib, which holds every node on the driver and sends them all to every task.

Large nodes are split using class counts aggregated across all partitions. Once a node is small enough, its stays are
shuffled to a single task, which grows the entire subtree (Panda et al., PLANET, 2009). The driver collects each subtree
compressed, at a few bytes per node. Training follows MLlib: Poisson bootstrap weights, the best Gini split among
sqrt(n) of the n feature slots, and pruning of sibling leaves that predict the same class.
"""

import math
import sys
import zlib
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame, SparkSession

from bounceback.models.binning import Binning, build_binning, to_binned_rdd, fit_binning
from bounceback.models.encoding import Encoder
from bounceback.models.scoring import Scorer
from bounceback.operators.frames import literal_frame

# Pickle this module by value so that executors only need numpy and Arrow installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_TREE_DEPTH = 30
_MOST_SUBTREE_STAYS = 40_000
_SUBTREE_STAYS_PER_TASK = 400_000
_LEAF = -1

# A bootstrap sample: bin codes (columns x stays), labels and bootstrap weights.
Sample = tuple[np.ndarray, np.ndarray, np.ndarray]
# A tree's upper splits, as node ID -> (slot, last left bin). The root is node 1, and n has children 2n and 2n + 1.
UpperSplits = dict[int, tuple[int, int]]


def _make_rng(seed: int, *stream_ids: int) -> np.random.Generator:
    return np.random.default_rng([seed % 2**64, *stream_ids])


def _sample_slots(
    dice: np.random.Generator, num_nodes: int, num_slots: int
) -> np.ndarray:
    """Sample ``ceil(sqrt(num_slots))`` slots per node without replacement, using Floyd's algorithm."""
    sampled = np.zeros((num_nodes, math.ceil(math.sqrt(num_slots))), int)
    for i, max_slot in enumerate(range(num_slots - sampled.shape[1], num_slots)):
        candidates = dice.integers(max_slot + 1, size=num_nodes)
        sampled[:, i] = np.where(
            (sampled[:, :i] == candidates[:, None]).any(axis=1), max_slot, candidates
        )
    return dice.permuted(sampled, axis=1)


def _bin_indices(
    binning: Binning, codes: np.ndarray, slots: np.ndarray | int, stays: np.ndarray
) -> np.ndarray:
    bins = (
        codes.take(binning.columns[slots] * codes.shape[1] + stays)
        - binning.bases[slots]
    )
    return bins * ((bins > 0) & (bins < binning.bins[slots]))


def _class_counts(
    binning: Binning,
    sample: Sample,
    drawn: np.ndarray,
    stays: np.ndarray,
    nodes: np.ndarray,
) -> np.ndarray:
    """Compute weighted class counts per node, sampled slot (``drawn``) and bin, given stays and their nodes."""
    (codes, labels, weights), num_bins = sample, binning.bins[drawn]
    starts = num_bins.cumsum().reshape(drawn.shape) - num_bins
    indices = (
        2 * (starts[nodes] + _bin_indices(binning, codes, drawn[nodes], stays[:, None]))
        + labels[stays, None]
    )
    return np.bincount(
        indices.ravel(), weights[stays].repeat(drawn.shape[1]), 2 * num_bins.sum()
    ).reshape(-1, 2)


def _best_splits(
    binning: Binning, drawn: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each node's best slot, last left bin, gain and child class weights (nodes x 2 x 2)."""
    num_bins = binning.bins[drawn].ravel()
    ends = num_bins.cumsum()
    cumulative = np.pad(counts.T, ((0, 0), (1, 0))).cumsum(axis=1)
    starts = ends - num_bins
    left = cumulative[:, 1:] - cumulative[:, starts].repeat(num_bins, axis=1)
    right = cumulative[:, ends].repeat(num_bins, axis=1) - cumulative[:, 1:]
    n_left = left[0] + left[1]
    n_right = right[0] + right[1]
    gains = (left[1] * right[0] - left[0] * right[1]) ** 2 / np.maximum(
        n_left * n_right * (n_left + n_right), 1
    )
    offsets = starts[:: drawn.shape[1]]
    maxima = np.flatnonzero(
        gains
        == np.maximum.reduceat(gains, offsets).repeat(np.diff(offsets, append=ends[-1]))
    )
    best = maxima[np.searchsorted(maxima, offsets)]
    indices = np.searchsorted(ends, best, side="right")
    return (
        drawn.ravel()[indices],
        best - starts[indices],
        gains[best],
        np.stack([left.T[best], right.T[best]], axis=1),
    )


def _serialize_subtree(nodes: np.ndarray | Sequence) -> bytes:
    """Compress level-order nodes given as four rows: slots, last left bins, leaf negatives and leaf positives."""
    return zlib.compress(np.asarray(nodes, "<i4").tobytes(), 1)


def _deserialize_subtree(subtree: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(subtree), "<i4").reshape(4, -1)


def _prune_levels(levels: Sequence[tuple[np.ndarray, ...]]) -> Iterator[np.ndarray]:
    """Prune sibling leaves of the same class, then concatenate the levels' slots, bins, gains and class weights."""
    keep_masks = [np.ones(len(level[0]), bool) for level in levels]
    for depth in range(len(levels) - 1, 0, -1):
        parent_slots, (slots, _, _, weights) = levels[depth - 1][0], levels[depth]
        classes = weights.argmax(axis=1)
        is_prunable = (
            (slots[::2] == _LEAF)
            & (slots[1::2] == _LEAF)
            & (classes[::2] == classes[1::2])
        )
        parent_slots[np.flatnonzero(parent_slots != _LEAF)[is_prunable]] = _LEAF
        keep_masks[depth] = ~is_prunable.repeat(2)
    return (
        np.concatenate(parts)[np.concatenate(keep_masks)]
        for parts in zip(*levels, strict=True)
    )


def _grow_subtree(
    binning: Binning, seed: int, group: tuple[tuple[int, int], Iterable[Sample]]
) -> tuple:
    """Grow a subtree and return its tree index, root node ID, serialized nodes, used slots and their gains."""
    (tree, root), samples = group
    codes, labels, weights = sample = tuple(
        np.concatenate(parts, axis=-1) for parts in zip(*samples, strict=True)
    )
    stays = np.arange(len(labels))
    nodes = np.zeros(len(labels), int)
    rng = _make_rng(seed, tree, root)
    totals = np.bincount(labels, weights, 2)[None]
    levels = []
    for depth in range(root.bit_length() - 1, MAX_TREE_DEPTH + 1):
        slots = np.full(len(totals), _LEAF)
        bins = np.zeros(len(totals), int)
        gains = np.zeros(len(totals))
        levels.append((slots, bins, gains, totals))
        if depth == MAX_TREE_DEPTH or not (is_impure := totals.all(axis=1)).any():
            break
        stays = stays[is_impure[nodes]]
        nodes = nodes[is_impure[nodes]]
        sampled_slots = _sample_slots(rng, is_impure.sum(), len(binning.bins))
        counts = _class_counts(
            binning, sample, sampled_slots, stays, (is_impure.cumsum() - 1)[nodes]
        )
        slots[is_impure], bins[is_impure], gains[is_impure], child_totals = (
            _best_splits(binning, sampled_slots, counts)
        )
        is_split = gains > 0
        slots[~is_split] = _LEAF
        stays = stays[is_split[nodes]]
        nodes = nodes[is_split[nodes]]
        nodes = 2 * (is_split.cumsum() - 1)[nodes] + (
            _bin_indices(binning, codes, slots[nodes], stays) > bins[nodes]
        )
        totals = child_totals[is_split[is_impure]].reshape(-1, 2)
    slots, bins, gains, totals = _prune_levels(levels)
    is_split = slots != _LEAF
    slot_gains = np.bincount(slots[is_split], gains[is_split])
    used = np.flatnonzero(slot_gains)
    return (
        tree,
        root,
        _serialize_subtree([slots, bins * is_split, *(totals.T * ~is_split)]),
        used,
        slot_gains[used],
    )


def _route_to_nodes(
    binning: Binning,
    codes: np.ndarray,
    splits: UpperSplits,
    stays: np.ndarray,
    node: int = 1,
) -> Iterator[tuple]:
    """Route stays through the upper splits, yielding each non-empty frontier node with its stays."""
    if node in splits:
        slot, split_bin = splits[node]
        goes_right = _bin_indices(binning, codes, slot, stays) > split_bin
        yield from _route_to_nodes(binning, codes, splits, stays[~goes_right], 2 * node)
        yield from _route_to_nodes(
            binning, codes, splits, stays[goes_right], 2 * node + 1
        )
    elif len(stays):
        yield node, stays


def _bootstrap_samples(
    binning: Binning,
    seed: int,
    tops: Sequence[UpperSplits],
    wanted: set[tuple[int, int]],
    partition: int,
    blocks: Iterable,
) -> Iterator[tuple[tuple[int, int], Sample]]:
    """Yield each block's bootstrap sample for every (tree, node) key in ``wanted``."""
    rngs = {tree: _make_rng(seed, tree, 0, partition) for tree, _ in wanted}
    for codes, labels in blocks:
        for tree, rng in rngs.items():
            weights = rng.poisson(size=len(labels)).astype(np.uint8)
            for node, stays in _route_to_nodes(
                binning, codes, tops[tree], np.flatnonzero(weights)
            ):
                if (tree, node) in wanted:
                    yield (tree, node), (
                        codes.take(stays, axis=1),
                        labels[stays],
                        weights[stays],
                    )


def _count_sample_classes(
    binning: Binning, drawn: Mapping[tuple[int, int], np.ndarray], piece: tuple
) -> tuple:
    key, sample = piece
    stays = np.arange(len(sample[1]))
    return key, _class_counts(binning, sample, drawn[key], stays, np.zeros_like(stays))


def _leaf_probabilities(
    binning: Binning, codes: np.ndarray, subtree: bytes, stays: np.ndarray
) -> np.ndarray:
    """Return the fraction of positives in each stay's leaf."""
    slots, split_bins, negatives, positives = _deserialize_subtree(subtree).astype(int)
    is_split = slots != _LEAF
    left_children = 2 * is_split.cumsum() - 1
    offsets = binning.columns[slots] * codes.shape[1]
    starts = binning.bases[slots] + split_bins + 1
    stops = binning.bases[slots] + binning.bins[slots]
    stay_nodes = np.zeros(len(stays), int)
    active = np.flatnonzero(is_split[stay_nodes])
    while len(active):
        nodes = stay_nodes[active]
        bin_codes = codes.take(offsets[nodes] + stays[active])
        stay_nodes[active] = nodes = left_children[nodes] + (
            (bin_codes >= starts[nodes]) & (bin_codes < stops[nodes])
        )
        active = active[is_split[nodes]]
    return positives[stay_nodes] / (negatives + positives)[stay_nodes]


def _mean_probabilities(
    binning: Binning,
    trees: Sequence[tuple[UpperSplits, Mapping[int, bytes]]],
    numbers: np.ndarray,
    filled: np.ndarray,
) -> np.ndarray:
    codes = binning.located_codes(numbers, filled)
    probability_sums = np.zeros(numbers.shape[1])
    for splits, subtrees in trees:
        for node, stays in _route_to_nodes(
            binning, codes, splits, np.arange(len(probability_sums))
        ):
            probability_sums[stays] += _leaf_probabilities(
                binning, codes, subtrees[node], stays
            )
    return probability_sums / len(trees)


@dataclass(frozen=True, eq=False)
class Forest:
    """A trained forest: each tree's upper splits and serialized subtrees, and each slot's mean normalized gain."""

    binning: Binning
    trees: list[tuple[UpperSplits, dict[int, bytes]]]
    importances: list[float]

    @classmethod
    def load(cls, spark: SparkSession, path: str, encoder: Encoder) -> Self:
        """Load a forest written by ``save``."""
        _, thresholds, importances = zip(
            *sorted(spark.read.parquet(f"{path}/slots").collect()), strict=True
        )
        trees: dict[int, tuple[UpperSplits, dict[int, bytes]]] = {}
        for tree, node, slot, split_bin, subtree in sorted(
            spark.read.parquet(f"{path}/nodes").collect()
        ):
            splits, subtrees = trees.setdefault(tree, ({}, {}))
            if subtree is None:
                splits[node] = slot, split_bin
            else:
                subtrees[node] = bytes(subtree)
        return cls(
            build_binning(list(map(np.array, thresholds)), encoder),
            list(trees.values()),
            list(importances),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the ``slots`` and ``nodes`` Parquet tables under ``path``."""
        slots = [
            (slot, edges.tolist(), self.importances[slot])
            for slot, edges in enumerate(self.binning.thresholds)
        ]
        schema = "slot_index int, thresholds array<double>, importance double"
        literal_frame(spark, slots, schema).write.parquet(f"{path}/slots")
        nodes = []
        for tree, (splits, subtrees) in enumerate(self.trees):
            nodes += [(tree, node, *split, None) for node, split in splits.items()]
            nodes += [
                (tree, node, None, None, subtree) for node, subtree in subtrees.items()
            ]
        schema = (
            "tree int, node bigint, slot_index int, last_left_bin int, subtree binary"
        )
        literal_frame(spark, nodes, schema).write.parquet(f"{path}/nodes")

    def scorer(self) -> Scorer:
        """Return a scorer that averages the trees' probabilities of label 1."""
        return Scorer(partial(_mean_probabilities, self.binning, self.trees))


def train_forest(
    rows: DataFrame, size: int, encoder: Encoder, trees: int, seed: int
) -> Forest:
    """Train a forest on ``size`` materialized rows of ``label`` and ``features``. Sampling depends on partitioning."""
    binning = fit_binning(rows, encoder, seed)
    blocks = to_binned_rdd(rows, binning).persist(StorageLevel.MEMORY_AND_DISK)
    splits = [{} for _ in range(trees)]
    subtrees = [{} for _ in range(trees)]
    gains = np.zeros((trees, encoder.size))

    def get_samples(node_keys: Iterable[tuple[int, int]]) -> RDD:
        return blocks.mapPartitionsWithIndex(
            partial(_bootstrap_samples, binning, seed, splits, set(node_keys))
        )

    large_nodes, small_nodes = [(tree, 1) for tree in range(trees)], []
    try:
        while large_nodes:
            slots, large_nodes = {
                key: _sample_slots(_make_rng(seed, *key), 1, encoder.size)
                for key in large_nodes
            }, []
            histograms = (
                get_samples(slots)
                .map(partial(_count_sample_classes, binning, slots))
                .reduceByKeyLocally(np.add)
            )
            for (tree, node), counts in sorted(histograms.items()):
                [slot], [split_bin], [gain], [child_totals] = _best_splits(
                    binning, slots[tree, node], counts
                )
                if not gain or node.bit_length() > MAX_TREE_DEPTH:
                    subtrees[tree][node] = _serialize_subtree(
                        [_LEAF, 0, *child_totals.sum(axis=0)]
                    )
                    continue
                splits[tree][node] = int(slot), int(split_bin)
                gains[tree, slot] += gain
                for child, weights in enumerate(child_totals, start=2 * node):
                    (
                        large_nodes
                        if weights.sum() > _MOST_SUBTREE_STAYS
                        else small_nodes
                    ).append((tree, child))
        num_tasks = max(
            blocks.context.defaultParallelism,
            math.ceil(trees * size / _SUBTREE_STAYS_PER_TASK),
        )
        results = (
            get_samples(small_nodes)
            .groupByKey(num_tasks)
            .map(partial(_grow_subtree, binning, seed))
            .collect()
        )
    finally:
        blocks.unpersist()
    for tree, node, subtree, used_slots, slot_gains in sorted(results):
        subtrees[tree][node] = subtree
        gains[tree, used_slots] += slot_gains
    importances = sum(
        (tree_gain / tree_gain.sum() for tree_gain in gains if tree_gain.any()),
        np.zeros(encoder.size),
    )
    # Drop trees with an empty bootstrap sample, since they have no leaves to predict from.
    fitted_trees = [
        (upper, lower) for upper, lower in zip(splits, subtrees, strict=True) if lower
    ]
    return Forest(
        binning, fitted_trees, (importances / (importances.sum() or 1)).tolist()
    )
