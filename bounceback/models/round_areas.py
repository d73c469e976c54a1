"""Exact ROC AUC after each boosting round.

One row per stay and round would multiply the row count by a hundred. Instead, each batch emits arrays of its distinct
margins, bucketed into ranges. Each (round, range) group is ranked in one task, and only three counts are collected.
"""

import math
import sys
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Pickle this module by value so that executors only need numpy and Arrow installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_STAYS_PER_RANGE = 1_000_000
_MARGIN_COUNT_COLUMNS = ("margins", "negatives", "positives")


def _merge_margin_counts(
    margins: np.ndarray, negatives: np.ndarray, positives: np.ndarray
) -> tuple[np.ndarray, ...]:
    distinct, inverse = np.unique(margins, return_inverse=True)
    return distinct, *(
        np.bincount(inverse, counts).astype(np.int64)
        for counts in (negatives, positives)
    )


def _count_by_margin_range(
    steps: Sequence[np.ndarray],
    rounds: range,
    per_unit: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        leaves = batch["leaves"].flatten().to_numpy().reshape(len(batch), -1)
        labels = batch["label"].to_numpy()
        margins = np.zeros(len(batch))
        round_batches = []
        for round_number, leaf_values in enumerate(steps[: rounds[-1]], start=1):
            margins += leaf_values[leaves[:, round_number - 1].astype(int)]
            if round_number in rounds:
                margin_counts = _merge_margin_counts(margins, 1 - labels, labels)
                ranges, starts = np.unique(
                    np.floor(margin_counts[0] * per_unit).astype(np.int64),
                    return_index=True,
                )
                list_arrays = (
                    pa.ListArray.from_arrays([*starts, len(values)], values)
                    for values in margin_counts
                )
                columns = [np.full(len(ranges), round_number), ranges, *list_arrays]
                round_batches.append(
                    pa.record_batch(
                        columns, names=["round", "range", *_MARGIN_COUNT_COLUMNS]
                    )
                )
        yield pa.concat_batches(round_batches)


def _count_concordant_pairs(pieces: pa.Table) -> pa.Table:
    """Count the negatives, positives and concordant pairs in one margin range. Ties count as half a pair."""
    _, negatives, positives = _merge_margin_counts(
        *(
            pieces[name].combine_chunks().flatten().to_numpy()
            for name in _MARGIN_COUNT_COLUMNS
        )
    )
    concordant = (positives * (negatives.cumsum() - negatives / 2)).sum()
    counts = {
        "negatives": [negatives.sum()],
        "positives": [positives.sum()],
        "pairs_right": [concordant],
    }
    return pa.table(
        {"round": pieces["round"][:1], "range": pieces["range"][:1], **counts}
    )


def compute_round_aucs(
    rows: DataFrame, size: int, steps: Sequence[np.ndarray], rounds: range
) -> list[float]:
    """Compute the AUC per round from ``size`` rows with ``label`` and ``leaves`` (one leaf index per tree).

    Both classes must be present. ``steps`` holds each tree's weighted leaf values. Rounds are numbered from 1.
    """
    bucketize = partial(
        _count_by_margin_range, steps, rounds, math.ceil(size / _STAYS_PER_RANGE)
    )
    keys = "round bigint, range bigint"
    counts = rows.mapInArrow(
        bucketize,
        f"{keys}, margins array<double>, negatives array<bigint>, positives array<bigint>",
    )
    schema = f"{keys}, negatives bigint, positives bigint, pairs_right double"
    totals = np.array(
        sorted(
            counts.groupBy("round", "range")
            .applyInArrow(_count_concordant_pairs, schema)
            .collect()
        )
    )
    aucs = []
    for start, stop in pairwise(np.searchsorted(totals[:, 0], [*rounds, math.inf])):
        negatives, positives, concordant_in_range = totals[start:stop, 2:].T
        concordant = (
            concordant_in_range.sum()
            + (positives * (negatives.cumsum() - negatives)).sum()
        )
        aucs.append(float(concordant / (positives.sum() * negatives.sum())))
    return aucs
