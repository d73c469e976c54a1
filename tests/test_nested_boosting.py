"""Tests for computation shared across the feature sweep's boosted models, using synthetic stays."""

import numpy as np
from pyspark.sql import functions as F

from bounceback.columns import ENCOUNTER
from bounceback.models import nested_boosting
from bounceback.models.spec import ModelSpec
from tests.tree_support import make_encoded_set, make_synthetic_stays


def test_histograms_below_root_aggregate_at_most_half_of_training_rows(
    spark, monkeypatch
):
    max_row_counts = []
    original_sum = nested_boosting.summed

    def sum_and_record_counts(blocks, block_fn) -> np.ndarray:
        totals = original_sum(blocks, block_fn)
        if block_fn.func is nested_boosting._node_histograms:
            models, nodes, _ = block_fn.args
            rows_per_model = np.zeros(len(models.stored), int)
            offset = 0
            for node in nodes:
                rows_per_model[node.models] += totals[offset, 0]
                offset += 1 + len(node.models)
            max_row_counts.append(rows_per_model.max())
        return totals

    monkeypatch.setattr(nested_boosting, "summed", sum_and_record_counts)
    encoded = make_encoded_set(make_synthetic_stays(spark, 2000))
    spec = ModelSpec(rounds=3, folds=2)
    nested_boosting.cross_validate_nested(
        encoded, F.col(ENCOUNTER) % 2, range(8), [2, 3, 8], spec
    )
    counts_by_level = np.reshape(max_row_counts, (spec.rounds, spec.depth))
    assert set(counts_by_level[:, 0]) == {1000} and counts_by_level[:, 1:].max() <= 500
