"""Tests for a booster's validation AUC per boosting round, using synthetic stays."""

import pytest

from bounceback.models import round_areas
from bounceback.models.classifiers import auc_by_round, fit_booster
from bounceback.models.spec import DEFAULT_MODELS
from tests.support import pairwise_auc, get_stage_metrics
from tests.tree_support import (
    make_encoded_set,
    capture_job_ids,
    make_synthetic_stays,
    collect_labels_and_scores,
)


def test_auc_by_round_is_exact_without_shuffling_a_row_per_score(spark, monkeypatch):
    monkeypatch.setattr(round_areas, "_STAYS_PER_RANGE", 1000)
    stays_df = make_synthetic_stays(spark, 4000)
    aucs = []
    encoded = make_encoded_set(stays_df)
    booster = fit_booster(encoded, 20, DEFAULT_MODELS)
    job_ids = capture_job_ids(
        spark, lambda: aucs.extend(auc_by_round(booster, encoded, range(2, 21)))
    )
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in spark.sparkContext.statusTracker().getJobInfo(job_id).stageIds
    }
    shuffle_records = get_stage_metrics(spark, "shuffleWriteRecords")
    assert 0 < sum(shuffle_records[stage_id] for stage_id in stage_ids) < 1000
    expected = [
        pairwise_auc(*collect_labels_and_scores(booster.cut_at(rounds), stays_df))
        for rounds in (2, 11, 20)
    ]
    assert aucs[::9] == pytest.approx(expected, abs=1e-12)
