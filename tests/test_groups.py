"""Tests for risk-adjusted readmission rates and the subgroup audit against pandas and NumPy references."""

import math

import numpy as np
import pandas as pd
import pytest

from bounceback.clinical.cohort import COHORT_TABLES
from bounceback.columns import CATEGORIES, ENCOUNTER, LABEL, PATIENT
from bounceback.definitions import build_sql
from bounceback.models.spec import ModelSpec
from bounceback.plans import groups
from tests.support import (
    assert_same_rows,
    get_published_folder,
    pairwise_auc,
    collect_rows,
    run_sql,
)


def run_reference_query(folder: str, name: str) -> pd.DataFrame:
    columns, rows = run_sql(folder, build_sql(name))
    return pd.DataFrame(rows, columns=columns)


def group_stays_by_value(stays: pd.DataFrame, columns) -> dict[str, pd.DataFrame]:
    return {
        column if pd.isna(value) else f"{column}={value}": group
        for column in columns
        for value, group in stays.groupby(column, dropna=False)
    }


def test_expected_readmissions_match_newtons_method_reference(
    spark, medium_folder, tmp_path
):
    stays = run_reference_query(medium_folder, "point_in_time_feature_table")
    stays[list(CATEGORIES)] = list(stays.categories)
    numeric_features = stays[["age", "total_admits_within_last_year"]]
    design_matrix = np.column_stack(
        [np.ones(len(stays)), numeric_features, list(stays.comorbidities)]
    )
    weights = np.zeros(34)
    penalty = np.diag([0] + [1] * 33)
    for _ in range(20):
        stays["risk"] = risk = 1 / (1 + np.exp(-design_matrix @ weights))
        gradient = design_matrix.T @ (risk - stays[LABEL]) + penalty @ weights
        weights -= np.linalg.solve(
            (design_matrix.T * risk * (1 - risk)) @ design_matrix + penalty, gradient
        )

    for name in COHORT_TABLES:
        (tmp_path / f"{name}.parquet").symlink_to(f"{medium_folder}/{name}.parquet")
    actual_metrics = {
        name: metrics
        for name, *metrics in collect_rows(
            groups.risk_adjusted_readmission_rates(spark, str(tmp_path))
        )
    }
    for name, group in group_stays_by_value(
        stays, ["hospital_service", "discharge_department_type"]
    ).items():
        observed = group[LABEL].sum()
        expected = group.risk.sum()
        metrics = (
            len(group),
            observed,
            expected,
            observed / expected,
            observed / expected * stays[LABEL].mean(),
        )
        assert actual_metrics.pop(name) == pytest.approx(metrics, rel=2e-4)
    assert not actual_metrics


def test_audit_uses_patient_level_folds_and_matches_reference_metrics(
    spark, awkward_folder, tmp_path
):
    audit_df = groups.run_subgroup_audit(
        spark, awkward_folder, str(tmp_path), spec=ModelSpec(rounds=2)
    )
    scores = pd.read_parquet(get_published_folder(tmp_path / "scores"))
    patient_folds = scores.groupby(PATIENT).fold
    assert (
        scores[ENCOUNTER].is_unique
        and set(patient_folds.nunique()) == {1}
        and np.ptp(np.bincount(patient_folds.first())) <= 1
    )
    subgroups = {
        "all": scores,
        **dict(list(scores.groupby("standing"))),
        **group_stays_by_value(scores, CATEGORIES),
    }
    assert set(subgroups["included"][ENCOUNTER]) == set(
        run_reference_query(awkward_folder, "cardiac_cohort")[ENCOUNTER]
    )
    assert "excluded" in subgroups

    def compute_metrics(labels: pd.Series, probabilities: pd.Series) -> tuple:
        predictions = probabilities > 0.5
        auc = pairwise_auc(labels, probabilities) if labels.nunique() > 1 else None
        true_positives = labels[predictions].sum()
        return (
            len(labels),
            labels.sum(),
            true_positives,
            predictions.sum() - true_positives,
            (predictions == labels).mean(),
            auc,
        )

    assert_same_rows(
        collect_rows(audit_df),
        [
            (name, *compute_metrics(group[LABEL], group.probability))
            for name, group in subgroups.items()
        ],
    )


def test_audit_reads_stays_without_whole_stage_codegen(
    spark, empty_folder, tmp_path, monkeypatch, capsys
):
    def explain_and_score(stays_df, *args):
        stays_df.explain()
        return out_of_fold_scores(stays_df, *args)

    out_of_fold_scores = groups.out_of_fold_scores
    original_conf = spark.conf.getAll
    monkeypatch.setattr(groups, "out_of_fold_scores", explain_and_score)
    audit_df = groups.run_subgroup_audit(spark, empty_folder, str(tmp_path))
    plan = capsys.readouterr().out
    assert "FileScan parquet" in plan and "*(" not in plan
    assert audit_df.sparkSession is spark and spark.conf.getAll == original_conf
