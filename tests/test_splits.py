import math
from collections import Counter, defaultdict
from dataclasses import replace

import pytest

from bounceback.columns import ENCOUNTER, EXTRACT, LABEL, PATIENT
from bounceback.models.spec import DEFAULT_MODELS
from bounceback.models.splits import assign_folds, labelled_rows
from bounceback.models.study import ClassifierStudy
from bounceback.plans import preparation
from bounceback.sources.tables import read_extract_from_folder, extract_path
from tests.awkward import make_edge_case_tables, make_extract_with_few_duplicates
from tests.support import (
    assert_same_rows,
    get_published_folder,
    collect_rows,
    get_stage_metrics,
    write_table,
)

STAYS = {row[ENCOUNTER]: row for row in make_edge_case_tables()["stay_extract"]}


def test_shuffled_extract_assigns_each_stay_a_unique_position(spark, awkward_folder):
    keys, positions = zip(
        *collect_rows(preparation.shuffled_extract(spark, awkward_folder)), strict=True
    )
    assert (sorted(keys), sorted(positions)) == (sorted(STAYS), list(range(len(STAYS))))


def test_negative_sample_has_exact_size_or_logs_shortfall(
    spark, awkward_folder, caplog
):
    negative_keys = [key for key, row in STAYS.items() if row[LABEL] == 0]
    sample = dict(
        collect_rows(
            preparation.sample_negatives(
                read_extract_from_folder(spark, awkward_folder), 25, seed=0
            )
        )
    )
    assert (sorted(sample), sum(sample.values()), caplog.messages) == (
        sorted(negative_keys),
        25,
        [],
    )
    assert dict(
        collect_rows(preparation.exact_negative_sample(spark, awkward_folder))
    ) == dict.fromkeys(negative_keys, 1)
    assert f"only {len(negative_keys)} exist" in caplog.text


def test_split_writes_a_quarter_of_stays_to_test_partition(
    spark, awkward_folder, tmp_path
):
    splits_df = preparation.run_train_test_split(
        spark, extract_path(awkward_folder), str(tmp_path)
    )
    assert_same_rows(
        collect_rows(splits_df.drop("set_name")),
        [tuple(row[name] for name in EXTRACT) for row in STAYS.values()],
    )
    test_df = spark.read.parquet(
        str(get_published_folder(tmp_path / "sets") / "set_name=test")
    )
    assert (test_df.columns, test_df.count()) == (
        list(EXTRACT),
        math.ceil(len(STAYS) / 4),
    )


def test_patient_split_has_no_patient_in_both_train_and_test(spark, awkward_folder):
    rows = collect_rows(preparation.train_test_patient_split(spark, awkward_folder))
    assert_same_rows(
        [row[:2] for row in rows], [(key, row[PATIENT]) for key, row in STAYS.items()]
    )
    splits_by_patient = defaultdict(set)
    for encounter, patient, set_name in rows:
        splits_by_patient[("stay", encounter) if patient is None else patient].add(
            set_name
        )
    assert all(len(set_names) == 1 for set_names in splits_by_patient.values())
    assert list(splits_by_patient.values()).count({"test"}) == math.ceil(
        len(splits_by_patient) / 4
    )


@pytest.mark.parametrize("negatives", [None, 10, 9100])
def test_balanced_splits_have_exact_sizes(spark, awkward_folder, tmp_path, negatives):
    spec = replace(DEFAULT_MODELS, negatives=negatives)
    splits_df = preparation.run_balanced_split(
        spark, extract_path(awkward_folder), str(tmp_path), spec
    )
    counts = Counter(collect_rows(splits_df.select("set_name", LABEL)))

    def count_rows(*set_names: str, labels=(0, 1)) -> int:
        return sum(counts[name, label] for name in set_names for label in labels)

    assert counts.total() == sum(row[LABEL] in (0, 1) for row in STAYS.values())
    assert count_rows("holdout") == math.ceil(counts.total() / 4)
    assert count_rows("validation") == math.ceil(count_rows("fit", "validation") / 4)
    assert count_rows("unused", labels=[1]) == 0
    target_negatives = negatives or count_rows("fit", "validation", labels=[1])
    assert count_rows("fit", "validation", labels=[0]) == min(
        target_negatives, count_rows("fit", "validation", "unused", labels=[0])
    )


def test_balanced_split_preserves_full_rows_with_low_shuffle_volume(spark, tmp_path):
    write_table(
        tmp_path / "stay_extract.parquet",
        "stay_extract",
        make_extract_with_few_duplicates(),
    )
    before_distinct = get_stage_metrics(spark, "shuffleWriteBytes")
    expected = collect_rows(
        labelled_rows(read_extract_from_folder(spark, str(tmp_path))).distinct()
    )
    after_distinct = get_stage_metrics(spark, "shuffleWriteBytes")
    splits_df = preparation.run_balanced_split(
        spark, extract_path(str(tmp_path)), str(tmp_path / "out")
    )
    assert_same_rows(collect_rows(splits_df.drop("set_name")), expected)
    assert (get_stage_metrics(spark, "shuffleWriteBytes") - after_distinct).total() < (
        after_distinct - before_distinct
    ).total() / 4


def test_splits_depend_on_seed_but_not_on_row_order_or_duplicates(
    spark, awkward_folder
):
    expected = collect_rows(preparation.balanced_training_sets(spark, awkward_folder))
    extract_df = read_extract_from_folder(spark, awkward_folder)
    assert_same_rows(
        collect_rows(
            ClassifierStudy(extract_df.union(extract_df).repartition(5)).stays
        ),
        expected,
    )
    assert set(
        collect_rows(ClassifierStudy(extract_df, replace(DEFAULT_MODELS, seed=1)).stays)
    ) != set(expected)
    split_sizes = {
        name: count
        for name, count, *_ in collect_rows(
            preparation.training_set_balance(spark, awkward_folder)
        )
    }
    assert split_sizes == Counter(set_name for *_, set_name in expected)


@pytest.mark.parametrize("size", [2, 101, 103])
def test_fold_sizes_differ_by_at_most_one(spark, size):
    stays_df = spark.range(size).toDF(ENCOUNTER)
    assigned_folds = [
        fold
        for (fold,) in collect_rows(stays_df.select(assign_folds(stays_df, 4, seed=0)))
    ]
    fold_sizes = [assigned_folds.count(fold) for fold in range(4)]
    assert sum(fold_sizes) == size and max(fold_sizes) - min(fold_sizes) <= 1
