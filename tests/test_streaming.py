"""Tests that streaming results match batch results regardless of arrival order or interruptions."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from bounceback.columns import ADMIT_KEY, DISCHARGE_KEY, ENCOUNTER, LABEL, PATIENT
from bounceback.models.classifiers import Classifier
from bounceback.models.spec import DEFAULT_MODELS
from bounceback.sources import versioned
from bounceback.sources.schemas import TABLES
from bounceback.sources.tables import read_table
from bounceback.sources.versioned import VersionedTable
from bounceback.streaming import bedside, deliveries, returns
from bounceback.streaming.batches import TriggerConfig
from tests.awkward import make_edge_case_tables, make_extract_with_few_duplicates
from tests.support import (
    Stop,
    assert_matches_reference_sql,
    assert_same_rows,
    get_published_folder,
    collect_rows,
    get_stage_metrics,
    override_settings,
    write_table,
    write_tables,
)


def run_extract_ingest(*arguments):
    return deliveries.compute_monthly_class_balance(
        deliveries.run_extract_stream(*arguments)
    )


STREAMS = {
    "stream_latest_acuity": (bedside.run_acuity_stream, ["acuity_scores"]),
    "stream_lace_bands": (bedside.run_lace_stream, ["flowsheet_values"]),
    "stream_encounter_comorbidities": (
        bedside.run_comorbidity_stream,
        ["diagnosis_events"],
    ),
    "stream_readmission_alerts": (returns.run_alert_stream, ["admissions"]),
    "stream_ed_lookback": (returns.run_ed_lookback_stream, ["admissions", "ed_visits"]),
    "stream_extract_ingest": (run_extract_ingest, ["stay_extract"]),
}
ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)


def write_delivery(folder: Path, table_name: str, part_index: int) -> Path:
    """Write a random third of a table's rows as one input file and return its path."""
    rows = make_edge_case_tables()[table_name]
    random.Random(0).shuffle(rows)
    path = folder / f"{table_name}.parquet" / f"part-{part_index}.parquet"
    write_table(path, table_name, rows[part_index::3])
    return path


@pytest.fixture(scope="module")
def interrupted_runs(spark, tmp_path_factory):
    """Fail each stream after the first write of its second micro-batch, then restart it with a late-arriving file.

    Each stream's tables are also compacted during the run.
    """
    base_folder = tmp_path_factory.mktemp("streams")
    original_write = VersionedTable.write
    stopped_folders = set()

    def write_then_stop(table, rows, version):
        original_write(table, rows, version)
        if version == 1 and Path(table.path).parent not in stopped_folders:
            stopped_folders.add(Path(table.path).parent)
            raise Stop

    def check_stream_recovery(name: str) -> None:
        job, source_tables = STREAMS[name]
        folder = base_folder / name / "in"
        output = str(base_folder / name / "out")
        write_tables(folder, skip=source_tables, **make_edge_case_tables())
        for table in source_tables:
            write_delivery(folder, table, 0)
            write_delivery(folder, table, 1)
        with pytest.raises(StreamingQueryException, match="Stop"):
            job(spark, str(folder), output, ONE_FILE_PER_BATCH)
        for table in source_tables:
            # A file moved into place keeps its original modification time, so backdate this one.
            os.utime(write_delivery(folder, table, 2), (10**9, 10**9))
            write_table(folder / f"{table}.parquet" / "part-empty.parquet", table, [])
        assert_matches_reference_sql(
            job(spark, str(folder), output, ONE_FILE_PER_BATCH), name, str(folder)
        )

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        len(STREAMS)
    ) as pool:
        patch.setattr(VersionedTable, "write", write_then_stop)
        patch.setattr(versioned, "_MOST_PARTS", 2)
        return {name: pool.submit(check_stream_recovery, name) for name in STREAMS}


@pytest.mark.parametrize("name", STREAMS)
def test_restarted_stream_has_no_missing_or_duplicate_rows(interrupted_runs, name):
    interrupted_runs[name].result()


def test_stream_with_trigger_interval_waits_for_first_file(spark, tmp_path):
    (tmp_path / "stay_extract.parquet").mkdir()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            run_extract_ingest,
            spark,
            str(tmp_path),
            str(tmp_path / "out"),
            TriggerConfig(interval="1 second"),
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        [query] = spark.streams.active
        try:
            write_delivery(tmp_path / "upload", "stay_extract", 0).rename(
                tmp_path / "stay_extract.parquet" / "a.parquet"
            )
            while query.isActive and not any(
                progress.numInputRows for progress in query.recentProgress
            ):
                query.processAllAvailable()
        finally:
            query.stop()
    input_keys_df = (
        read_table(spark, str(tmp_path), "stay_extract").select(ENCOUNTER).distinct()
    )
    assert (
        sum(month.stay_count for month in future.result().collect())
        == input_keys_df.count()
    )


def test_each_delivery_appends_new_rows_sorted_with_low_shuffle_volume(spark, tmp_path):
    rows, expected = make_extract_with_few_duplicates(), []
    # The second delivery resends some stored rows (one of them modified) and the rows with a null key.
    for batch_id, delivery in enumerate(
        (rows[:2500] + rows[:20], [rows[70] | {"age": 99}, *rows[2500:]])
    ):
        write_table(
            path := tmp_path / "stay_extract.parquet" / f"{batch_id}.parquet",
            "stay_extract",
            delivery,
        )
        stored_keys = {row[ENCOUNTER] for row in expected} - {None}
        before_distinct = get_stage_metrics(spark, "shuffleWriteBytes")
        expected += [
            row
            for row in spark.read.parquet(str(path)).distinct().collect()
            if row[ENCOUNTER] not in stored_keys
        ]
        after_distinct = get_stage_metrics(spark, "shuffleWriteBytes")
        with override_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            stays_df = deliveries.run_extract_stream(
                spark, str(tmp_path), str(tmp_path / "out")
            )
        assert_same_rows(collect_rows(stays_df), expected)
        assert (
            get_stage_metrics(spark, "shuffleWriteBytes") - after_distinct
        ).total() < (after_distinct - before_distinct).total() / 4
        for part_file in get_published_folder(
            tmp_path / "out" / "stays" / "changes" / f"{batch_id:012d}"
        ).glob("*.parquet"):
            keys = pq.read_table(part_file)[ENCOUNTER].drop_null().to_pylist()
            assert keys == sorted(keys)


def test_streaming_scores_match_batch_scores_of_first_saved_model(spark, tmp_path):
    folder = tmp_path / "in"
    output = str(tmp_path / "out")
    spec = replace(DEFAULT_MODELS, rounds=3)
    first_batch_df = spark.read.parquet(str(write_delivery(folder, "stay_extract", 0)))
    deliveries.run_scoring_stream(spark, str(folder), output, ONE_FILE_PER_BATCH, spec)
    write_delivery(folder, "stay_extract", 1)
    scores_df = deliveries.run_scoring_stream(
        spark, str(folder), output, ONE_FILE_PER_BATCH, spec
    )

    saved_model = Classifier.load(spark, f"{output}/classifier")
    batch_scores_df = saved_model.score(
        read_table(spark, str(folder), "stay_extract"), [ENCOUNTER]
    )
    assert_same_rows(
        collect_rows(scores_df.drop("in_training")), collect_rows(batch_scores_df)
    )
    train_keys_df = (
        first_batch_df.where(f"{ADMIT_KEY} < 20190101 AND {LABEL} IN (0, 1)")
        .select(ENCOUNTER)
        .distinct()
    )
    assert_same_rows(
        collect_rows(scores_df.where("in_training = 1").select(ENCOUNTER)),
        collect_rows(train_keys_df),
    )
    assert saved_model.tree_count == spec.rounds


def test_scoring_is_deferred_until_training_data_has_both_labels(
    spark, tmp_path, caplog
):
    folder = tmp_path / "in"
    output = str(tmp_path / "out")
    spec = replace(DEFAULT_MODELS, rounds=3)
    rows = make_edge_case_tables()["stay_extract"]
    is_early_positive = [
        (row[ADMIT_KEY] or 0) < 20190101 and row[LABEL] == 1 for row in rows
    ]
    for is_last_batch in (False, True):
        delivery = [
            row
            for row, flag in zip(rows, is_early_positive, strict=True)
            if flag == is_last_batch
        ]
        write_table(
            folder / "stay_extract.parquet" / f"{is_last_batch}.parquet",
            "stay_extract",
            delivery,
        )
        scores_pdf = deliveries.run_scoring_stream(
            spark, str(folder), output, ONE_FILE_PER_BATCH, spec
        ).toPandas()
        assert Path(output, "classifier").exists() == is_last_batch
        assert (
            set(scores_pdf.probability.notna())
            == set(scores_pdf.prediction.notna())
            == {is_last_batch}
        )
        in_training_expr = (
            f"int(({ADMIT_KEY} < 20190101 AND {LABEL} IN (0, 1)) <=> true)"
        )
        expected_df = (
            read_table(spark, str(folder), "stay_extract")
            .selectExpr(ENCOUNTER, in_training_expr)
            .distinct()
        )
        assert_same_rows(
            scores_pdf[[ENCOUNTER, "in_training"]].itertuples(index=False),
            collect_rows(expected_df),
        )
    assert "no stay is scored yet" in caplog.text
    assert sorted(scores_pdf[ENCOUNTER]) == sorted({row[ENCOUNTER] for row in rows})
    assert scores_pdf.probability.nunique() > 2


def test_small_batch_avoids_full_scan_even_with_late_arriving_row(spark, tmp_path):
    num_rows, folder = 600_000, str(tmp_path / "in")
    date_key_expr = (
        "bigint(date_format(date_add(DATE '2000-01-01', int(id DIV 100)), 'yyyyMMdd'))"
    )
    exprs = {
        ENCOUNTER: "id",
        PATIENT: "id",
        "hospital_service": "'Cardiology'",
        "total_score": "1",
    }
    exprs |= dict.fromkeys((ADMIT_KEY, DISCHARGE_KEY, "score_date_key"), date_key_expr)
    for name in ("admissions", "acuity_scores"):
        columns = (
            f"CAST({exprs.get(column, 'NULL')} AS {dtype}) AS {column}"
            for column, dtype in TABLES[name].items()
        )
        spark.range(0, num_rows, 1, 1).selectExpr(*columns).write.parquet(
            f"{folder}/{name}.parquet"
        )
    boundary_dates = {5: 20000101, num_rows - 1: 20160604}
    acuity_rows = [
        {ENCOUNTER: key, "score_date_key": date_key, "total_score": 2.0}
        for key, date_key in boundary_dates.items()
    ]
    admission_rows = [
        {
            ENCOUNTER: num_rows + key,
            PATIENT: key,
            ADMIT_KEY: boundary_dates[key] + 1,
            "hospital_service": "x",
        }
        for key in boundary_dates
    ]
    results = []
    for stream, rows in (
        ("stream_latest_acuity", acuity_rows),
        ("stream_readmission_alerts", admission_rows),
    ):
        job, [name] = STREAMS[stream]
        with override_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
            job(spark, folder, str(tmp_path / name))
        write_table(Path(folder, f"{name}.parquet", "small.parquet"), name, rows)
        metrics_before = get_stage_metrics(spark)
        results.append(job(spark, folder, str(tmp_path / name)))
        assert 0 < (get_stage_metrics(spark) - metrics_before).total() < num_rows / 3
    assert sorted(
        collect_rows(results[0].where("total_score = 2").select(ENCOUNTER))
    ) == [(key,) for key in boundary_dates]
    assert sorted(collect_rows(results[1].select(PATIENT, "gap_days"))) == [
        (key, 1) for key in boundary_dates
    ]
