from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from bounceback.clinical.warehouse import Warehouse
from bounceback.operators.frames import literal_frame
from bounceback.sources import storage, versioned
from bounceback.sources.schemas import SchemaError
from bounceback.sources.storage import (
    MANIFEST,
    JobOutput,
    OutputConflictError,
    get_checkpoint_folder,
    publish,
    published,
    create_scratch_folder,
    scratch_scope,
    staged,
    stage_to_path,
)
from bounceback.sources.tables import read_parquet, read_table
from bounceback.sources.versioned import VersionedTable
from tests.support import Stop, assert_same_rows, get_published_folder, collect_rows


def raise_stop(*_):
    raise Stop


def test_schema_error_lists_missing_and_mistyped_columns(spark, small_folder):
    visits_df = read_table(spark, small_folder, "ed_visits")
    invalid_df = visits_df.drop("encounter_key").withColumn(
        "arrival_date_key", F.col("arrival_date_key").cast("string")
    )
    with pytest.raises(
        SchemaError,
        match="encounter_key is missing.*arrival_date_key is string, expected bigint",
    ):
        Warehouse(lambda _: invalid_df).table("ed_visits")
    assert (
        Warehouse(lambda _: visits_df.withColumn("extra", F.lit(1)))
        .table("ed_visits")
        .columns
        == visits_df.columns
    )


def test_output_that_fails_validation_is_not_published(spark, tmp_path):
    output = JobOutput(spark, str(tmp_path), [], "job")
    with pytest.raises(Stop):
        output.table("numbers", lambda: spark.range(3), check=raise_stop)
    assert not list(tmp_path.rglob("*.parquet"))
    assert output.table("numbers", lambda: spark.range(4)).count() == 4
    assert (
        JobOutput(spark, str(tmp_path), [], "job").table("numbers", raise_stop).count()
        == 4
    )


def test_files_are_published_in_place_and_visible_only_after_manifest_commit(
    spark, tmp_path
):
    written_files = []

    def write(folder: str) -> None:
        spark.range(5).write.parquet(folder)
        written_files.extend(Path(folder).iterdir())
        with pytest.raises(FileNotFoundError, match="has not finished"):
            read_parquet(spark, str(tmp_path))

    assert Path(publish(spark, str(tmp_path), write)) == get_published_folder(tmp_path)
    assert (
        set(get_published_folder(tmp_path).iterdir()) == set(written_files)
        and read_parquet(spark, str(tmp_path)).count() == 5
    )


@pytest.mark.parametrize(
    "drafted_bytes", [None, 20, 1000], ids=["before", "within", "after"]
)
def test_crash_before_manifest_commit_publishes_nothing(spark, tmp_path, drafted_bytes):
    # Simulate the files left by a killed run by modifying a completed run's output.
    orphan_folder = publish(spark, str(tmp_path), spark.range(3).write.parquet)
    if drafted_bytes:
        Path(f"{orphan_folder}.json").write_text(
            (tmp_path / MANIFEST).read_text()[:drafted_bytes]
        )
    (tmp_path / MANIFEST).unlink()
    assert published(spark, str(tmp_path)) is None
    publish(spark, str(tmp_path), spark.range(10, 12).write.parquet)
    assert sorted(collect_rows(read_parquet(spark, str(tmp_path)))) == [(10,), (11,)]
    assert spark.read.parquet(orphan_folder).count() == 3


def test_concurrent_publish_keeps_first_commit(spark, tmp_path):
    def write_with_concurrent_commit(folder: str) -> None:
        spark.range(7).write.parquet(folder)
        publish(spark, str(tmp_path), spark.range(2).write.parquet)

    with pytest.raises(OutputConflictError, match="another run"):
        publish(spark, str(tmp_path), write_with_concurrent_commit)
    assert read_parquet(spark, str(tmp_path)).count() == 2


def test_read_rejects_output_with_missing_file(spark, tmp_path):
    publish(spark, str(tmp_path), spark.range(0, 9, 1, 3).write.parquet)
    next(get_published_folder(tmp_path).glob("*.parquet")).unlink()
    with pytest.raises(OutputConflictError, match="no longer"):
        read_parquet(spark, str(tmp_path))


def test_uncommitted_versions_and_snapshots_are_ignored(spark, tmp_path, monkeypatch):
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    for version in (0, 1):
        table.write(spark.range(1), version)
    with monkeypatch.context() as patch:
        patch.setattr(storage, "_commit", raise_stop)
        for operation in (table.compact, lambda: table.write(spark.range(100), 2)):
            with pytest.raises(Stop):
                operation()
    assert (
        table.versions() == [0, 1]
        and VersionedTable.open(spark, str(tmp_path)).read().count() == 2
    )
    table.write(spark.range(1), 2)
    assert table.read().count() == 3


def test_unmanaged_files_are_neither_reused_nor_removed(spark, tmp_path):
    (tmp_path / "numbers").mkdir()
    (tmp_path / "numbers" / "notes.txt").write_text("keep")
    with pytest.raises(OutputConflictError):
        publish(spark, str(tmp_path / "numbers"), spark.range(3).write.parquet)
    assert [path.name for path in (tmp_path / "numbers").iterdir()] == ["notes.txt"]


def test_output_folder_rejects_changed_inputs_or_settings(spark, tmp_path):
    source = tmp_path / "input.txt"
    folder = str(tmp_path / "out")
    source.write_text("one")
    JobOutput(spark, folder, [str(source)], "job", 1)
    with pytest.raises(OutputConflictError):
        JobOutput(spark, folder, [str(source)], "job", 2)
    source.write_text("one and two")
    with pytest.raises(OutputConflictError):
        JobOutput(spark, folder, [str(source)], "job", 1)


def test_intermediate_tables_are_staged_in_shared_checkpoint_folder(spark):
    checkpoint_folder = Path(get_checkpoint_folder(spark).removeprefix("file:"))
    files = staged(spark.range(3), "numbers").inputFiles()
    assert files and all(
        Path(file.removeprefix("file:")).is_relative_to(checkpoint_folder)
        for file in files
    )


def test_scratch_scope_removes_only_folders_created_inside_it(spark):
    outer_folder = Path(create_scratch_folder(spark, "before").removeprefix("file:"))
    with scratch_scope(spark):
        inner_folder = Path(
            create_scratch_folder(spark, "inside").removeprefix("file:")
        )
        assert inner_folder.exists()
    assert (outer_folder.exists(), inner_folder.exists()) == (True, False)


def test_rows_staged_in_outer_folder_survive_scratch_scope_cleanup(spark):
    outer_folder = create_scratch_folder(spark, "lasting")
    with scratch_scope(spark):
        doubled_df = stage_to_path(
            staged(spark.range(3), "numbers").selectExpr("2 * id AS id"),
            f"{outer_folder}/doubled",
        )
    assert sorted(collect_rows(doubled_df)) == [(0,), (2,), (4,)]


def test_checkpoint_folder_has_no_local_fallback_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_versioned_writes_upsert_by_key_and_are_idempotent(spark, tmp_path):
    schema = "key int, value string"
    table = VersionedTable(spark, str(tmp_path), schema, ["key"])
    assert collect_rows(table.read()) == []
    for version, rows in [
        (0, [(1, "a"), (2, "a")]),
        (1, [(2, "b"), (3, "b")]),
        (1, [(1, "again")]),
        (5, [(3, None)]),
    ]:
        table.write(literal_frame(spark, rows, schema), version)
    assert_same_rows(collect_rows(table.read()), [(1, "a"), (2, "b"), (3, None)])
    assert collect_rows(
        table.lookup(literal_frame(spark, [(2,), (9,)], "key int"))
    ) == [(2, "b")]

    table.compact()
    table.write(literal_frame(spark, [(2, "stale")], schema), 4)
    table.write(literal_frame(spark, [(1, "c")], schema), 6)
    assert table.versions() == [5, 6]
    assert_same_rows(collect_rows(table.read()), [(1, "c"), (2, "b"), (3, None)])


def test_table_without_keys_is_append_only(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    table.write(spark.range(2), 0)
    table.write(spark.range(1), 1)
    table.compact()
    assert_same_rows(collect_rows(table.read()), [(0,), (0,), (1,)])


def test_compaction_merges_small_versions_without_rewriting_large_old_part(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "_MOST_PARTS", 3)
    table = VersionedTable(spark, str(tmp_path), "id bigint, step int", ["id"])
    for step, num_rows in enumerate([50_000, 5, 4, 3, 2, 1]):
        table.write(
            spark.range(0, num_rows, 1, 1).withColumn("step", F.lit(step)), 10 * step
        )
    assert table.versions() == [0, 50]
    reopened_df = VersionedTable.open(spark, str(tmp_path)).read()
    assert reopened_df.count() == 50_000
    assert sorted(collect_rows(reopened_df.where("step > 0"))) == [
        (0, 5),
        (1, 4),
        (2, 3),
        (3, 2),
        (4, 1),
    ]
