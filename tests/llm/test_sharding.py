from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from bounceback.llm.sharding import assign_shards, shard_for_key, write_shards
from tests.llm.brute_force import select_rendezvous_shard
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    make_edge_case_rows,
    collect_records,
    count_records_by,
)
from tests.support import get_published_folder, collect_rows


def test_shard_sizes_follow_weights_and_resharding_minimizes_key_movement(spark):
    weight_sets = ([1, 2, 1], [1, 2, 1, 4], [1, 0, 1])
    rows = collect_rows(
        spark.range(40_000).select(
            *(shard_for_key(F.col("id"), weights) for weights in weight_sets)
        )
    )
    for shards, weights in zip(zip(*rows, strict=True), weight_sets, strict=True):
        fractions = [
            shards.count(shard_id) / len(shards) for shard_id in range(len(weights))
        ]
        assert fractions == pytest.approx(
            [weight / sum(weights) for weight in weights], abs=0.01
        )
    assert all(
        after_add in (old, 3) and (after_drop == old or old == 1)
        for old, after_add, after_drop in rows
    )


def test_slots_are_contiguous_with_hot_or_null_keys(spark):
    rows = (
        make_edge_case_rows()
        + [(n, "x") for n in range(10, 200)]
        + [(None, "hot")] * 100
    )
    result = collect_records(
        assign_shards(
            make_documents_df(spark, rows, (*CONFLICTING_COLUMNS, "shard", "slot")),
            [1] * 4,
        )
    )
    assert count_records_by(result, "doc_id", "text") == Counter(
        row[:2] for row in rows
    )
    assert len(count_records_by(result, "doc_id", "shard")) == len(
        count_records_by(result, "doc_id")
    )
    sizes = count_records_by(result, "shard")
    assert set(count_records_by(result, "shard", "slot")) == {
        (shard, slot) for (shard,), n in sizes.items() for slot in range(n)
    }


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    docs = make_documents_df(spark, [(n, f"text {n}") for n in range(300)], extra=())
    write_shards(docs, str(tmp_path / "shards"), [1, 1, 2])
    written_rows = [
        (int(file.parent.name.removeprefix("shard=")), doc_id)
        for file in sorted(
            get_published_folder(tmp_path / "shards").glob("shard=*/*.parquet")
        )
        for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ]
    manifest = assign_shards(
        docs.withColumn("doc_id", F.col("doc_id").cast("int")).repartition(5), [1, 1, 2]
    )
    assert written_rows == collect_rows(
        manifest.orderBy("shard", "slot").select("shard", "doc_id")
    )


@pytest.mark.parametrize(
    "rows",
    [make_edge_case_rows() + [(n, "x") for n in range(10, 300)], []],
    ids=["odd", "empty"],
)
def test_written_shards_match_reference_rendezvous_hashing(spark, tmp_path, rows):
    weights = [1, 0, 2.5, 0.5]
    written = write_shards(
        make_documents_df(spark, rows, (*CONFLICTING_COLUMNS, "shard")),
        str(tmp_path),
        weights,
    )
    expected = Counter(
        (*row[:2], select_rendezvous_shard(row[0], weights)) for row in rows
    )
    assert (
        "shard" in written.columns
        and count_records_by(collect_records(written), "doc_id", "text", "shard")
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_records(assign_shards(make_documents_df(spark, []), [1, 1])) == []


@pytest.mark.parametrize("weights", [[], [0], [1, -1]])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="weights"):
        shard_for_key(F.col("id"), weights)
