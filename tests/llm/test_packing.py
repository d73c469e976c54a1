import random
from collections import Counter

import pytest

from bounceback.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from bounceback.operators.frames import literal_frame
from tests.llm.brute_force import (
    best_fit_decreasing,
    get_sequence_lengths,
    encode_token_bytes,
)
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    collect_records,
    count_records_by,
    make_tokenizer_edge_cases,
)
from tests.support import override_settings


def run_packing(spark, lengths: list, capacity: int) -> list[dict]:
    chunks_df = literal_frame(spark, enumerate(lengths), "n int, length int").coalesce(
        2
    )
    result = pack_chunks(chunks_df, capacity).toArrow().to_pylist()
    assert count_records_by(result, "n", "length") == Counter(enumerate(lengths))
    return result


def test_chunks_match_tokenizer_ids_with_remainder_first(spark, vocabulary, tokenizer):
    rows = make_edge_case_rows() + list(
        enumerate(make_tokenizer_edge_cases(), start=10)
    )
    expected = Counter()
    for doc_id, text, *_ in rows:
        tokens = encode_token_bytes(tokenizer, text, 2)
        for chunk_index, end in enumerate(reversed(range(len(tokens) // 4, 0, -16))):
            start = max(end - 16, 0)
            expected[
                doc_id, chunk_index, start, end - start, tokens[4 * start : 4 * end]
            ] += 1
    result = collect_records(
        chunk_documents(make_documents_df(spark, rows), vocabulary, 16, 2)
    )
    assert (
        count_records_by(result, "doc_id", "piece", "start", "length", "tokens")
        == expected
    )


def test_chunking_is_independent_of_arrow_batch_size(spark, vocabulary):
    def collect_chunks(batch_bytes: str) -> Counter:
        with override_settings(
            spark, {"spark.sql.execution.arrow.maxBytesPerBatch": batch_bytes}
        ):
            result = collect_records(
                chunk_documents(
                    make_documents_df(spark, make_edge_case_rows()), vocabulary, 512, 2
                )
            )
        return count_records_by(result, "doc_id", "piece", "start", "length", "tokens")

    assert collect_chunks("64") == collect_chunks("16m")


def test_packing_uses_best_fit_and_next_best_on_conflict(spark):
    result = run_packing(spark, [60, 70, 75, 90, 24, 25, 8, None, 0, 101], 100)
    sequences = {}
    for row in sorted(result, key=lambda row: (row["offset"] or 0, row["n"])):
        sequences.setdefault(row["sequence_id"], []).append(row["length"])
    assert sequences.pop(None) == [None, 0, 101]
    assert sorted(sequences.values()) == [[60], [70, 24], [75, 25], [90, 8]]


@pytest.mark.parametrize("shape", ["mostly short", "one hot length"])
def test_sequence_count_is_close_to_sequential_best_fit_decreasing(spark, shape):
    rng = random.Random(6)
    lengths = {
        "mostly short": [
            min(128, 1 + int(rng.lognormvariate(3.3, 0.7))) for _ in range(3000)
        ],
        "one hot length": [1] * 5000 + [rng.randint(40, 128) for _ in range(100)],
    }[shape]
    sequence_lengths = get_sequence_lengths(run_packing(spark, lengths, 128))
    assert max(sequence_lengths) <= 128
    assert len(sequence_lengths) <= 1.01 * best_fit_decreasing(lengths, 128) + 1


def test_sequences_preserve_all_tokens_of_edge_case_rows(spark, vocabulary, tokenizer):
    packed_df = pack_chunks(
        chunk_documents(
            make_documents_df(spark, make_edge_case_rows()), vocabulary, 512, 2
        ),
        512,
    )
    sequences = {
        row["sequence_id"]: row["tokens"]
        for row in assemble_sequences(packed_df).collect()
    }
    assert sum(map(len, sequences.values())) == sum(
        len(encode_token_bytes(tokenizer, row[1], 2)) for row in make_edge_case_rows()
    )
    for chunk in collect_records(packed_df):
        assert sequences[chunk["sequence_id"]].startswith(
            chunk["tokens"], 4 * chunk["offset"]
        )


def test_empty_input_returns_no_rows(spark, vocabulary):
    packed_df = pack_chunks(
        chunk_documents(make_documents_df(spark, []), vocabulary, 8, 2), 8
    )
    assert (
        collect_records(packed_df)
        == collect_records(assemble_sequences(packed_df))
        == []
    )
