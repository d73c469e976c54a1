"""Test vector packing with synthetic examples and chat turns."""

import math
import random
from collections import Counter, defaultdict
from dataclasses import astuple

import numpy as np
import pytest

from bounceback.llm.examples import build_conversation_examples, build_document_examples
from bounceback.llm.vector_packing import SequenceLimits, pack_examples
from bounceback.operators.frames import literal_frame
from tests.llm.brute_force import get_sequence_lengths, encode_token_bytes
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    make_edge_case_rows,
    collect_records,
    count_records_by,
)
from tests.support import LARGE_SCALE_SETTINGS, collect_rows, override_settings

EXAMPLES_SCHEMA = "n int, tokens binary, loss_mask binary"
TURNS_SCHEMA = "conv_id bigint, turn int, role string, text string, start string"


def example(n: int, prompt_len: int, answer_len: int) -> tuple[int, bytes, bytes]:
    return (
        n,
        np.arange(n, n + prompt_len + answer_len, dtype="<u4").tobytes(),
        b"\0" * prompt_len + b"\1" * answer_len,
    )


def run_packing(
    spark, lengths: list[tuple[int, int]], limits: SequenceLimits, **options
) -> list[list[dict]]:
    """Pack examples with the given (prompt, answer) lengths into sequences, asserting each token appears once."""
    examples = [example(n, *length_pair) for n, length_pair in enumerate(lengths)]
    segments = (
        pack_examples(
            literal_frame(spark, examples, EXAMPLES_SCHEMA), limits, **options
        )
        .toArrow()
        .to_pylist()
    )
    tokens = defaultdict(bytes)
    masks = defaultdict(bytes)
    sequences = defaultdict(list)
    for row in sorted(segments, key=lambda row: row["start"]):
        mask = row["loss_mask"]
        assert (row["start"], row["length"], row["loss_tokens"]) == (
            len(masks[row["n"]]),
            len(mask),
            sum(mask),
        )
        tokens[row["n"]] += row["tokens"]
        masks[row["n"]] += mask
    assert [(n, tokens[n], masks[n]) for n, *_ in examples] == examples
    for row in sorted(segments, key=lambda row: row["offset"]):
        sequences[row["sequence_id"]].append(row)
    assert (
        min(row["length"] for row in segments) > 0
        and max(get_sequence_lengths(segments)) <= limits.tokens
    )
    assert max(map(len, sequences.values())) <= limits.segments
    assert (
        max(
            sum(row["loss_tokens"] for row in sequence)
            for sequence in sequences.values()
        )
        <= limits.loss_tokens
    )
    return list(sequences.values())


def pack_greedily(
    lengths: list[tuple[int, int]], limits: SequenceLimits, score_fn
) -> list[list[int]]:
    """Pack sequences one at a time without Spark, always adding the highest-scoring example that fits."""
    pending = {
        n: (prompt + answer, 1, answer) for n, (prompt, answer) in enumerate(lengths)
    }
    sequences = []
    while pending:
        capacity, sequence = astuple(limits), []
        while candidates := [
            n for n, demand in pending.items() if all(map(int.__le__, demand, capacity))
        ]:
            sequence.append(
                max((score_fn(pending[n], capacity), n) for n in candidates)[1]
            )
            capacity = tuple(map(int.__sub__, capacity, pending.pop(sequence[-1])))
        sequences.append(sequence)
    return sequences


def test_packing_matches_dot_product_heuristic_and_beats_length_only_packing(spark):
    rng = random.Random(11)
    limits = SequenceLimits(tokens=1000, segments=8, loss_tokens=450)
    prompt_heavy = {(rng.randint(150, 300), rng.randint(1, 20)) for _ in range(200)}
    lengths = sorted(
        prompt_heavy | {(rng.randint(1, 20), rng.randint(80, 140)) for _ in range(400)}
    )
    weights = np.mean(
        [(prompt + answer, 1, answer) for prompt, answer in lengths], axis=0
    ) / astuple(limits)

    def dot_product(demand: tuple, capacity: tuple) -> float:
        return sum(
            w * d * c / lim**2
            for w, d, c, lim in zip(
                weights, demand, capacity, astuple(limits), strict=True
            )
        )

    actual = [
        [row["n"] for row in sequence]
        for sequence in run_packing(spark, lengths, limits)
    ]
    assert sorted(actual) == sorted(pack_greedily(lengths, limits, dot_product))
    assert len(actual) < 0.9 * len(
        pack_greedily(lengths, limits, lambda demand, _: demand[0])
    )


@pytest.mark.parametrize(
    "limits",
    [
        SequenceLimits(256, 64, 256),
        SequenceLimits(512, 3, 512),
        SequenceLimits(512, 64, 128),
    ],
)
def test_sequence_count_is_near_lower_bound_for_skewed_multi_block_input(spark, limits):
    rng = random.Random(12)
    lengths = [(30, 25)] * 3000 + [
        (rng.randint(0, 60), rng.randint(1, 60)) for _ in range(6000)
    ]
    demand = np.sum(
        [(prompt + answer, 1, answer) for prompt, answer in lengths], axis=0
    )
    sequences = run_packing(spark, lengths, limits)
    assert sum(map(len, sequences)) == len(lengths)
    assert len(sequences) <= 1.04 * max(demand / astuple(limits))


def test_splits_only_examples_that_exceed_a_limit(spark):
    sequences = run_packing(
        spark, [(60, 40), (250, 0), (0, 41)], SequenceLimits(100, 1, 40)
    )
    segment_lengths = sorted((row["n"], row["length"]) for [row] in sequences)
    assert segment_lengths == [(0, 100), (1, 50), (1, 100), (1, 100), (2, 1), (2, 40)]


def test_padding_limit_splits_examples_to_fill_remaining_capacity(spark):
    lengths = [(21, 30)] * 200
    assert len(run_packing(spark, lengths, SequenceLimits(100, 8, 100))) == 200
    assert len(
        run_packing(spark, lengths, SequenceLimits(100, 8, 100), most_padding=0)
    ) == math.ceil(200 * 51 / 100)
    assert (
        len(run_packing(spark, lengths, SequenceLimits(100, 8, 40), most_padding=0))
        == 200 * 30 / 40
    )


def test_packing_is_independent_of_arrow_batch_size(spark):
    lengths = [(n % 37, 1 + n % 23) for n in range(5000)]
    with override_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}
    ):
        small_batch_result = run_packing(spark, lengths, SequenceLimits(128, 8, 64))
    assert small_batch_result == run_packing(spark, lengths, SequenceLimits(128, 8, 64))


def test_missing_mask_values_default_to_one_and_empty_examples_are_dropped(spark):
    _, tokens, _ = example(0, 0, 3)
    rows = [
        (0, tokens, None),
        (1, tokens, b"\0"),
        (2, tokens, b"\0" * 9),
        (3, None, b"\1"),
        (None, b"", b""),
    ]
    actual = pack_examples(literal_frame(spark, rows, EXAMPLES_SCHEMA)).select(
        "n", "loss_mask", "loss_tokens"
    )
    assert sorted(collect_rows(actual)) == [
        (0, b"\1\1\1", 3),
        (1, b"\0\1\1", 2),
        (2, b"\0\0\0", 0),
    ]


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_packing_preserves_all_document_tokens(spark, vocabulary, tokenizer, rows):
    docs = make_documents_df(
        spark, rows, (*CONFLICTING_COLUMNS, "ticket", "tokens", "START", "offset")
    )
    segments = collect_records(
        pack_examples(
            build_document_examples(docs, vocabulary, 1), SequenceLimits(512, 4, 512)
        )
    )
    tokens = [(row[0], encode_token_bytes(tokenizer, row[1], 1)) for row in rows]
    expected = (
        (n, offset // 4, ids[offset : offset + 2048])
        for n, ids in tokens
        for offset in range(0, len(ids), 2048)
    )
    assert count_records_by(segments, "doc_id", "start", "tokens") == Counter(expected)
    assert all(
        segment["loss_tokens"] == segment["length"] and segment["ticket"] == "ticket"
        for segment in segments
    )


def test_loss_covers_only_assistant_turns_and_long_conversations_are_split(
    spark, vocabulary, tokenizer
):
    def encode(*turns: str) -> tuple[bytes, bytes]:
        tokens = [encode_token_bytes(tokenizer, turn, 1) for turn in turns]
        masks = (
            bytes(["assistant" in turn]) * (len(ids) // 4)
            for turn, ids in zip(turns, tokens, strict=True)
        )
        return b"".join(tokens), b"".join(masks)

    turns = [
        (1, 1, "assistant", "Blue."),
        (1, 0, "user", "Which colour?"),
        (1, None, None, None),
    ]
    turns += [(None, 0, "user", "")] + [(2, 5, "assistant", "Yes")] * 300
    with override_settings(spark, LARGE_SCALE_SETTINGS):
        turns_df = literal_frame(
            spark, [(*turn, "extra") for turn in turns], TURNS_SCHEMA
        )
        part_tokens = 100 * len(encode("assistant: Yes")[1])
        actual = collect_rows(
            build_conversation_examples(
                turns_df, vocabulary, 1, part_tokens=part_tokens
            )
        )
    expected = [
        (1, 0, *encode(": ", "user: Which colour?", "assistant: Blue.")),
        (None, 0, *encode("user: ")),
    ]
    assert Counter(actual) == Counter(
        expected + [(2, part, *encode(*["assistant: Yes"] * 100)) for part in range(3)]
    )
    assert pack_examples(
        build_conversation_examples(turns_df.limit(0), vocabulary, 1)
    ).isEmpty()


def test_sample_conversations_fill_loss_token_budget(spark, vocabulary, medium_folder):
    turns_df = spark.read.parquet(f"{medium_folder}/conversations.parquet")
    segments = pack_examples(
        build_conversation_examples(turns_df, vocabulary, 1)
    ).toPandas()
    sequences = segments.groupby("sequence_id")[["length", "loss_tokens"]].sum()
    assert (
        sequences.length.max() <= 2048
        and 0.85 * 1536 < sequences.loss_tokens.mean() <= 1536
    )


def test_rejects_invalid_limits():
    with pytest.raises(ValueError, match="positive"):
        SequenceLimits(segments=0)
