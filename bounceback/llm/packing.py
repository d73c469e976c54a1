"""Pack documents into training sequences with bulk-synchronous best-fit bin packing.

Only documents longer than a sequence are split. Chunks longer than half a sequence cannot share one, so each starts
its own. The rest are assigned in parallel rounds. Each round range-sorts the pending chunks together with the gaps
(free space) of the open sequences by descending size, then pairs them by bracket matching, with gaps as opening and
chunks as closing brackets. This matches each chunk to its successor, the smallest gap that fits it. When chunks
compete for a gap, the higher-ranked one gets it and the others get the next smallest. The gaps are then updated, the
longest chunks that fit no gap start new sequences, and the next round begins. Only length histograms are collected
to the driver.
"""

from collections.abc import Iterator, Mapping
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bounceback.llm.buffers import (
    to_binary_array,
    flatten_binary_array,
    with_memory_release,
)
from bounceback.llm.expressions import text_or_empty
from bounceback.llm.frames import PASSTHROUGH, IsolatedFrame
from bounceback.llm.vocabulary import TOKEN_DTYPE, Vocabulary, tokenize_in_batches
from bounceback.operators.frames import union_all
from bounceback.operators.ordered import fold_preceding, total
from bounceback.sources.storage import staged

_CHUNK_FIELDS = "piece int, start bigint, length bigint, tokens binary"
# The maximum number of chunks assigned to one gap grows by this factor each round.
_SLOT_GROWTH = 4


def chunk_documents(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int, eos_token_id: int
) -> DataFrame:
    """Tokenize documents into one row per chunk, with ``piece`` (0-based), ``start``, ``length`` and ``tokens``.

    ``eos_token_id`` is appended to every document, so a null or empty text yields one chunk with only that token.
    A document longer than ``capacity`` tokens is split into full chunks, with the remainder in the first chunk.
    Each task encodes the distinct words of its own batches, so no shuffle is needed.
    """

    @with_memory_release
    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, tokens in tokenize_in_batches(batch["text"], vocabulary):
                yield _chunk_batch(
                    batch[row_slice].select([PASSTHROUGH]),
                    tokens,
                    capacity,
                    eos_token_id,
                )

    isolated = IsolatedFrame(docs, "text")
    chunk_schema = StructType.fromDDL(_CHUNK_FIELDS)
    texts = isolated.rows.select(PASSTHROUGH, text_or_empty().alias("text"))
    chunks = texts.mapInArrow(
        chunk_partition, StructType([texts.schema[PASSTHROUGH], *chunk_schema])
    )
    return isolated.result(chunks, *chunk_schema.names, without=("text",))


def pack_chunks(chunks: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length``, so that no sequence exceeds the capacity.

    Offsets are contiguous from 0, longest chunk first. Chunks of equal length are interchangeable and are assigned
    in input order. A row whose length is null or outside ``[1, capacity]`` is left unassigned, with nulls in both
    columns.
    """
    isolated = IsolatedFrame(chunks, "length", item=F.monotonically_increasing_id())
    items = staged(isolated.rows, "pieces")
    fits = F.col("length").between(1, capacity)
    is_short = F.coalesce(F.col("length").between(1, capacity // 2), F.lit(False))
    # Sequences started by a long chunk get odd IDs; sequences created later get even IDs.
    preassigned = items.where(~is_short).withColumns(
        {
            "sequence_id": F.when(fits, 2 * F.col("item") + 1),
            "offset": F.when(fits, F.lit(0).cast("bigint")),
        }
    )
    gaps = preassigned.where(fits).select(
        "sequence_id", (capacity - F.col("length")).cast("bigint").alias("room")
    )
    short_chunks = items.where(is_short)
    assignments = _pack_best_fit(
        short_chunks.select("item", F.col("length").cast("bigint")),
        gaps.where("room > 0"),
        capacity,
    )
    return isolated.result(
        preassigned.unionByName(short_chunks.join(assignments, "item")),
        "sequence_id",
        "offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its ``tokens`` and the ``doc_ids`` and ``offsets`` of its chunks.

    Unassigned chunks and all other columns are dropped. Null and duplicate document IDs are preserved, and empty
    input produces empty output.
    """
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "tokens")))
    sequences = (
        packed.where(F.col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
    )
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "pieces.tokens", F.lit(b""), lambda acc, tokens: F.concat(acc, tokens)
        ).alias("tokens"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def _pack_best_fit(pending: DataFrame, gaps: DataFrame, capacity: int) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to every pending ``item``."""
    assignments, next_sequence_index = [], 0
    length_counts = _histogram(pending, "length")
    for round_number in count():
        slot_assignments = staged(
            _assign_slots(pending, _slots(gaps, length_counts, round_number, capacity)),
            "sweep",
        )
        matched = slot_assignments.where("sequence_id IS NOT NULL")
        unmatched = slot_assignments.where("sequence_id IS NULL")
        assignments.append(matched)
        length_counts = _histogram(unmatched, "length")
        if not length_counts:
            break
        gaps = staged(
            _update_remaining_capacity(gaps, matched).where(
                F.col("room") >= min(length_counts)
            ),
            "gaps",
        )
        chunks_per_sequence = capacity // max(length_counts)
        n_overflow = _count_overflow_chunks(
            length_counts, _histogram(gaps, "room"), capacity
        )
        overflow = unmatched.where(F.col("rank") < n_overflow).withColumns(
            {
                "sequence_id": 2
                * (next_sequence_index + F.expr(f"rank DIV {chunks_per_sequence}")),
                "room": F.lit(capacity).cast("bigint"),
            }
        )
        assignments.append(overflow)
        next_sequence_index += n_overflow
        length_counts = _drop_longest(length_counts, n_overflow)
        if not length_counts:
            break
        gaps = gaps.unionByName(
            overflow.groupBy("sequence_id").agg(
                (capacity - F.sum("length")).alias("room")
            )
        )
        pending = unmatched.where(F.col("rank") >= n_overflow)
    # Chunks added to a sequence in the same round share a ``room`` value and are placed after its existing content.
    round_window = Window.partitionBy("sequence_id", "room").orderBy(
        F.desc("length"), "item"
    )
    offset = (
        capacity - F.col("room") + F.sum("length").over(round_window) - F.col("length")
    )
    return union_all(assignments).select("item", "sequence_id", offset.alias("offset"))


def _slots(
    gaps: DataFrame, length_counts: Mapping[int, int], round_number: int, capacity: int
) -> DataFrame:
    """Convert gaps to single-chunk slots, splitting any gap that fits the longest chunk more than once."""
    min_length = min(length_counts, default=capacity)
    max_length = max(length_counts, default=capacity)
    max_slots = min(_SLOT_GROWTH ** (round_number + 1), capacity)
    last_slot = (
        F.greatest(
            F.least(F.expr(f"room DIV {max_length}"), F.lit(max_slots)), F.lit(1)
        )
        - 1
    )
    slots = gaps.where(F.col("room") >= min_length).withColumn(
        "slot", F.explode(F.sequence(F.lit(0), last_slot))
    )
    return slots.withColumn(
        "size",
        F.when(F.col("slot") == 0, F.col("room") - last_slot * max_length).otherwise(
            max_length
        ),
    )


def _assign_slots(pending: DataFrame, slots: DataFrame) -> DataFrame:
    """Return each pending chunk with its slot's ``sequence_id`` and ``room``, or its rank among unmatched chunks."""
    events = union_all(
        [
            slots.select(
                "size",
                F.lit(1).alias("step"),
                F.col("sequence_id").alias("id"),
                "slot",
                "room",
            ),
            pending.select(
                F.col("length").alias("size"),
                F.lit(-1).alias("step"),
                F.col("item").alias("id"),
            ),
        ]
    )
    sort_keys = ["size", "step", "id", "slot"]
    with_depth = fold_preceding(
        events, [], sort_keys, {"depth": total(F.col("step"))}, descending=True
    )
    with_level = with_depth.withColumn(
        "level", F.coalesce("depth", F.lit(0)) + F.least("step", F.lit(0))
    )
    # Slots and chunks alternate within a level, and each size crosses a level at most twice, so partitions stay small.
    level_window = Window.partitionBy("level").orderBy(*map(F.desc, sort_keys))
    paired = with_level.withColumns(
        {
            "sequence_id": F.lag("id").over(level_window),
            "room": F.lag("room").over(level_window),
        }
    )
    chunks = paired.where("step < 0")
    return chunks.selectExpr(
        "id AS item", "size AS length", "sequence_id", "room", "-level - 1 AS rank"
    )


def _update_remaining_capacity(gaps: DataFrame, assigned: DataFrame) -> DataFrame:
    deltas = assigned.select("sequence_id", (-F.col("length")).alias("room"))
    return (
        gaps.unionByName(deltas).groupBy("sequence_id").agg(F.sum("room").alias("room"))
    )


def _histogram(df: DataFrame, size_col: str) -> dict[int, int]:
    """Collect the row count for each size. The number of distinct sizes is bounded by the sequence capacity."""
    return dict(df.groupBy(size_col).count().collect())


def _count_overflow_chunks(
    length_counts: Mapping[int, int], gap_counts: Mapping[int, int], capacity: int
) -> int:
    """Return how many of the longest pending chunks go into new sequences: a lower bound on those that cannot fit."""
    max_length = max(length_counts)
    chunks_per_sequence = capacity // max_length
    n_in_size_class = sum(
        n_chunks
        for length, n_chunks in length_counts.items()
        if capacity // length == chunks_per_sequence
    )
    free_slots = sum(
        gap_size // max_length * n_gaps for gap_size, n_gaps in gap_counts.items()
    )
    # Defer creating a partially filled sequence until the existing gaps are used up.
    sequences_by_count = (
        (n_in_size_class - free_slots) // chunks_per_sequence
        if free_slots
        else -(-n_in_size_class // chunks_per_sequence)
    )
    excess_tokens = sum(length * n for length, n in length_counts.items()) - sum(
        gap_size * n for gap_size, n in gap_counts.items()
    )
    long_chunk_tokens = sum(
        length * n_chunks
        for length, n_chunks in length_counts.items()
        if 2 * length > max_length
    )
    return chunks_per_sequence * max(
        sequences_by_count, min(excess_tokens, long_chunk_tokens) // capacity, 0
    )


def _drop_longest(length_counts: Mapping[int, int], n_to_drop: int) -> dict[int, int]:
    remaining = {}
    for length in sorted(length_counts, reverse=True):
        if length_counts[length] > n_to_drop:
            remaining[length] = length_counts[length] - n_to_drop
        n_to_drop = max(0, n_to_drop - length_counts[length])
    return remaining


def _chunk_batch(
    batch: pa.RecordBatch, tokens: pa.Array, capacity: int, eos_token_id: int
) -> pa.RecordBatch:
    token_bytes, offsets = flatten_binary_array(tokens)
    token_ids = np.insert(
        token_bytes.view(TOKEN_DTYPE), offsets[1:] // TOKEN_DTYPE.itemsize, eos_token_id
    )
    doc_lengths = np.diff(offsets).astype(np.int64) // TOKEN_DTYPE.itemsize + 1
    chunk_counts = -(-doc_lengths // capacity)
    row_index = np.repeat(np.arange(len(doc_lengths)), chunk_counts)
    chunk_index = (
        np.arange(len(row_index)) - (np.cumsum(chunk_counts) - chunk_counts)[row_index]
    )
    end = (
        doc_lengths[row_index] - (chunk_counts[row_index] - 1 - chunk_index) * capacity
    )
    length = np.minimum(end, capacity)
    fields = {
        "piece": chunk_index.astype(np.int32),
        "start": end - length,
        "length": length,
    }
    chunks = batch.take(row_index)
    for name, values in fields.items():
        chunks = chunks.append_column(name, pa.array(values))
    return chunks.append_column(
        "tokens", to_binary_array(token_ids, np.append(0, np.cumsum(length)))
    )
