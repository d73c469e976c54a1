"""Vector bin packing of training examples with the dot-product heuristic (Panigrahy et al., 2011).

Each example has a demand vector of tokens, segments and loss tokens. Of all examples that fit the open sequence, the
one whose demand has the largest dot product with the remaining capacity is added next. A sequence that is low on loss
budget therefore favours long prompts, and one that is low on tokens favours long answers.

A single shuffle distributes the examples to tasks in hash order. That mixes sources and duplicates, which training
needs anyway, so each block of a few thousand examples is an unbiased sample of the corpus and is packed independently.
Only the last sequences of a block can be underfilled, and all segments of a sequence are adjacent in the output.
"""

import math
from collections.abc import Iterator
from dataclasses import astuple, dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bounceback.llm.buffers import (
    to_binary_array,
    flatten_binary_array,
    prefetch_batches,
    with_memory_release,
    with_columns,
)
from bounceback.llm.expressions import let
from bounceback.llm.frames import PASSTHROUGH, IsolatedFrame
from bounceback.llm.vocabulary import TOKEN_DTYPE, token_count

_EXAMPLES_PER_BLOCK = 2048
_PLACEMENT_FIELDS = (
    "length bigint, loss_tokens bigint, sequence_id bigint, offset bigint"
)


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for one packed sequence."""

    tokens: int = 2048
    segments: int = 32
    loss_tokens: int = 1536

    def __post_init__(self):
        if min(astuple(self)) < 1:
            raise ValueError("limits must be positive")


def pack_examples(
    examples: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    most_padding: int | None = None,
) -> DataFrame:
    """Pack rows of ``tokens`` and ``loss_mask``, returning one row per segment with ``sequence_id`` and ``offset``.

    A segment has its own ``tokens`` and ``loss_mask``, their ``start`` in the example, its ``length`` and its number
    of ``loss_tokens``. An example is one segment unless it exceeds a limit on its own. If ``most_padding`` is set and
    no pending example fits a gap of more tokens than that, one is split and its prefix goes into the gap. Offsets are
    zero-based and contiguous.

    Tokens not covered by a null or short mask count as loss tokens. Examples with null or empty tokens are dropped,
    and duplicates are packed once per occurrence. Ties between equal demands are broken by hash, so the same input
    partitions produce the same sequences, including on task retries.
    """

    @with_memory_release
    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        id_counter = count()
        for block in _rebatch(prefetch_batches(batches)):
            yield _pack_block(block, limits, most_padding, id_counter)

    isolated = IsolatedFrame(examples, "tokens", "loss_mask")
    fields = StructType.fromDDL(_PLACEMENT_FIELDS)
    chunks = isolated.rows.select(
        PASSTHROUGH, F.inline_outer(_split_to_limits(limits))
    ).where("start IS NOT NULL")
    # Salt with the partition id: duplicates only share a key within a partition, so no group gets too big for a task.
    shuffle_key = F.xxhash64(
        F.spark_partition_id(),
        F.col(PASSTHROUGH).cast("string"),
        "start",
        "tokens",
        "loss_mask",
    )
    # Use few tasks for a small input, since each task can end with an underfilled sequence.
    bucket = F.pmod(
        "ticket", F.lit(math.ceil(max(examples.count(), 1) / _EXAMPLES_PER_BLOCK))
    )
    shuffled = (
        chunks.withColumn("ticket", shuffle_key)
        .repartition(bucket)
        .sortWithinPartitions("ticket")
        .drop("ticket")
    )
    packed = shuffled.mapInArrow(
        pack_partition, StructType([*shuffled.schema, *fields])
    )
    global_sequence_id = F.shiftleft(F.spark_partition_id().cast("bigint"), 32) + F.col(
        "sequence_id"
    )
    return isolated.result(
        packed.withColumn("sequence_id", global_sequence_id), "start", *fields.names
    )


def _split_to_limits(limits: SequenceLimits) -> Column:
    """Split an example into chunks that each fit an empty sequence. An example within the limits is a single chunk."""
    length = token_count("tokens").cast("int")

    def split_example(example: Column) -> Column:
        def make_chunk(start: Column, size: Column) -> Column:
            return F.struct(
                start.cast("bigint").alias("start"),
                F.substring(
                    example["tokens"],
                    TOKEN_DTYPE.itemsize * start + 1,
                    TOKEN_DTYPE.itemsize * size,
                ).alias("tokens"),
                F.substring(example["mask"], start + 1, size).alias("loss_mask"),
            )

        loss_tokens = F.octet_length(
            F.replace(example["mask"].cast("string"), F.lit("\x00"))
        )
        max_size = F.least(
            F.lit(limits.tokens),
            F.when(loss_tokens > limits.loss_tokens, limits.loss_tokens),
        )
        return let(
            max_size,
            lambda size: F.transform(
                F.sequence(F.lit(0), length - 1, size),
                lambda start: make_chunk(start, size),
            ),
        )

    mask = F.rpad(F.coalesce("loss_mask", F.lit(b"")), length, F.lit(b"\x01"))
    return F.when(
        length > 0, let(F.struct("tokens", mask.alias("mask")), split_example)
    )


def _rebatch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup batches of any size into fixed-size blocks. The last block also includes the remainder."""
    buffered = None
    for batch in batches:
        buffered = batch if buffered is None else pa.concat_batches([buffered, batch])
        while len(buffered) >= 2 * _EXAMPLES_PER_BLOCK:
            yield buffered[:_EXAMPLES_PER_BLOCK]
            buffered = buffered[_EXAMPLES_PER_BLOCK:]
    if buffered is not None:
        yield buffered


class _PendingExamples:
    """The examples of a block that are not yet packed, stored as ranges of the block's tokens."""

    def __init__(self, masks: pa.Array, limits: SequenceLimits):
        mask, offsets = flatten_binary_array(masks)
        self.loss_before = np.cumulative_sum(
            mask > 0, dtype=np.int32, include_initial=True
        )
        self.waiting = np.ones(len(masks), bool)
        self._starts = offsets[:-1].copy()
        self._ends = offsets[1:]
        self._capacity = np.array(astuple(limits), float)
        self._demands = np.array(
            [np.diff(offsets), self.waiting, np.diff(self.loss_before[offsets])], float
        )
        # Normalize demand and remaining capacity by the limits, and weight each dimension by the block's mean demand.
        self._weights = self._demands.mean(axis=1) / self._capacity**3

    def next_sequence(self, most_padding: int | None) -> Iterator[tuple[int, int, int]]:
        """Fill one sequence, yielding the row, start and end of each segment."""
        remaining = self._capacity.copy()
        while (
            fits := self.waiting & (self._demands <= remaining[:, None]).all(axis=0)
        ).any():
            row = (fits * ((self._weights * remaining) @ self._demands)).argmax()
            self.waiting[row] = False
            remaining -= self._demands[:, row]
            yield row, self._starts[row], self._ends[row]
        tokens, segments, loss_tokens = map(int, remaining)
        if (
            most_padding is not None
            and tokens > most_padding
            and segments
            and loss_tokens
            and self.waiting.any()
        ):
            yield self._head(tokens, loss_tokens)

    def _head(self, max_tokens: int, max_loss_tokens: int) -> tuple[int, int, int]:
        """Split the longest prefix that fits off the shortest example, so its remainder can fill a later gap."""
        row = np.where(self.waiting, self._demands[0], np.inf).argmin()
        start = self._starts[row]
        prefix_loss_tokens = (
            self.loss_before[start : self._ends[row]][: max_tokens + 1]
            - self.loss_before[start]
        )
        length = np.searchsorted(prefix_loss_tokens, max_loss_tokens, side="right") - 1
        self._starts[row] += length
        self._demands[:, row] -= length, 0, prefix_loss_tokens[length]
        return row, start, start + length


def _pack_block(
    block: pa.RecordBatch,
    limits: SequenceLimits,
    most_padding: int | None,
    id_counter: Iterator[int],
) -> pa.RecordBatch:
    pending, segments = _PendingExamples(block["loss_mask"], limits), []
    while pending.waiting.any():
        sequence_id = next(id_counter)
        segments += [
            (sequence_id, *segment) for segment in pending.next_sequence(most_padding)
        ]
    sequence_ids, rows, starts, ends = np.array(segments, np.int64).T
    output_offsets = np.cumulative_sum(ends - starts, include_initial=True)

    def gather_segments(values: np.ndarray) -> pa.Array:
        return to_binary_array(
            np.concatenate([values[start:end] for *_, start, end in segments]),
            output_offsets,
        )

    mask, input_offsets = flatten_binary_array(block["loss_mask"])
    return with_columns(
        block.select([PASSTHROUGH]).take(rows),
        start=block["start"].to_numpy()[rows] + starts - input_offsets[rows],
        tokens=gather_segments(
            flatten_binary_array(block["tokens"])[0].view(TOKEN_DTYPE)
        ),
        loss_mask=gather_segments(mask),
        length=ends - starts,
        loss_tokens=(pending.loss_before[ends] - pending.loss_before[starts]).astype(
            np.int64
        ),
        sequence_id=sequence_ids,
        offset=output_offsets[:-1]
        - output_offsets[np.searchsorted(sequence_ids, sequence_ids)],
    )
