"""Token alignment between two tokenizers, A and B, for model distillation or embedding transfer.

Both tokenizers encode the same bytes, so each yields a sorted list of token end offsets. For each text, the shorter
list is looked up in the longer one with a galloping search. Shared offsets split the tokens into groups that cover
the same bytes, and the differences between adjacent ranks identify overlapping tokens.

Alignment needs no shuffle. Links (token pairs with the same end offset) are then counted across the corpus, with
partial aggregation in each task. One token of a link is always a suffix of the other, so the number of distinct links
is roughly bounded by the byte size of the two vocabularies, regardless of corpus size. This bound makes the count
table safe to broadcast.
"""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bounceback.llm.buffers import (
    to_binary_array,
    flatten_binary_array,
    prefetch_batches,
    with_memory_release,
    row_slices,
    with_columns,
)
from bounceback.llm.expressions import text_or_empty
from bounceback.llm.frames import PASSTHROUGH, IsolatedFrame
from bounceback.llm.galloping import galloping_search
from bounceback.llm.vocabulary import TOKEN_DTYPE, WordEncoder, tokenize_in_batches
from bounceback.sources.storage import staged

_ALIGNED_FIELDS = "a_tokens binary, b_tokens binary, n_groups bigint, groups string, links binary, overlaps binary"
_SCORE_FIELDS = "n_links bigint, n_best bigint, count_sum bigint"
# A link packed into one 64-bit integer, with the A id in the low 32 bits.
_LINK_DTYPE = np.dtype("<u8")
# Delimiter after an id in ``groups``: within a side, after the A side, after a group, and after a text's last group.
_DELIMITERS = (",", "|", ";", "")


def align_tokens(
    docs: DataFrame, a_encoder: WordEncoder, b_encoder: WordEncoder
) -> DataFrame:
    """Replace ``text`` with ``a_tokens`` and ``b_tokens``, both encoded with a leading space, and add:

    * ``n_groups`` and ``groups``: the ids between shared token boundaries, formatted as ``a1,a2|b1;a3|b2,b3``;
    * ``links``: the A id and B id of each token pair with the same end offset;
    * ``overlaps``: for each A token, the half-open index range of the B tokens that overlap it.

    ``links`` and ``overlaps`` are integer pairs in the same binary format as tokens. All of these columns are empty
    if the text is null or empty, or does not round-trip byte for byte through both tokenizers.
    """

    @with_memory_release
    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a_pieces, b_pieces, labels = lookups_bc.value
        for batch in prefetch_batches(batches):
            for row_slice, a_tokens, b_tokens in tokenize_in_batches(
                batch["text"], a_encoder, b_encoder
            ):
                texts = batch["text"][row_slice].cast(pa.binary())
                is_lossless = pc.and_(
                    _tokens_match_texts(a_tokens, a_pieces, texts),
                    _tokens_match_texts(b_tokens, b_pieces, texts),
                )
                tokenized = with_columns(
                    batch[row_slice].select([PASSTHROUGH]),
                    a_tokens=pc.if_else(is_lossless, a_tokens, b""),
                    b_tokens=pc.if_else(is_lossless, b_tokens, b""),
                )
                # Texts are concatenated for the search, so group them by which side has fewer tokens.
                a_is_shorter = pc.less(
                    pc.binary_length(a_tokens), pc.binary_length(b_tokens)
                )
                for subset in filter(
                    len,
                    (
                        tokenized.filter(a_is_shorter),
                        tokenized.filter(pc.invert(a_is_shorter)),
                    ),
                ):
                    sides = _TokenizedBatch.of(
                        subset["a_tokens"], a_pieces
                    ), _TokenizedBatch.of(subset["b_tokens"], b_pieces)
                    yield with_columns(subset, **_compute_alignment(*sides, labels))

    pieces = _token_bytes_by_id(a_encoder), _token_bytes_by_id(b_encoder)
    delimited_ids = pa.array(
        f"{token_id}{delimiter}"
        for token_id in range(max(map(len, pieces)))
        for delimiter in _DELIMITERS
    )
    lookups_bc = docs.sparkSession.sparkContext.broadcast((*pieces, delimited_ids))
    isolated = IsolatedFrame(docs, "text")
    fields = StructType.fromDDL(_ALIGNED_FIELDS)
    prefixed_text = F.when(text_or_empty() == "", "").otherwise(
        F.concat(F.lit(" "), text_or_empty())
    )
    input_df = isolated.rows.select(PASSTHROUGH, prefixed_text.alias("text"))
    aligned_df = input_df.mapInArrow(
        align_batches, StructType([input_df.schema[PASSTHROUGH], *fields])
    )
    return isolated.result(aligned_df, *fields.names, without=("text",))


def count_links(aligned_df: DataFrame) -> DataFrame:
    """Return the ``count`` of each linked ``a_id`` and ``b_id``, with ``is_best`` marking the top count per B id.

    Ties are all marked best, and the best rows map B's vocabulary onto A's. Duplicate rows are counted each time
    they occur, and null links are ignored.
    """

    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links, counts = np.unique(
                flatten_binary_array(batch["links"])[0].view(_LINK_DTYPE),
                return_counts=True,
            )
            a_ids, b_ids = links.view(TOKEN_DTYPE).astype(np.int64).reshape(-1, 2).T
            yield pa.record_batch({"a_id": a_ids, "b_id": b_ids, "count": counts})

    partial_counts = (
        aligned_df.select("links")
        .dropna()
        .mapInArrow(count_per_batch, "a_id bigint, b_id bigint, count bigint")
    )
    link_counts = partial_counts.groupBy("a_id", "b_id").agg(
        F.sum("count").alias("count")
    )
    # Window partitions are bounded: each B id has at most one row per A id.
    return link_counts.withColumn(
        "is_best", F.col("count") == F.max("count").over(Window.partitionBy("b_id"))
    )


def score_links(aligned_df: DataFrame) -> DataFrame:
    """Replace ``links`` with ``n_links``, the number of best links (``n_best``), and the ``count_sum`` of all links.

    Counts come from ``count_links`` over all rows, and rows without links get zeros. The input is materialized
    because it is read twice, so drop unneeded columns first.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        link_keys, counts, is_best = link_stats_bc.value
        for batch in batches:
            for row_slice in row_slices(flatten_binary_array(batch["links"])[1]):
                data, offsets = flatten_binary_array(batch["links"][row_slice])
                indices = pc.index_in(
                    data.view(_LINK_DTYPE), value_set=link_keys
                ).to_numpy()
                link_offsets = offsets.astype(np.int64) // _LINK_DTYPE.itemsize
                n_best, count_sum = (
                    np.diff(_offsets(values[indices])[link_offsets])
                    for values in (is_best, counts)
                )
                passthrough = batch[row_slice].select([PASSTHROUGH])
                yield with_columns(
                    passthrough,
                    n_links=np.diff(link_offsets),
                    n_best=n_best,
                    count_sum=count_sum,
                )

    isolated = IsolatedFrame(aligned_df, "links")
    fields = StructType.fromDDL(_SCORE_FIELDS)
    staged_df = staged(
        isolated.rows.withColumn("links", F.coalesce("links", F.lit(b""))), "links"
    )
    link_counts = (
        count_links(staged_df)
        .select(F.shiftleft("b_id", 32) + F.col("a_id"), "count", "is_best")
        .toArrow()
    )
    links, *stats = (column.to_numpy() for column in link_counts.columns)
    link_stats_bc = aligned_df.sparkSession.sparkContext.broadcast(
        (pa.array(links.astype(_LINK_DTYPE)), *stats)
    )
    scored_df = staged_df.mapInArrow(
        score_batches, StructType([staged_df.schema[PASSTHROUGH], *fields])
    )
    return isolated.result(scored_df, *fields.names, without=("links",))


class _TokenizedBatch(NamedTuple):
    """One tokenizer's output for concatenated texts: ids, end byte offsets, and each text's first token index."""

    ids: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray

    @classmethod
    def of(cls, tokens: pa.Array, pieces: pa.Array) -> Self:
        """Build a batch from each text's packed tokens."""
        data, offsets = flatten_binary_array(tokens)
        ids = data.view(TOKEN_DTYPE)
        return cls(
            ids,
            np.cumsum(np.diff(flatten_binary_array(pieces)[1]).take(ids)),
            offsets // TOKEN_DTYPE.itemsize,
        )


def _token_bytes_by_id(encoder: WordEncoder) -> pa.Array:
    """Return the bytes of each token, indexed by token id."""
    ids, pieces = (column.chunk(0) for column in encoder.pieces().columns)
    return pieces.take(
        pc.index_in(
            np.arange(pc.max(ids).as_py() + 1, dtype=TOKEN_DTYPE), value_set=ids
        )
    ).fill_null(b"")


def _offsets(sizes: np.ndarray) -> np.ndarray:
    return np.cumulative_sum(sizes, dtype=np.int64, include_initial=True)


def _tokens_match_texts(
    tokens: pa.Array, pieces: pa.Array, texts: pa.Array
) -> pa.Array:
    """Return whether each text's tokens decode to its exact bytes."""
    token_data, token_offsets = flatten_binary_array(tokens)
    data, offsets = flatten_binary_array(pieces.take(token_data.view(TOKEN_DTYPE)))
    return pc.equal(
        to_binary_array(data, offsets[token_offsets // TOKEN_DTYPE.itemsize]), texts
    )


def _find_containing_tokens(a: _TokenizedBatch, b: _TokenizedBatch) -> np.ndarray:
    """Find the B token containing each A token's last byte, using the shorter side as the search keys."""
    if len(a.ends) <= len(b.ends):
        return galloping_search(a.ends, b.ends)
    ranks = galloping_search(b.ends, a.ends)
    upper_bounds = ranks + (a.ends[ranks] == b.ends)
    return np.repeat(np.arange(len(b.ends)), np.diff(upper_bounds, prepend=0))


def _compute_alignment(
    a: _TokenizedBatch, b: _TokenizedBatch, labels: pa.Array
) -> dict[str, pa.Array | np.ndarray]:
    b_indices = _find_containing_tokens(a, b)
    is_shared_boundary = b.ends[b_indices] == a.ends
    a_group_ends = np.flatnonzero(is_shared_boundary)
    b_group_ends = b_indices[a_group_ends]
    group_offsets = np.searchsorted(a_group_ends, a.firsts)
    b_text_starts = np.repeat(b.firsts[:-1], np.diff(a.firsts))
    overlaps = (
        np.append(0, b_indices + is_shared_boundary)[:-1] - b_text_starts,
        b_indices + 1 - b_text_starts,
    )
    return {
        "n_groups": np.diff(group_offsets),
        "groups": _format_groups(a, b, a_group_ends, b_group_ends, labels),
        "links": _pack_id_pairs(
            a.ids[a_group_ends], b.ids[b_group_ends], group_offsets
        ),
        "overlaps": _pack_id_pairs(*overlaps, a.firsts),
    }


def _pack_id_pairs(
    left: np.ndarray, right: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    return to_binary_array(
        np.stack([left, right], axis=1, dtype=TOKEN_DTYPE, casting="unsafe").ravel(),
        2 * offsets,
    )


def _format_groups(
    a: _TokenizedBatch,
    b: _TokenizedBatch,
    a_group_ends: np.ndarray,
    b_group_ends: np.ndarray,
    labels: pa.Array,
) -> pa.Array:
    """Interleave the ids of both sides by group and format them as one delimited string per text."""
    sizes = np.column_stack(
        [np.diff(a_group_ends, prepend=-1), np.diff(b_group_ends, prepend=-1)]
    ).ravel()
    is_a = np.repeat(np.tile([True, False], len(a_group_ends)), sizes)
    merged_ids = np.empty(len(is_a), TOKEN_DTYPE)
    delimiter_indices = np.zeros(len(is_a), TOKEN_DTYPE)
    merged_ids[np.flatnonzero(is_a)], merged_ids[np.flatnonzero(~is_a)] = a.ids, b.ids
    side_ends = np.cumsum(sizes) - 1
    text_offsets = a.firsts + b.firsts
    for index, positions in enumerate(
        (side_ends[::2], side_ends[1::2], text_offsets[text_offsets > 0] - 1), start=1
    ):
        delimiter_indices[positions] = index
    data, offsets = flatten_binary_array(
        labels.take(len(_DELIMITERS) * merged_ids + delimiter_indices)
    )
    return to_binary_array(data, offsets[text_offsets]).view(pa.string())
