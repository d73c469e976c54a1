"""BPE encoding via a lookup table of distinct words, and decoding via the piece table.

Spark splits the texts into words and counts them, and each distinct word is encoded once. Its token ids are then
joined back to every occurrence. The same approach is used for any corpus size.

The most frequent words would be hot keys in a shuffle, so they are broadcast, up to a fixed byte limit. Each text is
dictionary-encoded as their frequency ranks, about two bytes per word, with a placeholder for each rare word. Rare
words are shuffle-joined with the word table, and their ids fill the placeholders by row id and position. The raw texts
are never shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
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
from bounceback.llm.expressions import find_matches, text_or_empty
from bounceback.llm.frames import PASSTHROUGH, IsolatedFrame
from bounceback.llm.vocabulary import PUNCTUATION, TOKEN_DTYPE, Vocabulary
from bounceback.sources.storage import (
    create_scratch_folder,
    scratch_scope,
    staged,
    stage_to_path,
)

# A word ends before whitespace, or between a letter or digit and punctuation. No token crosses either boundary,
# regardless of the tokenizer's Unicode version; finer splits are left to the tokenizer.
_WORD_PATTERN = (
    rf"(?U)\s*+(?:[{PUNCTUATION}]*+[^\s{PUNCTUATION}]++(?<=[\p{{L}}\p{{N}}])|\S++)|\s++"
)
# Fast path for plain prose: splits exactly as above, without Unicode property lookups.
_PLAIN_WORD_PATTERN = r"[ \n][@-z]*[a-z](?=[ \n.,])|[.,](?=[ \n])"
_ENCODED_FIELDS = "codes binary, rare_words array<string>"
_WORDS_PER_SLICE = 400_000
_ROW_OVERHEAD_BYTES = 8
# Words with fewer occurrences are never broadcast.
_MIN_WORD_COUNT = 4
# Codes are varints: seven bits per byte, least significant first. The high bit is the continuation flag.
_CODE_BITS, _CODE_BYTES, _MORE = 7, 4, 128


def build_word_table(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each distinct ``word`` in the corpus with its ``count`` and packed token ``ids``."""

    @F.arrow_udf("binary")
    def encode(words: pa.Array) -> pa.Array:
        return vocabulary.encode_words(words)

    word_counts = (
        docs.select(F.explode(_split_words()).alias("word")).groupBy("word").count()
    )
    return staged(word_counts.withColumn("ids", encode("word")), "word-table", "zstd")


def encode_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    broadcast_bytes: int = 16 << 20,
    round_trip: bool = False,
) -> DataFrame:
    """Replace ``text`` with ``tokens``: the tokenizer's ids for the whole text, with no special tokens added.

    A special token that appears literally in a text gets its own id. Null or empty texts have no tokens.
    ``broadcast_bytes`` limits how much of the word table is broadcast to each task and does not affect the result.
    ``round_trip`` also adds the decoded ``text`` in the same step, which needs half as many Python workers as
    calling ``decode_documents`` afterwards.
    """

    @with_memory_release
    def resolve_token_ids(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in prefetch_batches(batches):
            for row_slice in row_slices(
                flatten_binary_array(batch["codes"])[1], _WORDS_PER_SLICE
            ):
                codes, word_offsets = _decode_varints(batch["codes"][row_slice])
                # Fill the placeholders with the rare words' ids, which are in the same order.
                rare_ids = batch["rare_ids"][row_slice].flatten().cast(pa.binary())
                indices = codes - 1
                indices[codes == 0] = len(frequent_ids_bc.value) + np.arange(
                    len(rare_ids)
                )
                ids = pa.concat_arrays([frequent_ids_bc.value, rare_ids]).take(indices)
                output = with_columns(
                    batch[row_slice].select([PASSTHROUGH]),
                    tokens=vocabulary.concatenated(ids, word_offsets),
                )
                yield (
                    with_columns(
                        output, text=_join_pieces(output["tokens"], pieces_bc.value)
                    )
                    if pieces_bc
                    else output
                )

    spark = docs.sparkSession
    isolated = IsolatedFrame(docs, "text", row=F.monotonically_increasing_id())
    staging_dir = create_scratch_folder(spark, "coded-texts")
    # Free the scratch space used by the word table and the joined positions before the final join needs it.
    with scratch_scope(spark):
        word_table = build_word_table(docs, vocabulary)
        is_frequent = F.col("count") >= _min_count_to_broadcast(
            word_table, broadcast_bytes
        )
        frequent_words_bc, frequent_ids_bc = _broadcast_by_rank(
            word_table.where(is_frequent)
        )
        codes_df = stage_to_path(
            _dictionary_encode(isolated.rows, frequent_words_bc),
            f"{staging_dir}/codes",
            "zstd",
        )
        rare_ids_df = stage_to_path(
            _lookup_rare_word_ids(codes_df, word_table.where(~is_frequent)),
            f"{staging_dir}/rare-ids",
            "zstd",
        )
    pieces_bc = (
        spark.sparkContext.broadcast(vocabulary.pieces()) if round_trip else None
    )
    joined_df = codes_df.join(rare_ids_df, "row", "left").select(
        PASSTHROUGH, "codes", "rare_ids"
    )
    added_fields = StructType.fromDDL(
        "tokens binary, text string" if round_trip else "tokens binary"
    )
    encoded_df = joined_df.mapInArrow(
        resolve_token_ids, StructType([joined_df.schema[PASSTHROUGH], *added_fields])
    )
    return isolated.result(encoded_df, *added_fields.names, without=("text",))


def decode_documents(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``text`` by looking up each id of ``tokens`` in the piece table, which is small enough to broadcast.

    As in the tokenizer, special tokens are decoded literally, unknown ids are skipped, and invalid UTF-8 becomes
    U+FFFD. Null or empty tokens decode to an empty text.
    """
    pieces_bc = encoded_df.sparkSession.sparkContext.broadcast(vocabulary.pieces())

    @F.arrow_udf("string")
    def decode(tokens: pa.Array) -> pa.Array:
        tokens = tokens.fill_null(b"")
        slices = row_slices(flatten_binary_array(tokens)[1])
        return pa.concat_arrays(
            [_join_pieces(tokens[row_slice], pieces_bc.value) for row_slice in slices]
        )

    return encoded_df.withColumn("text", decode("tokens"))


def _join_pieces(tokens: pa.Array, pieces: pa.Table) -> pa.Array:
    """Hash-join token ids with the piece table and concatenate the pieces into one text per row."""
    token_data, token_offsets = flatten_binary_array(tokens)
    indices = pc.index_in(
        pa.array(token_data.view(TOKEN_DTYPE)), value_set=pieces["id"].chunk(0)
    )
    data, offsets = flatten_binary_array(
        pieces["piece"].chunk(0).take(indices).fill_null(b"")
    )
    texts = np.split(data, offsets[token_offsets[1:-1] // TOKEN_DTYPE.itemsize])
    return pa.array([str(text, "utf-8", "replace") for text in texts], pa.string())


def _split_words() -> Column:
    return find_matches(text_or_empty(), f"{_PLAIN_WORD_PATTERN}|{_WORD_PATTERN}")


def _min_count_to_broadcast(word_table: DataFrame, byte_budget: int) -> int:
    """Return the lowest power-of-two count threshold at which the frequent words fit in ``byte_budget``."""
    size = F.sum(F.octet_length("word") + F.length("ids") + _ROW_OVERHEAD_BYTES)
    for bit_length, bucket_bytes in sorted(
        word_table.groupBy(F.length(F.bin("count"))).agg(size).collect(), reverse=True
    ):
        byte_budget -= bucket_bytes
        if byte_budget < 0:
            return max(1 << bit_length, _MIN_WORD_COUNT)
    return _MIN_WORD_COUNT


def _broadcast_by_rank(frequent_df: DataFrame) -> tuple[Broadcast, Broadcast]:
    """Broadcast the words and their token ids, sorted by descending frequency."""
    ranked = frequent_df.toArrow().sort_by([("count", "descending")])
    sc = frequent_df.sparkSession.sparkContext
    words_bc, ids_bc = (
        sc.broadcast(ranked[name].cast(pa.binary()).combine_chunks())
        for name in ("word", "ids")
    )
    return words_bc, ids_bc


def _dictionary_encode(df: DataFrame, frequent_words_bc: Broadcast) -> DataFrame:
    """Encode each text as ``codes`` (1-based word ranks, or 0 for a rare word) and the matching ``rare_words``."""

    @with_memory_release
    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in prefetch_batches(batches):
            words = batch["words"].flatten()
            offsets = batch["words"].offsets.to_numpy()
            codes = (
                pc.index_in(words.cast(pa.binary()), value_set=frequent_words_bc.value)
                .fill_null(-1)
                .to_numpy()
                + 1
            )
            rare_indices = np.flatnonzero(codes == 0)
            word_offsets = offsets - offsets[0]
            rare_words = pa.ListArray.from_arrays(
                np.searchsorted(rare_indices, word_offsets).astype(np.int32),
                words.take(rare_indices),
            )
            for row_slice in row_slices(word_offsets, _WORDS_PER_SLICE):
                starts = word_offsets[row_slice.start : row_slice.stop + 1]
                packed = _encode_varints(
                    codes[starts[0] : starts[-1]], starts - starts[0]
                )
                yield with_columns(
                    batch[row_slice].drop_columns("words"),
                    codes=packed,
                    rare_words=rare_words[row_slice],
                )

    schema = StructType(
        [*df.select("row", PASSTHROUGH).schema, *StructType.fromDDL(_ENCODED_FIELDS)]
    )
    return df.select("row", PASSTHROUGH, _split_words().alias("words")).mapInArrow(
        encode_batches, schema
    )


def _lookup_rare_word_ids(codes_df: DataFrame, rare_df: DataFrame) -> DataFrame:
    """Return the token ids of each row's rare words, ordered by position."""
    positions_df = codes_df.select(
        "row", F.posexplode("rare_words").alias("position", "word")
    )
    # Materialize the join so its two shuffles can be cleaned up before the third is written.
    joined_df = staged(
        positions_df.join(rare_df, "word").select("row", "position", "ids"),
        "rare-positions",
        "zstd",
    )
    ordered_ids = F.sort_array(F.collect_list(F.struct("position", "ids")))["ids"]
    # A row's words are spread across all join tasks, so map-side aggregation would not help.
    return (
        joined_df.repartition("row").groupBy("row").agg(ordered_ids.alias("rare_ids"))
    )


def _encode_varints(codes: np.ndarray, word_offsets: np.ndarray) -> pa.Array:
    sizes = 1 + sum(codes >> (_CODE_BITS * byte) > 0 for byte in range(1, _CODE_BYTES))
    starts = np.cumulative_sum(sizes, include_initial=True)
    shifted = np.repeat(codes, sizes) >> _varint_shifts(starts)
    return to_binary_array(
        np.where(shifted < _MORE, shifted, shifted | _MORE).astype(np.uint8),
        starts[word_offsets],
    )


def _decode_varints(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the codes of all texts as a flat array, and each text's offset into it."""
    data, offsets = flatten_binary_array(packed)
    starts = np.append(0, np.flatnonzero(data < _MORE) + 1)
    prefix_sums = np.cumulative_sum(
        (data % _MORE) << _varint_shifts(starts), include_initial=True
    )
    return np.diff(prefix_sums[starts]), np.searchsorted(starts, offsets)


def _varint_shifts(starts: np.ndarray) -> np.ndarray:
    """Return the bit shift of each byte within its varint."""
    return _CODE_BITS * (
        np.arange(starts[-1]) - np.repeat(starts[:-1], np.diff(starts))
    )
