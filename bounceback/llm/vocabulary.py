"""Broadcast tokenizers that encode text word by word.

Token IDs are stored in binary columns as little-endian unsigned 32-bit integers, the format that training jobs read.
"""

import json
import os
import re
from abc import ABC, abstractmethod
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer

from bounceback.llm.buffers import (
    to_binary_array,
    flatten_binary_array,
    release_memory,
    row_slices,
)

TOKEN_DTYPE = np.dtype("<u4")
# Text can be split into words before these punctuation marks when they follow a letter or digit.
PUNCTUATION = ".,;:!?、。，"
_ASCII_PUNCTUATION = PUNCTUATION.encode("ascii", "ignore")
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WIDE_SPACE_BYTES = b"\xc2\x9a\x80\x81"
# Appended to a SentencePiece protobuf, where later fields take precedence: normalizer_spec { add_dummy_prefix: false }.
_NO_LEADING_SPACE = b"\x1a\x02\x18\x00"
# The pre-tokenization regex used by byte-level BPE.
_BYTE_LEVEL_SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Blocks whose letter, digit and whitespace classes are stable across recent Unicode versions: Latin through Cyrillic,
# punctuation, kana, common CJK ideographs, Hangul and full-width forms.
_STABLE_UNICODE_RANGES = (
    r"\x00-\u052f\u2000-\u206f\u3000-\u30ff\u4e00-\u9fa5\uac00-\ud7a3\uff00-\uffef"
)
# Rank-based merging takes quadratic time in the word length.
_MAX_RANK_ENCODED_LENGTH = 256
_WORDS_PER_CALL = 2000
_SLICE_BYTES = 512 << 10


def default_tokenizer_path(filename: str = "byte_bpe_50k.json") -> str:
    """Return the path of a tokenizer file under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def token_count(tokens: Column | str) -> Column:
    """Return the number of token IDs in a binary token column."""
    return (F.length(tokens) / TOKEN_DTYPE.itemsize).cast("bigint")


class WordEncoder(ABC):
    """Base class for tokenizers whose tokens never cross word boundaries."""

    def __init__(self, max_token_id: int):
        self._stored_id = np.min_scalar_type(max_token_id).newbyteorder("<")

    @abstractmethod
    def pieces(self) -> pa.Table:
        """Return a table of each token's ``id`` and its bytes (``piece``)."""

    @abstractmethod
    def _ids_of(self, words: list[str]) -> list[list[int]]:
        """Return the token IDs of each word without adding special tokens."""

    def encode_words(self, words: pa.Array) -> pa.Array:
        """Encode each word, packing its token IDs into the smallest integer type that fits the vocabulary."""
        ids, counts = [np.empty(0, self._stored_id)], [0]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = (
                words[start : start + _WORDS_PER_CALL]
                .cast(pa.string())
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoded = self._ids_of(batch)
            ids.append(np.fromiter(chain.from_iterable(encoded), self._stored_id))
            counts.extend(map(len, encoded))
        return to_binary_array(np.concatenate(ids), np.cumsum(counts))

    def concatenated(
        self, encoded_words: pa.Array, word_offsets: np.ndarray
    ) -> pa.Array:
        """Concatenate packed per-word IDs into one token sequence per text, given each text's first word index."""
        data, offsets = flatten_binary_array(encoded_words)
        return to_binary_array(
            data.view(self._stored_id).astype(TOKEN_DTYPE),
            offsets[word_offsets] // self._stored_id.itemsize,
        )


class Vocabulary(WordEncoder):
    """A Hugging Face ``tokenizers`` file, loaded on the driver and broadcast to the executors.

    Text must be encodable word by word, so tokenizers with a normalizer or a pre-tokenizer other than byte-level BPE's
    are rejected. If ``special_tokens`` is False, special token strings are encoded as plain text.

    Ordinary words are encoded with ``tiktoken``, which is much faster, when it is guaranteed to produce the same IDs.
    """

    def __init__(self, spark: SparkSession, path: str, special_tokens: bool = True):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        if not special_tokens:
            config["added_tokens"] = [
                token for token in config["added_tokens"] if not token["special"]
            ]
        _require_plain_byte_level(config, path)
        tokenizer = Tokenizer.from_str(json.dumps(config))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        super().__init__(max(tokenizer.get_vocab().values()))
        self._tokenizer = spark.sparkContext.broadcast(tokenizer)
        added_tokens = [token["content"] for token in config["added_tokens"]]
        self._unusual = re.compile(
            "|".join([f"[^{_STABLE_UNICODE_RANGES}]", *map(re.escape, added_tokens)])
        )
        self._by_rank = spark.sparkContext.broadcast(
            _rank_encoder(tokenizer, config["model"], self.pieces())
        )

    def pieces(self) -> pa.Table:
        """Decode tokens to bytes. The file stores printable bytes as is and maps the rest to code points from 256."""
        printable = [
            *range(ord("!"), ord("~") + 1),
            *range(ord("¡"), ord("¬") + 1),
            *range(ord("®"), ord("ÿ") + 1),
        ]
        unprintable = sorted(set(range(256)) - set(printable))
        char_to_byte = {chr(byte): byte for byte in printable} | {
            chr(256 + i): byte for i, byte in enumerate(unprintable)
        }
        vocab = self._tokenizer.value.get_vocab()
        token_bytes = [
            (
                bytes(map(char_to_byte.get, token))
                if char_to_byte.keys() >= set(token)
                else token.encode()
            )
            for token in vocab
        ]
        return pa.table(
            {
                "id": pa.array(vocab.values(), pa.uint32()),
                "piece": pa.array(token_bytes, pa.binary()),
            }
        )

    def _ids_of(self, words: list[str]) -> list[list[int]]:
        if self._by_rank.value is None:
            return self._ids_by_merges(words)
        encode_by_rank = self._by_rank.value.encode_ordinary
        needs_fallback = self._unusual.search
        encoded = [
            (
                None
                if len(word) > _MAX_RANK_ENCODED_LENGTH or needs_fallback(word)
                else encode_by_rank(word)
            )
            for word in words
        ]
        fallback_ids = iter(
            self._ids_by_merges(
                [word for word, ids in zip(words, encoded, strict=True) if ids is None]
            )
        )
        return [next(fallback_ids) if ids is None else ids for ids in encoded]

    def _ids_by_merges(self, words: list[str]) -> list[list[int]]:
        # Each task has one core, so a thread pool per worker would only waste memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return [
            encoding.ids
            for encoding in self._tokenizer.value.encode_batch_fast(
                words, add_special_tokens=False
            )
        ]


class SentencePieceVocabulary(WordEncoder):
    """A SentencePiece model, loaded on the driver and broadcast to the executors.

    Adding a leading space is left to the caller. Models with pieces that cross word boundaries are rejected.
    """

    def __init__(self, spark: SparkSession, path: str):
        model = SentencePieceProcessor(
            model_proto=Path(path).read_bytes() + _NO_LEADING_SPACE
        )
        super().__init__(len(model) - 1)
        self._model = spark.sparkContext.broadcast(model)
        boundary_pattern = re.compile(rb"[^\x00- ][ \n]|[a-z][%b]" % _ASCII_PUNCTUATION)
        if any(map(boundary_pattern.search, self.pieces()["piece"].to_pylist())):
            raise ValueError(f"{path} has pieces that span words")

    def pieces(self) -> pa.Table:
        """Decode tokens to bytes. The model represents a space as U+2581 and a raw byte as ``<0xHH>``."""
        model = self._model.value
        tokens = enumerate(map(model.id_to_piece, range(len(model))))
        token_bytes = [
            (
                bytes.fromhex(token[3:5])
                if model.is_byte(i)
                else token.replace("▁", " ").encode()
            )
            for i, token in tokens
        ]
        return pa.table(
            {
                "id": pa.array(range(len(model)), pa.uint32()),
                "piece": pa.array(token_bytes, pa.binary()),
            }
        )

    def _ids_of(self, words: list[str]) -> list[list[int]]:
        return self._model.value.encode(words, num_threads=1)


def tokenize_in_batches(
    texts: pa.Array, *encoders: WordEncoder
) -> Iterator[tuple[slice, *tuple[pa.Array, ...]]]:
    """Yield each batch's row slice and its tokens from each encoder. Each distinct word is encoded only once."""
    batch_slices = list(row_slices(flatten_binary_array(texts)[1], _SLICE_BYTES))
    words, word_offsets = zip(
        *(_split_words(texts[batch_slice]) for batch_slice in batch_slices), strict=True
    )
    # Task memory peaks with the dictionary-encoding hash table, so release freed memory before and after building it.
    release_memory()
    dict_chunks = pa.chunked_array(words).dictionary_encode().chunks
    del words
    release_memory()
    ids = {
        encoder: encoder.encode_words(dict_chunks[-1].dictionary)
        for encoder in encoders
    }
    for batch_slice, chunk, offsets in zip(
        batch_slices, dict_chunks, word_offsets, strict=True
    ):
        yield batch_slice, *(
            encoder.concatenated(ids[encoder].take(chunk.indices), offsets)
            for encoder in encoders
        )


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at boundaries that no token crosses.

    Return the words, followed by one empty word, and the index of each text's first word.
    """

    def byte_mask(byte_values: bytes, data: np.ndarray) -> np.ndarray:
        return np.isin(np.arange(256), list(byte_values)).take(data)

    data, offsets = flatten_binary_array(texts)
    current = data[2:]
    prev = data[1:-1]
    prev2 = data[:-2]
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[2:-1] = (
        byte_mask(b" \n", current)
        & (prev > ord(" "))
        & ~byte_mask(_WIDE_SPACE_BYTES, prev2)
    )
    is_word_start[2:-1] |= (
        byte_mask(_ASCII_PUNCTUATION, current) & (prev >= ord("a")) & (prev <= ord("z"))
    )
    is_word_start[offsets] = True
    boundaries = np.append(np.flatnonzero(is_word_start), len(data))
    return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


def _rank_encoder(
    tokenizer: Tokenizer, model: dict, pieces: pa.Table
) -> Encoding | None:
    """Build a ``tiktoken`` encoder that merges by lowest token ID, or return None if it could differ from the BPE rules.

    The two are equivalent if IDs increase in merge order and each merged token encodes to itself. Any adjacent pair
    that forms a token has then been merged as it would be in isolation, so it is the pair in that token's merge rule.
    """
    merged_tokens = [
        "".join(pair.split(" ") if isinstance(pair, str) else pair)
        for pair in model["merges"]
    ]
    merged_ids = [model["vocab"][token] for token in merged_tokens]
    byte_ids = [
        token_id for token, token_id in model["vocab"].items() if len(token) == 1
    ]
    id_to_bytes = dict(
        zip(pieces["id"].to_pylist(), pieces["piece"].to_pylist(), strict=True)
    )
    has_every_byte = sorted(id_to_bytes[token_id] for token_id in byte_ids) == [
        bytes([byte]) for byte in range(256)
    ]
    has_affixes = model.get("continuing_subword_prefix") or model.get(
        "end_of_word_suffix"
    )
    if has_affixes or not has_every_byte or merged_ids != sorted(set(merged_ids)):
        return None
    if any(len(tokenizer.model.tokenize(token)) > 1 for token in merged_tokens):
        return None
    ranks = {id_to_bytes[token_id]: token_id for token_id in byte_ids + merged_ids}
    return Encoding(
        "by-rank", pat_str=_BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={}
    )


def _require_plain_byte_level(config: dict, path: str) -> None:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    has_plain_added_tokens = not any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or re.search(rf"[\s{PUNCTUATION}]", token["content"])
        for token in config["added_tokens"]
    )
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    is_plain_bpe = (
        model.get("type") == "BPE"
        and not model.get("dropout")
        and config["normalizer"] is None
    )
    if not (
        is_byte_level
        and not pre_tokenizer["add_prefix_space"]
        and is_plain_bpe
        and has_plain_added_tokens
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
