"""Task-local helpers for the Jaccard join: hashing word shingles and comparing small groups of shingle sets."""

from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from bounceback.llm.buffers import flatten_binary_array, row_slices

_WORD_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Multiplying by an odd number permutes the hashes, so each multiplier defines another global shingle ordering.
_PERMUTATION_MULTIPLIERS = (
    np.uint64(0xBF58476D1CE4E5B9),
    np.uint64(0x94D049BB133111EB),
)
_MATMUL_CHUNK_COLUMNS = 2048
_SHINGLES_PER_RUN = 6_000_000


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles as sorted 64-bit hashes. Fewer than ``width`` words form a single shingle."""
    for row_slice in row_slices(flatten_binary_array(texts)[1]):
        word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts[row_slice]))
        is_word = pc.binary_length(word_lists.flatten()).to_numpy() > 0
        encoded = word_lists.flatten().dictionary_encode()
        distinct_words = encoded.dictionary.cast(pa.binary()).to_numpy(
            zero_copy_only=False
        )
        word_hashes = np.fromiter(map(xxh3_64_intdigest, distinct_words), np.uint64)[
            encoded.indices.to_numpy()[is_word]
        ]
        shingle_hashes = _rolling_hashes(word_hashes, width)
        for start, end in pairwise(
            np.append(0, np.cumsum(is_word))[word_lists.offsets.to_numpy()].tolist()
        ):
            if end - start < width:
                yield _rolling_hashes(word_hashes[start:end], max(end - start, 1))
            else:
                sorted_hashes = np.sort(shingle_hashes[start : end - width + 1])
                yield sorted_hashes[
                    np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])
                ]


def sorted_runs(sets: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Yield the shingles of all sets in sorted runs of a few million, so that duplicates within a run are adjacent."""
    run = np.empty(_SHINGLES_PER_RUN, np.uint64)
    offset = 0
    for shingles in sets:
        while len(shingles):
            chunk, shingles = np.split(shingles, [len(run) - offset])
            run[offset : offset + len(chunk)] = chunk
            offset = (offset + len(chunk)) % len(run)
            if not offset:
                run.sort()
                yield run
    run[:offset].sort()
    yield run[:offset]


def prefix_length(size: int, threshold: Fraction) -> int:
    """Return the prefix filter length: under any fixed ordering, similar sets share a shingle in their prefixes."""
    return size + (-size * threshold.numerator) // threshold.denominator + 1


def candidate_matrix(sets: Sequence[np.ndarray], threshold: Fraction) -> np.ndarray:
    """Return a boolean matrix of the pairs that pass the size filter and, under every ordering, the prefix filter.

    Each set must already be sorted by the first ordering.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    candidates = sizes[:, None] * threshold.denominator >= sizes * threshold.numerator
    candidates = candidates & candidates.T
    lengths = [prefix_length(len(shingles), threshold) for shingles in sets]
    candidates &= _prefix_overlap_matrix(
        [shingles[:length] for shingles, length in zip(sets, lengths, strict=True)]
    )
    for factor in _PERMUTATION_MULTIPLIERS:
        prefixes = [
            np.partition(shingles * factor, length - 1)[:length]
            for shingles, length in zip(sets, lengths, strict=True)
        ]
        candidates &= _prefix_overlap_matrix(prefixes)
    return candidates


def verify_similar_pairs(
    sets: Sequence[np.ndarray],
    in_core: np.ndarray,
    threshold: Fraction,
    every_pair: bool,
    max_neighbour_sizes: np.ndarray | float = np.inf,
) -> Iterator[tuple[int, int, float, bool]]:
    """Yield edges between similar sets: both indices, the Jaccard similarity, and whether they connect to the core.

    A breadth-first search starts from the core, whose sets are known to be connected. Unless ``every_pair`` is set,
    it skips candidates that have already been reached, and so yields fewer edges than there are sets. A set is never
    compared with one larger than its limit in ``max_neighbour_sizes``.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    within_size_limit = sizes[:, None] <= max_neighbour_sizes
    candidates = (
        candidate_matrix(sets, threshold) & within_size_limit & within_size_limit.T
    )
    distinct, codes = np.unique(np.concatenate(sets), return_inverse=True)
    encoded_sets = np.split(codes, np.cumsum(sizes)[:-1])
    last_seen_in = np.full(len(distinct), -1)
    unreached = ~in_core
    unvisited = np.ones(len(sets), bool)
    queue = deque(np.flatnonzero(in_core))
    from_core = True
    while queue or unreached.any():
        if not queue:
            queue = deque([unreached.argmax()])
            from_core = False
        node = queue.popleft()
        unreached[node] = unvisited[node] = False
        neighbours = np.flatnonzero(
            candidates[node] & (unvisited if every_pair else unreached)
        )
        if not len(neighbours):
            continue
        last_seen_in[encoded_sets[node]] = node
        is_shared = (
            last_seen_in[
                np.concatenate([encoded_sets[neighbour] for neighbour in neighbours])
            ]
            == node
        )
        intersection = np.add.reduceat(
            is_shared, np.cumsum(sizes[neighbours]) - sizes[neighbours], dtype=np.int64
        )
        union = sizes[node] + sizes[neighbours] - intersection
        is_similar = intersection * threshold.denominator >= union * threshold.numerator
        for neighbour, similarity in zip(
            neighbours[is_similar], (intersection / union)[is_similar], strict=True
        ):
            if unreached[neighbour]:
                unreached[neighbour] = False
                queue.append(neighbour)
            yield node, neighbour, similarity, from_core


def _rolling_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    count = max(len(word_hashes) - width + 1, 0)
    hashes = word_hashes[:count]
    for shift in range(1, width):
        hashes = hashes * _WORD_HASH_MULTIPLIER + word_hashes[shift : shift + count]
    return hashes


def _prefix_overlap_matrix(prefixes: Sequence[np.ndarray]) -> np.ndarray:
    """Return a boolean matrix marking which pairs of different prefixes share a shingle."""
    rows = np.repeat(np.arange(len(prefixes)), [len(prefix) for prefix in prefixes])
    _, codes, counts = np.unique(
        np.concatenate(prefixes), return_inverse=True, return_counts=True
    )
    columns = np.where(counts > 1, np.cumsum(counts > 1) - 1, -1)[codes]
    overlapping = np.zeros((len(prefixes), len(prefixes)), bool)
    n_columns = columns.max() + 1
    for start in range(0, n_columns, _MATMUL_CHUNK_COLUMNS):
        in_chunk = (columns >= start) & (columns < start + _MATMUL_CHUNK_COLUMNS)
        incidence = np.zeros(
            (len(prefixes), min(n_columns - start, _MATMUL_CHUNK_COLUMNS)), np.float32
        )
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        overlapping |= incidence @ incidence.T > 0
    return overlapping
