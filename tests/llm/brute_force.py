"""Brute-force reference implementations of the text operators."""

import math
import re
from collections import Counter
from fractions import Fraction
from hashlib import sha256
from itertools import accumulate, combinations, pairwise

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

_BASE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

# Byte-level tokens represent unprintable bytes as code points starting at 256.
_UNPRINTABLE = dict(enumerate([*range(33), *range(127, 161), 173], start=256))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def compute_quality_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            start + k
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(8)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 20 or 100 * n_repeated > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def build_shingles(text: str | None, shingle_words: int) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[i : i + shingle_words])
        for i in range(max(len(words) - shingle_words + 1, bool(words)))
    )


def jaccard_links(
    shingle_sets: set[frozenset], threshold: Fraction
) -> dict[frozenset, float]:
    pairs = combinations(sorted(filter(None, shingle_sets), key=len), 2)
    overlaps = (
        (a, b, len(a & b))
        for a, b in pairs
        if len(a) * threshold.denominator >= len(b) * threshold.numerator
    )
    return {
        frozenset((a, b)): n / len(a | b)
        for a, b, n in overlaps
        if n and n >= threshold * (len(a) + len(b) - n)
    }


def jaccard_components(
    rows: list[tuple], shingle_words: int, threshold: Fraction
) -> Counter:
    """Count the occurrences of each (doc_id, shingle set size, component id, component size)."""
    shingle_sets = [build_shingles(row[1], shingle_words) for row in rows]
    nodes = [
        shingles or row[:2] for shingles, row in zip(shingle_sets, rows, strict=True)
    ]
    components = {node: {node} for node in nodes}
    for a, b in jaccard_links(set(shingle_sets), threshold):
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    doc_ids_by_component = {id(component): [] for component in components.values()}
    for node, row in zip(nodes, rows, strict=True):
        doc_ids_by_component[id(components[node])].append(row[0])
    members = (doc_ids_by_component[id(components[node])] for node in nodes)
    return Counter(
        (
            row[0],
            len(shingles),
            min(set(member_ids) - {None}, default=None),
            len(member_ids),
        )
        for row, shingles, member_ids in zip(rows, shingle_sets, members, strict=True)
    )


def find_base_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", value)]
        if kind == "ip":
            return max(map(int, value.split("."))) <= 255
        if kind == "card":
            luhn = sum(digits[::-2]) + sum(
                sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
            )
            return 12 <= len(digits) <= 19 and luhn % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    matches = (
        (kind, match)
        for kind, pattern in _BASE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    )
    return sorted(
        ((kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])),
        key=lambda s: s[1],
    )


def encode_token_bytes(
    tokenizer: Tokenizer, text: str | None, *extra_ids: int
) -> bytes:
    return np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, *extra_ids], "<u4"
    ).tobytes()


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    """Return the number of sequences used by sequential best-fit-decreasing bin packing."""
    bins_by_free_space = np.zeros(capacity + 1, int)
    bins_by_free_space[capacity] = len(lengths)
    for length in sorted(lengths, reverse=True):
        free_space = length + np.flatnonzero(bins_by_free_space[length:])[0]
        bins_by_free_space[free_space] -= 1
        bins_by_free_space[free_space - length] += 1
    return bins_by_free_space[:capacity].sum()


def get_sequence_lengths(chunks: list[dict]) -> list[int]:
    """Return the length of each sequence, asserting that its chunks are contiguous."""
    lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk["offset"]):
        assert chunk["offset"] == lengths[chunk["sequence_id"]]
        lengths[chunk["sequence_id"]] += chunk["length"]
    return list(lengths.values())


def compute_alignment(
    a: Tokenizer, b: SentencePieceProcessor, text: str | None
) -> dict:
    """Encode the full text with both tokenizers and align them by mapping each byte to the tokens that contain it."""

    def piece_to_bytes(piece: str) -> bytes:
        return (
            bytes([int(piece[1:-1], 16)])
            if re.fullmatch("<0x..>", piece)
            else piece.replace("▁", " ").encode()
        )

    def format_ids(ids: list[int]) -> str:
        return ",".join(map(str, ids))

    a_ids, b_ids = a.encode(f" {text}", add_special_tokens=False).ids, b.encode(
        text or ""
    )
    a_parts = [
        a.id_to_token(token_id).translate(_UNPRINTABLE).encode("latin-1")
        for token_id in a_ids
    ]
    b_parts = [piece_to_bytes(b.id_to_piece(token_id)) for token_id in b_ids]
    if not (text and b"".join(a_parts) == b"".join(b_parts) == f" {text}".encode()):
        a_ids = b_ids = a_parts = b_parts = []
    a_token_at, b_token_at = (
        [n for n, part in enumerate(parts) for _ in part]
        for parts in (a_parts, b_parts)
    )
    a_ends = list(accumulate(map(len, a_parts)))
    boundaries = [
        (a_token_at[end - 1] + 1, b_token_at[end - 1] + 1)
        for end in sorted({*a_ends} & {*accumulate(map(len, b_parts))})
    ]
    groups = [
        f"{format_ids(a_ids[i:k])}|{format_ids(b_ids[j:m])}"
        for (i, j), (k, m) in pairwise([(0, 0), *boundaries])
    ]
    return {
        "a_tokens": a_ids,
        "b_tokens": b_ids,
        "n_groups": len(groups),
        "groups": ";".join(groups),
        "links": [(a_ids[i - 1], b_ids[j - 1]) for i, j in boundaries],
        "overlaps": [
            (b_token_at[start], b_token_at[end - 1] + 1)
            for start, end in pairwise([0, *a_ends])
        ],
    }


def link_scores(
    links_per_doc: list[list[tuple[int, int]]],
) -> list[tuple[int, int, int]]:
    """Return (link count, count of links that are the most frequent for their B id, sum of link frequencies) per document."""
    counts = Counter(link for links in links_per_doc for link in links)
    max_counts = Counter()
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    return [
        (
            len(links),
            sum(counts[link] == max_counts[link[1]] for link in links),
            sum(counts[link] for link in links),
        )
        for links in links_per_doc
    ]


def periodic_runs(
    words: list, shortest: int = 6, fewest_periods: int = 4
) -> list[tuple[int, int, int]]:
    """Return (start, length, period) for each run by trying every period in ascending order."""
    word_ids = {word: i for i, word in enumerate(words)}
    encoded = np.array([word_ids[word] for word in words])
    periods = {}
    for period in range(1, len(words) // fewest_periods + 1):
        starts, ends = (
            np.flatnonzero(
                np.diff(encoded[period:] == encoded[:-period], prepend=0, append=0)
            )
            .reshape(-1, 2)
            .T
        )
        lengths = ends - starts + period
        for index in np.flatnonzero(lengths >= max(shortest, fewest_periods * period)):
            periods.setdefault((int(starts[index]), int(lengths[index])), period)
    return sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def collapse_runs(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(words) if i not in dropped_indices)


def summarize_runs(words: list[str]) -> tuple:
    """Return the run count, the highest-exponent run and its exponent, and digests of the runs and the collapsed text."""
    runs = periodic_runs(words)
    best = max(runs, key=lambda run: Fraction(run[1], run[2]), default=None)
    serialized = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    ), collapse_runs(words, runs)
    best_run_stats = (*best, 1000 * best[1] // best[2]) if best else (None,) * 4
    return (
        len(runs),
        *best_run_stats,
        *(sha256(text.encode()).hexdigest() for text in serialized),
    )


def spark_hash(*values: str | int | np.int32) -> int:
    """Reproduce Spark's xxhash64, which seeds each value's hash with the hash of the preceding values."""
    state = 42
    for value in values:
        state = xxh64_intdigest(
            value.encode() if isinstance(value, str) else np.array(value).tobytes(),
            state,
        )
    return state - (state >> 63 << 64)


def select_rendezvous_shard(key: int | None, weights: list[float]) -> int:
    def score_shard(shard: int) -> float:
        bits = (
            spark_hash(*([] if key is None else [str(key)]), np.int32(shard)) % 2**64
            >> 12
        )
        return ((bits + 0.5) / 2**52) ** (1 / weights[shard])

    return max(
        (shard for shard, weight in enumerate(weights) if weight), key=score_shard
    )


def compute_imatch_signatures(
    text: str, doc_frequencies: Counter, band: range
) -> list[int | None]:
    """Return the I-Match fingerprint of a text, given each term's document frequency."""
    frequency_by_hash = {
        spark_hash(np.int32(0), term): doc_frequencies[term]
        for term in re.findall(r"\w+", text.lower())
    }
    in_band = [term for term, count in frequency_by_hash.items() if count in band]
    secondary = sorted(
        term for term, count in frequency_by_hash.items() if count > band[-1]
    )
    terms = sorted(
        in_band
        + secondary[
            : max(math.ceil((len(in_band) + len(secondary)) / 3) - len(in_band), 0)
        ]
    )
    subsets = (
        [
            term
            for term in terms
            if term % 16 == bucket and low <= term // 16 % 64 < high
        ]
        for high, low in pairwise((64, 21, 5, 1, 0))
        for bucket in range(16)
    )
    return [
        spark_hash(*terms or [text]),
        *(spark_hash(*subset) if subset else None for subset in subsets),
    ]


def compute_similarity(left: list[int | None], right: list[int | None]) -> float:
    full_match, *subset_matches = (
        a == b for a, b in zip(left, right, strict=True) if (a, b) != (None, None)
    )
    return float(np.mean([full_match, *subset_matches[-19:]]))


def remove_cross_site_lines(
    docs: list[dict], min_sites: int
) -> list[tuple[int, int, str]]:
    line_sources = {
        (line.strip(), doc["source"])
        for doc in docs
        for line in doc["text"].split("\n")
    }
    site_counts = Counter(line for line, _ in line_sources)
    rows = []
    for doc in docs:
        lines = doc["text"].split("\n")
        clean_lines = [
            line
            for line in lines
            if not line.strip() or site_counts[line.strip()] < min_sites
        ]
        rows.append(
            (doc["doc_id"], len(lines) - len(clean_lines), "\n".join(clean_lines))
        )
    return rows


def passes_quality_rules(
    text: str, navigation: tuple[str, ...], boilerplate: tuple[str, ...]
) -> bool:
    """Return whether the text passes the quality rules at their default thresholds."""

    def fails_line_rules(line: str) -> bool:
        words = split_words(line)
        n_separators = sum(word in "| > >> » › · • / ::".split() for word in words)
        is_sentence = line.rstrip().rstrip("\"'”’»)]").endswith(tuple(".!?…。！？"))
        return (
            n_separators >= max(0.2 * len(words), 2)
            or (
                len(words) <= 8
                and (
                    not is_sentence
                    or re.sub(r"^\W+|\W+$", "", line.lower()) in navigation
                )
            )
            or (
                len(words) <= 30
                and any(
                    re.search(rf"\b{phrase}\b", line.lower()) for phrase in boilerplate
                )
            )
            or len(re.findall(r"[#*$%&|<>~^]+|[!?]{2,}", line)) > 0.4 * len(words)
        )

    _, n_chars, *_, base_failed = compute_quality_metrics(text)
    return (
        not base_failed
        and len(
            "".join(split_words(" ".join(filter(fails_line_rules, text.split("\n")))))
        )
        / n_chars
        <= 0.3
    )


def text_statistics(text: str) -> tuple[float, ...]:
    words = split_words(text)
    lines = list(filter(split_words, text.split("\n")))
    if not words:
        return (0.0,) * 11
    char_classes = (
        "#*$%&|<>~^=_@",
        set(filter(str.isupper, text)),
        "0123456789",
        ".?。",
        ",;:",
        "!",
    )
    counts = (
        len("".join(words)),
        len(set(words)),
        *(sum(map(text.count, chars)) for chars in char_classes),
    )
    mean_word_length, distinct_ratio, *char_ratios = (
        count / len(words) for count in counts
    )
    return (
        float(len(words)),
        mean_word_length,
        distinct_ratio,
        len(words) / len(lines),
        len(set(lines)) / len(lines),
        *char_ratios,
    )
