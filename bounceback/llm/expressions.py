"""Column expressions that process each document within its row, without exploding its words."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def document_key() -> Column:
    """Return a 128-bit digest of id and text, usable as a join key even when ids are null or duplicated."""
    return F.unhex(
        F.md5(
            F.concat_ws(
                ":", F.coalesce(F.col("doc_id").cast("string"), F.lit("")), "text"
            )
        )
    )


def find_matches(text: Column, pattern: str) -> Column:
    """Return all non-overlapping matches of a regex, from left to right."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def phrase_pattern(phrases: Iterable[str]) -> str:
    """Build a case-insensitive regex that matches any of the phrases as whole words."""
    return rf"(?iu:\b(?:{'|'.join(phrases)})\b)"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark would otherwise inline the expression at every use and, inside a lambda, re-evaluate it for
    every element, which is quadratic in the text length.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def array_sum(numbers: Column) -> Column:
    """Return the sum of an integer array as a ``bigint``, or 0 if the array is empty."""
    return F.aggregate(numbers, F.lit(0).cast("bigint"), lambda acc, x: acc + x)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive scan, such as running totals or maxima, in O(n log n) by doubling the stride each pass."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc,
            lambda value, i: F.when(i < stride, value).otherwise(
                combine(acc[i - stride], value)
            ),
        )

    strides = F.expr(f"array({', '.join(str(1 << power) for power in range(31))})")
    return let(
        values,
        lambda initial: F.aggregate(
            F.filter(strides, lambda stride: stride < F.size(initial)),
            initial,
            scan_step,
        ),
    )


def window_hashes(words: Column, width: int) -> Column:
    """Return the 64-bit hash of each sliding window of ``width`` words, indexed by start position."""
    first_words = F.slice(words, 1, F.greatest(F.size(words) - width + 1, F.lit(0)))
    return F.transform(
        first_words,
        lambda word, i: F.xxhash64(word, *(words[i + k] for k in range(1, width))),
    )


def repeated_window_starts(words: Column, width: int) -> Column:
    """Return the sorted start positions of windows whose hash occurs more than once."""

    def get_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window["hash"].isin(
                F.get(sorted_windows, i - 1)["hash"],
                F.get(sorted_windows, i + 1)["hash"],
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def find_duplicates(hashes: Column) -> Column:
        sorted_windows = F.sort_array(
            F.transform(
                hashes, lambda value, i: F.struct(value.alias("hash"), i.alias("start"))
            )
        )
        all_distinct = F.size(F.array_distinct(hashes)) == F.size(hashes)
        return F.when(all_distinct, F.array()).otherwise(
            let(sorted_windows, get_duplicate_starts)
        )

    return let(window_hashes(words, width), find_duplicates)
