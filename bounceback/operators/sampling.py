"""Exact-size random sampling that depends only on the seed and the keys, not on order or partitioning.

Every key gets a seeded 64-bit hash (``ticket``), and a sample of size n takes the n lowest hashes. The
threshold is found by refining a histogram of the hashes, so no sort is needed, and the sample is a
filter predicate that can be applied to wide rows without a join.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bounceback.operators.ordered import add_row_numbers

_BITS_PER_PASS = 12


@dataclass(frozen=True)
class ExactSample:
    """A sample of ``size`` out of ``candidates`` rows. The ``includes`` predicate is valid only for candidate rows."""

    includes: Column
    size: int
    candidates: int


def ticket(seed: int, namespace: str, *keys: Column | str) -> Column:
    """Return a seeded, uniform ``bigint`` hash per key. Hashes in different namespaces are independent."""
    return F.xxhash64(F.lit(f"{seed}:{namespace}"), *keys)


def _histogram(hashes: DataFrame, shift: int) -> list[tuple[int, int]]:
    return sorted(
        map(tuple, hashes.groupBy(F.shiftright("ticket", shift)).count().collect())
    )


def sample_exact(
    candidates: DataFrame, hash_expr: Column, size: int | Fraction
) -> ExactSample:
    """Sample an exact number of rows (all, if there are fewer) or a fraction of them, rounded up.

    Candidates must have distinct keys. They are scanned once per twelve bits of their row count, so they
    should be materialized.
    """
    remaining = candidates.select(hash_expr.alias("ticket"))
    shift = 64 - _BITS_PER_PASS
    buckets = _histogram(remaining, shift)
    population = sum(count for _, count in buckets)
    size = math.ceil(size * population) if isinstance(size, Fraction) else size
    size = rows_needed = min(size, population)
    if size in (0, population):
        return ExactSample(F.lit(size > 0), size, population)
    while True:
        for prefix, count in buckets:
            if count >= rows_needed:
                break
            rows_needed -= count
        if count == rows_needed:
            return ExactSample(
                F.shiftright(hash_expr, shift) <= prefix, size, population
            )
        if shift == 0:
            raise ValueError(
                "two candidates share a ticket; their keys must be distinct"
            )
        remaining = remaining.where(F.shiftright("ticket", shift) == prefix)
        shift = 0 if count <= 2 ** _BITS_PER_PASS else max(shift - _BITS_PER_PASS, 0)
        buckets = _histogram(remaining, shift)


def shuffled(rows: DataFrame, key: str, seed: int) -> DataFrame:
    """Add ``row_index``, a random permutation of 0 to n - 1, to rows with distinct keys."""
    hashed = rows.withColumn("_ticket", ticket(seed, "shuffle", key))
    return add_row_numbers(hashed, [], ["_ticket", key], "row_index").drop("_ticket")
