"""Range filters for predicate pushdown, so Parquet can skip files and pages with no matching values."""

from collections.abc import Iterable, Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bounceback.functions.text import quote_identifier

_MAX_RANGES = 64
_CELL_BITS = 12


def key_range_filter(df: DataFrame, key: str) -> Column:
    """Build a filter that covers every value of an integer key in ``df`` with a few tight ranges."""
    min_key, max_key = df.agg(F.min(key), F.max(key)).first()
    if min_key is None:
        return F.lit(False)
    bucket = F.shiftright(key, max((max_key - min_key).bit_length() - _CELL_BITS, 0))
    buckets = (
        df.where(F.col(key).isNotNull())
        .groupBy(bucket)
        .agg(F.min(key), F.max(key))
        .collect()
    )
    return _in_ranges(
        key,
        [
            (f"{low}L", f"{high}L")
            for low, high in _merge_ranges(bounds for _, *bounds in buckets)
        ],
    )


def date_range_filter(column: str, dates: Iterable[date], margin_days: int) -> Column:
    """Build a filter of a few ranges that cover every date within ``margin_days`` of any of ``dates``."""

    def to_date_literal(ordinal: int) -> str:
        return f"DATE '{date.fromordinal(min(max(ordinal, 1), date.max.toordinal()))}'"

    ranges = _merge_ranges(
        (day.toordinal() - margin_days, day.toordinal() + margin_days) for day in dates
    )
    return _in_ranges(
        column,
        [(to_date_literal(start), to_date_literal(end)) for start, end in ranges],
    )


def _merge_ranges(ranges: Iterable[Sequence[int]]) -> list[tuple[int, int]]:
    """Merge ranges across all but the widest gaps. No input range may be nested inside another."""
    ranges = sorted(ranges)
    gaps = [
        (current[0] - previous[1], index)
        for index, (previous, current) in enumerate(pairwise(ranges), start=1)
    ]
    splits = sorted(
        index for width, index in sorted(gaps)[1 - _MAX_RANGES :] if width > 1
    )
    return [
        (ranges[start][0], ranges[end - 1][1])
        for start, end in pairwise([0, *splits, len(ranges)])
        if start < end
    ]


def _in_ranges(column: str, ranges: Sequence[tuple[str, str]]) -> Column:
    name = quote_identifier(column)
    return F.expr(
        " OR ".join(f"({name} >= {low} AND {name} <= {high})" for low, high in ranges)
        or "false"
    )
