"""Conversions for warehouse date keys (``yyyyMMdd`` integers) and the ``M/d/yy`` dates in delivered files.

These expressions never raise, with or without ANSI mode: invalid dates convert to null.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from bounceback.functions.text import quote_identifier

_SHORT_DATE = r"\A([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})\z"


def date_key(day: date) -> int:
    """Convert a date to its ``yyyyMMdd`` key. Filtering on raw keys enables Parquet row group skipping."""
    return day.year * 10000 + day.month * 100 + day.day


def _key_parts(key: str) -> tuple[str, str, str]:
    return f"({key} div 10000)", f"({key} div 100 % 100)", f"({key} % 100)"


def is_real_date(column: str) -> Column:
    """Return whether a key is a valid eight-digit date, or null for null input.

    Uses only integer arithmetic because it runs on every fact row and string parsing is much slower.
    """
    key = quote_identifier(column)
    year, month, day = _key_parts(key)
    leap_year = f"{year} % 4 = 0 AND ({year} % 100 != 0 OR {year} % 400 = 0)"
    last_day = f"IF({month} = 2, IF({leap_year}, 29, 28), IF({month} IN (4, 6, 9, 11), 30, 31))"
    return F.expr(
        f"{key} >= 10000101 AND {key} <= 99991231"
        f" AND {month} >= 1 AND {month} <= 12 AND {day} >= 1 AND {day} <= {last_day}"
    )


def key_to_date(column: str) -> Column:
    """Convert a date key to a date, or null for sentinels such as -1 and invalid dates such as 30 February."""
    parts = ", ".join(f"int({part})" for part in _key_parts(quote_identifier(column)))
    return F.when(is_real_date(column), F.expr(f"make_date({parts})"))


def short_text_to_date(column: str) -> Column:
    """Parse an ``M/d/yy`` string as a date in 2000-2099, returning null for any other string."""
    iso = F.regexp_replace(column, _SHORT_DATE, "20$3-$1-$2")
    return F.when(F.col(column).rlike(_SHORT_DATE), iso.try_cast("date"))


def date_to_short_text(column: str) -> Column:
    """Format a date as ``M/d/yy``. Years outside 2000-2099 use four digits to keep the century unambiguous."""
    use_short_year = F.year(column).between(2000, 2099)
    return F.when(use_short_year, F.date_format(column, "M/d/yy")).otherwise(
        F.date_format(column, "M/d/yyyy")
    )
