"""String matching that follows the warehouse's collation, ignoring case and trailing spaces."""

import re
from collections.abc import Collection, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_PLAIN_TEXT = re.compile(r"[A-Za-z0-9 _.*-]*")


def quote_identifier(column: str) -> str:
    """Quote a column name for use in a SQL expression."""
    return "`" + column.replace("`", "``") + "`"


def sql_string_literal(value: str) -> str:
    """Build a SQL string literal. Strings with special characters are hex-encoded so escaping settings have no effect."""
    return (
        f"'{value}'"
        if _PLAIN_TEXT.fullmatch(value)
        else f"CAST(X'{value.encode().hex()}' AS string)"
    )


def normalize_text(column: Column | str) -> Column:
    """Lowercase a string and trim trailing spaces for comparison."""
    return F.lower(F.rtrim(column))


def is_any(column: Column | str, values: Iterable[str]) -> Column:
    """Return whether the normalized string matches any of the values, or null for null input."""
    return normalize_text(column).isin([value.rstrip(" ").lower() for value in values])


def is_none_of(column: str, values: Iterable[str]) -> Column:
    """Return whether the string is non-null and matches none of the values."""
    return F.col(column).isNotNull() & ~is_any(column, values)


def is_not_excluded(column: str, excluded: Collection[str]) -> Column:
    """Like ``is_none_of``, but an empty exclusion list accepts every row, including nulls."""
    return is_none_of(column, excluded) if excluded else F.lit(True)


def contains_any(column: str, substrings: Iterable[str]) -> Column:
    """Return whether the string contains any of the substrings, ignoring case. Spaces in a substring must match."""
    predicates = (
        f"contains(lower({quote_identifier(column)}), {sql_string_literal(substring.lower())})"
        for substring in substrings
    )
    return F.expr(" OR ".join(predicates) or "false")


def replace_placeholder(column: str, replacement: str = "Unknown") -> Column:
    """The text, or the replacement where the warehouse holds a placeholder such as ``*Unspecified``."""
    return F.when(F.col(column).startswith("*"), replacement).otherwise(F.col(column))
