"""Numeric expressions with the null, NaN and rounding rules that the feature table depends on."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from bounceback.functions.text import quote_identifier

_PLAIN_NUMBER = r"\A *-?[0-9]+(\.[0-9]+)? *\z"


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def bit_mask(conditions: Sequence[Column]) -> Column:
    """Build a ``bigint`` bitmask with bit n set where the nth condition is true."""
    if not 0 < len(conditions) <= 64:
        raise ValueError("a mask takes 1 to 64 conditions")
    return sum(
        F.shiftleft(flag(condition).cast("bigint"), bit)
        for bit, condition in enumerate(conditions)
    )


def has_bit(mask: str, bit: int) -> Column:
    """Return whether the given bit is set, or null for a null mask."""
    return F.getbit(mask, F.lit(bit)) == 1


def double_array(columns: Iterable[str]) -> Column:
    """Combine numeric columns into one ``array<double>``."""
    values = ", ".join(f"CAST({quote_identifier(name)} AS double)" for name in columns)
    return F.expr(f"CAST(array({values}) AS array<double>)")


def double_array_literal(values: Iterable[float]) -> Column:
    """Build an ``array<double>`` literal from finite numbers, using a single ``F.expr`` call regardless of length."""
    return F.expr(f"array({', '.join(f'{value!r}D' for value in values)})")


def is_finite(value: Column) -> Column:
    """Return whether a double is neither NaN nor infinite. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < float("inf")


def finite_or_zero(value: Column) -> Column:
    """Replace null, NaN, infinities and negative zero with 0.0."""
    return F.when(is_finite(value), value + 0.0).otherwise(0.0)


def parse_number(column: str) -> Column:
    """Parse a plain decimal string such as `` 7.5``. Anything else, including ``1e3`` and ``NaN``, returns null."""
    return F.when(F.col(column).rlike(_PLAIN_NUMBER), F.col(column).try_cast("double"))


def mean_to_one_decimal(total_tenths: str, count: str) -> Column:
    """Compute a mean from a sum in integer tenths, rounded half away from zero to one decimal place.

    Means of one-decimal values often fall exactly on a tie, which floating point could round either
    way. Integer division avoids this. Returns null if the total is null.
    """
    total = quote_identifier(total_tenths)
    n = f"nullif({quote_identifier(count)}, 0)"
    return F.expr(
        f"double((2 * {total} + IF({total} < 0, -{n}, {n})) div (2 * {n})) / 10"
    )
