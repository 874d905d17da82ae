"""Exact arithmetic on dollar amounts.

Input amounts are doubles with at most two decimal places. Floating-point sums depend on row
order, so amounts are summed as 64-bit integer cents. This is exact, several times faster than
high-precision decimals, and supports totals up to 9e16 dollars.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, rint, when

from tillwatch.functions.columns import ColumnOrName, as_column

# Doubles retain cent precision below this amount.
MAX_DOLLARS = 1e13


def parse_amount(value: ColumnOrName) -> Column:
    """Parse a dollar amount. Return null if it is non-numeric or too large for cent precision."""
    amount = as_column(value).try_cast("double")
    return when(F.abs(amount) < MAX_DOLLARS, amount)


def to_cents(amount: ColumnOrName) -> Column:
    """Convert a dollar amount to integer cents."""
    return rint(as_column(amount) * 100).cast("long")


def to_cents_or_zero(amount: ColumnOrName) -> Column:
    """Convert a dollar amount to integer cents, treating null as zero."""
    return coalesce(to_cents(amount), lit(0))


def to_dollars(amount_in_cents: ColumnOrName) -> Column:
    """Convert integer cents to dollars, represented as the nearest double."""
    return as_column(amount_in_cents) / 100


def sum_money(amount: ColumnOrName, where: Column | None = None) -> Column:
    """Return the exact sum of ``amount`` over rows matching ``where``, or 0 if none match."""
    cents = to_cents(amount) if where is None else when(where, to_cents(amount))
    return to_dollars(coalesce(F.sum(cents), lit(0)))
