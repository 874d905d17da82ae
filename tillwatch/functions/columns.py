"""Shared helpers for building column expressions."""

import functools
import operator
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, struct, when

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, passing an existing Column through unchanged."""
    return col(value) if isinstance(value, str) else value


def flag(condition: Column) -> Column:
    """Return 1 if ``condition`` is true and 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with AND, returning true for empty input."""
    return functools.reduce(operator.and_, conditions, lit(True))


def all_not_null(*values: ColumnOrName) -> Column:
    """Check whether all ``values`` are non-null."""
    return all_of(as_column(value).isNotNull() for value in values)


def is_finite(value: ColumnOrName) -> Column:
    """Check whether a double is finite. NaN fails because Spark orders it above infinity."""
    return F.abs(value) < float("inf")


def parse_whole_number(value: ColumnOrName) -> Column:
    """Parse an integer, accepting forms like ``1.0``. Return null for invalid input."""
    number = as_column(value).try_cast("double")
    return when(number == number.try_cast("int"), number.try_cast("int"))


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap an expensive ``withColumn`` expression so predicate pushdown cannot duplicate it.

    Spark pushes a filter down by inlining the definition of every column it references, even
    inside higher-order array functions. Pushdown stops at the output of a generator.
    """
    return explode(array(value))


def make_struct(**fields: ColumnOrName) -> Column:
    """Build a struct using the keyword names as field names."""
    return struct(*alias_columns(**fields))


def alias_columns(**columns: ColumnOrName) -> list[Column]:
    """Alias each column to its keyword name, for use in ``select`` or ``agg``."""
    return [as_column(value).alias(name) for name, value in columns.items()]
