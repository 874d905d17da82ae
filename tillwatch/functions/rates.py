"""Percentages to two decimal places, in the two rounding modes used by the dashboards.

The modes differ only on ties: 1/32 is 3.13% rounded half up and 3.12% rounded half even.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide

from tillwatch.functions.columns import ColumnOrName
from tillwatch.functions.formats import format_metric

Rounding = Callable[[ColumnOrName, ColumnOrName], Column]


def rate_half_up(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Return the percentage, rounding its shortest decimal form half up; 0 if ``whole`` is 0."""
    return F.round(_percentage(part, whole), 2)


def rate_half_even(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Return the percentage, rounding its exact binary value half even; 0 if ``whole`` is 0.

    This matches Python's ``round``. Spark's ``bround`` rounds the decimal representation instead,
    giving 0.02 for 1/4,000 where this function gives 0.03.
    """
    return format_metric(_percentage(part, whole), 2).cast("double")


def _percentage(part: ColumnOrName, whole: ColumnOrName) -> Column:
    return coalesce(try_divide(part, whole) * 100.0, lit(0.0))
