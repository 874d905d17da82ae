"""Least-squares regression and correlation aggregates that handle undefined cases explicitly."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    covar_pop,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from tillwatch.functions.columns import ColumnOrName, all_not_null, as_column


class PairStatistics:
    """Bivariate aggregates over rows with non-null ``x`` and ``y``, per group or over ``window``.

    Constant columns are detected by comparing min and max. Merging partial aggregates can leave
    a constant column with a tiny positive variance from rounding error, giving a spurious slope.
    """

    def __init__(
        self, x: ColumnOrName, y: ColumnOrName, window: WindowSpec | None = None
    ):
        self._x = when(all_not_null(y), as_column(x))
        self._y = when(all_not_null(x), as_column(y))
        self._window = window

    def count(self) -> Column:
        """Count the rows where both x and y are non-null."""
        return self._over(F.count(self._x))

    def slope(self) -> Column:
        """The slope of the line of y on x; null when x never varies."""
        return try_divide(self._covariance(), self._variance(self._x))

    def slope_or_flat(self) -> Column:
        """The slope, or 0 when x never varies; null without pairs."""
        return when(self.count() > 0, coalesce(self.slope(), lit(0.0)))

    def intercept(self) -> Column:
        """Return the intercept for :meth:`slope_or_flat`, which is the mean of y at zero slope."""
        return self._over(avg(self._y)) - self.slope_or_flat() * self._over(
            avg(self._x)
        )

    def co_moment(self) -> Column:
        """Sum the products of deviations from the means; exactly 0 if x or y is constant."""
        return self._covariance() * self.count()

    def correlation(self) -> Column:
        """Return Pearson's correlation; null if x or y is constant, where ``corr`` would fail."""
        stddev_product = sqrt(self._variance(self._x) * self._variance(self._y))
        return try_divide(self._covariance(), stddev_product)

    def _covariance(self) -> Column:
        both_vary = self._varies(self._x) & self._varies(self._y)
        return when(both_vary, self._over(covar_pop(self._x, self._y))).otherwise(0.0)

    def _variance(self, column: Column) -> Column:
        return when(self._varies(column), self._over(var_pop(column))).otherwise(0.0)

    def _varies(self, column: Column) -> Column:
        return self._over(F.min(column)) < self._over(F.max(column))

    def _over(self, aggregate: Column) -> Column:
        return aggregate if self._window is None else aggregate.over(self._window)
