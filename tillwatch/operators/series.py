"""Operators on time series with one row per key and period.

``by`` lists the series' key columns; no keys means a single series. Periods are counted as rows:
gaps are neither filled nor detected. The number of calendar periods bounds a series' length
regardless of the source data volume, so plain window functions are safe here.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    desc,
    inline,
    lag,
    row_number,
    sort_array,
    struct,
    try_divide,
)

from tillwatch.functions.money import to_cents
from tillwatch.functions.times import month_to_index
from tillwatch.operators.ranking import top_per_group


def distinct_periods(frame: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Deduplicate rows, keeping each series in one partition and in a deterministic order.

    Like ``distinct``, this drops duplicates before the shuffle. But it partitions by series, so
    downstream windows and aggregates need no further shuffle. Regardless of the input row count,
    the set collected for a series has at most one entry per calendar period.
    """
    period = struct(*[name for name in frame.columns if name not in by])
    grouped = frame.groupBy(*by).agg(sort_array(collect_set(period)).alias("periods"))
    return grouped.select(*by, inline("periods"))


def ordered_series(frame: DataFrame, time: str, by: Sequence[str] = ()) -> DataFrame:
    """Sort by series and time, and number each series' periods from 1 in ``position``."""
    return with_position(frame, time, by).orderBy(*by, time)


def with_position(frame: DataFrame, time: str, by: Sequence[str] = ()) -> DataFrame:
    """Number each series' periods from 1 in ``position``."""
    return frame.withColumn(
        "position", row_number().over(Window.partitionBy(*by).orderBy(time))
    )


def month_over_month(
    sales: DataFrame, by: Sequence[str] = (), keep_first: bool = False
) -> DataFrame:
    """Add ``previous_month``, ``previous_total`` and the fractional month-over-month ``growth``.

    Growth from a zero total is null. It is computed from whole cents, so that equal growth is
    an exact tie. A series' first month has null growth and is dropped unless ``keep_first``.
    """
    window = Window.partitionBy(*by).orderBy("month")
    previous_cents = to_cents("previous_total")
    with_growth = sales.withColumns(
        {
            "previous_month": lag("month").over(window),
            "previous_total": lag("total_sales").over(window),
        }
    ).withColumn(
        "growth", try_divide(to_cents("total_sales") - previous_cents, previous_cents)
    )
    return (
        with_growth
        if keep_first
        else with_growth.filter(col("previous_month").isNotNull())
    )


def lag_calendar_months(value: str, months: int, by: Sequence[str] = ()) -> Column:
    """Return ``value`` from exactly ``months`` calendar months earlier, or null if missing."""
    window = Window.partitionBy(*by).orderBy(month_to_index("month"))
    return F.max(value).over(window.rangeBetween(-months, -months))


def moving_average(
    frame: DataFrame, value: str, order: str, window: int = 3, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``moving_average``: the trailing mean over up to ``window`` rows."""
    trailing_window = Window.partitionBy(*by).orderBy(order).rowsBetween(1 - window, 0)
    return frame.withColumn("moving_average", avg(value).over(trailing_window))


def last_n_months(sales: DataFrame, n: int | None, by: Sequence[str] = ()) -> DataFrame:
    """Return each series' latest ``n`` months (all if None); ``recency`` is 1 for the latest."""
    return _latest_periods(sales, "month", n, by)


def last_n_days(daily: DataFrame, n: int | None, by: Sequence[str] = ()) -> DataFrame:
    """Return each series' latest ``n`` dates with data (all if None); ``recency`` 1 is latest."""
    return _latest_periods(daily, "date", n, by)


def _latest_periods(
    frame: DataFrame, time: str, n: int | None, by: Sequence[str]
) -> DataFrame:
    dated_rows = frame.filter(col(time).isNotNull())
    if n is not None:
        return top_per_group(dated_rows, by, [desc(time)], n, rank="recency")
    recency_window = Window.partitionBy(*by).orderBy(desc(time))
    return dated_rows.withColumn("recency", row_number().over(recency_window))
