"""Metrics and statistics for monthly sales series.

``by`` lists the series' key columns, such as the store; no keys means a single series. The metric
operators expect the output of :func:`valid_sales`. Each series then has one row per valid month,
so the number of calendar months bounds the size of every window, median and array here.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    desc,
    inline,
    isnotnull,
    isnull,
    lit,
    median,
    stddev_samp,
    try_divide,
    when,
)

from tillwatch.functions.columns import all_of, all_not_null, alias_columns, make_struct
from tillwatch.functions.money import to_cents, to_dollars
from tillwatch.functions.statistics import PairStatistics
from tillwatch.functions.times import is_valid_month
from tillwatch.operators.frames import lookup
from tillwatch.operators.ranking import first_per_group
from tillwatch.operators.series import distinct_periods, month_over_month

BY_STORE = ("store_id",)
SALES_VALUE_COLUMNS = ("marketing_spend", "online_sales", "in_store_sales")
# Stacked bar order, from bottom to top.
CHANNELS = ("in_store", "online")
MEANS = ("mean_spend", "mean_online", "mean_in_store", "mean_total")
STATISTICS = (
    *MEANS,
    "median_total",
    "stddev_total",
    "correlation",
    "slope",
    "intercept",
    "mean_share",
)


def flag_invalid_sales(raw: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``problem``: the row's validation error, or null. No-op if the column already exists."""
    if "problem" in raw.columns:
        return raw
    problem = (
        when(~all_not_null(*by), "missing_key")
        .when(~coalesce(is_valid_month("month"), lit(False)), "bad_month")
        .when(~all_not_null(*SALES_VALUE_COLUMNS), "missing_figure")
    )
    return raw.withColumn("problem", problem)


def flag_conflicting_sales(raw: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Apply :func:`flag_invalid_sales` and also flag rows with conflicting values for a month.

    This costs an extra pass, which is needed for external files but not for the chain's own table.
    """
    flagged = flag_invalid_sales(raw, by)
    month_keys = (*by, "month")
    values_match = all_of(
        F.min(name) == F.max(name) for name in SALES_VALUE_COLUMNS
    ).alias("agree")
    conflicts = (
        flagged.filter(isnull("problem"))
        .groupBy(*month_keys)
        .agg(values_match)
        .filter("NOT agree")
    )
    if conflicts.isEmpty():
        return flagged
    problem = coalesce("problem", when(~col("agree"), "conflicting_month"))
    return (
        lookup(flagged, conflicts, *month_keys)
        .withColumn("problem", problem)
        .drop("agree")
    )


def valid_sales(raw: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return distinct rows with a valid ``yyyy-MM`` month and all three values, plus the total."""
    valid_rows = (
        flag_invalid_sales(raw, by)
        .filter(isnull("problem"))
        .select(*by, "month", *SALES_VALUE_COLUMNS)
    )
    return total_sales(distinct_periods(valid_rows, by))


def invalid_sales(raw: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the rows that :func:`valid_sales` rejects, with their ``problem``."""
    return flag_invalid_sales(raw, by).filter(isnotnull("problem"))


def total_sales(sales: DataFrame) -> DataFrame:
    """Add ``total_sales``: online plus in-store, exact to the cent."""
    return sales.withColumn(
        "total_sales", to_dollars(to_cents("online_sales") + to_cents("in_store_sales"))
    )


def online_share(sales: DataFrame) -> DataFrame:
    """Add ``online_share``: the online fraction of the total, null when the total is 0."""
    return sales.withColumn("online_share", _online_share())


def scatter_points(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one point per month, with marketing spend as ``x`` and total sales as ``y``."""
    return sales.select(
        *by, "month", *alias_columns(x="marketing_spend", y="total_sales")
    )


def channel_stack(
    sales: DataFrame, channels: Sequence[str] = CHANNELS, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per month and selected channel, with the bounds of its stacked bar segment."""
    segments, base = [], lit(0)
    for channel in sorted(channels, key=CHANNELS.index):
        sales_col = f"{channel}_sales"
        top = base + to_cents(sales_col)
        segments.append(
            make_struct(
                channel=lit(channel),
                sales=sales_col,
                stack_base=to_dollars(base),
                stack_top=to_dollars(top),
                share=try_divide(sales_col, "total_sales"),
            )
        )
        base = top
    return sales.select(*by, "month", inline(array(*segments)))


def sales_measures(*names: str) -> list[Column]:
    """Build aggregate expressions for ``month_count``, ``latest_month`` or any of ``STATISTICS``.

    The regression fits total sales on spend, and is flat at the mean total when spend is constant.
    ``mean_share`` weights all months equally and skips those without sales.
    """
    fit = PairStatistics("marketing_spend", "total_sales")
    builders = {
        "month_count": lambda: count("*"),
        "latest_month": lambda: F.max("month"),
        "mean_spend": lambda: avg("marketing_spend"),
        "mean_online": lambda: avg("online_sales"),
        "mean_in_store": lambda: avg("in_store_sales"),
        "mean_total": lambda: avg("total_sales"),
        "median_total": lambda: median("total_sales"),
        "stddev_total": lambda: stddev_samp("total_sales"),
        "correlation": fit.correlation,
        "slope": fit.slope_or_flat,
        "intercept": fit.intercept,
        "mean_share": lambda: avg(_online_share()),
    }
    return [builders[name]().alias(name) for name in names]


def sales_statistics(
    sales: DataFrame,
    by: Sequence[str] = (),
    names: Sequence[str] = ("month_count", *STATISTICS),
) -> DataFrame:
    """Return one row per series with the selected :func:`sales_measures`."""
    return sales.groupBy(*by).agg(*sales_measures(*names))


def sales_means(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the mean monthly spend and the mean online, in-store and total sales."""
    return sales_statistics(sales, by, MEANS)


def sales_median(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the exact median total, averaging the two middle values for an even count."""
    return sales_statistics(sales, by, ["median_total"])


def sales_stddev(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the sample standard deviation of the totals; null for a single month."""
    return sales_statistics(sales, by, ["stddev_total"])


def avg_online_share(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the unweighted mean of the monthly online shares."""
    return sales_statistics(sales, by, ["mean_share"])


def best_growth_month(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the earliest month with the highest growth, even if negative; no row if all null."""
    return _best_month(month_over_month(sales, by), "growth", by)


def top_online_share_month(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the earliest month with the highest online share; no row if there are no sales."""
    return _best_month(online_share(sales), "online_share", by)


def _online_share() -> Column:
    return try_divide(to_cents("online_sales"), to_cents("total_sales"))


def _best_month(sales: DataFrame, value_col: str, by: Sequence[str]) -> DataFrame:
    non_null_rows = sales.filter(col(value_col).isNotNull()).select(
        *by, "month", value_col
    )
    return first_per_group(non_null_rows, by, [desc(value_col), "month"])
