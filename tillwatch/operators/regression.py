"""Correlation and regression of sales on marketing spend, computed per series in ``by``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    floor,
    get,
    inline,
    lit,
    log2,
    raise_error,
    sequence,
    signum,
    size,
    sort_array,
    sqrt,
    transform,
    try_divide,
    when,
)

from tillwatch.functions.columns import (
    with_pushdown_barrier,
    alias_columns,
    make_struct,
)
from tillwatch.functions.statistics import PairStatistics
from tillwatch.operators.series import lag_calendar_months

# Relative tolerance: the robust fit's error exceeds the minimum by at most this fraction.
ROBUST_TOLERANCE = 1e-4
# A residual of a cent or less is rounding noise, even for a perfect fit.
RESIDUAL_FLOOR = 0.01


def pearson_correlation(
    df: DataFrame, x: str, y: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the Pearson ``correlation`` of two columns; null if either is constant."""
    return df.groupBy(*by).agg(PairStatistics(x, y).correlation().alias("correlation"))


def linear_fit_lenient(
    df: DataFrame, x: str, y: str, by: Sequence[str] = ()
) -> DataFrame:
    """The least-squares ``slope`` and ``intercept``; a flat line at the mean if x never varies."""
    stats = PairStatistics(x, y)
    return df.groupBy(*by).agg(
        *alias_columns(slope=stats.slope_or_flat(), intercept=stats.intercept())
    )


def linear_fit_strict(
    df: DataFrame, x: str, y: str, by: Sequence[str] = ()
) -> DataFrame:
    """The least-squares ``slope`` and ``intercept``; the job fails if x never varies."""
    stats = PairStatistics(x, y)
    key_values = [col(key).cast("string") for key in by]
    error = raise_error(
        concat_ws(" ", lit(f"no line fits: {x} never varies"), *key_values)
    )
    coefficients = alias_columns(
        slope=coalesce(stats.slope(), error),
        intercept=when(stats.slope().isNotNull(), stats.intercept()).otherwise(error),
    )
    return df.groupBy(*by).agg(*coefficients)


def regression_points(
    df: DataFrame, x: str, y: str, by: Sequence[str] = (), output_col: str = "fitted"
) -> DataFrame:
    """Add ``output_col``: each row's fitted value from the lenient linear fit of its series."""
    stats = PairStatistics(x, y, Window.partitionBy(*by))
    return df.withColumn(output_col, stats.slope_or_flat() * col(x) + stats.intercept())


def with_fitted_sales(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``fitted_sales``: total sales predicted from the month's spend by the series' fit."""
    return regression_points(
        sales, "marketing_spend", "total_sales", by, "fitted_sales"
    )


def residual_outliers(
    sales: DataFrame, by: Sequence[str] = (), min_months: int = 12, sigmas: float = 3.0
) -> DataFrame:
    """Return months whose absolute residual exceeds ``sigmas`` residual standard errors."""
    window = Window.partitionBy(*by)
    residual = col("residual")
    month_count = count("*").over(window)
    std_error = sqrt(
        try_divide(F.sum(residual * residual).over(window), month_count - 2)
    )
    return (
        with_fitted_sales(sales, by)
        .withColumn("residual", col("total_sales") - col("fitted_sales"))
        .withColumn("residual_scale", when(month_count >= min_months, std_error))
        .filter(F.abs(residual) > sigmas * col("residual_scale"))
        .filter(F.abs(residual) > RESIDUAL_FLOOR)
        .select(
            *by, "month", "total_sales", "fitted_sales", "residual", "residual_scale"
        )
    )


def lag_correlation(
    sales: DataFrame, by: Sequence[str] = (), max_lag: int = 3
) -> DataFrame:
    """Correlate total sales with marketing spend lagged by 0 to ``max_lag`` calendar months."""
    lagged_spends = [
        make_struct(
            lag_months=lit(lag), spend=lag_calendar_months("marketing_spend", lag, by)
        )
        for lag in range(max_lag + 1)
    ]
    stats = PairStatistics("spend", "total_sales")
    return (
        sales.withColumn("spends", array(*lagged_spends))
        .select(*by, "total_sales", inline("spends"))
        .groupBy(*by, "lag_months")
        .agg(
            *alias_columns(
                pair_count=stats.count(),
                correlation=stats.correlation(),
                slope=stats.slope(),
            )
        )
    )


def robust_fit(
    sales: DataFrame, by: Sequence[str] = (), min_months: int = 6
) -> DataFrame:
    """Fit a least absolute deviations (LAD) line, which is robust to closures and outlier months.

    The OLS slope and error are returned for comparison. Series with constant spend are omitted.

    The optimal intercept for a given slope is the median residual, which makes the error a convex
    function of the slope alone. Its minimum is found by bisection.
    """
    stats = PairStatistics("marketing_spend", "total_sales")
    series = sales.groupBy(*by).agg(
        *alias_columns(
            month_count=count("*"),
            points=sort_array(
                collect_list(make_struct(x="marketing_spend", y="total_sales"))
            ),
            spend_range=F.max("marketing_spend") - F.min("marketing_spend"),
            least_squares_slope=stats.slope(),
            least_squares_intercept=stats.intercept(),
        )
    )
    ols_slope = col("least_squares_slope")
    ols_error = _mean_absolute_error(ols_slope, col("least_squares_intercept"))
    # Upper bound on the slope difference between two lines whose error is at most the OLS error.
    search_radius = (
        2 * col("month_count") * col("least_squares_error") / col("spend_range")
    )
    return (
        series.filter((col("month_count") >= min_months) & ols_slope.isNotNull())
        .withColumn("least_squares_error", with_pushdown_barrier(ols_error))
        .withColumn(
            "slope", with_pushdown_barrier(_bisect_slope(ols_slope, search_radius))
        )
        .withColumn("ranked", _sort_by_residual(col("slope")))
        .withColumn(
            "intercept",
            with_pushdown_barrier(_sorted_array_median(col("ranked.residual"))),
        )
        .withColumn(
            "mean_abs_error", _mean_absolute_error(col("slope"), col("intercept"))
        )
        .select(
            *by,
            "month_count",
            "slope",
            "intercept",
            "mean_abs_error",
            "least_squares_slope",
            "least_squares_error",
        )
    )


def _bisect_slope(initial_slope: Column, search_radius: Column) -> Column:
    """Find the LAD slope by bisection within ``search_radius`` of ``initial_slope``.

    The slope increases when the points above the line have a larger sum of x than those below it.
    """
    median_rank = (col("month_count") - 1) / 2

    def update_slope(slope: Column, step: Column) -> Column:
        signed_x = transform(
            _sort_by_residual(slope),
            lambda p, rank: signum(rank - median_rank) * p["x"],
        )
        return slope + signum(_array_sum(signed_x)) * search_radius / F.pow(2, step)

    # With n months the excess error starts below n**1.5 times the minimum, and halves every step.
    num_steps = ceil(log2(F.pow("month_count", 1.5) / ROBUST_TOLERANCE))
    return aggregate(sequence(lit(1), num_steps), initial_slope, update_slope)


def _sort_by_residual(slope: Column) -> Column:
    return sort_array(
        transform(
            "points", lambda p: make_struct(residual=p["y"] - slope * p["x"], x=p["x"])
        )
    )


def _mean_absolute_error(slope: Column, intercept: Column) -> Column:
    errors = transform("points", lambda p: F.abs(p["y"] - slope * p["x"] - intercept))
    return _array_sum(errors) / col("month_count")


def _sorted_array_median(sorted_values: Column) -> Column:
    mid = (size(sorted_values) - 1) / 2
    low, high = (
        get(sorted_values, round_fn(mid).cast("int")) for round_fn in (floor, ceil)
    )
    return (low + high) / 2


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
