"""Build monthly sales series and compute their moving averages, smoothed trends and gaps."""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    first,
    lag,
    lit,
    posexplode,
    row_number,
    to_date,
    trunc,
    when,
)

from tillwatch.functions.columns import all_not_null, is_finite, alias_columns
from tillwatch.functions.times import (
    is_valid_month,
    month_from_index,
    format_month,
    month_to_index,
)
from tillwatch.operators.ranking import first_per_group
from tillwatch.operators.regression import with_fitted_sales
from tillwatch.operators.sales import SALES_VALUE_COLUMNS
from tillwatch.operators.series import (
    distinct_periods,
    last_n_months,
    moving_average,
    with_position,
)

# The sales dashboard's range buttons and how many months each covers.
MONTH_RANGES = {"all": None, "6m": 6, "3m": 3}
# Upper bound on the length of a series of yyyy-MM months.
CALENDAR_MONTHS = 9999 * 12
# Far below double precision, so a month with this weight does not affect the result.
NEGLIGIBLE_WEIGHT = 1e-30


def range_moving_averages(
    sales: DataFrame,
    by: Sequence[str] = (),
    ranges: Mapping[str, int | None] = MONTH_RANGES,
) -> DataFrame:
    """Return the months in each range with their moving average and fitted sales.

    The moving average restarts in each range; the regression line is fitted to the whole series.
    """
    range_labels = [
        lit(name) if months is None else when(col("recency") <= months, name)
        for name, months in ranges.items()
    ]
    keys = [*by, "range_name"]
    return (
        last_n_months(with_fitted_sales(sales, by), None, by)
        .withColumn("range_name", explode(array(*range_labels)))
        .filter(col("range_name").isNotNull())
        .transform(with_position, "month", keys)
        .transform(moving_average, "total_sales", "month", by=keys)
        .select(
            *keys, "month", "position", "total_sales", "moving_average", "fitted_sales"
        )
    )


def smoothed_trend(
    sales: DataFrame,
    by: Sequence[str] = (),
    level_weight: float = 0.5,
    trend_weight: float = 0.25,
) -> DataFrame:
    """Compute each month's level, trend and next-month forecast with Holt's linear smoothing.

    ``level_weight`` and ``trend_weight`` are the smoothing factors (alpha and beta).
    ``expected_sales`` is the previous month's forecast for the current month.

    The recurrence is linear, ``state = decay @ previous state + gain * total``, so it runs as a
    prefix scan instead of a loop over months. Each iteration doubles the history each row covers.
    """
    gain = np.array([level_weight, level_weight * trend_weight])
    decay = np.array([[1.0, 1.0], [0.0, 1.0]]) - gain[:, None]
    window = Window.partitionBy(*by).orderBy("month")
    state = ("level", "trend")
    # Subtract the first month's total so that level and trend both start at zero.
    df = sales.withColumn("origin", first("total_sales").over(window))
    delta = col("total_sales") - col("origin")
    df = df.withColumns(
        {name: weight * delta for name, weight in zip(state, gain.tolist())}
    )

    offset = 1
    while offset < CALENDAR_MONTHS and np.abs(decay).max() > NEGLIGIBLE_WEIGHT:
        level, trend = (lag(name, offset, 0.0).over(window) for name in state)
        lagged_terms = [a * level + b * trend for a, b in decay.tolist()]
        df = df.withColumns(
            {name: col(name) + term for name, term in zip(state, lagged_terms)}
        )
        decay, offset = decay @ decay, 2 * offset

    forecast = col("level") + col("trend")
    return df.withColumn("level", col("level") + col("origin")).select(
        *by,
        "month",
        "total_sales",
        lag(forecast).over(window).alias("expected_sales"),
        *state,
        forecast.alias("next_forecast"),
    )


def reporting_gaps(raw_sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Find runs of consecutive missing or incomplete months within each raw series.

    Growth and moving averages silently skip these gaps. ``incomplete_months`` counts the months
    in a gap that were reported but have a null sales value.
    """
    window = Window.partitionBy(*by).orderBy("number")

    def gap_size(name: str) -> Column:
        return col(name) - lag(name).over(window) - 1

    reported = (
        raw_sales.filter(is_valid_month("month"))
        .select(
            *by,
            *alias_columns(
                number=month_to_index("month"),
                complete=all_not_null(*SALES_VALUE_COLUMNS),
            ),
        )
        .transform(distinct_periods, by)
        .withColumn("sent_no", row_number().over(window))
    )
    gaps = reported.filter("complete").withColumns(
        {"missing_months": gap_size("number"), "incomplete_months": gap_size("sent_no")}
    )
    return gaps.filter(col("missing_months") > 0).select(
        *by,
        month_from_index(col("number") - col("missing_months")).alias("first_missing"),
        month_from_index(col("number") - 1).alias("last_missing"),
        "missing_months",
        "incomplete_months",
    )


def monthly_series_from_uploads(parsed: DataFrame) -> DataFrame:
    """Deduplicate parsed uploads to one row per store and month, in the sales jobs' input schema.

    A store may report a month several times. The last matching line of the latest accepted upload
    is kept; ``upload_id`` identifies that upload.
    """
    records = parsed.select("*", posexplode("records").alias("index", "record"))
    records = records.select(
        "store_id", "record.*", "upload_id", "uploaded_at", "index"
    )
    latest_first = [desc("uploaded_at"), desc("upload_id"), desc("index")]
    return first_per_group(records, ["store_id", "month"], latest_first).drop(
        "uploaded_at", "index"
    )


def monthly_series_from_order_lines(order_lines: DataFrame) -> DataFrame:
    """Aggregate order lines into one monthly series per return flag.

    Discounts map to marketing spend, open lines to online sales and finished lines to in-store
    sales. Lines without a ship date or a finite price are excluded.
    """
    price = col("l_extendedprice")
    status = col("l_linestatus")

    def sum_if(value: Column, condition: Column) -> Column:
        return F.sum(when(condition, value).otherwise(0.0))

    aggs = alias_columns(
        line_count=count("*"),
        marketing_spend=sum_if(price * col("l_discount"), is_finite("l_discount")),
        online_sales=sum_if(price, status == "O"),
        in_store_sales=sum_if(price, status == "F"),
    )
    return (
        order_lines.filter(col("l_shipdate").isNotNull() & is_finite(price))
        .groupBy(
            *alias_columns(
                series="l_returnflag", month=trunc(to_date("l_shipdate"), "month")
            )
        )
        .agg(*aggs)
        .withColumn("month", format_month("month"))
        .withColumn("total_sales", col("online_sales") + col("in_store_sales"))
    )
