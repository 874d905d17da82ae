"""Queries for monthly sales metrics, statistics and trends per store."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions import formats
from tillwatch.operators import sales, series, trends
from tillwatch.operators.sales import BY_STORE
from tillwatch.queries import shared_sql as sql
from tillwatch.queries.inputs import read_store_sales
from tillwatch.sources.readers import read_table

_IN_ORDER = "PARTITION BY store_id ORDER BY month"


def total_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales per store and month."""
    return read_store_sales(spark, data_dir).select("store_id", "month", "total_sales")


TOTAL_SALES_SQL = f"SELECT store_id, month, total_sales FROM {sql.SALES}"


def online_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the online share of total sales per store and month."""
    shares_df = sales.online_share(read_store_sales(spark, data_dir))
    return shares_df.select("store_id", "month", "online_share")


ONLINE_SHARE_SQL = (
    f"SELECT store_id, month, {sql.ONLINE_SHARE} AS online_share FROM {sql.SALES}"
)


def format_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each store's monthly online share as a percentage for reports."""
    formatted_share = formats.format_metric("online_share", decimals=1, percent=True)
    return online_share(spark, data_dir).withColumn("shown", formatted_share)


FORMAT_METRIC_SQL = f"""
SELECT *, printf('%.1f%%', online_share * 100) AS shown FROM ({ONLINE_SHARE_SQL})
"""


def ordered_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a row number to each store's monthly totals, ordered by month."""
    return series.ordered_series(total_sales(spark, data_dir), "month", BY_STORE)


ORDERED_SERIES_SQL = f"""
SELECT *, row_number() OVER ({_IN_ORDER})::INT AS position FROM ({TOTAL_SALES_SQL})
"""


def sales_channel_stack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build stacked bar chart data per store and month, with in-store sales at the bottom."""
    return sales.channel_stack(read_store_sales(spark, data_dir), by=BY_STORE)


SALES_CHANNEL_STACK_SQL = f"""
SELECT store_id, month, 'in_store' AS channel, in_store_sales AS sales, 0::DOUBLE AS stack_base,
       in_store_sales AS stack_top, in_store_sales / nullif(total_sales, 0) AS share
FROM {sql.SALES}
UNION ALL
SELECT store_id, month, 'online', online_sales, in_store_sales, total_sales,
       online_sales / nullif(total_sales, 0)
FROM {sql.SALES}
"""


def channel_stack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build stacked bar chart data for the online channel only, so its bars start at zero."""
    return sales.channel_stack(read_store_sales(spark, data_dir), ["online"], BY_STORE)


CHANNEL_STACK_SQL = f"""
SELECT store_id, month, 'online' AS channel, online_sales AS sales, 0::DOUBLE AS stack_base,
       online_sales AS stack_top, online_sales / nullif(total_sales, 0) AS share
FROM {sql.SALES}
"""


def sales_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's mean monthly marketing spend and sales."""
    return sales.sales_means(read_store_sales(spark, data_dir), BY_STORE)


SALES_MEANS_SQL = f"SELECT store_id, {sql.MEANS} FROM {sql.SALES} GROUP BY ALL"


def sales_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median of each store's monthly totals."""
    return sales.sales_median(read_store_sales(spark, data_dir), BY_STORE)


SALES_MEDIAN_SQL = f"""
SELECT store_id, median(total_sales) AS median_total FROM {sql.SALES} GROUP BY ALL
"""


def sales_stddev(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sample standard deviation of each store's monthly totals."""
    return sales.sales_stddev(read_store_sales(spark, data_dir), BY_STORE)


SALES_STDDEV_SQL = f"""
SELECT store_id, stddev_samp(total_sales) AS stddev_total FROM {sql.SALES} GROUP BY ALL
"""


def avg_online_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of each store's monthly online shares."""
    return sales.avg_online_share(read_store_sales(spark, data_dir), BY_STORE)


AVG_ONLINE_SHARE_SQL = f"""
SELECT store_id, avg(online_share) AS mean_share FROM ({ONLINE_SHARE_SQL}) GROUP BY ALL
"""


def top_online_share_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month with the highest online share for each store."""
    return sales.top_online_share_month(read_store_sales(spark, data_dir), BY_STORE)


TOP_ONLINE_SHARE_MONTH_SQL = f"""
SELECT DISTINCT ON (store_id) * FROM ({ONLINE_SHARE_SQL}) WHERE online_share IS NOT NULL
ORDER BY store_id, online_share DESC, month
"""


def month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's sales growth relative to its previous reported month."""
    return series.month_over_month(total_sales(spark, data_dir), BY_STORE)


MONTH_OVER_MONTH_SQL = f"""
SELECT store_id, month, total_sales, previous_month, previous_total, growth FROM {sql.SALES_WITH_PREVIOUS_MONTH}
"""


def best_growth_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month with the highest sales growth for each store."""
    return sales.best_growth_month(read_store_sales(spark, data_dir), BY_STORE)


BEST_GROWTH_MONTH_SQL = f"""
SELECT DISTINCT ON (store_id) store_id, month, growth FROM {sql.SALES_WITH_PREVIOUS_MONTH} WHERE growth IS NOT NULL
ORDER BY store_id, growth DESC, month
"""


def moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three-month moving average of each store's total sales."""
    return series.moving_average(
        total_sales(spark, data_dir), "total_sales", "month", by=BY_STORE
    )


MOVING_AVERAGE_SQL = f"""
SELECT *, avg(total_sales) OVER ({_IN_ORDER} ROWS 2 PRECEDING) AS moving_average
FROM ({TOTAL_SALES_SQL})
"""


def last_n_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest six reported months for each store."""
    return series.last_n_months(
        total_sales(spark, data_dir), trends.MONTH_RANGES["6m"], BY_STORE
    )


LAST_N_MONTHS_SQL = f"""
SELECT *, row_number() OVER ({_IN_ORDER} DESC)::INT AS recency FROM ({TOTAL_SALES_SQL})
QUALIFY recency <= 6
"""


def sales_range_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's moving average and fitted sales for the three dashboard time ranges."""
    return trends.range_moving_averages(read_store_sales(spark, data_dir), BY_STORE)


SALES_RANGE_MOVING_AVERAGE_SQL = f"""
WITH aged AS (SELECT *, row_number() OVER ({_IN_ORDER} DESC) AS recency FROM {sql.FITTED_SALES})
SELECT store_id, range_name, month, (row_number() OVER shown)::INT AS position, total_sales,
       avg(total_sales) OVER (shown ROWS 2 PRECEDING) AS moving_average, fitted_sales
FROM (SELECT 'all' AS range_name, * FROM aged
      UNION ALL SELECT '6m', * FROM aged WHERE recency <= 6
      UNION ALL SELECT '3m', * FROM aged WHERE recency <= 3)
WINDOW shown AS (PARTITION BY store_id, range_name ORDER BY month)
"""


def smoothed_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply Holt's exponential smoothing to each store's sales and forecast one month ahead."""
    return trends.smoothed_trend(read_store_sales(spark, data_dir), BY_STORE)


SMOOTHED_SALES_TREND_SQL = f"""
WITH RECURSIVE months AS ({ORDERED_SERIES_SQL}),
smoothed AS (
    SELECT *, NULL::DOUBLE AS expected_sales, total_sales AS level, 0::DOUBLE AS trend
    FROM months WHERE position = 1
    UNION ALL
    SELECT months.*, level + trend, (months.total_sales + level + trend) / 2,
           0.25 * ((months.total_sales + level + trend) / 2 - level) + 0.75 * trend
    FROM smoothed JOIN months
    ON months.store_id = smoothed.store_id AND months.position = smoothed.position + 1)
SELECT * EXCLUDE (position), level + trend AS next_forecast FROM smoothed
"""


def sales_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each store's monthly time series."""
    return trends.reporting_gaps(read_table(spark, data_dir, "monthly_sales"), BY_STORE)


SALES_REPORTING_GAPS_SQL = f"""
WITH gaps AS (
    SELECT store_id, strftime(first_day + INTERVAL 1 MONTH, '%Y-%m') AS first_missing,
           strftime(resumed - INTERVAL 1 MONTH, '%Y-%m') AS last_missing,
           (date_diff('month', first_day, resumed) - 1)::INT AS missing_months
    FROM (SELECT *, lead(first_day) OVER ({_IN_ORDER}) AS resumed FROM {sql.SALES})
    WHERE missing_months > 0)
SELECT gaps.*, count(DISTINCT month)::INT AS incomplete_months
FROM gaps LEFT JOIN (SELECT * FROM monthly_sales WHERE {sql.is_valid_month("month")}) sent
ON sent.store_id = gaps.store_id AND month BETWEEN first_missing AND last_missing
GROUP BY ALL
"""


def monthly_series_from_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order lines into the monthly series that the sales jobs take as input."""
    return trends.monthly_series_from_order_lines(
        read_table(spark, data_dir, "lineitem")
    )


MONTHLY_SERIES_FROM_ORDER_LINES_SQL = """
SELECT l_returnflag AS series, strftime(l_shipdate, '%Y-%m') AS month, count(*) AS line_count,
       sum(if(isfinite(l_discount), l_extendedprice * l_discount, 0)) AS marketing_spend,
       sum(if(l_linestatus = 'O', l_extendedprice, 0)) AS online_sales,
       sum(if(l_linestatus = 'F', l_extendedprice, 0)) AS in_store_sales,
       online_sales + in_store_sales AS total_sales
FROM lineitem WHERE l_shipdate IS NOT NULL AND isfinite(l_extendedprice) GROUP BY 1, 2
"""
