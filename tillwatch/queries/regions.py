"""Regional and chain-wide sales queries."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import regions
from tillwatch.queries import shared_sql as sql
from tillwatch.queries.inputs import read_store_sales
from tillwatch.sources.readers import read_table

_AREAS = f"""(
    SELECT 'region' AS level, * FROM {sql.SALES}
    UNION ALL
    SELECT 'chain', * REPLACE (NULL AS region) FROM {sql.SALES})"""
_SUMS = f"""
    {sql.sum_money("marketing_spend")} AS marketing_spend, {sql.sum_money("online_sales")} AS online_sales,
    {sql.sum_money("total_sales")} AS total_sales"""


def region_sales_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sales report statistics over monthly totals, per region and chain-wide."""
    return regions.region_statistics(*_read_sales_and_stores(spark, data_dir))


REGION_SALES_STATISTICS_SQL = f"""
SELECT level, region, count(*) AS month_count, {sql.STATISTICS}
FROM (SELECT level, region, {_SUMS}, {sql.sum_money("in_store_sales")} AS in_store_sales
      FROM {_AREAS} GROUP BY level, region, month)
GROUP BY ALL
"""


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales, spend and online share by month, quarter and year, per region and chain-wide."""
    return regions.sales_rollup(*_read_sales_and_stores(spark, data_dir))


SALES_ROLLUP_SQL = f"""
SELECT *, {sql.ONLINE_SHARE} AS online_share
FROM (
    SELECT level, region, period, count(DISTINCT store_id) AS store_count, {_SUMS}
    FROM (SELECT *, unnest([month, month[:4] || '-Q' || quarter(first_day), month[:4], 'all'])
                    AS period
          FROM {_AREAS})
    GROUP BY ALL)
"""


def same_store_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year growth per region and month for stores with sales in both periods."""
    return regions.same_store_growth(*_read_sales_and_stores(spark, data_dir))


SAME_STORE_GROWTH_SQL = f"""
SELECT later.region, later.month, count(*) AS store_count,
       sum(later.total)::DOUBLE AS current_sales, sum(earlier.total)::DOUBLE AS prior_sales,
       (current_sales - prior_sales) / prior_sales AS growth,
       {sql.count("later.total > earlier.total")} AS growing_stores
FROM {sql.SALES} later JOIN {sql.SALES} earlier
ON later.store_id = earlier.store_id AND later.first_day = earlier.first_day + INTERVAL 1 YEAR
WHERE later.total > 0 AND earlier.total > 0 GROUP BY later.region, later.month
"""


def top_growth_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three fastest-growing stores per region and month."""
    return regions.top_growth_stores(*_read_sales_and_stores(spark, data_dir))


TOP_GROWTH_STORES_SQL = f"""
SELECT region, month,
       row_number() OVER (PARTITION BY region, month ORDER BY growth DESC, store_id)::INT
           AS position,
       store_id, previous_month, previous_total, total_sales, growth
FROM {sql.SALES_WITH_PREVIOUS_MONTH} WHERE previous_total > 0 QUALIFY position <= 3
"""


def sales_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seasonal index per region and calendar month, relative to an average month."""
    return regions.seasonality(*_read_sales_and_stores(spark, data_dir))


SALES_SEASONALITY_SQL = f"""
SELECT region, month(first_day)::INT AS month_of_year, count(*) AS store_years,
       avg(total_sales / typical) AS seasonal_index, median(total_sales / typical) AS median_index
FROM (SELECT *, (sum(total) OVER store_year)::DOUBLE / 12 AS typical
      FROM {sql.SALES} WINDOW store_year AS (PARTITION BY store_id, year(first_day))
      QUALIFY count(*) OVER store_year = 12 AND typical > 0)
GROUP BY ALL
"""


def marketing_response_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the same-month and next-month sales effect of a marketing dollar, per region."""
    return regions.marketing_response(*_read_sales_and_stores(spark, data_dir))


MARKETING_RESPONSE_MODEL_SQL = f"""
WITH observed AS (
    SELECT later.region, later.store_id, round(100 * later.total_sales) AS y,
           round(100 * later.marketing_spend) AS x, round(100 * earlier.marketing_spend) AS z
    FROM {sql.SALES} later JOIN {sql.SALES} earlier
    ON later.store_id = earlier.store_id
       AND later.first_day = earlier.first_day + INTERVAL 1 MONTH),
centred AS (
    SELECT region, store_id, y - avg(y) OVER store AS y, x - avg(x) OVER store AS x,
           z - avg(z) OVER store AS z
    FROM observed WINDOW store AS (PARTITION BY store_id)),
moments AS (
    SELECT region, count(DISTINCT store_id) AS store_count, count(*) AS observation_count,
           sum(x * x) AS xx, sum(x * z) AS xz, sum(z * z) AS zz, sum(x * y) AS xy, sum(z * y) AS zy,
           CASE WHEN xx * zz > 0 AND xz * xz <= 0.999999 * xx * zz THEN xx * zz - xz * xz END
               AS determinant
    FROM centred GROUP BY region)
SELECT region, store_count, observation_count,
       (xy * zz - zy * xz) / determinant AS same_month_effect,
       (zy * xx - xy * xz) / determinant AS carryover_effect
FROM moments
"""


def _read_sales_and_stores(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_store_sales(spark, data_dir), read_table(spark, data_dir, "stores")
