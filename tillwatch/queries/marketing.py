"""Per-store correlation and regression of sales against marketing spend."""

from pyspark.sql import DataFrame, SparkSession, Window

from tillwatch.functions.statistics import PairStatistics
from tillwatch.operators import regression, sales
from tillwatch.operators.sales import BY_STORE
from tillwatch.queries import shared_sql as sql
from tillwatch.queries.inputs import read_store_sales

_SPEND_AND_TOTAL = ("marketing_spend", "total_sales")


def scatter_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one scatter point of spend (x) and total sales (y) per store and month."""
    return sales.scatter_points(read_store_sales(spark, data_dir), BY_STORE)


SCATTER_POINTS_SQL = f"""
SELECT store_id, month, marketing_spend AS x, total_sales AS y FROM {sql.SALES}
"""


def pearson_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation between spend and total sales for each store."""
    return regression.pearson_correlation(
        read_store_sales(spark, data_dir), *_SPEND_AND_TOTAL, BY_STORE
    )


PEARSON_CORRELATION_SQL = (
    f"SELECT store_id, {sql.CORRELATION} FROM {sql.SALES} GROUP BY ALL"
)


def linear_fit_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress total sales on spend per store, using a zero slope when spend is constant."""
    return regression.linear_fit_lenient(
        read_store_sales(spark, data_dir), *_SPEND_AND_TOTAL, BY_STORE
    )


LINEAR_FIT_LENIENT_SQL = f"""
SELECT store_id, {sql.SLOPE}, {sql.INTERCEPT} FROM {sql.SALES} GROUP BY store_id
"""


def linear_fit_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress total sales on spend per store, excluding stores with constant spend (undefined slope)."""
    slope = PairStatistics(*_SPEND_AND_TOTAL, Window.partitionBy(*BY_STORE)).slope()
    fittable_df = (
        read_store_sales(spark, data_dir)
        .withColumn("fits", slope.isNotNull())
        .filter("fits")
    )
    return regression.linear_fit_strict(fittable_df, *_SPEND_AND_TOTAL, BY_STORE)


LINEAR_FIT_STRICT_SQL = f"{LINEAR_FIT_LENIENT_SQL} HAVING {sql.SPEND_VARIES}"


def regression_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's scatter points with their fitted values."""
    return regression.regression_points(
        scatter_points(spark, data_dir), "x", "y", BY_STORE
    )


REGRESSION_POINTS_SQL = f"""
SELECT store_id, month, marketing_spend AS x, total_sales AS y, fitted_sales AS fitted
FROM {sql.FITTED_SALES}
"""


def marketing_residual_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find months with outlier residuals in each store's regression of sales on spend."""
    return regression.residual_outliers(read_store_sales(spark, data_dir), BY_STORE)


MARKETING_RESIDUAL_OUTLIERS_SQL = f"""
SELECT *, sqrt(sum(residual ** 2) OVER store / greatest(count(*) OVER store - 2, 1))
          AS residual_scale
FROM (SELECT store_id, month, total_sales, fitted_sales, total_sales - fitted_sales AS residual
      FROM {sql.FITTED_SALES})
WINDOW store AS (PARTITION BY store_id)
QUALIFY count(*) OVER store >= 12 AND abs(residual) > greatest(3 * residual_scale, 0.01)
"""


def marketing_lag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each store's sales with its spend lagged by zero to three months."""
    return regression.lag_correlation(read_store_sales(spark, data_dir), BY_STORE)


MARKETING_LAG_CORRELATION_SQL = f"""
SELECT store_id, lag_months, count(marketing_spend) AS pair_count, {sql.CORRELATION},
       CASE WHEN {sql.SPEND_VARIES} THEN regr_slope(total_sales, marketing_spend) END AS slope
FROM (SELECT store_id, total_sales, lag_months,
             (first_day - to_months(lag_months))::DATE AS spent_in
      FROM (SELECT *, unnest([0, 1, 2, 3]) AS lag_months FROM {sql.SALES}))
LEFT JOIN (SELECT store_id, first_day AS spent_in, marketing_spend FROM {sql.SALES})
USING (store_id, spent_in)
GROUP BY ALL
"""


def robust_marketing_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a per-store regression of sales on spend that is robust to closures and outlier months."""
    return regression.robust_fit(read_store_sales(spark, data_dir), BY_STORE)
