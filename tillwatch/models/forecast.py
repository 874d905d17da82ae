"""Forecast each store's sales from its history, regional seasonality and planned spend.

On a log scale, monthly sales are modelled as

    store level and trend + regional seasonality + elasticity * spend residual

A single store has too little history to separate seasonality from noise, so seasonality and
elasticity are pooled across the stores in a region.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    lag,
    lit,
    log,
    median,
    try_divide,
    when,
)

from tillwatch.functions.columns import is_finite, alias_columns
from tillwatch.functions.statistics import PairStatistics
from tillwatch.functions.times import month_to_index, month_of_year
from tillwatch.models.evaluation import in_latest_periods
from tillwatch.operators.frames import lookup
from tillwatch.operators.regions import with_region
from tillwatch.operators.sales import BY_STORE
from tillwatch.operators.series import last_n_months
from tillwatch.workspace import materialize

# Lookback windows, in months, for the level (a median) and the naive forecast (a mean).
LEVEL_MONTHS = 12
NAIVE_MONTHS = 3


def forecast_sales(
    history: DataFrame, planned: DataFrame, stores: DataFrame, min_history: int = 12
) -> DataFrame:
    """Add ``naive_forecast`` and ``forecast`` to planned ``(store_id, month, marketing_spend)``.

    Stores with fewer than ``min_history`` months are excluded. Falls back to the naive forecast
    when the model has no finite prediction, e.g. for a store without positive sales.
    """
    monthly = materialize(_center_by_store(_add_forecast_features(history, stores)))
    seasonality = materialize(
        monthly.groupBy("region", "season").agg(
            *alias_columns(
                season_sales=avg("relative_sales"), season_spend=avg("relative_spend")
            )
        )
    )
    monthly = lookup(monthly, seasonality, "region", "season")
    elasticities = materialize(_elasticities(monthly))
    baselines = _fit_baselines(lookup(monthly, elasticities, "region"))

    future = (
        _add_forecast_features(planned, stores)
        .join(baselines.filter(col("month_count") >= min_history), "store_id")
        .transform(lookup, seasonality, "region", "season")
        .transform(lookup, elasticities, "region")
        .withColumn("relative_spend", col("log_spend") - col("usual_spend"))
    )
    prediction = exp(
        col("level") + col("trend") * col("time") + _season_and_spend_effect()
    )
    forecast = when(is_finite(prediction), prediction).otherwise(col("naive_forecast"))
    return future.select(*planned.columns, "naive_forecast", forecast.alias("forecast"))


def backtest_forecast(
    sales: DataFrame, stores: DataFrame, holdout_months: int = 3
) -> DataFrame:
    """Forecast the latest ``holdout_months`` from earlier data and include ``actual_sales``."""
    is_holdout = in_latest_periods(sales, col("month"), holdout_months)
    planned = sales.filter(is_holdout).select(
        "store_id", "month", "marketing_spend", col("total_sales").alias("actual_sales")
    )
    return forecast_sales(sales.filter(~is_holdout), planned, stores).drop(
        "marketing_spend"
    )


def forecast_errors(backtest: DataFrame) -> DataFrame:
    """Return one row with the total absolute error of each forecast, and their ratio."""

    def sum_abs_error(name: str) -> Column:
        return F.sum(F.abs(col(name) - col("actual_sales")))

    return backtest.agg(
        *alias_columns(
            forecasts=count("*"),
            naive_error=sum_abs_error("naive_forecast"),
            model_error=sum_abs_error("forecast"),
            error_ratio=try_divide(
                sum_abs_error("forecast"), sum_abs_error("naive_forecast")
            ),
        )
    )


def _add_forecast_features(monthly: DataFrame, stores: DataFrame) -> DataFrame:
    return with_region(monthly, stores).withColumns(
        {
            "season": month_of_year("month"),
            "time": month_to_index("month"),
            "log_spend": log("marketing_spend"),
        }
    )


def _center_by_store(monthly: DataFrame) -> DataFrame:
    store_window = Window.partitionBy("store_id")
    mean_log_spend = avg("log_spend").over(store_window)
    return monthly.withColumn("log_sales", log("total_sales")).select(
        *("store_id", "month", "total_sales", "region", "season", "time", "log_sales"),
        *alias_columns(
            usual_spend=mean_log_spend,
            relative_spend=col("log_spend") - mean_log_spend,
            relative_sales=col("log_sales") - avg("log_sales").over(store_window),
        ),
    )


def _elasticities(monthly: DataFrame) -> DataFrame:
    """Estimate each region's spend elasticity from seasonally adjusted month-over-month changes."""
    store_window = Window.partitionBy("store_id").orderBy("month")

    def diff_residual(name: str) -> Column:
        residual = col(f"relative_{name}") - col(f"season_{name}")
        return (residual - lag(residual).over(store_window)).alias(name)

    elasticity = PairStatistics("spend", "sales").slope().alias("elasticity")
    changes = monthly.select("region", diff_residual("spend"), diff_residual("sales"))
    return changes.groupBy("region").agg(elasticity)


def _fit_baselines(monthly: DataFrame) -> DataFrame:
    """Fit a linear trend to each store's log sales after removing seasonal and spend effects."""
    trend = PairStatistics(
        "time", "baseline", Window.partitionBy("store_id")
    ).slope_or_flat()
    recency = col("recency")
    level = col("baseline") - col("trend") * col("time")
    return (
        monthly.withColumn("baseline", col("log_sales") - _season_and_spend_effect())
        .withColumn("trend", trend)
        .transform(last_n_months, None, BY_STORE)
        .groupBy("store_id")
        .agg(
            *alias_columns(
                month_count=count("*"),
                naive_forecast=avg(when(recency <= NAIVE_MONTHS, col("total_sales"))),
                usual_spend=F.max("usual_spend"),
                trend=F.max("trend"),
                level=median(when(recency <= LEVEL_MONTHS, level)),
            )
        )
    )


def _season_and_spend_effect() -> Column:
    spend_effect = col("elasticity") * (col("relative_spend") - col("season_spend"))
    return coalesce("season_sales", lit(0.0)) + coalesce(spend_effect, lit(0.0))
