"""Region-level and chain-level sales aggregations.

``sales`` holds valid monthly rows per store. Unknown stores and stores without a region are
grouped under a null region. Data is pre-aggregated per store, so a region of any size only has to
combine partial sums.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    grouping,
    lit,
    substring,
    when,
)

from tillwatch.functions.columns import alias_columns
from tillwatch.functions.money import to_cents, sum_money
from tillwatch.functions.statistics import PairStatistics
from tillwatch.functions.times import month_of_year
from tillwatch.operators.ranking import top_per_group, with_median_candidates
from tillwatch.operators.sales import (
    BY_STORE,
    SALES_VALUE_COLUMNS,
    online_share,
    sales_statistics,
)
from tillwatch.operators.series import month_over_month, lag_calendar_months
from tillwatch.operators.timeline import Timeline
from tillwatch.workspace import materialize

BY_AREA = ("level", "region")
# Above this squared correlation, current and lagged spend are too collinear to estimate separately.
MAX_COLLINEARITY = 0.999999


def with_region(frame: DataFrame, stores: DataFrame) -> DataFrame:
    """Add each store's ``region``."""
    return frame.join(stores.select("store_id", "region"), "store_id", "left")


def area_series(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Aggregate monthly totals for each region and for the chain, keyed by ``BY_AREA``."""
    sums = [
        sum_money(name).alias(name) for name in (*SALES_VALUE_COLUMNS, "total_sales")
    ]
    region_totals = with_region(sales, stores).groupBy("region", "month").agg(*sums)
    return _add_chain_totals(region_totals, "month", sums)


def region_statistics(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Compute the report statistics over the monthly totals of each region and of the chain."""
    return sales_statistics(area_series(sales, stores), BY_AREA)


def sales_rollup(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Roll up store count, spend, sales and online share for each region and for the chain.

    The periods are month, quarter, year and all time.
    """
    year = substring("month", 1, 4)
    quarter = concat(year, lit("-Q"), ceil(month_of_year("month") / 3).cast("string"))
    metric_cols = ("marketing_spend", "online_sales", "total_sales")
    sums = [sum_money(name).alias(name) for name in metric_cols]
    region_totals = (
        with_region(sales, stores)
        .withColumn("period", explode(array("month", quarter, year, lit("all"))))
        .groupBy("region", "period")
        .agg(count_distinct("store_id").alias("store_count"), *sums)
    )
    # Each store belongs to one region, so the distinct counts are additive across regions.
    rollup_sums = [F.sum("store_count").alias("store_count"), *sums]
    return online_share(_add_chain_totals(region_totals, "period", rollup_sums))


def same_store_growth(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Compute year-over-year growth per region and month for stores with sales in both years."""
    total = col("total_sales")
    prior_total = col("prior_total")
    current_sales = sum_money(total)
    prior_sales = sum_money(prior_total)
    growth_metrics = alias_columns(
        store_count=count("*"),
        current_sales=current_sales,
        prior_sales=prior_sales,
        growth=sum_money(total - prior_total) / prior_sales,
        growing_stores=count_if(total > prior_total),
    )
    return (
        sales.withColumn(
            "prior_total", lag_calendar_months("total_sales", 12, BY_STORE)
        )
        .filter((total > 0) & (prior_total > 0))
        .transform(with_region, stores)
        .groupBy("region", "month")
        .agg(*growth_metrics)
    )


def top_growth_stores(sales: DataFrame, stores: DataFrame, k: int = 3) -> DataFrame:
    """Return the top ``k`` stores by month-over-month growth for each region and month.

    Only stores with a positive previous total are ranked.
    """
    store_growth = month_over_month(sales, BY_STORE).filter(col("previous_total") > 0)
    keys = ["region", "month"]
    order_by = [desc("growth"), "store_id"]
    return top_per_group(with_region(store_growth, stores), keys, order_by, k).select(
        *keys,
        "position",
        "store_id",
        "previous_month",
        "previous_total",
        "total_sales",
        "growth"
    )


def seasonality(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Compute the mean and median seasonal index per region and calendar month.

    The index is the ratio of a month's sales to the store's monthly average for that year. Only
    complete years with sales are included, and store-years are weighted equally regardless of size.
    """
    year_window = Window.partitionBy("store_id", substring("month", 1, 4))
    annual_cents = F.sum(to_cents("total_sales")).over(year_window)
    is_complete = (count("*").over(year_window) == 12) & (annual_cents > 0)
    ratios = materialize(
        sales.withColumn(
            "ratio", when(is_complete, 12 * to_cents("total_sales") / annual_cents)
        )
        .filter(col("ratio").isNotNull())
        .select(
            "store_id", "month", "ratio", month_of_year("month").alias("month_of_year")
        )
        .transform(with_region, stores)
    )
    keys = ["region", "month_of_year"]
    index_metrics = alias_columns(
        store_years=count("*"), seasonal_index=avg("ratio"), median_index=avg("middle")
    )
    timeline = with_median_candidates(
        Timeline.of(ratios, keys, ["ratio", "store_id", "month"])
    )
    return timeline.rows.groupBy(*keys).agg(*index_metrics)


def marketing_response(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Estimate same-month and next-month sales per marketing dollar for each region.

    This is a least-squares fit with store fixed effects, so store size does not confound the
    effect of spend. Demeaning within each store removes the fixed effects and leaves two normal
    equations per region, solved by Cramer's rule.
    """
    spend = "marketing_spend"
    lag_spend = "previous_spend"
    total = "total_sales"
    pairs = {
        "now_now": (spend, spend),
        "now_before": (spend, lag_spend),
        "before_before": (lag_spend, lag_spend),
        "now_total": (spend, total),
        "before_total": (lag_spend, total),
    }
    co_moments = {
        name: PairStatistics(x, y).co_moment() for name, (x, y) in pairs.items()
    }
    store_moments = (
        sales.withColumn(lag_spend, lag_calendar_months(spend, 1, BY_STORE))
        .filter(col(lag_spend).isNotNull())
        .groupBy("store_id")
        .agg(*alias_columns(observations=count("*"), **co_moments))
    )

    # ss = sum of squares, sp = sum of cross products.
    ss_spend, sp_spend_lag, ss_lag, sp_spend_total, sp_lag_total = (
        F.sum(name) for name in pairs
    )
    diag = ss_spend * ss_lag
    off_diag = sp_spend_lag * sp_spend_lag
    determinant = when(
        (diag > 0) & (off_diag <= MAX_COLLINEARITY * diag), diag - off_diag
    )
    effects = alias_columns(
        store_count=count("*"),
        observation_count=F.sum("observations"),
        same_month_effect=(sp_spend_total * ss_lag - sp_lag_total * sp_spend_lag)
        / determinant,
        carryover_effect=(sp_lag_total * ss_spend - sp_spend_total * sp_spend_lag)
        / determinant,
    )
    return with_region(store_moments, stores).groupBy("region").agg(*effects)


def _add_chain_totals(
    df: DataFrame, period_col: str, sums: Sequence[Column]
) -> DataFrame:
    """Return the region rows plus a total row per period with ``level`` set to 'chain'."""
    level = when(grouping("region") == 0, "region").otherwise("chain")
    grouped = df.groupingSets(
        [["region", period_col], [period_col]], "region", period_col
    )
    totals = grouped.agg(*sums, level.alias("level"))
    return totals.select("level", *totals.columns[:-1])
