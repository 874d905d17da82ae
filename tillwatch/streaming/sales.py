"""Streaming statistics over monthly store sales, which may arrive in any order."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, sqrt, try_divide

from tillwatch.functions.columns import alias_columns
from tillwatch.functions.money import to_cents, to_dollars
from tillwatch.operators.sales import BY_STORE, valid_sales
from tillwatch.sources import schemas
from tillwatch.sources.stored import AppendTable, KeyedTable, bucket_by_hash
from tillwatch.streaming.runner import Pace, read_parquet_stream, run_batches

_MONTHLY_SALES_SCHEMA = (
    "store_id bigint, month string, marketing_spend double, total_sales double"
)
_MONTH_BUCKET_EXPR = "replace(month, '-')"
# Sums of marketing spend (x) and total sales (y) in cents, their squares and their cross product.
_REGRESSION_SUM_TERMS = ("x", "y", "xx", "xy", "yy")
_FIT_SCHEMA = f"""
    store_id bigint, month_count bigint, latest_month string, mean_total double,
    stddev_total double, slope double, intercept double, correlation double,
    {", ".join(f"{name} decimal(38)" for name in _REGRESSION_SUM_TERMS)}
"""


def stream_sales_fit(
    spark: SparkSession, input_path: str, output_path: str, pace: Pace = Pace()
) -> DataFrame:
    """Maintain each store's sales statistics and linear regression of sales on marketing spend.

    Each store's row holds exact running sums that are updated incrementally, so rounding errors do
    not accumulate and history is never rescanned. Records are deduplicated within each month.
    """
    months_table = AppendTable(
        spark,
        f"{output_path}/months",
        _MONTHLY_SALES_SCHEMA,
        ["store_id", "month"],
        _MONTH_BUCKET_EXPR,
    )
    fits_table = KeyedTable(
        spark,
        f"{output_path}/fits",
        _FIT_SCHEMA,
        BY_STORE,
        bucket_by_hash(spark, "store_id"),
    )

    def update_fits(batch_df: DataFrame, batch_id: int) -> None:
        appended_df = months_table.append(
            months_table.unseen(valid_sales(batch_df, BY_STORE), batch_id), batch_id
        )
        x, y = (
            to_cents(name).cast("decimal(18)")
            for name in ("marketing_spend", "total_sales")
        )
        term_cols = alias_columns(x=x, y=y, xx=x * x, xy=x * y, yy=y * y)
        new_terms_df = appended_df.select(
            "store_id",
            *alias_columns(month_count=lit(1), latest_month="month"),
            *term_cols,
        )
        state_df = fits_table.read(
            before=batch_id, matching=appended_df.select("store_id").distinct()
        )
        sum_exprs = [
            F.sum(name).alias(name) for name in ("month_count", *_REGRESSION_SUM_TERMS)
        ]
        grouped_by_store = new_terms_df.union(
            state_df.select(new_terms_df.columns)
        ).groupBy("store_id")
        totals_df = grouped_by_store.agg(
            F.max("latest_month").alias("latest_month"), *sum_exprs
        )
        fits_table.upsert(totals_df.withColumns(_compute_fit_from_sums()), batch_id)

    sales_df = read_parquet_stream(spark, input_path, schemas.MONTHLY_SALES, pace)
    run_batches(sales_df, update_fits, output_path, pace)
    return fits_table.read().drop(*_REGRESSION_SUM_TERMS)


def _compute_fit_from_sums() -> dict[str, Column]:
    """Compute the batch report's statistics from running sums; slope is 0 for constant spend."""
    count = col("month_count")
    # Decimal subtraction is exact, so a constant variable has a variance of exactly 0.
    xx, xy, yy = (
        (count * col(a + b) - col(a) * col(b)).cast("double")
        for a, b in ("xx", "xy", "yy")
    )
    mean_spend, mean_total = (
        to_dollars(col(name).cast("double")) / count for name in "xy"
    )
    slope = coalesce(try_divide(xy, xx), lit(0.0))
    return {
        "mean_total": mean_total,
        "stddev_total": to_dollars(sqrt(try_divide(yy, count * (count - 1)))),
        "slope": slope,
        "intercept": mean_total - slope * mean_spend,
        "correlation": try_divide(xy, sqrt(xx * yy)),
    }
