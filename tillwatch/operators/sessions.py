"""Sessionize each account's transactions by inactivity gap."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from tillwatch.functions.measures import (
    COUNT_MEASURES,
    fraud_measures,
    roll_up_measures,
)
from tillwatch.functions.times import time_bucket_index

SESSION_GAP = timedelta(minutes=30)
# Card testers probe a stolen card with payments of at most this amount.
SMALL_AMOUNT = 10


def build_partial_sessions(tx: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Aggregate deduplicated transactions into one partial session per account and time bucket.

    Buckets are ``gap`` wide, so all rows in a bucket belong to the same session. Unlike with
    ``session_window``, even a hot account shuffles no more rows than there are buckets.
    """
    amount = col("amount")
    return (
        tx.filter(col("ts").isNotNull())
        .groupBy("account_id", time_bucket_index("ts", gap).alias("slot"))
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            *fraud_measures(*COUNT_MEASURES),
            count_if((amount > 0) & (amount <= SMALL_AMOUNT)).alias("small_count"),
            *fraud_measures("total_amount"),
            F.max(amount).alias("max_amount"),
        )
        .drop("slot")
    )


def merge_sessions(
    partial_sessions: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Merge an account's partial sessions that overlap or are at most ``gap`` apart."""
    window = Window.partitionBy("account_id").orderBy("first_ts")
    previous_end = F.max("last_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    start = when(
        previous_end.isNull() | (col("first_ts") > previous_end + gap), col("first_ts")
    )
    return (
        partial_sessions.withColumn("start", start)
        .withColumn("start", F.max("start").over(window))
        .groupBy("account_id", col("start").alias("first_ts"))
        .agg(
            F.max("last_ts").alias("last_ts"),
            *roll_up_measures(*COUNT_MEASURES, "small_count", "total_amount"),
            F.max("max_amount").alias("max_amount"),
        )
    )
