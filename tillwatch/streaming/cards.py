"""Streaming aggregates and alerts for the card feed, whose rows may arrive out of order."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, sequence

from tillwatch.functions.columns import all_not_null, alias_columns
from tillwatch.functions.measures import roll_up_measures
from tillwatch.functions.times import time_bucket_index, time_bucket_start
from tillwatch.operators.frames import lookup
from tillwatch.operators.fraud import LOSS_MEASURES, fraud_summary
from tillwatch.operators.transactions import normalize_transactions, time_parts
from tillwatch.sources import schemas
from tillwatch.sources.stored import AppendTable, KeyedTable
from tillwatch.streaming.runner import Pace, read_parquet_stream, run_batches
from tillwatch.workspace import materialize

SLIDE_DURATION = timedelta(minutes=15)
SLIDES_PER_HOUR = 4

_DAILY_FRAUD_SCHEMA = """
    date date, channel string, tx_count bigint, fraud_count bigint, fraud_rate double,
    total_amount double, fraud_amount double
"""
_QUARTER_HOUR_TOTALS_SCHEMA = """
    quarter bigint, merchant string, batch_id bigint, tx_count bigint, fraud_count bigint,
    fraud_amount double
"""
_TOTALS_DAY_BUCKET_EXPR = f"quarter div {24 * SLIDES_PER_HOUR}"
_ALERT_WEEK_BUCKET_EXPR = "unix_date(date(window_start)) div 7"
_ALERT_SCHEMA = """
    merchant string, window_start timestamp_ntz, window_end timestamp_ntz, tx_count bigint,
    fraud_count bigint, fraud_amount double
"""


def stream_daily_fraud(
    spark: SparkSession, input_path: str, output_path: str, pace: Pace = Pace()
) -> DataFrame:
    """Maintain daily fraud totals per channel for the card dashboard."""
    daily_table = KeyedTable(
        spark, f"{output_path}/days", _DAILY_FRAUD_SCHEMA, ["date", "channel"]
    )

    def upsert_daily_totals(batch_df: DataFrame, batch_id: int) -> None:
        if daily_table.has_version(batch_id):
            # The batch is already committed, but Spark only saves its state if it is evaluated.
            batch_df.write.format("noop").mode("append").save()
        daily_table.upsert(batch_df, batch_id)

    totals = fraud_summary(
        time_parts(_read_cards(spark, input_path, pace)), daily_table.key
    )
    run_batches(totals, upsert_daily_totals, output_path, pace)
    return daily_table.read()


def stream_merchant_alerts(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    min_frauds: int = 3,
    fraud_one_in: int = 5,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain a table of fraud spike alerts per card merchant over one-hour sliding windows.

    A window alerts when it has at least ``min_frauds`` frauds and a fraud rate of at least
    ``1 / fraud_one_in``. Late legitimate payments can lower the rate enough to retract the alert.

    Windows never close, so a windowed streaming aggregate would keep up to four state rows per
    payment indefinitely. Partial aggregates per 15 minutes are appended to a table instead.
    """
    totals_key = ["quarter", "merchant", "batch_id"]
    alert_key = ["merchant", "window_start"]
    totals = AppendTable(
        spark,
        f"{output_path}/tallies",
        _QUARTER_HOUR_TOTALS_SCHEMA,
        totals_key,
        _TOTALS_DAY_BUCKET_EXPR,
    )
    alerts = KeyedTable(
        spark,
        f"{output_path}/alerts",
        _ALERT_SCHEMA,
        alert_key,
        _ALERT_WEEK_BUCKET_EXPR,
    )

    def update_alerts(batch_df: DataFrame, batch_id: int) -> None:
        key_cols = alias_columns(
            quarter=time_bucket_index("ts", SLIDE_DURATION), batch_id=lit(batch_id)
        )
        batch_totals = fraud_summary(
            batch_df.select("*", *key_cols), totals_key, LOSS_MEASURES
        )
        appended_totals = totals.append(batch_totals, batch_id)
        # Windows containing a 15-minute interval may extend into the previous or next day's bucket.
        bounds = [col("quarter") + sign * (SLIDES_PER_HOUR - 1) for sign in (-1, 1)]
        bounds_df = appended_totals.select(explode(array(*bounds)).alias("quarter"))
        candidate_totals = totals.near(bounds_df, before=batch_id + 1)
        # Fraud counts never decrease, so a window below min_frauds has no alert to retract.
        updated_windows = _aggregate_fraud_windows(candidate_totals, min_frauds).filter(
            col("batch_id") == batch_id
        )
        below_min_rate = col("fraud_count") * fraud_one_in < col("tx_count")
        alerts.upsert(
            updated_windows.withColumn("diluted", below_min_rate),
            batch_id,
            removed="diluted",
        )

    payments = _read_cards(spark, input_path, pace).filter(
        all_not_null("ts", "merchant")
    )
    projected_df = payments.select("merchant", "ts", "amount", "is_fraud")
    run_batches(projected_df, update_alerts, output_path, pace)
    return alerts.read()


def _aggregate_fraud_windows(totals: DataFrame, min_frauds: int) -> DataFrame:
    """Return totals and the latest ``batch_id`` per sliding window with at least ``min_frauds``."""
    window_key = ("merchant", "first_quarter")
    quarter = col("quarter")
    window_starts = sequence(quarter - (SLIDES_PER_HOUR - 1), quarter)
    exploded_df = totals.withColumn("first_quarter", explode(window_starts))
    # Find the few windows that reach min_frauds first, to avoid shuffling the rest.
    fraud_by_window = exploded_df.filter(col("fraud_count") > 0).groupBy(*window_key)
    candidate_windows = fraud_by_window.agg(
        (F.sum("fraud_count") >= min_frauds).alias("enough")
    ).filter("enough")
    return (
        lookup(
            exploded_df, materialize(candidate_windows), *window_key, how="left_semi"
        )
        .groupBy(*window_key)
        .agg(*roll_up_measures(*LOSS_MEASURES), F.max("batch_id").alias("batch_id"))
        .withColumn("window_start", time_bucket_start("first_quarter", SLIDE_DURATION))
        .withColumn(
            "window_end", col("window_start") + SLIDES_PER_HOUR * SLIDE_DURATION
        )
    )


def _read_cards(spark: SparkSession, path: str, pace: Pace) -> DataFrame:
    card_stream = read_parquet_stream(spark, path, schemas.CARD_TRANSACTIONS, pace)
    return normalize_transactions(card_stream, strict=False)
