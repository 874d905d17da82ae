"""Streaming jobs for bank transactions, which may arrive out of order or more than once."""

import sys
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    isnotnull,
    isnull,
    row_number,
    sort_array,
    struct,
    to_date,
    when,
)

from tillwatch.functions.columns import all_not_null
from tillwatch.functions.measures import roll_up_measures
from tillwatch.operators import fraud
from tillwatch.operators.exposure import account_owners
from tillwatch.operators.ranking import top_per_group
from tillwatch.operators.sessions import (
    SESSION_GAP,
    merge_sessions,
    build_partial_sessions,
)
from tillwatch.operators.transactions import fraud_transactions
from tillwatch.operators.verdicts import verdict_matches
from tillwatch.sources import schemas
from tillwatch.sources.readers import read_parquet
from tillwatch.sources.stored import (
    AppendTable,
    KeyedTable,
    bucket_by_hash,
    bucket_by_id_range,
)
from tillwatch.sources.writers import write_json
from tillwatch.streaming.runner import Pace, read_parquet_stream, run_batches
from tillwatch.workspace import materialize

LATE_ARRIVAL_THRESHOLD = timedelta(hours=24)

_PAYMENT_SCHEMA = (
    "tx_id bigint, account_id string, ts timestamp_ntz, amount double, is_fraud int"
)
_VERDICT_SCHEMA = (
    "verdict_id bigint, tx_id bigint, decided_at timestamp_ntz, is_fraud int"
)
_BOOKING_SCHEMA = """
    tx_id bigint, account_id string, ts timestamp_ntz, posted_at timestamp_ntz, amount double,
    is_fraud int, tx_date date, timing string
"""
_ACCOUNT_LOSSES_SCHEMA = (
    "account_id string, tx_count bigint, fraud_count bigint, fraud_amount double"
)
_ACCOUNT_SCHEMA = f"segment string, {_ACCOUNT_LOSSES_SCHEMA}"
_LEADERBOARD_SCHEMA = f"segment string, position int, {_ACCOUNT_LOSSES_SCHEMA}"
_BUCKET_LEADERBOARD_SCHEMA = f"bucket bigint, {_LEADERBOARD_SCHEMA}"
_FRAUD_POINT_SCHEMA = """
    position int, tx_id bigint, ts timestamp_ntz, amount double, lat double, lon double,
    account_id string, channel string
"""
_SESSION_SCHEMA = """
    account_id string, first_ts timestamp_ntz, last_ts timestamp_ntz, tx_count bigint,
    fraud_count bigint, small_count bigint, total_amount double, max_amount double
"""
_SESSION_END_WEEK_BUCKET_EXPR = "floor(unix_date(date(last_ts)) / 7)"
_VERDICT_MATCH_SCHEMA = """
    verdict_id bigint, tx_id bigint, account_id string, ts timestamp_ntz, amount double,
    decided_at timestamp_ntz, booked_label int, verdict_label int, overturned boolean
"""


def stream_transactions(
    spark: SparkSession, input_path: str, output_path: str, pace: Pace = Pace()
) -> DataFrame:
    """Append deduplicated bank transactions to a table, flagging early and late bookings."""
    transactions = _open_transaction_table(
        spark, f"{output_path}/transactions", _BOOKING_SCHEMA
    )
    ts, posted_at = col("ts"), col("posted_at")
    timing = (
        when(ts.isNull(), "undated")
        .when(posted_at < ts, "early")
        .when(posted_at > ts + LATE_ARRIVAL_THRESHOLD, "late")
        .otherwise("on_time")
    )
    bookings = read_parquet_stream(spark, input_path, schemas.BANK_TRANSACTIONS, pace)
    bookings = bookings.withColumns({"tx_date": to_date(ts), "timing": timing})
    run_batches(
        bookings.select(transactions.schema.names),
        transactions.append_new,
        output_path,
        pace,
    )
    return transactions.read()


def stream_top_accounts(
    spark: SparkSession,
    input_path: str,
    accounts_path: str,
    customers_path: str,
    output_path: str,
    top: int = fraud.TOP_ACCOUNTS,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain a leaderboard of the top accounts by fraud amount in each customer segment."""
    dedup_table = _open_dedup_table(spark, output_path)
    bucket_expr = bucket_by_hash(spark, "account_id")
    totals = KeyedTable(
        spark, f"{output_path}/totals", _ACCOUNT_SCHEMA, ["account_id"], bucket_expr
    )
    bucket_leaders = KeyedTable(
        spark, f"{output_path}/leaders", _BUCKET_LEADERBOARD_SCHEMA, ["account_id"]
    )
    leaderboard = KeyedTable(
        spark, f"{output_path}/board", _LEADERBOARD_SCHEMA, ["segment", "position"]
    )
    accounts = read_parquet(spark, accounts_path, schemas.BANK_ACCOUNTS)
    customers = read_parquet(spark, customers_path, schemas.BANK_CUSTOMERS)
    account_segments = materialize(
        account_owners(accounts, customers).select("account_id", "segment")
    )
    loss_order = fraud.fraud_loss_order("account_id")

    def update_leaderboard(batch_df: DataFrame, batch_id: int) -> None:
        new_payments = dedup_table.append_new(batch_df, batch_id)
        batch_totals = fraud.account_fraud(new_payments)
        affected_buckets = totals.buckets_of(new_payments)
        prior_totals = totals.read(
            batch_id,
            matching=batch_totals.select("account_id"),
            buckets=affected_buckets,
        )
        combined_df = batch_totals.unionByName(prior_totals.drop("segment"))
        new_totals = combined_df.groupBy("account_id").agg(
            *roll_up_measures(*fraud.LOSS_MEASURES)
        )
        totals.upsert(new_totals.join(account_segments, "account_id", "left"), batch_id)
        # A refund can drop an account from the leaderboard, and any other account may replace it.
        # Keep a top N per bucket so that only the affected buckets need to be re-ranked.
        affected_totals = totals.read(
            batch_id + 1, buckets=affected_buckets
        ).withColumn("bucket", totals.bucket)
        unchanged_leaders = bucket_leaders.read(batch_id).filter(
            ~col("bucket").isin(affected_buckets)
        )
        updated_leaders = top_per_group(
            affected_totals, ["bucket", "segment"], loss_order, top
        )
        bucket_leaders.replace(updated_leaders.unionByName(unchanged_leaders), batch_id)
        candidates = bucket_leaders.read(batch_id + 1)
        leaderboard.replace(
            top_per_group(candidates, ["segment"], loss_order, top), batch_id
        )

    run_batches(
        _read_payments(spark, input_path, dedup_table, pace),
        update_leaderboard,
        output_path,
        pace,
    )
    return leaderboard.read()


def stream_fraud_points(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    top: int = fraud.MAP_POINTS,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain the latest fraud map points as points.json in the output folder.

    The current points are the only state needed: an evicted point can never re-enter the top N.
    """
    points = KeyedTable(
        spark, f"{output_path}/points", _FRAUD_POINT_SCHEMA, ["position"]
    )

    def update_points(batch_df: DataFrame, batch_id: int) -> None:
        candidates = batch_df.unionByName(
            points.read(before=batch_id).drop("position")
        ).distinct()
        latest_points = candidates.orderBy(fraud.latest_first_order()).limit(top)
        position = row_number().over(Window.orderBy(fraud.latest_first_order()))
        points.replace(latest_points.withColumn("position", position), batch_id)
        geo_points = sort_array(collect_list(struct(*points.schema.names))).alias(
            "geo_points"
        )
        write_json(
            points.read(batch_id + 1).agg(geo_points), f"{output_path}/points.json"
        )

    bookings = read_parquet_stream(spark, input_path, schemas.BANK_TRANSACTIONS, pace)
    geolocated_fraud = fraud_transactions(bookings).filter(
        all_not_null("ts", "lat", "lon")
    )
    run_batches(geolocated_fraud, update_points, output_path, pace)
    return points.read()


def stream_sessions(
    spark: SparkSession, input_path: str, output_path: str, pace: Pace = Pace()
) -> DataFrame:
    """Maintain a table of activity sessions per account; a late payment can merge two sessions."""
    dedup_table = _open_dedup_table(spark, output_path)
    key = ["account_id", "last_ts"]
    sessions = KeyedTable(
        spark,
        f"{output_path}/sessions",
        _SESSION_SCHEMA,
        key,
        _SESSION_END_WEEK_BUCKET_EXPR,
    )

    def update_sessions(batch_df: DataFrame, batch_id: int) -> None:
        new_payments = dedup_table.append_new(batch_df, batch_id)
        # Sessions that ended before the cutoff cannot be extended, so earlier weeks are pruned.
        cutoff = new_payments.agg((F.min("ts") - SESSION_GAP).alias("last_ts")).dropna()
        week_buckets = range(
            min(sessions.buckets_of(cutoff), default=sys.maxsize), sys.maxsize
        )
        prior_sessions = sessions.read(
            batch_id, new_payments.select("account_id").distinct(), week_buckets
        )
        prior_sessions = prior_sessions.filter(col("last_ts") >= cutoff.scalar())
        merged_df = merge_sessions(
            build_partial_sessions(new_payments).unionByName(prior_sessions)
        )
        # A stored session whose key is missing from the result was merged into a later one.
        changes = merged_df.join(
            prior_sessions.select(sessions.key), sessions.key, "full"
        )
        sessions.upsert(
            changes.withColumn("absorbed", isnull("tx_count")), batch_id, "absorbed"
        )

    run_batches(
        _read_payments(spark, input_path, dedup_table, pace),
        update_sessions,
        output_path,
        pace,
    )
    return sessions.read()


def stream_verdict_matches(
    spark: SparkSession,
    input_path: str,
    verdicts_path: str,
    output_path: str,
    pace: Pace = Pace(),
) -> DataFrame:
    """Join the fraud verdict and bank transaction streams, regardless of arrival order."""
    payments = _open_dedup_table(spark, output_path)
    verdicts = _open_transaction_table(
        spark, f"{output_path}/seen_verdicts", _VERDICT_SCHEMA, "verdict_id"
    )
    matches = _open_transaction_table(
        spark, f"{output_path}/matches", _VERDICT_MATCH_SCHEMA, "verdict_id"
    )

    def append_matches(batch_df: DataFrame, batch_id: int) -> None:
        new_payments = payments.append_new(
            batch_df.filter(isnull("verdict_id")), batch_id
        )
        new_verdicts = verdicts.append_new(
            batch_df.filter(isnotnull("verdict_id")), batch_id
        )
        # Each pair is emitted exactly once, in the batch where its second side arrives.
        candidate_payments = payments.near(new_verdicts, before=batch_id + 1)
        prior_verdicts = verdicts.near(new_payments, before=batch_id)
        new_matches = verdict_matches(candidate_payments, new_verdicts).union(
            verdict_matches(new_payments, prior_verdicts)
        )
        matches.append(new_matches, batch_id)

    verdict_stream = read_parquet_stream(
        spark, verdicts_path, schemas.FRAUD_VERDICTS, pace
    )
    combined_stream = _read_payments(spark, input_path, payments, pace).unionByName(
        verdict_stream.select(verdicts.schema.names), allowMissingColumns=True
    )
    run_batches(combined_stream, append_matches, output_path, pace)
    return matches.read()


def _open_dedup_table(spark: SparkSession, output_path: str) -> AppendTable:
    """Open the table of ingested transactions that a job uses to deduplicate redeliveries."""
    return _open_transaction_table(
        spark, f"{output_path}/seen_payments", _PAYMENT_SCHEMA
    )


def _open_transaction_table(
    spark: SparkSession, path: str, ddl: str, *extra_key_cols: str
) -> AppendTable:
    return AppendTable(
        spark, path, ddl, ["tx_id", *extra_key_cols], bucket_by_id_range(spark, "tx_id")
    )


def _read_payments(
    spark: SparkSession, path: str, dedup_table: AppendTable, pace: Pace
) -> DataFrame:
    return read_parquet_stream(spark, path, schemas.BANK_TRANSACTIONS, pace).select(
        dedup_table.schema.names
    )
