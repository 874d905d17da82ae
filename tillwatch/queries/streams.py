"""Queries that run each streaming job over a full input table and return its stored output."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.queries import shared_sql as sql
from tillwatch.queries.inputs import table_paths
from tillwatch.streaming import bookings, cards, ledger, sales
from tillwatch.workspace import new_work_path


def stream_transaction_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate bank transactions and classify them as early, late, on time or undated."""
    input_paths = table_paths(data_dir, "bank_transactions")
    return bookings.stream_transactions(
        spark, *input_paths, new_work_path(spark, "bookings")
    )


STREAM_TRANSACTION_INGEST_SQL = f"""
SELECT tx_id, account_id, ts, posted_at, amount, is_fraud, ts::DATE AS tx_date,
       CASE WHEN ts IS NULL THEN 'undated' WHEN posted_at < ts THEN 'early'
            WHEN posted_at > ts + INTERVAL 24 HOUR THEN 'late' ELSE 'on_time' END AS timing
FROM {sql.LEDGER}
"""


def stream_daily_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily fraud metrics per channel for the card dashboard."""
    input_paths = table_paths(data_dir, "card_transactions")
    return cards.stream_daily_fraud(
        spark, *input_paths, new_work_path(spark, "card-days")
    )


STREAM_DAILY_FRAUD_SQL = f"""
SELECT ts::DATE AS date, channel, {sql.DAILY_MEASURES} FROM {sql.CARDS} GROUP BY ALL
"""


def stream_merchant_fraud_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect fraud spikes per card merchant over one-hour sliding windows."""
    input_paths = table_paths(data_dir, "card_transactions")
    return cards.stream_merchant_alerts(
        spark, *input_paths, new_work_path(spark, "merchant-alerts")
    )


STREAM_MERCHANT_FRAUD_ALERTS_SQL = f"""
SELECT merchant, window_start, window_start + INTERVAL 1 HOUR AS window_end, {sql.COUNTS},
       {sql.FRAUD_AMOUNT}
FROM (SELECT *, time_bucket(INTERVAL 15 MINUTE, ts) - to_minutes(unnest([0, 15, 30, 45]))
                AS window_start
      FROM {sql.CARDS} WHERE ts IS NOT NULL AND merchant IS NOT NULL)
GROUP BY merchant, window_start HAVING fraud_count >= 3 AND 5 * fraud_count >= tx_count
"""


def stream_top_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 accounts by fraud amount in each customer segment."""
    input_paths = table_paths(
        data_dir, "bank_transactions", "bank_accounts", "bank_customers"
    )
    return bookings.stream_top_accounts(
        spark, *input_paths, new_work_path(spark, "top-accounts")
    )


STREAM_TOP_ACCOUNTS_SQL = f"""
SELECT segment,
       row_number() OVER (PARTITION BY segment ORDER BY fraud_amount DESC, account_id)::INT
           AS position,
       totals.*
FROM (SELECT account_id, {sql.COUNTS}, {sql.FRAUD_AMOUNT} FROM {sql.LEDGER} GROUP BY ALL) totals
LEFT JOIN bank_accounts USING (account_id) LEFT JOIN bank_customers USING (customer_id)
QUALIFY position <= 15
"""


def stream_recent_fraud_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 500 geolocated fraudulent transactions for the fraud map."""
    input_paths = table_paths(data_dir, "bank_transactions")
    return bookings.stream_fraud_points(
        spark, *input_paths, new_work_path(spark, "fraud-points")
    )


STREAM_RECENT_FRAUD_POINTS_SQL = f"""
SELECT row_number() OVER (ORDER BY ts DESC, tx_id DESC)::INT AS position, tx_id, ts, amount, lat,
       lon, account_id, channel
FROM {sql.LEDGER} WHERE is_fraud = 1 AND ts IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
QUALIFY position <= 500
"""


def stream_risk_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score bank transactions in booking order and return those scoring at least 0.5."""
    input_paths = table_paths(data_dir, "bank_transactions", "bank_customers")
    return ledger.stream_risk_alerts(
        spark, *input_paths, new_work_path(spark, "risk-alerts")
    )


STREAM_RISK_ALERTS_SQL = f"""
SELECT tx_id, account_id, ts, amount, device_change, risk_score
FROM {sql.scored_ledger(order="tx_id")} WHERE points >= 50
"""


def stream_account_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's balance after its last booked transaction."""
    input_paths = table_paths(data_dir, "bank_transactions", "bank_accounts")
    return ledger.stream_balances(spark, *input_paths, new_work_path(spark, "balances"))


STREAM_ACCOUNT_BALANCES_SQL = f"""
SELECT account_id, arg_max(balance, tx_id) AS balance, count(*) AS tx_count,
       max(tx_id) AS last_tx_id, {sql.count("shortfall > 0")} AS floored_count,
       {sql.sum_money("shortfall")} AS shortfall
FROM {sql.running_balances(order="tx_id")} WHERE balance IS NOT NULL GROUP BY account_id
"""


def stream_account_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize transactions by account and count the small payments typical of card testing."""
    input_paths = table_paths(data_dir, "bank_transactions")
    return bookings.stream_sessions(
        spark, *input_paths, new_work_path(spark, "sessions")
    )


STREAM_ACCOUNT_SESSIONS_SQL = f"""
WITH marked AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY account_id ORDER BY ts) + INTERVAL 30 MINUTE AS starts
    FROM {sql.LEDGER} WHERE ts IS NOT NULL)
SELECT account_id, min(ts) AS first_ts, max(ts) AS last_ts, {sql.COUNTS},
       {sql.count("amount > 0 AND amount <= 10")} AS small_count, {sql.TOTAL_AMOUNT},
       max(amount) AS max_amount
FROM (SELECT *, {sql.count("starts")} OVER (PARTITION BY account_id ORDER BY ts) AS session_no
      FROM marked)
GROUP BY account_id, session_no
"""


def stream_verdict_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join bank transactions to the fraud verdicts decided within 30 days of them."""
    input_paths = table_paths(data_dir, "bank_transactions", "fraud_verdicts")
    return bookings.stream_verdict_matches(
        spark, *input_paths, new_work_path(spark, "verdict-matches")
    )


STREAM_VERDICT_MATCHES_SQL = """
SELECT DISTINCT verdict_id, tx_id, account_id, ts, amount, decided_at, tx.is_fraud AS booked_label,
       verdict.is_fraud AS verdict_label,
       coalesce(tx.is_fraud = 0 AND verdict.is_fraud = 1
                OR tx.is_fraud = 1 AND verdict.is_fraud = 0, false) AS overturned
FROM bank_transactions tx JOIN fraud_verdicts verdict USING (tx_id)
WHERE decided_at BETWEEN ts AND ts + INTERVAL 30 DAY
"""


def stream_sales_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's sales statistics and linear regression of sales on marketing spend."""
    input_paths = table_paths(data_dir, "monthly_sales")
    return sales.stream_sales_fit(
        spark, *input_paths, new_work_path(spark, "sales-fits")
    )


STREAM_SALES_FIT_SQL = f"""
SELECT store_id, count(*) AS month_count, max(month) AS latest_month,
       avg(total_sales) AS mean_total, stddev_samp(total_sales) AS stddev_total,
       {sql.SLOPE}, {sql.INTERCEPT}, {sql.CORRELATION}
FROM {sql.SALES} GROUP BY store_id
"""
