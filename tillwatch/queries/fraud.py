"""Fraud aggregations for the dashboards, one table per breakdown."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions import formats, rates
from tillwatch.functions.measures import COUNT_MEASURES
from tillwatch.operators import fraud, series
from tillwatch.queries import shared_sql as sql
from tillwatch.queries.inputs import read_bank_transactions, read_card_transactions
from tillwatch.sources.readers import read_table


def daily_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily bank transaction counts, fraud counts, fraud rates and amounts."""
    return fraud.daily_fraud(read_bank_transactions(spark, data_dir))


DAILY_FRAUD_SQL = f"""
SELECT ts::DATE AS date, {sql.DAILY_MEASURES} FROM bank_transactions GROUP BY ALL
"""


def hourly_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the card transaction count and fraud rate per hour of the day."""
    return fraud.hourly_fraud(read_card_transactions(spark, data_dir))


HOURLY_FRAUD_SQL = f"""
SELECT hour(ts)::INT AS hour, count(*) AS tx_count, {sql.FRAUD_RATE_HALF_EVEN} AS fraud_rate
FROM {sql.CARDS} GROUP BY ALL
"""


def merchant_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction and fraud counts, fraud amount and fraud rate per card merchant."""
    return fraud.merchant_fraud(read_card_transactions(spark, data_dir))


MERCHANT_FRAUD_SQL = f"""
SELECT merchant, {sql.COUNTS}, {sql.FRAUD_AMOUNT}, {sql.FRAUD_RATE_HALF_UP} AS fraud_rate
FROM card_transactions GROUP BY ALL
"""


def account_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction count, fraud count and fraud amount per bank account."""
    return fraud.account_fraud(read_bank_transactions(spark, data_dir))


ACCOUNT_FRAUD_SQL = f"""
SELECT account_id, {sql.COUNTS}, {sql.FRAUD_AMOUNT} FROM bank_transactions GROUP BY ALL
"""


def mcc_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fraud amount and count per merchant category code (MCC)."""
    return fraud.mcc_fraud(read_bank_transactions(spark, data_dir))


MCC_FRAUD_SQL = f"""
SELECT mcc, {sql.FRAUD_AMOUNT}, {sql.FRAUD_COUNT} AS fraud_count FROM bank_transactions GROUP BY ALL
"""


def channel_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fraudulent and legitimate amounts per bank channel, highest fraud amount first."""
    return fraud.channel_fraud(read_bank_transactions(spark, data_dir))


CHANNEL_FRAUD_SQL = f"""
SELECT channel, {sql.FRAUD_AMOUNT}, {sql.LEGIT_AMOUNT}, {sql.FRAUD_RATE_HALF_EVEN} AS fraud_rate,
       count(*) AS tx_count
FROM bank_transactions GROUP BY ALL
"""

_CHANNEL_LABEL = """
coalesce(channel, 'null') || ' (' || rtrim(rtrim(printf('%.2f', fraud_rate), '0'), '.') || '%)'"""


def channel_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chart label for each bank channel."""
    label = formats.channel_label("channel", "fraud_rate").alias("label")
    return fraud.channel_fraud(read_bank_transactions(spark, data_dir)).select(
        "channel", label
    )


CHANNEL_LABEL_SQL = (
    f"SELECT channel, {_CHANNEL_LABEL} AS label FROM ({CHANNEL_FRAUD_SQL})"
)


def channel_fraud_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format per-channel fraud rates and amounts as display text for the card and bank feeds."""
    return fraud.channel_fraud_labels(
        read_card_transactions(spark, data_dir), read_bank_transactions(spark, data_dir)
    )


CHANNEL_FRAUD_LABELS_SQL = f"""
SELECT source, channel, {_CHANNEL_LABEL} AS label,
       {sql.format_whole_dollars("fraud_amount")} AS fraud_text,
       {sql.format_whole_dollars("legit_amount")} AS legit_text
FROM (
    SELECT 'card' AS source, channel, {sql.FRAUD_AMOUNT}, {sql.LEGIT_AMOUNT},
           {sql.FRAUD_RATE_HALF_UP} AS fraud_rate
    FROM card_transactions GROUP BY channel
    UNION ALL BY NAME
    SELECT 'bank' AS source, * FROM ({CHANNEL_FRAUD_SQL}))
"""


def rate_half_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraud rate per card merchant and channel, rounded half up."""
    group_cols = ["merchant", "channel"]
    measures = [*COUNT_MEASURES, "fraud_rate"]
    return fraud.fraud_summary(
        read_card_transactions(spark, data_dir),
        group_cols,
        measures,
        rates.rate_half_up,
    )


RATE_HALF_UP_SQL = f"""
SELECT merchant, channel, {sql.COUNTS}, {sql.FRAUD_RATE_HALF_UP} AS fraud_rate
FROM card_transactions GROUP BY ALL
"""


def rate_half_even(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraud rate per bank account and channel, rounded half to even."""
    group_cols = ["account_id", "channel"]
    measures = [*COUNT_MEASURES, "fraud_rate"]
    return fraud.fraud_summary(
        read_bank_transactions(spark, data_dir),
        group_cols,
        measures,
        rates.rate_half_even,
    )


RATE_HALF_EVEN_SQL = f"""
SELECT account_id, channel, {sql.COUNTS}, {sql.FRAUD_RATE_HALF_EVEN} AS fraud_rate
FROM bank_transactions GROUP BY ALL
"""


def fill_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fraud measures for each registered account, zero-filled if it has no transactions."""
    accounts_df = read_table(spark, data_dir, "bank_accounts").select("account_id")
    joined_df = accounts_df.join(account_fraud(spark, data_dir), "account_id", "left")
    return fraud.fill_measures(joined_df, fraud.LOSS_MEASURES)


FILL_MEASURES_SQL = f"""
SELECT account_id, count(tx_id) AS tx_count, {sql.FRAUD_COUNT} AS fraud_count, {sql.FRAUD_AMOUNT}
FROM bank_accounts LEFT JOIN bank_transactions USING (account_id) GROUP BY ALL
"""


def top_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 12 card merchants by fraud amount."""
    return fraud.top_merchants(read_card_transactions(spark, data_dir))


TOP_MERCHANTS_SQL = (
    f"{MERCHANT_FRAUD_SQL} ORDER BY fraud_amount DESC, 1 NULLS FIRST LIMIT 12"
)


def top_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 bank accounts by fraud amount."""
    return fraud.top_accounts(read_bank_transactions(spark, data_dir))


TOP_ACCOUNTS_SQL = (
    f"{ACCOUNT_FRAUD_SQL} ORDER BY fraud_amount DESC, account_id LIMIT 15"
)


def top_mcc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 merchant categories by fraud amount."""
    return fraud.top_mcc(read_bank_transactions(spark, data_dir))


TOP_MCC_SQL = f"{MCC_FRAUD_SQL} ORDER BY fraud_amount DESC, mcc NULLS FIRST LIMIT 10"


def recent_fraud_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 500 fraudulent bank transactions."""
    return fraud.recent_fraud_points(read_bank_transactions(spark, data_dir))


RECENT_FRAUD_POINTS_SQL = """
SELECT tx_id, ts, amount, lat, lon, account_id, channel FROM bank_transactions WHERE is_fraud = 1
ORDER BY ts DESC NULLS LAST, tx_id DESC LIMIT 500
"""


def last_n_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily bank fraud measures for the latest 30 dates in the data."""
    return series.last_n_days(daily_fraud(spark, data_dir), fraud.DAY_RANGES["30d"])


_DAYS_BY_RECENCY = f"""
SELECT *, row_number() OVER (ORDER BY date DESC)::INT AS recency
FROM ({DAILY_FRAUD_SQL}) WHERE date IS NOT NULL"""
LAST_N_DAYS_SQL = f"{_DAYS_BY_RECENCY} QUALIFY recency <= 30"

# Average the rates as integer hundredths, rounding half up with integer arithmetic.
_HEADLINE = """
count(date) AS day_count, coalesce(sum(tx_count), 0)::BIGINT AS tx_count,
coalesce((2 * sum(round(100 * fraud_rate)::BIGINT) + count(date)) // nullif(2 * count(date), 0), 0)
    / 100 AS avg_fraud_rate"""


def range_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the card feed's transaction count and average daily fraud rate across all dates."""
    return fraud.range_summary(
        fraud.daily_fraud(read_card_transactions(spark, data_dir))
    )


RANGE_SUMMARY_SQL = f"""
SELECT {_HEADLINE}
FROM (SELECT ts::DATE AS date, {sql.DAILY_MEASURES} FROM {sql.CARDS} GROUP BY ALL)
WHERE date IS NOT NULL
"""


def fraud_range_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary metrics for each date range on the bank dashboard."""
    return fraud.range_summaries(
        daily_fraud(spark, data_dir), {"all": None, **fraud.DAY_RANGES}
    )


FRAUD_RANGE_SUMMARY_SQL = f"""
SELECT range_name, {_HEADLINE}
FROM (VALUES ('all', NULL), ('30d', 30), ('14d', 14), ('7d', 7)) ranges(range_name, days)
LEFT JOIN ({_DAYS_BY_RECENCY}) ON days IS NULL OR recency <= days
GROUP BY range_name
"""
