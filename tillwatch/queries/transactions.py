"""Row-level queries over the card and bank transaction feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwatch.functions import formats
from tillwatch.functions.columns import alias_columns
from tillwatch.operators import transactions
from tillwatch.queries import shared_sql as sql
from tillwatch.queries.inputs import read_bank_transactions, read_card_transactions
from tillwatch.sources import readers


def normalize_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return card transactions with typed timestamp, amount and fraud label columns."""
    return read_card_transactions(spark, data_dir)


NORMALIZE_TRANSACTIONS_SQL = f"""
SELECT tx_id, ts, amount, merchant, channel, country, card_present, is_fraud FROM {sql.CARDS}
"""


def time_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the date and hour from each card transaction's timestamp."""
    return transactions.time_parts(
        read_card_transactions(spark, data_dir).select("tx_id", "ts")
    )


TIME_PARTS_SQL = (
    f"SELECT tx_id, ts, ts::DATE AS date, hour(ts)::INT AS hour FROM {sql.CARDS}"
)


def period_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each bank transaction's timestamp as month, date and time labels for charts."""
    return transactions.period_labels(
        read_bank_transactions(spark, data_dir).select("tx_id", "ts"), "ts"
    )


PERIOD_LABELS_SQL = """
SELECT tx_id, ts, strftime(ts, '%Y-%m') AS month_label, strftime(ts, '%Y-%m-%d') AS date_label,
       strftime(ts, '%Y-%m-%d %H:%M:%S') AS time_label
FROM bank_transactions
"""


def format_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each card transaction's amount as USD in both report and dashboard styles."""
    amount = col("amount")
    formatted_cols = alias_columns(
        report_text=formats.format_usd(amount),
        dashboard_text=formats.format_usd(amount, decimals=0),
    )
    return read_card_transactions(spark, data_dir).select(
        "tx_id", amount, *formatted_cols
    )


FORMAT_USD_SQL = f"""
SELECT tx_id, amount, '$' || format('{{:,.2f}}', amount) AS report_text,
       {sql.format_whole_dollars("amount")} AS dashboard_text
FROM card_transactions
"""


def fraud_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fraudulent bank transactions with the columns used by the fraud map."""
    return transactions.fraud_transactions(read_bank_transactions(spark, data_dir))


FRAUD_TRANSACTIONS_SQL = """
SELECT tx_id, ts, amount, lat, lon, account_id, channel FROM bank_transactions WHERE is_fraud = 1
"""


def unified_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the card and bank feeds into a common typed schema for cross-feed analysis."""
    raw_card_df = readers.read_table(spark, data_dir, "card_transactions")
    return transactions.unified_transactions(
        raw_card_df, read_bank_transactions(spark, data_dir)
    )


UNIFIED_TRANSACTIONS_SQL = f"""
SELECT source, tx_id, ts, ts::DATE AS date, hour(ts)::INT AS hour, amount, merchant, channel,
       country, card_present, if(country <> 'US', 1, 0) AS is_international, is_fraud
FROM (
    SELECT 'card' AS source, * FROM {sql.CARDS}
    UNION ALL BY NAME
    SELECT 'bank' AS source, *, merchant_id AS merchant, merchant_country AS country,
           (channel IN ('pos', 'atm'))::INT AS card_present
    FROM bank_transactions)
"""
