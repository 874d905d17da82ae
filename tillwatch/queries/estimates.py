"""Approximate aggregates from bounded-size sketches, with reference SQL for the exact counts."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import sketches
from tillwatch.plans.fraud import account_activity
from tillwatch.queries.inputs import (
    read_bank_transactions,
    read_card_transactions,
    table_paths,
)
from tillwatch.workspace import new_work_path


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active accounts per day and trailing window from stored daily sketches."""
    input_paths = table_paths(data_dir, "bank_transactions")
    return account_activity(
        spark, *input_paths, new_work_path(spark, "account-activity")
    )


EXACT_ACTIVE_ACCOUNTS_SQL = """
WITH dated AS (
    SELECT account_id, ts::DATE AS date, dense_rank() OVER (ORDER BY ts::DATE) AS day_no
    FROM bank_transactions WHERE ts IS NOT NULL)
SELECT date, count(*) FILTER (WHERE age = 0) AS tx_count,
       count(DISTINCT account_id) FILTER (WHERE age < 1) AS accounts_1d,
       count(DISTINCT account_id) FILTER (WHERE age < 7) AS accounts_7d,
       count(DISTINCT account_id) FILTER (WHERE age < 14) AS accounts_14d,
       count(DISTINCT account_id) AS accounts_30d
FROM (SELECT days.date, account_id, days.day_no - dated.day_no AS age
      FROM (SELECT DISTINCT date, day_no FROM dated) days
      JOIN dated ON dated.day_no BETWEEN days.day_no - 29 AND days.day_no)
GROUP BY date
"""


def approx_merchant_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct accounts, devices and defrauded accounts per merchant."""
    return sketches.merchant_reach(read_bank_transactions(spark, data_dir))


EXACT_MERCHANT_REACH_SQL = """
SELECT merchant_id, count(*) AS tx_count, count(DISTINCT account_id) AS accounts,
       count(DISTINCT nullif(device_id, '')) AS devices,
       count(DISTINCT account_id) FILTER (WHERE is_fraud = 1) AS fraud_accounts
FROM bank_transactions WHERE merchant_id IS NOT NULL GROUP BY merchant_id
"""


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount quantiles per channel and label, for setting high-amount thresholds."""
    return sketches.amount_quantiles(read_bank_transactions(spark, data_dir))


def approx_heavy_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter card merchants with at least 0.5% of all transactions or of all frauds."""
    return sketches.heavy_merchants(read_card_transactions(spark, data_dir))
