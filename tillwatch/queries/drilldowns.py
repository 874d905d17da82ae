"""Fraud drill-down queries by time, rank, location and country."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import drilldowns
from tillwatch.queries import shared_sql as sql
from tillwatch.queries.inputs import read_bank_transactions, read_card_transactions


def fraud_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate bank fraud over a cube of channel, category and country, with subtotals."""
    return drilldowns.fraud_cube(read_bank_transactions(spark, data_dir))


FRAUD_CUBE_SQL = f"""
SELECT ['channel,mcc,merchant_country', 'channel,mcc', 'channel,merchant_country', 'channel',
        'mcc,merchant_country', 'mcc', 'merchant_country', 'all'
       ][grouping(channel, mcc, merchant_country) + 1] AS grouped_by,
       channel, mcc, merchant_country, {sql.DAILY_MEASURES}, {sql.LEGIT_AMOUNT}
FROM bank_transactions GROUP BY CUBE (channel, mcc, merchant_country) HAVING count(*) > 0
"""


def fraud_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weekday-by-hour heat map of card fraud for each channel."""
    return drilldowns.fraud_by_weekday_hour(read_card_transactions(spark, data_dir))


FRAUD_BY_WEEKDAY_HOUR_SQL = f"""
WITH used AS (
    SELECT channel, 24 * (isodow(ts) - 1) + hour(ts) AS slot, {sql.DAILY_MEASURES}
    FROM {sql.CARDS} WHERE ts IS NOT NULL GROUP BY ALL),
slots AS (SELECT channel, unnest(range(168)) AS slot FROM (SELECT DISTINCT channel FROM used))
SELECT slots.channel, (slots.slot // 24 + 1)::INT AS weekday, (slots.slot % 24)::INT AS hour,
       coalesce(tx_count, 0) AS tx_count, coalesce(fraud_count, 0) AS fraud_count,
       coalesce(fraud_rate, 0) AS fraud_rate
FROM slots LEFT JOIN used
ON slots.channel IS NOT DISTINCT FROM used.channel AND slots.slot = used.slot
"""

_MERCHANT_DAYS = f"""(
    SELECT merchant, ts::DATE AS date, {sql.DAILY_MEASURES}
    FROM {sql.CARDS} WHERE ts IS NOT NULL GROUP BY ALL)"""


def merchant_last_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's daily series for each card merchant's latest 30 active days."""
    return drilldowns.merchant_last_days(read_card_transactions(spark, data_dir))


MERCHANT_LAST_DAYS_SQL = f"""
SELECT merchant, date, recency,
       CASE WHEN recency <= 7 THEN '7d' WHEN recency <= 14 THEN '14d' ELSE '30d' END
           AS shortest_range,
       tx_count, fraud_count, fraud_rate, total_amount, fraud_amount
FROM (SELECT *, row_number() OVER (PARTITION BY merchant ORDER BY date DESC)::INT AS recency
      FROM {_MERCHANT_DAYS})
WHERE recency <= 30
"""


def daily_top_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top 12 card merchants by fraud amount, with their previous ranks."""
    return drilldowns.daily_top_merchants(read_card_transactions(spark, data_dir))


DAILY_TOP_MERCHANTS_SQL = f"""
WITH board AS (
    SELECT *, dense_rank() OVER (ORDER BY date) AS day_no,
           row_number() OVER (
               PARTITION BY date ORDER BY fraud_amount DESC, merchant NULLS FIRST)::INT AS position
    FROM {_MERCHANT_DAYS} QUALIFY position <= 12)
SELECT today.date, today.position, today.merchant, today.tx_count, today.fraud_count,
       today.fraud_amount, earlier.position AS previous_position
FROM board today LEFT JOIN board earlier
ON earlier.day_no = today.day_no - 1 AND earlier.merchant IS NOT DISTINCT FROM today.merchant
"""


def fraud_rate_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily fraud per card channel, flagging spikes above the rolling baseline."""
    return drilldowns.fraud_rate_spikes(read_card_transactions(spark, data_dir))


FRAUD_RATE_SPIKES_SQL = f"""
SELECT *, tx_count * baseline AS expected,
       expected + 3 * sqrt(expected * (1 - baseline)) AS upper_limit,
       coalesce(fraud_count - upper_limit > 0.001, false) AS spike
FROM (
    SELECT *, CASE WHEN count(*) OVER recent >= 7
                   THEN sum(fraud_count) OVER recent / sum(tx_count) OVER recent END AS baseline
    FROM (SELECT channel, ts::DATE AS date, {sql.COUNTS}
          FROM {sql.CARDS} WHERE ts IS NOT NULL GROUP BY ALL)
    WINDOW recent AS (PARTITION BY channel ORDER BY date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING))
"""


def fraud_map_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate bank transactions and fraud into map grid cells at three zoom levels."""
    return drilldowns.fraud_map_grid(read_bank_transactions(spark, data_dir))


FRAUD_MAP_GRID_SQL = f"""
SELECT cells_per_degree, floor(lat * cells_per_degree)::INT AS cell_y,
       floor(lon * cells_per_degree)::INT AS cell_x, {sql.COUNTS},
       count(DISTINCT account_id) FILTER (WHERE is_fraud = 1) AS fraud_accounts, {sql.FRAUD_AMOUNT}
FROM (SELECT *, unnest([1, 8, 64]) AS cells_per_degree FROM {sql.LEDGER} WHERE {sql.HAS_VALID_COORDINATES})
GROUP BY ALL
"""


def fraud_loss_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank accounts by fraud loss, with their cumulative share of total losses."""
    return drilldowns.fraud_loss_concentration(read_bank_transactions(spark, data_dir))


FRAUD_LOSS_CONCENTRATION_SQL = f"""
SELECT account_id, row_number() OVER ranking AS position, loss::DOUBLE AS fraud_amount,
       (sum(loss) OVER ranking)::DOUBLE AS cumulative_amount,
       (sum(loss) OVER ranking)::DOUBLE / (sum(loss) OVER ())::DOUBLE AS cumulative_share,
       sum(loss) OVER ranking - loss < 0.8 * sum(loss) OVER () AS in_top_80
FROM (SELECT account_id, sum({sql.to_decimal("amount")}) AS loss
      FROM {sql.LEDGER} WHERE is_fraud = 1 GROUP BY ALL HAVING loss > 0)
WINDOW ranking AS (ORDER BY loss DESC, account_id)
"""


def ip_country_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate bank fraud by merchant country and IP country."""
    return drilldowns.ip_country_fraud(read_bank_transactions(spark, data_dir))


_UPPER = "'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'"
IP_COUNTRY_FRAUD_SQL = f"""
WITH coded AS (
    SELECT account_id, is_fraud,
           nullif(translate(trim(merchant_country, ' '), {_UPPER}), '') AS merchant_country,
           nullif(translate(trim(ip_country, ' '), {_UPPER}), '') AS ip_country
    FROM {sql.LEDGER})
SELECT merchant_country, ip_country, merchant_country <> ip_country AS mismatch, {sql.COUNTS},
       count(DISTINCT account_id) AS account_count,
       fraud_count / tx_count / (SELECT nullif({sql.FRAUD_COUNT}, 0) / count(*) FROM coded) AS lift
FROM coded GROUP BY merchant_country, ip_country
"""
