"""Balance, behaviour and history queries for bank accounts, customers and merchants."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import balances, behaviour, exposure, velocity, verdicts
from tillwatch.queries import shared_sql as sql
from tillwatch.queries.inputs import read_bank_transactions
from tillwatch.sources.readers import read_table

_CONFIRMATIONS = """(
    SELECT tx_id, min(decided_at) AS confirmed_at FROM fraud_verdicts WHERE is_fraud = 1
    GROUP BY tx_id)"""


def running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's balance after every transaction, floored at zero."""
    accounts = read_table(spark, data_dir, "bank_accounts")
    return balances.running_balance(
        read_bank_transactions(spark, data_dir), accounts
    ).select(
        "tx_id", "account_id", "ts", "sequence_no", "amount", "balance", "shortfall"
    )


RUNNING_BALANCE_SQL = f"""
SELECT tx_id, account_id, ts, sequence_no, amount, balance, shortfall FROM {sql.running_balances()}
"""


def daily_closing_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's daily closing balance, forward-filled over days with no activity."""
    accounts = read_table(spark, data_dir, "bank_accounts")
    return balances.daily_closing_balance(
        read_bank_transactions(spark, data_dir), accounts
    )


DAILY_CLOSING_BALANCE_SQL = f"""
WITH active AS (
    SELECT account_id, ts::DATE AS date, count(*) AS tx_count, {sql.sum_money("amount")} AS net_debit,
           arg_max(balance, sequence_no) AS closing_balance
    FROM {sql.running_balances()} WHERE ts IS NOT NULL AND balance IS NOT NULL GROUP BY ALL),
calendar AS (
    SELECT account_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM active GROUP BY account_id)
SELECT calendar.account_id, calendar.date,
       if(active.date = calendar.date, tx_count, 0) AS tx_count,
       if(active.date = calendar.date, net_debit, 0) AS net_debit, closing_balance
FROM calendar ASOF JOIN active
ON calendar.account_id = active.account_id AND calendar.date >= active.date
"""


def customer_fraud_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each customer's accounts, activity and fraud losses."""
    return exposure.customer_fraud_exposure(
        read_bank_transactions(spark, data_dir),
        read_table(spark, data_dir, "bank_customers"),
        read_table(spark, data_dir, "bank_accounts"),
    )


CUSTOMER_FRAUD_EXPOSURE_SQL = f"""
WITH owned AS (SELECT * FROM bank_customers LEFT JOIN bank_accounts USING (customer_id))
SELECT * FROM (
    SELECT customer_id, segment, count(account_id) AS account_count,
           {sql.sum_money("opening_balance")} AS opening_total
    FROM owned GROUP BY ALL)
JOIN (
    SELECT owned.customer_id, count(tx_id) AS tx_count, {sql.FRAUD_COUNT} AS fraud_count,
           {sql.FRAUD_AMOUNT}, max(ts) FILTER (WHERE is_fraud = 1) AS last_fraud_ts,
           max({sql.haversine_km("home_lat", "home_lon", "lat", "lon")}) AS max_home_km
    FROM owned LEFT JOIN {sql.LEDGER} USING (account_id) GROUP BY ALL)
USING (customer_id)
"""


def account_device_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time intervals during which each account used each device."""
    return behaviour.device_history(read_bank_transactions(spark, data_dir))


ACCOUNT_DEVICE_HISTORY_SQL = f"""
WITH marked AS (
    SELECT *, device_id IS DISTINCT FROM
              lag(device_id) OVER (PARTITION BY account_id ORDER BY ts, tx_id) AS starts
    FROM {sql.LEDGER} WHERE ts IS NOT NULL AND device_id <> ''),
numbered AS (
    SELECT *, {sql.count("starts")} OVER (PARTITION BY account_id ORDER BY ts, tx_id) AS spell_no
    FROM marked)
SELECT account_id, spell_no, device_id, min(ts) AS valid_from,
       lead(min(ts)) OVER (PARTITION BY account_id ORDER BY spell_no) AS valid_to,
       spell_no = min(spell_no) OVER (PARTITION BY account_id, device_id) AS first_use, {sql.COUNTS}
FROM numbered GROUP BY account_id, spell_no, device_id
"""


def account_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account's rolling 1-hour and 24-hour counts and amounts for each transaction."""
    return velocity.account_velocity(read_bank_transactions(spark, data_dir))


ACCOUNT_VELOCITY_SQL = f"""
SELECT tx_id, account_id, ts, count(*) OVER past_hour AS count_1h,
       count(*) OVER past_day AS count_24h,
       coalesce(sum({sql.to_decimal("amount")}) OVER past_hour, 0)::DOUBLE AS amount_1h,
       coalesce(sum({sql.to_decimal("amount")}) OVER past_day, 0)::DOUBLE AS amount_24h,
       epoch(ts - lag(ts) OVER (PARTITION BY account_id ORDER BY ts, tx_id))
           AS seconds_since_previous
FROM {sql.LEDGER} WHERE ts IS NOT NULL
WINDOW past_hour AS (PARTITION BY account_id ORDER BY epoch_us(ts) RANGE 3599999999 PRECEDING),
       past_day AS (PARTITION BY account_id ORDER BY epoch_us(ts) RANGE 86399999999 PRECEDING)
"""


def impossible_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive card-present payments that imply an impossible travel speed."""
    return behaviour.impossible_travel(read_bank_transactions(spark, data_dir))


IMPOSSIBLE_TRAVEL_SQL = f"""
SELECT tx_id, earlier.tx_id AS previous_tx_id, account_id, ts,
       {sql.haversine_km("earlier.lat", "earlier.lon", "lat", "lon")} AS km,
       epoch(ts - earlier.ts) AS seconds, km / (nullif(seconds, 0) / 3600) AS km_per_hour
FROM (SELECT *, lag(tx) OVER (PARTITION BY account_id ORDER BY ts, tx_id) AS earlier
      FROM {sql.LEDGER} tx WHERE channel IN ('pos', 'atm') AND ts IS NOT NULL AND {sql.HAS_VALID_COORDINATES})
WHERE km > 500 AND (seconds = 0 OR km_per_hour > 900)
"""


def foreign_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each customer's foreign card-present payments into trips."""
    return behaviour.foreign_trips(read_bank_transactions(spark, data_dir))


FOREIGN_TRIPS_SQL = f"""
WITH present AS (
    SELECT *, {sql.count("merchant_country = 'US'")}
              OVER (PARTITION BY customer_id ORDER BY ts, tx_id) AS times_home
    FROM {sql.LEDGER}
    WHERE channel IN ('pos', 'atm') AND ts IS NOT NULL AND customer_id IS NOT NULL),
homecomings AS (
    SELECT customer_id, times_home - 1 AS times_home, ts AS back_ts
    FROM present WHERE merchant_country = 'US')
SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY times_home) AS trip_no,
       min(ts) AS first_ts, max(ts) AS last_ts, back_ts,
       string_agg(DISTINCT merchant_country, ',' ORDER BY merchant_country) AS countries,
       {sql.COUNTS}, {sql.TOTAL_AMOUNT}
FROM present LEFT JOIN homecomings USING (customer_id, times_home)
WHERE merchant_country <> 'US' GROUP BY customer_id, times_home, back_ts
"""


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find amounts that are unusually high for their account and channel."""
    return behaviour.amount_outliers(read_bank_transactions(spark, data_dir))


AMOUNT_OUTLIERS_SQL = f"""
WITH centred AS (
    SELECT *, round(amount * 100) AS paid, count(*) OVER peers AS size,
           median(round(amount * 100)) OVER peers AS usual
    FROM {sql.LEDGER} WHERE amount > 0 WINDOW peers AS (PARTITION BY account_id, channel))
SELECT tx_id, account_id, channel, amount, usual / 100 AS median_amount,
       spread / 100 AS median_deviation, (paid - usual) / spread AS deviations
FROM (SELECT *, median(abs(paid - usual)) OVER (PARTITION BY account_id, channel) AS spread
      FROM centred)
WHERE size >= 10 AND spread > 0 AND paid - usual > 10 * spread
"""


def double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate charges made under a new transaction ID within two minutes."""
    return behaviour.double_charges(read_bank_transactions(spark, data_dir))


DOUBLE_CHARGES_SQL = f"""
WITH paired AS (
    SELECT *, lag(tx_id) OVER alike AS previous_tx_id,
           epoch(ts - lag(ts) OVER alike) AS seconds_apart
    FROM {sql.LEDGER} WHERE ts IS NOT NULL AND merchant_id IS NOT NULL AND amount > 0
    WINDOW alike AS (PARTITION BY account_id, merchant_id, amount ORDER BY ts, tx_id)),
chained AS (
    SELECT *, last_value(if(seconds_apart <= 120, NULL, tx_id) IGNORE NULLS)
              OVER (PARTITION BY account_id, merchant_id, amount ORDER BY ts, tx_id) AS first_tx_id
    FROM paired)
SELECT tx_id, account_id, merchant_id, amount, previous_tx_id, seconds_apart, first_tx_id,
       row_number() OVER (PARTITION BY first_tx_id ORDER BY ts, tx_id) AS charge_no
FROM chained QUALIFY charge_no > 1
"""


def common_point_of_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merchants where many accounts transacted shortly before their first fraud."""
    return exposure.common_points_of_purchase(read_bank_transactions(spark, data_dir))


COMMON_POINT_OF_PURCHASE_SQL = f"""
SELECT merchant_id, count(DISTINCT account_id) AS visitors,
       count(DISTINCT account_id) FILTER (WHERE exposed) AS victims,
       victims / visitors AS victim_share, min(ts) FILTER (WHERE exposed) AS first_exposure,
       max(ts) FILTER (WHERE exposed) AS last_exposure
FROM (SELECT *, min(ts) FILTER (WHERE is_fraud = 1) OVER (PARTITION BY account_id) AS onset,
             ts < onset AND ts >= onset - INTERVAL 14 DAY AS exposed
      FROM {sql.LEDGER} WHERE ts IS NOT NULL)
WHERE is_fraud = 0 AND merchant_id IS NOT NULL GROUP BY merchant_id HAVING victims >= 3
"""


def merchant_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merchant's volume and confirmed fraud in the 30 days before each transaction."""
    fraud_verdicts = read_table(spark, data_dir, "fraud_verdicts")
    return velocity.merchant_history_features(
        read_bank_transactions(spark, data_dir), fraud_verdicts
    )


MERCHANT_HISTORY_FEATURES_SQL = f"""
SELECT tx_id, merchant_id, ts, {sql.count("paid")} OVER recent AS prior_tx_count,
       {sql.count("NOT paid")} OVER recent AS prior_confirmed,
       max(ts) FILTER (WHERE NOT paid) OVER ever AS last_confirmed_at
FROM (SELECT tx_id, merchant_id, ts, true AS paid FROM {sql.LEDGER}
      UNION ALL
      SELECT tx_id, merchant_id, confirmed_at, false
      FROM {sql.LEDGER} JOIN {_CONFIRMATIONS} USING (tx_id))
WHERE ts IS NOT NULL AND merchant_id IS NOT NULL
WINDOW recent AS (PARTITION BY merchant_id ORDER BY epoch_us(ts)
                  RANGE BETWEEN 30 * 86400000000 PRECEDING AND 1 PRECEDING),
       ever AS (PARTITION BY merchant_id ORDER BY epoch_us(ts)
                RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY paid
"""


def restated_daily_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily fraud before and after case verdicts, with newly found and cleared counts."""
    fraud_verdicts = read_table(spark, data_dir, "fraud_verdicts")
    return verdicts.restated_daily_fraud(
        read_bank_transactions(spark, data_dir), fraud_verdicts
    )


RESTATED_DAILY_FRAUD_SQL = f"""
SELECT ts::DATE AS date, {sql.COUNTS}, {sql.FRAUD_AMOUNT},
       {sql.count("booked = 1")} AS booked_frauds,
       {sql.sum_money("amount", "booked = 1")} AS booked_amount,
       {sql.count("is_fraud = 1 AND booked IS DISTINCT FROM 1")} AS found,
       {sql.count("is_fraud = 0 AND booked = 1")} AS cleared
FROM (SELECT ts, amount, tx.is_fraud AS booked, coalesce(winner.is_fraud, tx.is_fraud) AS is_fraud
      FROM {sql.LEDGER} tx LEFT JOIN {sql.LATEST_VERDICTS} winner USING (tx_id))
GROUP BY ALL
"""


def fraud_label_maturity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize fraud confirmation delays by transaction week."""
    fraud_verdicts = read_table(spark, data_dir, "fraud_verdicts")
    return verdicts.label_maturity(
        read_bank_transactions(spark, data_dir), fraud_verdicts
    )


FRAUD_LABEL_MATURITY_SQL = f"""
SELECT date_trunc('week', ts)::DATE AS week_start, count(*) AS tx_count, count(delay) AS confirmed,
       {sql.count("delay <= 24")} AS within_1d, {sql.count("delay <= 168")} AS within_7d,
       {sql.count("delay <= 720")} AS within_30d, median(delay) AS median_delay_hours
FROM (SELECT ts, if(confirmed_at < ts, 0, epoch(confirmed_at - ts) / 3600) AS delay
      FROM {sql.LEDGER} LEFT JOIN {_CONFIRMATIONS} USING (tx_id) WHERE ts IS NOT NULL)
GROUP BY ALL
"""
