"""Queries for risk signals, risk scores, review queues and their evaluation metrics."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import risk, risk_evaluation, rule_mining
from tillwatch.plans.fraud import bank_flat_table, risk_scoring
from tillwatch.queries import shared_sql as sql
from tillwatch.queries.inputs import (
    read_bank_transactions,
    read_card_transactions,
    table_paths,
    read_scored_bank_transactions,
)
from tillwatch.sources.readers import read_table
from tillwatch.workspace import new_work_path

SAMPLE_SEED = 17

_SCORED = sql.scored_ledger()
_HOME_KM = sql.haversine_km("home_lat", "home_lon", "lat", "lon")
_DRAW = f"('0x' || md5('{SAMPLE_SEED}:' || tx_id)[:8])::BIGINT / 4294967296"
_PROPENSITIES = """(
    SELECT *, if(amount > 400, 1, 0) AS high_amount, if(channel = 'ecom', 1, 0) AS ecom,
           if(country <> 'US', 1, 0) AS international, if(card_present = 0, 1, 0) AS card_absent,
           (0.005 + 0.02 * high_amount + 0.015 * ecom + 0.015 * international
               + 0.01 * card_absent)::DOUBLE AS propensity
    FROM card_transactions)"""


def attach_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich bank transactions with customer home coordinates and account opening balance."""
    enriched_df = risk.attach_profile(
        read_bank_transactions(spark, data_dir),
        read_table(spark, data_dir, "bank_customers"),
        read_table(spark, data_dir, "bank_accounts"),
    )
    return enriched_df.select(
        "tx_id", "account_id", "home_lat", "home_lon", "opening_balance"
    )


ATTACH_PROFILE_SQL = """
SELECT tx_id, account_id, home_lat, home_lon, opening_balance
FROM bank_transactions
LEFT JOIN bank_customers USING (customer_id) LEFT JOIN bank_accounts USING (account_id)
"""


def distance_from_home(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance in km between each bank transaction and the customer's home."""
    customers_df = read_table(spark, data_dir, "bank_customers")
    enriched_df = risk.attach_profile(
        read_bank_transactions(spark, data_dir), customers_df
    )
    return risk.distance_from_home(enriched_df).select("tx_id", "home_km")


DISTANCE_FROM_HOME_SQL = f"""
SELECT tx_id, {_HOME_KM} AS home_km
FROM bank_transactions LEFT JOIN bank_customers USING (customer_id)
"""


def flag_far_from_home(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag bank transactions made more than 500 km from the customer's home."""
    return risk.flag_far_from_home(distance_from_home(spark, data_dir))


FLAG_FAR_FROM_HOME_SQL = f"""
SELECT *, if(home_km > 500, 1, 0) AS far_from_home FROM ({DISTANCE_FROM_HOME_SQL})
"""


def flag_international(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag bank transactions whose merchant is outside the US."""
    return risk.flag_international(
        read_bank_transactions(spark, data_dir).select("tx_id", "merchant_country")
    )


FLAG_INTERNATIONAL_SQL = """
SELECT tx_id, merchant_country, if(merchant_country <> 'US', 1, 0) AS international
FROM bank_transactions
"""


def flag_card_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag card-present (POS or ATM) bank transactions."""
    return risk.flag_card_present(
        read_bank_transactions(spark, data_dir).select("tx_id", "channel")
    )


FLAG_CARD_PRESENT_SQL = """
SELECT tx_id, channel, (channel IN ('pos', 'atm'))::INT AS card_present FROM bank_transactions
"""


def flag_night(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag bank transactions made before 06:00."""
    return risk.flag_night(
        read_bank_transactions(spark, data_dir).select("tx_id", "ts")
    )


FLAG_NIGHT_SQL = (
    "SELECT tx_id, ts, if(hour(ts) <= 5, 1, 0) AS night FROM bank_transactions"
)


def flag_high_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag bank transactions that exceed the high-amount threshold."""
    return risk.flag_high_amount(
        read_bank_transactions(spark, data_dir).select("tx_id", "channel", "amount")
    )


FLAG_HIGH_AMOUNT_SQL = """
SELECT tx_id, channel, amount, if(amount > 1500, 1, 0) AS high_amount FROM bank_transactions
"""


def flag_device_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag distinct bank transactions whose device differs from the account's previous one."""
    flagged_df = risk.flag_device_change(read_bank_transactions(spark, data_dir))
    return flagged_df.select("tx_id", "account_id", "device_change")


FLAG_DEVICE_CHANGE_SQL = f"SELECT tx_id, account_id, device_change FROM {_SCORED}"


def risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weighted risk score of each distinct bank transaction."""
    return read_scored_bank_transactions(spark, data_dir).select("tx_id", "risk_score")


RISK_SCORE_SQL = f"SELECT tx_id, risk_score FROM {_SCORED}"


def fraud_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rule-based fraud probability of each distinct bank transaction."""
    return read_scored_bank_transactions(spark, data_dir).select(
        "tx_id", "amount", "fraud_probability"
    )


FRAUD_PROBABILITY_SQL = f"SELECT tx_id, amount, fraud_probability FROM {_SCORED}"


def bank_risk_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each bank transaction's risk signals, score and fraud probability."""
    input_paths = table_paths(data_dir, "bank_transactions", "bank_customers")
    return risk_scoring(spark, *input_paths, new_work_path(spark, "risk-scores"))


BANK_RISK_SCORING_JOB_SQL = f"""
SELECT tx_id, account_id, ts, home_km, international, high_amount, card_absent, far_from_home,
       night, device_change, risk_score, fraud_probability
FROM {_SCORED}
"""


def card_fraud_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each card transaction's rule-based fraud propensity and its component flags."""
    scored_df = risk.card_fraud_propensity(read_card_transactions(spark, data_dir))
    return scored_df.select("tx_id", "amount", *risk.PROPENSITY_TERMS, "propensity")


CARD_FRAUD_PROPENSITY_SQL = f"""
SELECT tx_id, amount, high_amount, ecom, international, card_absent, propensity
FROM {_PROPENSITIES}
"""


def bernoulli_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag card transactions using a deterministic Bernoulli trial with p = propensity."""
    scored_df = card_fraud_propensity(spark, data_dir).select("tx_id", "propensity")
    return risk.bernoulli_flag(scored_df, "propensity", "tx_id", SAMPLE_SEED)


BERNOULLI_FLAG_SQL = f"""
SELECT tx_id, propensity, {_DRAW} AS draw, if(draw < propensity, 1, 0) AS drawn FROM {_PROPENSITIES}
"""


def merchant_excess_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each card merchant's fraud count with that expected from its transaction mix."""
    return risk_evaluation.merchant_excess_fraud(
        read_card_transactions(spark, data_dir)
    )


MERCHANT_EXCESS_FRAUD_SQL = f"""
SELECT merchant, {sql.COUNTS}, sum(propensity) AS expected_frauds,
       fraud_count / expected_frauds AS ratio,
       expected_frauds + 3 * sqrt(sum(propensity * (1 - propensity))) AS upper_limit,
       fraud_count >= 3 AND fraud_count > upper_limit AS excessive
FROM {_PROPENSITIES} WHERE is_fraud IN (0, 1) AND merchant IS NOT NULL GROUP BY merchant
"""


def risk_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample bank transactions deterministically, using fraud probability as the sampling rate."""
    return risk_evaluation.review_sample(
        read_scored_bank_transactions(spark, data_dir), SAMPLE_SEED
    )


RISK_REVIEW_SAMPLE_SQL = f"""
SELECT tx_id, account_id, fraud_probability, {_DRAW} AS draw
FROM {_SCORED} WHERE draw < fraud_probability
"""


def daily_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 bank transactions per day by expected fraud loss."""
    return risk_evaluation.daily_review_queue(
        read_scored_bank_transactions(spark, data_dir)
    )


DAILY_REVIEW_QUEUE_SQL = f"""
SELECT ts::DATE AS date,
       row_number() OVER (PARTITION BY ts::DATE ORDER BY loss DESC, tx_id)::INT AS position,
       tx_id, account_id, amount, risk_score, loss::DOUBLE AS expected_loss
FROM (SELECT *, amount::DECIMAL(24, 2) * greatest(0.01, 0.0085 * points) AS loss FROM {_SCORED})
WHERE ts IS NOT NULL AND amount > 10 QUALIFY position <= 20
"""


def review_queue_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the verdicts on queued transactions by day and review queue size."""
    verdicts_df = read_table(spark, data_dir, "fraud_verdicts")
    return risk_evaluation.review_queue_outcomes(
        read_scored_bank_transactions(spark, data_dir), verdicts_df
    )


REVIEW_QUEUE_OUTCOMES_SQL = f"""
WITH ranked AS (
    SELECT ts::DATE AS date, amount, latest.is_fraud AS verdict,
           count(*) OVER (PARTITION BY ts::DATE) AS candidates,
           row_number() OVER (
               PARTITION BY ts::DATE
               ORDER BY amount::DECIMAL(24, 2) * greatest(0.01, 0.0085 * points) DESC, tx_id) AS nth
    FROM {_SCORED} LEFT JOIN {sql.LATEST_VERDICTS} latest USING (tx_id)
    WHERE ts IS NOT NULL AND amount > 10)
SELECT date, list_size, {sql.count("nth <= list_size")} AS queued,
       {sql.count("nth <= list_size AND verdict = 1")} AS confirmed,
       {sql.count("nth <= list_size AND verdict = 0")} AS cleared,
       {sql.count("nth <= list_size AND verdict IS NULL")} AS undecided,
       {sql.sum_money("amount", "nth <= list_size AND verdict = 1")} AS confirmed_amount,
       {sql.count("nth > list_size AND verdict = 1")} AS missed
FROM ranked JOIN (SELECT 5 << range AS list_size FROM range(40))
ON list_size = 5 OR list_size < 2 * candidates GROUP BY ALL
"""


def fraud_rule_mining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine minimal combinations of bank transaction attributes with a fraud rate of 50% or more."""
    return rule_mining.mine_fraud_rules(read_bank_transactions(spark, data_dir))


_ATTRIBUTES = ", ".join(rule_mining.ATTRIBUTES)
_RULE_SIZE = " + ".join(f"({name} IS NOT NULL)::INT" for name in rule_mining.ATTRIBUTES)
_IS_PART = " AND ".join(
    f"(part.{name} IS NULL OR part.{name} = whole.{name})"
    for name in rule_mining.ATTRIBUTES
)
FRAUD_RULE_MINING_SQL = f"""
WITH labelled AS (
    SELECT *, (hour(ts) <= 5)::INT AS night,
           CASE WHEN amount <= 10 THEN 'small' WHEN amount > 1500 THEN 'high'
                WHEN amount IS NOT NULL THEN 'usual' END AS amount_band
    FROM {sql.LEDGER} WHERE is_fraud IN (0, 1)),
counted AS (
    SELECT {_ATTRIBUTES}, (7 - bit_count(grouping({_ATTRIBUTES})))::INT AS rule_size, {sql.COUNTS}
    FROM labelled GROUP BY CUBE ({_ATTRIBUTES})),
strong AS (
    FROM counted WHERE rule_size > 0 AND rule_size = {_RULE_SIZE}
    AND fraud_count >= 10 AND 2 * fraud_count >= tx_count)
SELECT *, fraud_count / tx_count AS "precision",
       fraud_count / (SELECT {sql.FRAUD_COUNT} FROM labelled) AS recall
FROM strong whole
WHERE NOT EXISTS (FROM strong part WHERE part.rule_size < whole.rule_size AND {_IS_PART})
"""


def bank_flat_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return bank transactions with home coordinates, balance, flags and risk score."""
    input_paths = table_paths(
        data_dir, "bank_transactions", "bank_customers", "bank_accounts"
    )
    return bank_flat_table(spark, *input_paths, new_work_path(spark, "bank-table"))


BANK_FLAT_TABLE_JOB_SQL = f"""
SELECT tx_id, strftime(ts, '%Y-%m-%d %H:%M:%S') AS ts, account_id, customer_id, channel, mcc,
       merchant_id, amount, balance, currency, lat, lon, home_lat, home_lon, device_id, ip_country,
       merchant_country, (channel IN ('pos', 'atm'))::INT AS card_present,
       international AS is_international, is_fraud, risk_score
FROM {sql.scored_ledger("tx_id")}
JOIN (SELECT tx_id, balance FROM {sql.running_balances("tx_id")}) USING (tx_id)
LEFT JOIN bank_customers USING (customer_id)
"""


def risk_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, false positives and detected fraud amount per score threshold."""
    return risk_evaluation.threshold_curve(
        read_scored_bank_transactions(spark, data_dir)
    )


RISK_THRESHOLD_CURVE_SQL = f"""
WITH kept AS (SELECT points, is_fraud, amount FROM {_SCORED} WHERE is_fraud IN (0, 1))
SELECT threshold_points, {sql.FRAUD_COUNT} AS true_alerts, {sql.count("is_fraud = 0")} AS false_alerts,
       true_alerts / count(*) AS "precision",
       true_alerts / (SELECT nullif({sql.FRAUD_COUNT}, 0) FROM kept) AS recall,
       false_alerts / (SELECT nullif({sql.count("is_fraud = 0")}, 0) FROM kept) AS false_alarm_rate,
       {sql.sum_money("amount", "is_fraud = 1")} AS caught_amount
FROM (SELECT DISTINCT points AS threshold_points FROM kept) JOIN kept ON points >= threshold_points
GROUP BY threshold_points
"""


def risk_signal_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate lift of each risk signal per channel."""
    return risk_evaluation.signal_lift(read_scored_bank_transactions(spark, data_dir))


RISK_SIGNAL_LIFT_SQL = f"""
SELECT channel, signal,
       {sql.count("state = 1")} AS on_count, {sql.count("state = 1 AND is_fraud = 1")} AS on_frauds,
       {sql.count("state = 0")} AS off_count,
       {sql.count("state = 0 AND is_fraud = 1")} AS off_frauds,
       (on_frauds / nullif(on_count, 0)) / (nullif(off_frauds, 0) / nullif(off_count, 0)) AS lift
FROM {_SCORED} UNPIVOT (state FOR signal IN (
    international, high_amount, card_absent, far_from_home, night, device_change))
WHERE is_fraud IN (0, 1) GROUP BY channel, signal
"""


def risk_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each candidate rule set, reporting its alerts and missed fraud."""
    rule_sets_df = read_table(spark, data_dir, "risk_rule_sets")
    return risk_evaluation.rule_backtest(
        read_scored_bank_transactions(spark, data_dir), rule_sets_df
    )


RISK_RULE_BACKTEST_SQL = f"""
SELECT rule_set, {sql.count("alert")} AS alerts,
       {sql.count("alert AND is_fraud = 1")} AS true_alerts,
       {sql.count("alert AND is_fraud = 0")} AS false_alerts,
       {sql.count("NOT alert AND is_fraud = 1")} AS missed_frauds,
       {sql.sum_money("amount", "alert AND is_fraud = 1")} AS caught_amount,
       {sql.sum_money("amount", "NOT alert AND is_fraud = 1")} AS missed_amount
FROM (
    SELECT rule_set, is_fraud, amount,
           international * international_points + if(amount > amount_limit, high_amount_points, 0)
           + card_absent * card_absent_points + if(home_km > km_limit, far_from_home_points, 0)
           + if(hour(ts) <= last_night_hour, night_points, 0)
           + device_change * device_change_points >= alert_points AS alert
    FROM risk_rule_sets LEFT JOIN {_SCORED} ON true)
GROUP BY rule_set
"""


def risk_score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each week's risk score distribution and its drift from the overall distribution."""
    return risk_evaluation.score_drift(read_scored_bank_transactions(spark, data_dir))


RISK_SCORE_DRIFT_SQL = f"""
WITH banded AS (
    SELECT tx_id, date_trunc('week', ts)::DATE AS week_start, least(points // 10, 9) AS band
    FROM {_SCORED} WHERE ts IS NOT NULL),
shares AS (
    SELECT week_start, band::INT AS band, count(tx_id) AS tx_count,
           count(tx_id) / sum(count(tx_id)) OVER (PARTITION BY week_start) AS week_share,
           sum(count(tx_id)) OVER (PARTITION BY band) / sum(count(tx_id)) OVER () AS overall_share
    FROM (SELECT week_start, unnest(range(10)) AS band
          FROM (SELECT DISTINCT week_start FROM banded))
    LEFT JOIN banded USING (week_start, band) GROUP BY week_start, band)
SELECT *, sum(abs(week_share - overall_share)) OVER (PARTITION BY week_start) / 2 AS drift
FROM shares
"""
