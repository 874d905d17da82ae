"""Model training and prediction queries."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.models.anomalies import anomaly_scores
from tillwatch.models.evaluation import calibrate_risk_score
from tillwatch.plans import training
from tillwatch.queries import shared_sql as sql
from tillwatch.queries.inputs import (
    read_bank_transactions,
    table_paths,
    read_scored_bank_transactions,
)
from tillwatch.sources.readers import read_table
from tillwatch.workspace import new_work_path


def learned_risk_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn weights for the six risk signals from the labels instead of setting them manually."""
    input_paths = table_paths(data_dir, "bank_transactions", "bank_customers")
    return training.learn_risk_weights(
        spark, *input_paths, new_work_path(spark, "risk-weights")
    )


LABELLED_SIGNALS_SQL = f"""
SELECT is_fraud, international, high_amount, card_absent, far_from_home, night, device_change
FROM {sql.scored_ledger()} WHERE is_fraud IN (0, 1)
"""


def risk_score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate each risk score to a fraud probability using the labels."""
    return calibrate_risk_score(read_scored_bank_transactions(spark, data_dir))


# Isotonic regression: the max over interval starts of the min pooled rate over interval ends.
RISK_SCORE_CALIBRATION_SQL = f"""
WITH levels AS (
    SELECT points AS risk_points, {sql.COUNTS} FROM {sql.scored_ledger()}
    WHERE is_fraud IN (0, 1) GROUP BY ALL),
spans AS (
    SELECT low, risk_points AS high, sum(fraud_count) OVER span / sum(tx_count) OVER span AS pooled
    FROM (SELECT risk_points AS low FROM levels) JOIN levels ON risk_points >= low
    WINDOW span AS (PARTITION BY low ORDER BY risk_points))
SELECT risk_points, tx_count, fraud_count, max(lowest) AS probability
FROM (SELECT levels.*, low, min(pooled) AS lowest
      FROM levels JOIN spans ON risk_points BETWEEN low AND high GROUP BY ALL)
GROUP BY ALL
"""


def bank_fraud_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the latest 30 days of bank transactions with a model trained on earlier data."""
    input_paths = table_paths(data_dir, "bank_transactions", "bank_customers")
    scores_df = training.train_bank_model(
        spark, *input_paths, new_work_path(spark, "bank-model")
    )
    return scores_df.select("tx_id", "is_fraud", "score")


def fraud_score_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top contributing factors for each transaction with a bank model score of at least 0.5."""
    run_dir = new_work_path(spark, "bank-model")
    input_paths = table_paths(data_dir, "bank_transactions", "bank_customers")
    model_path = f"{run_dir}/model"
    training.train_bank_model(spark, *input_paths, run_dir)
    training.score_bank_model(spark, *input_paths, model_path, f"{run_dir}/all_scores")
    return training.explain_bank_scores(
        spark, f"{run_dir}/all_scores", model_path, f"{run_dir}/reasons"
    )


def card_fraud_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rule-based and model fraud probabilities for the latest 30 days of card transactions."""
    input_paths = table_paths(data_dir, "card_transactions")
    scores_df = training.train_card_model(
        spark, *input_paths, new_work_path(spark, "card-model")
    )
    return scores_df.select("tx_id", "is_fraud", "propensity", "probability")


def account_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster bank accounts into five behavioural segments."""
    input_paths = table_paths(data_dir, "bank_transactions")
    return training.segment_accounts(
        spark, *input_paths, new_work_path(spark, "segments")
    )


ACCOUNT_PROFILES_SQL = f"""
SELECT account_id, ln(count(*)) AS log_count,
       avg(ln(1 + abs(coalesce(amount, 0)))) AS mean_log_amount,
       avg(if(channel = 'ecom', 1, 0)) AS ecom_share,
       avg(if(merchant_country <> 'US', 1, 0)) AS foreign_share,
       avg(if(hour(ts) <= 5, 1, 0)) AS night_share, {sql.FRAUD_COUNT} AS fraud_count
FROM {sql.LEDGER} GROUP BY account_id HAVING count(*) >= 10
"""


def transaction_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each bank transaction and flag the top 1%."""
    return anomaly_scores(
        read_bank_transactions(spark, data_dir),
        read_table(spark, data_dir, "bank_customers"),
    )


def sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each store's forecast on the latest three months, using its history and planned spend."""
    input_paths = table_paths(data_dir, "monthly_sales", "stores")
    return training.backtest_sales_forecast(
        spark, *input_paths, new_work_path(spark, "forecast")
    )


NAIVE_FORECAST_SQL = f"""
WITH held_out AS (SELECT DISTINCT month FROM {sql.SALES} ORDER BY month DESC LIMIT 3),
history AS (
    SELECT store_id, list(total_sales ORDER BY month) AS totals
    FROM {sql.SALES} ANTI JOIN held_out USING (month) GROUP BY store_id HAVING count(*) >= 12)
SELECT store_id, month, total_sales AS actual_sales, list_avg(totals[-3:]) AS naive_forecast
FROM {sql.SALES} JOIN held_out USING (month) JOIN history USING (store_id)
"""
