"""Train, save and evaluate the models.

Models use a time-based split to match production use: train on earlier periods and test on the
latest. A random split would leak a single burst of fraud into both the training and test sets.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, to_date

from tillwatch.models.evaluation import in_latest_periods, evaluate_scores
from tillwatch.models.explanations import explain_scores
from tillwatch.models.forecast import backtest_forecast, forecast_errors
from tillwatch.models.indicators import (
    BANK_INDICATORS,
    CARD_INDICATORS,
    bank_indicators,
    card_indicators,
)
from tillwatch.models.scorecard import Scorecard
from tillwatch.models.segments import account_profiles, assign_segments, fit_segments
from tillwatch.operators.frames import union_by_name
from tillwatch.operators.risk import SIGNALS, risk_signals
from tillwatch.operators.sales import BY_STORE, valid_sales
from tillwatch.operators.transactions import normalize_transactions
from tillwatch.sources import schemas
from tillwatch.sources.readers import read_parquet
from tillwatch.sources.writers import replacing, write_table
from tillwatch.workspace import materialize

HELD_OUT_DAYS = 30


def learn_risk_weights(
    spark: SparkSession, input_path: str, customers_path: str, output_path: str
) -> DataFrame:
    """Fit log-odds weights for the six risk signals from the labels and save them.

    The saved table is empty unless the input has both fraudulent and legitimate transactions.
    """
    tx, customers = _read_bank(spark, input_path, customers_path)
    return Scorecard.fit(risk_signals(tx, customers), SIGNALS).save(spark, output_path)


def train_bank_model(
    spark: SparkSession,
    input_path: str,
    customers_path: str,
    output_path: str,
    held_out_days: int = HELD_OUT_DAYS,
) -> DataFrame:
    """Train the bank fraud model on earlier dates and score the latest dates as a holdout set.

    Writes ``model``, ``scores`` (for the holdout set) and ``quality`` under ``output_path``.
    """
    features = materialize(_prepare_bank_features(spark, input_path, customers_path))
    return _train_and_score(
        features, BANK_INDICATORS, held_out_days, ["score"], output_path
    )


def score_bank_model(
    spark: SparkSession,
    input_path: str,
    customers_path: str,
    model_path: str,
    output_path: str,
) -> DataFrame:
    """Score all timestamped bank transactions with a saved fraud model."""
    features = _prepare_bank_features(spark, input_path, customers_path)
    score = Scorecard.load(spark, model_path).probability()
    return write_table(features.withColumn("score", score), output_path)


def explain_bank_scores(
    spark: SparkSession,
    input_path: str,
    model_path: str,
    output_path: str,
    min_score: float = 0.5,
    max_reasons: int = 3,
) -> DataFrame:
    """Write the top reasons for each high score in a table of bank model scores."""
    model = Scorecard.load(spark, model_path)
    scores = spark.read.parquet(input_path)
    reasons = explain_scores(scores, model, BANK_INDICATORS, min_score, max_reasons)
    return write_table(reasons.drop("is_fraud", *BANK_INDICATORS), output_path)


def train_card_model(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    held_out_days: int = HELD_OUT_DAYS,
) -> DataFrame:
    """Train the card fraud model and compare it with the rule-based baseline on the latest dates.

    Writes ``model``, ``scores`` (``probability`` from the model, ``propensity`` from the rule) and
    ``quality`` (one row per score column) under ``output_path``.
    """
    raw = read_parquet(spark, input_path, schemas.CARD_TRANSACTIONS)
    tx = normalize_transactions(raw, strict=False).filter(col("ts").isNotNull())
    features = card_indicators(tx).select(
        "tx_id", "ts", "is_fraud", *CARD_INDICATORS, "propensity"
    )
    score_columns = ["probability", "propensity"]
    return _train_and_score(
        features, CARD_INDICATORS, held_out_days, score_columns, output_path
    )


def segment_accounts(
    spark: SparkSession, input_path: str, output_path: str, segments: int = 5
) -> DataFrame:
    """Cluster the bank's accounts by behaviour.

    Writes ``accounts`` and ``model`` (a Spark ML pipeline with the scaler and cluster centres)
    under ``output_path``. If all account profiles are identical, every account is assigned to
    segment 0 and no model is saved.
    """
    tx = read_parquet(spark, input_path, schemas.BANK_PAYMENTS)
    profiles = materialize(account_profiles(tx))
    model = fit_segments(profiles, segments)
    if model is None:
        return write_table(
            profiles.withColumn("segment", lit(0)), f"{output_path}/accounts"
        )
    with replacing(spark, f"{output_path}/model") as target:
        model.save(target)
    return write_table(assign_segments(profiles, model), f"{output_path}/accounts")


def backtest_sales_forecast(
    spark: SparkSession,
    input_path: str,
    stores_path: str,
    output_path: str,
    months: int = 3,
) -> DataFrame:
    """Forecast each store's latest months from the earlier ones and measure the error.

    Writes ``forecasts`` and ``errors`` (for the model and a naive baseline) under ``output_path``.
    """
    raw = read_parquet(spark, input_path, schemas.MONTHLY_SALES)
    sales = materialize(valid_sales(raw, BY_STORE))
    stores = read_parquet(spark, stores_path, schemas.STORES)
    forecasts = write_table(
        backtest_forecast(sales, stores, months), f"{output_path}/forecasts"
    )
    write_table(forecast_errors(forecasts), f"{output_path}/errors")
    return forecasts


def _read_bank(
    spark: SparkSession, tx_path: str, customers_path: str
) -> tuple[DataFrame, DataFrame]:
    return (
        read_parquet(spark, tx_path, schemas.BANK_PAYMENTS),
        read_parquet(spark, customers_path, schemas.BANK_CUSTOMERS),
    )


def _prepare_bank_features(
    spark: SparkSession, tx_path: str, customers_path: str
) -> DataFrame:
    """Build the bank model's features, shared by training and scoring to keep them consistent."""
    tx, customers = _read_bank(spark, tx_path, customers_path)
    features = bank_indicators(tx.filter(col("ts").isNotNull()), customers)
    return features.select(
        "tx_id", "account_id", "ts", "amount", "is_fraud", *BANK_INDICATORS
    )


def _train_and_score(
    features: DataFrame,
    indicators: Sequence[str],
    held_out_days: int,
    score_columns: Sequence[str],
    output_path: str,
) -> DataFrame:
    """Fit a scorecard, score the holdout set and evaluate each of ``score_columns``.

    The model's predictions are stored in the first of ``score_columns``.
    """
    spark = features.sparkSession
    is_holdout = in_latest_periods(features, to_date("ts"), held_out_days)
    Scorecard.fit(features.filter(~is_holdout), list(indicators)).save(
        spark, f"{output_path}/model"
    )
    model = Scorecard.load(spark, f"{output_path}/model")
    scored = features.filter(is_holdout).withColumn(
        score_columns[0], model.probability()
    )
    scored = write_table(scored, f"{output_path}/scores")
    metrics = union_by_name(evaluate_scores(scored, name) for name in score_columns)
    write_table(metrics, f"{output_path}/quality")
    return scored
