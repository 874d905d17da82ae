"""Tests for fraud aggregations, risk scores and balances on small, hand-verifiable datasets."""

from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException

from tests.comparison import assert_same_rows, collect_sorted_rows
from tillwatch.operators import balances, fraud, risk, risk_evaluation, transactions
from tillwatch.queries.inputs import read_scored_bank_transactions
from tillwatch.sources.readers import read_table


@pytest.fixture
def payments(spark):
    rows = [
        (1, "2023-03-01 00:00:00", "pos", "M01", "100", "0"),
        (2, "2023-03-01 05:59:59", "ecom", "M02", "400", "1"),
        (3, "2023-03-01 23:59:59", "ecom", "M01", "400", "1"),
        (4, "2023-03-03 06:00:00", "pos", "M03", "50", None),
        (5, "2023-03-03 06:30:00", "atm", "M03", None, "1"),
        (6, None, "wire", None, "10", "0"),
    ]
    columns = ["tx_id", "timestamp", "channel", "merchant", "amount", "is_fraud"]
    return transactions.normalize_transactions(spark.createDataFrame(rows, columns))


@pytest.fixture
def on_the_limits(spark):
    """Return one account's daily transactions, at or just above thresholds, and its customer."""
    home = (40.71, -74.0)
    west = (34.05, -118.24)
    abroad = (48.85, 2.35)
    rows = [
        ("pos", "US", 10.0, 6, *home, "D1"),
        ("ecom", "US", 400.0, 5, *home, "D1"),
        ("atm", "US", 1500.0, 12, *west, "D1"),
        ("wire", "FR", 1500.01, 0, *abroad, "D2"),
        ("pos", "US", 10.01, 12, *home, "D2"),
        ("ecom", "FR", 400.01, 12, *abroad, "D2"),
    ]
    tx_df = spark.createDataFrame(
        [
            (day, datetime(2024, 1, day, row[3]), "A", "C", *row)
            for day, row in enumerate(rows, 1)
        ],
        """tx_id long, ts timestamp_ntz, account_id string, customer_id string, channel string,
        merchant_country string, amount double, hour int, lat double, lon double,
        device_id string""",
    )
    return tx_df, spark.createDataFrame(
        [("C", *home)], ["customer_id", "home_lat", "home_lon"]
    )


def test_daily_fraud_keeps_null_dates_and_omits_empty_days(payments):
    assert collect_sorted_rows(fraud.daily_fraud(payments)) == [
        (None, 1, 0, 0.0, 10.0, 0.0),
        (date(2023, 3, 1), 3, 2, 66.67, 900.0, 800.0),
        (date(2023, 3, 3), 2, 1, 50.0, 50.0, 0.0),
    ]


def test_legit_amount_excludes_unlabelled_transactions(payments):
    channels = collect_sorted_rows(
        fraud.channel_fraud(payments), "channel", "fraud_amount", "legit_amount"
    )
    assert channels == [
        ("atm", 0, 0),
        ("ecom", 800, 0),
        ("pos", 0, 100),
        ("wire", 0, 10),
    ]


def test_top_merchants_breaks_ties_by_name(payments):
    assert fraud.top_merchants(payments, k=1).first().merchant == "M01"


def test_range_summary_averages_rounded_daily_rates(spark):
    counts = [
        (500, 250),
        (117, 7),
        (86, 0),
        (94, 3),
        (123, 5),
        (99, 0),
        (84, 4),
        (116, 6),
    ]
    rows = [(date(2023, 2, 2 * day), *pair) for day, pair in enumerate(counts, start=1)]
    daily_df = fraud.with_fraud_rate(
        spark.createDataFrame(rows, ["date", "tx_count", "fraud_count"])
    )
    assert collect_sorted_rows(fraud.range_summary(daily_df, last_n=7)) == [
        (7, 719, 3.31)
    ]
    assert collect_sorted_rows(fraud.range_summary(daily_df.limit(0))) == [(0, 0, 0.0)]


@pytest.mark.parametrize(
    "column, text",
    [("amount", "x"), ("amount", "NaN"), ("is_fraud", "yes"), ("ts", "today")],
)
def test_malformed_value_raises_only_in_strict_mode(spark, column, text):
    raw_df = spark.createDataFrame(
        [{"ts": "2024-01-01 00:00:00", "amount": "1", "is_fraud": "0", column: text}]
    )
    assert (
        transactions.normalize_transactions(raw_df, strict=False).first()[column]
        is None
    )
    with pytest.raises(PySparkException, match=f"malformed {column}: {text}"):
        transactions.normalize_transactions(raw_df).collect()


def test_risk_scores_at_threshold_boundaries(on_the_limits):
    scored_df = risk.score_transactions(*on_the_limits)
    scored_df = risk.card_fraud_propensity(
        scored_df.withColumnRenamed("merchant_country", "country")
    )
    assert_same_rows(
        scored_df.select("tx_id", "risk_score", "fraud_probability", "propensity"),
        [
            (1, 0.00, 0.000, 0.005),
            (2, 0.28, 0.238, 0.030),
            (3, 0.14, 0.119, 0.025),
            (4, 1.00, 0.850, 0.050),
            (5, 0.00, 0.010, 0.005),
            (6, 0.60, 0.510, 0.065),
        ],
    )


def test_custom_rule_scores_are_clamped_to_bounds(on_the_limits):
    rules = risk.RiskRules(
        night=-0.5, high_amount=0.9, amount_limit=9000, wire_limit=1000, km_limit=4000
    )
    scores = collect_sorted_rows(
        risk.score_transactions(*on_the_limits, rules), "tx_id", "risk_score"
    )
    assert scores == [(1, 0.0), (2, 0.0), (3, 0.0), (4, 1.0), (5, 0.0), (6, 0.6)]


def test_rule_backtest_supports_multiple_passes(spark, odd_dir, monkeypatch):
    inputs = read_scored_bank_transactions(spark, odd_dir), read_table(
        spark, odd_dir, "risk_rule_sets"
    )
    single_pass_rows = collect_sorted_rows(risk_evaluation.rule_backtest(*inputs))
    monkeypatch.setattr(risk_evaluation, "RULE_SETS_PER_PASS", 2)
    assert (
        collect_sorted_rows(risk_evaluation.rule_backtest(*inputs)) == single_pass_rows
    )
    no_tx_backtest_df = risk_evaluation.rule_backtest(inputs[0].limit(0), inputs[1])
    assert collect_sorted_rows(no_tx_backtest_df) == [
        (row[0], 0, 0, 0, 0, 0, 0) for row in single_pass_rows
    ]


def test_running_balance_matches_sequential_debits(
    spark, either_slicing, odd_dir, odd_rows
):
    balance_cents = {
        row["account_id"]: round(100 * row["opening_balance"])
        for row in odd_rows["bank_accounts"]
        if row["opening_balance"] is not None
    }
    deduplicated_rows = {
        row["tx_id"]: row for row in odd_rows["bank_transactions"]
    }.values()
    expected = []
    for row in sorted(
        deduplicated_rows, key=lambda row: (row["ts"] or datetime.min, row["tx_id"])
    ):
        if (account_id := row["account_id"]) not in balance_cents:
            expected.append((row["tx_id"], None, None))
            continue
        remaining_cents = balance_cents[account_id] - round(100 * (row["amount"] or 0))
        balance_cents[account_id] = max(remaining_cents, 0)
        expected.append(
            (
                row["tx_id"],
                balance_cents[account_id] / 100,
                max(-remaining_cents, 0) / 100,
            )
        )
    result_df = balances.running_balance(
        read_table(spark, odd_dir, "bank_transactions"),
        read_table(spark, odd_dir, "bank_accounts"),
    )
    assert collect_sorted_rows(result_df, "tx_id", "balance", "shortfall") == sorted(
        expected
    )
