"""Tests comparing mined fraud rules with a brute-force count of every combination."""

import itertools
import random
from collections import Counter
from datetime import datetime

import pytest

from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.executed import get_max_plan_metric
from tillwatch.operators import rule_mining
from tillwatch.workspace import materialize

TRANSACTIONS_SCHEMA = """
    tx_id long, channel string, mcc string, merchant_id string, merchant_country string,
    ip_country string, amount double, ts timestamp_ntz, is_fraud int
"""
AMOUNTS = {"small": -3.0, "usual": 1500.0, "high": 1500.5, None: None}
TIMES = {1: datetime(2024, 2, 1, 5), 0: datetime(2024, 2, 1, 6), None: None}


def parts(values):
    """Return a rule for each non-empty subset of the non-null ``values``; None is a wildcard."""
    return set(itertools.product(*[{value, None} for value in values])) - {
        (None,) * len(values)
    }


@pytest.mark.parametrize("min_frauds", [1, 4])
def test_rules_match_brute_force_with_nulls_and_duplicate_ids(spark, min_frauds):
    # Synthetic payments, each appearing twice. Some distinct payments also share a tx_id.
    rng = random.Random(5)
    column_values = [["a", "A", "", None]] * 5 + [
        list(AMOUNTS),
        list(TIMES),
        [0, 0, 0, 1, 1, 2, None],
    ]
    payments = {(i % 280, *map(rng.choice, column_values)) for i in range(300)}
    source_rows = [
        (*row[:6], AMOUNTS[row[6]], TIMES[row[7]], row[8]) for row in payments
    ] * 2

    match_counts = Counter(
        rule for row in payments if row[8] in (0, 1) for rule in parts(row[1:8])
    )
    fraud_counts = Counter(
        rule for row in payments if row[8] == 1 for rule in parts(row[1:8])
    )
    total_frauds = sum(row[8] == 1 for row in payments)
    qualifying_rules = {
        rule: n
        for rule, n in fraud_counts.items()
        if n >= min_frauds and 2 * n >= match_counts[rule]
    }
    expected = [
        (
            *rule,
            7 - rule.count(None),
            match_counts[rule],
            n,
            n / match_counts[rule],
            n / total_frauds,
        )
        for rule, n in qualifying_rules.items()
        if parts(rule) & qualifying_rules.keys() == {rule}
    ]
    rules_df = rule_mining.mine_fraud_rules(
        spark.createDataFrame(source_rows, TRANSACTIONS_SCHEMA), min_frauds
    )
    assert_same_rows(rules_df, expected)


def test_merchants_below_min_frauds_are_pruned_before_rule_expansion(
    spark, monkeypatch
):
    captured_dfs = []

    def capture_and_materialize(df):
        captured_dfs.append(df)
        return materialize(df)

    monkeypatch.setattr(rule_mining, "materialize", capture_and_materialize)
    merchants = ["bad"] * 10 + [f"m{i}" for i in range(500)]
    rows = [
        (n, "pos", "1", merchant_id, "US", "US", 5.0, TIMES[0], 1)
        for n, merchant_id in enumerate(merchants)
    ]
    rows += [
        (-n, "pos", "1", "good", "US", "US", 5.0, TIMES[0], 0) for n in range(1, 600)
    ]
    rules_df = rule_mining.mine_fraud_rules(
        spark.createDataFrame(rows, TRANSACTIONS_SCHEMA)
    )
    assert collect_sorted_rows(rules_df, "merchant_id", "rule_size", "fraud_count") == [
        ("bad", 1, 10)
    ]
    assert (
        0
        < max(
            get_max_plan_metric(df, "Generate", "numOutputRows") for df in captured_dfs
        )
        < len(rows)
    )
