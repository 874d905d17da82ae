"""Test small hand-computed cases so that no query is validated only by its reference SQL."""

import math
from datetime import datetime, timedelta

import pytest

from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.odd_tables import write_tables
from tillwatch.queries.catalog import QUERIES
from tillwatch.sources.schemas import TABLES

NOON = datetime(2024, 2, 1, 12)
KM_PER_DEGREE = math.pi * 6371 / 180


@pytest.fixture
def answer(spark, tmp_path):
    """Return a function that runs a query on the given tables, leaving all others empty."""

    def run_query(name, **tables):
        return QUERIES[name](
            spark, write_tables(tmp_path, dict.fromkeys(TABLES, []) | tables)
        )

    return run_query


def noon_plus(**offset):
    return NOON + timedelta(**offset)


def make_transactions(*rows, **common_fields):
    """Build two copies of each transaction, with IDs from 1; defaults to card-present on one account."""
    defaults = dict(
        account_id="A", customer_id="C", channel="pos", merchant_id="M", ts=NOON
    )
    return [
        defaults | common_fields | row | {"tx_id": n} for n, row in enumerate(rows, 1)
    ] * 2


def test_double_charges_chain_while_each_gap_is_two_minutes_or_less(answer):
    rows = [{"ts": noon_plus(seconds=seconds)} for seconds in (0, 0, 120, 241, 300)]
    rows += [{"amount": 9.0}, {"merchant_id": "m"}, {"amount": -5.0}, {"amount": -5.0}]
    result_df = answer(
        "double_charges", bank_transactions=make_transactions(*rows, amount=5.0)
    )
    columns = ("tx_id", "previous_tx_id", "seconds_apart", "first_tx_id", "charge_no")
    assert collect_sorted_rows(result_df, *columns) == [
        (2, 1, 0, 1, 2),
        (3, 2, 120, 1, 3),
        (5, 4, 59, 4, 2),
    ]


def test_only_domestic_card_present_payment_ends_trip(answer):
    countries = ["US", "FR", "US", None, "DE", "FR", "US", "us"]
    rows = [
        {"merchant_country": code, "ts": noon_plus(days=day)}
        for day, code in enumerate(countries)
    ]
    rows[2]["channel"], rows[4]["account_id"], rows[5]["is_fraud"] = "ecom", "B", 1
    assert collect_sorted_rows(
        answer("foreign_trips", bank_transactions=make_transactions(*rows, amount=0.1))
    ) == [
        (
            "C",
            1,
            noon_plus(days=1),
            noon_plus(days=5),
            noon_plus(days=6),
            "DE,FR",
            3,
            1,
            0.3,
        ),
        ("C", 2, noon_plus(days=7), noon_plus(days=7), None, "us", 1, 0, 0.1),
    ]


def test_impossible_travel_must_exceed_distance_and_speed_thresholds(answer):
    # Moves along the equator: 9 degrees in 1h, 8 in 1h, 4 in 0s, 5 in 0s, then a missing location.
    locations = [(0, 1.0), (1, 10.0), (2, 18.0), (2, 22.0), (2, 27.0), (2, 0.0)]
    rows = [
        {"ts": noon_plus(hours=hours), "lat": 0.0, "lon": lon}
        for hours, lon in locations
    ]
    result_df = answer("impossible_travel", bank_transactions=make_transactions(*rows))
    assert_same_rows(
        result_df.select("tx_id", "previous_tx_id", "km", "seconds", "km_per_hour"),
        [
            (2, 1, 9 * KM_PER_DEGREE, 3600, 9 * KM_PER_DEGREE),
            (5, 4, 5 * KM_PER_DEGREE, 0, None),
        ],
    )


def test_spike_must_exceed_three_stddevs_above_seven_day_baseline(answer):
    # The baseline fraud rate is 50%, so 16 payments give 8 expected frauds and a limit of 8 + 3 * 2.
    baseline_days = [(channel, day, 1, 2) for channel in "ab" for day in range(1, 8)]
    transactions = [
        {
            "channel": channel,
            "timestamp": f"2024-02-{day:02} 10:00:00",
            "is_fraud": int(n < fraud_count),
        }
        for channel, day, fraud_count, tx_count in [
            *baseline_days,
            ("a", 20, 14, 16),
            ("b", 20, 15, 16),
        ]
        for n in range(tx_count)
    ]
    result_df = answer("fraud_rate_spikes", card_transactions=transactions).filter(
        "baseline >= 0 OR spike"
    )
    columns = ("channel", "baseline", "expected", "upper_limit", "spike")
    assert collect_sorted_rows(result_df, *columns) == [
        ("a", 0.5, 8, 14, False),
        ("b", 0.5, 8, 14, True),
    ]


def test_common_point_of_purchase_uses_14_days_before_first_fraud(answer):
    visits = {
        "A": noon_plus(days=-14),
        "B": noon_plus(days=-1),
        "C": noon_plus(seconds=-1),
    }
    visits |= {
        "too early": noon_plus(days=-14, seconds=-1),
        "same instant": NOON,
        "after": noon_plus(days=1),
    }
    rows = [
        {"account_id": account_id, "ts": ts, "is_fraud": 0}
        for account_id, ts in visits.items()
    ]
    for ts in (NOON, noon_plus(days=2)):
        rows += [
            {"account_id": account_id, "ts": ts, "is_fraud": 1} for account_id in visits
        ]
    result_df = answer(
        "common_point_of_purchase", bank_transactions=make_transactions(*rows)
    )
    assert collect_sorted_rows(result_df) == [
        ("M", 6, 3, 0.5, noon_plus(days=-14), noon_plus(seconds=-1))
    ]


def test_marketing_coefficients_are_recovered_regardless_of_store_size(answer):
    spend_by_store = {1: [1, 4, 2, 8, 5], 2: [7, 3, 9, 1], 3: [5, 5, 5]}
    sales = [
        {
            "store_id": store,
            "month": f"2024-{month:02}",
            "marketing_spend": spend,
            "online_sales": 3 * spend + 2 * previous_spend,
            "in_store_sales": 1000 * store,
        }
        for store, series in spend_by_store.items()
        for month, (previous_spend, spend) in enumerate(zip([99, *series], series), 1)
    ]
    stores = [{"store_id": store, "region": "North"} for store in (1, 2)]
    result_df = answer("marketing_response_model", monthly_sales=sales, stores=stores)
    assert_same_rows(result_df, [("North", 2, 7, 3, 2), (None, 1, 2, None, None)])


REFUND_TABLES = {
    "bank_transactions": make_transactions(
        {"ts": noon_plus(days=1), "is_fraud": 1},
        {"ts": noon_plus(days=2), "is_fraud": 0},
        {"ts": noon_plus(days=2), "amount": -5.0},
        {"ts": noon_plus(days=4), "is_fraud": 1},
        {"ts": noon_plus(days=5), "amount": -5.0, "channel": "atm"},
        amount=5.0,
    ),
    "refund_notices": [
        dict(
            refund_id=n,
            account_id="A",
            merchant_id="M",
            refunded_at=noon_plus(days=day),
            amount=amount,
        )
        for n, (day, amount) in enumerate([(0, 5.0), (2, 5.0), (3, 5.0), (6, 2.5)])
    ],
}


def test_each_refund_matches_latest_unmatched_debit(answer):
    result_df = answer("refund_matches", **REFUND_TABLES)
    assert collect_sorted_rows(
        result_df, "source", "refund_id", "debit_tx_id", "fraud_refunded"
    ) == [
        ("ledger", 3, 2, 0),
        ("notice", 0, None, 0),
        ("notice", 1, 1, 5),
        ("notice", 2, None, 0),
        ("notice", 3, None, 0),
    ]


def test_net_loss_accounts_for_verdicts_and_refunds(answer):
    verdicts = [
        {"verdict_id": 1, "tx_id": 2, "decided_at": noon_plus(days=9), "is_fraud": 1}
    ]
    result_df = answer("net_fraud_loss_job", fraud_verdicts=verdicts, **REFUND_TABLES)
    assert collect_sorted_rows(result_df) == [("M", "2024-02", 10, 3, 15, 2, 10, 5)]


def test_review_queue_size_doubles_until_it_covers_daily_volume(answer):
    rows = [{"amount": float(amount)} for amount in range(21, 9, -1)]
    verdicts = [
        {"verdict_id": tx_id, "tx_id": tx_id, "decided_at": NOON, "is_fraud": label}
        for tx_id, label in [(1, 1), (5, 0), (6, 1), (11, 1), (12, 1)]
    ]
    tables = {"bank_transactions": make_transactions(*rows), "fraud_verdicts": verdicts}
    result_df = answer("review_queue_outcomes", **tables)
    expected = [
        (5, 5, 1, 1, 3, 21, 2),
        (10, 10, 2, 1, 7, 37, 1),
        (20, 11, 3, 1, 7, 48, 0),
    ]
    assert collect_sorted_rows(result_df.drop("date")) == expected


def test_rule_mining_reports_only_minimal_rules(answer):
    groups = [("ecom", "FR", 1, 10), ("ecom", "FR", 0, 10)]
    groups += [("ecom", "US", 0, 30), ("pos", "FR", 0, 1)]
    rows = [
        {"channel": channel, "ip_country": country, "is_fraud": label}
        for channel, country, label, count in [
            *groups,
            ("atm", "US", 1, 9),
            ("pos", "US", 1, 1),
        ]
        for _ in range(count)
    ]
    result_df = answer("fraud_rule_mining", bank_transactions=make_transactions(*rows))
    assert collect_sorted_rows(result_df) == [
        ("ecom", None, None, None, "FR", None, None, 2, 20, 10, 0.5, 0.5)
    ]
