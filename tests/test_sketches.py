"""Test sketch estimates against exact results on edge cases and data exceeding sketch capacity."""

import bisect
import itertools

import pytest
from pyspark.sql.functions import col

from tests.comparison import assert_matches_sql, collect_sorted_rows
from tillwatch.operators import sketches
from tillwatch.queries import estimates
from tillwatch.queries.inputs import read_bank_transactions


@pytest.fixture(scope="module")
def many(spark):
    """Generate 20 days with 20,000 accounts each, half of them new; merchants follow a power law."""
    return spark.range(400_000).selectExpr(
        "timestamp_ntz'2024-01-01 12:00:00' + make_dt_interval(int(id div 20000) * 2) AS ts",
        "string(id % 20000 + (id div 20000) * 10000) AS account_id",
        "string(id % 70000) AS device_id",
        "'everyone' AS merchant_id",
        "string(int(pow(500000, pmod(hash(id), 1000003) / 1000003))) AS merchant",
        "if(id % 5 = 0, 'ecom', NULL) AS channel",
        "double(pmod(hash(id, 1), 50000) - 100) AS amount",
        "int(id % 4 = 0) AS is_fraud",
    )


@pytest.fixture(params=["many", "odd"])
def payments(request, spark, many, odd_dir):
    if request.param == "odd":
        return read_bank_transactions(spark, odd_dir).withColumnRenamed(
            "merchant_id", "merchant"
        )
    fraud_merchants_df = many.filter("is_fraud = 1").select("merchant").distinct()
    assert fraud_merchants_df.count() > 2 * sketches.TRACKED_MERCHANTS
    return many


def test_active_accounts_are_exact_at_low_cardinality(spark, odd_dir):
    reference_sql = estimates.EXACT_ACTIVE_ACCOUNTS_SQL
    assert_matches_sql(
        estimates.approx_active_accounts(spark, odd_dir), reference_sql, odd_dir
    )


def test_merchant_reach_is_exact_at_low_cardinality(spark, odd_dir):
    reference_sql = estimates.EXACT_MERCHANT_REACH_SQL
    assert_matches_sql(
        estimates.approx_merchant_reach(spark, odd_dir), reference_sql, odd_dir
    )


def test_active_accounts_are_within_tolerance_at_high_cardinality(many):
    actual = collect_sorted_rows(
        sketches.active_accounts(sketches.daily_account_sketches(many))
    )
    assert len(actual) == 20
    for day_number, (_, tx_count, *estimated) in enumerate(actual, start=1):
        expected = [10_000 * (min(days, day_number) + 1) for days in (1, 7, 14, 30)]
        assert (tx_count, estimated) == (20_000, pytest.approx(expected, rel=0.05))


def test_merchant_reach_is_within_tolerance_and_ignores_duplicates_and_partitioning(
    many,
):
    [baseline] = collect_sorted_rows(sketches.merchant_reach(many))
    [with_duplicates] = collect_sorted_rows(
        sketches.merchant_reach(many.union(many).repartition(3))
    )
    assert (
        baseline[2:]
        == with_duplicates[2:]
        == pytest.approx((210_000, 70_000, 52_500), rel=0.05)
    )


def test_quantile_rank_error_is_within_tolerance(payments):
    valid_df = payments.filter("is_fraud IN (0, 1) AND amount IS NOT NULL")
    sorted_rows = collect_sorted_rows(valid_df, "channel", "is_fraud", "amount")
    amounts_by_group = {
        group: [row[2] for row in rows]
        for group, rows in itertools.groupby(sorted_rows, key=lambda row: row[:2])
    }
    actual = collect_sorted_rows(sketches.amount_quantiles(payments))
    assert len(actual) == 6 * len(amounts_by_group)
    for channel, label, percentile, count, amount in actual:
        sorted_amounts = amounts_by_group[channel, label]
        lower_rank = bisect.bisect_left(sorted_amounts, amount)
        upper_rank = bisect.bisect_right(sorted_amounts, amount)
        assert count == len(sorted_amounts) and lower_rank < upper_rank
        assert (
            lower_rank / count - 0.002 <= percentile / 100 <= upper_rank / count + 0.002
        )


@pytest.mark.parametrize(
    "scope, condition", [("all", "true"), ("fraud", "is_fraud = 1")]
)
def test_heavy_hitters_are_detected_with_counts_within_tolerance(
    payments, scope, condition
):
    exact_counts = dict(
        collect_sorted_rows(
            payments.filter(condition).groupBy("merchant").count().dropna()
        )
    )
    total = sum(exact_counts.values())
    actual = collect_sorted_rows(
        sketches.heavy_merchants(payments).filter(col("scope") == scope)
    )
    heavy_hitters = {
        merchant for merchant, count in exact_counts.items() if count >= 0.005 * total
    }
    assert heavy_hitters and heavy_hitters <= {row[1] for row in actual}
    for _, merchant, estimate, scope_rows in actual:
        assert scope_rows == total and exact_counts[merchant] >= 0.004 * total
        assert abs(estimate - exact_counts[merchant]) <= 0.001 * total
