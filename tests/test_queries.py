"""Tests comparing each query with its reference SQL on realistic, edge-case and empty tables."""

import re

import pytest

from tests.comparison import assert_matches_sql, assert_same_rows
from tillwatch.operators.slicing import SLICE_ROWS_SETTING
from tillwatch.queries.catalog import QUERIES, get_reference_sql

WITH_SQL = sorted(name for name, query in QUERIES.items() if get_reference_sql(query))
WITHOUT_SQL = sorted(set(QUERIES) - set(WITH_SQL))
ORDERED_QUERIES = [
    "account_device_history",
    "account_velocity",
    "amount_outliers",
    "bank_flat_table_job",
    "bank_risk_scoring_job",
    "daily_closing_balance",
    "double_charges",
    "foreign_trips",
    "fraud_label_maturity",
    "fraud_loss_concentration",
    "impossible_travel",
    "merchant_history_features",
    "refund_matches",
    "review_queue_outcomes",
    "running_balance",
    "sales_seasonality",
    "stream_account_balances",
    "stream_risk_alerts",
]
UNSCALABLE_OPERATOR_PATTERN = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas"
)


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql_on_realistic_tables(spark, sample_dir, name, capsys):
    result_df = QUERIES[name](spark, sample_dir)
    assert_matches_sql(result_df, get_reference_sql(QUERIES[name]), sample_dir)
    result_df.explain()
    assert not UNSCALABLE_OPERATOR_PATTERN.search(capsys.readouterr().out)


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql_on_edge_case_tables_in_non_utc_time_zone(
    spark, configure, odd_dir, name
):
    configure("spark.sql.session.timeZone", "America/New_York")
    result_rows = assert_matches_sql(
        QUERIES[name](spark, odd_dir), get_reference_sql(QUERIES[name]), odd_dir
    )
    assert result_rows, "the odd tables should give every query something to return"


@pytest.mark.parametrize("name", ORDERED_QUERIES)
def test_matches_sql_when_keys_span_multiple_slices(spark, configure, odd_dir, name):
    configure(SLICE_ROWS_SETTING, 3)
    configure("spark.sql.session.timeZone", "America/New_York")
    assert_matches_sql(
        QUERIES[name](spark, odd_dir), get_reference_sql(QUERIES[name]), odd_dir
    )


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, empty_dir), get_reference_sql(QUERIES[name]), empty_dir
    )


@pytest.mark.parametrize("name", WITHOUT_SQL)
def test_returns_no_rows_on_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []


@pytest.mark.parametrize(
    "other", [[(1, 2.01)], [(1, None)], [(2, 2.0)], [(1, 2.0)] * 2, []]
)
def test_assert_same_rows_raises_on_mismatch(other):
    with pytest.raises(AssertionError):
        assert_same_rows([(1, 2.0)], other)
