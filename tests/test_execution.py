"""Check Spark physical plans for unnecessary scans, shuffles and broadcasts."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from tillwatch.operators.frames import lookup
from tillwatch.operators.fraud import daily_fraud, recent_fraud_predicate
from tillwatch.operators.graph import edges_by
from tillwatch.operators.slicing import SLICE_ROWS_SETTING
from tillwatch.operators.validation import parse_card_exports, parse_sales_uploads
from tillwatch.queries.catalog import QUERIES
from tillwatch.queries.inputs import read_bank_transactions
from tillwatch.sources.readers import read_table


@pytest.fixture
def plan_of(configure, capsys):
    configure("spark.sql.maxMetadataStringLength", 1000)

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name, columns",
    [
        ("daily_fraud", "ts amount is_fraud"),
        ("merchant_fraud", "amount merchant is_fraud"),
        ("running_balance", "tx_id ts account_id amount"),
        ("account_velocity", "tx_id ts account_id amount"),
        ("flag_device_change", "tx_id ts account_id device_id"),
        ("amount_outliers", "tx_id account_id channel amount"),
    ],
)
def test_query_prunes_columns_and_shuffles_once(spark, odd_dir, plan_of, name, columns):
    plan = plan_of(QUERIES[name](spark, odd_dir))
    [read_schema] = re.findall(
        r"_transactions\.parquet.*ReadSchema: struct<(.*)>", plan
    )
    assert re.findall(r"(\w+):", read_schema) == columns.split()
    assert plan.count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize(
    "name",
    [
        "marketing_lag_correlation",
        "robust_marketing_fit",
        "sales_payload",
        "sales_range_moving_average",
        "sales_report",
        "sales_reporting_gaps",
        "smoothed_sales_trend",
    ],
)
def test_store_series_are_deduplicated_and_analysed_in_one_shuffle(
    spark, odd_dir, plan_of, name
):
    assert plan_of(QUERIES[name](spark, odd_dir)).count("Exchange") == 1


@pytest.mark.parametrize(
    "name, step",
    [
        ("top_accounts", "TakeOrderedAndProject"),
        ("recent_fraud_points", r"PushedFilters: .*EqualTo\(is_fraud,1\)"),
        ("daily_review_queue", "WindowGroupLimit .* Partial"),
        ("top_growth_stores", "WindowGroupLimit .* Partial"),
    ],
)
def test_rankings_discard_rows_before_the_shuffle(spark, odd_dir, plan_of, name, step):
    assert re.search(step, plan_of(QUERIES[name](spark, odd_dir)))


def test_recent_fraud_predicate_is_pushed_down_and_prunes_older_days(
    spark, odd_dir, plan_of
):
    transactions_df = read_bank_transactions(spark, odd_dir)
    recent_df = transactions_df.filter(
        recent_fraud_predicate(daily_fraud(transactions_df), k=10)
    )
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(ts,", plan_of(recent_df))
    assert (
        10
        <= recent_df.filter("is_fraud = 1").count()
        < transactions_df.filter("is_fraud = 1").count() / 2
    )


@pytest.mark.parametrize(
    "name", ["risk_score", "customer_fraud_exposure", "same_store_growth"]
)
def test_growing_tables_respect_broadcast_threshold(
    spark, odd_dir, configure, plan_of, name
):
    configure("spark.sql.autoBroadcastJoinThreshold", 1)
    assert "Broadcast" not in plan_of(QUERIES[name](spark, odd_dir))


@pytest.mark.parametrize(
    "parse, table",
    [(parse_card_exports, "card_export_lines"), (parse_sales_uploads, "sales_uploads")],
)
def test_filtering_parsed_text_does_not_parse_it_again(
    spark, odd_dir, plan_of, parse, table
):
    parsed_df = parse(read_table(spark, odd_dir, table))
    valid_df = parsed_df.filter("status = 'ok'")
    assert plan_of(valid_df).count("regexp_extract_all") == 1


def test_lookup_uses_skew_join_between_aggregations_on_join_key(
    spark, configure, plan_of
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    skewed_df = spark.range(0, 50_000, numPartitions=8).selectExpr(
        "id", "if(id % 4 > 0, 0, id) AS key"
    )
    joined_df = (
        lookup(skewed_df, skewed_df.groupBy("key").count(), "key")
        .groupBy("key")
        .sum("id", "count")
    )
    assert len(joined_df.collect()) == 12_500
    assert "skew=true" in plan_of(joined_df)


def test_disabling_broadcast_adds_no_transaction_scans_or_shuffles(
    spark, odd_dir, configure, plan_of
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    assert (
        plan_of(QUERIES["bank_fraud_payload"](spark, odd_dir)).count(
            "bank_transactions"
        )
        == 1
    )
    # One shuffle for the transactions and one for the accounts.
    assert plan_of(QUERIES["running_balance"](spark, odd_dir)).count("Exchange") == 2


def test_message_passing_shuffles_values_but_not_cached_edges(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(SLICE_ROWS_SETTING, 100)
    edges_df = spark.range(3000).selectExpr(
        "if(id < 2000, 0, id) AS source", "id AS target"
    )
    with edges_by(edges_df, "source") as send_messages:
        messages_df = send_messages(
            spark.range(3000).selectExpr("id AS source", "-id AS value")
        )
        partition_counts_df = (
            messages_df.filter("source = 0").groupBy(spark_partition_id()).count()
        )
        assert (
            messages_df.count() == 3000
            and max(count for _, count in partition_counts_df.collect()) < 1000
        )
        join_node = (
            messages_df._jdf.queryExecution().executedPlan().initialPlan().child()
        )
        assert re.match(
            r"(Filter.*\n.*)?InMemoryTableScan", join_node.left().toString()
        )
