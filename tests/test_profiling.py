"""Tests for daily profiling: edge-case values and the volume of data each task holds."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import lit, to_date

from tests.comparison import collect_sorted_rows
from tests.executed import get_max_plan_metric
from tillwatch.operators.profiling import PROFILE_TASK_BYTES, daily_profile
from tillwatch.plans import fraud
from tillwatch.queries.inputs import table_paths


def test_profile_counts_nulls_duplicates_and_edge_cases_across_types(spark):
    # Synthetic rows with deliberately blank and padded strings.
    first_ts = datetime(2024, 2, 1)
    later_ts = datetime(2024, 2, 4)
    nan = float("nan")
    rows = [
        (1, first_ts, 0.0, "", "a"),
        (1, first_ts, -0.0, "  ", "a"),
        (2**62, first_ts.replace(microsecond=1), nan, " a", None),
        (2**62 + 1, first_ts, -nan, "\ta", "A"),
        (None, later_ts, None, None, "a "),
        (3, None, float("inf"), "a", "a"),
    ]
    feed_df = spark.createDataFrame(
        rows, "id long, ts timestamp_ntz, x double, a string, b string"
    )
    profile_df = daily_profile(feed_df, to_date("ts"))
    stats = {row[:2]: row[2:] for row in collect_sorted_rows(profile_df)}
    assert len(stats) == 15
    assert stats[date(2024, 2, 1), "id"] == (4, 0, 0, 0, 3, None)
    assert stats[date(2024, 2, 1), "ts"] == (4, 0, 0, 0, 2, None)
    assert stats[date(2024, 2, 1), "x"] == (4, 0, 0, 0, 2, None)
    assert stats[date(2024, 2, 1), "a"] == (4, 0, 2, 1, 4, None)
    assert stats[date(2024, 2, 1), "b"] == (4, 1, 0, 0, 2, None)
    assert stats[date(2024, 2, 4), "id"] == (1, 1, 0, 0, 0, 2)
    assert stats[date(2024, 2, 4), "b"] == (1, 0, 0, 1, 1, 2)
    assert stats[None, "ts"] == (1, 1, 0, 0, 0, None)
    assert daily_profile(feed_df.limit(0), to_date("ts")).collect() == []


def test_aggregation_size_does_not_scale_with_column_count(spark):
    feed_df = spark.range(1000).selectExpr(
        "id", "id / 2 AS half", "string(id) AS label"
    )
    profile_df = daily_profile(feed_df, lit(date(2024, 2, 1)))
    assert get_max_plan_metric(profile_df, "HashAggregate", "numOutputRows") == 1000


def test_feed_quality_caps_task_sizes_and_restores_them_on_failure(
    spark, odd_dir, configure, monkeypatch
):
    split_size_key, coalesce_size_key = PROFILE_TASK_BYTES
    configure(split_size_key, "1g")
    configure(coalesce_size_key, "1k")
    sizes_during_write = []

    def capture_sizes_and_fail(*_):
        sizes_during_write.extend(
            int(spark.conf.get(key)) for key in PROFILE_TASK_BYTES
        )
        raise OSError

    monkeypatch.setattr(fraud, "write_table", capture_sizes_and_fail)
    with pytest.raises(OSError):
        fraud.feed_quality(
            spark,
            *table_paths(odd_dir, "card_transactions", "bank_transactions"),
            "out"
        )
    assert sizes_during_write == [PROFILE_TASK_BYTES[split_size_key], 1024]
    assert [spark.conf.get(key) for key in PROFILE_TASK_BYTES] == ["1g", "1k"]
