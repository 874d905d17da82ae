"""Test sliced windows, medians and lookbacks against Python reference implementations."""

import random
import statistics
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, spark_partition_id, when

from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.executed import get_executed_plan_nodes
from tillwatch.operators import slicing
from tillwatch.operators.lookback import AsOf, add_lookback_values
from tillwatch.operators.ranking import with_median
from tillwatch.operators.timeline import (
    PRECEDING_FRAME,
    UNBOUNDED_FRAME,
    Timeline,
    max_of,
    min_of,
    row_count,
    sum_of,
)

START = datetime(2024, 1, 1)
EVENTS_SCHEMA = "key string, ts timestamp_ntz, id long, value long"


@pytest.fixture(scope="module")
def rows():
    """Return distinct rows in timeline order with a hot key, a null key, many ties and null values."""
    rng = random.Random(3)
    minutes = sorted(rng.choice([5, rng.randrange(40)]) for _ in range(300))
    return [
        (
            rng.choice(["large", "large", None, f"k{rng.randrange(120)}"]),
            None if row_id < 20 else START + timedelta(minutes=minute),
            row_id,
            rng.choice([None, rng.randint(-9, 9), rng.randint(-9, 9)]),
        )
        for row_id, minute in enumerate(minutes)
    ]


def create_shuffled_df_with_duplicates(spark, rows):
    """Create a DataFrame from the rows in random order, with duplicates added."""
    input_rows = rows + rows[::7] + [rows[100]] * 30
    return spark.createDataFrame(
        random.Random(4).sample(input_rows, len(input_rows)), EVENTS_SCHEMA
    )


def aggregate_or_none(agg_func, rows):
    values = [row[3] for row in rows if row[3] is not None]
    return agg_func(values) if values else None


@pytest.mark.parametrize("by", [["key"], []])
@pytest.mark.parametrize("slice_rows", [1, 7, 40, 1000])
def test_running_aggregates_match_python_reference(
    spark, configure, rows, by, slice_rows
):
    configure(slicing.SLICE_ROWS_SETTING, slice_rows)
    timeline = Timeline.of(
        create_shuffled_df_with_duplicates(spark, rows),
        by,
        ["ts", "id"],
        previous=["value"],
    ).add(
        place=row_count(),
        total=sum_of("value"),
        peak=max_of("value", PRECEDING_FRAME),
        lowest=min_of("value", UNBOUNDED_FRAME),
        size=row_count(UNBOUNDED_FRAME),
    )
    expected = []
    for row in rows:
        group = [other for other in rows if not by or other[0] == row[0]]
        preceding = group[: group.index(row)]
        previous_value = preceding[-1][3] if preceding else None
        running = (
            len(preceding) + 1,
            aggregate_or_none(sum, [*preceding, row]),
            aggregate_or_none(max, preceding),
        )
        expected.append(
            (*row, previous_value, *running, aggregate_or_none(min, group), len(group))
        )
    assert_same_rows(timeline.rows, expected)


def test_medians_are_exact(spark, either_slicing, rows):
    non_null_rows = [row for row in rows if row[3] is not None]
    timeline = with_median(
        Timeline.of(
            create_shuffled_df_with_duplicates(spark, non_null_rows),
            ["key"],
            ["value", "id"],
        ),
        "median",
    )
    expected = [
        (
            key,
            aggregate_or_none(
                statistics.median, [row for row in non_null_rows if row[0] == key]
            ),
        )
        for key in {row[0] for row in non_null_rows}
    ]
    assert_same_rows(timeline.rows.select("key", "median").distinct(), expected)


def test_lookback_matches_python_reference(spark, either_slicing, rows):
    timestamped_rows = [row for row in rows if row[1] is not None]
    delay = timedelta(minutes=5)
    lookbacks = {
        "now": AsOf(timedelta(0), sum_of("value")),
        "then": AsOf(delay, max_of("value")),
    }
    result_df = add_lookback_values(
        create_shuffled_df_with_duplicates(spark, timestamped_rows),
        ["key"],
        ["id"],
        lookbacks,
    )
    expected = []
    for key, ts, row_id, _ in timestamped_rows:
        group = [other for other in timestamped_rows if other[0] == key]
        previous_ts = max(
            (other[1] for other in group if other[2] < row_id), default=None
        )
        current_sum = aggregate_or_none(
            sum, [other for other in group if other[1] <= ts]
        )
        lagged_max = aggregate_or_none(
            max, [other for other in group if other[1] <= ts - delay]
        )
        expected.append((row_id, previous_ts, current_sum, lagged_max))
    assert (
        collect_sorted_rows(result_df, "id", "previous_ts", "now", "then") == expected
    )


@pytest.mark.parametrize("slice_rows", [1, 16, 1000])
def test_exclusive_lookback_matches_python_reference(
    spark, configure, rows, slice_rows
):
    configure(slicing.SLICE_ROWS_SETTING, slice_rows)
    timestamped_rows = [row for row in rows if row[1] is not None]
    # Repeat some IDs at and just past a lookback boundary relative to their first row.
    epsilon = timedelta(microseconds=1)
    interval = timedelta(minutes=5)
    timestamped_rows += [
        (k, ts + delay, n, v)
        for k, ts, n, v in timestamped_rows[::9]
        for delay in (epsilon, interval + epsilon)
    ]
    delays = {"now": epsilon, "then": interval + epsilon}
    lookbacks = {name: AsOf(delay, sum_of("value")) for name, delay in delays.items()}
    result_df = add_lookback_values(
        create_shuffled_df_with_duplicates(spark, timestamped_rows),
        ["key"],
        ["id"],
        lookbacks,
    )

    def sum_as_of(key, cutoff):
        return aggregate_or_none(
            sum,
            [
                other
                for other in timestamped_rows
                if other[0] == key and other[1] <= cutoff
            ],
        )

    expected = [
        (*row, *[sum_as_of(row[0], row[1] - delay) for delay in delays.values()])
        for row in timestamped_rows
    ]
    assert_same_rows(result_df.drop("previous_ts"), expected)


@pytest.mark.parametrize(
    "seconds, slices", [("id", 2), ("0", 3)], ids=["spread", "one instant"]
)
def test_lookback_shuffles_each_row_once_per_target_slice(
    spark, configure, seconds, slices
):
    configure(slicing.SLICE_ROWS_SETTING, 500)
    ts_expr = f"timestamp_ntz'2024-01-01' + make_dt_interval(0, 0, 0, {seconds}) AS ts"
    df = spark.range(6000).selectExpr("id", "id % 2 AS key", ts_expr)
    delays = {"now": timedelta(microseconds=1), "then": timedelta(hours=1)}
    lookbacks = {name: AsOf(delay, max_of("ts")) for name, delay in delays.items()}
    result_df = add_lookback_values(df, ["key"], ["id"], lookbacks).drop("previous_ts")
    exchanges = get_executed_plan_nodes(result_df, "Exchange")
    shuffled_records = sum(
        node.metrics().apply("shuffleRecordsWritten").value() for node in exchanges
    )
    assert 6000 < shuffled_records < 6000 * (slices + 0.1)
    partition_stats_df = result_df.groupBy(spark_partition_id()).agg(
        count("*").alias("rows"), F.max("then")
    )
    assert max(partition.rows for partition in partition_stats_df.collect()) < 3000


@pytest.mark.parametrize(
    "crowd",
    [["key"], ["key", "at"], ["key", "at", "id"]],
    ids=["one key", "one instant", "copies of one row"],
)
def test_slice_size_is_bounded_for_skewed_data(spark, configure, crowd):
    configure(slicing.SLICE_ROWS_SETTING, 500)
    df = spark.range(60_000).withColumns(
        {"key": col("id") % 997, "at": col("id") % 5003}
    )
    is_skewed = col("id") % 2 == 0
    df = df.withColumns(
        {name: when(is_skewed, -1).otherwise(col(name)) for name in crowd}
    )
    timeline = Timeline.of(df, ["key"], ["at", "id"])
    max_slice_rows = (
        timeline.sliced.groupBy("key", slicing.SLICE_COL)
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_slice_rows < 1500
    assert timeline.cuts.heavy_copies == ("id" in crowd)


def test_slice_boundary_count_is_capped_for_large_input(spark, configure):
    configure(slicing.SLICE_ROWS_SETTING, 1)
    timeline = Timeline.of(spark.range(500_000), [], ["id"], previous=["id"]).add(
        place=row_count()
    )
    assert slicing.MAX_CUTS / 4 < len(timeline.cuts.positions) < slicing.MAX_CUTS
    is_correct = (col("place") == col("id") + 1) & (col("previous_id") == col("id") - 1)
    assert timeline.rows.agg(count("*"), count_if(is_correct)).first() == (
        500_000,
        499_999,
    )


def test_small_groups_need_one_shuffle_and_no_join(spark, rows, capsys):
    timeline = Timeline.of(
        create_shuffled_df_with_duplicates(spark, rows), ["key"], ["ts", "id"]
    ).add(total=sum_of("value"))
    timeline.add(peak=max_of("total")).rows.explain()
    plan = capsys.readouterr().out
    assert (plan.count("Exchange"), plan.count("Sort "), plan.count("Join")) == (
        1,
        1,
        0,
    )
