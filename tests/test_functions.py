"""Unit tests for column expressions on hand-picked values."""

import csv
import math
import random
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from tillwatch.functions import csv_text, formats, geo, money, rates, times


@pytest.fixture
def evaluate(spark):
    """Return a helper that applies a column function to rows and collects the results in order."""

    def apply(column_fn, schema, *rows):
        tuples = [row if isinstance(row, tuple) else (row,) for row in rows]
        df = spark.createDataFrame(tuples, schema)
        return [row[0] for row in df.select(column_fn(*map(col, df.columns))).collect()]

    return apply


def test_sum_money_is_exact(evaluate):
    assert evaluate(money.sum_money, "amount double", 0.1, 0.2, None) == [0.3]
    assert evaluate(money.sum_money, "amount double", 9e12, 0.01, -9e12) == [0.01]
    assert evaluate(money.sum_money, "amount double", None) == [0.0]


def test_half_up_and_half_even_differ_on_ties(evaluate):
    counts = ("part long, whole long", (1, 32), (1, 4000), (2, 3), (0, 0))
    assert evaluate(rates.rate_half_up, *counts) == [3.13, 0.03, 66.67, 0.0]
    assert evaluate(rates.rate_half_even, *counts) == [3.12, 0.03, 66.67, 0.0]


def test_half_even_matches_python_round_with_frequent_ties(evaluate):
    pairs = [
        (count, total)
        for total in (32, 160, 800, 4000, 20000)
        for count in range(total + 1)
    ]
    expected = [round(count / total * 100, 2) for count, total in pairs]
    assert evaluate(rates.rate_half_even, "part long, whole long", *pairs) == expected


def test_format_usd_supports_report_and_dashboard_styles(evaluate):
    amounts = ("amount double", 1234.5, -1.0, 2.5, -6.5, -0.4, None)
    expected_report = ["$1,234.50", "$-1.00", "$2.50", "$-6.50", "$-0.40", None]
    assert evaluate(formats.format_usd, *amounts) == expected_report
    expected_dashboard = ["$1,235", "-$1", "$3", "-$7", "$0", None]
    assert (
        evaluate(lambda amount: formats.format_usd(amount, 0), *amounts)
        == expected_dashboard
    )


def test_metrics_have_fixed_decimals_and_no_commas(evaluate):
    values = ("value double", 0.0533, 1234.5, None)
    assert evaluate(lambda v: formats.format_metric(v, 2), *values) == [
        "0.05",
        "1234.50",
        None,
    ]
    percentages = evaluate(lambda v: formats.format_metric(v, 1, percent=True), *values)
    assert percentages == ["5.3%", "123450.0%", None]


def test_channel_labels_drop_trailing_zeros(evaluate):
    rows = [("pos", 2.5), ("atm", 5.0), (None, 0.0), ("wire", 100.0)]
    labels = evaluate(formats.channel_label, "channel string, rate double", *rows)
    assert labels == ["pos (2.5%)", "atm (5%)", "null (0%)", "wire (100%)"]


def test_parse_timestamp_requires_valid_date_and_exact_format(evaluate):
    invalid = [
        "2023-02-29 00:00:00",
        "0000-01-01 00:00:00",
        "2024-01-01 00:00:00\n",
        "2024-01-01",
    ]
    parsed = evaluate(
        times.parse_timestamp, "text string", "2024-02-29 23:59:59", *invalid
    )
    assert parsed == [datetime(2024, 2, 29, 23, 59, 59), None, None, None, None]


def test_time_functions_are_unaffected_by_dst_gap(evaluate, configure):
    configure("spark.sql.session.timeZone", "America/New_York")
    gap_ts = datetime(2024, 3, 10, 2, 30, 0, 999_999)
    assert evaluate(times.timestamp_label, "ts timestamp_ntz", gap_ts) == [
        "2024-03-10 02:30:00"
    ]
    assert evaluate(times.week_start, "ts timestamp_ntz", gap_ts) == [date(2024, 3, 4)]
    assert evaluate(times.epoch_micros, "ts timestamp_ntz", gap_ts) == [
        1_710_037_800_999_999
    ]
    interval = (datetime(2024, 3, 10, 1, 30), datetime(2024, 3, 10, 3, 30, 0, 1))
    seconds = evaluate(
        times.seconds_between, "a timestamp_ntz, b timestamp_ntz", interval
    )
    assert seconds == [7200.000001]


def test_month_index_handles_year_rollover(evaluate):
    def next_month(month):
        return times.month_from_index(times.month_to_index(month) + 1)

    assert evaluate(next_month, "month string", "2023-12", "0001-01") == [
        "2024-01",
        "0001-02",
    ]


def test_haversine_handles_known_antipodal_and_null_coordinates(evaluate):
    schema = "a double, b double, c double, d double"
    point_pairs = [
        (40.71, -74.0, 34.05, -118.24),
        (40.71, -74.0, 48.85, 2.35),
        (1.0, None, 2.0, 3.0),
    ]
    assert evaluate(geo.haversine_km, schema, *point_pairs) == pytest.approx(
        [3936.06, 5837.141, None]
    )
    antipodes = [(lat / 10, 10.0, -lat / 10, -170.0) for lat in range(900)]
    assert evaluate(geo.haversine_km, schema, *antipodes) == pytest.approx(
        [6371 * math.pi] * 900
    )


def test_csv_fields_matches_stdlib_csv_reader(evaluate):
    rng = random.Random(0)

    def generate_field():
        text = "".join(rng.choices(',"é \t😀x', k=rng.randrange(5)))
        is_unquoted = not set(text) & set(',"') and rng.random() < 0.7
        return text if is_unquoted else '"' + text.replace('"', '""') + '"'

    lines = [
        ",".join(generate_field() for _ in range(rng.randint(2, 5))) for _ in range(500)
    ]
    expected = [
        [text.strip(" ") for text in row] for row in csv.reader(lines, strict=True)
    ]
    assert evaluate(csv_text.csv_fields, "line string", *lines) == expected


def test_csv_fields_returns_null_for_malformed_quoting(evaluate):
    # Synthetic lines with malformed quoting.
    lines = ['a,"b', 'a"b,c', '"a"b,c', 'a, "b"', '"a" ,b', '"' + 'x""' * 50_000]
    assert evaluate(csv_text.csv_fields, "line string", *lines) == [None] * len(lines)
