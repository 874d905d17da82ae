"""Test sales statistics, fits, reports and page data against known values and Python references."""

import bisect
import itertools
import json
import re
import statistics

import pytest
from pyspark.errors import PySparkException

from tests import known_year
from tests.comparison import assert_same_rows, collect_sorted_rows
from tillwatch.operators import regression, report, sales, trends
from tillwatch.queries import dashboards, marketing
from tillwatch.sources.readers import read_table, conform_to_schema
from tillwatch.sources.schemas import SALES_SERIES


@pytest.fixture
def raw_year(spark):
    return conform_to_schema(spark, known_year.MONTHLY_SALES[::-1], SALES_SERIES)


@pytest.fixture
def odd_series(odd_rows):
    """Return valid ``(month, spend, online, in-store, total)`` edge-case rows for each store."""
    series = {}
    for store, month, *amounts in {
        tuple(row.values()) for row in odd_rows["monthly_sales"]
    }:
        if None not in amounts and re.fullmatch(r"\d{4}-(0[1-9]|1[0-2])", month):
            total = round(amounts[1] + amounts[2], 2)
            bisect.insort(series.setdefault(store, []), (month, *amounts, total))
    return series


def test_sales_report_matches_known_values(raw_year):
    lines = [
        text
        for _, text in collect_sorted_rows(
            report.sales_report(raw_year), "line_no", "text"
        )
    ]
    assert [line for line in lines if line.startswith("#")] == [
        "# Sales report",
        "## Key metrics",
        "## Marketing and sales",
        "## Growth by month",
        "## Online share",
    ]
    assert [line.split(": ")[1] for line in lines if line.startswith("- ")] == [
        *[
            "$16,666.67",
            "$40,416.67",
            "$32,250.00",
            "$72,666.67",
            "$74,250.00",
            "$9,230.22",
        ],
        *["0.977", "2.60", "$29,366.83"],
        *[
            "-5.0%",
            "15.8%",
            "-2.3%",
            "16.3%",
            "5.3%",
            "5.1%",
            "-4.8%",
            "-2.5%",
            "-4.5%",
            "-3.4%",
        ],
        *["22.5%", "22.5% in 2023-12", "55.5%", "57.0% in 2023-06"],
    ]
    assert "- 2023-01 to 2023-02: -5.0%" in lines


def test_moving_average_resets_per_range_but_regression_does_not(raw_year):
    range_df = trends.range_moving_averages(sales.valid_sales(raw_year)).filter(
        "range_name = '3m'"
    )
    averages = [
        row[1] for row in collect_sorted_rows(range_df, "position", "moving_average")
    ]
    assert averages == pytest.approx([73500, 72250, 77166.67])
    assert range_df.filter("month = '2023-12'").first().fitted_sales == pytest.approx(
        86522.613065
    )


@pytest.mark.parametrize(
    "level_weight, trend_weight", [(0.5, 0.25), (0.01, 0.9), (1.0, 0.0)]
)
def test_smoothing_long_series_matches_recurrence(spark, level_weight, trend_weight):
    months = [
        (f"{1800 + n // 12}-{n % 12 + 1:02}", 1000.0 + n * n % 977) for n in range(3000)
    ]
    level, trend, expected = months[0][1], 0.0, []
    for month, total in months:
        level_delta = (
            level_weight * total + (1 - level_weight) * (level + trend) - level
        )
        level = level + level_delta
        trend = trend_weight * level_delta + (1 - trend_weight) * trend
        expected.append((month, level, trend))
    sales_df = spark.createDataFrame(months, ["month", "total_sales"])
    smoothed_df = trends.smoothed_trend(sales_df, (), level_weight, trend_weight)
    assert_same_rows(smoothed_df.select("month", "level", "trend"), expected)


def test_constant_x_gives_zero_slope_when_lenient_and_raises_when_strict(spark):
    points_df = spark.createDataFrame(
        [(0.1, 2.0), (0.1, 4.0)] * 21, "x double, y double"
    )
    assert collect_sorted_rows(regression.linear_fit_lenient(points_df, "x", "y")) == [
        (0.0, 3.0)
    ]
    assert collect_sorted_rows(regression.pearson_correlation(points_df, "x", "y")) == [
        (None,)
    ]
    assert collect_sorted_rows(
        regression.linear_fit_lenient(points_df.limit(0), "x", "y")
    ) == [(None, None)]
    for degenerate_df in (points_df, points_df.limit(0)):
        with pytest.raises(PySparkException, match="x never varies"):
            regression.linear_fit_strict(degenerate_df, "x", "y").collect()


def test_tied_growth_picks_earliest_month(spark):
    rows = [
        ("2024-01", 1.0, 0.1, 0.2),
        ("2024-02", 1.0, 0.9, 0.0),
        ("2024-04", 1.0, 2.0, 0.7),
    ]
    sales_df = sales.valid_sales(conform_to_schema(spark, rows, SALES_SERIES))
    assert collect_sorted_rows(sales.best_growth_month(sales_df)) == [("2024-02", 2.0)]


def expected_metrics(monthly_rows):
    months, spend, online, in_store, total = zip(*monthly_rows)
    slope, intercept = statistics.linear_regression(spend, total)
    growth = [
        (month, round((current - previous) / previous, 12) if previous else None)
        for month, previous, current in zip(months[1:], total, total[1:])
    ]
    shares = [
        (month, round(o / t, 12)) for month, o, t in zip(months, online, total) if t
    ]
    summary_metrics = {
        "mean_spend": statistics.mean(spend),
        "mean_online": statistics.mean(online),
        "mean_in_store": statistics.mean(in_store),
        "mean_total": statistics.mean(total),
        "median_total": statistics.median(total),
        "stddev_total": statistics.stdev(total),
        "correlation": (
            statistics.correlation(spend, total) if len(set(total)) > 1 else None
        ),
        "slope": slope,
        "intercept": intercept,
        "mean_share": statistics.mean(share for _, share in shares) if shares else None,
    }

    def find_best_month(monthly_values):
        non_null_pairs = [pair for pair in monthly_values if pair[1] is not None]
        return max(non_null_pairs, key=lambda pair: pair[1], default=(None, None))

    return [
        *[(metric, None, value) for metric, value in summary_metrics.items()],
        *[("growth", *pair) for pair in growth],
        ("best_growth", *find_best_month(growth)),
        ("best_share", *find_best_month(shares)),
    ]


def test_report_metrics_match_python_reference(spark, odd_dir, odd_rows, odd_series):
    expected = []
    for store in {row["store_id"] for row in odd_rows["monthly_sales"]}:
        input_months = {
            row["month"]
            for row in odd_rows["monthly_sales"]
            if row["store_id"] == store
        }
        valid_rows = odd_series.get(store, [])
        is_rejected = (
            len(valid_rows) < len(input_months)
            or len({row[1] for row in valid_rows}) == 1
        )
        metrics = (
            [("refused", None, None)] if is_rejected else expected_metrics(valid_rows)
        )
        expected += [(store, *metric) for metric in metrics]
    stats_df = report.report_figures(
        read_table(spark, odd_dir, "monthly_sales"), sales.BY_STORE
    )
    actual = collect_sorted_rows(report.report_metrics(stats_df, sales.BY_STORE))
    assert_same_rows([row[:4] for row in actual], expected)

    templates = {
        "correlation": "{:.3f}",
        "slope": "{:.2f}",
        "growth": "{:.1%}",
        "share": "{:.1%}",
    }
    for _, metric, _, value, formatted in actual:
        template = templates.get(metric.split("_")[-1], "${:,.2f}")
        assert formatted == (None if value is None else template.format(value))


def test_written_reports_preserve_line_order(spark, odd_dir):
    lines = collect_sorted_rows(
        dashboards.sales_report(spark, odd_dir), "store_id", "line_no", "text"
    )
    expected = [
        (store, "\n".join(text for _, _, text in group))
        for store, group in itertools.groupby(lines, key=lambda line: line[0])
    ]
    assert len(expected) > 10
    assert collect_sorted_rows(dashboards.write_report(spark, odd_dir)) == expected


def test_robust_fit_is_within_tolerance_of_brute_force_optimum(
    spark, odd_dir, odd_series
):
    fits = {
        row.store_id: row
        for row in marketing.robust_marketing_fit(spark, odd_dir).collect()
    }
    for store, monthly_rows in odd_series.items():
        points = [(row[1], row[4]) for row in monthly_rows]
        if len(points) < 6 or len({x for x, _ in points}) == 1:
            assert store not in fits
            continue

        def compute_mae(slope, intercept, points=points):
            return statistics.fmean(abs(y - slope * x - intercept) for x, y in points)

        min_mae = min(
            compute_mae(slope := (y2 - y1) / (x2 - x1), y1 - slope * x1)
            for (x1, y1), (x2, y2) in itertools.combinations(points, 2)
            if x2 != x1
        )
        fit = fits[store]
        ols_fit = statistics.linear_regression(*zip(*points))
        assert fit.mean_abs_error == pytest.approx(
            compute_mae(fit.slope, fit.intercept), abs=1e-9
        )
        assert fit.mean_abs_error <= min_mae * (1 + regression.ROBUST_TOLERANCE) + 1e-9
        assert fit.least_squares_slope == pytest.approx(ols_fit.slope, abs=1e-9)
        assert fit.least_squares_error == pytest.approx(compute_mae(*ols_fit), abs=1e-9)


def test_page_json_round_trips_and_escapes_closing_tags(
    spark, odd_dir, odd_rows, odd_series
):
    store_names = {row["store_id"]: row["store_name"] for row in odd_rows["stores"]}
    pages = {
        row.store_id: row
        for row in dashboards.sales_page_data_job(spark, odd_dir).collect()
    }
    varying_spend_stores = {
        store for store, months in odd_series.items() if len({m[1] for m in months}) > 1
    }
    assert set(pages) == varying_spend_stores
    assert any(
        "🍵" in page.page_json and "<\\/script>" in page.page_json
        for page in pages.values()
    )
    for store, page in pages.items():
        months, spend, online, in_store, total = map(list, zip(*odd_series[store]))
        slope, intercept = statistics.linear_regression(spend, total)
        assert "</" not in page.page_json
        assert page[1:5] == (store_names.get(store), len(months), months[0], months[-1])
        assert json.loads(page.page_json) == {
            "store_name": store_names.get(store),
            "months": months,
            "total_sales": total,
            "online_sales": online,
            "in_store_sales": in_store,
            "marketing_spend": spend,
            "scatter_points": [{"x": x, "y": y} for x, y in zip(spend, total)],
            "regression_points": [
                {"x": x, "y": pytest.approx(slope * x + intercept)} for x in spend
            ],
        }


def test_html_safe_json_round_trips(spark, odd_dir, odd_rows):
    json_rows = collect_sorted_rows(dashboards.embeddable_json(spark, odd_dir))
    assert not any("</" in text or "<!--" in text for _, text in json_rows)
    assert [
        {"store_id": store, **json.loads(text)} for store, text in json_rows
    ] == odd_rows["stores"]
