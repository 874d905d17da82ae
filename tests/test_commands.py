"""End-to-end tests for the CLI commands that write dashboards, reports and risk scores."""

import json
import re

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tests import known_year
from tests.comparison import collect_sorted_rows
from tillwatch import cli

DAILY_ARRAY_FIELDS = [
    "dates",
    "tx_count",
    "fraud_count",
    "fraud_rate",
    "total_amount",
    "fraud_amount",
]

# Synthetic card transactions, one with a malformed timestamp.
CARD_CSV = """is_fraud,amount,timestamp,channel,merchant
0,100,2023-03-01 00:00:00,pos,M01
1,400.5,2023-03-01 05:59:59,ecom,"M, ""2"" "
1,7,yesterday,ecom,""
"""


@pytest.fixture
def run(spark, monkeypatch):
    """Return a CLI runner that uses the test Spark session and takes options as keyword arguments."""
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)

    def run_command(name, *flags, **options):
        option_pairs = [
            (f"--{key.replace('_', '-')}", str(value)) for key, value in options.items()
        ]
        cli.main([name, *flags, *[arg for pair in option_pairs for arg in pair]])

    return run_command


def write_csv(path, header, rows):
    path.write_text("".join(",".join(map(str, row)) + "\n" for row in [header, *rows]))
    return path


@pytest.fixture
def stores_csv(tmp_path):
    """Write a sales CSV: store 1 is valid; 2 has an invalid month, 3 a missing value, 4 constant spend."""
    rows = [
        (*month, store_id)
        for store_id in (1, 2, 3)
        for month in known_year.MONTHLY_SALES
    ]
    rows += [("2023-14", 1, 2, 3, 2), ("2024-01", 1, "", 3, 3), ("2024-01", 1, 2, 3, 4)]
    return write_csv(tmp_path / "stores.csv", (*known_year.HEADER, "store_id"), rows)


@pytest.mark.parametrize("job", cli.JOBS, ids=lambda job: job.__name__)
def test_every_job_has_a_command_with_help(job, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([job.__name__.replace("_", "-"), "--help"])
    assert exc_info.value.code == 0 and "--output" in capsys.readouterr().out


def test_sales_dashboard_writes_one_file_for_single_series(run, tmp_path):
    source = write_csv(
        tmp_path / "year.csv", known_year.HEADER, known_year.MONTHLY_SALES[::-1]
    )
    run("sales-dashboard", input=source, output=tmp_path / "site" / "data.json")
    payload = json.loads((tmp_path / "site" / "data.json").read_text())
    assert {name: values[0] for name, values in payload.items()} == {
        "months": "2023-01-01 00:00:00",
        "total_sales": 60000,
        "online_sales": 32000,
        "in_store_sales": 28000,
        "marketing_spend": 12000,
        "scatter_points": {"x": 12000, "y": 60000},
        "regression_points": {
            "x": 12000,
            "y": pytest.approx(60542.71356783919, rel=1e-12),
        },
    }
    assert {len(values) for values in payload.values()} == {12}


def test_sales_dashboard_quarantines_invalid_rows_and_overwrites_output(
    run, spark, stores_csv, tmp_path
):
    for _ in range(2):
        run("sales-dashboard", input=stores_csv, output=tmp_path / "charts")
    charts_df = spark.read.json(str(tmp_path / "charts")).selectExpr(
        "store_id", "size(months)"
    )
    assert collect_sorted_rows(charts_df) == [(1, 12), (2, 12), (3, 12), (4, 1)]
    quarantined_df = spark.read.parquet(str(tmp_path / "charts_set_aside"))
    assert collect_sorted_rows(quarantined_df, "store_id", "problem") == [
        (2, "bad_month"),
        (3, "missing_figure"),
    ]


def test_sales_report_lists_rejected_stores_and_supports_separate_files(
    run, spark, stores_csv, tmp_path
):
    output = tmp_path / "out"
    run("sales-report", input=stores_csv, output=output)
    text = "".join(part.read_text() for part in (output / "reports").glob("part-*.txt"))
    [report] = filter(None, text.split("\n---\n\n"))
    assert report.startswith("# Sales report, store_id 1\n\n## Key metrics\n")
    rejected_stores = collect_sorted_rows(spark.read.parquet(str(output / "refused")))
    assert rejected_stores == [
        (2, "bad_month"),
        (3, "missing_figure"),
        (4, "unvarying_spend"),
    ]

    run("sales-report", "--separate-files", input=stores_csv, output=output)
    [part_file] = (output / "reports").glob("**/part-*")
    assert (part_file.parent.name, part_file.read_text()) == ("store_id=1", report)


def test_sales_report_writes_markdown_file_for_single_series(run, tmp_path):
    source = write_csv(
        tmp_path / "year.csv", known_year.HEADER, known_year.MONTHLY_SALES
    )
    run("sales-report", input=source, output=tmp_path / "new" / "summary.md")
    text = (tmp_path / "new" / "summary.md").read_text()
    assert (
        text.startswith("# Sales report\n\n## Key metrics\n") and "$74,250.00\n" in text
    )


def test_conflicting_months_and_out_of_range_values_are_quarantined(
    run, spark, tmp_path
):
    rows = [
        *known_year.MONTHLY_SALES,
        known_year.MONTHLY_SALES[0],
        ("2023-12", 1, 2, 3),
        ("2024-01", 1, 1e20, 3),
    ]
    source = write_csv(tmp_path / "year.csv", known_year.HEADER, rows)
    run("sales-dashboard", input=source, output=tmp_path / "data.json")
    assert len(json.loads((tmp_path / "data.json").read_text())["months"]) == 11
    quarantined_rows = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/data_set_aside"), "month", "problem"
    )
    assert quarantined_rows == [
        *[("2023-12", "conflicting_month")] * 2,
        ("2024-01", "missing_figure"),
    ]


def test_sales_site_writes_one_file_per_published_page(run, spark, odd_dir, tmp_path):
    sales_path, stores_path = (
        f"{odd_dir}/{name}.parquet" for name in ("monthly_sales", "stores")
    )
    run("sales-site", input=sales_path, stores=stores_path, output=tmp_path)
    pages = spark.read.parquet(f"{tmp_path}/pages").collect()
    assert [(row.region, row.page) for row in pages if not row.published] == [
        ("steady", None)
    ]
    published = [row for row in pages if row.published]
    assert len({row.path.lower() for row in published}) == len(published) == 6
    for row in published:
        assert (tmp_path / row.path).read_text("utf-8") == row.page
        assert re.match(r"---\ntitle: [^:\n]+\nlayout: default\n---\n", row.page)
        assert len(re.findall("^## ", row.page, re.MULTILINE)) == 5
        assert re.search(
            r"\n- 2022-01 to 2022-02: -?\d+\.\d% change in total sales\n", row.page
        )
        charts = json.loads(re.search("<script.*?>(.*)</script>", row.page)[1])
        assert {len(values) for values in charts.values()} == {row.month_count}
    report = (tmp_path / "report.md").read_text("utf-8")
    assert report in (tmp_path / "index.md").read_text("utf-8")
    assert report.startswith("# ") and "script" not in report


def test_card_dashboard_handles_decimal_labels_and_out_of_range_amount(run, tmp_path):
    labels_and_amounts = [("1.0", 5), ("0.0", 7), ("1.5", 11), ("1", "9" * 20)]
    rows = [(*row, "2023-03-01 00:00:00", "pos", "M") for row in labels_and_amounts]
    source = write_csv(tmp_path / "cards.csv", CARD_CSV.split()[0].split(","), rows)
    run("card-dashboard", input=source, output=tmp_path / "cards.json")
    [channel] = json.loads((tmp_path / "cards.json").read_text())["channels"]
    assert (
        channel["fraud_amount"],
        channel["legit_amount"],
        channel["fraud_rate"],
    ) == (5, 7, 50)


def test_bank_jobs_do_not_require_posted_at(run, spark, odd_dir, tmp_path):
    transactions_path = tmp_path / "ledger"
    dashboard_path = tmp_path / "bank.json"
    raw_df = spark.read.parquet(f"{odd_dir}/bank_transactions.parquet")
    raw_df.drop("posted_at").distinct().write.parquet(str(transactions_path))
    dimension_paths = {
        name: f"{odd_dir}/bank_{name}.parquet" for name in ("customers", "accounts")
    }
    run("bank-dashboard", input=transactions_path, output=dashboard_path)
    run(
        "bank-flat-table",
        input=transactions_path,
        output=tmp_path / "flat",
        **dimension_paths,
    )
    output_paths = (dashboard_path, tmp_path / "flat" / "dashboard.json")
    direct_payload, flat_payload = (
        json.loads(path.read_bytes()) for path in output_paths
    )
    # The flat table's timestamps have second precision, which can change the order of geo_points.
    assert (
        len(direct_payload.pop("geo_points")) == len(flat_payload.pop("geo_points"))
        and direct_payload == flat_payload
    )


def test_stores_without_a_page_are_listed(run, spark, stores_csv, odd_dir, tmp_path):
    stores_path = f"{odd_dir}/stores.parquet"
    run(
        "sales-page-data", input=stores_csv, stores=stores_path, output=tmp_path / "out"
    )
    lines = [
        line.split("\t")
        for (line,) in collect_sorted_rows(spark.read.text(f"{tmp_path}/out/pages"))
    ]
    month_counts = {
        store_id: len(json.loads(page)["months"]) for store_id, page in lines
    }
    assert month_counts == {"1": 12, "2": 12, "3": 12}
    stores_without_page = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out/without_page"))
    )
    assert stores_without_page == [(store_id,) for store_id in range(4, 32)]


def test_card_dashboard_fallback_input_and_strict_mode(run, tmp_path):
    (tmp_path / "cards.csv").write_text(CARD_CSV)
    output = tmp_path / "cards.json"
    run(
        "card-dashboard",
        input=tmp_path / "no.csv",
        fallback=tmp_path / "cards.csv",
        output=output,
    )
    payload = json.loads(output.read_text())
    assert list(payload) == [*DAILY_ARRAY_FIELDS, "top_merchants", "channels", "hours"]
    assert (payload["dates"], payload["total_amount"]) == (
        [None, "2023-03-01"],
        [7, 500.5],
    )
    assert [entry["merchant"] for entry in payload["top_merchants"]] == [
        'M, "2" ',
        None,
        "M01",
    ]
    assert payload["hours"][2] == {"hour": 5, "tx_count": 1, "fraud_rate": 100}

    with pytest.raises(
        (PySparkException, Py4JJavaError), match="malformed ts: yesterday"
    ):
        run("card-dashboard", "--strict", input=tmp_path / "cards.csv", output=output)
    assert json.loads(output.read_text()) == payload


def test_bank_dashboard_payload_has_fields_required_by_frontend(run, odd_dir, tmp_path):
    run(
        "bank-dashboard",
        input=f"{odd_dir}/bank_transactions.parquet",
        output=tmp_path / "b.json",
    )
    payload = json.loads((tmp_path / "b.json").read_text("utf-8"))
    assert len({len(payload.pop(name)) for name in DAILY_ARRAY_FIELDS}) == 1
    assert {section: list(entries[0]) for section, entries in payload.items()} == {
        "top_accounts": ["account_id", "tx_count", "fraud_count", "fraud_amount"],
        "channels": [
            "channel",
            "fraud_amount",
            "legit_amount",
            "fraud_rate",
            "tx_count",
        ],
        "hours": ["hour", "tx_count", "fraud_rate"],
        "geo_points": ["ts", "amount", "lat", "lon", "account_id", "channel"],
        "mcc_top": ["mcc", "fraud_amount", "fraud_count"],
    }


def test_risk_rules_can_be_set_on_the_command_line(run, spark, odd_dir, tmp_path):
    run(
        "risk-scoring",
        input=f"{odd_dir}/bank_transactions.parquet",
        customers=f"{odd_dir}/bank_customers.parquet",
        output=tmp_path,
        night=1.0,
        last_night_hour=23,
    )
    timestamped_df = spark.read.parquet(str(tmp_path)).filter("ts IS NOT NULL")
    assert set(collect_sorted_rows(timestamped_df, "night", "risk_score")) == {(1, 1.0)}


def test_queries_are_listed_with_descriptions(capsys):
    cli.main(["list-queries"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert set(descriptions) == set(cli.QUERIES) and all(
        text.endswith(".") for text in descriptions.values()
    )


def test_any_query_can_be_run_by_name(run, spark, odd_dir, tmp_path):
    run("run-query", "--name", "fraud_range_summary", data=odd_dir, output=tmp_path)
    assert spark.read.parquet(str(tmp_path)).count() == 4
    with pytest.raises(ValueError, match="choose from account_"):
        run("run-query", "--name", "nonsense", data=odd_dir, output=tmp_path)
