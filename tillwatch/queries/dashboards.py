"""Queries that produce the data for dashboards, report pages and maps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract, struct

from tillwatch.functions import formats
from tillwatch.operators import payloads, report
from tillwatch.operators.sales import BY_STORE
from tillwatch.plans import fraud as fraud_jobs
from tillwatch.plans import sales as sales_jobs
from tillwatch.queries import shared_sql as sql
from tillwatch.queries.inputs import (
    read_bank_transactions,
    read_card_transactions,
    table_paths,
    read_store_sales,
)
from tillwatch.sources import writers
from tillwatch.sources.readers import read_table
from tillwatch.workspace import new_work_path

_BY_KEY = "grouped NULLS FIRST"
_BY_LOSS = f"fraud_amount DESC, {_BY_KEY}"
_CHANNEL_MEASURES = f"count(*) AS tx_count, {sql.FRAUD_AMOUNT}, {sql.LEGIT_AMOUNT}"


def _section_sql(
    section: str, key: str, measures: str, order: str = _BY_KEY, top: int | str = "ALL"
) -> str:
    return f"""(
    SELECT '{section}' AS section, row_number() OVER (ORDER BY {order})::INT AS position,
           grouped::VARCHAR AS label, * EXCLUDE (grouped)
    FROM (SELECT {key} AS grouped, {measures} FROM tx GROUP BY ALL)
    ORDER BY position LIMIT {top})"""


_TIME_SECTIONS = f"""
{_section_sql("dates", "ts::DATE", sql.DAILY_MEASURES)}
UNION ALL BY NAME
{_section_sql("hours", "hour(ts)", f"count(*) AS tx_count, {sql.FRAUD_RATE_HALF_EVEN} AS fraud_rate")}"""
_LOSSES = f"{sql.COUNTS}, {sql.FRAUD_AMOUNT}"
_HALF_UP = f"{sql.FRAUD_RATE_HALF_UP} AS fraud_rate"
_HALF_EVEN = f"{sql.FRAUD_RATE_HALF_EVEN} AS fraud_rate"

# SQL for the card dashboard's entries; expects the transactions in a relation named tx.
CARD_SECTIONS = f"""
{_TIME_SECTIONS}
UNION ALL BY NAME
{_section_sql("top_merchants", "merchant", f"{_LOSSES}, {_HALF_UP}", _BY_LOSS, 12)}
UNION ALL BY NAME
{_section_sql("channels", "channel", f"{_CHANNEL_MEASURES}, {_HALF_UP}", _BY_LOSS)}"""


def card_fraud_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the card dashboard payload, flattened to one row per entry."""
    return payloads.fraud_payload_entries(
        payloads.card_fraud_payload(read_card_transactions(spark, data_dir))
    )


CARD_FRAUD_PAYLOAD_SQL = f"WITH tx AS {sql.CARDS} {CARD_SECTIONS}"


def bank_fraud_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bank dashboard payload, flattened to one row per entry."""
    return payloads.fraud_payload_entries(
        payloads.bank_fraud_payload(read_bank_transactions(spark, data_dir))
    )


BANK_FRAUD_PAYLOAD_SQL = f"""
WITH tx AS (SELECT * FROM bank_transactions)
{_TIME_SECTIONS}
UNION ALL BY NAME
{_section_sql("top_accounts", "account_id", _LOSSES, _BY_LOSS, 15)}
UNION ALL BY NAME
{_section_sql("mcc_top", "mcc", f"{sql.FRAUD_COUNT} AS fraud_count, {sql.FRAUD_AMOUNT}", _BY_LOSS, 10)}
UNION ALL BY NAME
{_section_sql("channels", "channel", f"{_CHANNEL_MEASURES}, {_HALF_EVEN}", _BY_LOSS)}
UNION ALL BY NAME
SELECT 'geo_points' AS section,
       row_number() OVER (ORDER BY tx.ts DESC NULLS LAST, tx_id DESC)::INT AS position,
       account_id AS label, strftime(tx.ts, '%Y-%m-%d %H:%M:%S') AS ts, amount, lat, lon, channel
FROM tx WHERE is_fraud = 1 QUALIFY position <= 500
"""


def bank_fraud_dashboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the bank dashboard job and return its JSON output, flattened to one row per entry."""
    output_path = f"{new_work_path(spark, 'bank-dashboard')}/bank.json"
    payload = fraud_jobs.bank_dashboard(
        spark, *table_paths(data_dir, "bank_transactions"), output_path
    )
    return payloads.fraud_payload_entries(payload)


BANK_FRAUD_DASHBOARD_JOB_SQL = BANK_FRAUD_PAYLOAD_SQL


def fraud_map_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the extract of all fraudulent bank transactions, with display strings."""
    input_paths = table_paths(data_dir, "bank_transactions")
    return fraud_jobs.fraud_map_extract(
        spark, *input_paths, new_work_path(spark, "map-extract")
    )


FRAUD_MAP_EXTRACT_SQL = f"""
SELECT tx_id, ts, amount, lat, lon, account_id, channel,
       strftime(ts, '%Y-%m-%d %H:%M:%S') AS ts_text, {sql.format_whole_dollars("amount")} AS amount_text
FROM bank_transactions WHERE is_fraud = 1
"""


def sales_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's sales dashboard payload, flattened to one row per entry."""
    payload = payloads.sales_payload(read_store_sales(spark, data_dir), BY_STORE)
    return payloads.sales_payload_entries(payload, BY_STORE)


SALES_PAYLOAD_SQL = f"""
SELECT store_id, row_number() OVER (PARTITION BY store_id ORDER BY month)::INT AS position,
       first_day::TIMESTAMP::VARCHAR AS month_label, marketing_spend, online_sales, in_store_sales,
       total_sales, fitted_sales
FROM {sql.FITTED_SALES}
"""


def sales_page_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the chart data for each store's report page and return the page index."""
    input_paths = table_paths(data_dir, "monthly_sales", "stores")
    return sales_jobs.sales_page_data(
        spark, *input_paths, new_work_path(spark, "sales-pages")
    )


def embeddable_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each store's name and region as HTML-safe JSON."""
    store_json = formats.to_html_safe_json(struct("store_name", "region")).alias(
        "store_json"
    )
    return read_table(spark, data_dir, "stores").select("store_id", store_json)


def write_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stores table as JSON Lines and read it back."""
    stores = read_table(spark, data_dir, "stores")
    return writers.write_json(stores, new_work_path(spark, "store-directory"))


WRITE_JSON_SQL = "SELECT * FROM stores"


def sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines of each store's Markdown report."""
    return report.sales_report(read_table(spark, data_dir, "monthly_sales"), BY_STORE)


def write_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each store's report as a Markdown document."""
    figures = report.report_figures(
        read_table(spark, data_dir, "monthly_sales"), BY_STORE
    )
    documents = report.report_documents(figures, BY_STORE)
    written_reports = writers.write_report(
        documents, new_work_path(spark, "sales-reports")
    )
    store_id = regexp_extract("markdown", "store_id (-?[0-9]+)", 1).cast("long")
    return written_reports.select(store_id.alias("store_id"), "markdown")


def sales_site_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the chain-wide and regional Markdown pages."""
    input_paths = table_paths(data_dir, "monthly_sales", "stores")
    return sales_jobs.sales_site(
        spark, *input_paths, new_work_path(spark, "sales-site")
    )
