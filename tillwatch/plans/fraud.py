"""Batch jobs that build dashboards, risk scores and extracts from card and bank transactions."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, to_date

from tillwatch.functions.times import parse_timestamp, timestamp_label
from tillwatch.operators.balances import running_balance
from tillwatch.operators.frames import union_by_name, repartition_small_scan
from tillwatch.operators.payloads import bank_fraud_payload, card_fraud_payload
from tillwatch.operators.profiling import PROFILE_TASK_BYTES, daily_profile
from tillwatch.operators.refunds import net_fraud_loss
from tillwatch.operators.risk import (
    LEDGER_ORDER,
    SIGNALS,
    RiskRules,
    device_change,
    score_transactions,
)
from tillwatch.operators.sketches import active_accounts, daily_account_sketches
from tillwatch.operators.transactions import (
    MAP_COLUMNS,
    fraud_map_points,
    normalize_transactions,
)
from tillwatch.session import capped_sizes
from tillwatch.sources import schemas
from tillwatch.sources.readers import (
    read_export,
    read_or_fallback,
    read_parquet,
    require_columns,
)
from tillwatch.sources.writers import write_json, write_table

_SCORES = (
    "tx_id",
    "account_id",
    "ts",
    "home_km",
    *SIGNALS,
    "risk_score",
    "fraud_probability",
)
_MAP_INPUT = schemas.select_fields(
    schemas.BANK_PAYMENTS, "tx_id", *MAP_COLUMNS, "is_fraud"
)
_DASHBOARD_INPUT = f"{_MAP_INPUT}, mcc string"
_SCORING_INPUT = schemas.select_fields(
    schemas.BANK_PAYMENTS,
    "tx_id",
    *MAP_COLUMNS,
    "customer_id",
    "device_id",
    "merchant_country",
)
_FLAT_COLUMNS = """
    tx_id ts account_id customer_id channel mcc merchant_id amount balance currency lat lon home_lat
    home_lon device_id ip_country merchant_country card_present is_international is_fraud risk_score
""".split()


def card_dashboard(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    fallback_path: str | None = None,
    strict: bool = False,
    multiline: bool = False,
) -> DataFrame:
    """Write the card fraud dashboard's JSON object from CSV files.

    The fallback is read only if the input is missing or empty. A malformed timestamp, amount or
    label becomes null, or fails the job in strict mode. Multiline allows newlines in quoted fields.
    """
    read = partial(read_export, multiline=multiline)
    if fallback_path is None:
        raw_df = read(spark, input_path)
    else:
        raw_df = read_or_fallback(
            spark, input_path, partial(read, spark, fallback_path), read
        )
    require_columns(raw_df, ["timestamp", "amount", "merchant", "channel", "is_fraud"])
    tx = normalize_transactions(raw_df.replace("", None), strict)
    return write_json(card_fraud_payload(tx), output_path)


def bank_dashboard(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Write the bank fraud dashboard's JSON object."""
    tx = read_parquet(spark, input_path, _DASHBOARD_INPUT)
    return write_json(bank_fraud_payload(tx), output_path)


def risk_scoring(
    spark: SparkSession,
    input_path: str,
    customers_path: str,
    output_path: str,
    rules: RiskRules = RiskRules(),
) -> DataFrame:
    """Write every bank transaction's risk signals, risk score and fraud probability."""
    tx = read_parquet(spark, input_path, _SCORING_INPUT)
    customers = read_parquet(spark, customers_path, schemas.BANK_CUSTOMERS)
    return write_table(
        score_transactions(tx, customers, rules).select(*_SCORES), output_path
    )


def bank_flat_table(
    spark: SparkSession,
    input_path: str,
    customers_path: str,
    accounts_path: str,
    output_path: str,
    rules: RiskRules = RiskRules(),
) -> DataFrame:
    """Write a denormalized table of bank transactions and the dashboard built from it.

    The output directory contains transactions (with home coordinates, balance, flags and risk
    score, computed in ledger order, and the timestamp as a string) and dashboard.json.
    """
    tx = read_parquet(spark, input_path, schemas.BANK_PAYMENTS)
    accounts = read_parquet(spark, accounts_path, schemas.BANK_ACCOUNTS)
    customers = read_parquet(spark, customers_path, schemas.BANK_CUSTOMERS)
    with_balance = running_balance(tx, accounts, LEDGER_ORDER, previous=["device_id"])
    with_device_change = with_balance.withColumn("device_change", device_change())
    scored = score_transactions(with_device_change, customers, rules)
    display_cols = {
        "ts": timestamp_label("ts"),
        "is_international": col("international"),
    }
    flat_df = scored.withColumns(display_cols).select(_FLAT_COLUMNS)
    table = write_table(flat_df, f"{output_path}/transactions")
    bank_dashboard(
        spark, f"{output_path}/transactions", f"{output_path}/dashboard.json"
    )
    return table


def loss_statement(
    spark: SparkSession,
    input_path: str,
    verdicts_path: str,
    refunds_path: str,
    output_path: str,
) -> DataFrame:
    """Write each merchant's monthly fraud loss as booked, after verdicts and net of refunds."""
    tx = read_parquet(spark, input_path, schemas.BANK_PAYMENTS)
    verdicts = read_parquet(spark, verdicts_path, schemas.FRAUD_VERDICTS)
    refund_notices = read_parquet(spark, refunds_path, schemas.REFUND_NOTICES)
    return write_table(net_fraud_loss(tx, verdicts, refund_notices), output_path)


def feed_quality(
    spark: SparkSession, cards_path: str, bank_path: str, output_path: str
) -> DataFrame:
    """Write a daily column-level profile of both transaction feeds."""
    cards = read_parquet(spark, cards_path, schemas.CARD_TRANSACTIONS)
    bank = read_parquet(spark, bank_path, schemas.BANK_TRANSACTIONS)
    profiles = {
        "card": daily_profile(
            repartition_small_scan(cards), to_date(parse_timestamp("timestamp"))
        ),
        "bank": daily_profile(repartition_small_scan(bank), to_date("ts")),
    }
    tagged = (
        df.select(lit(name).alias("source"), "*") for name, df in profiles.items()
    )
    with capped_sizes(spark, PROFILE_TASK_BYTES):
        return write_table(union_by_name(tagged), output_path)


def fraud_map_extract(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Write all fraudulent bank transactions as map points to a directory of JSON Lines files."""
    tx = read_parquet(spark, input_path, _MAP_INPUT)
    return write_json(fraud_map_points(tx), output_path)


def account_activity(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Estimate the number of active accounts per day and over trailing windows.

    The output directory contains sketches (one per date, which can be merged later to query any
    other date range) and estimates.
    """
    tx = read_parquet(
        spark,
        input_path,
        schemas.select_fields(schemas.BANK_PAYMENTS, "ts", "account_id"),
    )
    sketches = write_table(daily_account_sketches(tx), f"{output_path}/sketches")
    return write_table(active_accounts(sketches), f"{output_path}/estimates")
