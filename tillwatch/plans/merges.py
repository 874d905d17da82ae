"""Incrementally merge late-arriving transactions, verdicts and restatements into stored tables.

Each merge reads only the buckets affected by its input and writes only the changed rows, as a new
version of a :class:`tillwatch.sources.stored.KeyedTable`. Stored rows track the last change
applied to them, so merges are idempotent and independent of arrival order.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    lower,
    row_number,
    struct,
    to_date,
    trunc,
    when,
)

from tillwatch.functions.columns import alias_columns
from tillwatch.functions.measures import COUNT_MEASURES, roll_up_measures
from tillwatch.functions.money import to_cents, to_dollars
from tillwatch.operators.fraud import fraud_summary, with_fraud_rate
from tillwatch.operators.ranking import first_per_group
from tillwatch.operators.sales import SALES_VALUE_COLUMNS
from tillwatch.operators.verdicts import relabel
from tillwatch.sources import schemas
from tillwatch.sources.readers import read_parquet
from tillwatch.sources.stored import (
    AppendTable,
    KeyedTable,
    bucket_by_hash,
    bucket_by_id_range,
)
from tillwatch.workspace import materialize

_DAILY_AMOUNTS = ("total_amount", "fraud_amount")
_DAILY_SUMS = (*COUNT_MEASURES, *_DAILY_AMOUNTS)
_LOAD_DATE_KEY = ("load_month", "date")
_BOOKING_SCHEMA = (
    "tx_id bigint, load_month date, date date, amount double, is_fraud int"
)
_LOAD_TOTALS_SCHEMA = """
    load_month date, date date, tx_count bigint, fraud_count bigint, total_amount double,
    fraud_amount double
"""
_DAILY_SCHEMA = """
    load_month date, date date, change string, tx_count bigint, fraud_count bigint,
    fraud_rate double, total_amount double, fraud_amount double
"""
_LABELLED_SCHEMA = f"""
    {schemas.BANK_TRANSACTIONS}, booked_label int, verdict_id bigint, decided_at timestamp_ntz,
    outcome string
"""
_SALES_KEY = ("store_id", "month")
# Deleted months are kept as tombstones so that an older, late-arriving change cannot restore them.
_RESTATED_SCHEMA = f"""
    {schemas.MONTHLY_SALES}, origin string, restatement_id bigint, restated_at timestamp_ntz,
    deleted boolean
"""


def daily_fraud_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of current daily totals maintained by :func:`refresh_daily_fraud`."""
    return KeyedTable(spark, f"{path}/days", _DAILY_SCHEMA, ["date"])


def labelled_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the labelled bank transactions table under ``path``."""
    bucketing = bucket_by_id_range(spark, "tx_id")
    return KeyedTable(
        spark, f"{path}/transactions", _LABELLED_SCHEMA, ["tx_id"], bucketing
    )


def unmatched_verdicts_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of verdicts that :func:`merge_fraud_labels` could not match."""
    return KeyedTable(
        spark, f"{path}/unmatched_verdicts", schemas.FRAUD_VERDICTS, ["verdict_id"]
    )


def restated_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the restated monthly sales table under ``path``, including tombstones."""
    bucketing = bucket_by_hash(spark, "store_id")
    return KeyedTable(spark, f"{path}/sales", _RESTATED_SCHEMA, _SALES_KEY, bucketing)


def refresh_daily_fraud(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Incrementally update the daily fraud table, applying posting months in order.

    The input may contain any bookings: only new ones, a reloaded month with additional rows, or a
    late-arriving earlier month. Already processed transaction IDs are skipped; the rest update the
    totals for their transaction dates. Writes ``days`` and ``log`` under ``output_path`` and
    returns the log, which holds each date's totals after every monthly load containing that date.
    """
    bucketing = bucket_by_id_range(spark, "tx_id")
    applied = AppendTable(
        spark, f"{output_path}/applied", _BOOKING_SCHEMA, ["tx_id"], bucketing
    )
    totals = AppendTable(
        spark, f"{output_path}/tallies", _LOAD_TOTALS_SCHEMA, _LOAD_DATE_KEY
    )
    log = KeyedTable(spark, f"{output_path}/log", _DAILY_SCHEMA, _LOAD_DATE_KEY)
    daily_fraud = daily_fraud_table(spark, output_path)

    date_columns = {
        "load_month": trunc(to_date("posted_at"), "month"),
        "date": to_date("ts"),
    }
    tx = read_parquet(spark, input_path, schemas.BANK_TRANSACTIONS).withColumns(
        date_columns
    )
    applied.append_new(tx, applied.next_version())
    # Each step catches up with its upstream table, so a run also completes an interrupted one.
    for version in range(totals.next_version(), applied.next_version()):
        totals.append(
            fraud_summary(applied.added(version), _LOAD_DATE_KEY, _DAILY_SUMS), version
        )
    changes = materialize(
        _build_change_log(totals.read()).select(log.schema.names).subtract(log.read())
    )
    for (month,) in sorted(changes.select("load_month").distinct().collect()):
        for table in (daily_fraud, log):
            table.upsert(
                changes.filter(col("load_month") == month), table.next_version()
            )
    return log.read()


def store_bank_transactions(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Insert new bank transactions, with their original labels, into the labelled table.

    Existing transactions keep their current labels.
    """
    table = labelled_table(spark, output_path)
    tx = read_parquet(spark, input_path, schemas.BANK_TRANSACTIONS).distinct()
    audit_columns = alias_columns(
        booked_label="is_fraud",
        verdict_id=lit(None),
        decided_at=lit(None),
        outcome=lit("untouched"),
    )
    table.insert_new(tx.select("*", *audit_columns))
    return table.read()


def merge_fraud_labels(
    spark: SparkSession, verdicts_path: str, output_path: str
) -> DataFrame:
    """Merge case verdicts into the labelled bank transactions table.

    Updates two tables under ``output_path``: ``transactions`` (``is_fraud`` holds the latest
    decided verdict and ``booked_label`` the original label) and ``unmatched_verdicts`` (verdicts
    for unknown transactions, retried on the next merge).
    """
    table = labelled_table(spark, output_path)
    unmatched_table = unmatched_verdicts_table(spark, output_path)
    verdicts = read_parquet(spark, verdicts_path, schemas.FRAUD_VERDICTS).union(
        unmatched_table.read()
    )
    matched_tx = materialize(
        table.read(matching=materialize(verdicts.select("tx_id").distinct()))
    )
    table.upsert(relabel(matched_tx, verdicts), table.next_version())
    unmatched_verdicts = verdicts.distinct().join(matched_tx, "tx_id", "left_anti")
    unmatched_table.replace(unmatched_verdicts, unmatched_table.next_version())
    return table.read()


def store_monthly_sales(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Insert new monthly sales, as originally reported, into the restated sales table.

    Existing months, including restated and deleted ones, are left unchanged.
    """
    table = restated_table(spark, output_path)
    sales = read_parquet(spark, input_path, schemas.MONTHLY_SALES).distinct()
    audit_columns = alias_columns(
        origin=lit("original"),
        restatement_id=lit(None),
        restated_at=lit(None),
        deleted=lit(False),
    )
    table.insert_new(sales.select("*", *audit_columns))
    return _current_sales(table)


def merge_sales_restatements(
    spark: SparkSession, restatements_path: str, output_path: str
) -> DataFrame:
    """Apply upserts and deletes to the restated monthly sales table.

    The latest change for each store and month takes precedence. Updates ``sales`` and
    ``unknown_changes`` (restatements that are neither upsert nor delete) under ``output_path``.
    """
    table = restated_table(spark, output_path)
    restatements = read_parquet(spark, restatements_path, schemas.SALES_RESTATEMENTS)
    change_type = coalesce("change_type", lit(""))
    is_known_type = change_type.rlike(r"(?i)\A(?:upsert|delete)\z")
    unknown_changes = AppendTable(
        spark,
        f"{output_path}/unknown_changes",
        schemas.SALES_RESTATEMENTS,
        ["restatement_id"],
        bucket_by_id_range(spark, "restatement_id"),
    )
    unknown_changes.append_new(
        restatements.filter(~is_known_type), unknown_changes.next_version()
    )

    sequence_key = struct("restated_at", "restatement_id")
    latest = materialize(
        first_per_group(
            restatements.filter(is_known_type), _SALES_KEY, [sequence_key.desc()]
        )
    )
    existing = table.read(matching=latest.select(*_SALES_KEY)).select(
        *_SALES_KEY,
        *alias_columns(applied=sequence_key, reported=col("origin") != "inserted"),
    )
    changes = (
        latest.join(existing, list(_SALES_KEY), "left")
        .filter(isnull("applied") | (sequence_key > col("applied")))
        .withColumn("origin", when(col("reported"), "updated").otherwise("inserted"))
        .withColumn("deleted", lower(change_type) == "delete")
    )
    table.upsert(changes, table.next_version())
    return _current_sales(table)


def _current_sales(table: KeyedTable) -> DataFrame:
    current = table.read().filter("NOT deleted")
    return current.select(*_SALES_KEY, *SALES_VALUE_COLUMNS, "origin", "restatement_id")


def _build_change_log(load_totals: DataFrame) -> DataFrame:
    """Compute each date's running totals across loads, with at most one row per load month."""
    window = Window.partitionBy("date").orderBy("load_month")
    running_columns = {
        "change": when(row_number().over(window) > 1, "update").otherwise("insert"),
        **{name: F.sum(name).over(window) for name in COUNT_MEASURES},
        **{
            name: to_dollars(F.sum(to_cents(name)).over(window))
            for name in _DAILY_AMOUNTS
        },
    }
    loads = load_totals.groupBy(*_LOAD_DATE_KEY).agg(*roll_up_measures(*_DAILY_SUMS))
    return with_fraud_rate(loads.withColumns(running_columns))
