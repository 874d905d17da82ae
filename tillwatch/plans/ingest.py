"""Ingest raw data into typed tables and quarantine invalid records.

Each job returns one DataFrame of all accepted and quarantined records, read back from its outputs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode

from tillwatch.operators.transactions import normalize_transactions
from tillwatch.operators.validation import (
    OK,
    check_bank_transactions,
    parse_card_exports,
    parse_sales_uploads,
)
from tillwatch.sources import schemas
from tillwatch.sources.readers import read_csv_typed, read_parquet
from tillwatch.sources.stored import AppendTable, bucket_by_id_range
from tillwatch.sources.writers import write_table
from tillwatch.workspace import cached

_LINE_KEY = ("file_id", "line_no")
_LINE_STATUS_SCHEMA = "file_id bigint, line_no bigint, status string"
_CARD_RAW_SCHEMA = """
    tx_id bigint, timestamp string, amount string, merchant string, channel string,
    country string, card_present string, is_fraud string
"""
_CARD_TYPED_SCHEMA = """
    tx_id bigint, ts timestamp_ntz, amount double, merchant string, channel string,
    country string, card_present int, is_fraud int
"""


def card_export_tables(spark: SparkSession, path: str) -> list[AppendTable]:
    """Return the transactions and quarantine tables of :func:`load_card_exports` under ``path``."""
    by_file = bucket_by_id_range(spark, "file_id")
    return [
        AppendTable(
            spark,
            f"{path}/{name}",
            f"{_LINE_STATUS_SCHEMA}, {schema}",
            _LINE_KEY,
            by_file,
        )
        for name, schema in (
            ("transactions", _CARD_TYPED_SCHEMA),
            ("quarantine", "line string"),
        )
    ]


def load_card_exports(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Append the lines of raw card CSV files to a typed table.

    The output directory contains transactions and quarantine (rejected lines with their raw text
    and status). Lines already present in their target table are skipped.
    """
    accepted, quarantine = card_export_tables(spark, output_path)
    lines = read_parquet(spark, input_path, schemas.CARD_EXPORT_LINES)
    is_valid = col("status") == OK
    with cached(parse_card_exports(lines)) as parsed:
        for table, condition in ((accepted, is_valid), (quarantine, ~is_valid)):
            table.append(table.unseen(parsed.filter(condition)), table.next_version())
    return accepted.read().unionByName(
        quarantine.read().drop("line"), allowMissingColumns=True
    )


def load_card_csv(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    strict: bool = False,
    multiline: bool = False,
) -> DataFrame:
    """Load all records from card CSV files that share a header into a typed table.

    Flags may be written as 1 or 1.0, and label_text preserves the raw fraud label. A malformed
    timestamp, amount or flag becomes null, or fails the job in strict mode.
    """
    raw_df = read_csv_typed(
        spark, input_path, _CARD_RAW_SCHEMA, strict, multiline
    ).replace("", None)
    tx = normalize_transactions(
        raw_df.withColumn("label_text", col("is_fraud")), strict
    )
    return write_table(tx, output_path)


def load_sales_uploads(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Load sales CSV files uploaded by stores, accepting or rejecting each file as a whole.

    The output directory contains records (numbered from 1 in file order) and quarantine (rejected
    uploads with their full content and status).
    """
    uploads = read_parquet(spark, input_path, schemas.SALES_UPLOADS)
    is_valid = col("status") == OK
    with cached(parse_sales_uploads(uploads)) as parsed:
        exploded = parsed.filter(is_valid).select(
            "*", posexplode("records").alias("index", "record")
        )
        record_no = (col("index") + 1).alias("record_no")
        records = exploded.select(
            "upload_id", record_no, "store_id", "status", "record.*"
        )
        records = write_table(records, f"{output_path}/records")
        quarantined = write_table(
            parsed.filter(~is_valid).drop("records"), f"{output_path}/quarantine"
        )
    rejections = quarantined.select(
        "upload_id", lit(0).alias("record_no"), "store_id", "status"
    )
    return records.unionByName(rejections, allowMissingColumns=True)


def load_bank_ledger(
    spark: SparkSession, input_path: str, accounts_path: str, output_path: str
) -> DataFrame:
    """Validate, deduplicate and load the bank ledger.

    The output directory contains accepted (partitioned by tx_date) and quarantine (rejected
    transactions with all columns and their failed checks).
    """
    tx = read_parquet(spark, input_path, schemas.BANK_TRANSACTIONS)
    accounts = read_parquet(spark, accounts_path, schemas.BANK_ACCOUNTS)
    with cached(check_bank_transactions(tx, accounts)) as validated:
        valid_df = validated.filter("accepted")
        invalid_df = validated.filter("NOT accepted")
        accepted = write_table(
            valid_df, f"{output_path}/accepted", split_by=["tx_date"]
        )
        quarantined = write_table(invalid_df, f"{output_path}/quarantine")
    return accepted.unionByName(quarantined)
