"""Queries that ingest raw data and merge late-arriving changes into stored tables."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import trends, validation
from tillwatch.plans import fraud, ingest, merges
from tillwatch.queries import shared_sql as sql
from tillwatch.queries.inputs import table_paths
from tillwatch.sources.readers import read_table
from tillwatch.sources.schemas import TABLES
from tillwatch.workspace import new_work_path

_FIELD = '("(?:[^"]|"")*"|[^",]*)'
# Split the `line` column into CSV fields; the result is null if the quoting is malformed.
_FIELDS = f"""
    CASE WHEN regexp_full_match(line || ',', '(?:{_FIELD},)*')
         THEN [trim(if(f[1] = '"', replace(f[2:-2], '""', '"'), f), ' ')
               FOR f IN regexp_extract_all(line || ',', '{_FIELD},', 1)] END"""
_UPLOAD_LINES = rf"""(
    SELECT upload_id, line_no, {_FIELDS} AS fields
    FROM (SELECT upload_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
          FROM (SELECT upload_id,
                       [l FOR l IN regexp_split_to_array(content, '\r?\n') IF l <> ''] AS lines
                FROM sales_uploads)))"""


def _field_sql(name: str) -> str:
    return f"nullif(fields[list_position(header, '{name}')], '')"


def _parse_integer_sql(text: str, data_type: str) -> str:
    is_integer = f"regexp_full_match({text}, '-?[0-9]+')"
    return f"CASE WHEN {is_integer} THEN try_cast({text} AS {data_type}) END"


def _parse_double_sql(text: str) -> str:
    is_decimal = f"regexp_full_match({text}, '-?[0-9]+([.][0-9]+)?')"
    return f"CASE WHEN {is_decimal} AND isfinite(try_cast({text} AS DOUBLE)) THEN {text}::DOUBLE END"


def _header_check_sql(*column_names: str) -> str:
    required_cols = sorted(column_names)
    return f"coalesce(list_sort([h FOR h IN header IF h IN {required_cols}]) = {required_cols}, false)"


def card_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the card CSV exports and return every data row, whether loaded or quarantined."""
    input_paths = table_paths(data_dir, "card_export_lines")
    return ingest.load_card_exports(
        spark, *input_paths, new_work_path(spark, "card-exports")
    )


_CARD_HEADER = _header_check_sql(
    "tx_id",
    "timestamp",
    "amount",
    "merchant",
    "channel",
    "country",
    "card_present",
    "is_fraud",
)
CARD_CSV_INGEST_SQL = f"""
WITH split AS (SELECT *, {_FIELDS} AS fields FROM card_export_lines),
typed AS (
    SELECT file_id, line_no, header, fields, {_parse_integer_sql(_field_sql("tx_id"), "BIGINT")} AS tx_id,
           {sql.parse_timestamp_strict(_field_sql("timestamp"))} AS ts, {_parse_double_sql(_field_sql("amount"))} AS amount,
           {_field_sql("merchant")} AS merchant, {_field_sql("channel")} AS channel,
           {_field_sql("country")} AS country, {_parse_integer_sql(_field_sql("card_present"), "INT")} AS card_present,
           {_parse_integer_sql(_field_sql("is_fraud"), "INT")} AS is_fraud
    FROM split LEFT JOIN (SELECT file_id, fields AS header FROM split WHERE line_no = 1)
    USING (file_id) WHERE line_no <> 1 AND line <> ''),
checked AS (
    SELECT file_id, line_no, CASE
        WHEN NOT {_CARD_HEADER} THEN 'bad_header'
        WHEN len(fields) IS DISTINCT FROM len(header) THEN 'bad_shape'
        WHEN tx_id IS NULL
             OR ts IS NULL AND {_field_sql("timestamp")} IS NOT NULL
             OR amount IS NULL AND {_field_sql("amount")} IS NOT NULL
             OR card_present IS NULL AND {_field_sql("card_present")} IS NOT NULL
             OR is_fraud IS NULL AND {_field_sql("is_fraud")} IS NOT NULL THEN 'bad_value'
        ELSE 'ok' END AS status
    FROM typed)
SELECT * FROM checked
LEFT JOIN (SELECT 'ok' AS status, * EXCLUDE (header, fields) FROM typed)
USING (file_id, line_no, status)
"""


def card_resend_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find card transactions that were redelivered with a conflicting amount or label."""
    return validation.conflicting_resends(
        read_table(spark, data_dir, "card_transactions")
    )


CARD_RESEND_CONFLICTS_SQL = """
SELECT tx_id, count(*) AS deliveries, count(DISTINCT (amount, is_fraud)) AS versions,
       min(amount) AS lowest_amount, max(amount) AS highest_amount,
       count(DISTINCT [amount]) > 1 AS amount_differs,
       count(DISTINCT [is_fraud]) > 1 AS label_differs
FROM card_transactions GROUP BY tx_id HAVING versions > 1
"""


def sales_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load sales uploads and return all accepted records, plus one row per rejected upload."""
    input_paths = table_paths(data_dir, "sales_uploads")
    return ingest.load_sales_uploads(
        spark, *input_paths, new_work_path(spark, "sales-uploads")
    )


_SALES_HEADER = _header_check_sql(
    "month", "marketing_spend", "online_sales", "in_store_sales"
)
SALES_CSV_LOAD_SQL = f"""
WITH split AS {_UPLOAD_LINES},
records AS (
    SELECT upload_id, (line_no - 1)::INT AS record_no, {_SALES_HEADER} AS bound,
           CASE WHEN {sql.is_valid_month(_field_sql("month"))} THEN {_field_sql("month")} END AS month,
           {_parse_double_sql(_field_sql("marketing_spend"))} AS marketing_spend,
           {_parse_double_sql(_field_sql("online_sales"))} AS online_sales,
           {_parse_double_sql(_field_sql("in_store_sales"))} AS in_store_sales
    FROM split JOIN (SELECT upload_id, fields AS header FROM split WHERE line_no = 1)
    USING (upload_id) WHERE line_no > 1),
checked AS (
    SELECT upload_id, store_id, CASE
        WHEN count(record_no) = 0 THEN 'empty'
        WHEN NOT bool_and(bound) THEN 'bad_header'
        WHEN bool_or(month IS NULL OR marketing_spend + online_sales + in_store_sales IS NULL)
            THEN 'bad_value'
        ELSE 'ok' END AS status
    FROM sales_uploads LEFT JOIN records USING (upload_id) GROUP BY ALL)
SELECT upload_id, coalesce(record_no, 0) AS record_no, store_id, status, month, marketing_spend,
       online_sales, in_store_sales
FROM checked LEFT JOIN (SELECT 'ok' AS status, * FROM records) USING (upload_id, status)
"""


def monthly_series_from_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each store and month from the accepted uploads."""
    parsed_df = validation.parse_sales_uploads(
        read_table(spark, data_dir, "sales_uploads")
    )
    return trends.monthly_series_from_uploads(parsed_df)


MONTHLY_SERIES_FROM_UPLOADS_SQL = f"""
SELECT DISTINCT ON (store_id, month)
       store_id, month, marketing_spend, online_sales, in_store_sales, upload_id
FROM ({SALES_CSV_LOAD_SQL}) JOIN sales_uploads USING (upload_id, store_id) WHERE status = 'ok'
ORDER BY store_id, month, uploaded_at DESC, upload_id DESC, record_no DESC
"""


def sales_csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of each upload and include each column's most common type across uploads."""
    return validation.infer_upload_schemas(read_table(spark, data_dir, "sales_uploads"))


SALES_CSV_SCHEMA_INFERENCE_SQL = f"""
WITH cells AS (
    SELECT upload_id, line_no, unnest(fields) AS cell,
           generate_subscripts(fields, 1)::INT AS position
    FROM (SELECT * FROM {_UPLOAD_LINES}
          QUALIFY bool_and(fields IS NOT NULL) OVER (PARTITION BY upload_id))),
inferred AS (
    SELECT upload_id, position, column_name, count(cell) AS value_count, CASE
        WHEN count(cell) = 0 THEN 'string'
        WHEN bool_and(regexp_full_match(cell, '-?[0-9]+')) THEN 'integer'
        WHEN bool_and(regexp_full_match(cell, '-?[0-9]+([.][0-9]+)?')) THEN 'double'
        WHEN bool_and(coalesce({sql.parse_timestamp_strict("cell")}, {sql.parse_timestamp_strict("cell", "%Y-%m-%d")},
                               {sql.parse_timestamp_strict("cell", "%Y-%m")}) IS NOT NULL) THEN 'timestamp'
        ELSE 'string' END AS inferred_type
    FROM (SELECT upload_id, position, cell AS column_name FROM cells WHERE line_no = 1)
    LEFT JOIN (SELECT * FROM cells WHERE line_no > 1 AND cell <> '') USING (upload_id, position)
    GROUP BY upload_id, position, column_name)
SELECT * FROM inferred JOIN (
    SELECT DISTINCT ON (column_name) column_name, inferred_type AS usual_type
    FROM inferred GROUP BY column_name, inferred_type
    ORDER BY column_name, count(*) DESC, inferred_type)
USING (column_name)
"""


def bank_transactions_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the bank ledger and return each transaction's load status and any rejection reasons."""
    input_paths = table_paths(data_dir, "bank_transactions", "bank_accounts")
    loaded_df = ingest.load_bank_ledger(
        spark, *input_paths, new_work_path(spark, "bank-ledger")
    )
    return loaded_df.select("tx_id", "tx_date", "copies", "accepted", "problems")


BANK_TRANSACTIONS_LOAD_SQL = """
SELECT tx_id, ts::DATE AS tx_date, count(*) AS copies, problems = '' AS accepted, problems
FROM (
    SELECT tx_id, ts, concat_ws(',',
        CASE WHEN ts IS NULL THEN 'no_time' END,
        CASE WHEN amount IS NULL THEN 'no_amount' END,
        CASE WHEN is_fraud NOT IN (0, 1) THEN 'bad_label' END,
        CASE WHEN coalesce(channel, '') NOT IN ('pos', 'ecom', 'atm', 'wire')
             THEN 'bad_channel' END,
        CASE WHEN currency IS DISTINCT FROM 'USD' THEN 'bad_currency' END,
        CASE WHEN (lat IS NULL) <> (lon IS NULL) OR abs(lat) > 90 OR abs(lon) > 180
             THEN 'bad_point' END,
        CASE WHEN account.account_id IS NULL THEN 'unknown_account' END,
        CASE WHEN tx.customer_id <> account.customer_id THEN 'wrong_customer' END) AS problems
    FROM bank_transactions tx LEFT JOIN bank_accounts account ON tx.account_id = account.account_id)
GROUP BY ALL
"""


def daily_fraud_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the daily fraud table in monthly batches and return the change log."""
    input_paths = table_paths(data_dir, "bank_transactions")
    return merges.refresh_daily_fraud(
        spark, *input_paths, new_work_path(spark, "daily-fraud")
    )


DAILY_FRAUD_INCREMENTAL_REFRESH_SQL = f"""
WITH booked AS (
    SELECT *, date_trunc('month', posted_at)::DATE AS booked_in, ts::DATE AS paid_on
    FROM {sql.LEDGER})
SELECT load_month, date, if(min(booked_in) = load_month, 'insert', 'update') AS change,
       {sql.DAILY_MEASURES}
FROM (SELECT DISTINCT booked_in AS load_month, paid_on AS date FROM booked)
JOIN booked ON paid_on IS NOT DISTINCT FROM date AND booked_in <= load_month
GROUP BY load_month, date
"""


def feed_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a data quality profile of both transaction feeds, per day and column."""
    input_paths = table_paths(data_dir, "card_transactions", "bank_transactions")
    return fraud.feed_quality(spark, *input_paths, new_work_path(spark, "feed-quality"))


def _column_profile_sql(source: str, time: str, column_ddl: str) -> str:
    name, data_type = column_ddl.split()
    text = f'"{name}"' if data_type == "string" else "NULL"
    return f"""
    SELECT '{source}' AS source, date, '{name}' AS column_name, count(*) AS row_count,
           count(*) - count("{name}") AS null_count,
           {sql.count(f"regexp_full_match({text}, ' *')")} AS blank_count,
           {sql.count(f"{text} LIKE ' %' OR {text} LIKE '% ' OR {text} = ''")} - blank_count
               AS padded_count,
           count(DISTINCT "{name}") AS distinct_count,
           (date - lag(date) OVER (ORDER BY date) - 1)::INT AS days_missing
    FROM (SELECT *, ({time})::DATE AS date FROM {source}_transactions) GROUP BY date"""


FEED_QUALITY_JOB_SQL = " UNION ALL ".join(
    _column_profile_sql(source, time, column_ddl)
    for source, time in (
        ("card", sql.parse_timestamp_strict("timestamp")),
        ("bank", "ts"),
    )
    for column_ddl in TABLES[f"{source}_transactions"].split(",")
)


def fraud_label_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge case verdicts into the stored bank transactions and return every transaction's label."""
    ledger_path, verdicts_path = table_paths(
        data_dir, "bank_transactions", "fraud_verdicts"
    )
    target_dir = new_work_path(spark, "fraud-labels")
    merges.store_bank_transactions(spark, ledger_path, target_dir)
    merged_df = merges.merge_fraud_labels(spark, verdicts_path, target_dir)
    return merged_df.select(
        "tx_id", "booked_label", "is_fraud", "verdict_id", "decided_at", "outcome"
    )


FRAUD_LABEL_MERGE_SQL = f"""
SELECT tx_id, tx.is_fraud AS booked_label, coalesce(winner.is_fraud, tx.is_fraud) AS is_fraud,
       verdict_id, decided_at,
       CASE WHEN verdict_id IS NULL THEN 'untouched'
            WHEN winner.is_fraud = tx.is_fraud THEN 'confirmed' ELSE 'changed' END AS outcome
FROM {sql.LEDGER} tx LEFT JOIN {sql.LATEST_VERDICTS} winner USING (tx_id)
"""


def sales_restatement_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all restatements into the stored monthly sales and return the updated table."""
    sales_path, restatements_path = table_paths(
        data_dir, "monthly_sales", "sales_restatements"
    )
    target_dir = new_work_path(spark, "restated-sales")
    merges.store_monthly_sales(spark, sales_path, target_dir)
    return merges.merge_sales_restatements(spark, restatements_path, target_dir)


SALES_RESTATEMENT_MERGE_SQL = """
WITH reported AS (SELECT DISTINCT * FROM monthly_sales),
winners AS (
    SELECT DISTINCT ON (store_id, month) * FROM sales_restatements
    WHERE lower(change_type) IN ('upsert', 'delete')
    ORDER BY store_id, month, restated_at DESC, restatement_id DESC)
SELECT *, 'original' AS origin, NULL::BIGINT AS restatement_id
FROM reported ANTI JOIN winners USING (store_id, month)
UNION ALL
SELECT store_id, month, winners.marketing_spend, winners.online_sales, winners.in_store_sales,
       if(reported.month IS NULL, 'inserted', 'updated'), restatement_id
FROM winners LEFT JOIN reported USING (store_id, month) WHERE lower(change_type) = 'upsert'
"""
