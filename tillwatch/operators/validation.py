"""Validate incoming rows, CSV lines and files, and record the reason for each rejection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    concat_ws,
    count,
    desc,
    exists,
    forall,
    get,
    isnull,
    lit,
    nullif,
    posexplode,
    size,
    struct,
    to_date,
    transform,
    when,
)

from tillwatch.functions.columns import (
    all_of,
    all_not_null,
    with_pushdown_barrier,
    alias_columns,
    make_struct,
)
from tillwatch.functions.csv_text import (
    DECIMAL_PATTERN,
    INTEGER,
    csv_fields,
    split_csv_lines,
    header_positions,
    is_well_quoted,
    parse_decimal,
    parse_integer,
)
from tillwatch.functions.geo import coordinates_in_range
from tillwatch.functions.measures import is_labelled
from tillwatch.functions.times import is_valid_month, parse_date, parse_timestamp
from tillwatch.operators.frames import lookup, repartition_small_scan
from tillwatch.operators.ranking import first_per_group
from tillwatch.operators.sales import SALES_VALUE_COLUMNS
from tillwatch.workspace import materialize

OK = "ok"
BANK_CHANNELS = ("pos", "ecom", "atm", "wire")
BANK_CURRENCY = "USD"

# Parser for each card export column; returns null if the text is invalid for the column's type.
_CARD_PARSERS = {
    "tx_id": lambda text: parse_integer(text, "bigint"),
    "timestamp": parse_timestamp,
    "amount": parse_decimal,
    "merchant": lambda text: text,
    "channel": lambda text: text,
    "country": lambda text: text,
    "card_present": lambda text: parse_integer(text, "int"),
    "is_fraud": lambda text: parse_integer(text, "int"),
}


def check_bank_transactions(tx: DataFrame, accounts: DataFrame) -> DataFrame:
    """Deduplicate and validate bank transactions.

    Adds ``copies``, ``tx_date``, ``problems`` and ``accepted``. ``problems`` is a comma-separated
    list of failed checks, and is empty for accepted rows.
    """
    checks = {
        "no_time": isnull("ts"),
        "no_amount": isnull("amount"),
        "bad_label": ~is_labelled(),
        "bad_channel": isnull("channel") | ~col("channel").isin(*BANK_CHANNELS),
        "bad_currency": ~col("currency").eqNullSafe(BANK_CURRENCY),
        "bad_point": (isnull("lat") != isnull("lon"))
        | ~coordinates_in_range("lat", "lon"),
        "unknown_account": isnull("owner"),
        "wrong_customer": col("customer_id") != col("owner.customer_id"),
    }
    errors = concat_ws(",", *[when(failed, name) for name, failed in checks.items()])
    owners = accounts.select("account_id", struct("customer_id").alias("owner"))
    return (
        tx.groupBy(tx.columns)
        .agg(count("*").alias("copies"))
        .join(owners, "account_id", "left")
        .select(
            *tx.columns,
            "copies",
            *alias_columns(tx_date=to_date("ts"), problems=errors),
        )
        .withColumn("accepted", col("problems") == "")
    )


def conflicting_resends(tx: DataFrame) -> DataFrame:
    """Find duplicate card transaction ids with conflicting amounts or labels.

    The feed does not indicate which version is correct, and the dashboards count them all, so
    these should be reported to the processor. Null is treated as distinct from any non-null value.
    """
    versions = tx.groupBy("tx_id", "amount", "is_fraud").count()

    def has_conflict(name: str) -> Column:
        partially_null = count(name).between(1, count("*") - 1)
        return partially_null | ~F.min(name).eqNullSafe(F.max(name))

    aggs = alias_columns(
        deliveries=F.sum("count"),
        versions=count("*"),
        lowest_amount=F.min("amount"),
        highest_amount=F.max("amount"),
        amount_differs=has_conflict("amount"),
        label_differs=has_conflict("is_fraud"),
    )
    return versions.groupBy("tx_id").agg(*aggs).filter(col("versions") > 1)


def parse_card_exports(lines: DataFrame) -> DataFrame:
    """Parse card export data lines ``(file_id, line_no, line)`` using each file's header.

    ``status`` is 'bad_header' if line 1 does not name every column exactly once, 'bad_shape' for
    malformed quoting or the wrong number of fields, 'bad_value' for a missing id or an unparseable
    field, and otherwise 'ok'. Only 'ok' lines have typed values. Empty lines are skipped.
    """
    header, fields = col("header"), col("fields")
    layouts = materialize(
        lines.filter(col("line_no") == 1)
        .select("file_id", csv_fields("line").alias("header"))
        .select(
            "file_id",
            *alias_columns(
                width=size(header), at=header_positions(header, _CARD_PARSERS)
            ),
        )
    )
    raw = {
        name: nullif(get(fields, col("at")[name]), lit("")) for name in _CARD_PARSERS
    }
    parsed = {name: parse(col(name)) for name, parse in _CARD_PARSERS.items()}
    all_parsed = all_of(
        isnull(name) | all_not_null(f"typed.{name}") for name in _CARD_PARSERS
    )
    status = (
        when(isnull("at"), "bad_header")
        .when(fields.isNull() | (size(fields) != col("width")), "bad_shape")
        .when(isnull("tx_id") | ~all_parsed, "bad_value")
        .otherwise(OK)
    )
    return (
        repartition_small_scan(lines)
        .filter((col("line_no") != 1) & (col("line") != ""))
        .transform(lookup, layouts, "file_id")
        .withColumn("fields", with_pushdown_barrier(csv_fields("line")))
        .withColumns(raw)
        .withColumn("typed", make_struct(**parsed))
        .withColumn("status", status)
        .withColumn("typed", when(col("status") == OK, col("typed")))
        .select("file_id", "line_no", "line", "status", "typed.*")
        .withColumnRenamed("timestamp", "ts")
    )


def parse_sales_uploads(uploads: DataFrame) -> DataFrame:
    """Add each uploaded file's ``status`` and, when that is 'ok', its parsed ``records``.

    One invalid line rejects the whole file. The status is 'empty' if there are no data lines,
    'bad_header' unless the month and each sales column appear exactly once, and 'bad_value' if a
    line has malformed quoting or lacks a valid month or a plain number. Extra columns are ignored.
    """
    parsers = {
        "month": lambda text: when(is_valid_month(text), text),
        **dict.fromkeys(SALES_VALUE_COLUMNS, parse_decimal),
    }

    def parse_record(fields: Column) -> Column:
        positions = col("at")
        return make_struct(
            **{
                name: parse(get(fields, positions[name]))
                for name, parse in parsers.items()
            }
        )

    rows = col("rows")
    has_nulls = exists(
        "records", lambda row: ~all_not_null(*[row[name] for name in parsers])
    )
    status = (
        when(size(rows) < 2, "empty")
        .when(isnull("at"), "bad_header")
        .when(has_nulls, "bad_value")
        .otherwise(OK)
    )
    return (
        repartition_small_scan(uploads)
        .withColumn(
            "rows",
            with_pushdown_barrier(transform(split_csv_lines("content"), csv_fields)),
        )
        .withColumn(
            "at", with_pushdown_barrier(header_positions(get(rows, 0), parsers))
        )
        .withColumn(
            "records",
            with_pushdown_barrier(
                transform(F.slice(rows, 2, size(rows)), parse_record)
            ),
        )
        .withColumn("status", status)
        .withColumn("records", when(col("status") == OK, col("records")))
        .drop("rows", "at")
    )


def infer_upload_schemas(uploads: DataFrame) -> DataFrame:
    """Infer the narrowest type of each column in every parseable upload.

    ``usual_type`` is the most common type among columns of that name, so a mismatch indicates
    schema drift in the file.
    """
    text = col("text")
    value = when((col("line_index") > 0) & (text != ""), text)
    is_temporal = (
        is_valid_month(value)
        | all_not_null(parse_date(value))
        | all_not_null(parse_timestamp(value))
    )
    inferred = (
        when(bool_and(value.rlike(INTEGER)), "integer")
        .when(bool_and(value.rlike(DECIMAL_PATTERN)), "double")
        .when(bool_and(is_temporal), "timestamp")
        .otherwise("string")
    )
    files = repartition_small_scan(uploads).select(
        "upload_id", split_csv_lines("content").alias("lines")
    )
    cells = (
        files.filter(forall("lines", is_well_quoted))
        .select("upload_id", posexplode("lines").alias("line_index", "line"))
        .select(
            "upload_id",
            "line_index",
            posexplode(csv_fields("line")).alias("index", "text"),
        )
    )
    name = F.max(when(col("line_index") == 0, text))
    columns = materialize(
        cells.groupBy("upload_id", (col("index") + 1).alias("position"))
        .agg(
            *alias_columns(
                column_name=name, value_count=count(value), inferred_type=inferred
            )
        )
        .filter(col("column_name").isNotNull())
    )
    type_counts = columns.groupBy(
        "column_name", col("inferred_type").alias("usual_type")
    ).count()
    most_common = first_per_group(
        type_counts, ["column_name"], [desc("count"), "usual_type"]
    )
    return lookup(columns, most_common.drop("count"), "column_name")
