"""Normalize card and bank transactions to the schema used by downstream analyses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    hour,
    lit,
    raise_error,
    to_date,
    when,
)

from tillwatch.functions.columns import parse_whole_number
from tillwatch.functions.formats import format_usd
from tillwatch.functions.measures import is_fraud
from tillwatch.functions.money import parse_amount
from tillwatch.functions.times import (
    format_date,
    format_month,
    parse_timestamp,
    timestamp_label,
)
from tillwatch.operators.risk import flag_card_present, flag_international

_COLUMN_RENAMES = {
    "timestamp": "ts",
    "merchant_id": "merchant",
    "merchant_country": "country",
}

MAP_COLUMNS = ("ts", "amount", "lat", "lon", "account_id", "channel")
UNIFIED_COLUMNS = (
    "tx_id",
    "ts",
    "date",
    "hour",
    "amount",
    "merchant",
    "channel",
    "country",
    "card_present",
    "is_international",
    "is_fraud",
)


def distinct_transactions(tx: DataFrame, *columns: str) -> DataFrame:
    """Select ``tx_id`` and ``columns`` from the bank ledger, deduplicating redelivered entries.

    Redeliveries are exact duplicates, so a plain distinct is enough, and it deduplicates within
    each task before the shuffle.
    """
    return tx.select("tx_id", *columns).distinct()


def normalize_transactions(tx: DataFrame, strict: bool = True) -> DataFrame:
    """Parse ``ts``, ``amount`` and the flags, and standardize column names across both feeds.

    ``timestamp``, ``merchant_id`` and ``merchant_country`` become ``ts``, ``merchant`` and
    ``country``. A flag may be written as ``1`` or ``1.0``. A malformed value, such as an
    out-of-range amount, fails the job when ``strict`` and otherwise becomes null.
    """
    tx = tx.withColumnsRenamed(_COLUMN_RENAMES)
    dtypes = dict(tx.dtypes)
    ts_is_string = dtypes["ts"] == "string"
    flags = [
        name
        for name in ("is_fraud", "card_present")
        if dtypes.get(name, "int") != "int"
    ]
    parsed = {
        "ts": (
            parse_timestamp("ts") if ts_is_string else col("ts").cast("timestamp_ntz")
        ),
        "amount": parse_amount("amount"),
        **{name: parse_whole_number(name) for name in flags},
    }
    if strict:
        parsed = {name: _require_parsed(name, value) for name, value in parsed.items()}
    return tx.withColumns(parsed)


def time_parts(tx: DataFrame) -> DataFrame:
    """Add the calendar ``date`` and the ``hour`` (0 to 23) of ``ts``."""
    return tx.withColumns({"date": to_date("ts"), "hour": hour("ts")})


def period_labels(df: DataFrame, time_col: str) -> DataFrame:
    """Add month, date and timestamp chart labels formatted from ``time_col``."""
    return df.withColumns(
        {
            "month_label": format_month(time_col),
            "date_label": format_date(time_col),
            "time_label": timestamp_label(time_col),
        }
    )


def fraud_transactions(tx: DataFrame) -> DataFrame:
    """Return fraudulent transactions with the columns needed for the map."""
    return tx.filter(is_fraud()).select("tx_id", *MAP_COLUMNS)


def fraud_map_points(tx: DataFrame) -> DataFrame:
    """Return all fraudulent rows with the time and whole-dollar amount formatted for map popups."""
    return fraud_transactions(tx).withColumns(
        {
            "ts_text": timestamp_label("ts"),
            "amount_text": format_usd("amount", decimals=0),
        }
    )


def unified_transactions(card: DataFrame, bank: DataFrame) -> DataFrame:
    """Union both raw feeds under a common schema, with ``source`` identifying the feed."""

    def normalize_feed(feed: DataFrame, source: str) -> DataFrame:
        df = time_parts(normalize_transactions(feed, strict=False))
        df = flag_international(flag_card_present(df), country="country")
        df = df.withColumn("is_international", col("international"))
        return df.select(lit(source).alias("source"), *UNIFIED_COLUMNS)

    return normalize_feed(card, "card").unionByName(normalize_feed(bank, "bank"))


def _require_parsed(name: str, parsed: Column) -> Column:
    error_message = concat(lit(f"malformed {name}: "), col(name).cast("string"))
    return coalesce(parsed, when(col(name).isNotNull(), raise_error(error_message)))
