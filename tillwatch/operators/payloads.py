"""Dashboard JSON payloads, each built as a single row of arrays.

Charts rely on parallel arrays. These are always extracted from a single sorted array of structs,
which keeps them aligned and preserves nulls. Only final aggregates are collected into arrays:
months and dates, hours, channels and top-k lists.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrays_zip,
    col,
    collect_list,
    concat,
    element_at,
    from_json,
    inline,
    lit,
    posexplode,
    reverse,
    size,
    sort_array,
    struct,
    transform,
)

from tillwatch.functions.columns import alias_columns, make_struct
from tillwatch.functions.formats import to_html_safe_json
from tillwatch.functions.statistics import PairStatistics
from tillwatch.functions.times import format_date, timestamp_label
from tillwatch.operators import fraud
from tillwatch.operators.frames import cross_join_single_rows
from tillwatch.operators.sales import BY_STORE, SALES_VALUE_COLUMNS
from tillwatch.operators.transactions import MAP_COLUMNS, time_parts

_SALES_SERIES = ("total_sales", "online_sales", "in_store_sales", "marketing_spend")
SALES_ARRAYS = ("months", *_SALES_SERIES, "scatter_points", "regression_points")

# The field that labels the entries in each section of a fraud payload.
_SECTION_KEYS = {
    "dates": "dates",
    "channels": "channel",
    "hours": "hour",
    "top_merchants": "merchant",
    "top_accounts": "account_id",
    "mcc_top": "mcc",
    "geo_points": "account_id",
}


def sales_payload(
    sales: DataFrame, by: Sequence[str] = (), short_months: bool = False
) -> DataFrame:
    """Build one row per series with ``SALES_ARRAYS`` sorted by month.

    Months are formatted as ``2024-03-01 00:00:00``, or ``2024-03`` with ``short_months``.
    Regression points lie on the series' least-squares line, which is flat if spend is constant.
    """
    stats = PairStatistics("marketing_spend", "total_sales")
    label = col("month") if short_months else concat("month", lit("-01 00:00:00"))
    sorted_rows = sort_array(
        collect_list(struct(label.alias("months"), *_SALES_SERIES))
    )
    series = sales.groupBy(*by).agg(
        *alias_columns(
            rows=sorted_rows, slope=stats.slope_or_flat(), intercept=stats.intercept()
        )
    )

    def to_scatter_point(row: Column) -> Column:
        return make_struct(x=row["marketing_spend"], y=row["total_sales"])

    def to_regression_point(row: Column) -> Column:
        spend = row["marketing_spend"]
        return make_struct(x=spend, y=col("slope") * spend + col("intercept"))

    return series.select(
        *by,
        *[f"rows.{name}" for name in ("months", *_SALES_SERIES)],
        transform("rows", to_scatter_point).alias("scatter_points"),
        transform("rows", to_regression_point).alias("regression_points"),
    )


def sales_payload_entries(payload: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Explode a sales payload into one row per series and 1-based array position."""
    entries = arrays_zip("months", *_SALES_SERIES, "regression_points")
    return payload.select(*by, posexplode(entries).alias("index", "entry")).select(
        *by,
        *alias_columns(position=col("index") + 1, month_label="entry.months"),
        *[f"entry.{name}" for name in (*SALES_VALUE_COLUMNS, "total_sales")],
        col("entry.regression_points.y").alias("fitted_sales"),
    )


def sales_pages(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Build HTML-safe chart JSON for each store whose spend varies enough to fit a line."""
    payload = sales_payload(sales, BY_STORE, short_months=True)
    spend_varies = array_min("marketing_spend") < array_max("marketing_spend")
    page_json = to_html_safe_json(struct("store_name", *SALES_ARRAYS)).alias(
        "page_json"
    )
    return (
        payload.filter(spend_varies)
        .join(stores, "store_id", "left")
        .select("store_id", page_json)
    )


def sales_page_index(pages: DataFrame) -> DataFrame:
    """Parse the store name and month range from each page's JSON and select them alongside it."""
    parsed = from_json("page_json", "store_name string, months array<string>")
    metadata_cols = alias_columns(
        store_name="stated.store_name",
        month_count=size("stated.months").cast("long"),
        first_month=element_at("stated.months", 1),
        last_month=element_at("stated.months", -1),
    )
    return pages.withColumn("stated", parsed).select(
        "store_id", *metadata_cols, "page_json"
    )


def card_fraud_payload(tx: DataFrame) -> DataFrame:
    """Build the card dashboard's single-row payload: daily arrays and three record lists."""
    daily, merchants, channels, hourly = fraud.fraud_summaries(
        time_parts(tx),
        [fraud.BY_DATE, fraud.BY_MERCHANT, fraud.BY_CARD_CHANNEL, fraud.BY_HOUR],
    )
    return cross_join_single_rows(
        _daily_arrays(daily),
        _top_loss_section("top_merchants", merchants, fraud.TOP_MERCHANTS),
        _top_loss_section("channels", channels),
        hourly.agg(_collect_sorted_records(hourly.columns, ["hour"]).alias("hours")),
    )


def bank_fraud_payload(tx: DataFrame) -> DataFrame:
    """Build the bank dashboard's single-row payload: daily arrays and five record lists."""
    daily, accounts, channels, hourly, categories = fraud.fraud_summaries(
        time_parts(tx),
        [
            fraud.BY_DATE,
            fraud.BY_ACCOUNT,
            fraud.BY_BANK_CHANNEL,
            fraud.BY_HOUR,
            fraud.BY_CATEGORY,
        ],
    )
    points = fraud.recent_fraud_points(
        tx.filter(fraud.recent_fraud_predicate(daily))
    ).withColumns({"time": col("ts"), "ts": timestamp_label("ts")})
    return cross_join_single_rows(
        _daily_arrays(daily),
        _top_loss_section("top_accounts", accounts, fraud.TOP_ACCOUNTS),
        _top_loss_section("channels", channels),
        hourly.agg(_collect_sorted_records(hourly.columns, ["hour"]).alias("hours")),
        points.agg(
            reverse(_collect_sorted_records(MAP_COLUMNS, ["time", "tx_id"])).alias(
                "geo_points"
            )
        ),
        _top_loss_section("mcc_top", categories, fraud.TOP_CATEGORIES),
    )


def fraud_payload_entries(payload: DataFrame) -> DataFrame:
    """Explode a card or bank payload into one row per ``section`` and ``position``, with ``label``.

    The sections are concatenated into one array first, so a lazy payload is evaluated only once.
    """
    keys = {
        section: key
        for section, key in _SECTION_KEYS.items()
        if section in payload.columns
    }
    zipped = payload.withColumn("dates", arrays_zip("dates", *fraud.DAILY_MEASURES))
    section_fields = {
        section: zipped.schema[section].dataType.elementType.names for section in keys
    }
    value_fields = dict.fromkeys(
        name
        for section, key in keys.items()
        for name in section_fields[section]
        if name != key
    )

    def build_entries(section: str, key: str) -> Column:
        def to_common_schema(entry: Column, index: Column) -> Column:
            entry_values = {
                name: entry[name] for name in section_fields[section] if name != key
            }
            values = {name: entry_values.get(name, lit(None)) for name in value_fields}
            label = entry[key].cast("string")
            return make_struct(
                section=lit(section), position=index + 1, label=label, **values
            )

        return transform(section, to_common_schema)

    return zipped.select(
        inline(concat(*[build_entries(*item) for item in keys.items()]))
    )


def _collect_sorted_records(fields: Sequence[str], sort_cols: Sequence[str]) -> Column:
    """Aggregate rows into an array of structs, ascending by ``sort_cols`` with nulls first."""
    keyed_record = make_struct(key=struct(*sort_cols), record=struct(*fields))
    return sort_array(collect_list(keyed_record))["record"]


def _daily_arrays(daily: DataFrame) -> DataFrame:
    array_names = ("dates", *fraud.DAILY_MEASURES)
    labelled = daily.withColumn("dates", format_date("date"))
    collected = labelled.agg(
        _collect_sorted_records(array_names, ["date"]).alias("days")
    )
    return collected.select([f"days.{name}" for name in array_names])


def _top_loss_section(
    section: str, breakdown: DataFrame, k: int | None = None
) -> DataFrame:
    key = _SECTION_KEYS[section]
    top_rows = (
        breakdown
        if k is None
        else breakdown.orderBy(fraud.fraud_loss_order(key)).limit(k)
    )
    with_sort_key = top_rows.withColumn("largest_first", -col("fraud_amount"))
    return with_sort_key.agg(
        _collect_sorted_records(breakdown.columns, ["largest_first", key]).alias(
            section
        )
    )
