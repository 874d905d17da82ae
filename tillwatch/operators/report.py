"""Sales report metrics, display formatting and Markdown rendering."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    inline,
    lit,
    min_by,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from tillwatch.functions.columns import alias_columns, make_struct
from tillwatch.functions.formats import format_metric, format_usd
from tillwatch.operators.sales import (
    SALES_VALUE_COLUMNS,
    MEANS,
    STATISTICS,
    online_share,
    sales_measures,
    total_sales,
    flag_invalid_sales,
)
from tillwatch.operators.series import distinct_periods, month_over_month

_format_percent = partial(format_metric, decimals=1, percent=True)
_FORMATS = {
    **dict.fromkeys((*MEANS, "median_total", "stddev_total", "intercept"), format_usd),
    "correlation": partial(format_metric, decimals=3),
    "slope": partial(format_metric, decimals=2),
    **dict.fromkeys(
        ("growth", "best_growth", "mean_share", "best_share"), _format_percent
    ),
}
_KEY_METRICS = {
    "mean_spend": "Marketing spend, monthly mean",
    "mean_online": "Online sales, monthly mean",
    "mean_in_store": "In-store sales, monthly mean",
    "mean_total": "Total sales, monthly mean",
    "median_total": "Total sales, monthly median",
    "stddev_total": "Total sales, standard deviation",
}
_MARKETING_METRICS = {
    "correlation": "Correlation of spend with total sales (Pearson)",
    "slope": "Sales per extra marketing dollar (slope)",
    "intercept": "Sales without marketing (intercept)",
}
_SHARE_METRICS = {"mean_share": "Monthly mean"}


@dataclass(frozen=True)
class ReportLabels:
    """The report's four section headings and the suffix for each monthly growth value."""

    metrics: str = "Key metrics"
    marketing: str = "Marketing and sales"
    growth: str = "Growth by month"
    share: str = "Online share"
    after_growth: str = ""


def report_figures(raw_sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate raw sales into one row of report metrics per series.

    Reports are never built from a partial series. ``refusal`` holds the reason a series is
    rejected, such as an invalid row or constant spend (no line can be fitted). It is null otherwise.
    """
    # Null out the month and values of invalid rows first, since their months may be malformed.
    is_valid = col("problem").isNull()
    masked_cols = {
        name: when(is_valid, col(name)) for name in ("month", *SALES_VALUE_COLUMNS)
    }
    sales = flag_invalid_sales(raw_sales, by).select(
        *by, "problem", *alias_columns(**masked_cols)
    )
    sales = online_share(total_sales(distinct_periods(sales, by)))
    sales = month_over_month(sales, by, keep_first=True)

    spend_error = when(
        F.min("marketing_spend") == F.max("marketing_spend"), "unvarying_spend"
    )
    entry = make_struct(month="month", value="growth", since="previous_month")
    return sales.groupBy(*by).agg(
        *sales_measures(*STATISTICS),
        *alias_columns(
            refusal=coalesce(
                F.min("problem"), spend_error, when(count("*") == 0, "no_rows")
            ),
            growth=sort_array(
                collect_list(when(col("previous_month").isNotNull(), entry))
            ),
            best_growth=_first_peak_month("growth"),
            best_share=_first_peak_month("online_share"),
        ),
    )


def report_metrics(figures: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unpivot to one row per metric, with its unrounded ``value`` and formatted ``shown`` text.

    A rejected series produces a single 'refused' row.
    """
    null_str = lit(None).cast("string")
    null_double = lit(None).cast("double")

    def make_entry(metric: str, value: Column, month: Column = null_str) -> Column:
        return make_struct(
            metric=lit(metric), month=month, value=value, shown=_FORMATS[metric](value)
        )

    def make_monthly_entry(metric: str, record: Column) -> Column:
        return make_entry(metric, record["value"], record["month"])

    metric_entries = concat(
        array(*[make_entry(name, col(name)) for name in STATISTICS]),
        array(
            *[
                make_monthly_entry(name, col(name))
                for name in ("best_growth", "best_share")
            ]
        ),
        transform("growth", lambda record: make_monthly_entry("growth", record)),
    )
    rejection = make_struct(
        metric=lit("refused"), month=null_str, value=null_double, shown=null_str
    )
    entries = when(col("refusal").isNull(), metric_entries).otherwise(array(rejection))
    return figures.select(*by, inline(entries))


def report_lines(figures: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Render each valid series as Markdown, one ``(line_no, section, text)`` row per line."""

    def tag_lines(section: str, texts: Column) -> Column:
        return transform(
            texts, lambda text: make_struct(section=lit(section), text=text)
        )

    sections = {"Title": array(_build_title(by)), **_build_sections(ReportLabels())}
    lines = concat(*[tag_lines(*section) for section in sections.items()])
    return (
        figures.filter(col("refusal").isNull())
        .select(*by, posexplode(lines).alias("index", "line"))
        .select(*by, (col("index") + 1).alias("line_no"), "line.*")
    )


def report_documents(figures: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Render the full ``markdown`` document for each valid series."""
    markdown = concat_ws("\n", _build_title(by), report_body()).alias("markdown")
    return figures.filter(col("refusal").isNull()).select(*by, markdown)


def report_body(labels: ReportLabels = ReportLabels()) -> Column:
    """Render the Markdown body, without the title, for a row of :func:`report_figures`."""
    return concat_ws("\n", *_build_sections(labels).values())


def sales_report(raw_sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build the report lines for each valid series in the raw sales data."""
    return report_lines(report_figures(raw_sales, by), by)


def _build_title(by: Sequence[str]) -> Column:
    key_labels = [concat(lit(f"{key} "), col(key).cast("string")) for key in by]
    return concat_ws(", ", lit("# Sales report"), *key_labels)


def _build_sections(labels: ReportLabels) -> dict[str, Column]:
    """Map each section heading to its array of Markdown lines, including the heading line."""

    def format_bullet(
        label: Column, metric: str, value: Column, *suffix: Column
    ) -> Column:
        formatted = coalesce(concat(_FORMATS[metric](value), *suffix), lit("undefined"))
        return concat(lit("- "), label, lit(": "), formatted)

    def format_bullets(metrics: dict[str, str]) -> Column:
        return array(
            *[
                format_bullet(lit(label), name, col(name))
                for name, label in metrics.items()
            ]
        )

    def format_peak(metric: str) -> Column:
        value = col(metric)["value"]
        month = col(metric)["month"]
        return array(format_bullet(lit("Highest"), metric, value, lit(" in "), month))

    def format_growth(entry: Column) -> Column:
        period = concat_ws(" to ", entry["since"], entry["month"])
        return format_bullet(period, "growth", entry["value"], lit(labels.after_growth))

    sections = {
        labels.metrics: [format_bullets(_KEY_METRICS)],
        labels.marketing: [format_bullets(_MARKETING_METRICS)],
        labels.growth: [transform("growth", format_growth), format_peak("best_growth")],
        labels.share: [format_bullets(_SHARE_METRICS), format_peak("best_share")],
    }
    return {
        name: concat(lit(["", f"## {name}", ""]), *body)
        for name, body in sections.items()
    }


def _first_peak_month(col_name: str) -> Column:
    """Build an aggregate returning a column's maximum and the earliest month it occurs in."""
    value = col(col_name)
    sort_key = when(value.isNotNull(), struct(-value, "month"))
    return min_by(make_struct(month="month", value=value), sort_key)
