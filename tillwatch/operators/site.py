"""Render static site pages for the chain-wide and regional sales reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_string,
    isnull,
    lit,
    lower,
    regexp_replace,
    sha2,
    size,
    struct,
    substring,
    when,
)

from tillwatch.functions.columns import alias_columns
from tillwatch.functions.formats import to_html_safe_json
from tillwatch.operators.frames import lookup
from tillwatch.operators.payloads import SALES_ARRAYS, sales_payload
from tillwatch.operators.regions import BY_AREA, area_series
from tillwatch.operators.report import ReportLabels, report_body, report_figures
from tillwatch.operators.sales import flag_invalid_sales
from tillwatch.workspace import materialize

CHAIN_PATH = "index.md"

_REPORT_LABELS = ReportLabels(
    metrics="Key Metrics",
    marketing="Relationship Between Marketing and Sales",
    growth="Month-over-Month Growth",
    share="Online Sales Share",
    after_growth=" change in total sales",
)
_PAGE = """---
title: %s
layout: default
---

%s
## Interactive Visualizations

<script type="application/json" id="sales-data">%s</script>
"""


def site_pages(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Build the Markdown ``report``, ``page`` and ``path`` for the chain and each region.

    A page is the report with front matter and chart data. An area with constant spend has no
    regression line, so it is not ``published`` and these three columns are null.
    """
    series = materialize(area_series(sales, stores))
    charts = sales_payload(series, BY_AREA, short_months=True)
    # Validate without the key columns, since a null region is a valid series.
    areas = lookup(
        report_figures(flag_invalid_sales(series), BY_AREA), charts, *BY_AREA
    )

    is_chain = col("level") == "chain"
    region = col("region")
    # Allow only letters, digits and basic punctuation to prevent front matter or markup injection.
    region_label = concat(
        lit("region "), regexp_replace(region, r"[^\p{L}\p{N}.,'()]+", " ")
    )
    area_label = when(is_chain, "whole chain").otherwise(
        coalesce(region_label, lit("no region"))
    )
    title = concat(lit("Sales report, "), area_label)
    report = concat(lit("# "), title, lit("\n"), report_body(_REPORT_LABELS), lit("\n"))
    is_published = isnull("refusal")
    page_cols = {
        "path": when(is_chain, CHAIN_PATH).otherwise(_region_path(region)),
        "page": format_string(
            _PAGE, title, report, to_html_safe_json(struct(*SALES_ARRAYS))
        ),
        "report": report,
    }
    return areas.select(
        *BY_AREA,
        *alias_columns(month_count=size("months").cast("long"), published=is_published),
        *[when(is_published, expr).alias(name) for name, expr in page_cols.items()],
    )


def _region_path(region: Column) -> Column:
    """Build a safe file path, with a hash suffix to distinguish regions that share a slug."""
    slug = substring(regexp_replace(lower(region), "[^a-z0-9]+", "-"), 1, 40)
    file_stem = concat(
        lit("region-"), slug, lit("-"), substring(sha2(region, 256), 1, 16)
    )
    return concat(lit("regions/"), coalesce(file_stem, lit("no-region")), lit(".md"))
