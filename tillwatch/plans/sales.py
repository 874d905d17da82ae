"""Jobs that build dashboards, reports and page data from monthly sales files.

The input is CSV with a header, or Parquet if its path ends in ``.parquet``. It has the columns
``month``, ``marketing_spend``, ``online_sales`` and ``in_store_sales`` in any order. If it has a
``store_id`` column it holds one series per store; otherwise it is a single series.
``multiline`` allows line breaks inside quoted fields.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillwatch.operators.payloads import sales_page_index, sales_pages, sales_payload
from tillwatch.operators.report import report_documents, report_figures, report_metrics
from tillwatch.operators.sales import (
    BY_STORE,
    invalid_sales,
    valid_sales,
    flag_conflicting_sales,
)
from tillwatch.operators.site import CHAIN_PATH, site_pages
from tillwatch.sources import schemas
from tillwatch.sources.readers import (
    read_export,
    read_parquet,
    require_columns,
    cast_text_columns,
)
from tillwatch.sources.writers import (
    write_json,
    write_keyed_text,
    write_pages,
    write_report,
    write_table,
)
from tillwatch.workspace import cached, materialize


def sales_dashboard(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    set_aside_path: str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Write the sales dashboard's JSON, one object per series.

    An output path ending in ``.json`` is one file for a single series; any other is a directory.
    Rows with an invalid month, a missing value or conflicting values for a month are quarantined
    in a table at ``set_aside_path``, which defaults to the output name suffixed ``_set_aside``.
    """
    default_quarantine_path = (
        f"{output_path.rstrip('/').removesuffix('.json')}_set_aside"
    )
    with _read_validated_sales(spark, input_path, multiline) as (raw, keys):
        write_table(invalid_sales(raw, keys), set_aside_path or default_quarantine_path)
        return write_json(sales_payload(valid_sales(raw, keys), keys), output_path)


def sales_report(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    separate_files: bool = False,
    multiline: bool = False,
) -> DataFrame:
    """Write a Markdown report for each series.

    Writes ``reports`` (text files, one per series if ``separate_files`` is set), ``refused``
    (series without a report, and the reason) and ``metrics`` (all reported values) under
    ``output_path``. An output path ending in ``.md`` is the report file for a single series; the
    two tables then go to a sibling directory with the same name suffixed ``_tables``.
    """
    tables_dir = output_path
    reports_path = f"{output_path}/reports"
    if output_path.endswith(".md"):
        tables_dir = f"{output_path.removesuffix('.md')}_tables"
        reports_path = output_path
    with _read_validated_sales(spark, input_path, multiline) as (raw, keys):
        figures = materialize(report_figures(raw, keys))
    rejected_series = figures.filter(col("refusal").isNotNull()).select(
        *keys, "refusal"
    )
    write_table(rejected_series, f"{tables_dir}/refused")
    write_report(report_documents(figures, keys), reports_path, keys, separate_files)
    return write_table(report_metrics(figures, keys), f"{tables_dir}/metrics")


def sales_page_data(
    spark: SparkSession,
    input_path: str,
    stores_path: str,
    output_path: str,
    multiline: bool = False,
) -> DataFrame:
    """Write the chart data embedded in each store's report page.

    Writes ``pages`` (one line per store with its ID and JSON, tab-separated) and ``without_page``
    (stores with no valid months or with constant spend) under ``output_path``.
    """
    stores = read_parquet(spark, stores_path, schemas.STORES)
    with _read_validated_sales(spark, input_path, multiline) as (raw, keys):
        require_columns(raw, BY_STORE)
        pages = sales_pages(valid_sales(raw, keys), stores)
        pages = write_keyed_text(pages, f"{output_path}/pages", "store_id", "page_json")
        all_store_ids = (
            raw.select("store_id").union(stores.select("store_id")).distinct()
        )
        write_table(
            all_store_ids.join(pages, "store_id", "left_anti"),
            f"{output_path}/without_page",
        )
    return sales_page_index(pages)


def sales_site(
    spark: SparkSession,
    input_path: str,
    stores_path: str,
    output_path: str,
    multiline: bool = False,
) -> DataFrame:
    """Publish the chain-wide and regional sales reports as Markdown pages.

    Writes ``index.md`` (the chain's page), ``regions`` (one page per region), ``report.md`` (the
    chain's report only) and the tables ``pages`` and ``set_aside`` (invalid rows) under
    ``output_path``. The ``pages`` table lists the current pages; stale files for removed regions
    are not deleted.
    """
    stores = read_parquet(spark, stores_path, schemas.STORES)
    with _read_validated_sales(spark, input_path, multiline) as (raw, keys):
        require_columns(raw, BY_STORE)
        write_table(invalid_sales(raw, keys), f"{output_path}/set_aside")
        pages = write_table(
            site_pages(valid_sales(raw, keys), stores), f"{output_path}/pages"
        )
    chain_report = pages.filter(col("path") == CHAIN_PATH).select(
        lit("report.md"), "report"
    )
    write_pages(
        pages.filter("published").select("path", "page").union(chain_report),
        output_path,
    )
    return pages.drop("report")


@contextmanager
def _read_validated_sales(
    spark: SparkSession, path: str, multiline: bool
) -> Iterator[tuple[DataFrame, Sequence[str]]]:
    """Yield the sales rows, parsed once and flagged with any ``problem``, and the series keys."""
    raw = read_export(spark, path, multiline)
    keys = BY_STORE if "store_id" in raw.columns else ()
    ddl = schemas.MONTHLY_SALES if keys else schemas.SALES_SERIES
    with cached(cast_text_columns(raw, ddl, strict=False)) as typed:
        yield flag_conflicting_sales(typed, keys), keys
