"""Display formatting for reports and dashboards. Null numbers produce null strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    format_number,
    lit,
    replace,
    to_json,
    when,
)

from tillwatch.functions.columns import ColumnOrName, as_column

# Preserve null fields and timestamp microseconds, both of which Spark drops by default.
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def format_usd(amount: ColumnOrName, decimals: int = 2) -> Column:
    """Format a dollar amount with thousands separators.

    Nonzero ``decimals`` selects the report style: ``$1,234.50`` and ``$-1.00``. Zero selects the
    dashboard style: ties round away from zero, the sign comes first (``-$7``) and zero is unsigned.
    """
    if decimals:
        return concat(lit("$"), format_number(amount, decimals))
    rounded = F.round(amount)
    return concat(
        when(rounded < 0, "-$").otherwise("$"), format_number(F.abs(rounded), 0)
    )


def format_metric(value: ColumnOrName, decimals: int, percent: bool = False) -> Column:
    """Format with fixed decimals and no commas. With ``percent``, 0.053 becomes ``5.3%``."""
    pattern = f"{0:.{decimals}f}"
    if percent:
        return concat(_format_number(as_column(value) * 100, pattern), lit("%"))
    return _format_number(value, pattern)


def channel_label(channel: ColumnOrName, rate: ColumnOrName) -> Column:
    """Build a chart label like ``pos (2.5%)`` or ``atm (5%)``. A null channel shows as ``null``."""
    name = coalesce(channel, lit("null"))
    return concat(name, lit(" ("), _format_number(rate, "0.##"), lit("%)"))


def to_html_safe_json(value: ColumnOrName) -> Column:
    """Serialize a struct to JSON that is safe to embed in an HTML ``script`` element.

    ``</`` would close the element, and ``<!--`` could hide its closing tag. Both are replaced
    with JSON escapes, so parsing restores the original text.
    """
    escaped = replace(to_json(value, JSON_OPTIONS), lit("</"), lit("<\\/"))
    return replace(escaped, lit("<!--"), lit("<\\u0021--"))


def _format_number(value: ColumnOrName, pattern: str) -> Column:
    return call_function("format_number", as_column(value), lit(pattern))
