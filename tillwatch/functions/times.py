"""Helpers for timezone-naive timestamps and ``yyyy-MM`` month strings.

Spark's ``date_format``, ``date_trunc`` and ``timestampdiff`` convert through the session time
zone, which shifts timestamps that fall in a daylight saving gap. These helpers avoid that.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    floor,
    format_string,
    lit,
    pmod,
    substring,
    substring_index,
    to_date,
    trunc,
    when,
)

from tillwatch.functions.columns import ColumnOrName, as_column

MICROSECOND = timedelta(microseconds=1)

_MONTH_PATTERN = r"(?!0000)[0-9]{4}-(?:0[1-9]|1[0-2])"
_DATE_PATTERN = _MONTH_PATTERN + r"-[0-9]{2}"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r" [0-9]{2}:[0-9]{2}:[0-9]{2}"


def is_valid_month(text: ColumnOrName) -> Column:
    """Check whether the text is a valid month in strict ``yyyy-MM`` format."""
    return as_column(text).rlike(rf"\A{_MONTH_PATTERN}\z")


def parse_date(text: ColumnOrName) -> Column:
    """Parse a strict ``yyyy-MM-dd`` string as a date; null if invalid."""
    text = as_column(text)
    return when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse a strict ``yyyy-MM-dd HH:mm:ss`` string as ``timestamp_ntz``; null if invalid."""
    text = as_column(text)
    return when(
        text.rlike(rf"\A{_TIMESTAMP_PATTERN}\z"), text.try_cast("timestamp_ntz")
    )


def timestamp_label(ts: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, truncating fractional seconds."""
    return substring_index(as_column(ts).cast("timestamp_ntz").cast("string"), ".", 1)


def format_date(value: ColumnOrName) -> Column:
    """Format a date or timestamp as ``yyyy-MM-dd``."""
    return to_date(value).cast("string")


def format_month(value: ColumnOrName) -> Column:
    """Format a date or timestamp as ``yyyy-MM``."""
    return substring_index(format_date(value), "-", 2)


def week_start(ts: ColumnOrName) -> Column:
    """Return the date of the Monday on or before a timestamp."""
    return trunc(to_date(ts), "week")


def month_to_index(month: ColumnOrName) -> Column:
    """Convert a valid ``yyyy-MM`` string to an index where consecutive months differ by one."""
    return substring(month, 1, 4).try_cast("int") * 12 + month_of_year(month) - 1


def month_of_year(month: ColumnOrName) -> Column:
    """Extract the month (1-12) from a valid ``yyyy-MM`` string."""
    return substring(month, 6, 2).try_cast("int")


def month_from_index(month_index: Column) -> Column:
    """Convert a month index to ``yyyy-MM``; the inverse of :func:`month_to_index`."""
    return format_string("%04d-%02d", floor(month_index / 12), month_index % 12 + 1)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed seconds from ``start`` to ``end``, including fractional seconds."""
    return _exact_seconds(as_column(end) - as_column(start)).cast("double")


def epoch_micros(ts: ColumnOrName) -> Column:
    """Convert a timestamp to integer microseconds since the Unix epoch."""
    return (_exact_seconds(as_column(ts) - _epoch()) * 1_000_000).cast("long")


def time_bucket_index(ts: ColumnOrName, duration: timedelta) -> Column:
    """Return the index of the epoch-aligned bucket of ``duration`` that contains ``ts``."""
    micros = epoch_micros(ts)
    bucket_micros = lit(duration // MICROSECOND)
    return call_function("div", micros - pmod(micros, bucket_micros), bucket_micros)


def time_bucket_start(bucket_index: ColumnOrName, duration: timedelta) -> Column:
    """Return the start timestamp of a bucket identified by :func:`time_bucket_index`."""
    return _epoch() + as_column(bucket_index) * lit(duration)


def _epoch() -> Column:
    return lit("1970-01-01").cast("timestamp_ntz")


def _exact_seconds(interval: Column) -> Column:
    return interval.cast("decimal(18,6)")
