"""Column expressions for parsing CSV text.

Spark's ``from_csv`` requires one schema for all rows and silently repairs malformed quoting.
Uploaded files each have their own header and must be rejected if malformed, so they are parsed
here instead.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    array_remove,
    coalesce,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    split,
    struct,
    substring,
    transform,
    trim,
    when,
)

from tillwatch.functions.columns import ColumnOrName, all_of, as_column, is_finite

# Matches one RFC 4180 field. Possessive quantifiers keep matching linear and avoid stack overflow.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
INTEGER = r"\A-?[0-9]+\z"
DECIMAL_PATTERN = r"\A-?[0-9]+(?:\.[0-9]+)?\z"


def split_csv_lines(content: ColumnOrName) -> Column:
    """Split content on LF or CRLF and drop empty lines. Null content yields an empty array."""
    return array_remove(split(coalesce(content, lit("")), r"\r?\n"), "")


def is_well_quoted(line: ColumnOrName) -> Column:
    """Check whether a line follows RFC 4180 quoting rules."""
    line = as_column(line)
    return ~line.contains('"') | line.rlike(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
    )


def csv_fields(line: ColumnOrName) -> Column:
    """Split a line into unquoted, trimmed fields. Return null if the quoting is malformed."""
    line = as_column(line)
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"))
    return when(~line.contains('"'), transform(split(line, ","), _strip)).when(
        is_well_quoted(line),
        transform(raw_fields, lambda field: _strip(_unquote(field))),
    )


def header_positions(header: Column, names: Sequence[str]) -> Column:
    """Return a struct of each name's index in ``header``; null if any is missing or duplicated."""
    is_valid = all_of(
        size(header) - size(array_remove(header, name)) == 1 for name in names
    )
    indexes = [
        (array_position(header, name) - 1).cast("int").alias(name) for name in names
    ]
    return when(is_valid, struct(*indexes))


def parse_integer(text: Column, data_type: str) -> Column:
    """Cast ASCII digits with an optional minus to ``data_type``; null if invalid or out of range."""
    return when(text.rlike(INTEGER), text.try_cast(data_type))


def parse_decimal(text: Column) -> Column:
    """Parse an integer with an optional fractional part as a finite double; null if invalid."""
    number = text.try_cast("double")
    return when(text.rlike(DECIMAL_PATTERN) & is_finite(number), number)


def _strip(field: Column) -> Column:
    return trim(field)


def _unquote(field: Column) -> Column:
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)
