"""Read Parquet and CSV inputs, resolving columns by name."""

from collections.abc import Callable, Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    inline,
    lit,
    raise_error,
    struct,
)
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tillwatch.functions.money import parse_amount
from tillwatch.sources.schemas import TABLES

# RFC 4180 escapes a quote by doubling it, while Spark defaults to a backslash. Without
# enforceSchema=false, a file with a mismatched header would silently be read by column position.
CSV_OPTIONS = {"header": "true", "escape": '"', "enforceSchema": "false"}

_MISSING_INPUT_ERRORS = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def conform_to_schema(
    spark: SparkSession, data: DataFrame | Iterable, ddl: str
) -> DataFrame:
    """Conform a DataFrame or local records to a DDL schema.

    DataFrame columns are selected by name and cast. Extra columns are dropped, and missing
    columns raise an error instead of being filled with nulls.
    """
    schema = StructType.fromDDL(ddl)
    if not isinstance(data, DataFrame):
        return spark.createDataFrame(data, schema)
    require_columns(data, schema.names)
    return data.select([col(field.name).cast(field.dataType) for field in schema])


def create_literal_table(
    spark: SparkSession, rows: Iterable[tuple], ddl: str
) -> DataFrame:
    """Build a small DataFrame, such as model weights, from literals to avoid Python workers."""
    records = array(*[struct(*map(lit, row)) for row in rows]).cast(
        f"array<struct<{ddl}>>"
    )
    return spark.range(1, numPartitions=1).select(inline(records))


def create_empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).select(null_columns).limit(0)


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise a ``ValueError`` listing any required columns that are missing."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise ValueError(f"input lacks the declared columns: {', '.join(missing)}")


def read_parquet(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """Read Parquet files and conform them to a DDL schema."""
    return conform_to_schema(spark, spark.read.parquet(path), ddl)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name`` under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir`` using its schema in ``TABLES``."""
    return read_parquet(spark, table_path(data_dir, name), TABLES[name])


def read_csv_text(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read CSV files that share a header, with all columns as strings and empty values as null.

    ``multiline`` allows line breaks inside quotes, but limits parallelism to one task per file.
    """
    return spark.read.options(**CSV_OPTIONS).csv(path, multiLine=multiline)


def read_export(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read CSV files as string columns, or Parquet if the path ends in ``.parquet``."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path)
    return read_csv_text(spark, path, multiline)


def read_csv_inferred(
    spark: SparkSession, path: str, multiline: bool = False
) -> DataFrame:
    """Read CSV files with schema inference, which takes an extra pass over the data."""
    return spark.read.options(**CSV_OPTIONS).csv(
        path, inferSchema=True, multiLine=multiline
    )


def read_csv_typed(
    spark: SparkSession,
    path: str,
    ddl: str,
    strict: bool = True,
    multiline: bool = False,
) -> DataFrame:
    """Read the declared columns of CSV files by header name; see :func:`cast_text_columns`."""
    return cast_text_columns(read_csv_text(spark, path, multiline), ddl, strict)


def cast_text_columns(df: DataFrame, ddl: str, strict: bool = True) -> DataFrame:
    """Cast string columns to their declared types and drop undeclared columns.

    A blank or malformed value in a non-string column fails the job when ``strict``, and otherwise
    becomes null. Doubles are parsed as monetary amounts, so a value too large to represent exact
    cents counts as malformed.
    """
    schema = StructType.fromDDL(ddl)
    require_columns(df, schema.names)
    return df.select(
        [_cast_text_column(field, strict).alias(field.name) for field in schema]
    )


def read_or_fallback(
    spark: SparkSession,
    path: str,
    fallback: Callable[[], DataFrame],
    reader: Callable[[SparkSession, str], DataFrame] = read_csv_text,
) -> DataFrame:
    """Read ``path``, or call ``fallback`` if it is missing or has no rows.

    All other errors propagate, so corrupt input is never silently replaced with fallback data.
    """
    try:
        primary_df = reader(spark, path)
    except AnalysisException as error:
        if error.getCondition() not in _MISSING_INPUT_ERRORS:
            raise
        return fallback()
    return fallback() if primary_df.isEmpty() else primary_df


def _cast_text_column(field: StructField, strict: bool) -> Column:
    raw_value = col(field.name)
    if isinstance(field.dataType, StringType):
        return raw_value
    is_money = isinstance(field.dataType, DoubleType)
    parsed_value = (
        parse_amount(raw_value) if is_money else raw_value.try_cast(field.dataType)
    )
    if not strict:
        return parsed_value
    error_message = concat_ws(": ", lit(f"blank or malformed {field.name}"), raw_value)
    return coalesce(parsed_value, raise_error(error_message))
