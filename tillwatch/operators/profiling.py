"""Daily column profiling for detecting missing dates and unpopulated columns in a feed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    datediff,
    isnull,
    lag,
    lit,
    posexplode,
    trim,
    when,
)

from tillwatch.functions.columns import alias_columns
from tillwatch.operators.frames import union_by_name

# Spark sizes partitions by compressed bytes, but a value that takes a few bytes in a file or a
# shuffle takes about a hundred in the aggregation hash table.
PROFILE_TASK_BYTES = {
    "spark.sql.files.maxPartitionBytes": 16 * 2**20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 2 * 2**20,
}


def daily_profile(df: DataFrame, date: Column) -> DataFrame:
    """Count rows, nulls, blanks, space-padded strings and distinct values per ``date`` and column.

    ``days_missing`` is the number of days without rows immediately before the date. Undated rows
    are grouped under a null date. Values are pre-aggregated within each task, so constant columns
    are cheap. Columns are scanned and aggregated separately per data type, so a task holds values
    of only one type, without casting. For large feeds, cap partition sizes with
    ``PROFILE_TASK_BYTES``.
    """

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    by_dtype = {}
    for name, dtype in df.dtypes:
        by_dtype.setdefault(dtype, []).append(name)
    text, trimmed = col("text"), trim("text")
    counts = alias_columns(
        row_count=F.sum("count"),
        null_count=count_rows_where(col("is_null")),
        blank_count=count_rows_where(trimmed == ""),
        padded_count=count_rows_where((trimmed != "") & (trimmed != text)),
        distinct_count=count_if(~col("is_null")),
    )
    previous_date = lag("date").over(Window.partitionBy("column_name").orderBy("date"))
    return (
        union_by_name(
            _value_counts(df, date, cols, dtype) for dtype, cols in by_dtype.items()
        )
        .groupBy("date", "column_name")
        .agg(*counts)
        .withColumn("days_missing", datediff("date", previous_date) - 1)
    )


def _value_counts(
    df: DataFrame, date: Column, cols: Sequence[str], dtype: str
) -> DataFrame:
    """Count each value per date for columns of one data type. -0.0 is grouped with 0.0."""
    value_attributes = alias_columns(
        column_name=lit(list(cols))[col("position")],
        is_null=isnull("value"),
        text="value" if dtype == "string" else lit(None).cast("string"),
    )
    return (
        df.select(alias_columns(date=date, cells=array(*cols)))
        .select("date", posexplode("cells").alias("position", "value"))
        .groupBy("date", "position", "value")
        .count()
        .select("date", *value_attributes, "count")
    )
