"""Rankings and exact medians for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tillwatch.functions.columns import ColumnOrName
from tillwatch.operators.timeline import (
    UNBOUNDED_FRAME,
    Timeline,
    max_of,
    min_of,
    row_count,
)


def top_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    k: int,
    rank: str = "position",
) -> DataFrame:
    """Return the top ``k`` rows of each group, numbered from 1 in the column ``rank``.

    Spark applies the limit within each task before the shuffle, so a large group shuffles only
    ``k`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn(rank, row_number).filter(col(rank) <= k)


def first_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(df, by, order_by, 1, rank="_rank").drop("_rank")


def with_median_candidates(timeline: Timeline) -> Timeline:
    """Add ``group_size`` and ``middle``, the first sort column on each key's middle row(s).

    The mean of ``middle`` is the key's exact median. Spark's ``median`` would hold all of a
    group's values in one task's memory, whereas this ranks them across tasks.
    """
    timeline = timeline.add(_rank=row_count(), group_size=row_count(UNBOUNDED_FRAME))
    is_middle_row = (2 * col("_rank") - col("group_size")).between(0, 2)
    return timeline.derive(middle=when(is_middle_row, col(timeline.order[0]))).drop(
        "_rank"
    )


def with_median(timeline: Timeline, output_col: str) -> Timeline:
    """Add ``group_size`` and the exact per-key median of the first sort column to every row."""
    timeline = with_median_candidates(timeline)
    timeline = timeline.add(
        _low=min_of("middle", UNBOUNDED_FRAME), _high=max_of("middle", UNBOUNDED_FRAME)
    )
    median = (col("_low") + col("_high")) / 2
    return timeline.derive(**{output_col: median}).drop("middle", "_low", "_high")
