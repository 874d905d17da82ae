"""Ordered window functions that stay parallel under key skew.

A standard window sends all rows of a key to one task, and a corporate account or a large merchant
can hold a third of a ledger. A :class:`Timeline` splits such hot keys into consecutive slices and
evaluates the window per slice. It then merges in one row of partial aggregates per slice, so
results match the standard window exactly. With no hot keys, it uses the standard window.

    timeline = Timeline.of(tx, by=["account_id"], order=["ts", "tx_id"], previous=["device_id"])
    timeline.add(spent=sum_of("amount"), sequence_no=row_count()).rows
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, greatest, least, lit, struct

from tillwatch.functions.columns import (
    ColumnOrName,
    all_of,
    as_column,
    alias_columns,
    make_struct,
)
from tillwatch.operators.frames import lookup
from tillwatch.operators.slicing import (
    ECHO_COL,
    SLICE_COL,
    SliceBoundaries,
    sample_slice_boundaries,
)
from tillwatch.workspace import materialize

# Window frame bounds (start, end), as passed to rowsBetween.
WindowFrame = tuple[int, int]
CUMULATIVE_FRAME: WindowFrame = (Window.unboundedPreceding, Window.currentRow)
PRECEDING_FRAME: WindowFrame = (Window.unboundedPreceding, -1)
UNBOUNDED_FRAME: WindowFrame = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class WindowAggregate:
    """An ``aggregate`` of ``value`` over ``frame``; ``combine`` merges its partial results."""

    value: Column
    frame: WindowFrame
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]

    def within(self, window: WindowSpec) -> Column:
        """Compute the partial aggregate within the row's own slice."""
        return self.aggregate(self.value).over(window.rowsBetween(*self.frame))

    def across(self, summary: Column, window: WindowSpec) -> Column:
        """Aggregate the summaries of preceding slices, or of all slices for an unbounded frame."""
        frame = UNBOUNDED_FRAME if self.frame == UNBOUNDED_FRAME else PRECEDING_FRAME
        return self.aggregate(summary).over(window.rowsBetween(*frame))

    def merge(self, within: Column, across: Column) -> Column:
        """Merge the partial aggregates; ``across`` is null for keys that were not split."""
        if self.frame == UNBOUNDED_FRAME:
            return coalesce(across, within)
        return self.combine(within, across)


def sum_of(
    value: ColumnOrName, frame: WindowFrame = CUMULATIVE_FRAME
) -> WindowAggregate:
    """Return the sum of ``value`` over ``frame``."""
    return WindowAggregate(
        as_column(value), frame, F.sum, lambda a, b: coalesce(a + b, a, b)
    )


def row_count(frame: WindowFrame = CUMULATIVE_FRAME) -> WindowAggregate:
    """Return the number of rows in ``frame``; by default, the 1-based row number."""
    return sum_of(lit(1), frame)


def max_of(
    value: ColumnOrName, frame: WindowFrame = CUMULATIVE_FRAME
) -> WindowAggregate:
    """Return the maximum of ``value`` over ``frame``."""
    return WindowAggregate(as_column(value), frame, F.max, greatest)


def min_of(
    value: ColumnOrName, frame: WindowFrame = CUMULATIVE_FRAME
) -> WindowAggregate:
    """Return the minimum of ``value`` over ``frame``."""
    return WindowAggregate(as_column(value), frame, F.min, least)


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by ``by`` and ordered by ``order``, ascending with nulls first."""

    sliced: DataFrame
    by: Sequence[str]
    order: Sequence[str]
    cuts: SliceBoundaries | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        by: Sequence[str],
        order: Sequence[str],
        previous: Sequence[str] = (),
    ) -> "Timeline":
        """Build a timeline, adding a ``previous_NAME`` lag column for each name in ``previous``.

        ``order`` must end with a non-null id. Rows are deduplicated on ``by`` and ``order``, which
        drops redeliveries in the window's own shuffle. If ``by`` is empty, all rows share one
        key. Sampling the slice boundaries takes an extra pass over the key columns, so ``df``
        should be a scan or a materialized result.
        """
        return cls.cut_at(
            sample_slice_boundaries(df, by, order), df, by, order, previous
        )

    @classmethod
    def apart(
        cls, df: DataFrame, by: Sequence[str], order: Sequence[str]
    ) -> list["Timeline"]:
        """Return a timeline for the regular keys, followed by one for the hot keys, if any.

        This costs a second scan, but regular keys avoid the shuffle in :meth:`reorder`.
        """
        boundaries = sample_slice_boundaries(df, by, order)
        if boundaries is None:
            return [cls.cut_at(None, df, by, order)]
        regular_df = df.filter(~boundaries.in_cut_key)
        hot_df = df.filter(boundaries.in_cut_key)
        return [
            cls.cut_at(None, regular_df, by, order),
            cls.cut_at(boundaries, hot_df, by, order),
        ]

    @classmethod
    def cut_at(
        cls,
        boundaries: SliceBoundaries | None,
        df: DataFrame,
        by: Sequence[str],
        order: Sequence[str],
        previous: Sequence[str] = (),
    ) -> "Timeline":
        """Like :meth:`of`, but with precomputed ``boundaries``, or ``None`` to skip slicing."""
        if boundaries is not None:
            df = boundaries.assign(
                df.dropDuplicates([*by, *order]) if boundaries.heavy_copies else df
            )
            # An explicit partition count stops AQE from coalescing slices that compress well.
            df = df.repartition(_shuffle_partitions(df), *by, SLICE_COL)
        timeline = cls(df, by, order, boundaries)

        def lag(name: str) -> Column:
            return F.lag(name).over(timeline._slice_window())

        is_duplicate = all_of(lag(name).eqNullSafe(col(name)) for name in order)
        if boundaries is not None:
            is_duplicate |= col(ECHO_COL) == 1
        lagged = {f"previous_{name}": lag(name) for name in previous}
        deduped = df.withColumns({**lagged, "_surplus": is_duplicate}).filter(
            ~col("_surplus")
        )
        return replace(timeline, sliced=deduped.drop("_surplus", ECHO_COL))

    @property
    def rows(self) -> DataFrame:
        """The rows with all columns added so far."""
        return self.sliced.drop(SLICE_COL)

    def with_table(self, lookup_df: DataFrame) -> DataFrame:
        """Left join the rows to ``lookup_df``, which must have one row per non-null key.

        An unsliced timeline has no hot keys, so the join reuses the window's shuffle.
        """
        if self.cuts is None:
            return self.rows.join(lookup_df, list(self.by), "left").select(
                *self.rows.columns, *lookup_df.drop(*self.by).columns
            )
        return lookup(self.rows, lookup_df, *self.by)

    def add(self, **aggs: WindowAggregate) -> "Timeline":
        """Add a column for each window aggregate. Later calls can reference these columns."""
        window = self._slice_window()
        df = self.sliced.withColumns(
            {name: agg.within(window) for name, agg in aggs.items()}
        )
        if self.cuts is not None:
            # Safe to broadcast: one row per slice of a hot key, so at most twice MAX_CUTS.
            cross_slice_df = broadcast(self._carried(aggs))
            merged = {
                name: agg.merge(col(name), col("_carried")[name])
                for name, agg in aggs.items()
            }
            df = df.join(
                cross_slice_df, struct(*self.by, SLICE_COL) == col("_into"), "left"
            )
            df = df.withColumns(merged).drop("_into", "_carried")
        return replace(self, sliced=df)

    def derive(self, **columns: Column) -> "Timeline":
        """Add columns computed from the current row only."""
        return replace(self, sliced=self.sliced.withColumns(columns))

    def drop(self, *names: str) -> "Timeline":
        """Drop intermediate columns."""
        return replace(self, sliced=self.sliced.drop(*names))

    def reorder(self, order: Sequence[str]) -> "Timeline":
        """Change the sort order within each key. An unsliced timeline needs no extra shuffle."""
        if self.cuts is None:
            return replace(self, order=order)
        return Timeline.of(materialize(self.rows), self.by, order)

    def _slice_window(self) -> WindowSpec:
        keys = self.by if self.cuts is None else (*self.by, SLICE_COL)
        return Window.partitionBy(*keys).orderBy(*self.order)

    def _carried(self, aggs: dict[str, WindowAggregate]) -> DataFrame:
        """Compute the cross-slice aggregates to merge into each slice of a hot key."""
        summaries = (
            self.sliced.filter(self.cuts.in_cut_key)
            .groupBy(*self.by, SLICE_COL)
            .agg(*[agg.aggregate(agg.value).alias(name) for name, agg in aggs.items()])
        )
        window = Window.partitionBy(*self.by).orderBy(SLICE_COL)
        cross_slice = {
            name: agg.across(col(name), window) for name, agg in aggs.items()
        }
        return summaries.select(
            alias_columns(
                _into=struct(*self.by, SLICE_COL), _carried=make_struct(**cross_slice)
            )
        )


def _shuffle_partitions(df: DataFrame) -> int:
    conf = df.sparkSession.conf
    aqe_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or conf.get("spark.sql.shuffle.partitions"))
