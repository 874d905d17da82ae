"""Cumulative aggregates per key, as of a fixed delay before each row.

Spark recomputes a sliding range frame for every row, which is quadratic on a skewed key. An
expanding frame is linear, and a trailing window is the difference between two expanding frames.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, lit, when

from tillwatch.functions.times import MICROSECOND, epoch_micros
from tillwatch.operators.slicing import (
    FIRST_MARKER_COL,
    LAST_MARKER_COL,
    SliceBoundaries,
    sample_slice_boundaries,
)
from tillwatch.operators.timeline import (
    PRECEDING_FRAME,
    CUMULATIVE_FRAME,
    WindowAggregate,
    Timeline,
    max_of,
)

# Marker times are in half microseconds, so a read sorts after all updates at the same timestamp.
_READ_OFFSET = 1


class AsOf(NamedTuple):
    """A ``running`` aggregate over the key's rows at least ``delay`` before the current row."""

    delay: timedelta
    running: WindowAggregate


@dataclass(frozen=True)
class _Delayed(WindowAggregate):
    """A running aggregate that includes a row only once ``delay`` has elapsed."""

    delay: timedelta

    def within(self, window: WindowSpec) -> Column:
        frame_end = -(self.delay // MICROSECOND)
        lookback_window = window.orderBy("_at").rangeBetween(
            Window.unboundedPreceding, frame_end
        )
        return self.aggregate(self.value).over(lookback_window)


def add_lookback_values(
    df: DataFrame, by: Sequence[str], id_cols: Sequence[str], specs: Mapping[str, AsOf]
) -> DataFrame:
    """Add ``specs`` and ``previous_ts`` to rows with a ``ts``, deduplicating on ``id_cols``."""
    ts_micros = epoch_micros("ts")
    markers = [2 * ts_micros + offset for offset in _marker_offsets(specs)]
    boundaries = sample_slice_boundaries(df, by, ["ts", *id_cols], markers)
    with_micros = df.withColumn("_at", ts_micros)
    if boundaries is None:
        return _lookback_with_range_frames(with_micros, by, id_cols, specs)
    unsliced = _lookback_with_range_frames(
        with_micros.filter(~boundaries.in_cut_key), by, id_cols, specs
    )
    return unsliced.unionByName(
        _lookback_with_markers(
            with_micros.filter(boundaries.in_cut_key), by, id_cols, specs, boundaries
        )
    )


def _lookback_with_range_frames(
    df: DataFrame, by: Sequence[str], id_cols: Sequence[str], specs: Mapping[str, AsOf]
) -> DataFrame:
    """Compute lookback aggregates with expanding range frames, for keys that fit in one task."""
    window = Window.partitionBy(*by).orderBy("_at")

    def aggregate_as_of(delay: timedelta, running: WindowAggregate) -> Column:
        lookback_window = window.rangeBetween(
            Window.unboundedPreceding, -(delay // MICROSECOND)
        )
        return running.aggregate(running.value).over(lookback_window)

    deduplicated = Timeline.cut_at(
        None, df, by, ["_at", *id_cols], previous=["ts"]
    ).rows
    lookback_cols = {name: aggregate_as_of(*spec) for name, spec in specs.items()}
    return deduplicated.withColumns(lookback_cols).drop("_at")


def _lookback_with_markers(
    df: DataFrame,
    by: Sequence[str],
    id_cols: Sequence[str],
    specs: Mapping[str, AsOf],
    boundaries: SliceBoundaries,
) -> DataFrame:
    """Compute lookback aggregates for skewed keys that are split into slices.

    A range frame cannot span slices, so each row gets an update marker at every time it enters an
    aggregate, and a read marker at its own timestamp. The row is replicated once to each slice
    containing any of its markers. A range frame covers the markers within a slice, and the
    timeline merges in the aggregates of earlier slices.
    """
    marker_in_slice = {
        offset: lit(index).between(col(FIRST_MARKER_COL), col(LAST_MARKER_COL))
        for index, offset in enumerate(_marker_offsets(specs))
    }
    has_read_marker = marker_in_slice[_READ_OFFSET]

    def build_delayed_aggregate(
        delay: timedelta, running: WindowAggregate
    ) -> WindowAggregate:
        value = when(marker_in_slice[_delay_to_offset(delay)], running.value)
        return _Delayed(
            value, CUMULATIVE_FRAME, running.aggregate, running.combine, delay
        )

    timeline = Timeline.cut_at(boundaries, df, by, ["_at", *id_cols]).add(
        previous_ts=max_of(when(has_read_marker, col("ts")), PRECEDING_FRAME),
        **{name: build_delayed_aggregate(*spec) for name, spec in specs.items()},
    )
    return timeline.rows.filter(has_read_marker).drop(
        "_at", FIRST_MARKER_COL, LAST_MARKER_COL
    )


def _marker_offsets(specs: Mapping[str, AsOf]) -> list[int]:
    """Return the distinct marker offsets from a row's timestamp, in ascending order."""
    return sorted(
        {_READ_OFFSET, *(_delay_to_offset(spec.delay) for spec in specs.values())}
    )


def _delay_to_offset(delay: timedelta) -> int:
    return 2 * (delay // MICROSECOND)
