"""Range-partition the ordered rows of skewed keys into slices of roughly equal size."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    from_json,
    get,
    lit,
    posexplode,
    row_number,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from tillwatch.functions.columns import flag
from tillwatch.functions.formats import JSON_OPTIONS
from tillwatch.workspace import cached

SLICE_ROWS_SETTING = "spark.tillwatch.minSliceRows"
DEFAULT_SLICE_ROWS = 100_000
# Maximum number of slice boundaries; slices grow with the input to stay within it. This limits
# the size of all slice metadata that is collected or broadcast.
MAX_CUTS = 16_384
SAMPLES_PER_SLICE = 16

SLICE_COL = "_slice"
ECHO_COL = "_echo"
FIRST_MARKER_COL = "_first_mark"
LAST_MARKER_COL = "_last_mark"


@dataclass(frozen=True)
class SliceBoundaries:
    """Inclusive slice upper bounds, ascending, each as the JSON of a row's key and order columns.

    ``in_cut_key`` is true for all rows of the keys that have a boundary. ``heavy_copies`` means
    that duplicates of a single row, which no boundary can separate, fill a whole slice. With
    ``marks``, a row has one position per marker time, and slices end at those positions.
    """

    positions: Sequence[str]
    position_type: StructType
    in_cut_key: Column
    heavy_copies: bool
    marks: Sequence[Column] = ()

    def assign(self, df: DataFrame) -> DataFrame:
        """Add ``SLICE_COL``, which increases in a key's sort order and is constant in unsplit keys.

        A boundary row is replicated at the start of the next slice with ``ECHO_COL`` set to 1, so
        every row's predecessor is in the same slice. With ``marks``, a row is instead emitted once
        per slice that contains any of its markers, with their index range in ``FIRST_MARKER_COL``
        and ``LAST_MARKER_COL``, and ``ECHO_COL`` is always 0.
        """
        if self.marks:
            return self._assign_by_marks(df)
        position = col("_position")
        slice_id = col(SLICE_COL)
        is_boundary = position == get(self._array(self.positions), slice_id)
        slice_offsets = when(is_boundary, lit([0, 1])).otherwise(lit([0]))
        replicated = self._locate(df).withColumn(ECHO_COL, explode(slice_offsets))
        return replicated.withColumn(SLICE_COL, slice_id + col(ECHO_COL)).drop(
            "_position"
        )

    def _assign_by_marks(self, df: DataFrame) -> DataFrame:
        marker_index = col("_mark")
        slice_id = col(SLICE_COL)

        def is_after_boundary(other_index: Column, boundary_index: Column) -> Column:
            """Return whether another marker of the row is after a boundary; null if it's absent."""
            other_position = col("_position").withField(
                "_mark_at", get("_marks", other_index)
            )
            return other_position.withField("_mark", other_index) > get(
                self._array(self.positions), boundary_index
            )

        is_first_in_slice = (marker_index == 0) | ~is_after_boundary(
            marker_index - 1, slice_id - 1
        )
        later_marker_flags = [
            flag(
                (marker_index < index)
                & ~is_after_boundary(lit(index), slice_id).eqNullSafe(True)
            )
            for index in range(1, len(self.marks))
        ]
        with_markers = df.withColumn("_marks", array(*self.marks))
        # Drop redundant markers with explode; a filter would be pushed into every search level.
        return (
            self._locate(
                with_markers.select(
                    "*", posexplode("_marks").alias("_mark", "_mark_at")
                )
            )
            .withColumn(ECHO_COL, explode(when(is_first_in_slice, lit([0]))))
            .withColumns(
                {
                    FIRST_MARKER_COL: marker_index,
                    LAST_MARKER_COL: marker_index + sum(later_marker_flags),
                }
            )
            .drop("_marks", "_mark_at", "_mark", "_position")
        )

    def _locate(self, df: DataFrame) -> DataFrame:
        """Add each row's ``_position`` and ``SLICE_COL``, the number of boundaries before it."""
        position = col("_position")
        slice_id = col(SLICE_COL)
        search_key = when(self.in_cut_key, struct(*self.position_type.names))
        df = df.withColumns({"_position": search_key, SLICE_COL: lit(0)})
        # Binary search with one projection per level. A loop in a higher-order function would
        # fall out of whole-stage codegen and cost more than the shuffle that follows.
        for level in reversed(range(len(self.positions).bit_length())):
            pivots = self._array(self.positions[2**level - 1 :: 2 ** (level + 1)])
            df = df.withColumn(
                SLICE_COL, 2 * slice_id + flag(position > get(pivots, slice_id))
            )
        return df

    def _array(self, positions: Sequence[str]) -> Column:
        json_array = lit(f"[{','.join(positions)}]")
        return from_json(json_array, ArrayType(self.position_type), JSON_OPTIONS)


def rows_per_slice(df: DataFrame) -> int:
    """Return the row count at which a key is split, from the Spark session config of ``df``."""
    return int(df.sparkSession.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))


def sample_slice_boundaries(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    markers: Sequence[Column] = (),
) -> SliceBoundaries | None:
    """Pick every ``SAMPLES_PER_SLICE``-th row of each key in a random sample as a slice boundary.

    Small keys get no boundary, and the result is None when no key gets one. Sampling affects only
    how the work is distributed: all rows are processed, and any boundaries give the same results.

    ``markers`` are ascending times computed from the ``order`` columns. If given, skewed keys are
    split on the markers of their sampled rows, with ties broken by the order of ``markers``.
    """
    slice_size = rows_per_slice(df)
    stride = min(SAMPLES_PER_SLICE, slice_size)
    positions = df.select(*by, *order).sample(stride / slice_size, seed=0)
    if markers:
        with_key_counts = positions.withColumn(
            "_size", count("*").over(Window.partitionBy(*by))
        )
        order = ["_mark_at", "_mark", *order]
        positions = (
            with_key_counts.filter(col("_size") >= stride)
            .select("*", posexplode(array(*markers)).alias("_mark", "_mark_at"))
            .select(*by, *order)
        )
    key_hash = xxhash64(lit(0), *by)
    position = to_json(struct(*positions.columns), JSON_OPTIONS)
    with cached(positions) as sample:
        candidate_count = sample.count() // stride
        if candidate_count == 0:
            return None
        # Downsample further for very large inputs, which makes the slices larger.
        boundaries = (
            sample.sample(min(1.0, MAX_CUTS / 2 / candidate_count), seed=1)
            .withColumn(
                "_nth", row_number().over(Window.partitionBy(*by).orderBy(*order))
            )
            .filter(col("_nth") % stride == 0)
            .orderBy(positions.columns)
            .select(key_hash.alias("key_hash"), position.alias("position"))
            .take(MAX_CUTS)
        )
    if not boundaries:
        return None
    distinct_positions = list(
        dict.fromkeys(boundary.position for boundary in boundaries)
    )
    return SliceBoundaries(
        positions=distinct_positions,
        position_type=positions.schema,
        in_cut_key=key_hash.isin(
            sorted({boundary.key_hash for boundary in boundaries})
        ),
        heavy_copies=len(distinct_positions) < len(boundaries),
        marks=markers,
    )
