"""Mix sources to target weights using hash thresholds, without sorting the documents.

Each document has a deterministic position, the hash of its id. A source's target is met by a number
of full passes over it, plus the documents below a threshold position. The threshold is derived from
a histogram of sizes by source and leading position bits; only the bucket in which the target is
reached is refined further. All budgets use the same positions, so a smaller mix is a subset of
every larger one.
"""

from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tillwatch.functions.columns import ColumnOrName, as_column, flag, alias_columns
from tillwatch.llm.steps import join_results, materialize
from tillwatch.operators.frames import lookup, union_by_name

# A plan has one row per source and budget. This bounds the amount of data collected and broadcast.
MAX_PLAN_ROWS = 1_000_000

_POSITION_BITS = 60
_BUCKET_BITS = 12

# Takes the source names sorted by code point, nulls last, and returns a weight for each.
WeightFunction = Callable[[Sequence[str | None]], Mapping[str | None, float]]


def word_count(text: ColumnOrName) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast("long")


def plan_mix(
    docs: DataFrame,
    size: ColumnOrName,
    weights: Mapping[str | None, float] | WeightFunction,
    budgets: Sequence[float] = (1.0,),
    max_passes: float = 1.0,
    source: str = "source",
    doc_id: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Compute ``source_size``, ``target``, ``passes`` and ``threshold`` per source and budget.

    A budget is a multiple of the total corpus size, allocated by :func:`capped_targets`. The amount
    sampled from a source differs from its target by at most half a document.

    Null is treated as a regular source, and sources without a weight are not sampled. A null or
    negative size counts as 0. Rows that share an id, including null, hash to the same position and
    are included or excluded together. Other columns are ignored, and empty input gives an empty
    plan. Raises ``ValueError`` if the plan would exceed ``MAX_PLAN_ROWS`` rows.
    """
    doc_size = greatest(as_column(size).cast("long"), lit(0))
    columns = alias_columns(
        source=_source_key(source),
        size=doc_size,
        position=_hash_position(doc_id, lit(seed)),
    )
    doc_sizes = materialize(docs.select(columns))

    max_sources = MAX_PLAN_ROWS // len(budgets)
    source_sizes = dict(
        doc_sizes.groupBy("source").agg(F.sum("size")).take(max_sources + 1)
    )
    if len(source_sizes) > max_sources:
        raise ValueError(f"{source} has more than {max_sources} values")
    if callable(weights):
        weights = weights(sorted(source_sizes, key=lambda name: (name is None, name)))

    rows = []
    for budget in dict.fromkeys(map(float, budgets)):
        total = Fraction(budget) * sum(source_sizes.values())
        for name, target in capped_targets(
            source_sizes, weights, total, max_passes
        ).items():
            passes, remainder = divmod(target, source_sizes[name] or 1)
            rows.append(
                (
                    name,
                    budget,
                    source_sizes[name],
                    float(target),
                    passes,
                    float(remainder),
                )
            )
    column_names = ["source", "budget", "source_size", "target", "passes", "missing"]
    column_types = ["string", "double", "int64", "double", "int64", "double"]
    schema = pa.schema(zip(column_names, column_types))
    table = pa.Table.from_pylist([dict(zip(column_names, row)) for row in rows], schema)
    targets = docs.sparkSession.createDataFrame(table)
    return _with_thresholds(targets, doc_sizes).withColumn("seed", lit(seed))


def capped_targets(
    sizes: Mapping[str | None, int],
    weights: Mapping[str | None, float],
    total: Fraction,
    max_passes: float,
) -> dict[str | None, Fraction]:
    """Allocate ``total`` by weight, capping each source at ``max_passes`` times its size.

    The excess from a capped source is redistributed to the others by weight, and stays unallocated
    once every source is capped.
    """
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("weights must not be negative")
    positive_weights = {
        name: Fraction(weights[name]) for name in sizes if weights.get(name)
    }
    targets = dict.fromkeys(sizes, Fraction(0))
    remaining_weight = sum(positive_weights.values())
    for name in sorted(
        positive_weights, key=lambda name: sizes[name] / positive_weights[name]
    ):
        uncapped_target = total * positive_weights[name] / remaining_weight
        targets[name] = min(uncapped_target, Fraction(max_passes) * sizes[name])
        total -= targets[name]
        remaining_weight -= positive_weights[name]
    return targets


def with_copy_counts(
    docs: DataFrame,
    plan: DataFrame,
    budget: float,
    source: str = "source",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Add a ``mix`` struct with each row's number of ``copies``, ``source_size`` and ``target``.

    Rows get zero copies if their source or the budget is not in the plan. The documents are not
    shuffled. All rows and columns are preserved, except that an existing ``mix`` column is replaced.
    """
    rules = plan.filter(col("budget") == budget).select(
        "source", struct("*").alias("mix")
    )
    rule = col("mix")
    extra_copy = flag(_hash_position(doc_id, rule["seed"]) < rule["threshold"])
    copies = coalesce(rule["passes"] + extra_copy, lit(0)).cast("int")
    mix_fields = alias_columns(
        copies=copies, source_size=rule["source_size"], target=rule["target"]
    )
    with_rules = join_results(docs, broadcast(rules), source=_source_key(source))
    return with_rules.withColumn("mix", struct(*mix_fields))


def apply_mix(
    docs: DataFrame,
    plan: DataFrame,
    budget: float,
    source: str = "source",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Return each row of ``docs``, unchanged, as many times as the plan specifies."""
    packed = docs.select(
        alias_columns(document=struct("*"), source=source, doc_id=doc_id)
    )
    repeats = explode(array_repeat(lit(0), col("mix.copies")))
    return (
        with_copy_counts(packed, plan, budget)
        .select("document", repeats)
        .select("document.*")
    )


def _with_thresholds(targets: DataFrame, doc_sizes: DataFrame) -> DataFrame:
    """Find the position at which cumulative document size reaches each target's ``missing`` amount.

    Each iteration subdivides the previous boundary bucket until it contains a single position.
    That position is included if doing so brings the source closer to its target.
    """
    remainder = col("missing")
    resolved = [
        targets.filter(remainder == 0).withColumn("threshold", lit(0).cast("long"))
    ]
    pending = targets.filter(remainder > 0).withColumn("bucket", lit(0).cast("long"))
    bucket_window = Window.partitionBy("source", "budget").orderBy("bucket")
    for shift in reversed(range(0, _POSITION_BITS, _BUCKET_BITS)):
        histogram = (
            lookup(doc_sizes, broadcast(pending), "source", how="inner")
            .filter(shiftright("position", shift + _BUCKET_BITS) == col("bucket"))
            .groupBy(*targets.columns, shiftright("position", shift).alias("bucket"))
            .agg(
                *alias_columns(
                    size=F.sum("size"), low=F.min("position"), high=F.max("position")
                )
            )
        )
        preceding_size = F.sum("size").over(bucket_window) - col("size")
        is_boundary = (remainder > 0) & (remainder <= col("size"))
        boundary = materialize(
            histogram.withColumn("missing", remainder - preceding_size).filter(
                is_boundary
            )
        )
        threshold = col("low") + flag(2 * remainder >= col("size"))
        resolved.append(
            boundary.filter("low = high").withColumn("threshold", threshold)
        )
        pending = boundary.filter("low < high").select(*targets.columns, "bucket")
        if pending.isEmpty():
            break
    return union_by_name(resolved).select(
        "source", "budget", "source_size", "target", "passes", "threshold"
    )


def _source_key(source: str) -> Column:
    return col(source).cast("string")


def _hash_position(doc_id: str, seed: Column) -> Column:
    return shiftrightunsigned(xxhash64(seed, doc_id), 64 - _POSITION_BITS)
