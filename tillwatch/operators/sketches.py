"""Approximate aggregations using bounded-size sketches.

Distinct counts use theta sketches. They are exact up to their capacity, and beyond it their
estimate depends only on the set of values: not on order, duplicates or partitioning.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    sequence,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    to_date,
    when,
    xxhash64,
)

from tillwatch.functions.columns import alias_columns
from tillwatch.functions.measures import is_fraud, is_labelled
from tillwatch.operators.fraud import DAY_RANGES
from tillwatch.operators.series import with_position

# 2**14 entries per sketch: at most 128 KB stored, and a standard error of 0.8%.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# With this many counters, a frequent-items estimate is off by less than 0.03% of the rows.
TRACKED_MERCHANTS = 10_000
# Per-task sketches of the whole table are merged in this many groups before the final merge.
MERGE_GROUPS = 256

ACTIVE_RANGES = {"1d": 1, **DAY_RANGES}


def daily_account_sketches(tx: DataFrame) -> DataFrame:
    """Return the exact row count and a mergeable sketch of the active accounts for each date."""
    return (
        tx.filter(col("ts").isNotNull())
        .groupBy(to_date("ts").alias("date"))
        .agg(
            *alias_columns(tx_count=count("*"), accounts=_distinct_sketch("account_id"))
        )
    )


def active_accounts(
    sketches: DataFrame, ranges: Mapping[str, int] = ACTIVE_RANGES
) -> DataFrame:
    """Estimate the distinct accounts over each trailing range of dates, from daily sketches."""
    age = col("age")
    estimates = {
        f"accounts_{name}": theta_sketch_estimate(
            theta_union_agg(when(age < days, col("accounts")), SKETCH_BITS)
        )
        for name, days in ranges.items()
    }
    target_date_cols = {
        name: F.max(when(age == 0, col(name))) for name in ("date", "tx_count")
    }
    # Replicate each date's sketch to the later dates whose trailing ranges include it.
    return (
        with_position(sketches, "date")
        .withColumn("age", explode(sequence(lit(0), lit(max(ranges.values()) - 1))))
        .groupBy((col("position") + age).alias("target"))
        .agg(*alias_columns(**target_date_cols, **estimates))
        .filter(col("date").isNotNull())
        .drop("target")
    )


def merchant_reach(tx: DataFrame) -> DataFrame:
    """Estimate the distinct accounts, devices and defrauded accounts per merchant."""
    sketches = {
        "accounts": _distinct_sketch("account_id"),
        "devices": _distinct_sketch("device_id", where=col("device_id") != ""),
        "fraud_accounts": _distinct_sketch("account_id", where=is_fraud()),
    }
    estimates = {
        name: theta_sketch_estimate(sketch) for name, sketch in sketches.items()
    }
    return (
        tx.filter(col("merchant_id").isNotNull())
        .groupBy("merchant_id")
        .agg(*alias_columns(tx_count=count("*"), **estimates))
    )


def amount_quantiles(
    tx: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95, 99)
) -> DataFrame:
    """Estimate amount percentiles per channel and label; each is an observed amount."""
    fractions = [percentile / 100 for percentile in percentiles]
    amounts = percentile_approx("amount", fractions, QUANTILE_ACCURACY)
    by_percentile = map_from_arrays(lit(list(percentiles)), "amounts")
    return (
        tx.filter(is_labelled() & col("amount").isNotNull())
        .groupBy("channel", "is_fraud")
        .agg(*alias_columns(tx_count=count("*"), amounts=amounts))
        .select("*", explode(by_percentile).alias("percentile", "amount"))
        .select("channel", "is_fraud", "percentile", "tx_count", "amount")
    )


def heavy_merchants(
    tx: DataFrame, min_share: float = 0.005, tolerance: float = 0.0005
) -> DataFrame:
    """Return the merchants with at least ``min_share`` of all rows, or of the fraudulent rows.

    Estimates are compared with ``min_share - tolerance``, so no true heavy hitter is missed.
    """
    threshold = min_share - tolerance
    scopes = when(is_fraud(), lit(["all", "fraud"])).otherwise(lit(["all"]))
    max_tracked = lit(TRACKED_MERCHANTS)
    partial_sketch = call_function(
        "approx_top_k_accumulate", col("merchant"), max_tracked
    )
    merged_sketch = call_function("approx_top_k_combine", col("sketch"), max_tracked)
    # Fewer than this many merchants can reach the threshold.
    max_candidates = lit(int(1 / (threshold - tolerance)) + 1)
    return (
        tx.filter(col("merchant").isNotNull())
        .withColumn("merge_group", spark_partition_id() % MERGE_GROUPS)
        .withColumn("scope", explode(scopes))
        .groupBy("scope", "merge_group")
        .agg(*alias_columns(rows=count("*"), sketch=partial_sketch))
        .groupBy("scope")
        .agg(*alias_columns(scope_rows=F.sum("rows"), sketch=merged_sketch))
        .select(
            "*",
            inline(call_function("approx_top_k_estimate", "sketch", max_candidates)),
        )
        .filter(col("count") >= threshold * col("scope_rows"))
        .select(
            "scope",
            *alias_columns(merchant="item", estimated_count="count"),
            "scope_rows",
        )
    )


def _distinct_sketch(col_name: str, where: Column | None = None) -> Column:
    # Hash the values first, since theta sketches ignore empty strings.
    hashed = xxhash64(col_name)
    return theta_sketch_agg(
        hashed if where is None else when(where, hashed), SKETCH_BITS
    )
