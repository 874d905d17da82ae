"""Fraud drill-downs beyond the dashboards: by hour of week, rank, location and country."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    explode,
    get,
    grouping,
    inline,
    lag,
    lit,
    map_from_entries,
    nullif,
    sequence,
    sqrt,
    struct,
    translate,
    trim,
    try_divide,
    try_element_at,
    weekday,
    when,
)

from tillwatch.functions.columns import alias_columns
from tillwatch.functions.geo import grid_cell_index, is_valid_location
from tillwatch.functions.measures import (
    AMOUNT_MEASURES,
    COUNT_MEASURES,
    fraud_measures,
    is_fraud,
    roll_up_measures,
)
from tillwatch.functions.money import to_cents, to_dollars
from tillwatch.operators.fraud import (
    DAILY_MEASURES,
    DAY_RANGES,
    LOSS_MEASURES,
    TOP_MERCHANTS,
    fraud_loss_order,
    fill_measures,
    fraud_summary,
    with_fraud_rate,
)
from tillwatch.operators.ranking import top_per_group
from tillwatch.operators.series import last_n_days
from tillwatch.operators.timeline import UNBOUNDED_FRAME, Timeline, row_count, sum_of
from tillwatch.operators.transactions import distinct_transactions, time_parts
from tillwatch.workspace import materialize

HOURS_PER_WEEK = 7 * 24
# A count must exceed its upper limit by this margin, so rounding error never triggers a spike.
SPIKE_MARGIN = 0.001


def fraud_cube(
    tx: DataFrame, keys: Sequence[str] = ("channel", "mcc", "merchant_country")
) -> DataFrame:
    """Compute all measures for every subset of ``keys``; ``grouped_by`` names the grouping set.

    Transactions are pre-aggregated at the finest grain before the cube, so each one is
    processed once instead of once per grouping set.
    """
    pre_aggregated = tx.groupBy(*keys).agg(
        *fraud_measures(*COUNT_MEASURES, *AMOUNT_MEASURES)
    )
    grouping_label = concat_ws(",", *[when(grouping(key) == 0, key) for key in keys])
    cube = pre_aggregated.cube(*keys).agg(
        when(grouping_label == "", "all").otherwise(grouping_label).alias("grouped_by"),
        *roll_up_measures(*COUNT_MEASURES, *AMOUNT_MEASURES),
    )
    return with_fraud_rate(cube).select(
        "grouped_by", *keys, *COUNT_MEASURES, "fraud_rate", *AMOUNT_MEASURES
    )


def fraud_by_weekday_hour(tx: DataFrame) -> DataFrame:
    """Summarize fraud per channel for all 168 hours of the week (Monday = 1), zero-filling gaps."""
    with_slot = _filter_dated(tx).withColumn("slot", weekday("date") * 24 + col("hour"))
    counts_by_slot = map_from_entries(
        collect_list(struct("slot", struct(*COUNT_MEASURES)))
    )
    by_channel = fraud_summary(with_slot, ["channel", "slot"], COUNT_MEASURES).groupBy(
        "channel"
    )
    slots = by_channel.agg(counts_by_slot.alias("used")).withColumn(
        "slot", explode(sequence(lit(0), lit(HOURS_PER_WEEK - 1)))
    )
    slots = slots.select(
        "channel",
        (col("slot") / 24 + 1).cast("int").alias("weekday"),
        (col("slot") % 24).alias("hour"),
        *[try_element_at("used", "slot")[name].alias(name) for name in COUNT_MEASURES],
    )
    return with_fraud_rate(fill_measures(slots, COUNT_MEASURES))


def merchant_last_days(tx: DataFrame) -> DataFrame:
    """Return each merchant's latest 30 active dates, with the shortest range that includes each."""
    daily = fraud_summary(_filter_dated(tx), ["merchant", "date"])
    shortest_range = coalesce(
        *[when(col("recency") <= days, name) for name, days in DAY_RANGES.items()]
    )
    return last_n_days(daily, max(DAY_RANGES.values()), by=["merchant"]).select(
        "merchant",
        "date",
        "recency",
        shortest_range.alias("shortest_range"),
        *DAILY_MEASURES,
    )


def daily_top_merchants(tx: DataFrame, k: int = TOP_MERCHANTS) -> DataFrame:
    """Return the top ``k`` merchants by fraud amount for each date.

    ``previous_position`` is the merchant's rank on the previous date with data, or null if it
    was not in that date's top ``k``.
    """
    daily = fraud_summary(_filter_dated(tx), ["date", "merchant"], LOSS_MEASURES)
    entry = struct("position", "merchant", *LOSS_MEASURES)
    rankings = (
        top_per_group(daily, ["date"], fraud_loss_order("merchant"), k)
        .groupBy("date")
        .agg(collect_list(entry).alias("board"))
    )
    # There is only one small row per date, so an unpartitioned window is safe.
    rankings = rankings.withColumn("earlier", lag("board").over(Window.orderBy("date")))
    previous_matches = F.filter(
        "earlier", lambda prev: prev["merchant"].eqNullSafe(col("merchant"))
    )
    return (
        rankings.select("date", "earlier", inline("board"))
        .withColumn("previous_position", get(previous_matches, 0)["position"])
        .drop("earlier")
    )


def fraud_rate_spikes(
    tx: DataFrame, baseline_days: int = 14, min_days: int = 7, sigmas: float = 3.0
) -> DataFrame:
    """Flag dates on which a channel's fraud count is significantly above its rolling baseline.

    The baseline is the pooled fraud fraction of the channel's previous ``baseline_days`` dates and
    requires at least ``min_days``. The upper limit is ``sigmas`` binomial standard deviations
    above the expected count.
    """
    baseline_window = (
        Window.partitionBy("channel").orderBy("date").rowsBetween(-baseline_days, -1)
    )
    pooled_rate = F.sum("fraud_count").over(baseline_window) / F.sum("tx_count").over(
        baseline_window
    )
    baseline = col("baseline")
    expected = col("expected")
    excess = col("fraud_count") - col("upper_limit")
    return (
        fraud_summary(_filter_dated(tx), ["channel", "date"], COUNT_MEASURES)
        .withColumn(
            "baseline", when(count("*").over(baseline_window) >= min_days, pooled_rate)
        )
        .withColumn("expected", col("tx_count") * baseline)
        .withColumn("upper_limit", expected + sigmas * sqrt(expected * (1 - baseline)))
        .withColumn("spike", coalesce(excess > SPIKE_MARGIN, lit(False)))
    )


def fraud_map_grid(tx: DataFrame, zoom_levels: Sequence[int] = (1, 8, 64)) -> DataFrame:
    """Summarize deduplicated bank transactions by grid cell and zoom level (cells per degree)."""
    geolocated_tx = distinct_transactions(
        tx.filter(is_valid_location("lat", "lon")),
        "account_id",
        "lat",
        "lon",
        "amount",
        "is_fraud",
    )
    zoom = col("cells_per_degree")
    fraud_account_id = when(is_fraud(), col("account_id"))
    return (
        geolocated_tx.withColumn("cells_per_degree", explode(lit(list(zoom_levels))))
        .groupBy(
            zoom,
            *alias_columns(
                cell_y=grid_cell_index("lat", zoom), cell_x=grid_cell_index("lon", zoom)
            ),
        )
        .agg(
            *fraud_measures(*COUNT_MEASURES),
            count_distinct(fraud_account_id).alias("fraud_accounts"),
            *fraud_measures("fraud_amount"),
        )
    )


def fraud_loss_concentration(tx: DataFrame) -> DataFrame:
    """Rank all accounts with a fraud loss and compute the cumulative share of the total loss.

    ``in_top_80`` flags the smallest set of accounts that covers 80% of the total.
    """
    losses = (
        distinct_transactions(tx.filter(is_fraud()), "account_id", "amount")
        .groupBy("account_id")
        .agg(F.sum(to_cents("amount")).alias("loss"))
        .filter(col("loss") > 0)
        .withColumn("largest_first", -col("loss"))
    )
    ranked = Timeline.of(
        materialize(losses), by=[], order=["largest_first", "account_id"]
    ).add(
        position=row_count(),
        so_far=sum_of("loss"),
        whole=sum_of("loss", UNBOUNDED_FRAME),
    )
    loss = col("loss")
    cumulative_loss = col("so_far")
    total_loss = col("whole")
    concentration_cols = alias_columns(
        fraud_amount=to_dollars(loss),
        cumulative_amount=to_dollars(cumulative_loss),
        cumulative_share=cumulative_loss / total_loss,
        in_top_80=(cumulative_loss - loss) * 5 < total_loss * 4,
    )
    return ranked.rows.select("account_id", "position", *concentration_cols)


def ip_country_fraud(tx: DataFrame) -> DataFrame:
    """Summarize fraud by merchant country and IP country, ignoring the codes' case and padding.

    ``lift`` is the pair's fraud fraction divided by the overall fraud fraction.
    """
    country_cols = ("merchant_country", "ip_country")
    normalized_tx = tx.withColumns(
        {name: _normalize_country_code(name) for name in country_cols}
    )
    pairs = materialize(
        distinct_transactions(normalized_tx, *country_cols, "account_id", "is_fraud")
        .groupBy(*country_cols)
        .agg(
            *fraud_measures(*COUNT_MEASURES),
            count_distinct("account_id").alias("account_count"),
        )
    )
    overall_rate = pairs.agg(
        try_divide(F.sum("fraud_count"), F.sum("tx_count"))
    ).scalar()
    return pairs.select(
        *country_cols,
        (col("merchant_country") != col("ip_country")).alias("mismatch"),
        *COUNT_MEASURES,
        "account_count",
        try_divide(col("fraud_count") / col("tx_count"), overall_rate).alias("lift"),
    )


def _filter_dated(tx: DataFrame) -> DataFrame:
    return time_parts(tx.filter(col("ts").isNotNull()))


def _normalize_country_code(col_name: str) -> Column:
    return nullif(translate(trim(col_name), ascii_lowercase, ascii_uppercase), lit(""))
