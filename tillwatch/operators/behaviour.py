"""Detect sequential patterns in an account's or a customer's bank transactions.

Redelivered transactions are deduplicated, and transactions are ordered by timestamp, then id.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    count_if,
    lit,
    sort_array,
    struct,
    try_divide,
    when,
)

from tillwatch.functions.columns import all_not_null, flag, alias_columns
from tillwatch.functions.geo import haversine_km, is_valid_location
from tillwatch.functions.measures import COUNT_MEASURES, fraud_measures
from tillwatch.functions.money import to_cents, to_dollars
from tillwatch.functions.times import seconds_between
from tillwatch.operators.frames import union_by_name
from tillwatch.operators.ranking import with_median
from tillwatch.operators.risk import CARD_PRESENT_CHANNELS, TIME_ORDER, RiskRules
from tillwatch.operators.timeline import Timeline, max_of, row_count, sum_of
from tillwatch.workspace import materialize


def device_history(tx: DataFrame) -> DataFrame:
    """Return one row per interval in which an account used the same device (SCD Type 2).

    ``valid_to`` is the start of the next interval, and ``first_use`` is true if the account has not
    used the device before. Transactions without a timestamp or a device are excluded.
    """
    valid_tx = tx.filter(col("ts").isNotNull() & (col("device_id") != ""))
    device_changed = ~col("device_id").eqNullSafe(col("previous_device_id"))
    intervals = materialize(
        Timeline.of(valid_tx, ["account_id"], TIME_ORDER, previous=["device_id"])
        .add(spell_no=sum_of(flag(device_changed)))
        .rows.groupBy("account_id", "spell_no", "device_id")
        .agg(F.min("ts").alias("valid_from"), *fraud_measures(*COUNT_MEASURES))
    )
    # Use joins instead of windows: a skewed account can have as many intervals as payments.
    join_keys = ["account_id", "spell_no"]
    interval_ends = intervals.select(
        "account_id",
        *alias_columns(spell_no=col("spell_no") - 1, valid_to="valid_from"),
    )
    first_uses = (
        intervals.groupBy("account_id", "device_id")
        .agg(F.min("spell_no").alias("spell_no"))
        .select(*join_keys, lit(True).alias("first_use"))
    )
    return (
        intervals.join(interval_ends, join_keys, "left")
        .join(first_uses, join_keys, "left")
        .fillna({"first_use": False})
        .select(
            *join_keys,
            "device_id",
            "valid_from",
            "valid_to",
            "first_use",
            *COUNT_MEASURES,
        )
    )


def impossible_travel(
    tx: DataFrame, min_km: float = 500.0, max_speed: float = 900.0
) -> DataFrame:
    """Find consecutive card-present payments over ``min_km`` apart at over ``max_speed`` km/h."""
    located = _filter_card_present(tx).filter(is_valid_location("lat", "lon"))
    timeline = Timeline.of(
        located, ["account_id"], TIME_ORDER, previous=["tx_id", "ts", "lat", "lon"]
    )
    pairs = timeline.rows.select(
        "tx_id",
        "previous_tx_id",
        "account_id",
        "ts",
        haversine_km("previous_lat", "previous_lon", "lat", "lon").alias("km"),
        seconds_between("previous_ts", "ts").alias("seconds"),
    ).withColumn("km_per_hour", try_divide(col("km") * 3600, "seconds"))
    exceeds_max_speed = (col("seconds") == 0) | (col("km_per_hour") > max_speed)
    return pairs.filter((col("km") > min_km) & exceeds_max_speed)


def foreign_trips(
    tx: DataFrame, home_country: str = RiskRules.home_country
) -> DataFrame:
    """Return one row per run of consecutive card-present payments a customer made abroad.

    Only a domestic payment ends a trip, and its timestamp is the trip's ``back_ts``.
    """
    card_present = _filter_card_present(tx).filter(
        all_not_null("customer_id", "merchant_country")
    )
    is_abroad = col("merchant_country") != home_country
    was_abroad = (
        coalesce("previous_merchant_country", lit(home_country)) != home_country
    )
    # The domestic payment that ends a trip shares that trip's number.
    trip_tx = (
        Timeline.of(
            card_present, ["customer_id"], TIME_ORDER, previous=["merchant_country"]
        )
        .add(trip_no=sum_of(flag(is_abroad & ~was_abroad)))
        .rows.filter(is_abroad | was_abroad)
    )
    countries = sort_array(collect_set(when(is_abroad, col("merchant_country"))))
    return (
        trip_tx.withColumns(
            {name: when(is_abroad, col(name)) for name in ("amount", "is_fraud")}
        )
        .groupBy("customer_id", "trip_no")
        .agg(
            *alias_columns(
                first_ts=F.min("ts"),
                last_ts=F.max(when(is_abroad, col("ts"))),
                back_ts=F.max(when(~is_abroad, col("ts"))),
                countries=array_join(countries, ","),
                tx_count=count_if(is_abroad),
            ),
            *fraud_measures("fraud_count", "total_amount"),
        )
    )


def double_charges(
    tx: DataFrame, max_gap: timedelta = timedelta(minutes=2)
) -> DataFrame:
    """Find payments with the same account, merchant and amount as one at most ``max_gap`` earlier.

    Repeats can chain: ``first_tx_id`` is the first charge and ``charge_no`` the 1-based position.
    """
    charge_keys = ("account_id", "merchant_id", "amount")
    charges = tx.filter(all_not_null("ts", "merchant_id") & (col("amount") > 0))
    is_repeat = coalesce(col("ts") - col("previous_ts") <= max_gap, lit(False))
    return (
        Timeline.of(charges, charge_keys, TIME_ORDER, previous=["tx_id", "ts"])
        .add(place=row_count())
        .add(start=max_of(when(~is_repeat, struct("place", "tx_id"))))
        .rows.filter(is_repeat)
        .select(
            "tx_id",
            *charge_keys,
            "previous_tx_id",
            *alias_columns(
                seconds_apart=seconds_between("previous_ts", "ts"),
                first_tx_id="start.tx_id",
                charge_no=col("place") - col("start.place") + 1,
            ),
        )
    )


def amount_outliers(
    tx: DataFrame, min_count: int = 10, max_deviations: int = 10
) -> DataFrame:
    """Find payments far above the median for their account and channel.

    Distance is measured in median absolute deviations (MAD), which is robust to outliers. Groups
    with fewer than ``min_count`` payments or a MAD of zero are excluded.
    """
    keys = ("account_id", "channel")
    payments = tx.filter(col("amount") > 0).select(
        "tx_id", *keys, to_cents("amount").alias("paid")
    )
    # These medians of whole cents are multiples of a quarter cent, which doubles represent exactly.
    deviation = col("paid") - col("usual")
    mad = col("spread")

    def add_median_and_mad(timeline: Timeline) -> DataFrame:
        centred = with_median(timeline, "usual").derive(off_by=F.abs(deviation))
        return with_median(centred.reorder(["off_by", "tx_id"]), "spread").rows

    df = union_by_name(
        map(add_median_and_mad, Timeline.apart(payments, keys, ["paid", "tx_id"]))
    )
    is_eligible = (col("group_size") >= min_count) & (mad > 0)
    return df.filter(is_eligible & (deviation > max_deviations * mad)).select(
        "tx_id",
        *keys,
        *alias_columns(
            amount=to_dollars("paid"),
            median_amount=to_dollars("usual"),
            median_deviation=to_dollars(mad),
            deviations=deviation / mad,
        ),
    )


def _filter_card_present(tx: DataFrame) -> DataFrame:
    return tx.filter(
        col("channel").isin(*CARD_PRESENT_CHANNELS) & col("ts").isNotNull()
    )
