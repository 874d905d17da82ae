"""Binary features for the fraud models.

To avoid data leakage, no feature uses labels or events after the transaction.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expm1, log1p, rint, when

from tillwatch.functions.columns import flag
from tillwatch.functions.times import seconds_between
from tillwatch.operators.risk import (
    PROPENSITY_TERMS,
    TIME_ORDER,
    RiskRules,
    card_fraud_propensity,
    device_change,
    flag_night,
    risk_signals,
)
from tillwatch.operators.timeline import (
    PRECEDING_FRAME,
    Timeline,
    max_of,
    min_of,
    row_count,
    sum_of,
)

# Maps each bank indicator to the description shown to analysts.
BANK_INDICATORS = {
    "international": "the merchant is abroad",
    "high_amount": "the amount is over the fixed limit",
    "card_absent": "the card was not presented",
    "far_from_home": "it was paid far from the customer's home",
    "night": "it was paid at night",
    "device_change": "the device differs from that of the previous payment",
    "recent_switch": "the account switched to this device within the last hours",
    "foreign_network": "the network address is abroad",
    "country_mismatch": "the network's country is not the merchant's",
    "sudden_repeat": "it followed the previous payment much sooner than is usual for the account",
    "above_habit": "the amount is several times what the account usually pays",
    "large_amount": "the amount is large",
    "credit": "it is a refund or a deposit",
}
CARD_INDICATORS = (*PROPENSITY_TERMS, "night", "credit")

RECENT_SWITCH_WINDOW = timedelta(hours=3)
LARGE_AMOUNT = 150
# Respectively, how many times shorter than average a time gap must be for ``sudden_repeat``, and
# how many times larger than typical an amount must be for ``above_habit``.
AMOUNT_SPIKE_FACTOR = 30
TYPICAL_AMOUNT_FACTOR = 3


def bank_indicators(tx: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the ``BANK_INDICATORS`` columns, returning one row per transaction."""
    ts, amount = col("ts"), col("amount")
    # Use integer thousandths so that the running sum does not depend on partitioning.
    log_amount = rint(1000 * log1p(F.abs(amount))).cast("long")
    history = Timeline.of(
        tx, ["account_id"], TIME_ORDER, previous=["device_id", "ts"]
    ).add(
        opened_at=min_of(ts),
        switched_at=max_of(when(device_change() == 1, ts)),
        earlier_count=row_count(PRECEDING_FRAME),
        earlier_log_size=sum_of(log_amount, PRECEDING_FRAME),
    )
    mean_gap = seconds_between("opened_at", ts) / col("earlier_count")
    typical_amount = expm1(col("earlier_log_size") / col("earlier_count") / 1000)
    conditions = {
        "recent_switch": ts < col("switched_at") + RECENT_SWITCH_WINDOW,
        "foreign_network": col("ip_country") != RiskRules.home_country,
        "country_mismatch": col("ip_country") != col("merchant_country"),
        "sudden_repeat": seconds_between("previous_ts", ts) * AMOUNT_SPIKE_FACTOR
        < mean_gap,
        "above_habit": amount > TYPICAL_AMOUNT_FACTOR * typical_amount,
        "large_amount": amount > LARGE_AMOUNT,
        "credit": amount < 0,
    }
    flags = {name: flag(condition) for name, condition in conditions.items()}
    flagged = history.rows.withColumns({**flags, "device_change": device_change()})
    return risk_signals(flagged, customers)


def card_indicators(tx: DataFrame) -> DataFrame:
    """Add ``CARD_INDICATORS`` and the rule-based ``propensity`` to typed card transactions."""
    return flag_night(card_fraud_propensity(tx)).withColumn(
        "credit", flag(col("amount") < 0)
    )
