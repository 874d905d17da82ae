"""Rule-based risk signals and scores.

Each signal is a 0/1 flag. It is 0 when any of its inputs is null, so missing data adds no risk.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    floor,
    greatest,
    hour,
    least,
    lit,
    md5,
    rint,
    substring,
    when,
)

from tillwatch.functions.columns import ColumnOrName, as_column, flag
from tillwatch.functions.geo import haversine_km
from tillwatch.operators.frames import lookup
from tillwatch.operators.timeline import Timeline

SIGNALS = (
    "international",
    "high_amount",
    "card_absent",
    "far_from_home",
    "night",
    "device_change",
)
TIME_ORDER = ("ts", "tx_id")
LEDGER_ORDER = ("tx_id",)

# Channels in which the physical card is presented.
CARD_PRESENT_CHANNELS = ("pos", "atm")

# Fraud propensity for the card feed, in thousandths: the base rate and each term's increment.
BASE_PROPENSITY = 5
PROPENSITY_TERMS = {
    "high_amount": 20,
    "ecom": 15,
    "international": 15,
    "card_absent": 10,
}
CARD_AMOUNT_LIMIT = 400

# Fixed-point scale factor: scores have four decimal places and are summed as integers.
_SCORE_UNITS = 10_000


@dataclass(frozen=True)
class RiskRules:
    """The weights and thresholds of the bank's risk score."""

    # Signal weights.
    international: float = 0.28
    high_amount: float = 0.22
    card_absent: float = 0.18
    far_from_home: float = 0.14
    night: float = 0.10
    device_change: float = 0.08
    # Signal thresholds.
    home_country: str = "US"
    amount_limit: float = 1500.0
    wire_limit: float = 3000.0
    km_limit: float = 500.0
    last_night_hour: int = 5
    # Parameters for converting a score to a fraud probability.
    probability_factor: float = 0.85
    probability_floor: float = 0.01
    harmless_amount: float = 10.0


def attach_profile(
    tx: DataFrame, customers: DataFrame | None = None, accounts: DataFrame | None = None
) -> DataFrame:
    """Add the customer's home coordinates and the account's opening balance; null if unknown."""
    if customers is not None:
        tx = lookup(
            tx, customers.select("customer_id", "home_lat", "home_lon"), "customer_id"
        )
    if accounts is not None:
        tx = lookup(tx, accounts.select("account_id", "opening_balance"), "account_id")
    return tx


def distance_from_home(tx: DataFrame) -> DataFrame:
    """Add ``home_km``, the distance from the customer's home to the transaction location."""
    return tx.withColumn("home_km", haversine_km("home_lat", "home_lon", "lat", "lon"))


def flag_far_from_home(tx: DataFrame, km: float = RiskRules.km_limit) -> DataFrame:
    """Add ``far_from_home``: 1 if ``home_km`` is strictly greater than ``km``."""
    return tx.withColumn("far_from_home", flag(col("home_km") > km))


def flag_international(
    tx: DataFrame, home: str = RiskRules.home_country, country: str = "merchant_country"
) -> DataFrame:
    """Add ``international``: 1 if the column ``country`` does not exactly match ``home``."""
    return tx.withColumn("international", flag(col(country) != home))


def flag_card_present(
    tx: DataFrame, channels: Sequence[str] = CARD_PRESENT_CHANNELS
) -> DataFrame:
    """Derive ``card_present`` from the channel unless it exists; null if the channel is null."""
    if "card_present" in tx.columns:
        return tx
    return tx.withColumn("card_present", col("channel").isin(*channels).cast("int"))


def flag_night(tx: DataFrame, last_hour: int = RiskRules.last_night_hour) -> DataFrame:
    """Add ``night``: 1 for transactions from midnight through the end of ``last_hour``."""
    return tx.withColumn("night", flag(hour("ts") <= last_hour))


def flag_high_amount(
    tx: DataFrame,
    limit: float = RiskRules.amount_limit,
    wire_limit: float = RiskRules.wire_limit,
) -> DataFrame:
    """Add ``high_amount``: 1 if the amount exceeds ``limit`` (for wires, the lower limit)."""
    threshold = when(col("channel") == "wire", min(limit, wire_limit)).otherwise(limit)
    return tx.withColumn("high_amount", flag(col("amount") > threshold))


def flag_device_change(
    tx: DataFrame, order_by: Sequence[str] = TIME_ORDER
) -> DataFrame:
    """Deduplicate redelivered transactions and add ``device_change``.

    The flag is 1 if the device differs from that of the account's previous transaction.
    """
    timeline = Timeline.of(tx, ["account_id"], order_by, previous=["device_id"])
    return timeline.rows.withColumn("device_change", device_change()).drop(
        "previous_device_id"
    )


def device_change() -> Column:
    """Return the device change flag. Requires an account timeline with ``previous_device_id``."""
    return flag(col("device_id") != col("previous_device_id"))


def risk_signals(
    tx: DataFrame, customers: DataFrame, rules: RiskRules = RiskRules()
) -> DataFrame:
    """Add ``home_km`` and the six ``SIGNALS``, one row per transaction.

    If ``tx`` already has ``device_change``, that column is reused and deduplication is skipped.
    """
    if "device_change" not in tx.columns:
        tx = flag_device_change(tx)
    return (
        tx.transform(attach_profile, customers)
        .transform(distance_from_home)
        .transform(flag_international, rules.home_country)
        .transform(flag_high_amount, rules.amount_limit, rules.wire_limit)
        .transform(flag_card_present)
        .withColumn("card_absent", flag(col("card_present") == 0))
        .transform(flag_far_from_home, rules.km_limit)
        .transform(flag_night, rules.last_night_hour)
    )


def risk_score(signals: DataFrame, rules: RiskRules = RiskRules()) -> DataFrame:
    """Add ``risk_score``: the weighted sum of the signals, to 4 decimals, clamped to [0, 1]."""
    units = sum(
        col(name) * round(getattr(rules, name) * _SCORE_UNITS) for name in SIGNALS
    )
    clamped = least(greatest(units, lit(0)), lit(_SCORE_UNITS))
    return signals.withColumn("risk_score", clamped / _SCORE_UNITS)


def risk_points() -> Column:
    """Return ``risk_score`` in integer hundredths, rounded down, for exact grouping and binning."""
    return floor(rint(col("risk_score") * _SCORE_UNITS) / 100).cast("int")


def fraud_probability(scored: DataFrame, rules: RiskRules = RiskRules()) -> DataFrame:
    """Add ``fraud_probability``: the scaled score with a lower bound, or 0 for small amounts."""
    probability = greatest(
        col("risk_score") * rules.probability_factor, lit(rules.probability_floor)
    )
    above_minimum = col("amount") > rules.harmless_amount
    return scored.withColumn(
        "fraud_probability", when(above_minimum, probability).otherwise(0.0)
    )


def score_transactions(
    tx: DataFrame, customers: DataFrame, rules: RiskRules = RiskRules()
) -> DataFrame:
    """Add the signals, the risk score and the fraud probability, one row per transaction."""
    return fraud_probability(
        risk_score(risk_signals(tx, customers, rules), rules), rules
    )


def card_fraud_propensity(tx: DataFrame) -> DataFrame:
    """Add the ``PROPENSITY_TERMS`` flags and ``propensity``, the card feed's fraud probability."""
    flagged = flag_international(tx, country="country").withColumns(
        {
            "high_amount": flag(col("amount") > CARD_AMOUNT_LIMIT),
            "ecom": flag(col("channel") == "ecom"),
            "card_absent": flag(col("card_present") == 0),
        }
    )
    weighted_sum = sum(col(name) * weight for name, weight in PROPENSITY_TERMS.items())
    return flagged.withColumn("propensity", (BASE_PROPENSITY + weighted_sum) / 1000)


def bernoulli_flag(
    df: DataFrame, probability: ColumnOrName, key: str, seed: int
) -> DataFrame:
    """Add a uniform ``draw`` and a ``drawn`` flag that is 1 with the per-row ``probability``.

    The draw uses the first 32 bits of the MD5 hash of ``seed:key``, so it is deterministic across
    retries and repartitioning, and an auditor can recompute it without Spark.
    """
    digest = md5(concat(lit(f"{seed}:"), col(key).cast("string")))
    draw = conv(substring(digest, 1, 8), 16, 10).cast("long") / 2**32
    is_sampled = flag(col("draw") < as_column(probability))
    return df.withColumn("draw", draw).withColumn("drawn", is_sampled)
