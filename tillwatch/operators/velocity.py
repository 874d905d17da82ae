"""Trailing-window account and merchant features for bank transactions."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from tillwatch.functions.columns import alias_columns
from tillwatch.functions.money import to_cents_or_zero, to_dollars
from tillwatch.functions.times import MICROSECOND, seconds_between
from tillwatch.operators.lookback import AsOf, add_lookback_values
from tillwatch.operators.timeline import max_of, row_count, sum_of
from tillwatch.operators.verdicts import confirmed_transactions

VELOCITY_WINDOWS = {"1h": timedelta(hours=1), "24h": timedelta(hours=24)}


def account_velocity(
    tx: DataFrame, windows: Mapping[str, timedelta] = VELOCITY_WINDOWS
) -> DataFrame:
    """Compute the account's count and amount per trailing window for each timestamped transaction.

    A window excludes its start and includes all rows at the transaction's own timestamp.
    ``seconds_since_previous`` is the time since the account's previous transaction.
    """
    base_cols = ("tx_id", "account_id", "ts")
    payments = tx.filter(col("ts").isNotNull()).select(
        *base_cols, *alias_columns(paid=to_cents_or_zero("amount"))
    )
    aggs = {}
    for name, offset in {"now": timedelta(0), **windows}.items():
        aggs[f"count_by_{name}"] = AsOf(offset, row_count())
        aggs[f"paid_by_{name}"] = AsOf(offset, sum_of("paid"))
    return add_lookback_values(payments, ["account_id"], ["tx_id"], aggs).select(
        *base_cols,
        *[_cumulative_delta("count", name).alias(f"count_{name}") for name in windows],
        *[
            to_dollars(_cumulative_delta("paid", name)).alias(f"amount_{name}")
            for name in windows
        ],
        seconds_between("previous_ts", "ts").alias("seconds_since_previous"),
    )


def merchant_history_features(
    tx: DataFrame, verdicts: DataFrame, lookback: timedelta = timedelta(days=30)
) -> DataFrame:
    """Compute point-in-time merchant features for each timestamped transaction.

    The window includes its start and excludes the transaction's own timestamp. Fraud is counted
    from its confirmation time to avoid leaking future information into the features.
    """
    base_cols = ("tx_id", "merchant_id", "ts")
    merchant_tx = tx.filter(col("merchant_id").isNotNull())
    payments = merchant_tx.filter(col("ts").isNotNull()).select(*base_cols)
    confirmations = confirmed_transactions(merchant_tx, verdicts, "merchant_id")
    events = payments.withColumn("confirms", lit(0)).unionByName(
        confirmations.withColumnRenamed("confirmed_at", "ts").withColumn(
            "confirms", lit(1)
        )
    )

    is_confirmation = col("confirms")
    aggs = {
        "last_confirmed_at": AsOf(
            MICROSECOND, max_of(when(is_confirmation == 1, col("ts")))
        )
    }
    for name, offset in {"now": MICROSECOND, "start": lookback + MICROSECOND}.items():
        aggs[f"count_by_{name}"] = AsOf(offset, sum_of(1 - is_confirmation))
        aggs[f"confirmed_by_{name}"] = AsOf(offset, sum_of(is_confirmation))
    history = add_lookback_values(events, ["merchant_id"], ["confirms", "tx_id"], aggs)
    return history.filter(is_confirmation == 0).select(
        *base_cols,
        _cumulative_delta("count", "start").alias("prior_tx_count"),
        _cumulative_delta("confirmed", "start").alias("prior_confirmed"),
        "last_confirmed_at",
    )


def _cumulative_delta(metric: str, start: str) -> Column:
    """Return the change in a cumulative ``metric`` between ``start`` and now."""
    return coalesce(f"{metric}_by_now", lit(0)) - coalesce(
        f"{metric}_by_{start}", lit(0)
    )
