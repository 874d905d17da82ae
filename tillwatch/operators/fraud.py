"""Fraud aggregations for the card and bank dashboards.

Input rows are not deduplicated, string keys match exactly, and null keys form their own group.
Counts and sums are partially aggregated before the shuffle, so key skew adds no cost.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    count_if,
    desc,
    grouping,
    inline,
    lit,
    try_divide,
    when,
)

from tillwatch.functions.columns import alias_columns, make_struct
from tillwatch.functions.formats import channel_label, format_usd
from tillwatch.functions.measures import AMOUNT_MEASURES, COUNT_MEASURES, fraud_measures
from tillwatch.functions.rates import Rounding, rate_half_even, rate_half_up
from tillwatch.operators.series import last_n_days
from tillwatch.operators.transactions import fraud_transactions, time_parts
from tillwatch.workspace import materialize

DAILY_MEASURES = (
    "tx_count",
    "fraud_count",
    "fraud_rate",
    "total_amount",
    "fraud_amount",
)
LOSS_MEASURES = ("tx_count", "fraud_count", "fraud_amount")

# Dashboard display limits, and the number of dates covered by each range button.
TOP_MERCHANTS = 12
TOP_ACCOUNTS = 15
TOP_CATEGORIES = 10
MAP_POINTS = 500
DAY_RANGES = {"7d": 7, "14d": 14, "30d": 30}


@dataclass(frozen=True)
class Breakdown:
    """The grouping key, measures and rate rounding mode of a dashboard breakdown."""

    key: str
    measures: tuple[str, ...]
    rounding: Rounding = rate_half_even

    def of(self, tx: DataFrame) -> DataFrame:
        """Compute the breakdown from transactions."""
        return fraud_summary(tx, [self.key], self.measures, self.rounding)


BY_DATE = Breakdown("date", DAILY_MEASURES)
BY_HOUR = Breakdown("hour", ("tx_count", "fraud_rate"))
BY_MERCHANT = Breakdown("merchant", (*LOSS_MEASURES, "fraud_rate"), rate_half_up)
BY_ACCOUNT = Breakdown("account_id", LOSS_MEASURES)
BY_CATEGORY = Breakdown("mcc", ("fraud_amount", "fraud_count"))
BY_BANK_CHANNEL = Breakdown(
    "channel", ("fraud_amount", "legit_amount", "fraud_rate", "tx_count")
)
BY_CARD_CHANNEL = replace(BY_BANK_CHANNEL, rounding=rate_half_up)


def fraud_summary(
    tx: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str] = DAILY_MEASURES,
    rounding: Rounding = rate_half_even,
) -> DataFrame:
    """Group transactions by ``keys`` and compute ``measures``."""
    amount_measures = [name for name in measures if name in AMOUNT_MEASURES]
    aggregated = tx.groupBy(*keys).agg(
        *fraud_measures(*COUNT_MEASURES, *amount_measures)
    )
    return with_fraud_rate(aggregated, rounding).select(*keys, *measures)


def fraud_summaries(tx: DataFrame, breakdowns: Sequence[Breakdown]) -> list[DataFrame]:
    """Compute several breakdowns by different keys with a single scan and shuffle of ``tx``."""
    keys = [breakdown.key for breakdown in breakdowns]
    grouped_by = coalesce(*[when(grouping(key) == 0, key) for key in keys])
    aggregated = materialize(
        tx.groupingSets([[key] for key in keys], *keys).agg(
            grouped_by.alias("grouped_by"),
            *fraud_measures(*COUNT_MEASURES, *AMOUNT_MEASURES)
        )
    )
    return [
        aggregated.filter(col("grouped_by") == breakdown.key)
        .transform(with_fraud_rate, breakdown.rounding)
        .select(breakdown.key, *breakdown.measures)
        for breakdown in breakdowns
    ]


def with_fraud_rate(
    tallies: DataFrame, rounding: Rounding = rate_half_even
) -> DataFrame:
    """Add ``fraud_rate``, the percentage of fraudulent transactions by count (not by amount)."""
    return tallies.withColumn("fraud_rate", rounding("fraud_count", "tx_count"))


def fill_measures(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace null measures with 0, e.g. for unmatched rows after an outer join."""
    return frame.fillna(0, subset=list(columns))


def daily_fraud(tx: DataFrame) -> DataFrame:
    """Return counts, fraud rate and amounts for each date with data, sorted by date."""
    return BY_DATE.of(time_parts(tx)).orderBy("date")


def hourly_fraud(tx: DataFrame) -> DataFrame:
    """Return the count and fraud rate for each hour of the day with data, across all dates."""
    return BY_HOUR.of(time_parts(tx)).orderBy("hour")


def merchant_fraud(tx: DataFrame) -> DataFrame:
    """Return counts, fraud amount and fraud rate per merchant."""
    return BY_MERCHANT.of(tx)


def account_fraud(tx: DataFrame) -> DataFrame:
    """Return counts and fraud amount per account."""
    return BY_ACCOUNT.of(tx)


def mcc_fraud(tx: DataFrame) -> DataFrame:
    """Return fraud amount and count per merchant category."""
    return BY_CATEGORY.of(tx)


def channel_fraud(tx: DataFrame, rounding: Rounding = rate_half_even) -> DataFrame:
    """Return fraud and legitimate amounts, rate and count per channel, largest loss first."""
    return (
        replace(BY_BANK_CHANNEL, rounding=rounding)
        .of(tx)
        .orderBy(fraud_loss_order("channel"))
    )


def channel_fraud_labels(card_tx: DataFrame, bank_tx: DataFrame) -> DataFrame:
    """Format the channel breakdown of both feeds for display, using each dashboard's rounding."""
    channels = BY_CARD_CHANNEL.of(card_tx).withColumn("source", lit("card"))
    channels = channels.unionByName(
        BY_BANK_CHANNEL.of(bank_tx).withColumn("source", lit("bank"))
    )
    display_cols = alias_columns(
        label=channel_label("channel", "fraud_rate"),
        fraud_text=format_usd("fraud_amount", decimals=0),
        legit_text=format_usd("legit_amount", decimals=0),
    )
    return channels.select("source", "channel", *display_cols)


def fraud_loss_order(key: str) -> list[Column]:
    """Return the sort order for fraud rankings: fraud amount descending, then key (nulls first)."""
    return [desc("fraud_amount"), asc(key)]


def top_merchants(tx: DataFrame, k: int = TOP_MERCHANTS) -> DataFrame:
    """Return the top ``k`` merchants by fraud amount; merchants without fraud are eligible."""
    return merchant_fraud(tx).orderBy(fraud_loss_order("merchant")).limit(k)


def top_accounts(tx: DataFrame, k: int = TOP_ACCOUNTS) -> DataFrame:
    """Return the top ``k`` accounts by fraud amount."""
    return account_fraud(tx).orderBy(fraud_loss_order("account_id")).limit(k)


def top_mcc(tx: DataFrame, k: int = TOP_CATEGORIES) -> DataFrame:
    """Return the top ``k`` merchant categories by fraud amount."""
    return mcc_fraud(tx).orderBy(fraud_loss_order("mcc")).limit(k)


def latest_first_order() -> list[Column]:
    """Return the fraud map's sort order: ``ts`` then ``tx_id``, descending with nulls last."""
    return [desc("ts"), desc("tx_id")]


def recent_fraud_points(tx: DataFrame, k: int = MAP_POINTS) -> DataFrame:
    """Return the latest ``k`` fraudulent transactions."""
    return fraud_transactions(tx).orderBy(latest_first_order()).limit(k)


def recent_fraud_predicate(daily: DataFrame, k: int = MAP_POINTS) -> Column:
    """Use the daily summary to build a ``ts`` filter that retains the latest ``k`` frauds.

    Without it, every scan task would send its own top ``k`` rows to the single ranking task.
    """
    cumulative_frauds = F.sum("fraud_count").over(Window.orderBy(desc("date")))
    candidate_dates = daily.withColumn("found", cumulative_frauds).filter(
        col("found") >= k
    )
    cutoff_date = candidate_dates.agg(F.max("date")).first()[0]
    return lit(True) if cutoff_date is None else col("ts") >= cutoff_date


def range_summary(daily: DataFrame, last_n: int | None = None) -> DataFrame:
    """Summarize the latest ``last_n`` dates of a daily table in one row, or all dates if None."""
    return range_summaries(daily, {"": last_n}).drop("range_name")


def range_summaries(daily: DataFrame, ranges: Mapping[str, int | None]) -> DataFrame:
    """Return the day count, transaction count and average daily fraud rate for each named range.

    The average is the unweighted mean of the rates displayed on the dashboard, not the range's
    pooled rate. All three values are 0 for an empty range.
    """

    def summarize_range(name: str, last_n: int | None) -> Column:
        in_range = lit(True) if last_n is None else col("recency") <= last_n
        day_count = count_if(in_range)
        rate_sum = F.sum(when(in_range, col("fraud_rate").cast("decimal(5,2)")))
        mean_rate = F.round(try_divide(rate_sum, day_count), 2).cast("double")
        return make_struct(
            range_name=lit(name),
            day_count=day_count,
            tx_count=coalesce(F.sum(when(in_range, col("tx_count"))), lit(0)),
            avg_fraud_rate=coalesce(mean_rate, lit(0.0)),
        )

    summaries = array(
        *[summarize_range(name, last_n) for name, last_n in ranges.items()]
    )
    return (
        last_n_days(daily, None).agg(summaries.alias("ranges")).select(inline("ranges"))
    )
