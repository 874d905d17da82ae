"""Customer fraud exposure and common point of purchase analysis for compromised cards."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tillwatch.functions.columns import all_not_null, alias_columns
from tillwatch.functions.measures import fraud_measures, is_fraud, is_legit
from tillwatch.functions.money import sum_money
from tillwatch.operators.frames import lookup
from tillwatch.operators.fraud import LOSS_MEASURES, fill_measures
from tillwatch.operators.risk import distance_from_home
from tillwatch.operators.transactions import distinct_transactions
from tillwatch.workspace import materialize


def account_owners(accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Join accounts to their owners, dropping accounts with no matching customer."""
    return lookup(
        accounts.drop("opening_balance"), customers, "customer_id", how="inner"
    )


def customer_fraud_exposure(
    tx: DataFrame, customers: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Build one profile per customer: accounts, activity, fraud and maximum distance from home.

    Transactions are attributed to the account owner, regardless of their own ``customer_id``.
    """
    account_totals = accounts.groupBy("customer_id").agg(
        *alias_columns(
            account_count=count("*"), opening_total=sum_money("opening_balance")
        )
    )
    owners = materialize(account_owners(accounts, customers))
    activity = (
        distinct_transactions(
            tx, "account_id", "ts", "amount", "lat", "lon", "is_fraud"
        )
        .transform(lookup, owners, "account_id", how="inner")
        .transform(distance_from_home)
        .groupBy("customer_id")
        .agg(
            *fraud_measures(*LOSS_MEASURES),
            F.max(when(is_fraud(), col("ts"))).alias("last_fraud_ts"),
            F.max("home_km").alias("max_home_km"),
        )
    )
    profiles = (
        customers.select("customer_id", "segment")
        .join(account_totals, "customer_id", "left")
        .join(activity, "customer_id", "left")
    )
    return fill_measures(profiles, ["account_count", "opening_total", *LOSS_MEASURES])


def common_points_of_purchase(
    tx: DataFrame, lookback: timedelta = timedelta(days=14), min_victims: int = 3
) -> DataFrame:
    """Find merchants where several accounts paid legitimately shortly before their first fraud.

    ``victims`` counts the accounts that paid the merchant within ``lookback`` before that fraud.
    Only min/max values and distinct accounts are used, so redelivered rows need no deduplication.
    """
    ts, first_fraud_ts = col("ts"), col("onset")
    first_frauds = materialize(
        tx.filter(is_fraud()).groupBy("account_id").agg(F.min(ts).alias("onset"))
    )
    exposure_ts = when((ts < first_fraud_ts) & (ts >= first_fraud_ts - lookback), ts)
    merchant_accounts = (
        tx.filter(is_legit() & all_not_null("ts", "merchant_id"))
        .transform(lookup, first_frauds, "account_id")
        .groupBy("merchant_id", "account_id")
        .agg(*alias_columns(first=F.min(exposure_ts), last=F.max(exposure_ts)))
    )
    merchants = merchant_accounts.groupBy("merchant_id").agg(
        *alias_columns(
            visitors=count("*"),
            victims=count("first"),
            victim_share=count("first") / count("*"),
            first_exposure=F.min("first"),
            last_exposure=F.max("last"),
        )
    )
    return merchants.filter(col("victims") >= min_victims)
