"""Case verdicts: the outcome of an investigation, arriving minutes to weeks after the payment."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    lit,
    struct,
    when,
)

from tillwatch.functions.columns import alias_columns
from tillwatch.functions.measures import fraud_measures, is_fraud, is_labelled
from tillwatch.functions.money import sum_money
from tillwatch.functions.times import seconds_between, week_start
from tillwatch.operators.fraud import LOSS_MEASURES, fill_measures
from tillwatch.operators.ranking import first_per_group, with_median_candidates
from tillwatch.operators.timeline import Timeline
from tillwatch.operators.transactions import distinct_transactions, time_parts
from tillwatch.workspace import materialize

MATURITY_HOURS = {"within_1d": 24, "within_7d": 7 * 24, "within_30d": 30 * 24}


def latest_verdicts(verdicts: DataFrame) -> DataFrame:
    """Return the latest labelled verdict for each transaction, breaking ties by highest id."""
    latest_first = [desc("decided_at"), desc("verdict_id")]
    return first_per_group(verdicts.filter(is_labelled()), ["tx_id"], latest_first)


def relabel(labelled: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Apply newer verdicts to the ``labelled`` transactions and return only the updated rows.

    ``outcome`` indicates whether the verdict 'confirmed' or 'changed' the ``booked_label``.
    """
    # Structs compare field by field with nulls first, so any verdict supersedes a missing one.
    verdict_cols = ("decided_at", "verdict_id", "is_fraud")
    latest = latest_verdicts(verdicts).select(
        "tx_id", struct(*verdict_cols).alias("winner")
    )
    labels_match = col("winner.is_fraud") == col("booked_label")
    return (
        labelled.join(latest, "tx_id")
        .filter(col("winner") > struct(*verdict_cols))
        .withColumn("outcome", when(labels_match, "confirmed").otherwise("changed"))
        .withColumns({name: col("winner")[name] for name in verdict_cols})
        .drop("winner")
    )


def confirmed_transactions(
    tx: DataFrame, verdicts: DataFrame, *columns: str
) -> DataFrame:
    """Return ``columns`` and the first ``confirmed_at`` of transactions ever confirmed as fraud."""
    confirmed_at = F.min("decided_at").alias("confirmed_at")
    first_confirmations = verdicts.filter(is_fraud()).groupBy("tx_id").agg(confirmed_at)
    # Deduplicate before the join's shuffle; duplicates compress too well to be detected as skew.
    deduped = tx.select("tx_id", *columns).dropDuplicates(["tx_id"])
    return materialize(deduped.join(first_confirmations, "tx_id"))


def label_maturity(tx: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Compute confirmed fraud counts and confirmation delays by payment week.

    A recent week's fraud rate is still rising; older weeks show by how much. A confirmation
    dated before its payment has its delay clamped to zero.
    """
    dated_tx = tx.filter(col("ts").isNotNull()).withColumn(
        "week_start", week_start("ts")
    )
    by_week = distinct_transactions(dated_tx, "week_start").groupBy("week_start")

    hours = greatest(seconds_between("ts", "confirmed_at") / 3600, lit(0.0))
    delays = confirmed_transactions(dated_tx, verdicts, "week_start", "ts").withColumn(
        "hours", hours
    )
    counts = {
        "confirmed": count("*"),
        **{
            name: count_if(col("hours") <= limit)
            for name, limit in MATURITY_HOURS.items()
        },
    }
    confirmed = (
        with_median_candidates(Timeline.of(delays, ["week_start"], ["hours", "tx_id"]))
        .rows.groupBy("week_start")
        .agg(*alias_columns(**counts, median_delay_hours=avg("middle")))
    )
    joined = by_week.agg(count("*").alias("tx_count")).join(
        confirmed, "week_start", "left"
    )
    return fill_measures(joined, list(counts))


def restated_daily_fraud(tx: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Compute daily fraud measures as booked and as restated by the latest verdicts.

    ``found`` counts transactions relabelled as fraud and ``cleared`` counts those no longer
    labelled as fraud. A dashboard based on booked labels is off by the difference.
    """
    latest = materialize(
        latest_verdicts(verdicts).select("tx_id", *alias_columns(verdict="is_fraud"))
    )
    booked_fraud = col("booked_label").eqNullSafe(1)
    current_fraud = col("is_fraud").eqNullSafe(1)
    restatement_aggs = alias_columns(
        booked_frauds=count_if(booked_fraud),
        booked_amount=sum_money("amount", booked_fraud),
        found=count_if(current_fraud & ~booked_fraud),
        cleared=count_if(booked_fraud & ~current_fraud),
    )
    return (
        distinct_transactions(time_parts(tx), "date", "amount", "is_fraud")
        .join(latest, "tx_id", "left")
        .withColumnRenamed("is_fraud", "booked_label")
        .withColumn("is_fraud", coalesce("verdict", "booked_label"))
        .groupBy("date")
        .agg(*fraud_measures(*LOSS_MEASURES), *restatement_aggs)
    )


def verdict_matches(
    tx: DataFrame, verdicts: DataFrame, max_delay: timedelta = timedelta(days=30)
) -> DataFrame:
    """Join transactions to the verdicts decided within ``max_delay`` after payment.

    Both inputs must be deduplicated. ``overturned`` flags a verdict that changes the label from
    fraud to legitimate or vice versa.
    """
    booked = col("booked_label")
    verdict = col("verdict_label")
    overturned = booked.isin(0, 1) & verdict.isin(0, 1) & (booked != verdict)
    return (
        tx.withColumnRenamed("is_fraud", "booked_label")
        .join(verdicts.withColumnRenamed("is_fraud", "verdict_label"), "tx_id")
        .filter(col("decided_at").between(col("ts"), col("ts") + max_delay))
        .select(
            "verdict_id",
            "tx_id",
            "account_id",
            "ts",
            "amount",
            "decided_at",
            booked,
            verdict,
        )
        .withColumn("overturned", coalesce(overturned, lit(False)))
    )
