"""Unsupervised anomaly detection for bank transactions."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tillwatch.models.indicators import BANK_INDICATORS, bank_indicators
from tillwatch.operators.timeline import Timeline, row_count
from tillwatch.workspace import materialize


def anomaly_scores(
    tx: DataFrame, customers: DataFrame, flag_one_in: int = 100
) -> DataFrame:
    """Return one row per transaction with its ``anomaly_score``; the highest are ``flagged``.

    The score sums the negative log frequency of every active indicator. This is the
    histogram-based outlier score (HBOS) of Goldstein and Dengel (2012), made one-sided so that an
    inactive indicator never raises the score. Exactly one in ``flag_one_in`` rows is flagged,
    rounded up, with ties broken by lowest ``tx_id``.
    """
    base_cols = ("tx_id", "account_id", "is_fraud")
    df = materialize(
        bank_indicators(tx, customers).select(*base_cols, *BANK_INDICATORS)
    )
    total, *active_counts = df.agg(
        count("*"), *[F.sum(name) for name in BANK_INDICATORS]
    ).first()
    score_terms = [
        col(name) * math.log(total / n)
        for name, n in zip(BANK_INDICATORS, active_counts)
        if n
    ]
    scored = df.select(*base_cols, sum(score_terms, lit(0.0)).alias("anomaly_score"))
    return scored.withColumn(
        "flagged", _is_in_top_n(scored, math.ceil(total / flag_one_in))
    )


def _is_in_top_n(scored: DataFrame, n: int) -> Column:
    """Return a predicate for the top ``n`` rows by score. Only ties at the cutoff need ranking."""
    score = col("anomaly_score")
    # This unpartitioned window is small: at most one row per combination of indicators.
    running_count = F.sum("count").over(Window.orderBy(score.desc()))
    histogram = (
        scored.groupBy(score)
        .count()
        .withColumn("places", n - running_count + col("count"))
    )
    cutoff = histogram.filter(col("places").between(1, col("count"))).first()
    if cutoff is None:
        return lit(False)
    tied = Timeline.of(
        scored.filter(score == cutoff.anomaly_score), by=[], order=["tx_id"]
    )
    last_included = (
        tied.add(place=row_count()).rows.filter(col("place") == cutoff.places).first()
    )
    is_included_tie = (score == cutoff.anomaly_score) & (
        col("tx_id") <= last_included.tx_id
    )
    return (score > cutoff.anomaly_score) | is_included_tie
