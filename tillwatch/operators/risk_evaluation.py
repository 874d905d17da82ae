"""Build review queues from risk scores and evaluate the scores against the fraud labels.

``scored`` is the result of :func:`tillwatch.operators.risk.score_transactions`.
"""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    hour,
    least,
    length,
    lit,
    map_from_arrays,
    posexplode,
    rint,
    sqrt,
    to_date,
    try_divide,
    when,
)

from tillwatch.functions.columns import flag, alias_columns
from tillwatch.functions.measures import (
    COUNT_MEASURES,
    fraud_measures,
    is_fraud,
    is_labelled,
    is_legit,
)
from tillwatch.functions.money import to_cents, to_dollars, sum_money
from tillwatch.functions.times import week_start
from tillwatch.operators.frames import union_by_name
from tillwatch.operators.fraud import LOSS_MEASURES, fill_measures, fraud_summary
from tillwatch.operators.ranking import top_per_group
from tillwatch.operators.risk import (
    SIGNALS,
    bernoulli_flag,
    card_fraud_propensity,
    risk_points,
)
from tillwatch.operators.timeline import Timeline, row_count
from tillwatch.operators.verdicts import latest_verdicts
from tillwatch.workspace import materialize

BANDS = 10
# Rule sets are inlined into the query plan, so limit how many are backtested per pass.
RULE_SETS_PER_PASS = 32
_BACKTEST_MEASURES = (
    "alerts",
    "true_alerts",
    "false_alerts",
    "missed_frauds",
    "caught_amount",
    "missed_amount",
)


def review_sample(scored: DataFrame, seed: int) -> DataFrame:
    """Return a reproducible sample that includes each transaction with its fraud probability."""
    sampled = bernoulli_flag(scored, "fraud_probability", "tx_id", seed).filter(
        col("drawn") == 1
    )
    return sampled.select("tx_id", "account_id", "fraud_probability", "draw")


def daily_review_queue(scored: DataFrame, k: int = 20) -> DataFrame:
    """Return each date's top ``k`` transactions by expected loss (amount * fraud probability)."""
    ranked = top_per_group(
        _review_candidates(scored), ["date"], [desc("expected_loss"), "tx_id"], k
    )
    return ranked.select(
        "date",
        "position",
        "tx_id",
        "account_id",
        "amount",
        "risk_score",
        "expected_loss",
    )


def review_queue_outcomes(
    scored: DataFrame, verdicts: DataFrame, min_size: int = 5
) -> DataFrame:
    """Aggregate the verdicts on each date's review queue at increasing queue sizes.

    Sizes start at ``min_size`` and double until the queue holds all of the date's candidates.
    ``missed`` counts the confirmed frauds ranked below the cutoff.
    """
    decisions = latest_verdicts(verdicts).select(
        "tx_id", *alias_columns(verdict="is_fraud")
    )
    urgency = (-col("expected_loss")).alias("urgency")
    candidates = _review_candidates(scored).select("date", urgency, "tx_id", "amount")
    with_verdicts = materialize(candidates.join(decisions, "tx_id", "left"))
    ranked = (
        Timeline.of(with_verdicts, ["date"], ["urgency", "tx_id"])
        .add(rank=row_count())
        .rows
    )

    rank_bucket = floor((col("rank") - 1) / min_size)
    doublings = when(rank_bucket > 0, length(F.bin(rank_bucket))).otherwise(0)
    list_size = (min_size * F.pow(2, doublings)).cast("long").alias("list_size")
    verdict = col("verdict")
    aggregates = {
        "queued": count("*"),
        "confirmed": count_if(verdict == 1),
        "cleared": count_if(verdict == 0),
        "undecided": count_if(verdict.isNull()),
        "confirmed_amount": F.sum(when(verdict == 1, to_cents("amount")).otherwise(0)),
    }
    size_window = Window.partitionBy("date").orderBy("list_size")
    missed = F.sum("confirmed").over(
        size_window.rowsBetween(1, Window.unboundedFollowing)
    )
    running_totals = {name: F.sum(name).over(size_window) for name in aggregates}
    return (
        ranked.groupBy("date", list_size)
        .agg(*alias_columns(**aggregates))
        .withColumns({**running_totals, "missed": coalesce(missed, lit(0))})
        .withColumn("confirmed_amount", to_dollars("confirmed_amount"))
    )


def _review_candidates(scored: DataFrame) -> DataFrame:
    """Return timestamped transactions that may be fraud, adding ``date`` and ``expected_loss``."""
    # Cents times millionths is a whole number, so losses that are equal as decimals tie exactly.
    loss = to_cents("amount") * rint(col("fraud_probability") * 1e6) / 1e8
    candidates = scored.filter(col("ts").isNotNull() & (col("fraud_probability") > 0))
    return candidates.withColumns({"date": to_date("ts"), "expected_loss": loss})


def labels_by_score(scored: DataFrame) -> DataFrame:
    """Return labelled transaction counts and fraud amount per ``risk_points`` (up to 101 rows)."""
    labelled = scored.filter(is_labelled()).withColumn("risk_points", risk_points())
    return fraud_summary(labelled, ["risk_points"], LOSS_MEASURES)


def threshold_curve(scored: DataFrame) -> DataFrame:
    """Compute alert metrics using each observed score as an inclusive threshold."""
    running_window = Window.orderBy(desc("risk_points"))
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    frauds = F.sum("fraud_count")
    legitimate = F.sum(col("tx_count") - col("fraud_count"))
    return labels_by_score(scored).select(
        alias_columns(
            threshold_points="risk_points",
            true_alerts=frauds.over(running_window),
            false_alerts=legitimate.over(running_window),
            precision=try_divide(
                frauds.over(running_window), F.sum("tx_count").over(running_window)
            ),
            recall=try_divide(frauds.over(running_window), frauds.over(full_window)),
            false_alarm_rate=try_divide(
                legitimate.over(running_window), legitimate.over(full_window)
            ),
            caught_amount=to_dollars(
                F.sum(to_cents("fraud_amount")).over(running_window)
            ),
        )
    )


def signal_lift(scored: DataFrame) -> DataFrame:
    """Compute lift per channel and signal: the ratio of fraud rates with the signal on and off."""
    patterns = fraud_summary(
        scored.filter(is_labelled()), ["channel", *SIGNALS], COUNT_MEASURES
    )

    def sum_for_state(measure: str, state: int) -> Column:
        return F.sum(when(col("state") == state, col(measure)).otherwise(0))

    counts = alias_columns(
        on_count=sum_for_state("tx_count", 1),
        on_frauds=sum_for_state("fraud_count", 1),
        off_count=sum_for_state("tx_count", 0),
        off_frauds=sum_for_state("fraud_count", 0),
    )
    on_rate = try_divide("on_frauds", "on_count")
    off_rate = try_divide("off_frauds", "off_count")
    return (
        patterns.unpivot(["channel", *COUNT_MEASURES], list(SIGNALS), "signal", "state")
        .groupBy("channel", "signal")
        .agg(*counts)
        .withColumn("lift", try_divide(on_rate, off_rate))
    )


def score_drift(scored: DataFrame) -> DataFrame:
    """Compare each week's distribution over ten score bands with the overall distribution.

    ``drift`` is the total variation distance between the two distributions.
    """
    band = least(floor(risk_points() / (100 // BANDS)), lit(BANDS - 1))
    band_counts = (
        scored.filter(col("ts").isNotNull())
        .groupBy(*alias_columns(week_start=week_start("ts"), band=band))
        .count()
    )
    band_sums = [
        F.sum(col("count") * flag(col("band") == index)) for index in range(BANDS)
    ]
    histogram = (
        band_counts.groupBy("week_start")
        .agg(array(*band_sums).alias("counts"))
        .select("week_start", posexplode("counts").alias("band", "tx_count"))
    )

    # Only ten rows per week remain, so even the unpartitioned window is small.
    def sum_counts_over(*by: str) -> Column:
        return F.sum("tx_count").over(Window.partitionBy(*by))

    share_diff = F.abs(col("week_share") - col("overall_share"))
    return histogram.withColumns(
        {
            "week_share": col("tx_count") / sum_counts_over("week_start"),
            "overall_share": sum_counts_over("band") / sum_counts_over(),
        }
    ).withColumn("drift", F.sum(share_diff).over(Window.partitionBy("week_start")) / 2)


def rule_backtest(signals: DataFrame, rule_sets: DataFrame) -> DataFrame:
    """Compute the alerts raised and the fraud missed under each candidate rule set.

    To avoid a cross join with the rule sets, each transaction is mapped to one alert flag per
    rule set, and transactions with the same flags are aggregated before the shuffle.
    """
    rule_set_names = rule_sets.select("rule_set")
    batch_results = [
        _backtest_batch(signals, batch)
        for batch in itertools.batched(rule_sets.toLocalIterator(), RULE_SETS_PER_PASS)
    ] or [_backtest_batch(signals.limit(0), ())]
    joined = rule_set_names.join(union_by_name(batch_results), "rule_set", "left")
    return fill_measures(joined, _BACKTEST_MEASURES)


def merchant_excess_fraud(
    tx: DataFrame, sigmas: float = 3.0, min_frauds: int = 3
) -> DataFrame:
    """Compare each card merchant's fraud count with the count the propensity rule predicts."""
    propensity = col("propensity")
    frauds = col("fraud_count")
    merchants = (
        card_fraud_propensity(tx.filter(is_labelled() & col("merchant").isNotNull()))
        .groupBy("merchant")
        .agg(
            *fraud_measures(*COUNT_MEASURES),
            F.sum(propensity).alias("expected_frauds"),
            F.sum(propensity * (1 - propensity)).alias("variance"),
        )
    )
    upper_limit = col("expected_frauds") + sigmas * sqrt("variance")
    return merchants.withColumns(
        {
            "ratio": frauds / col("expected_frauds"),
            "upper_limit": upper_limit,
            "excessive": (frauds >= min_frauds) & (frauds > upper_limit),
        }
    ).drop("variance")


def _backtest_batch(signals: DataFrame, rule_sets: Sequence[Row]) -> DataFrame:
    alert_flags = array(*[_triggers_alert(rules) for rules in rule_sets]).cast(
        "array<boolean>"
    )
    rule_set_names = lit([rules.rule_set for rules in rule_sets]).cast("array<string>")
    patterns = (
        signals.withColumn("hour", hour("ts"))
        .groupBy(alert_flags.alias("alerted"), "is_fraud")
        .agg(*fraud_measures("tx_count", "total_amount"))
        .select(
            "*",
            explode(map_from_arrays(rule_set_names, "alerted")).alias(
                "rule_set", "alert"
            ),
        )
    )
    alert = col("alert")
    is_caught = alert & is_fraud()
    is_missed = ~alert & is_fraud()

    def count_where(condition: Column) -> Column:
        return F.sum(col("tx_count") * flag(condition))

    return patterns.groupBy("rule_set").agg(
        *alias_columns(
            alerts=count_where(alert),
            true_alerts=count_where(is_caught),
            false_alerts=count_where(alert & is_legit()),
            missed_frauds=count_where(is_missed),
            caught_amount=sum_money("total_amount", is_caught),
            missed_amount=sum_money("total_amount", is_missed),
        )
    )


def _triggers_alert(rules: Row) -> Column:
    """Return whether a transaction reaches the rule set's alert threshold."""
    signal_overrides = {
        "high_amount": flag(col("amount") > rules.amount_limit),
        "far_from_home": flag(col("home_km") > rules.km_limit),
        "night": flag(col("hour") <= rules.last_night_hour),
    }
    points = sum(
        signal_overrides.get(name, col(name)).cast("long") * rules[f"{name}_points"]
        for name in SIGNALS
    )
    return points >= rules.alert_points
