"""Time-based holdout splits, score evaluation and calibration."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, try_divide

from tillwatch.functions.columns import alias_columns
from tillwatch.functions.measures import COUNT_MEASURES, is_labelled
from tillwatch.operators.fraud import fill_measures, fraud_summary
from tillwatch.operators.risk_evaluation import labels_by_score
from tillwatch.operators.timeline import Timeline, sum_of
from tillwatch.workspace import materialize


def in_latest_periods(df: DataFrame, period: Column, n: int) -> Column:
    """Return a predicate that matches the latest ``n`` periods present in ``df``."""
    periods = df.select(period.alias("period")).dropna().distinct()
    cutoff = periods.orderBy(desc("period")).limit(n).agg(F.min("period")).first()[0]
    return lit(False) if cutoff is None else period >= cutoff


def evaluate_scores(scored: DataFrame, score_col: str) -> DataFrame:
    """Return one row of evaluation metrics for ``score_col``, computed on the labelled rows.

    ``auc`` is the exact area under the ROC curve: the probability that a fraudulent payment scores
    above a legitimate one, with ties counting half. It is null unless both classes are present.
    """
    positives = col("fraud_count")
    negatives = col("tx_count") - col("fraud_count")
    score_counts = materialize(
        fraud_summary(scored.filter(is_labelled()), [score_col], COUNT_MEASURES)
    )
    ranked = Timeline.of(score_counts, by=[], order=[score_col]).add(
        not_above=sum_of(negatives)
    )
    u_statistic = F.sum(positives * (col("not_above") - negatives / 2))
    metrics = alias_columns(
        score=lit(score_col),
        tx_count=F.sum("tx_count"),
        fraud_count=F.sum(positives),
        fraud_fraction=try_divide(F.sum(positives), F.sum("tx_count")),
        mean_score=try_divide(
            F.sum(col(score_col) * col("tx_count")), F.sum("tx_count")
        ),
        auc=try_divide(try_divide(u_statistic, F.sum(positives)), F.sum(negatives)),
    )
    return fill_measures(ranked.rows.agg(*metrics), COUNT_MEASURES)


def calibrate_risk_score(scored: DataFrame) -> DataFrame:
    """Map each observed risk score to a calibrated fraud ``probability``.

    Isotonic regression gives the best fit to the labels that is non-decreasing in the score.
    """
    score_counts = materialize(
        labels_by_score(scored).select("risk_points", *COUNT_MEASURES)
    )
    if score_counts.isEmpty():
        return score_counts.withColumn("probability", lit(0.0))
    training = VectorAssembler(
        inputCols=["risk_points"], outputCol="features"
    ).transform(score_counts)
    training = training.withColumn("label", col("fraud_count") / col("tx_count"))
    model = IsotonicRegression(weightCol="tx_count", predictionCol="probability").fit(
        training
    )
    return model.transform(training).select(*score_counts.columns, "probability")
