"""Explain a scorecard's high scores by their top feature contributions."""

import itertools
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exp,
    lit,
    posexplode_outer,
    sort_array,
)

from tillwatch.functions.columns import make_struct
from tillwatch.models.scorecard import INTERCEPT, Scorecard

BASE_RATE_REASON = "fraud is this likely even without a warning sign"


def explain_scores(
    df: DataFrame,
    model: Scorecard,
    descriptions: Mapping[str, str],
    min_score: float = 0.5,
    max_reasons: int = 3,
) -> DataFrame:
    """Explode each row scoring at least ``min_score`` into its top reasons, ranked by contribution.

    A reason is an active indicator that raises the score. ``contribution`` is what it adds to the
    log-odds, and ``score_without`` is the score with only that indicator set to 0. A high-scoring
    row with no such indicator gets the base rate as its only reason.
    """
    if max_reasons < 1:
        raise ValueError("max_reasons must be at least 1")

    def build_reason(term: str, description: str) -> Column:
        weight = model.contribution(term)
        return make_struct(
            contribution=weight, indicator=lit(term), reason=lit(description)
        )

    ranked = sort_array(
        array(*itertools.starmap(build_reason, descriptions.items())), asc=False
    )
    top_reasons = F.filter(
        F.slice(ranked, 1, max_reasons), lambda reason: reason["contribution"] > 0
    )
    score = col("score")
    contribution = col("contribution")
    return (
        df.withColumn("score", model.probability())
        .filter(score >= min_score)
        .select("*", posexplode_outer(top_reasons).alias("_index", "_reason"))
        .withColumn(
            "_reason", coalesce("_reason", build_reason(INTERCEPT, BASE_RATE_REASON))
        )
        .select(
            "*", coalesce(col("_index") + 1, lit(1)).alias("reason_no"), "_reason.*"
        )
        .withColumn("score_without", score / (score + (1 - score) * exp(contribution)))
        .drop("_index", "_reason")
    )
