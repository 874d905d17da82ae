"""Logistic regression on binary indicators.

With k indicators there are at most 2**k distinct patterns, regardless of the transaction count.
Fitting on count-weighted patterns gives the same weights as fitting on the rows, and scans the data
once instead of once per iteration. The weights are also used to explain each score.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, lit

from tillwatch.functions.columns import flag
from tillwatch.functions.measures import is_fraud, is_labelled
from tillwatch.sources.readers import create_literal_table, read_parquet
from tillwatch.sources.writers import write_table
from tillwatch.workspace import materialize

INTERCEPT = "intercept"
TERMS_SCHEMA = "term string, on_count bigint, weight double"
# Caps the pattern table, which is fitted in a single task, at about two million narrow rows.
MAX_INDICATORS = 20
MAX_ITERATIONS = 500


@dataclass(frozen=True)
class Scorecard:
    """Models the log-odds of fraud as an intercept plus a weight for each active indicator.

    ``on_counts`` holds the number of training rows in which each term is active. Training data
    missing either class yields a scorecard with no terms, which scores every row at 0.5.
    """

    weights: Mapping[str, float]
    on_counts: Mapping[str, int]

    @classmethod
    def fit(
        cls, rows: DataFrame, indicators: Sequence[str], penalty: float = 5e-5
    ) -> "Scorecard":
        """Minimize the labelled rows' mean log loss plus ``penalty`` times the squared weights."""
        if len(indicators) > MAX_INDICATORS:
            raise ValueError(f"a scorecard takes at most {MAX_INDICATORS} indicators")
        counts = rows.filter(is_labelled()).groupBy(*indicators, "is_fraud").count()
        # A fixed row order makes the floating-point sums, and hence the weights, deterministic.
        patterns = materialize(
            counts.repartition(1).sortWithinPartitions(counts.columns)
        )

        flags = [flag(is_fraud()), lit(1), *map(col, indicators)]
        fraud_count, *active_counts = patterns.agg(
            *[F.sum(col("count") * c) for c in flags]
        ).first()
        if fraud_count in (0, active_counts[0]):
            return cls({}, {})
        terms = (INTERCEPT, *indicators)
        weights = _fit_weights(patterns, indicators, penalty)
        return cls(dict(zip(terms, weights)), dict(zip(terms, active_counts)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Scorecard":
        """Load a scorecard written by :meth:`save`."""
        terms = read_parquet(spark, path, TERMS_SCHEMA).collect()
        weights = {row.term: row.weight for row in terms}
        return cls(weights, {row.term: row.on_count for row in terms})

    def save(self, spark: SparkSession, path: str) -> DataFrame:
        """Write the scorecard as a table with one row per term, and return that table."""
        terms = [
            (term, self.on_counts[term], weight)
            for term, weight in self.weights.items()
        ]
        return write_table(create_literal_table(spark, terms, TERMS_SCHEMA), path)

    def contribution(self, term: str) -> Column:
        """Return a term's contribution to a row's log-odds."""
        weight = lit(self.weights.get(term, 0.0))
        return weight if term == INTERCEPT else col(term) * weight

    def probability(self) -> Column:
        """Return the fraud probability as a native column expression."""
        log_odds = sum(map(self.contribution, self.weights), lit(0.0))
        return 1 / (1 + exp(-log_odds))


def _fit_weights(
    patterns: DataFrame, indicators: Sequence[str], penalty: float
) -> list[float]:
    assembler = VectorAssembler(inputCols=list(indicators), outputCol="features")
    regression = LogisticRegression(
        labelCol="is_fraud",
        weightCol="count",
        regParam=2 * penalty,
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=1e-9,
    )
    model = regression.fit(assembler.transform(patterns.coalesce(1)))
    if model.summary.totalIterations >= MAX_ITERATIONS:
        raise RuntimeError(f"the weights did not settle in {MAX_ITERATIONS} iterations")
    return [model.intercept, *model.coefficients.toArray().tolist()]
