"""Behavioural segmentation of bank accounts using k-means."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, log, log1p

from tillwatch.functions.columns import flag, alias_columns
from tillwatch.functions.measures import fraud_measures
from tillwatch.operators.risk import flag_international, flag_night
from tillwatch.operators.transactions import distinct_transactions
from tillwatch.workspace import materialize

FEATURES = (
    "log_count",
    "mean_log_amount",
    "ecom_share",
    "foreign_share",
    "night_share",
)
# k-means can produce an empty cluster or fail to converge. It is then retried with a new seed, and
# the job fails after this many attempts.
MAX_STARTS = 10
MAX_ITERATIONS = 200


def account_profiles(tx: DataFrame, min_transactions: int = 10) -> DataFrame:
    """Compute ``FEATURES`` and ``fraud_count`` for accounts with at least ``min_transactions``."""
    columns = ("account_id", "ts", "channel", "amount", "merchant_country", "is_fraud")
    df = flag_night(flag_international(distinct_transactions(tx, *columns)))
    features = alias_columns(
        log_count=log(count("*")),
        mean_log_amount=avg(log1p(F.abs(coalesce("amount", lit(0.0))))),
        ecom_share=avg(flag(col("channel") == "ecom")),
        foreign_share=avg("international"),
        night_share=avg("night"),
    )
    profiles = df.groupBy("account_id").agg(
        *features, *fraud_measures("fraud_count", "tx_count")
    )
    return profiles.filter(col("tx_count") >= min_transactions).drop("tx_count")


def fit_segments(profiles: DataFrame, segments: int = 5) -> PipelineModel | None:
    """Fit a standard scaler and k-means; return None with fewer than two distinct profiles."""
    rounded = _round_features(profiles)
    # Deduplicate profiles into weighted points so that duplicates cannot seed every centroid.
    points = materialize(rounded.groupBy(*FEATURES).count())
    k = min(segments, points.count())
    if k < 2:
        return None
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="unscaled")
    scaler = StandardScaler(inputCol="unscaled", outputCol="features", withMean=True)
    preprocessor = Pipeline(stages=[assembler, scaler]).fit(rounded)
    kmeans = KMeans(
        k=k,
        maxIter=MAX_ITERATIONS,
        tol=2e-3,
        weightCol="count",
        predictionCol="segment",
    )
    for seed in range(MAX_STARTS):
        model = kmeans.setSeed(seed).fit(preprocessor.transform(points))
        non_empty_count = sum(size > 0 for size in model.summary.clusterSizes)
        if non_empty_count == k and model.summary.numIter < MAX_ITERATIONS:
            return PipelineModel([*preprocessor.stages, model])
    raise RuntimeError(f"k-means did not settle on {k} segments in {MAX_STARTS} starts")


def assign_segments(profiles: DataFrame, model: PipelineModel) -> DataFrame:
    """Assign each profile the ``segment`` with the nearest centroid."""
    return model.transform(_round_features(profiles)).select(
        *profiles.columns, "segment"
    )


def _round_features(profiles: DataFrame) -> DataFrame:
    """Round off floating-point noise, which scaling would amplify in a constant feature."""
    return profiles.withColumn("mean_log_amount", F.round("mean_log_amount", 12))
