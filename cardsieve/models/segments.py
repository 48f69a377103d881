"""Customer segmentation using k-means on spending and alert behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.models.features import log_amount
from cardsieve.models.quality import ITERATION_GUARD, require_convergence
from cardsieve.schemas import ACCOUNT_KEY
from cardsieve.sources.scratch import materialize
from cardsieve.sources.tables import publish

FEATURES = ["log_count", "log_amount", "amount_rate", "location_rate"]

# A standard deviation this small is floating-point noise in a constant feature.
_ZERO_VARIANCE_TOLERANCE = 1e-12


def build_account_features(screened: DataFrame) -> DataFrame:
    """Compute `FEATURES` for each account that has screened transactions."""
    return screened.groupBy(*ACCOUNT_KEY).agg(
        F.log(F.count("*")).alias("log_count"),
        F.avg(log_amount()).alias("log_amount"),
        F.avg(F.col("amount_alert").cast("int")).alias("amount_rate"),
        F.avg(F.col("location_alert").cast("int")).alias("location_rate"),
    )


def cluster_accounts(
    screened: DataFrame, model_path: str, num_segments: int = 8
) -> DataFrame:
    """Return each account's unscaled features and assigned `segment`.

    Scaling parameters and centroids are saved under `model_path`. If every feature is constant, k-means is skipped
    and all accounts get segment 0, with the saved means serving as the only centroid.
    """
    accounts = materialize(build_account_features(screened))
    values = accounts.unpivot([], FEATURES, "feature", "value")
    feature_stats = values.groupBy("feature").agg(
        F.avg("value").alias("mean"), F.stddev_pop("value").alias("deviation")
    )
    scaling_params = publish(feature_stats, f"{model_path}/scaling").collect()
    z_scores = {
        name: (F.col(name) - mean) / stddev
        for name, mean, stddev in scaling_params
        if stddev > _ZERO_VARIANCE_TOLERANCE
    }
    if not z_scores:
        return accounts.withColumn("segment", F.lit(0))
    scaled = [z_scores.get(name, F.lit(0.0)) for name in FEATURES]
    points = accounts.withColumn("features", array_to_vector(F.array(*scaled)))
    model = KMeans(
        k=num_segments,
        predictionCol="segment",
        maxIter=ITERATION_GUARD,
        tol=0.005,
        seed=0,
    ).fit(points)
    require_convergence("segmentation", model.summary.numIter)
    model.save(f"{model_path}/centres")
    return model.transform(points).drop("features")
