"""Cluster customers by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RFM_FEATURES = ("recency_days", "order_count", "spend_ngn")

# A standard deviation below this is rounding noise, so the feature is treated as constant.
_MIN_STDDEV = 1e-12


def with_segments(
    customers: DataFrame, num_segments: int = 5, seed: int = 7
) -> DataFrame:
    """Add a k-means ``segment`` to the rows of ``customer_value``.

    Features are log-transformed and standardised, so that one outlier account doesn't get its own
    segment and no feature dominates the others.
    """
    log_features = [F.log1p(F.greatest(name, F.lit(0))) for name in RFM_FEATURES]
    customer_count, means, stddevs = customers.agg(
        F.count("*"),
        F.array(*map(F.avg, log_features)),
        F.array(*map(F.stddev_pop, log_features)),
    ).first()
    if not customer_count:
        return customers.withColumn("segment", F.lit(0))
    scaled_features = [
        (feature - mean) / stddev if stddev > _MIN_STDDEV else F.lit(0.0)
        for feature, mean, stddev in zip(log_features, means, stddevs)
    ]
    features_df = customers.withColumn(
        "point", array_to_vector(F.array(*scaled_features))
    )
    kmeans = KMeans(
        k=num_segments,
        seed=seed,
        maxIter=60,
        tol=0.01,
        featuresCol="point",
        predictionCol="segment",
    )
    return kmeans.fit(features_df).transform(features_df).drop("point")
