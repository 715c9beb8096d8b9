"""Shopper segmentation by recency, frequency and monetary value (RFM) of abandoned carts."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.jobs import job
from cartwright.plans.shop.model import load_member_carts
from cartwright.sources.scratch import materialize

SEED = 7
# In standard deviations. K-means has converged when no centroid moves further than this.
CENTRE_TOLERANCE = 1e-6


@job
def shopper_segments(
    spark: SparkSession, data_dir: str, segments: int = 5
) -> DataFrame:
    """Cluster identified shoppers by k-means on standardized log cart count, log value and recency.

    Segments are numbered by ascending centroid value so that their meaning stays stable.
    """
    cart_total = F.col("cart_total_unrounded")
    shoppers = materialize(
        load_member_carts(spark, data_dir, "created_ts", "cart_total_unrounded")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("cart_count"),
            F.sum(F.greatest(cart_total, F.lit(0.0))).alias("total_value"),
            F.unix_date(F.max(F.to_date("created_ts"))).alias("last_day"),
        ),
        "shoppers",
    )
    features = [F.log1p("total_value"), F.log1p("cart_count"), F.col("last_day")]
    latest_day, means, stddevs = shoppers.agg(
        F.max("last_day"),
        F.array(*map(F.avg, features)),
        F.array(*map(F.stddev_pop, features)),
    ).first()
    profiles = shoppers.withColumn("idle_days", F.lit(latest_day) - F.col("last_day"))
    if not any(stddevs):
        return profiles.drop("last_day").withColumn("segment", F.lit(0))

    scaled = [
        (feature - mean) / (stddev or 1.0)
        for feature, mean, stddev in zip(features, means, stddevs)
    ]
    vectorized = profiles.withColumn("features", array_to_vector(F.array(*scaled)))
    k_means = KMeans(
        k=segments, seed=SEED, initSteps=segments, maxIter=100, tol=CENTRE_TOLERANCE
    )
    model = k_means.fit(vectorized.select("features"))
    centroid_values = [centroid[0] for centroid in model.clusterCenters()]
    clusters_by_value = sorted(
        range(len(centroid_values)), key=centroid_values.__getitem__
    )
    segment = (
        F.array_position(F.lit(clusters_by_value), F.col("prediction")).cast("int") - 1
    )
    return model.transform(vectorized).select(
        "user_id", "cart_count", "total_value", "idle_days", segment.alias("segment")
    )
