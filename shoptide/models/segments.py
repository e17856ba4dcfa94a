"""User segmentation by view, favourite, cart and purchase counts."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_min, array_position, avg, count, log1p

from shoptide.analytics.shoppers import count_user_activity
from shoptide.models.versions import new_version
from shoptide.storage import materialize


def segment_visitors(
    behavior: DataFrame, output: str, *, segments: int = 5, seed: int = 7
) -> DataFrame:
    """Return each active user's activity counts and ``segment``, using k-means on the log-transformed counts.

    Writes a new version of ``segments`` with each segment's size and centroid, numbered from least to most active.
    """
    users = materialize(count_user_activity(behavior), "activity")
    count_cols = users.columns[1:]
    features = [log1p(name) for name in count_cols]

    # There are far fewer distinct feature vectors than users, so cluster each once, weighted by its user count.
    points = (
        users.groupBy(*count_cols)
        .count()
        .select(array_to_vector(array(*features)).alias("features"), "count")
    )
    raw_centroids = [row.features for row in points.take(segments + 1)]
    if len(raw_centroids) > segments:
        raw_centroids = (
            KMeans(k=segments, seed=seed, weightCol="count", tol=0.01)
            .fit(points)
            .clusterCenters()
        )
    centroids = sorted(
        (list(map(float, centroid)) for centroid in raw_centroids), key=sum
    ) or [[0.0] * len(count_cols)]

    distances = array(
        *(
            sum(
                (feature - coord) ** 2
                for feature, coord in zip(features, centroid, strict=True)
            )
            for centroid in centroids
        )
    )
    assignments = users.withColumn(
        "segment", (array_position(distances, array_min(distances)) - 1).cast("int")
    )
    feature_means = [
        avg(feature).alias(f"log_{name}")
        for feature, name in zip(features, count_cols, strict=True)
    ]
    with new_version(behavior.sparkSession, output) as version:
        assignments.groupBy("segment").agg(
            count("*").alias("users"), *feature_means
        ).write.parquet(f"{version.path}/segments")
    return assignments
