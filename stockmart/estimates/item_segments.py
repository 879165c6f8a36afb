"""Cluster items by stock and pick activity to guide slotting."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockmart.inventory.picking import item_activity
from stockmart.sources.shared import checkpoint

MEASURES = ["row_count", "held_units", "picked_units"]


def cluster_items(
    fact_df: DataFrame, num_segments: int = 4, seed: int = 0
) -> DataFrame:
    """Return each item's activity and k-means ``segment``, numbered from least to most active.

    Features are log-transformed because activity spans orders of magnitude. Items with identical
    features are fitted as a single point, weighted by their count.
    """
    items_df = checkpoint(item_activity(fact_df))
    features = [F.log1p(name) for name in MEASURES]
    points_df = (
        items_df.groupBy(*MEASURES).count().withColumn("point", F.array(features))
    )
    centroids = sorted(_fit_centers(points_df, num_segments, seed), key=sum)
    distances = F.array(
        [
            sum((x - mean) ** 2 for x, mean in zip(features, centroid))
            for centroid in centroids
        ]
    ).cast("array<double>")
    return items_df.withColumn(
        "segment", F.array_position(distances, F.array_min(distances)) - 1
    )


def _fit_centers(
    points_df: DataFrame, num_segments: int, seed: int
) -> list[list[float]]:
    first_rows = points_df.take(num_segments + 1)
    if len(first_rows) <= num_segments:
        return [row.point for row in first_rows]
    kmeans = KMeans(k=num_segments, seed=seed, weightCol="count", tol=0.01)
    model = kmeans.fit(points_df.withColumn("features", array_to_vector("point")))
    return [centroid.tolist() for centroid in model.clusterCenters()]
