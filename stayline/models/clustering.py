"""K-means clustering that also handles inputs with fewer points than clusters."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame

from stayline.functions.sql import columns
from stayline.operators.lineage import checkpoint_with_count


def with_cluster(points: DataFrame, k: int, **kmeans_params) -> DataFrame:
    """Add ``cluster_no`` (0 to k - 1) by clustering on the ``features`` vector. Identical points share a cluster."""
    points, num_points = checkpoint_with_count(points)
    if num_points < 2:
        return points.withColumns(columns(cluster_no="0")).drop("features")
    model = KMeans(k=k, seed=1, predictionCol="cluster_no", **kmeans_params).fit(points)
    return model.transform(points).drop("features")
