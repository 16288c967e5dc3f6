"""K-means clustering of grid points by their normalized daily PM2.5 profile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    lit,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    zip_with,
)

from airshed.functions.clock import hour_of_day
from airshed.models.examples import SEED
from airshed.operators.readings import get_hourly_pm25
from airshed.schemas import POINT_COLUMNS
from airshed.sources.scratch import materialize

Centroids = list[list[float]]

_NUM_INITIALIZATIONS = 10


def daily_profiles(readings: DataFrame) -> DataFrame:
    """Return each point's 24 UTC hourly means, normalized by their mean. Drop incomplete profiles."""
    hourly_means = sort_array(collect_list(struct("hour", "mean")))["mean"]
    return (
        get_hourly_pm25(readings)
        .groupBy(*POINT_COLUMNS, hour_of_day("epoch_hour").alias("hour"))
        .agg(avg("pm2_5").alias("mean"))
        .groupBy(*POINT_COLUMNS)
        .agg(hourly_means.alias("means"), avg("mean").alias("level"))
        .filter((size("means") == 24) & (col("level") > 0))
        .select(
            *POINT_COLUMNS,
            transform("means", lambda mean: mean / col("level")).alias("profile"),
        )
    )


def cluster_profiles(
    readings: DataFrame, num_clusters: int = 3, seed: int = SEED
) -> DataFrame:
    """Return each point's k-means cluster and its distance to the centroid.

    Clusters are numbered by their smallest (lat, lon), so IDs don't depend on the initialization.
    """
    profiles = materialize(daily_profiles(readings))
    distinct_profiles = [
        row.profile
        for row in profiles.select("profile").distinct().take(num_clusters + 1)
    ]
    if len(distinct_profiles) <= num_clusters:
        return _assign_clusters(profiles, _order_centroids(profiles, distinct_profiles))

    features_df = profiles.select(array_to_vector("profile").alias("features"))
    for init_seed in range(seed, seed + _NUM_INITIALIZATIONS):
        model = KMeans(k=num_clusters, seed=init_seed, maxIter=500, tol=1e-9).fit(
            features_df
        )
        centroids = _order_centroids(
            profiles, [centroid.tolist() for centroid in model.clusterCenters()]
        )
        if len(centroids) == num_clusters:
            return _assign_clusters(profiles, centroids)
    raise ValueError(
        f"k-means left one of {num_clusters} clusters empty in all {_NUM_INITIALIZATIONS} starts."
    )


def _order_centroids(profiles: DataFrame, centroids: Centroids) -> Centroids:
    """Return the centroids of non-empty clusters, sorted by each cluster's smallest (lat, lon)."""
    min_points = (
        _assign_clusters(profiles, centroids)
        .groupBy("cluster")
        .agg(F.min(struct(*POINT_COLUMNS)))
        .collect()
    )
    return [
        centroids[cluster] for cluster, _ in sorted(min_points, key=lambda row: row[1])
    ]


def _assign_clusters(profiles: DataFrame, centroids: Centroids) -> DataFrame:
    """Return each point with the index of its nearest centroid and the distance to it."""

    def euclidean_distance(centroid: Column) -> Column:
        squared_diffs = zip_with("profile", centroid, lambda x, y: F.pow(x - y, 2))
        return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))

    distances = transform(
        lit(centroids).cast("array<array<double>>"), euclidean_distance
    )
    return profiles.withColumn("distances", distances).selectExpr(
        *POINT_COLUMNS,
        "CAST(array_position(distances, array_min(distances)) - 1 AS INT) AS cluster",
        "array_min(distances) AS distance",
    )
