"""Cluster sensors by their daily congestion profile, such as morning or evening bottlenecks."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jamline.functions.features import feature_values
from jamline.functions.labels import jam_count_aggs, jam_total_aggs
from jamline.models.convergence import NotConvergedError
from jamline.operators.examples import load_examples
from jamline.settings import DEFAULT_SETTINGS, ExportSettings
from jamline.sources.scratch import materialize

_MAX_INIT_ATTEMPTS = 50
_MAX_ITERATIONS = 10_000


def build_daily_profiles(examples: DataFrame, min_examples: int = 50) -> DataFrame:
    """Return each sensor's jam rate by hour of day as ``profile``. Missing hours are imputed with its overall rate."""
    hourly_jam_rate = F.struct("hour", F.col("n_jams") / F.col("n_examples"))
    sensor_stats = (
        examples.groupBy("sensor_id", *feature_values("hour"))
        .agg(*jam_count_aggs())
        .groupBy("sensor_id")
        .agg(
            *jam_total_aggs(),
            F.map_from_entries(F.collect_list(hourly_jam_rate)).alias("shares"),
        )
        .filter(F.col("n_examples") >= min_examples)
    )
    profile = F.transform(
        F.sequence(F.lit(0), F.lit(23)),
        lambda hour: F.coalesce(F.col("shares")[hour], "jam_share"),
    )
    return sensor_stats.select("sensor_id", profile.alias("profile"))


def cluster_profiles(profiles: DataFrame, n_clusters: int = 4) -> DataFrame:
    """Run k-means to convergence and add ``cluster_id`` and the ``distance`` to the cluster's centroid.

    No cluster is empty; if there are too few distinct profiles, each forms its own cluster. Clusters are numbered
    from 1 in order of their minimum sensor id.
    """
    profiles = materialize(profiles)
    centroids = F.lit(_fit_centroids(profiles, n_clusters)).cast("array<array<double>>")
    distances = F.transform(
        centroids, lambda centroid: _euclidean_distance(F.col("profile"), centroid)
    )
    assignments = profiles.withColumn("distances", distances).withColumns(
        {
            "centre": F.array_position("distances", F.array_min("distances")),
            "distance": F.array_min("distances"),
        }
    )
    min_sensor_ids = (
        assignments.groupBy("centre").agg(F.min("sensor_id").alias("founder")).collect()
    )
    cluster_order = F.lit(
        [row.centre for row in sorted(min_sensor_ids, key=lambda row: row.founder)]
    ).cast("array<bigint>")
    cluster_id = F.array_position(cluster_order, F.col("centre")).cast("int")
    return assignments.select(
        *profiles.columns, cluster_id.alias("cluster_id"), "distance"
    )


def _fit_centroids(profiles: DataFrame, n_clusters: int) -> list[list[float]]:
    distinct_profiles = profiles.select("profile").distinct().take(n_clusters + 1)
    if len(distinct_profiles) <= n_clusters:
        return [row.profile for row in distinct_profiles]
    features_df = profiles.select(array_to_vector(F.col("profile")).alias("features"))
    # K-means can converge with an empty cluster; retry with a different initialisation if it does.
    for seed in range(_MAX_INIT_ATTEMPTS):
        model = KMeans(
            k=n_clusters,
            initSteps=2 + seed,
            tol=1e-9,
            maxIter=_MAX_ITERATIONS,
            seed=seed,
        ).fit(features_df)
        if model.summary.numIter >= _MAX_ITERATIONS:
            raise NotConvergedError(
                f"the cluster means were still moving after {_MAX_ITERATIONS} iterations"
            )
        if sum(size > 0 for size in model.summary.clusterSizes) == n_clusters:
            return [centroid.tolist() for centroid in model.clusterCenters()]
    raise RuntimeError(
        f"no start out of {_MAX_INIT_ATTEMPTS} gave {n_clusters} non-empty clusters"
    )


def _euclidean_distance(a: Column, b: Column) -> Column:
    squared_diffs = F.zip_with(a, b, lambda x, y: (x - y) * (x - y))
    return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))


def cluster_sensor_profiles(
    spark: SparkSession, data_dir: str, *, settings: ExportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Group the sensors into four clusters by their daily congestion profile."""
    return cluster_profiles(
        build_daily_profiles(load_examples(spark, data_dir, settings))
    )
