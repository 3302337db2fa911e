"""K-means clustering of employee attendance patterns."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewmart.functions.numbers import mean, share
from crewmart.functions.rules import is_absent, is_half_day
from crewmart.learning.parameters import Model, feature_vector, fit_scaling, zip_to_dict
from crewmart.storage.scratch import cached

FEATURES = ("absent_share", "half_day_share", "avg_hours")

# K-means can converge to a poor local optimum. Retry with a different seed if a cluster is empty
# or the fraction of unexplained variance exceeds this threshold.
_MAX_UNEXPLAINED_VARIANCE = 0.7
_MAX_INITIALIZATIONS = 5


def build_attendance_features(attendance: DataFrame) -> DataFrame:
    """Compute attendance features for each employee with recorded hours."""
    return (
        attendance.groupBy("employee_id")
        .agg(
            share(is_absent()).alias("absent_share"),
            share(is_half_day()).alias("half_day_share"),
            mean("working_hours").alias("avg_hours"),
        )
        .dropna(subset=["employee_id", "avg_hours"])
    )


def fit_clusters(features_df: DataFrame, num_clusters: int) -> Model:
    """Fit the feature scaler and the centroids (``centre_0`` onward, in standardized units)."""
    scaler = fit_scaling(features_df, FEATURES)
    num_varying_features = sum(
        1 for stddev in scaler.parameters["deviation"].values() if stddev
    )
    if not num_varying_features:
        return scaler.extended(centre_0=dict.fromkeys(FEATURES, 0.0))

    with cached(
        features_df.select(feature_vector([*map(scaler.scaled, FEATURES)]))
    ) as assembled_df:
        attempts = []
        for seed in range(_MAX_INITIALIZATIONS):
            # Only the row solver handles fewer distinct points than clusters.
            kmeans_model = KMeans(
                k=num_clusters, seed=seed, maxIter=100, tol=1e-3, solver="row"
            ).fit(assembled_df)
            cluster_sizes = kmeans_model.summary.clusterSizes
            unexplained_variance = kmeans_model.summary.trainingCost / (
                sum(cluster_sizes) * num_varying_features
            )
            centroids = sorted(
                centroid.tolist() for centroid in kmeans_model.clusterCenters()
            )
            attempts.append((cluster_sizes.count(0), unexplained_variance, centroids))
            if all(cluster_sizes) and unexplained_variance <= _MAX_UNEXPLAINED_VARIANCE:
                break
    *_, centroids = min(attempts)
    return scaler.extended(
        **{
            f"centre_{index}": zip_to_dict(FEATURES, centroid)
            for index, centroid in enumerate(centroids)
        }
    )


def assign_clusters(features_df: DataFrame, model: Model) -> DataFrame:
    """Add ``cluster_id``, the index of the nearest centroid."""

    def compute_squared_distance(name: str) -> Column:
        diffs = [
            model.scaled(feature) - model.parameters[name][feature]
            for feature in FEATURES
        ]
        cluster_id = F.lit(int(name.removeprefix("centre_"))).cast("bigint")
        return F.struct(
            sum(diff * diff for diff in diffs).alias("squared"),
            cluster_id.alias("number"),
        )

    distances = [
        compute_squared_distance(name)
        for name in model.parameters
        if name.startswith("centre_")
    ]
    return features_df.withColumn(
        "cluster_id", F.array_min(F.array(*distances))["number"]
    )
