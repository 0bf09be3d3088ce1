"""Unsupervised clustering of vessels by movement pattern, such as moored, slow working and fast transit."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array, avg, col, count, lit, stddev_pop, struct

from wakeline.analytics.tracks import deduplicate_reports
from wakeline.functions.vessels import IDLE_BELOW_KNOTS, measured_speed
from wakeline.runtime.scratch import materialize

FEATURES = ("mean_sog", "sog_stddev", "idle_share")

# A smaller standard deviation across vessels is floating-point noise, which scaling must not amplify.
_MIN_STDDEV = 1e-9


def compute_speed_features(positions: DataFrame) -> DataFrame:
    """Compute ``FEATURES`` for each vessel with at least one valid speed report."""
    return (
        deduplicate_reports(positions, "sog")
        .filter(measured_speed("sog").isNotNull())
        .groupBy("mmsi")
        .agg(
            avg("sog"),
            stddev_pop("sog"),
            avg((col("sog") < IDLE_BELOW_KNOTS).cast("int")),
        )
        .toDF("mmsi", *FEATURES)
    )


def cluster_vessels(positions: DataFrame, n_clusters: int = 5) -> DataFrame:
    """Return the output of ``compute_speed_features`` with a ``cluster_id`` from k-means on the standardized features.

    Clusters are numbered from slowest to fastest, so the ids keep their meaning across runs.
    """
    features = materialize(compute_speed_features(positions))
    stat_cols = (struct(avg(name), stddev_pop(name)).alias(name) for name in FEATURES)
    stats = features.agg(count("*").alias("vessels"), *stat_cols).first()
    if not stats.vessels:
        return features.withColumn("cluster_id", lit(0))

    scaled = features.withColumn(
        "features",
        array_to_vector(array(*(_standardize(name, stats) for name in FEATURES))),
    )
    model = KMeans(k=n_clusters, seed=1, tol=0.01, maxIter=50).fit(scaled)
    centroid_speeds = [
        (centroid[0], index) for index, centroid in enumerate(model.clusterCenters())
    ]
    cluster_ids = lit(
        [sorted(centroid_speeds).index(speed) for speed in centroid_speeds]
    )
    return model.transform(scaled).select(
        "mmsi", *FEATURES, cluster_ids[col("prediction")].alias("cluster_id")
    )


def _standardize(name: str, stats: Row) -> Column:
    mean, stddev = stats[name]
    return (col(name) - mean) / stddev if stddev > _MIN_STDDEV else lit(0.0)
