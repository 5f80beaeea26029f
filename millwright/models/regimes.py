"""Operating regimes: clusters of readings by sensor values and performance, across all plants."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.functions.columns import stddev_or_null, present
from millwright.operators.skew import estimate_task_count
from millwright.operators.staging import stage
from millwright.schemas import READING_KEY, SENSORS
from millwright.sources.tables import read_readings

FEATURE_COLUMNS = (*SENSORS, "performance")
SEED = 1
# Clustering has converged once at most this fraction of readings is closer to another cluster's centroid.
MAX_REASSIGNED_FRACTION = 0.005
# A squared distance this small is floating-point error in the mean, not a distinct point.
ROUNDING_TOLERANCE = 1e-20

Centroids = Sequence[Sequence[float]]


def cluster_regimes(readings_df: DataFrame, num_regimes: int = 4) -> DataFrame:
    """Return each complete reading's k-means ``regime`` and its standardized ``distance`` to the centroid.

    MLlib fits the initial centroids. Further iterations ensure that no cluster stays empty while distinct
    points remain, and that each final centroid is the mean of the readings assigned to it.
    """
    points_df = _standardize(
        stage(
            readings_df.where(present(*FEATURE_COLUMNS)).select(
                *READING_KEY, *FEATURE_COLUMNS
            )
        )
    )
    if points_df.isEmpty():
        return points_df.select(
            *READING_KEY, F.lit(0).alias("regime"), F.lit(0.0).alias("distance")
        )

    features_df = _repartition_if_oversized(points_df).select(
        array_to_vector(F.array(*FEATURE_COLUMNS)).alias("features")
    )
    # The block solver fails when there are fewer distinct points than clusters.
    model = KMeans(k=num_regimes, seed=SEED, tol=0.01, solver="row").fit(features_df)
    centroids = [centre.tolist() for centre in model.clusterCenters()]
    while True:
        assigned_df = points_df.withColumn("regime", _nearest_centroid(centroids))
        cluster_rows = (
            assigned_df.groupBy("regime")
            .agg(F.array(*map(F.avg, FEATURE_COLUMNS)))
            .collect()
        )
        means = [mean for _, mean in sorted(cluster_rows)]
        if len(means) < len(centroids):
            centroids = means
            continue

        squared_distance = F.array(*map(_squared_distance, means))[F.col("regime")]
        if len(means) < num_regimes:
            max_squared_distance, farthest_point = assigned_df.agg(
                F.max(F.struct(squared_distance, F.array(*FEATURE_COLUMNS)))
            ).first()[0]
            if max_squared_distance > ROUNDING_TOLERANCE:
                centroids = [*means, farthest_point]
                continue

        (reassigned_fraction,) = assigned_df.agg(
            F.avg((_nearest_centroid(means) != F.col("regime")).cast("double"))
        ).first()
        if reassigned_fraction <= MAX_REASSIGNED_FRACTION:
            return assigned_df.select(
                *READING_KEY, "regime", F.sqrt(squared_distance).alias("distance")
            )
        centroids = means


def operating_regime_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the readings from all plants into four operating regimes by sensor values and performance."""
    return cluster_regimes(read_readings(spark, data_dir, *FEATURE_COLUMNS))


def _standardize(points_df: DataFrame) -> DataFrame:
    """Scale each feature to zero mean and unit standard deviation; constant features become 0."""
    moments = points_df.agg(
        *(F.struct(F.avg(name), stddev_or_null(name)) for name in FEATURE_COLUMNS)
    ).first()
    return points_df.withColumns(
        {
            name: (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
            for name, (mean, stddev) in zip(FEATURE_COLUMNS, moments, strict=True)
        }
    )


def _repartition_if_oversized(points_df: DataFrame) -> DataFrame:
    """Repartition the points if any partition is too large, since MLlib caches each partition as one block."""
    partition_sizes = [
        size for _, size in points_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    if estimate_task_count(points_df, max(partition_sizes)) == 1:
        return points_df
    # Partition by the reading key so that identical points from stuck sensors do not cause skew.
    keyed_df = points_df.select(F.hash(*READING_KEY).alias("key"), *FEATURE_COLUMNS)
    repartitioned_df = keyed_df.repartition(
        max(len(partition_sizes), estimate_task_count(points_df, sum(partition_sizes))),
        "key",
    ).drop("key")
    # MLlib reads the points twice to zip them with their norms, and row order after a shuffle is nondeterministic.
    return repartitioned_df.sortWithinPartitions(*FEATURE_COLUMNS)


def _squared_distance(centre: Sequence[float]) -> Column:
    deltas = (
        F.col(name) - value for name, value in zip(FEATURE_COLUMNS, centre, strict=True)
    )
    return sum(delta * delta for delta in deltas)


def _nearest_centroid(centroids: Centroids) -> Column:
    distances = F.array(*map(_squared_distance, centroids))
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
