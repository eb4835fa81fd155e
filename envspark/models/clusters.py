"""K-means clustering of sites by growing conditions."""

from __future__ import annotations

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    broadcast,
    col,
    lit,
    stddev_pop,
)

from envspark.errors import LoadCheckError
from envspark.plans.inputs import read_current_hours
from envspark.schemas import WEATHER
from envspark.workspace import write_scratch_table

log = logging.getLogger(__name__)

# Maps each feature name to the measure that is averaged per site.
FEATURES = {
    "avg_temperature": "temperature_2m",
    "avg_humidity": "relative_humidity_2m",
    "avg_wind_speed": "wind_speed_10m",
    "avg_soil_moisture": "soil_moisture_0_to_1cm",
}
MAX_STARTS = 10
MAX_ITERATIONS = 100

# Means of a constant differ by floating-point error, so treat a stddev below this as zero.
_MIN_STDDEV = 1e-11


def site_climate_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 5
) -> DataFrame:
    """Cluster sites by mean temperature, humidity, wind and soil moisture using k-means.

    Clusters are numbered in order of their smallest site id. The job fails if k-means cannot
    produce enough non-empty clusters.
    """
    means = [avg(measure).alias(name) for name, measure in FEATURES.items()]
    sites = (
        read_current_hours(spark, data_dir, WEATHER)
        .groupBy("location_id")
        .agg(*means)
        .dropna()
    )
    clustered = _with_cluster(_with_z_scores(write_scratch_table(sites)), clusters)

    # Safe to collect: one row per cluster.
    min_site_ids = clustered.groupBy("cluster").agg(
        F.min("location_id").alias("first_site")
    )
    sorted_ids = lit(sorted(row.first_site for row in min_site_ids.collect())).cast(
        "array<bigint>"
    )
    cluster_no = array_position(sorted_ids, col("first_site")).cast("int")
    return clustered.join(broadcast(min_site_ids), "cluster").select(
        "location_id", *FEATURES, cluster_no.alias("cluster_no")
    )


def _with_z_scores(sites: DataFrame) -> DataFrame:
    """Add ``z_scores``, standardizing the features so that different units get equal weight."""
    stats = sites.agg(
        *(array(avg(name), stddev_pop(name)) for name in FEATURES)
    ).first()
    z_scores = [
        (col(name) - mean) / stddev if (stddev or 0) > _MIN_STDDEV else lit(0.0)
        for name, (mean, stddev) in zip(FEATURES, stats, strict=True)
    ]
    return sites.withColumn("z_scores", array(*z_scores))


def _with_cluster(sites: DataFrame, clusters: int) -> DataFrame:
    """Add ``cluster``, an opaque cluster identifier."""
    if sites.select("z_scores").distinct().count() <= clusters:
        return sites.withColumn("cluster", col("z_scores"))
    features_df = sites.withColumn("features", array_to_vector(col("z_scores")))
    kmeans = KMeans(k=clusters, maxIter=MAX_ITERATIONS, predictionCol="cluster")
    for attempt in range(1, MAX_STARTS + 1):
        # Each retry uses more initialization steps to choose the initial centroids.
        model = kmeans.setSeed(attempt).setInitSteps(attempt + 1).fit(features_df)
        if sum(size > 0 for size in model.summary.clusterSizes) == clusters:
            return model.transform(features_df)
        log.warning("Start %d of %d left a cluster empty", attempt, MAX_STARTS)
    raise LoadCheckError(
        f"k-means found fewer than {clusters} clusters in {MAX_STARTS} starts"
    )
