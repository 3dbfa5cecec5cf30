"""Customer segmentation using k-means on recency, frequency and monetary (RFM) features."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.analyses.customers import customer_activity
from tillhouse.plans.model import SalesModel

MEASURES = ("spending", "total_orders", "recency_days")
MAX_ITERATIONS = 100
# Training converges once no centroid moves by more than this many standard deviations.
TOLERANCE = 0.01

_CUSTOMERS_PER_TASK = 1_000_000
_MIN_TASKS = 8
# Round fitted values to this many decimals to remove floating-point noise from summation order.
_DECIMALS = 9


def customer_segments(model: SalesModel, num_segments: int = 5) -> DataFrame:
    """Assign each purchasing customer to a segment, numbered in ascending order of spending.

    Features are log-transformed and standardised so that a few very large customers do not
    dominate the clustering.
    """
    activity = customer_activity(model).withColumn(
        "spending", F.greatest("spending", F.lit(0))
    )
    log_features = [F.log1p(name) for name in MEASURES]
    stat_exprs = (F.struct(F.avg(value), F.stddev_pop(value)) for value in log_features)
    num_customers, *feature_stats = activity.agg(F.count("*"), *stat_exprs).first()
    if not any(round(stddev or 0, _DECIMALS) for _, stddev in feature_stats):
        return activity.withColumn("segment", F.lit(1))

    features = [
        _standardise(value, *stats) for value, stats in zip(log_features, feature_stats)
    ]
    # K-means initialisation depends on partitioning and row order, so make both deterministic.
    num_partitions = max(_MIN_TASKS, math.ceil(num_customers / _CUSTOMERS_PER_TASK))
    sorted_df = activity.repartition(
        num_partitions, "customer_id"
    ).sortWithinPartitions("customer_id")
    training_df = sorted_df.select(
        array_to_vector(F.array(*features)).alias("features")
    )
    kmeans = KMeans(k=num_segments, seed=0, maxIter=MAX_ITERATIONS, tol=TOLERANCE).fit(
        training_df
    )

    centres = sorted(
        centre.round(_DECIMALS).tolist() for centre in kmeans.clusterCenters()
    )
    distances = F.array(
        *(sum((x - c) ** 2 for x, c in zip(features, centre)) for centre in centres)
    )
    nearest = F.array_position("distances", F.array_min("distances")).cast("int")
    distances_df = activity.withColumn("distances", distances)
    return distances_df.select(*activity.columns, nearest.alias("segment"))


def _standardise(value: Column, mean: float, stddev: float) -> Column:
    stddev = round(stddev, _DECIMALS)
    return (value - round(mean, _DECIMALS)) / stddev if stddev else F.lit(0.0)
