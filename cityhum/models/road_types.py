"""Cluster measured roads into types by traffic volume and speed."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, lit, log, stddev_pop

from cityhum.models.linear import feature_vector
from cityhum.session import checkpoint, run_in_parallel

_FEATURES = ("log_flow", "mean_speed", "mean_relative")
# Features with a standard deviation this small are treated as constant, to avoid amplifying rounding noise.
_MIN_DEVIATION = 1e-9


def cluster_road_types(
    regular_totals: DataFrame, n_clusters: int = 4, restarts: int = 3
) -> DataFrame:
    """Run k-means on standardised features and return each road's features and `cluster_no`.

    K-means can converge to a poor local optimum, so it is run with several seeds and the lowest-cost model is kept.
    """
    roads = checkpoint(
        regular_totals.filter("vehicles > 0")
        .groupBy("road_id")
        .agg(log(avg("vehicles")), avg("speed"), avg("speed_relative"))
        .toDF("road_id", *_FEATURES)
    )
    n_roads, *stats = roads.agg(
        count("*"), *(array(avg(name), stddev_pop(name)) for name in _FEATURES)
    ).first()
    if n_roads < 2:
        return roads.withColumn("cluster_no", lit(0))
    standardised = [
        (col(name) - mean) / stddev if stddev > _MIN_DEVIATION else lit(0.0)
        for name, (mean, stddev) in zip(_FEATURES, stats)
    ]
    dataset = roads.select("*", feature_vector(standardised))
    estimators = (
        KMeans(
            k=n_clusters, seed=seed, maxIter=50, tol=1e-2, predictionCol="cluster_no"
        )
        for seed in range(restarts)
    )
    models = run_in_parallel(
        roads.sparkSession,
        *(partial(estimator.fit, dataset) for estimator in estimators)
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(dataset)
        .drop("features")
    )
