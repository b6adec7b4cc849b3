"""Customer segmentation by activity and spending."""

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    get,
    greatest,
    lit,
    log1p,
    stddev_pop,
)

from tillstream.functions import money
from tillstream.functions.events import is_purchase, is_view
from tillstream.scratch import materialize, materialize_with_metrics
from tillstream.session import run_concurrently

FEATURE_COLUMNS = ("session_count", "view_count", "order_count", "revenue")

# K-means can converge to a poor local optimum, so keep the best of several initialisations.
_NUM_INITIALISATIONS = 4
_MAX_ITERATIONS = 40
_TOLERANCE = 0.005


def customer_segments(events: DataFrame, num_segments: int = 5) -> DataFrame:
    """Cluster customers with k-means on log-transformed, standardised features.

    Segments are numbered from least to most active, so the numbers are comparable across runs.
    """
    log_features = [
        log1p(greatest(col(name).cast("double"), lit(0.0))) for name in FEATURE_COLUMNS
    ]
    customers, customer_count, means, stddevs = materialize_with_metrics(
        _aggregate_customer_features(events),
        count("*"),
        array(*map(avg, log_features)),
        array(*map(stddev_pop, log_features)),
    )
    if not customer_count:
        return customers.withColumn("segment_no", lit(0))
    scaled_features = [
        (feature - mean) / stddev if stddev else lit(0.0)
        for feature, mean, stddev in zip(log_features, means, stddevs)
    ]
    vector = array_to_vector(array(*scaled_features))
    train_df = materialize(customers.groupBy(*FEATURE_COLUMNS).count()).withColumn(
        "features", vector
    )

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=num_segments,
            weightCol="count",
            seed=seed,
            maxIter=_MAX_ITERATIONS,
            tol=_TOLERANCE,
        ).fit(train_df)

    models = run_concurrently(events.sparkSession, fit, range(_NUM_INITIALISATIONS))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    cluster_ranks = np.argsort(
        np.argsort(np.sum(best_model.clusterCenters(), axis=1))
    ).tolist()
    return best_model.transform(customers.withColumn("features", vector)).select(
        *customers.columns, get(lit(cluster_ranks), "prediction").alias("segment_no")
    )


def _aggregate_customer_features(events: DataFrame) -> DataFrame:
    return events.groupBy("customer_id").agg(
        count_distinct("session_id").alias("session_count"),
        count_if(is_view()).alias("view_count"),
        count_if(is_purchase()).alias("order_count"),
        money.total(money.purchase_value()).alias("revenue"),
    )
