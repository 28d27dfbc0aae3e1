"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    lit,
    log1p,
    stddev_pop,
)

from tillroll.concurrency import run_concurrently
from tillroll.operators.customers import rfm_measures
from tillroll.storage.scratch import checkpoint

RFM_COLUMNS = ("recency_days", "frequency", "monetary")
# A standard deviation below this is floating-point noise from a constant measure.
_ZERO_SPREAD_TOLERANCE = 1e-12


def segment_customers(
    sales: DataFrame, k: int = 5, n_init: int = 4, seed: int = 0
) -> DataFrame:
    """Return each customer's RFM measures and ``segment``, using k-means on standardised logs.

    k-means can converge to a poor local optimum, so ``n_init`` models are fitted concurrently and
    the one with the lowest training cost is kept. Segments are numbered by ascending spend.
    """
    customers = rfm_measures(sales)
    log_cols = [log1p(name) for name in RFM_COLUMNS]
    n_customers, means, stddevs = customers.agg(
        count("*"), array(*map(avg, log_cols)), array(*map(stddev_pop, log_cols))
    ).first()
    if n_customers == 0:
        return customers.withColumn("segment", lit(0))

    scaled_cols = [
        (log_col - mean) / stddev if stddev > _ZERO_SPREAD_TOLERANCE else lit(0.0)
        for log_col, mean, stddev in zip(log_cols, means, stddevs)
    ]
    features = checkpoint(
        customers.withColumn("features", array_to_vector(array(*scaled_cols)))
    )

    estimators = (
        KMeans(k=k, seed=seed + i, maxIter=60, tol=0.01) for i in range(n_init)
    )
    models = run_concurrently(
        sales.sparkSession, [partial(kmeans.fit, features) for kmeans in estimators]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroid_spend = [
        centroid[RFM_COLUMNS.index("monetary")]
        for centroid in best_model.clusterCenters()
    ]
    clusters_by_spend = sorted(
        range(len(centroid_spend)), key=centroid_spend.__getitem__
    )
    segment = array_position(lit(clusters_by_spend), col("prediction")).cast("int") - 1
    return best_model.transform(features).select(
        *customers.columns, segment.alias("segment")
    )
