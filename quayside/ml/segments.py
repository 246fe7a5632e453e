"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from datetime import date, datetime

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    greatest,
    lit,
    log1p,
    stddev_pop,
)

from quayside.analytics.inputs import read_orders_with_id
from quayside.defaults import RUN_AT
from quayside.functions.dates import days_apart
from quayside.functions.measures import round_to_cents, sum_or_zero
from quayside.jobs import job
from quayside.storage.scratch import materialize

NUM_SEGMENTS = 5
RFM_COLUMNS = ("recency_days", "order_count", "sales_total")


def compute_rfm_features(orders: DataFrame, as_of_date: date) -> DataFrame:
    """Compute each customer's recency, order count and total sales, ignoring orders with a null date."""
    return (
        orders.dropna(subset=["customer_id", "order_day"])
        .groupBy("customer_id")
        .agg(
            days_apart(lit(as_of_date), F.max("order_day")).alias("recency_days"),
            count("*").alias("order_count"),
            round_to_cents(sum_or_zero("sales")).alias("sales_total"),
        )
    )


def cluster_customers(
    rfm: DataFrame, num_segments: int = NUM_SEGMENTS, seed: int = 1
) -> DataFrame:
    """Add ``cluster_id`` by running k-means on the log-transformed, standardized RFM features.

    The log transform keeps an outlier such as a reseller from forming its own cluster.
    """
    rfm = materialize(rfm)
    log_features = [log1p(greatest(name, lit(0))) for name in RFM_COLUMNS]
    customer_count, *moments = rfm.agg(
        count("*"), *(array(avg(x), stddev_pop(x)) for x in log_features)
    ).first()
    if not customer_count:
        return rfm.withColumn("cluster_id", lit(0).cast("long"))
    scaled_features = [
        (x - mean) / stddev if stddev > 1e-12 else lit(0.0)
        for x, (mean, stddev) in zip(log_features, moments, strict=True)
    ]
    features_df = rfm.withColumn("features", array_to_vector(array(*scaled_features)))
    # Unlike the block solver, the row solver handles fewer distinct points than clusters.
    model = KMeans(k=num_segments, seed=seed, maxIter=100, tol=0.01, solver="row").fit(
        features_df
    )
    return model.transform(features_df).select(
        *rfm.columns, col("prediction").cast("long").alias("cluster_id")
    )


@job
def customer_clusters(
    spark: SparkSession, source_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Group customers into five segments by recency, frequency and lifetime value."""
    return cluster_customers(
        compute_rfm_features(read_orders_with_id(spark, source_dir), run_at.date())
    )
