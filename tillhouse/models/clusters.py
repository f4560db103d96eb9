"""Customer segmentation using k-means clustering instead of fixed rules."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.defaults import AS_OF
from tillhouse.reports.rfm import rfm_measures_before
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import SourceTables

RFM_FEATURES = ["recency_days", "frequency", "monetary"]


def customer_clusters(
    sales: DataFrame, as_of: date, num_clusters: int = 5, seed: int = 1
) -> DataFrame:
    """Assign a zero-based ``cluster`` from RFM features to each customer with a purchase before ``as_of``.

    Recency, frequency and monetary value are log-transformed and standardized, so that neither
    a single feature nor a few very large accounts dominate the clustering.
    """
    rfm = materialize(rfm_measures_before(sales, as_of))
    log_features = F.array(
        *[F.log1p(F.greatest(feature, F.lit(0))) for feature in RFM_FEATURES]
    )
    min_features, max_features = rfm.agg(
        F.min(log_features), F.max(log_features)
    ).first()
    if min_features == max_features:
        return rfm.withColumn("cluster", F.lit(0))

    vectorized = rfm.withColumn("point", array_to_vector(log_features))
    scaled = (
        StandardScaler(inputCol="point", outputCol="features", withMean=True)
        .fit(vectorized)
        .transform(vectorized)
    )
    model = KMeans(
        k=num_clusters, seed=seed, maxIter=100, tol=0.005, predictionCol="cluster"
    ).fit(scaled)
    return model.transform(scaled).select(*rfm.columns, "cluster")


def run_customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments as of the end of the trading period."""
    return customer_clusters(SourceTables(spark, data_dir).sales, AS_OF)
