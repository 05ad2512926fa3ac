"""Product segmentation by demand pattern."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.functions.numbers import total
from stocktide.models.examples import assemble_features
from stocktide.operators.sales import with_age
from stocktide.policy import DEFAULT_POLICY, Policy
from stocktide.sources.scratch import materialize

_MEASURES = ("total_units", "units_30d", "idle_days")


def segment_products(
    daily: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    num_segments: int = 5,
    seed: int = 7,
) -> DataFrame:
    """Cluster products with k-means on log-transformed volume, recent demand and days since the last sale.

    Products with identical features are clustered as one weighted point, which greatly reduces the input. Segments are
    numbered by ascending recent demand, so their ids stay roughly stable between runs.
    """
    products = with_age(daily).groupBy("product_id")
    products = products.agg(
        F.sum("qty_sold").alias("total_units"),
        total("qty_sold", F.col("age") < policy.rolling_days).alias("units_30d"),
        F.min("age").alias("idle_days"),
    )
    products = materialize(products, "product-demand")
    features = assemble_features(*map(F.log1p, _MEASURES))
    points = products.groupBy(*_MEASURES).count().select(features, "count")
    if points.count() < 2:
        return products.withColumn("segment", F.lit(0))
    model = KMeans(
        k=num_segments, weightCol="count", maxIter=100, tol=2e-3, seed=seed
    ).fit(points)
    centroids = [
        (recent_demand, volume, idle_days)
        for volume, recent_demand, idle_days in model.clusterCenters()
    ]
    segment_ids = F.lit([sorted(centroids).index(centroid) for centroid in centroids])
    clustered = model.transform(products.select("*", features))
    return clustered.select(
        *products.columns, segment_ids[F.col("prediction")].alias("segment")
    )
