"""Customer segmentation by purchasing behaviour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.metrics import metrics
from starmart.operators.kmeans import fit_centroids, nearest_centroid
from starmart.operators.star import read_order_lines
from starmart.sources.scratch import ScratchDir, save
from starmart.sources.warehouse import Warehouse

_BEHAVIOUR_FEATURES = {
    "frequency": "ln(orders)",
    "thrift": "avg_discount",
    "volume": "avg_quantity",
}


def _standardize_features(customers_df: DataFrame) -> DataFrame:
    """Add each behavioural feature, scaled to mean 0 and variance 1, or 0 if it is constant."""
    feature_stats = customers_df.selectExpr(
        *(
            f"array(avg({expr}), if(min({expr}) < max({expr}), stddev_pop({expr}), 0))"
            for expr in _BEHAVIOUR_FEATURES.values()
        )
    ).first()
    return customers_df.withColumns(
        {
            name: (F.expr(expr) - mean) / stddev if stddev else F.lit(0.0)
            for (name, expr), (mean, stddev) in zip(
                _BEHAVIOUR_FEATURES.items(), feature_stats
            )
        }
    )


def customer_clusters(
    spark: SparkSession, source: str, num_clusters: int = 4
) -> DataFrame:
    """Cluster customers with k-means by number of orders, mean discount and mean quantity."""
    customers_df = (
        read_order_lines(Warehouse.open(spark, source))
        .groupBy("customer_key")
        .agg(
            *metrics("orders"),
            F.expr(
                "double(sum(discount) * 10000) / (count(*) * 10000) AS avg_discount"
            ),
            F.expr("sum(quantity) / count(*) AS avg_quantity"),
        )
    )
    with ScratchDir(spark) as scratch:
        features_df = _standardize_features(scratch.materialize(customers_df))
        feature_columns = list(_BEHAVIOUR_FEATURES)
        cluster = nearest_centroid(
            feature_columns, fit_centroids(features_df, feature_columns, num_clusters)
        )
        return save(
            features_df.select(*customers_df.columns, cluster.alias("cluster_no"))
        )
