"""Cluster customers by purchase behaviour."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.columns import all_not_null
from tallystar.functions.money import total_money
from tallystar.models.features import (
    argmax,
    linear_score,
    build_training_set,
    with_features,
)
from tallystar.operators.cleaning import prepare_sales_before
from tallystar.session import run_concurrently
from tallystar.sources.extracts import EXTRACT_DATE, read_table
from tallystar.workspace import materialize

# A standard deviation below this is floating-point noise from a constant feature.
_ZERO_VARIANCE_TOLERANCE = 1e-12


def build_purchase_features(sales: DataFrame, as_of: date) -> DataFrame:
    """Compute each customer's recency, purchase days, revenue and mean discount from paid lines."""
    is_paid = (
        all_not_null("customer_id")
        & (F.col("revenue") > 0)
        & F.col("discount").between(0, 1)
    )
    return (
        prepare_sales_before(sales, as_of)
        .where(is_paid)
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(as_of), F.max("order_date")).alias("recency_days"),
            F.count_distinct("order_date").alias("purchase_days"),
            total_money("revenue").alias("revenue"),
            F.avg("discount").alias("avg_discount"),
        )
    )


def _standardise_features(df: DataFrame, features: Sequence[Column]) -> list[Column]:
    """Scale features to zero mean and unit variance, dropping constant ones."""
    moments = df.agg(
        *[F.array(F.avg(col), F.stddev_pop(col)) for col in features]
    ).first()
    return [
        (feature - mean) / stddev
        for feature, (mean, stddev) in zip(features, moments)
        if stddev and stddev > _ZERO_VARIANCE_TOLERANCE
    ]


def cluster_customers(
    behaviour: DataFrame, n_clusters: int = 6, n_init: int = 3
) -> DataFrame:
    """Add a k-means ``cluster_id``, using the best of ``n_init`` runs to avoid a poor optimum."""
    behaviour = materialize(behaviour)
    log_features = map(F.log1p, ("recency_days", "purchase_days", "revenue"))
    features = _standardise_features(behaviour, [*log_features, F.col("avg_discount")])
    if not features:
        return behaviour.withColumn("cluster_id", F.lit(0))
    points = with_features(behaviour, features)
    fit_tasks = [
        partial(
            KMeans(k=n_clusters, seed=seed, maxIter=60, tol=0.01).fit,
            build_training_set(points),
        )
        for seed in range(n_init)
    ]
    models = run_concurrently(behaviour.sparkSession, fit_tasks)
    centroids = min(
        models, key=lambda model: model.summary.trainingCost
    ).clusterCenters()
    # The nearest centroid c to a point x is the one with the largest x.c - c.c / 2.
    scores = [
        linear_score(centroid, -centroid @ centroid / 2) for centroid in centroids
    ]
    return points.select(*behaviour.columns, argmax(scores).alias("cluster_id"))


def customer_behaviour_clusters(
    spark: SparkSession, data_dir: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Assign customers to six clusters by recency, frequency, revenue and discount."""
    return cluster_customers(
        build_purchase_features(read_table(spark, data_dir, "raw_sales"), as_of)
    )
