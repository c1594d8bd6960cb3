"""Predict segments for customers whose segment is missing or conflicting."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.columns import all_not_null
from tallystar.functions.measures import is_purchase
from tallystar.models.features import (
    argmax,
    linear_score,
    log_scale,
    build_training_set,
    with_features,
)
from tallystar.sources.extracts import read_table
from tallystar.workspace import materialize

# Customers whose ID ends in one of these suffixes are held out as the test set.
TEST_ID_SUFFIXES = ("0", "5")


def _build_customer_profiles(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Build one row per customer with its segment, dataset split, credit limit and sales metrics.

    ``known_segment`` is null if the customer's segment is missing or conflicts across rows.
    """
    discount = F.when(F.col("discount").between(0, 1), F.col("discount"))
    sales_metrics = sales.groupBy("customer_id").agg(
        F.count("*").alias("lines"),
        F.avg(F.when(is_purchase(), F.log("quantity"))).alias("log_quantity"),
        F.avg(discount).alias("discount"),
        F.avg((discount > 0).cast("int")).alias("discounted_share"),
    )
    dataset_split = (
        F.when(F.col("known_segment").isNull(), "predict")
        .when(F.substring("customer_id", -1, 1).isin(*TEST_ID_SUFFIXES), "test")
        .otherwise("train")
    )
    return (
        customers.where(all_not_null("customer_id"))
        .groupBy("customer_id")
        .agg(
            F.when(F.min("segment") == F.max("segment"), F.min("segment")).alias(
                "known_segment"
            ),
            F.max("credit_limit").alias("credit_limit"),
        )
        .withColumn("role", dataset_split)
        .join(sales_metrics, "customer_id", "left")
    )


def predict_segments(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Predict all segments with a multinomial logistic regression fit on the ``train`` split."""
    log_limit = log_scale("credit_limit")
    log_lines = log_scale("lines")
    metrics = [F.col(name) for name in ("log_quantity", "discount", "discounted_share")]
    # Add interaction terms: a metric is more informative when based on more order lines.
    features = [
        log_limit,
        log_limit > 0,
        log_lines,
        log_lines > 0,
        *metrics,
        *[metric * log_lines for metric in metrics],
    ]
    profiles = with_features(
        materialize(_build_customer_profiles(customers, sales)), features
    )
    train_df = profiles.where(F.col("role") == "train")

    segments = sorted(
        name for (name,) in train_df.select("known_segment").distinct().collect()
    )
    if len(segments) > 1:
        label = F.array_position(F.lit(segments), F.col("known_segment")) - 1
        regression = LogisticRegression(
            family="multinomial", regParam=1e-4, maxIter=50, tol=1e-4
        )
        model = regression.fit(build_training_set(train_df, label))
        scores = list(
            map(linear_score, model.coefficientMatrix.toArray(), model.interceptVector)
        )
        prediction = F.get(F.lit(segments), argmax(scores))
    else:
        prediction = F.lit(next(iter(segments), None)).cast("string")
    return profiles.select(
        "customer_id", "known_segment", "role", prediction.alias("predicted_segment")
    )


def missing_segment_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's segment from its credit limit and purchase behaviour."""
    customers = read_table(spark, data_dir, "raw_customers")
    return predict_segments(customers, read_table(spark, data_dir, "raw_sales"))
