"""Predict which recent buyers will make no purchase in the next six months.

The model is trained on snapshots from six and twelve months before the cutoff, whose labels were
known by the cutoff. Sales on or after the cutoff are used only for evaluation.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.columns import all_not_null
from tallystar.functions.measures import is_purchase
from tallystar.models.features import linear_score, build_training_set, with_features
from tallystar.operators.cleaning import prepare_sales
from tallystar.sources.extracts import read_table
from tallystar.workspace import materialize

log = logging.getLogger(__name__)

HORIZON_MONTHS = 6
LOOKBACK_MONTHS = 12
TRAINING_CUTOFFS = 2


@dataclass(frozen=True)
class ChurnMetrics:
    """Evaluation metrics for the churn model and its recency and churn-rate baselines."""

    customers: int
    churn_rate: float
    area_under_roc: float
    area_under_roc_of_recency: float
    squared_error: float
    squared_error_of_churn_rate: float


def _build_customer_snapshots(sales: DataFrame, cutoff: date) -> DataFrame:
    """Snapshot each recent buyer at the cutoff (``horizons_back`` 0) and the training cutoffs."""
    order_date = F.col("order_date")
    as_of = F.col("seen_at")

    def in_lookback(months: int) -> Column:
        return (order_date >= F.add_months(as_of, -months)) & (order_date < as_of)

    offset_months = F.col("horizons_back") * HORIZON_MONTHS
    age_days = F.when(in_lookback(LOOKBACK_MONTHS), F.datediff(as_of, order_date))
    return (
        prepare_sales(sales)
        .where(all_not_null("customer_id", "order_date") & is_purchase())
        .select("customer_id", order_date)
        .distinct()
        .withColumn(
            "horizons_back", F.explode(F.lit(list(range(TRAINING_CUTOFFS + 1))))
        )
        .withColumn("seen_at", F.add_months(F.lit(cutoff), -offset_months))
        .where(order_date < F.add_months(as_of, HORIZON_MONTHS))
        .groupBy("customer_id", "horizons_back")
        .agg(
            F.min(age_days).alias("recency_days"),
            F.max(age_days).alias("span_days"),
            F.count(age_days).alias("purchase_days"),
            F.count_if(in_lookback(HORIZON_MONTHS)).alias("recent_purchase_days"),
            F.bool_and(order_date < as_of).alias("churned"),
        )
        .where(all_not_null("recency_days"))
    )


def score_churn(sales: DataFrame, cutoff: date) -> DataFrame:
    """Return the churn probability and actual label of each buyer in the year before the cutoff."""
    recency = F.col("recency_days")
    frequency = F.col("purchase_days")
    features = [
        recency / 365,
        F.log1p(recency),
        F.log1p(frequency),
        F.log1p("recent_purchase_days"),
        F.log1p("span_days"),
        # Expected purchases since the last order, at the customer's historical purchase rate.
        F.log1p(recency * frequency / F.col("span_days")),
    ]
    snapshots = with_features(
        materialize(_build_customer_snapshots(sales, cutoff)), features
    )
    training = snapshots.where(F.col("horizons_back") > 0)
    current = snapshots.where(F.col("horizons_back") == 0)
    example_count, churned_count = training.agg(
        F.count("*"), F.count_if("churned")
    ).first()
    if 0 < churned_count < example_count:
        regression = LogisticRegression(regParam=0.001, tol=1e-4)
        model = regression.fit(build_training_set(training, F.col("churned")))
        probability = 1 / (
            1 + F.exp(-linear_score(model.coefficients, model.intercept))
        )
    else:
        probability = F.lit((churned_count + 1) / (example_count + 2))
    return current.select(
        "customer_id", recency, "churned", probability.alias("churn_probability")
    )


def evaluate_churn_scores(scores: DataFrame) -> ChurnMetrics | None:
    """Evaluate scores against actual labels. Return None unless both classes are present."""
    labelled = scores.withColumn("label", F.col("churned").cast("double"))
    squared_error = (F.col("churn_probability") - F.col("label")) ** 2
    summary = labelled.agg(F.count("*"), F.avg("label"), F.avg(squared_error))
    customer_count, rate, brier_score = summary.first()
    if not customer_count or rate in (0, 1):
        return None
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score")
    auc_scores = [
        evaluator.evaluate(labelled.withColumn("score", F.col(name).cast("double")))
        for name in ("churn_probability", "recency_days")
    ]
    return ChurnMetrics(
        customer_count, rate, *auc_scores, brier_score, rate * (1 - rate)
    )


def churn_scores(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 7, 1)
) -> DataFrame:
    """Return churn probabilities as of the cutoff and log metrics for the following six months."""
    scores = score_churn(read_table(spark, data_dir, "raw_sales"), cutoff)
    log.info(
        "churn from %s on: %s",
        cutoff,
        evaluate_churn_scores(scores) or "too few outcomes to test on",
    )
    return scores
