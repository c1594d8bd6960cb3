"""Estimate how order quantity responds to discounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.columns import all_not_null
from tallystar.functions.measures import is_purchase
from tallystar.functions.money import safe_divide
from tallystar.plans.star_schema import read_fact


def fit_discount_response(fact: DataFrame, min_lines: int = 30) -> DataFrame:
    """Fit an OLS regression of ``ln(quantity)`` on discount for each category and segment.

    Coefficients are derived from means and co-moments, so one aggregation fits all groups. A group
    needs at least ``min_lines`` lines and nonzero variance in both discount and quantity.
    """
    x, y = F.col("discount"), F.log("quantity")
    has_variance = (F.min(x) < F.max(x)) & (F.min("quantity") < F.max("quantity"))
    moments = (
        fact.where(
            all_not_null("category", "segment") & is_purchase() & (x >= 0) & (x < 1)
        )
        .groupBy("category", "segment")
        .agg(
            F.count("*").alias("line_count"),
            has_variance.alias("varies"),
            F.avg(x).alias("mean_x"),
            F.avg(y).alias("mean_y"),
            F.var_pop(x).alias("var_x"),
            F.var_pop(y).alias("var_y"),
            F.covar_pop(x, y).alias("covariance"),
        )
        .where(F.col("varies") & (F.col("line_count") >= min_lines))
    )
    slope = safe_divide("covariance", "var_x")
    explained_var = slope * F.col("covariance")
    residual_var = F.greatest(F.col("var_y") - explained_var, F.lit(0.0))
    return moments.select(
        "category",
        "segment",
        "line_count",
        (F.col("mean_y") - slope * F.col("mean_x")).alias("intercept"),
        slope.alias("slope"),
        safe_divide(explained_var, "var_y").alias("r_squared"),
        F.sqrt(
            safe_divide(residual_var, (F.col("line_count") - 2) * F.col("var_x"))
        ).alias("slope_error"),
    )


def discount_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the sensitivity of order quantity to discount for each category and segment."""
    return fit_discount_response(read_fact(spark, data_dir))
