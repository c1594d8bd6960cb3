"""Detect inconsistently formatted labels that split a summary group into multiple rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.columns import all_not_null
from tallystar.functions.measures import line_revenue
from tallystar.functions.money import total_money
from tallystar.operators.joins import splittable
from tallystar.sources.extracts import read_table
from tallystar.workspace import materialize

LABEL_COLUMNS = ("region", "sales_rep")


def find_label_variants(
    sales: DataFrame, columns: Sequence[str] = LABEL_COLUMNS
) -> DataFrame:
    """Find labels that differ from ``usual_label`` only in case or leading and trailing spaces.

    ``usual_label`` is the most frequent variant, with ties going to the first in code point order.
    ``revenue`` is the amount reported separately that would move if the label were corrected.
    """
    label_stats = materialize(
        sales.withColumn("revenue", line_revenue())
        .unpivot(["revenue"], list(columns), "column_name", "label")
        .where(all_not_null("label"))
        .groupBy("column_name", "label")
        .agg(F.count("*").alias("sales_rows"), total_money("revenue").alias("revenue"))
        .withColumn("folded", F.lower(F.trim("label")))
    )
    keys = ["column_name", "folded"]
    most_frequent_label = F.min_by("label", F.struct(-F.col("sales_rows"), "label"))
    canonical_labels = label_stats.groupBy(*keys).agg(
        most_frequent_label.alias("usual_label")
    )
    return (
        label_stats.join(splittable(canonical_labels, *keys), keys)
        .where(F.col("label") != F.col("usual_label"))
        .select("column_name", "label", "usual_label", "sales_rows", "revenue")
    )


def summary_label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report region and sales representative label variants that produce separate summary rows."""
    return find_label_variants(read_table(spark, data_dir, "raw_sales"))
