"""Reconcile summary totals with the raw sales and explain the differences."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.columns import all_not_null
from tallystar.functions.measures import is_active, line_revenue
from tallystar.functions.money import cents, from_cents, total, total_cents, total_money
from tallystar.functions.text import ascii_upper
from tallystar.operators.summaries import SUMMARIES, TOTAL_REVENUE, SinglePassSummaries
from tallystar.plans.star_schema import read_product_fact
from tallystar.sources.extracts import read_sources, read_table
from tallystar.workspace import materialize

# Doubles are accurate to one part in 2**53, so a published total above ten trillion can be off by
# whole cents. Differences within this relative tolerance are treated as floating-point error.
_DOUBLE_RELATIVE_TOLERANCE = 2.0**-50


class ReconciliationError(RuntimeError):
    """Raised when a summary total does not reconcile with the source."""


def audit_join_keys(
    sales: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Find sales join keys that match zero or multiple dimension rows, with the revenue affected.

    An unknown key is ``fixable`` if it matches a dimension key after trimming and upper-casing.
    """
    join_keys = F.create_map(
        F.lit("customer"), "customer_id", F.lit("product"), "product_id"
    )
    sales_keys = (
        sales.withColumn("revenue", line_revenue())
        .select("revenue", F.explode(join_keys).alias("dimension", "key_value"))
        .groupBy("dimension", "key_value")
        .agg(F.count("*").alias("sales_rows"), total_money("revenue").alias("revenue"))
    )
    dimension_keys = (
        customers.select(F.lit("customer"), "customer_id", F.lit(True))
        .union(products.select(F.lit("product"), "product_id", is_active()))
        .toDF("dimension", "key_value", "joinable")
        .groupBy("dimension", "key_value")
        .agg(F.count_if("joinable").alias("matches"))
    )
    issue_type = (
        F.when(F.col("key_value").isNull(), "null_key")
        .when(F.col("matches") > 1, "duplicate")
        .when(F.col("matches") == 0, "inactive")
        .otherwise("unknown")
    )
    return (
        sales_keys.join(dimension_keys, ["dimension", "key_value"], "left")
        .where(~F.col("matches").eqNullSafe(1))
        .withColumn("tidied", ascii_upper(F.trim("key_value")))
        .join(
            dimension_keys.toDF("dimension", "tidied", "tidied_matches"),
            ["dimension", "tidied"],
            "left",
        )
        .select(
            "dimension",
            "key_value",
            issue_type.alias("problem"),
            F.coalesce("matches", F.lit(0)).alias("matching_rows"),
            ((issue_type == "unknown") & all_not_null("tidied_matches")).alias(
                "fixable"
            ),
            "sales_rows",
            "revenue",
        )
    )


def _conditional_totals(prefix: str, condition: Column) -> list[Column]:
    """Return aggregate expressions for the count and revenue (in cents) of matching rows."""
    return [
        F.count_if(condition).alias(f"{prefix}_rows"),
        total(F.when(condition, cents("revenue"))).alias(f"{prefix}_cents"),
    ]


def _aggregate_per_summary(
    df: DataFrame, aggregations: Mapping[str, list[Column]]
) -> DataFrame:
    """Compute one row of aggregates per summary in a single pass over ``df``."""
    structs = [
        F.struct(F.lit(name).alias("summary_name"), *exprs)
        for name, exprs in aggregations.items()
    ]
    return df.agg(F.array(*structs).alias("tallies")).select(F.inline("tallies"))


def reconcile_summaries(
    sales: DataFrame, fact: DataFrame, summaries: Mapping[str, DataFrame]
) -> DataFrame:
    """Reconcile sales revenue to each summary, adding join fan-out and subtracting null-key rows.

    Raises :class:`ReconciliationError` if the remaining difference exceeds the tolerance.
    """
    source_aggs = _conditional_totals("source", F.lit(True))
    fact_aggs = _conditional_totals("fact", F.lit(True))
    dropped_aggs = {
        name: _conditional_totals("dropped", ~all_not_null(*SUMMARIES[name].keys))
        for name in summaries
    }
    metrics = [
        _aggregate_per_summary(
            sales.withColumn("revenue", line_revenue()),
            dict.fromkeys(summaries, source_aggs),
        ),
        _aggregate_per_summary(
            fact, {name: fact_aggs + dropped_aggs[name] for name in summaries}
        ),
    ]
    metrics += [
        summary.agg(
            F.lit(name).alias("summary_name"),
            total_cents("total_revenue").alias("summary_cents"),
            total_cents(F.abs("total_revenue")).alias("magnitude"),
        )
        for name, summary in summaries.items()
    ]
    combined_metrics = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), metrics
    )
    sum_exprs = [
        F.sum(name).alias(name)
        for name in combined_metrics.drop("summary_name").columns
    ]
    totals = materialize(combined_metrics.groupBy("summary_name").agg(*sum_exprs))

    diff_cents = F.col("fact_cents") - F.col("dropped_cents") - F.col("summary_cents")
    unreconciled = totals.where(
        F.abs(diff_cents) > F.col("magnitude") * _DOUBLE_RELATIVE_TOLERANCE
    )
    if discrepancies := unreconciled.select(
        "summary_name", from_cents(diff_cents)
    ).collect():
        raise ReconciliationError(
            ", ".join(
                f"{name} is off by {amount:.2f}" for name, amount in discrepancies
            )
        )
    return totals.select(
        "summary_name",
        "source_rows",
        from_cents("source_cents").alias("source_revenue"),
        (F.col("fact_rows") - F.col("source_rows")).alias("added_rows"),
        from_cents(F.col("fact_cents") - F.col("source_cents")).alias("added_revenue"),
        "dropped_rows",
        from_cents("dropped_cents").alias("dropped_revenue"),
        from_cents("summary_cents").alias("summary_revenue"),
    )


def join_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customer and product ids that cause missing attributes or join fan-out in the fact."""
    return audit_join_keys(**read_sources(spark, data_dir))


def summary_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each summary's revenue with the raw sales, failing on unexplained differences."""
    sales = read_table(spark, data_dir, "raw_sales")
    fact = read_product_fact(spark, data_dir)
    return reconcile_summaries(
        sales, fact, SinglePassSummaries(fact, (TOTAL_REVENUE,)).tables()
    )
