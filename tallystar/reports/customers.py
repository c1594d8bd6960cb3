"""Customer reports: RFM scores, retention, revenue movement, credit and reorder intervals."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystar.functions.columns import all_not_null
from tallystar.functions.dates import month_index, parse_iso_date
from tallystar.functions.measures import is_purchase
from tallystar.functions.money import (
    AMOUNT_TYPE,
    from_cents,
    safe_divide,
    total,
    total_cents,
)
from tallystar.operators.cleaning import prepare_sales, prepare_sales_before
from tallystar.operators.ordering import compute_cumulative_counts
from tallystar.operators.periods import with_previous_period
from tallystar.sources.extracts import EXTRACT_DATE, read_table
from tallystar.workspace import materialize


def _aggregate_customer_revenue(sales: DataFrame, period: Column) -> DataFrame:
    return (
        prepare_sales(sales)
        .where(all_not_null("customer_id", "order_date"))
        .groupBy("customer_id", period)
        .agg(total_cents("revenue").alias("cents"))
    )


def score_rfm(sales: DataFrame, as_of: date, num_buckets: int = 5) -> DataFrame:
    """Assign RFM scores from 1 to ``num_buckets`` by the share of buyers ranked strictly lower.

    Exact score thresholds are computed from cumulative counts of each distinct value. These few
    thresholds are collected into a CASE expression, which avoids sorting the customers.
    """
    buyers = materialize(
        prepare_sales_before(sales, as_of)
        .where(all_not_null("customer_id"))
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(as_of), F.max("order_date")).alias("recency_days"),
            F.count_distinct("order_id").alias("frequency"),
            total_cents("revenue").alias("cents"),
        )
    )
    metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("frequency"),
        "m_score": F.col("cents"),
    }
    unpivoted = buyers.withColumns(metrics).unpivot([], list(metrics), "scale", "merit")
    rows_below = F.col("last_position") - F.col("value_rows")
    bounds = (
        compute_cumulative_counts(unpivoted, ["scale"], "merit")
        .groupBy(
            "scale",
            (F.floor(rows_below * num_buckets / F.col("group_rows")) + 1).alias(
                "score"
            ),
        )
        .agg(F.min("merit").alias("least"))
        .collect()
    )

    def build_score_column(score_name: str) -> Column:
        result = F.lit(1)
        for bound in sorted(bound for bound in bounds if bound.scale == score_name):
            result = F.when(metrics[score_name] >= bound.least, bound.score).otherwise(
                result
            )
        return result.alias(score_name)

    monetary = from_cents("cents").alias("monetary")
    return buyers.select(
        "customer_id",
        "recency_days",
        "frequency",
        monetary,
        *map(build_score_column, metrics),
    )


def compute_cohort_retention(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute active customers, retention and revenue by cohort month and months since joining."""
    customer_cohorts = materialize(
        customers.where(all_not_null("customer_id"))
        .groupBy("customer_id")
        .agg(F.trunc(F.min(parse_iso_date("join_date")), "month").alias("cohort_month"))
        .where(all_not_null("cohort_month"))
    )
    cohort_sizes = customer_cohorts.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    return (
        _aggregate_customer_revenue(sales, month_index("order_date").alias("month"))
        .join(customer_cohorts, "customer_id")
        .withColumn("months_since", F.col("month") - month_index("cohort_month"))
        .where(F.col("months_since") >= 0)
        .groupBy("cohort_month", "months_since")
        .agg(F.count("*").alias("active_customers"), F.sum("cents").alias("cents"))
        .join(F.broadcast(cohort_sizes), "cohort_month")
        .select(
            "cohort_month",
            "months_since",
            "cohort_size",
            "active_customers",
            safe_divide("active_customers", "cohort_size").alias("retention"),
            from_cents("cents").alias("revenue"),
        )
    )


def classify_revenue_movements(sales: DataFrame) -> DataFrame:
    """Aggregate customer counts and revenue by quarter and quarter-over-quarter movement type.

    A customer is active in a quarter if its revenue for that quarter, net of returns, is positive.
    """
    quarter = F.col("quarter_start")
    active_customers = (
        _aggregate_customer_revenue(
            sales, F.trunc("order_date", "quarter").alias("quarter_start")
        )
        .where(F.col("cents") > 0)
        .withColumn(
            "first_quarter", F.min(quarter).over(Window.partitionBy("customer_id"))
        )
    )
    quarter_comparison = with_previous_period(
        active_customers,
        keys=["customer_id", "first_quarter"],
        period="quarter_start",
        next_period=F.add_months(quarter, 3),
        values=["cents"],
    )
    current = F.col("cents")
    previous = F.col("previous_cents")
    movement = (
        F.when(quarter == F.col("first_quarter"), "new")
        .when(previous.isNull(), "returning")
        .when(current.isNull(), "lost")
        .when(current > previous, "grown")
        .when(current < previous, "shrunk")
        .otherwise("flat")
    )
    has_buyers = F.bool_or(F.col("movement") != "lost").over(
        Window.partitionBy(quarter)
    )
    return (
        quarter_comparison.groupBy(quarter, movement.alias("movement"))
        .agg(
            F.count("*").alias("customer_count"),
            from_cents(total(previous)).alias("previous_revenue"),
            from_cents(total(current)).alias("revenue"),
        )
        .withColumn("has_buyers", has_buyers)
        .where("has_buyers")
        .drop("has_buyers")
    )


def find_credit_breaches(
    sales: DataFrame, customers: DataFrame, window_days: int = 30
) -> DataFrame:
    """Return order dates on which a customer's rolling net purchases exceed its credit limit."""
    credit_limits = customers.groupBy("customer_id").agg(
        F.max("credit_limit").alias("credit_limit")
    )
    rolling_window = (
        Window.partitionBy("customer_id")
        .orderBy(F.unix_date("order_date"))
        .rangeBetween(1 - window_days, Window.currentRow)
    )
    excess = F.col("exposure") - F.col("credit_limit").cast(AMOUNT_TYPE) * 100
    return (
        _aggregate_customer_revenue(sales, F.col("order_date"))
        .join(credit_limits, "customer_id")
        .withColumn("exposure", F.sum("cents").over(rolling_window))
        .where(excess > 0)
        .select(
            "customer_id",
            "order_date",
            "credit_limit",
            from_cents("cents").alias("day_revenue"),
            from_cents("exposure").alias("exposure"),
            from_cents(excess).alias("excess"),
        )
    )


def compute_reorder_intervals(
    sales: DataFrame, as_of: date, min_purchase_days: int = 3
) -> DataFrame:
    """Compute the median and longest reorder interval per customer and product.

    Only pairs with at least ``min_purchase_days`` distinct purchase dates are included. A reorder
    is ``overdue`` once more than twice the median interval has passed.
    """
    purchase_dates = F.col("days")
    # The collected set holds dates, so its size is bounded by the date range, not the row count.
    purchase_history = (
        prepare_sales_before(sales, as_of)
        .where(all_not_null("customer_id", "product_id") & is_purchase())
        .groupBy("customer_id", "product_id")
        .agg(F.sort_array(F.collect_set("order_date")).alias("days"))
        .where(F.size(purchase_dates) >= min_purchase_days)
    )
    reorder_dates = F.slice(purchase_dates, 2, F.size(purchase_dates))
    gaps = F.sort_array(
        F.transform(reorder_dates, lambda day, i: F.datediff(day, purchase_dates[i]))
    )
    last_date = F.col("last_date")
    median_gap = F.col("median_gap")
    return (
        purchase_history.withColumn("gaps", gaps)
        .select(
            "customer_id",
            "product_id",
            F.size(purchase_dates).cast("bigint").alias("purchase_days"),
            F.array_max(purchase_dates).alias("last_date"),
            F.element_at("gaps", F.ceil(F.size("gaps") / 2).cast("int")).alias(
                "median_gap"
            ),
            F.array_max("gaps").alias("longest_gap"),
        )
        .withColumns(
            {
                "due_date": F.date_add(last_date, median_gap),
                "overdue": F.date_add(last_date, median_gap * 2) < as_of,
            }
        )
    )


def customer_rfm_scores(
    spark: SparkSession, data_dir: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and lifetime revenue."""
    return score_rfm(read_table(spark, data_dir, "raw_sales"), as_of)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention rates for customer cohorts grouped by join month."""
    sales = read_table(spark, data_dir, "raw_sales")
    return compute_cohort_retention(sales, read_table(spark, data_dir, "raw_customers"))


def customer_revenue_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down quarterly revenue by new, returning, grown, shrunk, flat and lost customers."""
    return classify_revenue_movements(read_table(spark, data_dir, "raw_sales"))


def credit_limit_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates on which a customer's rolling 30-day purchases exceed its credit limit."""
    sales = read_table(spark, data_dir, "raw_sales")
    return find_credit_breaches(sales, read_table(spark, data_dir, "raw_customers"))


def reorder_intervals(
    spark: SparkSession, data_dir: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Return reorder intervals per customer and product, flagging overdue reorders."""
    return compute_reorder_intervals(read_table(spark, data_dir, "raw_sales"), as_of)
