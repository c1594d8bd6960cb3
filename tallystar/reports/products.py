"""Product reports: revenue rankings, post-launch sales ramp and stock cover."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystar.functions.columns import all_not_null
from tallystar.functions.dates import parse_iso_date
from tallystar.functions.money import (
    cents,
    from_cents,
    safe_divide,
    total,
    total_cents,
    total_money,
)
from tallystar.operators.cleaning import filter_active
from tallystar.operators.joins import splittable
from tallystar.operators.ordering import (
    group_sum,
    apply_distributed_window,
    rank,
    running_sum,
    top_n_per_group,
)
from tallystar.operators.summaries import BY_PRODUCT
from tallystar.plans.star_schema import read_fact, read_product_fact
from tallystar.sizing import small_partition_settings
from tallystar.sources.extracts import EXTRACT_DATE, read_table
from tallystar.workspace import materialize

# A product qualifies for a class if higher-ranked products total less than this percent of revenue.
CLASS_A_PERCENT, CLASS_B_PERCENT = 80, 95


def best_sellers(fact: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` products by revenue per region and quarter, with revenue share."""
    market_keys = ["region", "order_year", "order_quarter"]
    product_totals = materialize(
        fact.where(all_not_null("region", "order_date", "product_name"))
        .transform(splittable, "product_id")
        .groupBy(*market_keys, "product_id")
        .agg(
            F.min("product_name").alias("product_name"),
            total("quantity").alias("units"),
            total_cents("revenue").alias("cents"),
            total_money("gross_profit").alias("total_profit"),
        )
    )
    market_totals = product_totals.groupBy(*market_keys).agg(
        F.sum("cents").alias("market_cents")
    )
    top_products = top_n_per_group(
        product_totals, market_keys, [F.desc("cents"), "product_id"], count
    )
    return top_products.join(market_totals, market_keys).select(
        *market_keys,
        "place",
        "product_id",
        "product_name",
        "units",
        from_cents("cents").alias("total_revenue"),
        "total_profit",
        F.when(F.col("market_cents") > 0, safe_divide("cents", "market_cents")).alias(
            "revenue_share"
        ),
    )


def classify_by_revenue(product_summary: DataFrame) -> DataFrame:
    """Rank products with positive revenue and assign each an ABC class.

    The class depends on the cumulative revenue share of the higher-ranked products.
    """
    revenue_cents = cents("total_revenue")
    products_with_revenue = product_summary.where(F.col("total_revenue") > 0)
    ranked = apply_distributed_window(
        products_with_revenue.select(*BY_PRODUCT.keys, "total_revenue"),
        [],
        [F.desc("total_revenue"), *BY_PRODUCT.keys],
        place=rank(),
        so_far=running_sum(revenue_cents),
        overall=group_sum(revenue_cents),
    )
    scaled_preceding_cents = (F.col("so_far") - revenue_cents) * 100
    abc_class = (
        F.when(scaled_preceding_cents < F.col("overall") * CLASS_A_PERCENT, "A")
        .when(scaled_preceding_cents < F.col("overall") * CLASS_B_PERCENT, "B")
        .otherwise("C")
    )
    return ranked.select(
        *BY_PRODUCT.keys,
        "total_revenue",
        "place",
        safe_divide("so_far", "overall").alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def compute_stock_cover(
    sales: DataFrame,
    products: DataFrame,
    as_of: date,
    lookback_days: int = 90,
    low_cover_days: int = 30,
) -> DataFrame:
    """Compute days of cover per active product from sales in the ``lookback_days`` before ``as_of``."""
    # Valid ISO dates sort lexicographically, and a filter on the raw string is pushed down to the scan.
    raw_date = F.col("order_date")
    is_recent = (raw_date >= (as_of - timedelta(lookback_days)).isoformat()) & (
        raw_date < as_of.isoformat()
    )
    recent_sales = (
        sales.where(is_recent & parse_iso_date(raw_date).isNotNull())
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("recent_units"))
    )
    inventory = (
        filter_active(products)
        .where(all_not_null("product_id"))
        .groupBy("product_id")
        .agg(F.max("stock_quantity").alias("stock_quantity"))
    )
    # Cast to decimal so that multiplying by a day count cannot overflow.
    stock = F.col("stock_quantity").cast("decimal(20,0)")
    units = F.col("recent_units").cast("decimal(20,0)")
    status = (
        F.when(stock.isNull(), "unknown")
        .when(stock <= 0, "out")
        .when(units <= 0, "idle")
        .when(stock * lookback_days < units * low_cover_days, "low")
        .otherwise("ok")
    )
    days_of_cover = F.when(
        (stock > 0) & (units > 0), safe_divide(stock * lookback_days, units)
    )
    return (
        inventory.join(recent_sales, "product_id", "left")
        .fillna({"recent_units": 0})
        .withColumns({"days_of_cover": days_of_cover, "status": status})
    )


def ramp_by_age(fact: DataFrame, period_days: int = 30) -> DataFrame:
    """Aggregate sales by category, launch year and product age period (-1 for pre-launch sales)."""
    cohort_keys = ["category", "launch_year"]
    age_period = F.floor(F.datediff("order_date", "launch_date") / period_days)
    period_totals = (
        fact.where(all_not_null("category", "launch_date", "order_date"))
        .transform(splittable, "product_id")
        .withColumn("launch_year", F.year("launch_date"))
        .groupBy(
            *cohort_keys,
            F.greatest(age_period, F.lit(-1)).cast("int").alias("age_period"),
        )
        .agg(
            F.count_distinct("product_id").alias("product_count"),
            total("quantity").alias("units"),
            total_cents("revenue").alias("cents"),
            total_money("gross_profit").alias("total_profit"),
        )
    )
    cumulative_cents = F.sum("cents").over(
        Window.partitionBy(*cohort_keys).orderBy("age_period")
    )
    return period_totals.select(
        *cohort_keys,
        "age_period",
        "product_count",
        "units",
        from_cents("cents").alias("total_revenue"),
        "total_profit",
        from_cents(cumulative_cents).alias("cumulative_revenue"),
    )


def top_products_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue for each region and quarter."""
    fact = read_product_fact(spark, data_dir)
    with small_partition_settings(fact):
        return best_sellers(fact)


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue and classify them as A, B or C by cumulative revenue share."""
    return classify_by_revenue(BY_PRODUCT.of(read_fact(spark, data_dir)))


def stock_cover(
    spark: SparkSession, data_dir: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Compare each active product's stock with recent sales to find shortages and idle stock."""
    sales = read_table(spark, data_dir, "raw_sales")
    return compute_stock_cover(
        sales, read_table(spark, data_dir, "raw_products"), as_of
    )


def launch_ramp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales and profit by product age for each category and launch year."""
    fact = read_product_fact(spark, data_dir)
    with small_partition_settings(fact):
        return materialize(ramp_by_age(fact))
