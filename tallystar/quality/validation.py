"""Row-level checks before loading sales: validation rules, deduplication and price outliers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.columns import all_not_null
from tallystar.functions.dates import parse_iso_date
from tallystar.functions.measures import is_active
from tallystar.functions.text import concat_true_condition_names
from tallystar.operators.cleaning import nullify_non_finite, prepare_sales
from tallystar.operators.joins import with_shuffle_hash_hint, splittable
from tallystar.operators.ordering import exact_percentile, compute_cumulative_counts
from tallystar.session import temporary_default_settings
from tallystar.sinks.tables import write_table
from tallystar.sizing import small_partition_settings
from tallystar.sources.extracts import read_sources, read_table
from tallystar.sources.schemas import LINE_KEY, SALES

# Deduplication keeps the version of each order line that sorts highest by these columns.
DEDUPE_ORDER_COLUMNS = (
    "order_date",
    "quantity",
    "unit_price",
    "discount",
    "customer_id",
    "region",
    "sales_rep",
)


def _is_false_or_null(condition: Column) -> Column:
    """Return true where the condition is false or null."""
    return ~F.coalesce(condition, F.lit(False))


def _join_lookup(sales: DataFrame, known: DataFrame, key: str) -> DataFrame:
    return sales.join(with_shuffle_hash_hint(splittable(known, key), key), key, "left")


def validate_sales(
    sales: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Add a ``reasons`` column listing the rules each sale fails, or null if it is valid."""
    customer_lookup = customers.select(
        "customer_id", F.lit(True).alias("_known")
    ).distinct()
    product_lookup = products.groupBy("product_id").agg(
        F.bool_or(is_active()).alias("_on_sale")
    )
    failed_rules = concat_true_condition_names(
        {
            "no_order_id": F.col("order_id").isNull(),
            "bad_date": parse_iso_date("order_date").isNull(),
            "bad_quantity": _is_false_or_null(F.col("quantity") != 0),
            "bad_price": _is_false_or_null(F.col("unit_price") >= 0),
            "bad_discount": _is_false_or_null(F.col("discount").between(0, 1)),
            "unknown_customer": F.col("_known").isNull(),
            "unknown_product": F.col("_on_sale").isNull(),
            "inactive_product": ~F.col("_on_sale"),
        }
    )
    return (
        nullify_non_finite(sales)
        .transform(_join_lookup, customer_lookup, "customer_id")
        .transform(_join_lookup, product_lookup, "product_id")
        .select(*sales.columns, F.nullif(failed_rules, F.lit("")).alias("reasons"))
    )


def deduplicate_order_lines(sales: DataFrame) -> DataFrame:
    """Deduplicate by order and product, counting each line's ``copies`` and distinct ``versions``.

    Rows with a null order or product id cannot be identified as duplicates and are all kept.
    """
    lines = prepare_sales(sales).select(*SALES.names)
    has_line_key = all_not_null(*LINE_KEY)
    deduplicated = (
        lines.where(has_line_key)
        .groupBy(*SALES.names)
        .count()
        .groupBy(*LINE_KEY)
        .agg(
            F.max(F.struct(*DEDUPE_ORDER_COLUMNS)).alias("kept"),
            F.sum("count").alias("copies"),
            F.count("*").alias("versions"),
        )
        .select(*LINE_KEY, "kept.*", "copies", "versions")
    )
    one = F.lit(1).cast("bigint")
    null_key_lines = lines.where(~has_line_key).withColumns(
        {"copies": one, "versions": one}
    )
    return null_key_lines.unionByName(deduplicated)


def find_price_outliers(
    sales: DataFrame, factor: float = 3.0, min_rows: int = 5
) -> DataFrame:
    """Return sales priced more than ``factor`` times above or below the product's yearly median.

    Uses the exact lower median. Products with fewer than ``min_rows`` sales in the year, or
    with a non-positive median price, are skipped.
    """
    keys = ["product_id", "order_year"]
    priced_sales = (
        prepare_sales(sales)
        .where(all_not_null("product_id", "order_date", "unit_price"))
        .withColumn("order_year", F.year("order_date"))
    )
    price = F.col("unit_price")
    median = F.col("median_price")
    median_prices = (
        compute_cumulative_counts(priced_sales, keys, "unit_price")
        .where(F.col("group_rows") >= min_rows)
        .groupBy(*keys, "group_rows")
        .agg(exact_percentile("unit_price", 50).alias("median_price"))
        .where(median > 0)
    )
    direction = F.when(price > factor * median, "high").when(
        factor * price < median, "low"
    )
    sale_columns = ["order_id", "product_id", "order_date", "sales_rep", "unit_price"]
    return (
        priced_sales.join(median_prices, keys)
        .select(
            *sale_columns, "median_price", "group_rows", direction.alias("direction")
        )
        .where(all_not_null("direction"))
    )


def sales_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split sales into clean and quarantine partitions, and return the quarantined rows.

    One pass writes both, as ``validated_sales/verdict=clean`` and ``.../verdict=quarantine``.
    """
    verdict = F.when(F.col("reasons").isNull(), "clean").otherwise("quarantine")
    validated = validate_sales(**read_sources(spark, data_dir)).withColumn(
        "verdict", verdict
    )
    # Concurrent writers keep a file open per verdict, avoiding a sort by the partition column.
    writer_conf = {"spark.sql.maxConcurrentOutputFileWriters": "3"}
    with small_partition_settings(validated), temporary_default_settings(
        spark, writer_conf
    ):
        stored = write_table(
            validated, output_dir, "validated_sales", partition_by=["verdict"]
        )
    return stored.where(F.col("verdict") == "quarantine").drop("verdict")


def sales_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate sales, reducing exact duplicates and re-entered lines to one row each."""
    return deduplicate_order_lines(read_table(spark, data_dir, "raw_sales"))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales with outlier prices for their product, such as zeros or misplaced decimals."""
    return find_price_outliers(read_table(spark, data_dir, "raw_sales"))
