"""A narrow star schema with integer surrogate keys.

BI tools expect one-to-many relationships, which duplicate dimension ids break. Each id therefore
gets one dimension row and one surrogate key, and the fact keeps one row per sale. Key 0 is
reserved for the unknown member.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.dates import month_name
from tallystar.operators.cleaning import filter_active, prepare_sales
from tallystar.operators.joins import with_shuffle_hash_hint
from tallystar.operators.ordering import apply_distributed_window, rank
from tallystar.operators.star import clean
from tallystar.session import run_concurrently
from tallystar.sinks.tables import write_table
from tallystar.sizing import small_partition_settings
from tallystar.sources.extracts import read_sources
from tallystar.workspace import resolve_output_folder

UNKNOWN_KEY = 0


class UnresolvedKeyError(RuntimeError):
    """Raised when a foreign key in the fact table has no matching dimension row."""


def _coalesce_unknown_key(key: Column | str) -> Column:
    return F.coalesce(key, F.lit(UNKNOWN_KEY))


def assign_surrogate_keys(
    dimension: DataFrame, id_column: str, key_column: str
) -> DataFrame:
    """Deduplicate by id, assign consecutive keys from 1 in id order, and add the unknown member.

    For duplicate ids, the row with the greatest attributes (compared in column order) is kept.
    """
    attributes = F.struct(*dimension.drop(id_column).columns)
    deduplicated = (
        dimension.where(F.col(id_column).isNotNull())
        .groupBy(id_column)
        .agg(F.max(attributes).alias("attributes"))
    )
    ranked = apply_distributed_window(
        deduplicated, [], [id_column], **{key_column: rank()}
    )
    known_members = ranked.select(key_column, id_column, "attributes.*")
    unknown_member = dimension.sparkSession.range(
        UNKNOWN_KEY, UNKNOWN_KEY + 1, numPartitions=1
    )
    return known_members.unionByName(
        unknown_member.toDF(key_column), allowMissingColumns=True
    )


def build_keyed_fact(
    sales: DataFrame, customer_keys: DataFrame, product_keys: DataFrame
) -> DataFrame:
    """Build a fact table with one row per sale and integer customer, product and date keys."""
    date_key = (
        F.year("order_date") * 10_000
        + F.month("order_date") * 100
        + F.dayofmonth("order_date")
    )
    customers = with_shuffle_hash_hint(
        customer_keys.select("customer_id", "customer_key"), "customer_id"
    )
    products = with_shuffle_hash_hint(
        product_keys.select("product_id", "product_key"), "product_id"
    )
    return (
        prepare_sales(sales)
        .join(customers, "customer_id", "left")
        .join(products, "product_id", "left")
        .select(
            "order_id",
            _coalesce_unknown_key("customer_key").alias("customer_key"),
            _coalesce_unknown_key("product_key").alias("product_key"),
            _coalesce_unknown_key(date_key).alias("date_key"),
            "region",
            "sales_rep",
            "quantity",
            "revenue",
        )
    )


def build_dim_date(fact: DataFrame) -> DataFrame:
    """Build calendar fields for each ``date_key`` in the fact, with nulls for the unknown key."""
    date_key = F.col("date_key")
    date = F.make_date(
        (date_key / 10_000).cast("int"),
        (date_key / 100).cast("int") % 100,
        date_key % 100,
    )
    dates = (
        fact.select(date_key)
        .distinct()
        .withColumn("day", F.when(date_key != UNKNOWN_KEY, date))
    )
    return dates.withColumns(
        {
            "year": F.year("day"),
            "quarter": F.quarter("day"),
            "month": F.month("day"),
            "month_name": month_name("day"),
        }
    )


def validate_foreign_keys(fact: DataFrame, dimensions: Mapping[str, DataFrame]) -> None:
    """Raise :class:`UnresolvedKeyError` if any foreign key value is missing from its dimension."""
    orphan_keys = [
        fact.select(key)
        .distinct()
        .join(dimension, key, "left_anti")
        .select(F.lit(key).alias("key_column"))
        for key, dimension in dimensions.items()
    ]
    if (
        orphan_counts := reduce(DataFrame.union, orphan_keys)
        .groupBy("key_column")
        .count()
        .collect()
    ):
        details = ", ".join(f"{count} of {key}" for key, count in orphan_counts)
        raise UnresolvedKeyError(f"values without a dimension row: {details}")


def star_surrogate_keys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a narrow fact with surrogate keys, plus its customer, product and date dimensions."""
    sources = read_sources(spark, data_dir)
    output_path = resolve_output_folder(spark, output_dir)

    def write_keyed_dimension(dimension: DataFrame, entity: str) -> DataFrame:
        keyed_dimension = assign_surrogate_keys(
            clean(dimension), f"{entity}_id", f"{entity}_key"
        )
        return write_table(keyed_dimension, output_path, f"{entity}_keys")

    customers, products = run_concurrently(
        spark,
        [
            partial(write_keyed_dimension, sources["customers"], "customer"),
            partial(
                write_keyed_dimension, filter_active(sources["products"]), "product"
            ),
        ],
    )
    with small_partition_settings(sources["sales"]):
        fact = write_table(
            build_keyed_fact(sources["sales"], customers, products),
            output_path,
            "fact_sales",
        )
    calendar = write_table(build_dim_date(fact), output_path, "calendar")
    dimensions = {
        "customer_key": customers,
        "product_key": products,
        "date_key": calendar,
    }
    validate_foreign_keys(fact, dimensions)
    return fact
