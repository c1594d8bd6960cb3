"""Build a company-wide star schema from the central extracts and all complete deliveries."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.deliveries.refresh import parse_deliveries
from tallystar.functions.columns import all_not_null
from tallystar.functions.money import total_money
from tallystar.operators.star import StarOptions, build_star_schema
from tallystar.operators.summaries import SUMMARIES, SinglePassSummaries
from tallystar.sinks.tables import write_table, write_tables
from tallystar.sizing import small_partition_settings
from tallystar.sources.extracts import EXTRACT_TIME, read_sources, read_table
from tallystar.sources.landing import OK
from tallystar.workspace import resolve_output_folder


def _append_missing_records(
    central: DataFrame, delivered: DataFrame, key: str
) -> DataFrame:
    """Return the central rows plus the latest delivered record for each key missing from them."""
    latest = F.max_by(
        F.struct(*central.columns), F.struct("modified_at", "file_path", "line_no")
    )
    latest_records = (
        delivered.where(all_not_null(key)).groupBy(key).agg(latest.alias("record"))
    )
    missing_records = latest_records.join(central, key, "left_anti").select("record.*")
    # Writing the rows gives Spark size statistics, so it can choose a cheap join for the dimension.
    return central.union(write_table(missing_records, None, "added_records"))


def consolidate(
    central_sources: Mapping[str, DataFrame],
    landing_files: DataFrame,
    output_dir: str,
    options: StarOptions,
) -> dict[str, DataFrame]:
    """Overwrite the six company-wide output tables and return them keyed by name.

    Each fact row records its source ``folder``, which is null for central sales. A sale can join to
    a customer or product from any folder, but the central extract takes precedence for the same id.
    """
    parsed_tables = parse_deliveries(landing_files, output_dir)
    sales, customers, products = (
        df.where(F.col("status") == OK) for df in parsed_tables.values()
    )
    is_active = F.when(F.col("has_flag"), F.col("is_active")).otherwise("TRUE")
    products = products.withColumn("is_active", is_active)
    delivered_sales = sales.select(*central_sources["sales"].columns, "folder")
    sources = {
        "sales": central_sources["sales"].unionByName(
            delivered_sales, allowMissingColumns=True
        ),
        "customers": _append_missing_records(
            central_sources["customers"], customers, "customer_id"
        ),
        "products": _append_missing_records(
            central_sources["products"], products, "product_id"
        ),
    }
    star = build_star_schema(sources, options)
    tables = {name: star[name] for name in star if name not in SUMMARIES}
    with small_partition_settings(central_sources["sales"]):
        written_tables = write_tables(tables, output_dir)
    summaries = {
        name: df.orderBy(*SUMMARIES[name].keys)
        for name, df in SinglePassSummaries(written_tables["fact_orders"])
        .tables()
        .items()
    }
    return written_tables | write_tables(summaries, output_dir)


def consolidated_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the extracts and deliveries, then aggregate the fact table by folder, segment and category."""
    written_tables = consolidate(
        read_sources(spark, data_dir),
        read_table(spark, data_dir, "landing_files"),
        resolve_output_folder(spark, output_dir),
        StarOptions(as_of=EXTRACT_TIME),
    )
    grouped_orders = written_tables["fact_orders"].groupBy(
        "folder", "segment", "category"
    )
    return grouped_orders.agg(
        F.count("*").alias("row_count"),
        total_money("revenue").alias("total_revenue"),
        total_money("gross_profit").alias("total_profit"),
    )
