"""Product change, price and cost history derived from a series of full extracts.

Rows are first reduced to one per product and extract, so window partitions and arrays are bounded
by the number of extract dates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystar.functions.columns import all_not_null
from tallystar.functions.measures import is_active
from tallystar.functions.money import finite_or_null, from_cents, total_cents
from tallystar.functions.text import concat_true_condition_names
from tallystar.operators.cleaning import prepare_sales
from tallystar.operators.joins import splittable
from tallystar.operators.ordering import (
    lead_value,
    apply_distributed_window,
    lag_value,
    rank,
)
from tallystar.sources.extracts import read_table


def _get_extract_dates(extracts: DataFrame) -> DataFrame:
    """Return each distinct extract date with its sequence number and the previous and next dates."""
    extract_date = F.col("extracted_on")
    extract_dates = apply_distributed_window(
        extracts.select(extract_date).distinct(),
        [],
        [extract_date],
        extract_no=rank(),
        previous_on=lag_value(extract_date),
        next_on=lead_value(extract_date),
    )
    return F.broadcast(extract_dates)


def diff_extracts(extracts: DataFrame) -> DataFrame:
    """Return the products added, removed or changed in each extract relative to the previous one.

    A product may have several rows in an extract, so a column counts as changed when its set of
    values differs. A product is added or removed when its id appears or disappears.
    """
    extract_dates = _get_extract_dates(extracts)
    dtypes = dict(extracts.drop("extracted_on").dtypes)
    positions = {name: position for position, name in enumerate(dtypes)}

    def cast_to_string(name: str) -> Column:
        # Adding 0.0 normalizes -0.0 to 0.0, so both cast to the same string.
        return (
            finite_or_null(name) + 0.0 if dtypes[name] == "double" else F.col(name)
        ).cast("string")

    values = F.posexplode(F.array(*map(cast_to_string, dtypes))).alias(
        "position", "value"
    )
    occurrences = (
        extracts.where(all_not_null("product_id"))
        .join(extract_dates, "extracted_on")
        .select("product_id", "extract_no", values)
        .groupBy("product_id", "position", "value")
        .agg(F.collect_set("extract_no").alias("seen"))
        .withColumn("expected", F.transform("seen", lambda extract_no: extract_no + 1))
    )
    transitions = F.create_map(
        F.lit("added"),
        F.array_except("seen", "expected"),
        F.lit("removed"),
        F.array_except("expected", "seen"),
    )
    is_id = F.col("position") == positions.pop("product_id")
    changed_flags = {
        name: F.bool_or(F.col("position") == pos) for name, pos in positions.items()
    }
    id_transition = F.max(F.when(is_id, F.col("turn")))
    return (
        occurrences.select(
            "product_id",
            "position",
            F.explode(transitions).alias("turn", "extract_nos"),
        )
        .withColumn("extract_no", F.explode("extract_nos"))
        .groupBy("product_id", "extract_no")
        .agg(
            F.coalesce(id_transition, F.lit("changed")).alias("change_kind"),
            F.when(
                id_transition.isNull(), concat_true_condition_names(changed_flags)
            ).alias("changed_columns"),
        )
        .join(extract_dates.where(all_not_null("previous_on")), "extract_no")
        .select(
            "extracted_on",
            "product_id",
            "previous_on",
            "change_kind",
            "changed_columns",
        )
    )


def build_price_history(extracts: DataFrame) -> DataFrame:
    """Return one row per product and run of consecutive extracts with the same prices and active flag."""
    tracked_columns = ("cost_price", "list_price", "active")
    snapshots = (
        extracts.where(all_not_null("product_id"))
        .groupBy("product_id", "extracted_on")
        .agg(
            F.max(finite_or_null("cost_price")).alias("cost_price"),
            F.max(finite_or_null("list_price")).alias("list_price"),
            F.bool_or(is_active()).alias("active"),
        )
        .join(_get_extract_dates(extracts), "extracted_on")
    )
    # Gaps and islands: the extract number minus the row number is constant within a run.
    row_number = F.row_number().over(
        Window.partitionBy("product_id", *tracked_columns).orderBy("extract_no")
    )
    return (
        snapshots.withColumn("run", F.col("extract_no") - row_number)
        .groupBy("product_id", *tracked_columns, "run")
        .agg(
            F.min("extracted_on").alias("valid_from"),
            F.max_by("next_on", "extract_no").alias("valid_to"),
            F.count("*").alias("extract_count"),
        )
        .select(
            "product_id", "valid_from", "valid_to", *tracked_columns, "extract_count"
        )
    )


def _build_cost_history(extracts: DataFrame) -> DataFrame:
    """Return each product's unit costs, each valid from its extract date until the next cost change."""
    product_window = Window.partitionBy("product_id").orderBy("cost_from")
    return (
        extracts.where(
            all_not_null("product_id") & finite_or_null("cost_price").isNotNull()
        )
        .groupBy("product_id", F.col("extracted_on").alias("cost_from"))
        .agg(F.max("cost_price").alias("unit_cost"))
        .withColumn(
            "is_new",
            ~F.col("unit_cost").eqNullSafe(F.lag("unit_cost").over(product_window)),
        )
        .where("is_new")
        .select(
            F.col("product_id").alias("costed_id"),
            "unit_cost",
            "cost_from",
            F.lead("cost_from").over(product_window).alias("cost_until"),
        )
    )


def restate_profit(sales: DataFrame, extracts: DataFrame) -> DataFrame:
    """Aggregate revenue, cost and profit per product and year, using the cost as of each order date.

    Lines that predate the product's first known cost are counted as uncosted and excluded from amounts.
    """
    order_date = F.col("order_date")
    as_of_condition = (
        (F.col("product_id") == F.col("costed_id"))
        & (order_date >= F.col("cost_from"))
        & (F.col("cost_until").isNull() | (order_date < F.col("cost_until")))
    )
    revenue_cents = total_cents(F.when(all_not_null("unit_cost"), F.col("revenue")))
    cost_cents = total_cents(F.col("quantity") * F.col("unit_cost"))
    sales_with_cost = (
        prepare_sales(sales)
        .where(all_not_null("product_id", "order_date", "revenue"))
        .join(
            splittable(_build_cost_history(extracts), "costed_id"),
            as_of_condition,
            "left",
        )
        .transform(splittable, "product_id")
    )
    return sales_with_cost.groupBy(
        "product_id", F.year(order_date).alias("order_year")
    ).agg(
        F.count("*").alias("line_count"),
        F.count_if(~all_not_null("unit_cost")).alias("uncosted_lines"),
        from_cents(revenue_cents).alias("costed_revenue"),
        from_cents(cost_cents).alias("historical_cost"),
        from_cents(revenue_cents - cost_cents).alias("historical_profit"),
    )


def product_extract_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products added, removed and changed between consecutive full extracts."""
    return diff_extracts(read_table(spark, data_dir, "product_extracts"))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's periods of unchanged cost, list price and active flag."""
    return build_price_history(read_table(spark, data_dir, "product_extracts"))


def profit_at_historical_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profit per product and year at order-date cost. The fact table uses current cost."""
    sales = read_table(spark, data_dir, "raw_sales")
    return restate_profit(sales, read_table(spark, data_dir, "product_extracts"))
