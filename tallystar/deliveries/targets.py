"""Load additional tables delivered by branches, such as revenue targets."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallystar.functions.columns import all_not_null
from tallystar.functions.money import (
    AMOUNT_TYPE,
    to_fixed_point,
    from_cents,
    overflows_fixed_point,
    total,
)
from tallystar.operators.cleaning import prepare_sales
from tallystar.operators.joins import splittable
from tallystar.sinks.tables import write_table, write_tables
from tallystar.sources.extracts import read_table
from tallystar.sources.landing import (
    BAD_NUMBER,
    OK,
    delivered_tables,
    rejected_lines,
    typed_lines,
)
from tallystar.sources.schemas import SALES
from tallystar.workspace import materialize, resolve_output_folder

BAD_VALUE = "bad_value"


@dataclass(frozen=True)
class CsvTableSpec:
    """A table delivered as ``<folder>/<name>.csv`` files, with ``columns`` as its DDL schema."""

    name: str
    columns: str

    def load(self, landing_files: DataFrame, output_dir: str) -> DataFrame:
        """Write valid records, quarantine invalid ones and return both with their ``status``."""
        files = delivered_tables(landing_files, self.name)
        lines = typed_lines(files, StructType.fromDDL(self.columns)).where(
            all_not_null("status")
        )
        records = materialize(lines.replace(BAD_NUMBER, BAD_VALUE, "status"))
        valid_records = records.where(F.col("status") == OK).drop(
            "table_name", "status", "raw_text"
        )
        tables = {
            self.name: valid_records,
            f"{self.name}_quarantine": rejected_lines(records),
        }
        write_tables(tables, output_dir)
        return records


TARGETS = CsvTableSpec("targets.2026", "region string, target bigint, approved boolean")


def compute_target_gaps(
    targets: DataFrame, sales: DataFrame, base_year: int
) -> DataFrame:
    """Compute the gap between each target and the ``base_year`` revenue of its folder and region."""
    join_keys = ["folder", "region"]
    base_revenue = (
        prepare_sales(sales)
        .where(F.year("order_date") == base_year)
        .groupBy(*join_keys)
        .agg(
            total(to_fixed_point("revenue", 100)).alias("cents"),
            total(overflows_fixed_point("revenue", 100)).alias("rest"),
        )
    )
    base_cents = F.zeroifnull("cents")
    overflow = F.zeroifnull("rest")
    return targets.join(splittable(base_revenue, *join_keys), join_keys, "left").select(
        *("folder", "line_no", "status", "region", "target", "approved"),
        F.when(F.col("status") == OK, from_cents(base_cents) + overflow).alias(
            "base_revenue"
        ),
        (
            from_cents(F.col("target").cast(AMOUNT_TYPE) * 100 - base_cents) - overflow
        ).alias("gap"),
    )


def branch_target_gap(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: CsvTableSpec = TARGETS,
    base_year: int = 2025,
) -> DataFrame:
    """Load branch targets and report how much each exceeds base-year revenue."""
    files = read_table(spark, data_dir, "landing_files")
    output_path = resolve_output_folder(spark, output_dir)
    targets = table.load(files, output_path)
    sales_files = delivered_tables(files, "sales").join(targets, "folder", "left_semi")
    sales = typed_lines(sales_files, SALES)
    return write_table(
        compute_target_gaps(targets, sales, base_year), output_path, "branch_target_gap"
    )
