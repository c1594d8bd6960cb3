"""Profile the raw source columns before any cleaning rules are applied."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType, IntegralType

from tallystar.functions.columns import column
from tallystar.functions.dates import ISO_DATE, parse_timestamp
from tallystar.functions.money import finite_or_null, total
from tallystar.operators.star import DATE_COLUMNS
from tallystar.sources.extracts import read_sources

KNOWN_DATE_FORMATS = (ISO_DATE, "MM/dd/yyyy", "dd.MM.yyyy", "yyyy-MM-dd HH:mm:ss")

# All columns share one aggregation; each value goes in the typed column that stores it losslessly.
_VALUE_COLUMN_TYPES = {"text": "string", "whole": "bigint", "fraction": "double"}


def _get_value_column(data_type: DataType) -> str:
    if isinstance(data_type, IntegralType):
        return "whole"
    return "fraction" if isinstance(data_type, FractionalType) else "text"


def _value_counts(table_name: str, df: DataFrame) -> DataFrame:
    """Count each value per column, adding zero-count rows so that empty tables still appear."""
    value_columns = {
        field.name: _get_value_column(field.dataType) for field in df.schema
    }

    def to_value_struct(name: str) -> Column:
        value = (
            finite_or_null(name) if value_columns[name] == "fraction" else column(name)
        )
        values = {
            field: value if field == value_columns[name] else F.lit(None)
            for field in _VALUE_COLUMN_TYPES
        }
        return F.struct(
            *[
                values[field].cast(dtype).alias(field)
                for field, dtype in _VALUE_COLUMN_TYPES.items()
            ]
        )

    counts = (
        df.select(
            F.posexplode(F.array(*map(to_value_struct, value_columns))).alias(
                "position", "cell"
            )
        )
        .select("position", "cell.*")
        .groupBy("position", *_VALUE_COLUMN_TYPES)
        .count()
    )
    placeholders = df.sparkSession.range(len(value_columns), numPartitions=1).select(
        F.col("id").cast("int").alias("position"), F.lit(0).alias("count")
    )
    return counts.unionByName(placeholders, allowMissingColumns=True).withColumns(
        {
            "table_name": F.lit(table_name),
            "column_name": F.get(F.lit(list(value_columns)), "position"),
            "is_text": F.get(
                F.lit([field == "text" for field in value_columns.values()]), "position"
            ),
        }
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute null count, exact distinct count, skew, padding, length and range for each column.

    Each table is scanned once, and all statistics are derived from its value counts.
    """
    counts = reduce(
        DataFrame.union, [_value_counts(name, df) for name, df in tables.items()]
    )
    text, occurrences = F.col("text"), F.col("count")
    numeric_value = F.coalesce(F.col("whole").cast("double"), "fraction")
    has_value = text.isNotNull() | numeric_value.isNotNull()
    is_padded = text.startswith(" ") | text.endswith(" ")
    profile = counts.groupBy("table_name", "column_name", "is_text").agg(
        total(occurrences).alias("row_count"),
        total(F.when(~has_value, occurrences)).alias("null_count"),
        F.count_if(has_value).alias("distinct_count"),
        F.max(F.when(has_value, occurrences).otherwise(0)).alias("top_count"),
        F.when(F.col("is_text"), total(F.when(is_padded, occurrences))).alias(
            "padded_count"
        ),
        F.max(F.length(text)).cast("bigint").alias("max_length"),
        F.min(numeric_value).alias("min_value"),
        F.max(numeric_value).alias("max_value"),
    )
    return profile.drop("is_text")


def profile_date_formats(
    tables: Iterable[DataFrame], columns: Sequence[str], formats: Sequence[str]
) -> DataFrame:
    """Return the row count and date range for each date column, by first matching format.

    Dates have low cardinality, so values are counted first and each distinct string is parsed once.
    """
    date_strings = [
        df.select(
            F.lit(name).alias("column_name"), column(name).cast("string").alias("text")
        )
        for df in tables
        for name in columns
        if name in df.columns
    ]
    if not date_strings:
        raise ValueError(f"no table has any of the columns {', '.join(columns)}")
    parsed_by_format = {
        date_format: parse_timestamp("text", date_format) for date_format in formats
    }
    outcome = F.when(F.col("text").isNull(), "missing")
    for date_format, parsed in parsed_by_format.items():
        outcome = outcome.when(parsed.isNotNull(), date_format)
    return (
        reduce(DataFrame.union, date_strings)
        .groupBy("column_name", "text")
        .count()
        .withColumn("parsed", F.coalesce(*parsed_by_format.values()))
        .groupBy("column_name", outcome.otherwise("unreadable").alias("outcome"))
        .agg(
            F.sum("count").alias("row_count"),
            F.min("parsed").alias("earliest"),
            F.max("parsed").alias("latest"),
        )
    )


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the three extracts."""
    sources = read_sources(spark, data_dir)
    return profile_columns({f"raw_{name}": df for name, df in sources.items()})


def parse_dates_by_format(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = DATE_COLUMNS,
    formats: Sequence[str] = KNOWN_DATE_FORMATS,
) -> DataFrame:
    """Count the dates each format would parse, to help choose ``date_formats`` for the refresh."""
    return profile_date_formats(
        read_sources(spark, data_dir).values(), columns, formats
    )
