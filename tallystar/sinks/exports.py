"""Exports for BI tools: CSV files with headers and typed catalog tables."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallystar.filesystem import StoragePath
from tallystar.functions.columns import column
from tallystar.sinks.tables import write_compacted
from tallystar.sizing import get_input_bytes, small_partition_settings
from tallystar.sources.csv_files import CSV_DIALECT

# Existing dashboards depend on these table names and column labels.
BI_TABLE_NAMES = {
    "fact_orders": "Fact_Orders",
    "dim_customers": "Dim_Customers",
    "dim_products": "Dim_Products",
    "summary_by_region": "Summary_Region",
    "summary_by_product": "Summary_Product",
    "summary_by_rep": "Summary_SalesRep",
}
BI_COLUMN_LABELS = {"profit_margin_pct": "profit_margin_%", "margin_pct": "margin_%"}

# Marker file that distinguishes a fully published release from an interrupted run's output.
PUBLISHED_MARK = "_PUBLISHED"

# Keep each part file small enough to open in a spreadsheet and to read back in a single task.
ROWS_PER_FILE = 1_000_000

# Uncompressed CSV of the fact table is thirty times the size of the sales input, so ``auto``
# compresses an export when its input files total more than this many bytes.
CSV_COMPRESSIONS = ("auto", "gzip", "none")
GZIP_ABOVE_BYTES = 32 << 20


def with_bi_labels(df: DataFrame) -> DataFrame:
    """Rename columns to the labels that dashboards use."""
    return df.withColumnsRenamed(BI_COLUMN_LABELS)


def restore_column_names(df: DataFrame) -> DataFrame:
    """Rename BI column labels back to the library's internal column names."""
    return df.withColumnsRenamed(
        {label: name for name, label in BI_COLUMN_LABELS.items()}
    )


def _format_number(name: str) -> Column:
    """Format a double as a string, avoiding Spark's scientific notation from 1e7 to 1e15."""
    number = column(name)
    formatted = F.call_function("format_number", number, F.lit("0.0#########"))
    return F.when(F.abs(number).between(1e7, 1e15), formatted).otherwise(
        number.cast("string")
    )


def _format_timestamp(name: str) -> Column:
    """Format a timestamp as a string, omitting the time if it is midnight."""
    timestamp = column(name)
    date = column(name).cast("date")
    return F.when(timestamp == date, date.cast("string")).otherwise(
        timestamp.cast("string")
    )


def export_csv(
    df: DataFrame,
    path: str,
    rows_per_file: int = ROWS_PER_FILE,
    compression: str = "auto",
) -> None:
    """Overwrite ``path`` with ``.csv`` or ``.csv.gz`` part files, each with a header row."""
    if compression == "auto":
        compression = "gzip" if get_input_bytes(df) > GZIP_ABOVE_BYTES else "none"
    formatters = {"double": _format_number, "timestamp_ntz": _format_timestamp}
    formatted_columns = {
        name: formatters[dtype](name)
        for name, dtype in df.dtypes
        if dtype in formatters
    }
    writer = df.withColumns(formatted_columns).write.options(
        **CSV_DIALECT, maxRecordsPerFile=rows_per_file
    )
    writer.csv(path, mode="overwrite", header=True, compression=compression)


def write_csv(
    outputs: Mapping[str, DataFrame],
    output_dir: str,
    file_map: Mapping[str, str],
    compression: str = "auto",
) -> dict[str, str]:
    """Export each output listed in ``file_map`` as CSV and return the paths by output name.

    Entries in ``file_map`` with no matching output are skipped.
    """
    paths = {
        name: f"{output_dir}/{filename}"
        for name, filename in file_map.items()
        if name in outputs
    }
    for name, path in paths.items():
        export_csv(with_bi_labels(outputs[name]), path, compression=compression)
    return paths


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read :func:`export_csv` output. Part files are small and uniform, so one task each suffices."""
    reader = spark.read.schema(schema).options(
        **CSV_DIALECT, header=True, enforceSchema=False
    )
    return reader.csv(path, multiLine=True, lineSep="\n", mode="FAILFAST")


class BiRelease:
    """Staged BI table files for one run, not visible to readers until published."""

    def __init__(self, spark: SparkSession, folder: StoragePath):
        self._spark, self._folder = spark, folder
        self._layouts: dict[str, tuple[StructType, Sequence[str]]] = {}

    def store(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write an output as Parquet and return a DataFrame that reads it back."""
        table = BI_TABLE_NAMES[name]
        stored = write_compacted(
            with_bi_labels(df), self._folder.uri, table, partition_by
        )
        self._layouts[name] = stored.schema, partition_by
        return restore_column_names(stored)

    def publish(self, database: str) -> Iterator[tuple[str, str]]:
        """Register the staged tables in the catalog, yielding (output name, table) after each."""
        self._spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:database) LOCATION :uri",
            args={"database": database, "uri": self._folder.uri.rpartition("/")[0]},
        )
        for name in filter(self._layouts.__contains__, BI_TABLE_NAMES):
            table = f"{database}.{BI_TABLE_NAMES[name]}"
            self._point(
                table, (self._folder / BI_TABLE_NAMES[name]).uri, *self._layouts[name]
            )
            yield name, table
        (self._folder / PUBLISHED_MARK).create_text(database)

    def _point(
        self, table: str, uri: str, schema: StructType, partition_by: Sequence[str]
    ) -> None:
        catalog = self._spark.catalog
        run_sql = partial(self._spark.sql, args={"t": table, "uri": uri})
        schema_matches = (
            catalog.tableExists(table) and self._spark.table(table).schema == schema
        )
        if schema_matches and not partition_by:
            run_sql("ALTER TABLE IDENTIFIER(:t) SET LOCATION :uri")
            return
        partition_clause = (
            f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        )
        run_sql("DROP TABLE IF EXISTS IDENTIFIER(:t)")
        run_sql(
            f"CREATE TABLE IDENTIFIER(:t) ({schema.toDDL()}) USING parquet {partition_clause} LOCATION :uri"
        )
        if partition_by:
            catalog.recoverPartitions(table)


@contextmanager
def new_release(spark: SparkSession, location: str) -> Iterator[BiRelease]:
    """Yield a release in a new directory under ``location``, deleting it if the block raises."""
    prefix = f"run-{datetime.now(UTC):%Y%m%dT%H%M%S}"
    with StoragePath(spark, location).new_folder(prefix) as folder:
        yield BiRelease(spark, folder)


def publish_bi_tables(
    outputs: Mapping[str, DataFrame], database: str, location: str
) -> dict[str, str]:
    """Replace each output's catalog table in ``database`` and return the qualified table names.

    All outputs are written before any table is updated. They are stored as Parquet under
    ``location``, so they outlive an in-memory catalog. Files from earlier releases are retained.
    """
    with new_release(next(iter(outputs.values())).sparkSession, location) as release:
        for name, df in outputs.items():
            with small_partition_settings(df):
                release.store(name, df)
    return dict(release.publish(database))
