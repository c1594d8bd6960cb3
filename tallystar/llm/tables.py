"""Shared helpers for reading corpus tables, handling ids and materialising intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.columns import column
from tallystar.operators.components import connected_components
from tallystar.operators.joins import broadcast_if_small, splittable
from tallystar.session import temporary_default_settings
from tallystar.sinks.tables import write_table

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the Parquet file or folder ``<table>.parquet`` from a corpus folder."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def store(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared folder and read it back.

    This avoids recomputation after an executor is lost and frees the upstream shuffle files.
    """
    with temporary_default_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return write_table(df, None, name)


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Return one row per id, for use by operators that compare documents.

    Rows with a null id are dropped. Among rows that share an id, the one with the greatest
    ``content_col`` value is kept. Only those rows are compared, so a few duplicate ids do not
    trigger a shuffle of the whole corpus.
    """
    valid_df = df.where(F.col(key).isNotNull())
    duplicate_ids = valid_df.groupBy(key).count().where("count > 1").select(key)
    if duplicate_ids.isEmpty():
        return valid_df
    duplicate_ids = store(duplicate_ids, "repeated_ids")
    duplicate_ids = broadcast_if_small(duplicate_ids, duplicate_ids.count())

    row_struct = F.struct(*map(column, df.columns))
    max_row = F.max_by(row_struct, F.struct(content_col, F.to_json(row_struct))).alias(
        "row"
    )
    deduplicated_df = (
        valid_df.join(duplicate_ids, key, "left_semi")
        .groupBy(key)
        .agg(max_row)
        .select("row.*")
    )
    return store(
        deduplicated_df.unionByName(valid_df.join(duplicate_ids, key, "left_anti")),
        "distinct_rows",
    )


def label_connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in a two-column edge list with the minimum id in its ``component``."""
    labels = store(connected_components(edges), "components")
    min_ids = labels.groupBy("component").agg(F.min("node").alias("smallest"))
    joined_df = labels.join(splittable(min_ids, "component"), "component")
    return joined_df.select("node", F.col("smallest").alias("component"))
