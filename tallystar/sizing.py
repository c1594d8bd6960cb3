"""Partition sizing that keeps the data per task constant as the input grows."""

from __future__ import annotations

from collections import defaultdict
from contextlib import AbstractContextManager
from urllib.parse import unquote

from pyspark.sql import DataFrame

from tallystar.filesystem import StoragePath
from tallystar.session import FACT_WRITE_SETTINGS, temporary_default_settings

# 2 MB of Parquet input expands to about 8 MB of shuffle data.
INPUT_BYTES_PER_PARTITION = 2 << 20


def get_input_bytes(df: DataFrame) -> int:
    """Return the total size in bytes of the input files of ``df``.

    A directory containing multiple input files is counted in full.
    """
    files_by_folder = defaultdict(list)
    for file in df.inputFiles():
        files_by_folder[file.rpartition("/")[0]].append(file)
    uris = [
        folder if len(files) > 1 else files[0]
        for folder, files in files_by_folder.items()
    ]
    return sum(StoragePath(df.sparkSession, unquote(uri)).size() for uri in uris)


def small_partition_settings(
    df: DataFrame, shuffled_mb: int = 8
) -> AbstractContextManager:
    """Use small partitions within a ``with`` block that materializes a result from ``df``.

    Sales rows take far more space in a sort or hash table than in a file or shuffle, so
    partitions are smaller than the default and their count scales with the input size. Shuffle
    files are cleaned up as soon as their query finishes. User-configured settings are preserved.
    """
    spark = df.sparkSession
    num_partitions = get_input_bytes(df) // INPUT_BYTES_PER_PARTITION
    settings = FACT_WRITE_SETTINGS | {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": f"{shuffled_mb}m",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": f"{shuffled_mb}m",
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
        "spark.sql.files.maxPartitionBytes": "8m",
        "spark.sql.files.openCostInBytes": "256k",
    }
    if num_partitions > int(spark.conf.get("spark.sql.shuffle.partitions")):
        settings["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] = str(
            num_partitions
        )
    return temporary_default_settings(spark, settings)
