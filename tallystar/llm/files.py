"""Streaming binary file I/O on shared storage for Spark tasks."""

from __future__ import annotations

import re
import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tallystar.filesystem import StoragePath

MANIFEST = "manifest"


def resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style URI to a PyArrow filesystem and path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/*", "/", uri)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def open_file(uri: str) -> pa.NativeFile:
    """Open a file as a seekable binary stream, without decompression."""
    filesystem, path = resolve_uri(uri)
    return filesystem.open_input_file(path)


def create_part_file(directory: str, suffix: str) -> tuple[str, pa.NativeFile]:
    """Create a part file for the current task and return its name and output stream.

    Each task attempt generates unique file names. Tasks return them as rows, which Spark commits
    as the directory's manifest, so files from failed or duplicate attempts are never read.
    """
    filesystem, path = resolve_uri(directory)
    name = f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}{suffix}"
    filesystem.create_dir(path)
    return name, filesystem.open_output_stream(
        f"{path}/{name}", compression=None, buffer_size=1 << 20
    )


def is_committed(spark: SparkSession, directory: str) -> bool:
    """Return whether Spark has committed the directory's manifest."""
    return (StoragePath(spark, directory) / MANIFEST / "_SUCCESS").exists()


def write_manifest(part_files: DataFrame, directory: str) -> None:
    """Run the tasks that write the part files and commit the manifest. Fail if already committed."""
    if is_committed(part_files.sparkSession, directory):
        raise FileExistsError(f"{directory} is already finished")
    part_files.write.mode("overwrite").parquet(f"{directory}/{MANIFEST}")


def read_manifest(spark: SparkSession, directory: str) -> DataFrame:
    """Read a committed directory's manifest, which has one row per file."""
    if not is_committed(spark, directory):
        raise FileNotFoundError(f"{directory} has no finished manifest")
    return spark.read.parquet(f"{directory}/{MANIFEST}")
