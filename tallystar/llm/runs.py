"""Checkpoint stage results to a folder so that an interrupted run can resume."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.filesystem import StoragePath
from tallystar.sinks.tables import write_table
from tallystar.workspace import resolve_output_folder

log = logging.getLogger(__name__)

INPUTS_MARKER = "_INPUTS"

_FILE_METADATA_FIELDS = ("file_path", "file_size", "file_modification_time")


def _fingerprint_files(tables: Sequence[DataFrame]) -> str:
    """Hash the paths, sizes and modification times of the files that contain the tables' rows."""

    def select_file_metadata(df: DataFrame) -> DataFrame:
        metadata = df.metadataColumn("_metadata")
        return df.select(
            *[metadata[field].alias(field) for field in _FILE_METADATA_FIELDS]
        )

    files = reduce(DataFrame.union, map(select_file_metadata, tables)).distinct()
    return str(files.agg(F.bit_xor(F.xxhash64(*files.columns))).first()[0])


class RunFolder:
    """Checkpoint folder for one run over ``inputs``, which are DataFrames read directly from files.

    ``output_dir`` defaults to a new folder under the shared folder. A folder created for different
    input files is rejected, so results from two corpora are never mixed.
    """

    def __init__(self, inputs: Sequence[DataFrame], output_dir: str | None = None):
        self._spark = inputs[0].sparkSession
        self.path = resolve_output_folder(self._spark, output_dir)
        marker = StoragePath(self._spark, self.path) / INPUTS_MARKER
        fingerprint = _fingerprint_files(inputs)
        if not marker.exists():
            marker.create_text(fingerprint)
        elif marker.read_text() != fingerprint:
            raise FileExistsError(f"{self.path} holds a run over other input files")
        log.info("results go to %s", self.path)

    def result(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Read table ``name`` if a previous attempt completed it; otherwise compute and write it."""
        table_path = StoragePath(self._spark, self.path) / name
        if (table_path / "_SUCCESS").exists():
            log.info("%s is already finished", name)
            return self._spark.read.parquet(table_path.location)
        return write_table(compute(), self.path, name)
