"""Test that RunFolder computes each result only once, regardless of input schema or row count."""

import pytest
from pyspark.sql.types import StructType

from tallystar.llm.runs import RunFolder
from tallystar.llm.tables import read_corpus_table
from tests.tables import values, write_parquet


@pytest.mark.parametrize("rows", [[], [(1, "made up")]], ids=["empty", "filled"])
def test_completed_result_is_not_recomputed(spark, tmp_path, rows):
    conflicting_schema = StructType.fromDDL("doc_id long, _metadata string")
    write_parquet(tmp_path / "documents.parquet", conflicting_schema, rows)
    docs = read_corpus_table(spark, str(tmp_path), "documents")
    output_dir = str(tmp_path / "run")

    assert values(RunFolder([docs], output_dir).result("copy", lambda: docs)) == rows
    assert values(RunFolder([docs], output_dir).result("copy", pytest.fail)) == rows
